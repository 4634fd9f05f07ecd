"""Words of whole Arrow text columns and their CRC-32, worked out on the bytes with numpy.

Apart from a constant for its length, a CRC-32 is the XOR of what each byte adds to it, and that
depends only on the byte and its distance from the end of the span. Both are looked up in a table,
for all spans of a column at once. The table covers ``BLOCK`` distances: a longer span is cut into
blocks from its end, and neighbouring blocks are folded until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa

BLOCK = 64
#: Texts are worked on in pieces of about so many bytes, which bounds the memory of the tables' results.
PIECE = 1 << 20

#: What a byte adds at each distance from the end, and the CRC-32 of that many zero bytes.
_ADDED = np.array([[crc32(bytes([b]) + bytes(d)) ^ crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)],
                  dtype=np.uint32)
_ZEROS = np.array([crc32(bytes(n)) for n in range(BLOCK)], dtype=np.uint32)
_ALL_ONES = np.uint32(0xFFFFFFFF)

#: The bytes of words, A-Z in lower case: ASCII letters and digits and everything beyond ASCII. Others are 0.
_LETTERS = np.array([b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)], dtype=np.uint8)
_LETTERS[ord("A"):ord("Z") + 1] += 32


def _moved(values: np.ndarray, mover: np.ndarray) -> np.ndarray:
    """CRC parts as they are with more bytes behind them; ``mover`` has the effect on each of their bytes."""
    return (mover[0][values & 255] ^ mover[1][values >> 8 & 255]
            ^ mover[2][values >> 16 & 255] ^ mover[3][values >> 24])


def _movers() -> list[np.ndarray]:
    """Moves by 1, 2, 4... blocks."""
    mover = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    for _ in range(BLOCK):
        mover = (mover >> 8) ^ _ADDED[0][mover & 255]
    found = [mover]
    while len(found) < 32:
        found.append(_moved(found[-1], found[-1]))
    return found


_MOVERS = _movers()


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of so many zero bytes each."""
    states, blocks = _ZEROS[lengths % BLOCK] ^ _ALL_ONES, lengths // BLOCK
    for power in range(int(blocks.max(initial=0)).bit_length()):
        states = np.where(blocks >> power & 1, _moved(states, _MOVERS[power]), states)
    return states ^ _ALL_ONES


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every span of ``data``. Spans hold at least one byte and may overlap."""
    lengths = ends - starts
    total = int(lengths.sum())
    if len(starts) < 2 or total <= 4 * PIECE:
        return _span_crcs(data, ends, lengths, total)
    half = len(starts) // 2
    return np.concatenate([span_crcs(data, starts[:half], ends[:half]), span_crcs(data, starts[half:], ends[half:])])


def _span_crcs(data: np.ndarray, ends: np.ndarray, lengths: np.ndarray, total: int) -> np.ndarray:
    if not total:
        return np.zeros(0, dtype=np.uint32)
    last = np.cumsum(lengths)
    distances = np.repeat(last, lengths) - np.arange(1, total + 1)
    added = _ADDED[distances % BLOCK, data[np.repeat(ends - 1, lengths) - distances]]
    begins = distances % BLOCK == BLOCK - 1
    begins[last - lengths] = True
    begins = np.flatnonzero(begins)
    parts, behind, power = np.bitwise_xor.reduceat(added, begins), distances[begins] // BLOCK, 0
    while len(parts) > len(lengths):
        odd = behind % 2 == 1   # each stands right before the part that it is folded into
        parts[1:][odd[:-1]] ^= _moved(parts[odd], _MOVERS[power])
        parts, behind, power = parts[~odd], behind[~odd] // 2, power + 1
    return parts ^ _length_constants(lengths)


@dataclass
class Words:
    """The words of some texts: their bytes with one space between the words of a text, where each
    word starts and ends there, and the number of words before each text (and after the last)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray

    def run_crcs(self, length: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The CRC-32 of every run of ``length`` consecutive words of one text, joined by one space,
        and the number of runs before each text (and after the last)."""
        counts = np.maximum(np.diff(self.edges) - (length - 1), 0)
        edges = np.append(0, np.cumsum(counts))
        first = np.arange(edges[-1]) + np.repeat(self.edges[:-1] - edges[:-1], counts)
        return span_crcs(self.data, self.starts[first], self.ends[first + length - 1]), edges


def _words(data: np.ndarray, edges: np.ndarray) -> Words:
    letters = _LETTERS[data]
    inside = letters > 0
    before, after = np.append(False, inside[:-1]), np.append(inside[1:], False)
    before[edges[:-1][edges[:-1] < len(data)]] = False   # a text's first word does not go on from the text before it
    after[edges[1:][edges[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    kept = inside | before
    places = np.append(0, np.cumsum(kept))
    return Words(np.where(inside, letters, ord(" ")).astype(np.uint8)[kept], places[starts], places[ends],
                 np.searchsorted(starts, edges))


def words_of(column: pa.Array) -> Iterator[Words]:
    """The words of every text of a column, some texts at a time; NULL counts as empty.

    A word is a run of ASCII letters and digits and characters beyond ASCII, with A-Z in lower case.
    """
    if not len(column):
        return
    texts = column.fill_null("").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(edges, edges[begin] + PIECE, side="right")) - 1)
        yield _words(data[edges[begin]:edges[end]], edges[begin:end + 1] - edges[begin])
        begin = end
