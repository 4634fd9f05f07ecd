"""Small fingerprints of whole texts, by MinHash with one permutation.

A text's shingles, its runs of five words, are hashed once. The hash places a shingle in one of the bins,
and each bin keeps its smallest hash. A bin without shingles copies one that has some, by a fixed random
order of the bins that is the same for all texts (optimal densification), so short texts can be compared too.
Only the lowest bits of each bin are stored. Bins of unlike texts then agree by chance now and then, which the
likeness of two fingerprints is corrected for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from usagelens.llm.word_bytes import Words, words_of

SHINGLE = 5
BINS = 512
BITS = 4   # two bins make a byte
#: Rows worked on together, which bounds the memory of a task.
ROWS = 500
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every run of ``SHINGLE`` words, and the text it stands in. Fewer words are one run."""
    crcs, _ = words.run_crcs()
    counts = np.diff(words.edges)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    texts = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(runs.sum()) + np.repeat(words.edges[:-1] - np.append(0, np.cumsum(runs))[:-1], runs)
    hashes, last = np.zeros(len(first), dtype=np.uint64), words.edges[1:][texts]
    crcs = np.append(crcs, np.zeros(SHINGLE, dtype=np.uint32)).astype(np.uint64) + np.uint64(1)
    for step in range(SHINGLE):
        hashes = _scatter(hashes + np.where(first + step < last, crcs[first + step], np.uint64(0)))
    return hashes, texts


#: For each bin, the order in which it looks for a bin to copy.
_DONORS = np.argsort(_scatter(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def fill_empty_bins(bins: np.ndarray) -> np.ndarray:
    """Bins (one row a text) whose empty ones hold the value of the first bin in their order that had one. Rows
    without any value stay as they are."""
    flat, filled = bins.ravel(), bins.ravel().copy()
    open_bins = np.flatnonzero((bins == _EMPTY) & (bins != _EMPTY).any(axis=1)[:, None])
    for donors in _DONORS.T:
        if not len(open_bins):
            break
        place = open_bins % BINS
        found = flat[open_bins - place + donors[place]]
        filled[open_bins] = found
        open_bins = open_bins[found == _EMPTY]
    return filled.reshape(bins.shape)


def fingerprints(words: Words) -> np.ndarray:
    """The fingerprint of each text as a row of bytes, and whether it has any words."""
    hashes, texts = shingle_hashes(words)
    bins = np.full((len(words.edges) - 1, BINS), _EMPTY)
    np.minimum.at(bins.ravel(), texts * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    # the bin goes into the stored bits, or all copies of one value would agree by the same chance
    low = (_scatter(fill_empty_bins(bins) + np.arange(BINS, dtype=np.uint64)) % np.uint64(1 << BITS)).astype(np.uint8)
    return low[:, ::2] << BITS | low[:, 1::2]


def column_fingerprints(column: pa.Array) -> list[bytes]:
    """The fingerprint of every text of a column; that of a text without words is empty."""
    found: list[bytes] = []
    for words in words_of(column):
        found += [row.tobytes() if any_words else b"" for row, any_words in zip(fingerprints(words), np.diff(words.edges) > 0)]
    return found


def likeness(left: Iterable[bytes], right: Iterable[bytes]) -> np.ndarray:
    """How alike the texts of two series of fingerprints are, from 0 to 1: the share of equal bins, less what
    chance makes equal. Two texts without words are alike, one without and one with words are not."""
    alike = np.array([a == b for a, b in zip(left, right)], dtype=float)
    full = np.array([len(a) == len(b) > 0 for a, b in zip(left, right)], dtype=bool)
    if full.any():
        a, b = (np.frombuffer(b"".join(f for f, both in zip(side, full) if both), dtype=np.uint8).reshape(-1, BINS // 2)
                for side in (left, right))
        unequal = a ^ b
        equal = ((unequal >> BITS == 0).sum(axis=1) + (unequal & (1 << BITS) - 1 == 0).sum(axis=1)) / BINS
        chance = 1 / (1 << BITS)
        alike[full] = np.clip((equal - chance) / (1 - chance), 0, 1)
    return alike


def _fingerprint_batches(texts: list[str], near: list[tuple[int, int]], names: list[str]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(row, ROWS) for whole in batches for row in range(0, whole.num_rows, ROWS)):
            kept = batch.num_columns - len(texts)
            # a text that stands in several rows or columns is worked out once
            every = pa.concat_arrays(batch.columns[kept:]).fill_null("").dictionary_encode()
            different = np.array(column_fingerprints(every.dictionary), dtype=object)
            found = different[every.indices.to_numpy()].reshape(len(texts), -1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], *(pa.array([f.hex() for f in column], pa.string()) for column in found),
                 *(pa.array(likeness(found[a], found[b]), pa.float64()) for a, b in near)], names)
    return run


def add_fingerprints(table: DataFrame, keep: list[str], texts: dict[str, str],
                     near: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The columns ``keep`` with a fingerprint for each text column and the likeness of pairs of them.

    ``texts`` names the new fingerprint columns and the text column of each, ``near`` the new likeness columns
    and the two fingerprint columns that each compares. Fingerprints are text of hexadecimal digits. Equal texts
    have equal ones; case (A-Z) and marks between words do not count. NULL and texts without words have an empty one.
    """
    near, order = near or {}, list(texts)
    kept = table.select(*keep)
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    schema += [f"`{name}` string" for name in order] + [f"`{name}` double" for name in near]
    pairs = [(order.index(a), order.index(b)) for a, b in near.values()]
    return table.select(*keep, *texts.values()).mapInArrow(
        _fingerprint_batches(order, pairs, [*kept.columns, *order, *near]), ", ".join(schema))
