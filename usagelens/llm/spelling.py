"""Group the spelling variants of words: each word with its more frequent neighbour one edit away.

One edit changes at most two of a word's letter counts by one, so near words have a squared distance of
at most two between their letter counts. These distances come from Gram matrices, the products
of the letter counts of whole blocks of words, and the few pairs that pass are compared letter by letter.

Only neighbouring blocks are multiplied. A block holds words of one length that have the same number of
letters in each of a few groups of letters; an edit leads to the same block or to one that differs by one
letter in one or two of these numbers. This keeps blocks small however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.workspace import stage

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_TIMES = 3
#: A word is a variant of one that is at least this many times as frequent.
RATIO = 2
#: Groups of letters whose numbers place a word in its block. Letters are dealt to them by code.
GROUPS = 6
#: Words multiplied at once, on average; a larger block is split.
BLOCK = 2048
#: A block's numbers are digits of one long number, so that neighbouring blocks differ by constants.
_DIGITS = [1 << (60 // GROUPS * group) for group in range(GROUPS)]
#: Step to the neighbouring block and letters added on the way: none changed group, one replaced, one inserted.
_STEPS = [(0, 0), *((high - low, 0) for low, high in combinations(_DIGITS, 2)), *((digit, 1) for digit in _DIGITS)]
#: Letters are counted by their lowest six bits. Two that share them only make more pairs to compare.
_COUNTED = 64


def text_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """doc_id and word for every run of Latin letters in a text that is at least ``least_letters`` long, with A-Z
    in lower case. NULL texts have none."""
    runs = F.filter(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)), lambda w: F.length(w) >= least_letters)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _letter_groups() -> Column:
    """The block of a word: one digit for each group of letters."""
    digits = F.array(*[F.lit(digit).cast("long") for digit in _DIGITS])
    return F.aggregate(F.split("word", ""), F.lit(0).cast("long"),
                       lambda total, letter: total + F.get(digits, F.ascii(letter) % GROUPS))


def word_blocks(words: DataFrame) -> DataFrame:
    """Words packed into blocks: length, block, part and words, a list of word and n."""
    placed = words.select("word", "n", F.length("word").alias("length"), _letter_groups().alias("block"))
    sizes = placed.groupBy("length", "block").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    return placed.join(sizes, ["length", "block"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts")).groupBy(
        "length", "block", "part").agg(F.collect_list(F.struct("word", "n")).alias("words"))


def letter_codes(words: pa.Array, length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).reshape(-1, length)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    cells = codes % _COUNTED + np.arange(0, len(codes) * _COUNTED, _COUNTED)[:, None]
    return np.bincount(cells.ravel(), minlength=len(codes) * _COUNTED).reshape(-1, _COUNTED).astype(np.float32)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``long`` is the same row of ``short`` with one code point replaced, or, if it
    is longer, inserted."""
    length = short.shape[1]
    unequal = short != long[:, :length]
    if long.shape[1] == length:
        return unequal.sum(axis=1) == 1
    first = np.where(unequal.any(axis=1), unequal.argmax(axis=1), length)
    return ((short == long[:, 1:]) | (np.arange(length) < first[:, None])).all(axis=1)


def near_pairs(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of both blocks that are one edit apart."""
    counts_short, counts_long = _letter_counts(short), _letter_counts(long)
    distances = ((counts_short ** 2).sum(axis=1)[:, None] + (counts_long ** 2).sum(axis=1)
                 - 2 * counts_short @ counts_long.T)
    left, right = np.nonzero(distances < 2.5)
    same = one_edit_apart(short[left], long[right])
    return left[same], right[same]


def _compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def unpack(column: pa.Array, row: int) -> tuple[pa.Array, pa.Array]:
        cell = column[row].values
        return cell.field("word"), cell.field("n")

    for batch in batches:
        for row, (length, longer, itself) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)))):
            (words, n), (others, other_n) = unpack(batch.column(3), row), unpack(batch.column(4), row)
            left, right = near_pairs(letter_codes(words, length), letter_codes(others, length + longer))
            there = [words.take(left), others.take(right), other_n.take(right)]
            back = [others.take(right), words.take(left), n.take(left)] if not itself else [a.slice(0, 0) for a in there]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(pair) for pair in zip(there, back)],
                                             ["word", "other", "other_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of different words one edit apart, in both directions: word, other and other_n.
    ``words`` has distinct words and their number n."""
    blocks = stage(word_blocks(words), "word_blocks")
    steps = F.array(*[F.struct(F.lit(step).cast("long").alias("step"), F.lit(longer).alias("longer"))
                      for step, longer in _STEPS])
    short = blocks.select("length", F.col("block").alias("from_block"), F.col("part").alias("from_part"), "words",
                          F.inline(steps)).withColumns({"block": F.col("from_block") + F.col("step"),
                                                        "long_length": F.col("length") + F.col("longer")})
    long = blocks.select(F.col("length").alias("long_length"), "block", "part", F.col("words").alias("others"))
    itself = (F.col("step") == 0) & (F.col("from_part") == F.col("part"))
    return short.join(long, ["long_length", "block"]).where("step <> 0 OR from_part <= part").select(
        "length", "longer", itself.alias("itself"), "words", "others").mapInArrow(
        _compare_batches, "word string, other string, other_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, the end of the chain from a word to its form, to the form's form and so on.

    Each round doubles the part of the chain that is covered. ``forms`` has word and form;
    chains end because a form is more frequent than its variants.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("went_on")), "word_roots")
        roots = moved.select("word", "root")
        if moved.where("went_on").isEmpty():
            return roots


def spelling_forms(words: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES,
                   ratio: int = RATIO) -> DataFrame:
    """One row per word: its form (its most frequent near word, ties to the smallest, if that is at least
    ``ratio`` times as frequent), root (the last form of the chain, or the word), n, n_near and form_n.

    ``words`` has one row per occurrence in the column word. NULLs, short words and rare words are
    left out. Without any words there are no rows.
    """
    counted = stage(words.where(F.length("word") >= least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_times), "word_counts")
    near = near_words(counted).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other")).alias("best"))
    frequent = -F.col("best.minus_n") >= ratio * F.col("n")
    formed = stage(counted.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.minus_n")).alias("form_n")), "word_forms")
    return formed.join(last_forms(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
