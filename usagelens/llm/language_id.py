"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text's letters are lower-cased, everything else becomes one space, and every run of two
or three characters is hashed into a fixed number of buckets. Training counts the buckets
by language on Spark; the matrix of log probabilities is broadcast and every batch of texts
is scored in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.corpus import read_corpus_table

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: Documents used for training, picked by hash; the matrix is complete long before.
TRAINING_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 5, 0
UNKNOWN = "und"
#: Characters scored at once, which bounds memory on very long texts.
CHUNK = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


class _Letters(dict):
    """A translation table that turns everything but letters into spaces, filled as needed."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = char.lower() if char.isalpha() else " "
        return self[code]


_TABLE = _Letters()


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all n-grams of a text, in pieces; nothing if it has no letters."""
    letters = " ".join(text.translate(_TABLE).split())
    if not letters:
        return
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    for start in range(0, len(codes) - 2, CHUNK):
        piece = codes[start:start + CHUNK + 2]
        pairs = piece[:-1] * _FACTORS[0] + piece[1:] * _FACTORS[1]
        pairs ^= pairs >> np.uint32(13)
        triples = (pairs[:-1] + piece[2:]) * _FACTORS[2]
        pairs = pairs[:-1] * _FACTORS[0]  # the next piece begins with the last pair
        yield (np.concatenate([pairs, triples]) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            own = counts.setdefault(lang.as_py(), np.zeros(BUCKETS, dtype=np.int64))
            for piece in ngram_buckets(text.as_py()):
                own += np.bincount(piece, minlength=BUCKETS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used], pa.int64())],
            ["lang", "bucket", "n"])


def held_out() -> Column:
    """Documents that take no part in training, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """The languages and their log probabilities, one row per language.

    Learns from at most ``rows`` documents with a text and a language outside the held-out
    fold. All languages start equally likely, as a corpus's own shares say little about a
    single text.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()
                        & F.col("doc_id").isNotNull() & ~held_out())
    picked = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct()
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id").select("lang", "text")
    counts = (sample.mapInArrow(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("lang").collect())
    matrix = np.full((len(counts), BUCKETS), 0.5)
    for own, row in zip(matrix, counts):
        for bucket, n in row["counts"]:
            own[bucket] += n
    return [row["lang"] for row in counts], np.log(matrix / matrix.sum(axis=1, keepdims=True))


def classify(text: str | None, languages: list[str], matrix: np.ndarray) -> tuple[str, float]:
    """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
    total, seen = np.zeros(len(languages)), False
    for piece in ngram_buckets(text or ""):
        total += [own.take(piece).sum() for own in matrix]
        seen = True
    if not seen or not languages:
        return UNKNOWN, 0.0
    best = int(total.argmax())
    return languages[best], float(1 / np.exp(total - total[best]).sum())


def _predict(model) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, matrix = model.value
        for batch in batches:
            found = [classify(text.as_py(), languages, matrix) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])
    return run


def predict_languages(docs: DataFrame, languages: list[str], matrix: np.ndarray) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row, from its whole text."""
    model = docs.sparkSession.sparkContext.broadcast((languages, matrix))
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        _predict(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                         "held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return predict_languages(docs, *fit_languages(docs))
