"""Draw documents that resemble a target, by importance resampling over hashed words.

Every run of consecutive words is a feature and falls into a bucket by its CRC-32, worked out from
a position table (``word_bytes``). A bucket's gain is the logarithm of how much more frequent
it is in the target than in the corpus. A document's weight is the sum of the gains of its
features; adding Gumbel noise, made from its id, and taking the highest scores draws documents
without replacement in proportion to their importance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.corpus import numbered, read_corpus_table
from usagelens.llm.word_bytes import Words, words_of
from usagelens.workspace import stage

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
#: Of the documents with enough words, so many percent are drawn.
DRAWN_PERCENT = 10
SEED = "2024"


def _buckets(words: Words, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, of two and so on: the bucket of each, and the number before each text."""
    for length in range(1, longest + 1):
        crcs, edges = words.run_crcs(length)
        yield crcs % np.uint32(buckets), edges


def _count_batches(longest: int, buckets: int) -> Callable:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for words in words_of(batch.column(0)):
                for found, _ in _buckets(words, longest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])
    return count


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only the ``buckets`` sums come to the driver."""
    sums = texts.select("text").mapInArrow(_count_batches(longest, buckets), "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down. One is added to every count."""
    corpus_all, target_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * corpus_all / ((s + 1) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weigh_batches(gains: np.ndarray, longest: int) -> Callable:
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros((3, 0), dtype=np.int64)]
            for words in words_of(batch.column(1)):
                n_words = np.diff(words.edges)
                n_features, weights = np.zeros_like(n_words), np.zeros_like(n_words)
                for found, edges in _buckets(words, longest, len(gains)):
                    n_features += np.diff(edges)
                    weights += np.diff(np.append(0, np.cumsum(gains[found]))[edges])
                sums.append(np.array([n_words, n_features, weights]))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.hstack(sums))],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: str = SEED, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank (1, 2, 3... by score, ties to the
    smaller id), which is NULL for documents that are not drawn.

    NULL and empty texts have no features and weigh 0. Documents of fewer than ``least_words`` words
    are never drawn. A document without an id gets the noise of the id 'null'; of rows with an equal
    id each can be drawn. Without a target every gain only makes frequent buckets count less. An
    empty corpus gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weigh_batches(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    drawn_number = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_number + 0.5) / float(1 << 32))))
    scored = stage(weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                  (F.col("n_words") >= least_words).alias("eligible")), "importance_scores")
    drawn = scored.where("eligible").count() * percent // 100
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return numbered(scored, F.desc("eligible"), F.desc("score"), F.asc("doc_id")).select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their importance for the benchmark's distribution, the best tenth ranked."""
    return resample(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
