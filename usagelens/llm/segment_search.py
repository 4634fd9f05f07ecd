"""Exact top-k search by inner product, pruned with multi-resolution segment statistics.

A vector is cut into segments, and each is summed up by its mean and its deviation. For two
segments of length n the inner product is at most n * (mean * mean + deviation * deviation),
which is the same as the lower bound of their distance. The sum over a few long segments is a
coarse bound, more and shorter segments tighten it; only vectors that pass all
bounds of a query are compared exactly.

Queries and candidates are dealt into blocks of bounded size by hash, and every pair of
blocks is one unit of work that keeps the best k candidates of each of its queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.corpus import read_corpus_table

TOP = 20
QUERY_EVERY = 20
#: Vectors in a block, on average.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 4096
#: Segments of the bounds, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Queries handled at once in a block, which bounds the memory of the bounds.
ROWS = 256
#: Share of vectors that pass the bounds up to which each query's own are picked out.
FEW = 1 / 16


def integer_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and vector, each component as floor(scale * x). Vectors that are NULL, empty or
    hold NULL or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return table.where((F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _segments(vectors: np.ndarray, count: int) -> np.ndarray:
    """Means and deviations of ``count`` segments, weighted so that the inner product of two
    such rows is the upper bound of the vectors' inner product."""
    edges = np.unique(np.linspace(0, vectors.shape[1], count + 1).astype(int))
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    squares = np.add.reduceat(vectors * vectors, edges[:-1], axis=1) / lengths
    deviations = np.sqrt(np.maximum(squares - means * means, 0))
    return np.hstack([means * np.sqrt(lengths), deviations * np.sqrt(lengths)])


def _passing(part: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray], others: np.ndarray,
             top: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors each query still has to be compared with, and the score they must reach.

    That score is the ``top``-th best among the first vectors of the block, less the rounding of the bounds.
    ``others`` tells which vectors are not the query itself."""
    first = vectors[:max(ROWS, 2 * top)]
    reached = np.where(others[:, :len(first)], part @ first.T, -np.inf)
    slack = 1e-6 * (1 + np.abs(part).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1])
    marks = np.partition(reached, -top, axis=1)[:, -top, None] - slack
    passing = others
    for count, level in zip(RESOLUTIONS, levels):
        passing = passing & (_segments(part, count) @ level.T >= marks)
    return passing, marks


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  top: int = TOP) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and the ids and scores of its best ``top`` vectors of the block,
    ties to the smaller id. A vector is never its own neighbour."""
    levels = [_segments(vectors, n) for n in RESOLUTIONS]
    for begin in range(0, len(queries), ROWS):
        part, part_ids = queries[begin:begin + ROWS], query_ids[begin:begin + ROWS]
        passing, marks = part_ids[:, None] != ids[None, :], -np.inf
        if len(ids) > top:
            passing, marks = _passing(part, vectors, levels, passing, top)
        # one product for all queries costs less than picking out the vectors of each, unless few are left
        product = part @ vectors.T if passing.mean() > FEW else None
        if product is not None:
            passing &= product >= marks
        for row, query_id in enumerate(part_ids):
            left = np.flatnonzero(passing[row])
            scores = vectors[left] @ part[row] if product is None else product[row, left]
            if len(left) > top:
                good = scores >= np.partition(scores, -top)[-top]
                left, scores = left[good], scores[good]
            order = np.lexsort((ids[left], -scores))[:top]
            yield query_id, ids[left][order], scores[order]


def _search_batches(top: int) -> Callable:
    def unpack(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
        cell = column[row].values
        ids = cell.field("vec_id").to_numpy(zero_copy_only=False)
        return ids, cell.field("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(best_of_block(*unpack(batch.column(0), row), *unpack(batch.column(1), row), top))
                sizes = [len(ids) for _, ids, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], sizes), pa.int64()),
                    pa.array(np.concatenate([ids for _, ids, _ in found]), pa.int64()),
                    pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64), pa.int64())],
                    ["query_id", "vec_id", "score"])
    return run


def _blocks(vectors: DataFrame, number: int, name: str) -> DataFrame:
    """Vectors of one length packed into ``number`` blocks."""
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(number)).cast("int"))
    return dealt.groupBy("block", F.size("vector").alias("length")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias(name))


def top_neighbours(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``top`` best candidates of each query.

    ``vectors`` has vec_id and an integer vector; all rows are candidates, and those that
    meet ``is_query`` are queries. Rows without a vec_id are left out. Only vectors of equal
    length are compared. A query with fewer candidates returns all of them.
    """
    vectors = vectors.where("vec_id IS NOT NULL")
    counts = vectors.agg(F.count_if(is_query).alias("queries"), F.count(F.lit(1)).alias("candidates")).first()
    number, candidate_blocks = max(1, -(-counts.queries // QUERY_BLOCK)), max(1, -(-counts.candidates // CANDIDATE_BLOCK))
    queries = _blocks(vectors.where(is_query), number, "queries")
    candidates = _blocks(vectors, candidate_blocks, "candidates")
    # copying the queries to every block of candidates moves less than copying the candidates
    work = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1)))).join(
        candidates, ["block", "length"])
    found = work.select("queries", "candidates").repartition(max(number, 8) * 4).mapInArrow(
        _search_batches(top), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by integer inner product."""
    vectors = integer_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return top_neighbours(vectors, F.col("vec_id") % QUERY_EVERY == 0)
