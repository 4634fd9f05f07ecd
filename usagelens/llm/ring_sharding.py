"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash positions. A row belongs to the
first virtual node clockwise of its key's position; if that shard is full, the row
continues clockwise to the next shard with room. The capacities add up to the number of
rows, so row counts differ by at most one, and adding a shard moves few rows.

The ring has a fixed number of positions. Only the number of rows at each position comes
to the driver, where the walk around the ring decides which ranks at a position go
to which shard; the rows themselves are ranked and assigned by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, table_from_rows
from usagelens.workspace import stage

SHARDS = 40
RING_POSITIONS = 8192
VIRTUAL_NODES = 64
_RANGES = "_at int, _from bigint, _to bigint, shard int, _first bigint"


def virtual_nodes(spark: SparkSession, shards: int, nodes: int, positions: int) -> list[int]:
    """The owner of every virtual node, clockwise. A shard's nodes depend on its number only."""
    owners = (spark.range(shards * nodes)
              .select((F.col("id") % shards).cast("int").alias("shard"),
                      F.floor(F.col("id") / shards).alias("node"))
              .select("shard", F.xxhash64(F.lit("node"), "shard", "node").alias("hash"))
              .select("shard", F.pmod("hash", F.lit(positions)).cast("int").alias("at"), "hash")
              .orderBy("at", "hash", "shard"))
    return [(r["at"], r["shard"]) for r in owners.select("at", "shard").collect()]


def walk_ring(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[tuple]:
    """Ranges of ranks ``(position, from, to, shard, first slot)`` that fill every shard
    to its capacity, in ring order."""
    total = sum(counts.values())
    free = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, following, ranges = [0] * shards, list(range(len(nodes))), []

    def with_room(node: int) -> int:
        """The first node from ``node`` on, clockwise, whose shard has room."""
        passed = []
        while not free[nodes[node][1]]:
            passed.append(node)
            step = following[node]
            node = step if step != node else (node + 1) % len(nodes)
        for p in passed:
            following[p] = node
        return node

    start = 0
    for position in sorted(counts):
        while start < len(nodes) and nodes[start][0] < position:
            start += 1
        node, done, left = start % len(nodes), 0, counts[position]
        while left:
            node = with_room(node)
            shard = nodes[node][1]
            take = min(left, free[shard])
            ranges.append((position, done, done + take, shard, used[shard]))
            free[shard] -= take
            used[shard] += take
            done, left = done + take, left - take
    return ranges


def assign_shards(rows: DataFrame, keys: list[str], shards: int = SHARDS,
                  nodes: int = VIRTUAL_NODES, positions: int = RING_POSITIONS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    ``keys`` place a row on the ring; NULL keys count as a value of their own. Rows with
    equal keys share a position and are ranked there in any order. Input columns called
    shard or slot are replaced. An empty table stays empty. ``rows`` is read twice, so
    pass a stored table.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    placed = rows.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        "_at", F.pmod("_hash", F.lit(positions)).cast("int"))
    counts = {r["_at"]: r["count"] for r in placed.groupBy("_at").count().collect()}
    ranges = walk_ring(counts, virtual_nodes(spark, shards, nodes, positions), shards)
    plan = table_from_rows(spark, [
        f'{{"_at":{a},"_from":{f},"_to":{t},"shard":{s},"_first":{u}}}' for a, f, t, s, u in ranges],
        _RANGES)
    ranked = placed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_at").orderBy("_hash", *keys)) - 1)
    within = (ranked["_at"] == plan["_at"]) & (ranked["_rank"] >= plan["_from"]) & (
        ranked["_rank"] < plan["_to"])
    # at most one range for each ring position and one more for each shard
    return (ranked.join(F.broadcast(plan), within)
            .select(*[ranked[f"`{c}`"] for c in rows.columns], plan["shard"],
                    (plan["_first"] + ranked["_rank"] - plan["_from"]).alias("slot")))


def shard_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes: its shard, its slot there, its size and text checksum.

    The size is the text's UTF-8 length plus a 16-byte header; a NULL text has no
    length and no checksum.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    narrow = stage(documents.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32")), "shard_index")
    return assign_shards(narrow, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(docs: DataFrame) -> DataFrame:
    """Whole documents with their shard and slot, ready to be written by shard."""
    return assign_shards(docs.select(*DOCUMENT_COLUMNS), ["doc_id"])
