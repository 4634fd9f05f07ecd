"""Mix sources to target weights by temperature.

A source with token share p gets the weight p^a / sum(p^a). The exponent a is found by
bisection: at 1 the corpus keeps its natural shares, at 0 all sources weigh the same.
The mix is then realised in whole blocks: each source is dealt into blocks by hash, every
pass over the source reads its blocks in a new order, and the last pass stops at
the block where the source's token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.corpus import (DOCUMENT_COLUMNS, broadcast_if_small, document_key,
                                  read_corpus_table)
from usagelens.workspace import stage

BLOCKS = 256
MAX_REPEATS = 2.0
#: Bisections done by one pass over the source totals: 2^6 - 1 exponents are tried at once.
HALVINGS = 6


def fit_exponent(totals: DataFrame, max_repeats: float = MAX_REPEATS,
                 target_entropy: float | None = None, passes: int = 4) -> float:
    """The exponent that meets ``target_entropy`` (nats, of the source weights) or, without
    one, the flattest mix that repeats no source more than ``max_repeats`` times while
    every source is read at least once. ``totals`` has one row per source: tokens > 0.
    Both goals fall steadily as the exponent grows, so bisection finds them.
    """
    whole = totals.agg(F.sum("tokens").alias("n")).first()["n"]
    if not whole:
        return 1.0
    share, low, high, steps = F.col("tokens") / F.lit(float(whole)), 0.0, 1.0, 2 ** HALVINGS

    def misses(exponents: list[float]) -> list[bool]:
        """Whether the mix is still too flat at each exponent, by one aggregate."""
        if target_entropy is None:
            row = totals.agg(F.max(share).alias("most"), F.min(share).alias("least")).first()
            return [(row["most"] / row["least"]) ** (1 - a) > max_repeats for a in exponents]
        powers = [F.pow(share, F.lit(a)) for a in exponents]
        row = totals.agg(*[F.sum(p).alias(f"z{i}") for i, p in enumerate(powers)],
                         *[F.sum(p * F.log(share)).alias(f"l{i}") for i, p in enumerate(powers)]).first()
        return [math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"] > target_entropy
                for i, a in enumerate(exponents)]

    for _ in range(passes):
        width = (high - low) / steps
        inner = [low + width * i for i in range(1, steps)]
        flat = sum(misses(inner))
        low, high = low + width * flat, low + width * (flat + 1)
    return high


def mixing_plan(blocks: DataFrame, max_repeats: float = MAX_REPEATS,
                target_entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """Which block of which source is read in which pass.

    ``blocks`` has source, block and tokens. ``budget`` is the number of tokens of the
    whole mix; the default is the smallest that reads every source at least once. One row
    for each source, block and pass (``epoch``, from 0) with ``progress`` from 0 to 1, the
    point of the mix at which the block comes: sorted by it, every stretch of the mix has
    the target weights. A source's tokens meet its budget to within half a block.
    """
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    exponent = fit_exponent(totals.where("tokens > 0"), max_repeats, target_entropy)
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent)))
    fit = totals.agg(F.sum(raised).alias("sum"), F.max(F.col("tokens") / raised).alias("rarest")).first()
    # tokens of the mix for each unit of weight, before normalising
    scale = budget / fit["sum"] if budget is not None and fit["sum"] else (fit["rarest"] or 1.0)
    sources = totals.select(F.col("source").alias("_source"), F.col("tokens").alias("_whole"),
                            F.coalesce(raised * F.lit(scale), F.lit(0.0)).alias("_wanted"))
    passes = F.greatest(F.ceil(F.col("_wanted") / F.greatest("_whole", F.lit(1)) - 1e-9), F.lit(1))
    dealt = (blocks.join(sources, blocks["source"].eqNullSafe(sources["_source"]))
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int")))))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("epoch", "block"), "block")
    before = F.sum("tokens").over(order) - F.col("tokens") + F.col("epoch") * F.col("_whole")
    # without a budget the first pass is whole, also where rounding leaves a source just short of its tokens
    whole_pass = (F.col("_whole") == 0) | (F.lit(budget is None) & (F.col("epoch") == 0))
    return (dealt.withColumn("_before", before)
            .where(whole_pass | (F.col("_before") + F.col("tokens") / 2 <= F.col("_wanted")))
            .select("source", "block", "epoch",
                    F.coalesce(F.try_divide("_before", "_wanted"), F.lit(0.0)).alias("progress")))


def mix_sources(docs: DataFrame, blocks: int = BLOCKS, max_repeats: float = MAX_REPEATS,
                target_entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """The mixed corpus: each document as often as its source's weight asks for.

    Adds block, epoch and progress (see ``mixing_plan``) and n_tokens, the number of
    words of the text; input columns with these names are replaced. Documents with a NULL
    source form a source of their own. NULL and empty texts hold no tokens and follow
    their block. Without a ``budget`` every document appears at least once.
    """
    docs = docs.drop("block", "epoch", "progress", "n_tokens")
    dealt = docs.withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(document_key()), F.lit(blocks)).cast("int"))
    sums = stage(dealt.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "mixing_blocks")
    plan = stage(mixing_plan(sums, max_repeats, target_entropy, budget), "mixing_plan").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "epoch", "progress")
    return dealt.join(broadcast_if_small(plan), dealt["source"].eqNullSafe(plan["_source"])
                      & (dealt["block"] == plan["_block"])).drop("_source", "_block")


def mixed_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading list of the mixed corpus: one row for each time a document is read."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(documents).select(
        "doc_id", "source", "n_tokens", "block", "epoch", "progress")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated as planned, with their own columns only."""
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)
