"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes is reduced to signed totals: an inserted document adds its tokens, a
deleted one takes them away, and a revised count adds the difference. The reduced batch is
written beside the earlier ones under its own id and becomes visible by one rename, so a batch
that is delivered again, or tried again after a stop, counts once. The current totals are the
sum over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.corpus import read_corpus_table
from usagelens.workspace import fresh_path, path_exists

GROUP = ["source", "lang", "tokenizer_version"]
_STORED = "source string, lang string, tokenizer_version string, documents long, tokens long"
#: Token counts that Spark makes itself, by version name.
TOKENIZERS: dict[str, str] = {
    "words-1": r"\S+",
    "words-and-marks-1": r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]",
}


def count_tokens(docs: DataFrame, tokenizers: dict[str, str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One inserted row per document and tokenizer version, with n_tokens and the columns ``keep``. A version is a regular
    expression that matches one token. NULL and empty texts have no tokens."""
    versions = tokenizers or TOKENIZERS
    counts = F.array(*[F.struct(F.lit(name).alias("tokenizer_version"), F.coalesce(
        F.regexp_count("text", F.lit(pattern)), F.lit(0)).cast("long").alias("n_tokens"))
        for name, pattern in versions.items()])
    keep = keep or []
    return docs.select("source", "lang", *keep, F.inline(counts)).select(
        *keep, F.lit("insert").alias("change"), *GROUP, "n_tokens", F.lit(None).cast("long").alias("old_tokens"))


def signed_totals(changes: DataFrame) -> DataFrame:
    """Changes reduced to documents and tokens to add to each group.

    ``change`` is insert, delete or revise; for a revised count ``old_tokens`` is the count it
    replaces. NULL counts are 0, other kinds of change are left out.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    documents = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    tokens = F.when(F.col("change") == "insert", new).when(F.col("change") == "delete", -new).otherwise(new - old)
    return changes.where(F.col("change").isin("insert", "delete", "revise")).groupBy(*GROUP).agg(
        F.sum(documents).cast("long").alias("documents"), F.sum(tokens).cast("long").alias("tokens"))


def commit_batch(changes: DataFrame, store: str, batch_id: str) -> bool:
    """Add a batch to the totals in folder ``store``; False if that batch is already in.

    Batch ids are letters, digits, dots, dashes and underscores. The rename is atomic on file
    systems with folders, such as HDFS.
    """
    if not batch_id or not batch_id.replace("-", "").replace("_", "").replace(".", "").isalnum() or batch_id[0] in "._":
        raise ValueError(f"not a batch id: {batch_id!r}")
    spark, target = changes.sparkSession, f"{store}/batches/{batch_id}"
    if path_exists(spark, target):
        return False
    prepared = f"{store}/prepared-{fresh_path(spark, 'batch').rsplit('/', 1)[1]}"
    signed_totals(changes).coalesce(1).write.parquet(prepared)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(prepared).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(f"{store}/batches"))
    if path_exists(spark, target):  # another writer was faster
        return False
    return bool(files.rename(path(prepared), path(target)))


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current totals of every group that holds documents."""
    batches = spark.read.schema(_STORED).option("recursiveFileLookup", True).parquet(f"{store}/batches")
    return (batches.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where((F.col("documents") != 0) | (F.col("tokens") != 0)))


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the whole corpus, loaded into a new store as its first batch."""
    store = fresh_path(spark, "token_totals")
    commit_batch(count_tokens(read_corpus_table(spark, data_dir, "documents")), store, "initial-load")
    return token_totals(spark, store)
