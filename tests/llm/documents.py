"""Small corpora for the tests; all texts are made up."""
import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, rows, partitions=3):
    """Documents from (doc_id, text) or full rows, with odd further columns that clash with
    names the operators use."""
    full = [r if len(r) == 5 else (r[0], r[1], "en", "web", None) for r in rows]
    table = spark.createDataFrame(full, SCHEMA).repartition(partitions)
    return table.selectExpr("*", "'x' AS shard", "1 AS block", "'y' AS key", "2 AS score", "'z' AS covered")


def prose(seed, words=120):
    """Invented words in sentences of about ten."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(["ba", "lo", "mi", "ren", "tu", "sha", "ke"]) for _ in range(rng.randint(2, 4)))
            for _ in range(words)]
    return ". ".join(" ".join(made[i:i + 10]) for i in range(0, words, 10)) + "."
