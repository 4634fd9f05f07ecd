"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.workspace import stage


def connected_classes(links: DataFrame) -> DataFrame:
    """The smallest key each linked key is connected with: key, class. ``links`` has a and b.

    Each round takes the smallest class among a key's neighbours and then jumps to that
    class's own class, so long chains shorten by half; it ends when nothing changes.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    classes = stage(both.groupBy(F.col("a").alias("key")).agg(
        F.least(F.min("b"), F.col("key")).alias("class")), "classes")
    while True:
        heard = both.join(classes, both["b"] == classes["key"]).groupBy("a").agg(F.min("class").alias("heard"))
        nearest = classes.join(heard, classes["key"] == heard["a"]).select(
            "key", F.least("class", "heard").alias("near"), F.col("class").alias("before"))
        jump = classes.select(F.col("key").alias("near"), F.col("class").alias("further"))
        after = stage(nearest.join(jump, "near").select(
            "key", F.least("near", "further").alias("class"), "before"), "classes")
        classes = after.select("key", "class")
        if after.where("class <> before").isEmpty():
            return classes
