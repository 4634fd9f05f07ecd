"""Find benchmark passages in a training corpus with a positional inverted index.

The index stores postings of the training text: where a term stands and the words
next to it. Only terms that start a search are stored: for every window of consecutive
benchmark words its rarest term, by frequency in the corpus. Each of its postings is laid
over the item so that the two terms meet, and the postings of the other terms are
intersected at their offsets from there, outwards from the rarest. They are read from the
neighbours stored with the posting, so lists of common words are never fetched.

Reworded passages are found by proximity: many different words of an item stand close together,
in any order. As the rarest term may be the one that was replaced, this search also starts from the
second-rarest term of each window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.corpus import (DOCUMENT_COLUMNS, broadcast_if_small, document_key,
                                  read_corpus_table)
from usagelens.workspace import stage

WINDOW = 10
#: So many different words of an item have to stand close together for a proximity match.
NEAR_WORDS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word is a run of ASCII letters and digits and of any characters beyond ASCII.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    """The words of a text with A-Z in lower case; other letters stay as they are."""
    return F.array_remove(F.split(F.translate(F.col(text), _UPPER, _LOWER), _BETWEEN), "")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with at least one word: item_id, item (a key for its text) and its words."""
    return (benchmark.select("item_id", words().alias("item_words")).where(F.size("item_words") > 0)
            .distinct().withColumn("item", F.xxhash64("item_id", "item_words")))


def term_frequencies(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How often each benchmark term stands in the corpus: term, frequency."""
    terms = items.select(F.explode("item_words").alias("term")).distinct()
    found = docs.select(F.explode(words()).alias("term")).join(broadcast_if_small(terms), "term")
    counts = found.groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    return terms.join(counts, "term", "left").fillna(0, ["frequency"])


def search_terms(items: DataFrame, frequencies: DataFrame, window: int = WINDOW,
                 near_words: int | None = None) -> DataFrame:
    """The rarest term of every window of every item, once for each place in the item:
    item_id, item, item_words, offset (from 1), term.

    With ``near_words``, the second-rarest term too, in items of at least so many different words."""
    spots = (items.select("item_id", "item", "item_words", F.posexplode("item_words").alias("at", "term"))
             .join(frequencies, "term"))
    starts = F.sequence(F.greatest(F.col("at") - (window - 1), F.lit(0)),
                        F.least("at", F.greatest(F.size("item_words") - window, F.lit(0))))
    windows = spots.withColumn("start", F.explode(starts)).groupBy("item", "start").agg(
        F.sort_array(F.collect_set(F.struct("frequency", "at", "term"))).alias("terms"),   # at most ``window``
        F.first("item_id").alias("item_id"), F.first("item_words").alias("item_words"))
    picks = F.slice("terms", 1, 1)
    if near_words is not None:
        others = F.filter("terms", lambda t: t["term"] != F.col("terms")[0]["term"])
        picks = F.when(F.size(F.array_distinct("item_words")) >= near_words,
                       F.concat(picks, F.slice(others, 1, 1))).otherwise(picks)
    return windows.select("item_id", "item", "item_words", F.explode(picks).alias("pick")).select(
        "item_id", "item", "item_words", (F.col("pick.at") + 1).alias("offset"),
        F.col("pick.term").alias("term")).distinct()


def _around(array: str, at: Column, reach: int) -> Column:
    """Elements ``at - reach`` to ``at + reach`` (from 1), as far as they exist."""
    first = F.greatest(at - reach, F.lit(1))
    return F.slice(F.col(array), first, at + reach - first + 1)


def build_postings(docs: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """The positional index for ``terms``: term, key (of the document), position (from 1)
    and nearby, the words up to ``window`` - 1 places before and after it."""
    placed = docs.select(document_key().alias("key"), words().alias("words")).select(
        "key", "words", F.posexplode("words").alias("at", "term"))
    position = F.col("at") + 1
    return placed.join(broadcast_if_small(terms.select("term").distinct()), "term").select(
        "term", "key", position.alias("position"), _around("words", position, window - 1).alias("nearby"))


def _run(step: int, reach: int) -> Column:
    """How many words next to the term are equal, going one way (``step`` -1 or 1)."""
    here, there = F.least("position", F.lit(reach + 1)), F.col("offset")
    same = F.transform(F.sequence(F.lit(1), F.lit(reach)), lambda i: F.coalesce(
        F.try_element_at("nearby", F.nullif(F.greatest(here + i * step, F.lit(0)), F.lit(0)))
        == F.try_element_at("item_words", F.nullif(F.greatest(there + i * step, F.lit(0)), F.lit(0))),
        F.lit(False)))
    first_break = F.array_position(same, False)
    return F.when(first_break == 0, F.lit(reach)).otherwise(first_break - 1).cast("int")


def find_matches(postings: DataFrame, searches: DataFrame, window: int = WINDOW,
                 near_words: int | None = None) -> DataFrame:
    """Matches of benchmark items in the indexed corpus: key, item_id, kind, first and last
    position.

    kind ``phrase``: at least ``window`` consecutive item words, or the whole of a shorter
    item, stand there in the same order. With ``near_words``, kind ``near`` also reports
    places where at least so many different words from around the search term stand close
    to it, in any order.
    """
    reach = window - 1
    places = (postings.join(broadcast_if_small(searches), "term")
              .withColumn("before", _run(-1, reach)).withColumn("after", _run(1, reach)))
    needed = F.least(F.lit(window), F.size("item_words"))
    kind = F.when(F.col("before") + F.col("after") + 1 >= needed, "phrase")
    if near_words is not None:
        shared = F.size(F.array_intersect("nearby", _around("item_words", F.col("offset"), reach)))
        kind = kind.when(shared >= near_words, "near")
    phrase = F.col("kind") == "phrase"
    begin = F.greatest(F.col("position") - reach, F.lit(1))
    return places.withColumn("kind", kind).where("kind IS NOT NULL").select(
        "key", "item_id", "kind",
        F.when(phrase, F.col("position") - F.col("before")).otherwise(begin).alias("first"),
        F.when(phrase, F.col("position") + F.col("after")).otherwise(begin + F.size("nearby") - 1).alias("last")).distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      near_words: int | None = None) -> DataFrame:
    """``find_matches`` of all benchmark items over all documents, through a stored index.

    Documents and items without words match nothing; NULL texts have none. Repeated items
    count once. ``key`` is ``document_key``.
    """
    items = stage(benchmark_items(benchmark), "benchmark_items")
    frequencies = stage(term_frequencies(docs, items), "term_frequencies")
    searches = stage(search_terms(items, frequencies, window, near_words), "search_terms")
    postings = stage(build_postings(docs, searches, window), "postings")
    return find_matches(postings, searches, window, near_words)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in a benchmark passage, which items occur, and of how many
    others it holds a reworded passage (n_near_items).

    Documents without words, NULL texts among them, have zeros; no documents give no rows. Rows with
    an equal doc_id share their matches.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = benchmark_matches(docs, read_corpus_table(spark, data_dir, "benchmark"), near_words=NEAR_WORDS)
    phrase, item_id = F.col("kind") == "phrase", F.col("item_id").cast("string")
    hits = matches.groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.when(phrase, F.sequence("first", "last")))))).alias("n_hit"),
        F.array_sort(F.collect_set(F.when(phrase, item_id))).alias("items"), F.collect_set(item_id).alias("close"))
    sizes = docs.select("doc_id", document_key().alias("key"),
                        F.coalesce(F.array_size(words()), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    none = F.array().cast("array<string>")
    items, close = F.coalesce("items", none), F.coalesce("close", none)
    return sizes.join(hits, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size(F.array_except(close, items)).cast("long").alias("n_near_items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    found = benchmark_matches(docs, benchmark).select("key").distinct()
    return (docs.select(*DOCUMENT_COLUMNS, document_key().alias("key"))
            .join(found, "key", "left_anti").select(*DOCUMENT_COLUMNS))
