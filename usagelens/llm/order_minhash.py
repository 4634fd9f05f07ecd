"""Near-duplicate documents by order MinHash, verified by banded alignment.

A text's k-mers are its runs of three consecutive words, labelled with their occurrence so
that repeats count. Each of several hash functions samples the smallest few of them and
keeps these in text order: two texts share such a sketch when they share most k-mers in the
same order, so sketches follow edit similarity rather than set similarity.

Texts with an equal sketch meet in a bucket. Within it every text is first compared with two
members only, so a bucket costs as much as it has members; groups join up through the
links of all buckets. Buckets whose members then still belong to several classes are split by
a second sketch and looked at again. What is still mixed after that, such as the texts made
from one template, is joined on the rarest k-mers of each text, which finds every pair left
that has 0.8 of its k-mers in common.

A candidate pair is kept when its words line up inside a diagonal band: those in both texts, in
the same order, have to be 0.8 of all words of the two.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.corpus import (DOCUMENT_COLUMNS, broadcast_if_small, document_key,
                                  read_corpus_table)
from usagelens.operators.components import connected_classes
from usagelens.workspace import stage

K = 3
SIMILARITY = 0.8
SKETCHES = 12
SAMPLED = 2
#: The band is this share of the longer text, in words, on either side of the diagonal.
BAND = 0.25
#: One changed word spoils up to K k-mers, so texts with a smaller share of common ones cannot line up.
SHARED_KMERS = 1 - K * (1 - SIMILARITY)
#: K-mers are counted in so many cells; those that share one count as equally frequent.
CELLS = 1 << 22

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_codes(text: str) -> np.ndarray:
    """A number for every word of a text."""
    found = _WORD.findall(text.lower().encode("utf-8", "surrogatepass"))
    return np.fromiter(map(crc32, found), dtype=np.uint64, count=len(found))


def kmers(words: np.ndarray, k: int = K) -> np.ndarray:
    """A 64-bit hash of every run of ``k`` words; shorter texts are one run."""
    if not len(words):
        return words
    k = min(k, len(words))
    runs = np.zeros(len(words) - k + 1, dtype=np.uint64)
    for i in range(k):
        runs = _scatter(runs + words[i:len(words) - k + 1 + i] + np.uint64(1))
    return runs


def occurrences(runs: np.ndarray) -> np.ndarray:
    """For each k-mer, how often it has stood in the text before."""
    order = np.argsort(runs, kind="stable")
    ranked, places = runs[order], np.arange(len(runs))
    begins = np.where(np.append(True, ranked[1:] != ranked[:-1]), places, 0)
    seen = np.empty(len(runs), dtype=np.uint64)
    seen[order] = places - np.maximum.accumulate(begins)
    return seen


def sketches(text: str, sampled: int = SAMPLED) -> list[int]:
    """One number for each hash function: its smallest labelled k-mers, in text order."""
    runs = kmers(word_codes(text))
    if not len(runs):
        return []
    sampled = min(sampled, len(runs))
    hashed = _scatter(_scatter(runs + occurrences(runs) * _MIX) * _SEEDS[:, None])
    if sampled < len(runs):
        picked = np.sort(np.argpartition(hashed, sampled, axis=1)[:, :sampled], axis=1)
    else:
        picked = np.tile(np.arange(sampled), (len(_SEEDS), 1))
    values = np.arange(1, len(_SEEDS) + 1, dtype=np.uint64)
    for column in runs[picked].T:
        values = _scatter(values + column)
    return values.view(np.int64).tolist()


@dataclass
class Profile:
    """A text as its words, and its labelled k-mers in ascending order with their places."""

    words: np.ndarray
    kmers: np.ndarray
    places: np.ndarray


def profile(text: str) -> Profile:
    words = word_codes(text)
    runs = kmers(words)
    return Profile(words, *np.unique(_scatter(runs + occurrences(runs) * _MIX), return_index=True))


def longest_rise(places: np.ndarray) -> np.ndarray:
    """Where the longest rising series of ``places`` stands."""
    if (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    lowest, ends, before = [], [], []   # the lowest end of a series of each length, where it is, and what it follows
    for i, place in enumerate(places.tolist()):
        at = bisect_left(lowest, place)
        before.append(ends[at - 1] if at else -1)
        lowest[at:at + 1], ends[at:at + 1] = [place], [i]
    series = [ends[-1]]
    while before[series[-1]] >= 0:
        series.append(before[series[-1]])
    return np.array(series[::-1])


def common_words(left: list[int], right: list[int]) -> int:
    """The length of the longest series of words that stands in both lists in the same order."""
    if not left or not right:
        return 0
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(left)) - 1   # a bit goes where the series gets longer
    for word in right:
        taken = free & places.get(word, 0)
        free = ((free + taken) | (free - taken)) & every
    return len(left) - free.bit_count()


def aligned_words(left: Profile, right: Profile) -> int:
    """How many words of two texts line up: those of the common k-mers inside the band that keep the order of
    both texts, and the common ones of each gap in between. 0 if too few k-mers are common."""
    shared, in_left, in_right = np.intersect1d(left.kmers, right.kmers, assume_unique=True, return_indices=True)
    if len(shared) < SHARED_KMERS * max(len(left.kmers), len(right.kmers)):
        return 0
    x, y = left.places[in_left], right.places[in_right]
    near = np.abs(x - y) <= max(K, BAND * max(len(left.words), len(right.words)))
    order = np.argsort(x[near])
    x, y = x[near][order], y[near][order]
    if not len(x):
        return 0
    kept = longest_rise(y)
    x, y = x[kept], y[kept]
    begins = np.flatnonzero(np.append(True, (np.diff(x) != 1) | (np.diff(y) != 1)))
    lengths = np.diff(np.append(begins, len(x))) + min(K, len(left.words), len(right.words)) - 1
    total = end_x = end_y = 0
    for at_x, at_y, length in [*zip(x[begins].tolist(), y[begins].tolist(), lengths.tolist()),
                               (len(left.words), len(right.words), 0)]:
        total += common_words(left.words[end_x:at_x].tolist(), right.words[end_y:at_y].tolist())
        total += max(0, length - max(0, end_x - at_x, end_y - at_y))   # a piece may begin inside the one before it
        end_x, end_y = max(end_x, at_x + length), max(end_y, at_y + length)
    return total


def similar(left: Profile, right: Profile, similarity: float = SIMILARITY) -> bool:
    """Whether the words that line up are ``similarity`` of all words of the two texts."""
    sizes = len(left.words), len(right.words)
    if min(sizes) < similarity * max(sizes):
        return False
    aligned = aligned_words(left, right)
    return aligned >= similarity * (sum(sizes) - aligned)


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, digests, buckets = [], [], []
        for key, digest, text in zip(*(batch.column(i) for i in range(3))):
            found = sketches(text.as_py())
            keys += [key.as_py()] * len(found)
            digests += [digest.as_py()] * len(found)
            buckets += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(digests, pa.string()), pa.array(buckets, pa.int64())],
            ["key", "digest", "bucket"])


def _verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, Profile] = {}
    for batch in batches:
        kept = []
        for a, b, text_a, text_b in zip(*(batch.column(i) for i in range(4))):
            a, b = a.as_py(), b.as_py()
            if a not in known:  # candidates of one text mostly come together
                known = {a: profile(text_a.as_py())}
            kept.append(similar(known[a], profile(text_b.as_py())))
        yield batch.select([0, 1]).filter(pa.array(kept, pa.bool_()))


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            counts[np.unique(kmers(word_codes(text.as_py())) % np.uint64(CELLS))] += 1
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])


def rarest_kmers(text: str, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The k-mers that a text with ``SIMILARITY`` of its k-mers in common may have as the rarest shared
    one, how many distinct k-mers it can then have at most, and how many this text has.

    If a shared k-mer is the rarest, only the ``left`` k-mers from it on can be shared. Texts of
    n and m k-mers need (n + m) * SIMILARITY / (1 + SIMILARITY) shared ones, which bounds m.
    """
    found = np.unique(kmers(word_codes(text)))
    size = len(found)
    left = size - np.arange(size)
    reach = np.floor(left * (1 + 1 / SIMILARITY) - size + 1e-6).astype(np.int64)
    kept = int((reach >= SIMILARITY * size - 1e-6).sum())
    order = np.lexsort((found, counts[found % np.uint64(CELLS)]))[:kept]
    return found[order].view(np.int64), reach[:kept], size


def _rarest_batches(counts: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rarest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rarest_kmers(text.as_py(), counts) for text in batch.column(2)]
            if not found:
                continue
            runs, reaches, sizes = zip(*found)
            lengths = [len(r) for r in runs]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(runs)), *(pa.array(np.repeat(batch.column(i).to_numpy(), lengths)) for i in (0, 1)),
                 pa.array(np.repeat(np.array(sizes, dtype=np.int64), lengths)), pa.array(np.concatenate(reaches))],
                ["kmer", "key", "class", "size", "reach"])
    return rarest


def bucket_members(texts: DataFrame) -> DataFrame:
    """The texts that share a sketch with another one: bucket, key and the smallest and
    largest key of the bucket, low and high. ``texts`` has key, digest and text; equal texts
    are represented by their smallest key."""
    sketched = stage(texts.where("text IS NOT NULL").select("key", "digest", "text").mapInArrow(
        _sketch_batches, "key long, digest string, bucket long"), "order_sketches")
    members = sketched.groupBy("bucket", "digest").agg(F.min("key").alias("key")).drop("digest")
    ends = members.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    return stage(members.join(ends, "bucket"), "bucket_members")


def _pairs(key: str, other: str) -> list[Column]:
    return [F.least(key, other).alias("a"), F.greatest(key, other).alias("b")]


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs a < b of document keys: every member of a bucket with the bucket's two ends."""
    return (members.select("key", F.explode(F.array("low", "high")).alias("other")).where("key <> other")
            .select(*_pairs("key", "other")).distinct())


def mixed_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of the buckets that hold several classes: bucket, key and class."""
    placed = stage(members.join(classes, "key", "left").select(
        "bucket", "key", F.coalesce("class", "key").alias("class")), "placed_members")
    mixed = stage(placed.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where(
        "least < most").select("bucket"), "mixed_buckets")
    return placed.join(broadcast_if_small(mixed), "bucket")


def pairs_between_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Further pairs a < b in the buckets whose members still belong to several classes.

    Near-duplicates may both be unlike the ends of their bucket. They mostly share a second
    sketch too, so these buckets are also split by every other sketch of their members.
    In the whole bucket and in each part, the ends are now members of different classes, and
    every member is compared with the end that is not of its own class.
    """
    # at most one bucket for each hash function
    open_members = stage(mixed_members(members, classes).groupBy("key", "class").agg(
        F.collect_set("bucket").alias("buckets")), "open_members")
    parts = open_members.select("key", "class", "buckets", F.explode("buckets").alias("bucket")).select(
        "key", "class", "bucket", F.explode(F.filter("buckets", lambda b: b >= F.col("bucket"))).alias("second"))
    member = F.struct("class", "key")
    ends = parts.groupBy("bucket", "second").agg(F.min(member).alias("low"), F.max(member).alias("high")).where(
        "low.class < high.class")
    return (parts.join(ends, ["bucket", "second"])
            .select("key", F.explode(F.filter(F.array("low", "high"), lambda end: end["class"] != F.col("class"))).alias("end"))
            .select(*_pairs("key", "end.key")).distinct())


def pairs_by_rare_kmers(bodies: DataFrame, members: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs a < b of different classes with ``SIMILARITY`` of their k-mers in common, among the members
    of the buckets that hold several classes.

    Two such texts share one of their rarest k-mers. A shorter text is looked up by fewer of
    them than a longer one, so the k-mers of a template bring its texts together only
    where they make up most of the text. Classes are matched first, then their members,
    so a large class is never compared with itself.
    """
    texts = stage(bodies.join(mixed_members(members, classes).select("key", "class").distinct(), "key").select(
        "key", "class", "text"), "mixed_texts")
    counted = texts.select("text").mapInArrow(_count_batches, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).where("n > 1").toArrow()
    counts = np.ones(CELLS, dtype=np.int32)
    counts[counted["cell"].to_numpy()] = np.minimum(counted["n"].to_numpy(), np.iinfo(np.int32).max)
    longer = stage(texts.mapInArrow(
        _rarest_batches(counts), "kmer long, key long, class long, size long, reach long"), "rarest_kmers")
    shorter = longer.where("reach >= size")
    met = stage(
        shorter.groupBy("kmer", "class").agg(F.min("size").alias("least"), F.max("reach").alias("most")).join(
            longer.groupBy("kmer", F.col("class").alias("other")).agg(
                F.min("size").alias("shortest"), F.max("size").alias("longest"), F.max("reach").alias("furthest")), "kmer")
        .where("class <> other AND least <= longest AND shortest <= most AND least <= furthest")
        .select("kmer", "class", "other"), "classes_met")
    left = shorter.join(broadcast_if_small(met), ["kmer", "class"]).select(
        "kmer", "other", F.col("key").alias("short_key"), F.col("size").alias("short_size"), F.col("reach").alias("short_reach"))
    right = longer.withColumnRenamed("class", "other").join(
        broadcast_if_small(met.select("kmer", "other").distinct()), ["kmer", "other"], "left_semi")
    return (left.join(right, ["kmer", "other"])
            .where("short_size <= size AND size <= short_reach AND short_size <= reach")
            .select(*_pairs("short_key", "key")).distinct())


def verified_links(bodies: DataFrame, pairs: DataFrame) -> DataFrame:
    """The candidate pairs whose texts really are near-duplicates. ``bodies`` has key and text."""
    left = bodies.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    right = bodies.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return stage(pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _verify_batches, "a long, b long"), "near_duplicate_links")


def joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after further links a, b, some of whose keys may have had no class. Only the classes that the new
    links touch are connected anew."""
    ends = [classes.select(F.col("key").alias(end), F.col("class").alias(f"class_{end}")) for end in ("a", "b")]
    between = links.join(ends[0], "a", "left").join(ends[1], "b", "left").select(
        F.coalesce("class_a", "a").alias("a"), F.coalesce("class_b", "b").alias("b")).where("a <> b")
    fresh = links.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(classes, "key", "left_anti")
    merged = connected_classes(between).select(F.col("key").alias("class"), F.col("class").alias("joined"))
    return stage(classes.union(fresh.select("key", F.col("key").alias("class"))).join(merged, "class", "left").select(
        "key", F.coalesce("joined", "class").alias("class")), "near_classes")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every row of ``docs``: doc_id, key and class_id, the smallest key among
    its near-duplicates. Keys are ``document_key``.

    Equal texts share a class, empty ones too. A NULL text is a duplicate of nothing. Texts
    of fewer than three words have duplicates only with the same words.
    """
    texts = docs.select("doc_id", document_key().alias("key"), F.md5(F.col("text").cast("binary")).alias("digest"), "text")
    members = bucket_members(texts)
    bodies = stage(texts.select("key", "text").join(broadcast_if_small(members.select("key").distinct()), "key", "left_semi")
                   .dropDuplicates(["key"]), "candidate_texts")
    tried = stage(candidate_pairs(members), "near_candidates")
    classes = connected_classes(verified_links(bodies, tried))
    further = verified_links(bodies, stage(
        pairs_between_classes(members, classes).join(tried, ["a", "b"], "left_anti"), "further_candidates"))
    if not further.isEmpty():
        classes = joined_classes(classes, further)
    last = verified_links(bodies, stage(pairs_by_rare_kmers(bodies, members, classes), "last_candidates"))
    if not last.isEmpty():
        classes = joined_classes(classes, last)
    narrow = stage(texts.drop("text"), "text_digests")
    copies = stage(narrow.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated_texts")
    placed = narrow.join(copies, "digest", "left").withColumn("first", F.coalesce("first", "key"))
    return placed.join(classes.withColumnRenamed("key", "first"), "first", "left").select(
        "doc_id", "key", F.coalesce("class", "first").alias("class_id"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its class of near-duplicates and whether it represents it."""
    return duplicate_classes(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", (F.col("key") == F.col("class_id")).alias("kept"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every class of near-duplicates, with its own columns."""
    kept = duplicate_classes(docs).where("key = class_id").select("key")
    return (docs.select(*DOCUMENT_COLUMNS, document_key().alias("key")).join(kept, "key", "left_semi")
            .dropDuplicates(["key"]).select(*DOCUMENT_COLUMNS))
