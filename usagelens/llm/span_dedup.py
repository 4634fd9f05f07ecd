"""Remove passages that other documents already hold, by sliding sentence spans.

Every run of a few consecutive sentences is hashed. Runs with an equal hash anywhere in the
corpus are copies of each other: the first document that holds one, by document key, keeps
it, and its sentences go from all others. Overlapping runs together cover a long repeated
passage. What a document only repeats within itself stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import ceil
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from usagelens.llm.corpus import broadcast_if_small, document_key, read_corpus_table
from usagelens.workspace import stage

SPAN = 2
#: Fewer sentences make a run too if they hold this many words.
LONG_WORDS = 30
#: Shorter runs recur by chance; short sentences are joined until they hold this many words.
LEAST_WORDS = 20
#: Text with more words than this between two end marks is cut into parts that count as sentences. A part ends
#: after certain words, about one in ``PART_WORDS``, so that equal passages are cut alike, or else when it is full.
UNMARKED_WORDS, PART_WORDS, FULL_PART = 50, 8, 20
#: In scripts written without spaces, so many characters count as a word.
WORD_CHARACTERS = 1.5
_ENDS = r".!?\n。！？｡។៕။།"
_WORDS = re.compile(r"\s*\S{1,40}\s*|\s+")   # a longer word is several
_SENTENCE = re.compile(rf"[^{_ENDS}]*[{_ENDS}]+\s*|[^{_ENDS}]+")
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese, with their punctuation.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff]")


def _parts(sentence: str) -> Iterator[str]:
    part: list[str] = []
    for word in _WORDS.findall(sentence):
        part.append(word)
        if len(part) == FULL_PART or crc32(word.strip().lower().encode("utf-8", "surrogatepass")) % PART_WORDS == 0:
            yield "".join(part)
            part = []
    if part:
        yield "".join(part)


def sentences(text: str) -> list[str]:
    """The sentences of a text with what separates them: joined, they are the text again."""
    found = _SENTENCE.findall(text)
    if max(map(len, found), default=0) <= 2 * UNMARKED_WORDS:   # too short for so many words
        return found
    return [part for s in found for part in (_parts(s) if word_count(s) > UNMARKED_WORDS else (s,))]


def word_count(sentence: str) -> int:
    """The words of a sentence, where spaces part them, or else as many as its characters make."""
    if sentence.isascii():
        return len(sentence.split())
    spaced, characters = _UNSPACED.subn(" ", sentence)
    return len(spaced.split()) + ceil(characters / WORD_CHARACTERS)


def sentence_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """Every run that can be removed: its hash, first sentence and length.

    Case and white space do not count. A run has ``SPAN`` sentences, fewer if these
    already hold ``LONG_WORDS`` words, and more until it holds ``LEAST_WORDS`` words.
    """
    plain = [s.lower() for s in sentences(text)]
    sizes = [word_count(s) for s in plain]
    joined = [" ".join(s.split()) for s in plain]
    for start in range(len(plain)):
        words = 0
        for length in range(1, len(plain) - start + 1):
            words += sizes[start + length - 1]
            if words >= LONG_WORDS or (length >= SPAN and words >= LEAST_WORDS):
                run = xxh3_64_intdigest(" ".join(joined[start:start + length]).encode("utf-8", "surrogatepass"))
                yield run - (1 << 63), start, length
                break


def _run_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(run, key, start, length) for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                 for run, start, length in sentence_runs(text.as_py())]
        runs, keys, starts, lengths = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(runs, pa.int64()), pa.array(keys, pa.int64()), pa.array(starts, pa.int32()),
             pa.array(lengths, pa.int32())], ["run", "key", "start", "length"])


def repeated_sentences(runs: DataFrame) -> DataFrame:
    """key and the places (from 0) of its sentences covered by a run that an earlier document holds."""
    shared = stage(runs.groupBy("run").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                   .where("first < last").select("run", "first"), "shared_runs")
    # written first, so that the join can split the rows of a run that very many documents share
    later = runs.join(broadcast_if_small(shared), "run").where("key <> first")
    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    return later.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set(covered))).alias("covered"))


def _cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last two columns, the text and its covered sentences, by the text that is
    left and the number of sentences before and removed."""
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, covered in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
            text, covered = text.as_py(), set(covered.as_py() or ())
            parts = sentences(text or "")
            texts.append("".join(s for i, s in enumerate(parts) if i not in covered) if covered else text)
            totals.append(len(parts))
            removed.append(len(covered))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
             pa.array(removed, pa.int64())], [*batch.schema.names[:-2], "text", "n_sentences", "n_removed"])


def remove_repeated_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, the text left after removing repeated passages,
    n_sentences and n_removed.

    Rows with the same document key and text count as one document and are treated alike.
    NULL texts stay NULL with 0 sentences; a text that is wholly repeated becomes empty.
    """
    keyed = docs.select(*keep, document_key().alias("_key"), F.col("text").alias("_text"))
    runs = stage(keyed.where("_text IS NOT NULL").select("_key", "_text").mapInArrow(
        _run_batches, "run long, key long, start int, length int"), "sentence_runs")
    covered = repeated_sentences(runs).select(F.col("key").alias("_key"), "covered")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return keyed.join(covered, "_key", "left").select(*keep, "_text", "covered").mapInArrow(
        _cut_batches, f"{kept}, text string, n_sentences long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that stand in an earlier document."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"), ["doc_id"])
