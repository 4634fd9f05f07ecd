"""Score texts for toxicity with a weighted finite-state pattern grammar.

1. The lexicon turns the words of a clause that could hold an insult or a threat into symbols. Insults are learned
   from labelled documents as word stems with a weight, so the grammar follows a corpus in any language; the
   closed word classes are listed below.
2. Small transducers read the symbols one after another. Each has a scope: after a word that opens it, the next few
   words are rewritten, so a negation denies the insult that follows, and a target makes it a directed one. They are
   composed into one transducer, which reads a clause once.
3. Every symbol it writes has a weight. The sum over a whole text gives its probability, as fitted to the labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table

THRESHOLD = 0.3
#: At most so many labelled documents are used to learn the insults and the weights.
TRAINING_ROWS = 8000
FOLDS, HELD_OUT_FOLD = 4, 2
#: Insult stems have this many letters; a stem of a whole word ends in "$".
STEM_LETTERS = range(3, 9)
MAX_STEMS = 500
#: An insult stands in at least this share of the toxic documents, and this many times as
#: often there as in clean ones.
SPREAD, CONTRAST = 0.02, 25
#: Clean documents that every insult is taken to have been in besides those seen, so that rare ones weigh less.
DOUBT = 8

#: Closed word classes in English, German, French and Spanish, by symbol.
WORD_CLASSES = {
    "H": "kill hurt destroy beat burn stab shoot töten verletzen schlagen tuer blesser frapper matar herir golpear",
    "M": "will shall gonna must werde werden wirst vais allons voy vamos",
    "T": "you your yours u dich dir du euch ihr tu toi vous te ti vosotros usted him her them",
    "N": "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás",
    "B": "but however aber sondern mais pero sino",
    "R": "said says say claimed wrote called quote quoted sagte sagt schrieb nannte dit disait écrit dijo dice escribió llamó",
}
_SYMBOLS = {word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()}
#: What the grammar makes of a word, by symbol, and how much it counts. "I" is an insult that nothing else touches.
WEIGHTS = {"I": 1.0, "D": 1.3, "U": 0.3, "Q": 0.4, "J": 0.1, "X": 1.5}
KINDS = {"I": "plain insult", "D": "insult after its target", "U": "target after an insult", "Q": "reported insult",
         "J": "denied insult", "X": "threat"}
_ALPHABET = sorted({*WORD_CLASSES, *WEIGHTS, "K", "o"})   # "K" is intended harm, "o" any other word
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.,;:!?\n]")


#: For each state and symbol read, the next state and the symbol written. The first state is 0.
Transducer = dict[tuple[int, str], tuple[int, str]]


def scope(opener: str, rewritten: dict[str, str], reach: int, closers: str = "") -> Transducer:
    """After ``opener``, symbols are rewritten for ``reach`` words or until a closer. The state is the number of
    words left."""
    arcs = {}
    for left in range(reach + 1):
        for symbol in _ALPHABET:
            following = reach if symbol == opener else 0 if symbol in closers else max(left - 1, 0)
            arcs[left, symbol] = following, rewritten.get(symbol, symbol) if left else symbol
    return arcs


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that writes what ``second`` makes of the output of ``first``."""
    numbers, waiting, arcs = {(0, 0): 0}, [(0, 0)], {}
    while waiting:
        pair = waiting.pop()
        for symbol in _ALPHABET:
            one, between = first[pair[0], symbol]
            two, written = second[pair[1], between]
            if (one, two) not in numbers:
                numbers[one, two] = len(numbers)
                waiting.append((one, two))
            arcs[numbers[pair], symbol] = numbers[one, two], written
    return arcs


@cache
def grammar() -> Transducer:
    """Denial, reported speech, intent, threat, target before and target after an insult."""
    return reduce(compose, [
        scope("N", {"I": "J", "H": "o"}, 3, "B"), scope("R", {"I": "Q", "H": "o"}, 5, "B"), scope("M", {"H": "K"}, 3),
        scope("K", {"T": "X"}, 3), scope("T", {"I": "D"}, 4, "B"), scope("I", {"T": "U"}, 2, "B")])


@dataclass
class ToxicityModel:
    """Learned insult stems with their weights, and the slope and constant that turn a text's sum into a probability."""

    stems: dict[str, float] = field(default_factory=dict)
    slope: float = 3.0
    constant: float = -6.0

    def scanner(self) -> re.Pattern:
        """Finds the words that start a clause analysis: insults and harm verbs."""
        parts = [re.escape(s[:-1]) + r"\b" if s.endswith("$") else re.escape(s) for s in self.stems]
        harm = [re.escape(w) + r"\b" for w in WORD_CLASSES["H"].split()]
        return re.compile(r"\b(?:" + "|".join(sorted(parts + harm)) + ")")

    def insult(self, word: str) -> float:
        """The weight of a word as an insult, 0 if it is none."""
        return self.stems.get(word + "$") or next((self.stems[word[:n]] for n in STEM_LETTERS if word[:n] in self.stems), 0.0)


def clauses(text: str, scanner: re.Pattern) -> Iterator[str]:
    """Every clause of ``text`` that holds an insult or a harm verb, in lower case."""
    text, done = text.lower(), 0
    for hit in scanner.finditer(text):
        if hit.start() < done:
            continue
        before = text[max(done, hit.start() - 200):hit.start()]
        begin = hit.start() - len(_CLAUSE_END.split(before)[-1])
        end = _CLAUSE_END.search(text, hit.end())
        done = end.start() if end else len(text)
        yield text[begin:done]


def matches(clause: str, model: ToxicityModel) -> Iterator[tuple[str, float]]:
    """The symbols that the grammar writes for a clause and that count, each with its weight."""
    state, arcs = 0, grammar()
    for word in _WORD.findall(clause):
        insult = 0.0 if word in _SYMBOLS else model.insult(word)
        state, written = arcs[state, _SYMBOLS.get(word) or ("I" if insult else "o")]
        if written in WEIGHTS:
            yield written, WEIGHTS[written] * (insult or 1.0)


def toxic_weight(text: str, model: ToxicityModel, scanner: re.Pattern) -> float:
    """The sum of all matches in a whole text."""
    return sum(weight for clause in clauses(text, scanner) for _, weight in matches(clause, model))


def _probabilities(sums: np.ndarray, slope: float, constant: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.log1p(sums) * slope + constant, -30, 30)))


def _stems(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w[:n] for w in words for n in STEM_LETTERS if len(w) > n} | {w + "$" for w in words}


def _count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[int(toxic > 0)].update(_stems(text))
        stems = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([
            pa.array(stems, pa.string()), pa.array([seen[1][s] for s in stems], pa.int64()),
            pa.array([seen[0][s] for s in stems], pa.int64())], ["stem", "toxic", "clean"])


def choose_stems(counts: DataFrame, toxic_rows: int, clean_rows: int) -> dict[str, float]:
    """Stems that stand in toxic documents nearly only, the most widespread first, each as
    long as it can be without losing documents. No stem starts another. A stem's weight is the logarithm of
    how many times as often toxic documents have it, 1 for ``CONTRAST``."""
    needed = max(4, SPREAD * toxic_rows)
    rate = F.col("toxic") / toxic_rows
    found = (counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= needed) & (rate >= CONTRAST * F.col("clean") / max(clean_rows, 1)))
             .orderBy(F.desc("toxic"), F.desc(F.length("stem")), "stem").limit(20 * MAX_STEMS).collect())
    spread, chosen = {row["stem"]: row["toxic"] for row in found}, []
    clean = {row["stem"]: row["clean"] for row in found}
    for stem in spread:
        if len(chosen) < MAX_STEMS and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            longer = [s for s in spread if s.startswith(stem) and spread[s] >= 0.95 * spread[stem]]
            chosen.append(max(longer, key=len))
    often = {s: spread[s] / toxic_rows * max(clean_rows, 1) / (clean[s] + DOUBT) for s in chosen}
    return {s: max(0.1, log(times) / log(CONTRAST)) for s, times in often.items() if times > 1}


def _weigh_examples(model: ToxicityModel) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = model.scanner()
        for batch in batches:
            sums = [toxic_weight(t, model, scanner) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.float64())], ["toxic", "weight"])
    return run


def fit_probability(sums: np.ndarray, toxic: np.ndarray, rounds: int = 50, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and constant of a logistic regression on the logarithm of the sums, by Newton's method."""
    x = np.column_stack([np.log1p(sums), np.ones(len(sums))])
    w, penalty = np.zeros(2), np.diag([ridge, 1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + penalty, x.T @ (toxic - p) - penalty @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into the held-out fold, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents outside the held-out fold, picked by
    hash. Without toxic examples the model has no insults and scores near zero."""
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                          & ~in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD))
    picked = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    # near-copies of one toxic text would make its harmless words look like insults
    words = F.array_distinct(F.transform(F.split("text", r"\s+"), lambda word: F.xxhash64(word)))
    sample = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .select(F.col("toxic").cast("long").alias("toxic"), "text", F.slice(F.array_sort(words), 1, 8).alias("few"))
              .dropDuplicates(["toxic", "few"]).select("toxic", "text").persist())
    toxic_rows = sample.where("toxic > 0").count()
    if not toxic_rows:
        sample.unpersist()
        return ToxicityModel()
    model = ToxicityModel(choose_stems(
        sample.mapInArrow(_count_stems, "stem string, toxic long, clean long"),
        toxic_rows, sample.count() - toxic_rows))
    examples = sample.mapInArrow(_weigh_examples(model), "toxic long, weight double").collect()
    sample.unpersist()
    model.slope, model.constant = fit_probability(np.array([e["weight"] for e in examples]),
                                                  np.array([e["toxic"] > 0 for e in examples], dtype=float))
    return model


def _score(model: ToxicityModel) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = model.scanner()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            sums = np.array([toxic_weight(t.as_py() or "", model, scanner) for t in texts], dtype=float)
            scores = _probabilities(sums, model.slope, model.constant)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:-1], "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row and ``score``, the probability that its whole text is
    toxic. NULL and empty texts score as texts without insults."""
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(
        _score(model), f"{schema}, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score and decision; held-out ones were not learned from."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def harmless_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose score stays below the threshold."""
    return score_toxicity(docs, model, DOCUMENT_COLUMNS).where(F.col("score") < THRESHOLD).drop("score")
