"""Importance resampling, spelling variants and fingerprints against plain versions of the same rules."""
import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from documents import corpus, prose

from usagelens.llm import fingerprints, spelling, target_resampling
from usagelens.llm.corpus import numbered
from usagelens.llm.word_bytes import span_crcs, words_of

# made up: forms of words and texts that are easy to get wrong
ODD_TEXTS = [None, "", "...", "a", "A b  É É", "x" * 5000 + " yy", "Hello,World! hello", "世界" * 300, " lead", "trail "]


def plain_words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_word_checksums_equal_those_of_single_words():
    rng = random.Random(1)
    texts = ["skipped", *ODD_TEXTS, *("".join(rng.choice("ab \nÉß.Z") for _ in range(rng.randint(0, 300))) for _ in range(500))]
    column = pa.array(texts).slice(1)
    for length in (1, 2, 3):
        found = []
        for words in words_of(column):
            crcs, edges = words.run_crcs(length)
            found += [crcs[a:b].tolist() for a, b in zip(edges[:-1], edges[1:])]
        expected = [[crc32(" ".join(w[i:i + length]).encode()) for i in range(len(w) - length + 1)]
                    for w in map(plain_words, texts[1:])]
        assert found == expected
    assert list(words_of(pa.array([], pa.string()))) == []


def test_long_spans_are_folded():
    data = np.frombuffer(random.Random(2).randbytes(300_000), dtype=np.uint8)
    spans = [(0, 300_000), (5, 6), (7, 71), (7, 72), (100, 100_007)]
    assert span_crcs(data, *map(np.array, zip(*spans))).tolist() == [crc32(data[a:b].tobytes()) for a, b in spans]


def expected_draw(docs, target, percent, least_words, buckets):
    features = [[crc32(w.encode()) % buckets for w in plain_words(text)] for _, text in docs]
    corpus_counts = Counter(b for found in features for b in found)
    target_counts = Counter(crc32(w.encode()) % buckets for text in target for w in plain_words(text))
    everything, wanted = corpus_counts.total() + buckets, target_counts.total() + buckets
    gains = [math.floor(1000 * math.log((target_counts[b] + 1) * everything / ((corpus_counts[b] + 1) * wanted)))
             for b in range(buckets)]
    rows = []
    for (doc_id, _), found in zip(docs, features):
        drawn = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))
        weight = sum(gains[b] for b in found)
        rows.append([doc_id, len(found), weight, weight + noise, None])
    eligible = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(eligible[:len(eligible) * percent // 100]):
        row[4] = place + 1
    return sorted(map(tuple, rows))


def test_resampling_equals_plain_rule_and_prefers_the_target(spark):
    wanted = "the quick answer to this question is found in chapter nine"
    docs = [(i, prose(i, 30)) for i in range(150)] + [(1000 + i, f"{wanted} {prose(i, 10)}") for i in range(20)]
    docs += [(2000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(3000 + i, prose(1, 30)) for i in range(40)]
    target = [*[wanted] * 50, None, ""]
    benchmark = spark.createDataFrame([(str(i), t) for i, t in enumerate(target)], "item_id string, text string")
    found = target_resampling.resample(corpus(spark, docs), benchmark, percent=10, least_words=20, buckets=500)
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == expected_draw(docs, target, 10, 20, 500)
    drawn = [r[0] for r in rows if r[4]]
    assert len(drawn) == 21 and sum(1000 <= d < 1020 for d in drawn) >= 18


def test_resampling_odd_tables(spark):
    empty = corpus(spark, [(1, "x")]).where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert target_resampling.resample(empty, benchmark).collect() == []
    twice = target_resampling.resample(corpus(spark, [(None, prose(1)), (5, prose(1)), (5, prose(1))]), benchmark, percent=100)
    assert sorted(r["rank"] for r in twice.collect()) == [1, 2, 3]
    longer = target_resampling.resample(corpus(spark, [(1, "one two three")]), benchmark, longest=2).first()
    assert longer["n_features"] == 5


def test_rows_are_numbered_in_order(spark):
    rows = [(i % 7, i) for i in range(500)]
    table = spark.createDataFrame(rows, "a long, b long").repartition(5)
    found = numbered(table, table["a"].desc(), table["b"].asc()).collect()
    assert {(r["a"], r["b"]): r["place"] for r in found} == {
        row: place + 1 for place, row in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_forms_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 3)   # so that blocks are split
    rng, counts = random.Random(3), Counter()
    for _ in range(60):
        word = "".join(rng.choice("abcéÿ") for _ in range(rng.randint(5, 8)))
        counts[word] += rng.randint(3, 40)
        for _ in range(6):
            at = rng.randrange(len(word) + 1)
            counts[word[:at] + rng.choice(["", "a", "é"]) + word[at + rng.randint(0, 1):]] += rng.randint(1, 9)
    counts.update({"listen": 9, "silent": 9, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "z" * 3000: 3, "z" * 3001: 6})
    texts = [(i, f"{word}, {word.replace('a', 'A')} 12") for i, word in enumerate(w for w, n in counts.items() for _ in range(n))]
    words = spelling.text_words(corpus(spark, [*texts, (-1, None), (-2, "")]))
    known = {w: 2 * n for w, n in counts.items() if len(w) >= 5 and 2 * n >= 3}
    near = {w: [o for o in known if one_edit(w, o)] for w in known}
    form = {}
    for word, n in known.items():
        best = min(near[word], key=lambda o: (-known[o], o), default=None)
        form[word] = best if best and known[best] >= 2 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert {tuple(r) for r in spelling.spelling_forms(words).collect()} == {
        (w, form[w], root(w), n, len(near[w]), known.get(form[w])) for w, n in known.items()}
    assert root("aaaaa") == "aaaaaaa" and form["listen"] != "silent"


def test_spelling_without_words(spark):
    assert spelling.spelling_forms(spelling.text_words(corpus(spark, [(1, None), (2, "a bc")]))).collect() == []


def shingles(text):
    words = plain_words(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_shared_shingles(spark):
    pairs = []
    for i in range(60):
        text, other = prose(i, 300), prose(1000 + i, 300)
        cut = len(text) * (i % 6) // 5
        pairs.append((i, text, text[:cut] + other[cut:]))
    # made up: texts without words, of a few words, and equal but for case and marks
    pairs += [(100, None, ""), (101, "...", "one"), (102, "one two", "ONE, two!"), (103, "one two", "two one"), (104, "x" * 200_000, "x" * 200_000)]
    table = spark.createDataFrame(pairs, "doc_id long, text string, other string")
    found = {r["doc_id"]: r for r in fingerprints.add_fingerprints(
        table, ["doc_id"], {"left": "text", "right": "other"}, {"near": ("left", "right")}).collect()}
    for doc_id, text, other in pairs[:60]:
        a, b = shingles(text), shingles(other)
        assert abs(found[doc_id]["near"] - len(a & b) / len(a | b)) < 0.12
        assert len(found[doc_id]["left"]) == fingerprints.BINS * fingerprints.BITS // 4
    assert [round(found[i]["near"], 1) for i in (100, 101, 102, 103, 104)] == [1, 0, 1, 0, 1]
    assert found[102]["left"] == found[102]["right"] == found[103]["left"] and found[100]["left"] == ""
    assert fingerprints.add_fingerprints(table.where("false"), ["doc_id"], {"left": "text"}).collect() == []
