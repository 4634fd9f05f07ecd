"""Near-duplicates, repeated spans, benchmark passages, toxicity and language."""
import hashlib
import random
import re

import numpy as np
from documents import corpus, prose

from usagelens.llm import decontamination, language_id, order_minhash, span_dedup, toxicity


def rows(df, *columns):
    return {r[columns[0]]: tuple(r[c] for c in columns[1:]) for r in df.select(*columns).collect()}


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    docs = [(1, base), (2, near), (3, base), (4, prose(2, 200)), (5, None), (6, None), (7, ""), (8, ""),
            (9, "two words"), (10, "two words"), (11, "Two, words!"), (None, base)]
    found = rows(order_minhash.duplicate_classes(corpus(spark, docs)), "doc_id", "class_id")
    assert found[1] == found[2] == found[3] == found[None] and found[1][0] < 0   # the row without id is smallest
    assert found[4] == (4,) and found[5] == (5,) and found[6] == (6,)
    assert found[7] == found[8] == (7,)
    assert found[9] == found[10] == found[11] == (9,)


def words_in_line(a, b):
    """The longest common subsequence of two lists of words, one row of the table at a time."""
    row = np.zeros(len(b) + 1, dtype=int)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == word)))
    return row[-1]


def alike(a, b):
    a, b = np.array(a.split()), np.array(b.split())
    aligned = words_in_line(a, b)
    return aligned >= 0.8 * (len(a) + len(b) - aligned)


def test_classes_equal_those_of_comparing_all_pairs(spark):
    rng, docs = random.Random(11), {}
    shared = prose(99, 60)   # in every text, so that unlike texts share sketches
    for family in range(5):
        words = (shared + " " + prose(family, 140)).split()
        for _ in range(16):
            for at in rng.sample(range(60, 200), 3):   # each text changes the one before it
                words[at] = f"new{rng.random()}"
            docs[len(docs)] = " ".join(words)
    classes = {i: i for i in docs}
    for a in docs:
        for b in range(a):
            if classes[a] != classes[b] and alike(docs[a], docs[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = {i: low if c == high else c for i, c in classes.items()}
    found = rows(order_minhash.duplicate_classes(corpus(spark, docs.items())), "doc_id", "class_id")
    assert {i: c for i, (c,) in found.items()} == classes
    assert 5 <= len(set(classes.values())) < len(docs)


def test_texts_with_scattered_changes_are_found(spark):
    rng, docs = random.Random(8), {}
    for i in range(150):   # made up: one word in eleven changed, dropped or added
        words = prose(i, 220).split()
        docs[i] = " ".join(words)
        for at in rng.sample(range(220), 18):
            words[at] = rng.choice(["changed", "", f"{words[at]} added"])
        docs[1000 + i] = " ".join(words)
    found = rows(order_minhash.duplicate_classes(corpus(spark, docs.items())), "doc_id", "class_id")
    together = [found[i] == found[1000 + i] for i in range(150)]
    assert all(alike(docs[i], docs[1000 + i]) for i in range(150)) and sum(together) >= 147
    assert len(set(found.values())) >= 150


def test_near_duplicates_among_texts_of_one_template_are_found(spark):
    # made up: pairs at similarity 0.83, all other texts of the template at 0.74
    template, docs = " ".join(f"form{i}" for i in range(174)), []
    for pair in range(400):
        shared = " ".join(f"pair{pair}x{i}" for i in range(12))
        docs += [(n, f"{template} {shared} " + " ".join(f"own{n}x{i}" for i in range(18))) for n in (pair, 1000 + pair)]
    found = rows(order_minhash.duplicate_classes(corpus(spark, docs)), "doc_id", "class_id")
    assert found == {n: (n % 1000,) for n, _ in docs}


def test_mixed_buckets_are_compared_across_classes(spark):
    members = spark.createDataFrame([(7, k, 1, 5) for k in (1, 2, 3, 4, 5)] + [(8, k, 2, 4) for k in (2, 4)]
                                    + [(9, 1, 1, 6), (9, 6, 1, 6)], "bucket long, key long, low long, high long")
    classes = spark.createDataFrame([(1, 1), (6, 1), (2, 2), (3, 2)], "key long, class long")
    found = {tuple(r) for r in order_minhash.pairs_between_classes(members, classes).collect()}
    assert (2, 4) in found                                # missed by the ends 1 and 5
    assert not found & {(1, 6), (2, 3)}                   # already of one class


def test_one_document_of_each_class_stays(spark):
    base = prose(3, 200)
    kept = order_minhash.one_of_each(corpus(spark, [(1, base), (1, base), (2, base + " more"), (3, prose(4))]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert order_minhash.one_of_each(corpus(spark, [])).count() == 0


def test_long_chains_of_links_meet_in_one_class(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "a long, b long")
    assert {r["class"] for r in order_minhash.connected_classes(chain).collect()} == {1}


def test_reordered_text_is_no_near_duplicate():
    words = prose(5, 300).split()
    moved = " ".join(words[150:] + words[:150])
    a, b = (order_minhash.profile(t) for t in (" ".join(words), moved))
    assert order_minhash.similar(a, a) and not order_minhash.similar(a, b)


def test_later_copies_of_a_passage_are_removed(spark):
    passage = "One fine morning we all went out. The sun was up and warm. Nobody said a word to us. We came home late."
    docs = [(1, f"Own start here. {passage} Own end."), (2, f"Another start.\n{passage}\nAnother end."),
            (3, passage), (4, None), (5, ""), (6, "Er. Er. Er. Er.")]
    found = rows(span_dedup.remove_repeated_spans(corpus(spark, docs), ["doc_id"]), "doc_id", "text", "n_removed")
    assert found[1] == (docs[0][1], 0)
    assert found[2] == ("Another start.\nAnother end.", 4)
    assert found[3] == ("", 4)
    assert found[4] == (None, 0) and found[5] == ("", 0) and found[6] == (docs[5][1], 0)


def test_repeated_short_lines_and_texts_without_spaces_are_removed(spark):
    lines = "".join(f"item {i}\n" for i in range(20))
    shouts = "TO!! STRE!! ENER!! " * 2 + "".join(f"GO{i}!! " for i in range(20))
    chinese = "今天早上我们一起出门了。太阳很暖和！没有人跟我们说话。我们很晚才回到家里。"
    docs = [(1, lines), (2, "Own heading\n" + lines), (3, shouts), (4, shouts), (5, chinese), (6, "另外一句话。" + chinese)]
    found = rows(span_dedup.remove_repeated_spans(corpus(spark, docs), ["doc_id"]), "doc_id", "text")
    assert found[1] == (lines,) and found[2] == ("Own heading\n",)
    assert found[3][0].startswith("TO!! STRE!! ENER!! ") and found[4] == ("",)
    assert found[5] == (chinese,) and found[6] == ("另外一句话。",)


def test_removed_sentences_equal_those_of_comparing_all_documents(spark):
    rng, docs = random.Random(4), []
    shared = [prose(i, 60) for i in range(4)]
    for i in range(60):
        own = prose(100 + i, 60)
        docs.append((i, f"{own} {rng.choice(shared)} {own if i % 9 == 0 else ''} {rng.choice(shared)}"))
    docs += [(100 + i, "Of " * 60 + "the " * (30 + i)) for i in range(3)]   # made up: repeated words without marks
    holders = {}
    for doc_id, text in docs:
        for run, _, _ in span_dedup.sentence_runs(text):
            holders.setdefault(run, doc_id)
    expected = {}
    for doc_id, text in docs:
        gone = {start + i for run, start, length in span_dedup.sentence_runs(text) if holders[run] != doc_id for i in range(length)}
        expected[doc_id] = ("".join(s for i, s in enumerate(span_dedup.sentences(text)) if i not in gone), len(gone))
    found = rows(span_dedup.remove_repeated_spans(corpus(spark, docs), ["doc_id"]), "doc_id", "text", "n_removed")
    assert found == expected
    assert found[0] == (docs[0][1], 0)   # what a document repeats within itself stays
    assert found[101][1] > 0 and "".join(span_dedup.sentences(docs[-1][1])) == docs[-1][1]
    assert rows(span_dedup.remove_repeated_spans(corpus(spark, docs).where("false"), ["doc_id"]), "doc_id") == {}


def test_benchmark_passages_match_word_for_word(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu"
    bench = spark.createDataFrame([(7, item), (7, item), (8, "tiny item"), (9, None), (10, "...")], "item_id long, text string")
    words = item.split()
    docs = [(1, f"x {item.upper()} y"), (2, " ".join(words[1:11])), (3, " ".join(words[:9])), (4, "a Tiny, item!"),
            (5, None), (6, ""), (7, " ".join(reversed(words)))]
    found = {(r.key, r.item_id, r.first, r.last) for r in
             decontamination.benchmark_matches(corpus(spark, docs), bench).where("kind = 'phrase'").collect()}
    places = {}
    for key, item_id, first, last in found:
        places.setdefault((key, item_id), set()).update(range(first, last + 1))
    assert places == {(1, 7): set(range(2, 14)), (2, 7): set(range(1, 11)), (4, 8): {2, 3}}
    near = decontamination.benchmark_matches(corpus(spark, docs), bench, near_words=8).where("kind = 'near'")
    assert 7 in {r.key for r in near.collect()}
    clean = decontamination.clean_documents(corpus(spark, docs), bench)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 5, 6, 7]


def written(spark, folder, docs, bench):
    corpus(spark, docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_contamination_equals_that_of_comparing_all_windows(spark, scratch):
    rng = random.Random(6)
    bench = [(i, " ".join(rng.choices("abcdefgh", k=rng.choice([1, 4, 9, 10, 11, 25])))) for i in range(30)]
    bench += [bench[0], (50, None), (51, "--")]
    docs = [(i, " ".join(rng.choices("abcdefgh", k=rng.randint(0, 30))) + " X, " + rng.choice(bench[:30])[1].upper())
            for i in range(80)] + [(100, None), (101, ""), (102, "a " * 5000 + bench[5][1])]
    expected = {}
    for doc_id, text in docs:
        words, hit, items = re.findall("[a-z]+", (text or "").lower()), set(), set()
        for item_id, item in bench:
            item = re.findall("[a-z]+", item or "")
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    items.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc_id] = (len(words), len(hit), len(items), digest, bool(hit))
    report = decontamination.contamination_report(spark, written(spark, scratch, docs, bench))
    assert rows(report, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_reworded_passages_are_found_by_proximity(spark, scratch):
    words = [f"term{i}" for i in range(24)]
    reworded = [f"other{i}" if i in (4, 11, 18) else w for i, w in enumerate(words)]   # no ten words in a row stay
    docs = [(1, " ".join(reworded)), (2, " ".join(words)), (3, " ".join(words[:9])), (4, prose(4)), (5, None)]
    report = decontamination.contamination_report(spark, written(spark, scratch, docs, [(7, " ".join(words))]))
    assert rows(report, "doc_id", "n_items", "n_near_items") == {1: (0, 1), 2: (1, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


def test_no_documents_or_no_benchmark_give_no_matches(spark, scratch):
    assert decontamination.contamination_report(spark, written(spark, scratch + "/a", [], [(1, "a b")])).count() == 0
    report = decontamination.contamination_report(spark, written(spark, scratch + "/b", [(1, "a b")], []))
    assert rows(report, "doc_id", "n_words", "n_hit", "n_near_items") == {1: (2, 0, 0)}


def test_toxicity_is_learned_from_labels(spark):
    # made up: "grumbo" stands for an insult
    docs = [(i, prose(i, 40) + (" you are a grumbo, a real grumbo." if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(500, None)], "doc_id long, toxic int")
    table = corpus(spark, docs + [(300, None), (301, "")])
    model = toxicity.fit_toxicity(table, labels)
    found = rows(toxicity.score_toxicity(table, model, ["doc_id"]), "doc_id", "score")
    assert all((found[i][0] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(200))
    assert found[300] == found[301] and found[300][0] < toxicity.THRESHOLD
    untaught = toxicity.fit_toxicity(table, labels.where("toxic = 0"))
    assert toxicity.harmless_documents(table, untaught).count() == 202


def test_clauses_are_read_by_the_grammar():
    model = toxicity.ToxicityModel({"grumbo": 1.0})
    # made up: D directed, I plain, J denied, Q reported, U target after an insult, X threat
    cases = {"you grumbo": "D", "what a grumbo": "I", "he is not a grumbo": "J", "she said that grumbo left": "Q",
             "i will hurt you": "X", "i will never hurt you": "", "he said he will hurt you": "", "a grumbo you are": "IU",
             "he is not a grumbo but you are a grumbo": "JD", "he is not one of those who call people grumbo": "I",
             "she said no but i will hurt you": "X", "nothing here": ""}
    for text, kinds in cases.items():
        found = [kind for clause in toxicity.clauses(text, model.scanner()) for kind, _ in toxicity.matches(clause, model)]
        assert "".join(found) == kinds, text
    weights = [toxicity.toxic_weight(t, model, model.scanner()) for t in ("not a grumbo", "said grumbo", "a grumbo", "you grumbo", "will hurt you")]
    assert weights == sorted(weights) and len(set(weights)) == 5


def test_languages_are_told_apart(spark):
    made = {"aa": "kalo mira tosa lemi", "bb": "schnutz grampf krotz pfund"}
    docs = [(i, " ".join(reversed(made[lang].split())) if i % 3 else made[lang], lang, None, None)
            for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    table = corpus(spark, docs + [(100, None), (101, "123 !?"), (102, "")])
    found = rows(language_id.predict_languages(table, *language_id.fit_languages(table.where("doc_id < 100"))),
                 "doc_id", "lang_pred", "score")
    assert all(found[i][0] == ("aa", "bb")[i % 2] and 0.5 < found[i][1] <= 1 for i in range(60))
    assert found[100] == found[101] == found[102] == ("und", 0.0)


def test_long_texts_are_counted_in_pieces_without_loss():
    text = prose(9, 60)
    whole = sorted(b for piece in language_id.ngram_buckets(text) for b in piece.tolist())
    size, language_id.CHUNK = language_id.CHUNK, 50
    try:
        assert sorted(b for piece in language_id.ngram_buckets(text) for b in piece.tolist()) == whole
    finally:
        language_id.CHUNK = size
