"""Operators that judge, deduplicate and score documents, against brute-force versions and
held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowsift.llm import fluency, language_id, near_duplicates, quality_rules, repeats, tables, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept_text string, score double, n_words string"

SYLLABLES = {"xx": ["ba", "do", "ki", "lu", "me"], "yy": ["çar", "tsch", "vre", "ön", "zig"]}


def prose(seed: int, n: int, lang: str = "xx") -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


def table(spark, rows):
    """Documents with columns that clash with those that operators add."""
    return spark.createDataFrame([(i, t, "own", 7.0, "own") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    passage = prose(1, 60)
    return [
        (1, f"{prose(2, 30)} {passage} {prose(3, 20)}"), (2, f"{passage}\n{prose(4, 70)}"), (3, prose(4, 70)),
        (4, None), (5, ""), (6, " \t\n"), (7, "one"), (8, "ab " * 300), (9, "ab " * 400), (10, "x y " * 80), (3, f"again {passage}"),
        (3, prose(4, 70)), (None, passage), (12, passage + " " + " ".join(f"w{i}" for i in range(20_000))), (13, "a\x0bb\x1cc\x85d e " * 60),
    ]


def expected_repeats(rows, window):
    key = lambda i: i if i is not None else 2**63 - 1
    split = [(key(i), WORD.findall(t or "")) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            w = tuple(words[at:at + window])
            first[w] = min(first.get(w, i), i)
    out = []
    for (i, words), (own, _) in zip(split, rows):
        keep = [True] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < i:
                keep[at:at + window] = [False] * window
        out.append((own, " ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False)))
    return out


@pytest.mark.parametrize("window", [5, 50])
def test_repeats_match_brute_force(spark, odd_rows, window):
    got = repeats.remove_repeats(table(spark, odd_rows), window)
    assert got.columns == ["doc_id", "text", "score", "kept_text", "n_words", "n_removed"]
    rows = [(r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in got.collect()]
    assert sorted(rows, key=str) == sorted(expected_repeats(odd_rows, window), key=str)


def test_repeats_of_random_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(80)]
    got = [(r.doc_id, r.kept_text, r.n_words, r.n_removed) for r in repeats.remove_repeats(table(spark, rows), 8).collect()]
    assert sorted(got) == sorted(expected_repeats(rows, 8))


def expected_measures(text):
    text = text or ""
    words = WORD.findall(text)
    triples = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {at + k for at, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_brute_force(spark, odd_rows):
    rows = [*odd_rows, (20, "one line\none line\n\n\nother | line #1"), (21, "a b c a b c a b"), (22, "\nx\nx \nx")]
    got = [(r.doc_id, *(r[m] for m in quality_rules.MEASURES)) for r in quality_rules.measure(table(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(((i, *expected_measures(t)) for i, t in rows), key=str)


def test_quality_keeps_prose_and_rejects_each_kind_of_junk(spark):
    good = [(i, prose(i, 120)) for i in range(200)]
    junk = [(1000 + i, prose(i, 120).replace(" ", ["$$$ ", "*** "][i % 2])) for i in range(12)]
    junk += [(2000 + i, prose(i, 120).upper().replace(" ", "!! ")) for i in range(12)]
    junk += [(3000, prose(1, 49)), (3001, None)]
    kept = {r.doc_id for r in quality_rules.rate(table(spark, good + junk)).where("kept").collect()}
    assert len(kept & {i for i, _ in good}) >= 195
    assert not kept & {i for i, _ in junk}


def test_quality_keeps_a_common_style_that_fails_one_rule(spark):
    texts = [(i, prose(i, 120)) for i in range(200)]
    texts += [(1000 + i, re.sub(r"((?:\S+ ){7})", r"\1* ", prose(1000 + i, 120))) for i in range(100)]
    assert quality_rules.rate(table(spark, texts)).where("kept").count() >= 295


@pytest.mark.parametrize("trait", [{"n_symbols": 30}, {"word_chars": 3000}, {"n_shouted": 80}, {"n_stops": 180}, {"n_repeat_words": 80},
                                   {"n_dup_lines": 4}, {"n_distinct_words": 20}], ids=lambda x: next(iter(x)))
def test_quality_forgives_any_one_rule(spark, trait):
    clean = {"n_words": 200, "word_chars": 1000, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0, "n_lines": 10, "n_shouted": 0, "n_stops": 20, "n_distinct_words": 150}
    rows = spark.range(300).select("id", *[F.when(F.col("id") % 3 == 0, trait.get(k, v)).otherwise(v).cast("long").alias(k) for k, v in clean.items()])
    assert quality_rules.judge(rows, quality_rules.estimate(rows)).where("kept").count() == 300


def test_near_duplicates_share_a_class(spark):
    base = prose(1, 400).split()
    near = [" ".join(base[:i * 40 + 7] + [f"new{i}"] + base[i * 40 + 8:]) for i in range(8)]
    rows = [(50 + i, t) for i, t in enumerate(near)] + [(9, " ".join(base)), (10, " ".join(base)), (10, " ".join(base))]
    rows += [(100 + i, prose(100 + i, 200)) for i in range(20)] + [(200, None), (201, ""), (202, "one two"), (203, "one two"), (None, prose(300, 50))]
    got = near_duplicates.near_duplicate_classes(table(spark, rows)).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: (r.class_id, r.n_copies) for r in got}
    assert {classes[i] for i in (9, 10, *range(50, 58))} == {(9, 11)}
    assert all(classes[i] == (i, 1) for i in range(100, 120))
    assert classes[200] == classes[201] == (200, 2) and classes[203] == (202, 2) and classes[None] == (None, 1)


def test_near_copies_of_a_common_text_share_a_class(spark):
    base = prose(1, 300).split()
    variants = [[f"new{i}" if at in (50 + i, 150 + i, 250 + i) else w for at, w in enumerate(base)] for i in range(40)]
    rows = [(i, " ".join(base)) for i in range(60)] + [(100 + i, " ".join(v)) for i, v in enumerate(variants)]
    rows += [(1000 + i, prose(1000 + i, 300)) for i in range(200)]
    got = {r.doc_id: (r.class_id, r.n_copies) for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert {got[i] for i, _ in rows[:100]} == {(0, 100)}
    assert all(got[i] == (i, 1) for i, _ in rows[100:])


def test_one_of_near_duplicates_stays_whatever_the_ids(spark):
    texts = [prose(i, 100) for i in range(12)]
    near = texts[8] + " more"
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:9]] + [(3, near), (None, near), (None, texts[0])] + [(20 + i, t) for i, t in enumerate(texts[9:])]
    docs = table(spark, rows)
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    expected = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:8]] + [(3, near)] + rows[-3:]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_near_duplicates_connect_through_others(spark):
    words = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(words[i * 12:i * 12 + 300])) for i in range(20)]
    got = near_duplicates.near_duplicate_classes(table(spark, rows)).collect()
    assert {(r.class_id, r.n_copies) for r in got} == {(0, 20)}


def test_languages_held_out(spark):
    docs = [(i, prose(i, 40, lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    trees = language_id.train(spark.createDataFrame([*docs[:40], (99, None, "xx"), (98, "text", None)], "doc_id long, text string, lang string"))
    got = language_id.identify(spark.createDataFrame([*docs[40:], (90, None, None), (91, "12 + 3 = 15 ...", None), (92, "", "xx")],
                                                     "doc_id long, text string, lang string"), trees).collect()
    found = {r.doc_id: r for r in got}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in docs[40:])
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (90, 91, 92))


def test_language_code_lengths(spark):
    texts = {"xx": [prose(i, 20) for i in range(5)], "yy": [prose(i, 30, "yy") for i in range(5)]}
    trees = language_id.train(spark.createDataFrame([(t, lang) for lang in texts for t in texts[lang]], "text string, lang string"))

    def bits(lang, text):
        seen = [collections.Counter(), collections.Counter(), collections.Counter()]  # by length of the context
        for t in texts[lang]:
            b = b"\n\n" + t.encode().lower()  # capitals beyond ASCII stay
            for i in range(2, len(b)):
                for k in range(3):
                    seen[k][b[i - k:i + 1]] += 1
        out, b = 0.0, b"\n\n" + text.encode().lower()
        for i in range(2, len(b)):
            for k in (2, 1, 0, -1):
                if k < 0:
                    out += 8
                    break
                after = {g: n for g, n in seen[k].items() if g[:-1] == b[i - k:i]}
                total = sum(after.values()) + len(after)
                if b[i - k:i + 1] in after:
                    out += math.log2(total / after[b[i - k:i + 1]])
                    break
                out += math.log2(total / len(after)) if after else 0.0
        return out

    asked = [prose(77, 6), prose(78, 6, "yy"), "qq!"]
    data = np.frombuffer("".join(asked).encode(), np.uint8)
    found = trees.bits(data, np.append(0, np.cumsum([len(t.encode()) for t in asked])), trees.index())
    assert found == pytest.approx(np.array([[bits(lang, t) for lang in ("xx", "yy")] for t in asked]), rel=1e-5)


def test_languages_without_training(spark, odd_rows):
    trees = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {(r.lang_pred, r.score) for r in language_id.identify(table(spark, odd_rows), trees).collect()} == {("und", 0.0)}


def test_toxicity_held_out(spark):
    rng = random.Random(1)
    insults = ["grolm", "snarfer", "vokkish", "blurt"]  # made up for the test

    def text(seed, toxic):
        words = prose(seed, 80).split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + rng.choice(["", ","]))
        return " ".join(words)

    rows = [(text(i, i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    classifier = toxicity.train(spark.createDataFrame(rows[:400], "text string, toxic long"))
    scored = toxicity.score(spark.createDataFrame([*rows[400:], (None, 0), ("", 0)], "text string, toxic long"), classifier).collect()
    assert all((r.score >= 0.7) == bool(r.toxic) and 0 <= r.score <= 1 for r in scored) and len(scored) == 202


def test_toxicity_without_labels(spark, odd_rows):
    classifier = toxicity.train(spark.createDataFrame([], "text string, toxic long"))
    assert {r.score for r in toxicity.score(table(spark, odd_rows), classifier).collect()} == {0.5}


def test_connected_texts_link_to_the_first(spark):
    texts = [prose(i % 5, 80) + f" {prose(1000 + i, 2 + i % 9)}" for i in range(30)]
    rarity = np.ones(near_duplicates.COUNTERS, np.float32)
    left, right = np.triu_indices(len(texts), 1)
    alike = near_duplicates.similarities(pa.array([texts[i] for i in left]), pa.array([texts[j] for j in right]), rarity) >= 0.8
    found = near_duplicates.similar_within(pa.array(texts), rarity, 0.8)
    assert set(zip(*found)) == set(zip(left[alike], right[alike])) and alike.any()
    expected = list(range(len(texts)))
    for _ in texts:
        for i, j in zip(*found):
            expected[i] = expected[j] = min(expected[i], expected[j])
    assert near_duplicates.first_connected(*found, len(texts)).tolist() == expected


def test_near_copies_inside_a_large_group_of_unlike_texts(spark):
    # A third of the rows share most words, but only made-up pairs among them are near copies.
    base, rng = prose(1, 200).split(), random.Random(5)

    def variant(i):
        at = set(rng.sample(range(200), 12))
        return [f"own{i}x{j}" if j in at else w for j, w in enumerate(base)]

    firsts = [variant(i) for i in range(150)]
    rows = [(i, " ".join(v)) for i, v in enumerate(firsts)] + [(1000 + i, " ".join([*v[:-2], "changed", "end"])) for i, v in enumerate(firsts)]
    rows += [(5000 + i, prose(5000 + i, 100)) for i in range(600)]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(spark, rows)).collect()}
    assert sum(got[i] == got[1000 + i] for i in range(150)) == 150
    assert all(got[i] == i for i, _ in rows[300:])


def test_any_two_texts_of_a_large_band_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    bands = {1: range(70), 2: range(60, 130), 3: range(200, 240)}  # the first two share texts
    rows = [(str(min(nodes)), str(i), 10) for nodes in bands.values() for i in nodes]
    met = near_duplicates.paired_blocks(spark.createDataFrame(rows, "leader string, node string, size long")).collect()
    groups = collections.defaultdict(set)
    for r in met:
        groups[r.band].add(int(r.node))
    together = {pair for group in groups.values() for pair in itertools.combinations(sorted(group), 2)}
    assert all(pair in together for nodes in bands.values() for pair in itertools.combinations(nodes, 2))
    assert max(map(len, groups.values())) < 80


def test_fluency_separates_junk(spark):
    good = [(i, prose(i, 100), "xx", True) for i in range(100)]
    rest = [(200 + i, prose(200 + i, 100), "xx", None) for i in range(20)]
    junk = [(300 + i, "".join(random.Random(i).choices("qxzjw#@0~", k=300)), "zz", None) for i in range(5)] + [(400, None, "xx", None), (401, "", None, None)]
    docs = spark.createDataFrame([*good, *rest, *junk, rest[0]], "doc_id long, text string, lang string, good boolean")
    got = fluency.score(docs, docs.where("good")).collect()
    assert sum(r.doc_id == 200 for r in got) == 2  # repeated rows stay
    got = {r.doc_id: r for r in got}
    assert len(got) == 127 and sum(got[i].kept for i, *_ in good + rest) >= 115
    assert not any(got[i].kept for i, *_ in junk) and got[400].perplexity is None


def test_fluency_knows_letters_beyond_ascii(spark):
    def text(seed, shuffled=False):  # made-up words; shuffled ones hold the same letters
        rng = random.Random(seed)
        words = ["".join(rng.choices(["ба", "до", "ки", "лу", "ме", "вре"], k=rng.randint(1, 4))) for _ in range(120)]
        return " ".join("".join(rng.sample(w, len(w))) if shuffled else w for w in words)

    rows = [(i, text(i), "ru") for i in range(120)] + [(200 + i, text(200 + i, shuffled=True), "ru") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.kept for r in fluency.score(docs, docs.where("doc_id < 100")).collect()}
    assert sum(got[i] for i in range(120)) >= 115 and not any(got[200 + i] for i in range(20))


def test_fluency_probabilities_sum_to_one(spark):
    texts = [prose(i, 200, "yy") for i in range(20)]
    model = fluency.train(spark.createDataFrame([(t,) for t in texts], "text string")).toArrow()
    costs = fluency.Costs(model.column("entry").to_numpy().view(np.uint64), model.column("bits").to_numpy())
    data = np.frombuffer(texts[0].encode(), np.uint8)
    seen = fluency.class_ngrams(data, np.array([0, len(data)]))[::50] >> np.uint64(8)
    contexts = np.append(seen, [0, 12345, fluency.CLASSES ** (fluency.ORDER - 1) - 1]).astype(np.uint64)
    every = (contexts[:, None] << np.uint64(8)) | np.arange(fluency.CLASSES, dtype=np.uint64)
    assert np.exp2(-costs.price(every.ravel()).astype(float)).reshape(every.shape).sum(1) == pytest.approx(1, abs=1e-5)


def test_fluency_does_not_depend_on_parts(spark):
    rows = [(i, prose(i % 40, 1 + i), "xx") for i in range(120)] + [(500, None, None), (501, "", "xx"), (7, prose(7, 8), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fluency.train(docs.where("doc_id < 60")).cache()
    few = max(model.count() // 3, 1)
    one, many = ([(r.doc_id, r.perplexity) for r in fluency.perplexities(docs.repartition(n), model, size).orderBy("doc_id").collect()] for n, size in ((1, 1 << 22), (7, few)))
    assert [i for i, _ in one] == [i for i, _ in many] == sorted(i for i, *_ in rows)
    assert all(p is None if i >= 500 else p == pytest.approx(q, rel=1e-6) for (i, p), (_, q) in zip(one, many))


def test_fluency_windows_join_up(monkeypatch):
    data = np.frombuffer(" ".join(prose(i, 30, "yy") for i in range(9)).encode(), np.uint8)
    offsets = np.array([0, 0, 3, 4, 120, 500, 500, len(data)])
    whole = fluency.class_ngrams(data, offsets)
    monkeypatch.setattr(fluency, "BLOCK_BYTES", 17)
    parts = list(fluency._windows(data, offsets))
    assert (np.concatenate([grams for grams, _ in parts]) == whole).all()
    assert (sum(np.diff(edges) for _, edges in parts) == np.diff(offsets)).all()


def test_empty_tables(spark):
    empty = table(spark, [])
    assert repeats.remove_repeats(empty).count() == 0
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert quality_rules.rate(empty).count() == 0
    assert fluency.score(*[spark.createDataFrame([], "doc_id long, text string, lang string")] * 2).count() == 0


def test_rows_of_a_common_key_are_spread_and_kept(spark):
    rows = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(9_000)], "key long, value long")
    facts = rows.groupBy("key").agg(F.min("value").alias("least"), F.count("*").alias("n"))
    joined = tables.spread_join(rows, facts, ["key"], 9_000)
    assert joined.columns == ["key", "value", "least"]
    assert sorted(map(tuple, joined.collect())) == sorted((0 if i % 3 else i, i, 0 if i % 3 else i) for i in range(9_000))
