"""Ranked search against a brute-force version. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowsift.llm import lexical_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {i: i + 32 for i in range(65, 91)}


def terms_of(text):
    return TERMS.findall((text or "").translate(CAPITALS))


def expected(docs, items, k):
    held = [(i, Counter(terms_of(text))) for i, text in docs if terms_of(text)]
    n_docs, n_words = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(term for _, c in held for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def made_up(seed, n, words=60, longest=40):
    rng = random.Random(seed)
    return [" ".join(f"w{int(rng.paretovariate(0.7)) % words}" for _ in range(rng.randint(1, longest))) for _ in range(n)]


def test_matches_equal_brute_force(spark):
    docs = [*enumerate(made_up(1, 300)), (500, None), (501, ""), (502, "-- !"), (503, "Éa ÉA éa w1 W1"), (504, "w59 " * 3000), (None, "w2 w3 rare"),
            (7, "w1 w2"), (7, "w1 w2"), *((600 + i, "tied words w3") for i in range(9))]
    items = [*enumerate(made_up(2, 30)), (40, None), (41, "?"), (42, "tied words"), (42, "tied words"), (None, "éa w1 w1"), (43, "unknown"), (44, "rare")]
    table = spark.createDataFrame([(i, text, 1, "own") for i, text in docs], "doc_id long, text string, n int, terms string")
    wanted = spark.createDataFrame([(i, text, 5) for i, text in items], "item_id long, text string, doc_id int")
    got = lexical_search.search(table, wanted, 4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 4)


def test_items_are_searched_in_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_ITEMS", 3)
    docs, items = list(enumerate(made_up(3, 40))), list(enumerate(made_up(4, 7)))
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), 2)
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, items, 2)


@pytest.mark.parametrize("documents, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, documents, items):
    got = lexical_search.search(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 3)
    assert got.count() == 0


class Shared:
    def __init__(self, value):
        self.value = value


def test_batches_are_skipped_without_losing_a_match(monkeypatch):
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", 20_000)
    docs, items = list(enumerate(made_up(5, 3_000, words=150))), list(enumerate(made_up(6, 20, words=150, longest=6)))
    hashes, first = lexical_search.term_hashes(pa.array([text for _, text in items]))
    known, terms = np.unique(hashes, return_inverse=True)
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in docs], "text": [text for _, text in docs]})
    vectors = list(lexical_search._emit_vectors([batch], Shared(known)))
    n_words = sum(len(terms_of(text)) for _, text in docs)
    holders = np.bincount(np.concatenate([v.column("terms").flatten().to_numpy() for v in vectors]), minlength=len(known))
    weights = np.floor(1000 * np.log((2 * len(docs) + 2) / (2 * holders + 1))).astype(np.int64)
    compared = []
    add = lexical_search.Best.add
    monkeypatch.setattr(lexical_search.Best, "add", lambda self, item, scores, ids: compared.append(len(ids)) or add(self, item, scores, ids))
    found = next(lexical_search._emit_best(vectors, Shared(lexical_search.item_tree(terms, first, weights)), len(items), len(known), len(docs), n_words, 3)).to_pydict()
    got = sorted(zip(found["item"], found["doc_id"], found["score"]), key=str)
    assert got == sorted(((i, d, s) for i, _, d, s in expected(docs, items, 3)), key=str)
    assert sum(compared) < len(docs) * len(items) / 4
