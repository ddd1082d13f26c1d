"""The corpus pipeline, stage by stage and as a whole. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from flowsift.session import checkpoint_root

SYLLABLES = {"xx": ["ba", "do", "ki", "lu", "me"], "yy": ["çar", "tsch", "vre", "ön", "zig"]}
# score, n_words, kept, key and quality are also names of columns that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, n_words string, kept string, key string, quality string"


def prose(seed: int, n: int, lang: str = "xx") -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), "s", "n", "k", "y", "q") for i, t, lang in rows], SCHEMA)


def own_columns(rows) -> bool:
    return all(tuple(r)[5:] == ("s", "n", "k", "y", "q") for r in rows)


@pytest.fixture(scope="module")
def rows():
    return [(i, prose(i, 120, lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)]


def test_known_languages_stay(spark, rows):
    odd = [(500, None, "xx"), (501, "12 + 3", "xx"), (502, "", None), (503, prose(503, 120, "yy"), None)]
    docs = documents(spark, rows + odd)
    got = corpus_pipeline.keep_known_languages(spark, docs, "")
    found = got.collect()
    assert got.columns == docs.columns and own_columns(found)
    assert {(r.doc_id, r.lang) for r in found} == {(i, lang) for i, _, lang in rows} | {(503, "yy")}


def test_good_quality_stays(spark, rows):
    junk = [(600 + i, prose(i, 120).replace(" ", " $$$ "), "xx") for i in range(8)] + [(700, None, "xx"), (701, "few words", "xx")]
    docs = documents(spark, rows + junk)
    got = corpus_pipeline.keep_good_quality(spark, docs, "")
    found = got.collect()
    assert got.columns == docs.columns and own_columns(found)
    assert {r.doc_id for r in found} == {i for i, _, _ in rows}


def test_repeated_passages_go(spark, rows):
    passage = prose(900, 60)
    docs = documents(spark, rows + [(800, f"{passage} first end", "xx"), (801, f"start {passage}", "xx"), (802, passage, "xx")])
    got = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    found = {r.doc_id: r for r in got.collect()}
    assert got.columns == docs.columns and own_columns(found.values())
    assert found[800].text == f"{passage} first end" and (found[801].text, found[801].n_chars) == ("start", 5) and 802 not in found
    assert all(found[i].text == t for i, t, _ in rows)


def test_all_stages_in_a_row(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.packing, "packed_documents", lambda docs, file: docs)  # keeps the documents in view
    monkeypatch.setenv("TOKENIZER_DIR", "")
    added = [(100, rows[0][1], "xx"), (101, rows[1][1] + " end", "yy"), (102, "?!", "xx"), (103, "short text", "xx")]
    documents(spark, rows + added).write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {i for i, _, _ in rows}


def test_near_duplicates_leave_no_tables_but_their_result(spark, rows):
    folder = os.path.join(checkpoint_root(spark), "flowsift")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, documents(spark, rows), "")
    assert len(set(os.listdir(folder)) - before) == 1 and got.count() == len(rows) and own_columns(got.collect())
