"""Byte-level tokens against the library's own on whole texts. All texts are made up."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
from tiktoken import Encoding

from flowsift.llm import byte_pairs

TEXTS = ["Plain words, plain words. It's 1234 o'clock, they'll say 'so'.", "", None, "  two  spaces\n\n and\ttabs   ", "<|endoftext|> naïve 🙂🙂 Ünïcode ΟΔΟΣ",
         "混ぜる文字。混ぜる、文字！漢字" * 30, "a\x1cb\x85c d 　 e", "word " * 300, "x" * 500, "\n" * 70 + "end", "tail" + " " * 90, " " * 64, "!?" * 90 + "\r\n" * 50,
         "no space'll cut this'd text" * 20]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("giant", [100, 1 << 20])
def test_tokens_are_those_of_whole_texts(spark, rank_file, library, monkeypatch, giant):
    monkeypatch.setattr(byte_pairs, "GIANT_CHARACTERS", giant)
    rows = [(i, text, "own", "own") for i, text in enumerate(TEXTS)] + [(8, TEXTS[8], "own", "own")] * 2
    docs = spark.createDataFrame(rows, "key long, text string, ids string, decoded string")
    got = byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file)
    assert sorted(got.columns) == ["decoded", "ids", "key", "text"]
    found = got.collect()
    assert sorted(r.key for r in found) == sorted(r[0] for r in rows)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(TEXTS[r.key] or "")
        assert r.decoded.decode() == (TEXTS[r.key] or "")


def test_parts_join_to_the_whole(library, rank_file, monkeypatch):
    monkeypatch.setattr(byte_pairs, "PART_CHARACTERS", 7)
    monkeypatch.setattr(byte_pairs, "LONG_BLANK", 5)
    with open(rank_file, "rb") as file:
        tokens = byte_pairs.Tokens(file.read(), byte_pairs.SPLIT_PATTERN)
    for text in filter(None, [*TEXTS, *(a + b for a in TEXTS if a for b in TEXTS if b)]):
        cut = list(byte_pairs.parts(text))
        assert "".join(part for part, _ in cut) == text
        assert np.frombuffer(b"".join(tokens.encode(*part) for part in cut), "<u4").tolist() == library.encode_ordinary(text)


def test_endless_white_space_is_encoded(rank_file):
    with open(rank_file, "rb") as file:
        tokens = byte_pairs.Tokens(file.read(), byte_pairs.SPLIT_PATTERN)
    text = " " * 2_000_000 + "end"
    assert tokens.decode(b"".join(tokens.encode(*part) for part in byte_pairs.parts(text))).decode() == text


def test_no_documents(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file).count() == 0
