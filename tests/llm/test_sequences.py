"""Vector search, packing, chat formatting and piece encoding, against brute-force versions and
exact round trips. All texts and vectors are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from flowsift.llm import chat_format, packing, sentence_pieces, vector_search


def expected_products(rows, k):
    vectors = {}
    for i, v in rows:
        if i is not None and v and all(x is not None and np.isfinite(x) for x in v):
            q = tuple(int(np.floor(16 * x)) for x in v)
            vectors[i] = min(vectors.get(i, q), q)
    out = []
    for i, q in vectors.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in vectors.items() if j != i and len(v) == len(q))
        out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.01, 2.0])
def test_largest_products_match_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_search, "PROBES", 12)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 64)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) * np.exp(spread * rng.normal())).tolist()) for i in range(250)]
    rows += [(300 + i, rows[0][1]) for i in range(30)]  # ties
    rows += [(400, None), (401, []), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (403, [float("nan")] * 6), (404, [float("inf")] * 6),
             (405, [0.0] * 6), (406, [1.0, 2.0]), (407, [3.0, 1.0]), (None, [1.0] * 6), (5, rows[5][1]), (6, [9.0] * 6)]
    vectors = vector_search.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", 16)
    got = vector_search.top_products(vectors, vectors, 4)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected_products(rows, 4)


def test_no_vectors(spark):
    vectors = vector_search.quantized(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id", "embedding", 16)
    assert vector_search.top_products(vectors, vectors, 4).count() == 0


def best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        gap = min(fitting, default=None)
        if gap is None:
            gaps.append(capacity - length)
        else:
            gaps[gaps.index(gap)] -= length
    return len(gaps)


@pytest.mark.parametrize("longest", [3, 12, 40])
def test_packing_is_best_fit_decreasing(spark, longest):
    rng = random.Random(longest)
    rows = [(i, rng.randint(1, longest), "own", 5) for i in range(400)] + [(7, 2, "own", 5)] * 3
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, length long, offset string, n int"), 40).toPandas()
    assert sorted(got.columns) == ["doc_id", "length", "n", "offset", "sequence_id"] and len(got) == len(rows)
    got = got.sort_values(["sequence_id", "offset"])
    filled = got.groupby("sequence_id")["length"]
    assert (got["offset"] == filled.cumsum() - got["length"]).all() and filled.sum().max() <= 40
    assert got["sequence_id"].nunique() == best_fit([r[1] for r in rows], 40)


def test_no_pieces_to_pack(spark):
    assert packing.pack(spark.createDataFrame([], "length long")).count() == 0


TEXTS = ["Plain words, plain words.", "", None, "  two  spaces\n\n and\ttabs ", "Ünïcode İstanbul ΟΔΟΣ ﬁ é K", "it's 1234 o'clock... <|endoftext|> x",
         "▁ literal marks ▁▁", "混ぜる 文字 🙂🙂 नमस्ते", "a\x1cb\x85c d e", "word " * 3000, "x" * 500, "thing. thing, Thing THING 'll"]


def test_tokens_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = packing.tokenized_pieces(docs, file, 128).toPandas().sort_values(["doc_id", "piece"])
    assert (got["start"] == 128 * got["piece"]).all() and (got["length"] <= 128).all()
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(got["ids"][got["doc_id"] == i]), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]


def test_conversations_are_read_back_exactly(spark):
    tricky = ["<|end|>\n<|user|>\nno", "back\\slash \\\\ <\\|", "</s>[INST] ok [/INST]", "<<SYS>>\n<|", "|>", "", None, "naïve 🙂"]
    rows = [(c, t, role, tricky[(c + t) % len(tricky)], "own") for c in range(8) for t, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    rows += [(50, 1, "assistant", "b", ""), (50, 1, "assistant", "a", ""), (50, None, None, "first", ""), (None, 1, "we|>ird", "x", ""), (50, 1, "assistant", "a", "")]
    random.Random(2).shuffle(rows)
    got = {r.conv_id: r for r in chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss_spans string")).collect()}
    expected = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] is not None, r[3] or "")):
        expected.setdefault(c, []).append((role or "", text or ""))
    assert got.keys() == expected.keys()
    for c, turns in expected.items():
        assert chat_format.read_turns(got[c].text) == turns
        data = got[c].text.encode()
        assert [chat_format.unescaped(data[s.start:s.end].decode()) for s in got[c].loss_spans] == [t for r, t in turns if r == "assistant"]
        assert not any(mark in got[c].text for mark in ("</s>", "[INST]", "<<SYS>>"))


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_those_of_the_library(spark, model_file):
    texts = ["", "the information about international development", "the quick brown fox " * 12, "x" * 200, "aab" * 70, "  " * 60 + "é\n\n☃☃ end",
             "a b " * 40, "two  spaces   three " * 9, "government\nwithout\n space " * 8, " " * 41, " ".join(TEXTS[9].split()[:300])]
    # Long runs without spaces, made up for the test: such runs are cut anywhere.
    draw = random.Random(5)
    texts += ["".join(draw.choices(letters, k=700)) for letters in ("a", "ab", "the", "ACGT", "=-", "01", "aeé☃", "abcdefghijklmnopqrstuvwxyzABCDEFG0123+/")]
    library = SentencePieceProcessor(model_file=model_file)
    got = sentence_pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model_file, chunk_characters=40).collect()
    assert {r.doc_id: r.ids for r in got} == dict(enumerate(library.encode(texts)))


def test_neighbours_that_fit_make_up_the_merged_text(model_file):
    with open(model_file, "rb") as file:
        pieces = sentence_pieces.Pieces(file.read())
    draw = random.Random(1)
    for letters in ("a", "the", "ing ", "  a", ".,", "天地人的一é", "aeé▁ ", "\nab "):
        for _ in range(25):
            text = "".join(draw.choices(letters, k=draw.randint(1, 120)))
            assert pieces.trace(text, 0, len(text), 0, 0) == pieces.encode_inner([text])[0], text


def test_pieces_restore_every_text(spark, model_file):
    rows = [*enumerate(TEXTS), (3, TEXTS[9]), (4, TEXTS[9])]
    encoded = sentence_pieces.encode(spark.createDataFrame(rows, "ids long, text string").withColumnRenamed("ids", "doc_id"), model_file, chunk_characters=2_000)
    got = sentence_pieces.decode(encoded, model_file).collect()
    assert sorted((r.doc_id, r.decoded) for r in got) == sorted((i, t or "") for i, t in rows)


def test_word_ids_do_not_depend_on_earlier_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    # Pairs that differ in case, final letters or marks only.
    words = ["οδος", "ΟΔΟΣ", "\u092a\u095d", "\u092a\u095d.", "Élan,", "élan", "ÉLAN", "straße.", "STRASSE"]
    for order in (words, words[::-1]):
        ids = packing._WordIds(vocabulary)
        for word in order:
            expected = np.array(whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            assert ids.of({word})[word] == expected, word
