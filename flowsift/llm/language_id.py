"""Identifies the language of texts by how well each language's byte model compresses them.

For every language, prediction by partial matching keeps a tree of byte contexts: how often
each byte followed the two bytes before it, the one byte before it, or any. A byte that a
context has never seen costs an escape to the next shorter context. The counts are frozen
after training, so the code length of a text is a sum over its bytes, and the language with
the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import read_documents
from flowsift.llm.text import LOWERED, blocks, utf8

UNKNOWN = "und"


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, itself in the low 8 bits and the two bytes before it above. Capitals
    count as lower case; a text is taken to follow two line ends."""
    data = LOWERED[data].astype(np.uint32)
    before, earlier = np.empty_like(data), np.empty_like(data)
    before[1:], earlier[2:] = data[:-1], data[:-2]
    starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    before[starts] = earlier[starts] = 10
    second = starts + 1
    earlier[second[second < len(data)]] = 10
    return (earlier << np.uint32(16)) | (before << np.uint32(8)) | data


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


def _emit_counts(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    code = {x: i for i, x in enumerate(languages)}
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        if not len(data):
            continue
        grams = trigrams(data, offsets)
        of = np.array([code[x] for x in block.column("lang").to_pylist()], np.uint64)
        for language in np.unique(of):
            mine = grams if len(languages) == 1 else grams[np.repeat(of == language, np.diff(offsets))]
            found, n = np.unique(mine, return_counts=True)
            keys = np.append(keys, found.astype(np.uint64) | (language << np.uint64(24)))
            counts = np.append(counts, n)
        if len(keys) > 2_000_000:
            keys, counts = _summed(keys, counts)
    keys, counts = _summed(keys, counts)
    yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(24)).astype(np.int64)), pa.array((keys & np.uint64(0xFFFFFF)).astype(np.int64)), pa.array(counts)],
                                     names=["language", "gram", "n"])


def _lengths(counts: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code lengths in bits of every byte (last axis) after every context, and the cost of
    each context's escape, which is 0 where the context was never seen."""
    seen = (counts > 0).sum(-1, keepdims=True)
    total = counts.sum(-1, keepdims=True) + seen
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(seen > 0, np.log2(total) - np.log2(seen), 0.0)
        own = np.log2(total) - np.log2(counts)
    return np.where(counts > 0, own, escape + shorter), escape[..., 0]


class ContextTrees:
    """Frozen code lengths of several languages. ``grams`` are the longest-context entries that
    any language has seen; ``known`` holds, by language, which of them it has seen itself and
    their costs. Other bytes cost an escape from the two-byte context (``escape``) and then what
    the shorter contexts say."""

    def __init__(self, languages: list[str], entries: np.ndarray):
        """entries: rows of language number, trigram and count."""
        self.languages = languages
        self.grams = np.unique(entries[:, 1])
        self.known = []
        self.shorter = np.zeros((len(languages), 1 << 16), np.float32)
        self.escape = np.zeros((len(languages), 1 << 16), np.float32)
        for language in range(len(languages)):
            grams, n = entries[entries[:, 0] == language, 1:].T
            pairs = np.bincount(grams & 0xFFFF, n, 1 << 16).reshape(256, 256)
            zero, _ = _lengths(pairs.sum(0), np.full(256, 8.0))
            one, _ = _lengths(pairs, zero)
            contexts = grams >> 8
            total, seen = np.bincount(contexts, n, 1 << 16), np.bincount(contexts, minlength=1 << 16)
            escape = np.zeros(1 << 16)
            escape[seen > 0] = np.log2((total + seen)[seen > 0]) - np.log2(seen[seen > 0])
            cost = np.log2((total + seen)[contexts]) - np.log2(n)
            self.known.append((np.searchsorted(self.grams, grams).astype(np.int32), cost.astype(np.float32)))
            self.shorter[language], self.escape[language] = one.ravel(), escape

    def costs(self, language: int) -> np.ndarray:
        """Code lengths of all ``grams`` under one language, after a 0 for other ones."""
        out = np.append(np.float32(0), self.escape[language][self.grams >> 8] + self.shorter[language][self.grams & 0xFFFF])
        place, cost = self.known[language]
        out[place + 1] = cost
        return out

    def index(self) -> np.ndarray:
        """By trigram, its place in ``grams`` plus one, or 0."""
        out = np.zeros(1 << 24, np.int32)
        out[self.grams] = np.arange(1, len(self.grams) + 1)
        return out

    def bits(self, data: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
        """Code length of every text (rows) under every language (columns)."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        if not len(data):
            return out
        filled = np.flatnonzero(np.diff(offsets))
        grams = trigrams(data, offsets)
        place = index[grams]
        new = np.flatnonzero(place == 0)
        contexts, pairs = grams[new] >> np.uint32(8), grams[new] & np.uint32(0xFFFF)
        for language in range(len(self.languages)):
            cost = self.costs(language)[place]
            cost[new] = self.escape[language][contexts] + self.shorter[language][pairs]
            out[filled, language] = np.add.reduceat(cost, offsets[filled], dtype=np.float64)
        return out


def _has_letter(data: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> np.ndarray:
    ascii_letters = np.append(0, np.cumsum((data | 32) - 97 < 26))
    out = np.diff(ascii_letters[offsets]) > 0
    for i in np.flatnonzero(~out):
        out[i] = any(map(str.isalpha, texts[i].as_py() or ""))
    return out


def _emit_languages(batches: Iterator[pa.RecordBatch], trees) -> Iterator[pa.RecordBatch]:
    trees = trees.value
    index = trees.index()
    names = pa.array([*trees.languages, UNKNOWN])
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        bits = trees.bits(data, offsets, index)
        if trees.languages:
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            per_byte = bits.min(1) / np.maximum(np.diff(offsets), 1)
        else:
            best, score, per_byte = np.zeros(len(bits), int), np.zeros(len(bits)), np.zeros(len(bits))
        none = ~_has_letter(data, offsets, block.column("text")) | (not trees.languages)
        best[none], score[none] = len(trees.languages), 0.0
        yield pa.RecordBatch.from_arrays([block.column("row"), names.take(pa.array(best)), pa.array(score), pa.array(per_byte)],
                                         names=["row", "lang_pred", "score", "bits_per_byte"])


def train(docs: DataFrame) -> ContextTrees:
    """Context trees from the texts and languages (text, lang) of all rows that have both.
    Every count is kept. Their number is bounded by the 2**24 trigrams of bytes that a language
    can have, however many texts there are; real languages use a small part of them."""
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in docs.select("lang").distinct().collect())
    counts = (docs.mapInArrow(partial(_emit_counts, languages=languages), "language long, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    return ContextTrees(languages, np.stack([c.to_numpy() for c in counts.toArrow().columns], 1).astype(np.int64))


def identify(docs: DataFrame, trees: ContextTrees, text_column: str = "text") -> DataFrame:
    """Adds lang_pred, score and bits_per_byte to every row. lang_pred is the language whose
    model codes the whole text in the fewest bits, and score the probability that this gives
    it among the learned languages. A text that is null or has no letter is ``und`` with score
    0, as is every text when nothing was learned. Ties go to the first language by name.
    Repeated rows stay; input columns named like the added ones are replaced."""
    added = ("lang_pred", "score", "bits_per_byte")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    found = rows.mapInArrow(partial(_emit_languages, trees=shared),
                            f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, bits_per_byte double")
    return found.select("row.*", *added)


def held_out(parts: int, part: int, doc_id: str = "doc_id") -> Column:
    """True for the share of documents that training must not see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out from training."""
    docs = read_documents(spark, data_dir)
    trees = train(docs.where(~held_out(4, 2)))
    return (identify(docs.select("doc_id", "text"), trees)
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))
