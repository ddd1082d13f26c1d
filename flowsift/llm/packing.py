"""Packs tokenized documents into training sequences of fixed capacity by best fit.

Documents are range-sorted by length across the cluster, so a document's place in that order
says how many shorter ones precede it and, within its length, its rank. Sequences are matched
to documents from the longest length down. Each step lets all documents of one length look
for their successor gap, the smallest that still holds them; rank decides which document gets
which sequence, gaps shrink, and what is left looks again. Documents of one length can stand
in for each other, so a step needs only their number: the plan has as many entries as there
are lengths and gaps, however large the corpus, and every row finds its place in it by rank.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import read_documents, written
from flowsift.llm.text import blocks

CAPACITY = 2048
#: Words whose ids a Python worker remembers before it starts afresh.
KNOWN_WORDS = 1_000_000


class _WordIds:
    """The ids of words as little-endian 32-bit bytes. The tokenizer splits at white space
    before anything else, so a text's ids are those of its words in a row. Most distinct words
    are letters with or without a final mark; those go straight to its merge table."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}
        self.marks = {mark: self._encode([mark])[0] for mark in ".,"}
        # Byte-level vocabularies write bytes 33 to 126, 161 to 172 and 174 to 255 as the
        # character of that number, and the others, in order, as those from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in plain]
        self.written_as = {b: 256 + i for i, b in enumerate(others)}

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _merged(self, letters: str) -> bytes:
        as_bytes = letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.written_as)
        return np.array([t.id for t in self.tokenizer.model.tokenize(as_bytes)], "<u4").tobytes()

    def of(self, words: set[str]) -> dict[str, bytes]:
        known, marks = self.known, self.marks
        if len(known) > KNOWN_WORDS:
            known.clear()
        found, others = {"": b""}, []
        words.discard("")
        for word in words:
            ids = known.get(word)
            if ids is None:
                mark = marks.get(word[-1], b"")
                letters = (word[:-1] if mark else word).lower()
                if not letters.isalpha() or max(letters) >= "\u02b0":  # beyond Latin letters, case and accents have rules of their own
                    others.append(word)
                    continue
                ids = known.get(letters)
                if ids is None:
                    ids = known[letters] = self._merged(letters)
                ids += mark
            found[word] = ids
        new = dict(zip(others, self._encode(others)))
        known.update(new)
        found.update(new)
        return found


_word_ids: dict[int, _WordIds] = {}  # kept between the tasks of a Python worker


def _emit_pieces(batches: Iterator[pa.RecordBatch], tokenizer, capacity: int) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(tokenizer.value)
    if key not in _word_ids:
        _word_ids[key] = _WordIds(tokenizer.value)
    word_ids = _word_ids[key]
    size = 4 * capacity
    for block in blocks(batches):
        texts = [(x or "").replace("\n", " ").split(" ") for x in block.column("text").to_pylist()]
        known = word_ids.of(set().union(*texts))
        rows, pieces, ids = [], [], []
        for row, words in enumerate(texts):
            document = b"".join(map(known.__getitem__, words)) + b"\0\0\0\0"
            n = -(-len(document) // size)
            rows += [row] * n
            pieces += range(n)
            ids += [document[i * size:(i + 1) * size] for i in range(n)]
        rows, pieces = pa.array(rows), np.array(pieces)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        kept = [n for n in block.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(block.column(n).take(rows) for n in kept), pa.array(pieces, pa.int32()), pa.array(pieces * capacity, pa.int64()), pa.array(lengths), pa.array(ids, pa.binary())],
            names=[*kept, "piece", "start", "length", "ids"])


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every text (doc_id, text), followed by id 0, in pieces of at most
    ``capacity`` tokens: doc_id, piece, start, length and ids (little-endian 32-bit). A null
    text counts as empty; repeated rows stay."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select("doc_id", "text").mapInArrow(
        partial(_emit_pieces, tokenizer=shared, capacity=capacity),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def best_fit_plan(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Matches documents, counted by length, to sequences. Each row of the plan covers
    consecutive documents in ascending order of length: first document, first sequence,
    documents per sequence, offset of the first in its sequence, and length."""
    gaps: list[int] = []  # sizes of open gaps, ascending
    open_at: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and number of sequences
    plan, sequences = [], 0
    before = dict(zip(sorted(lengths), np.cumsum([0, *(lengths[x] for x in sorted(lengths))]).tolist()))

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_at:
                bisect.insort(gaps, gap)
            open_at.setdefault(gap, []).append((first, n))

    for length in sorted(lengths, reverse=True):
        document, left = before[length], lengths[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                new = -(-left // (capacity // length))
                leave(capacity, sequences, new)
                sequences += new
                continue
            gap = gaps[at]
            first, n = open_at[gap].pop()
            if not open_at[gap]:
                del open_at[gap], gaps[at]
            each = gap // length
            filled = min(n, left // each)
            if not filled:
                each, filled = left, 1
            plan.append((document, first, each, capacity - gap, length))
            leave(gap, first + filled, n - filled)
            leave(gap - each * length, first, filled)
            document, left = document + filled * each, left - filled * each
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _emit_places(batches: Iterator[pa.RecordBatch], plan) -> Iterator[pa.RecordBatch]:
    plan, before = plan.value
    for batch in batches:
        at = batch.column("at").to_numpy()
        place = before[at >> 33] + (at & ((1 << 33) - 1))
        document, sequence, each, offset, length = plan[np.searchsorted(plan[:, 0], place, "right") - 1].T
        step = place - document
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sequence + step // each), pa.array(offset + step % each * length)],
                                         names=["row", "sequence_id", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to rows with a ``length`` from 1 to ``capacity``, so that
    each sequence is filled from offset 0 without gaps. All other columns are carried along;
    input columns named like the added ones are replaced."""
    added = ("sequence_id", "offset")
    kept = pieces.select(*[F.col(f"`{c}`") for c in pieces.columns if c not in added])
    ordered = written(kept.repartitionByRange("length", F.xxhash64(*kept.columns)).sortWithinPartitions("length")
                      .select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "sorted-by-length")
    lengths = {r[0]: r[1] for r in ordered.groupBy("row.length").count().collect()}
    parts = {r[0]: r[1] for r in ordered.groupBy(F.shiftright("at", 33)).count().collect()}
    before = np.cumsum([0, *(parts.get(i, 0) for i in range(max(parts, default=0)))])
    shared = pieces.sparkSession.sparkContext.broadcast((best_fit_plan(lengths, capacity), before))
    return ordered.mapInArrow(partial(_emit_places, plan=shared),
                              f"row {ordered.schema['row'].dataType.simpleString()}, sequence_id long, offset long").select("row.*", *added)


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids."""
    pieces = tokenized_pieces(docs, tokenizer_file, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(pieces, "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens."""
    return packed_documents(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
