"""Encodes texts into the pieces of a SentencePiece vocabulary, and decodes them exactly.

The vocabulary's own library merges characters into pieces, so the ids are those that a model
trained with the vocabulary expects.

Giant documents are cut into chunks that different tasks encode. Where no piece of the vocabulary
holds the two characters beside a cut, as at the start of a word, the chunks' ids only have to be
joined. Long runs without such a place (encoded data, one repeated letter) are cut anywhere, and
the best path through the whole run is found by a parallel scan. Merging gives exactly the sequence
in which every two neighbours stay as they are when merged alone. So neighbours that fit weigh 0,
all others minus infinity, and one sequence has a sum of 0. The state at a cut is the piece over
it. Each chunk yields the pairs of states at its two ends that a path of weight 0 connects, which
are the finite entries of its transfer matrix. Combining the matrices fixes the state at every
cut, and each chunk then traces its own path back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import read_documents
from flowsift.llm.text import blocks

#: Characters of a chunk, to which the rest of its last word is added; longer documents are split.
CHUNK_CHARACTERS = 32_768
#: The state at a cut is coded as the piece's end beyond the cut times this, plus its length.
_STATE = 1 << 16

_SPACE = "▁"  # how vocabularies write a space


class Pieces:
    """A vocabulary whose library encodes, and the bytes that each piece stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = vocabulary = SentencePieceProcessor(model_proto=model)
        self.bytes_of = [b""] * vocabulary.get_piece_size()
        self.known: dict[str, int] = {}
        byte_ids = {}
        for i in range(len(self.bytes_of)):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
                byte_ids[self.bytes_of[i][0]] = i
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                piece = piece.replace(_SPACE, " ")
                if "\n" in piece and len(piece) > 1 or " " in piece.lstrip(" "):
                    raise ValueError("the vocabulary has pieces that join words")
                self.bytes_of[i] = piece.encode()
                self.known[piece] = i
        self.space = vocabulary.piece_to_id(_SPACE)
        self.mark = [byte_ids[b] for b in _SPACE.encode()]
        self.before_line = len(vocabulary.encode("\n"))
        self.longest = max(map(len, self.known))
        self.joined = {piece[i:i + 2] for piece in self.known for i in range(len(piece) - 1)}
        self.fits = lru_cache(100_000)(self._fits)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of texts, each of which is taken to start with a space."""
        out = self.vocabulary.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            if _SPACE in text:
                out[i] = self._encode_marked(text)
        return out

    def _encode_marked(self, text: str) -> list[int]:
        """Writes the character that stands for a space in vocabularies as bytes, because the
        library would turn it into a space."""
        first, *others = text.split(_SPACE)
        ids = self.vocabulary.encode(first) or [self.space]
        for part in others:
            # What follows a line break gets no space in front.
            ids += self.mark + self.vocabulary.encode("\n" + part)[self.before_line:]
        return ids

    def encode_inner(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of texts that continue another one, so that no space is put in front."""
        return [ids[self.before_line:] for ids in self.encode(["\n" + text for text in texts])]

    def _fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when they are merged alone."""
        if left not in self.known or right not in self.known:
            return True  # characters written as bytes never merge
        return self.vocabulary.encode("\n" + left + right)[self.before_line:] == [self.known[left], self.known[right]]

    def paths(self, text: str, start: int, end: int, other: list[int] | None = None) -> list[int]:
        """Continues the sequence whose last piece is text[start:end]. For each position in the
        text, the length of the one piece that can end there, or 0. An empty piece stands for a
        beginning to which anything fits. ``other`` is the result for another beginning: as soon
        as both agree over the length of the longest piece, they agree to the end."""
        last = [0] * (len(text) + 1)
        last[end] = end - start or -1
        alike = 0
        for to in range(end + 1, len(text) + 1):
            for at in range(to - 1, max(end, to - self.longest) - 1, -1):
                if last[at] and (at == to - 1 or text[at:to] in self.known) and (
                        last[at] < 0 or self.fits(text[at - last[at]:at], text[at:to])):
                    last[to] = to - at
                    break
            if other:
                alike = alike + 1 if last[to] == other[to] else 0
                if alike == self.longest:
                    return last[:to + 1] + other[to + 1:]
        return last

    def over(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of every piece that holds the character before the cut."""
        return [(start, end) for start in range(max(0, cut - self.longest), cut) for end in range(cut, min(len(text), start + self.longest) + 1)
                if end == start + 1 or text[start:end] in self.known]

    def transfers(self, text: str, left: int, size: int, final: bool) -> list[tuple[int, int]]:
        """The pairs of states before and after text[left:left + size] that a path connects. State
        0 stands for the beginning and for the end of the run."""
        cut = left + size
        pairs, last = [], None
        for start, end in self.over(text, left) if left else [(0, 0)]:
            state = (end - left) * _STATE + end - start
            last = self.paths(text, start, end, last)
            if final:
                pairs += [(state, 0)] if last[cut] else []
            else:
                pairs += [(state, (to - cut) * _STATE + last[to]) for to in range(cut, len(text) + 1) if last[to] > to - cut]
        return pairs

    def trace(self, text: str, left: int, size: int, before: int, after: int) -> list[int]:
        """Ids of the pieces that follow the state before a chunk, up to the state after it."""
        end = left + before // _STATE
        last = self.paths(text, end - before % _STATE, end)
        to = left + size + after // _STATE
        path = []
        while to > end:
            path.append(text[to - last[to]:to])
            to -= last[to]
        return [i for ids in self.encode_inner(path[::-1]) for i in ids]

    def chunks(self, text: str, characters: int = CHUNK_CHARACTERS) -> Iterator[tuple[str, int, int, bool, bool]]:
        """Cuts a text where no piece can join the characters on both sides. Runs without such a
        place are cut anywhere. Yields the text with what surrounds it in its run, where the
        chunk starts in it, its size, whether it ends its run, and whether its run was cut."""
        start = 0
        while start < len(text):
            end = start + characters
            while end < len(text) and text[end - 1:end + 1] in self.joined:
                end += 1
            end = min(end, len(text))
            if end - start <= 2 * characters:
                yield text[start:end], 0, end - start, True, False
            else:
                for at in range(start, end, characters):
                    to = min(at + characters, end)
                    low = max(start, at - self.longest)
                    yield text[low:min(end, to + self.longest)], at - low, to - at, to == end, True
            start = end

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode()[1:]


_pieces: dict[int, Pieces] = {}  # kept between the tasks of a Python worker


def _loaded(model) -> Pieces:
    key = hash(model.value)
    if key not in _pieces:
        _pieces[key] = Pieces(model.value)
    return _pieces[key]


def _emit_encoded(batches: Iterator[pa.RecordBatch], model, inner: bool = False) -> Iterator[pa.RecordBatch]:
    """Replaces the text, the last column, by its piece ids."""
    pieces = _loaded(model)
    encode_all = pieces.encode_inner if inner else pieces.encode
    for block in blocks(batches):
        ids = pa.array(encode_all(block.column("text").to_pylist()), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*block.columns[:-1], ids], names=[*block.schema.names[:-1], "ids"])


def _emit_chunks(batches: Iterator[pa.RecordBatch], model, characters: int) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(model)
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            for number, chunk in enumerate(pieces.chunks(text.as_py(), characters)):
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (key, number, *chunk)],
                                                 names=["key", "number", "text", "left", "size", "final", "cut"])


def _emit_transfers(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Pairs of connected states, as one list with both states of each pair in a row."""
    pieces = _loaded(model)
    for batch in batches:
        found = [[state for pair in pieces.transfers(*chunk) for state in pair]
                 for chunk in zip(*(batch.column(c).to_pylist() for c in ("text", "left", "size", "final")))]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("number"), pa.array(found, pa.list_(pa.int64()))],
                                         names=["key", "number", "pairs"])


def states_at_cuts(transfers: list[list[int]]) -> list[tuple[int, int]]:
    """The states before and after each chunk of a text, on the one path from state 0 to state 0."""
    reached, kept = {0}, []
    for pairs in transfers:
        kept.append({after: before for before, after in zip(pairs[::2], pairs[1::2]) if before in reached})
        reached = set(kept[-1])
    states, after = [], 0
    for before in reversed(kept):
        states.append((before[after], after))
        after = before[after]
    return states[::-1]


def _emit_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, parts in zip(batch.column("key").to_pylist(), batch.column("parts")):
            numbers, transfers = (x.to_pylist() for x in parts.values.flatten())
            before, after = zip(*states_at_cuts(transfers))
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(numbers)), *map(pa.array, (numbers, before, after))],
                                             names=["key", "number", "before", "after"])


def _emit_traced(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(model)
    for batch in batches:
        ids = [pieces.trace(*chunk) for chunk in zip(*(batch.column(c).to_pylist() for c in ("text", "left", "size", "before", "after")))]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("number"), pa.array(ids, pa.list_(pa.int32()))],
                                         names=["key", "number", "ids"])


def _encode_giants(texts: DataFrame, model, characters: int) -> DataFrame:
    """Ids of each text (key, text), whose chunks are spread over the tasks."""
    chunks = (texts.mapInArrow(partial(_emit_chunks, model=model, characters=characters),
                               "key string, number long, text string, left long, size long, final boolean, cut boolean")
              .repartition("key", "number"))
    ids = "key string, number long, ids array<int>"
    joined = chunks.where("not cut").select("key", "number", "text").mapInArrow(partial(_emit_encoded, model=model, inner=True), ids)
    cut = chunks.where("cut").drop("cut")
    transfers = cut.mapInArrow(partial(_emit_transfers, model=model), "key string, number long, pairs array<long>")
    states = (transfers.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("number", "pairs"))).alias("parts"))
              .mapInArrow(_emit_states, "key string, number long, before long, after long"))
    traced = cut.join(states, ["key", "number"]).mapInArrow(partial(_emit_traced, model=model), ids)
    return (joined.unionByName(traced).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts"))
            .select("key", F.flatten("parts.ids").alias("ids")))


def encode(docs: DataFrame, model_file: str, text_column: str = "text", chunk_characters: int = CHUNK_CHARACTERS) -> DataFrame:
    """Adds ``ids``, the pieces of each whole text, to every row. A null or empty text has none.
    Repeated rows stay; an input column named ids is replaced.

    Texts of ``chunk_characters`` or more are encoded in chunks of about that size.

    The ids equal the library's own, except that the character U+2581 is kept apart from a
    space, so that decoding gives every text back."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "ids"]).alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    giant = F.length("text") >= chunk_characters
    short = rows.where(~giant).mapInArrow(partial(_emit_encoded, model=model), f"row {row_type}, ids array<int>")
    keyed = rows.where(giant).withColumn("key", F.sha2("text", 256))
    texts = keyed.select("key", F.concat(F.lit(" "), "text").alias("text")).dropDuplicates(["key"])
    long = keyed.select("key", "row").join(_encode_giants(texts, model, chunk_characters), "key").select("row", "ids")
    return short.unionByName(long).select("row.*", "ids")


def _emit_decoded(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces = _loaded(model)
    for batch in batches:
        texts = [pieces.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column("ids")]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "decoded"])


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``decoded``, the text that ``ids`` stand for, to every row; null ids give null."""
    with open(model_file, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())
    rows = encoded.select(F.struct(*[F.col(f"`{c}`") for c in encoded.columns if c != "decoded"]).alias("row"), "ids")
    return rows.mapInArrow(partial(_emit_decoded, model=model), f"row {rows.schema['row'].dataType.simpleString()}, decoded string").select("row.*", "decoded")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces every document has, a checksum of them, and whether decoding them gives
    the text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    return decode(encode(texts, model_file), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_pieces"), F.hash("ids").alias("ids_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
