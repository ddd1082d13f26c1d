"""Encodes texts into byte-level BPE tokens from a rank file, and decodes them to raw bytes.

The tiktoken library merges the bytes of each match of a split pattern. Given whole, a very long
run of white space would exhaust its stack, and a giant text would keep one task busy. Texts are
therefore cut first, and only where a match of the pattern ends whatever follows: the tokens of
the parts, put together, are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import read_documents
from flowsift.llm.text import blocks

#: Contractions, letters, digits, other characters (each with a space in front) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a text is cut at the next safe place.
PART_CHARACTERS = 65_536
#: Texts from this length on are encoded by several tasks.
GIANT_CHARACTERS = 1 << 20
#: Runs of white space from this length on are merged apart from the text around them.
LONG_BLANK = 4_096

_BLANK = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: No match of the pattern goes on from a word or sign to white space, nor from a letter of a
#: script without spaces to a punctuation mark.
_SAFE = re.compile(r"(?<=[!-~\w])(?=[ \n])|(?<=[ぁ-ゖァ-ヺ一-龥])(?=[!-/、。！，？])")


def _cut(text: str) -> Iterator[str]:
    start = 0
    while safe := _SAFE.search(text, start + PART_CHARACTERS):
        yield text[start:safe.start()]
        start = safe.start()
    yield text[start:]


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """The parts of a text that can be encoded apart, and whether each is one long run of white
    space. A run leaves its last character to what follows, as the pattern does."""
    start = 0
    for run in re.finditer(f"{_BLANK}{{{LONG_BLANK},}}", text):
        end = run.end() - (run.end() < len(text))
        yield from ((part, False) for part in _cut(text[start:run.start()]))
        yield text[run.start():end], True
        start = end
    yield from ((part, False) for part in _cut(text[start:]))


class Tokens:
    """A vocabulary: the encoder of its rank file, and the bytes of every token."""

    def __init__(self, rank_file: bytes, pattern: str):
        from tiktoken import Encoding

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}
        self.text = Encoding("text", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.blank = Encoding("blank", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def encode(self, part: str, blank: bool) -> bytes:
        """Token ids of a part as little-endian unsigned 32-bit integers."""
        return np.array((self.blank if blank else self.text).encode_ordinary(part), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[tuple[int, str], Tokens] = {}  # kept between the tasks of a Python worker


def _tokens(rank_file, pattern: str) -> Tokens:
    key = hash(rank_file.value), pattern
    if key not in _loaded:
        _loaded[key] = Tokens(rank_file.value, pattern)
    return _loaded[key]


def _emit_encoded(batches: Iterator[pa.RecordBatch], rank_file, pattern: str) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(rank_file, pattern)
    for block in blocks(batches):
        ids = [b"".join(tokens.encode(*part) for part in parts(text)) for text in block.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(ids, pa.binary())], names=["row", "ids"])


def _emit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            for number, (part, blank) in enumerate(parts(text.as_py())):
                yield pa.RecordBatch.from_pydict({"key": [key], "number": [number], "part": [part], "blank": [blank]})


def _emit_encoded_parts(batches: Iterator[pa.RecordBatch], rank_file, pattern: str) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(rank_file, pattern)
    for block in blocks(batches, "part"):
        ids = map(tokens.encode, block.column("part").to_pylist(), block.column("blank").to_pylist())
        yield pa.RecordBatch.from_arrays([block.column("key"), block.column("number"), pa.array(ids, pa.binary())], names=["key", "number", "ids"])


def _emit_decoded(batches: Iterator[pa.RecordBatch], rank_file, pattern: str) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(rank_file, pattern)
    for batch in batches:
        for row in range(0, batch.num_rows, 1_000):
            part = batch.slice(row, 1_000)
            texts = [None if ids is None else tokens.decode(ids) for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.binary())], names=["row", "decoded"])


def _shared(spark: SparkSession, rank_file: str):
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _row(df: DataFrame, columns: Sequence[str]) -> tuple:
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    return row, df.select(row).schema["row"].dataType.simpleString()


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``ids`` to every row: the tokens of its whole text as little-endian unsigned 32-bit
    integers, without special tokens, whose names in a text are ordinary text. A null or empty
    text has none. Repeated rows stay. ``keep`` names the columns to carry along (at least one),
    all if not given; an input column named ids is replaced."""
    ranks = _shared(docs.sparkSession, rank_file)
    row, row_type = _row(docs, [c for c in keep or docs.columns if c != "ids"])
    rows = docs.select(row, F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    giant = F.length("text") >= GIANT_CHARACTERS
    short = rows.where(~giant).mapInArrow(partial(_emit_encoded, rank_file=ranks, pattern=pattern), f"row {row_type}, ids binary")
    keyed = rows.where(giant).withColumn("key", F.sha2("text", 256))
    encoded = (keyed.select("key", "text").dropDuplicates(["key"]).mapInArrow(_emit_parts, "key string, number long, part string, blank boolean")
               .repartition("key", "number").mapInArrow(partial(_emit_encoded_parts, rank_file=ranks, pattern=pattern), "key string, number long, ids binary"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("number", F.hex("ids").alias("ids")))), lambda part: part["ids"])
    whole = encoded.groupBy("key").agg(F.unhex(F.array_join(in_order, "")).alias("ids"))
    return short.unionByName(keyed.select("key", "row").join(whole, "key").select("row", "ids")).select("row.*", "ids")


def decode(encoded: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to every row. They need not be valid
    UTF-8 where ids were cut out of a text. Null ids give null; a column named decoded is
    replaced."""
    row, row_type = _row(encoded, [c for c in encoded.columns if c != "decoded"])
    emit = partial(_emit_decoded, rank_file=_shared(encoded.sparkSession, rank_file), pattern=pattern)
    return encoded.select(row, "ids").mapInArrow(emit, f"row {row_type}, decoded binary").select("row.*", "decoded")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, with digests of its tokens and of what they decode to."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode(read_documents(spark, data_dir), rank_file, keep=["doc_id"])
    return decode(encoded, rank_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
