"""Formats conversations as training text with a loss mask, and reads them back.

A turn is written as ``<|role|>``, a line end, its text, ``<|end|>`` and a line end. Texts may
hold such marks, or those of other chat formats, without breaking the template: a backslash
inside each keeps them from acting, and is taken out again on reading.

Formatting is columnar. For all turns of an Arrow batch the lengths of headers, texts and
footers give every segment's place by one running sum, and one indexed copy for each of the
three moves all their bytes into a single preallocated buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.text import utf8

#: Strings that mark turns or texts here or in other formats.
CONTROLS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"

_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
_FORMATTED = "conv_id long, text string, loss_spans array<struct<start:long,end:long>>"


def escaped(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in CONTROLS:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return texts


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _assembled(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the columns, row by row, and the start of each column in each row (with one
    more entry for the end)."""
    sources = [utf8(c) for c in columns]
    lengths = np.stack([np.diff(offsets) for _, offsets in sources], 1)
    starts = np.append(0, np.cumsum(lengths.ravel()))
    out = np.empty(starts[-1], np.uint8)
    for i, (data, offsets) in enumerate(sources):
        shift = starts[:-1].reshape(lengths.shape)[:, i] - offsets[:-1]
        out[np.arange(len(data)) + np.repeat(shift, lengths[:, i])] = data
    return out, starts


def _emit_formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("turns")
        _, roles, texts = turns.flatten().flatten()
        roles = pc.fill_null(roles.cast(pa.large_string()), "")
        header = pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in ("<|", escaped(roles), "|>\n", "")))
        footer = pa.array(["<|end|>\n"], pa.large_string()).take(pa.array(np.zeros(len(texts), np.int64)))
        data, starts = _assembled([header, escaped(pc.fill_null(texts.cast(pa.large_string()), "")), footer])
        first_turn = np.append(0, np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False)))
        offsets = starts[3 * first_turn]
        trained = np.flatnonzero(pc.equal(roles, TRAINED_ROLE).to_numpy(zero_copy_only=False))
        base = offsets[np.searchsorted(first_turn, trained, "right") - 1]
        spans = pa.StructArray.from_arrays([pa.array(starts[3 * trained + 1] - base), pa.array(starts[3 * trained + 2] - base)], names=["start", "end"])
        text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), text.cast(pa.string()), pa.ListArray.from_arrays(pa.array(np.searchsorted(trained, first_turn), pa.int32()), spans)],
            names=["conv_id", "text", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text): conv_id, the formatted
    text, and loss_spans, the byte ranges of the escaped assistant texts.

    Turns follow their number, then role and text where numbers repeat; a turn without number
    comes first. Null roles and texts count as empty. Repeated rows stay, turns without conv_id
    form one conversation, and extra columns are ignored. A conversation is one row by nature,
    so it has to fit in a task."""
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return grouped.mapInArrow(_emit_formatted, _FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


def _emit_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in batches:
        rows = []
        for conversation in batch.to_pylist():
            turns = read_turns(conversation["text"])
            data = conversation["text"].encode()
            loss = "".join(unescaped(data[s["start"]:s["end"]].decode()) for s in conversation["loss_spans"])
            rows.append((conversation["conv_id"], len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                         len(loss), sha256(loss), len(conversation["text"])))
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back from the formatted text alone, and returns
    digests of what was read, to compare with the source."""
    return format_conversations(turns).mapInArrow(
        _emit_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
