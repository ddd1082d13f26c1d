"""Removes word passages that repeat across documents, found by recompression.

Recompression rewrites each document in rounds. One round names every run of one repeated
symbol; the next rounds name neighbouring pairs, where a bit of each symbol's name says
whether it may only open or only close a pair. A name is a fingerprint of what it stands for,
so every task gives equal runs and pairs the same name and no dictionary has to be exchanged.
Two equal passages therefore hold the same symbols inside; only symbols near the edges can
differ, because neighbours outside the passage took part in naming them. Each symbol carries
the span of words that decided it. A window whose words include that span must hold the same
symbol wherever the window occurs.

Every window is filed under one such symbol, of the highest level that the window decides.
Windows in a row under the same symbol form a segment. Segments whose symbol occurs in one
document only cannot repeat. Among the rest, segments of equal content are settled at once by
the smallest doc_id, and only one segment per distinct content is compared window by window.
Nothing pairs up the members of a group, however many documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import finished, read_documents, row_key, spread_join, written
from flowsift.llm.text import blocks, mixed, prefix_sums, span_hashes, utf8, word_hashes, word_spans

#: Rounds that name pairs, after the one that names runs. Symbols then hold about 5 words.
PAIR_ROUNDS = 6

_STEP = np.uint64(0xD1342543DE82EF95)
_SALTS = np.random.default_rng(7).integers(0, 2**63, PAIR_ROUNDS + 1, dtype=np.int64).astype(np.uint64)


class _Symbols:
    """The symbols of one level in text order: name, words covered [start, end), words that
    decided the symbol [low, high), and whether it opens or closes its document. A span that
    would need words beyond the document reaches one word past it, so no window holds it."""

    __slots__ = ("name", "start", "end", "low", "high", "opens", "closes")

    def __init__(self, name, start, end, low, high, opens, closes):
        self.name, self.start, self.end = name, start, end
        self.low, self.high, self.opens, self.closes = low, high, opens, closes

    def low_before(self) -> np.ndarray:
        return np.where(self.opens, self.start - 1, np.concatenate((self.low[:1], self.low[:-1])))

    def high_after(self) -> np.ndarray:
        return np.where(self.closes, self.end + 1, np.concatenate((self.high[1:], self.high[-1:])))


def _words_as_symbols(hashes: np.ndarray, first_word: np.ndarray) -> _Symbols:
    at = np.arange(len(hashes))
    opens, closes = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    filled = first_word[1:] > first_word[:-1]
    opens[first_word[:-1][filled]] = True
    closes[first_word[1:][filled] - 1] = True
    return _Symbols(hashes, at, at + 1, at, at + 1, opens, closes)


def _name_runs(s: _Symbols) -> _Symbols:
    """Each maximal run of one symbol becomes one symbol."""
    starts = np.ones(len(s.name), bool)
    starts[1:] = (s.name[1:] != s.name[:-1]) | s.opens[1:]
    head = np.flatnonzero(starts)
    tail = np.append(head[1:], len(s.name)) - 1
    length = (tail - head + 1).astype(np.uint64)
    name = np.where(length > 1, mixed(s.name[head] + length * _STEP), s.name[head])
    return _Symbols(name, s.start[head], s.end[tail], s.low_before()[head], s.high_after()[tail],
                    s.opens[head], s.closes[tail])


def _name_pairs(s: _Symbols, number: int) -> _Symbols:
    """An opening symbol followed by a closing one becomes one symbol."""
    salt = _SALTS[number]
    closing = (mixed(s.name + salt) & np.uint64(1)).astype(bool)
    pair = np.zeros(len(closing), bool)
    pair[:-1] = ~closing[:-1] & closing[1:] & ~s.closes[:-1]
    low = np.where(closing, s.low_before(), s.low)
    high = np.where(closing, s.high, s.high_after())
    kept = np.ones(len(closing), bool)
    kept[1:] = ~pair[:-1]
    at = np.flatnonzero(kept)
    paired = pair[at]
    last = at + paired
    name = np.where(paired, mixed(s.name[at] * _STEP + s.name[last] + salt), s.name[at])
    return _Symbols(name, s.start[at], s.end[last], low[at], high[at], s.opens[at], s.closes[last])


def _least_in_ranges(keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each non-empty range, the position of its smallest key (the leftmost of equals)."""
    level = np.frexp(end - start)[1] - 1
    out = np.empty(len(start), np.int64)
    best = np.arange(len(keys))
    for j in range(int(level.max(initial=0)) + 1):
        if j:
            half = 1 << (j - 1)
            left, right = best[:-half], best[half:]
            best = np.where(keys[left] <= keys[right], left, right)
        here = np.flatnonzero(level == j)
        left, right = best[start[here]], best[end[here] - (1 << j)]
        out[here] = np.where(keys[left] <= keys[right], left, right)
    return out


def segments_of(hashes: np.ndarray, first_word: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Segments of all documents in a block: symbol name, content fingerprint, document, first
    window and number of windows."""
    counts = np.maximum(np.diff(first_word) - window + 1, 0)
    at = np.repeat(first_word[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    if not len(at):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    levels = [_words_as_symbols(hashes, first_word)]
    levels.append(_name_runs(levels[0]))
    for number in range(1, PAIR_ROUNDS + 1):
        levels.append(_name_pairs(levels[-1], number))
    name, place = np.zeros(len(at), np.uint64), np.zeros(len(at), np.int64)
    todo = np.arange(len(at))
    for s in reversed(levels):
        start = np.searchsorted(s.low, at[todo])
        end = np.searchsorted(s.high, at[todo] + window, "right")
        held = end > start
        chosen = _least_in_ranges(mixed(s.name), start[held], end[held])
        name[todo[held]], place[todo[held]] = s.name[chosen], s.start[chosen]
        todo = todo[~held]
        if not len(todo):
            break
    new = np.ones(len(at), bool)
    new[1:] = (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (at[1:] != at[:-1] + 1)
    head = np.flatnonzero(new)
    n = np.diff(np.append(head, len(at)))
    first = at[head]
    document = np.searchsorted(first_word, first, "right") - 1
    content = span_hashes(prefix_sums(hashes), first, first + n - 1 + window)
    return name[head], content, document, first - first_word[document], n


def _hashed_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(block.column("text"))
    starts, ends, first_word = word_spans(data, offsets)
    return word_hashes(data, starts, ends), first_word


def _emit_segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        name, content, document, first, n = segments_of(*_hashed_words(block), window)
        yield pa.RecordBatch.from_arrays(
            [pa.array(name.view(np.int64)), pa.array(content.view(np.int64)), block.column("id").take(pa.array(document)),
             block.column("key").take(pa.array(document)), pa.array(first), pa.array(n)],
            names=["name", "content", "id", "key", "first", "n"])


def _emit_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, first_word = _hashed_words(block)
        segments = block.column("segments")
        document = np.repeat(np.arange(block.num_rows), segments.value_lengths().to_numpy(zero_copy_only=False))
        first, n = (x.to_numpy(zero_copy_only=False) for x in segments.flatten().flatten())
        each = np.repeat(np.arange(len(n)), n)
        at = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
        inside = first_word[document[each]] + at
        content = span_hashes(prefix_sums(hashes), inside, inside + window)
        rows = pa.array(document[each])
        yield pa.RecordBatch.from_arrays(
            [pa.array(content.view(np.int64)), block.column("id").take(rows), block.column("key").take(rows), pa.array(at)],
            names=["content", "id", "key", "first"])


def _emit_kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(block.column("text").cast(pa.large_binary()), block.column("spans")):
            words = (text.as_py() or b"").split()
            n_words.append(len(words))
            if spans.is_valid:
                keep = np.ones(len(words), bool)
                for first, n in zip(*(x.to_pylist() for x in spans.values.flatten())):
                    keep[first:first + n] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        added = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        yield pa.RecordBatch.from_arrays([block.column("row"), *added], names=["row", "kept_text", "n_words", "n_removed"])


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """For rows (id, key, text): by key, the word spans covered by a window that also starts in
    a row with a smaller id."""
    segments = texts.mapInArrow(partial(_emit_segments, window=window), "name long, content long, id long, key long, first long, n long")
    shared = written(segments.groupBy("name").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"),
                                                  (F.min("content") < F.max("content")).alias("varied"))
                     .where("a < b").select("name", "varied", "n"), "shared-names")
    total = shared.agg(F.sum("n")).first()[0] or 0
    # The number of windows is called n in segments too.
    candidates = written(spread_join(segments.withColumnRenamed("n", "windows"), shared, ["name"], total), "shared-segments")
    earliest = candidates.groupBy("name", "content").agg(F.min("id").alias("earliest"), F.count("*").alias("n"))
    judged = spread_join(candidates, earliest, ["name", "content"], total).withColumnRenamed("windows", "n")
    whole = judged.where("id > earliest").select("key", "first", (F.col("n") + window - 1).alias("n"))
    open_segments = (judged.where("id = earliest and varied").groupBy("key")
                     .agg(F.collect_list(F.struct("first", "n")).alias("segments")))
    windows = written(texts.join(open_segments, "key").mapInArrow(
        partial(_emit_windows, window=window), "content long, id long, key long, first long"), "open-windows")
    earliest = windows.groupBy("content").agg(F.min("id").alias("earliest"))
    single = (windows.join(earliest, "content").where("id > earliest")
              .select("key", "first", F.lit(window).cast("long").alias("n")))
    return whole.unionByName(single).groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds kept_text, n_words and n_removed to every row.

    A window is ``window`` consecutive words of one text. Removed is each word covered by a
    window that also starts in a row with a smaller id. Windows are judged on the given texts,
    not on what other removals leave. kept_text joins the remaining words by one space.

    A null text has no words. A row without id comes after all others. Rows with the same id
    take nothing from each other. Repeated rows stay. Input columns named like the added ones
    are replaced."""
    added = ("kept_text", "n_words", "n_removed")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"),
                       F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"), F.col(text_column).alias("text"))
    rows = rows.withColumn("key", row_key("id", "text"))
    spans = finished(docs.sparkSession, lambda: repeated_spans(rows.select("id", "key", "text"), window), "repeated-spans")
    joined = rows.join(spans, "key", "left").select("row", F.col("text"), "spans")
    kept = joined.mapInArrow(_emit_kept, f"row {rows.schema['row'].dataType.simpleString()}, kept_text string, n_words long, n_removed long")
    return kept.select("row.*", *added)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document's passage of 50 words or more,
    and a digest of the text without them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
