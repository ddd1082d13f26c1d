"""Scores how fluent texts are with a Kneser-Ney language model trained on trusted text.

The model predicts each byte from the five before it, with capitals, digits and marks in
classes of their own; bytes beyond ASCII stand for themselves, so every script is modelled.
Interpolated modified Kneser-Ney smoothing joins each order's counts, as distributed tables,
with the totals of their contexts and with the next shorter order. All n-grams of all trusted
texts are kept, so the model grows with the corpus.

Texts never move: they are scored where they are read. The model is dealt out by the three
bytes before the predicted one, into as many parts as keep each at a fixed size. Every part is
broadcast in turn and prices the bytes that fall to it; the sums per text are small rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import finished, read_documents, written
from flowsift.llm.text import BLOCK_BYTES, SOLID, blocks, utf8

ORDER = 6
CLASSES = 256
#: Entries of the model that are broadcast at once, about 100 MB as a lookup table.
PART_ENTRIES = 1 << 22
#: Entries that a task gathers before it hands them on to be summed.
GATHERED = 1 << 22

# Class of every byte: a to z are 0 to 25, then capitals, digits, white space, marks that end
# or join words, and other ASCII characters. Bytes beyond ASCII are classes of their own.
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[:128] = 30
_CLASS[97:123] = np.arange(26)
_CLASS[65:91] = 26
_CLASS[48:58] = 27
_CLASS[~SOLID] = _SPACE = 28
_CLASS[np.frombuffer(b".,;:?!'\"()-", np.uint8)] = 29
_SPACES = np.uint64(sum(_SPACE << 8 * i for i in range(ORDER)))
# A table entry's number holds its classes in 48 bits and above them its order; the entry for
# leaving a context has the order of the n-grams that the context begins, plus 8.
_TAG, _LEAVING = 48, 8
_SPREAD = 0x9E3779B97F4A7C15


def class_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, its class in the low 8 bits and those of the five before it above; a
    text is taken to follow white space."""
    # Read backwards, eight neighbouring bytes are one number with the latest class lowest.
    backwards = np.full(len(data) + 8, _SPACE, np.uint8)
    backwards[:len(data)] = _CLASS[data[::-1]]
    grams = np.ndarray(len(data), "<u8", backwards, strides=(1,))[::-1] & np.uint64(CLASSES**ORDER - 1)
    starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    for step in range(ORDER - 1):
        at = starts + step
        at = at[at < len(data)]
        own = np.uint64(CLASSES ** (step + 1) - 1)
        grams[at] = (grams[at] & own) | (_SPACES & ~own)
    return grams


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of some texts in windows of bounded size, each with the place in it where
    every text starts and ends."""
    for start in range(0, len(data), BLOCK_BYTES):
        end, before = min(start + BLOCK_BYTES, len(data)), max(start - ORDER + 1, 0)
        grams = class_ngrams(data[before:end], np.clip(offsets, before, end) - before)
        yield grams[start - before:], np.clip(offsets, start, end) - start


def _emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed() -> tuple[np.ndarray, np.ndarray]:
        every, n = np.concatenate(grams), np.concatenate(counts)
        order = every.argsort(kind="stable")
        every = every[order]
        heads = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        return every[heads], np.add.reduceat(n[order], heads)

    def batch() -> pa.RecordBatch:
        found, n = summed()
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["gram", "n"])

    grams, counts, gathered = [], [], 0
    for block in blocks(batches):
        for window, _ in _windows(*utf8(block.column("text"))):
            found, n = np.unique(window, return_counts=True)
            grams.append(found)
            counts.append(n)
            gathered += len(found)
            if gathered > GATHERED:
                found, n = summed()
                grams, counts, gathered = [found], [n], len(found)
                if gathered > GATHERED // 2:
                    yield batch()
                    grams, counts, gathered = [], [], 0
    if grams:
        yield batch()


def _discounts(counts: DataFrame) -> list[float]:
    """What an n-gram seen once, twice, or more often gives up for unseen ones."""
    seen = counts.agg(*[F.count_if(F.col("n") == i).alias(str(i)) for i in (1, 2, 3, 4)]).first()
    if not all(seen):
        return [0.5, 1.0, 1.5]
    base = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(i - (i + 1) * base * seen[i] / seen[i - 1], 0.1), i) for i in (1, 2, 3)]


def _entry(number: Column, tag: int, group: Column | None, p: Column) -> list[Column]:
    return [(number + F.lit(tag << _TAG)).alias("entry"), (F.lit(None).cast("long") if group is None else group).alias("group"), (-F.log2(p)).cast("float").alias("bits")]


def train(texts: DataFrame) -> DataFrame:
    """The model of all ``texts`` (text): entry, group and bits. An entry is an n-gram with the
    cost of its last class after the others, or a context with the cost of leaving it for the
    next shorter one. ``group`` holds the three classes before the predicted one; entries with
    a shorter context have none."""
    seen = {ORDER: written(texts.select("text").mapInArrow(_emit_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "ngram-counts")}
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each class that it follows.
        seen[order] = written(seen[order + 1].groupBy((F.col("gram") % CLASSES**order).alias("gram")).agg(F.count("*").alias("n")), "ngram-counts")
    entries, shorter = [], None
    for order, counts in sorted(seen.items()):
        once, twice, more = _discounts(counts)
        n = F.col("n")
        discount = F.when(n == 1, once).when(n == 2, twice).otherwise(more)
        context = F.shiftright("gram", 8).alias("context")
        contexts = counts.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("left"))
        joined = counts.withColumn("context", context).join(contexts, "context")
        if shorter is None:
            joined = joined.withColumn("lower", F.lit(1.0 / CLASSES))
        else:
            joined = joined.withColumn("suffix", F.col("gram") % CLASSES**(order - 1)).join(shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
        shorter = written(joined.select("gram", ((n - discount) / F.col("total") + F.col("left") * F.col("lower")).alias("p")), "ngram-probabilities")
        near = lambda c: c.bitwiseAND(F.lit(CLASSES**3 - 1)) if order > 3 else None
        entries += [shorter.select(*_entry(F.col("gram"), order, near(F.shiftright("gram", 8)), F.col("p"))),
                    contexts.select(*_entry(F.col("context"), order + _LEAVING, near(F.col("context")), F.col("left")))]
    return reduce(DataFrame.unionAll, entries)


class Costs:
    """Looks up the bits of many entries at once. Entries that share a slot of one table move
    on to the next."""

    def __init__(self, entries: np.ndarray, bits: np.ndarray):
        self.tables = []
        while len(entries):
            factor, shift = np.uint64(_SPREAD * (2 * len(self.tables) + 1) % 2**64), np.uint64(64 - max((2 * len(entries) - 1).bit_length(), 4))
            slots, first = np.unique((entries * factor) >> shift, return_index=True)
            held, cost = np.zeros(1 << (64 - int(shift)), np.uint64), np.zeros(1 << (64 - int(shift)), np.float32)
            held[slots], cost[slots] = entries[first], bits[first]
            self.tables.append((factor, shift, held, cost))
            entries, bits = np.delete(entries, first), np.delete(bits, first)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits of every entry, 0 for unknown ones, and the places of the unknown ones."""
        out, left = np.zeros(len(wanted), np.float32), None
        for factor, shift, held, cost in self.tables:
            slots = ((wanted * factor) >> shift).view(np.int64)
            hit = held[slots] == wanted
            if left is None:
                out, left = cost[slots] * hit, np.flatnonzero(~hit)
                wanted = wanted[left]
            else:
                out[left[hit]] = cost[slots[hit]]
                left, wanted = left[~hit], wanted[~hit]
        return out, np.arange(len(wanted)) if left is None else left

    def price(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last class of every n-gram after the others."""
        out, at = self.find(grams | np.uint64(ORDER << _TAG))
        for order in range(ORDER, 0, -1):
            context = (grams[at] & np.uint64(CLASSES**order - 1)) >> np.uint64(8)
            out[at] += self.find(context | np.uint64((order + _LEAVING) << _TAG))[0]
            if order > 1:
                bits, left = self.find((grams[at] & np.uint64(CLASSES ** (order - 1) - 1)) | np.uint64((order - 1) << _TAG))
                out[at] += bits
                at = at[left]
        out[at] += np.float32(np.log2(CLASSES))
        return out


def _part(group, parts: int):
    """The part that a group of entries falls to, for Spark columns and numpy arrays alike."""
    return group * 40503 % 1000003 % parts


def _emit_bits(batches: Iterator[pa.RecordBatch], model, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    costs = Costs(*model.value)
    for block in blocks(batches):
        data, offsets = utf8(block.column("text"))
        bits = np.zeros(len(offsets) - 1)
        for grams, edges in _windows(data, offsets):
            if parts == 1:
                price = costs.price(grams)
            else:
                own = np.flatnonzero(_part(((grams >> np.uint64(8)) & np.uint64(CLASSES**3 - 1)).astype(np.int64), parts) == part)
                price = np.zeros(len(grams), np.float32)
                price[own] = costs.price(grams[own])
            bits += np.diff(np.append(0, np.cumsum(price, dtype=np.float64))[edges])
        yield pa.RecordBatch.from_arrays([*map(block.column, ("doc_id", "lang", "content")), pa.array(np.diff(offsets)), pa.array(bits)],
                                         names=["doc_id", "lang", "content", "size", "bits"])


def perplexities(docs: DataFrame, model: DataFrame, part_entries: int = PART_ENTRIES) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, text): doc_id, lang, content (a fingerprint of the
    text) and the text's perplexity under ``model``, null for an empty or null text."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "lang", F.xxhash64("text").alias("content"), "text")
    parts = max(1, -(-model.count() // part_entries))
    priced = []
    for part in range(parts):
        own = model.where(F.col("group").isNull() | (_part(F.col("group"), parts) == part)).select("entry", "bits").toArrow()
        shared = spark.sparkContext.broadcast((own.column("entry").to_numpy().view(np.uint64), own.column("bits").to_numpy()))
        found = rows.mapInArrow(partial(_emit_bits, model=shared, part=part, parts=parts), "doc_id long, lang string, content long, size long, bits double")
        priced.append(written(found.withColumn("first", F.lit(int(part == 0))), "text-bits"))
        shared.unpersist()
    # Repeated rows cost the same; they are summed together and then told apart again.
    return (reduce(DataFrame.unionAll, priced).groupBy("doc_id", "lang", "content", "size").agg(F.sum("bits").alias("bits"), F.sum("first").cast("int").alias("copies"))
            .withColumn("perplexity", F.when(F.col("size") > 0, F.pow(F.lit(2.0), F.col("bits") / F.col("copies") / F.col("size"))))
            .select("doc_id", "lang", "content", "perplexity", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy"))


def score(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, lang, perplexity and kept.

    ``trusted`` lists the ids (doc_id) of trusted documents. The model learns from four fifths
    of their texts; the others, which it has not seen, set the limits: a row is kept if its
    perplexity is at most their given quantile in its language. A language without such a text
    takes the quantile over all of them. An empty or null text has no perplexity and is not
    kept. Repeated rows stay."""
    # Copies of a text fall on the same side.
    unseen = lambda content: F.pmod(content, F.lit(5)) == 0
    trusted = trusted.select("doc_id")

    def build() -> DataFrame:
        texts = docs.select("doc_id", "text").join(trusted, "doc_id", "left_semi").where(~unseen(F.xxhash64("text")))
        return perplexities(docs, written(train(texts), "language-model"))

    scored = finished(docs.sparkSession, build, "perplexities")
    good = scored.where(unseen(F.col("content")) & F.col("perplexity").isNotNull()).join(trusted, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    overall = good.agg(limit.alias("overall"))
    by_language = good.groupBy("lang").agg(limit.alias("own"))
    return (scored.join(by_language, "lang", "left").crossJoin(overall)
            .select("doc_id", "lang", "perplexity", F.coalesce(F.col("perplexity") <= F.coalesce("own", "overall"), F.lit(False)).alias("kept")))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and
    whether it is low enough for the document's language."""
    return score(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels").where("quality = 1 and toxic = 0"))
