"""Groups near-duplicate documents by consistent weighted sampling.

A document is a weighted set of its 5-word shingles: how often each occurs, times how rare it
is among all distinct texts. Improved consistent weighted sampling draws samples such that two
documents draw the same one with a probability equal to their weighted Jaccard similarity.
Documents that agree on a whole band of samples become candidates, and the similarity of
candidates is then computed from their texts.

The shingles of a large group of near copies are common because of the group itself. So rarity
changes a weight by a quarter at most, and candidates whose plain similarity reaches the limit
are near duplicates whatever their weighted one is.

Exact copies are merged first. In each band, one leader is compared with all other documents,
and a band whose documents are not connected by then gets a next leader. After two leaders most
bands are connected or used up. A small band that remains is compared whole. Large ones that share
documents are merged into clumps, and a clump is dealt into blocks: every two blocks are compared
whole, in a task of their own, so no pair that shares a band is left out. Memory is bounded by two
blocks; the comparisons grow with the square of a clump that its leaders don't connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.tables import finished, read_documents, written
from flowsift.llm.text import blocks, mixed, prefix_sums, span_hashes, utf8, word_hashes, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 60
BANDS, BAND_SAMPLES = 36, 5  # each sample is in three bands; misses 1 in 5,000 pairs of similarity 0.8
#: Leaders of a band before what remains is compared whole.
LEADERS = 2
#: What a band may hold to be compared by itself; two texts always may.
WHOLE_TEXTS, WHOLE_CHARACTERS = 32, 1 << 22
#: Texts of one block of a clump; a block of long texts has fewer.
BLOCK_TEXTS = 256
#: Shingles share this many counters of how many documents hold them. A counter's share of all
#: documents doesn't depend on the size of the corpus, so rarity means the same at any size.
COUNTERS = 1 << 18
#: Weight of a shingle that one text in RARE or fewer holds; one that all texts hold weighs 1.
MOST_WEIGHT, RARE = 1.25, 1000

_random = np.random.default_rng(11)
_RATES = _random.gamma(2.0, 1.0, 1 << 16).astype(np.float32) + np.float32(1e-4)
_LOG_SIZES = np.log(_random.gamma(2.0, 1.0, 1 << 16) + 1e-9).astype(np.float32)
_FACTORS = _random.integers(0, 2**62, SAMPLES, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
#: The samples of each band: every 12 bands share out all samples anew.
_DEALT = np.concatenate([_random.permutation(SAMPLES) for _ in range(BANDS * BAND_SAMPLES // SAMPLES)]).reshape(BANDS, BAND_SAMPLES)
#: Shingles sampled at once, so that intermediate values stay in the processor's cache.
_STRETCH = 1 << 14
_LOW16 = np.uint64(0xFFFF)
_HASH_BITS = np.uint64(44)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, fingerprint and number of occurrences. A
    text with fewer words than a shingle has one of all its words."""
    starts, ends, first_word = word_spans(data, offsets)
    n_words = np.diff(first_word)
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.repeat(first_word[:-1] - np.cumsum(counts) + counts, counts) + np.arange(len(text))
    hashes = span_hashes(prefix_sums(word_hashes(data, starts, ends)), at, np.minimum(at + SHINGLE_WORDS, first_word[1:][text]))
    keys, n = np.unique((text.astype(np.uint64) << _HASH_BITS) | (hashes >> np.uint64(20)), return_counts=True)
    return (keys >> _HASH_BITS).astype(np.int64), keys & np.uint64((1 << 44) - 1), n


def _emit_document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = np.zeros(COUNTERS, np.int64), 0
    for block in blocks(batches):
        counts += np.bincount((shingle_sets(*utf8(block.column("text")))[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        texts += block.num_rows
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], texts))], names=["counter", "n"])


def rarities(texts: DataFrame) -> np.ndarray:
    """By counter, the weight of its shingles, from 1 to MOST_WEIGHT: the rarer they are among
    ``texts``, the more."""
    counts = texts.select("text").mapInArrow(_emit_document_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    by_counter = np.ones(COUNTERS + 1)
    by_counter[counts["counter"]] += counts["n"]
    rarity = np.log(by_counter[-1] / by_counter[:-1]) / np.log(RARE)
    return (1 + (MOST_WEIGHT - 1) * np.clip(rarity, 0, 1)).astype(np.float32)


def samples(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of each text (rows) that occurs in ``text``."""
    heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    log_weights, spread = np.log(weights).astype(np.float32), mixed(hashes)
    out = np.full((len(heads), SAMPLES), np.inf, np.float32)
    for start in range(0, len(text), _STRETCH):
        end = min(start + _STRETCH, len(text))
        first, last = np.searchsorted(heads, start, "right") - 1, np.searchsorted(heads, end)
        inner = np.maximum(heads[first:last] - start, 0)
        own, weight = spread[start:end], log_weights[start:end]
        for i, factor in enumerate(_FACTORS):
            drawn = own * factor
            drawn ^= drawn >> np.uint64(32)
            rate = _RATES[drawn >> np.uint64(48)]
            shift = ((drawn >> np.uint64(16)) & _LOW16).astype(np.float32) * np.float32(2**-16)
            level = np.floor(weight / rate + shift)
            rank = _LOG_SIZES[(drawn >> np.uint64(32)) & _LOW16] - rate * (level - shift + np.float32(1))
            # The smallest rank names the shingle and its weight level that were drawn.
            out[first:last, i] = np.minimum(out[first:last, i], np.minimum.reduceat(rank, inner))
    return out.view(np.uint32)


def _emit_bands(batches: Iterator[pa.RecordBatch], rarity) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        text, hashes, n = shingle_sets(*utf8(block.column("text")))
        bands = np.zeros((0, BANDS), np.uint64)
        if len(text):
            drawn = samples(text, hashes, n * rarity.value[(hashes % np.uint64(COUNTERS)).astype(np.int64)])
            dealt = drawn.astype(np.uint64)[:, _DEALT]
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), dealt.shape[:2])
            for i in range(BAND_SAMPLES):
                bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + dealt[:, :, i])
        sizes = np.zeros(block.num_rows, np.int64)
        sizes[np.unique(text)] = 1
        per_text = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes * BANDS)), pa.int32()), pa.array(bands.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays([block.column("node"), pc.utf8_length(block.column("text")).cast(pa.int64()), per_text], names=["node", "size", "bands"])


def similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the texts in each row: the plain or the weighted one, whichever is
    larger."""
    (a, x, n), (b, y, m) = shingle_sets(*utf8(left)), shingle_sets(*utf8(right))
    keys = np.append((a.astype(np.uint64) << _HASH_BITS) | x, (b.astype(np.uint64) << _HASH_BITS) | y)
    order = keys.argsort(kind="stable")
    keys, counts, row = keys[order], np.append(n, m)[order], np.append(a, b)[order]
    counter = (np.append(x, y)[order] % np.uint64(COUNTERS)).astype(np.int64)
    both = np.flatnonzero(keys[1:] == keys[:-1])

    def jaccard(weights: np.ndarray) -> np.ndarray:
        shared = np.bincount(row[both], np.minimum(weights[both], weights[both + 1]), len(left))
        return shared / np.maximum(np.bincount(row, weights, len(left)) - shared, 1e-30)

    return np.maximum(jaccard(counts), jaccard(counts * rarity[counter]))


def _emit_similar(batches: Iterator[pa.RecordBatch], rarity, threshold: float) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        alike = pa.array(similarities(block.column("text"), block.column("leader_text"), rarity.value) >= threshold)
        yield block.select(["a", "b"]).filter(alike)


def similar_within(texts: pa.Array, rarity: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs among ``texts`` whose plain or weighted Jaccard similarity reaches the threshold."""
    text, hashes, n = shingle_sets(*utf8(texts))
    _, column, texts_with = np.unique(hashes, return_inverse=True, return_counts=True)
    common = texts_with > 1  # only these can add to what two texts share
    place = np.cumsum(common) - 1
    used = np.flatnonzero(common[column])
    used = used[place[column[used]].argsort(kind="stable")]
    shared_by, columns = text[used], place[column[used]]

    def jaccard(weights: np.ndarray) -> np.ndarray:
        total, weights = np.bincount(text, weights, len(texts)), weights[used]
        shared = np.zeros((len(texts), len(texts)))
        for start in range(0, int(common.sum()), 4096):
            here = slice(*np.searchsorted(columns, (start, start + 4096)))
            dense = np.zeros((len(texts), min(4096, int(common.sum()) - start)), np.float32)
            dense[shared_by[here], columns[here] - start] = weights[here]
            for i in range(len(texts) - 1):
                shared[i, i + 1:] += np.minimum(dense[i], dense[i + 1:]).sum(1)
        return np.triu(shared / np.maximum(total[:, None] + total - shared, 1e-30), 1)

    alike = jaccard(n.astype(np.float32))
    # Weights can change a similarity only so far, so most cells need no second look.
    if ((alike < threshold) & (alike >= threshold / (threshold + MOST_WEIGHT * (1 - threshold)))).any():
        alike = np.maximum(alike, jaccard((n * rarity[(hashes % np.uint64(COUNTERS)).astype(np.int64)]).astype(np.float32)))
    return np.nonzero(np.triu(alike >= threshold, 1))


def first_connected(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of n texts, the first one that the pairs connect it with, be it through others."""
    reached = np.eye(n, dtype=bool)
    reached[left, right] = reached[right, left] = True
    for _ in range(n.bit_length()):
        reached = reached.astype(np.float32) @ reached > 0
    return reached.argmax(axis=1)


def _linked(label: pa.Array, text: pa.Array, rarity: np.ndarray, threshold: float) -> list[pa.Array]:
    """One link for every text that another one connects with, not one per pair."""
    first = first_connected(*similar_within(text, rarity, threshold), len(text))
    linked = np.flatnonzero(first != np.arange(len(first)))
    return [label.take(pa.array(linked)), label.take(pa.array(first[linked]))]


def _emit_linked(batches: Iterator[pa.RecordBatch], rarity, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members in batch.column("members"):
            yield pa.RecordBatch.from_arrays(_linked(members.values.field("label"), members.values.field("text"), rarity.value, threshold), names=["a", "b"])


def _linked_blocks(rarity, threshold: float) -> Callable[[pa.Table], pa.Table]:
    def linked(members: pa.Table) -> pa.Table:
        label, text = (pa.concat_arrays(members.column(name).chunks) for name in ("label", "text"))
        return pa.Table.from_arrays(_linked(label, text, rarity.value, threshold), names=["a", "b"])

    return linked


def open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (band, node, size) of the bands that hold more than one label, with their label,
    the band's leader and its label, its number of texts and their total size."""
    labelled = members.join(labels, "node")
    bands = labelled.groupBy("band").agg(F.min(F.struct("node", "label")).alias("first"), F.min("label").alias("least"), F.max("label").alias("most"),
                                         F.count("*").alias("texts"), F.sum("size").alias("characters"))
    return labelled.join(bands.where("least < most").select("band", F.col("first.node").alias("leader"), F.col("first.label").alias("leader_label"), "texts", "characters"), "band")


def connect(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merges the labels (node, label) that links (a, b) connect into the smallest of each.
    Every step moves all linked labels to their smallest neighbour and shrinks the links."""
    links = written(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moved = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).where("a <> to"), "moved-labels")
        step = lambda df, column: df.join(moved.select(F.col("a").alias(column), "to"), column, "left").withColumn(column, F.coalesce("to", column)).drop("to")
        labels = written(step(labels, "label").select("node", "label"), "labels")
        links = written(step(step(links, "a"), "b").select("a", "b").where("a <> b").distinct(), "links")
    return labels


def paired_blocks(members: DataFrame) -> DataFrame:
    """Deals the texts of large bands (node, leader, size) so that any two texts of a band meet:
    (band, node), where each band is two blocks of a clump, or all of a clump of one block."""
    nodes = members.select("node", "size").distinct()
    clumps = written(connect(nodes.select("node", F.col("node").alias("label")), members.select(F.col("node").alias("a"), F.col("leader").alias("b"))).join(nodes, "node"), "clumps")
    needed = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / WHOLE_CHARACTERS)).cast("int")
    dealt = clumps.join(clumps.groupBy("label").agg(needed.alias("blocks")), "label").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.when(F.col("blocks") == 1, F.array("block")).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    met = dealt.select("label", "node", "block", F.explode(others).alias("other"))
    return met.select(F.xxhash64("label", F.least("block", "other"), F.greatest("block", "other")).alias("band"), "node")


def still_open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (band, node) with their labels, of the bands that hold more than one."""
    labelled = members.join(labels, "node")
    bands = labelled.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    return labelled.join(bands.select("band"), "band")


def document_key() -> Column:
    """Tells apart all documents (doc_id, text) but those equal in both; ids can be null or repeated."""
    return F.md5(F.concat_ws(" ", F.col("doc_id").cast("long"), F.md5(F.coalesce("text", F.lit("")))))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, class_id, n_copies (the rows in its
    class), its document_key() as key, and kept, which marks one key of each class. Texts whose
    plain or weighted Jaccard similarity reaches ``threshold`` share a class, as do those
    connected through others. class_id is the smallest doc_id in the class.

    Texts without words, null ones included, are alike only if they are equal. Repeated rows
    stay and share a class; a class in which no row has an id has the class_id null."""
    return finished(docs.sparkSession, lambda: _classes(docs, threshold), "near-duplicate-classes")


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"), document_key().alias("key")).withColumn("node", F.md5("text"))
    # Equal texts share a node; any of them will do.
    distinct = written(texts.select("node", "text").dropDuplicates(["node"]), "distinct-texts")
    rarity = spark.sparkContext.broadcast(rarities(distinct))
    drawn = written(distinct.mapInArrow(partial(_emit_bands, rarity=rarity), "node string, size long, bands array<long>"), "sampled-bands")
    members = drawn.select("node", "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = written(members.join(shared, "band").select("band", "node", "size"), "band-members")
    candidates = members.select("node").distinct()
    labels = written(candidates.select("node", F.col("node").alias("label")), "labels")
    bodies = written(distinct.join(candidates, "node", "left_semi"), "candidate-texts")
    leader_texts = bodies.select(F.col("node").alias("leader"), F.col("text").alias("leader_text"))
    # Comparing takes far longer than reading, so small partitions must not be merged by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for _ in range(LEADERS):
        rest = written(open_members(members, labels), "open-members")
        pairs = rest.where("label <> leader_label").select("node", "leader", F.col("label").alias("a"), F.col("leader_label").alias("b")).distinct().repartition(tasks, "node")
        similar = (pairs.join(bodies, "node").join(leader_texts, "leader").select("a", "b", "text", "leader_text")
                   .mapInArrow(partial(_emit_similar, rarity=rarity, threshold=threshold), "a string, b string"))
        labels = connect(labels, similar)
        members = rest.where("node <> leader").select("band", "node", "size")
    rest = written(open_members(members, labels), "open-members")
    small = (F.col("texts") == 2) | ((F.col("texts") <= WHOLE_TEXTS) & (F.col("characters") <= WHOLE_CHARACTERS))
    gathered = (still_open(rest.where(small).select("band", "node"), labels).join(bodies, "node").repartition(tasks, "band")
                .groupBy("band").agg(F.collect_list(F.struct("label", "text")).alias("members")).select("members"))
    labels = connect(labels, gathered.mapInArrow(partial(_emit_linked, rarity=rarity, threshold=threshold), "a string, b string"))
    blocks = still_open(paired_blocks(rest.where(~small)), labels).join(bodies, "node").select("band", "label", "text").repartition(tasks, "band")
    labels = connect(labels, blocks.groupBy("band").applyInArrow(_linked_blocks(rarity, threshold), "a string, b string"))
    classes = texts.select("id", "node", "key").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"]
    sizes = classes.groupBy("label").agg(F.min("id").alias("class_id"), F.count("*").alias("n_copies"), first.alias("first"))
    return classes.join(sizes, "label").select(F.col("id").alias("doc_id"), "class_id", "n_copies", "key", (F.col("key") == F.col("first")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select("doc_id", "class_id", "n_copies")
