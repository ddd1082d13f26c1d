"""Exact ranked search: the documents that match each query text best by weighted terms.

A term scores more the rarer it is among documents, and the more often a document holds it for
its length. A first pass over the texts keeps, per document, only how often it holds terms of
the queries. A second pass compares two hierarchies: queries in groups and groups of groups, and
documents in batches and batches of batches. Every node holds the largest value of each term
below it, so the product of two nodes bounds the score of all pairs between them. Where that
bound can't reach the weakest of the scores that the group's queries hold at their last rank,
the whole batch is skipped; what remains is compared more finely, down to single pairs. No match
is lost, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsift.llm.tables import read_documents, written
from flowsift.llm.text import LETTERS, LOWERED, blocks, utf8, word_hashes, word_spans

#: By byte: part of a term, that is an ASCII letter or digit or part of a character beyond ASCII.
TERM = LETTERS.copy()
TERM[48:58] = True
#: Query texts searched for in one pass over the documents.
PASS_ITEMS = 10_000
#: Parts of a node in either hierarchy.
FANOUT = 8
#: Cells of the table (terms by documents) that a task fills at once.
TABLE_CELLS = 1 << 22

FOUND = "item long, doc_id long, score long"


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms of some texts, and where each text's terms start."""
    data, offsets = utf8(texts)
    data = LOWERED[data]
    starts, ends, first = word_spans(data, offsets, TERM)
    return word_hashes(data, starts, ends), first


@dataclass
class Node:
    """One query or a group of them: their terms, the largest weight of each, and the parts."""
    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    parts: list[Node] = field(default_factory=list)


def _group(parts: list[Node]) -> Node:
    terms = np.unique(np.concatenate([part.terms for part in parts]))
    most = np.zeros(len(terms), parts[0].weights.dtype)
    for part in parts:
        at = np.searchsorted(terms, part.terms)
        most[at] = np.maximum(most[at], part.weights)
    return Node(np.concatenate([part.items for part in parts]), terms, most, parts)


def item_tree(terms: np.ndarray, first: np.ndarray, weights: np.ndarray) -> Node:
    """The hierarchy of queries. Those whose heaviest terms are alike stand together. Weights are
    doubles as long as all sums stay exact, because these multiply faster."""
    longest = int(np.diff(first).max())
    kind = np.float64 if longest * int(weights.max()) * 10**6 < 2**53 else np.int64
    level = []
    for item in np.flatnonzero(np.diff(first)):
        own, times = np.unique(terms[first[item]:first[item + 1]], return_counts=True)
        level.append(Node(np.array([item]), own, (times * weights[own]).astype(kind)))
    level.sort(key=lambda node: int(node.terms[node.weights.argmax()]))
    while len(level) > 1:
        level = [_group(level[at:at + FANOUT]) for at in range(0, len(level), FANOUT)]
    return level[0]


class Best:
    """The k best documents of every query so far; equal scores go to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores, self.ids = np.zeros((items, k), np.int64), np.full((items, k), np.iinfo(np.int64).max)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]

    def least(self, items: np.ndarray) -> np.ndarray:
        """What a document must score at least to be listed: above 0 in any case."""
        return np.maximum(self.scores[items, -1], 1)


def _search(node: Node, maxima: list[np.ndarray], level: int, columns: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Compares a node of queries with columns of one level of documents (0: single ones, whose
    bounds are their scores), then the parts of both wherever a match remains possible."""
    bounds = node.weights @ maxima[level][node.terms][:, columns]
    reached = bounds >= best.least(node.items).min()
    columns = columns[reached]
    if not len(columns):
        return
    if node.parts:
        for part in node.parts:
            _search(part, maxima, level, columns, ids, best)
    elif level:
        _search(node, maxima, level - 1, (columns[:, None] * FANOUT + np.arange(FANOUT)).ravel(), ids, best)
    else:
        best.add(int(node.items[0]), bounds[reached].astype(np.int64), ids[columns])


def _emit_best(batches: Iterator[pa.RecordBatch], tree, items: int, terms: int, texts: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of one task for every query."""
    root, best = tree.value, Best(items, k)
    whole = FANOUT * FANOUT
    size = max(1, TABLE_CELLS // terms // whole) * whole
    heaviest = np.zeros(terms)
    heaviest[root.terms] = root.weights
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            held, times = part.column("terms").flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
            document = np.repeat(np.arange(part.num_rows), np.diff(part.column("terms").offsets.to_numpy()))
            length = 75 + 25 * part.column("n").to_numpy() * texts // words
            values = 10**9 * times // (1000 * times + 12 * length[document])
            # Documents that can score alike stand in one batch, so that its maxima are close.
            order = np.argsort(-np.bincount(document, heaviest[held] * values, part.num_rows), kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            table = np.zeros((terms, -(-part.num_rows // whole) * whole), root.weights.dtype)
            table[held, place[document]] = values
            maxima = [table]
            for _ in range(2):
                maxima.append(maxima[-1].reshape(terms, -1, FANOUT).max(axis=2))
            ids = np.zeros(table.shape[1], np.int64)
            ids[:part.num_rows] = part.column("doc_id").to_numpy()[order]
            _search(root, maxima, 2, np.arange(maxima[2].shape[1]), ids, best)
    item, rank = np.nonzero(best.scores)
    yield pa.RecordBatch.from_pydict({"item": item, "doc_id": best.ids[item, rank], "score": best.scores[item, rank]})


def _emit_vectors(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    """How many terms each text has, and how often it holds those of the vocabulary."""
    known = vocabulary.value
    for block in blocks(batches):
        hashes, first = term_hashes(block.column("text"))
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hits = known[at] == hashes
        document = np.repeat(np.arange(block.num_rows), np.diff(first))
        cells, times = np.unique(document[hits] * len(known) + at[hits], return_counts=True)
        offsets = np.searchsorted(cells, np.arange(block.num_rows + 1) * len(known)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(offsets, (cells % len(known)).astype(np.int32)),
             pa.ListArray.from_arrays(offsets, times.astype(np.int32))], names=["doc_id", "n", "terms", "times"])


def _search_pass(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame | None:
    """The k best documents for each of some query texts; None if there can't be any."""
    spark = docs.sparkSession
    hashes, first = term_hashes(pa.array(texts, pa.string()))
    if not len(hashes):
        return None
    known, terms = np.unique(hashes, return_inverse=True)
    vectors = written(docs.mapInArrow(partial(_emit_vectors, vocabulary=spark.sparkContext.broadcast(known)),
                                      "doc_id long, n long, terms array<int>, times array<int>").where("n > 0"), "term-vectors")
    total = vectors.agg(F.count("*").alias("texts"), F.sum("n").alias("words")).first()
    if not total["texts"]:
        return None
    holders = np.zeros(len(known))
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = n
    weights = np.floor(1000 * np.log((2 * total["texts"] + 2) / (2 * holders + 1))).astype(np.int64)
    tree = spark.sparkContext.broadcast(item_tree(terms, first, weights))
    found = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(
        partial(_emit_best, tree=tree, items=len(texts), terms=len(known), texts=total["texts"], words=total["words"], k=k), FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k documents that match each query text best: item_id, rank from 1, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns play no part. Every
    row of items is searched for, repeated ones too. Only scores above 0 count, and equal scores
    go to the smaller doc_id. A null or empty text has no terms, so it neither finds nor is
    found. Documents without an id count in the statistics but are not listed."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    id_type = items.schema["item_id"].dataType
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long").withColumn("item_id", F.col("item_id").cast(id_type))
    rows = items.select("item_id", "text").toLocalIterator()
    while batch := list(islice(rows, PASS_ITEMS)):
        found = _search_pass(docs, [row.text for row in batch], k)
        if found is not None:
            named = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(batch)], f"item long, item_id {id_type.simpleString()}")
            out = out.unionByName(found.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"), 20)
