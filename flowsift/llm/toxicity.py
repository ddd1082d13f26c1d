"""Scores texts for toxicity from weak voters, a model of how far to trust them, and a linear
classifier.

Voters are groups of lexicon terms and a few surface patterns. The lexicon is mined from
labelled texts: words and word beginnings that toxic texts hold far more often than chance
allows. A generative label model then estimates, by expectation-maximisation, how often each
voter fires on toxic and on other texts, and how strongly voters repeat each other; voters
that say the same thing share one voice. Its posterior labels train a logistic regression
that scores every document from what the voters counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm.language_id import held_out
from flowsift.llm.tables import read_documents, written
from flowsift.llm.text import LETTERS, LOWERED, blocks, utf8, word_hashes, word_spans

#: Labelled documents that the label model and the classifier are fitted on, by default. The
#: lexicon is mined from all labelled ones.
SAMPLE_ROWS = 20_000
LEXICON_VOTERS = 12
#: Share of the toxic texts that must hold a term. It bounds the lexicon by the number of
#: different terms in 10,000 texts, however many texts are labelled.
RAREST_TERM = 1e-4
#: Lengths in bytes of the word beginnings that count as terms, besides whole words (0).
BEGINNINGS = (0, 4, 5)
#: How sure the label model is of a given label when it weighs it against the voters.
LABEL_TRUST = 0.98

_BANG, _CAPITALS = 33, np.zeros(256, bool)
_CAPITALS[65:91] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every word (columns: whole, and each beginning) and its document."""
    starts, ends, first_word = word_spans(data, offsets, LETTERS)
    lowered = LOWERED[data]
    hashes = [word_hashes(lowered, starts, np.minimum(ends, starts + cut) if cut else ends) + np.uint64(cut) for cut in BEGINNINGS]
    return np.stack(hashes, 1), np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))


def _emit_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes, document = _terms(*utf8(block.column("text")))
        terms, term = np.unique(hashes.ravel(), return_inverse=True)
        # Every term once per document.
        term, document = np.divmod(np.unique(term * block.num_rows + np.repeat(document, hashes.shape[1])), block.num_rows)
        toxic = block.column("toxic").to_numpy(zero_copy_only=False)[document]
        if len(terms):
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.bincount(term, toxic).astype(np.int64)), pa.array(np.bincount(term))],
                                             names=["term", "toxic", "n"])


def mine_lexicon(labelled: DataFrame) -> np.ndarray:
    """Terms that occur in so many more toxic than other texts (text, toxic 0 or 1) that chance
    doesn't explain it even for one of all terms, the most frequent first."""
    rows, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == rows:
        return np.zeros(0, np.uint64)
    counts = labelled.mapInArrow(_emit_term_counts, "term long, toxic long, n long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    surprise = F.col("toxic") * F.log(F.col("toxic") / F.col("n") / (toxic / rows))  # in nats, for terms found in toxic texts mostly
    found = (counts.where((F.col("toxic") >= 0.8 * F.col("n")) & (surprise > F.lit(12.0)) & (F.col("toxic") >= RAREST_TERM * toxic))
             .orderBy(F.desc("toxic"), "term").select("term").toPandas())
    return found["term"].to_numpy(np.int64).view(np.uint64)


class Voters:
    """Counts, for every text, the hits of each voter: lexicon groups, then exclamation marks
    and capitals as tenths of the letters."""

    def __init__(self, lexicon: np.ndarray):
        order = np.argsort(lexicon)
        self.terms, self.group = lexicon[order], order % LEXICON_VOTERS
        self.near = np.zeros(1 << 16, bool)
        self.near[(lexicon >> np.uint64(48)).astype(np.int64)] = True

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.zeros((len(offsets) - 1, LEXICON_VOTERS + 2))
        if not len(data):
            return out
        hashes, document = _terms(data, offsets)
        if len(self.terms):
            word, column = np.nonzero(self.near[(hashes >> np.uint64(48)).astype(np.int64)])
            hashes = hashes[word, column]
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            hit = self.terms[at] == hashes
            np.add.at(out, (document[word[hit]], self.group[at[hit]]), 1)
        for column, marks in ((-2, data == _BANG), (-1, _CAPITALS[data])):
            sums = np.append(0, np.cumsum(marks))
            out[:, column] = 10 * np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1)
        return out


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The label model: probability that each text is toxic, from 0/1 votes (texts x voters)
    and the given labels, which count as one more voter of known accuracy."""
    given = np.where(labels == 1, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    belief = np.where(labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    for _ in range(rounds):
        prior = (belief.sum() + 1) / (len(belief) + 2)
        fires = [(w @ votes + 0.5) / (w.sum() + 1) for w in (1 - belief, belief)]
        rest = votes - (1 - belief)[:, None] * fires[0] - belief[:, None] * fires[1]
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        together = np.abs(rest.T @ rest / len(rest) / np.outer(spread, spread))
        voice = 1 / np.maximum(together.sum(0), 1)
        weights = (votes @ (voice * (np.log(fires[1]) - np.log(fires[0])))
                   + (1 - votes) @ (voice * (np.log1p(-fires[1]) - np.log1p(-fires[0]))))
        belief = 1 / (1 + np.exp(-np.clip(weights + given + np.log(prior / (1 - prior)), -30, 30)))
    return belief


@dataclass
class Classifier:
    """Voters and the weights of their saturating counts."""

    voters: Voters
    weights: np.ndarray

    def score(self, hits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(hits) @ self.weights, -30, 30)))


def _inputs(hits: np.ndarray) -> np.ndarray:
    lexicon = hits[:, :LEXICON_VOTERS]
    return np.column_stack((np.ones(len(hits)), np.log1p(hits), np.log1p(lexicon.sum(1)), (lexicon > 0).sum(1)))


def _fit(inputs: np.ndarray, belief: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag([1e-6, *[decay] * (len(weights) - 1)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - belief) + penalty @ weights
        weights -= np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + penalty, slope)
    return weights


def train(labelled: DataFrame, sampled: Column | None = None) -> Classifier:
    """Mines the lexicon from all labelled texts (text, toxic 0 or 1), then fits the label model
    and the classifier on the rows that ``sampled`` marks (default: all). What the voters count
    in these rows is gathered on the driver, so their number must be bounded."""
    voters = Voters(mine_lexicon(labelled))
    columns = [f"v{i}" for i in range(LEXICON_VOTERS + 2)]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("toxic").cast(pa.int64()), *map(pa.array, voters.hits(*utf8(block.column("text"))).T)], names=["toxic", *columns])

    sample = labelled if sampled is None else labelled.where(sampled)
    rows = sample.mapInArrow(emit, "toxic long, " + ", ".join(f"{c} double" for c in columns)).toPandas().sort_values(["toxic", *columns])
    hits, labels = rows[columns].to_numpy(), rows["toxic"].to_numpy()
    if not len(labels):
        return Classifier(voters, np.zeros(_inputs(np.zeros((1, len(columns)))).shape[1]))
    votes = np.column_stack((hits[:, :LEXICON_VOTERS] > 0, hits[:, -2] > 0.1, hits[:, -1] > 5)).astype(float)
    return Classifier(voters, _fit(_inputs(hits), posterior_labels(votes, labels)))


def _emit_scores(batches: Iterator[pa.RecordBatch], classifier) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        score = classifier.value.score(classifier.value.voters.hits(*utf8(block.column("text"))))
        yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(score)], names=["row", "score"])


def score(docs: DataFrame, classifier: Classifier, text_column: str = "text") -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, to every row. A null text counts
    as empty; both get what a text without any hit gets. Repeated rows stay; an input column
    named ``score`` is replaced."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "score"]).alias("row"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    return rows.mapInArrow(partial(_emit_scores, classifier=shared), f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity score and verdict of every document; a third is held out from training. The
    label model is fitted on at most ``sample_rows`` labelled documents, drawn by a hash."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = (read_documents(spark, data_dir, "labels").where(F.col("toxic").isin(0, 1) & ~held_out(3, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")))
    sample = labels.select("doc_id", F.lit(True).alias("sampled")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labels = written(labels.join(F.broadcast(sample), "doc_id", "left"), "labelled-ids")
    labelled = written(docs.join(labels, "doc_id").select("text", "toxic", "sampled"), "labelled-texts")
    scored = score(docs, train(labelled, F.col("sampled")))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
