"""Prepares a document corpus for training: keeps texts in a known language and of good
quality, one of each group of near duplicates, without repeated passages, packed into
sequences. Every stage works on all documents that the stage before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm import language_id, near_duplicates, packing, quality_rules, repeats
from flowsift.llm.tables import read_documents, written


def _apart(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns an operator reads, and the whole document beside them, so that columns which
    the operator adds can't take the place of the document's own."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told; ``lang`` becomes the language found."""
    found = language_id.identify(_apart(docs, "text"), language_id.train(docs.select("text", "lang")))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)
    return found.where(known).select(F.col("document").withField("lang", F.col("lang_pred")).alias("document")).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.rate(_apart(docs, "text")).where("kept").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest doc_id if any
    has one. Documents without an id, or with the id of another text, count like all others."""
    kept = near_duplicates.near_duplicate_classes(docs).where("kept").select("key")
    keyed = _apart(docs, "doc_id", "text").select(near_duplicates.document_key().alias("key"), "document").dropDuplicates(["key"])
    return keyed.join(kept, "key", "left_semi").select("document.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages of 50 words and more out of all documents but the first that holds them;
    documents of which nothing is left go."""
    kept = repeats.remove_repeats(_apart(docs, "doc_id", "text")).where("n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    size = F.length(text).cast(docs.schema["n_chars"].dataType)
    return kept.select(F.col("document").withField("text", text).withField("n_chars", size).alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs the tokens of all documents into sequences of 2048."""
    return packing.packed_documents(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written before the next stage."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
