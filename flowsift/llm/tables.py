"""Written intermediate tables and row keys shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.session import work_dir

#: Parts over which spread_join() deals the rows of a very common key.
COMMON_PARTS = 64
#: Folders written since the innermost finished() began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` under the cluster's checkpoint folder and reads it back. This cuts the
    lineage, and what is written outlives the executors that computed it."""
    path = work_dir(df.sparkSession, purpose)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Writes what ``build`` returns, then removes the tables that it wrote on the way, so that
    an operator leaves no more behind than its result."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        result = build()
        _made.reset(outer)
        outer = None
        return written(result, purpose)
    finally:
        if outer is not None:
            _made.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Joins ``rows`` with ``facts``, which hold each key once and, as n, how many of all
    ``total`` rows have it. A key with over a thousandth of the rows is dealt over many parts, so
    that no task gets all of its rows. There are fewer than 1,000 such keys, which bounds what is
    broadcast."""
    common = F.col("n") > F.lit(total / 1000)
    marks = F.broadcast(facts.where(common).select(*keys, F.lit(True).alias("common")))
    dealt = (rows.join(marks, keys, "left")
             .withColumn("part", F.when(F.col("common"), F.pmod(F.xxhash64(*rows.columns), F.lit(COMMON_PARTS))).otherwise(F.lit(0)).cast("int")).drop("common"))
    copies = facts.withColumn("part", F.explode(F.when(common, F.sequence(F.lit(0), F.lit(COMMON_PARTS - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copies.drop("n"), [*keys, "part"]).drop("part")


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Tells rows apart that share an id but not a text; identical rows share their key."""
    return F.xxhash64(F.col(doc_id), F.col(text))
