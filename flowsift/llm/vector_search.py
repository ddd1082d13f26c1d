"""Exact search for the vectors with the largest inner products.

Vectors are quantized to integers and grouped by length into buckets whose lengths differ by
at most a tenth. A few of the longest vectors give every query a first threshold. A query
visits a bucket only if its own length times the bucket's could reach that threshold. There,
the threshold over that product is the cosine a partner must reach at least. A low one rules
out only the shorter vectors of the bucket; a high one also bounds single coordinates, and the
query's largest coordinate then picks the few vectors worth multiplying.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowsift.llm.tables import read_documents, written

#: Lengths in one bucket differ by this factor at most.
BUCKET_RATIO = 1.1
#: Rows of a bucket, and queries, that meet in one task.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
#: Longest vectors that every query is first compared with.
PROBES = 1_024
#: From this local cosine threshold on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.6


def quantized(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """id, vector (floor of scale times each component) and its length. Left out are null and
    empty vectors, those with a null or non-finite component, and rows without id. A repeated
    id counts once, with the smallest of its vectors."""
    vector = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & usable).select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn(
        "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Whole numbers as doubles where products stay exact, so that they multiply fast."""
    whole = np.stack(vectors.to_list()).astype(np.int64)
    return whole.astype(np.float64) if float(np.abs(whole).max()) ** 2 * whole.shape[1] < 2**52 else whole


def _products(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    exact = candidates.dtype == query.dtype
    return (candidates @ query if exact else candidates.astype(np.int64) @ query.astype(np.int64)).astype(np.int64)


def _search_bucket(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of one block of vectors for each query that reach its threshold."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    vectors = vectors.sort_values(["length", "id"], ascending=[False, True])
    ids, lengths, matrix = vectors["id"].to_numpy(), vectors["length"].to_numpy(), _matrix(vectors["vector"])
    wanted = _matrix(queries["vector"])
    unit = matrix / np.maximum(lengths, 1e-300)[:, None]
    by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    found = []
    for query_id, query, length, threshold in zip(queries["id"], wanted, queries["length"], queries["threshold"]):
        # Floating-point slack keeps bounds on the safe side.
        reach = length * lengths * (1 + 1e-9) + 1e-6
        rows = np.arange(np.searchsorted(-reach, -threshold, "right"))
        if not len(rows):
            continue
        cosine = threshold / reach[0]
        if cosine >= COORDINATE_COSINE:
            focus = int(np.abs(query).argmax())
            if focus not in by_coordinate:
                order = unit[:, focus].argsort()
                by_coordinate[focus] = order, unit[order, focus]
            order, values = by_coordinate[focus]
            own = query[focus] / length
            slack = math.sqrt(max(1 - own * own, 0) * max(1 - cosine * cosine, 0)) + 1e-6
            rows = order[np.searchsorted(values, own * cosine - slack if own > 0 else -1.1):np.searchsorted(values, own * cosine + slack if own < 0 else 1.1, "right")]
        rows = rows[ids[rows] != query_id]
        scores = _products(matrix[rows], query)
        best = np.lexsort((ids[rows], -scores))[:k] if len(rows) <= 4 * k else None
        if best is None:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            close = np.flatnonzero(scores >= least)
            best = close[np.lexsort((ids[rows[close]], -scores[close]))[:k]]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For every query, its k largest inner products with vectors of other ids: query_id, rank
    from 1, vec_id and score; equal scores go to the smaller id. Both inputs come from
    quantized(). Vectors of another dimension than the query's are no candidates, and products
    beyond 64 bits wrap around."""
    spark = vectors.sparkSession
    shape = F.size("vector").alias("size")
    bucket = F.when(F.col("length") > 0, F.floor(F.log("length") / math.log(BUCKET_RATIO))).otherwise(-1).cast("int").alias("bucket")
    vectors = vectors.select("*", shape, bucket)
    probes = vectors.orderBy(F.desc("length"), "id").limit(PROBES).toPandas()

    def first_threshold(batches):
        for batch in batches:
            batch["threshold"] = float("-inf")
            for size, part in batch.groupby("size"):
                others = probes[probes["size"] == size]
                if len(others) > k:
                    scores = np.array([np.sort(np.where(others["id"] == i, -np.inf, _products(_matrix(others["vector"]), q)))[-k]
                                       for i, q in zip(part["id"], _matrix(part["vector"]))])
                    batch.loc[part.index, "threshold"] = scores
            yield batch

    queries = written(queries.select("*", shape).mapInPandas(first_threshold, "id long, vector array<long>, length double, size int, threshold double"), "search-queries")
    buckets = vectors.groupBy("size", "bucket").agg(F.max("length").alias("longest"), F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    parts = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    # A bucket list has an entry per tenfold tenth of length, so it is small for any corpus.
    visits = (queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).join(F.broadcast(buckets), "size")
              .where(F.col("length") * F.col("longest") * (1 + 1e-9) + 1e-6 >= F.col("threshold"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    dealt = (vectors.join(F.broadcast(buckets), ["size", "bucket"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    key = ["size", "bucket", "block", "part"]
    carried = [*key, "id", "vector", "length"]
    found = (visits.select(*carried, "threshold").toDF(*carried, "threshold").groupBy(*key)
             .cogroup(dealt.select(*carried).toDF(*carried).groupBy(*key))
             .applyInPandas(lambda q, v: _search_bucket(q, v, k), "query_id long, vec_id long, score long"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every fiftieth embedding."""
    vectors = written(quantized(read_documents(spark, data_dir, "embeddings"), "vec_id", "embedding", 256), "quantized-vectors")
    return top_products(vectors, vectors.where("id % 50 = 0"), 5)
