"""Nearest neighbours by cosine, found along space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.llm.tables import read_table, shuffle_width, stored

CURVES = 4
WINDOW = 64  # neighbours looked at on either side
DIMENSIONS, BITS = 8, 7  # of a curve's grid
QUERIES_AT_ONCE = 50_000  # about; their vectors are sent to all tasks
_FOUND = "query_id long, vec_id long, score double"


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of grid cells (a row of coordinates each) on the Hilbert curve of their grid."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):  # undo the turns and reflections of each level
        q, low = 1 << b, (1 << b) - 1
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= flip
    index = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | x[i] >> b & 1
    return index


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of unit vectors on one curve: a random projection, shifted and laid on a grid."""
    rng = np.random.default_rng(curve)
    size = vectors.shape[1]
    flat = vectors @ rng.standard_normal((size, DIMENSIONS)) / 6 + 0.5 + rng.uniform(-0.1, 0.1, DIMENSIONS)
    return hilbert_index(np.clip(flat * (1 << BITS), 0, (1 << BITS) - 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosines of paired rows; the same two vectors always give the same value."""
    return (x * y).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((y * y).sum(1)))


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            unit = _unit(np.stack(batch["vector"]))
            for curve in range(CURVES):
                yield batch.assign(curve=curve, key=_curve_keys(unit, curve))


def _windows(k: int):
    """Nearest among the rows close to each query on the curve; batches overlap by a window."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            tail = rows.tail(WINDOW)
            at = np.flatnonzero(rows["query"])
            if not len(at) or len(rows) < 2:
                continue
            vectors, ids = np.stack(rows["vector"]), rows["vec_id"].to_numpy()
            near = at[:, None] + np.arange(-WINDOW, WINDOW + 1)
            q, other = np.repeat(at, near.shape[1]), near.ravel()
            fine = (other >= 0) & (other < len(rows))
            q, other = q[fine], other[fine]
            q, other = q[ids[q] != ids[other]], other[ids[q] != ids[other]]
            found = pd.DataFrame({"query_id": ids[q], "vec_id": ids[other], "score": _cosines(vectors[q], vectors[other])})
            yield found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    return run


def _scan(k: int, queries: np.ndarray, ids: np.ndarray, reach: np.ndarray):
    """Nearest among all rows of a task. A batch is a stretch of the curve: queries that it cannot improve skip it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit, best = _unit(queries), reach.copy()
        for batch in batches:
            for part in range(0, len(batch), 4096):
                rows = batch.iloc[part : part + 4096]
                vectors, own = np.stack(rows["vector"]), rows["vec_id"].to_numpy()
                flat = _unit(vectors)
                centre = flat.mean(0) + 1e-12
                centre /= np.linalg.norm(centre)
                radius = np.arccos(np.clip(flat @ centre, -1, 1)).max()
                gap = np.maximum(np.arccos(np.clip(unit @ centre, -1, 1)) - radius, 0)
                for some in np.array_split(np.flatnonzero(np.cos(gap) >= best - 1e-9), 1 + len(unit) // 2048):
                    if not len(some):
                        continue
                    score = unit[some] @ flat.T
                    score[ids[some][:, None] == own] = -2
                    if len(own) > k:
                        best[some] = np.maximum(best[some], np.partition(score, len(own) - k, axis=1)[:, len(own) - k])
                    q, other = np.nonzero(score >= np.maximum(best[some], -1.5)[:, None] - 1e-9)
                    found = pd.DataFrame({"query_id": ids[some[q]], "vec_id": own[other], "score": _cosines(queries[some[q]], vectors[other])})
                    yield found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of every query by cosine.

    ``vectors`` needs ``vec_id`` (bigint) and ``embedding`` (array of numbers);
    ``is_query`` says which rows are queries.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (cosine of the original vectors in
    double precision); ties go to the smaller ``vec_id``.  Vectors that are
    null, zero, or hold null, infinite or NaN components take no part, nor do
    those of another length than most.  Rows with a repeated ``vec_id`` and
    vector count once.

    Vectors are laid on several shifted Hilbert curves.  Along each curve,
    dealt out by ranges of its keys, a query is compared with its neighbours;
    the merged windows give a score that the k-th nearest reaches at least.
    Every stretch of the first curve that may hold something nearer is then
    scanned, so that the result is exact also for vectors without clusters,
    whose neighbours no curve keeps together.  Queries are sent to the tasks
    in portions of bounded size.
    """
    spark = vectors.sparkSession
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0)
    rows = stored(vectors.where(usable).select("vec_id", x.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual["size"])

    # Of equal vectors the first few ids are enough: no list can hold more of them.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    others = rows.select("vec_id", "vector").distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    placed = others.withColumn("query", F.lit(False)).union(rows.where("query").select("vec_id", "vector", "query").distinct())
    placed = placed.groupBy("vec_id", "vector").agg(F.max("query").alias("query"))
    keyed = placed.mapInPandas(_keyed, "vec_id long, vector array<double>, query boolean, curve int, key long")
    curves = stored(keyed.repartitionByRange(shuffle_width(spark), "curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id"), "curves")
    first = curves.where("curve = 0").select("vec_id", "vector")

    near = stored(_best(curves.select("vec_id", "vector", "query").mapInPandas(_windows(k), _FOUND), k), "near")
    reach = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    queries = curves.where("curve = 0 and query").select("vec_id", "vector").join(reach, "vec_id", "left")
    portions = queries.count() // QUERIES_AT_ONCE + 1
    found = near.drop("rank")
    for portion in range(portions):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).toPandas()
        if len(some):
            scan = _scan(k, np.stack(some["vector"]), some["vec_id"].to_numpy(), some["score"].fillna(-2.0).to_numpy(float))
            found = found.union(stored(first.mapInPandas(scan, _FOUND), "found"))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
