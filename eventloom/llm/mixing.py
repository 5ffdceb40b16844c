"""Mixing sources to target shares: blocks of equal size, apportioned by highest quotients."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.tables import read_table, stored

BLOCK = 16  # words
MOST_REPEATS = 3
SEED = 17
SHARD_WORDS = 65_536
MOST_SHARDS = 4_096  # of one source; beyond that shards hold more words
WHITE_SPACE = " \t\n\x0b\f\r"


def capped_targets(sizes: np.ndarray, weights: np.ndarray, repeats: int = MOST_REPEATS) -> np.ndarray:
    """Share the sum of ``sizes`` by weight; no source gets more than ``repeats`` times its size.

    What a source cannot take is shared among the others by weight, again until
    none is above its limit.
    """
    limits = repeats * sizes.astype(float)
    full = limits <= 0
    while True:
        rest = sizes.sum() - limits[full].sum()
        open_weight = weights[~full].sum()
        targets = np.where(full, limits, weights * rest / open_weight if open_weight else 0.0)
        over = ~full & (targets > limits)
        if not over.any():
            return targets
        full |= over


def apportion(targets: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague apportionment: each seat goes to the highest quotient target / (2 * seats held + 1).

    Equal quotients go to the first source.  A search for the common divisor
    gives all seats but the last few, so the work does not grow with ``seats``.
    """
    held = np.zeros(len(targets), np.int64)
    if seats <= 0 or targets.sum() <= 0:
        return held
    low, high = 0.0, 4 * targets.sum()
    for _ in range(200):  # the largest divisor known to give too many seats, the smallest known not to
        middle = (low + high) / 2
        if middle in (low, high):
            break
        if np.floor(targets / middle + 0.5).sum() > seats:
            low = middle
        else:
            high = middle
    held = np.floor(targets / high + 0.5).astype(np.int64)
    while held.sum() < seats:
        held[np.argmax(targets / (2 * held + 1))] += 1
    return held


def _quotas(words: np.ndarray, target: float, block: int, repeats: int) -> np.ndarray:
    """Words that each shard of a source gives: whole blocks in proportion to its words, at most ``repeats`` times these."""
    return np.minimum(apportion(words.astype(float), round(target / block)) * block, repeats * words)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block: int = BLOCK, repeats: int = MOST_REPEATS, seed: int = SEED,
                shard_words: int = SHARD_WORDS) -> DataFrame:
    """Choose how much of every document goes into a mix of sources.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  A document's size is its number of words (runs of characters
    other than space, tab and line ends; null has none).  The sources, in order
    of their code points and null last, have the given weights in turn and
    share as many words as all documents hold; see ``capped_targets``.

    The words are dealt in blocks by ``apportion``: to the sources, and a
    source's blocks to its shards, which hold about ``shard_words`` words each
    and random documents.  A shard's blocks run through its documents in a
    seeded random order, and it gives the first ones of its quota, from the
    start again when all are used up.  So a shard gives at most one partial
    document.  A source's words differ from the target by a block or two, and
    by up to a block more for each shard whose quota meets its limit.

    Returns a row per input row: ``doc_id``, ``size``, ``source_size``,
    ``target`` (of its source), ``taken`` (words that the mix takes, repeats
    counted; at most ``repeats`` times the size) and ``copies`` (``taken`` in
    whole documents, rounded).  The same input gives the same mix; an empty
    table gives no rows.

    One number per source and at most ``MOST_SHARDS`` for its shards are
    brought to the driver.  A source may hold any part of all rows.
    """
    spark = docs.sparkSession
    words = F.trim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    size = F.when(words == F.lit(""), 0).otherwise(F.size(F.split(words, f"[{WHITE_SPACE}]+", -1))).cast("long")
    rows = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")), "sizes")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = np.array([r["source_size"] for r in sources], np.int64)
    targets = capped_targets(sizes, np.resize(weights, len(sizes)).astype(float), repeats)
    blocks = apportion(targets, round(targets.sum() / block))
    shards = np.clip(sizes // shard_words, 1, MOST_SHARDS)
    known = [(n, *r, float(t), int(k)) for n, (r, t, k) in enumerate(zip(sources, targets, shards))]
    known = spark.createDataFrame(known, "number int, name string, source_size long, target double, shards int")
    rows = rows.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", F.pmod("place", "shards").cast("int"))

    held = rows.groupBy("number", "shard").agg(F.sum("size").alias("held")).orderBy("number", "shard").toPandas()
    quotas = [(int(n), int(shard), int(words), int(quota)) for n, own in held.groupby("number")
              for shard, words, quota in zip(own["shard"], own["held"], _quotas(own["held"].to_numpy(), int(blocks[n]) * block, block, repeats))]
    quotas = spark.createDataFrame(quotas, "number int, shard int, held long, quota long")

    in_order = Window.partitionBy("number", "shard").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("so_far") - F.col("size")
    rounds = F.when(F.col("held") > 0, F.expr("quota div held")).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - rounds * F.col("held") - start))
    dealt = rows.withColumn("so_far", F.sum("size").over(in_order)).join(quotas, ["number", "shard"]).withColumn("taken", rounds * F.col("size") + last)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return dealt.select("doc_id", "size", "source_size", "target", "taken", copies.alias("copies"))


def run_mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix of all documents with sources weighing 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, base_dir, "documents"))
