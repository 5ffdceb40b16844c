"""Exact duplicates: a batch of documents against a fixed snapshot that static filters screen."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.shingles import mix
from eventloom.llm.tables import read_table, shuffle_width, sifted, stored

WHITE_SPACE = " \t\n\x0b\f\r"


class FuseFilter(NamedTuple):
    """Binary fuse filter: a static set of 64-bit keys in a little over a byte each.

    ``may_hold`` finds every key of the set and one in 256 of all others.
    """

    seed: int
    segment: int
    table: np.ndarray

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three slots in neighbouring segments, and a fingerprint, for each key."""
        mixed = mix(keys ^ mix(np.full(1, self.seed + 1, np.uint64)))
        first = (mixed >> np.uint64(32)) * np.uint64(len(self.table) // self.segment - 2) >> np.uint64(32)
        rest = mix(mixed)
        slots = [(first + np.uint64(i)) * np.uint64(self.segment) + (rest >> np.uint64(20 * i)) % np.uint64(self.segment) for i in range(3)]
        return np.stack(slots, 1).astype(np.int64), (rest ^ mixed).astype(np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots, prints = self.places(keys)
        return np.bitwise_xor.reduce(self.table[slots], axis=1) == prints


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build the filter of some keys (repeated ones count once), with another seed whenever peeling gets stuck."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << int(np.log(n) / np.log(3.33) + 2.25)
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    for seed in range(1000):
        made = FuseFilter(seed, segment, np.zeros((int(room * (1 + seed / 50)) // segment + 3) * segment, np.uint8))
        slots, prints = made.places(keys)
        rounds = _peel(slots, len(made.table))
        if rounds is not None:
            for key, slot in reversed(rounds):
                made.table[slot] = prints[key] ^ np.bitwise_xor.reduce(made.table[slots[key]], axis=1)
            return made
    raise RuntimeError("no filter found")


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that have a slot to themselves once all earlier rounds are gone; None if some never do."""
    users = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # exclusive or of the open keys in a slot
    np.bitwise_xor.at(owner, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    rounds, left, look = [], len(slots), np.arange(size)
    while left:
        alone = look[users[look] == 1]
        if not len(alone):
            return None
        key, at = np.unique(owner[alone], return_index=True)
        rounds.append((key, alone[at]))
        left -= len(key)
        touched = slots[key].ravel()
        np.subtract.at(users, touched, 1)
        np.bitwise_xor.at(owner, touched, np.repeat(key, 3))
        look = np.unique(touched)
    return rounds


def normalised(text: Column) -> Column:
    """The text that counts for equality: without spaces, tabs and line ends; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``old``, ``digest`` (SHA-256 of the normalised text) and ``n_chars`` (of the original) of every row."""
    return docs.select("doc_id", "old", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
                       F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"))


def _grouped(rows: DataFrame, buckets: int) -> DataFrame:
    """A row per digest: how many rows have it and which of them stays."""
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id"))
    groups = rows.groupBy("digest").agg(F.count("*").alias("size"), best.alias("best"))
    key = F.xxhash64("digest")
    return groups.withColumns({"key": key, "bucket": F.pmod(key, F.lit(buckets)).cast("int")})


def _build(group: pd.DataFrame) -> pd.DataFrame:
    made = build_filter(group["key"].to_numpy().view(np.uint64))
    return pd.DataFrame({"bucket": group["bucket"][:1], "seed": made.seed, "segment": made.segment, "slots": [made.table.tobytes()]})


def _screen(batch: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Digests of a bucket that the snapshot may hold."""
    if not len(filters) or not len(batch):
        return batch[["digest"]][:0]
    f = filters.iloc[0]
    held = FuseFilter(int(f["seed"]), int(f["segment"]), np.frombuffer(f["slots"], np.uint8)).may_hold(batch["key"].to_numpy().view(np.uint64))
    return batch.loc[held, ["digest"]]


def deduplicate(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Find the texts that occur more than once in a snapshot and a new batch together.

    Both need ``doc_id`` and ``text``; other columns are ignored.  Texts are
    equal when they are identical without white space (``WHITE_SPACE``); null
    counts as empty.  Of equal texts the row with the most code points in the
    original text stays, then the one with the smallest ``doc_id``.

    Returns a row per row of both: ``doc_id``, ``keep_id`` (``doc_id`` of the
    row that stays), ``group_size``, ``kept`` and ``text_sha256``.  Rows that
    repeat a ``doc_id`` and its text are all marked as the row that stays.

    Every bucket of the snapshot's digests has a static filter.  It screens the
    batch's digests, so that only probable copies are joined with the
    snapshot; the others are grouped among themselves.  The texts of each group
    are then compared byte by byte; should two different texts ever share a
    digest, the job fails instead of dropping one.
    """
    buckets = shuffle_width(batch.sparkSession)
    both = snapshot.select("doc_id", "text", F.lit(True).alias("old")).union(batch.select("doc_id", "text", F.lit(False)))
    rows = stored(digests(both), "digests")
    old, new = _grouped(rows.where("old"), buckets), _grouped(rows.where("not old"), buckets)

    filters = old.groupBy("bucket").applyInPandas(_build, "bucket int, seed int, segment int, slots binary")
    likely = new.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(_screen, "digest binary")
    found = old.join(likely, "digest").select("digest", F.col("size").alias("old_size"), F.col("best").alias("old_best"))
    new = stored(new.join(found, "digest", "left").select(
        "digest", (F.col("size") + F.coalesce("old_size", F.lit(0))).alias("size"), F.least("best", "old_best").alias("best"),
        F.col("old_size").isNotNull().alias("known")), "groups")
    groups = new.drop("known").union(old.select("digest", "size", "best").join(new.where("known"), "digest", "left_anti"))

    repeated = rows.join(groups.where("size > 1"), "digest", "left_semi").select("doc_id")
    texts = sifted(both, repeated, "doc_id").select(normalised(F.col("text")).alias("text"))
    differing = texts.groupBy(F.sha2("text", 256)).agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a <> b")
    if not differing.isEmpty():
        raise ValueError("two different texts have the same SHA-256 digest")

    return rows.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def run_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies among all documents, one half of which is the snapshot and the other the new batch."""
    docs = read_table(spark, base_dir, "documents")
    old = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return deduplicate(docs.where(old), docs.where(~old))
