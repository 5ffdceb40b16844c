"""Near-duplicate documents by a forest of sorted MinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.components import components
from eventloom.llm.ngram_join import sieve_of, sifted_sets, verified
from eventloom.llm.shingles import shingle_sets
from eventloom.llm.tables import read_table, shuffle_width, stored

WORDS = 3
PERCENT = 85
TREES = 24
LEVELS = 8  # values in a tree's signature, two bytes each
TOP = 4  # documents are compared only if they share this many values at least
ROOM = 256  # members of a region above which it is cut one level deeper
_BITS = ["b0", "b1", "b2"]  # one bit of each of the 192 values
_ODD = ["o0", "o1", "o2"]  # for each of 192 places, whether an odd number of shingles falls there
_SHINGLES_AT_ONCE = 8_192
_FACTORS = np.random.default_rng(20_270_109).integers(1 << 20, 1 << 31, (TREES * LEVELS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _least(shingles: np.ndarray) -> np.ndarray:
    """For each order of all shingles the least one of a set."""
    low = np.full(len(_FACTORS), (1 << 32) - 1, np.uint32)
    high_half = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(shingles), _SHINGLES_AT_ONCE):
        np.minimum(low, (_FACTORS * high_half[i:i + _SHINGLES_AT_ONCE]).min(axis=1), out=low)
    return low


def _signatures(width: int):
    """Per document: size of its set, a digest that equal sets share, the signature, and two short forms of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, signatures, bits = [], [], [], []
            for s in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), width):
                n.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                values = _least(s)
                signatures.append(values.astype("<u2").tobytes() if len(s) else None)
                odd = np.bincount((s >> np.uint64(20)).astype(np.int64) % 192, minlength=192) & 1
                bits.append(np.packbits(np.concatenate([values >> np.uint32(16) & np.uint32(1), odd]).astype(np.uint8)).view(np.int64))
            bits = np.array(bits, np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary()),
                 *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(6))], ["doc_id", "n_shingles", "digest", "signature", *_BITS, *_ODD])

    return run, "doc_id long, n_shingles long, digest binary, signature binary, " + ", ".join(f"{b} long" for b in (*_BITS, *_ODD))


def _most_apart(percent: int) -> int:
    """Differing bits that two similar sets have practically never: six standard deviations above the mean."""
    values, share = TREES * LEVELS, (1 - percent / 100) / 2
    return int(values * share + 6 * (values * share * (1 - share)) ** 0.5)


def _beside(percent: int):
    """From rows in the order of tree and signature: pairs of neighbours, and of each row with the first of its region.

    A region are the signatures of a tree that share their ``TOP`` values.  Where
    a region may go on in another partition, its first row here is also given
    alone, with the region.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("region", pa.binary())])
    limit = _most_apart(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None  # the first row of the region that goes on, and the last row
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy() for c in ("tree", "id", "n_shingles", *_BITS, *_ODD)], 1)
            top = np.frombuffer(b"".join(b[:2 * TOP] for b in batch.column("branch").to_pylist()), np.int64)
            rows = np.concatenate([rows, top[:, None]], 1)
            if carried is None:
                yield from alone(rows[:1])
                rows_before = 0
            else:
                rows, rows_before = np.concatenate([carried, rows]), 2
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, 0] != rows[:-1, 0]) | (rows[1:, -1] != rows[:-1, -1])
            first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
            at = np.arange(len(rows))
            later = np.flatnonzero(~new & (at >= rows_before))
            pairs = np.concatenate([np.stack([later - 1, later]), np.stack([first[later], later])], 1)
            x, y = rows[pairs[0]], rows[pairs[1]]
            apart, odd = (np.bitwise_count(x[:, c:c + 3] ^ y[:, c:c + 3]).sum(1, dtype=np.int64) for c in (3, 6))
            sizes = np.sort(np.stack([x[:, 2], y[:, 2]]), 0)
            fits = (apart <= limit) & (100 * sizes[0] >= percent * sizes[1]) & (x[:, 1] != y[:, 1])
            fits &= (100 + percent) * odd <= (100 - percent) * sizes.sum(0)
            ends = np.sort(np.stack([x[fits, 1], y[fits, 1]]), 0)
            ends = np.unique(ends, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1]), pa.nulls(ends.shape[1], pa.binary())], schema=schema)
            carried = rows[[first[-1], -1]]
        if carried is not None:
            yield from alone(carried[:1])

    def alone(row: np.ndarray) -> Iterator[pa.RecordBatch]:
        region = row[0, [0, -1]].tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(row[:, 1]), pa.nulls(1, pa.int64()), pa.array([region], pa.binary())], schema=schema)

    return run, "a long, b long, region binary"


def _may_link(percent: int) -> Column:
    """Whether sizes and short forms leave room for enough overlap: every place that differs is a shingle of one set only."""
    apart, odd = (sum((F.bit_count(F.col(f"l.{b}").bitwiseXOR(F.col(f"r.{b}"))) for b in bits), F.lit(0)) for bits in (_BITS, _ODD))
    n, m = F.col("l.n_shingles"), F.col("r.n_shingles")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (apart <= _most_apart(percent)) & ((100 + percent) * odd <= (100 - percent) * (n + m))


def _region(levels: int) -> Column:
    """Tree and first values of an entry."""
    return F.concat(F.col("tree").cast("string").cast("binary"), F.lit(b":"), F.substring("branch", 1, 2 * levels))


def _divided(entries: DataFrame) -> DataFrame:
    """Entries of the regions that hold several components."""
    named = entries.withColumn("region", _region(TOP))
    several = named.groupBy("region").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return named.join(several.select("region"), "region", "left_semi")


def _crowds(entries: DataFrame) -> DataFrame:
    """Give every entry the ``region`` in which it is compared: the deeper, the more entries share its first values."""
    region, levels = _region(LEVELS), range(TOP, LEVELS)
    for level in reversed(levels):
        sizes = entries.groupBy(_region(level).alias(f"p{level}")).count().where(F.col("count") > ROOM).select(f"p{level}", F.lit(True).alias(f"full{level}"))
        entries = entries.withColumn(f"p{level}", _region(level)).join(sizes, f"p{level}", "left")
        region = F.when(F.col(f"full{level}"), region).otherwise(F.col(f"p{level}"))
    return entries.withColumn("region", region)


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents by the similarity of their sets of word shingles.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Two documents link when their sets' intersection is ``percent`` hundredths
    of the union at least.  Returns ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest ``doc_id`` reachable over links) and
    ``kept`` (whether that is the document itself) for every row.  Texts that
    are null or hold no word have an empty set and link with nothing.  Rows
    that share a ``doc_id`` are one document, which links by any of its texts;
    rows without one link with nothing, have no component and are kept.  An
    empty table gives no rows.

    Each different set has a signature of MinHash values in every tree.  In a
    tree's sorted order the neighbours, which share the longest beginnings, are
    compared, and each set with the first one of its region.  What is then
    still apart in a region is compared with all that is not yet in the same
    group; crowded regions are cut at deeper levels first.  A pair counts only
    if the full sets are similar enough.  Two sets that just are share the top
    values of no tree once in ten million times.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    run, schema = _signatures(width)
    signed = stored(docs.mapInArrow(run, schema), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    sets = stored(filled.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "signature", *_BITS, *_ODD)).alias("s"))
                  .select("digest", F.col("s.doc_id").alias("id"), "s.n_shingles", "s.signature", *(f"s.{b}" for b in (*_BITS, *_ODD))), "sets")
    branches = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring("signature", t * 2 * LEVELS + 1, F.lit(2 * LEVELS)))
    forest = lambda some, *columns: some.select("id", "n_shingles", *_BITS, *_ODD, *columns, F.posexplode(branches).alias("tree", "branch"))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar."""
        pairs = stored(pairs.select("a", "b").distinct(), "pairs")
        wanted = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted")
        arrays = known.mapInArrow(sifted_sets(width, sieve_of(wanted)), "doc_id long, shingles binary").join(wanted, "doc_id", "left_semi")
        arrays = stored(arrays, "arrays")
        x = arrays.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
        y = arrays.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
        return stored(pairs.join(x, "a").join(y, "b").mapInPandas(verified(percent), "a long, b long"), "links")

    run, schema = _beside(percent)
    order = ["tree", "branch", "id"]
    beside = forest(sets).repartitionByRange(shuffle_width(docs.sparkSession), *order).sortWithinPartitions(*order).mapInArrow(run, schema)
    beside = stored(beside, "neighbours")
    parted = beside.where("region is not null").select("region", "a")
    heads = parted.groupBy("region").agg(F.min("a").alias("b")).join(parted, "region").where("a <> b").select("a", "b")
    near = links(beside.where("region is null").select("a", "b").union(heads.select(F.least("a", "b"), F.greatest("a", "b"))))

    # Groups that share a region and are not joined yet.
    grouped = sets.join(components(near).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    divided = stored(_divided(forest(grouped, "component")), "divided")
    places = F.collect_list("place").over(Window.partitionBy("id"))  # one for each tree at most
    members = _crowds(divided).withColumn("place", F.xxhash64("region")).withColumn("places", places)
    members = stored(members.select("region", "place", "places", "id", "component", "n_shingles", *_BITS, *_ODD), "members")
    main = members.groupBy("region", "component").count().groupBy("region") \
        .agg(F.max_by("component", "count").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    strays = members.join(main, "region").where("component <> main")
    # A pair counts in one of the regions that it shares, and there in one direction.
    once = ((F.col("r.component") == F.col("l.main")) | (F.col("l.id") < F.col("r.id"))) \
        & (F.array_min(F.array_intersect("l.places", "r.places")) == F.col("l.place"))
    pairs = strays.alias("l").join(members.alias("r"), (F.col("l.region") == F.col("r.region")) & (F.col("l.component") != F.col("r.component"))
                                   & _may_link(percent) & once)
    near = near.union(links(pairs.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))))

    own = sets.select("digest", "id").join(components(near).withColumnRenamed("node", "id"), "id", "left") \
        .select("digest", F.coalesce("component", "id").alias("component_id"))
    found = filled.join(own, "digest").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("not (n_shingles > 0 and doc_id is not null)").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
