"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.components import components
from eventloom.llm.shingles import shingle_sets
from eventloom.llm.tables import read_table, shuffle_width, stored

WORDS = 5
PERCENT = 80
COUNTERS = 1 << 20  # of the table of shingle frequencies; its size is fixed
SIEVE = 1 << 24  # bits of the filter for documents that need an exact comparison
_BLOCK = 1 << 12
_SIGNATURE = [f"s{i}" for i in range(8)]  # 512 bits
_ENTRIES_AT_ONCE = 1_000_000


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _identity(shingles: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return int(np.bitwise_xor.reduce(shingles * (shingles | np.uint64(1))) ^ shingles.sum(dtype=np.uint64))


def _counter(shingles: np.ndarray) -> np.ndarray:
    """The frequency counter of each shingle."""
    return (shingles >> np.uint64(6)).astype(np.int64) & (COUNTERS - 1)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of at least as many places as there are shingles (a power of two), whether an odd number of them falls there."""
    size = max(512, 1 << len(shingles).bit_length())
    return np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (size - 1), minlength=size).astype(np.uint8) & 1


def _folded(parity: np.ndarray, size: int) -> np.ndarray:
    """The same for fewer places."""
    return np.bitwise_xor.reduce(parity.reshape(-1, size), axis=0)


def _signatures(width: int):
    """Per document: set size, identity of the set, parity signature; per task: shingle frequencies."""
    fields = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
              *((s, pa.int64()) for s in _SIGNATURE), ("bits", pa.binary()), ("block", pa.int32()), ("counts", pa.binary())]
    schema = pa.schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            n, ids, bits, long_bits = [], [], [], []
            for s in shingle_sets(_texts(batch), width):
                n.append(len(s))
                ids.append(_identity(s))
                parity = _parity(s)
                long_bits.append(np.packbits(parity).tobytes())
                bits.append(np.packbits(_folded(parity, 512)).view(np.int64))
                np.add.at(seen, _counter(s), 1)
            bits = np.array(bits).reshape(-1, 8)
            rows = [batch.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64)),
                    *(pa.array(np.ascontiguousarray(bits[:, i])) for i in range(8)), pa.array(long_bits, pa.binary()), pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())]
            yield pa.RecordBatch.from_arrays(rows, schema=schema)
        blocks = seen.reshape(-1, _BLOCK)
        rows = [pa.nulls(len(blocks), t) for _, t in fields[:-2]]
        yield pa.RecordBatch.from_arrays([*rows, pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks], pa.binary())], schema=schema)

    return run, "doc_id long, n_shingles long, set_id long, " + ", ".join(f"{s} long" for s in _SIGNATURE) + ", bits binary, block int, counts binary"


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"], batch["counts"]):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
    yield pd.DataFrame({"block": list(total), "counts": [c.tobytes() for c in total.values()]})


def _rarity(frequencies: DataFrame) -> np.ndarray:
    """Order of magnitude (in halves of a power of two) of each counter over the whole corpus."""
    spark = frequencies.sparkSession
    blocks = frequencies.repartition(min(shuffle_width(spark), COUNTERS // _BLOCK), "block").mapInPandas(_summed, "block int, counts binary")
    level = np.zeros(COUNTERS, np.uint64)
    for block, counts in blocks.collect():
        level[block * _BLOCK : (block + 1) * _BLOCK] = np.minimum(2 * np.log2(np.frombuffer(counts, np.int64) + 1), 63)  # six bits
    return level.astype(np.uint8)


def _prefixes(width: int, percent: int, rarity: np.ndarray, buckets: int):
    """The rarest shingles of each set, enough that two linked sets share one, packed by bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("tokens", pa.binary()), ("sets", pa.binary())])

    def packed(tokens: list[np.ndarray], sets: list[int]) -> Iterator[pa.RecordBatch]:
        if not tokens:
            return
        owner = np.repeat(np.array(sets, np.uint64), [len(t) for t in tokens])
        token = np.concatenate(tokens)
        bucket = (token % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        token, owner, bucket = token[order], owner[order], bucket[order]
        cut = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        end = np.concatenate([cut[1:], [len(bucket)]])
        yield pa.RecordBatch.from_arrays([pa.array(bucket[cut]), pa.array([token[i:j].tobytes() for i, j in zip(cut, end)], pa.binary()),
                                          pa.array([owner[i:j].tobytes() for i, j in zip(cut, end)], pa.binary())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies within a task are sent once
        tokens, sets, held = [], [], 0
        for batch in batches:
            for s in shingle_sets(_texts(batch), width):
                if not len(s):
                    continue
                name = _identity(s)
                if name in done:
                    continue
                done.add(name)
                keep = len(s) - (percent * len(s) + 99) // 100 + 1
                key = rarity[_counter(s)].astype(np.uint64) << np.uint64(58) | s >> np.uint64(6)
                tokens.append(np.partition(key, keep - 1)[:keep] if keep < len(key) else key)
                sets.append(name)
                held += keep
                if held >= _ENTRIES_AT_ONCE:
                    yield from packed(tokens, sets)
                    tokens, sets, held = [], [], 0
        yield from packed(tokens, sets)

    return run, "bucket int, tokens binary, sets binary"


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket, the entries whose shingle occurs in two different sets at least, and the first of these sets."""
    token = np.frombuffer(b"".join(group["tokens"]), np.uint64)
    owner = np.frombuffer(b"".join(group["sets"]), np.uint64)
    order = np.lexsort((owner, token))
    token, owner = token[order], owner[order]
    new = np.concatenate([[True], (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])])
    token, owner = token[new], owner[new]
    same = token[1:] == token[:-1]
    keep = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    token, owner = token[keep], owner[keep].view(np.int64)
    first = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]])) if len(token) else np.empty(0, np.int64)
    hub = np.repeat(owner[first], np.diff(np.append(first, len(token))))
    return pd.DataFrame({"token": token.view(np.int64), "set_id": owner, "hub": hub})


def sieve_of(ids: DataFrame) -> np.ndarray:
    """A fixed number of bits, those at the remainders of all ``ids`` (one bigint column) set."""
    place = F.pmod(ids[0], F.lit(SIEVE))
    bit = F.expr("shiftleft(1, cast(place & 15 as int))")
    words = ids.select(place.alias("place")).groupBy(F.shiftright("place", 4).alias("word")).agg(F.bit_or(bit).alias("bits"))
    out = np.zeros(SIEVE // 16, np.uint16)
    for word, bits in words.collect():
        out[word] = bits
    return out


def sifted_sets(width: int, sieve: np.ndarray):
    """The sorted sets of the documents that pass the sieve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("doc_id").to_numpy(zero_copy_only=False) % SIEVE
            some = batch.filter(pa.array(sieve[place >> 4] >> (place & 15) & 1 == 1))
            sets = pa.array([s.tobytes() for s in shingle_sets(_texts(some), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), sets], ["doc_id", "shingles"])

    return run


def _screened(percent: int):
    """Keep the pairs whose long signatures leave room for enough overlap."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y, n in zip(batch["x"], batch["y"], batch["n"]):
                x, y = np.unpackbits(np.frombuffer(x, np.uint8)), np.unpackbits(np.frombuffer(y, np.uint8))
                size = min(len(x), len(y))
                apart = np.count_nonzero(_folded(x, size) != _folded(y, size))
                keep.append((100 + percent) * apart <= (100 - percent) * n)
            yield batch.loc[keep, ["a", "b"]]

    return run


def verified(percent: int):
    """Keep the pairs whose sorted arrays share enough elements."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.loc[keep, ["a", "b"]]

    return run


def _may_link(percent: int) -> Column:
    """Upper bound of the overlap: every differing signature bit is an element that only one set has."""
    apart = sum((F.bit_count(F.col(f"l.{s}").bitwiseXOR(F.col(f"r.{s}"))) for s in _SIGNATURE), F.lit(0))
    n, m = F.col("l.n_shingles"), F.col("r.n_shingles")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def near_duplicates(docs: DataFrame, width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents by the similarity of their sets of word shingles.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Two documents link when their sets' intersection is ``percent`` hundredths
    of the union at least.  Returns ``doc_id``, ``n_shingles`` (size of the
    set) and ``component_id`` (smallest ``doc_id`` reachable over links) for
    every row.  Texts that are null or hold no word have an empty set and link
    with nothing; repeated rows are copies; an empty table gives no rows.

    Equal sets are joined first by a hash of the set.  Of each different set
    the rarest shingles form its entries in the tiles, so that two linked sets
    always meet in a tile.  Each tile first tries its members against one hub;
    then only members outside the hub's component are held against the rest,
    banded by set size.  A pair reaches the exact intersection of the sorted
    arrays only if its signatures leave room for enough overlap.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    run, schema = _signatures(width)
    found = stored(docs.mapInArrow(run, schema), "signatures")
    signed = found.where("block is null")
    rarity = _rarity(found.where("block is not null").select("block", "counts"))
    sets = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), *(F.first(c).alias(c) for c in ("n_shingles", *_SIGNATURE))), "sets")

    buckets = 4 * shuffle_width(spark)
    run, schema = _prefixes(width, percent, rarity, buckets)
    entries = docs.mapInArrow(run, schema).groupBy("bucket").applyInPandas(_shared, "token long, set_id long, hub long")
    entries = stored(entries, "tiles")

    def members(pairs: DataFrame) -> DataFrame:
        """The sets of some pairs, each with a document that has it."""
        ends = pairs.select("a").union(pairs.select("b")).distinct()
        return ends.join(sets, F.col("a") == F.col("set_id")).select("set_id", F.col("first_id").alias("doc_id"))

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets that pass the exact test."""
        pairs = stored(pairs, "pairs")
        bits = stored(members(pairs).join(signed.select("doc_id", "n_shingles", "bits"), "doc_id").drop("doc_id"), "bits")
        x = bits.select(F.col("set_id").alias("a"), F.col("bits").alias("x"), F.col("n_shingles").alias("n"))
        y = bits.select(F.col("set_id").alias("b"), F.col("bits").alias("y"), F.col("n_shingles").alias("m"))
        pairs = pairs.join(x, "a").join(y, "b").withColumn("n", F.col("n") + F.col("m"))
        pairs = stored(pairs.mapInPandas(_screened(percent), "a long, b long").distinct(), "pairs")
        wanted = stored(members(pairs), "wanted")
        arrays = known.mapInArrow(sifted_sets(width, sieve_of(wanted.select("doc_id"))), "doc_id long, shingles binary").join(wanted, "doc_id")
        arrays = stored(arrays.select("set_id", "shingles"), "arrays")
        x = arrays.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
        y = arrays.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
        return stored(pairs.join(x, "a").join(y, "b").mapInPandas(verified(percent), "a long, b long"), "links")

    star = stored(entries.where("set_id <> hub").select("hub", "set_id").distinct(), "star")
    meet = star.join(sets.alias("l"), F.col("hub") == F.col("l.set_id")).join(sets.alias("r"), star["set_id"] == F.col("r.set_id"))
    near = links(meet.where(_may_link(percent)).select(F.col("hub").alias("a"), star["set_id"].alias("b")))

    # Members that the hub's component has not taken in meet all others of their tile.
    base = math.log(101 / percent)
    named = sets.join(components(near).withColumnRenamed("node", "set_id"), "set_id", "left").withColumns({
        "component": F.coalesce("component", "set_id"), "band": F.floor(F.log("n_shingles") / base).cast("int")})
    named = stored(named, "named")
    main = named.select(F.col("set_id").alias("hub"), F.col("component").alias("main"))
    apart = star.join(main, "hub").join(named.select("set_id", "component"), "set_id").where("component <> main").select("hub", "set_id")
    strays = stored(entries.join(apart, ["hub", "set_id"], "left_semi").select("token", "set_id"), "strays")
    left = strays.join(named, "set_id").withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    right = entries.select("token", "set_id").join(strays.select("token").distinct(), "token", "left_semi").join(named, "set_id")
    pairs = left.alias("l").join(right.alias("r"), (F.col("l.token") == F.col("r.token")) & (F.col("l.band") == F.col("r.band"))
                                 & (F.col("l.component") != F.col("r.component")) & _may_link(percent))
    pairs = pairs.select(F.least("l.set_id", "r.set_id").alias("a"), F.greatest("l.set_id", "r.set_id").alias("b")).distinct()
    joined = components(near.union(links(pairs)))

    nodes = joined.union(joined.select("component", "component").distinct())
    lowest = nodes.join(sets.select(F.col("set_id").alias("node"), "first_id"), "node").groupBy("component").agg(F.min("first_id").alias("lowest"))
    labels = nodes.join(lowest, "component").select(F.col("node").alias("set_id"), "lowest")
    own = sets.select("set_id", "first_id").join(labels, "set_id", "left").select("set_id", F.coalesce("lowest", "first_id").alias("component_id"))
    several = signed.withColumn("key", F.when(F.col("n_shingles") > 0, F.col("set_id")))
    return several.join(own.withColumnRenamed("set_id", "key"), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
