"""Drawing documents that resemble a target set, by importance weights of hashed words."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventloom.llm.span_crc import span_crcs
from eventloom.llm.tables import read_table, stored

BUCKETS = 10_000
PERCENT = 10  # of the documents are drawn
LEAST_WORDS = 20
SEED = 2024
_WORDS_AT_ONCE = 100_000
# Words hold digits, letters and all characters beyond ASCII; A to Z count as a to z.
_IN_WORDS = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in bytes(range(256)).lower())


def feature_buckets(texts: Iterable[bytes | None], width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of 1 to ``width`` words of UTF-8 texts: the number of the text and the bucket of each run.

    A run's bucket is the CRC-32 of its words, parted by single spaces, modulo
    ``buckets``.  Long texts are hashed piece by piece; every run is covered.
    """
    pieces: list[tuple[int, int, list[bytes]]] = []  # text, words at which runs start, words
    held = 0

    def hashed() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = [w for _, _, some in pieces for w in some]
        if not words:
            return
        data = np.frombuffer(b" ".join(words), np.uint8)
        ends = np.append(np.flatnonzero(data == 32), len(data))
        starts = np.append(0, ends[:-1] + 1)
        sizes = np.array([len(some) for _, _, some in pieces])
        text = np.repeat([t for t, _, _ in pieces], sizes)
        stop = np.repeat(np.cumsum(sizes), sizes)
        word = np.arange(len(words))
        own = word < np.repeat(np.cumsum(sizes) - sizes + [n for _, n, _ in pieces], sizes)
        for k in range(width):
            begin = np.flatnonzero(own & (word + k < stop))
            yield text[begin], (span_crcs(data, starts[begin], ends[begin + k]) % np.uint32(buckets)).astype(np.int64)

    for number, text in enumerate(texts):
        words = text.translate(_IN_WORDS).split() if text else []
        for i in range(0, len(words), _WORDS_AT_ONCE):
            some = words[i:i + _WORDS_AT_ONCE + width - 1]
            pieces.append((number, min(len(words) - i, _WORDS_AT_ONCE), some))
            held += len(some)
            if held >= _WORDS_AT_ONCE:
                yield from hashed()
                pieces.clear()
                held = 0
    yield from hashed()


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def feature_counts(docs: DataFrame, width: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in feature_buckets(_texts(batch), width, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # one row for each bucket at most
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, how much likelier the target has it than the corpus: thousandths of the logarithm, rounded down."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    ratio = lambda s, t: float(t + 1) * float(s_all + n) / (float(s + 1) * float(t_all + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _noise(seed: int, doc_id: object) -> int:
    """A Gumbel variable in thousandths, always the same for a document."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, gain: np.ndarray, width: int = 1, seed: int = SEED) -> DataFrame:
    """Per document: ``doc_id``, ``n_features``, ``n_words``, ``weight`` (mean gain, rounded down) and ``score`` (with noise)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n, words = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for i, (text, bucket) in enumerate(feature_buckets(_texts(batch), width, len(gain))):
                np.add.at(total, text, gain[bucket])
                found = np.bincount(text, minlength=batch.num_rows)
                n += found
                words += found if i % width == 0 else 0
            weight = total // np.maximum(n, 1)
            noise = np.array([_noise(seed, d) for d in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n, words, weight, weight + noise))],
                                             ["doc_id", "n_features", "n_words", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_features long, n_words long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, width: int = 1, buckets: int = BUCKETS, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw the documents that are likeliest under the target's distribution of words, without replacement.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Features are runs of 1 to ``width`` words.  Returns
    ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every
    row.  Of the documents with ``least_words`` words at least, ``percent``
    hundredths (rounded down) have a rank, from 1 for the largest score; ties
    go to the smaller ``doc_id``.  Null and empty texts have no features and
    weigh 0; a null ``doc_id`` counts as an empty one; repeated rows take part
    each; an empty target makes common words weigh less; an empty table gives
    no rows.

    Scores are whole numbers in a narrow range, so their frequencies tell how
    many documents stand before each score, and only ties are sorted.
    """
    spark = docs.sparkSession
    gain = gains(feature_counts(docs, width, buckets), feature_counts(target, width, buckets))
    scored = stored(score(docs, gain, width, seed), "scores")
    long_enough = F.col("n_words") >= least_words
    by_score = sorted(scored.where(long_enough).groupBy("score").count().collect(), reverse=True)
    drawn = percent * sum(n for _, n in by_score) // 100
    ahead, before = [], 0
    for value, n in by_score:
        if before >= drawn:
            break
        ahead.append((value, before))
        before += n
    lowest = ahead[-1][0] if ahead else None
    reached = long_enough & (F.col("score") >= F.lit(lowest)) if ahead else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("before")
    ranked = scored.where(reached).join(spark.createDataFrame(ahead, "score long, before long"), "score") \
        .withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    rest = scored.where(~reached).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(columns).union(rest.select(columns))


def run_resample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark texts most."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
