"""As-of lookup between two streams that share one arrival clock.

A record is looked up once both feeds have passed its ``seq``.  Every batch
runs the batch operator, which spreads a hot key over many tasks; the table's
state is stored and enters the next batch as one row in front of the key's
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators.buckets import plan_seq_buckets
from eventloom.operators.changelog import latest_by_key
from eventloom.operators.lookup import lookup_as_of
from eventloom.streaming.in_step import read_in_step, start_in_step
from eventloom.streaming.keyed_table import KeyedTable

_STATE = "key string, deleted boolean, value string, seq long"
_RESULT = "seq long, key string, value string, found string"


def _state(folder: str) -> KeyedTable:
    return KeyedTable(f"{folder}/state", ["key"], "seq")


def _looked_up(records: DataFrame, state: DataFrame) -> DataFrame:
    """Events among ``records`` with the value their key has then, given the ``state`` before them."""
    buckets = plan_seq_buckets(records)
    entering = state.join(records.select("key").distinct(), "key", "left_semi") \
        .withColumn("seq", F.lit(buckets.lo - 1).cast("long"))
    table = records.where("from_table").select("seq", "key", "value", "deleted") \
        .unionByName(entering.select("seq", "key", "value", "deleted")).withColumnRenamed("value", "found")
    events = records.where("not from_table").select("seq", "key", "value")
    return lookup_as_of(events, table, ["found"], F.col("deleted"), buckets=buckets)


def start_lookup(events: DataFrame, table: DataFrame, event_value: str, table_value: str, folder: str,
                 available_now: bool = True) -> StreamingQuery:
    """Look up each event's key in the changelog ``table`` as of the event's ``seq``.

    ``events`` holds ``seq``, ``key`` and the string ``event_value``; ``table``
    holds ``seq``, ``key``, the string ``table_value`` and a boolean
    ``deleted``.  Null keys never match.  Output and progress are kept in
    ``folder``; a job started again on the same folder resumes.
    """
    spark = events.sparkSession
    state = _state(folder).create(spark, spark.createDataFrame([], _STATE).schema)
    spark.createDataFrame([], _RESULT).write.mode("ignore").parquet(f"{folder}/out/batch_id=-1")

    def look_up(records: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        _looked_up(records, state.read(records.sparkSession, before=batch_id)).write.mode("overwrite") \
            .parquet(f"{folder}/out/batch_id={batch_id}")
        state.write(latest_by_key(records.where("from_table"), ["value"], F.col("deleted"), keep_deletes=True), batch_id)

    return start_in_step(events.select("seq", "key", F.col(event_value).alias("value"), F.lit(False).alias("deleted")),
                         table.select("seq", "key", F.col(table_value).alias("value"), "deleted"), look_up, folder, available_now)


def read_lookup(spark: SparkSession, folder: str, event_value: str, table_value: str, held: bool = True) -> DataFrame:
    """``(seq, key, event_value, table_value)`` of all events whose key had a value.

    With ``held``, events that still wait for the other feed are looked up in
    what has arrived; this is final once both feeds have ended.
    """
    last, waiting, _ = read_in_step(spark, folder)
    found = spark.read.parquet(f"{folder}/out").where(F.col("batch_id") <= last).drop("batch_id")
    if held:
        found = found.unionByName(_looked_up(waiting, _state(folder).read(spark, before=last + 1)))
    return found.select("seq", "key", F.col("value").alias(event_value), F.col("found").alias(table_value))
