"""Growing lists of the page views near each account state change, kept by a stream.

Both feeds are worked through in common order.  Records and lists are kept only
while a record that is on time can still match them: one whose timestamp is at
most ``lateness_ms`` before the largest that its own feed had reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventloom.operators.aggregates import running_list
from eventloom.plans.accounts import LIST_FIELDS, NEAR_MS, listed_pairs, near_pairs, timed
from eventloom.sinks.writers import keyed_json
from eventloom.sources.feeds import stream_of
from eventloom.streaming.in_step import read_in_step, start_in_step
from eventloom.streaming.keyed_table import KeyedTable
from eventloom.workspace import new_job_dir

DAY_MS = 24 * 60 * 60 * 1000
_BODY = "state string, stateTimestamp long, pages array<struct<id: string, timestamp: long>>"
_LISTS = "list_key string, stateTimestamp long, pages array<struct<id: string, timestamp: long>>, n int"
_LEAST = -(1 << 63)


class _Lateness:
    """What is on time, given the largest timestamp that each feed has reached."""

    def __init__(self, tops: DataFrame, lateness_ms: int, within_ms: int):
        reached = {r.from_table: r.ts for r in tops.collect()}  # one row for each feed
        self.views, self.changes = (max(_LEAST, reached.get(feed, _LEAST) - lateness_ms) for feed in (False, True))
        self.within = within_ms

    def on_time(self) -> Column:
        return F.col("ts") >= F.when(F.col("from_table"), self.changes).otherwise(self.views)

    def record_needed(self) -> Column:
        """Whether a record of the other feed may still come near enough."""
        other = F.when(F.col("from_table"), self._near(self.views)).otherwise(self._near(self.changes))
        return F.col("ts") >= other

    def list_needed(self) -> Column:
        return F.col("stateTimestamp") >= min(self._near(self.views), self.changes)

    def _near(self, ts: int) -> int:
        return max(_LEAST, ts - self.within)


def _tables(folder: str) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable(f"{folder}/tops", ["from_table"], "ts"), KeyedTable(f"{folder}/lists", ["list_key"], "n")


def _updates(new: DataFrame, earlier: DataFrame, lists: DataFrame, within_ms: int) -> DataFrame:
    """One row for each pair with a new record: its list as it stands then."""
    def side(rows: DataFrame, changes: bool) -> DataFrame:
        return rows.where(F.col("from_table") == changes).withColumnRenamed("text", "state" if changes else "page")

    pairs = near_pairs(side(new.union(earlier), False), side(new, True), within_ms) \
        .union(near_pairs(side(new, False), side(earlier, True), within_ms))
    grown = running_list(listed_pairs(pairs), ["list_key"], ["hi", "lo", "page_seq"], F.col("view"), "added")
    known = lists.select("list_key", F.col("pages").alias("before"))
    pages = F.concat(F.coalesce("before", F.slice("added", 1, 0)), "added")
    return grown.join(known, "list_key", "left").select("page_seq", "state_seq", "list_key", "state", "stateTimestamp", pages.alias("pages"))


def _parsed(published: DataFrame) -> DataFrame:
    return published.select("page_seq", "state_seq", F.col("key").alias("list_key"), F.from_json("value", _BODY).alias("b")) \
        .select("page_seq", "state_seq", "list_key", "b.*")


def start_view_lists(views_s: DataFrame, changes_s: DataFrame, folder: str, within_ms: int = NEAR_MS,
                     lateness_ms: int = DAY_MS, available_now: bool = True) -> StreamingQuery:
    """Publish the growing list of views near each state change, one update per pair.

    Updates are JSON objects of state, stateTimestamp and pages under their
    list key.  Pairs follow each other by the later and then the earlier
    arrival.  Pairs of two records on time are never missed.
    """
    spark = views_s.sparkSession
    tops, lists = _tables(folder)
    tops.create(spark, spark.createDataFrame([], "from_table boolean, ts long").schema)
    lists.create(spark, spark.createDataFrame([], _LISTS).schema)
    spark.createDataFrame([], "page_seq long, state_seq long, key string, value string").write.mode("ignore").parquet(f"{folder}/out/batch_id=-1")

    def publish(records: DataFrame, earlier: DataFrame, batch_id: int) -> Column:
        spark, path = records.sparkSession, f"{folder}/out/batch_id={batch_id}"
        before = _Lateness(tops.read(spark, before=batch_id), lateness_ms, within_ms)
        updates = _updates(records.where(before.on_time()), earlier, lists.read(spark, before=batch_id), within_ms)
        keyed_json(updates, "list_key", LIST_FIELDS).write.mode("overwrite").parquet(path)
        tops.write(records.groupBy("from_table").agg(F.max("ts").alias("ts")), batch_id)
        now = _Lateness(tops.read(spark, before=batch_id + 1), lateness_ms, within_ms)
        longest = _parsed(spark.read.parquet(path)).withColumn("n", F.size("pages")).groupBy("list_key") \
            .agg(F.max_by(F.struct("stateTimestamp", "pages", "n"), "n").alias("l")).select("list_key", "l.*")
        lists.write(longest, batch_id, now.list_needed())
        return now.record_needed()

    events, table = (timed(s, name).withColumnRenamed(name, "text") for s, name in ((views_s, "page"), (changes_s, "state")))
    return start_in_step(events, table, publish, folder, available_now)


def read_view_lists(spark: SparkSession, folder: str, within_ms: int = NEAR_MS, lateness_ms: int = DAY_MS,
                    held: bool = True) -> DataFrame:
    """All updates: (page_seq, state_seq, list_key, state, stateTimestamp, pages).

    With ``held``, records that still wait for the other feed are paired with
    what has arrived; this is final once both feeds have ended.
    """
    last, waiting, earlier = read_in_step(spark, folder)
    found = _parsed(spark.read.parquet(f"{folder}/out").where(F.col("batch_id") <= last))
    if held:
        tops, lists = _tables(folder)
        late = _Lateness(tops.read(spark, before=last + 1), lateness_ms, within_ms)
        found = found.unionByName(_updates(waiting.where(late.on_time()), earlier, lists.read(spark, before=last + 1), within_ms))
    return found


def run_view_lists_near_state_change_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_job_dir(spark, "view_lists_near_state_change_stream")
    start_view_lists(stream_of(spark, base_dir, "page_views"), stream_of(spark, base_dir, "account_changes"), folder).awaitTermination()
    return read_view_lists(spark, folder)
