"""Log records, word counts and growing lists on streams: any micro-batches, restarts and bounded state."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import model
from conftest import feed_rows
from eventloom.plans import logs, reminders, streams, text
from eventloom.sources.log import LOG_SCHEMA, bytes_to_long, long_to_bytes
from test_streams import resumed, rows_of, split_feed


def test_numbers_as_bytes(spark):
    numbers = [0, 1, 255, 256, 1 << 40, (1 << 63) - 1, -1, -(1 << 63)]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", long_to_bytes(F.col("n")).alias("b"))
    found = rows.select("n", "b", bytes_to_long(F.col("b")).alias("back")).collect()
    assert all(bytes(r["b"]) == r["n"].to_bytes(8, "big", signed=True) and r["back"] == r["n"] for r in found)


def log_files(spark, odd_dir, partitions=3, files=4):
    """The article feed as a log whose partitions interleave anew in every file."""
    folder = tempfile.mkdtemp(prefix="log-", dir="/tmp")
    records = [[] for _ in range(partitions)]
    for r in sorted(feed_rows(odd_dir, "article_feed"), key=lambda r: r["seq"]):
        part = records[r["seq"] * 7 % partitions]
        part.append(("Articles", r["seq"] * 7 % partitions, len(part), r["arrived"], *(None if v is None else v.encode() for v in (r["key"], r["value"]))))
    for i in range(files):  # partition 0 is far ahead of the others
        rows = [r for p, part in enumerate(records) for r in part[len(part) * max(0, i - p) // files: len(part) * (files if i == files - 1 else max(0, i + 1 - p)) // files]]
        spark.createDataFrame([*rows, ("Other", 0, i, None, b"x", b"{}")], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/tmp{i}")
        os.rename(glob.glob(f"{folder}/tmp{i}/*.parquet")[0], f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_000_000 + i,) * 2)
    return folder


LIST_COLUMNS = ["page_seq", "state_seq", "list_key", "state", "stateTimestamp", "pages"]


@pytest.mark.parametrize("view_parts,change_parts", [(4, 4), (3, 7)])
def test_checkout_reminders_in_any_batches(spark, odd_dir, view_parts, change_parts):
    folders = [split_feed(odd_dir, "page_views", view_parts)[0], split_feed(odd_dir, "account_changes", change_parts)[0]]
    got = reminders.read_reminders(spark, resumed(spark, folders, reminders.start_reminders))
    assert rows_of(got) == sorted(model.checkout_reminders(*(feed_rows(odd_dir, f) for f in ("page_views", "account_changes"))), key=repr) != []


def test_counts_are_a_named_table(spark, odd_dir):
    from eventloom.plans import articles

    result = articles.run_articles_per_hour(spark, odd_dir)
    assert rows_of(spark.sql("SELECT * FROM articles_per_hour")) == rows_of(result) != []
