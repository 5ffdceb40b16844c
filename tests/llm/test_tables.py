"""Intermediate tables leave nothing behind but their own files."""

import time
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from eventloom.llm.language_id import identify, train
from eventloom.llm.tables import sifted, stored
from eventloom.session import setting


def shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_storing_a_table_deletes_its_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 7


def test_language_identification_takes_long_texts_in_small_batches(spark):
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("some words "), 50_000).alias("text"), F.lit("en").alias("lang"))
    model = train(texts.limit(10).withColumn("text", F.concat(F.substring("text", 1, 500), F.uuid())))
    identify(texts, model)
    sizes = texts.select("text").mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r["n"] for r in sizes.collect()) < 6_000_000

    text = "some words " * 100_000
    tracemalloc.start()
    model.entropies([text])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_sifting_keeps_all_wanted_rows_and_moves_no_others(spark, capsys):
    rows = spark.range(20_000).select("id", F.concat(F.lit("text "), "id").alias("text"))
    wanted = spark.createDataFrame([(i,) for i in range(0, 20_000, 100)] + [(None,)], "id long")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as if too many rows were wanted
        found = sifted(rows, wanted, "id")
        found.explain()
        ids = {r["id"] for r in found.collect()}
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert found.columns == rows.columns
    assert ids >= set(range(0, 20_000, 100)) and len(ids) < 220
