"""Writers: one-write routing, fan-out, keyed JSON and the table of latest rows."""

import json
import os
import tempfile

import pytest

from eventloom.plans import accounts, articles, clicks
from eventloom.sinks.writers import keyed_json, write_routed
from eventloom.sources.feeds import read_feed


def test_routed_write_puts_each_record_in_one_folder(spark, odd_dir):
    routed = articles.articles_routed(read_feed(spark, odd_dir, "article_feed"))
    out = tempfile.mkdtemp(prefix="routed-", dir="/tmp")
    write_routed(routed, out, "destination")
    folders = sorted(d for d in os.listdir(out) if d.startswith("destination="))
    assert folders == ["destination=harborline-articles", "destination=nordbay-articles",
                       "destination=other-articles", "destination=valleytimes-articles"]
    back = spark.read.parquet(out)
    assert back.count() == routed.count()
    assert back.select("seq").distinct().count() == routed.count()
    nordbay = spark.read.parquet(f"{out}/destination=nordbay-articles")
    assert sorted(r.seq for r in nordbay.collect()) == sorted(
        r.seq for r in articles.run_site_articles_and_titles(spark, odd_dir).collect())


def test_fan_out_reads_once_and_writes_both_outputs(spark, odd_dir):
    written = articles.run_site_articles_fan_out(spark, odd_dir)
    folders = {os.path.dirname(f.removeprefix("file:")) for f in written.inputFiles()}
    assert {os.path.basename(f) for f in folders} == {"output=nordbay-articles", "output=nordbay-titles"}
    plan = articles.site_articles_fan_out(read_feed(spark, odd_dir, "article_feed"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    whole, titles = ({(r.seq, r.key) for r in written.where(f"output = 'nordbay-{name}'").collect()} for name in ("articles", "titles"))
    assert whole == titles != set()


@pytest.mark.parametrize("run, fields", [
    (clicks.run_ad_summaries, {"title", "price"}),
    (accounts.run_views_near_state_change, {"pageTimestamp", "stateTimestamp", "page", "state"}),
    (accounts.run_view_lists_near_state_change, {"state", "stateTimestamp", "pages"}),
])
def test_published_json_holds_the_fields(spark, odd_dir, run, fields):
    folder = os.path.dirname(run(spark, odd_dir).inputFiles()[0])
    values = [json.loads(r["value"]) for r in spark.read.parquet(folder).collect()]
    assert values and all(set(v) == fields for v in values)


def test_null_fields_are_written(spark):
    keyed = keyed_json(spark.createDataFrame([("k", "a", None)], "k string, x string, y string"), "k", ["x", "y"])
    assert json.loads(keyed.first().value) == {"x": "a", "y": None}
