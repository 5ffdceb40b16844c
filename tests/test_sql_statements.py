"""Jobs equal their SQL statements run by DuckDB over the same Parquet tables."""

import os
from datetime import datetime

import duckdb
import pytest

from conftest import data_dir
from eventloom.plans import tallies, text

CASES = {
    "copy_events": (text.run_copy_events, text.COPY_EVENTS_SQL),
    "line_lengths": (text.run_line_lengths, text.LINE_LENGTHS_SQL),
    "words_per_line": (text.run_words_per_line, text.WORDS_PER_LINE_SQL),
    "lines_containing": (text.run_lines_containing, text.LINES_CONTAINING_SQL),
    "all_words": (text.run_all_words, text.ALL_WORDS_SQL),
    "word_counts": (text.run_word_counts, text.WORD_COUNTS_SQL),
    "word_totals": (text.run_word_totals, text.WORD_TOTALS_SQL),
    "word_counts_per_line_key": (text.run_word_counts_per_line_key, text.WORD_COUNTS_PER_LINE_KEY_SQL),
    "greet": (tallies.run_greet, tallies.GREET_SQL),
    "key_counts": (tallies.run_key_counts, tallies.KEY_COUNTS_SQL),
    "value_counts": (tallies.run_value_counts, tallies.VALUE_COUNTS_SQL),
    "price_per_site": (tallies.run_price_per_site, tallies.PRICE_PER_SITE_SQL),
    "price_totals_per_site": (tallies.run_price_totals_per_site, tallies.PRICE_TOTALS_PER_SITE_SQL),
    "price_per_site_hourly": (tallies.run_price_per_site_hourly, tallies.PRICE_PER_SITE_HOURLY_SQL),
}
TABLES = ["text_lines", "name_feed", "color_feed", "price_feed"]


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql_statement(spark, name, folder):
    run, sql = CASES[name]
    base = data_dir(folder)
    got = sorted((tuple(r) for r in run(spark, base).collect()), key=repr)
    # DuckDB names the time zone of its instants, Spark does not; both are UTC.
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, datetime) else v
    want = sorted((tuple(map(plain, r)) for r in duck(base, sql)), key=repr)
    assert got == want
