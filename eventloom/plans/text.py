"""Jobs over a feed of text lines (``text_lines``).

Words are maximal runs of characters other than space, tab, line feed,
carriage return, form feed and vertical tab; punctuation stays in the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import code_point_length, word_count, words
from eventloom.operators.aggregates import running_total
from eventloom.operators.buckets import DEFAULT_ROWS_PER_BUCKET, plan_seq_buckets
from eventloom.operators.records import filter_events, flat_map_values
from eventloom.sinks.writers import published
from eventloom.sources.feeds import read_feed


def copy_events(lines: DataFrame) -> DataFrame:
    """Every record unchanged, null keys and values included."""
    return lines.select("seq", "key", "value")


def line_lengths(lines: DataFrame) -> DataFrame:
    """Length of each line in Unicode code points; null stays null."""
    return lines.select("seq", "key", code_point_length("value").alias("length"))


def words_per_line(lines: DataFrame) -> DataFrame:
    """Number of words in each line; blank gives 0, null stays null."""
    return lines.select("seq", "key", word_count("value").alias("words"))


def lines_containing(lines: DataFrame, term: str = "conference") -> DataFrame:
    """Lines that contain ``term`` as a case-sensitive substring."""
    return filter_events(lines, F.col("value").contains(term)).select("seq", "key", "value")


def all_words(lines: DataFrame) -> DataFrame:
    """One record per word, in order: (seq, pos, key, word) with case kept."""
    exploded = flat_map_values(lines.select("seq", "key", words("value").alias("word")), F.col("word"), "word")
    return exploded.select("seq", "pos", "key", "word")


def lower_words(lines: DataFrame) -> DataFrame:
    """``all_words`` in lower case."""
    return all_words(lines).withColumn("word", F.lower("word"))


def word_counts(lines: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running count of each lower-cased word, one row per word occurrence.

    Frequent words are the hot keys here; the running count is computed in
    arrival-order buckets (see ``running_total``).
    """
    buckets = plan_seq_buckets(lines, rows_per_bucket=rows_per_bucket)
    counted = running_total(lower_words(lines), ["word"], ["seq", "pos"], "count", buckets=buckets)
    return counted.select("seq", "pos", "word", "count")


def word_totals(lines: DataFrame) -> DataFrame:
    """Final count per lower-cased word."""
    return lower_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_per_line_key(lines: DataFrame) -> DataFrame:
    """Count of each lower-cased word per record key (null keys skipped)."""
    keyed = lower_words(lines.where(F.col("key").isNotNull()))
    return keyed.groupBy("key", "word").agg(F.count(F.lit(1)).alias("count"))


def run_copy_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(copy_events(read_feed(spark, base_dir, "text_lines")), "copy_events")


def run_line_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return line_lengths(read_feed(spark, base_dir, "text_lines"))


def run_words_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    return words_per_line(read_feed(spark, base_dir, "text_lines"))


def run_lines_containing(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines_containing(read_feed(spark, base_dir, "text_lines"))


def run_all_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_words(read_feed(spark, base_dir, "text_lines"))


def run_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_counts(read_feed(spark, base_dir, "text_lines"))


def run_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_totals(read_feed(spark, base_dir, "text_lines"))


def run_word_counts_per_line_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_counts_per_line_key(read_feed(spark, base_dir, "text_lines"))


# SQL statements (DuckDB dialect) over a table ``text_lines``, stating what the
# jobs above return; the tests compare each job with its statement.
_WORDS_SQL = """
    SELECT seq, key, w.pos::INT AS pos, w.word
    FROM (SELECT seq, key,
                 list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> '') AS ws
          FROM text_lines WHERE value IS NOT NULL) t,
         LATERAL (SELECT unnest(ws) AS word, generate_subscripts(ws, 1) - 1 AS pos) w
"""

COPY_EVENTS_SQL = "SELECT seq, key, value FROM text_lines"

LINE_LENGTHS_SQL = "SELECT seq, key, length(value)::INT AS length FROM text_lines"

WORDS_PER_LINE_SQL = """
SELECT seq, key,
       CASE WHEN value IS NULL THEN NULL
            ELSE len(list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> ''))::INT
       END AS words
FROM text_lines
"""

LINES_CONTAINING_SQL = "SELECT seq, key, value FROM text_lines WHERE contains(value, 'conference')"

ALL_WORDS_SQL = f"SELECT seq, pos, key, word FROM ({_WORDS_SQL})"

WORD_COUNTS_SQL = f"""
SELECT seq, pos, lower(word) AS word,
       count(*) OVER (PARTITION BY lower(word) ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS count
FROM ({_WORDS_SQL})
"""

WORD_TOTALS_SQL = f"SELECT lower(word) AS word, count(*) AS count FROM ({_WORDS_SQL}) GROUP BY 1"

WORD_COUNTS_PER_LINE_KEY_SQL = f"""
SELECT key, lower(word) AS word, count(*) AS count
FROM ({_WORDS_SQL}) WHERE key IS NOT NULL GROUP BY 1, 2
"""
