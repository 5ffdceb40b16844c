"""From raw documents to token ids: language, repeated lines, near duplicates, source mix, tokens.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written and read again before the next stage.  All stages but the last keep the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.bpe import tokenize
from eventloom.llm.language_id import identify, train
from eventloom.llm.line_dedup import remove_repeated_lines
from eventloom.llm.mixing import mix_sources
from eventloom.llm.ngram_join import near_duplicates
from eventloom.llm.tables import read_table, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents, each as the struct ``_doc`` under a number of its own in ``_row``.

    Ids may be null or stand for several texts, and columns may be named like
    those of a result.  The hash spreads the row numbers evenly and gives no
    two of them the same key.
    """
    return stored(docs.select(F.xxhash64(F.monotonically_increasing_id()).alias("_row"), F.struct("*").alias("_doc")), "rows")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble none of the labelled languages.

    If no document has a label, no language is known and all stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    return identify(docs.select(F.struct("*").alias("_doc"), "text"), model).where("accepted").select("_doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that an earlier document or line has; drop documents of which nothing is left.

    Documents without an id come last.  Of different texts with the same id one
    is earlier, whichever; equal rows stay equal.
    """
    others = F.struct(*(c for c in docs.columns if c != "text"))
    left = remove_repeated_lines(docs.select("doc_id", "text", F.xxhash64("text").alias("_row"), others.alias("_doc")), row="_row")
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*((changed[c] if c in changed else F.col("_doc")[c]).alias(c) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id.

    Rows without an id or with the id of another text stay unless they resemble
    another row.  In a group, rows without an id come last.
    """
    rows = _numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "_doc.text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")
    kept = groups.join(rows.select("_row", "_doc.doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select("_doc.*")


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out or repeat documents so that each source has its share of the words."""
    rows = _numbered(docs)
    copies = mix_sources(rows.select(F.col("_row").alias("doc_id"), "_doc.source", "_doc.text")).where("copies > 0").select(F.col("doc_id").alias("_row"), "copies")
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")


def as_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return tokenize(docs)


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("one_of_each_group", one_of_each_group),
    ("mixed", mixed),
    ("as_tokens", as_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
