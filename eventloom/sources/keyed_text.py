"""Files of ``key::json`` text lines.

Each line splits at its first ``::`` into a key and a JSON value.  Lines
without ``::`` are skipped.  Text files split across tasks like any other
input, so there is no size limit per file set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.session import configure

SEPARATOR = "::"


def split_keyed_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Lines to ``(key, value)``, split at the first separator; lines without one dropped."""
    line = F.col(text)
    at = F.instr(line, F.lit(SEPARATOR))
    kept = lines.where(at > 0)
    return kept.select(
        F.substring(line, F.lit(1), at - 1).alias("key"),
        F.substring(line, at + len(SEPARATOR), F.length(line)).alias("value"),
    )


def read_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key::json`` text files below ``path`` as ``(key, value)`` records."""
    configure(spark)
    return split_keyed_lines(spark.read.text(path))
