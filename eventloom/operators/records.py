"""Record-at-a-time operators: filter, map, re-key, flat-map, branch, fan out.

All are narrow transformations that stay inside one whole-stage-codegen span;
none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_events(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the records for which ``condition`` is true (null counts as false)."""
    return df.where(condition)


def map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Replace the value column, keeping key and arrival order."""
    return df.withColumn(name, value)


def rekey(df: DataFrame, key: Column, value: Column, key_name: str = "key",
          value_name: str = "value") -> DataFrame:
    """Replace key and value together; both expressions see the old record."""
    return df.withColumns({key_name: key, value_name: value})


def flat_map_values(df: DataFrame, values: Column, name: str = "value",
                    pos_name: str = "pos") -> DataFrame:
    """Expand an array expression into one record per element, in order.

    ``pos_name`` holds the 0-based element position, so ``(seq, pos)`` keeps the
    arrival order of the expanded records.  Null or empty arrays give no rows.
    """
    others = [c for c in df.columns if c != name]
    return df.select(*others, F.posexplode(values).alias(pos_name, name))


def route_label(routes: Sequence[tuple[str, Column]], default: str | None = None) -> Column:
    """Name of the first route whose predicate holds; ``default`` (or null) otherwise."""
    label = F.lit(default) if default is not None else F.lit(None).cast("string")
    for name, predicate in reversed(list(routes)):
        label = F.when(predicate, F.lit(name)).otherwise(label)
    return label


def branch(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str | None = None,
           label: str = "route") -> DataFrame:
    """Label each record with the first matching route and drop unmatched ones.

    Overlapping predicates never duplicate a record: only the first match
    counts.  With ``default`` set, unmatched records go to that route instead.
    """
    out = df.withColumn(label, route_label(routes, default))
    return out if default is not None else out.where(F.col(label).isNotNull())


def fan_out(df: DataFrame, outputs: Mapping[str, Column], keep: Sequence[str] = ("seq", "key"),
            value: str = "value", label: str = "output") -> DataFrame:
    """Send each record to several outputs: one row per record and output.

    ``outputs`` maps an output's name to the value written there.  Written with
    a folder per ``label``, all outputs come from a single read of the input.
    """
    each = F.array(*[F.struct(F.lit(name).alias(label), v.alias(value)) for name, v in outputs.items()])
    return df.select(*keep, F.explode(each).alias("_out")).select(f"_out.{label}", *keep, f"_out.{value}")
