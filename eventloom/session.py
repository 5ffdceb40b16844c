"""Session settings the jobs depend on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs.  Duplicate JSON keys must be accepted
# (the last one wins), hours are UTC clock hours, and adaptive execution may
# coalesce small shuffles and split skewed join partitions.
JOB_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of ``JOB_SQL_CONF`` to an existing session."""
    for name, value in JOB_SQL_CONF.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a runtime setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def build_session(
    master: str | None = None,
    app_name: str = "eventloom",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied.

    On a cluster leave ``master`` unset and let the launcher decide.  The web UI
    is off because batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false") \
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")  # once nothing refers to them
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for name, value in {**JOB_SQL_CONF, **(extra_conf or {})}.items():
        builder = builder.config(name, value)
    return configure(builder.getOrCreate())
