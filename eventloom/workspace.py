"""Where jobs keep their intermediate tables, stream checkpoints and outputs.

Everything lives below the session's checkpoint directory, which on a cluster
is a shared, fault-tolerant folder (``spark.checkpoint.dir``).  Nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raise if none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir() with a shared folder"
        )
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/eventloom/{job}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written and no longer needs."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
