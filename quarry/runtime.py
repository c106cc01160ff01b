"""Session-level helpers: table loading, output folders and checkpoints.

Jobs never pick a machine-local folder on their own.  Checkpoints go to the
folder the cluster names in ``spark.checkpoint.dir``; job outputs go to
``quarry.output.dir`` when the session sets it, otherwise to an ``outputs``
folder beside the checkpoints.  Every run writes into a new sub-folder, so a
job never overwrites or deletes anything it did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "quarry.output.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from the running context or from ``spark.checkpoint.dir``.
    Only when neither is set and the session runs in local mode (as in tests)
    does it make one of its own; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir"
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "a machine-local temporary folder is only used in local mode"
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise ``df`` in the shared folder and cut lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts lineage as ``checkpoint`` does, in columns, so later reads of a few of
    them are cheap.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing exists there yet."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        root = checkpoint_root(spark).rstrip("/")
        base = root.rsplit("/", 1)[0] + "/outputs" if "/" in root else root + "-outputs"
    return f"{base.rstrip('/')}/{job}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that reads back small local files."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, os.cpu_count() or 1)
