"""Incremental loading of arriving capture files, each exactly once.

A load folder holds ``data/load_id=<id>/`` (session rows, or sums of them), ``quarantine/``
(short lines per file) and ``_ledger/`` (one row per loaded file and the load
that holds it).  A run picks the files not in the ledger, writes their rows
under a new load id, and only then appends them to the ledger.  Readers see
rows of ledgered loads only, so a run stopped at any point leaves nothing
half-visible, and the next run loads the unfinished files again under a new
id.  Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import checkpoint
from quarry.sources import capture

LEDGER_SCHEMA = "capture_file string, load_id string"
BROADCAST_FILES = 1_000_000  # file lists up to this many names are broadcast


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/_ledger"
    if _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def load_new_files(lines: DataFrame, root: str, max_files: int | None = None, stop_before_commit: bool = False,
                   stored: Callable[[DataFrame], DataFrame] = capture.cut_sessions) -> int:
    """Load the capture files of ``lines`` that are not loaded yet; returns how many.

    ``max_files`` caps one run's batch (files are taken in name order), so a
    backlog can be worked off in several runs.  ``stop_before_commit`` ends
    the run after writing the rows but before the ledger, as a stopped run
    would.  ``stored`` makes the rows to keep from a run's lines.
    """
    spark = lines.sparkSession
    arrived = lines.select("capture_file").distinct()
    new = arrived.join(loaded_files(spark, root).select("capture_file"), "capture_file", "left_anti")
    if max_files is not None:
        new = new.orderBy("capture_file").limit(max_files)
    load_id = uuid.uuid4().hex
    # Pin this run's file list: the ledger changes at the end of the run.
    batch = checkpoint(new.withColumn("load_id", F.lit(load_id)))
    n = batch.count()
    if n == 0:
        return 0
    names = batch.select("capture_file")
    chosen = lines.join(F.broadcast(names) if n <= BROADCAST_FILES else names, "capture_file", "left_semi")
    stored(chosen).write.mode("errorifexists").parquet(f"{root}/data/load_id={load_id}")
    capture.quarantine(chosen).write.mode("errorifexists").parquet(f"{root}/quarantine/load_id={load_id}")
    if stop_before_commit:
        return 0
    # One file, so the whole load is recorded or none of it.
    batch.coalesce(1).write.mode("append").parquet(f"{root}/_ledger")
    return n


def committed(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows of all recorded loads, with their ``load_id``."""
    return spark.read.parquet(f"{root}/data").join(loaded_files(spark, root).select("load_id").distinct(), "load_id", "left_semi")


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The session rows of recorded loads, keyed by capture_file and line_no."""
    if not _exists(spark, f"{root}/data"):
        return capture.cut_sessions(spark.createDataFrame([], "capture_file string, line_no bigint, line string"))
    return committed(spark, root).select(*capture.KEY_COLUMNS, *capture.SESSION_COLUMNS)


def read_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily table of a folder loaded with :func:`quarry.sources.capture.daily_sums`: the sums of its loads added up."""
    sums = [F.sum(c).alias(c) for c in ("sessions", "traffic", "duration")]
    return committed(spark, root).groupBy("day_start", "region", "app_type").agg(*sums)
