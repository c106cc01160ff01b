"""Structured Streaming versions of the session reports, word count,
confusion counts and capture ingestion.

Stateful reports run in update mode.  Each micro-batch's changed groups are
appended to a sink folder partitioned by the batch (epoch) id, and the
current report is the row of the latest epoch per key.  A snapshot of the
current report lets later reads skip the older epochs.  If a batch is replayed after
a failure, it recomputes the same values from the checkpointed state and
appends identical rows, so nothing is double counted and nothing has to be
deleted.  No watermark is set: late and resent records all count, and the
state holds one row per key (per distinct value for exact distinct counts).

Capture ingestion is stateless and uses Spark's file sink, which commits each
batch exactly once through its metadata log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import cut, tokens, traffic
from quarry.operators import metrics
from quarry.operators.ranking import rank_bounded
from quarry.operators.sessions import rank_large_report, report_order
from quarry.runtime import output_dir, read_table
from quarry.sources import capture

EPOCH = "batch_epoch"  # partition column of update sinks


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet table ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


# --- streaming aggregates --------------------------------------------------------------


def app_traffic_stream(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("app_type").agg(F.sum(traffic()).alias("traffic"))


def domain_traffic_stream(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(cut("domain_name").alias("domain_name")).agg(F.sum(traffic()).alias("traffic"))


def region_users_stream(sessions: DataFrame) -> DataFrame:
    """Exact distinct users and ports per known region.

    Each (region, kind, value) is kept once in the de-duplication state, and
    the count per region grows only when a new one arrives.
    """
    pairs = F.array(
        F.struct(F.lit("ip").alias("kind"), F.col("user_ip").alias("val")),
        F.struct(F.lit("port").alias("kind"), F.col("user_port").cast("string").alias("val")),
    )
    distinct = (sessions.where(F.col("region") != 0)
                .select("region", F.explode(pairs).alias("_p"))
                .select("region", "_p.kind", "_p.val")
                .dropDuplicates(["region", "kind", "val"]))
    return distinct.groupBy("region").agg(
        F.count_if((F.col("kind") == "ip") & F.col("val").isNotNull()).alias("users"),
        F.count_if((F.col("kind") == "port") & F.col("val").isNotNull()).alias("ports"),
    )


def word_count_stream(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


def confusion_stream(scored: DataFrame) -> DataFrame:
    """Confusion counts per model and fold; a resent example is counted once however late."""
    first = (scored.where(F.col("label").isNotNull() & F.col("score").isNotNull())
             .dropDuplicates(["example_id", "model_name"]))
    return metrics.confusion_counts(first)


# --- running and reading ---------------------------------------------------------------


def run_update(aggregated: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start an update-mode query that appends every batch's changed rows with its epoch.

    With ``available_now`` it processes everything that has arrived and
    stops (a restartable batch run); otherwise it keeps running on
    ``processing_time``.  Returns the streaming query handle.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
         .write.mode("append").partitionBy(EPOCH).parquet(sink))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def current(spark: SparkSession, sink: str, keys: Sequence[str], snapshot: str | None = None) -> DataFrame:
    """The latest value of every key in an update sink.

    With ``snapshot`` (a folder written by :func:`snapshot`), only the sink's
    epochs after the snapshot are read (partition pruning) and combined with
    it, so reading stays proportional to the recent batches.
    """
    data = spark.read.parquet(sink)
    if snapshot is not None:
        base = spark.read.parquet(snapshot)
        since = base.agg(F.max(EPOCH)).collect()[0][0]
        if since is not None:
            data = data.where(F.col(EPOCH) > F.lit(since))
        data = base.unionByName(data.select(*base.columns))
    values = [c for c in data.columns if c not in (*keys, EPOCH)]
    latest = data.groupBy(*keys).agg(F.max_by(F.struct(*values, F.col(EPOCH)), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], F.col(f"_v.{EPOCH}").alias(EPOCH))


def snapshot(spark: SparkSession, sink: str, keys: Sequence[str], path: str, previous: str | None = None) -> str:
    """Write the current report (with the epoch each row came from) to a new
    folder ``path``; later reads pass it to :func:`current`."""
    current(spark, sink, keys, previous).write.mode("errorifexists").parquet(path)
    return path


def _run_report(spark: SparkSession, job: str, stream: DataFrame, build: Callable[[DataFrame], DataFrame],
                keys: Sequence[str], root: str | None) -> DataFrame:
    root = root or output_dir(spark, job)
    query = run_update(build(stream), f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return current(spark, f"{root}/sink", keys).drop(EPOCH)


# --- jobs over a data folder ------------------------------------------------------------
#
# ``root`` is the folder of an earlier run to go on with, stopped or not; by default a new one.


def streaming_app_traffic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Traffic per application type kept current over streamed session records."""
    stream = table_stream(spark, data_dir, "net_sessions")
    report = _run_report(spark, "streaming_app_traffic", stream, app_traffic_stream, ["app_type"], root)
    return rank_bounded(report, report_order("traffic", "app_type")).select("app_type", "traffic", "rank")


def streaming_domain_traffic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Traffic per host string kept current over streamed session records."""
    stream = table_stream(spark, data_dir, "net_sessions")
    report = _run_report(spark, "streaming_domain_traffic", stream, domain_traffic_stream, ["domain_name"], root)
    return rank_large_report(report, "traffic", "domain_name").select("domain_name", "traffic", "rank")


def streaming_region_users(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exact distinct users and ports per known region over streamed session records."""
    stream = table_stream(spark, data_dir, "net_sessions")
    report = _run_report(spark, "streaming_region_users", stream, region_users_stream, ["region"], root)
    return rank_bounded(report, report_order("ports", "region")).select("region", "users", "ports", "rank")


def streaming_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Word counts kept current over streamed text lines."""
    stream = table_stream(spark, data_dir, "corpus_lines")
    return _run_report(spark, "streaming_word_count", stream, word_count_stream, ["word"], root).select("word", "count")


def streaming_confusion_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Confusion counts per model and fold over streamed scored examples, resends ignored."""
    stream = table_stream(spark, data_dir, "scored_examples")
    report = _run_report(spark, "streaming_confusion_counts", stream, confusion_stream, ["model_name", "fold"], root)
    return report.select("model_name", "fold", "tp", "tn", "fp", "fn")


def capture_ingest(lines: DataFrame, sessions_path: str, quarantine_path: str, checkpoint_root: str,
                   available_now: bool = True):
    """Start the two file-sink queries that cut streamed capture lines into session rows
    and quarantine the short ones.  Returns both query handles."""
    def start(df: DataFrame, path: str, name: str):
        w = (df.writeStream.format("parquet").outputMode("append").option("path", path)
             .option("checkpointLocation", f"{checkpoint_root}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    return (start(capture.cut_sessions(lines), sessions_path, "sessions"),
            start(capture.quarantine(lines), quarantine_path, "quarantine"))


def streaming_capture_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Capture lines streamed into the session table and a quarantine, restartable."""
    root = root or output_dir(spark, "streaming_capture_ingest")
    lines = table_stream(spark, data_dir, "log_lines")
    for q in capture_ingest(lines, f"{root}/sessions", f"{root}/quarantine", f"{root}/checkpoint"):
        q.awaitTermination()
    return spark.read.parquet(f"{root}/sessions")
