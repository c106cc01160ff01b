"""Streams and incremental loads resumed after stops give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators import sessions as session_ops
from quarry.runtime import read_table
from quarry.sources import capture, incremental
from quarry.streaming import jobs


def _write_parts(df, path, parts, mode):
    df.repartition(parts).write.mode(mode).parquet(path)


def test_stream_resumes_from_checkpoint(spark, sf001, scratch):
    table = read_table(spark, sf001, "net_sessions").withColumn("_h", F.abs(F.hash("start_time", "user_ip")) % 2)
    folder = os.path.join(scratch, "in")
    path = os.path.join(folder, "net_sessions.parquet")
    _write_parts(table.where("_h = 0").drop("_h"), path, 3, "errorifexists")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def run():
        stream = jobs.table_stream(spark, folder, "net_sessions", max_files_per_trigger=1)
        jobs.run_update(jobs.app_traffic_stream(stream), sink, ckpt).awaitTermination()

    run()
    first = {r["app_type"]: r["traffic"] for r in jobs.current(spark, sink, ["app_type"]).collect()}
    run()  # a restart with nothing new changes nothing
    assert {r["app_type"]: r["traffic"] for r in jobs.current(spark, sink, ["app_type"]).collect()} == first
    _write_parts(table.where("_h = 1").drop("_h"), path, 3, "append")
    run()  # more files arrive; the restarted query picks up only those
    got = {r["app_type"]: r["traffic"] for r in jobs.current(spark, sink, ["app_type"]).collect()}
    want = {r["app_type"]: r["traffic"] for r in session_ops.app_traffic(read_table(spark, sf001, "net_sessions")).collect()}
    assert got == want


def test_registered_stream_jobs_go_on_where_they_stopped(spark, sf0001, scratch):
    sessions, lines = read_table(spark, sf0001, "net_sessions"), read_table(spark, sf0001, "log_lines")
    folder = os.path.join(scratch, "in")
    for share in (0, 1):
        sessions.where(F.pmod(F.hash("start_time", "user_ip"), F.lit(2)) == share).write.mode("append").parquet(f"{folder}/net_sessions.parquet")
        lines.where(f"line_no % 2 = {share}").write.mode("append").parquet(f"{folder}/log_lines.parquet")
        traffic = jobs.streaming_app_traffic(spark, folder, f"{scratch}/traffic")
        ingested = jobs.streaming_capture_ingest(spark, folder, f"{scratch}/ingest")
    assert sorted(traffic.collect(), key=str) == sorted(session_ops.app_traffic(sessions).collect(), key=str)
    assert ingested.count() == capture.cut_sessions(lines).count()
    epochs = spark.read.parquet(f"{scratch}/traffic/sink").select(jobs.EPOCH).distinct().count()
    assert epochs == 2  # the second call took up the first one's state


def test_replayed_batch_is_not_double_counted(spark, scratch):
    # Made-up update rows: epoch 1 was written twice, as a replay after a failure would.
    rows = [("a", 5, 0), ("b", 1, 0), ("a", 9, 1), ("a", 9, 1)]
    sink = os.path.join(scratch, "sink")
    spark.createDataFrame(rows, "word string, count bigint, batch_epoch bigint").write.partitionBy(
        "batch_epoch").parquet(sink)
    got = {r["word"]: r["count"] for r in jobs.current(spark, sink, ["word"]).collect()}
    assert got == {"a": 9, "b": 1}


def test_incremental_load_survives_a_stop(spark, scratch):
    lines = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "log_lines")
    files = sorted(r[0] for r in lines.select("capture_file").distinct().collect())
    assert len(files) >= 3
    root = os.path.join(scratch, "load")
    arrived = lines.where(F.col("capture_file").isin(files[:2]))
    assert incremental.load_new_files(arrived, root) == 2
    # The next run is stopped after writing its rows but before recording them.
    more = lines.where(F.col("capture_file").isin(files[:3]))
    assert incremental.load_new_files(more, root, stop_before_commit=True) == 0
    assert incremental.read_loaded(spark, root).select("capture_file").distinct().count() == 2
    while incremental.load_new_files(lines, root, max_files=1):
        pass
    got = incremental.read_loaded(spark, root)
    want = capture.cut_sessions(lines)
    assert got.count() == want.count() == got.select("capture_file", "line_no").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert incremental.load_new_files(lines, root) == 0


def test_daily_table_counts_each_file_once(spark, scratch):
    # Made-up capture files; the second one also has a session of the day before.
    def record(start, region=3, app=1):
        fields = ["x"] * 59
        for place, value in ((17, region), (20, start), (21, start + 5), (23, app), (34, 1), (35, 2)):
            fields[place - 1] = str(value)
        return "|".join(fields)

    day = 86_400_000
    rows = [("f1", 1, record(10)), ("f1", 2, record(day - 1)), ("f1", 3, "short"), ("f2", 1, record(day)), ("f2", 2, record(5)), ("f3", 1, record(-1, 0, 0))]
    lines, root = spark.createDataFrame(rows, "capture_file string, line_no bigint, line string"), f"{scratch}/daily"
    want = {(0, 3, 1): (2, 6, 10)}
    assert incremental.load_new_files(lines.where("capture_file = 'f1'"), root, stored=capture.daily_sums) == 1
    assert {tuple(r)[:3]: tuple(r)[3:] for r in incremental.read_daily(spark, root).collect()} == want
    incremental.load_new_files(lines, root, stop_before_commit=True, stored=capture.daily_sums)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in incremental.read_daily(spark, root).collect()} == want
    while incremental.load_new_files(lines, root, max_files=1, stored=capture.daily_sums):
        pass
    want = {(0, 3, 1): (3, 9, 15), (day, 3, 1): (1, 3, 5), (-day, 0, 0): (1, 3, 5)}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in incremental.read_daily(spark, root).collect()} == want


def test_resent_examples_in_later_batches_count_once(spark, scratch):
    folder = os.path.join(scratch, "in")
    path = os.path.join(folder, "scored_examples.parquet")
    schema = "example_id bigint, model_name string, fold int, label int, score double"
    # Made-up scored examples; the second file resends two of the first file's rows.
    first = [(1, "m", 0, 1, 0.9), (2, "m", 0, 0, 0.7), (3, "m", 1, 1, 0.2), (4, "m", 1, None, 0.4)]
    second = [(1, "m", 0, 1, 0.9), (3, "m", 1, 1, 0.2), (5, "m", 1, 0, 0.1)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(path)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def run():
        stream = jobs.table_stream(spark, folder, "scored_examples", max_files_per_trigger=1)
        jobs.run_update(jobs.confusion_stream(stream), sink, ckpt).awaitTermination()

    run()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(path)
    run()
    got = {(r["model_name"], r["fold"]): (r["tp"], r["tn"], r["fp"], r["fn"])
           for r in jobs.current(spark, sink, ["model_name", "fold"]).collect()}
    assert got == {("m", 0): (1, 0, 1, 0), ("m", 1): (0, 1, 0, 1)}


def test_capture_ingest_resumes_without_duplicates(spark, sf001, scratch):
    lines = read_table(spark, sf001, "log_lines")
    folder = os.path.join(scratch, "in")
    path = os.path.join(folder, "log_lines.parquet")
    lines.where("line_no % 2 = 0").repartition(2).write.parquet(path)
    out = os.path.join(scratch, "out")

    def run():
        stream = jobs.table_stream(spark, folder, "log_lines", max_files_per_trigger=1)
        for q in jobs.capture_ingest(stream, f"{out}/sessions", f"{out}/quarantine", f"{out}/ckpt"):
            q.awaitTermination()

    run()
    run()
    lines.where("line_no % 2 = 1").repartition(2).write.mode("append").parquet(path)
    run()
    got = spark.read.parquet(f"{out}/sessions")
    want = capture.cut_sessions(lines)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined + got.count() == lines.count()


def test_snapshot_then_newer_epochs_give_the_same_report(spark, sf001, scratch):
    table = read_table(spark, sf001, "net_sessions").withColumn("_h", F.abs(F.hash("start_time", "user_ip")) % 3)
    folder = os.path.join(scratch, "in")
    path = os.path.join(folder, "net_sessions.parquet")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")

    def run():
        stream = jobs.table_stream(spark, folder, "net_sessions", max_files_per_trigger=1)
        jobs.run_update(jobs.domain_traffic_stream(stream), sink, ckpt).awaitTermination()

    table.where("_h = 0").drop("_h").repartition(2).write.parquet(path)
    run()
    snap = jobs.snapshot(spark, sink, ["domain_name"], os.path.join(scratch, "snap1"))
    for part in (1, 2):
        table.where(f"_h = {part}").drop("_h").repartition(2).write.mode("append").parquet(path)
        run()
    full = {r["domain_name"]: r["traffic"] for r in jobs.current(spark, sink, ["domain_name"]).collect()}
    via = {r["domain_name"]: r["traffic"] for r in jobs.current(spark, sink, ["domain_name"], snap).collect()}
    want = {r["domain_name"]: r["traffic"]
            for r in session_ops.domain_traffic(read_table(spark, sf001, "net_sessions")).collect()}
    assert full == via == want
