"""Sessions as intervals of time: how long any was open, how many were open at once.

A session is open from its start (included) to its end (excluded).  Rows with a
missing time, or that end no later than they start, are open at no moment.  Both
operators order the intervals of one key over many tasks, so a gateway address
or a region with a third of all sessions is no harder than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import ordered_totals
from quarry.runtime import checkpoint

HOUR = 3_600_000  # milliseconds


def open_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("end_time") > F.col("start_time"))


def online_time(sessions: DataFrame, key: str, busy: DataFrame | None = None) -> DataFrame:
    """Milliseconds in which at least one session of each ``key`` ran, as ``online_time``.

    Of sessions that start together only the longest matters.  In order of their
    starts, a session adds the part of it behind the latest end so far.

    ``busy`` is a small table of the keys with too many sessions for one task.
    Theirs are put in order over many tasks, those of any other key by one, which
    moves them only once.  Without ``busy`` every key counts as busy.
    """
    spans = open_sessions(sessions).select(key, "start_time", "end_time")
    spread = spans if busy is None else spans.join(F.broadcast(busy), key, "left_semi")
    longest = spread.groupBy(key, "start_time").agg(F.max("end_time").alias("end_time"))
    placed = ordered_totals(longest, [F.col("start_time")], group_cols=[key], maxima=["end_time"])
    if busy is not None:
        earlier = Window.partitionBy(key).orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1)
        others = spans.join(F.broadcast(busy), key, "left_anti")
        placed = placed.unionByName(others.withColumn("before_end_time", F.max("end_time").over(earlier)))
    added = F.greatest(F.col("end_time") - F.greatest("start_time", "before_end_time"), F.lit(0))
    return placed.groupBy(key).agg(F.sum(added).alias("online_time"))


def peak_open(sessions: DataFrame, key: str) -> DataFrame:
    """The most sessions of each ``key`` open at one moment, and the first such moment.

    A start adds one and an end takes one away; summed per moment first, so an
    end and a start at the same moment do not overlap.  Moments are added up hour
    by hour, and only the hours of a key are then put in order: an hour has a
    limited number of moments, however many sessions a key has.
    """
    change = F.explode(F.array(
        F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("end_time").alias("moment"), F.lit(-1).alias("step")),
    ))
    changes = open_sessions(sessions).select(key, change.alias("change")).groupBy(key, F.col("change.moment").alias("moment"))
    steps = changes.agg(F.sum("change.step").alias("open")).where("open != 0")
    so_far = Window.partitionBy(key, "hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = steps.withColumn("hour", F.expr(f"moment div {HOUR}")).withColumn("more", F.sum("open").over(so_far))
    top = F.max(F.struct("more", (-F.col("moment")).alias("before")))
    # Written once: putting rows in order reads them twice.
    hours = checkpoint(inside.groupBy(key, "hour").agg(F.sum("open").alias("open"), top.alias("top")))
    counted = ordered_totals(hours, [F.col("hour")], sums=["open"], group_cols=[key])
    at_start = F.col("cum_open") - F.col("open")
    peak = F.max(F.struct((at_start + F.col("top.more")).alias("open"), "top.before"))
    return counted.groupBy(key).agg(peak.alias("peak")).select(
        key, F.col("peak.open").alias("peak_sessions"), (-F.col("peak.before")).alias("peak_start")
    )
