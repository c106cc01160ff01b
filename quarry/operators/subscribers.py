"""What subscribers do over time: return on later days, move between regions.

Subscribers are told apart by their exact address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import ratio
from quarry.operators.ranking import ordered_totals
from quarry.operators.sessions import known_regions

DAY = 86_400_000


def retention(sessions: DataFrame) -> DataFrame:
    """How many of the subscribers first seen on one day are active on each later day.

    Days are those of UTC, in milliseconds.  A subscriber's days are few, however
    many their sessions, because they are made distinct before anything is moved.
    """
    day = F.col("start_time") - F.pmod("start_time", F.lit(DAY))
    days = sessions.where("user_ip is not null and start_time is not null").select("user_ip", day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_ip"))
    later = days.select(first.alias("first_day"), "day").groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("subscribers"))
    new = F.max(F.when(F.col("day") == F.col("first_day"), F.col("subscribers"))).over(Window.partitionBy("first_day"))
    return later.select(
        "first_day", ((F.col("day") - F.col("first_day")) / DAY).cast("bigint").alias("days_later"), "subscribers", ratio(F.col("subscribers"), new).alias("share")
    )


def region_moves(sessions: DataFrame) -> DataFrame:
    """Moves between known regions: next sessions of a subscriber that lie in another region.

    Sessions follow their start, those that start together their region.  The
    session before is the greatest earlier one, which is found across tasks, so
    a gateway address with very many sessions is split like any other.
    """
    known = known_regions(sessions).where("user_ip is not null and start_time is not null")
    places = known.select("user_ip", F.struct("start_time", "region").alias("at")).distinct()
    placed = ordered_totals(places, [F.col("at")], group_cols=["user_ip"], maxima=["at"])
    moves = placed.select("user_ip", F.col("before_at.region").alias("from_region"), F.col("at.region").alias("to_region"))
    return moves.where("from_region != to_region").groupBy("from_region", "to_region").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_ip").alias("subscribers")
    )
