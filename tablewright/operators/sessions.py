"""Sessions: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_sessions(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessions of each user: user_id, started_at, ended_at and n_events (distinct event ids).

    A pause of more than ``pause_minutes`` ends a session. Events without user
    or time are ignored.

    Time is cut into slots as long as the pause. All events of a user in one
    slot belong together, so only the first and last time of each slot are put
    in order: a user with very many events costs a task no more than the slots
    they were active in.
    """
    pause = pause_minutes * 60_000_000
    time = F.unix_micros(F.col("ts").cast("timestamp"))
    timed = events.where("user_id IS NOT NULL AND ts IS NOT NULL") \
        .select("user_id", "ts", "event_id", time.alias("micros"), F.floor(time / pause).alias("slot"))
    slots = timed.groupBy("user_id", "slot").agg(F.min("micros").alias("low"), F.max("micros").alias("high"))
    order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("high").over(order)
    begins = slots.withColumn("begin", F.when(before.isNull() | (F.col("low") - before > pause), F.col("slot")))
    session = begins.select("user_id", "slot", F.last("begin", ignorenulls=True).over(order).alias("session"))
    return timed.join(session, ["user_id", "slot"]).groupBy("user_id", "session").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count_distinct("event_id").alias("n_events")) \
        .drop("session")
