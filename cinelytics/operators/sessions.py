"""Gap-based activity sessions that never put one user's history in one group.

A session starts at a user's first event and wherever the silence before an
event exceeds the gap. A window over each whole user would put a heavy user's
entire history into one task, so the work is split by (user, UTC day):

1. Events are counted per (user, second, kind); a (user, day) group then holds
   at most 86,400 distinct seconds, whatever the input size.
2. Within each (user, day) an ordered window finds the previous event and the
   latest session start that the day's own gaps reveal.
3. A per-user window over one summary row per active day links each day to the
   last event and the last session start of the days before it.
4. Each event's session start is the latest start at or before it; sessions
   are then totals per (user, session start).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.ordering import reliable_checkpoint

SECONDS_PER_DAY = 86400


def sessionize(events: DataFrame, gap_s: int = 1800, user: str = "user_id",
               time: str = "epoch_s", kind: str = "kind",
               kinds: tuple[str, ...] = ("rating", "tag")) -> DataFrame:
    """One row per session: user, session_start, session_end and an event count per kind."""
    counts = [F.sum(F.when(F.col(kind) == k, 1).otherwise(0)).alias(f"_n_{k}") for k in kinds]
    per_second = (events.where(F.col(time).isNotNull())
                  .groupBy(user, time).agg(*counts)
                  .withColumn("_day", F.floor(F.col(time) / SECONDS_PER_DAY)))

    in_day = Window.partitionBy(user, "_day").orderBy(time)
    prev = F.lag(time).over(in_day)
    step = per_second.withColumn("_prev", prev)
    inner_start = F.when(F.col("_prev").isNotNull() & (F.col(time) - F.col("_prev") > gap_s), F.col(time))
    step = step.withColumn(
        "_inner_start",
        F.max(inner_start).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    # Both the day summaries and the final assignment read this table; it is
    # written once instead of scanning, shuffling and sorting the events twice.
    step = reliable_checkpoint(step)

    days = step.groupBy(user, "_day").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"),
        F.max("_inner_start").alias("_day_inner_start"))
    by_day = Window.partitionBy(user).orderBy("_day")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn("_prev_last", prev_last)
    first_starts = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap_s)
    days = days.withColumn("_first_start", F.when(first_starts, F.col("_first")))
    day_last_start = F.coalesce("_day_inner_start", "_first_start")
    days = days.withColumn(
        "_carried",
        F.last(day_last_start, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))

    joined = step.join(days.select(user, "_day", "_first_start", "_carried"), [user, "_day"])
    start = F.coalesce("_inner_start", "_first_start", "_carried")
    return (joined.groupBy(user, start.alias("session_start"))
                  .agg(F.max(time).alias("session_end"),
                       *[F.sum(f"_n_{k}").alias(f"_n_{k}") for k in kinds]))
