"""Sessionization of user activity into site visits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    struct,
)

from shoppulse.functions.time import MINUTE
from shoppulse.operators.ordered import OrderedGroups
from shoppulse.operators.patterns import label_runs
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import USER_BEHAVIOR


def sessionize_events(behavior: DataFrame, idle_s: int) -> DataFrame:
    """Return one row per user session. A gap of at least ``idle_s`` seconds between events starts a new session."""
    events = behavior.selectExpr(
        "user_id",
        "ts_s",
        "seq",
        "item_id",
        "behavior = 'pv' AS viewed",
        "behavior = 'buy' AS bought",
    )
    skew_splits = OrderedGroups.by_weight(events, ["user_id"], ["ts_s", "seq"])
    return reduce(
        DataFrame.unionByName,
        (_aggregate_sessions(groups, idle_s) for groups in skew_splits),
    )


def _aggregate_sessions(groups: OrderedGroups, idle_s: int) -> DataFrame:
    is_same_session = col("ts_s") - col("before.ts_s") < idle_s
    labelled = label_runs(
        groups, ["ts_s"], is_same_session, struct("ts_s", "item_id")
    ).rows
    # For non-skewed users, a set takes less memory than one row per item. For skewed users, keep items distributed.
    item_count = (
        size(collect_set("item_id")).cast("bigint")
        if groups.cuts is None
        else count_distinct("item_id")
    )
    events = labelled.withColumns(
        {"start_s": col("run.ts_s"), "entry_item_id": col("run.item_id")}
    )
    return events.groupBy("user_id", "start_s").agg(
        F.max("ts_s").alias("end_s"),
        count("*").alias("event_cnt"),
        count_if("viewed").alias("views"),
        count_if("bought").alias("buys"),
        item_count.alias("item_cnt"),
        F.max("entry_item_id").alias("entry_item_id"),
    )


def visitor_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    idle_s: int = 30 * MINUTE,
) -> DataFrame:
    """Compute each user session's start and end times, activity counts and entry item.

    A session ends after ``idle_s`` seconds of inactivity (30 minutes by default).
    """
    output = JobOutput(spark, out_dir)
    behavior = output.require(USER_BEHAVIOR.read(spark, data_dir), "user_id", "ts_s")
    return output.publish("visits", sessionize_events(behavior, idle_s))
