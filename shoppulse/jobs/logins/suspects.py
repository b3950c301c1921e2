"""Identify suspicious accounts that were attacked from shared IP addresses or triggered alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from shoppulse.functions.time import epoch_days_to_date, day_no
from shoppulse.jobs.ads.limit import DAILY_LIMIT, read_valid_clicks, warning_click_no
from shoppulse.jobs.logins.failures import (
    IS_FAIL,
    read_valid_logins,
    find_consecutive_failure_pairs,
)
from shoppulse.operators.components import connected_components
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import materialize
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import LOGINS


def find_attack_groups(failures: DataFrame) -> DataFrame:
    """Group users connected by shared IPs, returning each with the group's minimum user ID, user count and IP count.

    Each user is linked only to the minimum user ID of each of their IPs. This yields the same connected
    components as linking all pairs, with one edge per user even for a gateway that everyone shares.
    """
    user_ips = failures.select("user_id", "ip").distinct()
    min_user_per_ip = user_ips.groupBy("ip").agg(F.min("user_id").alias("owner"))
    edges = materialize(
        join_lookup(user_ips, min_user_per_ip, ["ip"]).select("user_id", "owner")
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "user_id"
    )

    users = edges.groupBy("user_id").agg(expr("count_if(user_id = owner) AS owned_ips"))
    users = users.join(components, "user_id", "left").withColumn(
        "component", coalesce("component", "user_id")
    )
    users = materialize(users)
    groups = users.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("user_cnt"),
        F.sum("owned_ips").alias("ip_cnt"),
    )
    return join_lookup(users, groups, ["component"]).select(
        "user_id", "group_id", "user_cnt", "ip_cnt"
    )


def login_attack_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group accounts whose failed logins share IP addresses, which may indicate a single attacker."""
    out = JobOutput(spark, out_dir)
    failures = out.keep(
        LOGINS.read(spark, data_dir).filter(IS_FAIL),
        expr("user_id IS NOT NULL AND ip != ''"),
    )
    return out.publish("groups", find_attack_groups(failures))


def risky_users(clicks: DataFrame, logins: DataFrame, limit: int) -> DataFrame:
    """Count ads over the click limit and rapid login failure pairs, for each user and day that has either."""
    daily_ad_clicks = clicks.groupBy("user_id", "ad_id", day_no("ts_s")).count()
    blacklisted = daily_ad_clicks.filter(col("count") >= warning_click_no(limit))
    alerts = find_consecutive_failure_pairs(logins).select(
        "user_id", day_no("second.ts_s"), lit(False).alias("is_ad")
    )
    signals = blacklisted.selectExpr("user_id", "day_no", "true AS is_ad").unionByName(
        alerts
    )
    daily_counts = signals.groupBy("user_id", "day_no").agg(
        expr("count_if(is_ad) AS blacklisted_ads"),
        expr("count_if(NOT is_ad) AS login_alerts"),
    )
    return daily_counts.select(
        "user_id", epoch_days_to_date("day_no"), "blacklisted_ads", "login_alerts"
    )


def risky_users_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Build the abuse team's daily report of users who exceeded a click limit or triggered login alerts."""
    out = JobOutput(spark, out_dir)
    clicks = read_valid_clicks(spark, data_dir, out)
    logins = read_valid_logins(spark, data_dir, out)
    return out.publish("risky_users", risky_users(clicks, logins, limit))
