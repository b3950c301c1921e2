"""Daily click limit per user and ad.

A click passes if at most ``limit`` clicks preceded it on the same UTC day, so ``limit + 1`` clicks pass.
The next one triggers a single warning, and the rest of the day's clicks are dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoppulse.functions.time import MAX_ABS_ARITHMETIC_TIME, epoch_days_to_date, day_no
from shoppulse.operators.ranking import get_first_n_rows
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sources.logs import AD_CLICKS

# The default limit, and the warning format that downstream consumers expect.
DAILY_LIMIT = 100
WARNING_TEMPLATE = "Click over {limit} times today."

DAILY_CLICK_KEYS = ["user_id", "ad_id", "day_no"]


def warning_click_no(limit: int) -> int:
    """Return the 1-based daily click number that triggers the warning."""
    return limit + 2


def with_verdict(clicks: DataFrame, click_no: Column, limit: int) -> DataFrame:
    """Add the ``verdict`` (pass, warn or drop) and ``msg`` (warning message) columns."""
    warn_threshold = warning_click_no(limit)
    return clicks.withColumns(
        {
            "verdict": when(click_no < warn_threshold, "pass")
            .when(click_no == warn_threshold, "warn")
            .otherwise("drop"),
            "msg": when(
                click_no == warn_threshold, WARNING_TEMPLATE.format(limit=limit)
            ),
        }
    )


def read_valid_clicks(
    spark: SparkSession,
    data_dir: str,
    out: JobOutput,
    max_abs_time: int = MAX_ABS_ARITHMETIC_TIME,
) -> DataFrame:
    """Read clicks that have a user, an ad and a timestamp within ``max_abs_time``, and quarantine the rest."""
    clicks = AD_CLICKS.read(spark, data_dir)
    return out.require(
        clicks, "user_id", "ad_id", "ts_s", name="set_aside_clicks", reach=max_abs_time
    )


def get_first_clicks(clicks: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` clicks per user, ad and ``day_no``, numbered as ``click_no`` by time, then ``seq``."""
    return get_first_n_rows(
        clicks.withColumn("day_no", day_no("ts_s")),
        DAILY_CLICK_KEYS,
        ["ts_s", "seq"],
        n,
        "click_no",
    )


def filter_clicks_by_limit(clicks: DataFrame, limit: int) -> DataFrame:
    """Return clicks with a pass or warn ``verdict``. Most dropped clicks are filtered out before the shuffle."""
    return with_verdict(
        get_first_clicks(clicks, warning_click_no(limit)), col("click_no"), limit
    )


def _apply_limit(
    spark: SparkSession, data_dir: str, out_dir: str | None, limit: int
) -> tuple[DataFrame, DataFrame]:
    out = JobOutput(spark, out_dir)
    classified = out.share(
        filter_clicks_by_limit(read_valid_clicks(spark, data_dir, out), limit)
    )
    passed = classified.filter("verdict = 'pass'").select(*AD_CLICKS.columns)
    warnings = classified.filter("verdict = 'warn'").select(
        "user_id", "ad_id", epoch_days_to_date("day_no"), "seq", "ts_s", "msg"
    )
    return out.publish("passed", passed), out.publish("warnings", warnings)


def ad_click_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Apply the daily click limit and return the clicks that pass. Warnings go to a separate output."""
    passed, _ = _apply_limit(spark, data_dir, out_dir, limit)
    return passed


def ad_click_blacklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Apply the daily click limit and return one warning for each user, ad and day that exceeded it."""
    _, warnings = _apply_limit(spark, data_dir, out_dir, limit)
    return warnings
