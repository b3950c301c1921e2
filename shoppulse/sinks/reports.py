"""Render rankings as plain-text reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    format_string,
    sort_array,
    struct,
)

from shoppulse.functions.time import MILLIS, format_utc, to_epoch_units
from shoppulse.sinks.outputs import JobOutput


@dataclass(frozen=True)
class ReportLayout:
    """Line templates for a single window's report."""

    top_rule: str
    title: str
    """Format string that takes the window end as UTC ``yyyy-MM-dd HH:mm:ss``."""
    entry: str
    """Format string that takes the rank, item and count."""
    bottom_rule: str

    def render(self, ranked_df: DataFrame, item_col: str, count_col: str) -> DataFrame:
        """Render a top-N ranking as one ``report`` per ``window_end_ms``, with newline-terminated lines."""
        entry = format_string(f"{self.entry}\n", "rank_no", item_col, count_col).alias(
            "text"
        )
        windows_df = ranked_df.groupBy("window_end_ms").agg(
            sort_array(collect_list(struct("rank_no", entry))).alias("entries")
        )
        template = f"{self.top_rule}\n{self.title}\n%s{self.bottom_rule}\n"
        window_end = format_utc(to_epoch_units("window_end_ms", MILLIS))
        report = format_string(template, window_end, array_join("entries.text", ""))
        return windows_df.select("window_end_ms", report.alias("report"))


def publish_reports(output: JobOutput, reports_df: DataFrame) -> DataFrame:
    """Write the reports as a table and as UTF-8 text files ordered by window end."""
    reports_df = output.publish("reports", reports_df)
    output.publish(
        "reports_text",
        reports_df.orderBy("window_end_ms").select("report"),
        file_format="text",
    )
    return reports_df
