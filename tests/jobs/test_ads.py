from __future__ import annotations

from datetime import UTC, date, datetime
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from shoppulse import read_table
from shoppulse.jobs.ads import live
from shoppulse.jobs.ads.conversion import ad_click_conversion
from shoppulse.jobs.ads.fraud import click_fraud_early_score
from shoppulse.jobs.ads.limit import ad_click_blacklist, ad_click_filter
from shoppulse.sources.logs import AD_CLICKS, USER_BEHAVIOR
from tests.comparison import query, collect_sorted_rows

DAY = 86_400


def clicks(timestamps, user=1, ad=9, first_seq=0):
    return [
        (first_seq + index, user, ad, "north", "town", ts)
        for index, ts in enumerate(timestamps)
    ]


def test_click_filter_allows_limit_plus_one_warns_once_and_resets_at_midnight(
    spark, inbox, out_dir
):
    inbox.deliver(AD_CLICKS, clicks([50, 40, 30, 20, 10, DAY - 1, DAY, None]))
    passed_df = ad_click_filter(spark, inbox.path, out_dir, limit=2)

    assert collect_sorted_rows(passed_df, "ts_s") == [(10,), (20,), (30,), (DAY,)]
    expected_warning = (1, 9, date(1970, 1, 1), 1, 40, "Click over 2 times today.")
    assert collect_sorted_rows(read_table(spark, f"{out_dir}/warnings")) == [
        expected_warning
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{out_dir}/set_aside_clicks"), "seq"
    ) == [(7,)]


@pytest.mark.usefixtures("small_slices")
def test_blacklist_is_exact_when_limit_is_too_high_for_early_pruning(spark, inbox):
    inbox.deliver(AD_CLICKS, clicks([5] * 3000))
    assert collect_sorted_rows(
        ad_click_blacklist(spark, inbox.path, limit=2000), "seq"
    ) == [(2001,)]


def test_purchase_is_attributed_to_last_click_within_15_minutes(spark, inbox):
    inbox.deliver(AD_CLICKS, clicks([100], ad=1) + clicks([100], ad=2, first_seq=1))
    inbox.deliver(
        USER_BEHAVIOR, [(ts, 1, 5, 1, "buy", ts) for ts in (99, 100, 999, 1000)]
    )
    assert collect_sorted_rows(ad_click_conversion(spark, inbox.path)) == [
        (1, 1, 0, 0),
        (2, 1, 2, 1),
    ]


def test_wall_clock_limit_ignores_event_time(spark, inbox):
    inbox.deliver(AD_CLICKS, clicks([0, DAY, 2 * DAY, 3 * DAY]))
    start_date = datetime.now(UTC).date()
    verdicts = collect_sorted_rows(
        live.stream_click_blacklist_wall_clock(spark, inbox.path, limit=1),
        "seq",
        "verdict",
        "utc_day",
    )

    assert [verdict for _, verdict, _ in verdicts] == ["pass", "pass", "warn", "drop"]
    assert all(start_date <= day <= datetime.now(UTC).date() for *_, day in verdicts)


def test_wall_clock_counts_persist_across_restarts_and_reset_at_midnight(
    spark, inbox, out_dir, monkeypatch
):
    for run, today in enumerate([date(2030, 1, 1), date(2030, 1, 1), date(2030, 1, 2)]):
        monkeypatch.setattr(live, "wall_clock_day", lambda today=today: lit(today))
        inbox.deliver(AD_CLICKS, clicks([0, 0], first_seq=2 * run))
        live.stream_click_blacklist_wall_clock(spark, inbox.path, out_dir, limit=1)

    outputs = {
        name: collect_sorted_rows(spark.read.parquet(f"{out_dir}/{name}"), "seq")
        for name in live.VERDICT_OUTPUTS.values()
    }
    assert outputs == {
        "passed": [(0,), (1,), (4,), (5,)],
        "warnings": [(2,)],
        "dropped": [(3,)],
    }


def test_fraud_scores_meet_auc_threshold_on_holdout_day(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labeled_rows = query(
        data_dir,
        """
        SELECT user_id, ad_id, count(*) >= 102 FROM ad_click_log
        WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
            AND ts_s // 86400 = (SELECT max(ts_s) // 86400 FROM ad_click_log)
        GROUP BY ALL HAVING count(*) >= 10
        """,
    )
    scores = {
        (row.user_id, row.ad_id): row.score
        for row in click_fraud_early_score(spark, str(data_dir)).collect()
    }
    assert scores.keys() == {row[:2] for row in labeled_rows}

    positives, negatives = (
        [scores[row[:2]] for row in labeled_rows if row[2] is label]
        for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 50
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        >= 0.85
    )


def test_fraud_scores_are_deterministic_ignore_later_clicks_and_match_saved_model(
    spark, inbox, out_dir
):
    inbox.deliver(
        AD_CLICKS,
        clicks(range(120), user=1)
        + clicks(range(0, 3000, 200), user=2, first_seq=1000),
    )
    inbox.deliver(AD_CLICKS, clicks(range(DAY, DAY + 10), user=3, first_seq=2000))
    inbox.deliver(
        AD_CLICKS, clicks(range(DAY, DAY + 3000, 300), user=4, first_seq=3000)
    )
    initial_scores = collect_sorted_rows(
        click_fraud_early_score(spark, inbox.path, out_dir)
    )
    (_, _, _, fast_clicker_score), (_, _, _, slow_clicker_score) = initial_scores
    assert 0 <= slow_clicker_score < fast_clicker_score <= 1

    inbox.deliver(AD_CLICKS, clicks([DAY + 5000] * 200, user=4, first_seq=4000))
    assert (
        collect_sorted_rows(click_fraud_early_score(spark, inbox.path, out_dir))
        == initial_scores
    )
    rescored_df = click_fraud_early_score(
        spark, inbox.path, model_dir=f"{out_dir}/models/0"
    )
    assert collect_sorted_rows(rescored_df.filter("user_id > 2")) == initial_scores


def test_fraud_scores_are_neutral_without_training_data(spark, inbox):
    inbox.deliver(AD_CLICKS, clicks([0] * 10) + clicks([0] * 9, user=2, first_seq=100))
    assert collect_sorted_rows(
        click_fraud_early_score(spark, inbox.path), "user_id", "score"
    ) == [(1, 0.5)]
