"""Test that a custom stateful processor using value state, list state and timers runs as a restartable job."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.streaming import StatefulProcessor

from shoppulse import StreamOptions
from shoppulse.sinks.tables import AppendTable
from shoppulse.sources.logs import SENSOR_READINGS
from shoppulse.streaming.job import StreamJob
from tests.comparison import collect_sorted_rows
from tests.failures import stopped


def first_minute_peaks(spark, data_dir, out_dir):
    """Return each sensor's maximum temperature among the readings that arrive before its first-minute timer fires."""

    class FirstMinutePeakProcessor(StatefulProcessor):
        def init(self, handle):
            self.handle = handle
            self.started = handle.getValueState("started", "ts_s bigint")
            self.readings = handle.getListState("readings", "temperature double")

        def handleInputRows(self, key, rows, timerValues):
            for row in rows:
                if not self.started.exists():
                    self.started.update((row.ts_s,))
                    self.handle.registerTimer((row.ts_s + 60) * 1000)
                self.readings.appendValue((row.temperature,))
            return iter([])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            yield Row(
                sensor_id=key[0],
                peak=max(reading[0] for reading in self.readings.get()),
            )

    job = StreamJob(spark, "first_minute", data_dir, out_dir, StreamOptions())
    table = AppendTable(job.folder / "peaks", "sensor_id string, peak double")
    watermarked_df = (
        job.read(SENSOR_READINGS)
        .withColumn("time", timestamp_seconds("ts_s"))
        .withWatermark("time", "0 seconds")
    )
    peaks_df = watermarked_df.groupBy("sensor_id").transformWithState(
        FirstMinutePeakProcessor(), table.schema, "append", "eventTime"
    )
    job.run(peaks_df, lambda batch: table.append(batch.rows, batch.number), cache=True)
    return table.read()


def test_timer_fires_once_across_restarts(spark, inbox, out_dir):
    inbox.deliver(SENSOR_READINGS, [(1, "a", 100, 1.0), (2, "a", 110, 3.0)])
    assert collect_sorted_rows(first_minute_peaks(spark, inbox.path, out_dir)) == []
    with stopped(out_dir, after_commits=1):
        first_minute_peaks(
            spark, inbox.deliver(SENSOR_READINGS, [(3, "b", 200, 9.0)]), out_dir
        )
    assert collect_sorted_rows(first_minute_peaks(spark, inbox.path, out_dir)) == [
        ("a", 3.0)
    ]
