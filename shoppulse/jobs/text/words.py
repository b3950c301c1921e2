"""Word counts and keyword routing. Text comparison is sensitive to case, punctuation and Unicode normalisation form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, posexplode

from shoppulse.functions.text import space_separated, words
from shoppulse.sinks.outputs import JobOutput
from shoppulse.sinks.tables import AppendTable, KeyedTable
from shoppulse.sources.logs import TEXT_LINES
from shoppulse.streaming.arrivals import with_running_count
from shoppulse.streaming.job import DEFAULT_OPTIONS, Batch, StreamJob, StreamOptions


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Return the ``cnt`` of each space-separated ``word`` in ``text_col`` of a batch or streaming DataFrame."""
    occurrences = df.select(explode(space_separated(col(text_col))).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("cnt"))


def word_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    plain_text: bool = False,
) -> DataFrame:
    """Count the words in the text log or, if ``plain_text`` is set, in the text files at ``data_dir``."""
    lines = (
        spark.read.text(data_dir).toDF("line")
        if plain_text
        else TEXT_LINES.read(spark, data_dir)
    )
    return JobOutput(spark, out_dir).publish("word_counts", count_words(lines, "line"))


def lines_by_keyword(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keywords: Sequence[str] = ("spark", "hadoop"),
) -> DataFrame:
    """Write each line to the ``keyword=<keyword>`` partition of every keyword it contains as a substring."""
    keyword_array = lit(sorted(set(keywords))).cast("array<string>")
    candidates = TEXT_LINES.read(spark, data_dir).select(
        "seq", explode(keyword_array).alias("keyword"), "line"
    )
    matches = candidates.filter("contains(line, keyword)")
    JobOutput(spark, out_dir).publish("lines", matches, partition_by=["keyword"])
    return matches


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Split a stream of lines on ASCII whitespace and emit one row per word occurrence with its running count."""
    job = StreamJob(spark, "running_words", data_dir, out_dir, options)
    totals = KeyedTable(
        job.state / "totals", "word string, cnt bigint", ["word"], hashed=True
    )
    running_totals = AppendTable(
        job.folder / "running_totals",
        "seq bigint, word_no int, word string, running_cnt bigint",
    )

    def process_batch(batch: Batch) -> None:
        counts = with_running_count(
            batch.rows, totals, batch.number, order=["seq", "word_no"]
        )
        running_totals.append(
            counts.withColumnRenamed("cnt", "running_cnt"), batch.number
        )

    occurrences = job.read(TEXT_LINES).select(
        "seq", posexplode(words(col("line"))).alias("index", "word")
    )
    job.run(
        occurrences.selectExpr("seq", "index + 1 AS word_no", "word"),
        process_batch,
        in_seq_order=True,
        cache=True,
    )
    return running_totals.read()
