"""Rules that reject junk text, with cutoffs that provably spare good documents. All of it runs as SQL.

A rule rejects a document whose share of something (symbols, capitals, repeats) is above a cutoff. The
cutoffs are chosen per stratum from a labelled holdout. If each of r rules rejects fewer than k of its
n good documents, the chance that together they reject more than a share a of all good documents is at
most P(Binomial(n, a) < r * k), whatever the distributions (Wald, "An extension of Wilks' method for
setting tolerance limits", 1943). Only cutoffs for which that exact tail is small are admitted, and the
permitted chance is divided among the strata (Bonferroni).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    log1p,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shoppulse.llm.columns import unique_column_name
from shoppulse.llm.corpus import get_consistent_labels
from shoppulse.operators.joins import join_lookup
from shoppulse.plans.lineage import scratch_tables, stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Shares and cutoffs are whole thousandths, rounded up.
CUTOFF_GRID_STEPS = 1000
# Each rule's share, as two of the statistics.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class RiskLimit:
    """The promise that the cutoffs keep, if the labelled documents are a random sample of their stratum.

    With probability ``confidence``, in every stratum at once, the rules together reject at most the share
    ``false_rejection`` of those good documents that pass the base rules.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    strata: Sequence[str] = ("lang",)
    """The columns whose values make up a stratum. Null is a value like any other."""

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(f"both probabilities must lie between 0 and 1: {self}")

    def stratum(self) -> Column:
        return array(*(col(name).cast("string") for name in self.strata)).cast(
            "array<string>"
        )


def with_text_stats(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` of each whole text, all 0 for null, and ``base_failed``.

    Words are separated by ASCII white space, and ``word_chars`` counts their code points. ``n_lines`` counts
    the lines with a word, and ``n_dup_lines`` those of them that equal an earlier one. ``n_repeat_words``
    counts the words in any window of five that occurs more than once. A text fails the base rules with
    under 10 words, or with over 20% of them in such repeats.
    """
    text = coalesce("text", lit(""))
    words = regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN))

    def statistics(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(values[name].cast("bigint").alias(name) for name in STAT_COLUMNS)
        )

    # As a generator's output, the statistics are computed once however many filters use them.
    measured = docs.drop(*STAT_COLUMNS).select(
        "*", inline(zip_with(array(words), array(lines), statistics))
    )
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return measured.withColumn("base_failed", expr(failed))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, even if ``use`` refers to it for every element of an array."""
    return transform(array(value), use)[0]


def _count_repeated_words(words: Column) -> Column:
    """Windows are compared by a 64-bit hash. Sorting finds the equal ones, in texts that have any."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def window_hashes(hashes: Column) -> Column:
        return transform(
            starts,
            lambda start: xxhash64(*(hashes[start + n] for n in range(REPEAT_WINDOW))),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (before["hash"] == window["hash"]) | (
                after["hash"] == window["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(repeated: Column) -> Column:
        steps = transform(
            repeated, lambda start, place: start - get(repeated, place - 1)
        )
        return aggregate(
            steps, lit(0), lambda total, step: total + least(step, lit(REPEAT_WINDOW))
        )

    def count(windows: Column) -> Column:
        ordered = sort_array(
            transform(
                windows, lambda value, n: struct(value.alias("hash"), n.alias("start"))
            )
        )
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            _let(_let(ordered, repeated_starts), covered)
        )

    return _let(
        _let(transform(words, lambda word: xxhash64(word)), window_hashes), count
    )


def _rule_ratios() -> Column:
    """An array of each ``rule`` and its ``share``."""
    shares = {
        rule: expr(
            f"({CUTOFF_GRID_STEPS} * {part} + greatest({whole}, 1) - 1) DIV greatest({whole}, 1)"
        )
        for rule, (part, whole) in RULES.items()
    }
    return array(
        *(
            struct(lit(rule).alias("rule"), share.alias("share"))
            for rule, share in shares.items()
        )
    )


def max_allowed_failures(trials: Column, rate: float, significance: float) -> Column:
    """The most failures in ``trials`` that still show a failure rate below ``rate``; -1 if even none would not.

    That is the greatest k whose binomial lower tail is at most ``significance``, summed in logarithms.
    """

    def add_term(state: Column, k: Column) -> Column:
        term, tail = state["term"], state["tail"]
        tail = greatest(term, tail) + log1p(exp(-F.abs(term - tail)))
        following = term + ln((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        passed = when(tail <= math.log(significance), k).otherwise(state["passed"])
        return struct(
            following.alias("term"), tail.alias("tail"), passed.alias("passed")
        )

    none = struct(
        (trials * math.log1p(-rate)).alias("term"),
        lit(-math.inf).alias("tail"),
        lit(-1).cast("bigint").alias("passed"),
    )
    return aggregate(
        sequence(lit(0).cast("bigint"), floor(trials * rate)), none, add_term
    )["passed"]


def calibrate_cutoffs(
    measured: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Choose cutoffs from all rows of ``measure_text`` that have a ``quality`` (1 good, 0 bad) in ``labels``.

    Among the admitted cutoffs, a rule takes the one with the fewest labelled errors, the most lenient of
    equals, and moves it halfway up to the next share that was seen. A rule gets no cutoff in a stratum
    with too few good documents to prove anything, or where it would do no good. A repeated id counts once.

    Returns ``stratum``, ``rule``, ``cutoff`` in thousandths, ``n_good``, ``good_rejected`` and ``bad_rejected``.
    """
    described = struct(limit.stratum().alias("stratum"), _rule_ratios().alias("shares"))
    passing = measured.filter(~col("base_failed")).select(
        "doc_id", described.alias("doc")
    )
    holdout = (
        passing.groupBy("doc_id")
        .agg(F.max("doc").alias("doc"))
        .join(get_consistent_labels(labels, "quality"), "doc_id")
    )
    shares = holdout.select("doc.stratum", "label", inline("doc.shares"))
    with scratch_tables(measured.sparkSession) as keep:
        counts = F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad")
        histogram = keep(shares.groupBy("stratum", "rule", "share").agg(*counts))
        strata = histogram.groupBy("stratum").agg(
            expr(f"sum(good) DIV {len(RULES)}").alias("n_good")
        )
        significance = (1 - limit.confidence) / max(strata.count(), 1)
        in_all = max_allowed_failures(
            col("n_good"), limit.false_rejection, significance
        )
        strata = keep(
            strata.withColumn("tolerated", floor((in_all + 1) / len(RULES)) - 1)
        )

        by_share = Window.partitionBy("stratum", "rule").orderBy(desc("share"))
        above = by_share.rowsBetween(Window.unboundedPreceding, -1)
        candidates = histogram.select(
            "stratum",
            "rule",
            floor((col("share") + F.min("share").over(above)) / 2).alias("cutoff"),
            F.sum("good").over(above).alias("good_rejected"),
            F.sum("bad").over(above).alias("bad_rejected"),
        )
        admitted = candidates.join(strata, "stratum").filter(
            "good_rejected <= tolerated"
        )
        useful = admitted.withColumn(
            "gain", expr("bad_rejected - good_rejected")
        ).filter("gain > 0")
        best = F.max(
            struct("gain", "cutoff", "n_good", "good_rejected", "bad_rejected")
        ).alias("best")
        return stage(
            useful.groupBy("stratum", "rule")
            .agg(best)
            .select("stratum", "rule", "best.*")
            .drop("gain")
        )


def apply_cutoffs(
    measured: DataFrame, cutoffs: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Add ``failed_rules``, those whose cutoff a row exceeds, and ``kept``: whether it fails no rule, base or other."""
    key = unique_column_name(measured, "stratum")
    found = unique_column_name(measured, "cutoffs")
    by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    lookup = cutoffs.groupBy(col("stratum").alias(key)).agg(by_rule.alias(found))
    joined = join_lookup(
        measured.withColumn(key, limit.stratum()), lookup, [key], "left"
    )
    failed = F.filter(
        _rule_ratios(), lambda each: each["share"] > try_element_at(found, each["rule"])
    )["rule"]
    judged = joined.withColumn("failed_rules", failed).drop(key, found)
    return judged.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def remove_low_quality(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """The rows of ``docs``, unchanged, that pass the base rules and the cutoffs calibrated on ``labels``."""
    row = unique_column_name(docs, "row")
    needed = docs.select(struct("*").alias(row), "doc_id", "text", *limit.strata)
    labelled = join_lookup(
        needed, get_consistent_labels(labels, "quality"), ["doc_id"], "semi"
    )
    cutoffs = calibrate_cutoffs(with_text_stats(labelled), labels, limit)
    return (
        apply_cutoffs(with_text_stats(needed), cutoffs, limit)
        .filter("kept")
        .select(f"{row}.*")
    )
