"""Significance tests comparing confirmed players with other players.

Suspects are partly selected by win rate and rating gain, so these two metrics are subject to
selection bias, and a small p-value for them is not independent evidence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions.distributions import (
    lower_tail_p_value,
    student_t_two_sided_p_value,
)
from rookwatch.functions.numbers import to_hundredths
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.cohorts import COMPARED_METRICS, CONFIRMED, OTHER, when_cohort
from rookwatch.plans.blocks import running, total, with_fixed_width_blocks
from rookwatch.plans.lineage import materialize
from rookwatch.plans.summaries import METRIC_BLOCK_WIDTH, grid, unpivot_metrics
from rookwatch.session import get_shuffle_partitions

# Maximum number of distinct values whose resample counts a task holds in memory at once.
_VALUES_PER_PARTITION = 10_000


def run_pooled_t_test(summary: DataFrame) -> DataFrame:
    """Run a two-sided pooled Student's t-test per metric (other minus confirmed).

    `summary` has `n`, `mean` and `stddev` per `cohort` and `metric`. The test columns are null
    if a cohort has fewer than two values or the pooled variance is zero.
    """
    moments = summary.groupBy("metric").agg(
        *(
            F.max(when_cohort(cohort, moment)).alias(f"{moment}_{cohort}")
            for moment in ("n", "mean", "stddev")
            for cohort in (OTHER, CONFIRMED)
        )
    )
    n1, n2 = F.col("n_other"), F.col("n_confirmed")
    sum_squares = (n1 - 1) * F.pow("stddev_other", 2) + (n2 - 1) * F.pow(
        "stddev_confirmed", 2
    )
    std_error = F.sqrt(sum_squares / F.col("dof") * (1 / n1 + 1 / n2))
    mean_diff = F.col("mean_other") - F.col("mean_confirmed")
    return (
        moments.withColumn(
            "dof", F.when((n1 > 1) & (n2 > 1) & (sum_squares > 0), n1 + n2 - 2)
        )
        .withColumn("t", F.when(F.col("dof").isNotNull(), mean_diff / std_error))
        .withColumn("p_value", student_t_two_sided_p_value(F.col("t"), F.col("dof")))
        .drop("stddev_other", "stddev_confirmed")
    )


def run_cohort_t_test(summary: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Run t-tests on a cohort summary, adding the one-sided `p_less` and a `significant` flag."""
    return (
        run_pooled_t_test(summary)
        .drop("mean_other", "mean_confirmed")
        .withColumn("p_less", lower_tail_p_value(F.col("t"), F.col("p_value")))
        .withColumn("significant", F.col("p_value") < limits.significance_level)
    )


def run_mann_whitney_test(cohort_stats: DataFrame) -> DataFrame:
    """Run the Mann-Whitney U test per metric, with tie correction.

    Pairs are counted from a histogram of the values to avoid a cross join.
    """
    histogram = (
        unpivot_metrics(cohort_stats, ["cohort"], COMPARED_METRICS)
        .filter(F.col("value").isNotNull())
        .unionByName(_build_metric_grid(cohort_stats), allowMissingColumns=True)
        .groupBy("metric", "value")
        .agg(
            *(
                F.count(when_cohort(cohort, "value")).alias(cohort)
                for cohort in (OTHER, CONFIRMED)
            )
        )
    )
    blocks = with_fixed_width_blocks(
        materialize(histogram), "value", METRIC_BLOCK_WIDTH
    )
    tie_count = (F.col(OTHER) + F.col(CONFIRMED)).cast("double")
    sums = (
        running(blocks, ["metric"], ["value"], others_up_to=total(OTHER))
        .withColumn("beaten", F.col("others_up_to") - F.col(OTHER) / 2)
        .groupBy("metric")
        .agg(
            F.sum(OTHER).alias("n_other"),
            F.sum(CONFIRMED).alias("n_confirmed"),
            F.sum(F.col(CONFIRMED) * F.col("beaten")).alias("u"),
            F.sum(F.pow(tie_count, 3) - tie_count).alias("ties"),
            F.count("value").alias("distinct_values"),
        )
    )
    n_pairs = F.col("n_other").cast("double") * F.col("n_confirmed")
    n = F.col("n_other").cast("double") + F.col("n_confirmed")
    z = (F.col("u") - n_pairs / 2) / F.sqrt(
        n_pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    )
    return sums.select(
        "metric",
        "n_other",
        "n_confirmed",
        "u",
        F.try_divide("u", n_pairs).alias("superiority"),
        F.when((n_pairs > 0) & (F.col("distinct_values") > 1), z).alias("z"),
    )


def cohort_bootstrap(
    cohort_stats: DataFrame, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Bootstrap the standard error and 95% CI of the difference in means (other minus confirmed).

    Each cohort is resampled with replacement at its original size. Sums are exact and sampling is
    seeded, so the result is deterministic.
    """
    resample = F.col("resample")
    n = {cohort: F.sum(when_cohort(cohort, "n")) for cohort in (OTHER, CONFIRMED)}
    mean = {c: F.try_divide(F.sum(when_cohort(c, "hundredths")), 100 * n[c]) for c in n}
    mean_diffs = (
        compute_bootstrap_sums(cohort_stats, n_resamples, seed)
        .groupBy("metric", "resample")
        .agg(
            (mean[OTHER] - mean[CONFIRMED]).alias("difference"),
            F.least(*n.values()).alias("smaller_cohort"),
        )
    )
    observed_diff = F.when(
        (resample == 0) & (F.col("smaller_cohort") > 1), F.col("difference")
    )
    distributions = (
        mean_diffs.unionByName(
            _build_metric_grid(cohort_stats), allowMissingColumns=True
        )
        .groupBy("metric")
        .agg(
            F.max(observed_diff).alias("difference"),
            F.sort_array(
                F.collect_list(F.when(resample > 0, F.col("difference")))
            ).alias("drawn"),
        )
        .withColumn("drawn", F.when(F.col("difference").isNotNull(), F.col("drawn")))
        .withColumn("centre", F.try_divide(_array_sum(F.col("drawn")), F.size("drawn")))
    )
    sum_squares = _array_sum(
        F.transform("drawn", lambda x: F.pow(x - F.col("centre"), 2))
    )
    return distributions.select(
        "metric",
        "difference",
        F.sqrt(F.try_divide(sum_squares, F.size("drawn") - 1)).alias("std_error"),
        F.get("drawn", F.floor(0.025 * F.size("drawn")).cast("int")).alias("low"),
        F.get("drawn", F.ceil(0.975 * F.size("drawn")).cast("int") - 1).alias("high"),
    )


def compute_bootstrap_sums(
    cohort_stats: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Compute partial counts and sums per cohort, metric and `resample` (0 is the original sample).

    Each metric's value range is split into buckets. Every bucket uses the same multinomial draw to
    allocate the sample across buckets, then samples its allocation from its own values. The cost
    therefore scales with the number of distinct values rather than the number of players.
    """

    def resample_bucket(bucket: dict) -> pa.RecordBatch:
        group_key = f"{bucket['cohort']}/{bucket['metric']}".encode()
        sizes = np.array(bucket["sizes"])
        values, counts = np.array(
            [list(entry.values()) for entry in bucket["values"]]
        ).T
        shared_rng, bucket_rng = (
            np.random.default_rng([seed, n, *group_key]) for n in (0, bucket["number"])
        )
        allocations = shared_rng.multinomial(
            sizes.sum(), sizes / sizes.sum(), n_resamples
        )
        sample_sizes = allocations[:, bucket["number"] - 1]
        draws = np.vstack(
            [counts, bucket_rng.multinomial(sample_sizes, counts / counts.sum())]
        )
        return pa.record_batch(
            {
                "cohort": pa.repeat(bucket["cohort"], len(draws)),
                "metric": pa.repeat(bucket["metric"], len(draws)),
                "resample": np.arange(len(draws)),
                "n": draws.sum(axis=1),
                "hundredths": draws @ values,
            }
        )

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            resample_bucket(bucket) for batch in batches for bucket in batch.to_pylist()
        )

    bucket_window = Window.partitionBy("cohort", "metric").orderBy("part")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_counts = F.sort_array(F.collect_list(F.struct("hundredths", "count")))
    schema = (
        "cohort string, metric string, resample bigint, n bigint, hundredths bigint"
    )
    return (
        unpivot_metrics(cohort_stats, ["cohort"], COMPARED_METRICS)
        .filter(F.col("value").isNotNull())
        .groupBy("cohort", "metric", to_hundredths(F.col("value")).alias("hundredths"))
        .count()
        .groupBy(
            "cohort",
            "metric",
            F.floor(F.col("hundredths") / _VALUES_PER_PARTITION).alias("part"),
        )
        .agg(value_counts.alias("values"), F.sum("count").alias("size"))
        .withColumn("number", F.row_number().over(bucket_window))
        .withColumn("sizes", F.collect_list("size").over(full_window))
        # The data is small but expensive to process, so Spark must not coalesce these partitions.
        .repartition(
            get_shuffle_partitions(cohort_stats.sparkSession),
            "cohort",
            "metric",
            "part",
        )
        .mapInArrow(resample_batches, schema)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _build_metric_grid(cohort_stats: DataFrame) -> DataFrame:
    return grid(cohort_stats.sparkSession, metric=COMPARED_METRICS)
