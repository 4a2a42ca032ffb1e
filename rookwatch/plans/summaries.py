"""Compute exact percentiles and moments from histograms, so no task holds an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookwatch.plans.blocks import Span, running, total, with_fixed_width_blocks
from rookwatch.plans.lineage import materialize

# Metrics have at most two decimals, so a block of this width has at most 10,000 distinct values.
METRIC_BLOCK_WIDTH = 100


def grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Return the Cartesian product of the dimension values, used as a report's fixed row set."""
    df = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df.select(*dimensions)


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the `metrics` columns into rows of `metric` and a double `value`, keeping nulls."""
    value_cols = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    return df.select(*keys, *value_cols).unpivot(
        list(keys), list(metrics), "metric", "value"
    )


def with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative count `at_or_below` and each group's `n` and `mean` to a histogram.

    `copies` holds the frequency of each `value`. A single task processes all distinct values of a
    group, so use this for low-cardinality values such as clock seconds or the 101 rounded win rates.
    """
    running_window = Window.partitionBy(*keys).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.sum("copies").over(group_window)
    value_sum = F.sum(F.col("value").cast("double") * F.col("copies")).over(
        group_window
    )
    return histogram.withColumns(
        {
            "at_or_below": F.sum("copies").over(running_window),
            "n": n,
            "mean": F.try_divide(value_sum, n),
        }
    )


def histogram_percentile(percent: int | Column) -> Column:
    """Aggregate a cumulative histogram to its nearest-rank percentile for `percent`."""
    return F.min(
        F.when(100 * F.col("at_or_below") >= percent * F.col("n"), F.col("value"))
    )


def histogram_stddev() -> Column:
    """Aggregate a cumulative histogram to its sample standard deviation, or null if `n` < 2."""
    sum_of_squares = F.sum(F.col("copies") * F.pow(F.col("value") - F.col("mean"), 2))
    n = F.sum("copies")
    # Return exactly 0 for identical values, since their mean can have floating-point error.
    return F.when(F.count("value") > 1, F.sqrt(sum_of_squares / (n - 1))).when(
        n > 1, 0.0
    )


def summarise(
    values: DataFrame, groups: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute summary statistics for each row of `groups`.

    Returns the row count `size`, the non-null count `n`, and the exact percentiles, `max`, `mean`
    and sample `stddev` of the non-null values. Each task processes only a block of a group's
    distinct values, regardless of cardinality.
    """
    keys = groups.columns
    histogram = (
        values.withColumn("member", F.lit(True))
        .unionByName(groups, allowMissingColumns=True)
        .groupBy(*keys, "value")
        .agg(F.count("member").alias("members"), F.count("value").alias("copies"))
    )
    cumulative_histogram = running(
        with_fixed_width_blocks(materialize(histogram), "value", METRIC_BLOCK_WIDTH),
        keys,
        ["value"],
        at_or_below=total("copies"),
        n=total("copies", Span.WHOLE),
        value_sum=total(F.col("value") * F.col("copies"), Span.WHOLE),
    )
    return (
        cumulative_histogram.withColumn("mean", F.try_divide("value_sum", "n"))
        .groupBy(*keys)
        .agg(
            F.sum("members").alias("size"),
            F.sum("copies").alias("n"),
            *(
                histogram_percentile(percent).alias(f"p{percent}")
                for percent in percents
            ),
            F.max("value").alias("max"),
            F.max("mean").alias("mean"),
            histogram_stddev().alias("stddev"),
        )
    )
