"""Small summary tables for charts and result previews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rookwatch.functions.results import RULES_INFRACTION
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import slow_games
from rookwatch.plans.blocks import with_global_row_number

# Maps each output column to the termination type it counts.
TERMINATIONS = {
    "normal": "Normal",
    "time_forfeit": "Time forfeit",
    "abandoned": "Abandoned",
    "rules_infraction": RULES_INFRACTION,
    "unterminated": "Unterminated",
}


def count_players_per_rating(stats: DataFrame) -> DataFrame:
    """Count players by average rating, rounded down to an integer."""
    return (
        stats.filter(F.col("avg_elo").isNotNull())
        .groupBy(F.floor("avg_elo").alias("elo"))
        .agg(F.count("*").alias("players"))
    )


def elo_distribution(stats: DataFrame) -> DataFrame:
    """Sort `count_players_per_rating` by rating ascending and add the row number as `place`."""
    return with_global_row_number(count_players_per_rating(stats), "elo")


def termination_counts(games: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Count slow games by base time and termination type; `unlisted` counts all other types."""
    termination = F.col("termination")
    listed = [
        F.count_if(termination == value).alias(name)
        for name, value in TERMINATIONS.items()
    ]
    unlisted = F.count("*") - F.count_if(termination.isin(*TERMINATIONS.values()))
    by_base_time = slow_games(games, limits).groupBy("base_seconds")
    return by_base_time.agg(*listed, unlisted.alias("unlisted"))


def top_infraction_controls(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """From `termination_counts`, the base times with the most rules infractions."""
    infractions = counts.select("base_seconds", "rules_infraction")
    return select_top_n(
        infractions, F.desc("rules_infraction"), "base_seconds", count=top_n
    )


def select_top_n(df: DataFrame, *order_by: str | Column, count: int = 5) -> DataFrame:
    """Return the top `count` rows sorted by `order_by`, with the row number as `place`.

    Each task keeps only its local top rows.
    """
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace missing numeric values with 0."""
    return df.fillna(0)


def truncate_numbers(df: DataFrame) -> DataFrame:
    """Truncate numeric columns toward zero. String columns are unchanged, even if numeric."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {name: F.col(name).try_cast("bigint") for name in numeric_cols}
    )
