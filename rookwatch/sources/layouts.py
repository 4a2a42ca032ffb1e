"""Partition the games table by date or speed, and summarize the output for reconciliation."""

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.functions.times import utc_date
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import is_slow
from rookwatch.schemas import GAMES_SCHEMA
from rookwatch.sources import files
from rookwatch.sources.parquet import read_parquet_recursive, overwrite_table


def write_partitioned_by_date(games: DataFrame, path: str) -> None:
    """Overwrite the table at `path`, partitioned by UTC date, using `unknown` for null dates."""
    game_date = F.coalesce(utc_date("started_at").cast("string"), F.lit("unknown"))
    # Rebalancing keeps the file count per date low while splitting skewed dates across tasks.
    dated_games = games.withColumn("game_date", game_date).hint(
        "rebalance", "game_date"
    )
    overwrite_table(dated_games, path, "game_date")


def read_partitioned_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_partitioned_by_date`. Filters on `game_date` prune partitions."""
    return spark.read.schema(f"{GAMES_SCHEMA}, game_date string").parquet(path)


def summarize_date_partitions(
    dated_games: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return game and slow game counts, total movetext length and ID range per `game_date`."""
    return dated_games.groupBy("game_date").agg(
        F.count("*").alias("games"),
        F.count_if(is_slow(limits)).alias("slow_games"),
        F.sum(F.zeroifnull(F.length("movetext"))).alias("movetext_chars"),
        F.min("game_id").alias("first_game_id"),
        F.max("game_id").alias("last_game_id"),
    )


def write_partitioned_by_speed(
    games: DataFrame, root: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Export games to `untimed`, `fast` and `slow/<base time>` directories under a new `root`.

    All partitions are written in one pass with Spark's `column=value` names, and then renamed.
    """
    spark = games.sparkSession
    speed = (
        F.when(F.col("base_seconds").isNull(), "untimed")
        .when(is_slow(limits), F.concat(F.lit("slow_"), "base_seconds"))
        .otherwise("fast")
    )
    games.withColumn("speed", speed).write.partitionBy("speed").parquet(root)
    for partition_dir in files.list_matching_names(spark, root, "speed=*"):
        target_dir = partition_dir.removeprefix("speed=").replace("_", "/")
        files.move(spark, f"{root}/{partition_dir}", f"{root}/{target_dir}")


def summarize_directories(spark: SparkSession, root: str) -> DataFrame:
    """Return the game count, distinct player count and minimum ID per directory under `root`."""
    root_depth = len(
        [
            part
            for part in urlparse(files.get_qualified_uri(spark, root)).path.split("/")
            if part
        ]
    )
    relative_dir_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/(.*)/"
    encoded_dir = F.regexp_extract("_metadata.file_path", relative_dir_pattern, 1)
    return (
        read_parquet_recursive(spark, root, GAMES_SCHEMA)
        .select(encoded_dir.alias("folder"), "game_id", "white", "black")
        .select("*", F.posexplode(F.array("white", "black")).alias("seat", "player"))
        .groupBy("folder")
        .agg(
            F.count_if(F.col("seat") == 0).alias("games"),
            F.count_distinct("player").alias("players"),
            F.min("game_id").alias("first_game_id"),
        )
        .withColumn(
            "folder", F.url_decode(F.replace("folder", F.lit("+"), F.lit("%2B")))
        )
    )
