"""Build requests for the site's account API and parse its stored replies.

Usernames are case-insensitive, so `account` is the lowercased username. A mark indicates any
terms of service violation, not necessarily cheating.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.numbers import integer_divide
from rookwatch.operators.games import filter_named_sides
from rookwatch.plans.blocks import (
    Span,
    greatest,
    least,
    with_global_row_number,
    with_range_blocks,
    running,
)
from rookwatch.plans.columns import with_column_no_pushdown
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize

# The two fields that are read from each account object of a reply.
_ACCOUNT_SCHEMA = "username variant, tosViolation variant"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def lookup_batches(suspects: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Batch usernames into comma-separated request bodies, once for each batch size.

    Every batch except the last is full.
    """
    return (
        with_global_row_number(suspects.select("player"), "player")
        .withColumn("batch_size", F.explode(F.lit(list(sizes))))
        .groupBy(
            "batch_size",
            integer_divide(F.col("place") - 1, F.col("batch_size")).alias("batch"),
        )
        .agg(
            F.count("*").cast("int").alias("n"),
            F.array_join(F.sort_array(F.collect_list("player")), ",").alias("body"),
        )
    )


def parse_account_records(replies: DataFrame) -> DataFrame:
    """Return one row per account object in each reply whose body is one complete JSON array.

    Requires no shuffle, so it works on streams. Duplicate replies produce duplicate rows.
    """
    # The sentinel is derived from the body's hash so that it does not occur in the body.
    sentinel = F.col("seal")
    # Parsing the array unquotes its string elements. Replace escaped quotes with the sentinel until
    # the array is split, so that a string cannot be mistaken for an object.
    body = F.replace("body", F.lit(r"\\"), F.lit(r"\u005c"))
    body = F.replace(
        F.replace(body, F.lit(r"\""), sentinel), F.lit(r"\u0022"), sentinel
    )
    # The JSON parser ignores text after the first value. Wrap the body in an outer array followed
    # by the sentinel, and accept it only if the sentinel is parsed as the second element.
    wrapped_body = F.concat(F.lit("["), body, F.lit(',["'), sentinel, F.lit('"]]'))
    elements = F.when(F.get("frame", 1) == F.array(sentinel), F.get("frame", 0))
    element = F.from_json(
        F.replace("raw", sentinel, F.lit(r"\"")), _ACCOUNT_SCHEMA, _STRICT_JSON_OPTIONS
    )
    exploded = (
        replies.withColumn("seal", F.concat(F.lit("<"), F.xxhash64("body"), F.lit(">")))
        .withColumn(
            "frame",
            F.from_json(wrapped_body, "array<array<string>>", _STRICT_JSON_OPTIONS),
        )
        .select(
            "reply_id",
            "fetched_at",
            "seal",
            F.posexplode(elements).alias("position", "raw"),
        )
    )
    username = F.col("element.username")
    return (
        with_column_no_pushdown(exploded, "element", element)
        .filter(F.schema_of_variant(username) == "STRING")
        .select(
            "reply_id",
            "fetched_at",
            "position",
            username.cast("string").alias("username"),
            F.lower(username.cast("string")).alias("account"),
            F.to_json("element.tosViolation").eqNullSafe("true").alias("tos_violation"),
        )
    )


def parse_marked_account_records(replies: DataFrame) -> DataFrame:
    """Return only marked account records. Bodies that do not contain `true` are not parsed."""
    return parse_account_records(replies.filter(F.col("body").contains("true"))).filter(
        "tos_violation"
    )


def decode_replies(replies: DataFrame) -> DataFrame:
    """Return one row per account and reply with its mark, deduplicating repeated replies."""
    return parse_account_records(replies).drop("account").distinct().drop("position")


def aggregate_account_marks(replies: DataFrame) -> DataFrame:
    """Return whether each fetched `account` was ever `marked`, and its `last_fetched_at`."""
    return (
        parse_account_records(replies)
        .groupBy("account")
        .agg(
            F.max("tos_violation").alias("marked"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def with_marks(players: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the `aggregate_account_marks` columns to each player row; null if never looked up."""
    return players.join(marks, F.lower("player") == F.col("account"), "left").drop(
        "account"
    )


def filter_confirmed_suspects(suspects: DataFrame, replies: DataFrame) -> DataFrame:
    """Return suspects marked in any reply, preserving the username casing used in games."""
    marked_accounts = parse_marked_account_records(replies).select("account").distinct()
    return suspects.select("player").join(
        marked_accounts, F.lower("player") == F.col("account"), "left_semi"
    )


def lookup_gaps(suspects: DataFrame, marks: DataFrame, sides: DataFrame) -> DataFrame:
    """Return unconfirmed suspects who are `unanswered` or `stale` (played since the last fetch)."""
    last_games = sides.groupBy("player").agg(F.max("started_at").alias("last_game_at"))
    fetched_at = F.col("last_fetched_at")
    reason = F.when(fetched_at.isNull(), "unanswered").when(
        fetched_at < F.col("last_game_at"), "stale"
    )
    return (
        with_marks(suspects, marks)
        .filter(~F.col("marked").eqNullSafe(True))
        .join(last_games, "player", "left")
        .select("player", reason.alias("reason"), "last_fetched_at", "last_game_at")
        .filter(F.col("reason").isNotNull())
    )


def extract_reply_statuses(replies: DataFrame) -> DataFrame:
    """Return one status row per account and reply, derived from that reply alone."""
    first_marked_at = F.when(F.col("tos_violation"), F.col("fetched_at"))
    return (
        parse_account_records(replies)
        .groupBy("account", "fetched_at", "reply_id")
        .agg(F.max(F.struct("tos_violation", "username")).alias("mention"))
        .select("account", "fetched_at", "reply_id", "mention.*")
        .withColumns(
            {"first_marked_at": first_marked_at, "replies": F.lit(1).cast("bigint")}
        )
    )


def merge_status(statuses: DataFrame) -> DataFrame:
    """Return each account's latest mark, the time it was first marked, and its reply count.

    `statuses` come from distinct replies or from earlier merges; their order has no effect.
    """
    latest = F.max(F.struct("fetched_at", "reply_id", "tos_violation", "username"))
    return statuses.groupBy("account").agg(
        *(
            latest[c].alias(c)
            for c in ("username", "tos_violation", "fetched_at", "reply_id")
        ),
        F.min("first_marked_at").alias("first_marked_at"),
        F.sum("replies").alias("replies"),
    )


def observations(replies: DataFrame) -> DataFrame:
    """Return one row per account and fetch time, marked if any reply at that time has the mark."""
    return (
        parse_account_records(replies)
        .groupBy("account", "fetched_at")
        .agg(F.max("tos_violation").alias("tos_violation"))
    )


def build_mark_periods(replies: DataFrame) -> DataFrame:
    """Build the validity periods (SCD Type 2) of each account's marked or unmarked status.

    Observations belong to one period if they share the next observation with the opposite status.
    """
    is_marked = F.col("tos_violation")
    fetched_at = F.col("fetched_at")
    with_next_times = running(
        with_range_blocks(observations(replies), "account", "fetched_at"),
        ["account"],
        ["fetched_at"],
        next_marked=least(F.when(is_marked, fetched_at), Span.ONWARD),
        next_unmarked=least(F.when(~is_marked, fetched_at), Span.ONWARD),
    )
    valid_to = F.when(is_marked, F.col("next_unmarked")).otherwise(F.col("next_marked"))
    return (
        with_next_times.groupBy("account", "tos_violation", valid_to.alias("valid_to"))
        .agg(F.min(fetched_at).alias("valid_from"), F.count("*").alias("observations"))
        .select("account", "valid_from", "valid_to", "tos_violation", "observations")
    )


def find_games_while_marked(sides: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the sides whose latest known account status was marked when the game started.

    This is an as-of join: games and observations are sorted into one timeline per account, and
    the latest observation is forward-filled, which avoids joining each game to every reply.
    """
    account_observations = materialize(observations(replies))
    ever_marked = Lookup(
        account_observations.filter("tos_violation").select("account").distinct(),
        "account",
    )
    game_events = filter_named_sides(
        sides.filter(F.col("started_at").isNotNull())
    ).select(
        F.lower("player").alias("account"),
        F.col("started_at").alias("at"),
        F.lit(True).alias("is_game"),
        "game_id",
        "side",
        "player",
    )
    status_events = account_observations.select(
        "account",
        F.col("fetched_at").alias("at"),
        F.lit(False).alias("is_game"),
        F.struct("fetched_at", "tos_violation").alias("status"),
    )
    timeline = ever_marked.join(game_events, "left_semi").unionByName(
        status_events, allowMissingColumns=True
    )
    timeline_blocks = with_range_blocks(timeline, "account", "at", "is_game", "game_id")
    return (
        running(
            timeline_blocks, ["account"], ["at", "is_game"], known=greatest("status")
        )
        .filter(F.col("is_game") & F.col("known.tos_violation"))
        .select(
            "game_id",
            "side",
            "player",
            F.col("at").alias("started_at"),
            F.col("known.fetched_at").alias("seen_at"),
        )
    )
