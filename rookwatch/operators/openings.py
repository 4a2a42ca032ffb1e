"""Analyse move sequences: repeated games, opening choices and repertoire similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rookwatch.functions.moves import moves, white_opening_line
from rookwatch.functions.numbers import integer_divide
from rookwatch.functions.results import DRAW, WIN
from rookwatch.operators.cohorts import with_cohort
from rookwatch.operators.games import explode_sides
from rookwatch.plans.blocks import Span, with_range_blocks, running, total
from rookwatch.plans.columns import with_column_no_pushdown
from rookwatch.plans.joins import HotKeySalter, Lookup
from rookwatch.plans.lineage import materialize


def with_moves(games: DataFrame) -> DataFrame:
    """Add the `moves` array parsed from the movetext."""
    return with_column_no_pushdown(games, "moves", moves(F.col("movetext")))


def repeated_move_sequences(games: DataFrame, min_half_moves: int = 16) -> DataFrame:
    """Find complete move sequences that occur in multiple games, a sign of prearranged play."""
    return (
        with_moves(games)
        .filter(F.size("moves") >= min_half_moves)
        .select(
            F.md5(F.array_join("moves", " ")).alias("moves_md5"),
            F.size("moves").alias("half_moves"),
            "game_id",
            "white",
            "black",
        )
        .select("*", F.posexplode(F.array("white", "black")).alias("seat", "player"))
        .groupBy("moves_md5", "half_moves")
        .agg(
            F.count_if(F.col("seat") == 0).alias("games"),
            F.count_distinct("player").alias("players"),
            F.min("game_id").alias("first_game_id"),
        )
        .filter(F.col("games") > 1)
    )


def opening_results(games: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate results by cohort and ECO code, with rollups per ECO letter and for `all`."""
    eco_code = F.when(F.col("eco").rlike(r"\A[A-E]\d\d\z"), F.col("eco"))
    sides = with_cohort(
        explode_sides(games.withColumn("code", eco_code), "code"), labels
    )
    per_code = sides.groupBy("cohort", "code").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("result_code") == WIN).alias("wins"),
        F.count_if(F.col("result_code") == DRAW).alias("draws"),
    )
    rollup_keys = F.when(F.col("code").isNull(), F.lit(["unknown", "all"])).otherwise(
        F.array("code", F.left("code", F.lit(1)), F.lit("all"))
    )
    # There are only 500 ECO codes, so the window partitions stay small.
    cohort_games = F.max("games").over(Window.partitionBy("cohort"))
    return (
        per_code.withColumn("opening", F.explode(rollup_keys))
        .groupBy("cohort", "opening")
        .agg(*(F.sum(name).alias(name) for name in ("games", "wins", "draws")))
        .withColumn("win_rate", F.col("wins") / F.col("games"))
        .withColumn("share", F.col("games") / cohort_games)
    )


def build_repertoires(games: DataFrame, line_length: int = 6) -> DataFrame:
    """Return each player's distinct opening lines as White, one row per `player` and `line`."""
    games_with_white = games.filter(F.col("white").isNotNull())
    return (
        with_column_no_pushdown(
            games_with_white, "line", white_opening_line(F.col("movetext"), line_length)
        )
        .filter(F.col("line") != "")
        .select(F.col("white").alias("player"), "line")
        .distinct()
    )


def find_similar_repertoires(
    lines: DataFrame, min_similarity: float = 0.5, min_lines: int = 3
) -> DataFrame:
    """Find pairs of repertoires from `build_repertoires` with at least the given Jaccard similarity.

    This is an exact set similarity join: `generate_candidate_pairs` has no false negatives, and
    every candidate is verified.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("least_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    shared_lines = find_shared_lines(lines, min_lines)
    candidates = generate_candidate_pairs(shared_lines, threshold, min_lines)
    player_lines = shared_lines.select("player", "line")
    overlap = F.col("shared_lines")
    size = F.col("size")
    other_size = F.col("other_size")
    return (
        HotKeySalter(player_lines, "player")
        .join(player_lines, candidates, "player", "inner", spread_by="line")
        .join(player_lines.toDF("other", "line"), ["other", "line"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_lines"))
        .filter(overlap >= _min_overlap(size, other_size, threshold))
        .select(
            F.least("player", "other").alias("player_a"),
            F.greatest("player", "other").alias("player_b"),
            overlap,
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
    )


def find_shared_lines(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return shared lines with their player count (`holders`) and repertoire `size`, in range blocks."""
    lines = materialize(lines)
    sizes = lines.groupBy("player").agg(F.count("*").alias("size"))
    player_counts = lines.groupBy("line").agg(F.count("*").alias("holders"))
    shared_lines = Lookup(player_counts.filter(F.col("holders") > 1), "line").join(
        lines, spread_by="player"
    )
    shared_lines = Lookup(sizes.filter(F.col("size") >= min_lines)).join(
        shared_lines, spread_by="line"
    )
    return with_range_blocks(shared_lines, "player", "holders", "line")


def generate_candidate_pairs(
    shared_lines: DataFrame, threshold: Fraction, min_lines: int
) -> DataFrame:
    """Generate player pairs that share a signature: two of their rarer lines from the same bin.

    Uses prefix filtering (Wang et al., SIGMOD 2012), with lines hashed into bins. Similar repertoires
    share more lines than there are bins, so two of the rarest shared lines fall into the same bin and
    appear in both prefixes when sorted by ascending frequency. The bin count scales with the smaller
    repertoire's size class, keeping a player's signature count proportional to their line count.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    size_class = F.col("size_class")
    min_other_size = F.greatest(F.floor(size * float(threshold)), F.lit(min_lines))
    min_class_size = F.greatest(F.pow(2, size_class).cast("bigint"), F.lit(min_lines))
    # Upper bound on a pair's overlap if this line is among its first `bins + 1` shared lines.
    max_overlap = F.col("left") + F.col("bins")
    prefix_lines = (
        running(
            shared_lines,
            ["player"],
            ["holders", "line"],
            left=total(F.lit(1), Span.ONWARD),
        )
        .withColumn(
            "size_class",
            F.explode(F.sequence(*map(_floor_log2, (min_other_size, size)))),
        )
        .withColumn(
            "bins",
            integer_divide(_min_overlap(min_class_size, min_class_size, threshold), 2),
        )
        .withColumn("reach", max_overlap)
        .filter(max_overlap * threshold.denominator >= size * threshold.numerator)
    )
    signatures = materialize(_build_signatures(prefix_lines))
    smaller = signatures.filter(
        (size_class == _floor_log2(size))
        & (F.col("reach") >= _min_overlap(size, size, threshold))
    )
    larger = signatures.drop("size_class").toDF(
        "other", "other_size", "signature", "other_reach"
    )
    return (
        HotKeySalter(smaller, "signature")
        .join(smaller, larger, "signature", "inner", spread_by="player")
        .filter(
            (size < other_size)
            | ((size == other_size) & (F.col("player") < F.col("other")))
        )
        .filter(
            F.least("reach", "other_reach") >= _min_overlap(size, other_size, threshold)
        )
        .select("player", "size", "other", "other_size")
        .distinct()
    )


def _build_signatures(prefix_lines: DataFrame) -> DataFrame:
    """Hash each pair of lines in a player's bin. With zero bins, one shared line may be enough."""
    lines = F.col("lines")
    is_single_line = F.col("bins") == 0

    def build_line_signatures(first: Column, index: Column) -> Column:
        def build_signature(second: Column) -> Column:
            signature = F.xxhash64("size_class", first["line"], second["line"]).alias(
                "signature"
            )
            return F.struct(
                signature, F.least(first["reach"], second["reach"]).alias("reach")
            )

        subsequent_lines = F.slice(lines, index + 2, F.size(lines))
        return F.transform(
            F.when(is_single_line, lines).otherwise(subsequent_lines), build_signature
        )

    line_hash = F.xxhash64("line")
    bin_id = F.when(is_single_line, line_hash).otherwise(F.pmod(line_hash, "bins"))
    return (
        prefix_lines.groupBy("player", "size", "size_class", "bins", bin_id)
        .agg(F.sort_array(F.collect_list(F.struct("line", "reach"))).alias("lines"))
        .select(
            "player",
            "size",
            "size_class",
            F.inline(F.flatten(F.transform(lines, build_line_signatures))),
        )
    )


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shared lines for two repertoires to meet the threshold."""
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    return integer_divide(
        numerator * (size + other_size) + denominator - 1, denominator
    )


def _floor_log2(number: Column) -> Column:
    """Compute floor(log2(number)) without floating-point arithmetic."""
    return F.length(F.bin(number)) - 1
