"""Source tables in a data folder and intermediate DataFrames shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rookwatch.operators import accounts, cohorts, players, screening
from rookwatch.operators.games import explode_sides, slow_games
from rookwatch.plans.lineage import materialize, new_work_dir
from rookwatch.sources.archives import split_pgn_files, export_pgn_files
from rookwatch.sources.store import read_table, write_tables


class Dataset:
    """Source and derived tables, each built on first access using the default thresholds."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @cached_property
    def games(self) -> DataFrame:
        """The games table, including all time controls."""
        return read_table(self.spark, self.folder, "games")

    @cached_property
    def deliveries(self) -> DataFrame:
        """The source PGN files, one per row."""
        return read_table(self.spark, self.folder, "pgn_files")

    @cached_property
    def replies(self) -> DataFrame:
        """The stored responses from the account lookup service."""
        return read_table(self.spark, self.folder, "lookup_replies")

    @cached_property
    def watchlist(self) -> DataFrame:
        """The manually maintained lists of player names."""
        return read_table(self.spark, self.folder, "watchlist")

    @cached_property
    def records(self) -> DataFrame:
        """The raw game records split from the source PGN files."""
        return split_pgn_files(self.deliveries)

    @cached_property
    def archive_folder(self) -> str:
        """A work directory containing the source PGN files exported as text."""
        archive_dir = new_work_dir(self.spark, "archives")
        export_pgn_files(self.deliveries, archive_dir)
        return archive_dir

    @cached_property
    def sides(self) -> DataFrame:
        """The slow games, exploded to one row per side."""
        return explode_sides(slow_games(self.games))

    @cached_property
    def stats(self) -> DataFrame:
        """The player metrics, materialized because screening reads them more than once."""
        return materialize(players.player_stats(self.games))

    @cached_property
    def bots(self) -> DataFrame:
        """The bot accounts."""
        return players.find_bot_accounts(self.games)

    @cached_property
    def suspects(self) -> DataFrame:
        """The players who were flagged by screening or lost a game by rules infraction."""
        return screening.suspects(screening.flagged_players(self.stats), self.games)

    @cached_property
    def marks(self) -> DataFrame:
        """Whether each looked-up account has ever been marked for a violation."""
        return accounts.aggregate_account_marks(self.replies)

    @cached_property
    def confirmed(self) -> DataFrame:
        """The suspects marked for a violation by the site."""
        return accounts.filter_confirmed_suspects(self.suspects, self.replies)

    @cached_property
    def labels(self) -> DataFrame:
        """The cohort labels for bots and confirmed non-bot players."""
        return cohorts.build_cohort_labels(self.bots, self.confirmed)

    @cached_property
    def compared(self) -> DataFrame:
        """The comparison metrics for active players, labelled `confirmed` or `other`."""
        return cohorts.build_comparison_table(self.stats, self.confirmed)


def stage_input_tables(spark: SparkSession, **tables: DataFrame) -> str:
    """Write tables normally produced by upstream jobs to a new work directory; return its path."""
    work_dir = new_work_dir(spark, "job")
    write_tables(spark, work_dir, **tables)
    return work_dir
