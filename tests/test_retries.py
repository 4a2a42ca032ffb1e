"""Tests that results are unchanged when a task fails after emitting its rows and is retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from rookwatch.operators.players import sort_by_win_rate
from rookwatch.operators.timelines import compute_win_streaks
from rookwatch.plans.joins import Lookup
from rookwatch.queries.dataset import Dataset
from rookwatch.sources.archives import read_archives, export_pgn_files
from tests.compare import assert_same_rows


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it emits its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    return df.repartition(3).mapInArrow(fail_once, df.schema)


def test_retries_do_not_inflate_row_counts(spark):
    assert Lookup(fail_first_attempt(spark.range(100)), "id").rows == 100


def test_retries_do_not_change_ordered_results(spark, odd_folder, as_if_large):
    dataset = Dataset(spark, odd_folder)
    assert_same_rows(
        compute_win_streaks(fail_first_attempt(dataset.sides)),
        compute_win_streaks(dataset.sides),
    )
    assert_same_rows(
        sort_by_win_rate(fail_first_attempt(dataset.stats)),
        sort_by_win_rate(dataset.stats),
    )


def test_retries_do_not_duplicate_exported_pgn_files(spark, odd_folder, tmp_path):
    dataset = Dataset(spark, odd_folder)
    export_pgn_files(fail_first_attempt(dataset.deliveries), str(tmp_path))
    assert_same_rows(read_archives(spark, str(tmp_path)), dataset.records)
