"""Join large, skewed fact tables to lookup tables that have one row per key."""

import re
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from rookwatch.plans.lineage import materialize, materialize_with_metrics
from rookwatch.plans.sieves import BloomFilter
from rookwatch.session import get_shuffle_partitions

SALT_COLUMN = "lane"
_BYTE_UNITS = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def fits_broadcast(spark: SparkSession, size_in_bytes: int | None) -> bool:
    """Whether a measured size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", threshold).groups()
    return (size_in_bytes or 0) <= int(number) * _BYTE_UNITS[unit]


def estimate_size_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `table`.

    Counts 8 bytes per field, plus the length of string, array and struct values.
    """
    size_exprs = [str(8 * (len(table.columns) + 1))]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif isinstance(field.dataType, (ArrayType, StructType)):
            size_exprs.append(f"zeroifnull(octet_length(to_json(`{field.name}`)))")
    return F.expr(f"sum({' + '.join(size_exprs)})")


class HotKeySalter:
    """Mitigates join skew by salting only the hot keys of `facts`.

    A key gets one salt bucket per shuffle partition's worth of rows. There are always fewer keys
    with multiple buckets than shuffle partitions, which bounds the broadcast hot key table.
    """

    def __init__(self, facts: DataFrame, key: str) -> None:
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        key_counts = facts.groupBy(F.col(key).alias("hot_key")).count()
        fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
        salt_counts = key_counts.select(
            "hot_key", F.ceil(fraction * num_partitions).cast("int").alias("lanes")
        )
        self._hot = materialize(salt_counts.filter(F.col("lanes") > 1))

    def assign(self, facts: DataFrame, key: str, spread_by: str | Column) -> DataFrame:
        """Assign each fact row to one of its key's salt buckets by hashing `spread_by`."""
        salt = F.pmod(F.xxhash64(spread_by), "lanes").cast("int")
        return self._with_lanes(facts, key).withColumn(SALT_COLUMN, salt).drop("lanes")

    def replicate(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salt = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        return self._with_lanes(table, key).withColumn(SALT_COLUMN, salt).drop("lanes")

    def join(
        self,
        facts: DataFrame,
        table: DataFrame,
        key: str,
        how: str,
        spread_by: str | Column,
        may_broadcast: bool = True,
    ) -> DataFrame:
        """Perform a salted join equivalent to `facts.join(table, key, how)`.

        Spark still broadcasts a side that turns out to be small, unless `may_broadcast` is false.
        """
        salted = self.assign(facts, key, spread_by)
        replicated = self.replicate(table, key)
        if not may_broadcast:
            replicated = replicated.hint("merge")
        return salted.join(replicated, [key, SALT_COLUMN], how).drop(SALT_COLUMN)

    def _with_lanes(self, df: DataFrame, key: str) -> DataFrame:
        joined = df.join(
            F.broadcast(self._hot), F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )
        return joined.select(*df.columns, F.coalesce("lanes", F.lit(1)).alias("lanes"))


class Lookup:
    """A table with one row per key, materialized and measured once for joins to large tables.

    It is broadcast if its measured size allows, and joined with `HotKeySalter` otherwise. Loops
    that join a new lookup table on every iteration should pass the number of `joins`. The table is
    then broadcast only if the combined size across all joins fits the broadcast threshold.
    """

    def __init__(self, table: DataFrame, key: str = "player", joins: int = 1) -> None:
        self.key, self._once = key, joins == 1
        self.table, metrics = materialize_with_metrics(
            table, size=estimate_size_bytes(table), count=F.count("*")
        )
        self.rows: int = metrics["count"]
        self.is_small = fits_broadcast(
            table.sparkSession, joins * (metrics["size"] or 0)
        )

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        on: str | None = None,
        spread_by: str = "game_id",
        prefix: str = "",
    ) -> DataFrame:
        """Join `facts` (the left side) to this table.

        Args:
            how: Join type: inner, left, left semi or left anti.
            on: Join key column in `facts`, if named differently from this table's key.
            spread_by: Column of `facts` hashed for the salt. It should vary within a hot key.
            prefix: Prefix for the columns added by the join.
        """
        on = on or self.key
        table = self._renamed(on, prefix)
        if self.is_small:
            return facts.join(F.broadcast(table), on, how)
        return HotKeySalter(facts, on).join(
            facts, table, on, how, spread_by, may_broadcast=self._once
        )

    def join_both_ends(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join on `opponent`, which adds columns as `opponent_<name>`, and then on `player`."""
        player_lookup = self._renamed("player", "")
        opponent_lookup = self._renamed("opponent", "opponent_")
        if self.is_small:
            joined = facts.join(F.broadcast(opponent_lookup), "opponent", how)
            return joined.join(F.broadcast(player_lookup), "player", how)
        salter = HotKeySalter(
            facts.select(F.explode(F.array("player", "opponent")).alias("end")), "end"
        )
        row_struct = F.struct(*facts.columns)
        joined = salter.join(
            facts,
            opponent_lookup,
            "opponent",
            how,
            row_struct,
            may_broadcast=self._once,
        )
        return salter.join(
            joined, player_lookup, "player", how, row_struct, may_broadcast=self._once
        )

    def join_sparse(self, facts: DataFrame) -> DataFrame:
        """Left join a wide fact table with no hot keys, shuffling only rows that may match."""
        if self.is_small:
            return self.join(facts, "left")
        key = F.col(self.key)
        joined = self.prefilter(facts, key).join(self.table, self.key, "left")
        return joined.unionByName(self.bypass(facts, key), allowMissingColumns=True)

    def prefilter(self, facts: DataFrame, *keys: Column) -> DataFrame:
        """Filter out fact rows where none of `keys` can match, without a shuffle.

        Large tables use a Bloom filter, which allows false positives, so the result must still be
        passed to `join`.
        """
        probed, may_match = self.probe(facts, *keys)
        return probed.filter(may_match).select(*facts.columns)

    def bypass(self, facts: DataFrame, *keys: Column) -> DataFrame:
        """Return the rows that `prefilter` drops. They have no match and can skip the shuffle."""
        probed, may_match = self.probe(facts, *keys)
        return probed.filter(~may_match).select(*facts.columns)

    def probe(self, facts: DataFrame, *keys: Column) -> tuple[DataFrame, Column]:
        """Return `facts` with match columns, and a predicate that is true if any key may match."""
        match_cols = [f"match_{i}" for i in range(len(keys))]
        for name, key in zip(match_cols, keys):
            if self.is_small:
                lookup_keys = F.broadcast(
                    self.table.select(F.col(self.key).alias(name))
                )
                facts = facts.join(lookup_keys, key == F.col(name), "left")
            else:
                facts = self._bloom_filter.probe(facts, key, name)
        return facts, reduce(or_, [F.col(name).isNotNull() for name in match_cols])

    @cached_property
    def _bloom_filter(self) -> BloomFilter:
        return BloomFilter(self.table, self.key, self.rows)

    def _renamed(self, key: str, prefix: str) -> DataFrame:
        return self.table.toDF(
            *(key if c == self.key else prefix + c for c in self.table.columns)
        )
