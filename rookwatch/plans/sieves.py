"""Bloom filtering to find rows that cannot match a key set of any size, without a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.plans.lineage import materialize

# Caps the broadcast at 32 MiB of values. With 20 million keys, the false positive rate is about
# 10%. More keys raise that rate but never cause false negatives.
MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5


class BloomFilter:
    """A blocked Bloom filter stored as a table of 64-bit words. Each key sets bits in one word."""

    def __init__(self, table: DataFrame, key: str, rows: int) -> None:
        self._type = table.schema[key].dataType
        self._size = min(rows // _KEYS_PER_WORD + 1, MAX_WORDS)
        word_index, mask = self._address(F.col(key))
        self._words = materialize(
            table.groupBy(word_index.alias("word")).agg(F.bit_or(mask))
        )

    def probe(self, facts: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a column `name` that is null only if `key` is definitely not in the key set."""
        word_index, mask = self._address(key)
        words = F.broadcast(self._words.toDF(name, f"{name}_bits"))
        may_match = (F.col(name) == word_index) & (
            F.col(f"{name}_bits").bitwiseAND(mask) == mask
        )
        return facts.join(words, may_match, "left").drop(f"{name}_bits")

    def _address(self, key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(
            key.cast(self._type) if self._type.typeName() != "struct" else key
        )
        bit_positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
        ]
        one = F.lit(1).cast("long")
        bits = [
            F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions
        ]
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return F.shiftrightunsigned(key_hash, 32) % self._size, mask
