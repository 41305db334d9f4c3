"""Pre-filter rows by key on the map side to reduce the data shuffled.

`Sieve` is a blocked Bloom filter (Putze et al., 2007) with one block per row. Its size is bounded,
so it can be broadcast however many keys it holds. It has no false negatives, but does have false
positives, increasingly so beyond its capacity. It must be followed by an exact join or aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.storage.folders import MaterializedRows, materialize

# A block is four 64-bit words, and a key sets one bit in each. With this many keys per block, the
# false positive rate is about 1 in 1,000; with four times as many, it is 1 in 20.
_KEYS_PER_BLOCK = 10
MAX_BLOCKS = 500_000

_BIT_MASK_EXPRS = {
    f"bits_{i}": f"shiftleft(1L, int((key_hash >> {6 * i}) & 63))" for i in range(4)
}


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns for the Bloom filter. Null is treated as a regular key value."""
    return F.xxhash64(*key).alias("key_hash")


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter: its materialized `bits` and its number of `blocks`."""

    bits: MaterializedRows
    blocks: int

    @classmethod
    def of(cls, hashes_df: DataFrame, expected_count: int) -> "Sieve":
        """Build a Bloom filter from a `key_hash` column, sized for about `expected_count` rows."""
        num_blocks = min(expected_count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        word_aggs = (
            F.bit_or(F.expr(mask)).alias(word) for word, mask in _BIT_MASK_EXPRS.items()
        )
        bits_df = hashes_df.groupBy(_block_index(num_blocks).alias("sieve_block")).agg(
            *word_aggs
        )
        return cls(materialize(bits_df, "sieve"), num_blocks)

    def caught(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return self._sift(df, key, "left_semi")

    def missed(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is definitely not in the filter; the complement of `caught`."""
        return self._sift(df, key, "left_anti")

    def _sift(self, df: DataFrame, key: Sequence[str], join_type: str) -> DataFrame:
        bit_checks = [
            F.expr(f"({word} & {mask}) != 0") for word, mask in _BIT_MASK_EXPRS.items()
        ]
        join_conditions = [
            F.col("sieve_block") == _block_index(self.blocks),
            *bit_checks,
        ]
        hashed_df = df.select("*", key_hash(key))
        return hashed_df.join(
            F.broadcast(self.bits.read()), join_conditions, join_type
        ).drop("key_hash")


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.shiftright("key_hash", 6 * len(_BIT_MASK_EXPRS)), F.lit(num_blocks))
