"""Bloom filter joins that avoid shuffling a whole table when the key set is too large to broadcast."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from meterbook.operators import joins
from meterbook.operators.joins import join_aggregates, broadcast_if_small
from meterbook.runtime import checkpoint, stage

# At 16 bits per key, the false positive rate is about 1 in 300.
KEYS_PER_BLOCK = 16

# A key sets one bit in each word of its block. The low 24 hash bits select those bits; the rest select the block.
_BIT_MASKS = {
    f"_word_{i}": f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))"
    for i in range(4)
}
_MIGHT_CONTAIN = " AND ".join(
    f"({word} & {mask}) != 0" for word, mask in _BIT_MASKS.items()
)


class Sieve(NamedTuple):
    """A Bloom filter over integer ``keys``, stored as a table of ``blocks`` that fits within the broadcast limit.

    There are no false negatives, and a join with the keys removes the false positives. Exceeding the filter's
    capacity raises the false positive rate, which increases the shuffle size but never changes the result.
    """

    keys: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys: DataFrame, key_count: int) -> "Sieve | None":
        """Build a filter from materialized, non-null ``keys``, or return ``None`` if there are too few to need one."""
        block_count = min(key_count // KEYS_PER_BLOCK, joins.BROADCAST_ROW_LIMIT)
        if key_count <= joins.BROADCAST_ROW_LIMIT or not block_count:
            return None
        # Repartition by block first; otherwise each task would shuffle a partial aggregate of most blocks.
        hashes = keys.selectExpr(_hash_expr(keys.columns)).repartition(
            expr(_block_index_expr(block_count))
        )
        words = [expr(f"bit_or({mask}) AS {word}") for word, mask in _BIT_MASKS.items()]
        blocks = hashes.groupBy(
            expr(f"{_block_index_expr(block_count)} AS _block")
        ).agg(*words)
        return cls(keys, checkpoint(blocks), block_count)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the candidate rows that pass the filter, including false positives, without a shuffle."""
        return self._sifted(df, _MIGHT_CONTAIN)

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Semi join ``df`` with the keys, shuffling only the candidate rows."""
        return self._compared(df, "inner").drop("_is_key")

    def rows_outside(self, df: DataFrame) -> DataFrame:
        """Anti join ``df`` with the keys, scanning it twice and shuffling only the candidate rows."""
        return self._failing(df).union(
            self._compared(df, "left").filter("_is_key IS NULL").drop("_is_key")
        )

    def stored_rows_outside(self, df: DataFrame) -> DataFrame:
        """Like :meth:`rows_outside`, but uses an extra scan to shuffle only keys. The input data must be immutable."""
        candidates = self.passing(df)
        return self._failing(df).union(
            join_aggregates(
                candidates,
                broadcast_if_small(self._strays(candidates)),
                self.keys.columns,
            )
        )

    def without_strays(self, candidates: DataFrame) -> DataFrame:
        """Remove false positives from staged ``candidates``. The result can be reread without a shuffle."""
        false_positives = self._strays(candidates)
        if false_positives.count() <= joins.BROADCAST_ROW_LIMIT:
            return join_aggregates(
                candidates, broadcast(false_positives), self.keys.columns, "left_anti"
            )
        return stage(
            join_aggregates(
                candidates, false_positives, self.keys.columns, "left_anti"
            ),
            "sifted",
        )

    def _failing(self, df: DataFrame) -> DataFrame:
        return self._sifted(df, f"({_MIGHT_CONTAIN}) IS NOT TRUE")

    def _sifted(self, df: DataFrame, condition: str) -> DataFrame:
        hashed = df.selectExpr("*", _hash_expr(self.keys.columns))
        joined = hashed.join(
            broadcast(self.blocks),
            expr(f"{_block_index_expr(self.block_count)} = _block"),
            "left",
        )
        return joined.filter(condition).drop("_hash", *self.blocks.columns)

    def _compared(self, df: DataFrame, how: str) -> DataFrame:
        # Catalyst would push a semi or anti join below the Bloom filter, where it would shuffle every row.
        keys = self.keys.distinct().withColumn("_is_key", lit(True))
        return join_aggregates(self.passing(df), keys, self.keys.columns, how)

    def _strays(self, candidates: DataFrame) -> DataFrame:
        return checkpoint(
            candidates.select(*self.keys.columns)
            .distinct()
            .join(self.keys, self.keys.columns, "left_anti")
        )


def _hash_expr(columns: list[str]) -> str:
    """Return the key hash expression, casting to BIGINT so equal values of different types hash the same."""
    return f"xxhash64({', '.join(f'try_cast({name} AS BIGINT)' for name in columns)}) AS _hash"


def _block_index_expr(block_count: int) -> str:
    return f"shiftrightunsigned(_hash, 24) % {block_count}"
