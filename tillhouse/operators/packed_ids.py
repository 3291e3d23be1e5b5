"""A bitmap of integer IDs for testing set membership without shuffling wide rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    lit,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.columns import single_bit_mask
from tillhouse.operators.joins import broadcast_limit
from tillhouse.sources.scratch import materialize

# Each run covers 1,024 consecutive IDs and is stored as one row of sixteen 64-bit words.
RUN_BITS = 10
WORDS = 1 << (RUN_BITS - 6)
# Caps the bitmap at about 34 MB regardless of input size, enough for up to 200 million IDs.
MAX_RUNS = 200_000


@dataclass(frozen=True)
class PackedIds:
    """Bitmap of the values in column `key`, materialized as `runs`. Null is treated as a regular value."""

    key: str
    runs: DataFrame

    @classmethod
    def of(cls, ids: DataFrame, max_runs: int = MAX_RUNS) -> PackedIds | None:
        """Pack a single integer column. Return None for other schemas, too many runs, or disabled broadcasts."""
        field, *extra_fields = ids.schema
        if (
            extra_fields
            or not isinstance(field.dataType, IntegralType)
            or broadcast_limit(ids.sparkSession) < 0
        ):
            return None
        run_id, word_index, bit_mask = _bit_address(field.name)
        words = array(
            *[
                bit_or(when(col("_word") == index, col("_bit")))
                for index in range(WORDS)
            ]
        )
        addresses = ids.select(
            run_id.alias("_run"), word_index.alias("_word"), bit_mask.alias("_bit")
        )
        runs = materialize(addresses.groupBy("_run").agg(words.alias("_words")))
        return cls(field.name, runs) if runs.count() <= max_runs else None

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean `output_col` indicating whether each row's key is in the set, without a shuffle."""
        run_id, word_index, bit_mask = _bit_address(self.key)
        joined = df.join(broadcast(self.runs), run_id == col("_run"), "left")
        is_member = zeroifnull(col("_words")[word_index]).bitwiseAND(bit_mask) != 0
        return joined.withColumn(output_col, is_member).drop("_run", "_words")


def _bit_address(key: str) -> tuple[Column, Column, Column]:
    """Return a key's run ID, word index and bit mask. Null maps to a sentinel run that no integer uses."""
    id_value = col(key).cast("bigint")
    run_id = coalesce(shiftright(id_value, RUN_BITS), lit(1 << 62))
    id_bits = zeroifnull(id_value)
    return (
        run_id,
        shiftright(id_bits, 6).bitwiseAND(WORDS - 1).cast("int"),
        single_bit_mask(id_bits.bitwiseAND(63)),
    )
