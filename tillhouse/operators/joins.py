"""Skew-aware joins that check table sizes before broadcasting and salt hot keys."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillhouse.functions.columns import all_of, union_all
from tillhouse.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys. Affects salting only, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Salt each key until no salt bucket exceeds a quarter of an average shuffle partition.
SALTS_PER_PARTITION = 4
# Used when the session sets no threshold. Spark's default is lower, but assumes compressed file sizes.
DEFAULT_BROADCAST_LIMIT = "64m"
# Maximum build-side bytes per task in a hash join, since the hash table cannot spill.
MAX_HASHED_BYTES = 32 << 20

_BYTE_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40}


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if switched off."""
    setting = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT)
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) << _BYTE_UNITS[unit]


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a table's uncompressed size is within the session's broadcast threshold."""
    return bool(find_broadcastable_tables({"table": df}))


def find_broadcastable_tables(tables: Mapping[str, DataFrame]) -> set[str]:
    """Return the names of the tables that are each small enough to broadcast, using a single query."""
    limit = broadcast_limit(next(iter(tables.values())).sparkSession)
    if limit < 0:
        return set()
    return {name for name, size in measure_table_sizes(tables).items() if size <= limit}


def measure_table_sizes(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Estimate each table's uncompressed size in bytes, using a single query."""

    def estimate_size(name: str, df: DataFrame) -> DataFrame:
        row_bytes = lit(8 * (len(df.columns) + 1)).cast("bigint")
        for field in df.schema:
            if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
                field.dataType, AtomicType
            ):
                row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
        return df.agg(
            lit(name).alias("name"), zeroifnull(F.sum(row_bytes)).alias("bytes")
        )

    return dict(union_all(starmap(estimate_size, tables.items())).collect())


@dataclass(frozen=True)
class LookupPlan:
    """Strategy for joining a large DataFrame to a lookup table with one or a few rows per key.

    A small enough lookup table is broadcast, which avoids a shuffle. Otherwise, hot keys are
    salted and their lookup rows are replicated to every salt bucket. A plan can be reused for
    lookup tables of the same size and inputs with the same keys.
    """

    keys: tuple[str, ...]
    hot_keys: DataFrame | None
    method: str = "merge"

    @classmethod
    def choose(
        cls, df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str]
    ) -> LookupPlan:
        keys = (keys,) if isinstance(keys, str) else tuple(keys)
        return (
            cls.broadcast(keys) if fits_broadcast(lookup_df) else cls.salted(df, keys)
        )

    @classmethod
    def for_size(
        cls, df: DataFrame, keys: tuple[str, ...], lookup_bytes: int
    ) -> LookupPlan:
        """Plan for a unique-key lookup table of known size, avoiding a sort if each task can hash its partition."""
        spark = df.sparkSession
        if lookup_bytes <= broadcast_limit(spark):
            return cls.broadcast(keys)
        use_hash_join = lookup_bytes <= MAX_HASHED_BYTES * shuffle_partitions(spark)
        return replace(
            cls.salted(df, keys), method="shuffle_hash" if use_hash_join else "merge"
        )

    @classmethod
    def broadcast(cls, keys: tuple[str, ...]) -> LookupPlan:
        """Create a plan for a lookup table already known to be within the broadcast threshold."""
        return cls(keys, None)

    @classmethod
    def salted(cls, df: DataFrame, keys: tuple[str, ...]) -> LookupPlan:
        # Materialize the hot keys so both sides of the join see the same set, even after a task retry.
        return cls(keys, materialize(_find_hot_keys(df, keys)))

    @property
    def broadcasts(self) -> bool:
        return self.hot_keys is None

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        null_safe: Collection[str] = (),
    ) -> DataFrame:
        if self.broadcasts:
            return join_on(df, F.broadcast(lookup_df), self.keys, how, null_safe)

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = join_on(
                side, F.broadcast(self.hot_keys), self.keys, "left", self.keys
            )
            return with_salt_counts.select(*side.columns, salt.alias("_slice"))

        salted = add_salt(df, _row_salt(df, "_slices"))
        replicated = add_salt(lookup_df, _explode_salts("_slices"))
        # The lookup table is too large to broadcast. Without a hint, Spark would decide on its compressed size.
        return join_on(
            salted, replicated.hint(self.method), [*self.keys, "_slice"], how, null_safe
        ).drop("_slice")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: Collection[str] = (),
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` using a `LookupPlan`. Both are read twice and should be materialized.

    `how` is inner, left, semi or anti. Keys in `null_safe` use null-safe equality. Hot keys are
    detected in `traffic`, which defaults to `df`; when chaining lookups, pass the original input.
    """
    plan = LookupPlan.choose(df if traffic is None else traffic, lookup_df, keys)
    return plan.join(df, lookup_df, how, null_safe)


def join_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join of two materialized tables.

    A key's cost is the product of its row counts on each side. Keys with a large share of the total
    cost are salted on both sides, and each (left salt, right salt) grid cell is joined independently.
    """
    counts = (
        left.select(key, lit(1.0).alias("_left"), lit(0.0).alias("_right"))
        .union(right.select(key, lit(0.0), lit(1.0)))
        .groupBy(key)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    )
    num_left_salts = least(
        ceil(sqrt(col("_slices") * col("_left") / col("_right"))), col("_slices")
    )
    grid = _with_salt_counts(counts, col("_left") * col("_right")).select(
        key,
        num_left_salts.alias("_down"),
        ceil(col("_slices") / num_left_salts).alias("_across"),
    )
    grid = F.broadcast(materialize(grid))
    join_keys = [key, "_row", "_column"]

    def salt_and_repartition(
        side: DataFrame, row_salt: Column, col_salt: Column
    ) -> DataFrame:
        salted = side.join(grid, key, "left").select(
            *side.columns, row_salt.alias("_row"), col_salt.alias("_column")
        )
        # An explicit partition count stops Spark from coalescing small inputs that fan out in the join.
        return salted.repartition(shuffle_partitions(side.sparkSession), *join_keys)

    salted_left = salt_and_repartition(
        left, _row_salt(left, "_down"), _explode_salts("_across")
    )
    salted_right = salt_and_repartition(
        right, _explode_salts("_down"), _row_salt(right, "_across")
    )
    return salted_left.join(salted_right.hint("merge"), join_keys).drop(
        "_row", "_column"
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: Collection[str] = (),
) -> DataFrame:
    """Join on identically named columns, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}

    def build_key_condition(key: str) -> Column:
        right_key = col(right_aliases[key])
        return (
            col(key).eqNullSafe(right_key)
            if key in null_safe
            else col(key) == right_key
        )

    condition = all_of(build_key_condition(key) for key in keys)
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = (
        df.select(*keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    return _with_salt_counts(counts, col("count")).select(*keys, "_slices")


def _with_salt_counts(key_counts: DataFrame, cost: Column) -> DataFrame:
    """Return the keys whose share of the total cost needs multiple salts, with the count in `_slices`.

    Shares sum to 1, so there are fewer such keys than total salt buckets for any input. The result
    is therefore always small enough to broadcast.
    """
    total_salts = SALTS_PER_PARTITION * shuffle_partitions(key_counts.sparkSession)
    cost_share = try_divide(cost, key_counts.agg(F.sum(cost)).scalar())
    return key_counts.withColumn("_slices", ceil(cost_share * total_salts)).filter(
        "_slices > 1"
    )


def _row_salt(df: DataFrame, salt_count_col: str) -> Column:
    # Hash the row's content so the salt is deterministic across task retries.
    return when(isnull(salt_count_col), 0).otherwise(
        pmod(xxhash64(*df.columns), col(salt_count_col))
    )


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), coalesce(salt_count_col, lit(1)) - 1))
