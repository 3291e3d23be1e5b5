"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

The mix is a sequence of slots, each holding one fixed-size block of words from one source. Slot `i`
is assigned to the source whose cumulative weight interval contains the point `i * phi mod 1`. These
points are spread as evenly as possible, so every prefix of the mix is much closer to the target
weights than with random sampling. A source's `n`-th slot holds the `n`-th block of its randomly
ordered documents.

Only ids and sizes are shuffled. Sources, slots and documents are ranked over sorted ranges, so there
is no limit on the number or size of sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.words import first_words, word_count
from tillhouse.operators.joins import join_on, lookup_join, shuffle_partitions
from tillhouse.operators.ordering import (
    first_per_key,
    number_rows,
    with_running_aggregates,
)
from tillhouse.sources.scratch import materialize

# The golden ratio minus one. A decimal keeps its multiples exact where a double would lose precision.
GOLDEN_RATIO_CONJUGATE = Decimal("0.618033988749894848")
# Composite key that identifies a document even when its id is null or duplicated.
DOCUMENT_KEYS = ["doc_id", "content_key"]

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources.

    `documents` has one row per input row: `doc_id`, `content_key`, `source` and `size`. `sources` has
    each source's `source_size`, `weight` and `target`. `schedule` is the mix itself, to be read in
    `slot` and `offset` order. Each of its rows selects `length` words of a document from word index
    `start`, and `epoch` is the zero-based pass over that document's source.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each input row.

        `taken` counts the words used, including repeats. It is split evenly across duplicate rows
        with the same id, source and text.
        """
        usage_df = lookup_join(
            self._taken(),
            self.sources,
            "source",
            null_safe=["source"],
            traffic=self.documents,
        )
        exploded_df = usage_df.withColumn("copy", explode(sequence(lit(1), "copies")))
        words_per_copy = expr("(taken + copies - copy) div copies")
        return exploded_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_per_copy.alias("taken"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the documents it was built from, returning one row per use with all columns.

        If a source reaches its target partway through a document, that copy's `text` is truncated there.
        """
        usage_df = materialize(self._taken().filter("taken > 0").drop("source"))
        nested_df = docs.select("doc_id", _content_key(), struct("*").alias("row"))
        selected_df = lookup_join(
            nested_df,
            usage_df,
            DOCUMENT_KEYS,
            null_safe=DOCUMENT_KEYS,
            traffic=self.documents,
        )
        if not usage_df.filter("copies > 1").isEmpty():
            selected_df = first_per_key(selected_df, DOCUMENT_KEYS, [col("size")])
        exploded_df = selected_df.withColumn(
            "before", explode(sequence(lit(0), col("taken") - 1, "size"))
        )
        remaining_words = col("taken") - col("before")
        text = when(
            remaining_words < col("size"), first_words("row.text", remaining_words)
        ).otherwise(col("row.text"))
        return exploded_df.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _taken(self) -> DataFrame:
        """Return each distinct document with its row count (`copies`) and total words used (`taken`)."""
        copy_counts = self.documents.groupBy(*DOCUMENT_KEYS, "source", "size").agg(
            count("*").alias("copies")
        )
        words_used = self.schedule.groupBy(*DOCUMENT_KEYS).agg(
            F.sum("length").alias("taken")
        )
        return join_on(
            copy_counts, words_used, DOCUMENT_KEYS, "left", null_safe=DOCUMENT_KEYS
        ).fillna(0, ["taken"])


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, using each word at most `max_epochs` times.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. A source too small for its share is
    capped, and the shortfall is redistributed to the others by weight. Each source's target is met
    to the nearest word.

    A null source is treated like any other. Null or blank texts have size 0 and are never selected.
    Duplicate rows all count, and ids may be null. The plan depends on the rows and the `seed`, not
    on row order or partitioning. Columns other than `doc_id`, `source` and `text` are ignored.
    """
    if budget < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be positive"
        )
    documents = materialize(
        docs.select(
            "doc_id", _content_key(), "source", word_count("text").alias("size")
        )
    )
    sources = materialize(
        _compute_source_targets(documents, weights, budget, max_epochs, block_words)
    )
    blocks = _blocks(documents, sources, block_words, seed)
    schedule = blocks.join(
        _assign_block_slots(sources), ["source_number", "block"]
    ).select("slot", "offset", "source", *DOCUMENT_KEYS, "epoch", "start", "length")
    return MixPlan(
        documents, sources.select("source", "source_size", "weight", "target"), schedule
    )


def _content_key() -> Column:
    return xxhash64("text", isnull("source"), "source").alias("content_key")


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if not isinstance(weights, Mapping):
        return lit([float(value) for value in values])[
            col("source_number") % len(values)
        ]
    matches = [
        when(col("source").eqNullSafe(source), float(value))
        for source, value in weights.items()
    ]
    return coalesce(*matches, lit(0.0))


def _compute_source_targets(
    documents: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's target, its `quota` in whole words, and its cumulative block range."""
    source_sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(
        source_sizes, [asc_nulls_last("source")], "source_number", after=-1
    )
    # Cast to decimal so the sum of weights does not depend on aggregation order.
    weight = _source_weight(weights).cast("decimal(26, 12)")
    sources = sources.withColumns(
        {"weight": weight, "cap": col("source_size") * max_epochs}
    )

    # Water-filling: sources saturate in order of cap / weight. Assuming all earlier sources are saturated
    # gives the words per unit weight for the rest. This never overestimates and is exact for the first
    # unsaturated source, so take the maximum.
    cumulative_df = with_running_aggregates(
        sources,
        [],
        [
            try_divide(col("cap").cast("double"), "weight").asc_nulls_last(),
            col("source_number"),
        ],
        sums={"caps_through": "cap", "weights_through": "weight"},
        totals={"all_words": "source_size", "all_weights": "weight"},
    )
    remaining_words = budget * col("all_words").cast("double") - (
        col("caps_through") - col("cap")
    )
    words_per_weight = cumulative_df.agg(
        F.max(
            try_divide(remaining_words, expr("all_weights - weights_through + weight"))
        )
    ).first()[0]

    targets = (
        sources.withColumn("weight", col("weight").cast("double"))
        .withColumn(
            "target",
            least(col("cap").cast("double"), col("weight") * (words_per_weight or 0.0)),
        )
        .withColumn("quota", F.round("target").cast("bigint"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
    )
    block_ranges = with_running_aggregates(
        targets, [], [col("source_number")], sums={"blocks_through": "blocks"}
    )
    return block_ranges.withColumn(
        "blocks_before", col("blocks_through") - col("blocks")
    )


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to every `block` of every source.

    The largest gap between `n` golden-ratio points is at most `1.9 / n`. Generating twice as many
    points as blocks therefore gives even the smallest source enough slots; unused slots stay empty.
    """
    spark = sources.sparkSession
    total_blocks, num_sources = sources.agg(
        zeroifnull(F.sum("blocks")), count("*")
    ).first()
    # Bin the intervals to turn the point-in-interval range join into an equi-join.
    bin_size = max(1, total_blocks // max(num_sources, 1))
    bins = expr(
        f"sequence(blocks_before div {bin_size}, (blocks_before + blocks - 1) div {bin_size})"
    )
    intervals = sources.filter("blocks > 0").select(
        "source_number", "blocks_before", "blocks", explode(bins).alias("grid")
    )
    point = floor(
        (col("id").cast("decimal(18, 0)") * GOLDEN_RATIO_CONJUGATE % 1)
        * lit(total_blocks).cast("decimal(18, 0)")
    )
    points = spark.range(
        0, 2 * total_blocks, numPartitions=shuffle_partitions(spark)
    ).select(col("id").alias("slot"), point.cast("bigint").alias("point"))
    matched_df = lookup_join(
        points.withColumn("grid", expr(f"point div {bin_size}")), intervals, "grid"
    ).filter("point >= blocks_before AND point < blocks_before + blocks")
    ranked_df = with_running_aggregates(
        matched_df.select("source_number", "slot", "blocks"),
        ["source_number"],
        [col("slot")],
    )
    return ranked_df.filter("position <= blocks").select(
        "source_number", (col("position") - 1).alias("block"), "slot"
    )


def _blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's documents, reshuffled every epoch, into the pieces of fixed-size blocks."""
    quotas = sources.filter("quota > 0").select(
        "source", "source_number", "source_size", "quota"
    )
    epoch_docs = lookup_join(
        documents.filter("size > 0"), quotas, "source", null_safe=["source"]
    ).withColumn("epoch", explode(expr("sequence(0, (quota - 1) div source_size)")))
    # The last key only breaks ties between duplicate rows, so they can be spread across tasks.
    sort_keys = [
        col("epoch"),
        xxhash64(lit(seed), "epoch", *DOCUMENT_KEYS),
        *map(col, DOCUMENT_KEYS),
        col("arrival"),
    ]
    epoch_docs = epoch_docs.drop("source_size").withColumn(
        "arrival", spark_partition_id()
    )
    doc_ranges = with_running_aggregates(
        epoch_docs, ["source_number"], sort_keys, sums={"through": "size"}
    ).withColumns(
        {"begin": col("through") - col("size"), "end": least("through", "quota")}
    )
    pieces = doc_ranges.filter("begin < end").withColumn(
        "block",
        explode(
            expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")
        ),
    )
    block_begin = col("block") * block_words
    begin = greatest("begin", block_begin)
    end = least("end", block_begin + block_words)
    return pieces.withColumns(
        {
            "offset": begin - block_begin,
            "start": begin - col("begin"),
            "length": end - begin,
        }
    )
