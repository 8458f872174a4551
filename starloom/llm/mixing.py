"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size first contributes two full copies of every document. For
the remaining 0.4, its documents are ranked by random odds divided by inclusion odds, and the lowest
ranks are selected. Targets and sample sizes are measured in words. The cutoff is the rank that
comes closest to the target, so a source misses its target by at most half a document.

Only a cutoff per source is computed, from a narrow table of sizes. Texts are not sorted, and
sources are never collected to the driver, so there can be any number of them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    nanvl,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.expressions import (
    literal_map,
    map_get,
    text_or_empty,
    unpack_row,
    words,
)
from starloom.operators.joins import lookup_join
from starloom.operators.keys import add_surrogate_key
from starloom.sources.scratch import ScratchScope, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
SourceWeightFn = Callable[[DataFrame], DataFrame]

# Ranks are split into this many buckets per source, so only the bucket with the cutoff is sorted.
NUM_RANK_BUCKETS = 2**14


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weigh: Assigns a weight to each source. A null or negative weight is treated as 0.
        preference: Maps a document's size to its relative inclusion odds within its source; it may
            use other columns too. The default slightly favors whole texts over fragments. With 0 or
            null, a document is only included in the full copies of its source.
        total_share: Size of the mix relative to the corpus.
        max_copies: Maximum number of copies of a document, which also caps its source's target.
        seed: Random seed for sampling.
    """

    weigh: SourceWeightFn
    preference: Callable[[Column], Column] = log1p
    total_share: float = 1.0
    max_copies: int = 3
    seed: int = 0


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> SourceWeightFn:
    """Weight sources by name. Unlisted sources and the null source get ``default``."""
    weight_map = literal_map(weights, "double")
    weight = coalesce(map_get(weight_map, col("source")), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> SourceWeightFn:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        numbered = add_surrogate_key(flagged, "place", ["unnamed", "source"], first=0)
        cycle_index = (col("place") % len(cycle)).cast("int")
        return numbered.select(
            *sources.columns, lit(list(cycle))[cycle_index].alias("weight")
        )

    return assign_weights


def _with_targets(
    sources: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Allocate a ``target`` word count by weight, redistributing the shortfall of capped sources."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * float(max_copies)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > capacity
        total_size, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = (total_size * total_share - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _num_full_copies() -> Column:
    return zeroifnull(floor(try_divide("target", "source_size")))


def _remaining_words() -> Column:
    return col("target") - _num_full_copies() * col("source_size")


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds, or null if the document cannot be sampled."""
    source_odds = try_divide(
        _remaining_words(), col("source_size") - _remaining_words()
    )
    inclusion_odds = source_odds * try_divide("preference", "mean_preference")
    return try_divide(col("draw") / (1 - col("draw")), inclusion_odds)


def _compute_rank_cutoffs(sizes_with_targets: DataFrame) -> DataFrame:
    """Find the highest rank per source that brings the sample closer to the remaining target."""
    ranked = (
        sizes_with_targets.select(
            "key",
            "size",
            _remaining_words().alias("open"),
            _pareto_rank().alias("rank"),
        )
        .filter("rank IS NOT NULL AND size > 0")
        .withColumn("range", floor(col("rank") / (1 + col("rank")) * NUM_RANK_BUCKETS))
    )
    cumulative_by_bucket = F.sum("words").over(
        Window.partitionBy("key").orderBy("range")
    )
    cutoff_buckets = (
        ranked.groupBy("key", "range")
        .agg(F.sum("size").alias("words"), F.max("open").alias("open"))
        .withColumn("missing", col("open") - (cumulative_by_bucket - col("words")))
        .filter("missing > 0 AND missing <= words")
        .select("key", "range", "missing")
    )
    cutoff_candidates = lookup_join(
        ranked, materialize(cutoff_buckets), ["key", "range"], "inner"
    )
    cumulative_by_rank = F.sum("words").over(Window.partitionBy("key").orderBy("rank"))
    return (
        cutoff_candidates.groupBy("key", "range", "missing", "rank")
        .agg(F.sum("size").alias("words"))
        .withColumn("helps", cumulative_by_rank - col("words") / 2 <= col("missing"))
        .groupBy("key")
        .agg(
            F.min("rank").alias("first_contested"),
            F.max(when(col("helps"), col("rank"))).alias("last_taken"),
        )
    )


def _with_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input ``row`` with its size, source statistics and number of ``copies``."""
    spark = docs.sparkSession
    random_bits = shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12)

    def size_and_preference(size: Column) -> Column:
        preference = nanvl(config.preference(size).cast("double"), lit(0.0))
        return struct(
            size.alias("size"), greatest(preference, lit(0.0)).alias("preference")
        )

    sized_docs = docs.select(
        struct("*").alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("key"),
        ((random_bits + 0.5) / 2**52).alias("draw"),
        inline(
            transform(
                array(F.size(words(text_or_empty())).cast("long")), size_and_preference
            )
        ),
    )
    with ScratchScope(spark) as scratch:
        sizes = materialize(sized_docs.drop("row"))
        source_stats = sizes.groupBy("key").agg(
            F.sum("size").alias("source_size"),
            # Decimal sums are order-independent, which keeps the ranks deterministic across runs.
            expr("double(avg(CAST(preference AS DECIMAL(28, 9)))) AS mean_preference"),
        )
        sources = config.weigh(
            materialize(source_stats.withColumn("source", col("key.source")))
        )
        targets = materialize(
            _with_targets(sources, config.total_share, config.max_copies)
        )
        plan = scratch.keep(
            targets.join(
                _compute_rank_cutoffs(lookup_join(sizes, targets, "key")), "key", "left"
            )
        )

    rank = _pareto_rank()
    is_sampled = (rank < col("first_contested")) | (rank <= col("last_taken"))
    copies = _num_full_copies() + when(is_sampled, 1).otherwise(0)
    return lookup_join(sized_docs, plan, "key").withColumn("copies", copies.cast("int"))


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` (all in words) and ``copies``.

    A null text has size 0, and a null ``source`` is treated as its own source. The random draw is a
    hash of ID and text, so reruns are deterministic, IDs may be null, and exact duplicate rows are
    sampled or skipped together. An empty input returns no rows.
    """
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan_fields = struct("size", "source_size", "target", sampled_words, "copies")
    return unpack_row(_with_copy_counts(docs, config), "row", plan_fields)


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as `plan_mix` assigns."""
    repeats = explode(array_repeat(lit(0), col("copies")))
    return _with_copy_counts(docs, config).select("row", repeats).select("row.*")
