"""Mix data sources to target weights using deterministic hash-threshold sampling.

Each source is repeated in full as many times as fits within its target. The remainder is sampled from its documents
with the lowest hashes. The threshold is found without sorting: word counts are aggregated by source and hash bucket,
and only the bucket in which the budget is exhausted is subdivided. All budgets use the same hashes, so samples are
nested: a smaller mix is a subset of every larger one. Per-source statistics stay in DataFrames, so the number of
sources is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    expr,
    get,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from heliofleet.llm.words import split_words
from heliofleet.toolkit.joins import sort_merge_join, lookup_join
from heliofleet.toolkit.ordering import with_group_positions
from heliofleet.workspace import materialize

SourceWeights = Mapping[str | None, float]

HASH_BITS = 60
BUCKET_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines how many copies of each document the mix contains.

    ``quotas`` has one row per source: its ``source_size`` and ``target`` in words, the number of full ``passes`` over
    it, and the hash ``threshold`` below which a document gets one extra copy.
    """

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies, taken`` for every row, sampled or not."""
        joined = _join_source_settings(self.sizes, self.quotas)
        sampled_words = (_copy_count() * col("size")).alias("taken")
        return joined.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
            sampled_words,
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row replicated by its copy count and its columns unchanged.

        No shuffle is needed unless there are too many sources to broadcast.
        """
        hashed = documents.select(
            struct("*").alias("row"), "source", _sampling_hash(self.seed)
        )
        with_quotas = _join_source_settings(
            hashed, self.quotas.select("source", "passes", "threshold")
        )
        return with_quotas.select(
            inline(array_repeat("row", _copy_count().cast("int")))
        )


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights | Callable[[DataFrame], DataFrame],
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the total word count of ``doc_id, source, text`` across sources by weight.

    ``weights`` is either a mapping, where missing sources default to 0, or a function that adds a ``weight`` column
    to a DataFrame of ``source, source_size``. Each target is capped at ``max_repeats`` times its source size, and the
    excess is redistributed to the other sources. Documents are never split, so each source ends up within half a
    document of its target.

    A null source is treated as a separate source, and null or empty text has size 0. Rows with the same ``doc_id``,
    including null, have the same hash and are sampled together. Other columns are ignored, and empty input produces
    an empty mix. The result is deterministic for a given seed, regardless of row order or partitioning.
    """
    if budget < 0 or max_repeats < 0:
        raise ValueError("budget and max_repeats must not be negative")
    word_count = size(split_words(col("text"))).cast("long").alias("size")
    sizes = materialize(
        documents.select("doc_id", "source", word_count, _sampling_hash(seed)), "sizes"
    )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = materialize(
        (
            weights(source_sizes)
            if callable(weights)
            else _join_source_weights(source_sizes, weights)
        ),
        "sources",
    )
    targets = allocate_budget(weighted_sources, budget, max_repeats)
    targets = targets.withColumn(
        "passes", expr("floor(target / greatest(source_size, 1))")
    )
    remainders = targets.selectExpr(
        "source", "0L AS prefix", "target - passes * source_size AS need"
    ).filter("need > 0")
    thresholds = _find_thresholds(sizes, remainders).select(
        _null_safe_source_key(), "threshold"
    )
    quotas = sort_merge_join(
        targets.select("*", _null_safe_source_key()), thresholds, ["_source"], "left"
    ).fillna(0, "threshold")
    return MixPlan(sizes, materialize(quotas.drop("_source", "weight"), "quotas"), seed)


def cyclic_weights(sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    with_sort_keys = sources.selectExpr("*", "0 AS _all", "source IS NULL AS _last")
    numbered = with_group_positions(with_sort_keys, "_all", ["_last", "source"])
    weight = get(
        lit([float(value) for value in cycle]),
        (col("position") % len(cycle)).cast("int"),
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add a ``target`` column to ``source_size, weight``, iteratively capping sources at their repeat limit."""
    total_words, min_weight = sources.agg(F.sum("source_size"), F.min("weight")).first()
    if (min_weight or 0) < 0:
        raise ValueError("weights must not be negative")
    limit = max_repeats * col("source_size")
    weight = coalesce("weight", lit(0.0))
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= limit
        aggregates = [
            count_if(is_capped),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, capped_words, remaining_weight = sources.agg(*aggregates).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return sources.withColumn("target", least(allocation, limit))
        allocation = (
            weight
            * float(budget * total_words - (capped_words or 0))
            / remaining_weight
        )
        prev_n_capped = n_capped


def _join_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = sources.sparkSession.createDataFrame(
        rows, "source string, weight double"
    ).select(_null_safe_source_key(), "weight")
    return lookup_join(
        sources.select("*", _null_safe_source_key()),
        weights_df,
        ["_source"],
        spread=None,
    ).drop("_source")


def _find_thresholds(sizes: DataFrame, search_ranges: DataFrame) -> DataFrame:
    """Find the hash threshold per source whose sample is closest to ``need`` words, which is below the source size."""
    resolved = []
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(
            _find_boundary_buckets(sizes, search_ranges, shift), "boundaries"
        )
        resolved.append(boundaries.filter("lowest = highest"))
        if (
            search_ranges := boundaries.filter("lowest < highest").select(
                "source", "prefix", "need"
            )
        ).isEmpty():
            break
    return reduce(DataFrame.union, resolved).selectExpr(
        "source", "lowest + int(2 * need >= words) AS threshold"
    )


def _find_boundary_buckets(
    sizes: DataFrame, search_ranges: DataFrame, shift: int
) -> DataFrame:
    """Bucket each source's hash range and return the bucket where the cumulative word count reaches ``need``."""
    histogram = (
        _join_source_settings(sizes, search_ranges)
        .filter(shiftright("hash", shift + BUCKET_BITS) == col("prefix"))
        .groupBy("source", "need", shiftright("hash", shift).alias("prefix"))
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("words")
    remaining_words = (col("need") - preceding_words).alias("need")
    return histogram.select(
        "source", "prefix", remaining_words, "words", "lowest", "highest"
    ).filter("0 < need AND need <= words")


def _join_source_settings(df: DataFrame, settings: DataFrame) -> DataFrame:
    keyed_settings = settings.select("*", _null_safe_source_key()).drop("source")
    return lookup_join(
        df.select("*", _null_safe_source_key()),
        keyed_settings,
        ["_source"],
        "inner",
        spread="hash",
    )


def _null_safe_source_key() -> Column:
    """Return a null-safe join key for ``source``, so that null sources match each other."""
    return array("source").alias("_source")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - HASH_BITS).alias(
        "hash"
    )


def _copy_count() -> Column:
    return col("passes") + (col("hash") < col("threshold")).cast("long")
