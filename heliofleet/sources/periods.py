"""Per-plant date ranges, and the row filtering and partition pruning based on them.

Spark cannot push ``timestamp_ntz`` filters down to Parquet, and it prunes each partition column independently, so a
single plant with an open-ended period would force a scan of every day for every plant. The required partitions are
therefore derived from the ``plants`` table at run time, as pairs of a plant bucket and a date range.

Hash bucketing would not work: if one period in five is open-ended, nearly every bucket would contain one. Instead,
plants with similar periods share a bucket, and each table stores its plant-to-bucket mapping at ``PLACEMENT``.
Changing the periods later can make pruning less effective, but never loses rows.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from heliofleet.functions.clock import Period, truncate_to_day
from heliofleet.functions.numeric import is_true, fill_null
from heliofleet.schemas import DAY
from heliofleet.toolkit.joins import lookup_join
from heliofleet.toolkit.ordering import with_group_positions
from heliofleet.workspace import exists, is_folder

BUCKET = "plant_bucket"
# Fallback bucket for plants that were not listed when the table was partitioned.
UNPLACED = -1
# Relative to the table folder. The leading underscore stops Spark from reading it as table data.
PLACEMENT = "_layout/plant_buckets.parquet"
# Maximum number of gaps between periods to prune per bucket, widest first. Limits what is collected to the driver.
GAPS_PER_BUCKET = 16

_NEVER = 10**7
_FIRST = f"coalesce(unix_date(first_day), -{_NEVER})"
_LAST = f"coalesce(unix_date(last_day), {_NEVER})"


def read_bucket_assignments(spark: SparkSession, location: str) -> DataFrame | None:
    """Read a table's ``plant_id`` to ``BUCKET`` mapping, or return None if it is not partitioned by plant bucket."""
    if is_folder(spark, location) and exists(spark, f"{location}/{PLACEMENT}"):
        return spark.read.schema(f"plant_id bigint, {BUCKET} int").parquet(
            f"{location}/{PLACEMENT}"
        )
    return None


@dataclass(frozen=True)
class Periods:
    """Date ranges to read: an overall ``span``, narrowed to ``first_day`` through ``last_day`` for plants in ``own``."""

    span: Period
    own: DataFrame | None = None

    @classmethod
    def of_plants(cls, plants: DataFrame, default: Period = (None, None)) -> "Periods":
        """Build per-plant periods, filling null bounds from ``default``. The span covers all of them."""
        start = fill_null("period_start", default[0])
        end = fill_null("period_end", default[1])
        span_bounds = [
            when(count(bound) == count("*"), agg_fn(bound))
            for bound, agg_fn in ((start, F.min), (end, F.max))
        ]
        plant_periods = plants.select(
            "plant_id", start.alias("first_day"), end.alias("last_day")
        )
        return cls(tuple(plants.agg(*span_bounds).first()), plant_periods)

    def placement(self, n_buckets: int) -> DataFrame:
        """Assign plants evenly to buckets, ordering open-ended periods first and the rest by length and start date."""
        length_class = "coalesce(-floor(log2(abs(datediff(last_day, first_day)) + 1)), -99) AS kind"
        sort_keys_df = self.own.selectExpr(
            "plant_id",
            "0 AS fleet",
            length_class,
            f"{_FIRST} AS first",
            f"{_LAST} AS last",
        )
        ranked_plants = with_group_positions(
            sort_keys_df.dropDuplicates(["plant_id"]),
            "fleet",
            ["kind", "first", "last", "plant_id"],
        )
        return ranked_plants.selectExpr(
            "plant_id", f"int(position * {n_buckets} DIV group_size) AS {BUCKET}"
        )

    def keep(
        self, df: DataFrame, first_ts: str, last_ts: str, spread: str
    ) -> DataFrame:
        """Filter to rows whose time range overlaps their plant's period. Rows with a null ``first_ts`` are dropped."""

        def overlaps(
            first_day: Column | date | None, last_day: Column | date | None
        ) -> Column:
            return ~is_true(truncate_to_day(last_ts) < lit(first_day)) & ~is_true(
                truncate_to_day(first_ts) > lit(last_day)
            )

        in_span_df = df.filter(col(first_ts).isNotNull() & overlaps(*self.span))
        if self.own is None:
            return in_span_df
        joined_df = lookup_join(in_span_df, self.own, ["plant_id"], spread=spread)
        return joined_df.filter(overlaps(col("first_day"), col("last_day"))).select(
            *df.columns
        )

    def prune(self, df: DataFrame, placement: DataFrame | None = None) -> DataFrame:
        """Prune day partitions outside the span and, given a ``placement``, bucket/day partitions no plant needs."""
        if DAY not in df.columns:
            return df
        start, end = self.span
        df = df.filter(col(DAY) >= start) if start else df
        df = df.filter(col(DAY) <= end) if end else df
        if self.own is None or placement is None:
            return df
        when_clauses = [f"WHEN {UNPLACED} THEN false"]
        for bucket, gaps in _find_period_gaps(
            lookup_join(placement, self.own, ["plant_id"], spread=None)
        ).collect():
            gap_predicates = [
                f"unix_date(date({DAY})) BETWEEN {gap.opens} AND {gap.closes}"
                for gap in gaps
            ]
            when_clauses.append(
                f"WHEN {bucket} THEN {' OR '.join(gap_predicates) or 'false'}"
            )
        return df.filter(f"NOT CASE {BUCKET} {' '.join(when_clauses)} ELSE false END")


def _find_period_gaps(bucketed_periods: DataFrame) -> DataFrame:
    """Return each bucket's widest gaps before, between and after its plants' periods, as ranges of epoch days."""
    intervals_expr = f"array(struct({_FIRST} AS first, {_LAST} AS last), struct({_NEVER} AS first, {_NEVER} AS last))"
    periods = bucketed_periods.select(
        col(BUCKET).alias("bucket"), inline(expr(intervals_expr))
    ).distinct()
    preceding_window = "OVER (PARTITION BY bucket ORDER BY first, last ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gaps = periods.selectExpr(
        "bucket",
        f"coalesce(max(last) {preceding_window}, -{_NEVER}) + 1 AS opens",
        "first - 1 AS closes",
    )
    ranked_gaps = gaps.selectExpr(
        "*", "row_number() OVER (PARTITION BY bucket ORDER BY opens - closes) AS rank"
    )
    gap = when(
        expr(f"opens <= closes AND rank <= {GAPS_PER_BUCKET}"),
        struct("opens", "closes"),
    )
    return ranked_gaps.groupBy("bucket").agg(collect_list(gap))
