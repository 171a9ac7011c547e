"""Joins from a large table to a smaller one, with an explicit join strategy.

By default Spark chooses a strategy from compressed file sizes. Telemetry compresses to about two bytes per row, so
Spark would broadcast millions of rows. These joins never broadcast the large input ``df``, and handle the skew that
arises when one plant or series holds much of the data.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from weakref import WeakValueDictionary

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from heliofleet.workspace import materialize

BROADCAST_BYTES = 16 << 20
SALTS, MIN_SALTS = 32, 2
# The lookup side is replicated once per salt, so a large one gets fewer salts to keep its total size within this limit.
COPIED_BYTES = 1 << 30

_FIXED_WIDTH = "8"
_REGISTERS: WeakValueDictionary[str, "Register"] = WeakValueDictionary()


class Register:
    """A stored reference table from which many lookup sides are derived. ``rows`` must be the untransformed scan.

    The table's size is measured once and cached for the lifetime of this object. A side that only projects, filters
    or aggregates the table, and computes only fixed-width columns, is no larger than the table plus those columns.
    """

    def __init__(self, df: DataFrame):
        self.rows = df
        _REGISTERS[
            _get_scan_columns(df._jdf.queryExecution().analyzed()).toString()
        ] = self

    @staticmethod
    def bound(side: DataFrame) -> float:
        """Return an upper bound on a join side's size in bytes, or infinity if no registered table provides one."""
        execution = side._jdf.queryExecution()
        if _get_scan_columns(
            execution.analyzed()
        ).toString() not in _REGISTERS or not _is_single_pass(side):
            return math.inf
        scan_cols = _get_scan_columns(execution.optimizedPlan())
        output_cols = execution.optimizedPlan().output()
        computed_fields = [
            field
            for index, field in enumerate(side.schema)
            if not scan_cols.contains(output_cols.apply(index))
        ]
        register = _REGISTERS.get(scan_cols.toString())
        if register is None or any(
            _field_bytes_sql(field) != _FIXED_WIDTH for field in computed_fields
        ):
            return math.inf
        return register._extent["bytes"] + register._extent["n_rows"] * len(
            computed_fields
        ) * int(_FIXED_WIDTH)

    @cached_property
    def _extent(self) -> dict[str, int]:
        return _add_up(self.rows.selectExpr(f"{_row_bytes_sql(self.rows)} AS bytes"))


def sort_merge_join(
    df: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join a side that grows with ``df``, on evenly distributed keys. Either input can spill to disk."""
    return df.join(side.hint("merge"), list(keys), how)


def lookup_join(
    df: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread: str | None = "ts",
) -> DataFrame:
    """Join a reference table, or a summary per plant or series, to ``df``.

    Such a side grows with the fleet, so its size is measured eagerly and it is broadcast only if it is small.
    Otherwise the join keys are salted with a hash of the ``spread`` column. Salting also gives both sides a shuffle
    whose partitioning no later step reuses, which allows adaptive query execution to split any partition that is
    still skewed. Pass ``spread=None`` to skip salting when no key has many rows.
    """
    side, size_bytes = measure_join_side(side)
    if size_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(side), list(keys), how)
    if spread is None:
        return sort_merge_join(df, side, keys, how)
    n_salts = min(max(COPIED_BYTES // size_bytes, MIN_SALTS), SALTS)
    salted = df.selectExpr("*", f"pmod(hash({spread}), {n_salts}) AS _salt")
    replicated = side.selectExpr("*", f"explode(sequence(0, {n_salts - 1})) AS _salt")
    return sort_merge_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def measure_join_side(side: DataFrame) -> tuple[DataFrame, float]:
    """Return a join side and its size in bytes, using ``Register.bound`` if that is small enough to broadcast."""
    upper_bound = Register.bound(side)
    return measured(side) if upper_bound > BROADCAST_BYTES else (side, upper_bound)


def measured(table: DataFrame) -> tuple[DataFrame, int]:
    """Return a table and its in-memory size in bytes.

    Numeric columns have a fixed width, so a summary can usually be sized from its keys without computing its
    aggregates. If sizing needs more than a single pass, the table is materialized to avoid computing it twice.
    """
    widths = table.selectExpr(f"{_row_bytes_sql(table)} AS bytes")
    if _is_single_pass(widths):
        return table, _add_up(widths)["bytes"]
    observation = Observation()
    materialized = materialize(
        table.observe(
            observation, expr(f"coalesce(sum({_row_bytes_sql(table)}), 0) AS bytes")
        ),
        "side",
    )
    return materialized, observation.get["bytes"]


def with_group_aggregates(
    summary: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to all its rows, using a window.

    Each group is processed by a single task, so use this only on rows already aggregated to a plant's days, months,
    datasets or sensors. For raw rows, aggregate separately and join the result back with ``lookup_join``.
    """
    window = Window.partitionBy(*keys)
    return summary.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def _add_up(widths: DataFrame) -> dict[str, int]:
    observation = Observation()
    observed = widths.observe(
        observation,
        expr("coalesce(sum(bytes), 0) AS bytes"),
        expr("count(*) AS n_rows"),
    )
    observed.write.save(format="noop", mode="overwrite")
    return observation.get


def _row_bytes_sql(table: DataFrame) -> str:
    return " + ".join(["8L", *map(_field_bytes_sql, table.schema)])


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return _FIXED_WIDTH
    # Each nested value takes an eight-byte word in memory, and at least two characters when cast to a string.
    return f"8 + coalesce(4 * octet_length(string(`{field.name}`)), 0)"


def _is_single_pass(table: DataFrame) -> bool:
    """Return whether the optimized plan is a single scan with at most one aggregation."""
    plan = table._jdf.queryExecution().optimizedPlan()
    n_aggregations = 0
    while (name := plan.nodeName()) in ("Project", "Filter", "Aggregate"):
        plan = plan.child()
        n_aggregations = n_aggregations + (name == "Aggregate")
    return n_aggregations <= 1 and plan.children().isEmpty()


def _get_scan_columns(plan):
    """Return the output columns of a plan's first scan. Spark assigns new expression IDs each time a table is read."""
    return plan.collectLeaves().head().output()
