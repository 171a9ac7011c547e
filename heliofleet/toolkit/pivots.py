"""A metric index for long profiles, built from each point's distances to a few pivots of its group.

By the triangle inequality, the difference between two points' distances to any pivot is a lower bound on the distance
between them. This separates profiles with the same mean and standard deviation, at the cost of one pass over the data.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_list,
    get,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
)

from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize

MAX_PIVOTS = 32
# Number of points sampled from each group as pivot candidates.
N_CANDIDATES = 64


def compute_pivot_distances(
    segments: DataFrame, group_sizes: DataFrame, tile_size: int
) -> DataFrame:
    """Return ``group, point, to_pivots`` for the groups in ``group_sizes``, with one pivot per ``tile_size`` points.

    ``segments`` has the columns ``group, point, segment, values``.
    """
    groups = group_sizes.select("group", ceil(col("size") / tile_size).alias("n_parts"))
    group_segments = lookup_join(segments, groups, ["group"], "inner", spread="point")
    rank_sql = "row_number() OVER (PARTITION BY group ORDER BY xxhash64(point), point) AS number"
    sampled = (
        group_segments.select("group", "point", "n_parts")
        .distinct()
        .selectExpr("*", rank_sql)
        .where(f"number <= {N_CANDIDATES}")
    )
    candidates = materialize(sampled, "pivot-candidates")

    keys = ["group", "segment", "part"]
    candidate_segments = lookup_join(
        segments, candidates, ["group", "point"], "inner", spread=None
    )
    # Both sides derive from the same table, so re-alias one side's columns to avoid an ambiguous cogroup.
    candidate_segments = (
        candidate_segments.toDF(*candidate_segments.columns)
        .selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
        .groupBy(keys)
    )
    bucketed = group_segments.selectExpr(
        "*", "pmod(xxhash64(point), n_parts) AS part"
    ).groupBy(keys)
    partial_sums = bucketed.cogroup(candidate_segments).applyInArrow(
        _partial_squared_distances, "group bigint, point bigint, squares array<double>"
    )
    total_distances = array_compact(
        array(*[sqrt(F.sum(get("squares", index))) for index in range(N_CANDIDATES)])
    )
    distances = materialize(
        partial_sums.groupBy("group", "point").agg(total_distances.alias("distances")),
        "candidate-distances",
    )

    candidate_distances = lookup_join(
        distances, candidates, ["group", "point"], "inner", spread=None
    )
    matrix = sort_array(collect_list(struct("number", "distances")))["distances"].alias(
        "matrix"
    )
    medoids = pandas_udf(_select_group_medoids, "array<int>")(
        "matrix", "n_parts"
    ).alias("pivots")
    pivots = (
        candidate_distances.groupBy("group", "n_parts")
        .agg(matrix)
        .select("group", medoids)
    )
    with_pivots = lookup_join(distances, pivots, ["group"], "inner", spread="point")
    return with_pivots.selectExpr(
        "group", "point", "transform(pivots, place -> distances[place]) AS to_pivots"
    )


def _partial_squared_distances(points: pa.Table, candidates: pa.Table) -> pa.Table:
    """Compute one segment's contribution to the squared distances from a batch of points to all candidates."""
    point_values, candidate_values = (
        pc.list_flatten(table["values"]).to_numpy().reshape(len(table), -1)
        for table in (points, candidates.sort_by("number"))
    )
    squares = np.column_stack(
        [
            np.square(point_values - candidate).sum(axis=1)
            for candidate in candidate_values
        ]
    )
    return points.select(["group", "point"]).append_column(
        "squares", pa.array(list(squares))
    )


def _select_group_medoids(matrices: pd.Series, counts: pd.Series) -> pd.Series:
    return pd.Series(
        [
            _select_medoids(np.stack(rows), min(count, MAX_PIVOTS))
            for rows, count in zip(matrices, counts)
        ]
    )


def _select_medoids(distances: np.ndarray, n_medoids: int) -> list[int]:
    """Greedily select medoids to minimize total distance to the nearest one, favouring dense regions over outliers."""
    medoids = []
    min_distances = np.full(len(distances), np.inf)
    for _ in range(n_medoids):
        medoids.append(int(np.minimum(distances, min_distances).sum(axis=1).argmin()))
        min_distances = np.minimum(min_distances, distances[medoids[-1]])
    return medoids
