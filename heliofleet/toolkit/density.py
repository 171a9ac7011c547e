"""Exact density clustering (DBSCAN; Ester et al., 1996) of long profiles, without shuffling pairwise distances.

1. Each profile is projected onto a plane by its mean and standard deviation. Distances in that plane are lower bounds
   on the true distances, so only points in the same or adjacent grid cells can be neighbours.
2. Large cliques of known mutual neighbours, namely exact duplicates and all points within half a radius of the
   origin, skip their internal comparisons.
3. Cells are partitioned into tiles of bounded size, and dense cells are split by each point's nearest pivot. A tile
   pair is pruned if the tiles' distances to any pivot differ by more than the radius.
4. A task compares a tile pair segment by segment, so it never holds a whole group or a whole profile. A partial
   distance is a lower bound, so a point is pruned as soon as all its partial distances exceed the radius.
5. Each tile pair emits only an adjacency bitmap, which is reduced to a spanning forest once the core points are known.

Points in the same cell that no pivot separates, as with pure noise, still need an all-pairs comparison: the cost is
quadratic in their number, and each profile is shuffled once per tile that it is compared with.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pandas_udf,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from heliofleet.functions.numeric import is_true, fill_null
from heliofleet.toolkit.components import connected_components
from heliofleet.toolkit.days import tasks_for
from heliofleet.toolkit.joins import sort_merge_join, lookup_join, with_group_aggregates
from heliofleet.toolkit.pivots import MAX_PIVOTS, compute_pivot_distances
from heliofleet.workspace import materialize

TILE_SIZE = 2048

# Relative tolerance, so that rounding error cannot exclude a distance exactly equal to the radius.
_ROUNDING = 1e-9

_SPACE = ("group", "metric")
_POINT = (*_SPACE, "point")
_TILE_PAIR = (*_SPACE, "left_tile", "right_tile")
_PAIR_COLUMNS = """
    group bigint, metric string, left_tile bigint, right_tile bigint, left array<bigint>, right array<bigint>"""


def cluster_by_density(
    segments: DataFrame,
    radii: Mapping[str, Column],
    min_neighbours: int,
    *,
    min_length: int = 1,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster the points of each group once per metric, returning ``group, metric, point, is_core, cluster``.

    ``segments`` has the columns ``group, point, segment, values``. Within a group, all points have the same
    segments, of equal lengths. ``radii`` gives each metric's radius as a root-mean-square difference, and may refer
    to the profiles' ``length``. Groups with profiles shorter than ``min_length`` are excluded.

    A core point has at least ``min_neighbours`` within the radius, itself included. A cluster's ID is its lowest core
    point ID. A border point is assigned the lowest cluster ID among its neighbouring cores; noise points get null.
    """
    segments = materialize(segments, "profiles")
    indexed = _with_pivot_distances(
        materialize(_assign_grid_cells(segments, radii, min_length), "places"),
        segments,
        tile_size,
    )
    members = materialize(_assign_tiles(indexed, min_neighbours, tile_size), "tiles")
    adjacency_blocks = materialize(_compare_tiles(segments, members), "neighbours")
    degrees = (
        adjacency_blocks.select(
            *_SPACE,
            inline(arrays_zip(concat("left", "right").alias("point"), "degree")),
        )
        .groupBy(*_POINT)
        .agg(F.sum("degree").alias("degree"))
    )
    is_core = col("leader").isNotNull() | (fill_null("degree", 0) + 1 >= min_neighbours)
    points = members.join(degrees, list(_POINT), "left").select(
        *_POINT, "tile", "leader", is_core.alias("is_core")
    )
    seed_edges = points.select(
        *_POINT,
        "is_core",
        when(col("is_core"), coalesce("leader", "point")).alias("core"),
    )
    neighbour_edges = _link_points_to_cores(adjacency_blocks, points).join(
        points.select(*_POINT, "is_core"), list(_POINT)
    )
    edges = materialize(seed_edges.unionByName(neighbour_edges), "links")
    roots = connected_components(
        edges.where("is_core"), _SPACE, "point", "core"
    ).withColumnRenamed("node", "core")
    edges_with_roots = lookup_join(edges, roots, [*_SPACE, "core"], spread="point")
    return edges_with_roots.groupBy(*_POINT, "is_core").agg(
        F.min(coalesce("root", "core")).alias("cluster")
    )


def _assign_grid_cells(
    segments: DataFrame, radii: Mapping[str, Column], min_length: int
) -> DataFrame:
    """Return the squared-distance ``limit``, grid cell ``x, y`` and ``clique`` ID for each point and metric."""
    zero = lit(0.0)
    profiles = segments.groupBy("group", "point").agg(
        F.sum(size("values")).alias("length"),
        F.sum(aggregate("values", zero, lambda acc, value: acc + value)).alias("sum"),
        F.sum(aggregate("values", zero, lambda acc, value: acc + value * value)).alias(
            "squares"
        ),
        bit_xor(xxhash64("segment", "values")).alias("fingerprint"),
    )
    metrics = [
        struct(lit(name).alias("metric"), radius.alias("radius"))
        for name, radius in radii.items()
    ]
    mean = col("sum") / col("length")
    mean_square = col("squares") / col("length")
    radius = col("radius")
    stddev = sqrt(greatest(mean_square - mean * mean, zero))
    # Slightly wider than the radius, so that rounding error cannot put neighbours two cells apart.
    cell_width = radius * 1.001 + 1e-5
    points = profiles.where(col("length") >= min_length).select(
        "*", inline(array(*metrics))
    )
    return points.select(
        *_POINT,
        (radius * radius * col("length") * (1 + _ROUNDING)).alias("limit"),
        floor(mean / cell_width).alias("x"),
        floor(stddev / cell_width).alias("y"),
        when(sqrt(mean_square) <= radius / 2, 0)
        .otherwise(col("fingerprint"))
        .alias("clique"),
    )


def _with_pivot_distances(
    points: DataFrame, segments: DataFrame, tile_size: int
) -> DataFrame:
    """Add the pivot distances as ``to_pivots``, which is null for groups that fit into one tile."""
    large_groups = (
        points.groupBy("group")
        .agg(count_distinct("point").alias("size"))
        .where(col("size") > tile_size)
    )
    if large_groups.isEmpty():
        return points.withColumn("to_pivots", lit(None).cast("array<double>"))
    return sort_merge_join(
        points,
        compute_pivot_distances(segments, large_groups, tile_size),
        ["group", "point"],
        "left",
    )


def _assign_tiles(points: DataFrame, min_neighbours: int, tile_size: int) -> DataFrame:
    """Assign each point a ``tile``. For points in a large clique, ``leader`` is the clique's lowest point ID."""
    cliques = points.groupBy(*_SPACE, "clique").agg(
        count("*").alias("size"), F.min("point").alias("leader")
    )
    leaders = cliques.where(col("size") > max(tile_size, min_neighbours)).drop("size")
    points = lookup_join(points, leaders, [*_SPACE, "clique"], spread="point")
    points = points.withColumn("clique", fill_null(col("leader").cast("string"), ""))
    nearest_pivot = when(
        col("leader").isNull(), expr("array_position(to_pivots, array_min(to_pivots))")
    )
    points = points.withColumn("nearest", fill_null(nearest_pivot, 0))
    bucket_keys = [*_SPACE, "x", "y", "clique", "nearest"]
    counts = with_group_aggregates(
        points.groupBy(*bucket_keys).count(), _SPACE, group_count=F.sum("count")
    )
    counts = with_group_aggregates(counts, bucket_keys[:-1], cell_count=F.sum("count"))
    # Skip the grid for groups that fit into one tile, and the pivot split for cells that do.
    bucketed = lookup_join(points, counts, bucket_keys, spread="point").withColumns(
        {
            **{
                axis: expr(f"IF(group_count > {tile_size}, {axis}, 0)")
                for axis in ("x", "y")
            },
            "nearest": expr(f"IF(cell_count > {tile_size}, nearest, 0)"),
            "part": expr(f"pmod(xxhash64(point), ceil(count / {tile_size}))"),
        }
    )
    tiles = with_group_aggregates(
        bucketed, [*bucket_keys, "part"], tile=F.min("point"), tile_count=count("*")
    )
    return tiles.select(
        *_POINT, "limit", "x", "y", "leader", "tile", "tile_count", "to_pivots"
    )


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Return the candidate ``tile, partner`` pairs that remain after grid and pivot pruning."""
    distances = [get("to_pivots", pivot) for pivot in range(MAX_PIVOTS)]
    pivot_ranges = array(
        *[
            struct(F.min(dist).alias("near"), F.max(dist).alias("far"))
            for dist in distances
        ]
    )
    tiles = members.groupBy(
        *_SPACE, "tile", "tile_count", "limit", "x", "y", "leader"
    ).agg(pivot_ranges.alias("rings"))
    neighbour_cells = [
        struct((col("x") + dx).alias("x"), (col("y") + dy).alias("y"))
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
    ]
    partner_cols = [col(name).alias(f"partner_{name}") for name in ("leader", "rings")]
    partners = tiles.select(
        *_SPACE,
        col("tile").alias("partner"),
        *partner_cols,
        inline(array(*neighbour_cells)),
    )
    lower_bounds = zip_with(
        "rings",
        "partner_rings",
        lambda a, b: greatest(_distance_lower_bound(a, b), _distance_lower_bound(b, a)),
    )
    exceeds_radius = is_true(array_max(lower_bounds) > sqrt("limit"))
    same_clique = col("leader").isNotNull() & col("leader").eqNullSafe(
        col("partner_leader")
    )
    singleton_self_pair = (col("tile") == col("partner")) & (col("tile_count") == 1)
    pairs = tiles.join(partners, [*_SPACE, "x", "y"]).where(
        ~same_clique & ~singleton_self_pair & ~exceeds_radius
    )
    return pairs.select(*_SPACE, "tile", "partner")


def _distance_lower_bound(outer: Column, inner: Column) -> Column:
    return outer["near"] * (1 - _ROUNDING) - inner["far"] * (1 + _ROUNDING)


def _compare_tiles(segments: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per tile pair that contains neighbours, with its points, their degrees and an adjacency bitmap.

    Profiles are shuffled directly to the tasks that compare them, once for all metrics that share a tile pair.
    """
    pairs = _tile_pairs(members)
    ordered_pairs = pairs.withColumns(
        {
            "left_tile": least("tile", "partner"),
            "right_tile": greatest("tile", "partner"),
        }
    )
    partition_keys = ("group", "left_tile", "right_tile")
    n_tasks = tasks_for(segments)
    assignments = (
        sort_merge_join(
            members.select(*_POINT, "tile", "limit"), ordered_pairs, [*_SPACE, "tile"]
        )
        .groupBy(*partition_keys, "tile", "point")
        .agg(collect_list(struct("metric", "limit")).alias("metrics"))
    )
    assigned = sort_merge_join(segments, assignments, ["group", "point"])
    sorted_segments = (
        (
            assigned.repartition(n_tasks, *partition_keys)
            if n_tasks
            else assigned.repartition(*partition_keys)
        )
        .select("*", inline("metrics"))
        .groupBy(*_TILE_PAIR, "tile", "limit", "segment")
        .agg(sort_array(collect_list(struct("point", "values"))).alias("rows"))
        .selectExpr(
            *_TILE_PAIR,
            "tile",
            "limit",
            "segment",
            "rows.point AS points",
            "flatten(rows.values) AS values",
        )
        .sortWithinPartitions(*_TILE_PAIR, "segment", "tile")
    )
    return sorted_segments.mapInArrow(
        _compute_neighbour_bitmaps,
        f"{_PAIR_COLUMNS}, degree array<bigint>, bits binary",
    )


def _compute_neighbour_bitmaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate squared distances per tile pair and keep the points with neighbours, counting each pair once."""

    def iter_records() -> Iterator[dict]:
        for batch in batches:
            metadata_rows = batch.drop_columns(["points", "values"]).to_pylist()
            for metadata, points, values in zip(
                metadata_rows, batch["points"], batch["values"]
            ):
                matrix = values.values.to_numpy().reshape(len(points), -1)
                yield metadata | {"points": points.values.to_numpy(), "values": matrix}

    for pair_key, pair_records in groupby(
        iter_records(), key=lambda record: {name: record[name] for name in _TILE_PAIR}
    ):
        slack = None
        for _, segment_records in groupby(
            pair_records, key=lambda record: record["segment"]
        ):
            left, *rest = segment_records
            right = rest[0] if rest else left
            if slack is None:
                slack = np.full(
                    (len(left["points"]), len(right["points"])), left["limit"]
                )
                rows = np.arange(len(slack))
                columns = np.arange(slack.shape[1])
                if not rest:
                    slack[np.tri(len(slack), dtype=bool)] = -1
            slack -= _squared_distances(left["values"][rows], right["values"][columns])
            row_mask = (slack >= 0).any(axis=1)
            column_mask = (slack >= 0).any(axis=0)
            slack = slack[row_mask][:, column_mask]
            rows = rows[row_mask]
            columns = columns[column_mask]
        if slack.size:
            adjacency, points = slack >= 0, {
                "left": left["points"][rows],
                "right": right["points"][columns],
            }
            degree = np.concatenate([adjacency.sum(axis=1), adjacency.sum(axis=0)])
            yield pa.RecordBatch.from_pylist(
                [
                    pair_key
                    | points
                    | {"degree": degree, "bits": np.packbits(adjacency).tobytes()}
                ]
            )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.einsum("pv,pv->p", left, left)[:, None]
        + np.einsum("pv,pv->p", right, right)
        - 2 * left @ right.T
    )


def _link_points_to_cores(adjacency_blocks: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``point, core`` edges from each point to one core of every adjacent component within a tile pair."""
    cores = points.groupBy(*_SPACE, "tile").agg(
        collect_list(when(col("is_core"), col("point"))).alias("cores")
    )
    for side in ("left", "right"):
        side_cores = cores.withColumnsRenamed(
            {"tile": f"{side}_tile", "cores": f"{side}_cores"}
        )
        adjacency_blocks = adjacency_blocks.join(side_cores, [*_SPACE, f"{side}_tile"])

    @pandas_udf("point array<bigint>, core array<bigint>")
    def build_forests(
        left: pd.Series, right: pd.Series, bits: pd.Series, cores: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(_spanning_forest, left, right, bits, cores), columns=["point", "core"]
        )

    forests = adjacency_blocks.withColumn(
        "link",
        build_forests("left", "right", "bits", concat("left_cores", "right_cores")),
    )
    return forests.select(*_SPACE, inline(arrays_zip("link.point", "link.core")))


def _spanning_forest(
    left: np.ndarray, right: np.ndarray, bits: bytes, cores: np.ndarray
) -> tuple[np.ndarray, ...]:
    points = np.union1d(left, right)
    adjacency = np.unpackbits(
        np.frombuffer(bits, np.uint8), count=len(left) * len(right)
    ).reshape(len(left), -1)
    endpoints = [
        np.searchsorted(points, side).astype(np.int32)[indices]
        for side, indices in zip((left, right), adjacency.nonzero())
    ]
    sources = np.concatenate(endpoints)
    targets = np.concatenate(endpoints[::-1])
    is_core = np.isin(points, cores)
    sources = sources[is_core[targets]]
    targets = targets[is_core[targets]]
    core_sources = sources[is_core[sources]]
    core_targets = targets[is_core[sources]]
    labels = np.arange(len(points), dtype=np.int32)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        np.minimum.at(labels, core_sources, previous_labels[core_targets])
        labels = labels[labels]
    sources, roots = np.divmod(
        np.unique(sources * len(points) + labels[targets]), len(points)
    )
    return points[sources], points[roots]
