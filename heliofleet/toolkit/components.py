"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from heliofleet.toolkit.joins import lookup_join
from heliofleet.workspace import materialize


def connected_components(
    edges: DataFrame, keys: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the minimum node of its component.

    Each distinct value of ``keys`` is a separate graph. The number of iterations is logarithmic in the component
    size, and each iteration is materialized to shared storage to truncate the lineage.
    """
    directed_edges = edges.select(
        *keys,
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("root")
    )
    directed_edges = directed_edges.filter(col("node") != col("root")).distinct()
    while not _has_converged(directed_edges, keys):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges, keys), keys), "components"
        )
    return directed_edges


def _find_min_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if that is smaller."""
    min_neighbours = _find_min_neighbours(edges, keys).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours, [*keys, "root"], spread="node")
    return joined_df.select(*keys, "node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges,
        _find_min_neighbours(edges, keys),
        [*keys, "node"],
        "inner",
        spread="root",
    )
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined_df.select(
        *keys, node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every component is a star: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.select(
        *keys, posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n_links")
    )
    return degrees.filter((col("has_root") == 1) & (col("n_links") > 1)).isEmpty()
