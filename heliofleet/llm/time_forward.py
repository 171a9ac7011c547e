"""Evaluate forests of Merkle trees using time-forward processing (Chiang et al., 1995).

A node's sort key is its tree, the last leaf index it could cover and its level, so children sort before their parent.
Nodes are visited in key order, and each passes its digest up by pushing it onto a priority queue under its parent's
key. A second sweep in reverse order passes each child the path from its parent to the root. Neither sweep needs
random access to nodes.

The priority queue is external: most of it is on disk, sorted by Spark, and a task holds only the in-flight messages
along one path of one tree. Trees are split into bands of levels, and bands into subtrees that are processed in
parallel. Messages that cross a band boundary are staged in a materialized table.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, col, desc, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliofleet.llm.arrays import BatchIterator
from heliofleet.schemas import conform_to_schema
from heliofleet.workspace import materialize

NODE_SCHEMA = "tree string, reach long, level int, n_leaves long, leaf_id long, digest string, children array<string>"
PATH_SCHEMA = "tree string, reach long, level int, leaf_id long, digest string, top string, path string, note string"
# Each path step concatenates a node's child digests, with this placeholder replacing the child on the path.
PATH_PLACEHOLDER = "*"
ROWS_PER_BATCH = 4096


class Node(NamedTuple):
    """A ``NODE_SCHEMA`` row, sorted by its first three fields. ``children`` is ``None`` at a band's lowest level."""

    tree: str
    reach: int
    level: int
    n_leaves: int
    leaf_id: int | None
    digest: str
    children: list[str] | None


@dataclass(frozen=True)
class Forest:
    """Materialized Merkle trees, with one DataFrame of nodes per band of ``band_levels`` levels, ordered bottom-up."""

    bands: list[DataFrame]
    fan_out: int
    band_levels: int

    @classmethod
    def grow(cls, leaves: DataFrame, fan_out: int, band_levels: int) -> "Forest":
        """Build the trees from ``tree, reach, n_leaves, leaf_id, digest``, where ``reach`` is the per-tree leaf index."""
        forest = cls([], fan_out, band_levels)
        pending = conform_to_schema(leaves.withColumn("level", lit(0)), NODE_SCHEMA)
        while not forest.bands or not pending.isEmpty():
            ceiling = (len(forest.bands) + 1) * band_levels
            sweep = partial(sweep_forward, fan_out=fan_out, ceiling=ceiling)
            forest.bands.append(
                materialize(
                    forest._swept(pending, ceiling, asc, sweep, NODE_SCHEMA), "nodes"
                )
            )
            pending = conform_to_schema(
                forest.bands[-1].where(
                    (col("level") == ceiling) & ~_is_tree_root(fan_out)
                ),
                NODE_SCHEMA,
            )
        return forest

    def tops(self) -> DataFrame:
        """Return ``tree, reach, level, n_leaves, digest`` for the root of each tree."""
        nodes = reduce(DataFrame.union, self.bands)
        return nodes.where(_is_tree_root(self.fan_out)).select(
            "tree", "reach", "level", "n_leaves", "digest"
        )

    def leaves(self) -> DataFrame:
        """Return ``tree, reach, leaf_id, digest`` for every leaf."""
        return (
            self.bands[0]
            .where("level = 0")
            .select("tree", "reach", "leaf_id", "digest")
        )

    def paths(self, roots: DataFrame, notes: DataFrame | None = None) -> DataFrame:
        """Return a ``PATH_SCHEMA`` row per leaf by sweeping down from ``roots``, each carrying the ``path`` above it.

        Every path step ends with a space. ``notes`` (``tree, reach, note``) are routed to their leaves through the
        queue, which avoids a join with the paths, by far the largest rows here.
        """
        root_messages = pending = conform_to_schema(
            roots.withColumn("top", col("digest")), PATH_SCHEMA
        )
        for band_index, nodes in reversed(list(enumerate(self.bands))):
            floor = band_index * self.band_levels
            ceiling = (band_index + 1) * self.band_levels
            band_roots = root_messages.where(
                col("level").between(floor + (band_index > 0), ceiling)
            )
            messages = (
                band_roots
                if pending is root_messages
                else band_roots.union(materialize(pending, "paths"))
            )
            if notes is not None and not band_index:
                messages = messages.union(
                    conform_to_schema(notes.withColumn("level", lit(0)), PATH_SCHEMA)
                )
            queue = nodes.unionByName(
                messages.drop("leaf_id", "digest"), allowMissingColumns=True
            )
            pending = self._swept(
                queue,
                ceiling,
                desc,
                partial(sweep_back, fan_out=self.fan_out),
                PATH_SCHEMA,
            )
        return pending

    def _swept(
        self,
        queue: DataFrame,
        ceiling: int,
        direction: Callable,
        sweep: Callable,
        schema: str,
    ) -> DataFrame:
        """Repartition by the subtrees below level ``ceiling`` and apply ``sweep`` to each partition in key order."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def sweep_partition(batches: BatchIterator) -> BatchIterator:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for output_rows in batched(sweep(rows), ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*output_rows)), arrow_schema)

        partitioned = queue.repartition(
            "tree", expr(f"reach DIV {self.fan_out**ceiling}")
        )
        sort_keys = [direction(name) for name in Node._fields[:3]]
        return partitioned.sortWithinPartitions(
            *sort_keys, asc_nulls_first("digest")
        ).mapInArrow(sweep_partition, schema)


def sweep_forward(rows: Iterable[tuple], fan_out: int, ceiling: int) -> Iterator[Node]:
    """Yield each input node, followed by any ancestors it completes, up to level ``ceiling``."""
    queue: list[tuple] = []
    for row in rows:
        yield (node := Node(*row[:-1], None))
        covers_last_leaf = node.reach + 1 >= node.n_leaves
        while node.level < ceiling and fan_out**node.level < node.n_leaves:
            span = fan_out ** (node.level + 1)
            parent_key = (node.reach // span * span + span - 1, node.level + 1)
            heapq.heappush(queue, (parent_key, node.reach, node.digest))
            if node.reach < parent_key[0] and not covers_last_leaf:
                break
            children = []
            while queue and queue[0][0] == parent_key:
                children.append(heapq.heappop(queue)[-1])
            digest = sha256("".join(children).encode()).hexdigest()
            yield (
                node := Node(
                    node.tree, *parent_key, node.n_leaves, None, digest, children
                )
            )


def sweep_back(rows: Iterable[tuple], fan_out: int) -> Iterator[tuple]:
    """Yield a ``PATH_SCHEMA`` row for each node at a band's lowest level.

    An input row without a digest is a message for the next node.
    """
    queue, pending_note = [], None
    for (
        tree,
        reach,
        level,
        _,
        leaf_id,
        digest,
        children,
        root_digest,
        path,
        note,
    ) in rows:
        if note is not None:
            pending_note = note
        elif digest is None:
            heapq.heappush(queue, (-reach, -level, root_digest, path))
        elif children is None:
            yield tree, reach, level, leaf_id, digest, *heapq.heappop(queue)[
                2:
            ], pending_note
            pending_note = None
        else:
            root_digest, path = heapq.heappop(queue)[2:]
            for child_index in range(len(children)):
                step = "".join(
                    [
                        *children[:child_index],
                        PATH_PLACEHOLDER,
                        *children[child_index + 1 :],
                    ]
                )
                child_reach = reach - (fan_out - 1 - child_index) * fan_out ** (
                    level - 1
                )
                heapq.heappush(
                    queue, (-child_reach, 1 - level, root_digest, f"{step} {path}")
                )


def _is_tree_root(fan_out: int) -> Column:
    return F.pow(lit(fan_out), "level") >= col("n_leaves")
