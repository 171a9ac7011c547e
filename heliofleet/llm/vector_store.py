"""Block-indexed storage for integer vectors, with exact top-k search that prunes irrelevant blocks.

Vectors are mapped onto a sphere and assigned to the cell of their nearest pivot, so a cell's pivot and covering radius
bound all its scores. Large cells are hash-partitioned into blocks, each with its own index. A query first probes the
cell with the highest-scoring pivot, then uses the k-th best score to prune cells whose upper bound is below it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    forall,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from heliofleet.llm.arrays import (
    BatchIterator,
    lengths_to_offsets,
    pack_binary,
    share,
    unpack_binary,
)
from heliofleet.llm.scores import (
    LARGEST,
    SMALLEST,
    TopKAccumulator,
    SphereTransform,
    VectorBatch,
    overlaps_any_window,
)
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import materialize

MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "window", "vec_id", "score"], pa.int64())
)
# Pivots are chosen from a sample. Only the pivots, the sample and one row per cell are collected or broadcast.
MAX_CELLS = 2048
SAMPLE_PER_CELL = 16
SAMPLE_NUMBERS = 1 << 21
QUERIES_PER_TASK, ROWS_PER_STEP = 16_384, 512


class VectorSpace(NamedTuple):
    """The dimension (``width``), maximum absolute component (``largest``) and sphere transform of the stored vectors."""

    width: int
    largest: float
    sphere: SphereTransform

    @property
    def stored_type(self) -> np.dtype:
        """The smallest integer dtype that can represent every component."""
        return np.min_scalar_type(max(-int(self.largest) - 1, SMALLEST))

    def exact(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cast both matrices to float64 if their dot products are guaranteed exact, otherwise to Python integers."""
        dtype = (
            float
            if np.abs(queries.astype(float)).max() * self.largest * self.width < 2**53
            else object
        )
        return queries.astype(dtype), candidates.astype(dtype)


class CellIndex(NamedTuple):
    """The pivot, covering radius (measured after the sphere transform) and block count of each cell."""

    pivots: np.ndarray
    radii: np.ndarray
    n_blocks: np.ndarray


@dataclass(frozen=True)
class VectorStore:
    """Materialized ``blocks`` of vectors, where each row also holds one entry of its block's index.

    ``index_type`` is a named tuple of arrays with one entry per vector. It must provide a ``COLUMNS`` schema, a
    ``build`` method that indexes a matrix, and a ``search`` method that handles a batch of queries.
    """

    blocks: DataFrame
    space: VectorSpace
    cells: CellIndex
    index_type: type

    @classmethod
    def build(
        cls, vectors: DataFrame, index_type: type, block_rows: int = 16_384
    ) -> "VectorStore":
        """Index the output of ``clean_vectors`` in blocks of up to roughly ``block_rows`` rows.

        The input should already be materialized.
        """
        n_rows, space = _compute_vector_space(vectors)
        pivots = _choose_pivots(
            vectors, n_rows, min(n_rows // block_rows + 1, MAX_CELLS), space
        )
        broadcast_pivots = share(vectors.sparkSession, space.sphere.lift(pivots))

        def assign_cells(batches: BatchIterator) -> BatchIterator:
            for batch in _slice_batches(batches):
                matrix = _to_padded_matrix(batch["vector"], space.width)
                points = space.sphere.lift(matrix)
                cell = (points @ broadcast_pivots.value.T).argmax(axis=1)
                distance = np.linalg.norm(points - broadcast_pivots.value[cell], axis=1)
                columns = [
                    *batch.columns[:2],
                    pack_binary(matrix.astype(space.stored_type)),
                    cell,
                    distance,
                ]
                yield pa.record_batch(
                    columns, [*batch.schema.names, "cell", "distance"]
                )

        def build_block_index(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            for name, values in (
                index_type.build(_unpack_vectors(table, space), space.sphere)
                ._asdict()
                .items()
            ):
                table = table.append_column(
                    name, pack_binary(values) if values.ndim > 1 else pa.array(values)
                )
            return table

        schema = "vec_id long, label long, vector binary, cell long"
        assigned = vectors.select("vec_id", "label", "vector").mapInArrow(
            assign_cells, f"{schema}, distance double"
        )
        assigned = materialize(assigned, "cells")
        cells = CellIndex(
            pivots, np.zeros(len(pivots)), np.zeros(len(pivots), np.int64)
        )
        for cell, size, radius in (
            assigned.groupBy("cell").agg(count("*"), F.max("distance")).collect()
        ):
            cells.radii[cell], cells.n_blocks[cell] = radius, -(-size // block_rows)
        block = pmod(xxhash64("vec_id"), _lookup_by_cell(cells.n_blocks))
        grouped = (
            assigned.withColumn("block", block)
            .drop("distance")
            .groupBy("cell", "block")
        )
        blocks = grouped.applyInArrow(
            build_block_index, f"{schema}, block long, {index_type.COLUMNS}"
        )
        return cls(materialize(blocks, "vector-blocks"), space, cells, index_type)

    def search(
        self,
        queries: DataFrame,
        k: int,
        match_filter: Callable[[VectorBatch, VectorBatch], np.ndarray],
    ) -> DataFrame:
        """Return the top ``k`` matches that pass ``match_filter`` for each score window of each query.

        ``queries`` has the columns of ``clean_vectors`` plus ``windows``, an array of inclusive ``low`` and ``high``
        score bounds. The result has columns ``query_id, window, rank, vec_id, score``. Windows are numbered from 0,
        and ties are broken by ascending ``vec_id``.
        """
        routed = self._route(
            queries.withColumn("cells", lit([]).cast("array<long>")), best_only=True
        )
        matches = materialize(
            _rank_top_k(self._visit(routed, k, match_filter), k), "first-matches"
        )
        if np.count_nonzero(self.cells.n_blocks) <= 1:
            return matches
        kth_best = map_from_entries(collect_list(struct("window", "score"))).alias(
            "kth_best"
        )
        thresholds = (
            matches.filter(col("rank") == k)
            .groupBy(col("query_id").alias("vec_id"))
            .agg(kth_best)
        )
        windows_sql = "transform(windows, (w, at) -> struct(greatest(w.low, kth_best[at]) AS low, w.high AS high))"
        rerouted = self._route(
            sort_merge_join(routed, thresholds, ["vec_id"], "left").withColumn(
                "windows", expr(windows_sql)
            ),
            False,
        )
        return _rank_top_k(
            self._visit(rerouted, k, match_filter).unionByName(matches.drop("rank")), k
        )

    def _route(self, queries: DataFrame, best_only: bool) -> DataFrame:
        """Replace each query's already probed ``cells`` with the other cells whose bounds overlap one of its windows."""
        space = self.space
        broadcast_cells = share(queries.sparkSession, self.cells)

        def route_batches(batches: BatchIterator) -> BatchIterator:
            pivots, radii, n_blocks = broadcast_cells.value
            for batch in _slice_batches(batches):
                matrix = _to_padded_matrix(batch["vector"], space.width)
                probe_mask = overlaps_any_window(
                    *space.sphere.bounds(matrix, pivots, radii),
                    *_get_window_bounds(batch),
                ) & (n_blocks > 0)
                probe_mask[
                    pc.list_parent_indices(batch["cells"]).to_numpy(),
                    batch["cells"].flatten().to_numpy(),
                ] = False
                if best_only:
                    best_cell = np.where(
                        probe_mask, matrix.astype(float) @ pivots.T, -np.inf
                    ).argmax(axis=1)
                    probe_mask &= np.arange(len(pivots)) == best_cell[:, None]
                cells = pa.ListArray.from_arrays(
                    lengths_to_offsets(probe_mask.sum(axis=1)),
                    np.nonzero(probe_mask)[1],
                )
                yield batch.drop_columns("cells").append_column("cells", cells)

        projected = queries.select("vec_id", "label", "vector", "windows", "cells")
        return materialize(
            projected.mapInArrow(route_batches, projected.schema.toNullable()), "routes"
        )

    def _visit(self, routed: DataFrame, k: int, match_filter: Callable) -> DataFrame:
        """Search the blocks of each query's cells. Hot cells are salted and replicated across several tasks."""
        space = self.space
        index_type = self.index_type
        n_salts = np.zeros_like(self.cells.n_blocks)

        def search_block(query_table: pa.Table, block: pa.Table) -> pa.Table:
            if not (query_table.num_rows and block.num_rows):
                return MATCH_SCHEMA.empty_table()
            block, results = block.sort_by("vec_id"), []
            index = index_type(
                *[_unpack_index_matrix(block[name]) for name in index_type._fields]
            )
            matrix, candidates = space.exact(
                _to_padded_matrix(query_table["vector"], space.width),
                _unpack_vectors(block, space),
            )
            for start in range(0, query_table.num_rows, ROWS_PER_STEP):
                batch = query_table.slice(start, ROWS_PER_STEP)
                top_k = TopKAccumulator(
                    _to_vector_batch(batch, matrix[start : start + ROWS_PER_STEP]),
                    *_get_window_bounds(batch),
                    k,
                    match_filter,
                )
                index.search(_to_vector_batch(block, candidates), space.sphere, top_k)
                query_idx, *match_columns = top_k.settle()
                results.append(
                    pa.record_batch(
                        [top_k.queries.ids[query_idx], *match_columns], MATCH_SCHEMA
                    )
                )
            return pa.Table.from_batches(results)

        probes = routed.withColumn("cell", explode("cells")).drop("cells")
        for cell, n_probes in probes.groupBy("cell").count().collect():
            n_salts[cell] = -(-n_probes // QUERIES_PER_TASK)
        queries = probes.withColumn(
            "share", pmod(xxhash64("vec_id"), _lookup_by_cell(n_salts))
        )
        queries = queries.withColumn(
            "block", explode(sequence(lit(0), _lookup_by_cell(self.cells.n_blocks) - 1))
        )
        blocks = self.blocks.filter(col("cell").isin(np.flatnonzero(n_salts).tolist()))
        blocks = blocks.withColumn(
            "share", explode(sequence(lit(0), _lookup_by_cell(n_salts) - 1))
        )
        cogrouped = queries.groupBy("cell", "block", "share").cogroup(
            blocks.groupBy("cell", "block", "share")
        )
        return cogrouped.applyInArrow(
            search_block, ", ".join(f"`{name}` long" for name in MATCH_SCHEMA.names)
        )


def clean_vectors(df: DataFrame) -> DataFrame:
    """Drop ``vec_id, label, vector`` rows containing nulls and deduplicate by id, keeping the minimum ``(label, vector)``."""
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        "vector::array<bigint> AS vector",
    )
    non_null = typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    return (
        non_null.groupBy("vec_id")
        .agg(F.min(struct("label", "vector")).alias("least"))
        .select("vec_id", "least.*")
    )


def with_unbounded_window(queries: DataFrame) -> DataFrame:
    """Add a ``windows`` column with a single window covering the full score range."""
    window = struct(lit(SMALLEST).alias("low"), lit(LARGEST).alias("high"))
    return queries.withColumn("windows", array(window))


def _compute_vector_space(vectors: DataFrame) -> tuple[int, VectorSpace]:
    metrics = {
        "n_rows": "count(*)",
        "width": "max(size(vector))",
        "largest": "max(greatest(double(array_max(vector)), -double(array_min(vector))))",
        "radius": "max(sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)))",
    }
    observation = Observation()
    observed = vectors.observe(
        observation,
        *[expr(f"coalesce({sql}, 0) AS {name}") for name, sql in metrics.items()],
    )
    observed.write.save(format="noop", mode="overwrite")
    n_rows, width, max_abs, radius = (observation.get[name] for name in metrics)
    return n_rows, VectorSpace(max(width, 1), max_abs, SphereTransform(radius))


def _choose_pivots(
    vectors: DataFrame, n_rows: int, n_cells: int, space: VectorSpace
) -> np.ndarray:
    """Select up to ``n_cells`` pivots from a sample by farthest-first traversal (greedy k-center)."""
    sample_size = max(min(SAMPLE_PER_CELL * n_cells, SAMPLE_NUMBERS // space.width), 1)
    sampled = vectors.filter(
        pmod(xxhash64("vec_id", "label"), lit(max(n_rows, 1))) < sample_size
    )
    sample_vectors = [row.vector for row in sorted(sampled.take(2 * sample_size))] or [
        []
    ]
    matrix = _to_padded_matrix(
        pa.array(sample_vectors, pa.list_(pa.int64())), space.width
    )
    points = space.sphere.lift(matrix)
    pivot_indices = [0]
    max_similarity = points @ points[0]
    while len(pivot_indices) < min(n_cells, len(points)):
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[pivot_indices[-1]])
    return matrix[pivot_indices]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id", "window").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", "window", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _lookup_by_cell(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[int(cell)]")


def _slice_batches(batches: BatchIterator) -> BatchIterator:
    return (
        batch.slice(start, ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_STEP)
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Truncating a query is safe: the excess would be multiplied by zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _get_window_bounds(batch: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Return the lower and upper bounds of each row's windows, padded with empty windows."""
    lengths = pc.list_value_length(batch["windows"]).to_numpy()
    bounds = [
        np.full((len(batch), max(lengths.max(), 1)), fill_value)
        for fill_value in (LARGEST, SMALLEST)
    ]
    for matrix, name in zip(bounds, ("low", "high")):
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.struct_field(
            pc.list_flatten(batch["windows"]), name
        )
    return bounds


def _unpack_vectors(table: pa.Table, space: VectorSpace) -> np.ndarray:
    return unpack_binary(table["vector"], space.stored_type)[0].reshape(-1, space.width)


def _unpack_index_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an index column to NumPy, decoding a binary column as a matrix of int32 row indices."""
    return (
        unpack_binary(column, np.int32)[0].reshape(len(column), -1)
        if column.type == pa.binary()
        else column.to_numpy()
    )


def _to_vector_batch(table: pa.Table, matrix: np.ndarray) -> VectorBatch:
    return VectorBatch(table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix)
