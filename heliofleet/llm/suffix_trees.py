"""Find repeated word windows using a partitioned suffix tree (Mansour et al., 2011).

Each suffix is partitioned by its shortest non-skewed prefix, so a common word's suffixes are split by the words that
follow while a rare word's stay together. Prefixes are assigned to groups that fit in a task's memory. Each group
builds its subtree top-down from the raw text, so hash collisions cannot merge different suffixes. A node at least one
window deep marks a repeat, and every leaf below it except the earliest is a duplicate. Deeper branches do not affect
the result, so suffixes are truncated to one window.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct

from heliofleet.llm.arrays import (
    BatchIterator,
    lengths_to_offsets,
    splitmix64,
    pack_binary,
    share,
    unpack_binary,
)
from heliofleet.llm.passages import (
    CHUNK_BYTES,
    HASH_MULTIPLIER,
    LOCATION_KEYS,
    LOCATION_SCHEMA,
    window_starts,
)
from heliofleet.llm.words import Words, iter_chunks, hash_strings
from heliofleet.toolkit.joins import sort_merge_join
from heliofleet.workspace import materialize

# Skew limit: the maximum fraction of a group's bytes that an unsplit prefix may hold.
CROWDED_SHARE = 1 / 4
# Sampling units per skew limit. A prefix at the limit is missed with a probability below one in a billion.
UNITS = 128
# Bounds the plan size. Above this many skewed prefixes, the shortest lengths are unlisted and assumed to be skewed.
MAX_CROWDED = 1 << 20
STEP_BYTES = 24 << 20
RANGE_BYTES = 2 << 20
# Packets shrink as the number of groups grows. Below this size, compression is left to the shuffle codec.
SQUEEZED_BYTES = 1 << 10
PACKET = "part long, numbers struct<size: int, data: binary>, text struct<size: int, data: binary>"


class SuffixBatch(NamedTuple):
    """Suffixes of ``text``, with their ``first`` word indices, byte ranges and locations.

    ``places`` has one row per column in ``LOCATION_KEYS``.
    """

    text: bytes
    word_hashes: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    places: np.ndarray

    def extended(
        self, hashes: np.ndarray, indices: np.ndarray, length: int
    ) -> np.ndarray:
        """Extend the prefix hashes of the selected suffixes from ``length - 1`` to ``length`` words."""
        return (
            hashes * HASH_MULTIPLIER
            + self.word_hashes[self.first[indices] + length - 1]
        )

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        """Return the text of the selected suffixes as bytes."""
        return [
            self.text[begin:end]
            for begin, end in zip(
                self.begins[indices].tolist(), self.ends[indices].tolist()
            )
        ]


class PrefixPlan(NamedTuple):
    """Partitioning plan: prefixes of ``shortest`` to ``longest`` words, extended while their hash is in ``crowded``."""

    n_groups: int
    shortest: int
    longest: int
    crowded: np.ndarray

    def groups(self, suffixes: SuffixBatch, window: int) -> np.ndarray:
        """Return the group ID of each suffix's prefix, or -1 if its entire window is skewed."""
        hashes = np.zeros(len(suffixes.first), np.uint64)
        active = np.arange(len(suffixes.first))
        for length in range(1, min(self.longest, window) + 1):
            hashes[active] = prefix_hashes = suffixes.extended(
                hashes[active], active, length
            )
            if length >= self.shortest:
                active = active[
                    np.searchsorted(self.crowded, prefix_hashes)
                    < np.searchsorted(self.crowded, prefix_hashes, "right")
                ]
        group_ids = (splitmix64(hashes) % self.n_groups).astype(np.int64)
        group_ids[active] = -1
        return group_ids


def later_windows(
    passages: DataFrame, window: int, group_bytes: int, wave_bytes: int
) -> DataFrame:
    """Return the ``LOCATION_KEYS`` and ``n_windows`` of each run of windows that also occur earlier.

    ``passages`` is the materialized output of ``find_candidate_passages``. A row with ``is_first`` set excludes one
    window from such a run, because it is the first occurrence of a highly frequent window. The suffixes contain each
    word ``window`` times, so groups are processed in sequential waves of about ``wave_bytes``.
    """
    distinct = materialize(_deduplicate_passages(passages), "distinct-passages")
    duplicates = sort_merge_join(
        passages.drop("text"),
        distinct.select(LOCATION_KEYS),
        LOCATION_KEYS,
        "left_anti",
    )
    bytes_per_word = octet_length("text") / (col("n_windows") + window - 1)
    n_bytes = int(
        distinct.agg(F.sum(bytes_per_word * window * col("n_windows"))).first()[0] or 0
    )
    plan = plan_prefixes(distinct, window, n_bytes, group_bytes)
    broadcast_plan = share(passages.sparkSession, plan)
    results = [duplicates]
    n_waves = min(n_bytes // wave_bytes + 1, plan.n_groups)
    for wave in range(n_waves):
        build_packets = partial(
            _build_suffix_packets,
            plan=broadcast_plan,
            window=window,
            wave=wave,
            n_waves=n_waves,
        )
        packets = distinct.mapInArrow(build_packets, PACKET)
        repeats = packets.groupBy("part").applyInArrow(
            _search_subtree, f"{LOCATION_SCHEMA}, n_windows long"
        )
        results.append(materialize(repeats, "repeats"))
    runs = reduce(DataFrame.union, results).withColumn("is_first", lit(False))
    if plan.longest <= window:
        return runs
    # A skewed prefix that spans a full window is itself a repeat node, with too many leaves for a single task.
    leaves = distinct.mapInArrow(
        partial(_extract_skewed_windows, plan=broadcast_plan, window=window),
        passages.schema,
    )
    leaves = materialize(leaves, "crowded-windows")
    skewed = leaves.filter("text IS NULL").union(
        _deduplicate_passages(leaves.dropna(subset="text"))
    )
    return runs.union(
        skewed.select(*LOCATION_KEYS, "n_windows", col("text").isNotNull())
    )


def plan_prefixes(
    passages: DataFrame, window: int, n_bytes: int, group_bytes: int
) -> PrefixPlan:
    """Detect skewed prefixes of all lengths in a single pass over suffixes totaling ``n_bytes``.

    Each suffix's size is rounded up or down to whole units based on a hash of its location. Most round to zero, so
    only a small sample of prefixes is shuffled at any scale. A prefix is considered skewed above half the limit. The
    plan affects only how balanced the groups are, never the results.
    """
    compute_weights = partial(
        _compute_prefix_weights,
        window=window,
        unit=math.ceil(CROWDED_SHARE * group_bytes / UNITS),
    )
    weights = passages.mapInArrow(
        compute_weights, "length long, hash long, units long"
    ).groupBy("length", "hash")
    skewed = materialize(
        weights.agg(F.sum("units").alias("total")).filter(col("total") > UNITS / 2),
        "prefixes",
    )
    counts, min_length = dict(skewed.groupBy("length").count().collect()), 1
    while (
        sum(count for length, count in counts.items() if length >= min_length)
        > MAX_CROWDED
    ):
        min_length += 1
    hashes = (
        skewed.filter(col("length") >= min_length)
        .select("hash")
        .toArrow()["hash"]
        .to_numpy()
        .view(np.uint64)
    )
    return PrefixPlan(
        n_bytes // group_bytes + 1,
        min_length,
        max(counts, default=0) + 1,
        np.sort(hashes),
    )


def find_terminal_inner_nodes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a trie of prefix-free strings and return the inner node in which each string ends, or -1.

    Each iteration reads further into the strings that still share a node, taking more bytes as fewer strings remain.
    A node branches where its strings differ; a branch with a single string is a leaf and is not read again.
    """
    lengths = np.diff(offsets)
    terminal_nodes = np.full(len(offsets) - 1, -1)
    data = np.append(data, np.zeros(lengths.max(), np.uint8))
    leaves = np.arange(len(lengths))
    nodes = np.zeros(len(lengths), np.int64)
    n_nodes = 1
    depth = 0
    while len(leaves):
        remaining = lengths[leaves] - depth
        width = min(max(RANGE_BYTES // len(leaves), 8), remaining.max())
        labels = sliding_window_view(data, width)[offsets[leaves] + depth]
        labels[np.arange(width) >= remaining[:, None]] = 0
        labels = labels.view(f"S{width}").ravel()
        same_node = nodes[1:] == nodes[:-1]
        branching = np.flatnonzero(
            np.isin(nodes, nodes[1:][same_node & (labels[1:] != labels[:-1])])
        )
        order = branching[np.lexsort((labels[branching], nodes[branching]))]
        leaves[branching], labels[branching], remaining[branching] = (
            leaves[order],
            labels[order],
            remaining[order],
        )

        branches = np.cumsum(np.append(False, ~same_node | (labels[1:] != labels[:-1])))
        is_inner = np.bincount(branches)[branches] > 1
        is_done = remaining <= width
        nodes = n_nodes + branches
        terminal_nodes[leaves[is_inner & is_done]] = nodes[is_inner & is_done]
        leaves, nodes, n_nodes, depth = (
            leaves[is_inner & ~is_done],
            nodes[is_inner & ~is_done],
            nodes[-1] + 1,
            depth + width,
        )
    return terminal_nodes


def _search_subtree(packets: pa.Table) -> pa.Table:
    *locations, lengths = (
        _decompress_values(packets["numbers"], np.int64)
        .reshape(-1, len(LOCATION_KEYS) + 1)
        .T
    )
    duplicates = _find_duplicate_leaves(
        _decompress_values(packets["text"], np.uint8),
        lengths_to_offsets(lengths),
        locations,
    )
    return pa.table(
        [*(key[duplicates] for key in locations), np.ones_like(duplicates)],
        [*LOCATION_KEYS, "n_windows"],
    )


def _find_duplicate_leaves(
    data: np.ndarray, offsets: np.ndarray, locations: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the indices of the leaves under each terminal inner node, excluding the earliest per node."""
    nodes = find_terminal_inner_nodes(data, offsets)
    repeated = np.flatnonzero(nodes >= 0)
    repeated = repeated[
        np.lexsort([key[repeated] for key in (*reversed(locations), nodes)])
    ]
    return repeated[1:][np.diff(nodes[repeated]) == 0]


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the earliest passage for each text. Partial aggregation collapses duplicates before the shuffle."""
    return (
        passages.groupBy("text")
        .agg(F.min(struct(*LOCATION_KEYS, "n_windows")).alias("first"))
        .select("first.*", "text")
    )


def _iter_suffixes(batches: BatchIterator, window: int) -> Iterator[SuffixBatch]:
    """Yield all suffixes of the passages, in batches of about ``STEP_BYTES`` of expanded text."""
    for chunk in iter_chunks(batches, max_bytes=CHUNK_BYTES):
        words = Words.split(chunk["text"])
        text = unpack_binary(chunk["text"], np.uint8)[0].tobytes()
        hashes = hash_strings(words.vocabulary).take(words.codes)
        first_words = window_starts(words.offsets, window)
        begins = words.starts[first_words]
        ends = words.ends[first_words + window - 1] + 1
        passage_indices = np.searchsorted(words.offsets, first_words, "right") - 1
        locations = np.stack(
            [chunk[name].to_numpy()[passage_indices] for name in LOCATION_KEYS]
        )
        locations[-1] += first_words - words.offsets[passage_indices]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(ends - begins) // STEP_BYTES)) + 1
        )
        for span in map(slice, [0, *split_points], [*split_points, None]):
            yield SuffixBatch(
                text,
                hashes,
                first_words[span],
                begins[span],
                ends[span],
                locations[:, span],
            )


def _compute_prefix_weights(
    batches: BatchIterator, window: int, unit: int
) -> BatchIterator:
    for suffixes in _iter_suffixes(batches, window):
        jitter = (
            splitmix64(suffixes.places.sum(axis=0).view(np.uint64)) % unit
        ).astype(np.int64)
        units = (suffixes.ends - suffixes.begins + jitter) // unit
        sampled = np.flatnonzero(units)
        hashes = np.zeros((window + 1, len(sampled)), np.uint64)
        for length in range(1, window + 1):
            hashes[length] = suffixes.extended(hashes[length - 1], sampled, length)
        lengths = np.repeat(np.arange(1, window + 1), len(sampled))
        units = np.tile(units[sampled], window)
        yield pa.record_batch(
            {
                "length": lengths,
                "hash": hashes[1:].ravel().view(np.int64),
                "units": units,
            }
        )


def _build_suffix_packets(
    batches: BatchIterator, plan: Broadcast, window: int, wave: int, n_waves: int
) -> BatchIterator:
    """Yield one ``PACKET`` row per suffix batch and group in the wave, with each suffix's location, length and text."""
    for suffixes in _iter_suffixes(batches, window):
        group_ids = plan.value.groups(suffixes, window)
        if not len(
            selected := np.flatnonzero((group_ids >= 0) & (group_ids % n_waves == wave))
        ):
            continue
        selected = selected[np.argsort(group_ids[selected], kind="stable")]
        partition_ids, group_starts = np.unique(group_ids[selected], return_index=True)
        offsets = np.append(group_starts, len(selected))
        lengths = suffixes.ends[selected] - suffixes.begins[selected]
        metadata = pack_binary(
            np.column_stack([*suffixes.places[:, selected], lengths]),
            offsets * (len(LOCATION_KEYS) + 1),
        )
        text = pack_binary(
            np.frombuffer(b"".join(suffixes.spelled(selected)), np.uint8),
            lengths_to_offsets(lengths)[offsets],
        )
        yield pa.record_batch(
            {
                "part": partition_ids,
                "numbers": _compress_values(metadata),
                "text": _compress_values(text),
            }
        )


def _compress_values(values: pa.Array) -> pa.Array:
    sizes = pc.binary_length(values)
    is_large = pc.greater_equal(sizes, SQUEEZED_BYTES)
    compressed = [
        pa.compress(value.as_buffer(), "zstd", asbytes=True)
        for value in values.filter(is_large)
    ]
    data = pc.replace_with_mask(values, is_large, pa.array(compressed, values.type))
    return pa.StructArray.from_arrays([sizes, data], ["size", "data"])


def _decompress_values(compressed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    sizes, values = compressed.combine_chunks().flatten()
    is_large = pc.greater_equal(sizes, SQUEEZED_BYTES)
    pairs = zip(values.filter(is_large), sizes.filter(is_large).to_pylist())
    decompressed = pa.array(
        (
            pa.decompress(value.as_buffer(), size, "zstd", asbytes=True)
            for value, size in pairs
        ),
        values.type,
    )
    return unpack_binary(pc.replace_with_mask(values, is_large, decompressed), dtype)[0]


def _extract_skewed_windows(
    batches: BatchIterator, plan: Broadcast, window: int
) -> BatchIterator:
    """Per suffix batch, yield runs of skewed windows with null text, then each one's first occurrence with its text."""
    for suffixes in _iter_suffixes(batches, window):
        if not len(skewed := np.flatnonzero(plan.value.groups(suffixes, window) < 0)):
            continue
        locations = suffixes.places[:, skewed]
        texts = pa.array(suffixes.spelled(skewed), pa.string())
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(locations).T != (0, 0, 1)).any(axis=1))
        )
        earliest = np.delete(
            np.arange(len(skewed)),
            _find_duplicate_leaves(*unpack_binary(texts, np.uint8), locations),
        )
        runs = [
            *locations[:, run_starts],
            np.diff(run_starts, append=len(skewed)),
            pa.nulls(len(run_starts), pa.string()),
        ]
        for columns in (
            runs,
            [*locations[:, earliest], np.ones_like(earliest), texts.take(earliest)],
        ):
            yield pa.record_batch(columns, [*LOCATION_KEYS, "n_windows", "text"])
