"""Cluster near-duplicate documents using HyperMinHash LSH, verifying every edge against the full shingle sets.

No step enumerates all pairs in a bucket, so a single cluster can safely make up a large part of the corpus:

1. Documents with identical shingle sets are deduplicated.
2. The most central member of each LSH bucket becomes its pivot, and the other members are compared only with it.
3. Most buckets now fall within one connected component and need no more work. In the rest, members outside the
   largest component are compared with all other members, in tiles of bounded size. Each tile emits only the edges
   that merge components.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from heliofleet.llm.arrays import (
    BatchIterator,
    pack_binary,
    sums,
    take_lists,
    unpack_binary,
)
from heliofleet.llm.hyperminhash import (
    compute_band_keys,
    choose_rows_per_band,
    estimate_jaccard,
    compute_shingle_sets,
    compute_sketches,
)
from heliofleet.llm.words import limit_arrow_batch_size, iter_chunks, text_or_empty
from heliofleet.toolkit.components import connected_components
from heliofleet.toolkit.joins import sort_merge_join, lookup_join, with_group_aggregates
from heliofleet.workspace import materialize_and_clean_up, materialize

SIGNATURE = "doc_id long, fingerprint binary, n_shingles long, bands array<long>"
FULL_SKETCH = f"{SIGNATURE}, registers binary, shingles array<long>"
# Skip exact verification if a pair's estimated similarity is this many standard errors below the threshold.
STANDARD_ERRORS = 6
# Fixed per-document overhead used when sizing tiles, measured in shingles.
SKETCH_WEIGHT = 128


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept, n_rows`` for every document in ``doc_id, text``.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``. A pair
    exactly at the threshold shares no LSH band with a probability of about ``miss_rate``. ``component_id`` is the
    lowest id in the connected component, and that document is marked ``kept``. Each task holds at most two tiles of
    about ``tile_shingles`` shingles each.

    Text that is null or has no words has no shingles and no links. Text shorter than one shingle counts as a single
    shingle, and long text is not truncated. The ``n_rows`` rows sharing a ``doc_id`` are treated as one document; if
    their texts differ, one is selected by hash. Rows with a null id are dropped, other columns are ignored, and
    empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie above 0 and at most at 1, and shingle_words must be at least 1"
        )
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    rows_per_band = choose_rows_per_band(threshold, miss_rate)

    def build_clusters() -> DataFrame:
        signatures = materialize(
            _build_signatures(texts, SIGNATURE, shingle_words, rows_per_band),
            "signatures",
        )
        canonicalized = _with_canonical_ids(signatures)
        stars = materialize(
            _build_candidate_stars(
                canonicalized.filter("doc_id = original AND n_shingles > 0")
            ),
            "stars",
        )
        candidates = lookup_join(
            texts,
            stars.select("doc_id").distinct(),
            ["doc_id"],
            "left_semi",
            spread=None,
        )
        sets = materialize(
            _build_signatures(candidates, FULL_SKETCH, shingle_words, rows_per_band),
            "sets",
        )
        roots = _find_connected_components(
            stars, sets, threshold, tile_shingles
        ).withColumnRenamed("node", "original")
        with_roots = lookup_join(canonicalized, roots, ["original"], spread="doc_id")
        clustered = with_roots.withColumn("component_id", coalesce("root", "original"))
        return clustered.selectExpr(
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
            "n_rows",
        )

    return materialize_and_clean_up(
        documents.sparkSession, build_clusters, "near-duplicates"
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per cluster, with its columns unchanged. Rows with a null ``doc_id`` or no words are retained.

    If several rows share an id, the one retained has the text that represented that id during clustering.
    """
    clusters = find_near_duplicates(documents, threshold, shingle_words)

    def filter_documents(condition: str, how: str) -> DataFrame:
        filtered = lookup_join(
            documents,
            clusters.filter(condition).select("doc_id"),
            ["doc_id"],
            how,
            spread=None,
        )
        return filtered.select(documents["*"])

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            _compute_fingerprints(*compute_shingle_sets(texts, shingle_words)),
            pa.binary(),
        )

    rank = struct(
        arrow_udf(fingerprint_texts, "binary")(text_or_empty()), to_json(struct("*"))
    ).alias("rank")
    duplicate_id_rows = filter_documents("kept AND n_rows > 1", "left_semi").select(
        "doc_id", rank, struct("*").alias("row")
    )
    deduplicated = (
        duplicate_id_rows.groupBy("doc_id")
        .agg(min_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return filter_documents("NOT kept OR n_rows > 1", "left_anti").union(deduplicated)


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]


def _build_signatures(
    texts: DataFrame, schema: str, shingle_words: int, rows_per_band: int
) -> DataFrame:
    """Return one signature row per ``doc_id``, with the columns in ``schema`` plus ``n_rows``."""
    column_names = [field.split()[0] for field in schema.split(", ")]

    def sketch_partition(batches: BatchIterator) -> BatchIterator:
        for chunk in iter_chunks(batches):
            shingles, offsets = compute_shingle_sets(chunk["text"], shingle_words)
            registers = compute_sketches(shingles, offsets)
            bands = compute_band_keys(registers, rows_per_band)
            columns = {
                "doc_id": chunk["doc_id"],
                "fingerprint": _compute_fingerprints(shingles, offsets),
                "n_shingles": np.diff(offsets),
                "bands": pa.ListArray.from_arrays(
                    np.arange(0, bands.size + 1, bands.shape[1]), bands.ravel()
                ),
                "registers": pack_binary(registers),
                "shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64)),
            }
            yield pa.record_batch({name: columns[name] for name in column_names})

    selected_signature = min_by(struct(*column_names[1:]), "fingerprint").alias(
        "chosen"
    )
    deduplicated = (
        texts.mapInArrow(sketch_partition, schema)
        .groupBy("doc_id")
        .agg(selected_signature, count("*").alias("n_rows"))
    )
    return deduplicated.select("doc_id", "chosen.*", "n_rows")


def _with_canonical_ids(signatures: DataFrame) -> DataFrame:
    """Add ``original``, the lowest id with an identical shingle set. Documents with no shingles keep their own id."""
    by_fingerprint = signatures.filter("n_shingles > 0").groupBy("fingerprint")
    canonical_ids = (
        by_fingerprint.agg(F.min("doc_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = lookup_join(
        signatures,
        materialize(canonical_ids, "originals"),
        ["fingerprint"],
        spread="doc_id",
    )
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _build_candidate_stars(signatures: DataFrame) -> DataFrame:
    """Return ``pivot, doc_id`` star graphs pairing each pivot with all members of its buckets, including itself.

    A document's centrality is the total size of its shared buckets, which favors the text the others are variants of.
    """
    members = signatures.select("doc_id", explode("bands").alias("key"))
    bucket_sizes = materialize(
        members.groupBy("key").count().filter("count > 1"), "bucket-sizes"
    )
    collisions = lookup_join(members, bucket_sizes, ["key"], "inner", spread="doc_id")
    collisions = materialize(
        with_group_aggregates(collisions, ["doc_id"], centrality=F.sum("count")).drop(
            "count"
        ),
        "buckets",
    )
    pivots = collisions.groupBy("key").agg(
        max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
    )
    return (
        lookup_join(collisions, pivots, ["key"], spread="doc_id")
        .select("pivot", "doc_id")
        .distinct()
    )


def _find_connected_components(
    stars: DataFrame, sets: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return the connected components of the graph of verified edges as ``node, root``."""
    members = lookup_join(
        stars, sets.select("doc_id", "n_shingles"), ["doc_id"], spread=None
    )
    with_pivot_probes = members.withColumns(
        {"component": col("doc_id"), "probes": col("doc_id") == col("pivot")}
    )
    roots = connected_components(
        _links(with_pivot_probes, sets, threshold, tile_shingles), [], "one", "other"
    )

    labelled = lookup_join(
        members.filter("doc_id != pivot"),
        roots.toDF("doc_id", "root"),
        ["doc_id"],
        spread=None,
    )
    labelled = labelled.select(
        "pivot", "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component")
    )
    unresolved = materialize(_filter_multi_component_stars(labelled), "unsettled")
    unresolved = lookup_join(
        unresolved,
        _find_unmatchable_members(unresolved, sets, threshold),
        ["doc_id"],
        "left_anti",
        spread=None,
    )
    extra_edges = _links(unresolved, sets, threshold, tile_shingles)
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(roots), [], "one", "other")
    )


def _filter_multi_component_stars(members: DataFrame) -> DataFrame:
    """Keep members of stars that span multiple components, flagging those outside the largest as ``probes``."""
    component_sizes = members.groupBy("pivot", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias(
        "largest"
    )
    multi_component_stars = (
        component_sizes.groupBy("pivot")
        .agg(largest_component, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = lookup_join(
        members, multi_component_stars, ["pivot"], "inner", spread="doc_id"
    )
    return joined.withColumn("probes", col("component") != col("largest")).drop(
        "largest"
    )


def _find_unmatchable_members(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the members with too many unique shingles to reach the threshold with any other member.

    This prunes, in linear time, the many distinct texts that collide in buckets only because they share a passage.
    """
    member_sets = lookup_join(
        sets, members.select("doc_id"), ["doc_id"], "left_semi", spread=None
    )
    shingles = member_sets.select(
        "doc_id", "n_shingles", explode("shingles").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*"), F.min("doc_id"), F.min("n_shingles")
    )
    unique_shingles = shingle_counts.toDF(
        "shingle", "uses", "doc_id", "n_shingles"
    ).filter("uses = 1")
    unique_counts = unique_shingles.groupBy("doc_id", "n_shingles").count()
    return unique_counts.filter(
        (col("n_shingles") - col("count")) / col("n_shingles") < threshold
    ).select("doc_id")


def _links(
    members: DataFrame, sets: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Compare each probe with every member of its star and return the ``one, other`` edges between components.

    Within a star, probes and non-probes are hash-partitioned into separate tiles, and each probe tile is paired with
    every other tile.
    """
    tile_fraction = (col("n_shingles") + SKETCH_WEIGHT) / tile_shingles
    tile_counts = members.groupBy("pivot").agg(
        ceil(F.sum(when(col("probes"), least(tile_fraction, lit(1))))).alias(
            "n_probing"
        ),
        ceil(
            F.sum(when(col("probes"), 0).otherwise(least(tile_fraction, lit(1))))
        ).alias("n_passive"),
    )
    tile_assignments = lookup_join(
        members,
        tile_counts.filter("n_probing > 0"),
        ["pivot"],
        "inner",
        spread="doc_id",
    ).selectExpr(
        "*",
        "IF(probes, pmod(hash(doc_id), n_probing), n_probing + pmod(hash(doc_id), n_passive)) AS tile",
        "explode(sequence(0, n_probing + IF(probes, n_passive, 0) - 1)) AS partner",
    )
    tile_pairs = tile_assignments.filter(
        "tile != partner OR n_probing + n_passive = 1"
    ).selectExpr(
        "pivot",
        "least(tile, partner) AS low",
        "greatest(tile, partner) AS high",
        "doc_id",
        "component",
        "probes",
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return pa.table(
            dict(
                zip(
                    ("one", "other"),
                    _find_links_in_tile(tile.combine_chunks(), threshold).T,
                )
            )
        )

    with_sketches = sort_merge_join(
        tile_pairs, sets.select("doc_id", "bands", "registers", "shingles"), ["doc_id"]
    )
    return materialize(
        with_sketches.groupBy("pivot", "low", "high").applyInArrow(
            find_edges, "one long, other long"
        ),
        "links",
    )


def _find_links_in_tile(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return the pairs of components to merge, always fewer than the number of rows.

    A candidate must share an LSH band and pass the Jaccard estimate before it is verified exactly.
    """
    components = tile["component"].to_numpy().copy()
    is_pending = np.ones(tile.num_rows, bool)
    bands = tile["bands"].chunk(0).flatten().to_numpy().reshape(tile.num_rows, -1)
    registers = unpack_binary(tile["registers"], np.uint16)[0].reshape(
        tile.num_rows, -1
    )
    offsets = tile["shingles"].chunk(0).offsets.to_numpy()
    shingles = tile["shingles"].chunk(0).values.dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(shingles), bool)
    edges = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (components != components[probe]))
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if not len(candidates):
            continue
        estimates, n_buckets = estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        margins = (
            STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        candidates = candidates[estimates >= threshold - margins]

        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        candidate_shingles, candidate_offsets = take_lists(
            shingles, offsets, candidates
        )
        in_probe[probe_shingles] = True
        overlaps = sums(in_probe[candidate_shingles], candidate_offsets, np.int32)
        in_probe[probe_shingles] = False
        matched_components = np.unique(
            components[
                candidates[
                    overlaps / (sizes[probe] + sizes[candidates] - overlaps)
                    >= threshold
                ]
            ]
        )
        edges += [(components[probe], component) for component in matched_components]
        components[np.isin(components, matched_components)] = components[probe]
    return np.array(edges, np.int64).reshape(-1, 2)
