"""Merkle manifest for a corpus: one root hash that commits to all documents, plus an inclusion proof for each.

Each source has its own Merkle tree, so an unchanged source keeps the same ``subroot`` across releases. The subroots
are the leaves of a top-level tree, which produces the ``root``. Digests are hex-encoded SHA-256, and each internal node
is the digest of its concatenated children.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    octet_length,
    replace,
    sha2,
    split,
    struct,
)

from heliofleet.llm.time_forward import PATH_PLACEHOLDER, Forest
from heliofleet.toolkit.joins import sort_merge_join, lookup_join
from heliofleet.toolkit.ordering import with_group_positions
from heliofleet.workspace import materialize

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NULL = "-"


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` (None for an empty corpus), the per-source trees, and their subroots with proof paths."""

    root: str | None
    forest: Forest
    tops: DataFrame

    @property
    def sources(self) -> DataFrame:
        """Return ``source, n_documents, subroot`` for each source."""
        return self.tops.select(
            _source(),
            col("n_leaves").alias("n_documents"),
            col("digest").alias("subroot"),
        )

    @property
    def entries(self) -> DataFrame:
        """Return ``doc_id, source, position, leaf, subroot, root, proof``, for publishing alongside the corpus.

        A proof has one step per level up to the root: the concatenated sibling digests, with a ``*`` placeholder at the
        current node's position.
        """
        return self._entries(None).drop("_found")

    def verify(self, documents: DataFrame) -> DataFrame:
        """Like ``verify_documents`` on the entries, but detects changes first to avoid storing or shuffling proofs."""
        leaves = self.forest.leaves().withColumnsRenamed(
            {"leaf_id": "doc_id", "digest": "leaf"}
        )
        return _verify_proofs(
            self._entries(
                _find_changed_leaves(leaves, documents).withColumnRenamed(
                    "_found", "note"
                )
            )
        )

    def _entries(self, leaf_annotations: DataFrame | None) -> DataFrame:
        return self.forest.paths(self.tops, leaf_annotations).select(
            col("leaf_id").alias("doc_id"),
            _source(),
            col("reach").alias("position"),
            col("digest").alias("leaf"),
            col("top").alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            array_remove(split("path", " "), "").alias("proof"),
            col("note").alias("_found"),
        )


def build_manifest(
    documents: DataFrame, fan_out: int = 3, band_levels: int = 7
) -> Manifest:
    """Hash each row's ``HASHED_FIELDS``, then merge groups of ``fan_out`` consecutive nodes until one root remains.

    Leaves are sorted by ``doc_id`` and subroots by source in byte order, both ascending with nulls first. The last
    group of a level is hashed even if it has only one node. Each task needs at most ``fan_out ** band_levels`` leaves
    of one source; ``band_levels`` does not affect the result.

    Null and empty fields hash differently, and text is hashed in full. Rows are not deduplicated: rows that share a
    ``doc_id`` are sorted by digest, so exact duplicates become adjacent leaves. Other columns are ignored, and empty
    input produces empty tables.
    """
    if fan_out < 2 or band_levels < 1:
        raise ValueError("fan_out must be at least 2, and band_levels at least 1")
    leaves = documents.select(
        _serialize_field("source").alias("tree"),
        _doc_id_as_long().alias("leaf_id"),
        leaf_digest().alias("digest"),
    )
    forest = Forest.grow(
        _add_leaf_positions(leaves, "leaf_id", "digest"), fan_out, band_levels
    )

    source_roots = forest.tops().select(
        lit("").alias("tree"), _source(), "digest", struct("*").alias("node")
    )
    subroots = _add_leaf_positions(source_roots, "source")
    top_level_tree = Forest.grow(subroots, fan_out, band_levels)
    root = next((row.digest for row in top_level_tree.tops().take(1)), None)

    subroot_paths = top_level_tree.paths(
        top_level_tree.tops().withColumn("path", lit(""))
    ).select("reach", "path")
    return Manifest(
        root,
        forest,
        materialize(
            sort_merge_join(subroots, subroot_paths, ["reach"]).select(
                "node.*", "path"
            ),
            "subroots",
        ),
    )


def verify_documents(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Verify a copy of the corpus against stored manifest entries, adding ``folded_root`` and ``verified`` columns.

    The root is recomputed from the entry's own leaf if any document still hashes to it, and otherwise from the minimum
    leaf digest among documents with the same ``doc_id``. If there is no such document, ``folded_root`` is null. Proofs
    are not shuffled when only a few documents have changed.
    """
    changed_leaves = _find_changed_leaves(
        entries.select("doc_id", "leaf").distinct(), documents
    ).drop("doc_id")
    return _verify_proofs(
        lookup_join(entries, changed_leaves, ["leaf"], spread=None).select(
            *entries.columns, "_found"
        )
    )


def find_unlisted_documents(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ``doc_id, leaf`` for documents added or modified since the manifest was built."""
    current_leaves = documents.select(_doc_id_as_long(), leaf_digest().alias("leaf"))
    return sort_merge_join(
        current_leaves, entries.select("leaf").distinct(), ["leaf"], "left_anti"
    ).select("doc_id", "leaf")


def leaf_digest() -> Column:
    """Hash a row's ``HASHED_FIELDS``, serializing each as ``<byte length>:<text>``, or ``-`` if null."""
    return sha2(concat(*map(_serialize_field, HASHED_FIELDS)), 256)


def compute_root_from_proof(leaf: Column, proof_col: str) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof_col,
        leaf,
        lambda acc, step: sha2(replace(step, lit(PATH_PLACEHOLDER), acc), 256),
    )


def proof_digest(proof_col: str) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and left to right."""
    return sha2(replace(array_join(proof_col, ""), lit(PATH_PLACEHOLDER)), 256)


def _find_changed_leaves(leaves: DataFrame, documents: DataFrame) -> DataFrame:
    """Return leaves that match no document, with ``_found`` set to their id's minimum current digest, or "" if none."""
    current_leaves = materialize(
        documents.select(_doc_id_as_long(), leaf_digest().alias("leaf")), "leaves"
    )
    unmatched_leaves = sort_merge_join(
        leaves, current_leaves.select("leaf").distinct(), ["leaf"], "left_anti"
    )
    min_leaf_by_doc = current_leaves.groupBy("doc_id").agg(
        F.min("leaf").alias("_found")
    )
    return sort_merge_join(
        unmatched_leaves, min_leaf_by_doc, ["doc_id"], "left"
    ).fillna("", "_found")


def _verify_proofs(entries: DataFrame) -> DataFrame:
    recomputed_df = entries.withColumn(
        "folded_root",
        compute_root_from_proof(nullif(coalesce("_found", "leaf"), lit("")), "proof"),
    )
    return recomputed_df.withColumn("verified", expr("folded_root <=> root")).drop(
        "_found"
    )


def _serialize_field(name: str) -> Column:
    text = col(name).cast("string")
    return coalesce(
        concat(octet_length(text).cast("string"), lit(":"), text), lit(NULL)
    )


def _doc_id_as_long() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _source() -> Column:
    """Decode ``source`` from the ``tree`` key, which holds the serialized field and is therefore never null."""
    return expr(
        f"IF(tree = '{NULL}', NULL, substr(tree, instr(tree, ':') + 1)) AS source"
    )


def _add_leaf_positions(leaves: DataFrame, *order_by: str) -> DataFrame:
    return with_group_positions(leaves, "tree", order_by).withColumnsRenamed(
        {"position": "reach", "group_size": "n_leaves"}
    )
