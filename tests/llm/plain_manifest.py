"""Brute-force reference implementation of the Merkle manifest, built level by level."""

from hashlib import sha256
from itertools import batched, groupby

from heliofleet.llm.manifest import HASHED_FIELDS


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    """Return the leaf hash of a row."""
    return digest(
        *[
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in HASHED_FIELDS
        ]
    )


def compute_root_from_proof(node_hash: str, proof: list[str]) -> str:
    """Recompute the Merkle root from a node hash and its inclusion proof."""
    for step in proof:
        node_hash = digest(step.replace("*", node_hash))
    return node_hash


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """Build a Merkle tree and return its root hash and the inclusion proof of each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fan_out))
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // leaves_per_node, fan_out)
            proof.append(
                "".join(
                    [
                        *sibling_groups[group_index][:offset],
                        "*",
                        *sibling_groups[group_index][offset + 1 :],
                    ]
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def entries(rows: list[dict], fan_out: int = 3) -> list[dict]:
    """Return the manifest entries, ordered by source and position."""

    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(
            sorted(rows, key=sort_key), lambda row: row["source"]
        )
    ]
    subtrees = [
        tree(list(map(leaf, source_rows)), fan_out) for source_rows in source_groups
    ]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        {
            "doc_id": row["doc_id"],
            "source": row["source"],
            "position": position,
            "leaf": leaf(row),
        }
        | {
            "subroot": subroot,
            "root": root,
            "proof": leaf_proofs[position] + subroot_proof,
        }
        for source_rows, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(source_rows)
    ]
