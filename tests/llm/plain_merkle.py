"""Pure-Python reference implementation of a Merkle tree, used to cross-check results."""

import hashlib
from itertools import batched


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*fields: object) -> str:
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def fold(node_hash: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def build_reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each node's inclusion proof (its left and right siblings at every level)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, fanout))
    root, parent_proofs = build_reference_tree(
        [digest(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [("".join(siblings[:i]), "".join(siblings[i + 1 :])), *proof]
        for siblings, proof in zip(sibling_groups, parent_proofs)
        for i in range(len(siblings))
    ]


def manifest(entries: list[tuple], fanout: int) -> list[tuple]:
    """Return (key, leaf, subtree root, root, inclusion proof) for each (group, key, leaf) entry."""
    groups = sorted(
        {group for group, *_ in entries},
        key=lambda group: (group is not None, (group or "").encode()),
    )
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[1] is not None, *entry[1:])
    )
    members_by_group = [
        [entry[1:] for entry in sorted_entries if entry[0] == group] for group in groups
    ]
    subtrees = [
        build_reference_tree([leaf for _, leaf in members], fanout)
        for members in members_by_group
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (*member, subroot, root, leaf_proof + subroot_proof)
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            members_by_group, subtrees, subroot_proofs
        )
        for member, leaf_proof in zip(members, leaf_proofs)
    ]
