"""A Patricia trie over byte strings that can spill whole subtrees when it grows too large."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

# Approximate Python memory overhead of the nodes and terminal for one key.
OVERHEAD_BYTES = 600


@dataclass(slots=True)
class Terminal:
    """Aggregated state for one key: its smallest identifier, its row count and the sources that reported it."""

    owner: tuple
    n_rows: int
    reporters: list

    def absorb(self, other: Terminal) -> None:
        self.owner = min(self.owner, other.owner)
        self.n_rows += other.n_rows
        self.reporters += other.reporters


Entry = tuple[bytes, Terminal]


@dataclass(slots=True)
class _Node:
    label: bytes
    weight: int = 0
    terminal: Terminal | None = None
    # Keyed by the first byte of the child's label. None marks a spilled subtree.
    children: dict[int, _Node | None] = field(default_factory=dict)


class Trie:
    """A trie that merges the terminals of duplicate keys, compared byte for byte."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """Estimated upper bound on memory usage, in bytes."""
        return self._root.weight

    def insert(self, key: bytes, terminal: Terminal) -> bool:
        """Insert or merge the terminal. Return False if the key is in a spilled subtree and must be spilled too."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key):
            if key[depth] not in node.children:
                node.children[key[depth]] = _Node(key[depth:])
            child = node.children[key[depth]]
            if child is None:
                return False
            if not key.startswith(child.label, depth):
                child = node.children[key[depth]] = _split(
                    child, _common_prefix_length(child.label, key[depth:])
                )
            node, depth = child, depth + len(child.label)
            path.append(node)
        if node.terminal:
            node.terminal.absorb(terminal)
            return True
        node.terminal = terminal
        for path_node in path:
            path_node.weight += len(key) + OVERHEAD_BYTES
        return True

    def spill(self) -> list[Entry]:
        """Evict and return a large subtree of at most half the total weight, or one key. Never evict the last key."""
        path = [self._root]
        while 2 * path[-1].weight > self.weight:
            nonempty_children = [
                child for child in path[-1].children.values() if child and child.weight
            ]
            if not nonempty_children:
                break
            path.append(max(nonempty_children, key=lambda child: child.weight))
        *ancestors, subtree = path
        if subtree.weight == self.weight:
            return []
        ancestors[-1].children[subtree.label[0]] = None
        for node in ancestors:
            node.weight -= subtree.weight
        return list(_iter_entries(subtree, b"".join(node.label for node in ancestors)))

    def entries(self) -> Iterator[Entry]:
        """Iterate over the entries still in memory."""
        return _iter_entries(self._root, b"")


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.terminal:
            yield key, node.terminal
        stack += [(child, key) for child in node.children.values() if child]


def _split(node: _Node, length: int) -> _Node:
    """Move the first ``length`` bytes of the node's label to a new parent and return that parent."""
    prefix, node.label = node.label[:length], node.label[length:]
    return _Node(prefix, node.weight, children={node.label[0]: node})


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    ).bit_length()
    return length - (differing_bits + 7) // 8
