"""A compressed radix trie over byte strings that can spill whole subtrees to free memory."""

from __future__ import annotations

from collections.abc import Iterator

Entry = tuple[bytes, int | None, int]

_NODE_BYTES = 400


class _Node:
    def __init__(self, label: bytes, weight: int = 0):
        self.label, self.weight = label, weight
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.count = 0
        self.closed = False


class PatriciaTrie:
    """Maps each key to its owner (the minimum id inserted with it) and its occurrence count."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def size(self) -> int:
        """Estimated memory usage in bytes."""
        return self._root.weight

    def insert(self, key: bytes, owner_id: int | None, count: int) -> bool:
        """Record `count` occurrences of `key`. Return False if its subtree has been closed."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key) and not node.closed:
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:], len(key) - depth + _NODE_BYTES)
                for ancestor in path:
                    ancestor.weight += child.weight
            elif not key.startswith(child.label, depth):
                child = _split_node(child, key[depth : depth + len(child.label)])
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
            path.append(node)
        if node.closed:
            return False
        if owner_id is not None and (node.owner is None or owner_id < node.owner):
            node.owner = owner_id
        node.count += count
        return True

    def entries(self) -> Iterator[Entry]:
        """Iterate over all (key, owner id, count) entries."""
        return _iter_entries(self._root, b"")

    def spill(self, target_size: int, close: bool) -> Iterator[Entry]:
        """Evict subtrees, yielding their entries, until the trie fits `target_size` or is one path.

        If `close` is set, later inserts into an evicted subtree are rejected, so the entries that
        remain in the trie are complete.
        """
        path, prefix = [self._root], b""
        while self.size > target_size and path[-1].children:
            children = path[-1].children
            *smaller, largest = sorted(
                children.values(), key=lambda child: child.weight
            )
            while smaller and self.size > target_size:
                subtree = smaller.pop()
                yield from _iter_entries(subtree, prefix)
                for ancestor in path:
                    ancestor.weight -= subtree.weight
                del children[subtree.label[0]]
                if close:
                    tombstone = children[subtree.label[0]] = _Node(subtree.label[:1])
                    tombstone.closed = True
            path.append(largest)
            prefix += largest.label


def _split_node(node: _Node, key_segment: bytes) -> _Node:
    """Split `node` after its common prefix with `key_segment` and return the new parent.

    `key_segment` must not be longer than the node's label.
    """
    diff_bits = int.from_bytes(node.label[: len(key_segment)]) ^ int.from_bytes(
        key_segment
    )
    prefix_len = len(key_segment) - (diff_bits.bit_length() + 7) // 8
    parent = _Node(node.label[:prefix_len], node.weight)
    node.label = node.label[prefix_len:]
    parent.children[node.label[0]] = node
    return parent


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.count:
            yield key, node.owner, node.count
        stack += [(child, key) for child in node.children.values()]
