"""Build a trie from a sorted run of paths, using union-find over edges between adjacent paths.

A *path* is a concatenation of turn digests. In sorted order the paths under a node are contiguous,
so it is enough to link each path to the next at the depth of their longest common prefix. Edges
are processed deepest first. Each merges two components under a branching node at that depth, and
a node is complete once it is attached to a shallower one.

The exceptions are the nodes along the first and last path of the run, which may also have members
in other runs. They stay *open* and hold partial aggregates of their complete children. These few
nodes form the run's *contracted forest*. Since an open node is just a path with partial
aggregates, the forests of adjacent runs are merged by the same algorithm.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

DIGEST_BYTES = 16


class Node(NamedTuple):
    """A complete trie node. ``parent_conv_id`` is unknown while its parent is still open."""

    node_id: bytes
    parent_id: bytes | None
    conv_id: int
    depth: int
    parent_conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    was_open: bool


@dataclass(slots=True)
class Branch:
    """A node where paths end or diverge, with running aggregates for its subtree.

    ``sizes`` holds the token count of each turn in the path, and ``conv_id`` is the minimum
    conversation id in the subtree.
    """

    path: bytes
    sizes: list[int]
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    leaves_below: int = 0
    saved_below: int = 0
    was_open: bool = False

    @property
    def depth(self) -> int:
        return len(self.sizes)

    def absorb(self, other: "Branch") -> None:
        """Merge in another run's partial aggregates for the same node."""
        self._add_members(other)
        self.n_children += other.n_children
        self.leaves_below += other.leaves_below
        self.saved_below += other.saved_below
        self.was_open |= other.was_open

    def adopt(self, child: "Branch") -> None:
        """Add the aggregates of a complete branch and of the single-child nodes leading to it."""
        self._add_members(child)
        self.n_children += 1
        self.leaves_below += max(child.leaves_below, 1)
        self.saved_below += child.saved_below + (child.n_convs - 1) * sum(
            child.sizes[self.depth :]
        )

    def _add_members(self, other: "Branch") -> None:
        if other.n_convs:
            self.conv_id = (
                min(self.conv_id, other.conv_id) if self.n_convs else other.conv_id
            )
            self.n_convs += other.n_convs


@dataclass
class Forest:
    """The incomplete branches of a sorted run of paths, with the run's first and last path."""

    branches: list[Branch]
    first: bytes
    last: bytes

    @classmethod
    def of(cls, branches: list[Branch]) -> "Forest":
        """Create an unmerged forest from the terminal nodes of a sorted run of conversations."""
        return cls(branches, branches[0].path, branches[-1].path)

    @classmethod
    def spanning(cls, adjacent_forests: Sequence["Forest"]) -> "Forest":
        return cls(
            [branch for forest in adjacent_forests for branch in forest.branches],
            min(forest.first for forest in adjacent_forests),
            max(forest.last for forest in adjacent_forests),
        )

    def contract(self, is_whole: bool = False) -> list[Node]:
        """Remove and return the complete nodes.

        ``is_whole`` means the run contains every path, in which case all nodes are complete.
        """

        def is_open(branch: Branch) -> bool:
            on_boundary = self.first.startswith(branch.path) or self.last.startswith(
                branch.path
            )
            return on_boundary and not is_whole

        def attach(parent: Branch, subtree: Branch) -> None:
            if subtree.depth == parent.depth:
                parent.absorb(subtree)
            elif is_open(subtree):
                open_branches.append(subtree)
            else:
                parent.adopt(subtree)
                complete.append((subtree, parent.path))

        open_branches: list[Branch] = []
        complete: list[tuple[Branch, bytes]] = []
        subtrees = sorted([Branch(b"", []), *self.branches], key=attrgetter("path"))
        depths = [
            _common_prefix_depth(left.path, right.path)
            for left, right in pairwise(subtrees)
        ]
        components = _UnionFind(len(subtrees))
        for edge in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
            left, right = components.find(edge), components.find(edge + 1)
            left_subtree, depth = subtrees[left], depths[edge]
            parent = Branch(
                left_subtree.path[: depth * DIGEST_BYTES], left_subtree.sizes[:depth]
            )
            attach(parent, left_subtree)
            attach(parent, subtrees[right])
            subtrees[components.union(left, right)] = parent

        root = subtrees[components.find(0)]
        self.branches = [] if is_whole else [root, *open_branches]
        for branch in self.branches:
            branch.was_open = True
        return list(_iter_nodes(complete, root if is_whole else None))


class _UnionFind:
    """Disjoint-set structure using union by size and path halving."""

    def __init__(self, n_items: int) -> None:
        self._leaders = list(range(n_items))
        self._sizes = [1] * n_items

    def find(self, item: int) -> int:
        parents = self._leaders
        while parents[item] != item:
            parents[item] = parents[parents[item]]
            item = parents[item]
        return item

    def union(self, root: int, other_root: int) -> int:
        """Merge two sets given their roots, and return the root of the merged set."""
        if self._sizes[root] < self._sizes[other_root]:
            root, other_root = other_root, root
        self._leaders[other_root] = root
        self._sizes[root] += self._sizes[other_root]
        return root


def _common_prefix_depth(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    differing_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return (8 * length - differing_bits.bit_length()) // (8 * DIGEST_BYTES)


def _iter_nodes(
    complete: Iterable[tuple[Branch, bytes]], root: Branch | None
) -> Iterator[Node]:
    """Yield the root, if given, and a node per turn between each complete branch and its parent."""
    min_conv_ids = {branch.path: branch.conv_id for branch, _ in complete}
    if root:
        min_conv_ids[root.path] = root.conv_id
        totals = (
            root.n_convs,
            root.n_children,
            max(root.leaves_below, 1),
            root.saved_below,
        )
        yield Node(
            sha256().digest()[:DIGEST_BYTES], None, root.conv_id, 0, None, *totals, True
        )
    for branch, parent_path in complete:
        yield from _iter_edge_nodes(branch, parent_path, min_conv_ids.get(parent_path))


def _iter_edge_nodes(
    branch: Branch, parent_path: bytes, parent_conv_id: int | None
) -> Iterator[Node]:
    start = len(parent_path) // DIGEST_BYTES
    n_duplicates = branch.n_convs - 1
    saved_tokens = branch.saved_below + n_duplicates * sum(branch.sizes[start:])
    path_hash = sha256(parent_path)
    parent_id = path_hash.digest()[:DIGEST_BYTES]
    for turn in range(start, branch.depth):
        path_hash.update(branch.path[turn * DIGEST_BYTES : (turn + 1) * DIGEST_BYTES])
        node_id = path_hash.digest()[:DIGEST_BYTES]
        is_branch = turn + 1 == branch.depth
        yield Node(
            node_id=node_id,
            parent_id=parent_id,
            conv_id=branch.conv_id,
            depth=turn + 1,
            parent_conv_id=parent_conv_id,
            n_convs=branch.n_convs,
            n_children=branch.n_children if is_branch else 1,
            n_leaves=max(branch.leaves_below, 1),
            saved_tokens=saved_tokens,
            was_open=is_branch and branch.was_open,
        )
        saved_tokens -= n_duplicates * branch.sizes[turn]
        parent_id = node_id
        parent_conv_id = branch.conv_id
