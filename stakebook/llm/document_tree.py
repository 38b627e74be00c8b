"""A frequent-pattern tree (FP-tree) of documents with branch-and-bound top-k search.

Each document is a path of terms in descending order of corpus frequency, so documents share long prefixes. Each node
stores the maximum count of every term and the minimum length norm in its subtree. Together they give an upper bound on
the score of any document there, so a query prunes a subtree as soon as that bound falls below its k-th best score.
Ties are decided by the subtree's minimum key, so a group of duplicates costs a query about as much as its top hits.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

# Computes each term's score contribution from the terms, their counts and the document's norm. It must be
# non-decreasing in the counts and non-increasing in the norm.
type Impacts = Callable[[np.ndarray, np.ndarray, int], np.ndarray]

# Above this limit, children are grouped under intermediate nodes so that a query can prune many of them at once.
_MAX_FANOUT = 16


class Node(NamedTuple):
    """A leaf document, or an internal node with its subtree's maximum ``counts`` and minimum ``norm`` and ``doc_key``.

    Paths are compressed: non-branching segments have no nodes of their own.
    """

    terms: np.ndarray
    counts: np.ndarray
    norm: int
    doc_key: int | float
    children: Sequence[Node] = ()


def _make_internal_node(children: Sequence[Node]) -> Node:
    while len(children) > _MAX_FANOUT:
        children = [
            _make_internal_node(siblings) for siblings in batched(children, _MAX_FANOUT)
        ]
    if len(children) == 1:
        return children[0]
    terms = np.concatenate([child.terms for child in children])
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    counts = np.concatenate([child.counts for child in children])[order]
    starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    norm = min(child.norm for child in children)
    doc_key = min(child.doc_key for child in children)
    return Node(
        terms[starts], np.maximum.reduceat(counts, starts), norm, doc_key, children
    )


def _common_prefix_length(left: Node, right: Node) -> int:
    length = min(len(left.terms), len(right.terms))
    mismatches = left.terms[:length] != right.terms[:length]
    return int(mismatches.argmax()) if mismatches.any() else length


def build_tree(documents: Sequence[Node]) -> Node:
    """Build the tree and return its root. Each document must have at least one term, with terms sorted ascending."""
    leaves = sorted(
        documents,
        key=lambda document: (document.terms.astype(">u4").tobytes(), document.doc_key),
    )
    stack: list[tuple[int, list[Node]]] = [(0, [])]
    for node, prefix_len in zip(
        leaves,
        [*(_common_prefix_length(*pair) for pair in pairwise(leaves)), 0],
        strict=True,
    ):
        while stack[-1][0] > prefix_len:
            node = _make_internal_node([*stack.pop()[1], node])
        if stack[-1][0] < prefix_len:
            stack.append((prefix_len, []))
        stack[-1][1].append(node)
    return _make_internal_node(stack[0][1])


class _QueryBatch(NamedTuple):
    """The queries still active in a subtree, stored as their indices and concatenated terms."""

    numbers: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, query_indices: np.ndarray, terms: np.ndarray, lengths: np.ndarray
    ) -> _QueryBatch:
        return cls(query_indices, terms, lengths, lengths.cumsum() - lengths)

    def only(self, mask: np.ndarray) -> _QueryBatch:
        return self.of(
            self.numbers[mask],
            self.terms[mask.repeat(self.lengths)],
            self.lengths[mask],
        )


class TopKSearcher:
    """Track each query's ``top_k`` documents with a positive score across all searched trees. Lower keys win ties.

    A query is a non-empty array of distinct terms. ``bounds_taken`` counts the (query, node) pairs evaluated.
    """

    def __init__(
        self,
        queries: Sequence[np.ndarray],
        vocabulary_size: int,
        impact_fn: Impacts,
        top_k: int,
    ):
        self._all = _QueryBatch.of(
            np.arange(len(queries)),
            np.concatenate(queries),
            np.array([*map(len, queries)]),
        )
        self._impacts, self._top = impact_fn, top_k
        self._impact_of_term = np.zeros(vocabulary_size, np.int64)
        self._worst_first: list[list[tuple]] = [[] for _ in queries]
        self._needed = np.ones(len(queries), np.int64)
        self._key_to_beat = np.full(len(queries), math.inf, object)
        self.bounds_taken = 0

    def search(self, root: Node) -> None:
        """Traverse a tree depth-first for all queries at once, pruning subtrees per query by their score bounds."""
        stack = [(root, self._all)]
        while stack:
            node, batch = stack.pop()
            bounds = self._bounds(node, batch)
            thresholds = self._needed[batch.numbers]
            is_competitive, (tied,) = (
                bounds > thresholds,
                (bounds == thresholds).nonzero(),
            )
            if len(tied):
                is_competitive[tied] = (
                    self._key_to_beat[batch.numbers[tied]] > node.doc_key
                )
            if not is_competitive.any():
                continue
            if node.children:
                batch = batch if is_competitive.all() else batch.only(is_competitive)
                stack.extend((child, batch) for child in reversed(node.children))
            else:
                for query_index, score in zip(
                    batch.numbers[is_competitive].tolist(),
                    bounds[is_competitive].tolist(),
                ):
                    self._offer(query_index, score, node.doc_key)

    def hits(self) -> Iterator[tuple[int, int | float, int]]:
        """Yield (query index, document key, score) for every hit."""
        for query_index, heap in enumerate(self._worst_first):
            yield from (
                (query_index, -negated_key, score) for score, negated_key in heap
            )

    def _bounds(self, node: Node, batch: _QueryBatch) -> np.ndarray:
        """Return each query's score upper bound for an internal node, or its exact score for a leaf."""
        self._impact_of_term[node.terms] = self._impacts(
            node.terms, node.counts, node.norm
        )
        bounds = np.add.reduceat(self._impact_of_term[batch.terms], batch.starts)
        self._impact_of_term[node.terms] = 0
        self.bounds_taken += len(bounds)
        return bounds

    def _offer(self, query_index: int, score: int, doc_key: int | float) -> None:
        heap = self._worst_first[query_index]
        (heapq.heappush if len(heap) < self._top else heapq.heappushpop)(
            heap, (score, -doc_key)
        )
        if len(heap) == self._top:
            self._needed[query_index], self._key_to_beat[query_index] = (
                heap[0][0],
                -heap[0][1],
            )
