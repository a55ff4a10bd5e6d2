"""Hierarchical softmax that factors a distribution over a vocabulary of any size into a few `WIDTH`-way decisions."""

import heapq
from collections import defaultdict

import numpy as np

from crewhouse.llm.hashing import mix64

WIDTH = 32


class SoftmaxTree:
    """A hierarchical softmax with one Huffman tree per group of leaves, so frequent leaves are near the root.

    If `joined` is true, another Huffman tree combines the groups; otherwise probabilities are conditional on the group.
    Each leaf represents `sizes` equally likely words, which additional levels distinguish by the base-`WIDTH` digits of
    their position in the leaf. `unigrams` holds the branch probabilities, and a cell is a flat index into it.
    """

    def __init__(
        self,
        weights: np.ndarray,
        group_ids: np.ndarray,
        joined: bool,
        sizes: np.ndarray | None = None,
    ):
        cells = [-1] * len(weights)
        node_weights = []
        leaves_by_group = defaultdict(list)

        def build_huffman_tree(heap: list[tuple[float, int]]) -> tuple[float, int]:
            heapq.heapify(heap)
            while len(heap) > 1:
                child_weights = np.zeros(WIDTH)
                for branch in range((len(heap) - 2) % (WIDTH - 1) + 2):
                    child_weights[branch], child = heapq.heappop(heap)
                    cells[child] = len(node_weights) * WIDTH + branch
                heapq.heappush(heap, (float(child_weights.sum()), len(cells)))
                cells.append(-1)
                node_weights.append(child_weights)
            return heap[0]

        for leaf, (weight, group_id) in enumerate(
            zip(weights.tolist(), group_ids.tolist())
        ):
            leaves_by_group[group_id].append((weight, leaf))
        roots = [build_huffman_tree(leaves) for leaves in leaves_by_group.values()]
        if joined:
            build_huffman_tree(roots)
        self._leaf_cells, self._node_cells = np.split(
            np.array(cells, np.int32), [len(weights)]
        )
        self._sizes = sizes
        self._splits = _split_sizes(np.ones(1, np.int64) if sizes is None else sizes)
        branch_weights = np.vstack(
            [*node_weights, _part_sizes(self._splits[:, None], np.arange(WIDTH))]
        )
        self.unigrams = (
            branch_weights / branch_weights.sum(axis=1, keepdims=True)
        ).astype(np.float32)

    def decisions(
        self, leaves: np.ndarray, positions: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return arrays of word indices, softmax node ids and cells, with one entry per decision on a word's path."""
        path_steps = [np.empty((3, 0), np.int32)]
        word_indices = np.arange(len(leaves), dtype=np.int32)
        cells = self._leaf_cells.take(leaves)
        while len(active := np.flatnonzero(cells >= 0)):
            word_indices = word_indices.take(active)
            cells = cells.take(active)
            nodes = cells // WIDTH
            path_steps.append((word_indices, nodes, cells))
            cells = self._node_cells.take(nodes)
        if positions is not None:
            word_indices = np.arange(len(leaves))
            nodes = leaves + 1
            sizes = self._sizes.take(leaves)
            while len(active := np.flatnonzero(sizes > 1)):
                word_indices = word_indices[active]
                nodes = mix64(nodes[active].view(np.uint64)).view(np.int64)
                sizes = sizes[active]
                positions, digits = np.divmod(positions[active], WIDTH)
                row_indices = len(self._node_cells) + np.searchsorted(
                    self._splits, sizes
                )
                path_steps.append((word_indices, nodes, row_indices * WIDTH + digits))
                nodes = nodes + digits
                sizes = _part_sizes(sizes, digits)
        return tuple(map(np.concatenate, zip(*path_steps)))


def _part_sizes(sizes: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Count the positions in `range(size)` whose last base-`WIDTH` digit equals the given digit."""
    return (sizes - digits + WIDTH - 1) // WIDTH


def _split_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the sorted distinct sizes above one that occur when recursively splitting leaves into single words."""
    sizes_by_level = [np.empty(0, np.int64)]
    while len(sizes := np.unique(sizes[sizes > 1])):
        sizes_by_level.append(sizes)
        sizes = _part_sizes(sizes[:, None], np.array([0, WIDTH - 1]))
    return np.unique(np.concatenate(sizes_by_level))
