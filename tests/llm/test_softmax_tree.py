import numpy as np
import pytest

from crewhouse.llm.softmax_tree import WIDTH, SoftmaxTree
from crewhouse.llm.words import sizes_to_offsets, get_parent_indices, get_local_indices


def test_each_word_has_unique_path_matching_its_unigram_probability():
    sizes = np.array([1] * 200 + [2, 31, 32, 33, 1025, 40_000])
    counts = np.random.default_rng(1).integers(1, 50, len(sizes)).astype(float)
    tree = SoftmaxTree(
        counts * sizes, np.arange(len(sizes)) % 3, joined=True, sizes=sizes
    )
    leaves = get_parent_indices(sizes_to_offsets(sizes))
    word_indices, softmaxes, cells = tree.decisions(
        leaves, get_local_indices(sizes_to_offsets(sizes))
    )
    probs = np.exp(np.bincount(word_indices, np.log(tree.unigrams.take(cells))))
    assert probs == pytest.approx(counts[leaves] / (counts @ sizes), rel=1e-4)
    paths = [()] * len(leaves)
    for word_index, *decision in zip(word_indices, softmaxes, cells % WIDTH):
        paths[word_index] += tuple(decision)
    assert len(set(paths)) == len(leaves)
