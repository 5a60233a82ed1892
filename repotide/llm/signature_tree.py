"""Set similarity join of two bounded collections by dual traversal of their signature trees."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from repotide.llm import arrays

LEAF_SIZE = 16

Links = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Node:
    """A tree node with its member sets, the OR of their bitmaps and their min and max sizes."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple["Node", ...] = ()


class Signatures:
    """Bitmap signatures of sets, with one bit per token that occurs in at least two sets.

    No two tokens share a bit, so two bitmaps give the exact intersection size. ``sizes`` may
    include additional tokens that are known not to occur in any other set.
    """

    def __init__(
        self, tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
    ) -> None:
        order = np.argsort(tokens)
        token_counts = np.diff(arrays.run_bounds(tokens[order]))
        set_indices = np.repeat(np.arange(len(sizes)), np.diff(bounds))[order]
        set_indices = set_indices[np.repeat(token_counts > 1, token_counts)]
        token_counts = token_counts[token_counts > 1]
        bit_indices = np.repeat(np.arange(len(token_counts)), token_counts)

        n_words = len(token_counts) // 64 + 1
        bitmap_words = np.zeros(len(sizes) * n_words, np.uint64)
        np.add.at(
            bitmap_words,
            set_indices * n_words + bit_indices // 64,
            1 << (bit_indices % 64).astype(np.uint64),
        )
        self._bitmaps = bitmap_words.reshape(len(sizes), n_words)
        self._sizes = sizes
        self._first_bits = np.full(len(sizes), len(token_counts))
        np.minimum.at(self._first_bits, set_indices, bit_indices)

    def tree(self, members: np.ndarray) -> Node:
        """Build a balanced tree, ordering by first set bit so similar sets tend to share a subtree."""
        order = np.lexsort((self._sizes[members], self._first_bits[members]))
        return self._subtree(members[order])

    def links(self, left: Node, right: Node, threshold: Fraction) -> Iterator[Links]:
        """Yield batches of pairs that meet the Jaccard threshold, along with their similarity.

        A self-join yields each pair once.
        """
        if not _may_reach_threshold(left, right, threshold):
            return
        if left is right and left.children:
            first, second = left.children
            pairs = [(first, first), (first, second), (second, second)]
        elif left.children and len(left.members) >= len(right.members):
            pairs = [(child, right) for child in left.children]
        elif right.children:
            pairs = [(left, child) for child in right.children]
        else:
            yield self._compare_leaves(left, right, threshold)
            return
        for pair in pairs:
            yield from self.links(*pair, threshold)

    def _subtree(self, members: np.ndarray) -> Node:
        if len(members) <= LEAF_SIZE:
            bitmap = np.bitwise_or.reduce(self._bitmaps[members])
            sizes = self._sizes[members]
            return Node(members, bitmap, int(sizes.min()), int(sizes.max()))
        left, right = map(self._subtree, np.array_split(members, 2))
        size_range = min(left.smallest, right.smallest), max(
            left.largest, right.largest
        )
        return Node(members, left.bitmap | right.bitmap, *size_range, (left, right))

    def _compare_leaves(self, left: Node, right: Node, threshold: Fraction) -> Links:
        left_ids, right_ids = left.members, right.members
        common_bits = self._bitmaps[left_ids, None] & self._bitmaps[right_ids]
        overlaps = np.bitwise_count(common_bits).sum(axis=2, dtype=np.int64)
        unions = self._sizes[left_ids, None] + self._sizes[right_ids] - overlaps
        is_match = overlaps * threshold.denominator >= unions * threshold.numerator
        i, j = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
        return left_ids[i], right_ids[j], overlaps[i, j] / unions[i, j]


def _may_reach_threshold(left: Node, right: Node, threshold: Fraction) -> bool:
    """Check whether the Jaccard upper bound (max overlap / min union) meets the threshold."""
    n_common_bits = int(np.bitwise_count(left.bitmap & right.bitmap).sum())
    max_overlap = min(n_common_bits, left.largest, right.largest)
    min_union = (
        max(left.smallest, max_overlap) + max(right.smallest, max_overlap) - max_overlap
    )
    return max_overlap * threshold.denominator >= min_union * threshold.numerator
