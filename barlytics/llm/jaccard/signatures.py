"""Prefix filtering with token combinations (Wang et al. 2016, "Local similarity search for unstructured text").

Two similar sets must overlap in their rarest tokens. A single frequent token is not selective, so frequent tokens are
indexed in combinations of two or three, and the prefix is extended to compensate.

Tokens are partitioned into groups. If two sets share no ``k``-combination of a group, a set with ``n`` of the group's
tokens in its prefix has at least ``n - k + 1`` that are missing from the other. The sum over all groups is the
prefix's coverage, and the prefix ends once its coverage exceeds the number of tokens a similar set may be missing.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

# Document frequencies above which tokens are indexed in pairs and in triples, respectively.
CLASS_LIMITS = (32, 1_024)


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and the threshold must be above 0 and at most 1"
            )

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum intersection size that a set, or a union, of this size needs to meet the threshold."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: int, n_missing: int) -> int:
        """Return the maximum size of a set that can match one of ``size`` tokens while missing ``n_missing`` of them."""
        return (
            size - n_missing
        ) * self.threshold.denominator // self.threshold.numerator - n_missing


def frequency_levels(frequencies: np.ndarray) -> np.ndarray:
    """Quantize frequencies to a log scale that fits in one byte. Only a frequency of 1 maps to level 0."""
    return np.ceil(4 * np.log2(frequencies)).astype(np.uint8)


def token_classes(levels: np.ndarray) -> np.ndarray:
    """Map frequency levels to token classes, where the class is the number of tokens combined into a signature."""
    return (
        1 + np.searchsorted(frequency_levels(np.array(CLASS_LIMITS)), levels)
    ).astype(np.uint8)


def signatures(
    size: int, tokens: list[int], classes: bytes, similarity: SimilaritySettings
) -> dict[int, int]:
    """Return a set's signatures, each mapped to the maximum size of a candidate set for which it is needed.

    ``tokens`` holds the shared tokens in global order. The rest of the set's ``size`` tokens sort before them and are
    missing from every candidate. Any two matching sets share a signature that each needs for the other's size.
    """
    max_sizes: dict[int, int] = {}
    max_missing = size - similarity.least_overlap(size)
    for n_groups in set(_group_counts(size, similarity)):
        coverage = size - len(tokens)
        groups = defaultdict(list)
        for token, token_class in zip(tokens, classes, strict=True):
            if coverage > max_missing:
                break
            n_others = token_class - 1 if n_groups else 0
            group_tokens = groups[token_class, token % n_groups] if n_others else []
            if len(group_tokens) >= n_others:
                max_size = similarity.largest_partner(size, coverage)
                for other_tokens in combinations(group_tokens, n_others):
                    signature = sum(other_tokens, token) % 2**63
                    max_sizes[signature] = max(
                        max_size, max_sizes.get(signature, max_size)
                    )
                coverage += 1
            group_tokens.append(token)
    return max_sizes


def _group_counts(size: int, similarity: SimilaritySettings) -> Iterator[int]:
    """Yield the number of hash groups per class, for each power-of-two size that the larger set of a pair may reach.

    The group count grows with set size, so that each group has only a few tokens to combine. It is capped so that
    every set can reach the required coverage. Sets too small for one group get 0 and are indexed by single tokens.
    """
    overhead_per_group = sum(range(len(CLASS_LIMITS) + 1))
    for bits in range(
        size.bit_length(), similarity.largest_partner(size, 0).bit_length() + 1
    ):
        larger_size = 1 << (bits - 1)
        max_groups = (
            similarity.least_overlap(similarity.least_overlap(larger_size)) - 1
        ) // overhead_per_group
        yield min(max_groups, ceil(larger_size * (1 - similarity.threshold) / 2))
