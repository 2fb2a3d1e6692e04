"""Hyperparameters for tree models, and planning of the trees to train for them."""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

SQUARED_ERROR = "squared_error"
FRIEDMAN_MSE = "friedman_mse"
ABSOLUTE_ERROR = "absolute_error"
POISSON = "poisson"
CRITERIA = (SQUARED_ERROR, FRIEDMAN_MSE, ABSOLUTE_ERROR, POISSON)

NO_FOLD = -1


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for a decision tree, random forest or gradient-boosted ensemble.

    With a ``learning_rate``, the model starts from the mean label and adds trees sequentially, each fitted to the
    residuals and scaled by the rate (Friedman 2001). Otherwise, trees are independent and averaged. ``subsample`` is
    the fraction of rows sampled per tree, and ``bootstrap`` samples with replacement. ``l2`` is added to each leaf's
    row count to regularize small leaves (Chen and Guestrin 2016). ``max_depth=None`` grows a tree until no split
    reduces the loss.

    A pooled fit discretizes each feature into at most ``n_bins`` bins. With ``n_bins=None``, supported only for a
    single squared-error tree, it can split between any two values, as per-symbol fits always do.
    """

    criterion: str = SQUARED_ERROR
    n_trees: int = 1
    max_depth: int | None = None
    learning_rate: float | None = None
    subsample: float = 1.0
    bootstrap: bool = False
    l2: float = 0.0
    seed: int = 42
    n_bins: int | None = 1024

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"criterion must be one of {', '.join(CRITERIA)}, not {self.criterion!r}"
            )
        if self.n_trees < 1 or not 0 < self.subsample <= 1:
            raise ValueError(
                "n_trees must be at least 1, and subsample above 0 and at most 1"
            )
        if self.depth_limit < 1 or not (
            self.n_bins is None or 2 <= self.n_bins < 2**16
        ):
            raise ValueError(
                "max_depth must be at least 1, and n_bins from 2 to 65,535"
            )
        if self.n_bins is None and not (
            self.is_plain_tree and self.criterion in (SQUARED_ERROR, FRIEDMAN_MSE)
        ):
            raise ValueError(
                "Only a single squared-error tree on all rows can do without bins"
            )
        if self.criterion in (ABSOLUTE_ERROR, POISSON) and not self.is_plain_tree:
            raise ValueError(
                f"The {self.criterion} criterion grows single trees on all rows only"
            )

    def admits(self, min_label: float, max_label: float) -> bool:
        """Return whether the label range is valid. Poisson deviance needs non-negative labels with a positive sum."""
        return self.criterion != POISSON or (min_label >= 0 and max_label > 0)

    @property
    def depth_limit(self) -> float:
        """``max_depth``, or infinity if the depth is unlimited."""
        return math.inf if self.max_depth is None else self.max_depth

    @property
    def is_boosted(self) -> bool:
        """Whether the trees are summed rather than averaged."""
        return self.learning_rate is not None

    @property
    def is_plain_tree(self) -> bool:
        """Whether this is a single unregularized tree trained on all rows."""
        return (
            self.n_trees == 1
            and self.subsample == 1
            and not (self.is_boosted or self.bootstrap or self.l2)
        )


class FitSpec(NamedTuple):
    """A model to fit on all folds except ``held_out``."""

    recipe: TreeParams
    held_out: int = NO_FOLD


class TreeChain(NamedTuple):
    """Trees that must be trained sequentially: an entire boosted model, or one tree of a forest."""

    fit: FitSpec
    first_tree: int

    def shared_settings(self) -> tuple:
        """Return the settings that must match for chains to be trained in the same batch."""
        params = self.fit.recipe
        n_stages = params.n_trees if params.is_boosted else None
        return (
            params.criterion,
            params.max_depth,
            params.bootstrap,
            params.l2,
            params.seed,
            params.n_bins,
            n_stages,
        )


def group_by_largest(
    param_sets: Iterable[TreeParams],
) -> dict[TreeParams, list[TreeParams]]:
    """Map each model that must be trained to the parameter sets that can reuse a prefix of its trees.

    Parameter sets that differ only in ``n_trees`` share the largest model's trees. Friedman's criterion ranks a
    node's splits exactly as squared error does, so those two criteria also share trees.
    """
    groups = defaultdict(list)
    for params in param_sets:
        criterion = (
            SQUARED_ERROR if params.criterion == FRIEDMAN_MSE else params.criterion
        )
        groups[replace(params, criterion=criterion, n_trees=1)].append(params)
    return {
        replace(shared, n_trees=max(p.n_trees for p in group)): group
        for shared, group in groups.items()
    }


def batch_chains(fits: Iterable[FitSpec], max_chains: int) -> list[list[TreeChain]]:
    """Expand the fits into chains and group them into batches that can be trained together."""
    chains = [
        TreeChain(fit, tree)
        for fit in fits
        for tree in range(1 if fit.recipe.is_boosted else fit.recipe.n_trees)
    ]
    groups = [list(group) for _, group in groupby(chains, TreeChain.shared_settings)]
    return [
        group[start : start + max_chains]
        for group in groups
        for start in range(0, len(group), max_chains)
    ]
