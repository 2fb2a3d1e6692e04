"""Model families with their default settings and hyperparameter grids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product
from typing import Any

from barlytics.models.knn import KNNParams
from barlytics.models.linear import LeastSquaresParams
from barlytics.models.trees.recipe import CRITERIA, TreeParams

Settings = LeastSquaresParams | KNNParams | TreeParams

# Hyperparameter values for grid search.
ENSEMBLE_SIZES = (8, 16, 32, 64, 128, 256)
LEARNING_RATES = (0.1, 0.01, 0.05, 0.001)
ROW_SUBSAMPLES = (0.6, 0.7, 0.75, 0.8, 0.85, 0.9)


@dataclass(frozen=True)
class Candidate:
    """One hyperparameter combination from a family's grid."""

    params: Mapping[str, Any]
    settings: Settings

    def __str__(self) -> str:
        return (
            ", ".join(f"{name}={value}" for name, value in self.params.items())
            or "defaults"
        )


@dataclass(frozen=True)
class Family:
    """A model family. ``grid`` maps fields of the default settings to their candidate values."""

    name: str
    defaults: Settings
    grid: Mapping[str, Sequence[Any]] = field(default_factory=dict)

    @property
    def candidates(self) -> list[Candidate]:
        """All hyperparameter combinations in grid order, which is also the tie-breaking order."""
        combinations = (
            dict(zip(self.grid, values)) for values in product(*self.grid.values())
        )
        return [
            Candidate(params, replace(self.defaults, **params))
            for params in combinations
        ]

    def with_grid(self, **grid: Sequence[Any]) -> "Family":
        """Return a copy of this family with the given grid."""
        return replace(self, grid=grid)


LINEAR = Family("linear", LeastSquaresParams())
KNN = Family("knn", KNNParams(k=5))
DECISION_TREE = Family("decision_tree", TreeParams(), {"criterion": CRITERIA})
RANDOM_FOREST = Family(
    "random_forest",
    TreeParams(n_trees=100, bootstrap=True),
    {"n_trees": ENSEMBLE_SIZES},
)
GRADIENT_BOOSTING = Family(
    "gradient_boosting",
    TreeParams(n_trees=100, max_depth=3, learning_rate=0.1, n_bins=256),
    {
        "learning_rate": LEARNING_RATES,
        "n_trees": ENSEMBLE_SIZES,
        "subsample": ROW_SUBSAMPLES,
    },
)
REGULARIZED_BOOSTING = Family(
    "regularized_boosting",
    TreeParams(n_trees=100, max_depth=6, learning_rate=0.3, l2=1.0, n_bins=256),
    {"learning_rate": LEARNING_RATES, "n_trees": ENSEMBLE_SIZES},
)

# Order matters in both tuples: ties go to the family listed first.
TUNED_FAMILIES = (
    RANDOM_FOREST,
    DECISION_TREE,
    GRADIENT_BOOSTING,
    LINEAR,
    REGULARIZED_BOOSTING,
)
COMPARED_FAMILIES = (LINEAR, KNN, DECISION_TREE, RANDOM_FOREST, REGULARIZED_BOOSTING)
FAMILIES_BY_NAME = {family.name: family for family in (*TUNED_FAMILIES, KNN)}
