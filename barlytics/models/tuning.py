"""Training on pooled data and cross-validated hyperparameter tuning for any model family."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions import metrics
from barlytics.models.base import FitError, Model
from barlytics.models.families import Candidate, Family, Settings
from barlytics.models.knn import KNNParams, NeighbourModel
from barlytics.models.linear import LeastSquaresParams, LinearModel
from barlytics.models.trees.deep import DeepTrees
from barlytics.models.trees.pooled import PooledTreeTrainer
from barlytics.models.trees.recipe import TreeParams
from barlytics.operators.splits import N_FOLDS
from barlytics.schema import FOLD, LABEL, PREDICTED
from barlytics.session import map_concurrently, memoize

ALL_FOLDS = tuple(range(N_FOLDS))

# R-squared keyed by (candidate index, fold); None if the candidate could not be fitted or scored.
FoldScores = Mapping[tuple[int, int], float | None]


class Trainer:
    """Fits models to one training DataFrame, reusing preprocessing across fits. Thread-safe."""

    def __init__(self, train: DataFrame, features: Sequence[str]):
        self._train, self._features = train, features
        self._pooled_trees = memoize(lambda: PooledTreeTrainer(train, features))

    def fit(self, params: Settings) -> Model:
        """Fit a model on the full training set. Raises ``FitError`` on failure."""
        if isinstance(params, LeastSquaresParams):
            return LinearModel.fit(self._train, self._features)
        if isinstance(params, KNNParams):
            return NeighbourModel.fit(self._train, self._features, params)
        return self._pooled_trees().fit(params)

    def cross_validate(
        self, family: Family, folds: Sequence[int] = ALL_FOLDS
    ) -> FoldScores:
        """Score every candidate on each held-out fold (from the ``fold`` column) after fitting on the other folds."""
        grid = [candidate.settings for candidate in family.candidates]
        if isinstance(family.defaults, TreeParams):
            results = self._pooled_trees().cross_validate(grid, folds)
        else:
            trials = list(product(grid, folds))
            scores = map_concurrently(
                self._train.sparkSession, lambda trial: self._hold_out(*trial), trials
            )
            results = dict(zip(trials, scores, strict=True))
        return {
            (index, fold): results.get((params, fold))
            for index, params in enumerate(grid)
            for fold in folds
        }

    def _hold_out(self, params: Settings, fold: int) -> float | None:
        model = Trainer(self._train.filter(F.col(FOLD) != fold), self._features).fit(
            params
        )
        return evaluate_r2(model, self._train.filter(F.col(FOLD) == fold))


@dataclass(frozen=True)
class TuningResult:
    """Grid search result: each candidate's mean R-squared, and the best model refitted on the full training set."""

    family: Family
    mean_r2: Sequence[float | None]
    best_number: int
    model: Model

    @property
    def best(self) -> Candidate:
        """The best-scoring candidate."""
        return self.family.candidates[self.best_number]


def tune(trainer: Trainer, family: Family) -> TuningResult:
    """Run a cross-validated grid search over all of the family's candidates and refit the best one."""
    return refit_best(trainer, family, trainer.cross_validate(family))


def refit_best(trainer: Trainer, family: Family, scores: FoldScores) -> TuningResult:
    """Refit the candidate with the highest mean R-squared. Raises ``FitError`` if none has a score on every fold."""
    candidate_scores = (
        [scores[index, fold] for fold in ALL_FOLDS]
        for index in range(len(family.candidates))
    )
    mean_r2 = [
        None if None in fold_scores else fmean(fold_scores)
        for fold_scores in candidate_scores
    ]
    best_index = best_score_index(mean_r2)
    if best_index is None:
        raise FitError(
            f"No {family.name} candidate could be scored on all {N_FOLDS} folds"
        )
    return TuningResult(
        family, mean_r2, best_index, trainer.fit(family.candidates[best_index].settings)
    )


def best_score_index(scores: Sequence[float | None]) -> int | None:
    """Return the index of the highest score (the first on ties), or ``None`` if there is no valid score."""
    valid_indices = [
        index
        for index, score in enumerate(scores)
        if score is not None and not math.isnan(score)
    ]
    return max(valid_indices, key=lambda index: scores[index], default=None)


def predict_with_columns(
    model: Model, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``predicted``. Column pruning is pushed down to models that shuffle their input."""
    if isinstance(model, DeepTrees | NeighbourModel):
        return model.transform(df, keep_cols)
    return model.transform(df).select(*keep_cols, PREDICTED)


def evaluate_r2(model: Model, df: DataFrame) -> float | None:
    """Return the model's R-squared on labelled data, or ``None`` if there are fewer than two rows."""
    return (
        predict_with_columns(model, df, [LABEL])
        .agg(metrics.r2_score(F.col(LABEL), F.col(PREDICTED)))
        .first()[0]
    )
