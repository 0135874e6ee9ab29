"""Default hyperparameters, search bounds and MLlib estimators for the six classifier families."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassifier,
)

LOGISTIC = "logistic"
FOREST = "forest"
BOOSTED = "boosted"

# Class imbalance strategies (leavers are the minority): synthetic oversampling, class weights, or,
# for forests, a class-balanced bootstrap sample per tree.
OVERSAMPLE = "oversample"
WEIGHTS = "weights"
BAGS = "bags"

# Class probabilities, the only output column of a fitted classifier.
VOTE_COLUMN = "_vote"

_INTEGER_PARAMS = ("trees", "depth")

# Used by ``Settings.cost``: the number of passes in a logistic fit, and the number of forest
# trees that cost as much as one boosted tree, since forest trees share their passes.
_LOGISTIC_PASSES = 10
_TREES_PER_PASS = 5


@dataclass(frozen=True)
class Settings:
    """The full training configuration, excluding the data and the seed.

    ``boost_leavers`` additionally weights leavers by the original stayer-to-leaver ratio, and
    ``leaver_weight`` by a fixed factor. Only ``trees`` and ``depth`` limit the model size. A
    boosted model is sent to every executor, so choose them with the row count in mind. The
    learning rate and the row and column sampling rates apply only to boosting.
    """

    learner: str
    balancing: str = OVERSAMPLE
    boost_leavers: bool = False
    leaver_weight: float = 1.0
    trees: int = 100
    depth: int = 30
    learning_rate: float = 0.1
    row_sample: float = 1.0
    column_sample: float = 1.0
    inverse_penalty: float = 1.0
    most_iterations: int = 1000

    def __post_init__(self) -> None:
        if self.learner not in (LOGISTIC, FOREST, BOOSTED):
            raise ValueError(f"unknown learner {self.learner!r}")
        if self.balancing not in (OVERSAMPLE, WEIGHTS, BAGS):
            raise ValueError(f"unknown balancing {self.balancing!r}")
        if self.balancing == BAGS and self.learner != FOREST:
            raise ValueError("only a forest can give every tree a bag of its own")

    def cost(self) -> float:
        """Estimate the training cost in passes over the data; meaningful only for ranking."""
        if self.learner == LOGISTIC:
            return _LOGISTIC_PASSES
        return (
            self.depth
            * self.trees
            / (1 if self.learner == BOOSTED else _TREES_PER_PASS)
        )

    def as_json(self) -> str:
        """Serialise all settings as a JSON object."""
        return json.dumps(asdict(self))

    def adjusted(self, overrides: Mapping[str, float]) -> Self:
        """Return a copy with ``overrides``; trees and depth round half to even, minimum 1."""
        params = {
            name: max(1, round(value)) if name in _INTEGER_PARAMS else value
            for name, value in overrides.items()
        }
        return replace(self, **params)

    def estimator(self, total_weight: float, seed: int) -> ProbabilisticClassifier:
        """Build the MLlib estimator; it expects ``label``, ``weight`` and a ``features`` vector."""
        if self.learner == FOREST:
            raise ValueError("forests are not fitted by MLlib")
        estimator = (
            self._learner(total_weight, seed)
            .setWeightCol("weight")
            .setProbabilityCol(VOTE_COLUMN)
        )
        return estimator.setRawPredictionCol("").setPredictionCol("")

    def _learner(self, total_weight: float, seed: int) -> ProbabilisticClassifier:
        if self.learner == LOGISTIC:
            # MLlib averages the loss over the rows, so divide the penalty by their total weight.
            return LogisticRegression(
                regParam=1 / (self.inverse_penalty * total_weight),
                standardization=False,
                maxIter=self.most_iterations,
                tol=1e-4,
            )
        return GBTClassifier(
            maxIter=self.trees,
            stepSize=self.learning_rate,
            featureSubsetStrategy=str(float(self.column_sample)),
            maxDepth=self.depth,
            subsamplingRate=self.row_sample,
            seed=seed,
        )


@dataclass(frozen=True)
class Family:
    """A model type with its default settings and hyperparameter search bounds."""

    name: str
    defaults: Settings
    bounds: Mapping[str, tuple[float, float]]
    tree_scale: float = 1.0
    depth_scale: float = 1.0

    def scaled(self, tree_scale: float, depth_scale: float = 1.0) -> Self:
        """Return a copy with tree counts and depths scaled down by the given factors."""
        if not (0 < tree_scale <= 1 and 0 < depth_scale <= 1):
            raise ValueError("model size factors must lie in (0, 1]")
        return replace(self, tree_scale=tree_scale, depth_scale=depth_scale)

    def settings(self, overrides: Mapping[str, float] | None = None) -> Settings:
        """Return the scaled settings for a point in the search space, or the scaled defaults."""
        params = {
            "trees": self.defaults.trees,
            "depth": self.defaults.depth,
            **(overrides or {}),
        }
        if self.defaults.learner != LOGISTIC:
            params["trees"] *= self.tree_scale
            params["depth"] *= self.depth_scale
        return self.defaults.adjusted(params)

    def largest(self) -> Settings:
        """Return the settings with every tuned hyperparameter at its upper bound."""
        return self.settings({name: high for name, (_, high) in self.bounds.items()})


_FOREST_BOUNDS = {"trees": (50, 300), "depth": (2, 30)}
_RATE_BOUNDS = {"learning_rate": (0.01, 0.3)}
_SAMPLE_BOUNDS = {"row_sample": (0.5, 1.0), "column_sample": (0.5, 1.0)}

# Unscaled model families, listed in tie-breaking order.
FAMILIES = {
    family.name: family
    for family in (
        Family(
            "boosted_fast",
            Settings(BOOSTED, boost_leavers=True, depth=6, learning_rate=0.3),
            {"trees": (50, 300), "depth": (2, 10), **_RATE_BOUNDS, **_SAMPLE_BOUNDS},
        ),
        Family("random_forest", Settings(FOREST), _FOREST_BOUNDS),
        Family("logistic", Settings(LOGISTIC), {"inverse_penalty": (1e-6, 10.0)}),
        Family(
            "boosted_medium",
            Settings(BOOSTED, depth=5, learning_rate=0.1),
            {"trees": (50, 500), "depth": (3, 12), **_RATE_BOUNDS, **_SAMPLE_BOUNDS},
        ),
        Family(
            "boosted_slow",
            Settings(BOOSTED, trees=1000, depth=6, learning_rate=0.03),
            {"trees": (50, 500), "depth": (3, 10), **_RATE_BOUNDS},
        ),
        Family("balanced_forest", Settings(FOREST, BAGS), _FOREST_BOUNDS),
    )
}

# The cheapest class-balanced model: no nearest-neighbour search and only a few passes.
WEIGHTED_LOGISTIC = Settings(LOGISTIC, WEIGHTS)
