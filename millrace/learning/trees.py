"""Decision trees, random forests and gradient-boosted trees on the feature vector column ``inputs``."""

import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning.tagging import validate_class_count, with_label_metadata
from millrace.options import require_choice, require_positive

# (regressor, classifier) for each ensemble type. The regressors use variance impurity.
_ESTIMATORS = {
    "tree": (regression.DecisionTreeRegressor, classification.DecisionTreeClassifier),
    "forest": (regression.RandomForestRegressor, classification.RandomForestClassifier),
    "boosted": (regression.GBTRegressor, classification.GBTClassifier),
}
ENSEMBLES = tuple(_ESTIMATORS)
INPUT_SUBSETS = ("auto", "all", "sqrt", "log2", "onethird")


@dataclass(frozen=True)
class TreeLearner:
    """Configures and fits an MLlib tree model.

    ``n_classes`` is 0 for regression. ``subset`` is the feature subset strategy used at each split.
    """

    ensemble: str
    n_classes: int
    depth: int = 5
    n_trees: int = 10
    max_bins: int = 32
    subset: str = "auto"
    learning_rate: float = 0.1
    seed: int = 5

    def __post_init__(self) -> None:
        require_choice("ensemble", self.ensemble, ENSEMBLES)
        require_choice("input subset", self.subset, INPUT_SUBSETS)
        validate_class_count(self.n_classes)
        require_positive(n_trees=self.n_trees, max_bins=self.max_bins)
        if self.ensemble == "boosted" and self.n_classes > 2:
            raise ValueError(
                f"boosted trees separate two classes, not {self.n_classes}"
            )

    def _estimator(self, label_col: str) -> Estimator:
        ensemble_params = {
            "tree": {},
            "forest": {"numTrees": self.n_trees, "featureSubsetStrategy": self.subset},
            "boosted": {"maxIter": self.n_trees, "stepSize": self.learning_rate},
        }
        regressor, classifier = _ESTIMATORS[self.ensemble]
        return (classifier if self.n_classes else regressor)(
            featuresCol="inputs",
            labelCol=label_col,
            maxDepth=self.depth,
            maxBins=self.max_bins,
            seed=self.seed,
            **ensemble_params[self.ensemble],
        )

    def fit(self, train: DataFrame, label_col: str) -> Model | None:
        """Fit a model whose ``transform`` adds a ``prediction`` column, or return None if ``train`` is empty.

        MLlib scans ``train`` several times before persisting a binned copy, so it is worth caching.
        """
        examples = with_label_metadata(
            train.select("inputs", label_col), label_col, self.n_classes
        )
        n_rows = examples.count()
        if not n_rows:
            return None
        if n_rows < self.max_bins:
            # MLlib rejects data with fewer rows than categories. Replicating all rows equally preserves the splits.
            copies = F.array_repeat(F.lit(0), math.ceil(self.max_bins / n_rows))
            examples = examples.withColumn("copy", F.explode(copies))
        return self._estimator(label_col).fit(examples)
