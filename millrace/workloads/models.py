"""Workloads that train a model and evaluate it on the training and test sets."""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.generators import pairs, points
from millrace.generators.tree_points import tree_points
from millrace.learning import linear, metrics
from millrace.learning.bayes import fit_naive_bayes
from millrace.learning.centres import fit_kmeans, with_nearest_centre
from millrace.learning.descent import GradientDescent
from millrace.learning.factorization import factorize
from millrace.learning.labels import random_fold, train_fold
from millrace.learning.ratings import clamp_preference
from millrace.learning.tagging import vector_with_metadata
from millrace.learning.trees import TreeLearner
from millrace.workloads.base import Metrics, Workload, timed

Scorer = Callable[[DataFrame], DataFrame]


def _rmse(prediction: Column, label: str) -> Column:
    return metrics.rmse(prediction, F.col(label))


def _accuracy(prediction: Column, label: str = "binary_label") -> Column:
    return metrics.accuracy(prediction, F.col(label))


@dataclass(frozen=True)
class ModelWorkload(Workload):
    @abstractmethod
    def fit(self, train_df: DataFrame) -> Scorer:
        """Train the model and return a function that computes its evaluation metric on a DataFrame."""

    def trial(self, df: DataFrame) -> Metrics:
        train_df = train_fold(df)
        test_df = df.filter(F.col("fold") == "test")
        scorer, training_time = timed(lambda: self.fit(train_df))
        training_metric, scoring_time = timed(lambda: scorer(train_df).first()[0])
        return {
            "trainingTime": training_time,
            "testTime": scoring_time,
            "trainingMetric": training_metric,
            "testMetric": scorer(test_df).first()[0],
        }


@dataclass(frozen=True)
class ExampleWorkload(ModelWorkload):
    """Trains on approximately ``num_examples`` rows, using an 80/20 train/test split."""

    num_examples: int = 100_000
    num_features: int = 20

    @abstractmethod
    def examples(
        self, spark: SparkSession, n_rows: int, **generator_kwargs: int
    ) -> DataFrame:
        """Generate examples. ``generator_kwargs`` holds ``width``, ``seed`` and ``partitions``."""

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        generator_kwargs = {
            "width": self.num_features,
            "seed": seed,
            "partitions": self.num_partitions,
        }
        examples_df = self.examples(
            spark, self.num_examples * 5 // 4, **generator_kwargs
        )
        return examples_df.withColumn("fold", random_fold(["row_id"], 0.2, seed))


@dataclass(frozen=True)
class LinearWorkload(ExampleWorkload):
    optimizer: Literal["sgd", "l-bfgs", "auto"] = "sgd"
    reg_type: Literal["none", "l1", "l2", "elastic-net"] = "l2"
    reg_param: float = 0.1
    elastic_net_param: float = 0.0
    num_iterations: int = 20
    step_size: float = 0.001

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.reg_type == "elastic-net" and self.optimizer == "sgd":
            raise ValueError("gradient descent does not offer the elastic-net penalty")

    @property
    def penalty(self) -> str | float:
        return (
            self.elastic_net_param if self.reg_type == "elastic-net" else self.reg_type
        )

    def descend(self, train_df: DataFrame, label: str, loss: str) -> linear.LinearModel:
        optimizer = GradientDescent(
            loss,
            penalties=[self.penalty],
            strength=self.reg_param,
            step_size=self.step_size,
            steps=self.num_iterations,
            intercept=loss == "squared",
        )
        return optimizer.fit(train_df, label)[self.penalty]


@dataclass(frozen=True)
class Regression(LinearWorkload):
    intercept: float = 0.2
    label_noise: float = 0.1

    def examples(
        self, spark: SparkSession, n_rows: int, **generator_kwargs: int
    ) -> DataFrame:
        return points.linear_points(
            spark,
            n_rows,
            intercept=self.intercept,
            noise=self.label_noise,
            **generator_kwargs,
        )

    def fit(self, train_df: DataFrame) -> Scorer:
        if self.optimizer == "sgd":
            model = self.descend(train_df, "response", "squared")
        else:
            model = linear.fit_linear_regression(
                train_df, "response", self.penalty, self.reg_param, self.num_iterations
            )
        return lambda df: df.agg(_rmse(model.margin(), "response"))


@dataclass(frozen=True)
class Classification(LinearWorkload):
    loss: Literal["logistic", "hinge"] = "logistic"
    per_negative: float = 0.3
    feature_noise: float = 1.0

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.loss == "hinge" and self.optimizer != "sgd":
            raise ValueError("the hinge loss needs the optimizer 'sgd'")

    def examples(
        self, spark: SparkSession, n_rows: int, **generator_kwargs: int
    ) -> DataFrame:
        return points.class_points(
            spark,
            n_rows,
            zero_share=self.per_negative,
            shift=self.feature_noise,
            **generator_kwargs,
        )

    def fit(self, train_df: DataFrame) -> Scorer:
        if self.optimizer == "sgd":
            model = self.descend(train_df, "binary_label", self.loss)
        else:
            model = linear.fit_logistic_regression(
                train_df,
                "binary_label",
                self.penalty,
                strength=self.reg_param,
                max_iterations=self.num_iterations,
                intercept=self.reg_type == "elastic-net",
            )
        return lambda df: df.agg(_accuracy(model.label()))


@dataclass(frozen=True)
class NaiveBayesClassification(ExampleWorkload):
    model_type: Literal["multinomial", "bernoulli"] = "multinomial"
    nb_lambda: float = 1.0
    per_negative: float = 0.3
    feature_noise: float = 1.0

    def examples(
        self, spark: SparkSession, n_rows: int, **generator_kwargs: int
    ) -> DataFrame:
        generator_kwargs["zero_share"] = self.per_negative
        if self.model_type == "bernoulli":
            return points.binary_points(spark, n_rows, **generator_kwargs)
        return points.class_points(
            spark, n_rows, kind="absolute", shift=self.feature_noise, **generator_kwargs
        )

    def fit(self, train_df: DataFrame) -> Scorer:
        model = fit_naive_bayes(
            train_df, "binary_label", self.model_type, self.nb_lambda
        )
        return lambda df: model.score(df).agg(_accuracy(F.col("prediction")))


@dataclass(frozen=True)
class TreeWorkload(ExampleWorkload):
    """Trains a tree-based model. ``label_type`` is the number of classes, or 0 for regression."""

    ensemble_type: Literal["tree", "forest", "boosted"] = "forest"
    label_type: int = 2
    num_trees: int = 10
    tree_depth: int = 5
    max_bins: int = 32
    feature_subset_strategy: str = "auto"
    frac_categorical_features: float = 0.5
    frac_binary_features: float = 0.5

    def __post_init__(self) -> None:
        super().__post_init__()
        self.learner()

    def learner(self) -> TreeLearner:
        return TreeLearner(
            self.ensemble_type,
            n_classes=self.label_type,
            depth=self.tree_depth,
            n_trees=self.num_trees,
            max_bins=self.max_bins,
            subset=self.feature_subset_strategy,
            seed=self.random_seed,
        )

    def examples(
        self, spark: SparkSession, n_rows: int, **generator_kwargs: int
    ) -> DataFrame:
        dataset = tree_points(
            spark,
            n_rows,
            n_classes=self.label_type,
            depth=self.tree_depth,
            categorical_share=self.frac_categorical_features,
            binary_share=self.frac_binary_features,
            **generator_kwargs,
        )
        feature_vector = vector_with_metadata(F.col("features"), dataset.arities)
        return dataset.points.select("row_id", "label", feature_vector)

    def fit(self, train_df: DataFrame) -> Scorer:
        model = self.learner().fit(train_df, "label")
        metric = _accuracy if self.label_type else _rmse
        return lambda df: model.transform(df).agg(metric(F.col("prediction"), "label"))


@dataclass(frozen=True)
class KMeansClustering(ExampleWorkload):
    num_centers: int = 20
    num_iterations: int = 20

    def examples(
        self, spark: SparkSession, n_rows: int, **generator_kwargs: int
    ) -> DataFrame:
        return points.cluster_points(
            spark, n_rows, n_centres=self.num_centers, **generator_kwargs
        ).points

    def fit(self, train_df: DataFrame) -> Scorer:
        centroids = fit_kmeans(
            train_df, self.num_centers, self.num_iterations, self.random_seed
        )
        cost = metrics.root_mean_square(F.col("centre_distance"))
        return lambda df: with_nearest_centre(df, "row_id", centroids).agg(cost)


@dataclass(frozen=True)
class MatrixFactorization(ModelWorkload):
    num_ratings: int = 500_000
    num_users: int = 60_000
    num_products: int = 50_000
    num_iterations: int = 10
    rank: int = 10
    reg_param: float = 0.1
    implicit_prefs: bool = False

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return pairs.ratings(
            spark,
            self.num_ratings,
            self.num_users,
            self.num_products,
            implicit=self.implicit_prefs,
            seed=seed,
            partitions=self.num_partitions,
        )

    def fit(self, train_df: DataFrame) -> Scorer:
        model = factorize(
            train_df,
            "rating",
            implicit=self.implicit_prefs,
            rank=self.rank,
            iterations=self.num_iterations,
            strength=self.reg_param,
            seed=self.random_seed,
        )
        prediction = (
            clamp_preference(F.col("prediction"))
            if self.implicit_prefs
            else F.col("prediction")
        )
        return lambda df: model.predict(df).agg(_rmse(prediction, "rating"))
