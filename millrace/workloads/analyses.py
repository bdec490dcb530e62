"""Workloads without a test set: statistics, linear algebra, text models and pattern mining."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.generators import lists, matrices, points
from millrace.learning import embeddings, graph, lda, mixture
from millrace.linalg import decomposition, products
from millrace.mining import itemsets, sequences
from millrace.stats import chi_square, correlation, summaries
from millrace.workloads.base import TimedWorkload


@dataclass(frozen=True)
class MatrixWorkload(TimedWorkload):
    num_rows: int = 100_000
    num_cols: int = 50

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return points.vectors(
            spark, self.num_rows, self.num_cols, "normal", seed, self.num_partitions
        )


class ColumnSummary(MatrixWorkload):
    def compute(self, df: DataFrame) -> DataFrame:
        return summaries.summarize_columns(df, "features")


class PearsonCorrelation(MatrixWorkload):
    def compute(self, df: DataFrame) -> DataFrame:
        return correlation.pearson(df, "features", self.num_cols)


class SpearmanCorrelation(MatrixWorkload):
    def compute(self, df: DataFrame) -> DataFrame:
        return correlation.spearman(df, "row_id", "features", self.num_cols)


@dataclass(frozen=True)
class SVD(MatrixWorkload):
    rank: int = 10

    def compute(self, df: DataFrame) -> DataFrame:
        components = decomposition.singular_axes(df, "features", self.rank)
        return decomposition.project(
            df, "features", components.vectors / components.values[:, None], "u"
        )


class PCA(SVD):
    def compute(self, df: DataFrame) -> DataFrame:
        components = decomposition.principal_axes(df, "features", self.rank)
        return decomposition.project(df, "features", components.vectors, "projections")


class FeatureIndependence(MatrixWorkload):
    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return points.class_points(
            spark,
            self.num_rows,
            self.num_cols,
            kind="categorical",
            zero_share=0.5,
            seed=seed,
            partitions=self.num_partitions,
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return chi_square.feature_independence_test(df, "features", "binary_label")


class TableIndependence(MatrixWorkload):
    """Runs a chi-square independence test on a contingency table of uniform random weights."""

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        vectors_df = points.vectors(
            spark, self.num_rows, self.num_cols, "uniform", seed, self.num_partitions
        )
        return vectors_df.select(
            "row_id", F.posexplode("features").alias("column_no", "weight")
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return chi_square.independence_test(df, "row_id", "column_no", weight="weight")


@dataclass(frozen=True)
class GoodnessOfFit(TableIndependence):
    num_cols: int = 1

    def compute(self, df: DataFrame) -> DataFrame:
        return chi_square.goodness_of_fit_test(df, "row_id", weight="weight")


@dataclass(frozen=True)
class BlockMatrixMultiply(TimedWorkload):
    """Multiplies an m x k matrix by a k x n matrix."""

    m: int = 2000
    k: int = 1000
    n: int = 1000
    block_size: int = 1024

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        left = matrices.block_matrix(
            spark, self.m, self.k, self.block_size, 2 * seed, self.num_partitions
        )
        right = matrices.block_matrix(
            spark, self.k, self.n, self.block_size, 2 * seed + 1, self.num_partitions
        )
        return left.withColumn("is_left", F.lit(True)).union(
            right.withColumn("is_left", F.lit(False))
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return products.multiply_blocks(
            df.filter("is_left"), df.filter("NOT is_left"), self.block_size
        )


@dataclass(frozen=True)
class GaussianMixtureClustering(TimedWorkload):
    num_examples: int = 100_000
    num_features: int = 10
    num_centers: int = 20
    num_iterations: int = 20

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return points.mixture_points(
            spark,
            self.num_examples,
            self.num_features,
            self.num_centers,
            seed,
            self.num_partitions,
        ).points

    def compute(self, df: DataFrame) -> mixture.GaussianMixture | None:
        return mixture.fit_gaussian_mixture(
            df, "row_id", self.num_centers, self.num_iterations, seed=self.random_seed
        )


@dataclass(frozen=True)
class PowerIterationClustering(TimedWorkload):
    num_examples: int = 100_000
    node_degree: int = 20
    num_centers: int = 40
    num_iterations: int = 20

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return matrices.ring_graph(
            spark, self.num_examples, self.node_degree, self.num_partitions
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return graph.power_iteration_clusters(df, self.num_centers, self.num_iterations)


@dataclass(frozen=True)
class TopicModel(TimedWorkload):
    num_documents: int = 5000
    num_vocab: int = 10_000
    document_length: int = 100
    num_topics: int = 20
    num_iterations: int = 20
    optimizer: Literal["em", "online"] = "em"

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return lists.term_counts(
            spark,
            self.num_documents,
            self.num_vocab,
            self.document_length,
            seed,
            self.num_partitions,
        ).selectExpr(
            "doc_no AS doc_id", "inline(arrays_zip(terms, term_counts)) AS (row, count)"
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return lda.fit_term_topics(
            df,
            self.num_vocab,
            self.optimizer,
            self.num_topics,
            self.num_iterations,
            self.random_seed,
        ).term_weights


@dataclass(frozen=True)
class WordVectors(TimedWorkload):
    num_sentences: int = 100_000
    num_words: int = 10_000
    vector_size: int = 100
    num_iterations: int = 3
    min_count: int = 5

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return lists.sentences(
            spark, self.num_sentences, self.num_words, seed, self.num_partitions
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return embeddings.word_vectors(
            df, "row_id", self.vector_size, self.min_count, passes=self.num_iterations
        )


@dataclass(frozen=True)
class FrequentItemsets(TimedWorkload):
    num_baskets: int = 500_000
    num_items: int = 1000
    avg_basket_size: float = 10
    min_support: float = 0.01

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return lists.baskets(
            spark,
            self.num_baskets,
            self.num_items,
            self.avg_basket_size,
            seed,
            self.num_partitions,
        ).withColumnRenamed("item_codes", "items")

    def compute(self, df: DataFrame) -> DataFrame:
        return itemsets.frequent_itemsets(df, self.min_support)


@dataclass(frozen=True)
class FrequentSequences(TimedWorkload):
    num_sequences: int = 500_000
    num_items: int = 500
    avg_sequence_size: float = 5
    avg_itemset_size: float = 2
    min_support: float = 0.5
    max_pattern_len: int = 10
    max_local_proj_db_size: int = sequences.MAX_LOCAL_ITEMS

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        sequences_df = lists.sequences(
            spark,
            self.num_sequences,
            self.num_items,
            mean_length=self.avg_sequence_size,
            mean_set_size=self.avg_itemset_size,
            seed=seed,
            partitions=self.num_partitions,
        )
        return sequences_df.selectExpr(
            "row_id AS owner", "posexplode(itemsets) AS (set_no, items)"
        )

    def compute(self, df: DataFrame) -> DataFrame:
        return sequences.frequent_sequences(
            df,
            ["set_no"],
            self.min_support,
            self.max_pattern_len,
            self.max_local_proj_db_size,
        )
