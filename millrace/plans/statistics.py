"""Jobs that compute summary statistics, correlation matrices and chi-square tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import is_finite_vector
from millrace.plans.examples import (
    CATEGORY_ARITIES,
    N_FEATURES,
    read_finite_points,
    has_valid_label,
)
from millrace.sources.tables import read_table
from millrace.stats import chi_square, correlation, summaries


def column_summary(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Summarize every feature: count, mean, variance, range, non-zeros and norms."""
    return summaries.summarize_columns(
        read_finite_points(spark, data_dir, n_features), "features"
    )


def pearson_matrix(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of every pair of features."""
    return correlation.pearson(
        read_finite_points(spark, data_dir, n_features), "features", n_features
    )


def spearman_matrix(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute the Spearman correlation of every pair of features, using exact ranks."""
    return correlation.spearman(
        read_finite_points(spark, data_dir, n_features),
        "point_id",
        "features",
        n_features,
    )


def chi_square_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each categorical feature for independence from the binary label."""
    has_all_categories = is_finite_vector(F.col("categories"), len(CATEGORY_ARITIES))
    points = read_table(spark, data_dir, "points").filter(
        has_all_categories & has_valid_label("binary_label")
    )
    return chi_square.feature_independence_test(points, "categories", "binary_label")


def chi_square_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test record keys and values separately for goodness of fit to a uniform distribution."""
    records = read_table(spark, data_dir, "kv_records")
    unpivoted = records.unpivot([], ["rec_key", "rec_value"], "column_name", "text")
    return chi_square.goodness_of_fit_test(unpivoted, "text", by=["column_name"])


def chi_square_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether search word and country are independent in ``uservisits``."""
    visits = read_table(spark, data_dir, "uservisits")
    return chi_square.independence_test(visits, "search_word", "country_code")
