"""Pearson's chi-square tests for categorical columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.storage.scratch import checkpoint

# Spark SQL has no gamma function, so call the one in Spark's bundled Commons Math via reflection.
_P_VALUE_EXPR = (
    "double(reflect('org.apache.commons.math3.special.Gamma', 'regularizedGammaQ', "
    "degrees_of_freedom / 2D, statistic / 2D))"
)


def _with_p_value(test_results: DataFrame) -> DataFrame:
    """Add a ``p_value`` column. With zero degrees of freedom, the statistic is 0 and the p-value is 1."""
    return test_results.withColumn(
        "statistic", F.expr("if(degrees_of_freedom = 0, 0D, greatest(statistic, 0D))")
    ).withColumn("p_value", F.expr(f"if(statistic = 0, 1D, round({_P_VALUE_EXPR}, 6))"))


def goodness_of_fit_test(
    df: DataFrame, category_col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Test, per group, whether the observed non-null categories are uniformly distributed.

    Each row counts as one observation unless ``weight`` names a column of frequency weights.
    """
    return _with_p_value(
        df.filter(F.isnotnull(category_col))
        .groupBy(*by, category_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("observed"))
        .groupBy(*by)
        .agg(
            F.sum("observed").alias("n_rows"),
            F.count("*").alias("n_categories"),
            # The expected count is the mean, so the sum of squared deviations follows from the variance.
            F.expr("try_divide(var_pop(observed) * count(*), avg(observed))").alias(
                "statistic"
            ),
            (F.count("*") - 1).alias("degrees_of_freedom"),
        )
        .filter("n_rows > 0")
    )


def independence_test(
    df: DataFrame,
    first_col: str,
    second_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Test, per group, whether two categorical columns are independent, ignoring nulls in either.

    The statistic equals ``n * (sum(observed^2 / (row total * column total)) - 1)``. Empty cells
    contribute nothing to the sum, so the dense contingency table is never materialized.
    """
    observed_counts = checkpoint(
        df.dropna(subset=[*by, first_col, second_col])
        .groupBy(*by, first_col, second_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("observed"))
        .filter("observed > 0")
    )
    counts_with_totals = observed_counts
    for category_col, total_col in (
        (first_col, "first_total"),
        (second_col, "second_total"),
    ):
        marginal_totals = observed_counts.groupBy(*by, category_col).agg(
            F.sum("observed").alias(total_col)
        )
        counts_with_totals = lookup_join(
            counts_with_totals, marginal_totals, [*by, category_col]
        )

    first_fraction = F.expr("observed / first_total")
    second_fraction = F.expr("observed / second_total")
    # The fractions sum to 1 within each category, so their overall sum is the number of categories.
    n_first, n_second = (
        F.round(F.sum(fraction)).cast("bigint")
        for fraction in (first_fraction, second_fraction)
    )
    return _with_p_value(
        counts_with_totals.groupBy(*by)
        .agg(
            F.sum("observed").alias("n_rows"),
            (F.sum("observed") * (F.sum(first_fraction * second_fraction) - 1)).alias(
                "statistic"
            ),
            ((n_first - 1) * (n_second - 1)).alias("degrees_of_freedom"),
        )
        .filter("n_rows > 0")
    )


def feature_independence_test(
    df: DataFrame, features_col: str, label_col: str
) -> DataFrame:
    """Test each categorical feature in an array against the label. ``category_no`` is its 1-based index."""
    exploded_df = df.select(
        label_col, F.posexplode(features_col).alias("position", "code")
    )
    indexed_df = exploded_df.withColumn("category_no", F.col("position") + 1)
    return independence_test(indexed_df, "code", label_col, by=["category_no"]).drop(
        "n_rows"
    )
