import pickle
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millrace.learning.factorization import (
    _LeastSquares,
    _pack_block,
    factorize,
    rating_blocks,
)
from millrace.plans import recommendation
from tests.support import (
    assert_rows_equal,
    to_sorted_rows,
    read_table_rows,
    write_tables,
)

LARGE_ID = 2**40


def read_factors(output_dir, id_col: str) -> pd.Series:
    return (
        pd.read_parquet(output_dir / f"rating_{id_col[:-3]}_factors")
        .set_index(id_col)
        .factors.sort_index()
    )


def test_predictions_beat_mean_baseline_and_match_stored_factors(
    spark, sample_dir, tmp_path
):
    scored = recommendation.factorize_ratings(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    train_mean = scored.rating[scored.fold == "train"].mean()
    for fold, max_error_ratio in (("train", 0.5), ("test", 0.75)):
        rows = scored[scored.fold == fold]
        assert np.linalg.norm(
            rows.prediction - rows.rating
        ) <= max_error_ratio * np.linalg.norm(train_mean - rows.rating)
    user_factors, product_factors = (
        np.stack(read_factors(tmp_path, id_col)[scored[id_col]])
        for id_col in scored.columns[:2]
    )
    assert np.allclose(scored.prediction, (user_factors * product_factors).sum(axis=1))


def test_held_out_ratings_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    ratings = read_table_rows(sample_dir, "ratings")
    for row in ratings:
        if row["fold"] == "test" and row["rating"]:
            row["rating"] *= -1
    changed_dir = write_tables(tmp_path, ratings=ratings[::-1])
    before, after = (
        recommendation.factorize_ratings(spark, data_dir)
        .orderBy("user_id", "product_id")
        .toPandas()
        for data_dir in (sample_dir, changed_dir)
    )
    assert np.allclose(before.prediction, after.prediction, rtol=0, atol=1e-6)


def test_implicit_feedback_scores_liked_pairs_higher(spark, sample_dir):
    scored = recommendation.factorize_implicit_feedback(spark, sample_dir).toPandas()
    assert scored.prediction.between(0, 1).all()
    means = scored.groupby(["fold", "liked"]).prediction.mean()
    for fold in ("train", "test"):
        assert means[fold, 1.0] >= 1.5 * means[fold, 0.0] > 0


def test_handles_large_ids_duplicates_leakage_and_cold_starts(spark, odd_dir):
    pairs = [
        (1, 10, "train"),
        (1, 11, "test"),
        (LARGE_ID, 11, "train"),
        (LARGE_ID, 10, "test"),
        (LARGE_ID + 1, -(2**35), "train"),
    ]
    explicit = recommendation.factorize_ratings(spark, odd_dir).where(
        "NOT isnan(prediction)"
    )
    assert_rows_equal(
        explicit.drop("prediction"),
        [(*p, r) for p, r in zip(pairs, (3.0, 1.0, 3.0, 3.5, 0.0))],
    )
    implicit = recommendation.factorize_implicit_feedback(spark, odd_dir)
    assert_rows_equal(
        implicit.drop("prediction"),
        [(*p, r) for p, r in zip(pairs, (1.0, 0.0, 1.0, 1.0, 0.0))],
    )
    assert implicit.where(f"user_id = {LARGE_ID + 1}").first().prediction == 0


@pytest.mark.parametrize(
    "job", [recommendation.recommend_products, recommendation.recommend_users]
)
def test_recommendations_match_brute_force_top_ten(spark, sample_dir, tmp_path, job):
    top_k = job(spark, sample_dir, str(tmp_path)).toPandas()
    query_col, _, candidate_col, _ = top_k.columns
    top_k = top_k.sort_values([query_col, "place"])
    queries = read_factors(tmp_path, query_col)
    candidates = read_factors(tmp_path, candidate_col)
    ranking = np.argsort(
        -(np.stack(queries) @ np.stack(candidates).T).round(12), axis=1, kind="stable"
    )
    assert (
        top_k[candidate_col].tolist()
        == candidates.index.values[ranking[:, :10]].ravel().tolist()
    )

    held_out = pd.DataFrame(read_table_rows(sample_dir, "ratings")).query(
        "fold == 'test'"
    )
    assert held_out.merge(top_k).rating.mean() > held_out.rating.mean()


@pytest.fixture
def bestseller(spark):
    """Return skewed ratings in which every user rates product 0 (the hot key) and two other products."""
    pairs = spark.range(600).selectExpr(
        "id AS user_id", "explode(array(0, 1 + id % 7, 8 + id % 11)) AS product_id"
    )
    return pairs.selectExpr("*", "double(pmod(user_id * 3 + product_id, 5)) AS rating")


def test_hot_product_ratings_are_spread_across_partitions(spark, bestseller):
    products = spark.range(19).selectExpr("id AS product_id", "id AS row")
    rows = (
        rating_blocks(bestseller, "rating", products, 6)
        .selectExpr("spark_partition_id()", "parcel")
        .collect()
    )
    hot_key_counts = {
        partition_id: np.sum(pickle.loads(payload)["products"] == 0)
        for partition_id, payload in rows
    }
    assert sum(hot_key_counts.values()) == 600 and max(hot_key_counts.values()) < 150


@pytest.mark.parametrize("implicit", [False, True])
def test_user_factors_solve_normal_equations_regardless_of_partitioning(
    bestseller, implicit
):
    default_model, sharded_model = (
        factorize(bestseller, "rating", implicit, rank=3, iterations=2, **size_options)
        for size_options in ({}, {"block_values": 3000, "shard_values": 50})
    )
    assert_rows_equal(
        sharded_model.predict(bestseller),
        to_sorted_rows(default_model.predict(bestseller)),
    )

    product_factors = np.array(
        [factors for _, factors in sorted(default_model.products.collect())]
    )
    ratings, rated_mask = np.zeros(19), np.zeros(19)
    for _, product_id, rating in bestseller.where("user_id = 1").collect():
        ratings[product_id], rated_mask[product_id] = rating, rating > 0 or not implicit
    weights, targets = (1 + ratings, rated_mask) if implicit else (rated_mask, ratings)
    normal_matrix = (
        product_factors.T * weights
    ) @ product_factors + 0.1 * rated_mask.sum() * np.eye(3)
    expected = np.linalg.solve(normal_matrix, product_factors.T @ (weights * targets))
    assert default_model.users.where("user_id = 1").first().factors == pytest.approx(
        expected
    )


def test_large_block_is_solved_exactly_with_bounded_memory():
    rng = np.random.default_rng(0)
    n_users = 25_000
    n_products = 20
    ratings = rng.random((n_users, n_products))
    products = rng.random((n_products, 10))
    user_ids, product_ids = np.divmod(rng.permutation(ratings.size), n_products)
    block = _pack_block(
        pa.table(
            {
                "user_id": user_ids,
                "row": product_ids,
                "rating": ratings[user_ids, product_ids],
            }
        )
    )

    tracemalloc.start()
    equations, _ = _LeastSquares(10, 0.1, False).product_equations(
        np.zeros((10, 10)), block, products
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 16 << 20

    users = np.linalg.solve(
        products.T @ products + 0.1 * n_products * np.eye(10), products.T @ ratings.T
    ).T
    gram_matrices = np.tile((users.T @ users)[np.triu_indices(10)], (n_products, 1))
    assert equations == pytest.approx(
        np.column_stack([gram_matrices, ratings.T @ users, [n_users] * n_products])
    )


def test_rank_is_configurable(spark, odd_dir, tmp_path):
    recommendation.factorize_ratings(
        spark, odd_dir, str(tmp_path), rank=3, iterations=2
    )
    assert np.stack(read_factors(tmp_path, "user_id")).shape == (3, 3)
