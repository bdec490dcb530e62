import numpy as np
import pytest

from millrace.generators.matrices import block_matrix
from millrace.linalg import products, top_products
from millrace.plans import matrices, matrices_sql
from millrace.session import create_small_dataframe
from millrace.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_finite_examples,
    get_job_result,
    read_table_rows,
)

JOBS = {
    matrices.block_matrix_product: matrices_sql.BLOCK_PRODUCT,
    matrices.sparse_matrix_product: matrices_sql.TWO_STEP_SIMILARITIES,
}


def normalize_signs(vectors):
    return (
        vectors
        * np.sign([vector[np.abs(vector).argmax()] for vector in vectors])[:, None]
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, data_dir, among=JOBS), JOBS[job], data_dir
    )


def test_svd_matches_numpy(spark, data_dir):
    _, matrix = read_finite_examples(data_dir)
    result = matrices.truncated_svd(spark, data_dir).toPandas()
    s, v, u = (
        result[result.factor == factor]
        .pivot(index="component_no", columns="row_id", values="entry")
        .values
        for factor in "svu"
    )
    _, singular_values, right_vectors = np.linalg.svd(matrix, full_matrices=False)
    assert s[:, 0] == pytest.approx(singular_values[:10])
    assert v == pytest.approx(normalize_signs(right_vectors[:10]), abs=1e-9)
    assert np.allclose(v @ matrix.T, s * u, rtol=0, atol=1e-9)


def test_svd_drops_negligible_components(spark, odd_dir):
    rank = np.linalg.matrix_rank(read_finite_examples(odd_dir)[1], rtol=1e-6)
    assert (
        matrices.truncated_svd(spark, odd_dir, k=16).where("factor = 's'").count()
        == rank
        < 16
    )


def test_pca_matches_numpy_and_stores_its_components(spark, sample_dir, tmp_path):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    _, singular_values, right_vectors = np.linalg.svd(
        matrix - matrix.mean(0), full_matrices=False
    )
    components = normalize_signs(right_vectors[:50])

    result = matrices.pca_projection(spark, sample_dir, str(tmp_path)).toPandas()
    result = result.sort_values(["vec_id", "component_no"])
    assert np.allclose(
        result.projection, (matrix @ components.T).ravel(), rtol=0, atol=1e-9
    )
    assert np.allclose(
        result.explained_share[:50],
        singular_values[:50] ** 2 / (singular_values**2).sum(),
    )
    stored = (
        Warehouse(spark, str(tmp_path))
        .read("principal_components")
        .orderBy("component_no")
    )
    assert np.allclose(
        [row.component for row in stored.collect()], components, rtol=0, atol=1e-9
    )


def test_pca_of_two_distinct_vectors_has_one_significant_component(spark, odd_dir):
    projections = matrices.pca_projection(spark, odd_dir).where(
        "explained_share > 1e-9"
    )
    float32_tenth = float(np.float32(0.1))
    assert_rows_equal(
        projections,
        [(1, 1, float32_tenth, 1.0), (2, 1, float32_tenth, 1.0), (3, 1, 1.0, 1.0)],
    )


def test_dense_product_with_hot_keys_and_small_arrow_batches(
    spark, configure, monkeypatch
):
    def to_dense(blocks):
        matrix = np.zeros((12, 12))
        for block in (row.asDict() for row in blocks.collect()):
            cells = np.reshape(block["cells"], (block.get("n_cols", 3), -1)).T
            row_start = 3 * block["block_row"]
            col_start = 3 * block["block_col"]
            matrix[
                row_start : row_start + cells.shape[0],
                col_start : col_start + cells.shape[1],
            ] = cells
        return matrix

    monkeypatch.setattr(products, "_SLICE_SPAN", 6)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    left = block_matrix(spark, 10, 11, 3, seed=1)
    right = block_matrix(spark, 11, 8, 3, seed=2)
    assert to_dense(products.multiply_blocks(left, right, 3)) == pytest.approx(
        to_dense(left) @ to_dense(right)
    )


@pytest.mark.parametrize("block_values", [30, 10_000])
def test_top_dot_products_match_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(top_products, "_PROBE_ROWS", 5)
    rng = np.random.default_rng(4)
    queries = np.vstack([rng.integers(-3, 4, (25, 3)), [0, 0, 0]]).astype(float)
    candidates = rng.integers(0, 6, (60, 3)).astype(float)
    expected = [
        (query_id, rank, int(candidate_id), float(scores[candidate_id]))
        for query_id, scores in enumerate(queries @ candidates.T)
        for rank, candidate_id in enumerate(np.argsort(-scores, kind="stable")[:4], 1)
    ]
    schema = "id bigint, vector array<double>"
    dfs = (
        create_small_dataframe(spark, enumerate(vectors.tolist()), schema)
        for vectors in (queries, candidates)
    )
    assert_rows_equal(top_products.top_dot_products(*dfs, 4, block_values), expected)
