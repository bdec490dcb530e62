import hashlib
import inspect

import numpy as np
import pandas as pd
import pytest

from millrace.generators import pairs, points
from millrace.generators.tree_points import tree_points
from millrace.plans import generation, generation_sql
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    read_report,
    to_sorted_rows,
    read_table_rows,
)

SEEDED_JOBS = [
    job
    for name, job in vars(generation).items()
    if name.startswith("generate_") and "seed" in inspect.signature(job).parameters
]


def assert_mean(samples, expected):
    """Assert that each column's mean is within five standard errors of the expected value."""
    samples = np.asarray(samples, float)
    assert np.all(
        np.abs(samples.mean(axis=0) - expected)
        <= 5 * samples.std(axis=0) / np.sqrt(len(samples))
    )


def assert_independent(samples, mean, variance):
    deviations = samples - mean
    assert_mean(deviations, 0)
    assert_mean(
        deviations[:, :, None] * deviations[:, None, :],
        variance * np.eye(samples.shape[1]),
    )


def item_probabilities(n_items: int, trials: int) -> np.ndarray:
    """Return the probability of each item appearing in an itemset."""
    return 1 - (1 - 0.1 * np.diff(np.linspace(0, 1, n_items + 1) ** 10)) ** trials


@pytest.mark.parametrize("job", SEEDED_JOBS)
def test_output_depends_on_seed_but_not_partitioning(spark, odd_dir, monkeypatch, job):
    baseline = to_sorted_rows(job(spark, odd_dir))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert (
        to_sorted_rows(job(spark, odd_dir))
        == baseline
        != to_sorted_rows(job(spark, odd_dir, seed=6))
    )


def test_ring_graph_matches_sql(spark, data_dir):
    assert_matches_sql(
        generation.generate_ring_graph(spark, data_dir),
        generation_sql.RING_GRAPH,
        data_dir,
    )


def test_vectors(spark, sample_dir):
    by_kind = generation.generate_vectors(spark, sample_dir).toPandas().groupby("kind")
    assert sorted(by_kind.get_group("normal").row_id) == list(
        range(len(read_table_rows(sample_dir, "points")))
    )
    assert_independent(np.stack(by_kind.get_group("normal").features), 0, 1)
    assert_independent(np.stack(by_kind.get_group("uniform").features), 0.5, 1 / 12)


def test_narrow_vectors_are_prefixes_of_wide_vectors(spark):
    single, narrow, wide = (
        points.vectors(spark, 1, width).first().features for width in (1, 20, 500)
    )
    assert len(set(wide)) == len(wide) == 500
    assert wide[:20] == pytest.approx(narrow) and wide[:1] == pytest.approx(single)
    assert "Exchange" not in get_executed_plan(
        points.class_points(spark, 9, 100, partitions=3)
    )


def test_linear_points(spark, sample_dir):
    rows = generation.generate_linear_points(spark, sample_dir).toPandas()
    features = np.stack(rows.features)
    assert_independent(features, 0, 1 / 3)
    weights = np.linalg.lstsq(features, rows.response - 0.2)[0]
    assert -0.02 < weights.min() and weights.max() < 1.02
    assert_independent((rows.response.values - features @ weights)[:, None], 0.2, 0.01)
    assert (rows.binary_label == (rows.response >= 0)).all()


def test_class_points(spark, sample_dir):
    for kind, rows in (
        generation.generate_class_points(spark, sample_dir).toPandas().groupby("kind")
    ):
        features = np.stack(rows.features)
        labels = rows.binary_label.values[:, None]
        assert_mean(labels, 0.5 if kind == "categorical" else 0.7)
        if kind == "shifted":
            assert_independent(features - labels, 0, 1)
        elif kind == "absolute":
            assert features.min() >= 0
            assert_mean(features**2 - labels, 1)
        else:
            assert_independent(features, 2.5, 35 / 12)


def test_binary_points(spark, sample_dir):
    rows = generation.generate_binary_points(spark, sample_dir).toPandas()
    assert_independent(
        np.column_stack([rows.binary_label, np.stack(rows.features)]), 0.7, 0.21
    )


def test_tree_point_labels_match_saved_tree(spark, sample_dir, tmp_path):
    rows = generation.generate_tree_points(spark, sample_dir, str(tmp_path)).collect()
    tree = read_report(tmp_path, "labeling_tree")
    assert tree["arities"] == [2] * 5 + [20] * 5 + [0] * 10
    assert_mean([row.features for row in rows], [0.5] * 5 + [9.5] * 5 + [0.5] * 10)
    assert all(a != b for a, b in np.reshape(tree["leaf_labels"], (16, 2)))
    for row in rows:
        node, split_features = 1, set()
        while node < 32:
            split = tree["splits"][node - 1]
            value = row.features[split["feature"]]
            node = 2 * node + (
                value in split["codes"]
                if split["codes"]
                else value > split["threshold"]
            )
            split_features.add(split["feature"])
        assert (row.leaf_no, row.binary_label, len(split_features)) == (
            node - 32,
            tree["leaf_labels"][node - 32],
            5,
        )


def test_tree_points_support_multiclass_and_regression_labels(spark):
    assert set(tree_points(spark, 0, n_classes=4).leaf_labels) == {0, 1, 2, 3}
    assert all(
        0 < label < 1 for label in tree_points(spark, 0, n_classes=0).leaf_labels
    )


def test_cluster_points_are_distributed_around_saved_centres(
    spark, sample_dir, tmp_path
):
    rows = generation.generate_cluster_points(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    model = read_report(tmp_path, "planted_centres")
    assert_independent(
        np.stack(rows.features) - np.array(model["centres"])[rows.centre_no], 0, 1
    )
    assert np.bincount(rows.centre_no, minlength=20) / len(rows) == pytest.approx(
        model["shares"], abs=0.025
    )


def test_mixture_points_are_sampled_from_saved_components(spark, sample_dir, tmp_path):
    rows = generation.generate_mixture_points(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    model = read_report(tmp_path, "planted_components")
    deviations = np.stack(rows.features) - np.array(model["means"])[rows.component_no]
    inverses = np.linalg.pinv(model["matrices"])[rows.component_no]
    assert_independent(np.einsum("nij,nj->ni", inverses, deviations), 0, 1)
    assert_mean(np.eye(20)[rows.component_no], 0.05)


def test_pairs(spark, sample_dir):
    rows = generation.generate_pairs(spark, sample_dir).toPandas()
    assert_independent(
        rows[["int_key", "int_value"]].values / [20_000, 1_000_000], 0.5, 1 / 12
    )
    assert rows.padded_value.tolist() == [f"{value:010d}" for value in rows.int_value]
    assert rows.hashed_key.tolist() == [
        hashlib.sha256(b"%d" % key).hexdigest()[:10] for key in rows.int_key
    ]


def test_low_cardinality_pairs_cover_all_combinations(spark):
    pairs_df = pairs.key_value_pairs(
        spark, 10_000, 5, 5, key_width=30, value_width=30, partitions=10
    )
    assert pairs_df.drop("row_id").distinct().count() == 25


@pytest.mark.parametrize(
    ("implicit", "mean", "square"), [(False, 2.5, 25 / 3), (True, 0.5, 0.5)]
)
def test_ratings(spark, sample_dir, implicit, mean, square):
    rows = generation.generate_ratings(spark, sample_dir, implicit).toPandas()
    train, test = (rows[rows.fold == fold] for fold in ("train", "test"))
    assert not rows.duplicated(["user_id", "product_id"]).any()
    assert (
        test.user_id.isin(train.user_id).all()
        and test.product_id.isin(train.product_id).all()
    )
    n_rows = len(read_table_rows(sample_dir, "ratings"))
    assert (len(train), len(test)) == pytest.approx((n_rows, n_rows / 4), rel=0.02)
    assert_mean(rows.rating.values[:, None] ** [1, 2], [mean, square])


def test_block_matrix_is_written_with_partial_edge_blocks(spark, sample_dir, tmp_path):
    blocks = (
        generation.generate_block_matrix(spark, sample_dir, str(tmp_path))
        .orderBy("block_col")
        .collect()
    )
    stored_cells = (
        pd.read_parquet(tmp_path / "random_matrix").sort_values("block_col").cells
    )
    n_rows = len(read_table_rows(sample_dir, "matrix_blocks"))
    assert [block[:4] for block in blocks] == [
        (0, 0, n_rows, 1024),
        (0, 1, n_rows, 476),
    ]
    for block, cells in zip(blocks, stored_cells, strict=True):
        assert len(cells) == block.n_rows * block.n_cols
        assert block[4:] == pytest.approx((cells.mean(), (cells**2).mean()))
        assert_independent(cells[:, None], 0, 1)


def test_term_counts(spark, sample_dir):
    rows = generation.generate_term_counts(spark, sample_dir).collect()
    assert all(
        row.terms == sorted(set(row.terms)) and sum(row.term_counts) == 100
        for row in rows
    )
    assert_mean([len(row.term_counts) for row in rows], 10_000 * (1 - 0.9999**100))
    assert_mean(
        np.concatenate([np.repeat(row.terms, row.term_counts) for row in rows]), 4999.5
    )


def test_sentences(spark, sample_dir):
    walks = [
        np.array(row.words, int)
        for row in generation.generate_sentences(spark, sample_dir).collect()
    ]
    assert_mean([[len(walk), len(walk) == 0] for walk in walks], [15, 1 / 16])
    steps = (np.concatenate([np.diff(walk) for walk in walks]) + 5000) % 10_000 - 5000
    assert_mean(steps**2, 100.3)


def test_baskets(spark, sample_dir):
    baskets = [
        row.item_codes
        for row in generation.generate_baskets(spark, sample_dir).collect()
    ]
    item_probs = item_probabilities(1000, 100)
    assert all(basket and basket == sorted(set(basket)) for basket in baskets)
    assert_mean(
        [[len(b), 990 in b, 999 in b] for b in baskets],
        [item_probs.sum(), *item_probs[[990, 999]]],
    )


def test_sequences(spark, sample_dir):
    sequences = [
        row.itemsets
        for row in generation.generate_sequences(spark, sample_dir).collect()
    ]
    item_probs = item_probabilities(500, 20)
    assert_mean([len(sequence) for sequence in sequences], 5 / (1 - 0.9**50))
    itemset_stats = [
        [len(items), not items, 499 in items]
        for sequence in sequences
        for items in sequence
    ]
    assert_mean(itemset_stats, [item_probs.sum(), 0.9**20, item_probs[499]])


def test_invalid_arguments_are_rejected(spark):
    with pytest.raises(ValueError, match="do not fit in 4 digits"):
        pairs.key_value_pairs(spark, 1, n_keys=10_001, key_width=4)
    with pytest.raises(ValueError, match="at least 2"):
        tree_points(spark, 1, n_classes=1)
    with pytest.raises(ValueError, match="depth 5"):
        tree_points(spark, 1, width=4)
