import numpy as np
import pytest

from millrace.learning import descent
from millrace.learning.bayes import fit_naive_bayes
from millrace.plans import linear_models, linear_models_sql
from millrace.session import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_finite_examples,
    read_report,
    run_sql,
    write_tables,
)

VALID_LABEL_FILTERS = {
    "response": "isfinite(response)",
    "binary_label": "binary_label IN (0, 1)",
}
LOSS_GRADIENTS = {
    linear_models.linear_regression_descent: lambda margin, y: margin - y,
    linear_models.logistic_regression_descent: lambda margin, y: np.exp(
        -np.logaddexp(0, -margin)
    )
    - y,
    linear_models.linear_svm: lambda margin, y: -(2 * y - 1)
    * ((2 * y - 1) * margin < 1),
}
NAIVE_BAYES_JOBS = {
    linear_models.naive_bayes_multinomial: linear_models_sql.MULTINOMIAL_PREDICTIONS,
    linear_models.naive_bayes_bernoulli: linear_models_sql.BERNOULLI_PREDICTIONS,
}


def read_fold(data_dir, label_col, fold="train"):
    points, features = read_finite_examples(
        data_dir, f"fold = '{fold}' AND {VALID_LABEL_FILTERS[label_col]}"
    )
    return features, points[label_col].values


def soft_threshold(values, threshold):
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)


def reference_descent_weights(data_dir, job) -> list[tuple]:
    has_intercept = job is linear_models.linear_regression_descent
    x, y = read_fold(data_dir, "response" if has_intercept else "binary_label")
    x = np.column_stack([np.ones(len(x)), x]) if has_intercept else x
    rows = []
    for penalty in ("none", "l1", "l2"):
        w = np.eye(x.shape[1])[0] * has_intercept
        for step_size in 0.001 / np.sqrt(np.arange(1, 21)):
            w_next = w - step_size * x.T @ LOSS_GRADIENTS[job](x @ w, y) / len(x)
            w = {
                "none": w_next,
                "l1": soft_threshold(w_next, 0.1 * step_size),
                "l2": w_next - 0.1 * step_size * w,
            }[penalty]
        rows += [
            (penalty, n, float(weight)) for n, weight in enumerate(w, 1 - has_intercept)
        ]
    return rows


def assert_near_optimum(weights, x, y, logistic, l1, l2, intercept=True):
    """Assert that the objective is at most 0.1% above an accelerated proximal gradient solution on standardized features."""
    non_constant = np.ptp(x, axis=0) > 0
    scale = x.std(axis=0, ddof=int(logistic))[non_constant]

    def objective(margin, coefs):
        loss = (
            np.logaddexp(0, margin) - y * margin if logistic else (margin - y) ** 2 / 2
        )
        return loss.mean() + l1 * np.abs(coefs).sum() + l2 * coefs @ coefs

    z = np.column_stack(
        [
            np.full(len(x), intercept),
            (x - intercept * x.mean(0))[:, non_constant] / scale,
        ]
    )
    penalized = np.arange(z.shape[1]) > 0
    step_size = 1 / (np.linalg.norm(z, 2) ** 2 / len(z) + 2 * l2)
    w_ref = w_momentum = np.zeros(z.shape[1])
    for step in range(3000):
        predictions = (
            np.exp(-np.logaddexp(0, -z @ w_momentum)) if logistic else z @ w_momentum
        )
        gradient = z.T @ (predictions - y) / len(z) + 2 * l2 * w_momentum * penalized
        w_ref, w_prev = (
            soft_threshold(
                w_momentum - step_size * gradient, step_size * l1 * penalized
            ),
            w_ref,
        )
        w_momentum = w_ref + step / (step + 3) * (w_ref - w_prev)

    w = np.array([weights[n] for n in range(1, 17)])
    assert not w[~non_constant].any()
    actual_objective = objective(x @ w + weights.get(0, 0), w[non_constant] * scale)
    assert actual_objective <= 1.001 * objective(z @ w_ref, w_ref[1:])


def weights_by_penalty(weights_df) -> dict[str, dict[int, float]]:
    rows = weights_df.collect()
    return {
        p: {n: w for penalty, n, w in rows if penalty == p}
        for p in {row.penalty for row in rows}
    }


@pytest.mark.parametrize("job", LOSS_GRADIENTS)
def test_gradient_descent_matches_numpy(spark, data_dir, job):
    assert_rows_equal(job(spark, data_dir), reference_descent_weights(data_dir, job))


def test_wide_regression_multi_pass_fallback_matches_numpy(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(descent, "_MAX_MOMENT_WIDTH", 4)
    job = linear_models.linear_regression_descent
    assert_rows_equal(job(spark, odd_dir), reference_descent_weights(odd_dir, job))


def test_unknown_loss_and_penalty_are_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown penalty 'elastic-net'"):
        linear_models.linear_svm(spark, odd_dir, penalties=["elastic-net"])
    with pytest.raises(ValueError, match="unknown loss"):
        descent.GradientDescent("absolute")


def test_linear_elastic_net_converges_to_optimum(spark, data_dir, tmp_path):
    x, y = read_fold(data_dir, "response")
    result = linear_models.linear_regression_elastic_net(
        spark, data_dir, str(tmp_path), ("l1", "l2", 0.5)
    )
    weights = weights_by_penalty(result)
    for penalty, l1_ratio in (("l1", 1), ("l2", 0), ("0.5", 0.5)):
        assert_near_optimum(
            weights[penalty],
            x,
            y,
            False,
            0.01 * l1_ratio,
            0.005 * (1 - l1_ratio) / y.std(),
        )

    x, y = read_fold(data_dir, "response", "test")
    errors = x @ [weights["l2"][n] for n in range(1, 17)] + weights["l2"][0] - y
    report = read_report(tmp_path, "linear_regression_elastic_net_quality")
    assert report["test"]["l2_rmse"] == pytest.approx(np.sqrt(np.mean(errors**2)))


def test_logistic_models_converge_to_optimum(spark, sample_dir):
    x, y = read_fold(sample_dir, "binary_label")
    weights = weights_by_penalty(
        linear_models.logistic_regression_elastic_net(spark, sample_dir)
    )
    assert_near_optimum(weights["l1"], x, y, True, 0.01, 0)
    assert_near_optimum(weights["l2"], x, y, True, 0, 0.005)
    ridge_weights = dict(
        linear_models.logistic_regression_ridge(spark, sample_dir).collect()
    )
    assert_near_optimum(ridge_weights, x, y, True, 0, 0.05, intercept=False)


def test_constant_labels(spark, tmp_path):
    rows = [(n, "train", 1.0, 1.0, 0.3, [1] * 16, [n / 7] * 16) for n in range(5)]
    data_dir = write_tables(tmp_path, points=rows)
    weights = linear_models.linear_regression_elastic_net(spark, data_dir).where(
        "weight != 0"
    )
    assert_rows_equal(weights, [("l1", 0, 0.3), ("l2", 0, 0.3)])
    assert linear_models.logistic_regression_elastic_net(spark, data_dir).isEmpty()
    scores = linear_models.naive_bayes_bernoulli(spark, data_dir).select(
        "prediction", "probability"
    )
    assert_rows_equal(scores, [(1.0, 1.0)] * 5)


@pytest.mark.parametrize("job", NAIVE_BAYES_JOBS)
def test_naive_bayes_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), NAIVE_BAYES_JOBS[job], data_dir)


def test_naive_bayes_rejects_negative_counts(spark):
    examples = create_small_dataframe(
        spark, [(0.0, [1.0, -1.0])], "label double, features array<double>"
    )
    with pytest.raises(ValueError, match="do not suit a multinomial model"):
        fit_naive_bayes(examples, "label")


def test_fit_and_score_matches_closed_forms(spark, data_dir):
    (x, y), test_fold = read_fold(data_dir, "response"), read_fold(
        data_dir, "response", "test"
    )
    w = np.linalg.pinv(x - x.mean(0), rcond=1e-10) @ (y - y.mean())
    rmses = [
        np.sqrt(np.mean(((x_fold - x.mean(0)) @ w + y.mean() - y_fold) ** 2))
        for x_fold, y_fold in ((x, y), test_fold)
    ]
    bayes = run_sql(linear_models_sql.BERNOULLI_PREDICTIONS, data_dir).to_pandas()
    correct_by_fold = [
        (bayes.prediction == bayes.binary_label)[bayes.fold == fold]
        for fold in ("train", "test")
    ]
    assert_rows_equal(
        linear_models.fit_and_score(spark, data_dir),
        [
            ("least_squares", len(y), len(test_fold[1]), *rmses),
            (
                "naive_bayes",
                *map(len, correct_by_fold),
                *(100 * correct.mean() for correct in correct_by_fold),
            ),
        ],
    )


def test_hyperparameters_are_passed_to_models(spark, tmp_path):
    rows = [
        (n, "train", n % 2 * 1.0, None, 3.0 * (n % 2), None, [n % 2 * 1.0, 0.0])
        for n in range(8)
    ]
    data_dir = write_tables(tmp_path, points=rows)
    params = {"penalties": ["none"], "step_size": 1, "steps": 3000, "n_features": 2}
    weights = linear_models.linear_regression_descent(spark, data_dir, **params)
    assert [row.weight for row in weights.collect()] == pytest.approx(
        [0, 3, 0], abs=1e-6
    )

    def predict_probability(smoothing):
        scored = linear_models.naive_bayes_multinomial(
            spark, data_dir, smoothing=smoothing, n_features=2
        )
        return scored.where("point_id = 1").first().probability

    assert predict_probability(0.01) > predict_probability(100)
