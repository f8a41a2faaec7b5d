"""Tests for Gaussian mixture segmentation: cluster recovery, degenerate input, label agreement."""

import numpy as np
import pytest
from pytest import approx

from foliomill.models.segments import SegmentModel
from foliomill.plans.modeling import segmentation
from foliomill.sources.scratch import create_small_df
from tests.compare import as_pandas, assert_same_rows, run_reference_sql


def make_users_df(spark, points: np.ndarray):
    rows = [(f"{i:05}", a, b, np.expm1(c), d) for i, (a, b, c, d) in enumerate(points)]
    schema = "user_id string, hhi double, cash_drag double, avg_aum double, trade_frequency double"
    return create_small_df(spark, rows, schema)


def gaussian_pdf(points, mean, covariance):
    sq_distances = np.einsum(
        "ni,ij,nj->n", points - mean, np.linalg.inv(covariance), points - mean
    )
    return np.exp(-sq_distances / 2) / np.sqrt(np.linalg.det(2 * np.pi * covariance))


def test_recovers_synthetic_clusters(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_labels = rng.choice(3, size=21_000, p=[0.6, 0.3, 0.1])
    centroids = np.array([[0, 0, 10, 0], [9, 0, 10, 9], [0, 9, 19, 0]])
    correlated_noise = rng.normal(size=(len(true_labels), 4)) @ np.triu(
        np.full((4, 4), 0.5)
    )
    points = centroids[true_labels] + correlated_noise
    users_df = make_users_df(spark, points)
    model = SegmentModel.fit(users_df, max_segments=5)
    assert model.n_segments == 3
    assert sorted(model.mixture.weights) == approx([0.1, 0.3, 0.6], abs=0.01)

    z = (points - points.mean(axis=0)) / points.std(axis=0)
    mixture = model.mixture
    densities = [
        gaussian_pdf(z, *params) for params in zip(mixture.means, mixture.covariances)
    ]
    weighted = mixture.weights * np.column_stack(densities)
    one_component_log_likelihood = np.log(gaussian_pdf(z, 0, np.cov(z.T, ddof=0))).sum()
    assert model.candidates[0].log_likelihood == approx(one_component_log_likelihood)
    assert model.candidates[2].log_likelihood == approx(
        np.log(weighted.sum(axis=1)).sum()
    )

    predictions = as_pandas(model.predict(users_df)).sort_values("user_id")
    responsibilities = weighted / weighted.sum(axis=1, keepdims=True)
    np.testing.assert_allclose(
        np.stack(predictions.probabilities), responsibilities, atol=1e-9
    )
    assert len(set(zip(predictions.segment, true_labels))) == 3

    model.save(spark, str(tmp_path))
    reloaded = SegmentModel.load(spark, str(tmp_path))
    assert_same_rows(
        *[m.predict(users_df).drop("probabilities") for m in (reloaded, model)]
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_identical_accounts_form_separate_segment(spark, seed):
    active = np.random.default_rng(seed).normal([1, 1, 9, 2], 1, size=(1_800, 4))
    dormant = np.tile([1.0, 1.0, 7.0, 0.0], (1_200, 1))
    users_df = make_users_df(spark, np.vstack([active, dormant]))
    model = SegmentModel.fit(users_df, max_segments=3, seed=seed)
    segments = as_pandas(model.predict(users_df)).sort_values("user_id").segment
    assert segments[1_800:].nunique() == 1
    assert (segments[:1_800] == segments.iloc[-1]).mean() < 0.01


@pytest.mark.parametrize("points", [np.ones((1, 4)), np.ones((9, 4)), np.eye(4)[:3]])
def test_fit_handles_few_or_identical_users(spark, points):
    users_df = make_users_df(spark, points)
    model = SegmentModel.fit(users_df)
    assert len(model.candidates) == min(8, len(points))
    assert np.isfinite([candidate.bic for candidate in model.candidates]).all()
    assert all(
        sum(row.probabilities) == approx(1) for row in model.predict(users_df).collect()
    )


def test_segments_each_user_on_latest_month(spark, awkward_dir, tmp_path):
    segments = as_pandas(segmentation.gmm_segments(spark, awkward_dir, str(tmp_path)))
    latest_months = (
        as_pandas(run_reference_sql("portfolio_features", awkward_dir))
        .groupby("user_id")
        .month.max()
    )
    assert sorted(zip(segments.user_id, segments.month)) == sorted(
        latest_months.items()
    )
    assert list(segments.segment) == list(
        np.stack(segments.probabilities).argmax(axis=1)
    )
    assert (tmp_path / "segmentation" / "model.json").exists()


def test_selects_model_with_lowest_bic(spark, sample_dir):
    fits = as_pandas(segmentation.gmm_model_selection(spark, sample_dir))
    assert list(fits.n_parameters) == [15 * k - 1 for k in range(1, 9)]
    bic = fits.n_parameters * np.log(fits.n_users) - 2 * fits.log_likelihood
    assert list(fits.bic) == approx(list(bic))
    assert list(fits.selected) == list(fits.index == bic.idxmin())
    assert (fits.log_likelihood[1:] > fits.log_likelihood[0]).all()


def test_segments_recover_archetypes(spark, sample_dir):
    confusion = as_pandas(segmentation.segment_label_agreement(spark, sample_dir))
    assert len(confusion) == 16
    totals = confusion.groupby("archetype").users.transform("sum")
    assert (totals == confusion.archetype_users).all()
    n_correct = confusion.users[
        confusion.archetype == confusion.predicted_archetype
    ].sum()
    assert n_correct - confusion.archetype_users.max() >= 0.3 * confusion.users.sum()
