from datetime import datetime, timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from tests import by_hand
from tests.support import (
    MONDAY,
    NO_BROADCAST_CONF,
    assert_tables_equal,
    prices,
    collect_sorted_rows,
    run_sql,
    series,
)
from wattline.market import DAY, WEEK
from wattline.operators import backtests, seasonal_solver
from wattline.operators.series import to_price_series
from wattline.plans import forecasting as plans

START_EPOCH_DAY = (MONDAY.replace(tzinfo=None) - datetime(1970, 1, 1)) / DAY


def make_seasonal_signal(slots: np.ndarray, level: float = 80) -> np.ndarray:
    days = slots / 288
    return (level + 0.5 * days) * (
        1 + 0.3 * np.sin(2 * np.pi * days) + 0.1 * np.cos(2 * np.pi * days / 7)
    )


def planted(
    region: str, count: int, level: float = 80, noise: float = 2
) -> list[tuple]:
    return series(
        region,
        make_seasonal_signal(np.arange(count), level)
        + np.random.default_rng(count).normal(0, noise, count),
    )


def history(spark, rows):
    return to_price_series(prices(spark, rows))


def of(table, region: str, sort_column: str):
    return table.filter(pc.field("region") == region).sort_by(sort_column)


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return run_sql(
        sample_dir,
        "SELECT region, (epoch(ts) + 36000) / 86400 AS days, price::DOUBLE AS y FROM spot_prices WHERE y IS NOT NULL",
    )


@pytest.fixture(scope="module")
def sample_models(spark, sample_dir) -> list[dict]:
    return plans.seasonal_model_fit(spark, sample_dir).toArrow().to_pylist()


def evaluate_model(model: dict, train_days: np.ndarray, days: np.ndarray) -> tuple:
    """Return the model's trend features, Fourier features, scaled trend and seasonal effect at ``days``."""
    trend_features, fourier_features = by_hand.build_design_matrices(
        days, (days - train_days[0]) / np.ptp(train_days), model["changepoints"]
    )
    return (
        trend_features,
        fourier_features,
        trend_features @ [model["intercept"], model["slope"], *model["deltas"]],
        fourier_features @ model["betas"],
    )


def test_fitted_models_are_at_posterior_mode(sample_rows, sample_models):
    """At the mode, the log-likelihood gradient cancels the log-prior gradient for each parameter."""
    assert len(sample_models) == sum(
        count > 1
        for count in pc.value_counts(sample_rows["region"]).field(1).to_pylist()
    )
    for model in (model for model in sample_models if model["n"] >= 2016):
        days, y = (
            of(sample_rows, model["region"], "days")[name].to_numpy()
            for name in ("days", "y")
        )
        changepoint_indices = [
            round(j * (4 * len(y) // 5 - 1) / 25) for j in range(1, 26)
        ]
        assert (model["n"], model["y_scale"]) == (len(y), np.abs(y).max())
        assert model["changepoints"] == pytest.approx(
            (days[changepoint_indices] - days[0]) / np.ptp(days)
        )

        trend_features, fourier_features, trend, seasonal = evaluate_model(
            model, days, days
        )
        residual = y / model["y_scale"] - trend * (1 + seasonal)
        sigma = model["sigma"]
        deltas = np.array(model["deltas"])
        trend_grad = residual * (1 + seasonal) @ trend_features / sigma**2
        seasonal_grad = residual * trend @ fourier_features / sigma**2
        assert trend_grad[:2] == pytest.approx(
            [model["intercept"] / 25, model["slope"] / 25], abs=0.2
        )
        assert trend_grad[2:][deltas != 0] == pytest.approx(
            20 * np.sign(deltas[deltas != 0]), abs=0.2
        )
        assert np.abs(trend_grad[2:]).max() < 20.2
        assert seasonal_grad == pytest.approx(np.array(model["betas"]) / 100, abs=0.2)
        assert residual @ residual == pytest.approx(len(y) * sigma**2 + 4 * sigma**4)
        assert model["rmse"] == pytest.approx(
            model["y_scale"] * np.sqrt(np.mean(residual**2))
        )


def test_solver_converges_when_level_shift_crosses_zero():
    timestamps_us = np.arange(4032) * 300_000_000
    y = (
        np.where(np.arange(4032) < 2000, 50, -50)
        + make_seasonal_signal(np.arange(4032), 20)
        - 20
    )
    [segments] = seasonal_solver.summarise_segments(
        timestamps_us, y + np.random.default_rng(0).normal(size=4032), 0, 0, [4032]
    )
    assert seasonal_solver.solve_posterior_mode(segments)["converged"]


def test_decomposition_and_forecast_match_fitted_models(
    spark, sample_dir, sample_rows, sample_models
):
    decomposition = plans.price_decomposition(spark, sample_dir).toArrow()
    forecast = plans.forecast_with_band(spark, sample_dir).toArrow()
    for model in sample_models:
        days, y = (
            of(sample_rows, model["region"], "days")[name].to_numpy()
            for name in ("days", "y")
        )
        _, fourier_features, trend, seasonal = evaluate_model(model, days, days)
        fitted = model["y_scale"] * trend * (1 + seasonal)
        daily = fourier_features[:, :8] @ model["betas"][:8]
        expected = [
            y,
            model["y_scale"] * trend,
            daily,
            seasonal - daily,
            fitted,
            y - fitted,
        ]
        np.testing.assert_allclose(
            of(decomposition, model["region"], "ts").columns[2:], expected, atol=1e-6
        )
        assert model["rmse"] <= y.std()

        region_forecast = of(forecast, model["region"], "step")
        _, _, trend, seasonal = evaluate_model(
            model, days, days[-1] + np.arange(1, 2017) / 288
        )
        np.testing.assert_allclose(
            region_forecast["yhat"],
            model["y_scale"] * trend * (1 + seasonal),
            atol=1e-5,
        )
        assert (
            region_forecast["ds"][0].as_py() - datetime(1970, 1, 1)
        ) / DAY == pytest.approx(days[-1] + 1 / 288, abs=1e-9)
        band_width = (
            region_forecast["yhat_upper"].to_numpy()
            - region_forecast["yhat_lower"].to_numpy()
        )
        assert (
            band_width[0] == pytest.approx(3.92 * model["rmse"], rel=0.001)
            and band_width.min() >= band_width[0] * 0.999
        )


def test_holdout_backtest_row_counts(spark):
    gap_rows = planted("GAPPY", 4100)
    burst_rows = series("BURST", np.arange(4032) % 7, step=timedelta(seconds=10))
    rows = (
        planted("SHORT", 4031)
        + planted("ENOUGH", 4032)
        + gap_rows[:3000]
        + gap_rows[3010:]
        + burst_rows
    )
    rows += [(ts, "ONE EARLY", price) for ts, _, price, _ in burst_rows] + [
        (MONDAY - 2 * WEEK, "ONE EARLY", 1)
    ]
    scores = collect_sorted_rows(backtests.holdout_backtest(history(spark, rows)))
    assert [row[:5] for row in scores] == [
        ("BURST", False, 0, 4032, 0),
        ("ENOUGH", False, 2016, 2016, 2016),
        ("GAPPY", False, 2084, 2006, 1996),
        ("ONE EARLY", False, 1, 4032, 0),
        ("SHORT", True, None, None, None),
    ]
    assert [mae is None for *_, mae in scores] == [True, False, False, True, True]


def test_model_beats_training_mean_baseline_on_sample_data(
    spark, sample_dir, sample_rows
):
    backtest_df = plans.rolling_origin_backtest(spark, sample_dir)
    folds = collect_sorted_rows(
        backtest_df, "region", "fold", "train_rows", "test_rows", "mae"
    )
    baseline_maes = {}
    for region, fold, n_train, n_test, _ in folds:
        y = of(sample_rows, region, "days")["y"].to_numpy()
        baseline_maes[region, fold] = np.abs(
            y[n_train : n_train + n_test] - y[:n_train].mean()
        ).mean()
    assert np.mean([mae for *_, mae in folds]) < 0.6 * np.mean(
        list(baseline_maes.values())
    )

    holdout = collect_sorted_rows(
        plans.holdout_backtest(spark, sample_dir).filter("NOT skipped"),
        "region",
        "matched_rows",
        "mae",
    )
    assert np.mean([mae for *_, mae in holdout]) < 0.6 * np.mean(
        [baseline_maes[region, 1] for region, *_ in holdout]
    )
    predictions = plans.holdout_predictions(spark, sample_dir).toArrow()
    for region, n_matched, mae in holdout:
        errors = np.abs(
            np.subtract(*of(predictions, region, "ts").select(["y", "yhat"]).columns)
        )
        assert (len(errors), errors.mean()) == pytest.approx((n_matched, mae))


def test_skill_against_seasonal_naive_baseline_matches_theoretical_value(spark):
    """The baseline (last week's price) has its own noise, so a perfect model has 1/sqrt(2) of its error."""
    constant_rows = series("FLAT", [5] * 4032)
    skill_scores = collect_sorted_rows(
        backtests.compute_forecast_skill(
            history(spark, planted("A", 28 * 288, level=500, noise=30) + constant_rows)
        )
    )
    assert skill_scores[0][:2] == ("A", 2016) and skill_scores[0][-1] == pytest.approx(
        1 - 0.5**0.5, abs=0.04
    )
    assert skill_scores[1] == ("FLAT", 2016, 0, 0, None)
