import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tests import brute_force
from tests.support import (
    SERIES_COLUMNS,
    assert_close,
    reference_node_rates,
    make_series_df,
    collect_sorted_tuples,
)
from tillcast.models import arima, ets, least_squares, naive
from tillcast.models.arma_likelihood import (
    ArmaPredictor,
    is_stable,
    build_lag_polynomials,
)
from tillcast.models.families import fit_models, forecast
from tillcast.models.least_squares import minimise_squares
from tillcast.operators.batches import to_arrow
from tillcast.plans import models

TIME_INDEX = np.arange(96)
SEASONAL_WAVE = np.sin(TIME_INDEX * np.pi / 6)


def noise(seed, length=len(TIME_INDEX)):
    return np.random.default_rng(seed).normal(size=length)


def simulate_autoregression(phi, shocks):
    values = shocks.copy()
    for month in range(1, len(values)):
        values[month] += phi * values[month - 1]
    return values


def make_model_df(spark, model_module, fitted):
    family = model_module.__name__.rpartition(".")[2]
    state = to_arrow(
        fitted[family], to_arrow_type(DataType.fromDDL(model_module.STATE_TYPE))
    )
    return spark.createDataFrame(
        pa.table({"origin": [date(2016, 5, 1)], family: state})
    )


def collect_forecast(fits, horizon):
    return forecast(fits, horizon, keep=()).orderBy("h").toPandas()


@pytest.fixture(scope="module")
def fits(spark):
    series_df = make_series_df(
        spark,
        additive=2 * TIME_INDEX - 50 + 40 * SEASONAL_WAVE + 3 * noise(1),
        multiplicative=(100 + 8 * TIME_INDEX)
        * (1 + 0.4 * SEASONAL_WAVE)
        * (1 + 0.02 * noise(2)),
        stationary=50 + simulate_autoregression(0.5, noise(3, 400)),
        walk=np.cumsum(2 + noise(4)),
        line=5 + 3 * TIME_INDEX,
        constant=[17] * 40,
        zero=[0] * 40,
        single=[4],
        three=[4, 9, 5],
        eleven=20 + noise(5, 11),
        empty=[],
        infinite=[1, np.inf] * 20,
    )
    return fit_models(series_df, ["ETS", "ARIMA"]).checkpoint()


@pytest.fixture(scope="module")
def specs(fits):
    return {
        (name, model.removesuffix("_base")): spec
        for name, model, spec in collect_sorted_tuples(fits, "name", "model", "spec")
    }


@pytest.mark.parametrize(
    ("lag", "means", "variances"),
    [
        (1, [44] * 5, [204, 408, 612, 816, 1020]),
        (4, [12, 22, 34, 44, 12], [10, 10, 10, 10, 20]),
    ],
)
def test_naive_baselines_match_worked_example(spark, lag, means, variances):
    forecasts = collect_forecast(
        naive.fit(make_series_df(spark, only=[10, 20, 30, 40, 12, 22, 34, 44]), lag), 5
    )
    assert (list(forecasts["mean"]), list(forecasts.variance)) == (means, variances)


def test_selects_expected_ets_specs_and_arima_orders(specs):
    assert re.fullmatch(r"ETS\(A,Ad?,A\)", specs["additive", "ETS"])
    assert re.fullmatch(r"ETS\(M,Ad?,M\)", specs["multiplicative", "ETS"])
    assert re.match(r"ARIMA\(.,.,.\)\(.,1,.\)", specs["additive", "ARIMA"])
    assert re.fullmatch(
        r"ARIMA\(.,0,.\)\(.,0,.\)\[12\] with constant", specs["stationary", "ARIMA"]
    )
    assert re.fullmatch(
        r"ARIMA\(.,1,.\)\(.,0,.\)\[12\] with constant", specs["walk", "ARIMA"]
    )


def test_extrapolates_constant_and_linear_series(fits):
    forecasts = collect_forecast(fits, 6)
    for name, expected in {"constant": 17, "zero": 0, "single": 4}.items():
        assert set(forecasts["mean"][forecasts.name == name]) == {expected}
    linear_forecasts = forecasts[forecasts.name == "line"]
    assert_close(
        linear_forecasts["mean"], 5 + 3 * (TIME_INDEX[-1] + linear_forecasts.h), 1e-6
    )


def test_failed_fits_produce_null_forecast_rows(fits):
    assert (
        collect_sorted_tuples(fits.where("status = 'failed'"), "name", "spec")
        == [("empty", None)] * 2 + [("infinite", None)] * 2
    )
    forecasts = collect_forecast(fits, 3)
    assert len(forecasts) == fits.count() * 3
    assert (
        list(forecasts["mean"].isna())
        == list(forecasts.variance.isna())
        == list(forecasts.name.isin(["empty", "infinite"]))
    )


def test_rejects_unknown_model_family(spark):
    with pytest.raises(ValueError, match="Choose model families"):
        fit_models(make_series_df(spark, only=[1]), ["Guess"])


def test_unconverged_fit_is_marked_failed(spark, monkeypatch):
    series_df = make_series_df(
        spark, noisy=100 + np.random.default_rng(0).normal(size=40).cumsum()
    )
    assert collect_sorted_tuples(fit_models(series_df, ["ETS"]), "status") == [("ok",)]
    monkeypatch.setattr(least_squares, "MAX_STEPS", 1)
    assert collect_sorted_tuples(fit_models(series_df, ["ETS"]), "status") == [
        ("failed",)
    ]


def test_seasonal_ets_needs_only_enough_months_for_aicc(spark):
    ((spec,),) = collect_sorted_tuples(
        fit_models(
            make_series_df(spark, short=(100 + 50 * SEASONAL_WAVE)[:20]), ["ETS"]
        ),
        "spec",
    )
    assert not spec.endswith(",N)")


def test_minimiser_respects_bounds_and_fixed_parameters():
    targets = np.array([[0.5, 0.25], [3.0, -0.5], [0.5, 0.25]])
    free_mask = np.array([[True, True], [True, True], [True, False]])
    bound = np.ones(2)
    solutions, _ = minimise_squares(
        lambda problem_ids, params: np.exp(params) - np.exp(targets[problem_ids].T),
        np.zeros((3, 2)),
        free_mask,
        -bound,
        bound,
    )
    assert_close(solutions, [[0.5, 0.25], [1.0, -0.5], [0.5, 0.0]], 0.06)


@pytest.mark.parametrize(
    "fit",
    [
        lambda batch: ets.fit_spec(batch, ets.Form("M", "Ad", "M")),
        lambda batch: ets.fit_spec(batch, ets.Form("A", "N", "N")),
        lambda batch: arima.fit_best_order(batch, 0, 1),
    ],
)
def test_fit_is_independent_of_other_series_in_batch(fit):
    batch = np.array(
        [
            (200 + TIME_INDEX + 30 * SEASONAL_WAVE + 9 * noise(seed))[:59]
            for seed in range(40)
        ]
    )
    with np.errstate(all="ignore"):
        batch_residuals = fit(batch)["residuals"]
        for subset in (slice(0, 1), slice(3, 10), slice(39, 40)):
            assert_close(
                fit(batch[subset])["residuals"], batch_residuals[subset], 1e-11
            )


def test_ets_recovers_smoothing_parameter():
    shocks = noise(6, 1500)
    fitted = ets.fit_spec(
        np.array([100 + shocks + 0.3 * (np.cumsum(shocks) - shocks)]),
        ets.Form("A", "N", "N"),
    )["ets"]
    assert_close([fitted["alpha"][0], fitted["sigma2"][0]], [0.3, 1.0], 0.05)


@pytest.mark.parametrize("form", ["A,N,N", "A,Ad,A", "M,A,A", "M,Ad,M"])
def test_ets_forecasts_match_simulated_paths(spark, form):
    observed = (
        (300 + 2 * TIME_INDEX) * (1 + 0.2 * SEASONAL_WAVE) * (1 + 0.05 * noise(7))
    )
    fitted = ets.fit_spec(observed[None, :65], ets.Form(*form.split(",")))
    if form != "A,N,N":
        fitted["ets"] |= {
            "alpha": np.array([0.4]),
            "beta": np.array([0.05]),
            "gamma": np.array([0.3]),
        }
    fits = make_model_df(spark, ets, fitted)
    simulated = brute_force.simulate_ets(
        fits.first().ets, 15, 400_000, np.random.default_rng(8)
    )
    forecasts = collect_forecast(fits, 15)
    assert_close(forecasts["mean"], simulated.mean(axis=1), 0.003)
    exact_steps = 12 if form.endswith("M") else 15
    assert_close(
        forecasts.variance[:exact_steps], simulated.var(axis=1)[:exact_steps], 0.01
    )
    assert_close(forecasts.variance, simulated.var(axis=1), 0.1)


def test_arma_predictions_match_dense_gaussian_formulas():
    params = np.array([[0.6, -0.3, 0, 0, 0, 0.4, 0, 0, 0, 0, -0.4, 0, 0.5, 0, 2.0]]).T
    ar, ma, seasonal_ar, seasonal_ma = (
        polynomial[:, 0] for polynomial in build_lag_polynomials(params)
    )
    seasonal_basis = np.eye(12)[0]
    covariances = brute_force.arma_covariances(
        np.convolve(ar, np.kron(seasonal_ar, seasonal_basis)),
        np.convolve(ma, np.kron(seasonal_ma, seasonal_basis)),
        56,
    )
    deviations = noise(9, 50)
    observed_cov = covariances[:50, :50]
    predicted, variances = (
        column[:, 0]
        for column in ArmaPredictor(56).predict(2 + deviations[:, None], params)
    )
    assert_close(np.log(variances[:50]).sum(), np.linalg.slogdet(observed_cov)[1])
    errors = 2 + deviations - predicted[:50]
    assert_close(
        (errors**2 / variances[:50]).sum(),
        deviations @ np.linalg.solve(observed_cov, deviations),
    )
    assert_close(
        predicted[50:],
        2 + covariances[50:, :50] @ np.linalg.solve(observed_cov, deviations),
    )


def test_stability_check_matches_polynomial_roots():
    params = np.random.default_rng(10).uniform(-0.9, 0.9, (15, 300))
    min_root_moduli = [
        [
            np.abs(np.roots(coefficients[::-1])).min() ** (1 / period)
            for coefficients in polynomial.T
        ]
        for polynomial, period in zip(build_lag_polynomials(params), (1, 1, 12, 12))
    ]
    expected = np.min(min_root_moduli, axis=0) > 1.01
    assert 0 < expected.sum() < len(expected) and list(is_stable(params)) == list(
        expected
    )


def test_arima_recovers_ar1_process(spark):
    values = 50 + simulate_autoregression(0.7, noise(11, 400))
    forecasts = collect_forecast(
        make_model_df(spark, arima, arima.fit_best_order(values[None], 0, 0)), 4
    )
    assert (
        np.abs(forecasts["mean"] - (50 + (values[-1] - 50) * 0.7**forecasts.h)).max()
        < 0.5
    )
    assert_close(forecasts.variance, (1 - 0.49**forecasts.h) / 0.51, 0.15)


@pytest.mark.parametrize(
    ("diffs", "seasonal_diffs"), [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0)]
)
def test_arima_forecasts_match_conditional_means_of_fitted_model(
    spark, diffs, seasonal_diffs
):
    horizon, diff_polynomial = 60, np.array([1.0])
    for lag in [1] * diffs + [12] * seasonal_diffs:
        diff_polynomial = np.convolve(diff_polynomial, np.r_[1, np.zeros(lag - 1), -1])
    initial_values = 20 * SEASONAL_WAVE[: len(diff_polynomial) - 1]

    def integrate(differences):
        values = list(initial_values)
        for difference in differences:
            values.append(
                difference
                - sum(
                    weight * values[-lag]
                    for lag, weight in enumerate(diff_polynomial[1:], start=1)
                )
            )
        return np.array(values)

    shocks = noise(12)
    differences = 0.5 + simulate_autoregression(0.5, shocks[12:] - 0.5 * shocks[:-12])
    fitted = arima.fit_best_order(integrate(differences)[None], diffs, seasonal_diffs)
    ar = np.polydiv(fitted["arima"]["ar"][0], diff_polynomial)[0]
    ma = fitted["arima"]["ma"][0]
    mean = fitted["arima"]["intercept"][0] / ar.sum()
    n_obs = len(differences)
    covariances = brute_force.arma_covariances(ar, ma, n_obs + horizon)
    future_differences = mean + covariances[n_obs:, :n_obs] @ np.linalg.solve(
        covariances[:n_obs, :n_obs], differences - mean
    )
    forecasts = collect_forecast(make_model_df(spark, arima, fitted), horizon)
    assert_close(
        forecasts["mean"],
        integrate(np.r_[differences, future_differences])[-horizon:],
        1e-4,
    )


@pytest.mark.parametrize("job", [models.forecast_ets, models.forecast_arima])
def test_forecasts_outperform_seasonal_naive_on_holdout(result_of, medium_dir, job):
    rates = reference_node_rates(medium_dir)
    rows = rates.merge(result_of(job, medium_dir), how="left").sort_values("month")
    model_mase, seasonal_naive_mase = [], []
    for _, series in rows.groupby(SERIES_COLUMNS):
        values = series.value.to_numpy(float)
        forecasts = series[-6:]
        model_mase.append(
            brute_force.accuracy_metrics(
                values[-6:], forecasts["mean"].to_numpy(), values[:-6]
            )[1]
        )
        seasonal_naive_mase.append(
            brute_force.accuracy_metrics(values[-6:], values[-18:-12], values[:-6])[1]
        )
        (spec,) = set(forecasts.spec)
        if spec.startswith("ETS(M"):
            assert values[:-6].min() > 0
        else:
            assert forecasts.variance.is_monotonic_increasing
    assert np.nanmedian(model_mase) < 0.85 * np.nanmedian(seasonal_naive_mase)
    holdout = rows.dropna(subset="status")
    assert set(holdout.status) == {"ok"}
    assert (
        np.abs(holdout.value - holdout["mean"]) <= 1.645 * np.sqrt(holdout.variance)
    ).mean() > 0.75


def test_arima_orders_stay_within_limits(result_of, medium_dir):
    for spec in set(result_of(models.forecast_arima, medium_dir).spec):
        *orders, constant = re.fullmatch(
            r"ARIMA\((.),(.),(.)\)\((.),(.),(.)\)\[12\]( with constant)?", spec
        ).groups()
        ar, diffs, ma, seasonal_ar, seasonal_diffs, seasonal_ma = map(int, orders)
        assert max(ar, ma) <= 5 and max(seasonal_ar, seasonal_ma, diffs) <= 2
        assert ar + ma + seasonal_ar + seasonal_ma <= 6
        assert seasonal_diffs <= 1 and (not constant or diffs + seasonal_diffs <= 1)


def test_model_table_has_one_residual_per_month(result_of, odd_dir):
    rates = reference_node_rates(odd_dir)
    history = rates.groupby(SERIES_COLUMNS).value.agg(list).reset_index()
    fits = result_of(models.fit_model_table, odd_dir).merge(history)
    assert len(fits) == 4 * len(history) and set(fits.status) == {"ok"}
    for fit in fits.itertuples():
        assert len(fit.residuals) == len(fit.value)
        assert_close(fit.resid_var, np.nanmean(fit.residuals**2))
        if lag := {"Naive_base": 1, "Seasonal_naive_base": 12}.get(fit.model):
            assert_close(
                fit.residuals,
                np.r_[[np.nan] * lag, np.subtract(fit.value[lag:], fit.value[:-lag])],
            )


def test_chunked_minimiser_skips_derivatives_at_rejected_points_with_same_result(
    monkeypatch,
):
    initial_params = np.linspace(3, 30, 40)[:, None] * [1, -1, 2]
    eval_counts = []

    def arctan_residuals(problem_ids, params):
        eval_counts[-1] += len(problem_ids)
        return np.vstack([np.arctan(params), np.ones(len(problem_ids))])

    def run_minimiser(points_per_call):
        monkeypatch.setattr(least_squares, "POINTS_PER_CALL", points_per_call)
        eval_counts.append(0)
        return minimise_squares(
            arctan_residuals,
            initial_params,
            np.ones(initial_params.shape, bool),
            np.full(3, -1e3),
            np.full(3, 1e3),
        )

    single_call_result = run_minimiser(1000)
    chunked_result = run_minimiser(16)
    assert all(map(np.array_equal, single_call_result, chunked_result))
    assert eval_counts[1] < 0.95 * eval_counts[0]
