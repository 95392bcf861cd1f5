from datetime import date

import numpy as np
import pandas as pd
import pytest
from tests.support import (
    SERIES_COLUMNS,
    assert_close,
    assert_same_rows,
    months,
    reference_node_rates,
    collect_sorted_tuples,
)
from tillcast.evaluation.accuracy import score
from tillcast.evaluation.selection import select_best_model, select_tied_best_models
from tillcast.operators.quantiles import exact_median
from tillcast.plans import filed, models

CUTOFF = date(2015, 11, 1)
CANDIDATE_COLUMNS = [*SERIES_COLUMNS, "model"]


def node_history(data_dir):
    return reference_node_rates(data_dir).pivot(
        index=SERIES_COLUMNS, columns="month", values="value"
    )


def make_rate_rows(periods):
    return [
        (
            "T",
            store,
            "C",
            "D",
            month,
            None,
            None,
            100 + scale * (step % 5) + step,
            step % 3,
        )
        for scale, store in enumerate(["S_1", "S_2"], start=1)
        for step, month in enumerate(periods)
    ]


def test_model_ranking_handles_ties_infinity_and_nulls(spark):
    rows = [
        ("tie", "b", 1.0),
        ("tie", "Z", 1.0 + 1e-12),
        ("tie", "A", 1.1),
        ("infinite", "a", None),
        ("infinite", "b", float("inf")),
        ("infinite", "c", float("inf")),
        ("null", "b", None),
        ("null", "a", None),
    ]
    scores = spark.createDataFrame(rows, "key string, model string, mape double")
    assert collect_sorted_tuples(
        select_best_model(scores, ["key"]), "key", "model"
    ) == [("infinite", "b"), ("null", "a"), ("tie", "Z")]
    assert (
        collect_sorted_tuples(select_tied_best_models(scores, ["key"]), "n_tied")
        == [(2,)] * 6
    )


def test_metrics_match_known_values(spark):
    errors_pdf = pd.DataFrame(
        {"actual": [15.0, 25, 35, 50, 20], "error": [3.0, 3, 1, 6, 8], "scale": 3.0}
    )
    errors = spark.createDataFrame(errors_pdf)
    result = score(
        errors, [], ["rmse", "mape", "mase"], worst="max(abs(error))"
    ).first()
    assert_close(result, [4.878524, 17.371429, 1.4, 8], 1e-6)


def test_zero_actuals_make_mape_infinite_and_are_skipped_by_nonzero_mape(spark):
    errors = spark.createDataFrame(
        pd.DataFrame({"actual": [0.0, 0, 10], "error": [0.0, 1, 1]})
    )
    assert collect_sorted_tuples(score(errors, [], ["mape", "nonzero_mape"])) == [
        (float("inf"), 10)
    ]


def test_accuracy_table_returns_requested_metrics_and_rejects_unknown_ones(
    spark, odd_dir
):
    assert filed.accuracy_table(spark, odd_dir, ["bias"]).columns[-2:] == [
        "n_points",
        "bias",
    ]
    with pytest.raises(ValueError, match="Choose metrics"):
        filed.accuracy_table(spark, odd_dir, ["luck"])


def test_median_is_exact_despite_low_sketch_accuracy(spark):
    rng = np.random.default_rng(2)
    groups = {
        "odd": rng.lognormal(size=5001),
        "even": rng.normal(size=4000),
        "ties": rng.integers(0, 3, 3000).astype(float),
        "halves": np.repeat([1.0, 9.0], 1000),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([7.0]),
    }
    df = spark.createDataFrame(
        pd.concat(pd.DataFrame({"key": key, "score": groups[key]}) for key in groups)
    )
    medians = dict(
        collect_sorted_tuples(exact_median(df, ["key"], "score", accuracy=100))
    )
    assert medians == {key: np.median(values) for key, values in groups.items()}


@pytest.mark.parametrize("job", [filed.best_model_per_leaf, models.forecast_ets])
def test_jobs_hold_out_last_six_months_when_cutoff_is_none(
    spark, start_job, odd_dir, job
):
    assert_same_rows(job(spark, odd_dir, cutoff=None), start_job(job, odd_dir).result())
