"""Tests that compare sketches with exact aggregates and evaluate models on held-out filings."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, filings, tuples
from visadocket.models.denials import score_denial_risk
from visadocket.models.forecast import forecast_filings, national_forecast
from visadocket.models.occupations import predict_occupations
from visadocket.models.wages import predict_wages
from visadocket.plans import market, models
from visadocket.plans.catalog import named_queries
from visadocket.plans.duckdb_sql import query_sql
from visadocket.sources.tables import load_filings


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_expected_rows(data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query_sql("load_stored_filings")).df()


def test_approx_kpi_cube_is_within_error_bounds(spark, data_dir):
    keys = ["fiscal_year", "worksite_state", "soc_code"]
    groups = defaultdict(list)
    for row in load_expected_rows(data_dir).dropna(subset=keys).itertuples():
        for group_key in product(*([getattr(row, key), None] for key in keys)):
            groups[group_key].append(row)

    cube = tuples(market.approx_kpi_cube(spark, data_dir))
    assert len(cube) == len(groups)
    for *group_key, count, employers, median in cube:
        rows = groups[tuple(group_key)]
        assert count == len(rows)
        assert employers == pytest.approx(
            len({row.employer_name_norm for row in rows}), 0.05, 2
        )
        wages = sorted(
            row.wage_annual_from for row in rows if pd.notna(row.wage_annual_from)
        )
        if n := len(wages):
            min_rank = max(math.floor(0.49 * n), 1)
            max_rank = min(math.ceil(0.51 * n) + 1, n)
            assert wages[min_rank - 1] <= median <= wages[max_rank - 1]
        else:
            assert median is None


def test_approx_rolling_employers_are_within_error_bounds(spark, data_dir):
    names = defaultdict(list)
    for row in (
        load_expected_rows(data_dir)
        .dropna(subset=["worksite_state", "primary_date"])
        .itertuples()
    ):
        names[row.worksite_state, pd.Period(row.received_month)].append(
            row.employer_name_norm
        )
    rolling_counts = tuples(market.approx_rolling_employers(spark, data_dir))
    assert len(rolling_counts) == len(names)
    for state, month, count, employers in rolling_counts:
        window = [
            name for lag in range(12) for name in names[state, pd.Period(month) - lag]
        ]
        assert count == len(window)
        assert employers == pytest.approx(len(set(window)), 0.05, 2)


def test_approx_frequent_titles_are_within_error_bounds(spark, data_dir):
    counts = Counter(load_expected_rows(data_dir).job_title_norm)
    total = counts.total()
    estimates = dict(tuples(market.approx_frequent_job_titles(spark, data_dir)))
    assert {
        title for title in counts if counts[title] >= 0.005 * total
    } <= estimates.keys()
    for title, estimate in estimates.items():
        assert counts[title] >= 0.004 * total
        assert abs(estimate - counts[title]) <= 0.001 * total


def test_state_premiums_match_least_squares_solution(spark, data_dir):
    pdf = load_expected_rows(data_dir).dropna(subset=["soc_code", "worksite_state"])
    pdf = pdf[pdf.wage_annual_from.between(1e4, 1e6)]
    state_dummies = pd.get_dummies(pdf.worksite_state, dtype=float)
    design = np.hstack([state_dummies, pd.get_dummies(pdf.soc_code, dtype=float)])
    penalty = np.diag(np.arange(design.shape[1]) < state_dummies.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(pdf.wage_annual_from)
    )
    expected = zip(
        state_dummies.columns, state_dummies.sum().astype(int), np.exp(effects)
    )
    assert_same_rows(
        tuples(models.state_wage_premiums(spark, data_dir)), expected, rel=1e-8
    )


def test_wage_model_beats_median_baseline_without_target_leakage(spark, sample_dir):
    df = load_filings(spark, sample_dir)
    backtest = predict_wages(df, 2024)
    holdout_pdf = backtest.predictions.toPandas()
    pdf = load_expected_rows(sample_dir).query("1e4 <= wage_annual_from <= 1e6")
    train_median = pdf[pdf.fiscal_year < 2024].wage_annual_from.median()
    error = (
        np.log(holdout_pdf.predicted_wage / holdout_pdf.wage_annual_from).abs().mean()
    )
    baseline = np.log(train_median / holdout_pdf.wage_annual_from).abs().mean()
    assert len(holdout_pdf) == (pdf.fiscal_year == 2024).sum()
    assert error <= 0.7 * baseline
    assert backtest.metrics == pytest.approx(
        {"log_error": error, "baseline_log_error": baseline}
    )

    capped_wage = F.expr(
        "IF(fiscal_year = 2024, least(wage_annual_from, 12345), wage_annual_from)"
    )
    perturbed_df = df.where("wage_annual_from <= 1e6").withColumn(
        "wage_annual_from", capped_wage
    )
    assert_same_rows(
        tuples(
            predict_wages(perturbed_df, 2024).predictions,
            "case_number",
            "predicted_wage",
        ),
        tuples(backtest.predictions, "case_number", "predicted_wage"),
        rel=1e-6,
    )


def test_occupation_model_predicts_soc_codes_from_titles(spark, sample_dir):
    backtest = predict_occupations(load_filings(spark, sample_dir), 2024)
    holdout_pdf = backtest.predictions.toPandas()
    labelled_pdf = holdout_pdf[
        holdout_pdf.soc_code.str.fullmatch(r"\d\d-\d{4}\.\d\d", na=False)
    ]
    accuracy = (labelled_pdf.soc_code == labelled_pdf.predicted_soc_code).mean()
    assert accuracy >= 0.7
    assert backtest.metrics["accuracy"] == pytest.approx(accuracy)


def test_unseen_title_gets_soc_code_from_training_set(spark):
    def make_filing(year, title, code):
        return {
            "received_date": datetime(year, 1, 1),
            "job_title": title,
            "soc_code": code,
        }

    rows = [make_filing(2023, "Baker", "51-3011.00")] * 9 + [
        make_filing(2023, "Tax Clerk", "43-3031.00")
    ] * 8
    rows += [
        make_filing(2023, "???", "malformed"),
        make_filing(2024, " ", "51-3011.00"),
    ]
    rows += [
        make_filing(2024, "???", "99-9999.00"),
        make_filing(2024, "night  CLERK", None),
    ]
    predictions_df = predict_occupations(filings(spark, rows), 2024).predictions
    assert tuples(predictions_df, "soc_code", "predicted_soc_code") == [
        (None, "43-3031.00"),
        ("99-9999.00", "51-3011.00"),
    ]


def test_denial_risk_ranks_denied_filings_higher(spark, sample_dir):
    backtest = score_denial_risk(load_filings(spark, sample_dir), date(2023, 10, 1))
    pdf = backtest.predictions.toPandas()
    pairwise_diffs = np.subtract.outer(
        pdf.risk[pdf.denied].values, pdf.risk[~pdf.denied].values
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert pdf.risk.between(0, 1).all()
    assert auc >= 0.75
    assert backtest.metrics["auc"] == pytest.approx(auc)


def test_denial_risk_is_zero_when_training_set_has_no_denials(spark):
    rows = [
        {"case_status": "Certified", "received_date": datetime(y, 1, 1)}
        for y in (2023, 2024)
    ]
    backtest = score_denial_risk(filings(spark, rows), date(2023, 10, 1))
    assert tuples(backtest.predictions, "risk") == [(0,)]
    assert backtest.metrics == {"auc": None}


def test_employer_segments_have_low_inertia_and_exact_aggregates(spark, sample_dir):
    segments_df = models.employer_segments(spark, sample_dir)
    with connect_duckdb(sample_dir) as connection:
        expected = connection.sql(f"""
            SELECT employer_name_norm, count(*), median(wage_annual_from),
                avg(coalesce(worksite_state != employer_state, false)::INT)
            FROM ({query_sql("load_stored_filings")})
            WHERE wage_annual_from BETWEEN 1e4 AND 1e6 AND employer_name_norm != ''
            GROUP BY ALL HAVING count(*) >= 5""")
        assert_same_rows(tuples(segments_df.drop("segment")), expected.fetchall())

    pdf = segments_df.toPandas()
    features = np.column_stack(
        [np.log(pdf.filings), np.log(pdf.median_wage), pdf.away_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= (features**2).sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95


def test_forecast_beats_flat_baseline_without_lookahead(spark, sample_dir):
    df = load_filings(spark, sample_dir)
    cutoff = date(2023, 7, 1)
    backtest = forecast_filings(df, cutoff)
    pdf = load_expected_rows(sample_dir).dropna(
        subset=["worksite_state", "received_month"]
    )
    actual_counts = Counter(zip(pdf.worksite_state, pdf.received_month))
    prior_year_counts = Counter(
        pdf[pdf.received_month.between("2022-07", "2023-06")].worksite_state
    )
    forecasts = tuples(backtest.predictions)
    assert (
        len(forecasts)
        == 12 * pdf[pdf.received_month < "2023-07"].worksite_state.nunique()
    )
    assert all(
        count == actual_counts[state, month] for state, month, count, _ in forecasts
    )
    error = sum(abs(forecast - count) for _, _, count, forecast in forecasts)
    baseline = sum(
        abs(prior_year_counts[state] / 12 - count) for state, _, count, _ in forecasts
    )
    assert error < baseline
    assert backtest.metrics == pytest.approx(
        {"error": error, "baseline_error": baseline}
    )

    no_lookahead_df = forecast_filings(
        df.where("received_month < '2023-07'"), cutoff
    ).predictions
    assert_same_rows(
        tuples(no_lookahead_df.drop("filings")),
        tuples(backtest.predictions.drop("filings")),
    )


def test_national_forecast_extrapolates_seasonality_and_trend():
    base_year = [1000] * 11 + [5000]
    history = dict(
        zip(range(-24, 0), base_year + [count * 11 // 10 for count in base_year])
    )
    assert national_forecast(history) == pytest.approx(
        [count * 1.21 for count in base_year], 0.01
    )
    assert national_forecast({}) == [0] * 12


@pytest.mark.parametrize(
    ("damping", "total"), [(1, 48_000), (0.5, 33_941), (0, 24_000)]
)
def test_forecast_trend_is_damped_but_not_clamped(damping, total):
    history = dict(zip(range(-24, 0), [1000] * 12 + [2000] * 12))
    assert sum(national_forecast(history, damping)) == pytest.approx(total, abs=1)


def test_earliest_partial_year_contributes_to_seasonality():
    history = dict.fromkeys(range(-14, 0), 1000) | {-14: 500, -13: 2000}
    *_, baseline, low, high = national_forecast(history)
    assert low < 0.9 * baseline < 1.2 * baseline < high


def test_forecast_beats_baseline_by_margin_on_large_dataset(spark, large_dir):
    metrics = forecast_filings(load_filings(spark, large_dir), date(2023, 7, 1)).metrics
    assert metrics["error"] <= 0.8 * metrics["baseline_error"]


def test_wage_model_retains_rare_occupation_effect_at_high_cardinality(spark):
    def make_filing(code, wage, year=2022):
        base_row = {"soc_code": code, "received_date": datetime(year, 1, 1)}
        return base_row | {"wage_rate_of_pay_from": wage, "wage_unit_of_pay": "Year"}

    common = [
        make_filing(f"15-{n:04}.00", 40_000 + 40 * n)
        for n in range(700)
        for _ in range(4)
    ]
    rare = [
        make_filing("15-0001.07", 400_000, year) for year in (2022, 2022, 2022, 2023)
    ]
    (row,) = predict_wages(filings(spark, common + rare), 2023).predictions.collect()
    assert row.predicted_wage == pytest.approx(400_000, rel=0.1)


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("wage_model", "predicted_wage BETWEEN 1 AND 1e9"),
        ("occupation_from_job_title", "predicted_soc_code LIKE '__-____.00'"),
        ("denial_risk_model", "risk BETWEEN 0 AND 1"),
        ("employer_segments", "segment BETWEEN 0 AND 4"),
        ("monthly_filing_forecast", "forecast BETWEEN 0 AND 1e9"),
    ],
)
def test_predictions_are_valid_for_edge_case_filings(
    spark, awkward_dir, name, condition
):
    check_results = tuples(named_queries()[name](spark, awkward_dir), condition)
    assert set(check_results) == {(True,)}


@pytest.mark.parametrize("query", [models.wage_model, models.denial_risk_model])
def test_empty_training_set_raises_descriptive_error(spark, empty_dir, query):
    with pytest.raises(ValueError, match="to learn from"):
        query(spark, empty_dir)


@pytest.mark.parametrize(
    "query",
    [
        market.approx_kpi_cube,
        market.approx_rolling_employers,
        market.approx_frequent_job_titles,
        models.state_wage_premiums,
        models.occupation_from_job_title,
        models.employer_segments,
        models.monthly_filing_forecast,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
