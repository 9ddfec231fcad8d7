"""Test model accuracy on held-out data and check for data leakage."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import make_records, run_sql, values, write_tables
from tillwatch.plans.models.clusters import CLUSTER_FEATURES, statement_clusters
from tillwatch.plans.models.cost_fit import elapsed_cost_fit
from tillwatch.plans.models.forecast import daily_sales_forecast
from tillwatch.plans.models.memory_need import (
    DEFAULT_CUT,
    memory_need_model,
    spill_risk_model,
)

DISTINCT_EXECUTIONS_SQL = "(SELECT DISTINCT * FROM exec_log)"


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_memory_model_outperforms_median_baseline(spark, medium_dir):
    _, [(median, holdout_count)] = run_sql(
        medium_dir,
        f"SELECT median(ideal_kb) FILTER (ts < '{DEFAULT_CUT}'),"
        f" count(*) FILTER (ts >= '{DEFAULT_CUT}') FROM {DISTINCT_EXECUTIONS_SQL}",
    )
    scored_pdf = to_pandas(memory_need_model(spark, medium_dir))
    assert len(scored_pdf) == holdout_count and scored_pdf.exec_id.is_unique
    log_actual = np.log1p(scored_pdf.ideal_kb)
    log_mae = (np.log1p(scored_pdf.predicted_kb) - log_actual).abs().mean()
    assert log_mae < 0.15 * (np.log1p(median) - log_actual).abs().mean()


def test_spill_model_outperforms_base_rate(spark, medium_dir):
    _, [(base_rate,)] = run_sql(
        medium_dir,
        f"SELECT avg((ideal_kb > grant_kb)::INT) FROM {DISTINCT_EXECUTIONS_SQL} WHERE ts < '{DEFAULT_CUT}'",
    )
    scored_pdf = to_pandas(spill_risk_model(spark, medium_dir))
    brier_score = ((scored_pdf.spill_chance - scored_pdf.spilled) ** 2).mean()
    assert brier_score < 0.5 * ((base_rate - scored_pdf.spilled) ** 2).mean()


@pytest.mark.parametrize(
    ("model", "column", "highest"),
    [(memory_need_model, "predicted_kb", 1e20), (spill_risk_model, "spill_chance", 1)],
)
def test_holdout_measurements_do_not_leak_into_predictions(
    spark, tmp_path, model, column, highest
):
    executions = generate_edge_case_tables(seed=5)["exec_log"]
    holdout = [
        execution
        for execution in executions
        if execution["ts"] >= dt.datetime.fromisoformat(DEFAULT_CUT)
    ]
    predictions = values(
        model(spark, write_tables(tmp_path / "a", exec_log=executions)),
        "exec_id",
        column,
    )
    holdout_only_dir = write_tables(tmp_path / "b", exec_log=holdout)
    cold_start_predictions = values(model(spark, holdout_only_dir), "exec_id", column)
    assert all(
        0 <= value <= highest for _, value in predictions + cold_start_predictions
    )
    for execution in holdout:
        execution.update(
            used_kb=1, actual_rows=5, elapsed_us=9, cpu_us=9, logical_reads=9
        )
        execution["ideal_kb"] = None if execution["ideal_kb"] is None else 77_777
    perturbed_predictions = values(
        model(spark, write_tables(tmp_path / "c", exec_log=executions)),
        "exec_id",
        column,
    )
    assert perturbed_predictions == predictions


def test_cost_fit_matches_numpy_least_squares(spark, medium_dir, given):
    for data_dir in (
        medium_dir,
        given(exec_log=generate_edge_case_tables(seed=6)["exec_log"]),
    ):
        _, rows = run_sql(
            data_dir,
            "SELECT compat_level, elapsed_us, cpu_us, logical_reads,"
            " greatest(ideal_kb - grant_kb, 0)"
            f" FROM {DISTINCT_EXECUTIONS_SQL} WHERE compat_level + ideal_kb + grant_kb IS NOT NULL"
            " AND least(elapsed_us, cpu_us, logical_reads) >= 0",
        )
        rows = np.array(rows, dtype=float)
        fits = sorted(elapsed_cost_fit(spark, data_dir).collect())
        assert [fit.compat_level for fit in fits] == sorted(set(rows[:, 0]))
        for level, *fit_stats in fits:
            log_values = np.log1p(rows[rows[:, 0] == level, 1:])
            design_matrix = np.column_stack(
                [np.ones(len(log_values)), log_values[:, 1:]]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, log_values[:, 0])
            assert fit_stats == pytest.approx(
                [len(log_values), *coefficients, np.sqrt(rss / len(log_values))]
            )


def test_rank_deficient_fit_returns_nulls(spark, given):
    constant = [(1, n * 7 % 11, n, n * n % 13, 5, 2) for n in range(300)]
    collinear = [(2, n * 7 % 11, n, n, n % 5, 0) for n in range(300)]
    underdetermined = [(3, n, 2 * n, n * n, 7 - n, 0) for n in range(3)]
    columns = "compat_level elapsed_us cpu_us logical_reads ideal_kb grant_kb"
    data_dir = given(
        exec_log=make_records(columns, *constant, *collinear, *underdetermined)
    )
    expected = [
        (level, run_count, *[None] * 5)
        for level, run_count in ((1, 300), (2, 300), (3, 3))
    ]
    assert values(elapsed_cost_fit(spark, data_dir)) == expected


def test_clusters_are_compact_and_numbered_by_elapsed_time(spark, medium_dir):
    statements_pdf = to_pandas(statement_clusters(spark, medium_dir))
    points = statements_pdf[list(CLUSTER_FEATURES)]
    centroids = points.groupby(statements_pdf.cluster_id).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5, 6]
        and centroids.log_elapsed.is_monotonic_increasing
    )
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), statements_pdf.cluster_id - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((points - points.mean()) ** 2).values.sum()
    )


@pytest.mark.parametrize("different", [1, 3, 6])
def test_cluster_count_equals_distinct_point_count_up_to_k(spark, given, different):
    durations = [10**9] * 500 + [10**9 + n for n in range(different)]
    executions = [
        {"sql_handle": n, "elapsed_us": duration, "cpu_us": -5}
        for n, duration in enumerate(durations)
    ]
    clusters_df = statement_clusters(spark, given(exec_log=executions))
    assignments = sorted(
        set(values(clusters_df, "log_elapsed", "log_cpu", "log_grant", "cluster_id"))
    )
    assert [row[1:] for row in assignments] == [
        (0.0, 0.0, n + 1) for n in range(different)
    ]


def test_forecast_outperforms_recent_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    _, daily_totals = run_sql(
        data_dir,
        "SELECT sale_date, sum(total) FROM sale_ledger WHERE sale_date >= '2023-11-06'"
        " GROUP BY ALL ORDER BY ALL",
    )
    recent_mean = float(sum(total for _, total in daily_totals[:28])) / 28
    forecast_pdf = to_pandas(daily_sales_forecast(spark, data_dir))
    assert (
        list(zip(forecast_pdf.sale_date, forecast_pdf.actual_total))
        == daily_totals[28:]
    )
    actual = forecast_pdf.actual_total.astype(float)
    mae = (forecast_pdf.forecast_total - actual).abs().mean()
    assert mae < 0.5 * (recent_mean - actual).abs().mean()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_sales(
    spark, given
):
    forecast_start = dt.date(2023, 12, 4)
    training_dates = [
        forecast_start - dt.timedelta(lag_days) for lag_days in range(1, 141)
    ]
    sales = [(day, 10) for day in training_dates for _ in range(day.weekday())]
    sales += (
        [(training_dates[3], 10)] * 500
        + [(forecast_start, 999)] * 50
        + [(None, 5), (training_dates[0], None)]
    )
    forecast_df = daily_sales_forecast(
        spark, given(sale_ledger=make_records("sale_date total", *sales))
    )
    totals = [row.forecast_total for row in forecast_df.collect()]
    assert totals == pytest.approx([0, 10, 20, 30, 40, 50, 60] * 4)


def test_forecast_uses_sales_older_than_five_years(spark, given):
    forecast_start, sales = dt.date(2023, 12, 4), []
    for lag_days in range(1, 11 * 364 + 29):
        year_offset, day_of_year = divmod(-lag_days, 364)
        is_peak_season = year_offset < -5 and day_of_year < 28
        sales += [(forecast_start - dt.timedelta(lag_days), 10)] * (
            4 if is_peak_season else 1
        )
    forecast_df = daily_sales_forecast(
        spark, given(sale_ledger=make_records("sale_date total", *sales))
    )
    assert forecast_df.first().forecast_total == pytest.approx(40)
