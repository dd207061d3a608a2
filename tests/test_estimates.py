"""Compare sketches with exact results and evaluate models on held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from dealertally import Run
from dealertally.analytics.quantiles import QUANTILES, approx_credit_quantiles
from dealertally.analytics.sims import approx_active_sims
from dealertally.functions.periods import get_previous_month_labels
from dealertally.models.clawback_risk import clawback_risk_model
from dealertally.models.forecast import (
    commission_forecast,
    partner_histories,
    training_examples,
)
from dealertally.models.segments import SHARES, partner_segments
from tests.sql_check import run_sql
from tests.tables import APRIL, MARCH, values

CLAWBACK = "ET_Conn_Upfr_Back"


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.1")


def _to_numpy_arrays(df, *columns):
    table = df.selectExpr(
        *[f"CAST({column} AS double)" for column in columns]
    ).toArrow()
    return [column.to_numpy() for column in table.columns]


def test_approx_sim_counts_are_within_tolerance(spark, sample):
    exact_counts = run_sql(
        """SELECT partner_code, month_start, count(*) AS sale_rows, count(DISTINCT sim) AS sims
        FROM (SELECT generic_attribute_20 AS partner_code, trim(extended_attribute_3) AS sim,
                     date_trunc('month', compensation_date)::DATE AS month_start FROM sales_activity)
        WHERE sim <> '' AND partner_code IS NOT NULL AND month_start IS NOT NULL
        GROUP BY CUBE (partner_code, month_start)""",
        sample,
    ).to_pylist()
    estimates = {
        (row.partner_code, row.month_start): row
        for row in approx_active_sims(spark, sample).collect()
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["partner_code"], row["month_start"]]
        dims = [
            name
            for name, value in (
                ("PARTNER", row["partner_code"]),
                ("MONTH", row["month_start"]),
            )
            if value
        ]
        assert (estimate.grain, estimate.sale_rows) == (
            "_".join(dims) or "ALL",
            row["sale_rows"],
        )
        assert abs(estimate.sims - row["sims"]) <= max(2, 0.05 * row["sims"])


def test_sims_are_trimmed_and_deduplicated_across_months_and_partners(tables, run_job):
    tables.sale(iccid="1").sale(iccid="1").sale(
        iccid=" 1 ", compensation_date="2026-03-31", partner_code="IP_2"
    )
    tables.sale(iccid="2").sale(iccid=" ").sale(iccid=None).sale(
        iccid="3", partner_code=None
    )
    tables.sale(iccid="4", compensation_date=None)
    assert values(run_job(approx_active_sims).where("partner_code IS NULL")) == [
        ("ALL", None, None, 4, 2),
        ("MONTH", None, "2026-03-01", 1, 1),
        ("MONTH", None, "2026-04-01", 3, 2),
    ]


def test_quantiles_are_exact_for_small_group_of_edge_case_amounts(tables, run_job):
    for amount in (-5, 0, 0.0001, 0.0001, "99999999999999.9999", None):
        tables.credit(" ct_a", amount)
    tables.credit(None, 7).credit("CT_A", 7, period=None)
    [row] = run_job(approx_credit_quantiles).collect()
    assert (row.credit_type, row.credit_count, row.min_amount, str(row.p50)) == (
        "CT_A",
        5,
        -5,
        "0.0001",
    )
    assert str(row.p90) == str(row.p99) == str(row.max_amount) == "99999999999999.9999"


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, sample):
    groups = defaultdict(list)
    amounts = run_sql(
        "SELECT period, upper(trim(credit_type)), credit_amount FROM credits ORDER BY 3",
        sample,
    )
    for period, credit_type, amount in zip(
        *amounts.drop_null().to_pydict().values(), strict=True
    ):
        groups[period, credit_type].append(amount)
    estimates = approx_credit_quantiles(spark, sample).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.period, row.credit_type]
        assert (row.credit_count, row.min_amount, row.max_amount) == (
            len(group),
            group[0],
            group[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(group, 1) if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(group)) for rank in ranks)
                <= 0.005 * len(group) + 1
            )


def test_clawback_risk_meets_auc_and_calibration_thresholds(spark, sample):
    settled_df = clawback_risk_model(spark, sample).where(
        "start_date < DATE '2026-02-01'"
    )
    risk, labels = _to_numpy_arrays(settled_df, "risk", "clawed_back")
    area_under_curve = (
        np.sign(risk[labels == 1, None] - risk[labels == 0]).mean() + 1
    ) / 2
    assert area_under_curve >= 0.65
    assert abs(risk.mean() - labels.mean()) <= 0.05


def test_clawback_risk_has_no_label_leakage(tables, run_job):
    for i in range(8):
        tables.sale(
            order_id=f"old{i}",
            accounting_date="2025-03-01",
            channel="Phone" if i < 3 else None,
        )
    tables.sale(order_id="new", channel="Phone", tariff_price=-1).sale(
        order_id="unseen", channel="Kiosk"
    )
    assert values(run_job(clawback_risk_model), "risk") == [0, 0]

    tables.sale(order_id="old0", event_type=CLAWBACK).sale(
        order_id="old1", event_type=CLAWBACK
    )
    scores_before = dict(values(run_job(clawback_risk_model), "order_id", "risk"))
    tables.sale(order_id="unseen", event_type=CLAWBACK)
    assert dict(
        values(run_job(clawback_risk_model), "order_id", "risk")
    ) == pytest.approx(scores_before)
    assert 1 > scores_before["new"] > scores_before["unseen"] > 0


def test_forecast_outperforms_last_month_and_zero_baselines(spark, sample):
    forecast, last_month, actual = _to_numpy_arrays(
        commission_forecast(spark, sample), "forecast", "last_amount", "actual_amount"
    )
    assert np.abs(forecast - actual).sum() <= 0.95 * np.abs(last_month - actual).sum()
    assert np.abs(forecast - actual).sum() < np.abs(actual).sum()


@pytest.mark.parametrize(
    "history",
    [{MARCH: 4}, {"January 2026 M": None, MARCH: 0}, {"February 2026 M": 4, MARCH: 4}],
)
def test_forecast_is_finite_on_sparse_history_and_has_no_leakage(
    tables, run_job, history
):
    for period, amount in history.items():
        tables.deposit(amount, period=period)
    [forecast] = values(run_job(commission_forecast), "forecast")
    tables.deposit(500, period=APRIL).deposit(900, period="May 2026 M").deposit(
        1, partner_code="IP_new"
    )
    assert np.isfinite(forecast)
    assert values(run_job(commission_forecast)) == [
        ("IP_1", len(history), history[MARCH], 500, pytest.approx(forecast))
    ]


def test_forecast_trains_on_every_month_with_prior_history(spark, tables, run_job):
    april = date(2026, 4, 1)
    for i, period in enumerate(get_previous_month_labels(april, 24)):
        tables.deposit(100 + i * 37 % 50, period=period)
    histories = partner_histories(
        Run.open(spark, tables.write()).exports["deposits"], april
    )
    assert training_examples(histories).count() == 23

    [forecast] = values(run_job(commission_forecast), "forecast")
    tables.deposit(900, period="August 2024 M")
    assert values(run_job(commission_forecast), "forecast") != [
        pytest.approx(forecast, rel=0.01)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_dir, scale):
    segment, *shares = _to_numpy_arrays(
        partner_segments(spark, str(data_dir / scale)), "segment", *SHARES
    )
    points, segment = np.column_stack(shares), segment.astype(int)
    centroids = np.array(
        [points[segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances[np.arange(len(points)), segment].sum()
        <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (sq_distances.argmin(axis=1) == segment).mean() >= 0.98


def test_partners_with_equal_shares_get_same_segment(tables, run_job):
    for partner, transaction_count in {"IP_1": 10, "IP_2": 20, "IP_small": 9}.items():
        for i in [*range(transaction_count), 0]:
            tables.sale(
                partner_code=partner,
                line_number=i,
                event_type="x_shipment" if i % 2 else None,
            )
    assert values(run_job(partner_segments)) == [
        ("IP_1", 10, 0, 0, 0, 0.5, 0),
        ("IP_2", 20, 0, 0, 0, 0.5, 0),
    ]


@pytest.mark.parametrize(
    "job",
    [
        approx_active_sims,
        approx_credit_quantiles,
        clawback_risk_model,
        commission_forecast,
        partner_segments,
    ],
)
def test_empty_fact_tables_produce_no_estimates(tables, run_job, job):
    assert run_job(job).isEmpty()
