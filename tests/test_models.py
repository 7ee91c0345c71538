"""Models are evaluated on held-out data and must handle messy or missing training data."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from closebook.models.business_unit import business_unit_suggestion
from closebook.models.collector_fraud import SIGNALS, collector_fraud_scores
from closebook.models.forecast import daily_collection_forecast
from closebook.models.late_payment import late_payment_risk
from closebook.models.partner_cost import partner_cost_imputation
from closebook.models.partner_segments import SHARE_COLUMNS, partner_payment_segments
from closebook.sources import FrameSource, ParquetSource
from closebook.sources.schemas import ORDERS, PAYMENTS
from closebook.specs import with_views
from tests.books import table
from tests.comparing import to_multiset, collect_by_key, run_sql

# Job -> (reference SQL for its leading, model-independent columns, validity predicate for the model output).
DETERMINISTIC_CHECKS = {
    late_payment_risk: (
        """SELECT o.id, coalesce(sum(amount) FILTER (created_at <= closed_date + INTERVAL 720 HOUR), 0) < billed_amount
        FROM orders o LEFT JOIN payments p ON p.partner_order_id = o.id
        WHERE served_month IN ('2021-01', '2021-02') AND billed_amount > 0 GROUP BY o.id, billed_amount""",
        "risk BETWEEN 0 AND 1",
    ),
    business_unit_suggestion: (
        """SELECT id, u.sbu FROM orders LEFT JOIN business_units u USING (master_category_id)
        WHERE services IS NOT NULL
            AND (master_category_id IS NULL OR u.sbu IS NOT NULL AND created_date >= '2021-01-01')""",
        "suggested_sbu IS NOT NULL AND confidence BETWEEN 0 AND 1",
    ),
    partner_cost_imputation: (
        """SELECT id, sp_cost_service FROM orders
        WHERE closed_date IS NOT NULL AND gmv_service > 0
            AND (sp_cost_service IS NULL OR sp_cost_service > 0 AND closed_date >= '2021-01-01')""",
        "estimate BETWEEN 0 AND 1e30",
    ),
    partner_payment_segments: (
        """SELECT sp_id, count(*), avg((bucket = 'cod')::INTEGER), avg((bucket = 'bkash')::INTEGER)
        FROM orders o JOIN payments p ON p.partner_order_id = o.id
        WHERE sp_id IS NOT NULL AND bucket <> 'other' GROUP BY sp_id HAVING count(*) >= 10""",
        "segment BETWEEN 0 AND 3",
    ),
    daily_collection_forecast: (
        """WITH days AS (SELECT DATE '2021-03-01' + n::INTEGER AS day, unnest(['cash', 'other']) AS channel
            FROM range(31) numbers(n))
        SELECT day, channel, coalesce(sum(amount) FILTER (created_at::DATE = day), 0),
            coalesce(sum(amount) FILTER (paid_month = '2021-02'), 0)::DOUBLE / 28
        FROM days LEFT JOIN payments ON (bucket = 'cod') = (channel = 'cash') GROUP BY ALL""",
        "abs(forecast) < 1e30",
    ),
}


@pytest.fixture
def sample(spark, samples):
    return ParquetSource(spark, samples / "sf0.1")


@pytest.mark.parametrize("job", DETERMINISTIC_CHECKS)
def test_scores_every_eligible_row_in_messy_data(spark, messy_books, as_if_large, job):
    reference_sql, validity_predicate = DETERMINISTIC_CHECKS[job]
    expected = run_sql(messy_books, with_views(reference_sql))
    actual = (
        job(spark, messy_books)
        .withColumn("is_valid", expr(validity_predicate))
        .toArrow()
    )
    assert to_multiset(actual.select(range(expected.num_columns))) == to_multiset(
        expected
    )
    assert set(actual["is_valid"].to_pylist()) == {True}


@pytest.mark.parametrize("job", [*DETERMINISTIC_CHECKS, collector_fraud_scores])
def test_handles_empty_input(spark, books, job):
    assert len(job(spark, books()).collect()) == (
        62 if job is daily_collection_forecast else 0
    )


@pytest.mark.parametrize(
    "job", [late_payment_risk, business_unit_suggestion, partner_cost_imputation]
)
def test_scores_order_without_training_data(spark, books, job):
    order = {
        "id": 1,
        "closed_date": "2021-01-05",
        "billed_amount": 10,
        "gmv_service": 10,
        "services": "",
    }
    assert (
        job(spark, books(orders=[order])).where(DETERMINISTIC_CHECKS[job][1]).count()
        == 1
    )


def test_late_payment_risk_meets_auc_threshold_and_is_calibrated(spark, sample):
    risks = late_payment_risk(spark, sample).toPandas()
    n_late = risks.is_late.sum()
    n_on_time = (~risks.is_late).sum()
    auc = (risks.risk.rank()[risks.is_late].sum() - n_late * (n_late + 1) / 2) / (
        n_late * n_on_time
    )
    assert auc >= 0.63
    assert risks.risk.mean() == pytest.approx(risks.is_late.mean(), abs=0.05)


def test_late_payment_risk_has_no_target_leakage(spark, samples):
    source = ParquetSource(spark, samples / "sf0.01")
    orders_df = source.table(ORDERS)
    outcomes = (
        "collection",
        "due",
        "collected_sp",
        "collected_platform",
        "payment_status",
    )
    masked_tables = {
        ORDERS: orders_df.withColumns(
            {name: lit(None).cast(orders_df.schema[name].dataType) for name in outcomes}
        ),
        PAYMENTS: source.table(PAYMENTS).where("year(created_at) < 2021"),
    }
    risks = collect_by_key(
        late_payment_risk(spark, FrameSource(spark, masked_tables, source)),
        "id",
        "risk",
    )
    assert risks == collect_by_key(late_payment_risk(spark, source), "id", "risk")


def test_forecast_beats_baseline_without_data_leakage(spark, sample):
    forecast_df = daily_collection_forecast(spark, sample)
    errors = forecast_df.selectExpr(
        "sum(abs(forecast - actual))", "sum(abs(baseline - actual))"
    ).first()
    assert errors[0] < errors[1]
    history = FrameSource(
        spark,
        {
            PAYMENTS: sample.table(PAYMENTS).where(
                "created_at < TIMESTAMP_NTZ '2021-03-01'"
            )
        },
    )
    assert to_multiset(
        daily_collection_forecast(spark, history).drop("actual")
    ) == to_multiset(forecast_df.drop("actual"))


def test_forecast_extrapolates_trend_and_weekly_seasonality(spark, books):
    days = [date(2020, 9, 1) + timedelta(days=i) for i in range(212)]
    payments = [
        (i, str(day), (1000 + i * 5) * (1 + (day.weekday() == 4)))
        for i, day in enumerate(days)
    ]
    rows = daily_collection_forecast(
        spark, books(payments=table("id created_at amount", *payments))
    ).collect()
    assert [row.forecast for row in rows] == [
        pytest.approx(float(row.actual), rel=0.02) for row in rows
    ]


def test_forecast_uses_full_payment_history(spark, books):
    source = books(payments=table("id created_at amount", (1, "2021-02-01", 700)))
    initial_forecast = to_multiset(
        daily_collection_forecast(spark, source).select("forecast")
    )
    source.deliver(payments=table("id created_at amount", (2, "2020-01-06", 900)))
    assert (
        to_multiset(daily_collection_forecast(spark, source).select("forecast"))
        != initial_forecast
    )


def test_business_unit_suggestion_meets_accuracy_threshold(spark, sample):
    labeled_df = business_unit_suggestion(spark, sample).where("sbu IS NOT NULL")
    assert labeled_df.selectExpr("avg(int(sbu = suggested_sbu))").first()[0] >= 0.75


def test_business_unit_suggestion_depends_only_on_case_folded_text(spark, books):
    orders = table(
        "id master_category_id services",
        (1, 1, "Sofa cleaning"),
        (2, 2, "Car wash, Straße"),
        (3, None, "car WASH, STRASSE"),
        (4, None, "Car wash, straße"),
        (5, None, "sofa"),
        created_date="2020-06-01",
    )
    units = table(
        "master_category_id sbu reported", (1, "Home", True), (2, "Car", False)
    )
    suggestions_df = business_unit_suggestion(spark, books(orders=orders, units=units))
    suggestions_by_id = collect_by_key(
        suggestions_df, "id", "suggested_sbu", "confidence"
    )
    assert suggestions_by_id[3] == suggestions_by_id[4]
    assert (suggestions_by_id[3][0], suggestions_by_id[5][0]) == ("Car", "Home")


def test_cost_imputation_has_low_median_relative_error(spark, sample):
    estimates_df = partner_cost_imputation(spark, sample)
    assert (
        estimates_df.selectExpr("median(abs(estimate - actual) / actual)").first()[0]
        <= 0.035
    )


def test_cost_imputation_falls_back_to_broader_group_for_unseen_values(spark, books):
    columns = "id service_charge_percentage sp_cost_service"
    defaults = {"closed_date": "2020-06-01", "gmv_service": 100}
    train_rows = [(i, 10, 90) for i in range(20)] + [(i, 20, 80) for i in range(20, 50)]
    source = books(
        orders=table(
            columns,
            *train_rows,
            (101, 10, None),
            (102, 33, None),
            (103, None, None),
            **defaults,
        )
    )
    estimates = collect_by_key(partner_cost_imputation(spark, source), "id", "estimate")
    assert estimates == pytest.approx(
        {101: 90 ** (20 / 23) * 80 ** (3 / 23), 102: 80, 103: 80}, rel=0.001
    )


def test_segments_have_low_variance_and_are_numbered_by_min_partner_id(spark, sample):
    partners = partner_payment_segments(spark, sample).toPandas()
    shares = partners[list(SHARE_COLUMNS)]
    within_cluster_sse = (
        (shares - shares.groupby(partners.segment).transform("mean")).pow(2).sum().sum()
    )
    assert within_cluster_sse <= 0.15 * (shares - shares.mean()).pow(2).sum().sum()
    assert list(partners.sort_values("sp_id").segment.unique()) == [0, 1, 2, 3]


def test_each_fraud_signal_ranks_collector_above_honest_collectors(
    spark, books, at_any_size
):
    # The collectors and their fraud patterns are synthetic test data.
    payments = []
    for collector in (*SIGNALS, *(f"honest {i}" for i in range(20))):
        for payment_index in range(20):
            is_double_posting = (
                collector == "double_postings" and payment_index % 2 == 1
            )
            paid_at = datetime(
                2021, 3, 1 + payment_index // 2, 2 if collector == "night_cash" else 12
            )
            payments.append(
                {
                    "id": len(payments),
                    "partner_order_id": len(payments) - is_double_posting,
                    "created_by_name": collector,
                    "method": "Cash On Delivery",
                    "amount": -50 if collector == "refunds" else 50,
                    "created_at": paid_at,
                    "recorded_at": paid_at
                    + timedelta(days=9 if collector == "late_entries" else 0),
                }
            )
    edge_cases = [
        payments[-1],
        {"id": 1000},
        {"id": 1001, "created_by_name": " HONEST 0\t"},
    ]
    ranking = sorted(
        collector_fraud_scores(spark, books(payments=payments + edge_cases)).collect()
    )

    assert [row.position for row in ranking] == list(range(1, 25))
    assert {row.collector: row.main_signal for row in ranking[:4]} == {
        signal: signal for signal in SIGNALS
    }
    assert sum(row.n_payments for row in ranking) == len(payments) + 1
    assert sum(row.n_double_postings for row in ranking) == 10
    assert {(row.score, row.main_signal) for row in ranking[4:]} == {(0, None)}
    expected_refunds = 20 / 24
    expected_score = (20 - expected_refunds) / math.sqrt(
        expected_refunds * (1 - 1 / 24) + 1
    )
    assert ranking[0].score == pytest.approx(expected_score, abs=1e-4)
