"""Test business rule boundary conditions against hand-computed results."""

from datetime import date
from decimal import Decimal

from closebook.plans.controls.bridges import served_orders_overstatement
from closebook.plans.controls.payments import (
    double_posted_payments,
    payment_amount_outliers,
    refund_matching,
)
from closebook.plans.controls.reconciliations import order_total_checks
from closebook.plans.controls.restatements import collection_restatement
from closebook.plans.controls.rules import unidentified_collections
from closebook.plans.controls.sources import source_integrity_checks
from closebook.plans.payments.receivables import receivables_roll_forward
from closebook.plans.payments.summaries import division_collection_rollup
from closebook.plans.revenue.partners import (
    partner_revenue_concentration,
    partner_weekly_payouts,
)
from closebook.plans.revenue.units import division_unit_bridge
from closebook.sinks.table import MonthlyTable
from tests.books import table
from tests.comparing import to_multiset, collect_by_key

HOME_RULE = table("rule_id division master_category_id", (1, "Home", 1))
HOME_UNIT = table(
    "master_category_id sbu reported", (1, "Cleaning", True), (2, "Cleaning", True)
)


def test_flags_double_postings_within_600_seconds_of_previous_payment(spark, books):
    times = ["10:00:00", "10:10:00", "10:20:00", "10:30:00.000001", "10:30:00.000001"]
    rows = [
        (payment_id, f"2021-03-01 {time}") for payment_id, time in enumerate(times, 1)
    ]
    payments = table(
        "id created_at", *rows, rows[0], partner_order_id=9, method="Ssl", amount=50
    )
    actual = collect_by_key(
        double_posted_payments(spark, books(payments=payments)),
        "payment_id",
        "previous_id",
        "first_id",
    )
    assert actual == {2: (1, 1), 3: (2, 1), 5: (4, 4)}


def test_refund_can_match_payment_with_same_timestamp(spark, books):
    payments = table(
        "id amount created_at",
        (1, -30, "2021-02-28"),
        (2, 30, "2021-02-28"),
        (3, 70, "2021-03-01"),
        (4, -30, "2021-03-02"),
        (5, -5, "2021-03-02"),
        (6, -70, "2021-02-27"),
        (7, -70, None),
        partner_order_id=9,
    )
    matches_df = refund_matching(spark, books(payments=payments))
    assert collect_by_key(
        matches_df, "refund_id", "match_kind", "payment_id", "crosses_month"
    ) == {
        1: ("exact", 2, False),
        4: ("exact", 2, True),
        5: ("latest", 3, False),
        6: ("none", None, None),
        7: ("none", None, None),
    }


def test_outlier_requires_score_above_10_and_at_least_20_payments(spark, books):
    amounts = ["2.01", "2.00", *["0.90"] * 7, *["1.00"] * 6, *["1.10"] * 5]
    payments = table("id amount", *enumerate(amounts), partner_order_id=1)
    payments += table("id amount", *enumerate(amounts[:19], 100), partner_order_id=2)
    source = books(
        payments=payments, orders=table("id master_category_id", (1, 1), (2, 2))
    )
    assert to_multiset(payment_amount_outliers(spark, source)) == to_multiset(
        [(0, 1, Decimal("2.01"), 1.0, 0.1, 10.1)]
    )


def test_abc_class_changes_after_exactly_80_and_95_percent(spark, books):
    rows = [(1, 1, 50), (2, 2, 30), (3, 3, 15), (4, 4, 5), (5, 5, -40)]
    source = books(orders=table("id sp_id revenue", *rows, closed_date="2021-01-05"))
    classes = collect_by_key(
        partner_revenue_concentration(spark, source),
        "sp_id",
        "cumulative_share",
        "abc_class",
    )
    assert classes == {1: (0.5, "A"), 2: (0.8, "A"), 3: (0.95, "B"), 4: (1.0, "C")}


def test_balance_equal_to_minimum_is_paid_out(spark, books):
    orders = table(
        "id closed_date sp_cost collected_sp",
        (1, "2021-03-07 23:59:59", "4999.99", None),
        (2, "2021-03-08", "0.01", 0),
        (3, "2021-03-24", None, 300),
        (4, "2021-03-29", 5200, None),
        sp_id=1,
    )
    payouts_df = partner_weekly_payouts(spark, books(orders=orders))
    below_minimum = Decimal("4999.99")
    assert collect_by_key(
        payouts_df, "week_start", "carried_in", "payout", "carried_out"
    ) == {
        date(2021, 3, 1): (0, 0, below_minimum),
        date(2021, 3, 8): (below_minimum, 5000, 0),
        date(2021, 3, 22): (0, 0, -300),
        date(2021, 3, 29): (-300, 0, 4900),
    }


def test_rollup_counts_distinct_orders_at_every_level(spark, books):
    payments = table(
        "id partner_order_id created_at method amount",
        (1, 1, "2021-02-05", "SSL", 100),
        (2, 1, "2021-03-05", "Ssl", -40),
        (3, 1, "2021-03-05", None, 10),
        (4, None, "2021-03-06", "Ssl", None),
        (5, 1, None, "Ssl", 999),
    )
    source = books(
        payments=payments,
        orders=table("id master_category_id", (1, 1), (1, 1)),
        rules=HOME_RULE,
    )
    assert to_multiset(division_collection_rollup(spark, source)) == to_multiset(
        [
            (3, "2021-02", "Home", "ssl", 1, 1, 100, 0, 100),
            (3, "2021-03", "Home", "ssl", 1, 1, 0, 40, -40),
            (3, "2021-03", "Home", "unknown", 1, 1, 10, 0, 10),
            (3, "2021-03", "Unidentified", "ssl", 1, 0, 0, 0, 0),
            (2, "2021-02", "Home", None, 1, 1, 100, 0, 100),
            (2, "2021-03", "Home", None, 2, 1, 10, 40, -30),
            (2, "2021-03", "Unidentified", None, 1, 0, 0, 0, 0),
            (1, "2021-02", None, None, 1, 1, 100, 0, 100),
            (1, "2021-03", None, None, 3, 1, 10, 40, -30),
            (0, None, None, None, 4, 1, 110, 40, 70),
        ]
    )


def test_advance_offsets_receivable_when_order_is_served(spark, books):
    payments = table(
        "id created_at amount",
        (1, "2019-12-31", 30),
        (2, "2020-03-31", 90),
        partner_order_id=1,
    )
    source = books(
        payments=payments,
        orders=[{"id": 1, "closed_date": "2020-02-01", "billed_amount": 100}],
    )
    metric_columns = ("billed", "collected", "receivable", "n_owing", "advances")
    metrics_by_month = collect_by_key(
        receivables_roll_forward(spark, source), "month", *metric_columns
    )
    initial_metrics = [(0, 0, 0, 0, 30), (100, 0, 70, 1, 0), (0, 90, 0, 0, 20)]
    assert [
        metrics_by_month[month] for month in sorted(metrics_by_month)
    ] == initial_metrics + [(0, 0, 0, 0, 20)] * 12


def test_integrity_failures_are_stored_with_check_name_and_id(spark, books, output):
    source = books(
        payments=table(
            "id partner_order_id amount",
            (1, 1, 5),
            (1, 1, 5),
            (2, 99, None),
            created_at="2021-03-01",
        ),
        orders=table(
            "id order_unique_id closed_date",
            (1, 7, "2021-03-01"),
            (2, 7, "2021-02-28"),
            created_date="2021-03-01",
        ),
        credit_logs=table("id user_id", (1, 1), (2, None)),
        customers=[{"id": 1, "profile_id": 5}],
    )
    source_integrity_checks(spark, source, output=output)
    assert sorted(
        to_multiset(
            MonthlyTable(spark, f"{output}/integrity_failures").read()
        ).elements()
    ) == [
        ("bonus_without_customer", 2),
        ("customer_without_profile", 1),
        ("order_closed_before_created", 2),
        ("order_key_shared", 1),
        ("order_key_shared", 2),
        ("payment_incomplete", 2),
        ("payment_repeated", 1),
        ("payment_without_order", 2),
    ]


def test_duplicates_on_both_join_sides_multiply_overstatement(spark, books):
    order = {
        "id": 1,
        "closed_date": "2021-03-10",
        "master_category_id": 1,
        "order_media": "App",
    }
    payments = table(
        "id amount",
        (1, 10),
        (1, 10),
        (1, 10),
        (2, 1),
        partner_order_id=1,
        method="Bkash",
    )
    overstatement_df = served_orders_overstatement(
        spark, books(orders=[order, order], payments=payments, units=HOME_UNIT)
    )
    assert overstatement_df.collect() == [("2021-03", "bkash", 62, 11, 51, 1)]


def test_changing_payment_month_and_order_restates_old_and_new_totals(spark, books):
    # These dump lines are synthetic test data.
    lines = [
        "1|9|2021-02-28 23:59:59|Ada|Debit|Ssl|45",
        "2|1|2021-04-01 00:00:00|Ada|Debit|Ssl|7",
    ]
    source = books(
        payments=[
            {"id": 1, "partner_order_id": 1, "created_at": "2021-03-01", "amount": 40}
        ],
        lines=table(
            "line_id line",
            *enumerate(line.replace("|", "\t") for line in lines),
            file_name="dump",
        ),
        orders=[{"id": 1, "master_category_id": 1}],
        rules=HOME_RULE,
    )
    assert sorted(collection_restatement(spark, source).collect()) == [
        ("2021-02", "Unidentified", 0, 1, 0, 45, 45),
        ("2021-03", "Home", 1, 0, 40, 0, -40),
    ]


def test_only_paid_orders_without_matching_rule_are_unidentified(spark, books):
    orders = table(
        "id master_category_id order_media",
        (1, 1, "App"),
        (2, 2, "App"),
        (3, 2, "APP"),
        (4, 3, "App"),
    )
    payments = table(
        "id partner_order_id amount",
        (1, 1, 1),
        (2, 2, 10),
        (2, 2, 10),
        (3, 3, 100),
        (4, 3, -20),
    )
    unidentified_df = unidentified_collections(
        spark, books(orders=orders, payments=payments, rules=HOME_RULE)
    )
    assert unidentified_df.collect() == [(2, "app", False, 2, 3, 90, None)]


def test_order_total_checks_sum_absolute_differences(spark, books):
    rows = [(1, 10, 4), (2, 10, "4.01"), (3, 10, 1), (4, None, 4)]
    orders = table(
        "id discount discount_partner",
        *rows,
        discount_platform=6,
        closed_date="2021-03-10",
    )
    metric_columns = ("n_agreeing", "n_differing", "n_incomplete", "gap")
    checks = collect_by_key(
        order_total_checks(spark, books(orders=orders)), "total_name", *metric_columns
    )
    assert (checks["discount"], checks["due"]) == (
        (1, 2, 1, Decimal("3.01")),
        (0, 0, 4, 0),
    )


def test_business_unit_revenue_is_split_by_division(spark, books):
    orders = table(
        "id master_category_id revenue",
        (1, 1, 50),
        (2, 1, 25),
        (3, 2, 25),
        closed_date="2021-03-10",
    )
    assert sorted(
        division_unit_bridge(
            spark, books(orders=orders, rules=HOME_RULE, units=HOME_UNIT)
        ).collect()
    ) == [
        ("2021-03", "Cleaning", "Home", 2, 75, 0.75),
        ("2021-03", "Cleaning", "Unidentified", 1, 25, 0.25),
    ]
