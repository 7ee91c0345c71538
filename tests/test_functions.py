from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit
from closebook.functions.columns import classify
from closebook.functions.methods import normalize_method, method_bucket
from closebook.functions.money import net_revenue, total, parse_cents
from closebook.functions.months import (
    CREDIT_MONTH_SHIFT,
    NO_SHIFT,
    Month,
    Period,
    epoch_micros,
    timedelta_to_micros,
)
from closebook.functions.text import (
    normalize_collector_name,
    contains_ci,
    sanitize_text,
)
from closebook.plans.revenue.partners import partner_share_promo_window
from tests.books import table
from tests.comparing import collect_by_key


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    ("as_of", "label"),
    [
        (date(2024, 1, 10), "FIN_Data_December_2023"),
        (date(2024, 3, 31), "FIN_Data_February_2024"),
        (date(2021, 4, 1), "FIN_Data_March_2021"),
    ],
)
def test_report_label_uses_previous_month(as_of, label):
    assert Month.before(as_of).label("FIN_Data") == label


def test_merges_consecutive_months_into_periods():
    months = [Month(2021, 3), Month(2020, 12), Month(2021, 1)]
    assert Period.runs_of(months) == [
        Period(Month(2020, 12), Month(2021, 1)),
        Period.of(Month(2021, 3)),
    ]


@pytest.mark.parametrize("shift", [NO_SHIFT, CREDIT_MONTH_SHIFT])
@pytest.mark.parametrize(
    "as_of", [date(2024, 1, 1), date(2024, 3, 31), date(2025, 3, 29)]
)
def test_month_range_filter_matches_month_string_comparison(spark, as_of, shift):
    month = Month.before(as_of)
    boundaries = [
        boundary + offset
        for boundary in (month.start, month.end)
        for offset in (NO_SHIFT, CREDIT_MONTH_SHIFT)
    ]
    timestamps = [
        boundary + timedelta(microseconds=delta)
        for boundary in boundaries
        for delta in (-1, 0, 1)
    ]
    expected = [f"{ts - shift:%Y-%m}" == str(month) for ts in timestamps]
    in_last_month = Period.of(Month.before(as_of)).covers("t", shift)
    assert evaluate(spark, in_last_month, "t timestamp_ntz", [*timestamps, None]) == [
        *expected,
        None,
    ]


def test_epoch_micros_are_exact_across_timestamp_range(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(9999, 12, 31, 23, 59, 59, 1),
    ]
    expected = [timedelta_to_micros(ts - datetime(1970, 1, 1)) for ts in timestamps]
    assert evaluate(spark, epoch_micros("t"), "t timestamp_ntz", timestamps) == expected


def test_classify_uses_first_matching_rule_and_treats_null_as_false(spark):
    label = classify([(col("n") > 5, "large"), (col("n") > 0, "small")], "none")
    assert evaluate(spark, label, "n int", [9, 1, 0, None]) == [
        "large",
        "small",
        "none",
        "none",
    ]


def test_sanitize_text_removes_only_control_characters_from_string_columns(spark):
    # The corrupted text is synthetic test data.
    df = spark.createDataFrame(
        [("a\x00\t\n\x1fb\x7f\xa0 ", 1), (None, None)], "text string, number int"
    )
    assert sanitize_text(df).collect() == [("ab\x7f\xa0 ", 1), (None, None)]
    assert sanitize_text(df, null_text="None").collect()[1] == ("None", None)


def test_normalizes_collector_names(spark):
    names = ["\t Ada\x00 QUILL ", " \n", None]
    assert evaluate(
        spark, normalize_collector_name(), "created_by_name string", names
    ) == ["ada quill", None, None]


def test_contains_ci_ignores_case_and_treats_wildcards_as_literals(spark):
    assert evaluate(
        spark, contains_ci("t", "B_n"), "t string", ["ab_N", "abon", None]
    ) == [True, False, None]


def test_buckets_and_normalizes_payment_methods(spark):
    methods = [
        "CASH ON DELIVERY",
        "bkash",
        "Cheque",
        "Wallet",
        "PlatformPay",
        "Bkash\t ",
        None,
    ]
    buckets = [
        "cod",
        "bkash",
        "online",
        "platform_credit",
        "platform_pay",
        "other",
        "other",
    ]
    assert evaluate(spark, method_bucket(), "method string", methods) == buckets
    assert evaluate(
        spark, normalize_method(), "method string", ["bkash\t ", "Gift", None]
    ) == ["Bkash", None, None]


def test_net_revenue_matches_decimal_arithmetic(spark):
    rng = Random(1)
    amounts = [
        Decimal(rng.randint(-(10**digits), 10**digits)) / 100
        for digits in (3, 7, 13)
        for _ in range(300)
    ]
    expected = [
        int((amount / 105 * 100).quantize(Decimal(1), ROUND_HALF_UP))
        for amount in amounts
    ]
    assert evaluate(spark, net_revenue(), "revenue decimal(14,2)", amounts) == expected


def test_total_preserves_precision_and_is_zero_for_empty_input(spark):
    max_amount = Decimal("999999999999.99")
    amounts_df = spark.range(9_999).select(lit(max_amount).alias("amount"))
    assert amounts_df.agg(total("amount")).first()[0] == max_amount * 9_999
    assert amounts_df.limit(0).agg(total("amount")).first()[0] == 0


def test_rejects_fractional_cents():
    with pytest.raises(ValueError, match="whole number of cents"):
        parse_cents(Decimal("0.005"))


def test_each_pricing_rule(spark, books):
    in_promo = "2021-02-01"
    after_promo = "2021-02-01 00:00:00.000001"
    waived_code = "d-443541-154790"
    orders = table(
        "id service_id sp_cost service_category_id order_code closed_date discount_partner",
        (1, "2392,3446", 5, 562, waived_code, in_promo, 4),
        (2, "3446", -5, 562, waived_code, in_promo, 4),
        (3, "12392", None, 562, waived_code, in_promo, 4),
        (4, "3446", 0, 562, waived_code, in_promo, 4),
        (5, None, 0, 7, waived_code, in_promo, 4),
        (6, "7", 0, None, waived_code, in_promo, 4),
        (7, "7", 0, 562, None, in_promo, 4),
        (8, "7", 0, 562, None, after_promo, 4),
        (9, "7", 0, 7, None, in_promo, None),
        gmv=100,
        sp_cost_service=10,
        sp_cost_additional=2,
        sp_cost_delivery=3,
    )
    assert collect_by_key(
        partner_share_promo_window(spark, books(orders=orders)),
        "id",
        "rule_no",
        "sp_share",
    ) == {
        1: (1, 19.0),
        2: (2, 19.0),
        3: (3, 71.2644),
        4: (4, 66.3415),
        5: (5, 19.0),
        6: (6, 0.0),
        7: (7, 86.4499),
        8: (8, 19.0),
        9: (5, None),
    }
