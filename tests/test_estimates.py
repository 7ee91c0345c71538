"""Test that sketch-based estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from closebook.plans.payments.collectors import approx_heavy_collectors
from closebook.plans.payments.summaries import QUANTILES, approx_payment_quantiles
from closebook.plans.revenue.customers import approx_served_customers
from closebook.specs import with_views
from tests.books import table
from tests.comparing import to_multiset, collect_by_key, run_sql


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, samples, messy_books, books):
    return {"sample": samples / "sf0.1", "messy": messy_books, "empty": books()}[
        request.param
    ]


def exact(source, query: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in run_sql(source, with_views(query)).to_pylist()
    ]


def test_distinct_customers(spark, source):
    exact_counts = exact(
        source,
        """WITH served AS (
            SELECT served_month, unnest([sbu, NULL]) AS unit, customer_id FROM orders
            WHERE closed_date IS NOT NULL AND customer_id IS NOT NULL
        )
        SELECT m.served_month, m.unit,
            count(DISTINCT customer_id) FILTER (s.served_month = m.served_month), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT served_month, unit FROM served) m
        JOIN served s ON s.unit IS NOT DISTINCT FROM m.unit AND s.served_month <= m.served_month
        GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_served_customers(spark, source).collect()
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1) for row in exact_counts
    }


def test_incremental_customer_sketches_match_full_recompute(spark, books, output):
    february = table("id customer_id", (1, 1), (2, 2), closed_date="2021-02-10")
    march = table("id customer_id", (3, 2), (4, 3), closed_date="2021-03-10")
    approx_served_customers(spark, books(orders=february + march[:1]), output=output)
    incremental_df = approx_served_customers(
        spark, books(orders=march), since=date(2021, 3, 1), output=output
    )
    assert to_multiset(incremental_df) == to_multiset(
        approx_served_customers(spark, books(orders=february + march))
    )


def test_quantiles(spark, source):
    groups = exact(
        source,
        """SELECT paid_month, coalesce(lower(method), 'unknown'), list(amount ORDER BY amount)
        FROM payments WHERE created_at IS NOT NULL AND amount > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in approx_payment_quantiles(spark, source).collect()
    }
    assert len(estimates) == len(groups)
    for month, method, amounts in groups:
        row = estimates[month, method]
        assert (row.n_payments, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(amounts) - 0.005
                <= quantile
                <= upper_rank / len(amounts) + 0.005
            )


def assert_finds_heavy_collectors(spark, source) -> None:
    exact_counts = dict(
        exact(
            source,
            """SELECT collector, count(*) FROM partner_order_payments JOIN payments USING (id)
            WHERE collector IS NOT NULL GROUP BY ALL""",
        )
    )
    n_total = sum(exact_counts.values())
    estimates = collect_by_key(
        approx_heavy_collectors(spark, source), "collector", "estimated_rows", "n_total"
    )
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * n_total
    } <= set(estimates)
    for name, metrics in estimates.items():
        assert exact_counts[name] >= 0.004 * n_total
        assert metrics == (
            pytest.approx(exact_counts[name], abs=0.001 * n_total),
            n_total,
        )


def test_heavy_collectors(spark, source):
    assert_finds_heavy_collectors(spark, source)


def test_heavy_collectors_at_threshold_with_high_cardinality(spark, books):
    names = [f"heavy {i % 100}" for i in range(30_000)] + [
        f"light {i % 20}" for i in range(4_780)
    ]
    names += [f"rare {i}" for i in range(60_000 - len(names))]
    payments = table("id created_by_name", *enumerate(names))
    source = books(payments=payments[::2])
    source.deliver(payments=payments[:0:-2])
    assert_finds_heavy_collectors(spark, source)
