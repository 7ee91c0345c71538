from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

import closebook
from closebook.catalog import jobs
from closebook.cli import build_parser, main
from closebook.defaults import SHOP_PROMO
from tests.comparing import assert_matches_statement


def parse(command: str):
    return build_parser().parse_args([*command.split(), "--source", "books"])


def test_parses_options_by_type():
    assert parse("double_posted_payments --within 90s").within == timedelta(seconds=90)
    assert parse("partner_weekly_payouts --minimum 10.50").minimum == Decimal("10.50")
    assert (
        parse("partner_share_promo_window --promo 2020-01-15..2021-02-01").promo
        == SHOP_PROMO
    )
    assert parse("monthly_report_batch --output reports --resume").resume is True
    assert parse("orders_as_of --at 2021-04-20T16:00").at == datetime(2021, 4, 20, 16)
    assert (
        parse("export_report --output reports --report collections").report
        == "collections"
    )
    assert parse("receivables_aging").as_of >= date.today() - timedelta(days=1)


@pytest.mark.parametrize(
    "command",
    [
        "receivables_aging --as-of 2021-02-30",
        "partner_share_promo_window --promo 2021-02-01..2020-01-15",
        "partner_weekly_payouts --minimum much",
        "double_posted_payments --within 10",
    ],
)
def test_rejects_invalid_options(command):
    with pytest.raises(SystemExit, match="2"):
        parse(command)


def test_writes_result_to_given_path(spark, messy_books, output):
    main(
        [
            "credit_cutoff_bridge",
            "--source",
            str(messy_books.folder),
            "--result",
            output,
        ]
    )
    assert_matches_statement(
        spark.read.parquet(output), "credit_cutoff_bridge", messy_books
    )


def test_loads_rules_from_separate_directory(spark, books, output):
    source = books(orders=[{"id": 1}])
    rules = books(rules=[{"rule_id": 1, "division": "Everything"}])
    main(
        [
            "order_classification",
            "--source",
            str(source.folder),
            "--rules",
            str(rules.folder),
            "--result",
            output,
        ]
    )
    assert spark.read.parquet(output).first().division == "Everything"


def test_readme_lists_every_job():
    readme = (Path(closebook.__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in jobs() if f"`{name}`" not in readme] == []
