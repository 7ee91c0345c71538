"""Test credit balances and expiry against a row-by-row reference implementation."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from closebook.operators import allocation
from closebook.plans.credit.balances import (
    credit_expiry_breakage,
    customer_credit_ledger,
)
from tests.books import table
from tests.comparing import collect_by_key
from tests.messy import generate_messy_tables

CUT_OFF = datetime(2021, 4, 10)
OUTCOME_COLUMNS = ("used", "expired", "remaining")


def get_valid_logs(logs: list[dict]) -> list[dict]:
    valid_by_id = {
        row["id"]: row
        for row in logs
        if None not in (row["user_id"], row["amount"], row["created_at"])
    }
    return sorted(valid_by_id.values(), key=lambda row: (row["created_at"], row["id"]))


def reference_breakage(logs: list[dict]) -> dict[int, tuple]:
    grants_by_user = defaultdict(list)
    grant_balances = {}
    for row in (row for row in get_valid_logs(logs) if row["created_at"] < CUT_OFF):
        if row["amount"] > 0:
            grants_by_user[row["user_id"]].append(
                row | {"valid_till": row["valid_till"] or datetime.max}
            )
            grant_balances[row["id"]] = row["amount"]
        unallocated = max(-row["amount"], 0)
        for grant in sorted(
            grants_by_user[row["user_id"]], key=lambda grant: grant["valid_till"]
        ):
            allocated = (
                min(unallocated, grant_balances[grant["id"]])
                if grant["valid_till"] > row["created_at"]
                else 0
            )
            grant_balances[grant["id"]] -= allocated
            unallocated -= allocated
    outcomes = {}
    for grant in (
        grant for user_grants in grants_by_user.values() for grant in user_grants
    ):
        unused = grant_balances[grant["id"]]
        outcomes[grant["id"]] = (
            grant["amount"] - unused,
            *((unused, 0) if grant["valid_till"] <= CUT_OFF else (0, unused)),
        )
    return outcomes


def generate_skewed_logs(seed: int, spend_share: float) -> list[dict]:
    """Generate logs skewed to three accounts, with timestamp ties and some grants expiring at or before creation."""
    rng = Random(seed)
    logs = []
    for log_id in range(2500):
        created_at = CUT_OFF - timedelta(days=rng.randint(-3, 200))
        logs.append(
            {
                "id": log_id,
                "user_id": rng.choice([1, 1, 2, 3, rng.randint(4, 60)]),
                "amount": Decimal(rng.randint(0, 5000))
                / (-100 if rng.random() < spend_share else 100),
                "created_at": created_at,
                "valid_till": (
                    None
                    if rng.random() < 0.05
                    else created_at + timedelta(days=rng.choice([-1, 0, 1, 7, 30, 90]))
                ),
            }
        )
    return logs


def test_spends_use_earliest_expiring_grant_first(spark, books):
    logs = table(
        "id amount created_at valid_till",
        (1, -40, "2021-01-01", None),
        (2, 100, "2021-01-02", None),
        (3, 50, "2021-01-03", "2021-02-01"),
        (4, -30, "2021-01-04", None),
        (5, -25, "2021-02-01", None),
        user_id=7,
    )
    breakage_df = credit_expiry_breakage(spark, books(credit_logs=logs))
    assert collect_by_key(breakage_df, "id", *OUTCOME_COLUMNS) == {
        2: (25, 0, 75),
        3: (30, 20, 0),
    }


def test_non_expiring_or_unspent_credit_skips_replay(spark, books, monkeypatch):
    non_expiring = [
        row | {"valid_till": None} for row in generate_skewed_logs(7, 0.5)[:1500]
    ]
    unspent = [row | {"user_id": 100} for row in generate_skewed_logs(8, 0)[1500:]]
    logs = non_expiring + unspent
    original_replay = allocation.replay
    monkeypatch.setattr(
        allocation,
        "replay",
        lambda df, *args, **kwargs: original_replay(df.limit(0), *args, **kwargs),
    )
    assert collect_by_key(
        credit_expiry_breakage(spark, books(credit_logs=logs)), "id", *OUTCOME_COLUMNS
    ) == reference_breakage(logs)


def test_breakage_with_messy_logs(spark, books, at_any_size):
    logs = generate_messy_tables(seed=2)["credit_logs"]
    assert collect_by_key(
        credit_expiry_breakage(spark, books(credit_logs=logs)), "id", *OUTCOME_COLUMNS
    ) == reference_breakage(logs)


@pytest.mark.parametrize(
    ("seed", "spend_share"), [(1, 0.2), (2, 0.35), (3, 0.4), (4, 0.6)]
)
def test_breakage_when_skewed_accounts_are_split(
    spark, books, as_if_large, seed, spend_share
):
    logs = generate_skewed_logs(seed, spend_share)
    assert collect_by_key(
        credit_expiry_breakage(spark, books(credit_logs=logs)), "id", *OUTCOME_COLUMNS
    ) == reference_breakage(logs)


@pytest.mark.parametrize("spend_share", [0, 1])
def test_breakage_with_only_grants_or_only_spends(
    spark, books, as_if_large, spend_share
):
    logs = generate_skewed_logs(5, spend_share)[:200]
    assert collect_by_key(
        credit_expiry_breakage(spark, books(credit_logs=logs)), "id", *OUTCOME_COLUMNS
    ) == reference_breakage(logs)


def test_ledger_matches_running_balance_floored_at_zero(spark, books, as_if_large):
    logs = generate_skewed_logs(seed=6, spend_share=0.5)
    balances = defaultdict(Decimal)
    covered_balances = defaultdict(Decimal)
    expected = {}
    for row in get_valid_logs(logs):
        user_id = row["user_id"]
        unclamped_balance = covered_balances[row["user_id"]] + row["amount"]
        balances[user_id] += row["amount"]
        covered_balances[user_id] = max(unclamped_balance, 0)
        expected[row["id"]] = (
            balances[user_id],
            covered_balances[user_id],
            max(-unclamped_balance, 0),
        )
    ledger_df = customer_credit_ledger(spark, books(credit_logs=logs))
    assert (
        collect_by_key(ledger_df, "id", "balance", "covered_balance", "uncovered")
        == expected
    )
