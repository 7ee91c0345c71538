"""Streaming matching of bonus payments to the credit spends that funded them, in either arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from closebook.functions.columns import all_not_null
from closebook.functions.methods import is_bonus
from closebook.functions.money import AMOUNT
from closebook.functions.months import Month
from closebook.operators.joins import prefilter_by_ids
from closebook.operators.nearby import count_nearby_events
from closebook.session import run_all
from closebook.sinks.keyed import KeyedTable
from closebook.sinks.table import MonthlyTable
from closebook.sources import SourceLike, open_source
from closebook.sources.schemas import CREDIT_LOGS, PAYMENTS
from closebook.streaming.batches import MicroBatch, run_stream
from closebook.streaming.repeats import merge_with_stored
from closebook.workspace import resolve_output_folder

# Maximum time difference between a bonus payment and its matching credit spend.
SPEND_TOLERANCE = timedelta(minutes=10)

JOIN_KEY = ["partner_order_id", "amount"]
ENTRY_SCHEMA = f"partner_order_id bigint, amount {AMOUNT}, created_at timestamp_ntz"
LEDGER_SCHEMA = f"id bigint, {ENTRY_SCHEMA}, is_payment boolean"
MATCHES_SCHEMA = f"payment_id bigint, {ENTRY_SCHEMA}, n_matches bigint, log_id bigint"


def _to_ledger_entries(df: DataFrame, amount: Column, is_payment: bool) -> DataFrame:
    return df.filter(
        all_not_null("partner_order_id", "created_at") & (amount > 0)
    ).select(
        "id",
        "partner_order_id",
        amount.alias("amount"),
        "created_at",
        lit(is_payment).alias("is_payment"),
    )


def _read_related_entries(ledger: MonthlyTable, batch_df: DataFrame) -> DataFrame:
    """Return the stored payments that ``batch_df`` may affect, and all stored spends that could match them."""
    if not ledger.folders:
        return ledger.read()
    time_bounds = array(
        *(col("created_at") + lit(sign * SPEND_TOLERANCE) for sign in (-1, 1))
    )
    payment_months = ledger.months_of(
        batch_df.select(explode(time_bounds).alias("created_at"))
    )
    spend_months = {
        str(Month.parse(month) + offset)
        for month in payment_months
        for offset in (-1, 0, 1)
    }
    entries_df = (
        ledger.read(payment_months)
        .filter("is_payment")
        .union(ledger.read(spend_months).filter("NOT is_payment"))
    )
    candidates_df = prefilter_by_ids(
        entries_df, "partner_order_id", batch_df.select("partner_order_id")
    )
    return candidates_df.join(
        batch_df.select(JOIN_KEY).distinct(), JOIN_KEY, "left_semi"
    )


def stream_bonus_spend_matching(
    spark: SparkSession,
    source: SourceLike,
    *,
    output: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Match the payment stream against the credit log stream to find bonus payments with no credit spend.

    A payment is emitted immediately as unmatched and updated when its spend arrives; a stream-stream join
    would delay it until the watermark had passed. Both sides are stored in a ledger, from which each batch
    recomputes the matches for its join keys (order and amount).
    """
    folder = f"{resolve_output_folder(spark, output)}/live_bonus_matches"
    tables = open_source(spark, source, [PAYMENTS, CREDIT_LOGS])
    ledger = MonthlyTable(spark, f"{folder}/ledger", "created_at").create(LEDGER_SCHEMA)
    matches_table = KeyedTable(
        spark, f"{folder}/table", ["payment_id"], "created_at"
    ).create(MATCHES_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        entries_df = merge_with_stored(
            batch.rows, _read_related_entries(ledger, batch.rows)
        )
        match_counts_df = count_nearby_events(
            entries_df.drop("is_new"),
            JOIN_KEY,
            "created_at",
            "is_payment",
            SPEND_TOLERANCE,
        )
        run_all(
            spark,
            ledger=lambda: batch.append(
                ledger, entries_df.filter("is_new").drop("is_new")
            ),
            matches=lambda: batch.upsert(
                matches_table, match_counts_df.toDF(*matches_table.schema.names)
            ),
        )

    payments_df = _to_ledger_entries(
        tables.stream(PAYMENTS).filter(is_bonus()), col("amount"), is_payment=True
    )
    spends_df = _to_ledger_entries(
        tables.stream(CREDIT_LOGS), -col("amount"), is_payment=False
    )
    run_stream(payments_df.union(spends_df), folder, process_batch, every)
    return matches_table.read().drop("created_at")
