"""Parser for the daily payment dump: one payment per line, seven tab-separated fields, ``\\N`` for null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    when,
)

from closebook.functions.columns import classify
from closebook.sources.schemas import PAYMENTS, SCHEMAS

DUMP_FIELDS = (
    "id",
    "partner_order_id",
    "created_at",
    "created_by_name",
    "transaction_type",
    "method",
    "amount",
)
NULL_MARKER = r"\N"

# Patterns for valid ids, timestamps and amounts. ``\z`` is used because ``$`` would allow a trailing newline.
ID_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
AMOUNT_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def parse_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the seven typed fields to raw lines; malformed input never raises an error.

    ``reject_reason`` identifies the first failed check, and all parsed fields of a rejected line are null.
    """
    split_df = lines_df.withColumn(
        "_fields", split(regexp_replace("line", r"\r\z", ""), "\t")
    )
    raw = {
        name: nullif(get("_fields", index), lit(NULL_MARKER))
        for index, name in enumerate(DUMP_FIELDS)
    }
    typed = {
        name: value.try_cast(SCHEMAS[PAYMENTS][name].dataType)
        for name, value in raw.items()
    }

    def is_malformed(name: str, pattern: str) -> Column:
        return ~raw[name].rlike(pattern)

    reject_reason = classify(
        [
            (size("_fields") != len(DUMP_FIELDS), "field_count"),
            (raw["id"].isNull() | is_malformed("id", ID_PATTERN), "id"),
            (is_malformed("partner_order_id", ID_PATTERN), "partner_order_id"),
            (
                is_malformed("created_at", TIME_PATTERN) | typed["created_at"].isNull(),
                "created_at",
            ),
            (is_malformed("amount", AMOUNT_PATTERN), "amount"),
        ]
    )
    is_valid = col("reject_reason").isNull()
    return (
        split_df.withColumn("reject_reason", reject_reason)
        .withColumns({name: when(is_valid, value) for name, value in typed.items()})
        .drop("_fields")
    )
