import uuid

import pytest
from pyspark.sql.functions import col, lit

from closebook.defaults import AS_OF
from closebook.functions.months import Month, Period
from closebook.sources import FrameSource, ParquetSource
from closebook.sources.dumps import parse_dump_lines
from closebook.sources.schemas import PAYMENTS, SCHEMAS, SchemaMismatch
from tests.books import table
from tests.comparing import collect_by_key

MARCH = Period.of(Month.before(AS_OF))

# Dummy credentials for tests.
USER, PASSWORD = "finance", "made-up-secret"


@pytest.fixture(autouse=True)
def set_jvm_zone(spark):
    """Set the JVM time zone to UTC for each test, regardless of the host, and yield a function to override it."""
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("UTC"))
    yield lambda name: time_zone_class.setDefault(time_zone_class.getTimeZone(name))
    time_zone_class.setDefault(original_zone)


@pytest.fixture
def payments(spark, messy_books):
    return ParquetSource(spark, messy_books).table(PAYMENTS)


def test_schema_mismatch_reports_missing_columns_and_wrong_types(spark, payments):
    invalid_df = payments.drop("method").withColumn(
        "amount", col("amount").cast("double")
    )
    with pytest.raises(SchemaMismatch, match="method is missing.*amount is double"):
        FrameSource(spark, {PAYMENTS: invalid_df}).table(PAYMENTS)


def test_schema_columns_come_first_and_extra_columns_are_preserved(spark, payments):
    extended_df = payments.select(lit(1).alias("extra"), *reversed(payments.columns))
    assert FrameSource(spark, {PAYMENTS: extended_df}).table(PAYMENTS).columns == [
        *payments.columns,
        "extra",
    ]


def test_dump_line_reject_reason_is_first_failed_check(spark):
    # These valid and malformed lines are synthetic test data.
    expected_reasons = {
        "1|2|2020-02-29 23:59:59|Ada|Debit|Ssl|-0.5\r": None,
        r"1|\N|0001-01-01 00:00:00||\N|\N|\N": None,
        "": "field_count",
        "x|2|2020-01-01 00:00:00|Ada|Debit|Ssl|5|": "field_count",
        r"\N|x|2020-01-01 00:00:00|Ada|Debit|Ssl|5": "id",
        "1234567890123456789|2|2020-01-01 00:00:00|Ada|Debit|Ssl|5": "id",
        "1||x|Ada|Debit|Ssl|5": "partner_order_id",
        "1|2|2021-02-29 00:00:00|Ada|Debit|Ssl|x": "created_at",
        r"1|2|\N|Ada|Debit|Ssl|5": "created_at",
        "1|2|2020-01-01 00:00:00|Ada|Debit|Ssl|5.005": "amount",
        "1|2|2020-01-01 00:00:00|Ada|Debit|Ssl|5\r\r": "amount",
    }
    lines_df = spark.createDataFrame(
        [(text, text.replace("|", "\t")) for text in expected_reasons],
        "text string, line string",
    )
    assert (
        collect_by_key(parse_dump_lines(lines_df), "text", "reject_reason")
        == expected_reasons
    )
