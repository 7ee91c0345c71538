"""Every job with a reference SQL statement must match that statement's result exactly."""

import pytest

from closebook.catalog import jobs
from closebook.session import overridden
from closebook.specs import find_spec_files
from tests.comparing import assert_matches_statement

JOBS = jobs()

pytestmark = pytest.mark.parametrize("job", sorted(find_spec_files()))


def test_matches_sql_on_sample_tables(spark, samples, job):
    source = samples / "sf0.01"
    assert assert_matches_statement(JOBS[job](spark, source), job, source) > 0


def test_matches_sql_on_messy_skewed_tables_in_non_utc_time_zone(
    spark, messy_books, as_if_large, job
):
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            assert_matches_statement(JOBS[job](spark, messy_books), job, messy_books)
            > 0
        )


def test_matches_sql_on_empty_tables(spark, books, job):
    source = books()
    assert_matches_statement(JOBS[job](spark, source), job, source)
