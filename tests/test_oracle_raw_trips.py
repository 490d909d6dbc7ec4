"""Every raw-table query against its reference SQL, on regular and odd data."""

import pytest

from fareway.plans import raw_trips
from fareway.plans.raw_trips_sql import ORACLE_SQL
from frames import assert_same_rows, duck

OPEN_COLUMNS = {"processed_at"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = getattr(raw_trips, name)(spark, data_dir).collect()
    names, expected = duck(ORACLE_SQL[name], data_dir, ["landed_trips"])
    assert_same_rows(got, names, expected, ignore=OPEN_COLUMNS)


def test_source_missing_counts_matches_reference_sql(spark, sf001, odd):
    from fareway.plans import source
    from fareway.plans.source_sql import SOURCE_MISSING_COUNTS_SQL

    for data_dir in (sf001, odd):
        got = source.source_missing_counts(spark, data_dir).collect()
        names, expected = duck(SOURCE_MISSING_COUNTS_SQL, data_dir, ["trip_source"])
        assert_same_rows(got, names, expected)
