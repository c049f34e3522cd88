"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from navpanel import reports
from navpanel.sql import reference_sql
from tests.compare import compare

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    ok, message = compare(getattr(reports, name)(spark, folder), folder, SQL[name])
    assert ok, message
