"""Every query that has reference SQL returns the same rows as DuckDB runs it."""

from __future__ import annotations

import pytest

from stayrank import streaming
from stayrank.plans import jobs
from tests.compare import duck_rows, reference_sql, spark_rows, sql_names


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    result = getattr(jobs, name, None) or getattr(streaming, name)
    result = result(spark, source)
    cols, expected = duck_rows(reference_sql(name), source)
    assert result.columns == cols
    got = spark_rows(result)
    assert sum(got.values()) == sum(expected.values())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
