"""Every named query runs over empty tables and returns what its SQL returns (mostly nothing)."""

from __future__ import annotations

import pytest

from tests.conftest import TABLES, assert_same_table, duck
from tests.test_catalog_sql import CASES, SLOW


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-tables"))
    for t in TABLES:
        spark.read.parquet(f"{small}/{t}.parquet").limit(0).write.parquet(f"{root}/{t}.parquet")
    return root


@pytest.mark.parametrize("name", sorted({**CASES, **SLOW}))
def test_query_on_empty_tables(spark, empty, name):
    query, sql = {**CASES, **SLOW}[name]
    assert_same_table(query(spark, empty).toPandas(), duck(empty).execute(sql).df())
