"""Tests that each query with a reference SQL statement matches that statement's result in DuckDB."""

import importlib
import pkgutil

import duckdb
import pytest

from barlytics import plans
from barlytics.schema import TABLE_SCHEMAS
from tests.support import assert_same_rows

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(plans.__path__, "barlytics.plans.")
]
QUERY_SQL_PAIRS = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table().to_pandas()
    result_df = query(spark, data_dir)
    assert len(expected)
    assert_same_rows(
        result_df,
        expected,
        [name for name, dtype in result_df.dtypes if dtype != "double"],
        check_dtype=True,
    )
