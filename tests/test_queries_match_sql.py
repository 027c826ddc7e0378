"""Test every exact query against its DuckDB reference SQL."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql

PACKAGES = ("plans", "quality", "analytics", "models", "streaming")


def queries_with_sql():
    for package in PACKAGES:
        queries = vars(import_module(f"gridtide.{package}.queries"))
        for name, statement in vars(
            import_module(f"gridtide.{package}.duckdb_sql")
        ).items():
            if name.isupper() and callable(query := queries.get(name.lower())):
                yield pytest.param(query, statement, id=name.lower())


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, odd_data, query, statement):
    assert_matches_sql(query(spark, odd_data), statement, odd_data)
