"""Every report runs on empty tables and returns the schema it has on real ones."""

from __future__ import annotations

import pytest

from marketlens.__main__ import reports
from marketlens.sources.schemas import TABLES, schema
from marketlens.sources.tables import table_path

REPORTS = reports()


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-tables"))
    for name in TABLES:
        spark.createDataFrame([], schema(name)).write.parquet(table_path(root, name))
    return root


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_on_empty_tables(spark, data_dir, empty_root, name):
    fn = REPORTS[name]
    got = fn(spark, empty_root)
    got.collect()
    assert got.schema.simpleString() == fn(spark, f"{data_dir}/sf0.001").schema.simpleString()
