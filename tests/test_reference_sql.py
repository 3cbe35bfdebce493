"""Every job with reference SQL gives the same rows as DuckDB, on the small
scale and on the copy of the tables with nulls, repeats and repeated keys."""

import os

import pytest

from tests.compare import compare, duck_connection
from tests.registry import WITH_SQL

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck_connection(os.path.join(data_root, d)) for d in DATASETS}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference_sql(spark, data_root, connections, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    job, sql = WITH_SQL[name]
    ok, message = compare(job(spark, data_dir), sql, data_dir, connections[dataset])
    assert ok, message
