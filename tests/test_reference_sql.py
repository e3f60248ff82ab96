"""Every job with reference SQL equals its DuckDB result on the small and the dirty data."""

import os

import pytest

import tables
from footfall.plans import dashboard, feeds, ingest, metrics, serving, streams
from footfall.plans.reference_sql import reference_sql

MODULES = [ingest, metrics, dashboard, serving, feeds, streams]


def job(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


def folders():
    out = [tables.data_dir("sf0.001")]
    odd = os.path.join(tables.data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, folder, name):
    columns, got = tables.spark_rows(job(name)(spark, folder))
    con = tables.duckdb_views(folder)
    want = tables.duck_rows(con, reference_sql()[name], columns)
    only_spark, only_duck, examples = tables.diff(got, want)
    assert (only_spark, only_duck) == (0, 0), examples
