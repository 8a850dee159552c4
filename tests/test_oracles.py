"""Each query with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import duckdb
import pytest

from earlysignal.plans.oracle_sql import oracle_queries
from tests.conftest import data_root, rows_as_sorted

TABLES = ("reviews", "product_meta", "sentiment_lexicon")


def _query_function(name):
    from earlysignal.plans import curation, features, market, models, reports

    for mod in (curation, features, reports, market, models):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.exists(path):
        path = os.path.join(os.path.dirname(data_root()), folder)
    if not os.path.exists(path):
        pytest.skip(f"no {folder} tables")
    fn = _query_function("product_index_lazy" if name == "product_index" else name)
    df = fn(spark, path)
    cols, expected = _duck(path, oracle_queries()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = df.collect()
    assert len(got) == len(expected)
    assert rows_as_sorted(got, 6) == rows_as_sorted(expected, 6)
