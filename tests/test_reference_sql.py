"""Every batch query against its DuckDB reference SQL, on the regular tables
and on the odd tables (nulls, repeated rows and keys, broken payloads)."""

import pytest

from tests.compare import diff, duckdb_rows, normalize
from txnpulse.plans import batch
from txnpulse.plans.reference_sql import reference_queries, reference_sql


def _query(name):
    return getattr(batch, name + "_query", None) or getattr(batch, name)


BATCH_QUERIES = [n for n in reference_queries() if hasattr(batch, n + "_query") or hasattr(batch, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = _query(name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(path, reference_sql(name))
    assert df.columns == cols
    assert normalize(got) == normalize(expected), diff(got, expected)
