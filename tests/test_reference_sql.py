"""Every query with reference SQL equals DuckDB running that SQL over the
same tables: on the smallest delivery and on the copy with nulls, repeated
rows and repeated keys."""

import pytest

from tests.compare import diff_rows, duckdb_rows
from tests.oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    job, sql, keys = CASES[name]
    df = job(spark, root)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(sql, root)
    assert diff_rows(rows, df.columns, expected, cols, keys) == []
