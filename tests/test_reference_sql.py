"""Every job that has reference SQL returns the same rows as that SQL, on the
regular data and on the small copy with NULLs, repeats and repeated keys."""

import pytest

from chargegap import jobs
from chargegap.plans.reference import reference_sql

from .compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from .conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, name, folder):
    root = data_dir(folder)
    con = duck(root)
    df = getattr(jobs, name)(spark, root)
    expected = rows_of_duckdb(con, SQL[name])
    con.execute(f"CREATE TEMP VIEW _q AS {SQL[name]}")
    expected_cols = [r[0] for r in con.execute("DESCRIBE _q").fetchall()]
    assert df.columns == expected_cols
    assert_same_rows(rows_of_spark(df), expected)
