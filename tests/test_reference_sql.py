"""Every job agrees with its plain-SQL statement, on clean and on dirty tables.

The SQL side (DuckDB, trailfold.plans.reference_sql) folds each visitor with
whole-visitor windows and a literal recursive fold for partial profiles; the
Spark side uses the chunked folds. The odd tables hold nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from helpers import rows_of_spark, run_sql

from trailfold.plans import jobs
from trailfold.plans import reference_sql as R

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL"))


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, name):
    sql = getattr(R, name.upper() + "_SQL")
    for root in _folders(data_dir):
        df = getattr(jobs, name)(spark, root)
        cols, expected = run_sql(root, sql)
        assert df.columns == cols, (root, df.columns, cols)
        got = rows_of_spark(df)
        assert len(got) == len(expected), (root, len(got), len(expected))
        assert got == expected, root
