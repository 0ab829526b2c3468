"""Every job with a companion ``<NAME>_SQL`` constant must equal that SQL run in DuckDB.

The SQL states the job's result independently of Spark (window functions,
ASOF joins, recursive CTEs); both run on the same Parquet tables, and on the
small table copy with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import beamline.plans
from tests.compare import assert_same_rows


def _cases():
    out = []
    for info in pkgutil.iter_modules(beamline.plans.__path__):
        module = importlib.import_module(f"beamline.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr != "_SQL":
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn) and isinstance(getattr(module, attr), str):
                    out.append(pytest.param(fn, getattr(module, attr), id=fn.__name__))
    return sorted(out, key=lambda p: p.id)


CASES = _cases()


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, duck, tables_dir, job, sql):
    df = job(spark, tables_dir)
    expected = duck.execute(sql)
    names = [d[0] for d in expected.description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows(df.collect(), expected.fetchall(), label=job.__name__)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql_on_odd_rows(spark, duck_odd, odd_dir, job, sql):
    df = job(spark, odd_dir)
    expected = duck_odd.execute(sql)
    assert_same_rows(df.collect(), expected.fetchall(), label=job.__name__)
