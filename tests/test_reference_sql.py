"""Every exactly-defined job equals its DuckDB reference SQL, on clean and on odd data."""

from __future__ import annotations

import os

import pytest

from tillroll.operators.sql import reference_names, reference_sql
from tillroll.plans import jobs, warehouse

from .comparing import compare, duck

def job_for(name):
    for module in (jobs, warehouse):
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def _check(spark, folder, name):
    df = job_for(name)(spark, folder)
    rows = df.collect()
    ref = duck(folder).execute(reference_sql(name)).fetchall()
    problems = compare(rows, ref, df.columns)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_mid(spark, sf_mid, name):
    _check(spark, sf_mid, name)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_odd(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)
