"""Every job with a SQL statement of its result agrees with DuckDB.

Run on the small copy of the tables that carries nulls, repeated rows and
repeated keys, where most edge cases of the jobs show up.
"""

from __future__ import annotations

import os

import pytest

from eventide.plans import actions, messages, orders, payments, people, signins, text, ticks
from helpers import assert_same_rows

MODULES = [signins, orders, payments, actions, messages, ticks, text, people]


def _cases():
    for module in MODULES:
        for const in sorted(dir(module)):
            if const.endswith("_SQL") and not const.startswith("_"):
                stem = const[: -len("_SQL")].lower()
                func = stem if hasattr(module, stem) else stem + "_job"
                yield pytest.param(module, func, const, id=func)


@pytest.mark.parametrize("module,func,const", list(_cases()))
def test_job_matches_sql(spark, data_root, module, func, const):
    base = os.path.join(data_root, "odd")
    df = getattr(module, func)(spark, base)
    assert_same_rows(df, base, getattr(module, const))
