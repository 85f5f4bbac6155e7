"""Every job that has reference SQL returns exactly the SQL's rows on the test tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import authwatch.plans as plans_pkg
from tests.support import assert_same


def _cases():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"authwatch.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = attr[: -len("_SQL")].lower()
                if hasattr(module, job):
                    out.append(pytest.param(getattr(module, job), getattr(module, attr), id=job))
    return out


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_reference_sql(spark, data_root, size, job, sql):
    folder = data_root / size
    assert_same(job(spark, str(folder)), folder, sql, f"{job.__name__}@{size}")
