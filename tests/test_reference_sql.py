"""Every job that has reference SQL beside it returns the same rows as that SQL.

A job ``name`` in ``skyledger.plans.<module>`` may carry a constant
``NAME_SQL`` in the same module: DuckDB SQL over the same table folder that
states the job's result. Both run over the sample tables and over the odd
tables (nulls, repeated rows, repeated keys).
"""

import importlib
import inspect
import os
import pkgutil

import pytest

import skyledger.plans
from skyledger.plans.sql_text import ARCHIVE_BEFORE, AS_OF_YEAR
from tests.compare import assert_same


def _pairs():
    found = []
    for info in pkgutil.iter_modules(skyledger.plans.__path__):
        module = importlib.import_module(f"skyledger.plans.{info.name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job) and list(inspect.signature(job).parameters)[:2] == ["spark", "root"]:
                    found.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}"))
    return found


PAIRS = _pairs()


def test_reference_sql_is_found():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    given = {name: value for name, value in (("as_of_year", AS_OF_YEAR), ("before", ARCHIVE_BEFORE)) if name in inspect.signature(job).parameters}
    assert_same(job(spark, root, **given), root, sql)
