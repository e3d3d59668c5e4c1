"""Physical-plan checks: everything except ZIP decompression stays on the JVM."""

import pytest

from cadastral.operators import indicators
from cadastral.operators.refine import silver_companies, silver_partners
from tests.conftest import read

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.01")
    e, s = read(spark, folder, "empresas"), read(spark, folder, "socios")
    return e, s, silver_companies(e), silver_partners(s), read(spark, folder, "landed_files")


def test_scans_read_only_needed_columns(inputs):
    e, s, c, p, _ = inputs
    plan = _plan(indicators.gold_indicators(c, p))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all(x.count(":") == 2 for x in schemas), schemas
