import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from cadastral.streaming import alerts
from cadastral.streaming.ingest import arrivals_log_stream
from tests.conftest import read


@pytest.fixture(scope="module")
def files(spark, odd):
    """The landed files, and made-up ones: partners before their company, and a company listed twice with one partner."""
    made_up = [("A.SOCIOCSV", "2025-06-01 10:00:00", b"k1;2;ANA\nk2;2;ANA\n"), ("B.EMPRECSV", "2025-06-01 11:00:00", b"k1;X;;;;03;\n"),
               ("C.SOCIOCSV", "2025-06-01 12:00:00", b"k1;2;EVA\n"), ("D.EMPRECSV", "2025-06-01 12:00:00", b"k2;X;;;;03;\nk2;X;;;;03;\n"),
               ("E.EMPRECSV", "2025-06-02 12:00:00", b"k1;X;;;;03;\nk3;X;;;;01;\n"), ("F.SOCIOCSV", "2025-06-02 13:00:00", b"k3;2;A\nk3;2;B\n")]
    more = spark.createDataFrame(made_up, "path string, at string, content binary").select(
        "path", F.to_timestamp("at").alias("modification_time"), F.lit(1).cast("long").alias("length"), "content")
    rows = read(spark, odd, "landed_files").unionByName(more).toPandas()
    return rows.sort_values("modification_time").reset_index(drop=True)


def land(files, log):
    """One file of the log per landed file, as old as its arrival."""
    os.makedirs(log, exist_ok=True)
    for i, row in files.iterrows():
        path = f"{log}/{i:03d}.parquet"
        files.loc[[i]].to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (row["modification_time"].timestamp(),) * 2)


@pytest.mark.parametrize("companies, partners, more_than, moment", [
    ([5], [1, 2], 1, 5), ([1], [7], 1, None), ([3, 8], [4], 1, 8), ([1, 2], [3, 9], 1, 3), ([], [1, 2], 1, None),
    ([1, 4], [2, 6, 7], 3, 6), ([1], [2, 6, 7], 2, 7), ([9], [3], 0, 9)])
def test_first_target_time(companies, partners, more_than, moment):
    assert alerts.first_target_time(companies, partners, more_than) == moment
