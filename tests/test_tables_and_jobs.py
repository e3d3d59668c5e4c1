import io
import os
import zipfile
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from cadastral.plans import jobs
from cadastral.schemas import FILES_DDL
from cadastral.sources.tables import table_overwrite, table_scan
from tests.conftest import read


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_overwrite_round_trip_and_failed_write(spark, sf001, scratch):
    e = read(spark, sf001, "empresas")
    path = os.path.join(scratch, "empresas")
    table_overwrite(e.limit(10), path)
    table_overwrite(e, path)
    assert _bag(table_scan(spark, path)) == _bag(e)
    assert table_scan(spark, path).schema == e.schema
    failing = e.withColumn("cnpj_basico", F.raise_error(F.lit("simulated failure")).cast("string"))
    with pytest.raises(Exception):
        table_overwrite(failing, path)
    assert _bag(table_scan(spark, path)) == _bag(e)


def test_end_to_end_run(spark, sf001, scratch):
    files, archives = read(spark, sf001, "landed_files"), read(spark, sf001, "archives")
    url = "jdbc:derby:memory:cadastral_run;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    with pytest.raises(jobs.CorruptArchives):
        jobs.end_to_end_run(archives, files, f"{scratch}/strict", url, props)
    result = jobs.end_to_end_run(archives, files, f"{scratch}/run", url, props, skip_corrupt=True)
    assert _bag(result.exported) == _bag(result.gold)
    layers = {(r.layer, r.table): r.row_count for r in result.inspection.layers.collect()}
    assert layers[("gold", "final_result")] == result.exported_rows
    # the landed members are read together with the loose files, sub-folder members excepted
    landed_members = {r.member for r in result.extracted.collect() if r.member and "/" not in r.member}
    loaded = {r.file for r in result.bronze.loaded.collect()}
    assert {m for m in landed_members if m.endswith((".SOCIOCSV", ".EMPRECSV", ".CSV"))} <= loaded


def test_files_of_one_name_all_count(spark, scratch):
    """Made-up archives that hold a member of the same name, which a landed file has, too."""
    def archive(path, content):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zf:
            zf.writestr("K.EMPRECSV", content)
        return path, datetime(2025, 6, 14), 1, buffer.getvalue()
    archives = spark.createDataFrame([archive("a.zip", "1;A\n"), archive("b.zip", "2;B\n")], FILES_DDL)
    landed = [("K.EMPRECSV", b"3;C\n"), ("P.SOCIOCSV", b"1;2;X\n2;2;X\n3;2;X\n")]
    files = spark.createDataFrame([(path, datetime(2025, 6, 14), 1, content) for path, content in landed], FILES_DDL)
    result = jobs.end_to_end_run(archives, files, f"{scratch}/run", "jdbc:derby:memory:cadastral_names;create=true",
                                 {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert {r.cnpj for r in result.exported.collect()} == {"1", "2", "3"}


def test_folder_load_equals_table_load(spark, odd, scratch):
    files = read(spark, odd, "landed_files")
    landing_dir = os.path.join(scratch, "landing")
    for r in files.collect():
        path = os.path.join(landing_dir, r.path)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(bytes(r.content))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        from_folder = jobs.bronze_job_from_folder(spark, landing_dir, f"{scratch}/bronze_folder")
        from_table = jobs.bronze_job(files, f"{scratch}/bronze_table")
        assert _bag(from_folder.loaded) == _bag(from_table.loaded)
        for name in ("empresas", "socios"):
            assert _bag(table_scan(spark, f"{scratch}/bronze_folder/{name}")) == \
                _bag(table_scan(spark, f"{scratch}/bronze_table/{name}"))
        assert _bag(from_folder.skipped) == _bag(from_table.skipped)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_versions_are_hidden_from_plain_reads(spark, sf001, scratch):
    from cadastral.sources.tables import current_version
    e = read(spark, sf001, "empresas")
    path = os.path.join(scratch, "t")
    first = table_overwrite(e.limit(3), path)
    second = table_overwrite(e.limit(5), path)
    assert current_version(spark, path) == second != first
    # version folders start with '_', so a plain scan of the table folder sees no data files
    with pytest.raises(Exception):
        spark.read.parquet(path).count()
    plain = os.path.join(scratch, "plain")
    e.limit(4).write.parquet(plain)
    assert table_scan(spark, plain).count() == 4


def test_stopped_build_keeps_the_previous_table(spark, sf001, scratch):
    path, e = f"{scratch}/t", read(spark, sf001, "empresas")
    table_overwrite(e.limit(7), path)
    jobs.stopped(spark, lambda: table_overwrite(e.repartition(8), path))
    assert table_scan(spark, path).count() == 7
    with pytest.raises(ValueError):
        jobs.stopped(spark, lambda: int("no number"))
    table_overwrite(e, path)
    assert _bag(table_scan(spark, path)) == _bag(e)


def test_every_skipped_name_is_stored(spark, scratch):
    """Made-up landing folder with more skipped names than Spark prints."""
    files = spark.createDataFrame([(f"note{i}.txt", b"x") for i in range(25)] + [("A.EMPRECSV", b"1;a\n")],
                                  "path string, content binary")
    jobs.bronze_job(files, f"{scratch}/bronze")
    assert table_scan(spark, f"{scratch}/bronze/_skipped_names").count() == 25
