import os
from collections import Counter

from pyspark.sql import functions as F

from cadastral.plans import jobs
from cadastral.sources.tables import table_scan
from cadastral.streaming import ingest
from tests.conftest import read


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_folder_stream_with_restart_equals_batch_load(spark, odd, scratch):
    # Spark's file sources skip zero-length files, so only non-empty files are landed here.
    files = read(spark, odd, "landed_files").where(F.col("length") > 0)
    rows = sorted(files.collect(), key=lambda r: r.modification_time)
    landing_dir = os.path.join(scratch, "landing")
    bronze, checkpoint = os.path.join(scratch, "bronze"), os.path.join(scratch, "checkpoint")

    def land(batch):
        for r in batch:
            path = os.path.join(landing_dir, r.path)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as out:
                out.write(bytes(r.content))
            stamp = r.modification_time.timestamp()
            os.utime(path, (stamp, stamp))

    half = len(rows) // 2
    for wave in (rows[:half], rows[half:]):
        land(wave)
        stream = ingest.landing_folder_stream(spark, landing_dir, max_files_per_trigger=2)
        ingest.start_bronze_stream(stream, bronze, checkpoint).awaitTermination()

    batch = jobs.bronze_job(files, os.path.join(scratch, "batch"))
    assert _bag(ingest.loaded_files(spark, bronze)) == _bag(batch.loaded)
    for name in ("empresas", "socios"):
        assert _bag(ingest.bronze_table(spark, bronze, name)) == \
            _bag(table_scan(spark, os.path.join(scratch, "batch", name)))


def test_arrivals_by_day_static_equals_streaming_shape(spark, odd):
    files = read(spark, odd, "landed_files")
    got = {r.day: (r.files, r.bytes) for r in ingest.arrivals_by_day(files).collect()}
    want = Counter()
    size = Counter()
    for r in files.collect():
        d = r.modification_time.date()
        want[d] += 1
        size[d] += r.length
    assert got == {d: (want[d], size[d]) for d in want}


def test_state_tables_are_not_broadcast(spark):
    companies = spark.createDataFrame([("1", "03", 2), ("2", "01", 1)], ingest.COMPANY_STATE)
    partners = spark.createDataFrame([("1", 3, 1)], ingest.PARTNER_STATE)
    groups = ingest.groups_from_state(companies, partners)
    assert [tuple(row) for row in groups.collect()] == [("1", "03", 6, True)]
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_daily_counts_keep_a_small_state(spark, odd, scratch):
    files = spark.read.parquet(os.path.join(odd, "landed_files.parquet"))
    files.write.parquet(f"{scratch}/log")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        stream = ingest.arrivals_log_stream(spark, f"{scratch}/log")
        ingest.start_arrivals_stream(stream, f"{scratch}/days", f"{scratch}/checkpoint").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    parts = [name for name in os.listdir(f"{scratch}/checkpoint/state/0") if name.isdigit()]
    assert len(parts) == ingest.DAY_PARTITIONS
    assert sorted(table_scan(spark, f"{scratch}/days").collect()) == sorted(ingest.arrivals_by_day(files).collect())
