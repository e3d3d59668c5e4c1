"""Continuous ingestion of arriving landed files and archives.

Each job reads a *stream of files*: a streaming DataFrame with the columns
``path, modification_time, length, content``.  :func:`landing_folder_stream`
watches a folder with Spark's ``binaryFile`` source (note that Spark's file
sources skip zero-length files); any other source with the same columns,
for example a log of arrivals kept as Parquet, works the same way.  File
sources hand out new files oldest first, so files are processed in arrival
order, and ``maxFilesPerTrigger`` bounds a micro-batch.

Exactly-once output.  ``foreachBatch`` may replay a micro-batch after a
failure, so every batch writes only to folders named after its batch id,
replacing them: a replay rewrites the same rows instead of adding them
again, and the stream's checkpoint records which batches are done.  A
stopped job restarted on the same checkpoint resumes after the last
committed batch; no file is loaded twice or skipped.

The indicator refresh is incremental: it keeps, as state tables, the per
key and size company-row counts and the per key partner and foreign-partner
counts (see :mod:`cadastral.operators.indicators`).  A batch aggregates its
own records, merges them into the previous state and rebuilds gold from the
state alone, so the work per batch grows with the number of keys, never
with the history of raw rows, and a partner that arrives before its company
is counted once the company arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastral.operators.indicators import gold_from_groups
from cadastral.operators.refine import silver_companies, silver_partners
from cadastral.schemas import COMPANIES, ENTITIES, FILES_DDL, GOLD_TABLE, PARTNERS
from cadastral.sources.archives import extract_members
from cadastral.sources.landing import csv_scan, records_by_file, route
from cadastral.sources.tables import table_overwrite, table_scan

BATCH_COLUMN = "batch_id"


def landing_folder_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Files arriving in ``landing_dir`` (recursively), oldest first, with
    paths relative to the folder."""
    raw = (spark.readStream.format("binaryFile")
           .schema("path string, modificationTime timestamp, length bigint, content binary")
           .option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .load(landing_dir))
    prefix = landing_dir.rstrip("/").split("://")[-1].lstrip("/")
    rel = F.expr(f"substring(path, instr(path, '{prefix}/') + {len(prefix) + 1})")
    return raw.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")


def arrivals_log_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Files recorded in an arrivals log: a folder of Parquet files holding
    rows of the files schema, read in the order the log files arrived."""
    return (spark.readStream.schema(FILES_DDL).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(log_dir))


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def _write_batch(df: DataFrame, table_dir: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.format(fmt).mode("overwrite").save(_batch_path(table_dir, batch_id))


def read_appended(spark: SparkSession, table_dir: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All batches appended to ``table_dir`` (without the batch column)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema + f", {BATCH_COLUMN} bigint").load(table_dir).drop(BATCH_COLUMN)


# ---- raw tables ---------------------------------------------------------------

LOADED_SCHEMA = "table string, file string, rows bigint"


def _bronze_batch(bronze_dir: str, fmt: str):
    def handle(files: DataFrame, batch_id: int) -> None:
        files = files.persist()
        try:
            for name, entity in ENTITIES.items():
                _write_batch(csv_scan(files, entity).select(*entity.columns), f"{bronze_dir}/{name}", batch_id, fmt)
            _write_batch(records_by_file(files), f"{bronze_dir}/_loaded_files", batch_id, fmt)
        finally:
            files.unpersist()
    return handle


def start_bronze_stream(files: DataFrame, bronze_dir: str, checkpoint_dir: str, fmt: str = "parquet",
                        available_now: bool = True) -> StreamingQuery:
    """Append every routed file's records to the raw tables under
    ``bronze_dir`` as files arrive; ``bronze_dir/_loaded_files`` records
    ``table, file, rows`` per file."""
    writer = (files.writeStream.foreachBatch(_bronze_batch(bronze_dir, fmt))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def loaded_files(spark: SparkSession, bronze_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_appended(spark, f"{bronze_dir}/_loaded_files", LOADED_SCHEMA, fmt)


def bronze_table(spark: SparkSession, bronze_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    entity = ENTITIES[table]
    return read_appended(spark, f"{bronze_dir}/{table}", ", ".join(f"{c} string" for c in entity.columns), fmt)


# ---- archives -----------------------------------------------------------------

EXTRACTED_SCHEMA = "archive string, member string, length bigint"


def start_archive_stream(archives: DataFrame, landing_dir: str, report_dir: str, checkpoint_dir: str,
                         fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Extract selected members of arriving archives into ``landing_dir``;
    every batch's report (one row per member, or an error row with NULL
    member for an unreadable archive) goes to ``report_dir``.  Unreadable
    archives never stop the stream."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(extract_members(batch, landing_dir), report_dir, batch_id, fmt)
    writer = archives.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def extracted_members(spark: SparkSession, report_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_appended(spark, report_dir, EXTRACTED_SCHEMA, fmt)


# ---- incremental indicators -------------------------------------------------------

COMPANY_STATE = "cnpj string, cod_porte string, company_rows bigint"
PARTNER_STATE = "cnpj string, partners bigint, foreign bigint"


def _latest_state(spark: SparkSession, state_dir: str, before: int, schema: str, fmt: str) -> DataFrame:
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return spark.createDataFrame([], schema)
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH_COLUMN}=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(_batch_path(state_dir, max(ids)))


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def groups_from_state(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Partner counts and foreign flags by company key and size, from the two state tables.

    Neither table is broadcast: each batch would send it whole through Spark's driver."""
    return companies.join(partners.hint("merge"), "cnpj").select(
        "cnpj", "cod_porte", (F.col("company_rows") * F.col("partners")).alias("qtde_socios"),
        (F.col("foreign") > 0).alias("flag_socio_estrangeiro"))


def _gold_batch(state_dir: str, gold_dir: str, fmt: str):
    from cadastral.operators.indicators import company_rows_by_group, partner_stats_by_key

    # State folders and gold versions written by this run, oldest first.  A
    # batch only ever reads the state of the batch before it (also when it
    # is replayed), so anything older that this run wrote is deleted; what
    # earlier runs wrote is left alone.
    made_states: list[int] = []
    made_versions: list[str] = []

    def handle(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        files = files.persist()
        try:
            companies = silver_companies(csv_scan(files, COMPANIES))
            partners = silver_partners(csv_scan(files, PARTNERS))
            old_c = _latest_state(spark, f"{state_dir}/companies", batch_id, COMPANY_STATE, fmt)
            old_p = _latest_state(spark, f"{state_dir}/partners", batch_id, PARTNER_STATE, fmt)
            new_c = (old_c.unionByName(company_rows_by_group(companies))
                     .groupBy("cnpj", "cod_porte").agg(F.sum("company_rows").alias("company_rows")))
            new_p = (old_p.unionByName(partner_stats_by_key(partners))
                     .groupBy("cnpj").agg(F.sum("partners").alias("partners"), F.sum("foreign").alias("foreign")))
            _write_batch(new_c, f"{state_dir}/companies", batch_id, fmt)
            _write_batch(new_p, f"{state_dir}/partners", batch_id, fmt)
            state_c = spark.read.format(fmt).schema(COMPANY_STATE).load(_batch_path(f"{state_dir}/companies", batch_id))
            state_p = spark.read.format(fmt).schema(PARTNER_STATE).load(_batch_path(f"{state_dir}/partners", batch_id))
            made_versions.append(table_overwrite(gold_from_groups(groups_from_state(state_c, state_p)), f"{gold_dir}/{GOLD_TABLE}", fmt))
            if batch_id not in made_states:
                made_states.append(batch_id)
            for old in [b for b in made_states if b < batch_id - 1]:
                for part in ("companies", "partners"):
                    _delete(spark, _batch_path(f"{state_dir}/{part}", old))
                made_states.remove(old)
            while len(made_versions) > 2:
                _delete(spark, made_versions.pop(0))
        finally:
            files.unpersist()
    return handle


def start_gold_stream(files: DataFrame, state_dir: str, gold_dir: str, checkpoint_dir: str,
                      fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Keep ``gold_dir/final_result`` equal to the indicators over every
    file loaded so far, replacing it after each micro-batch."""
    writer = (files.writeStream.foreachBatch(_gold_batch(state_dir, gold_dir, fmt))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_gold(spark: SparkSession, gold_dir: str, fmt: str = "parquet") -> DataFrame:
    return table_scan(spark, f"{gold_dir}/{GOLD_TABLE}", fmt)


# ---- arrivals per day ---------------------------------------------------------

DAY_PARTITIONS = 8  # of the running counts, which have one row per day

def arrivals_by_day(files: DataFrame) -> DataFrame:
    """Per UTC day of arrival: ``files, bytes, routed_files``.  Works on a
    streaming or a static files DataFrame."""
    from cadastral.sources.landing import is_discovered
    routed = is_discovered("path") & route("path").isNotNull()
    utc_day = F.date_from_unix_date(F.floor(F.col("modification_time").cast("long") / 86400).cast("int"))
    return files.groupBy(utc_day.alias("day")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(routed).alias("routed_files"))


def start_arrivals_stream(files: DataFrame, out_dir: str, checkpoint_dir: str, fmt: str = "parquet",
                          available_now: bool = True) -> StreamingQuery:
    """Maintain the per-day arrival counts (a stateful streaming aggregation
    in complete mode); after each batch the table at ``out_dir`` holds the
    counts so far.

    Every task of a stateful stream reports on all partitions of the state, so
    what reaches Spark's driver grows with the square of their number.  A new
    stream therefore keeps its counts in at most ``DAY_PARTITIONS``; the
    session's own setting stays as it is."""
    def handle(counts: DataFrame, batch_id: int) -> None:
        table_overwrite(counts, out_dir, fmt)
    writer = (arrivals_by_day(files.select("path", "modification_time", "length"))
              .writeStream.outputMode("complete").foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    conf = files.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", min(int(partitions), DAY_PARTITIONS))
    try:
        return writer.start()  # the stream takes its own copy of the settings
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)
