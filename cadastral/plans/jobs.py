"""Layer jobs: bronze load, silver refine, gold build, export, full run.

Jobs take a session (through their inputs) and storage paths, write
versioned tables (:mod:`cadastral.sources.tables`) and fail loudly: an
error stops the run instead of leaving stale layers behind a success
message.  Every layer is written once and read back, so later stages start
from storage, not from a long lineage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastral.operators.indicators import gold_indicators, view_foreign_partner, view_target, view_with_partners
from cadastral.operators.refine import silver_companies, silver_partners
from cadastral.operators.reports import layer_inspection, preview, previews_table, view_counts
from cadastral.schemas import COMPANIES, ENTITIES, GOLD_TABLE, PARTNERS, Entity
from cadastral.sources.archives import extract_members, extracted_files, zip_member_filter, zip_scan
from cadastral.sources.jdbc import jdbc_overwrite, jdbc_read, key_ranges
from cadastral.sources.landing import (
    DISCOVERY_SUFFIXES,
    NothingDiscovered,
    csv_scan,
    folder_routing,
    folder_text_lines,
    is_discovered,
    parse_records,
    read_landing_folder,
    records_by_file,
    require_discovered,
    route,
)
from cadastral.sources.tables import table_overwrite, table_scan


class CorruptArchives(RuntimeError):
    """Raised when archives could not be read and the caller did not ask to skip them."""


def require_readable(extracted: DataFrame) -> None:
    """Fail, naming some of them, if the extraction report lists unreadable archives."""
    bad = extracted.where(F.col("member").isNull()).select("archive").take(20)
    if bad:
        raise CorruptArchives("unreadable archives, among them: " + ", ".join(r.archive for r in bad))


# ---- bronze -----------------------------------------------------------------

def skipped_landing_names(files: DataFrame, archives: DataFrame | None = None) -> DataFrame:
    """Landed files and selected archive members the raw load never reads:
    ``source, archive, name, reason`` ('undiscovered' or 'unrouted')."""
    def classify(df: DataFrame) -> DataFrame:
        reason = (F.when(~is_discovered("name"), F.lit("undiscovered"))
                  .when(route("name").isNull(), F.lit("unrouted")))
        return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    landed = files.select(F.lit("landed").alias("source"), F.lit(None).cast("string").alias("archive"),
                          F.col("path").alias("name"))
    out = classify(landed)
    if archives is not None:
        members = (zip_member_filter(archives).where("selected")
                   .select(F.lit("archive").alias("source"), "archive", F.col("member").alias("name")))
        out = out.unionByName(classify(members))
    return out


def bronze_tables(files: DataFrame) -> dict[str, DataFrame]:
    """Raw rows of every entity from all the landed files routed to it."""
    return {name: csv_scan(files, entity).select(*entity.columns) for name, entity in ENTITIES.items()}


@dataclass
class BronzeResult:
    loaded: DataFrame     # table, file, rows
    skipped: DataFrame    # source, archive, name, reason
    tables: dict[str, str]


def bronze_job(files: DataFrame, bronze_dir: str, fmt: str = "parquet") -> BronzeResult:
    """Load every routed landed file into the raw tables ``empresas`` and
    ``socios`` under ``bronze_dir`` (all shards of a table together; a
    rerun replaces both).  Fails when discovery finds nothing.

    The files loaded, and the names never read, are stored beside them as
    ``_loaded_files`` and ``_skipped_names``."""
    require_discovered(files)
    written = {name: table_overwrite(records, f"{bronze_dir}/{name}", fmt)
               for name, records in bronze_tables(files).items()}
    return _reported(records_by_file(files), files, bronze_dir, written, fmt)


def _reported(loaded: DataFrame, files: DataFrame, bronze_dir: str, written: dict[str, str], fmt: str) -> BronzeResult:
    read = files.sparkSession.read.format(fmt)
    return BronzeResult(read.load(table_overwrite(loaded, f"{bronze_dir}/_loaded_files", fmt)),
                        read.load(table_overwrite(skipped_landing_names(files), f"{bronze_dir}/_skipped_names", fmt)),
                        written)


def bronze_job_from_folder(spark: SparkSession, landing_dir: str, bronze_dir: str,
                           fmt: str = "parquet") -> BronzeResult:
    """:func:`bronze_job` for a landing folder on storage, reading the files
    splittably: a file of any size is parsed by many tasks.  The per-file
    report takes file names from the folder listing, so an empty file is
    reported with 0 rows."""
    discovered = folder_routing(spark, landing_dir)
    if discovered.isEmpty():
        raise NothingDiscovered("no landed file ends in " + ", ".join(DISCOVERY_SUFFIXES))
    routing = discovered.where(F.col("table").isNotNull())
    plan = [(r.file, r.table) for r in routing.select("file", "table").collect()]
    written, counts = {}, []
    for name, entity in ENTITIES.items():
        lines = folder_text_lines(spark, landing_dir, [f for f, t in plan if t == name])
        table_overwrite(parse_records(lines.select("line"), entity), f"{bronze_dir}/{name}", fmt)
        written[name] = f"{bronze_dir}/{name}"
        counts.append(lines.groupBy("file").agg(F.count_if(F.length("line") > 0).alias("rows")))
    per_file = reduce(DataFrame.unionByName, counts)
    report = (routing.join(per_file, "file", "left")
              .select("table", "file", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    return _reported(report, read_landing_folder(spark, landing_dir), bronze_dir, written, fmt)


# ---- silver -----------------------------------------------------------------

def silver_job(spark: SparkSession, bronze_dir: str, silver_dir: str, fmt: str = "parquet") -> DataFrame:
    """Refine both raw tables into ``Empresas`` and ``Socios`` under
    ``silver_dir``; returns ``table, rows`` of what was written."""
    empresas = table_scan(spark, f"{bronze_dir}/{COMPANIES.table}", fmt)
    socios = table_scan(spark, f"{bronze_dir}/{PARTNERS.table}", fmt)
    return silver_write(silver_companies(empresas), silver_partners(socios), silver_dir, fmt)


def silver_write(companies: DataFrame, partners: DataFrame, silver_dir: str, fmt: str = "parquet") -> DataFrame:
    spark = companies.sparkSession
    parts = []
    for entity, df in ((COMPANIES, companies), (PARTNERS, partners)):
        table_overwrite(df, f"{silver_dir}/{entity.refined_table}", fmt)
        stored = table_scan(spark, f"{silver_dir}/{entity.refined_table}", fmt)
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(entity.refined_table).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, parts)


# ---- gold -------------------------------------------------------------------

def gold_job(spark: SparkSession, silver_dir: str, gold_dir: str, fmt: str = "parquet") -> DataFrame:
    """Build the indicator table from the refined tables and store it as
    ``final_result`` (replacing the previous version only on success);
    returns the stored rows."""
    companies = table_scan(spark, f"{silver_dir}/{COMPANIES.refined_table}", fmt)
    partners = table_scan(spark, f"{silver_dir}/{PARTNERS.refined_table}", fmt)
    return gold_write(gold_indicators(companies, partners), gold_dir, fmt)


def gold_write(gold: DataFrame, gold_dir: str, fmt: str = "parquet") -> DataFrame:
    table_overwrite(gold, f"{gold_dir}/{GOLD_TABLE}", fmt)
    return table_scan(gold.sparkSession, f"{gold_dir}/{GOLD_TABLE}", fmt)


def stopped(spark: SparkSession, build: Callable[[], object]) -> None:
    """Run ``build`` and cancel it as soon as Spark works on it.

    Any error but the cancellation is raised, and so is a build that ended first."""
    group, errors = f"stopped-{uuid.uuid4().hex}", []

    def attempt():
        spark.sparkContext.setJobGroup(group, "build to be stopped", interruptOnCancel=True)
        try:
            build()
        except Exception as error:
            errors.append(error)

    worker = InheritableThread(attempt)
    worker.start()
    while worker.is_alive() and not spark.sparkContext.statusTracker().getJobIdsForGroup(group):
        time.sleep(0.001)
    spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs(group)
    worker.join()
    if not errors:
        raise RuntimeError("the build ended before it could be stopped")
    if "cancelled" not in str(errors[0]):
        raise errors[0]


# ---- export -----------------------------------------------------------------

def export_gold(gold: DataFrame, url: str, table: str = GOLD_TABLE,
                properties: dict[str, str] | None = None) -> tuple[int, DataFrame]:
    """Count the indicator rows, replace the database table with them and
    return the count and the table read back."""
    rows = gold.count()
    jdbc_overwrite(gold, url, table, properties)
    cuts = gold.select(F.col("cnpj").try_cast("int").alias("key")).approxQuantile("key", [n / 8 for n in range(1, 8)], 0.01)
    ranges = key_ranges("cnpj", sorted({f"{int(cut):08d}" for cut in cuts}))
    return rows, jdbc_read(gold.sparkSession, url, table, properties, ranges)


# ---- inspection -------------------------------------------------------------

@dataclass
class Inspection:
    layers: DataFrame                 # layer, table, row_count, columns
    view_counts: DataFrame            # gold_rows, with_partners, foreign, target
    previews: dict[str, DataFrame]    # five-row previews of every table and view


def inspect_layers(empresas: DataFrame, socios: DataFrame, companies: DataFrame,
                   partners: DataFrame, gold: DataFrame, n: int = 5) -> Inspection:
    layers = layer_inspection([
        ("bronze", COMPANIES.refined_table, empresas), ("bronze", PARTNERS.refined_table, socios),
        ("silver", COMPANIES.refined_table, companies), ("silver", PARTNERS.refined_table, partners),
        ("gold", GOLD_TABLE, gold)])
    previews = {
        "bronze.Empresas": empresas.limit(n),
        "bronze.Socios": socios.limit(n),
        "silver.Empresas": companies.limit(n),
        "silver.Socios": partners.limit(n),
        "gold.final_result": preview(gold, n),
        "view.with_partners": preview(view_with_partners(gold), n),
        "view.foreign_partner": preview(view_foreign_partner(gold), n),
        "view.target": preview(view_target(gold), n),
    }
    return Inspection(layers, view_counts(gold), previews)


def show_inspection(inspection: Inspection) -> None:
    """Print the reports and all previews (in one action), untruncated."""
    inspection.layers.show(truncate=False)
    inspection.view_counts.show(truncate=False)
    previews_table(inspection.previews).show(n=10 * len(inspection.previews), truncate=False)


# ---- whole snapshot -----------------------------------------------------------

def archive_records(archives: DataFrame, entity: Entity) -> DataFrame:
    """Raw rows of ``entity`` read straight from the archives' members,
    with discovery and routing applied to member paths.  Unreadable
    archives are skipped."""
    lines = zip_scan(archives).where(is_discovered("member") & (route("member") == entity.table))
    return parse_records(lines.select("line"), entity)


def all_sources(empresas: DataFrame, socios: DataFrame, files: DataFrame,
                archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw companies and partners of the whole snapshot: tables, landed
    files and archive members, every shard counted."""
    def combined(table: DataFrame, entity: Entity) -> DataFrame:
        return (table.select(*entity.columns)
                .unionByName(csv_scan(files, entity).select(*entity.columns))
                .unionByName(archive_records(archives, entity).select(*entity.columns)))
    return combined(empresas, COMPANIES), combined(socios, PARTNERS)


@dataclass
class RunResult:
    gold: DataFrame
    extracted: DataFrame
    bronze: BronzeResult
    silver: DataFrame
    inspection: Inspection
    exported_rows: int
    exported: DataFrame


def end_to_end_run(archives: DataFrame, landed: DataFrame, root_dir: str, jdbc_url: str,
                   jdbc_properties: dict[str, str] | None = None, skip_corrupt: bool = False,
                   fmt: str = "parquet", table: str = GOLD_TABLE) -> RunResult:
    """Archives and landed files through every layer to the database.

    1. extract the selected archive members into ``root_dir/landing``
       (fails on an unreadable archive unless ``skip_corrupt``);
    2. load the landed files and extracted members into bronze;
    3. refine into silver and build gold;
    4. inspect every layer and export gold to ``table`` over JDBC.
    """
    spark = archives.sparkSession
    landing = f"{root_dir}/landing"
    report_path = table_overwrite(extract_members(archives, landing), f"{root_dir}/reports/extracted", fmt)
    extracted = spark.read.format(fmt).load(report_path)
    if not skip_corrupt:
        require_readable(extracted)
    members = (extracted_files(spark, landing) if extracted.where(F.col("member").isNotNull()).take(1)
               else landed.where(F.lit(False)))
    files = landed.select("path", "modification_time", "length", "content").unionByName(members)
    bronze = bronze_job(files, f"{root_dir}/bronze", fmt)
    silver = silver_job(spark, f"{root_dir}/bronze", f"{root_dir}/silver", fmt)
    gold = gold_job(spark, f"{root_dir}/silver", f"{root_dir}/gold", fmt)
    inspection = inspect_layers(
        table_scan(spark, f"{root_dir}/bronze/{COMPANIES.table}", fmt),
        table_scan(spark, f"{root_dir}/bronze/{PARTNERS.table}", fmt),
        table_scan(spark, f"{root_dir}/silver/{COMPANIES.refined_table}", fmt),
        table_scan(spark, f"{root_dir}/silver/{PARTNERS.refined_table}", fmt),
        gold)
    exported_rows, exported = export_gold(gold, jdbc_url, table, jdbc_properties)
    return RunResult(gold, extracted, bronze, silver, inspection, exported_rows, exported)
