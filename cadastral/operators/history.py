"""Company history: registered data over successive snapshots, as versions with validity periods.

A snapshot gives each company it lists a state.  A version begins with the first
snapshot whose state differs from the one before and ends where the next begins.
Snapshots may be added in any order, so the states themselves are kept: a late older
snapshot can split a version in two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastral.functions import is_valid_yyyymmdd
from cadastral.operators.ownership import ownership_rows
from cadastral.sources.tables import current_version, table_overwrite, table_scan


def company_states(records: DataFrame, snapshot: Column, value: Column) -> DataFrame:
    """``cnpj, snapshot, state``: the distinct values of each company's ``records`` in each snapshot, null first."""
    rows = records.select("cnpj", snapshot.alias("snapshot"), F.struct(value.alias("value")).alias("part"))
    return (rows.where("cnpj IS NOT NULL AND snapshot IS NOT NULL").groupBy("cnpj", "snapshot")
            .agg(F.sort_array(F.collect_set("part"))["value"].alias("state")))


def versions(states: DataFrame) -> DataFrame:
    """``cnpj, valid_from, valid_to, state`` from ``states``, equal successive states being one version.

    States given twice for one snapshot count together, so repeating an unfinished load does no harm."""
    merged = (states.groupBy("cnpj", "snapshot")
              .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("state")))).alias("state")))
    time = Window.partitionBy("cnpj").orderBy("snapshot")
    began = merged.withColumn("before", F.lag("state").over(time)).where("NOT (before <=> state)")
    return began.select("cnpj", F.col("snapshot").alias("valid_from"), F.lead("snapshot").over(time).alias("valid_to"), "state")


def add_snapshots(spark: SparkSession, path: str, states: DataFrame) -> DataFrame:
    """Add the states of one or more snapshots to the history stored at ``path``; returns all versions.

    Only the companies in these snapshots are worked out again.  After a failure, add
    the same snapshots once more."""
    everything = f"{path}/states"
    states.write.mode("append").parquet(everything)
    stored = spark.read.schema(states.schema).parquet(everything)
    if current_version(spark, f"{path}/versions") is None:
        fresh = versions(stored)
    else:
        touched = states.select("cnpj").distinct()
        fresh = (table_scan(spark, f"{path}/versions").join(touched, "cnpj", "left_anti")
                 .unionByName(versions(stored.join(touched, "cnpj", "left_semi"))))
    table_overwrite(fresh, f"{path}/versions")
    return table_scan(spark, f"{path}/versions")


def valid_on(history: DataFrame, day: Column) -> DataFrame:
    """The version of every company that was valid on ``day``."""
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def count_as_of(history: DataFrame, events: DataFrame, name: str) -> DataFrame:
    """``history`` with ``name``: how many of ``events(cnpj, day)`` fall into each version's period.

    Versions and days are put in one order per company, where an event belongs to the last version before
    it, so nothing is paired.  Events are counted by day first."""
    days = events.groupBy("cnpj", "day").agg(F.count("*").alias("events"))
    line = (history.select("cnpj", F.col("valid_from").alias("day"), F.lit(0).cast("long").alias("events"), "valid_from")
            .unionByName(days.withColumn("valid_from", F.lit(None).cast("date"))))
    order = Window.partitionBy("cnpj").orderBy("day", F.col("valid_from").isNull())
    counts = (line.withColumn("valid_from", F.last("valid_from", ignorenulls=True).over(order)).where("valid_from IS NOT NULL")
              .groupBy("cnpj", "valid_from").agg(F.sum("events").alias(name)))
    return history.join(counts, ["cnpj", "valid_from"])


def joining_day(date: str = "data_de_entrada_sociedade") -> Column:
    """A partner's joining date, null if it is no real date."""
    return F.when(is_valid_yyyymmdd(date), F.try_to_date(F.col(date), "yyyyMMdd"))


def role_states(socios: DataFrame) -> DataFrame:
    """The partner roles of each company by joining month, as states of monthly snapshots."""
    month = F.trunc(joining_day(), "month")
    return company_states(socios.withColumnRenamed("cnpj_basico", "cnpj"), month, F.col("qualificacao_do_socio"))


def with_acquisitions(history: DataFrame, socios: DataFrame) -> DataFrame:
    """``history`` with ``acquisitions``: the partner rows by which the company came to own others in each period."""
    bought = ownership_rows(socios).select(F.col("owner_cnpj").alias("cnpj"), joining_day().alias("day"))
    return count_as_of(history, bought.where("day IS NOT NULL"), "acquisitions")
