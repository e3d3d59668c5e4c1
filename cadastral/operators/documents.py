"""Lookup documents: everything the registry holds about a company, found by its key.

Most companies have a few partners, one holds a tenth of all partner rows.  Partner
lists are therefore cut into pages, and pages are numbered without sorting a
company's partners in one task: rows are dealt out by range, every range counts its
rows, and a row's place is its place in the range plus the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastral.session import scratch_path
from cadastral.sources.tables import table_overwrite, table_scan

REGISTRATION = ("razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social", "cod_porte")
PARTNER = ("nome_socio", "documento_socio", "tipo_socio", "codigo_qualificacao_socio")
BUCKETS = 128


def _partner_places(partners: DataFrame) -> DataFrame:
    """Distinct partner rows with ``copies`` and ``place``, how many rows of the company come before them."""
    counted = (partners.where(F.col("cnpj").isNotNull()).groupBy("cnpj", *PARTNER).agg(F.count("*").alias("copies"))
               .repartitionByRange("cnpj", *PARTNER).withColumn("range", F.spark_partition_id()))
    path = scratch_path(partners.sparkSession, "partner-ranges")
    counted.write.parquet(path)  # what a range holds must not change when a task is repeated
    counted = partners.sparkSession.read.schema(counted.schema).parquet(path)
    before = Window.partitionBy("cnpj").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (counted.groupBy("cnpj", "range").agg(F.sum("copies").alias("rows"))
              .withColumn("earlier", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows"))
    inside = Window.partitionBy("cnpj", "range").orderBy(*PARTNER).rowsBetween(Window.unboundedPreceding, -1)
    return (counted.withColumn("place", F.coalesce(F.sum("copies").over(inside), F.lit(0)))
            .join(ranges, ["cnpj", "range"]).withColumn("place", F.col("place") + F.col("earlier"))
            .select("cnpj", *PARTNER, "copies", "place"))


def partner_pages(partners: DataFrame, page_size: int) -> DataFrame:
    """``cnpj, page, partners``: every company's partner rows in order, ``page_size`` to a page."""
    last = F.col("place") + F.col("copies") - 1
    pages = _partner_places(partners).select(
        "*", F.explode(F.sequence(F.floor(F.col("place") / page_size), F.floor(last / page_size))).alias("number"))
    here: Column = (F.least(last + 1, (F.col("number") + 1) * page_size) - F.greatest("place", F.col("number") * page_size))
    listed = (pages.select("cnpj", "number", F.struct(*PARTNER).alias("partner"), here.cast("int").alias("copies"))
              .groupBy("cnpj", "number").agg(F.sort_array(F.collect_list(F.struct("partner", "copies"))).alias("rows")))
    repeated = F.flatten(F.transform("rows", lambda row: F.array_repeat(row["partner"], row["copies"])))
    return listed.select("cnpj", (F.col("number") + 1).cast("int").alias("page"), repeated.alias("partners"))


def company_documents(companies: DataFrame, partners: DataFrame, page_size: int = 1000) -> DataFrame:
    """Refined companies and partners as one document per company key, a row per page.

    ``registrations`` are the key's distinct company rows and ``total_partners`` its partner
    rows, both the same on every page.  ``partners`` are this page's.  Both lists are sorted by
    their fields, nulls first.  All pages but the last are full; a company without
    partners has one empty page.  Partners without a company row are left out."""
    registered = (companies.where(F.col("cnpj").isNotNull()).select("cnpj", *REGISTRATION).distinct()
                  .groupBy("cnpj").agg(F.sort_array(F.collect_list(F.struct(*REGISTRATION))).alias("registrations")))
    totals = partners.where(F.col("cnpj").isNotNull()).groupBy("cnpj").agg(F.count("*").alias("total_partners"))
    pages = partner_pages(partners, page_size)
    none = F.array().cast(pages.schema["partners"].dataType)
    return (registered.join(totals, "cnpj", "left").join(pages, "cnpj", "left")
            .select("cnpj", F.coalesce("page", F.lit(1)).alias("page"),
                    F.coalesce("total_partners", F.lit(0)).cast("bigint").alias("total_partners"), "registrations",
                    F.coalesce("partners", none).alias("partners")))


def _bucket(cnpj: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(cnpj), F.lit(buckets)).cast("int")


def store_documents(documents: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Store documents in folders by a hash of the key, sorted by key and page; returns the stored rows.

    Several tasks share the pages of a company that has very many."""
    laid_out = (documents.withColumn("bucket", _bucket(F.col("cnpj"), buckets))
                .repartitionByRange("bucket", "cnpj", "page").sortWithinPartitions("bucket", "cnpj", "page"))
    table_overwrite(laid_out, path, partition_by=("bucket",))
    return table_scan(documents.sparkSession, path).drop("bucket")


def find_document(spark: SparkSession, path: str, cnpj: str, buckets: int = BUCKETS) -> DataFrame:
    """The pages of one company, reading only its folder and there only the row groups that may hold its key."""
    key = F.lit(cnpj)
    return table_scan(spark, path).where((F.col("bucket") == _bucket(key, buckets)) & (F.col("cnpj") == key)).drop("bucket")
