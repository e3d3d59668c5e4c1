"""Cleaning the raw registry tables: repaired keys, levelled text, merged repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastral.schemas import COMPANIES, PARTNERS, Entity
from cadastral.sources.tables import table_overwrite

KEY = "cnpj_basico"


def repaired_key(key: Column | str = KEY) -> Column:
    """The key without surrounding spaces, filled up to eight digits; null if it isn't one to eight digits."""
    trimmed = F.trim(key)
    return F.when(trimmed.rlike(r"^[0-9]{1,8}\z"), F.lpad(trimmed, 8, "0"))


def clean_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Rows with a usable key: text trimmed and upper-cased, empty text null, repeats merged.

    Cleaning clean rows changes nothing."""
    others = [F.nullif(F.upper(F.trim(name)), F.lit("")).alias(name) for name in entity.columns if name != KEY]
    return raw.where(repaired_key().isNotNull()).select(repaired_key().alias(KEY), *others).distinct()


def registry_cleanse(empresas: DataFrame, socios: DataFrame, root: str) -> DataFrame:
    """Store the clean companies and partners, and the rows set aside, under ``root``.

    Returns per repaired key ``cnpj, company_rows, partner_rows`` (raw) and
    ``clean_companies, clean_partners``.  A row without key counts what was set
    aside for lack of a usable one; those rows are stored unchanged with the
    name of their table."""
    spark = empresas.sparkSession
    names = ("company_rows", "partner_rows", "clean_companies", "clean_partners")
    counted, aside = [], []
    for i, (raw, entity) in enumerate(((empresas, COMPANIES), (socios, PARTNERS))):
        clean = spark.read.parquet(table_overwrite(clean_rows(raw, entity), f"{root}/{entity.table}"))
        counted += [(repaired_key(), raw, names[i]), (F.col(KEY), clean, names[i + 2])]
        aside.append(raw.where(repaired_key().isNull()).select(F.lit(entity.table).alias("table"), *entity.columns))
    table_overwrite(aside[0].unionByName(aside[1], allowMissingColumns=True), f"{root}/set_aside")
    rows = reduce(DataFrame.unionAll, [
        df.select(key.alias("cnpj"), *[F.lit(int(name == of)).alias(name) for name in names])
        for key, df, of in counted])
    return rows.groupBy("cnpj").agg(*[F.sum(name).cast("bigint").alias(name) for name in names])
