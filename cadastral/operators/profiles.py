"""Profiles of the raw and refined tables: counts by code, capital by size.

Each is one grouped aggregation.  Spark aggregates partially on the map
side, so hot codes (a size or type shared by most rows) are combined before
the shuffle and only one row per code and task crosses the network.
Distinct counts are computed as two grouped aggregations (first by code and
key, then by code) instead of a single ``countDistinct``, which keeps every
step a plain hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastral.functions import (
    is_valid_yyyymmdd,
    lenient_int,
    numeric_code_equals,
)
from cadastral.functions.sql import decimal_comma_sql, foreign_sql, lenient_int_sql

NO_REPRESENTATIVE = "***000000**"


def is_finite(c: Column | str) -> Column:
    """Non-null, not NaN and not infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))


def _rows_and_distinct(df: DataFrame, group: list[Column | str], key: str,
                       rows_name: str, distinct_name: str) -> DataFrame:
    first = df.groupBy(*group, key).agg(F.count(F.lit(1)).alias("_n"))
    cols = [n for n in first.columns if n not in (key, "_n")]
    return first.groupBy(*cols).agg(F.sum("_n").cast("bigint").alias(rows_name),
                                    F.count(key).alias(distinct_name))


def partner_type_counts(socios: DataFrame) -> DataFrame:
    """``tipo_socio int, partner_rows, companies`` per lenient partner-type reading."""
    typed = socios.select(lenient_int("identificador_de_socio").alias("tipo_socio"), "cnpj_basico")
    return _rows_and_distinct(typed, ["tipo_socio"], "cnpj_basico", "partner_rows", "companies")


PARTNER_TYPE_COUNTS_SQL = f"""
SELECT {lenient_int_sql('identificador_de_socio')} AS tipo_socio,
       count(*) AS partner_rows, count(DISTINCT cnpj_basico) AS companies
FROM socios GROUP BY 1
"""


def partner_role_counts(socios: DataFrame) -> DataFrame:
    """``qualificacao_do_socio, partner_rows`` per raw role code."""
    return socios.groupBy("qualificacao_do_socio").agg(F.count(F.lit(1)).alias("partner_rows"))


PARTNER_ROLE_COUNTS_SQL = """
SELECT qualificacao_do_socio, count(*) AS partner_rows FROM socios GROUP BY 1
"""


def foreign_partner_countries(socios: DataFrame) -> DataFrame:
    """Foreign partner rows per raw country code: ``pais, partner_rows, companies``."""
    foreign = socios.where(numeric_code_equals("identificador_de_socio")).select("pais", "cnpj_basico")
    return _rows_and_distinct(foreign, ["pais"], "cnpj_basico", "partner_rows", "companies")


FOREIGN_PARTNER_COUNTRIES_SQL = f"""
SELECT pais, count(*) AS partner_rows, count(DISTINCT cnpj_basico) AS companies
FROM socios WHERE {foreign_sql('identificador_de_socio')} GROUP BY 1
"""


def entry_year(c: Column | str) -> Column:
    """Year of a valid ``YYYYMMDD`` joining date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_valid_yyyymmdd(c), F.substring(c, 1, 4).try_cast("int"))


def partner_entries_by_year(socios: DataFrame) -> DataFrame:
    """``year, partner_rows``; invalid or missing dates count under NULL."""
    return (socios.groupBy(entry_year("data_de_entrada_sociedade").alias("year"))
            .agg(F.count(F.lit(1)).alias("partner_rows")))


def age_band_counts(socios: DataFrame) -> DataFrame:
    """``faixa_etaria, tipo_socio int, partner_rows``."""
    return (socios.groupBy("faixa_etaria", lenient_int("identificador_de_socio").alias("tipo_socio"))
            .agg(F.count(F.lit(1)).alias("partner_rows")))


AGE_BAND_COUNTS_SQL = f"""
SELECT faixa_etaria, {lenient_int_sql('identificador_de_socio')} AS tipo_socio, count(*) AS partner_rows
FROM socios GROUP BY 1, 2
"""


def capital_by_size(companies: DataFrame) -> DataFrame:
    """Per raw size code of the refined companies: ``company_rows,
    valued_rows`` (finite capital), ``capital_total`` and ``capital_max``."""
    finite = is_finite("capital_social")
    value = F.when(finite, F.col("capital_social"))
    return companies.groupBy("cod_porte").agg(
        F.count(F.lit(1)).alias("company_rows"),
        F.count_if(finite).alias("valued_rows"),
        F.sum(value).alias("capital_total"),
        F.max(value).alias("capital_max"),
    )


_CAP = decimal_comma_sql("capital_social_da_empresa")
_FINITE = f"isfinite({_CAP})"
CAPITAL_BY_SIZE_SQL = f"""
SELECT porte_da_empresa AS cod_porte, count(*) AS company_rows,
       count(*) FILTER (WHERE {_FINITE}) AS valued_rows,
       sum({_CAP}) FILTER (WHERE {_FINITE}) AS capital_total,
       max({_CAP}) FILTER (WHERE {_FINITE}) AS capital_max
FROM empresas GROUP BY 1
"""


def representative_counts(socios: DataFrame) -> DataFrame:
    """Rows naming a legal representative, per representative role code:
    ``qualificacao_representante_legal, partner_rows, named``."""
    has_rep = F.col("representante_legal").isNotNull() & (F.col("representante_legal") != NO_REPRESENTATIVE)
    return (socios.where(has_rep).groupBy("qualificacao_representante_legal")
            .agg(F.count(F.lit(1)).alias("partner_rows"),
                 F.count("nome_do_representante").alias("named")))


REPRESENTATIVE_COUNTS_SQL = f"""
SELECT qualificacao_representante_legal, count(*) AS partner_rows, count(nome_do_representante) AS named
FROM socios WHERE representante_legal IS NOT NULL AND representante_legal <> '{NO_REPRESENTATIVE}'
GROUP BY 1
"""


def legal_form_summary(companies: DataFrame) -> DataFrame:
    """Per legal-form integer of the refined companies: ``company_rows,
    distinct_keys, capital_total`` (finite values only)."""
    value = F.when(is_finite("capital_social"), F.col("capital_social"))
    first = companies.groupBy("natureza_juridica", "cnpj").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_cap"), F.count(value).alias("_valued"))
    return first.groupBy("natureza_juridica").agg(
        F.sum("_n").cast("bigint").alias("company_rows"),
        F.count("cnpj").alias("distinct_keys"),
        F.when(F.sum("_valued") > 0, F.sum("_cap")).alias("capital_total"),
    )


LEGAL_FORM_SUMMARY_SQL = f"""
SELECT {lenient_int_sql('natureza_juridica')} AS natureza_juridica, count(*) AS company_rows,
       count(DISTINCT cnpj_basico) AS distinct_keys,
       sum({_CAP}) FILTER (WHERE {_FINITE}) AS capital_total
FROM empresas GROUP BY 1
"""


_VALID_DATE = """coalesce(regexp_matches(data_de_entrada_sociedade, '^[0-9]{8}$')
  AND CAST(substr(data_de_entrada_sociedade, 1, 4) AS INTEGER) >= 1800
  AND strftime(try_strptime(data_de_entrada_sociedade, '%Y%m%d'), '%Y%m%d') = data_de_entrada_sociedade, false)"""

PARTNER_ENTRIES_BY_YEAR_SQL = f"""
SELECT CASE WHEN {_VALID_DATE} THEN CAST(substr(data_de_entrada_sociedade, 1, 4) AS INTEGER) END AS year,
       count(*) AS partner_rows
FROM socios GROUP BY 1
"""
