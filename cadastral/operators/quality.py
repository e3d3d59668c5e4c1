"""Data-quality audits of the raw tables.

The indicator layer silently drops, multiplies or splits rows when the raw
data is dirty (no partner, orphan partners, repeated rows, conflicting size
codes, malformed keys, unreadable numbers).  These audits make each effect
visible.  All of them are grouped aggregations or anti-joins on
pre-aggregated keys, so a hot key is combined on the map side before any
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.functions import decimal_comma, is_valid_yyyymmdd, is_well_formed_key, lenient_int
from cadastral.functions.sql import decimal_comma_sql, lenient_int_sql
from cadastral.schemas import COMPANIES, PARTNERS


def companies_without_partners(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Non-null company keys no partner row refers to: ``cnpj, company_rows``."""
    keys = (empresas.where(F.col("cnpj_basico").isNotNull())
            .groupBy(F.col("cnpj_basico").alias("cnpj")).agg(F.count(F.lit(1)).alias("company_rows")))
    referenced = socios.where(F.col("cnpj_basico").isNotNull()).select(F.col("cnpj_basico").alias("cnpj")).distinct()
    return keys.join(referenced, "cnpj", "left_anti")


COMPANIES_WITHOUT_PARTNERS_SQL = """
SELECT cnpj_basico AS cnpj, count(*) AS company_rows FROM empresas e
WHERE cnpj_basico IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM socios s WHERE s.cnpj_basico = e.cnpj_basico)
GROUP BY 1
"""


def orphan_partners(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Partner rows whose key is NULL or matches no company: ``cnpj, partner_rows``."""
    per_key = socios.groupBy(F.col("cnpj_basico").alias("cnpj")).agg(F.count(F.lit(1)).alias("partner_rows"))
    known = empresas.where(F.col("cnpj_basico").isNotNull()).select(F.col("cnpj_basico").alias("cnpj")).distinct()
    return per_key.join(known, "cnpj", "left_anti")


ORPHAN_PARTNERS_SQL = """
SELECT cnpj_basico AS cnpj, count(*) AS partner_rows FROM socios s
WHERE NOT EXISTS (SELECT 1 FROM empresas e WHERE e.cnpj_basico = s.cnpj_basico)
GROUP BY 1
"""


def duplicate_rows(df: DataFrame, columns: tuple[str, ...], shown: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct rows (NULLs equal) occurring two or more times, with ``copies``."""
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    return counted.select(*(shown or columns), "copies")


def duplicate_company_rows(empresas: DataFrame) -> DataFrame:
    return duplicate_rows(empresas, COMPANIES.columns)


DUPLICATE_COMPANY_ROWS_SQL = f"""
SELECT {', '.join(COMPANIES.columns)}, count(*) AS copies FROM empresas
GROUP BY ALL HAVING count(*) >= 2
"""

PARTNER_DUPLICATE_SHOWN = ("cnpj_basico", "identificador_de_socio", "nome_do_socio_ou_razao_social",
                           "cnpj_cpf_do_socio", "data_de_entrada_sociedade")


def duplicate_partner_rows(socios: DataFrame) -> DataFrame:
    return duplicate_rows(socios, PARTNERS.columns, PARTNER_DUPLICATE_SHOWN)


DUPLICATE_PARTNER_ROWS_SQL = f"""
SELECT {', '.join(PARTNER_DUPLICATE_SHOWN)}, copies FROM (
  SELECT *, count(*) AS copies FROM socios GROUP BY ALL HAVING count(*) >= 2)
"""


def conflicting_company_sizes(empresas: DataFrame) -> DataFrame:
    """Non-null keys listed with two or more distinct size codes (NULL is a
    code): ``cnpj, sizes``."""
    pairs = (empresas.where(F.col("cnpj_basico").isNotNull())
             .groupBy("cnpj_basico", "porte_da_empresa").agg(F.lit(1).alias("_one")))
    return (pairs.groupBy(F.col("cnpj_basico").alias("cnpj")).agg(F.count(F.lit(1)).alias("sizes"))
            .where("sizes >= 2"))


CONFLICTING_COMPANY_SIZES_SQL = """
SELECT cnpj, count(*) AS sizes FROM (
  SELECT DISTINCT cnpj_basico AS cnpj, porte_da_empresa FROM empresas WHERE cnpj_basico IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
"""


def key_format_audit(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Keys that are not exactly eight ASCII digits, NULL included:
    ``table, cnpj_basico, rows``."""
    def bad(df: DataFrame, table: str) -> DataFrame:
        return (df.where(~is_well_formed_key("cnpj_basico"))
                .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table"), "cnpj_basico", "rows"))
    return bad(empresas, COMPANIES.table).unionByName(bad(socios, PARTNERS.table))


KEY_FORMAT_AUDIT_SQL = """
SELECT 'empresas' AS "table", cnpj_basico, count(*) AS rows FROM empresas
WHERE cnpj_basico IS NULL OR NOT regexp_matches(cnpj_basico, '^[0-9]{8}$') GROUP BY 2
UNION ALL
SELECT 'socios', cnpj_basico, count(*) FROM socios
WHERE cnpj_basico IS NULL OR NOT regexp_matches(cnpj_basico, '^[0-9]{8}$') GROUP BY 2
"""

TYPED_COMPANY_COLUMNS = (
    ("natureza_juridica", "natureza_juridica", lenient_int),
    ("qualificacao_responsavel", "qualificacao_do_responsavel", lenient_int),
    ("capital_social", "capital_social_da_empresa", decimal_comma),
)


def cast_loss_report(empresas: DataFrame) -> DataFrame:
    """Per typed refined column: ``lost_rows`` (raw text present, reading
    NULL) and ``lost_values`` (distinct such texts).  Three rows.

    One scan: each row becomes up to three ``(column, raw)`` entries for the
    values its readings lose, counted per value and then per column."""
    lost = F.array(*[
        F.when(F.col(raw).isNotNull() & reader(raw).isNull(),
               F.struct(F.lit(name).alias("column"), F.col(raw).alias("raw")))
        for name, raw, reader in TYPED_COMPANY_COLUMNS])
    entries = empresas.select(F.explode(F.filter(lost, lambda x: x.isNotNull())).alias("e")).select("e.*")
    per_value = entries.groupBy("column", "raw").agg(F.count(F.lit(1)).alias("_n"))
    found = per_value.groupBy("column").agg(
        F.sum("_n").cast("bigint").alias("lost_rows"), F.count("raw").alias("lost_values"))
    spark = empresas.sparkSession
    names = spark.createDataFrame([(n,) for n, _, _ in TYPED_COMPANY_COLUMNS], "column string")
    return (names.join(found, "column", "left")
            .select("column", F.coalesce("lost_rows", F.lit(0)).cast("bigint").alias("lost_rows"),
                    F.coalesce("lost_values", F.lit(0)).cast("bigint").alias("lost_values")))


def _loss_sql(name: str, raw: str, reading: str) -> str:
    return (f"SELECT '{name}' AS \"column\", count(*) FILTER (WHERE {raw} IS NOT NULL AND {reading} IS NULL)"
            f" AS lost_rows, count(DISTINCT {raw}) FILTER (WHERE {raw} IS NOT NULL AND {reading} IS NULL)"
            f" AS lost_values FROM empresas")


CAST_LOSS_REPORT_SQL = "\nUNION ALL\n".join([
    _loss_sql("natureza_juridica", "natureza_juridica", lenient_int_sql("natureza_juridica")),
    _loss_sql("qualificacao_responsavel", "qualificacao_do_responsavel",
              lenient_int_sql("qualificacao_do_responsavel")),
    _loss_sql("capital_social", "capital_social_da_empresa", decimal_comma_sql("capital_social_da_empresa")),
])

BLANK_PATTERN = r"^[ \t\r\n]*\z"


def column_null_profile(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Per table and column: ``nulls``, ``blanks`` (empty or only spaces,
    tabs and line breaks) and ``distinct_values`` (exact, non-null).

    Rows are unpivoted to ``(table, column, value)`` and counted per value,
    so every column is profiled in the same two aggregations."""
    def long(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
        return (df.select(*columns)
                .unpivot([], list(columns), "column", "value")
                .select(F.lit(table).alias("table"), "column", "value"))
    values = long(empresas, COMPANIES.table, COMPANIES.columns).unionByName(
        long(socios, PARTNERS.table, PARTNERS.columns))
    per_value = values.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("table", "column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value").rlike(BLANK_PATTERN), F.col("_n")).otherwise(0)).cast("bigint").alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def _profile_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", count(*) FILTER (WHERE {column} IS NULL)"
            f" AS nulls, count(*) FILTER (WHERE regexp_matches({column}, '^[ \\t\\r\\n]*$')) AS blanks,"
            f" count(DISTINCT {column}) AS distinct_values FROM {table}")


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile_sql(COMPANIES.table, c) for c in COMPANIES.columns]
    + [_profile_sql(PARTNERS.table, c) for c in PARTNERS.columns])


def invalid_entry_dates(socios: DataFrame) -> DataFrame:
    """Non-null joining dates that are not real ``YYYYMMDD`` dates: ``raw, rows``."""
    col = F.col("data_de_entrada_sociedade")
    return (socios.where(col.isNotNull() & ~is_valid_yyyymmdd(col))
            .groupBy(col.alias("raw")).agg(F.count(F.lit(1)).alias("rows")))


INVALID_ENTRY_DATES_SQL = """
SELECT data_de_entrada_sociedade AS raw, count(*) AS rows FROM socios
WHERE data_de_entrada_sociedade IS NOT NULL AND NOT coalesce(
  regexp_matches(data_de_entrada_sociedade, '^[0-9]{8}$')
  AND CAST(substr(data_de_entrada_sociedade, 1, 4) AS INTEGER) >= 1800
  AND strftime(try_strptime(data_de_entrada_sociedade, '%Y%m%d'), '%Y%m%d') = data_de_entrada_sociedade, false)
GROUP BY 1
"""


def gold_duplicate_keys(gold: DataFrame) -> DataFrame:
    """Keys on two or more indicator rows: ``cnpj, gold_rows``."""
    return gold.groupBy("cnpj").agg(F.count(F.lit(1)).alias("gold_rows")).where("gold_rows >= 2")


GOLD_DUPLICATE_KEYS_SQL = """
SELECT e.cnpj_basico AS cnpj, count(DISTINCT e.porte_da_empresa) + max(CASE WHEN e.porte_da_empresa IS NULL THEN 1 ELSE 0 END)
       AS gold_rows
FROM empresas e WHERE EXISTS (SELECT 1 FROM socios s WHERE s.cnpj_basico = e.cnpj_basico)
GROUP BY 1 HAVING gold_rows >= 2
"""
