"""Gold layer: per company key and size code, the partner indicators.

The indicator of a group ``(cnpj, cod_porte)`` is defined over the inner
equi-join of refined company rows with refined partner rows on ``cnpj``:

* ``qtde_socios`` - number of joined pairs (not a distinct count);
* ``flag_socio_estrangeiro`` - some joined partner type reads as 3;
* ``doc_alvo`` - size is exactly ``'03'`` and more than one pair.

Nothing is deduplicated, so a company row listed twice doubles its count and
a key listed with two sizes yields two rows.

Plan.  The join is never materialised.  Since every company row of a key
pairs with every partner row of that key, the pairs of a group number
``c * p``, where ``c`` counts the company rows of the group and ``p`` the
partner rows of the key, and the group has a foreign pair exactly when the
key has a foreign partner.  Both sides are therefore aggregated first, with
Spark's partial (map-side) aggregation, and only one row per key and side
is shuffled into the join.  A key that holds a large share of all partner
rows (one large cooperative can hold a tenth of them) collapses to one row
per map task before any exchange, so the join and the final aggregation
carry no skew, and neither side is broadcast unless Spark's own size
statistics prove it small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastral.functions import numeric_code_equals, target_flag
from cadastral.functions.sql import foreign_sql
from cadastral.operators.refine import SILVER_COMPANIES_SQL, SILVER_PARTNERS_SQL
from cadastral.operators.refine import silver_companies, silver_partners

FOREIGN_TYPE = 3
TARGET_SIZE = "03"
TARGET_MIN_PARTNERS = 1


def company_partner_join(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Every pair of a refined company row and a refined partner row with the
    same non-null ``cnpj`` (exact string equality).  Repeats multiply.

    A key that holds a large share of the rows on either side, copies
    included, is split over several tasks by adaptive execution, which reads
    the sizes of the shuffled partitions."""
    c = companies.select("cnpj", "razao_social", "natureza_juridica",
                         "qualificacao_responsavel", "capital_social", "cod_porte")
    p = partners.select("cnpj", "tipo_socio", "nome_socio", "documento_socio",
                        "codigo_qualificacao_socio")
    return c.join(p, "cnpj", "inner")


def partner_stats_by_key(partners: DataFrame, foreign_type: int = FOREIGN_TYPE) -> DataFrame:
    """One row per non-null partner key: ``partners`` (rows) and ``foreign``
    (rows whose type reads as ``foreign_type``)."""
    return (
        partners.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj")
        .agg(F.count(F.lit(1)).alias("partners"),
             F.count_if(numeric_code_equals("tipo_socio", foreign_type)).alias("foreign"))
    )


def company_rows_by_group(companies: DataFrame) -> DataFrame:
    """One row per non-null company key and size code: ``company_rows``."""
    return (
        companies.where(F.col("cnpj").isNotNull())
        .groupBy("cnpj", "cod_porte")
        .agg(F.count(F.lit(1)).alias("company_rows"))
    )


def indicator_groups(companies: DataFrame, partners: DataFrame,
                     foreign_type: int = FOREIGN_TYPE) -> DataFrame:
    """``cnpj, cod_porte, qtde_socios bigint, flag_socio_estrangeiro`` per
    group of the company-partner join, computed from per-key aggregates."""
    groups = company_rows_by_group(companies)
    stats = partner_stats_by_key(partners, foreign_type)
    return groups.join(stats, "cnpj", "inner").select(
        "cnpj",
        "cod_porte",
        (F.col("company_rows") * F.col("partners")).alias("qtde_socios"),
        (F.col("foreign") > 0).alias("flag_socio_estrangeiro"),
    )


def partner_count(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Pairs of the company-partner join per ``(cnpj, cod_porte)``."""
    return indicator_groups(companies, partners).select("cnpj", "cod_porte", "qtde_socios")


def foreign_partner_flag(companies: DataFrame, partners: DataFrame,
                         foreign_type: int = FOREIGN_TYPE) -> DataFrame:
    """Per ``(cnpj, cod_porte)``: whether any joined partner is foreign."""
    return indicator_groups(companies, partners, foreign_type).select(
        "cnpj", "cod_porte", "flag_socio_estrangeiro")


def gold_from_groups(groups: DataFrame, size_code: str = TARGET_SIZE,
                     min_partners: int = TARGET_MIN_PARTNERS) -> DataFrame:
    """Final gold projection: add ``doc_alvo``, narrow the count, drop the size."""
    return groups.select(
        "cnpj",
        F.col("qtde_socios").cast("int").alias("qtde_socios"),
        F.col("flag_socio_estrangeiro").cast("boolean").alias("flag_socio_estrangeiro"),
        target_flag("cod_porte", "qtde_socios", size_code, min_partners).alias("doc_alvo"),
    )


def gold_indicators(companies: DataFrame, partners: DataFrame,
                    foreign_type: int = FOREIGN_TYPE, size_code: str = TARGET_SIZE,
                    min_partners: int = TARGET_MIN_PARTNERS) -> DataFrame:
    """Refined companies and partners -> gold rows
    ``cnpj, qtde_socios int, flag_socio_estrangeiro, doc_alvo``."""
    return gold_from_groups(indicator_groups(companies, partners, foreign_type),
                            size_code, min_partners)


def gold_from_raw(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Gold rows straight from the raw tables (refinement applied on the fly)."""
    return gold_indicators(silver_companies(empresas), silver_partners(socios))


# Indicator rows stated the straightforward way, join then group, over the raw tables.
GOLD_INDICATORS_SQL = f"""
SELECT e.cnpj_basico AS cnpj,
       CAST(count(*) AS INTEGER) AS qtde_socios,
       count(*) FILTER (WHERE {foreign_sql('s.identificador_de_socio')}) > 0 AS flag_socio_estrangeiro,
       coalesce(e.porte_da_empresa = '03' AND count(*) > 1, false) AS doc_alvo
FROM empresas e JOIN socios s ON e.cnpj_basico = s.cnpj_basico
GROUP BY e.cnpj_basico, e.porte_da_empresa
"""


def indicator_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Companies whose gold rows differ between two versions of the table.

    ``cnpj, change`` (added, removed or changed) and, for either version, the
    partners summed over the key's rows and whether any row is flagged foreign
    or a target; null where the version lacks the key.  Order does not matter,
    repeats count.  Equal rows are counted together first, so neither version is joined."""
    versions = ("old", "new")
    both = reduce(DataFrame.unionAll, [
        df.select("cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo",
                  *[F.lit(int(name == version)).alias(name) for name in versions])
        for version, df in zip(versions, (old, new))])
    rows = both.groupBy("cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo").agg(
        *[F.sum(name).alias(name) for name in versions])

    def there(version: str, value) -> Column:
        return F.when(F.col(version) > 0, value)

    keys = rows.groupBy("cnpj").agg(
        F.max(F.col("old") != F.col("new")).alias("differs"),
        *[F.sum(there(v, F.col("qtde_socios") * F.col(v))).cast("bigint").alias(f"socios_{v}") for v in versions],
        *[F.max(there(v, F.col("flag_socio_estrangeiro"))).alias(f"estrangeiro_{v}") for v in versions],
        *[F.max(there(v, F.col("doc_alvo"))).alias(f"alvo_{v}") for v in versions])
    change = (F.when(F.col("socios_old").isNull(), "added").when(F.col("socios_new").isNull(), "removed")
              .otherwise("changed"))
    return keys.where("differs").withColumn("change", change).select(
        "cnpj", "change", "socios_old", "socios_new", "estrangeiro_old", "estrangeiro_new", "alvo_old", "alvo_new")


# ---- views over gold -------------------------------------------------------

def view_with_partners(gold: DataFrame) -> DataFrame:
    """Indicator rows with at least one partner (all of them, by construction)."""
    return gold.where(F.col("qtde_socios") > 0)


def view_foreign_partner(gold: DataFrame) -> DataFrame:
    """Indicator rows of companies with a foreign partner."""
    return gold.where(F.col("flag_socio_estrangeiro"))


def view_target(gold: DataFrame) -> DataFrame:
    """Indicator rows of target companies."""
    return gold.where(F.col("doc_alvo"))


def view_target_foreign(gold: DataFrame) -> DataFrame:
    """Indicator rows of target companies that also have a foreign partner."""
    return gold.where(F.col("doc_alvo") & F.col("flag_socio_estrangeiro"))


# The views in SQL over the indicator rows.
VIEW_WITH_PARTNERS_SQL = f"SELECT * FROM ({GOLD_INDICATORS_SQL}) WHERE qtde_socios > 0"
VIEW_FOREIGN_PARTNER_SQL = f"SELECT * FROM ({GOLD_INDICATORS_SQL}) WHERE flag_socio_estrangeiro"
VIEW_TARGET_SQL = f"SELECT * FROM ({GOLD_INDICATORS_SQL}) WHERE doc_alvo"
VIEW_TARGET_FOREIGN_SQL = f"SELECT * FROM ({GOLD_INDICATORS_SQL}) WHERE doc_alvo AND flag_socio_estrangeiro"


# Pair-level and group-level statements over the raw tables.
COMPANY_PARTNER_JOIN_SQL = f"""
SELECT c.cnpj, c.razao_social, c.natureza_juridica, c.qualificacao_responsavel, c.capital_social, c.cod_porte,
       p.tipo_socio, p.nome_socio, p.documento_socio, p.codigo_qualificacao_socio
FROM ({SILVER_COMPANIES_SQL}) c JOIN ({SILVER_PARTNERS_SQL}) p ON c.cnpj = p.cnpj
"""

PARTNER_COUNT_SQL = """
SELECT e.cnpj_basico AS cnpj, e.porte_da_empresa AS cod_porte, count(*) AS qtde_socios
FROM empresas e JOIN socios s ON e.cnpj_basico = s.cnpj_basico
GROUP BY 1, 2
"""

FOREIGN_PARTNER_FLAG_SQL = f"""
SELECT e.cnpj_basico AS cnpj, e.porte_da_empresa AS cod_porte,
       count(*) FILTER (WHERE {foreign_sql('s.identificador_de_socio')}) > 0 AS flag_socio_estrangeiro
FROM empresas e JOIN socios s ON e.cnpj_basico = s.cnpj_basico
GROUP BY 1, 2
"""
