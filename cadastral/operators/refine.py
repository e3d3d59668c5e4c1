"""Silver layer: rename, type and keep every raw row.

Both refinements are single projections; Catalyst prunes the unused raw
columns at the scan and fuses the casts into one code-generated stage.  No
row is dropped, merged or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.functions import decimal_comma, lenient_int
from cadastral.functions.sql import decimal_comma_sql, lenient_int_sql


def silver_companies(empresas: DataFrame) -> DataFrame:
    """Raw companies -> ``cnpj, razao_social, natureza_juridica int,
    qualificacao_responsavel int, capital_social double, cod_porte``.

    Text columns are kept unchanged (no trimming or case change); the two
    codes are read with :func:`lenient_int` and the capital with
    :func:`decimal_comma`.  The responsible government body is dropped.
    """
    return empresas.select(
        F.col("cnpj_basico").alias("cnpj"),
        F.col("razao_social_nome_empresarial").alias("razao_social"),
        lenient_int("natureza_juridica").alias("natureza_juridica"),
        lenient_int("qualificacao_do_responsavel").alias("qualificacao_responsavel"),
        decimal_comma("capital_social_da_empresa").alias("capital_social"),
        F.col("porte_da_empresa").alias("cod_porte"),
    )


def silver_partners(socios: DataFrame) -> DataFrame:
    """Raw partners -> the first five columns under business names, as text."""
    return socios.select(
        F.col("cnpj_basico").alias("cnpj"),
        F.col("identificador_de_socio").alias("tipo_socio"),
        F.col("nome_do_socio_ou_razao_social").alias("nome_socio"),
        F.col("cnpj_cpf_do_socio").alias("documento_socio"),
        F.col("qualificacao_do_socio").alias("codigo_qualificacao_socio"),
    )


# The refinements in SQL over the raw tables, as an independent statement of them.
SILVER_COMPANIES_SQL = f"""
SELECT cnpj_basico AS cnpj,
       razao_social_nome_empresarial AS razao_social,
       {lenient_int_sql('natureza_juridica')} AS natureza_juridica,
       {lenient_int_sql('qualificacao_do_responsavel')} AS qualificacao_responsavel,
       {decimal_comma_sql('capital_social_da_empresa')} AS capital_social,
       porte_da_empresa AS cod_porte
FROM empresas
"""

SILVER_PARTNERS_SQL = """
SELECT cnpj_basico AS cnpj,
       identificador_de_socio AS tipo_socio,
       nome_do_socio_ou_razao_social AS nome_socio,
       cnpj_cpf_do_socio AS documento_socio,
       qualificacao_do_socio AS codigo_qualificacao_socio
FROM socios
"""
