"""Entity declarations: raw (bronze) columns, routing tokens, refined names.

The raw column names are the data contract of the registry's extracts; they
are bound to the fields of a line by position.  Every raw column is a
nullable string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Entity:
    """One extract type of the registry."""

    table: str            # raw table name
    refined_table: str    # refined (silver) table name
    route_token: str      # upper-cased file names containing it belong here
    member_token: str     # upper-cased archive member names containing it are extracted
    columns: tuple[str, ...]

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c}` STRING" for c in self.columns)


# Company extract fields, in file order.
COMPANIES = Entity(
    table="empresas",
    refined_table="Empresas",
    route_token="EMPRE",
    member_token="EMPRECSV",
    columns=(
        "cnpj_basico",
        "razao_social_nome_empresarial",
        "natureza_juridica",
        "qualificacao_do_responsavel",
        "capital_social_da_empresa",
        "porte_da_empresa",
        "ente_federativo_responsavel",
    ),
)

# Partner extract fields, in file order.
PARTNERS = Entity(
    table="socios",
    refined_table="Socios",
    route_token="SOCIO",
    member_token="SOCIOCSV",
    columns=(
        "cnpj_basico",
        "identificador_de_socio",
        "nome_do_socio_ou_razao_social",
        "cnpj_cpf_do_socio",
        "qualificacao_do_socio",
        "data_de_entrada_sociedade",
        "pais",
        "representante_legal",
        "nome_do_representante",
        "qualificacao_representante_legal",
        "faixa_etaria",
    ),
)

# Routing order matters: a name carrying both tokens goes to the first entity.
ROUTING_ORDER: tuple[Entity, ...] = (PARTNERS, COMPANIES)
ENTITIES: dict[str, Entity] = {COMPANIES.table: COMPANIES, PARTNERS.table: PARTNERS}

# Case-sensitive suffixes that the landing-folder discovery accepts.
DISCOVERY_SUFFIXES: tuple[str, ...] = (".CSV", ".SOCIOCSV", ".EMPRECSV")

# Refined column names and types.
SILVER_COMPANY_COLUMNS = (
    "cnpj", "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "capital_social", "cod_porte",
)
SILVER_PARTNER_COLUMNS = (
    "cnpj", "tipo_socio", "nome_socio", "documento_socio", "codigo_qualificacao_socio",
)
GOLD_COLUMNS = ("cnpj", "qtde_socios", "flag_socio_estrangeiro", "doc_alvo")
GOLD_TABLE = "final_result"

# Schema of a folder of files, as ``binaryFile`` gives it (renamed to snake case).
FILES_DDL = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"
