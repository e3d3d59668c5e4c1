from collections import Counter

import duckdb

from cadastral.operators import indicators
from cadastral.operators.indicators import GOLD_INDICATORS_SQL, gold_from_raw
from cadastral.operators.refine import silver_companies, silver_partners
from cadastral.schemas import COMPANIES, PARTNERS
from tests.conftest import read

# Invented registry rows, one edge case per key: (key, company sizes, partner types).
CASES = [
    ("00000001", ["03"], ["2", "2"]),
    ("00000002", ["03"], ["2"]),
    ("00000003", ["05"], ["1", "3"]),
    ("00000004", ["03"], ["3", "3", "2"]),
    ("00000005", ["03"], []),
    ("00000006", [], ["3"]),
    ("00000007", [None], ["2", "2"]),
    ("00000008", ["3"], ["2", "2"]),
    ("00000009", ["01"], ["03"]),
    ("00000010", ["03"], [None, "x"]),
    ("00000011", ["03", "03"], ["2"]),
    ("00000012", ["03", "05"], ["2", "2"]),
    (None, ["03"], ["3"]),
    (" 00000001", ["03"], ["3"]),
]
EXPECTED = Counter([
    ("00000001", 2, False, True), ("00000002", 1, False, False), ("00000003", 2, True, False),
    ("00000004", 3, True, True), ("00000007", 2, False, False), ("00000008", 2, False, False),
    ("00000009", 1, True, False), ("00000010", 2, False, True), ("00000011", 2, False, True),
    ("00000012", 2, False, True), ("00000012", 2, False, False), (" 00000001", 1, True, False),
])


def _raw(spark):
    comps, parts = [], []
    for key, sizes, types in CASES:
        comps += [(key, "EMPRESA TESTE", "2062", "49", "1000,00", s, None) for s in sizes]
        parts += [(key, t, "SOCIO TESTE", "***000001**", "49", "20200131", None, "***000000**",
                   None, "00", "4") for t in types]
    return (spark.createDataFrame(comps, COMPANIES.schema), spark.createDataFrame(parts, PARTNERS.schema))


def test_pre_aggregated_plan_equals_join_then_group(spark, sf001, odd):
    for folder in (sf001, odd):
        e, s = read(spark, folder, "empresas"), read(spark, folder, "socios")
        c, p = silver_companies(e), silver_partners(s)
        joined = indicators.company_partner_join(c, p)
        from pyspark.sql import functions as F
        from cadastral.functions import numeric_code_equals, target_flag
        direct = (joined.groupBy("cnpj", "cod_porte")
                  .agg(F.count(F.lit(1)).cast("int").alias("qtde_socios"),
                       (F.count_if(numeric_code_equals("tipo_socio")) > 0).alias("flag_socio_estrangeiro"))
                  .select("cnpj", "qtde_socios", "flag_socio_estrangeiro",
                          target_flag("cod_porte", "qtde_socios").alias("doc_alvo")))
        got = Counter(tuple(r) for r in indicators.gold_indicators(c, p).collect())
        assert got == Counter(tuple(r) for r in direct.collect())


def test_gold_matches_sql(spark, sf001):
    con = duckdb.connect()
    for t in ("empresas", "socios"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    want = Counter(con.execute(GOLD_INDICATORS_SQL).fetchall())
    got = Counter(tuple(r) for r in gold_from_raw(read(spark, sf001, "empresas"), read(spark, sf001, "socios")).collect())
    assert got == want


def test_gold_plan_has_no_python_and_pruned_scans(spark, sf001):
    gold = gold_from_raw(read(spark, sf001, "empresas"), read(spark, sf001, "socios"))
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "razao_social_nome_empresarial" not in plan.split("ReadSchema")[1] if "ReadSchema" in plan else True
    assert "partial_count" in plan


def test_hot_key_is_split_over_tasks(spark):
    companies = spark.range(40).selectExpr("CAST(id % 20 AS string) cnpj", "'x' razao_social", "1 natureza_juridica",
                                           "1 qualificacao_responsavel", "1D capital_social", "'03' cod_porte")
    partners = spark.range(60_000).selectExpr(
        "CAST(IF(id % 3 = 0, 7, id % 20) AS string) cnpj", "'2' tipo_socio", "repeat(sha2(CAST(id AS string), 256), 2) "
        "nome_socio", "'d' documento_socio", "'1' codigo_qualificacao_socio")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = indicators.company_partner_join(companies, partners.repartition(8))
        assert len(joined.collect()) == 2 * 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
