"""People who sit in several companies, and the company pairs they link.

A person is the pair (masked tax number, trimmed upper-cased name) of a
natural-person partner (type 2).  The masked number alone is not unique and
the name alone is not either; together they identify a person well enough
for interlock analysis.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastral.functions.sql import lenient_int_sql
from cadastral.operators.sketches import persons
from cadastral.session import scratch_path

# Companies per block when a person's company list is split for pairing; a
# join key then produces at most BLOCK * BLOCK pairs.
PAIR_BLOCK = 512
TASK_PAIRS = 1 << 18


def partner_portfolio(partners: DataFrame, min_companies: int = 2) -> DataFrame:
    """Persons in ``min_companies`` or more distinct companies:
    ``documento, nome, companies, partner_rows``."""
    per_company = persons(partners).groupBy("documento", "nome", "cnpj").agg(F.count(F.lit(1)).alias("_n"))
    return (per_company.groupBy("documento", "nome")
            .agg(F.count(F.lit(1)).alias("companies"), F.sum("_n").cast("bigint").alias("partner_rows"))
            .where(F.col("companies") >= min_companies))


def company_interlocks(partners: DataFrame, block: int = PAIR_BLOCK, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Unordered pairs of companies sharing at least one person:
    ``cnpj_a < cnpj_b`` and ``shared_people``.

    The pairs of one person are its output and cannot be avoided, but they
    need not be produced by one task: a person's companies are split into
    ``ceil(k / block)`` hash blocks and every pair of blocks becomes its own
    join key, so a person in tens of thousands of companies spreads its
    pairs over many tasks.  Each (person, pair) is produced exactly once:
    pairs inside a block keep ``a < b``; pairs across blocks are ordered
    afterwards.  The people in several companies are stored first, since the
    number of their pairs sets the number of tasks: each handles some
    ``task_pairs`` pairs, however many there are."""
    spark = partners.sparkSession
    links = persons(partners).select("documento", "nome", "cnpj").distinct()
    degree = links.groupBy("documento", "nome").agg(F.count(F.lit(1)).alias("k")).where("k >= 2")
    path = scratch_path(spark, "people-in-several")
    links.join(degree, ["documento", "nome"]).write.parquet(path)
    blocked = (spark.read.parquet(path)
               .withColumn("nb", F.ceil(F.col("k") / F.lit(block)).cast("int"))
               .withColumn("blk", F.pmod(F.xxhash64("cnpj"), F.col("nb")).cast("int")))
    # a link meets the k - 1 others of its person, and is copied once for each block
    work = blocked.agg(F.sum((F.col("k") - 1) / 2 + F.col("nb"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, ceil(work / task_pairs))
    keys = ["documento", "nome", "lo", "hi"]
    left = blocked.select("documento", "nome", F.col("cnpj").alias("a"), F.col("blk").alias("lo"),
                          F.explode(F.sequence(F.col("blk"), F.col("nb") - 1)).alias("hi"))
    right = blocked.select("documento", "nome", F.col("cnpj").alias("b"), F.col("blk").alias("hi"),
                           F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("lo"))
    pairs = (left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys)
             .where((F.col("lo") < F.col("hi")) | (F.col("a") < F.col("b")))
             .select(F.least("a", "b").alias("cnpj_a"), F.greatest("a", "b").alias("cnpj_b")))
    # most pairs share one person, so they are counted only where they meet
    return (pairs.repartition(tasks, "cnpj_a", "cnpj_b").groupBy("cnpj_a", "cnpj_b")
            .agg(F.count(F.lit(1)).alias("shared_people")))


# Persons of natural-person partner rows, and the two queries over them, in SQL.
_PERSONS_SQL = f"""
SELECT cnpj_basico AS cnpj, cnpj_cpf_do_socio AS documento,
       upper(regexp_replace(nome_do_socio_ou_razao_social, '^\\s+|\\s+$', '', 'g')) AS nome
FROM socios
WHERE coalesce({lenient_int_sql('identificador_de_socio')} = 2, false)
  AND cnpj_cpf_do_socio IS NOT NULL AND nome_do_socio_ou_razao_social IS NOT NULL AND cnpj_basico IS NOT NULL
"""

PARTNER_PORTFOLIO_SQL = f"""
SELECT documento, nome, count(DISTINCT cnpj) AS companies, count(*) AS partner_rows
FROM ({_PERSONS_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT cnpj) >= 2
"""

COMPANY_INTERLOCKS_SQL = f"""
WITH links AS (SELECT DISTINCT documento, nome, cnpj FROM ({_PERSONS_SQL}))
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, count(*) AS shared_people
FROM links a JOIN links b ON a.documento = b.documento AND a.nome = b.nome AND a.cnpj < b.cnpj
GROUP BY 1, 2
"""
