from cadastral.operators.cleansing import clean_rows, registry_cleanse
from cadastral.operators.indicators import indicator_changes
from cadastral.schemas import COMPANIES, PARTNERS

GOLD = "cnpj string, qtde_socios int, flag_socio_estrangeiro boolean, doc_alvo boolean"


def _rows(spark, entity, *rows):
    return spark.createDataFrame([(*row, *[None] * (entity.width - len(row))) for row in rows],
                                 ", ".join(f"{name} string" for name in entity.columns))


def test_keys_are_repaired_and_repeats_merged(spark, scratch):
    companies = _rows(spark, COMPANIES, (" 12 ", "acme  é "), ("00000012", "ACME  É"), ("00000012", "other"),
                      ("123456789", "x"), (None, "x"), ("\t5", "x"))
    partners = _rows(spark, PARTNERS, ("7", "1", " "), ("7", "1", None), ("", "1"))
    report = {tuple(r) for r in registry_cleanse(companies, partners, scratch).collect()}
    assert report == {("00000012", 3, 0, 2, 0), ("00000007", 0, 2, 0, 1), (None, 3, 1, 0, 0)}
    clean = clean_rows(companies, COMPANIES)
    assert sorted(clean.collect()) == sorted(clean_rows(clean, COMPANIES).collect()) and clean.columns == companies.columns


def test_indicator_changes(spark):
    old = spark.createDataFrame([("a", 1, False, False), ("b", 2, True, True), ("b", 2, True, True), ("gone", 1, True, False)], GOLD)
    new = spark.createDataFrame([("a", 1, False, False), ("b", 2, True, True), ("new", 4, False, True)], GOLD)
    assert {tuple(r) for r in indicator_changes(old, new).collect()} == {
        ("b", "changed", 4, 2, True, True, True, True), ("gone", "removed", 1, None, True, None, False, None),
        ("new", "added", None, 4, None, False, None, True)}
    assert indicator_changes(old, old).count() == 0
