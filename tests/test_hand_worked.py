"""Reports and views over a registry small enough to work out by hand."""

import pytest

from cadastral.plans import snapshot
from cadastral.schemas import COMPANIES, PARTNERS

COMPANY_ROWS = [("k1", "A", "2062", "49", "1000,50", "03"), ("k1", "A", "2062", "49", "1000,50", "03"), ("k2", "B", "2062", "5", "0,00", "01"),
                ("k3", "C", "2135", "x", "junk", "03"), ("k4", "D", None, None, None, None), ("k5", "E", "2135", "5", "7", "01"),
                ("k5", "E", "2135", "5", "7", "03")]
PARTNER_ROWS = [("k1", "2", "49", None), ("k2", "3", "22", "249"), ("k2", "2", "49", None), ("k3", "1", "22", None), ("k3", "03", "22", "249"),
                ("k9", "2", None, "105"), (None, "junk", "49", None)]

K1, K2, K3 = ("k1", 2, False, True), ("k2", 2, True, False), ("k3", 2, True, True)
EXPECTED = {
    "view_with_partners": {K1, K2, K3},
    "view_foreign_partner": {K2, K3},
    "view_target": {K1, K3},
    "view_target_foreign": {K3},
    "partner_count_distribution": {(2, 3)},
    "size_summary": {("03", 4, 2, 1, 2), ("01", 2, 1, 1, 0), (None, 1, 0, 0, 0)},
    "partner_type_counts": {(1, 1, 1), (2, 3, 3), (3, 2, 2), (None, 1, 0)},
    "partner_role_counts": {("49", 3), ("22", 3), (None, 1)},
    "companies_without_partners": {("k4", 1), ("k5", 2)},
    "orphan_partners": {("k9", 1), (None, 1)},
    "conflicting_company_sizes": {("k5", 2)},
    "duplicate_company_rows": {("k1", "A", "2062", "49", "1000,50", "03", None, 2)},
}


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("registry"))
    companies = [(*row, None) for row in COMPANY_ROWS]
    spark.createDataFrame(companies, COMPANIES.ddl).write.parquet(f"{folder}/empresas.parquet")
    partners = [(key, kind, "NAME", None, role, "20200101", country, None, None, None, None) for key, kind, role, country in PARTNER_ROWS]
    spark.createDataFrame(partners, PARTNERS.ddl).write.parquet(f"{folder}/socios.parquet")
    for name in ("landed_files", "archives"):
        spark.createDataFrame([("a", b"1")], "path string, content binary").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_rows(spark, registry, name):
    rows = [tuple(row) for row in getattr(snapshot, name)(spark, registry).collect()]
    assert set(rows) == EXPECTED[name] and len(rows) == len(EXPECTED[name])


def test_table_profile(spark, registry):
    rows = {row.table: (row.row_count, row.schema) for row in snapshot.table_profile(spark, registry).collect()}
    assert {name: count for name, (count, _) in rows.items()} == {"empresas": 7, "socios": 7, "landed_files": 1, "archives": 1}
    assert rows["archives"][1] == "path:string,content:binary"
    assert rows["empresas"][1].startswith("cnpj_basico:string,razao_social_nome_empresarial:string,")
