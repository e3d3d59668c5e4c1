import os
from itertools import groupby

import pytest

from cadastral.operators import documents
from cadastral.operators.refine import silver_companies, silver_partners
from tests.conftest import read

SIZE = 7


def order(fields):
    """Nulls first, NaN last."""
    return tuple((value is not None, value != value, "" if value is None else value) for value in fields)


@pytest.fixture(scope="module")
def tables(spark, odd):
    """The snapshot with one more company, made up for the test: it lists a partner 40 times and one without any data."""
    companies, partners = silver_companies(read(spark, odd, "empresas")), silver_partners(read(spark, odd, "socios"))
    more = [("x1", "2", "ANA", "1", "49")] * 40 + [("x1", None, None, None, None), ("x1", "2", "ANA", None, "49")]
    registered = [("x1", "X", 2062, None, float("nan"), "01"), ("x1", "X", 2062, None, 3.0, "01"), ("x1", "X", 2062, None, 3.0, "01")]
    return (companies.unionByName(spark.createDataFrame(registered, companies.schema)),
            partners.unionByName(spark.createDataFrame(more, partners.schema)))


@pytest.fixture(scope="module")
def stored(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    return path, documents.store_documents(documents.company_documents(*tables, page_size=SIZE), path, buckets=4).collect()


def test_documents_equal_brute_force(tables, stored):
    companies, partners = ([tuple(row) for row in df.collect()] for df in tables)
    names = tables[1].columns
    listed = {}
    for row in partners:
        listed.setdefault(row[0], []).append(tuple(row[names.index(name)] for name in documents.PARTNER))
    want = {}
    for cnpj, rows in groupby(sorted((row for row in companies if row[0] is not None), key=order), key=lambda row: row[0]):
        registrations = sorted({str(row[1:]): row[1:] for row in rows}.values(), key=order)
        own = sorted(listed.get(cnpj, []), key=order)
        for page in range(max(1, -(-len(own) // SIZE))):
            want[cnpj, page + 1] = (len(own), str(registrations), own[page * SIZE:(page + 1) * SIZE])
    got = {(row.cnpj, row.page): (row.total_partners, str([tuple(r) for r in row.registrations]), [tuple(p) for p in row.partners])
           for row in stored[1]}
    assert len(got) == len(stored[1]) and got == want
    assert got["x1", 2][2] == [("ANA", "1", "2", "49")] * 7


def test_lookup_reads_only_the_company_s_folder(spark, stored):
    path, rows = stored
    found = documents.find_document(spark, path, "00424200", buckets=4)
    pages = found.orderBy("page").collect()
    assert pages == sorted((row for row in rows if row.cnpj == "00424200"), key=lambda row: row.page) and len(pages) > 100
    assert len({os.path.dirname(file) for file in found.inputFiles()}) == 4  # before pruning
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(cnpj,00424200)" in plan
    assert documents.find_document(spark, path, "none", buckets=4).count() == 0
