from collections import defaultdict, deque

import pytest

from cadastral.operators import people, reach
from cadastral.operators.refine import silver_partners
from tests.conftest import read


def _edges_df(spark, pairs):
    return spark.createDataFrame([(a, b, 1) for a, b in pairs], "owner_cnpj string, owned_cnpj string, partner_rows long")


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        if a != b:
            parent[find(a)] = find(b)
    groups = defaultdict(set)
    for x in list(parent):
        groups[find(x)].add(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def _ultimate(pairs):
    e = {(a, b) for a, b in pairs if a != b}
    out = defaultdict(set)
    for a, b in e:
        out[a].add(b)
    owned = {b for _, b in e}
    roots = {a for a, _ in e} - owned
    res = {}
    for r in roots:
        seen = {r: 0}
        q = deque([r])
        while q:
            x = q.popleft()
            for y in out[x]:
                if y not in seen:
                    seen[y] = seen[x] + 1
                    q.append(y)
        res.update({(n, r): d for n, d in seen.items() if d >= 1})
    return res


def _cycles(pairs):
    out = defaultdict(set)
    nodes = set()
    for a, b in set(pairs):
        out[a].add(b)
        nodes |= {a, b}

    def reach(s):
        seen, stack = {s}, [s]
        while stack:
            for y in out[stack.pop()]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        return seen
    r = {n: reach(n) for n in nodes}
    res = {}
    for n in nodes:
        scc = {m for m in r[n] if n in r[m]}
        if len(scc) > 1 or n in out[n]:
            res[n] = min(scc)
    return res


# Invented ownership edges: a chain, a diamond, a cycle fed by a root, a self loop, two components.
SMALL = [("A", "B"), ("B", "C"), ("C", "D"), ("A", "E"), ("E", "D"), ("R", "X"), ("X", "Y"), ("Y", "Z"),
         ("Z", "X"), ("S", "S"), ("P", "Q"), ("Q", "P"), ("M", "N"), ("N", "O"), ("O", "M"), ("K", "M")]


@pytest.mark.parametrize("block,snapshot", [(2, "sf0.01"), (512, "sf0.01"), (3, "odd")])
def test_interlocks_brute_force(spark, data_root, block, snapshot):
    import os
    partners = silver_partners(read(spark, os.path.join(data_root, snapshot), "socios"))
    rows = [r.asDict() for r in partners.collect()]
    import re
    from tests.test_functions import _reference_lenient
    by_person = defaultdict(set)
    for r in rows:
        if _reference_lenient(r["tipo_socio"]) == 2 and r["documento_socio"] and r["nome_socio"] and r["cnpj"]:
            name = re.sub(r"^\s+|\s+$", "", r["nome_socio"]).upper()
            by_person[(r["documento_socio"], name)].add(r["cnpj"])
    want = defaultdict(int)
    for comps in by_person.values():
        cs = sorted(comps)
        for i in range(len(cs)):
            for j in range(i + 1, len(cs)):
                want[(cs[i], cs[j])] += 1
    got = {(r.cnpj_a, r.cnpj_b): r.shared_people for r in people.company_interlocks(partners, block).collect()}
    assert got == dict(want)
    portfolio = {(r.documento, r.nome): (r.companies, r.partner_rows)
                 for r in people.partner_portfolio(partners).collect()}
    assert {k: v[0] for k, v in portfolio.items()} == {k: len(v) for k, v in by_person.items() if len(v) >= 2}


def test_interlocks_take_more_tasks_for_more_pairs(spark):
    """Made-up people with 20 companies each: a task's share of the pairs stays the same."""
    def tasks(count):
        rows = [(f"{person}-{i}", "2", f"name {person}", str(person)) for person in range(count) for i in range(20)]
        partners = spark.createDataFrame(rows, "cnpj string, tipo_socio string, nome_socio string, documento_socio string")
        found = people.company_interlocks(partners, task_pairs=100)
        assert found.count() == count * 190
        return found.rdd.getNumPartitions()
    assert tasks(20) >= 38 and tasks(40) >= 76


def test_nearest_sources(spark):
    """Two sources reach d equally fast; a cycle, a loop and a repeated edge change nothing."""
    edges = spark.createDataFrame([("b", "c"), ("a", "e"), ("c", "d"), ("e", "d"), ("d", "b"), ("d", "d"), ("d", "f"),
                                   ("d", "f"), ("x", "y"), (None, "z")], "src string, dst string")
    sources = spark.createDataFrame([("b",), ("a",), ("a",), (None,)], "node string")
    assert {tuple(r) for r in reach.nearest_sources(edges, sources).collect()} == {
        ("a", 0, "a"), ("b", 0, "b"), ("c", 1, "b"), ("e", 1, "a"), ("d", 2, "a"), ("f", 3, "a")}
    assert reach.nearest_sources(edges, sources.limit(0)).count() == 0


def test_target_exposure(spark):
    gold = spark.createDataFrame([("t", True), ("u", True), ("a", False)], "cnpj string, doc_alvo boolean")
    people_rows = spark.createDataFrame([("1", "P", "t"), ("1", "P", "a"), ("2", "P", "a"), ("2", "P", "b"),
                                         ("3", "Q", "far")], "documento string, nome string, cnpj string")
    assert {tuple(r) for r in reach.target_exposure(gold, people_rows).collect()} == {
        ("t", 0, "t"), ("u", 0, "u"), ("a", 1, "t"), ("b", 2, "t")}


def test_foreign_control(spark):
    socios = spark.createDataFrame([("a", "3"), ("a", "1"), ("b", " 3"), ("c", "2"), (None, "3")],
                                   "cnpj_basico string, identificador_de_socio string")
    found = {tuple(r) for r in reach.foreign_control(socios, _edges_df(spark, [("a", "c"), ("c", "a"), ("c", "d")])).collect()}
    assert {("a", 0, "a"), ("c", 1, "a"), ("d", 2, "a")} <= found and None not in {row[0] for row in found}
