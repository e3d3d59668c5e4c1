from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cadastral.operators.cliques import close_knit_groups
from cadastral.operators.influence import owner_influence
from cadastral.operators.people import company_interlocks
from cadastral.operators.refine import silver_partners
from tests.conftest import read

EDGES = "owner_cnpj string, owned_cnpj string"


def exact_influence(edges, damping):
    """Solve the equations as a dense system."""
    edges = {edge for edge in edges if edge[0] != edge[1]}
    nodes = sorted({node for edge in edges for node in edge})
    place, owners = {node: i for i, node in enumerate(nodes)}, Counter(owned for _, owned in edges)
    system = np.eye(len(nodes))
    for owner, owned in edges:
        system[place[owner], place[owned]] -= damping / owners[owned]
    return dict(zip(nodes, np.linalg.solve(system, np.ones(len(nodes)))))


def test_no_owners(spark):
    assert owner_influence(spark.createDataFrame([("a", "a")], EDGES)).count() == 0


def knit_groups(links):
    """Triangles by trying all neighbours, joined over common links."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    group, found = {}, set()
    for a, b in links:
        found |= {tuple(sorted((a, b, c))) for c in near[a] & near[b]}
    for corners in found:
        sides = list(combinations(corners, 2))
        merged = set(sides).union(*[group.get(side, ()) for side in sides])
        for side in merged:
            group[side] = merged
    rows = set()
    for members in {id(m): m for m in group.values()}.values():
        inside = Counter(node for corners in found if corners[:2] in members for node in corners)
        rows |= {(*min(members), node, len(inside), count) for node, count in inside.items()}
    return rows


def test_close_knit_groups(spark, odd):
    made_up = [("a", "b", 2), ("a", "c", 2), ("b", "c", 5), ("c", "d", 2), ("c", "e", 2), ("d", "e", 2), ("b", "f", 2), ("c", "f", 2),
               ("f", "g", 2), ("a", "g", 1), ("hub", "z", 2)] + [("a", f"n{i}", 2) for i in range(50)]
    pairs = [spark.createDataFrame([(*sorted(row[:2]), row[2]) for row in made_up], "cnpj_a string, cnpj_b string, shared_people long"),
             company_interlocks(silver_partners(read(spark, odd, "socios")))]
    for interlocks, least in zip(pairs, (2, 2)):
        want = knit_groups([(r.cnpj_a, r.cnpj_b) for r in interlocks.collect() if r.shared_people >= least])
        got = close_knit_groups(interlocks, least).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want) > 5


def test_people_with_one_company_do_not_enter_the_search_for_targets(spark, monkeypatch):
    from cadastral.operators import reach
    people = spark.createDataFrame([("1", "d", "A"), ("2", "d", "A"), ("2", "d", "A"), ("2", "e", "B"), ("3", "e", "C")],
                                   "cnpj string, documento string, nome string")
    gold = spark.createDataFrame([("1", True), ("3", True), ("2", False)], "cnpj string, doc_alvo boolean")
    searched, search = [], reach.nearest_sources
    monkeypatch.setattr(reach, "nearest_sources", lambda edges, sources: searched.append(edges) or search(edges, sources))
    assert sorted(map(tuple, reach.target_exposure(gold, people).collect())) == [("1", 0, "1"), ("2", 1, "1"), ("3", 0, "3")]
    assert searched[0].distinct().count() == 4
