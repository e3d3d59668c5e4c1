from collections import defaultdict

import numpy as np
import pytest

from cadastral.operators.beneficiaries import beneficial_owners
from cadastral.schemas import PARTNERS
from tests.conftest import read


def exact_shares(people, owners, least):
    """Every person's part of every company, by solving the equations as a dense system."""
    holders = defaultdict(int)
    for cnpj, *_ in people | owners:
        holders[cnpj] += 1
    behind = {cnpj for cnpj, *_ in people}
    while more := {cnpj for cnpj, owner in owners if owner in behind} - behind:
        behind |= more
    place = {cnpj: i for i, cnpj in enumerate(sorted(behind))}
    persons = {person: i for i, person in enumerate({person for _, *person in map(tuple, people) for person in [tuple(person)]})}
    system, direct = np.eye(len(place)), np.zeros((len(place), len(persons)))
    for cnpj, owner in owners:
        if cnpj in place and owner in place:
            system[place[cnpj], place[owner]] -= 1 / holders[cnpj]
    for cnpj, *person in people:
        direct[place[cnpj], persons[tuple(person)]] = 1 / holders[cnpj]
    shares = np.linalg.solve(system, direct)
    return {(cnpj, *person): (shares[i, j], direct[i, j] > 0) for cnpj, i in place.items() for person, j in persons.items()
            if shares[i, j] >= least - 1e-6}


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented companies: a chain, circles with and without people, a company that holds itself, and shared parts."""
    held = {"A": "Bp", "B": "Cq", "C": "pqr", "D": "E", "E": "D", "F": "Dp", "G": "Gp", "H": "Ip", "I": "H", "J": "Kpqrs", "K": "p",
            "L": "XY", "M": "ABCGHJ", "N": "M", "O": "Np"}
    rows = []
    for company, holders in held.items():
        for holder in holders:
            owner = holder.isupper()
            row = dict.fromkeys(PARTNERS.columns) | {
                "cnpj_basico": company * 8, "identificador_de_socio": "1" if owner else "2" if holder < "r" else "03",
                "cnpj_cpf_do_socio": f"{ord(holder):08d}000100" if owner else None if holder == "r" else holder,
                "nome_do_socio_ou_razao_social": f" {holder}x "}
            rows.append(tuple(row[name] for name in PARTNERS.columns))
    rows = [(f"{ord(row[0][0]):08d}", *row[1:]) for row in rows]
    return spark.createDataFrame(rows + rows[:5], ", ".join(f"{name} string" for name in PARTNERS.columns))


def test_no_partners(made_up):
    assert beneficial_owners(made_up.limit(0)).count() == 0
