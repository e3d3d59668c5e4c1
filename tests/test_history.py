from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from cadastral.operators import history
from tests.conftest import read

STATES = "cnpj string, snapshot date, state array<string>"


def state(cnpj, month, *values):
    return cnpj, date(2024, month, 1), list(values)


def test_a_late_snapshot_takes_its_place(spark, scratch):
    first = [state("a", 1, "10"), state("a", 3, "10"), state("a", 5, None, "22"), state("b", 1, "10"), state("c", 5, "49")]
    late = [state("a", 2, "49"), state("c", 2, "49")]
    before = history.add_snapshots(spark, scratch, spark.createDataFrame(first, STATES)).collect()
    assert {(r.cnpj, r.valid_from.month, r.valid_to and r.valid_to.month, tuple(r.state)) for r in before} == {
        ("a", 1, 5, ("10",)), ("a", 5, None, (None, "22")), ("b", 1, None, ("10",)), ("c", 5, None, ("49",))}
    for _ in range(2):  # adding it again changes nothing
        after = history.add_snapshots(spark, scratch, spark.createDataFrame(late, STATES))
        assert {(r.cnpj, r.valid_from.month, r.valid_to and r.valid_to.month, tuple(r.state)) for r in after.collect()} == {
            ("a", 1, 2, ("10",)), ("a", 2, 3, ("49",)), ("a", 3, 5, ("10",)), ("a", 5, None, (None, "22")),
            ("b", 1, None, ("10",)), ("c", 2, None, ("49",))}
    valid = history.valid_on(after, F.lit("2024-02-29").cast("date"))
    assert {(r.cnpj, tuple(r.state)) for r in valid.collect()} == {("a", ("49",)), ("b", ("10",)), ("c", ("49",))}
    days = [("a", date(2024, 1, 1)), ("a", date(2024, 1, 31)), ("a", date(2024, 2, 1)), ("a", date(2023, 12, 31)), ("b", date(2025, 1, 1)),
            ("d", date(2024, 1, 1))]
    counted = history.count_as_of(after, spark.createDataFrame(days, "cnpj string, day date"), "events")
    assert {(r.cnpj, r.valid_from.month): r.events for r in counted.collect() if r.events} == {("a", 1): 2, ("a", 2): 1, ("b", 1): 1}


def test_history_equals_brute_force(spark, odd):
    from cadastral.plans import snapshot
    rows = read(spark, odd, "socios").withColumn("day", history.joining_day()).collect()
    months, bought = {}, Counter()
    for row in rows:
        if row.day and row.cnpj_basico is not None:
            months.setdefault(row.cnpj_basico, {}).setdefault(row.day.replace(day=1), set()).add(row.qualificacao_do_socio)
            document = row.cnpj_cpf_do_socio or ""
            kind = (row.identificador_de_socio or "").strip()
            if kind in ("1", "01") and len(document) == 14 and document.isdigit():
                bought[document[:8], row.day] += 1
    want = set()
    for cnpj, states in months.items():
        changes = []
        for month in sorted(states):
            if not changes or changes[-1][1] != states[month]:
                changes.append((month, states[month]))
        for (start, values), end in zip(changes, [month for month, _ in changes[1:]] + [None]):
            events = sum(n for (owner, day), n in bought.items() if owner == cnpj and start <= day and (end is None or day < end))
            want.add((cnpj, start, end, tuple(sorted(values, key=lambda v: (v is not None, v or ""))), events))
    got = snapshot.company_history(spark, odd).collect()
    assert len(got) == len(want)
    assert {(r.cnpj, r.valid_from, r.valid_to, tuple(r.qualificacoes), r.acquisitions) for r in got} == want
