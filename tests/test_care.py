"""Stay billing and return visits after surgery, against plain loops over made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from builders import frame
from vetload.plans.care import stay_billing, surgery_followup

T = dt.datetime
DAY = dt.timedelta(days=1)


def test_each_line_belongs_to_one_stay(spark):
    rng = random.Random(11)
    as_of = T(2023, 3, 20, 12)
    stays = []
    for i in range(60):
        start = T(2023, 3, 1) + rng.randrange(24 * 25) * dt.timedelta(hours=1)
        end = rng.choice([None, start + rng.randrange(-5, 200) * dt.timedelta(hours=1)])
        stays.append((i, rng.choice([1, 2, 3]), start, end, 1, 5))
    stays += [(100 + s[0], *s[1:]) for s in stays[:10]] + [(200, 1, None, as_of, 1, 5), (201, 9, T(2023, 3, 2), None, None, None)]
    headers, lines = [], []
    for i in range(200):
        headers.append((i, rng.choice(["FAT", "FAT", "fat ", "ORC"]), "A", i, rng.choice(["F", "F", "A"]),
                        T(2023, 2, 27) + rng.randrange(28) * DAY, None, 7, rng.choice([1, 2, None, 8]), 1, 1))
        for _ in range(rng.randrange(3)):
            lines.append((i, rng.choice(["P", "p ", "T"]), 1, rng.choice([2, 3, None]), None, None, None,
                          rng.choice([None, Decimal("2.50")]), None))
    tables = {"stay": frame(spark, "stay", stays), "company": frame(spark, "company", [(1, "BL")]),
              "ward": frame(spark, "ward", [(5, "Intensiva")]), "doc_header": frame(spark, "doc_header", headers),
              "doc_line": frame(spark, "doc_line", lines), "animal": frame(spark, "animal", [(n, 7, None) for n in (1, 2, 3)])}

    once = {}
    for s in sorted(stays, key=lambda s: s[0]):
        if s[2] and s[2] <= as_of and (s[3] is None or s[3] >= s[2]):
            once.setdefault(s[1:], s)
    last = {s[0]: min(s[3] or as_of, as_of).date() for s in once.values()}
    want = {s[0]: [(last[s[0]] - s[2].date()).days + 1, 0, Decimal(0)] for s in once.values()}
    for doc, kind, _, line_animal, *_, value, _ in lines:
        h = headers[doc]
        if kind.strip().lower() == "p" and h[1].strip().lower() == "fat" and h[4] != "A":
            animal = h[8] if h[8] in (1, 2, 3) else line_animal
            there = [s for s in once.values() if s[1] == animal and s[2].date() <= h[5].date() <= last[s[0]]]
            if there:
                best = max(there, key=lambda s: (s[2], -s[0]))[0]
                want[best][1] += 1
                want[best][2] += value or 0
    rows = stay_billing(tables, as_of=as_of).collect()
    assert {r.Id: [r.Dias, r.Linhas, r.Valor] for r in rows} == want and len(rows) == len(want)
    assert sum(r.Linhas for r in rows) > 20
    assert {(r.Unidade, r.TipoZona) for r in rows} == {("BL", "UTI"), (None, "Inter")}


def test_first_return_before_the_next_surgery(spark):
    rng = random.Random(4)
    kinds = [("Bloco Cirurgico", "Cirurgia"), ("Clinica", " Retorno "), ("Clinica", "Consulta")]
    rows = []
    for _ in range(400):
        rows.append((rng.choice(["BL", "RB", None]), rng.choice([1, 2, 3, 4, None]), *rng.choice(kinds),
                     T(2023, 1, 1, 9) + rng.randrange(300) * DAY))
    rows += rows[:50] + [("BL", 1, *kinds[0], None)]  # repeated rows change nothing
    surgeries, returns = set(), defaultdict(set)
    for centre, animal, service, family, created in rows:
        if centre and animal and created:
            if service == "Bloco Cirurgico":
                surgeries.add((animal, centre, created.date()))
            if family.strip() == "Retorno":
                returns[animal].add(created.date())
    want = defaultdict(list)
    for animal, centre, day in surgeries:
        following = min((d for a, _, d in surgeries if a == animal and d > day), default=dt.date.max)
        back = [d for d in returns[animal] if day < d < following]
        want[centre, day.year, day.month].append((min(back) - day).days if back else None)
    prepared = spark.createDataFrame(rows, "Centro string, IdAnimal long, Classificacao string, Familia string, DataCriacao timestamp_ntz")
    got = surgery_followup(prepared).collect()
    assert len(got) == len(want)
    for r in got:
        waits = want[r.Centro, r.Ano, r.Mes]
        known = [w for w in waits if w is not None]
        assert (r.Cirurgias, r.Com_Retorno) == (len(waits), len(known))
        assert r.Media_Dias == (sum(known) / len(known) if known else None)
