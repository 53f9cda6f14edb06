"""Procedure peaks and forecasts on made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from vetload.plans.planning import procedure_peaks, workload_forecast

T = dt.datetime
PREPARED = "Centro string, Classificacao string, DataExecucao string, hora decimal(4,2)"
REPORT = ("Classificacao string, Centro string, Ano int, Mes int, Periodo string, "
          "Contagem bigint, Total_Horas decimal(14,2)")


def test_peaks_equal_a_count_of_every_moment(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        start = T(2023, 3, 1) + dt.timedelta(minutes=10 * rng.randrange(3 * 144))
        rows.append((rng.choice(["BL", "RB", "BL "]), "Imagem", str(start), Decimal(rng.choice(["0.50", "0.67", "3.00"]))))
    running = defaultdict(lambda: defaultdict(int))
    for centre, _, start, hours in rows:
        start = T.fromisoformat(start)
        for s in range(int(hours * 3600)):
            moment = start + dt.timedelta(seconds=s)
            running[centre, moment.date()][moment] += 1
    want = {}
    for key, moments in running.items():
        peak = max(moments.values())
        want[key] = (peak, min(m for m, n in moments.items() if n == peak), sum(moments.values()))
    odd = [(None, "Imagem", "2023-03-01 10:00:00", Decimal("1.00")), ("BL", "Imagem", None, Decimal("1.00")),
           ("BL", "Outros", "2023-03-01 10:00:00", Decimal("0.00"))]
    got = procedure_peaks(spark.createDataFrame(rows + odd, PREPARED)).collect()
    assert {(r.Centro, r.Dia): (r.Pico, r.Inicio_Pico, r.Segundos) for r in got} == want
    assert len(got) == len(want)


def test_procedures_that_touch_do_not_overlap(spark):
    rows = [("BL", "Imagem", "2023-03-01 10:00:00", Decimal("0.50")), ("BL", "Imagem", "2023-03-01 10:30:00", Decimal("0.50")),
            ("BL", "Imagem", "2023-03-01 23:30:00", Decimal("0.50"))]
    (day,) = procedure_peaks(spark.createDataFrame(rows, PREPARED)).collect()
    assert (day.Pico, day.Inicio_Pico, day.Segundos) == (1, T(2023, 3, 1, 10), 5400)


def _report(spark, hours):
    """A report from hours per (class, centre) and month number, 0 being January 2023."""
    rows = [(c, centre, 2023 + m // 12, m % 12 + 1, "", 1, Decimal(h)) for (c, centre), by_month in hours.items()
            for m, h in by_month.items()]
    return spark.createDataFrame(rows, REPORT)


def test_forecast_follows_seasons_only_where_there_are_any(spark):
    noise = random.Random(5)
    hours = {("Imagem", "BL"): {m: 100 if m % 12 == 7 else 10 for m in range(40)},
             ("Clinica", "BL"): {m: noise.randint(80, 120) for m in range(40)},
             ("Outros", "BL"): {3: 5}, ("Outros", "RB"): {38: 5}}
    got = {(r.Classificacao, r.Periodo): r for r in workload_forecast(_report(spark, hours), "2025-07").collect()}
    assert sorted(p for c, p in got if c == "Imagem") == [f"2025-{m:02d}" for m in range(7, 13)]
    assert got["Imagem", "2025-08"].Horas_Previstas == pytest.approx(100)
    assert got["Imagem", "2025-09"].Horas_Previstas == pytest.approx(10)
    assert all(90 < r.Horas_Previstas < 110 for (c, _), r in got.items() if c == "Clinica")
    assert got["Outros", "2025-07"].Horas_Previstas == 0  # known from an old month only; RB begins too late
    assert got["Imagem", "2025-08"].Horas_Reais == 100 and got["Imagem", "2025-12"].Horas_Reais == 10


def test_later_months_do_not_change_a_forecast(spark):
    hours = {("Imagem", "BL"): {m: m * m % 17 for m in range(36)}}
    now = {r.Periodo: r.Horas_Previstas for r in workload_forecast(_report(spark, hours), "2025-10").collect()}
    hours["Imagem", "BL"] |= {m: 999 for m in range(33, 50)}
    assert {r.Periodo: r.Horas_Previstas for r in workload_forecast(_report(spark, hours), "2025-10").collect()} == now
    assert min(now.values()) >= 0 and len(now) == 6
    with pytest.raises(ValueError):
        workload_forecast(_report(spark, hours), months=13)
