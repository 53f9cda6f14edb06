"""Cleaning a text-format snapshot, against a plain-Python version of the rules."""

import datetime as dt
import re

from helpers import bag
from vetload.plans.prepare import normalise_timestamps
from vetload.sources.tables import read_table

MARKERS = ("-03", "+00", "GMT")
SUFFIXES = (" -03", " +00", " GMT")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?")


def cut(v):
    if v is None:
        return None
    for s in SUFFIXES:
        if s in v:
            return v.split(s)[0]
    return v


def parse(v):
    if v is None or not TS.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("T", " ")[:26])
    except ValueError:
        return None


def test_normalise_matches_python_rules(spark, odd_dir):
    snap = read_table(spark, odd_dir, "invoice_snapshot")
    rows = [r.asDict() for r in snap.collect()]
    text_cols = [f.name for f in snap.schema.fields if f.dataType.simpleString() == "string"]
    treated = {c for c in text_cols if any(r[c] is not None and any(m in r[c] for m in MARKERS) for r in rows)}
    assert "DataCriacao" in treated
    want = []
    for r in rows:
        out = {c: (cut(v) if c in treated else v) for c, v in r.items()}
        out["DataCriacao"] = parse(out["DataCriacao"])
        out["Ano"] = out["DataCriacao"].year if out["DataCriacao"] else 2023
        out["Mes"] = out["DataCriacao"].month if out["DataCriacao"] else 1
        want.append(tuple(out[c] for c in snap.columns + ["Ano", "Mes"]))
    got = normalise_timestamps(snap)
    assert got.columns == snap.columns + ["Ano", "Mes"]
    assert dict(got.dtypes)["DataCriacao"] == "timestamp_ntz"
    assert bag(got.collect()) == bag(want)
