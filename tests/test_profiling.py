from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, LongType, ShortType

from vetload.operators.profiling import (
    SKETCH_BUCKETS,
    column_profile,
    column_profile_approx,
    narrow_schema,
    narrowest_integer,
)
from vetload.sources.tables import read_table


def test_profile_against_brute_force(spark, small_dir):
    snap = read_table(spark, small_dir, "invoice_snapshot")
    prof = {r.column_name: r for r in column_profile(snap).collect()}
    pdf = snap.toPandas()
    n = len(pdf)
    for f in snap.schema.fields:
        r = prof[f.name]
        values = pdf[f.name].dropna()
        assert r.data_type == f.dataType.simpleString()
        assert r.n_rows == n and r.n_null == n - len(values)
        assert r.n_distinct == values.nunique()
        if f.dataType.simpleString() == "string":
            assert r.min_value == min(values, key=lambda s: s.encode("utf-8"))
            assert r.low_cardinality == (values.nunique() / n < 0.5)
        else:
            assert r.low_cardinality is False
            typed = snap.agg(F.min(f.name).cast("string"), F.max(f.name).cast("string")).first()
            assert (r.min_value, r.max_value) == tuple(typed)


def test_profile_of_large_decimals_and_compound_types(spark):
    rows = spark.sql("""SELECT * FROM VALUES (99999999999999999999999999999999999999BD, array(2), date'2024-01-02', 1.5D),
        (-99999999999999999999999999999999999999BD, array(10), null, double('NaN')), (5BD, array(2), null, 1.5D) AS t(n, a, d, f)""")
    for profile, distinct in ((column_profile, "n_distinct"), (column_profile_approx, "distinct_approx")):
        got = [(r.min_value, r.max_value, r[distinct], r.n_null) for r in profile(rows).collect()]
        assert got == [("-" + "9" * 38, "9" * 38, 3, 0), ("[10]", "[2]", 2, 0), ("2024-01-02", "2024-01-02", 1, 2), ("1.5", "NaN", 2, 0)]


def test_low_cardinality_threshold(spark):
    four = spark.createDataFrame([("a",), ("b",), ("a",), ("b",)], "t string")
    five = spark.createDataFrame([("a",), ("b",), ("a",), ("b",), ("a",)], "t string")
    assert column_profile(four).first().low_cardinality is False
    assert column_profile(five).first().low_cardinality is True


def test_approx_within_five_percent(spark, small_dir):
    lines = read_table(spark, small_dir, "doc_line")
    exact = {r.column_name: r.n_distinct for r in column_profile(lines).collect()}
    approx = {r.column_name: r.distinct_approx for r in column_profile_approx(lines).collect()}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= max(1, 0.05 * n)


def test_approx_merges_sketches_from_many_partitions(spark, small_dir):
    # more input partitions than sketch buckets, so both merge levels combine several sketches
    lines = read_table(spark, small_dir, "doc_line")
    exact = {r.column_name: r for r in column_profile(lines).collect()}
    spread = column_profile_approx(lines.repartition(SKETCH_BUCKETS + 44)).collect()
    assert [r.column_name for r in spread] == lines.columns
    for r in spread:
        e = exact[r.column_name]
        assert (r.data_type, r.n_rows, r.n_null, r.min_value, r.max_value) == (
            e.data_type, e.n_rows, e.n_null, e.min_value, e.max_value)
        assert abs(r.distinct_approx - e.n_distinct) <= max(1, 0.05 * e.n_distinct)


def test_approx_all_null_and_empty_columns(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (None, "a")], "n bigint, t string")
    out = {r.column_name: r for r in column_profile_approx(rows).collect()}
    assert (out["n"].n_null, out["n"].distinct_approx, out["n"].min_value) == (3, 0, None)
    assert (out["t"].distinct_approx, out["t"].min_value, out["t"].max_value) == (2, "a", "b")
    empty = {r.column_name: r for r in column_profile_approx(rows.limit(0)).collect()}
    assert (empty["t"].n_rows, empty["t"].distinct_approx) == (0, 0)


def test_narrow_schema(spark, small_dir):
    docs = read_table(spark, small_dir, "doc_header")
    narrow = narrow_schema(docs)
    types = {f.name: f.dataType for f in narrow.schema.fields}
    assert types["IdEmpresa"] == ByteType()
    assert types["Id"] in (ShortType(), LongType()) or types["Id"].simpleString() == "int"
    assert narrow.select([F.col(c).cast("long") if c in ("Id", "IdEmpresa") else F.col(c) for c in narrow.columns]) \
        .exceptAll(docs).count() == 0
    assert narrowest_integer(-128, 127) == ByteType()
    assert narrowest_integer(0, 128) == ShortType()
    assert narrowest_integer(None, None) is None
