import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vetload.functions import (
    clean_text,
    coerce_int,
    document_label,
    format_date,
    format_timestamp,
    month_from_text,
    output_name,
    output_name_text,
    parse_money,
    parse_timestamp_text,
    period_label,
    round_to_minute,
    strip_zone_suffix,
    year_from_text,
)


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_strips_tabs_and_unicode_space_and_is_idempotent(spark):
    got = one_col(spark, ["\tConsultas ", None, " Cardiologia ", "Inner  space"], "string", clean_text)
    assert got == ["Consultas", "", "Cardiologia", "Inner  space"]
    twice = one_col(spark, ["\tConsultas ", None], "string", lambda c: clean_text(clean_text(c)))
    assert twice == ["Consultas", ""]


def test_output_names(spark):
    got = one_col(spark, ["Bloco Cirurgico", "Raio/Ultrassom Geral"], "string", lambda c: output_name(c, "_Horas"))
    assert got == ["Bloco Cirurgico_Horas", "Raio_Ultrassom _Horas"]
    assert output_name_text("A\\B", "_Contagem") == "A_B_Contagem"


def test_strip_zone_suffix(spark):
    got = one_col(spark, ["2023-03-31 23:40:17 -03", "2023-03-09 04:40:17-03", "2023-03-09 04:40:17 -02",
                          "2023-01-01 10:00:00 +00", "2023-01-01 10:00:00 GMT", None], "string", strip_zone_suffix)
    assert got == ["2023-03-31 23:40:17", "2023-03-09 04:40:17-03", "2023-03-09 04:40:17 -02",
                   "2023-01-01 10:00:00", "2023-01-01 10:00:00", None]


def test_parse_money(spark):
    got = one_col(spark, ["R$ 12,50", "1.234,56", "abc", None, "", "-", " 7.5 ", "R$ 1.234,56"], "string", parse_money)
    assert got == [Decimal("12.5"), 0, 0, 0, 0, 0, Decimal("7.5"), 0]
    thousands = one_col(spark, ["R$ 1.234,56"], "string", lambda c: parse_money(c, thousands_separator=True))
    assert thousands == [Decimal("1234.56")]


def test_round_to_minute(spark):
    values = [dt.datetime(2023, 1, 1, 10, 0, 29, 997000), dt.datetime(2023, 1, 1, 10, 0, 30),
              dt.datetime(2023, 1, 31, 23, 59, 45), dt.datetime(2023, 1, 1, 10, 0, 29, 999000), None]
    got = one_col(spark, values, "timestamp_ntz", round_to_minute)
    assert got == [dt.datetime(2023, 1, 1, 10, 0), dt.datetime(2023, 1, 1, 10, 1),
                   dt.datetime(2023, 2, 1, 0, 0), dt.datetime(2023, 1, 1, 10, 1), None]


def test_parse_timestamp_rejects_zones_and_junk(spark):
    got = one_col(spark, ["2023-03-09 04:40:17", "junk", "2023-03-09 04:40:17 -03", "", "n/d",
                          "2023-03-09T04:40:17.5", "2023-02-30 01:00:00", "2023-03-09", " 2023-03-09 04:40:17"],
                  "string", parse_timestamp_text)
    assert got == [dt.datetime(2023, 3, 9, 4, 40, 17), None, None, None, None,
                   dt.datetime(2023, 3, 9, 4, 40, 17, 500000), None, None, None]


def test_year_month_from_text(spark):
    values = ["2024-07-xx", "2024/07", "abc", "2024-13", None, "+123-0"]
    years = one_col(spark, values, "string", year_from_text)
    months = one_col(spark, values, "string", month_from_text)
    assert list(zip(years, months)) == [(2024, 7), (2024, 1), (2023, 1), (2024, 13), (2023, 1), (123, 1)]


def test_coerce_int_truncates(spark):
    got = one_col(spark, ["2024.7", "x", None, "-3.9", "12"], "string", lambda c: coerce_int(c, 2023))
    assert got == [2024, 2023, 2023, -3, 12]


def test_document_label_null_when_any_part_null(spark):
    df = spark.createDataFrame([("FAT", "A", 123), ("FAT", None, 5), ("fat ", "B", None)],
                               "d string, s string, n long")
    got = [r[0] for r in df.select(document_label("d", "s", "n")).collect()]
    assert got == ["FAT A/123", None, None]


def test_period_label_and_formats(spark):
    df = spark.createDataFrame([(2023, 3), (None, 1)], "y int, m int")
    assert [r[0] for r in df.select(period_label("y", "m")).collect()] == ["2023-03", None]
    ts = [dt.datetime(2023, 1, 5, 7, 8, 9, 123456), None]
    assert one_col(spark, ts, "timestamp_ntz", format_date) == ["05-01-2023", None]
    assert one_col(spark, ts, "timestamp_ntz", format_timestamp) == ["2023-01-05 07:08:09", None]


def test_parse_timestamp_with_explicit_format(spark):
    got = one_col(spark, ["09/03/2023 04:40", "junk", None, "31/02/2023 01:00", "2023-03-09 04:40:17"], "string",
                  lambda c: parse_timestamp_text(c, "dd/MM/yyyy HH:mm"))
    assert got == [dt.datetime(2023, 3, 9, 4, 40), None, None, None, None]
