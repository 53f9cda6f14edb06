from decimal import Decimal

from vetload.operators.rules import service_class, standard_hours, ward_type

# (Secao, Familia, Centro) -> (class, hours): the rule table, first match wins.
CASES = [
    ("Cardiologia", "Exames", "BL", "Cardiologia", "0.75"),
    ("Cardiologia", "Cirurgia", "BL", "Cardiologia", "0.75"),
    ("Cardiologia", None, "BL", "Cardiologia", "0.75"),
    ("Cardiologia", "Consulta", "BL", "Clinica", "1.50"),
    ("Cardiologia", "Retorno", "BL", "Clinica", "1.50"),
    ("Imagem", "Consulta", " RB ", "Imagem", "0.50"),
    ("Imagem", "Cirurgia", None, "Imagem", "0.67"),
    ("Anestesia", "Cirurgia", "BL", "Bloco Cirurgico", "3.00"),
    ("Anestesia", "Exames", "BL", "Outros", "0.00"),
    (None, "\tConsultas ", "BL", "Clinica", "1.00"),
    ("Geral", "Retorno", "BL", "Clinica", "0.50"),
    ("IMAGEM", "Cirurgia Eletiva", "RB", "Outros", "0.00"),
    (None, None, None, "Outros", "0.00"),
]


def test_class_and_hours_rules(spark):
    df = spark.createDataFrame([c[:3] for c in CASES], "Secao string, Familia string, Centro string")
    out = df.select(service_class().alias("c")).collect()
    classed = df.withColumn("Classificacao", service_class())
    hours = classed.select(standard_hours().alias("h")).collect()
    assert [r.c for r in out] == [c[3] for c in CASES]
    assert [r.h for r in hours] == [Decimal(c[4]) for c in CASES]


def test_imaging_without_centre_column_takes_longer_time(spark):
    df = spark.createDataFrame([("Imagem", "X")], "Secao string, Familia string").withColumn(
        "Classificacao", service_class())
    assert df.select(standard_hours(centre=None)).first()[0] == Decimal("0.67")


def test_ward_type(spark):
    rows = [("Terapia Intensiva", "BL", "UTI"), ("semi-intensiva", "MA", "UTI"), ("Terapia Intensiva", "RB", "Inter"),
            ("Terapia Intensiva", None, "Inter"), ("Enfermaria", "BL", "Inter"), (None, "BL", "Inter"),
            ("INTENSIVA FELINOS", "bl ", "UTI"), ("Cuidados Intensivos", "BL", "Inter")]
    df = spark.createDataFrame([r[:2] for r in rows], "Zona string, Unidade string")
    assert [r[0] for r in df.select(ward_type()).collect()] == [r[2] for r in rows]
