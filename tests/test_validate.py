import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vetload.operators.validate import InputError, require_columns, resolve_centre, resolve_measure


def test_require_columns(spark):
    df = spark.createDataFrame([("a", "b")], "Secao string, Familia string")
    assert require_columns(df) is df
    with pytest.raises(InputError, match="Familia"):
        require_columns(df.drop("Familia"))
    with pytest.raises(InputError, match="no rows"):
        require_columns(df.limit(0))


def test_resolve_centre():
    assert resolve_centre(["x", "Centro", "CentroCusto"]) == "Centro"
    assert resolve_centre(["x", "CodCentro", "BusinessUnit"]) == "CodCentro"
    assert resolve_centre(["Unidade", "x"]) == "Classificacao"
    assert resolve_centre(["x", "businessUNIT"]) == "businessUNIT"


def test_resolve_measure():
    def schema(*fields):
        return StructType([StructField(n, t) for n, t in fields])
    assert resolve_measure(schema(("hora", DoubleType()), ("x", DoubleType()))) == ("hora", False)
    assert resolve_measure(schema(("x", DoubleType()), ("HorasTotais", StringType()))) == ("HorasTotais", True)
    assert resolve_measure(schema(("ValorVenda", StringType()), ("x", DoubleType()))) == ("ValorVenda", True)
    assert resolve_measure(schema(("a", StringType()), ("x", DoubleType()))) == ("x", False)
    with pytest.raises(InputError):
        resolve_measure(schema(("a", StringType())))
