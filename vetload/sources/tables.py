"""Source tables of the clinic sales system, read with declared schemas.

Names of tables and columns follow the source system. Money is ``decimal(18,2)``,
quantities ``decimal(12,3)`` and times are zone-free wall-clock timestamps.
A table that lacks a declared column is refused, since reading it with the declared
schema would fill the column with NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from vetload.operators.validate import InputError, missing_columns

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(12, 3)
LIST_VALUE = DecimalType(31, 5)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "company": _schema(("Id", LongType()), ("Sigla", StringType())),
    "ward": _schema(("Id", LongType()), ("Descricao", StringType())),
    "product_group": _schema(("Id", LongType()), ("Nivel", StringType()), ("Descricao", StringType())),
    "product": _schema(
        ("Numero", LongType()), ("Codigo", StringType()), ("Descricao", StringType()),
        ("IdSeccao", LongType()), ("IdFamilia", LongType()), ("IdSubFamilia", LongType()),
    ),
    "price_list": _schema(
        ("NumeroProduto", LongType()), ("IdCentro", LongType()), ("Pvp1", MONEY), ("Pvp4", MONEY),
    ),
    "client": _schema(("Numero", LongType()), ("CEP", StringType()), ("BairroMorada", StringType())),
    "animal": _schema(("Numero", LongType()), ("NumeroCliente", LongType()), ("Especie", StringType())),
    "doc_header": _schema(
        ("Id", LongType()), ("Documento", StringType()), ("Serie", StringType()), ("Numero", LongType()),
        ("Estado", StringType()), ("Data", TimestampNTZType()), ("DataCriacao", TimestampNTZType()),
        ("NumeroCliente", LongType()), ("NumeroAnimal", LongType()), ("IdEmpresa", LongType()),
        ("IdCentro", LongType()),
    ),
    "doc_line": _schema(
        ("IdCabecalhoDocumentoVenda", LongType()), ("TipoLinha", StringType()),
        ("NumeroProduto", LongType()), ("NumeroAnimal", LongType()),
        ("IdLinhaCarrinhoVendas", LongType()), ("Quantidade", QUANTITY), ("PV", MONEY),
        ("ValorTotal", MONEY), ("SubTotalDescontos", MONEY),
    ),
    "cart_line": _schema(("Id", LongType()), ("DataCriacao", TimestampNTZType())),
    "stay": _schema(
        ("Id", LongType()), ("NumeroAnimal", LongType()), ("DataEntrada", TimestampNTZType()),
        ("DataSaida", TimestampNTZType()), ("IdCentro", LongType()), ("IdZona", LongType()),
    ),
    "invoice_snapshot": _schema(
        ("Centro", StringType()), ("DtDocumento", StringType()), ("Documento", StringType()),
        ("DataCriacao", StringType()), ("IdCliente", LongType()), ("CepCliente", StringType()),
        ("BairroCliente", StringType()), ("IdAnimal", LongType()), ("Secao", StringType()),
        ("Familia", StringType()), ("SubFamilia", StringType()), ("CodProduto", StringType()),
        ("Produto", StringType()), ("Quantidade", QUANTITY), ("PrecoVenda", MONEY),
        ("ValorVenda", StringType()), ("PVP1", MONEY), ("DescontoRS", MONEY),
        ("ValorTotal", LIST_VALUE), ("DataExecucao", StringType()),
    ),
}
# A newer job's snapshot: no document labels, times as instants, the sale value as money.
_ZONED = {"DataCriacao": TimestampType(), "DataExecucao": TimestampType(), "ValorVenda": MONEY}
SCHEMAS["zoned_snapshot"] = _schema(*(
    (f.name, _ZONED.get(f.name, f.dataType)) for f in SCHEMAS["invoice_snapshot"] if f.name != "Documento"))

# The tables the sales extract joins.
SALES_TABLES = (
    "doc_header", "doc_line", "company", "price_list", "product", "product_group",
    "client", "cart_line", "animal",
)
# The tables the stays listing joins.
STAY_TABLES = ("stay", "company", "ward")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one source table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table from ``<tables_dir>/<name>.parquet`` with its declared schema.

    Raises :class:`InputError` naming the columns that the stored table lacks.
    """
    path = table_path(tables_dir, name)
    lacking = missing_columns(spark.read.parquet(path), SCHEMAS[name].names)
    if lacking:
        raise InputError(f"table {name} lacks column(s): {', '.join(lacking)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, tables_dir: str,
                names: Iterable[str] = SALES_TABLES) -> dict[str, DataFrame]:
    """Read several source tables; the result maps table name to DataFrame."""
    return {name: read_table(spark, tables_dir, name) for name in names}


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one source table as a stream of the Parquet files that arrive for it.

    ``<name>.parquet`` may be a file or a folder of files; numbered pieces beside it,
    ``<name>_<number>.parquet``, belong to the table too.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}{{,_[0-9]*}}.parquet")


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name, for SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
