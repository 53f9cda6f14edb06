"""Jobs over the source tables: documents, lines, catalogue, clients and stays.

Each job takes a session and the folder holding the tables (``<name>.parquet``) and
returns a DataFrame. They expose the building blocks of the extracts one at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetload.functions.datetime import format_date, format_timestamp, month_of, round_to_minute, year_of
from vetload.functions.pricing import list_value
from vetload.functions.text import clean_text, document_label, period_label
from vetload.operators import joins as J
from vetload.operators.filters import (
    filter_date_params,
    filter_date_range,
    filter_in_list,
    filter_invoices,
    filter_like_any,
)
from vetload.operators.profiling import column_profile_approx, narrow_schema, sample_values
from vetload.operators.rules import ICU_CENTRES, ward_type
from vetload.plans.prepare import fill_zero
from vetload.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def first_creation_times(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` documents by id that have a creation time."""
    return sample_values(_t(spark, tables_dir, "doc_header"), "DataCriacao", "Id", n)


def line_sale_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice line columns under the sales fact's names (the line total is the sale value)."""
    return _t(spark, tables_dir, "doc_line").select(
        F.col("IdCabecalhoDocumentoVenda").alias("IdDocumento"), "Quantidade",
        F.col("PV").alias("PrecoVenda"), F.col("ValorTotal").alias("ValorVenda"),
        F.col("SubTotalDescontos").alias("DescontoRS"))


def live_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices that are not annulled."""
    return filter_invoices(_t(spark, tables_dir, "doc_header"))


def documents_in_window(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Documents dated from 2023-01-01 up to the run time."""
    return filter_date_range(_t(spark, tables_dir, "doc_header"), "Data", as_of=as_of).select("Id", "Data")


def documents_between_dates(spark: SparkSession, tables_dir: str, start: dt.date | str = dt.date(2023, 1, 1),
                            end: dt.date | str | None = None) -> DataFrame:
    """Documents between two dates taken as midnights (end defaults to today)."""
    return filter_date_params(_t(spark, tables_dir, "doc_header"), "Data", start, end).select("Id", "Data")


def clinical_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product families whose name mentions surgery, follow-up or consultation."""
    families = _t(spark, tables_dir, "product_group").where(F.col("Nivel") == J.FAMILY_LEVEL)
    return filter_like_any(families, "Descricao", J.FAMILY_KEYWORDS).select("Id", "Descricao")


def stays_at_icu_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays at centres with intensive care, with the centre code as stored."""
    stays = J.join_stay_lookups(_t(spark, tables_dir, "stay"), _t(spark, tables_dir, "company"),
                                _t(spark, tables_dir, "ward"))
    return filter_in_list(stays, "Unidade", ICU_CENTRES).select("Id", F.col("Unidade").alias("Sigla"))


def stays_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays ordered by admission, newest first, missing admissions last."""
    return (_t(spark, tables_dir, "stay").select("Id", "NumeroAnimal", "DataEntrada")
            .orderBy(F.desc_nulls_last("DataEntrada")))


def document_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document paired with its product lines."""
    pairs = J.join_header_lines(_t(spark, tables_dir, "doc_header"), _t(spark, tables_dir, "doc_line"))
    return pairs.select(F.col("Id").alias("IdDocumento"), "NumeroProduto", "Quantidade", "PV")


def document_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its centre code and the client's postcode and neighbourhood."""
    out = J.join_lookups(_t(spark, tables_dir, "doc_header"), _t(spark, tables_dir, "company"),
                         _t(spark, tables_dir, "client"))
    return out.select("Id", "Centro", "CepCliente", "BairroCliente")


def _lines_with_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.header_lines(_t(spark, tables_dir, "doc_header"), _t(spark, tables_dir, "doc_line"))


def line_centre_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's list prices at its document's centre."""
    out = J.join_price_list(_lines_with_header(spark, tables_dir), _t(spark, tables_dir, "price_list"))
    return out.select(F.col("Id").alias("IdDocumento"), "NumeroProduto", "IdCentro", "Pvp1", "Pvp4")


def line_products_via_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's product, reached through its centre price row."""
    out = J.join_product_via_price(_lines_with_header(spark, tables_dir), _t(spark, tables_dir, "price_list"),
                                   _t(spark, tables_dir, "product"))
    return out.select(F.col("Id").alias("IdDocumento"), "NumeroProduto", "CodProduto", "Produto")


def line_execution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its cart line's execution time."""
    out = J.join_cart_lines(_t(spark, tables_dir, "doc_line"), _t(spark, tables_dir, "cart_line"))
    return out.select("IdCabecalhoDocumentoVenda", "IdLinhaCarrinhoVendas", "DataExecucao")


def line_animal_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's animal looked up by the document's and by the line's animal."""
    out = J.join_animal_roles(_lines_with_header(spark, tables_dir), _t(spark, tables_dir, "animal"))
    return out.select(F.col("Id").alias("IdDocumento"), "AnimalDocumento", "AnimalLinha")


def line_animals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's animal: the document's if it exists, else the line's."""
    out = J.join_known_animal(_lines_with_header(spark, tables_dir), _t(spark, tables_dir, "animal"),
                              "NumeroAnimal", "AnimalDocumento")
    return out.select(F.col("Id").alias("IdDocumento"), J.resolve_animal().alias("IdAnimal"))


def clinical_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in the clinical section set or the clinical family set, each once."""
    out = J.semi_join_either(_t(spark, tables_dir, "product"), _t(spark, tables_dir, "product_group"))
    return out.select("Numero", "IdSeccao", "IdFamilia")


def extract_key_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the parameterised extract's named id sets."""
    return J.key_sets(_t(spark, tables_dir, "product_group"))


def stay_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay with its centre code and ward name."""
    out = J.join_stay_lookups(_t(spark, tables_dir, "stay"), _t(spark, tables_dir, "company"),
                              _t(spark, tables_dir, "ward"))
    return out.select("Id", "Unidade", "Zona")


def document_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of each document's creation time."""
    return _t(spark, tables_dir, "doc_header").select(
        "Id", year_of("DataCriacao").alias("Ano"), month_of("DataCriacao").alias("Mes"))


def line_values_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line totals with missing values as zero."""
    lines = _t(spark, tables_dir, "doc_line").select("IdCabecalhoDocumentoVenda", "NumeroProduto", "ValorTotal")
    return fill_zero(lines, ("ValorTotal",))


def centre_list_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list price of each product at each centre (membership price for Clube products)."""
    out = J.priced_products(_t(spark, tables_dir, "price_list"), _t(spark, tables_dir, "product"))
    return out.select("NumeroProduto", "IdCentro", F.col("PrecoLista").alias("PVP1"))


def line_list_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line valued at list price times quantity."""
    out = J.join_product_via_price(_lines_with_header(spark, tables_dir), _t(spark, tables_dir, "price_list"),
                                   _t(spark, tables_dir, "product"))
    return out.select(F.col("Id").alias("IdDocumento"), "NumeroProduto",
                      list_value("PrecoLista", "Quantidade").alias("ValorTotal"))


def stay_ward_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay labelled intensive care or ordinary inpatient."""
    out = J.join_stay_lookups(_t(spark, tables_dir, "stay"), _t(spark, tables_dir, "company"),
                              _t(spark, tables_dir, "ward"))
    return out.select("Id", ward_type("Zona", "Unidade").alias("TipoZona"))


def document_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's label: type, series and number."""
    return _t(spark, tables_dir, "doc_header").select(
        "Id", document_label("Documento", "Serie", "Numero").alias("Documento"))


def cleaned_group_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product group names with NULL as empty text and surrounding white space removed."""
    return _t(spark, tables_dir, "product_group").select("Id", clean_text("Descricao").alias("Descricao"))


def document_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's creation month as YYYY-MM."""
    return _t(spark, tables_dir, "doc_header").select(
        "Id", period_label(year_of("DataCriacao"), month_of("DataCriacao")).alias("Periodo"))


def document_dates_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document date as dd-MM-yyyy."""
    return _t(spark, tables_dir, "doc_header").select("Id", format_date("Data").alias("DtDocumento"))


def cart_times_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cart line's execution time as yyyy-MM-dd HH:mm:ss."""
    return _t(spark, tables_dir, "cart_line").select("Id", format_timestamp("DataCriacao").alias("DataExecucao"))


def creation_times_to_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's creation time rounded to the nearest minute."""
    return _t(spark, tables_dir, "doc_header").select("Id", round_to_minute("DataCriacao").alias("DataCriacao"))


def line_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every invoice line column with approximate distinct counts."""
    return column_profile_approx(_t(spark, tables_dir, "doc_line"))


def narrowed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document headers with each integer column cast to its narrowest type."""
    return narrow_schema(_t(spark, tables_dir, "doc_header"))
