"""The sales extracts and the hospital stays listing.

The sales extract is one logical plan over nine source tables:

1. Headers are filtered to live invoices in the date window; the date test stays a
   bare comparison so it reaches the Parquet scan.
2. The catalogue (price rows, products, product groups) is joined into one small
   table keyed by ``(NumeroProduto, IdCentro)``, holding only clinical products. It
   is broadcast after a bounded row count.
3. Lines are cut to product lines of clinical products with a broadcast semi-join
   *before* any shuffle.
4. Header-level lookups (company code, client, the header's animal) run on the
   headers, which are about a quarter as many rows as the lines. Client and animal
   keys that hold a large share of the documents, and NULL keys, are salted over many
   tasks.
5. Headers and lines meet in one shuffle join on the document id.
6. Lines get their cart execution time; lines without a cart id are spread over
   partitions instead of piling into one. The catalogue's texts join last, without a
   shuffle, so they don't travel to the carts.
7. The projected rows are made distinct (map-side partial aggregation first).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetload.functions.datetime import format_date, format_timestamp, round_to_minute
from vetload.functions.pricing import list_price, list_value
from vetload.functions.text import contains_any, document_label
from vetload.operators.filters import (
    DEFAULT_START,
    DEFAULT_START_DATE,
    filter_date_params,
    filter_date_range,
    filter_invoices,
)
from vetload.operators.joins import (
    FAMILY_KEYWORDS,
    FAMILY_LEVEL,
    PARAM_SECTION_KEYWORDS,
    SECTION_KEYWORDS,
    SECTION_LEVEL,
    SUBFAMILY_LEVEL,
    bounded_broadcast,
    broadcast_if,
    group_names,
    hot_keys,
    join_stay_lookups,
    left_join_salted,
    left_join_spread_nulls,
    product_lines,
    row_counts_below,
)
from vetload.operators.rules import ward_type

# Columns of the sales fact, in order.
SALES_FACT_COLUMNS = (
    "Centro", "DtDocumento", "Documento", "DataCriacao", "IdCliente", "CepCliente",
    "BairroCliente", "IdAnimal", "Secao", "Familia", "SubFamilia", "CodProduto", "Produto",
    "Quantidade", "PrecoVenda", "ValorVenda", "PVP1", "DescontoRS", "ValorTotal", "DataExecucao",
)
# The parameterised extract has no document label.
PARAM_FACT_COLUMNS = tuple(c for c in SALES_FACT_COLUMNS if c != "Documento")

STAYS_COLUMNS = ("NumeroAnimal", "DataEntrada", "DataSaida", "Unidade", "Zona", "TipoZona")


def clinical_catalogue(price_list: DataFrame, product: DataFrame, product_group: DataFrame,
                       section_keywords: Iterable[str] = SECTION_KEYWORDS,
                       family_keywords: Iterable[str] = FAMILY_KEYWORDS,
                       groups_small: bool | None = None, products_small: bool = False) -> DataFrame:
    """Price rows of clinical products, with everything the fact needs from the catalogue.

    A product is clinical when its section name contains a section keyword or its family
    name a family keyword (ignoring case). A price row whose product is missing is
    dropped. One row per ``(NumeroProduto, IdCentro)``; columns ``CodProduto``,
    ``Produto``, ``Secao``, ``Familia``, ``SubFamilia`` and ``PrecoLista``, the chosen
    list price (membership price for ``Clube`` products).
    """
    groups = product_group.select("Id", "Nivel", "Descricao")
    groups = bounded_broadcast(groups) if groups_small is None else broadcast_if(groups, groups_small)
    sections = group_names(groups, SECTION_LEVEL, "IdSeccao", "Secao")
    families = group_names(groups, FAMILY_LEVEL, "IdFamilia", "Familia")
    subfamilies = group_names(groups, SUBFAMILY_LEVEL, "IdSubFamilia", "SubFamilia")
    products = (product
                .select(F.col("Numero").alias("NumeroProduto"), F.col("Codigo").alias("CodProduto"),
                        F.col("Descricao").alias("Produto"), "IdSeccao", "IdFamilia", "IdSubFamilia")
                .join(sections, on="IdSeccao", how="left")
                .join(families, on="IdFamilia", how="left")
                .join(subfamilies, on="IdSubFamilia", how="left")
                .where(F.coalesce(contains_any("Secao", section_keywords), F.lit(False))
                       | F.coalesce(contains_any("Familia", family_keywords), F.lit(False))))
    return (price_list.select("NumeroProduto", "IdCentro", "Pvp1", "Pvp4")
            .join(broadcast_if(products, products_small), on="NumeroProduto", how="inner")
            .withColumn("PrecoLista", list_price("Produto", "Pvp1", "Pvp4"))
            .select("NumeroProduto", "IdCentro", "CodProduto", "Produto", "Secao", "Familia",
                    "SubFamilia", "PrecoLista"))


def _enriched_headers(headers: DataFrame, company: DataFrame, client: DataFrame,
                      animal: DataFrame, company_small: bool, hot: dict[str, list] | None = None) -> DataFrame:
    """Filtered headers with centre code, client fields and the header's animal if known."""
    comp = broadcast_if(company.select(F.col("Id").alias("IdEmpresa"), F.col("Sigla").alias("Centro")),
                        company_small)
    cli = client.select(F.col("Numero").alias("NumeroCliente"), F.col("CEP").alias("CepCliente"),
                        F.col("BairroMorada").alias("BairroCliente"))
    known_animals = animal.select(F.col("Numero").alias("NumeroAnimal"),
                                  F.col("Numero").alias("AnimalDocumento"))
    out = headers.join(comp, on="IdEmpresa", how="left")
    hot = hot if hot is not None else header_hot_keys(headers)
    out = left_join_salted(out, cli, "NumeroCliente", "NumeroCliente", hot["NumeroCliente"], spread_by=["Id"])
    return left_join_salted(out, known_animals, "NumeroAnimal", "NumeroAnimal", hot["NumeroAnimal"],
                            spread_by=["Id"])


def catalogue_checks(tables: dict[str, DataFrame]) -> dict[str, bool]:
    """Which fixed tables are small enough to broadcast, proved by one bounded count job."""
    return row_counts_below({n: tables[n] for n in ("price_list", "product", "product_group", "company")})


def header_hot_keys(headers: DataFrame) -> dict[str, list]:
    """Client and animal numbers that hold a large share of the documents."""
    return hot_keys(headers, ["NumeroCliente", "NumeroAnimal"])


def _sales_rows(tables: dict[str, DataFrame], headers: DataFrame,
                section_keywords: Iterable[str], family_keywords: Iterable[str],
                small: dict[str, bool] | None = None, hot: dict[str, list] | None = None) -> DataFrame:
    """Joined, unprojected rows of the extract: one per (header, product line) pair whose
    price row at the header's centre is a clinical product."""
    # One job proves the catalogue tables small; the catalogue has at most as many rows
    # as price_list, so its bound follows.
    small = small if small is not None else catalogue_checks(tables)
    catalogue_small = small["price_list"] and small["product"]
    catalogue = broadcast_if(clinical_catalogue(
        tables["price_list"], tables["product"], tables["product_group"],
        section_keywords, family_keywords, groups_small=small["product_group"],
        products_small=small["product"]), catalogue_small)
    clinical_products = broadcast_if(catalogue.select("NumeroProduto").distinct(), catalogue_small)

    hdr = _enriched_headers(
        headers.select("Id", "Documento", "Serie", "Numero", "Data", "DataCriacao", "NumeroCliente",
                       "NumeroAnimal", "IdEmpresa", "IdCentro"),
        tables["company"], tables["client"], tables["animal"], small["company"], hot)

    lines = (product_lines(tables["doc_line"])
             .join(clinical_products, on="NumeroProduto", how="left_semi")
             .select(F.col("IdCabecalhoDocumentoVenda").alias("Id"), "NumeroProduto",
                     F.col("NumeroAnimal").alias("NumeroAnimalLinha"), "IdLinhaCarrinhoVendas",
                     "Quantidade", "PV", "ValorTotal", "SubTotalDescontos"))
    cart = tables["cart_line"].select(F.col("Id").alias("IdLinhaCarrinhoVendas"),
                                      F.col("DataCriacao").alias("CarrinhoCriacao"))
    # only lines of the chosen documents are dealt out to meet the carts; the product texts
    # join them afterwards, so that they don't travel along
    sold = left_join_spread_nulls(hdr.join(lines, on="Id", how="inner"), cart, "IdLinhaCarrinhoVendas", "IdLinhaCarrinhoVendas",
                                  spread_by=["Id", "NumeroProduto"])
    return sold.join(catalogue, on=["NumeroProduto", "IdCentro"], how="inner")


def _fact_values() -> dict[str, object]:
    """Fact columns shared by both extracts, from the joined rows."""
    return {
        "Centro": F.col("Centro"),
        "DtDocumento": format_date("Data"),
        "IdCliente": F.col("NumeroCliente"),
        "CepCliente": F.col("CepCliente"),
        "BairroCliente": F.col("BairroCliente"),
        "IdAnimal": F.coalesce(F.col("AnimalDocumento"), F.col("NumeroAnimalLinha")),
        "Secao": F.col("Secao"),
        "Familia": F.col("Familia"),
        "SubFamilia": F.col("SubFamilia"),
        "CodProduto": F.col("CodProduto"),
        "Produto": F.col("Produto"),
        "Quantidade": F.col("Quantidade"),
        "PrecoVenda": F.col("PV"),
        "ValorVenda": F.col("ValorTotal"),
        "PVP1": F.col("PrecoLista"),
        "DescontoRS": F.col("SubTotalDescontos"),
        "ValorTotal": list_value("PrecoLista", "Quantidade"),
    }


def sales_extract(tables: dict[str, DataFrame], as_of: dt.datetime | str | None = None,
                  start: dt.datetime | str = DEFAULT_START,
                  section_keywords: Iterable[str] = SECTION_KEYWORDS,
                  family_keywords: Iterable[str] = FAMILY_KEYWORDS,
                  small: dict[str, bool] | None = None, hot: dict[str, list] | None = None) -> DataFrame:
    """The distinct sales fact of clinical invoice lines dated from ``start`` to ``as_of``.

    ``tables`` maps the nine source table names to DataFrames (see
    ``vetload.sources.tables.read_tables``). ``as_of`` defaults to the run time. Creation
    and execution times are text to whole seconds; identical rows count once.
    ``small`` (from :func:`catalogue_checks`) and ``hot`` (from :func:`header_hot_keys`)
    may be passed when they are already known, as in a stream of line batches.
    """
    headers = filter_date_range(filter_invoices(tables["doc_header"]), "Data", start, as_of)
    rows = _sales_rows(tables, headers, section_keywords, family_keywords, small, hot)
    values = _fact_values()
    values["Documento"] = document_label("Documento", "Serie", "Numero")
    values["DataCriacao"] = format_timestamp("DataCriacao")
    values["DataExecucao"] = format_timestamp("CarrinhoCriacao")
    return rows.select(*[values[c].alias(c) for c in SALES_FACT_COLUMNS]).distinct()


def sales_extract_params(tables: dict[str, DataFrame], start: dt.date | str = DEFAULT_START_DATE,
                         end: dt.date | str | None = None,
                         section_keywords: Iterable[str] = PARAM_SECTION_KEYWORDS,
                         family_keywords: Iterable[str] = FAMILY_KEYWORDS,
                         small: dict[str, bool] | None = None, hot: dict[str, list] | None = None) -> DataFrame:
    """The parameterised extract: dates as date parameters, anaesthesia sections too, no
    document label, creation time rounded to the minute and execution time as stored.

    Rows are distinct over its columns, so identical lines of different invoices created
    within the same minute merge.
    """
    headers = filter_date_params(filter_invoices(tables["doc_header"]), "Data", start, end)
    rows = _sales_rows(tables, headers, section_keywords, family_keywords, small, hot)
    values = _fact_values()
    values["DataCriacao"] = round_to_minute("DataCriacao")
    values["DataExecucao"] = F.col("CarrinhoCriacao")
    return rows.select(*[values[c].alias(c) for c in PARAM_FACT_COLUMNS]).distinct()


def stays_extract(stay: DataFrame, company: DataFrame, ward: DataFrame) -> DataFrame:
    """Every stay with centre code, ward name and ward type, newest admission first.

    There is no date filter; a stay entered twice is listed twice.
    """
    joined = join_stay_lookups(stay, company, ward)
    return (joined.select("NumeroAnimal", "DataEntrada", "DataSaida", "Unidade", "Zona",
                          ward_type("Zona", "Unidade").alias("TipoZona"))
            .orderBy(F.desc_nulls_last("DataEntrada")))
