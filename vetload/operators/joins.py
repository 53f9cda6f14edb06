"""Joins between documents, lines and the catalogue and client tables.

Join strategy, with growth in mind:

* The catalogue (``price_list``, ``product``, ``product_group``) and ``company``/``ward``
  are fixed or stop growing. They are broadcast, but only after a bounded row count
  proves them small (:func:`bounded_broadcast`); past the bound the join falls back to
  a shuffle join.
* ``doc_line``, ``doc_header``, ``cart_line``, ``client`` and ``animal`` grow with the
  business. Their joins shuffle on the key.
* A key may hold a large share of the rows (the walk-in client shared by all sites is
  on many documents). Such keys are counted on a sample (:func:`hot_keys`) and salted
  over many tasks (:func:`left_join_salted`); only their few right-side rows are copied.
* Lines without a cart id (about 40%) cannot match a cart line. Their NULL keys are
  spread over many partitions instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.pricing import list_price, list_value
from vetload.functions.text import code_equals, contains_any

# Largest row count broadcast to every executor. The catalogue is about 60,000 price
# rows of a few hundred bytes at full volume, far below this.
MAX_BROADCAST_ROWS = 500_000

PRODUCT_LINE = "P"
SECTION_LEVEL = "Seccao"
FAMILY_LEVEL = "Familia"
SUBFAMILY_LEVEL = "SubFamilia"

# Keywords that select clinical products for the sales extract.
SECTION_KEYWORDS = ("Cardiologia", "Imagem")
FAMILY_KEYWORDS = ("Cirurgia", "Retorno", "Consulta")
# The parameterised extract also selects anaesthesia sections.
PARAM_SECTION_KEYWORDS = ("Anestesia", "Cardiologia", "Imagem")

_SPREAD = "__spread"

# Hot-key detection: a key holding at least this share of a sampled 1% of the rows,
# and seen at least HOT_KEY_MIN_COUNT times in the sample, is salted over SALT_BUCKETS
# tasks; at most HOT_KEY_MAX keys per column.
HOT_KEY_SUPPORT = 0.01
HOT_KEY_SAMPLE = 0.01
HOT_KEY_MIN_COUNT = 1000
HOT_KEY_MAX = 100
HOT_KEY_TRACKED = 4096  # values that a sketch follows; it misses none with a thousandth of the rows
SALT_BUCKETS = 64


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows. A larger table is returned unmarked,
    so the join that uses it shuffles instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def row_counts_below(tables: dict[str, DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> dict[str, bool]:
    """For each table, whether it has at most ``max_rows`` rows; one job for all of them.

    Each table contributes at most ``max_rows + 1`` rows to the count.
    """
    parts = [df.limit(max_rows + 1).groupBy().count().select(F.lit(name).alias("t"), "count")
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: r["count"] <= max_rows for r in union.collect()}


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when a size check proved it small, else leave it to shuffle."""
    return F.broadcast(df) if small else df


def hot_keys(df: DataFrame, columns: list[str], support: float = HOT_KEY_SUPPORT,
             fraction: float = HOT_KEY_SAMPLE, min_count: int = HOT_KEY_MIN_COUNT,
             max_keys: int = HOT_KEY_MAX, seed: int = 17) -> dict[str, list]:
    """Heavy hitters of each column, found on a sample by one job for all columns.

    Each task keeps a small frequent-items sketch per column; the sketches are merged.

    A value is hot when the sample holds it at least ``support`` of the time and at
    least ``min_count`` times (so a small table, which cannot be skewed enough to
    matter, has none). At most ``max_keys`` values per column are returned, most
    frequent first, so the list stays bounded whatever the table size. The list only
    chooses which keys are salted: every key, listed or not, still joins exactly, and
    unlisted heavy keys are left to adaptive execution's skew-join splitting.
    """
    sketches = [F.expr(f"approx_top_k(`{c}`, {max_keys + 1}, {HOT_KEY_TRACKED})") for c in columns]
    n, *tops = df.select(*columns).sample(fraction=fraction, seed=seed).agg(F.count("*"), *sketches).first()
    threshold = max(support * n, min_count)
    return {c: [item for item, count in top if item is not None and count >= threshold][:max_keys]
            for c, top in zip(columns, tops)}


def left_join_salted(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     hot: list | None = None, buckets: int = SALT_BUCKETS,
                     spread_by: Iterable[str] | None = None) -> DataFrame:
    """Left join on one key, with NULL keys and hot keys spread over ``buckets`` tasks.

    The join runs on ``(key, salt)``. Left rows whose key is NULL or hot get a salt from a
    hash of ``spread_by`` (all left columns by default); other rows get 0. Right rows of
    a hot key are repeated once per salt value, so every salted left row still meets its
    match; other right rows get salt 0. NULL keys never match, so they need no copies.
    Only the hot right rows are repeated: at most ``len(hot) * buckets`` extra rows.
    The right key column is dropped; the left key is kept.
    """
    hot = list(hot or [])
    cols = list(spread_by) if spread_by else left.columns
    key = F.col(left_key)
    salted = key.isNull() | key.isin(hot) if hot else key.isNull()
    salt = F.when(salted, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets))).otherwise(F.lit(0))
    lhs = left.withColumn(_SPREAD, salt.cast("long"))
    rhs = right.withColumnRenamed(right_key, left_key)
    rkey = F.col(left_key)
    # The right side's 0 is computed from its key: a literal 0 would be propagated into
    # a join filter by the optimizer, dropping the salt column from the shuffle keys.
    plain = F.array((rkey * F.lit(0)).cast("long"))
    if hot:
        copies = F.when(rkey.isin(hot), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long")))
        rhs = rhs.withColumn(_SPREAD, F.explode(copies.otherwise(plain)))
    else:
        rhs = rhs.withColumn(_SPREAD, F.explode(plain))
    return lhs.join(rhs, on=[left_key, _SPREAD], how="left").drop(_SPREAD)


def left_join_spread_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                           buckets: int = SALT_BUCKETS, spread_by: Iterable[str] | None = None) -> DataFrame:
    """Left join on one key where many left keys are NULL.

    NULL keys never match, but a plain shuffle join sends them all to one partition;
    here they scatter over ``buckets`` partitions (see :func:`left_join_salted`).
    """
    return left_join_salted(left, right, left_key, right_key, None, buckets, spread_by)


def product_lines(lines: DataFrame, line_type: str = PRODUCT_LINE) -> DataFrame:
    """Lines of one type (products by default), ignoring case and trailing spaces."""
    return lines.where(code_equals("TipoLinha", line_type))


def join_header_lines(headers: DataFrame, lines: DataFrame, line_type: str = PRODUCT_LINE) -> DataFrame:
    """Pair each document with its lines of one type; lines posted twice give two rows.

    Output: the header columns, then the line columns, with the line's animal renamed
    ``NumeroAnimalLinha``.
    """
    ln = product_lines(lines, line_type).withColumnRenamed("NumeroAnimal", "NumeroAnimalLinha")
    return headers.join(ln, headers["Id"] == ln["IdCabecalhoDocumentoVenda"], "inner")


def header_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line whose header exists (orphans dropped), with the header's columns."""
    ln = lines.withColumnRenamed("NumeroAnimal", "NumeroAnimalLinha")
    return headers.join(ln, headers["Id"] == ln["IdCabecalhoDocumentoVenda"], "inner")


def join_lookups(headers: DataFrame, company: DataFrame, client: DataFrame, hot: list | None = None) -> DataFrame:
    """Add ``Centro`` (company code by ``IdEmpresa``) and the client's ``CepCliente`` and
    ``BairroCliente``; unmatched or NULL keys give NULL and every header row stays.

    ``hot`` lists clients with very many documents; by default they are looked for.
    """
    comp = bounded_broadcast(company.select(F.col("Id").alias("IdEmpresa"), F.col("Sigla").alias("Centro")))
    cli = client.select(F.col("Numero").alias("NumeroCliente"), F.col("CEP").alias("CepCliente"),
                        F.col("BairroMorada").alias("BairroCliente"))
    out = headers.join(comp, on="IdEmpresa", how="left")
    hot = hot_keys(headers, ["NumeroCliente"])["NumeroCliente"] if hot is None else hot
    return left_join_salted(out, cli, "NumeroCliente", "NumeroCliente", hot)


def price_rows(price_list: DataFrame) -> DataFrame:
    """Price rows keyed for a join on ``(NumeroProduto, IdCentro)``."""
    return price_list.select("NumeroProduto", "IdCentro", "Pvp1", "Pvp4")


def join_price_list(lines_with_header: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add ``Pvp1`` and ``Pvp4`` of the price row for the line's product at the header's
    centre (``IdCentro``, not ``IdEmpresa``); NULL when there is none."""
    prices = bounded_broadcast(price_rows(price_list))
    return lines_with_header.join(prices, on=["NumeroProduto", "IdCentro"], how="left")


def priced_products(price_list: DataFrame, product: DataFrame) -> DataFrame:
    """Price rows with their product's code and description and the chosen list price.

    One row per price row. ``CodProduto`` and ``Produto`` are NULL when the product does
    not exist; ``PrecoLista`` is the membership price for ``Clube`` products, else
    ``Pvp1``. (Column names resolve case-insensitively, so it cannot be called ``PVP1``
    next to ``Pvp1``.)
    """
    prod = bounded_broadcast(product.select(
        F.col("Numero").alias("NumeroProduto"), F.col("Codigo").alias("CodProduto"),
        F.col("Descricao").alias("Produto")))
    return (price_rows(price_list).join(prod, on="NumeroProduto", how="left")
            .withColumn("PrecoLista", list_price("Produto", "Pvp1", "Pvp4")))


def join_product_via_price(lines_with_header: DataFrame, price_list: DataFrame,
                           product: DataFrame) -> DataFrame:
    """Reach the product through the price row at the header's centre: a line without a
    price row there has no product, even when its product exists."""
    priced = bounded_broadcast(priced_products(price_list, product).select(
        "NumeroProduto", "IdCentro", "CodProduto", "Produto", "PrecoLista", "Pvp1", "Pvp4"))
    return lines_with_header.join(priced, on=["NumeroProduto", "IdCentro"], how="left")


def with_list_value(lines_with_price: DataFrame) -> DataFrame:
    """Add ``ValorTotalLista``: the chosen list price ``PrecoLista`` times ``Quantidade``."""
    return lines_with_price.withColumn("ValorTotalLista", list_value("PrecoLista", "Quantidade"))


def join_cart_lines(lines: DataFrame, cart_line: DataFrame) -> DataFrame:
    """Add ``DataExecucao``, the cart line's time, by ``IdLinhaCarrinhoVendas``.

    Lines without a cart id are spread over partitions rather than shuffled to one.
    """
    cart = cart_line.select(F.col("Id").alias("IdLinhaCarrinhoVendas"),
                            F.col("DataCriacao").alias("DataExecucao"))
    return left_join_spread_nulls(lines, cart, "IdLinhaCarrinhoVendas", "IdLinhaCarrinhoVendas")


def join_known_animal(lines: DataFrame, animal: DataFrame, key: str, name: str, hot: list | None = None) -> DataFrame:
    """Add ``name``: the animal number in ``key`` if the animal table has it, else NULL.

    ``hot`` lists animals with very many lines; by default they are looked for.
    """
    hot = hot_keys(lines, [key])[key] if hot is None else hot
    known = animal.select(F.col("Numero").alias(key), F.col("Numero").alias(name))
    return left_join_salted(lines, known, key, key, hot)


def join_animal_roles(lines_with_header: DataFrame, animal: DataFrame, hot: dict[str, list] | None = None) -> DataFrame:
    """Look the animal up twice: ``AnimalDocumento`` by the header's animal and
    ``AnimalLinha`` by the line's animal; NULL when absent."""
    hot = hot_keys(lines_with_header, ["NumeroAnimal", "NumeroAnimalLinha"]) if hot is None else hot
    doc = join_known_animal(lines_with_header, animal, "NumeroAnimal", "AnimalDocumento", hot["NumeroAnimal"])
    return join_known_animal(doc, animal, "NumeroAnimalLinha", "AnimalLinha", hot["NumeroAnimalLinha"])


def resolve_animal(document_animal: Column | str = "AnimalDocumento",
                   line_animal: Column | str = "NumeroAnimalLinha") -> Column:
    """The document's animal when it exists in the animal table, else the line's animal
    as stored (unchecked)."""
    d = F.col(document_animal) if isinstance(document_animal, str) else document_animal
    ln = F.col(line_animal) if isinstance(line_animal, str) else line_animal
    return F.coalesce(d, ln)


def group_names(product_group: DataFrame, level: str, id_name: str, name: str) -> DataFrame:
    """The group rows of one level, as ``(id_name, name)``."""
    return (product_group.where(F.col("Nivel") == level)
            .select(F.col("Id").alias(id_name), F.col("Descricao").alias(name)))


def key_set(product_group: DataFrame, level: str, keywords: Iterable[str]) -> DataFrame:
    """Distinct ids of the groups of one level whose name contains any keyword (ignoring case)."""
    return (product_group.where((F.col("Nivel") == level) & contains_any("Descricao", keywords))
            .select("Id").distinct())


def semi_join_either(product: DataFrame, product_group: DataFrame,
                     section_keywords: Iterable[str] = SECTION_KEYWORDS,
                     family_keywords: Iterable[str] = FAMILY_KEYWORDS) -> DataFrame:
    """Products whose section is in the section key set or whose family is in the family
    key set; each product once, never duplicated.

    Each key set is distinct, so a left join against it adds at most one match flag per
    product; the OR of the two flags is the semi-join.
    """
    sections = bounded_broadcast(key_set(product_group, SECTION_LEVEL, section_keywords)
                                 .select(F.col("Id").alias("IdSeccao"), F.lit(True).alias("__in_sections")))
    families = bounded_broadcast(key_set(product_group, FAMILY_LEVEL, family_keywords)
                                 .select(F.col("Id").alias("IdFamilia"), F.lit(True).alias("__in_families")))
    flagged = (product.join(sections, on="IdSeccao", how="left")
               .join(families, on="IdFamilia", how="left"))
    keep = F.coalesce(F.col("__in_sections"), F.lit(False)) | F.coalesce(F.col("__in_families"), F.lit(False))
    return flagged.where(keep).select(*product.columns)


def key_sets(product_group: DataFrame,
             section_keywords: Iterable[str] = PARAM_SECTION_KEYWORDS,
             family_keywords: Iterable[str] = FAMILY_KEYWORDS) -> DataFrame:
    """The named id sets of the parameterised extract: ``Sections`` and ``Familias``."""
    sections = key_set(product_group, SECTION_LEVEL, section_keywords).select(
        F.lit("Sections").alias("set_name"), "Id")
    families = key_set(product_group, FAMILY_LEVEL, family_keywords).select(
        F.lit("Familias").alias("set_name"), "Id")
    return sections.unionByName(families)


def join_stay_lookups(stay: DataFrame, company: DataFrame, ward: DataFrame) -> DataFrame:
    """Add ``Unidade`` (company code by the stay's ``IdCentro``) and ``Zona`` (ward name
    by ``IdZona``); NULL when the key is NULL or unknown."""
    comp = bounded_broadcast(company.select(F.col("Id").alias("IdCentro"), F.col("Sigla").alias("Unidade")))
    zones = bounded_broadcast(ward.select(F.col("Id").alias("IdZona"), F.col("Descricao").alias("Zona")))
    return stay.join(comp, on="IdCentro", how="left").join(zones, on="IdZona", how="left")
