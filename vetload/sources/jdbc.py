"""Reading source tables or query results from a relational database over JDBC.

A large table is read in parallel: Spark splits ``partition_column`` between
``lower_bound`` and ``upper_bound`` into ``num_partitions`` ranges and opens one
connection per range, each fetching ``fetch_size`` rows per round trip. Connection
options (user, password) are passed through and never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 50_000


def jdbc_options(url: str, table: str | None = None, query: str | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int = DEFAULT_FETCH_SIZE, driver: str | None = None,
                 properties: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for one JDBC read.

    Give a ``table`` (or a parenthesised subquery with an alias) or a ``query``. Spark
    cannot split a ``query`` by a partition column, so a partitioned read needs ``table``.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    opts = {"url": url, "fetchsize": str(fetch_size)}
    if table is not None:
        opts["dbtable"] = table
    else:
        opts["query"] = query
    if partition_column is not None:
        if query is not None:
            raise ValueError("a partitioned read needs a table, not a query")
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    if driver:
        opts["driver"] = driver
    opts.update(properties or {})
    return opts


def jdbc_extract(spark: SparkSession, url: str, **kwargs) -> DataFrame:
    """Read a table or query result from a database as a (partitioned) DataFrame.

    Keyword arguments are those of :func:`jdbc_options`.
    """
    return spark.read.format("jdbc").options(**jdbc_options(url, **kwargs)).load()


def jdbc_tables(spark: SparkSession, url: str, names: dict[str, dict], **common) -> dict[str, DataFrame]:
    """Read several source tables; ``names`` maps our table name to its read options
    (for example ``{"doc_line": {"table": "sales.invoice_lines", "partition_column":
    "IdCabecalhoDocumentoVenda", ...}}``)."""
    return {name: jdbc_extract(spark, url, **{**common, **opts}) for name, opts in names.items()}
