"""Grouping, reshaping and summary statistics.

Every aggregate here groups on a handful of low-cardinality keys (class, centre,
year, month), so Spark's partial aggregation collapses each task's rows to at most
one row per group before the shuffle: a clinic holding a third of the rows costs no
more than any other. Results are bounded by classes x centres x months.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetload.functions.text import parse_money, period_label
from vetload.operators.validate import resolve_centre, resolve_measure

CLASS = "Classificacao"
CENTRE = "Centro"
YEAR = "Ano"
MONTH = "Mes"
PERIOD = "Periodo"
COUNT = "Contagem"
HOURS_TOTAL = "Total_Horas"
HOURS = "hora"


def _keys_present(*names: str) -> Column:
    cond = None
    for n in names:
        term = F.col(n).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def measure_column(df: DataFrame) -> Column:
    """The hours measure of ``df`` as a number (money text is parsed, failures are 0)."""
    name, needs_parse = resolve_measure(df.schema)
    return parse_money(name) if needs_parse else F.col(name)


def _hours_sum(measure: Column) -> Column:
    return F.coalesce(F.sum(measure), F.lit(0))


def monthly_count(df: DataFrame) -> DataFrame:
    """Rows per centre, year and month, ordered by year, month and centre.

    The centre column is chosen by name (:func:`resolve_centre`) and output as
    ``Centro``. Rows with a NULL centre, year or month are left out. Columns:
    ``Centro, Ano, Mes, Contagem, Periodo``.
    """
    centre = resolve_centre(df.columns)
    out = (df.where(_keys_present(centre, YEAR, MONTH))
           .groupBy(F.col(centre).alias(CENTRE), YEAR, MONTH)
           .agg(F.count(F.lit(1)).alias(COUNT)))
    return (out.withColumn(PERIOD, period_label(YEAR, MONTH))
            .orderBy(YEAR, MONTH, CENTRE))


def monthly_hours(df: DataFrame) -> DataFrame:
    """Summed hours per centre, year and month, ordered by year, month and centre.

    The measure is chosen by name (:func:`resolve_measure`); the sum is exact in decimal
    and 0 when every value is 0. Columns: ``Centro, Ano, Mes, Total_Horas, Periodo``.
    """
    centre = resolve_centre(df.columns)
    measure = measure_column(df)
    out = (df.where(_keys_present(centre, YEAR, MONTH))
           .groupBy(F.col(centre).alias(CENTRE), YEAR, MONTH)
           .agg(_hours_sum(measure).alias(HOURS_TOTAL)))
    return (out.withColumn(PERIOD, period_label(YEAR, MONTH))
            .orderBy(YEAR, MONTH, CENTRE))


def workload_totals(prepared: DataFrame, by_class: bool = True) -> DataFrame:
    """Line counts and summed hours per (class,) centre, year and month, in one aggregate.

    Rows whose centre, year or month is NULL are left out; the centre is grouped as it
    stands. Columns: ``[Classificacao,] Centro, Ano, Mes, Periodo, Contagem, Total_Horas``.
    """
    keys = ([CLASS] if by_class else []) + [CENTRE, YEAR, MONTH]
    cond = _keys_present(CENTRE, YEAR, MONTH)
    if by_class:
        cond = cond & F.col(CLASS).isNotNull()
    out = (prepared.where(cond)
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias(COUNT), _hours_sum(F.col(HOURS)).alias(HOURS_TOTAL)))
    return out.select(*keys, period_label(YEAR, MONTH).alias(PERIOD), COUNT, HOURS_TOTAL)


def periods_of(long_table: DataFrame) -> list[str]:
    """The distinct non-NULL periods of a monthly table, in time order.

    The table is an aggregate (at most one row per centre and month), so the list is small.
    """
    rows = long_table.where(F.col(PERIOD).isNotNull()).select(PERIOD).distinct().collect()
    return sorted(r[0] for r in rows)


def period_cells(long_table: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with a ``period -> sum`` map for each value column (named after it).

    The maps hold at most one entry per month, so rows stay small; this replaces a
    pivot, whose per-value aggregate expressions are slow to plan and run.
    """
    sums = long_table.where(F.col(PERIOD).isNotNull()).groupBy(*keys, PERIOD).agg(*[F.sum(v).alias(v) for v in values])
    return sums.groupBy(*keys).agg(*[
        F.map_from_entries(F.collect_list(F.struct(F.col(PERIOD), F.col(v)))).alias(v) for v in values])


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matrix_from_cells(cells: DataFrame, value: str, periods: Sequence[str], value_type,
                      index: str = CENTRE) -> DataFrame:
    """Project a ``period -> sum`` map column into one column per period, 0 when absent."""
    zero = f"CAST(0 AS {value_type.simpleString()})"
    exprs = [_quote(index)] + [
        f"coalesce({_quote(value)}[{_text_literal(p)}], {zero}) AS {_quote(p)}" for p in periods]
    return cells.selectExpr(*exprs)


def period_pivot(long_table: DataFrame, value: str = COUNT, periods: Sequence[str] | None = None,
                 index: str = CENTRE) -> DataFrame:
    """Turn a monthly table into a centre x period matrix of sums, 0 in empty cells.

    Period columns follow ``Centro`` in time order; rows are in centre order. Without an
    explicit period list the periods present are used. A table lacking the needed
    columns, or without periods, is returned unchanged.
    """
    if any(c not in long_table.columns for c in (index, PERIOD, value)):
        return long_table
    if periods is None:
        periods = periods_of(long_table)
    periods = sorted(periods)
    if not periods:
        return long_table
    value_type = long_table.schema[value].dataType
    cells = period_cells(long_table, [index], [value])
    return matrix_from_cells(cells, value, periods, value_type, index).orderBy(index)


def sort_monthly(monthly: DataFrame) -> DataFrame:
    """Order a monthly table by year, month and centre."""
    return monthly.orderBy(YEAR, MONTH, CENTRE)


def sort_matrix(matrix: DataFrame, index: str = CENTRE) -> DataFrame:
    """Put period columns in time order after the index column, rows in index order."""
    periods = sorted(c for c in matrix.columns if c != index)
    return matrix.select(index, *periods).orderBy(index)


def class_distribution(classified: DataFrame) -> DataFrame:
    """Rows per non-NULL class, largest first. Columns: ``Classificacao, count``."""
    return (classified.where(F.col(CLASS).isNotNull()).groupBy(CLASS).count()
            .orderBy(F.desc("count"), F.asc(CLASS)))


def exact_mean(c: str) -> Column:
    """Mean as a double from the exact decimal sum; a decimal ``avg`` would round the
    mean to six places first."""
    return (F.sum(c).cast("double") / F.count(c).cast("double")).alias("mean_hours")


def hours_summary(prepared: DataFrame) -> DataFrame:
    """One row: all rows, distinct hour values and mean hours (as a double)."""
    return prepared.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct(HOURS).alias("n_distinct_hours"),
                        exact_mean(HOURS))


def mean_hours_by_class(prepared: DataFrame) -> DataFrame:
    """Mean hours per class (as a double), repeats included."""
    return prepared.where(F.col(CLASS).isNotNull()).groupBy(CLASS).agg(exact_mean(HOURS))


def distinct_classes(classified: DataFrame) -> DataFrame:
    """The non-NULL classes present, ascending in binary string order."""
    return classified.select(CLASS).where(F.col(CLASS).isNotNull()).distinct().orderBy(CLASS)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop repeated rows across all columns; NULLs compare equal, text exactly."""
    return df.distinct()


def class_slice(report: DataFrame, label: str) -> DataFrame:
    """The rows of one class, compared exactly."""
    return report.where(F.col(CLASS) == F.lit(label))


def sum_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """One row with the sum of each named column (for cross-checking reports)."""
    return df.agg(*[F.sum(n).alias(n) for n in names])
