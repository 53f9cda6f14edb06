"""Plans for rooms and staff: how many procedures ran at once, and the hours to expect.

Both work on sums: procedures are added up per second before they are put in order, and
forecasts start from monthly totals. No task holds more than one day, or one clinic's
months, of single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetload.functions.datetime import as_wall_clock
from vetload.functions.text import period_label
from vetload.operators.rules import CLASS_COLUMN

# First month to forecast, and how many.
FORECAST_START = "2026-07"
FORECAST_MONTHS = 6
SERIES = (CLASS_COLUMN, "Centro")


def procedure_peaks(prepared: DataFrame) -> DataFrame:
    """The most procedures under way at once, per centre, class and day.

    Each prepared row with a centre, an execution time and standard hours is a procedure
    that starts at ``DataExecucao`` and lasts ``hora``; one that runs past midnight counts on
    both days. ``Pico`` is the day's highest number at one moment, ``Inicio_Pico`` the first
    such moment, ``Segundos`` the procedures' time within the day.
    """
    keys = ["Centro", CLASS_COLUMN, "Dia"]
    start, end, day = F.col("start"), F.col("end"), F.col("Dia")
    procedures = (prepared.where("Centro is not null and hora > 0")
                  .select("Centro", CLASS_COLUMN, as_wall_clock(prepared, "DataExecucao").alias("start"),
                          (F.col("hora") * 3600).cast("int").alias("seconds"))
                  .where("start is not null")
                  .withColumn("end", F.timestamp_add("SECOND", F.col("seconds"), start)))
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), end))
    parts = (procedures.withColumn("Dia", F.explode(F.sequence(F.to_date(start), last_day)))
             .select(*keys, F.greatest(start, day.cast("timestamp_ntz")).alias("start"),
                     F.least(end, F.date_add(day, 1).cast("timestamp_ntz")).alias("end")))
    length = F.timestamp_diff("MICROSECOND", start, end)
    changes = F.array(F.struct(start.alias("moment"), F.lit(1).alias("change"), length.alias("length")),
                      F.struct(end.alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length")))
    moments = (parts.select(*keys, F.inline(changes)).groupBy(*keys, "moment")
               .agg(F.sum("change").alias("change"), F.sum("length").alias("length")))
    busy = moments.withColumn("active", F.sum("change").over(Window.partitionBy(*keys).orderBy("moment")))
    peak = F.min(F.struct((-F.col("active")).alias("n"), "moment"))  # the highest number, then the earliest moment
    return (busy.groupBy(*keys).agg(peak.alias("peak"), F.sum("length").alias("length"))
            .select(*keys, (-F.col("peak.n")).alias("Pico"), F.col("peak.moment").alias("Inicio_Pico"),
                    F.expr("length div 1000000").alias("Segundos")))


def workload_forecast(report: DataFrame, start: str = FORECAST_START, months: int = FORECAST_MONTHS) -> DataFrame:
    """Expected standard hours per class and centre for the ``months`` (1 to 12) from ``start`` (``YYYY-MM``) on.

    Takes the per-class long report. A forecast lies between the mean month of the year
    before ``start`` and the same month one year earlier. How far it leans to the latter is
    learnt per class: it is the share that would have been best for that last year, seen
    from the year before it. So seasonal classes repeat their year, and others stay at
    their level. Months without a row count as 0 hours. ``Horas_Reais`` holds the hours
    reported since, for comparison; they don't affect the forecast.
    """
    if not 1 <= months <= 12:
        raise ValueError("months must be from 1 to 12")
    year, month = map(int, start.split("-"))
    first = year * 12 + month - 1
    # months are numbered from the first one to forecast, so history is negative
    numbered = report.withColumn("month", F.col("Ano") * 12 + F.col("Mes") - 1 - first).where(F.col("month") < months)
    recent = F.when(F.col("month") >= -24, F.struct("month", "Total_Horas"))
    series = (numbered.groupBy(*SERIES).agg(F.min("month").alias("since"), F.map_from_entries(F.collect_list(recent)).alias("hours"))
              .where("since < 0"))

    def span(begin: int, end: int):
        return F.transform(F.sequence(F.lit(begin), F.lit(end)),
                           lambda m: F.coalesce(F.try_element_at("hours", m), F.lit(0)).cast("double"))

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    years = (series.withColumn("before", span(-24, -13)).withColumn("last", span(-12, -1))
             .withColumn("level_before", total(F.col("before")) / 12).withColumn("level", total(F.col("last")) / 12))
    by_class = Window.partitionBy(CLASS_COLUMN)
    level = F.col("level_before")
    together = F.sum(total(F.zip_with("before", "last", lambda b, x: (b - level) * (x - level)))).over(by_class)
    alone = F.sum(total(F.transform("before", lambda b: (b - level) * (b - level)))).over(by_class)
    seasonal = F.when(alone > 0, F.least(F.greatest(together / alone, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    forecasts = (years.withColumn("seasonal", seasonal)
                 .select("*", F.posexplode(F.slice("last", 1, months)).alias("ahead", "year_earlier")))
    number = F.col("ahead") + first
    return forecasts.select(
        *SERIES, period_label(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int")).alias("Periodo"),
        (F.col("level") + F.col("seasonal") * (F.col("year_earlier") - F.col("level"))).alias("Horas_Previstas"),
        F.coalesce(F.try_element_at("hours", "ahead"), F.lit(0)).cast("decimal(14,2)").alias("Horas_Reais"))
