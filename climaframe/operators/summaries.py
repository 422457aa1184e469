"""Monthly summaries that are stored once and combined for any period.

A summary holds a quantile sketch of the month's readings and a sketch of its stations. Both merge, so a period of any length is
answered from its months, and their size does not depend on the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.functions.calendar import month_of, restrict_years, year_of

#: Keeps ranks within about 0.3 percent; the station sketch stays within about 3 percent, and is exact for small numbers.
QUANTILE_SIZE, STATION_BITS = 1000, 12


def monthly_summaries(temps: DataFrame, years: tuple[int, int]) -> DataFrame:
    """year, month, temperatures, stations: the sketches of each month with a reading."""
    return (restrict_years(temps, *years).where(F.col("value").isNotNull()).groupBy(year_of().alias("year"), month_of().alias("month"))
            .agg(F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("temperatures"), F.hll_sketch_agg("station", STATION_BITS).alias("stations")))


def rolling_temperatures(summaries: DataFrame, first_years: tuple[int, int] = (1950, 1985), length: int = 30) -> DataFrame:
    """first_year, month, p05, p50, p95, n_stations_est for each calendar month of each period of ``length`` years."""
    first, last = first_years
    starts = F.sequence(F.greatest(F.col("year") - (length - 1), F.lit(first)), F.least("year", F.lit(last)))
    periods = (summaries.where(F.col("year").between(first, last + length - 1)).withColumn("first_year", F.explode(starts)).groupBy("first_year", "month")
               .agg(F.kll_merge_agg_double("temperatures").alias("t"), F.hll_union_agg("stations").alias("s")))
    at = lambda q: F.kll_sketch_get_quantile_double("t", F.lit(q))
    return periods.select("first_year", "month", at(0.05).alias("p05"), at(0.5).alias("p50"), at(0.95).alias("p95"),
                          F.hll_sketch_estimate("s").alias("n_stations_est"))
