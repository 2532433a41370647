"""Groups of airlines that regularly serve the same airports on the same days."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.log_lines import with_valid_dates
from contrail.plans.log_reports import GROUP, cleaned_log
from contrail.sources.writers import stored


def frequent_airline_groups(lines: DataFrame, one_in: int = 50) -> DataFrame:
    """``airlines, airport_days, share`` of each set of two or more airlines that at least one in ``one_in`` airport-days has.

    An airport-day is listed once with its distinct airlines. Spark's FP-growth finds the
    sets in parallel, without trying those that have a rare part.
    """
    served = with_valid_dates(cleaned_log(lines)).filter(F.col("airline").isNotNull())
    # One short list per airport-day: its airlines, not its lines.
    days = stored(served.groupBy(*GROUP).agg(F.collect_set("airline").alias("airlines")).select("airlines"), "airport_days")
    total = days.count()
    # A little below the least share, which is compared exactly afterwards.
    found = FPGrowth(itemsCol="airlines", minSupport=(1 - 1e-9) / one_in).fit(days).freqItemsets if total else None
    if found is None:
        return days.select("airlines", F.lit(0).cast("bigint").alias("airport_days"), F.lit(0.0).alias("share"))
    found = found.filter((F.size("items") > 1) & (F.col("freq") * one_in >= total))
    return found.select(F.array_sort("items").alias("airlines"), F.col("freq").alias("airport_days"), (F.col("freq") / total).alias("share"))
