"""How many alerts other limits would raise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carpulse.functions.columns import gear_rule
from carpulse.operators.enrichment import enriched_counts


def limits_broken(value: str, step: int, highest: int) -> Column:
    """How many of the limits 0, ``step``, ... ``highest`` a value lies above; none if it is null."""
    above = F.coalesce(F.ceil(F.col(value) / step), F.lit(0)).cast("int")
    return F.greatest(F.lit(0), F.least(above, F.lit(highest // step + 1)))


def threshold_grid(
    readings: DataFrame, profile: DataFrame, speed_step: int = 10, top_speed: int = 200, rpm_step: int = 500, top_rpm: int = 8000
) -> DataFrame:
    """All-rule and any-rule alert counts of the enriched readings for every pair of speed and rpm limits.

    Each reading is counted once, in a table of how many speed limits and how many
    rpm limits it breaks. That table has a few hundred cells, whatever the data;
    running sums over it give the counts for all pairs of limits.
    """
    counts = enriched_counts(
        readings, profile, speeds=limits_broken("speed", speed_step, top_speed), rpms=limits_broken("rpm", rpm_step, top_rpm),
        gear=F.coalesce(gear_rule(), F.lit(False)))
    held = counts.groupBy("speeds", "rpms").agg(
        F.sum(F.when(F.col("gear"), F.col("rows")).otherwise(0)).alias("geared"), F.sum("rows").alias("rows"))
    n_speeds, n_rpms = top_speed // speed_step + 2, top_rpm // rpm_step + 2
    cells = readings.sparkSession.range(n_speeds * n_rpms).select(
        F.floor(F.col("id") / n_rpms).cast("int").alias("speeds"), (F.col("id") % n_rpms).cast("int").alias("rpms"))
    cells = cells.join(held, ["speeds", "rpms"], "left").fillna(0, ["geared", "rows"])

    # A limit with the number i is broken by the cells above i and kept by the others.
    def summed(cells: DataFrame, along: str, across: str) -> DataFrame:
        up = Window.partitionBy(across).orderBy(along)
        broken = up.rowsBetween(1, Window.unboundedFollowing)
        kept = up.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return cells.select(
            "speeds", "rpms", F.coalesce(F.sum("geared").over(broken), F.lit(0)).alias("geared"),
            F.sum("calm").over(kept).alias("calm"), F.sum("total").over(up.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))

    cells = cells.select("speeds", "rpms", "geared", (F.col("rows") - F.col("geared")).alias("calm"), F.col("rows").alias("total"))
    cells = summed(summed(cells, "speeds", "rpms"), "rpms", "speeds")
    return cells.where((F.col("speeds") < n_speeds - 1) & (F.col("rpms") < n_rpms - 1)).select(
        (F.col("speeds") * speed_step).alias("speed_limit"), (F.col("rpms") * rpm_step).alias("rpm_limit"),
        F.col("geared").alias("alerts_all"), (F.col("total") - F.col("calm")).alias("alerts_any"))
