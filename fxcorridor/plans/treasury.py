"""How much open currency positions could lose overnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import SUCCESS, is_finite_positive, nan_to_null, total
from fxcorridor.operators.lines import with_processed_time
from fxcorridor.session import checkpointed
from fxcorridor.sources.tables import load_tables

USD = "USD"
CONFIDENCE_PERCENT = 95


def daily_positions(payments: DataFrame) -> DataFrame:
    """Per day and currency: USD paid in less USD paid out, and the median USD value of
    one unit. Rates are counted first, so a day's median holds each rate once."""
    dated = with_processed_time(payments.where(F.col("status") == SUCCESS)).where(F.col("processed_date").isNotNull())
    code = lambda name: F.upper(F.regexp_replace(name, r"^\s+|\s+\z", "")).alias("currency")
    nothing = F.lit(None).cast("double")
    sides = dated.select("processed_date", F.inline(F.array(
        F.struct(code("s_fx"), nan_to_null("s_amount_usd").alias("usd"), F.when(is_finite_positive("s_fx_to_usd"), F.col("s_fx_to_usd")).alias("rate")),
        F.struct(code("r_fx"), (-nan_to_null("r_amount_usd")).alias("usd"), nothing.alias("rate")))))
    per_rate = sides.groupBy("processed_date", "currency", "rate").agg(total("usd").alias("usd"), F.count("*").alias("lines"))
    return per_rate.groupBy("processed_date", "currency").agg(
        F.sum("usd").alias("position"), F.percentile("rate", F.lit(0.5), F.col("lines")).alias("value"))


def currency_value_at_risk_daily(spark: SparkSession, data_dir: str, percent: int = CONFIDENCE_PERCENT) -> DataFrame:
    """Loss of each day's positions that ``percent`` of all currency moves seen so far
    would not exceed, and the greatest loss.

    Only days and currencies are combined, never lines; both are few whatever the
    number of payments.
    """
    known = checkpointed(daily_positions(load_tables(spark, data_dir).payments))
    days = [row[0] for row in known.select("processed_date").distinct().orderBy("processed_date").collect()]
    if not days:
        return spark.createDataFrame([], "processed_date date, scenarios bigint, var_95 double, worst_loss double")
    every_day = known.where("currency IS NOT NULL").select("currency").distinct().withColumn("processed_date", F.explode(F.lit(days)))
    by_day = Window.partitionBy("currency").orderBy("processed_date")
    table = (every_day.join(known, ["currency", "processed_date"], "left")
             .withColumn("value", F.last("value", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("move", F.when(F.col("currency") == USD, 0.0).otherwise(F.coalesce(F.col("value") / F.lag("value").over(by_day) - 1, F.lit(0.0)))))
    table = checkpointed(table.where(F.col("processed_date") > F.lit(days[0])))
    scenarios = table.select("currency", F.col("processed_date").alias("scenario"), "move")
    losses = (table.select("processed_date", "currency", F.coalesce("position", F.lit(0.0)).alias("position"))
              .join(scenarios, "currency").where("scenario <= processed_date")
              .groupBy("processed_date", "scenario").agg((-F.sum(F.col("position") * F.col("move"))).alias("loss")))
    ranked = losses.groupBy("processed_date").agg(F.count("*").alias("scenarios"), F.sort_array(F.collect_list("loss")).alias("losses"))
    enough = F.expr(f"int((scenarios * {percent} + 99) div 100)")
    return ranked.select("processed_date", "scenarios", F.element_at("losses", enough).alias("var_95"), F.element_at("losses", -1).alias("worst_loss"))
