"""For auditors and controllers: a sample of payments in proportion to their amounts,
and what moved a corridor's rate from month to month."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fxcorridor.functions import SUCCESS, total
from fxcorridor.operators import rates
from fxcorridor.operators.joins import broadcast_if_small
from fxcorridor.operators.lines import kept_dated_lines
from fxcorridor.session import checkpointed
from fxcorridor.sources.tables import load_tables

SAMPLING_POINTS = 500


def with_cents_before(payments: DataFrame) -> DataFrame:
    """Add ``before``, the cents of all payments with a smaller txn_id.

    Payments are sorted in ranges; only the sums of whole ranges are added up in one place."""
    ranged = checkpointed(payments.repartitionByRange("txn_id").withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum("amount_cents").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(broadcast_if_small(starts), "_range")
            .withColumn("before", F.col("_start") + F.coalesce(F.sum("amount_cents").over(within), F.lit(0))).drop("_range", "_start"))


def payment_audit_sample(spark: SparkSession, data_dir: str, points: int = SAMPLING_POINTS, start: float = 0.5) -> DataFrame:
    """Successful payments drawn for audit, each with a chance in proportion to its USD
    amount: ``points`` lie at equal distances, from a share ``start`` of the first one on,
    along all payments laid end to end. Whole numbers keep the places exact."""
    usd = F.col("s_amount_usd")
    finite = ~F.isnan(usd) & (usd >= 0.01) & (usd < float("inf"))
    payments = (load_tables(spark, data_dir).payments.where((F.col("status") == SUCCESS) & finite)
                .groupBy("txn_id").agg(F.round(F.max(usd) * 100).cast("bigint").alias("amount_cents")))
    laid_out = checkpointed(with_cents_before(payments))
    cents = laid_out.agg(F.sum("amount_cents")).first()[0] or 1
    share = Fraction(str(start))
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")

    def points_before(cent: Column) -> Column:
        above = cent.cast("decimal(19,0)") * F.lit(str(points * share.denominator)).cast("decimal(18,0)") - whole(share.numerator * cents)
        unit = cents * share.denominator
        return F.when(above <= 0, F.lit(0)).otherwise(F.call_function("div", above + whole(unit - 1), whole(unit)))

    hits = points_before(F.col("before") + F.col("amount_cents")) - points_before(F.col("before"))
    return laid_out.withColumn("hits", hits.cast("bigint")).where("hits > 0").select(
        "txn_id", "amount_cents", "hits", F.least(F.lit(1.0), F.lit(float(points)) * F.col("amount_cents") / F.lit(float(cents)))
        .alias("inclusion_probability"))


def corridor_rate_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each corridor's monthly weighted rate, split by partner and leg into
    changed rates (``rate_effect``) and shifted volume (``mix_effect``)."""
    t = load_tables(spark, data_dir)
    kept = kept_dated_lines(t.payments, t.corridors)
    segment = ("partner_code", "leg")
    per_file = kept.groupBy("source_file", *rates.CORRIDOR, F.trunc("processed_date", "month").alias("month"),
                            F.when(F.col("is_inverse"), "inverse").otherwise("standard").alias("leg")).agg(
        total("weight").alias("v"), total("term").alias("terms"))
    files = t.extract_files.select(F.col("file_name").alias("source_file"), "partner_code")
    monthly = checkpointed(per_file.join(files, "source_file", "left").groupBy("month", *rates.CORRIDOR, *segment).agg(
        F.sum("v").alias("v"), F.sum("terms").alias("terms")))
    following = monthly.select("month", *rates.CORRIDOR).distinct().withColumn(
        "next", F.lead("month").over(Window.partitionBy(*rates.CORRIDOR).orderBy("month")))
    first = following.groupBy(*rates.CORRIDOR).agg(F.min("month").alias("first"))
    # Each month's segments stand beside those of the month before.
    now = monthly.join(first, list(rates.CORRIDOR)).where("month > first").select("month", *rates.CORRIDOR, *segment, F.lit(1).alias("side"), "v", "terms")
    before = monthly.join(following, ["month", *rates.CORRIDOR]).where("next IS NOT NULL").select(
        F.col("next").alias("month"), *rates.CORRIDOR, *segment, F.lit(0).alias("side"), "v", "terms")
    both = now.unionByName(before)
    of_side = lambda column, side: F.sum(F.when(F.col("side") == side, F.col(column)))
    sums = [of_side(column, side).alias(f"{column}{side}") for column in ("v", "terms") for side in (0, 1)]
    corridor = both.groupBy("month", *rates.CORRIDOR).agg(*sums).select(
        "month", *rates.CORRIDOR, F.col("v0").alias("all0"), F.col("v1").alias("all1"),
        ((F.try_divide("terms0", "v0") + F.try_divide("terms1", "v1")) / 2).alias("middle"))
    rows = both.groupBy("month", *rates.CORRIDOR, *segment).agg(*sums).join(corridor, ["month", *rates.CORRIDOR])
    w0, w1, r0, r1 = (F.try_divide(*pair) for pair in (("v0", "all0"), ("v1", "all1"), ("terms0", "v0"), ("terms1", "v1")))
    has0, has1 = (F.coalesce(F.col(v) != 0, F.lit(False)) for v in ("v0", "v1"))
    middle, nothing = F.col("middle"), F.lit(0.0)
    alone = F.when(has1, w1 * (r1 - middle)).otherwise(nothing) - F.when(has0, w0 * (r0 - middle)).otherwise(nothing)
    finite = lambda effect: F.when(F.abs(effect) < float("inf"), effect)
    return rows.select(
        "month", *rates.CORRIDOR, *segment,
        finite(F.when(has0 & has1, (w0 + w1) / 2 * (r1 - r0)).otherwise(nothing)).alias("rate_effect"),
        finite(F.when(has0 & has1, (w1 - w0) * ((r0 + r1) / 2 - middle)).otherwise(alone)).alias("mix_effect"))
