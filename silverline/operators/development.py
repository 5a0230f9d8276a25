"""How claims develop over deliveries: versions with their periods, loss triangles, frequencies.

All three first reduce the claims to distinct rows or grouped sums, so
repeated rows and large contracts cost partial aggregates, not long groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators.skew import ROWS_PER_TASK


def claim_history(claims: DataFrame) -> DataFrame:
    """Each claim id's versions with the period in which each was the known one.

    A version is every column but the id and the delivery date. It is valid
    from the first delivery of an unbroken run of the id's deliveries that
    carry it until the id's next delivery (NULL when there is none). A
    version that comes back later gets a new row; versions that differ
    within one delivery each have their own. Rows without an id are left out.
    The claims are counted first and dealt over so many tasks that each can
    sort its share in little memory, however many claims there are.
    """
    version = [c for c in claims.columns if c not in ("CLAIM_ID", "DELIVERY_DATE")]
    by_date = Window.partitionBy("CLAIM_ID").orderBy("DELIVERY_DATE")
    following = Window.partitionBy("CLAIM_ID").orderBy("_NO").rangeBetween(1, 1)
    by_version = Window.partitionBy("CLAIM_ID", *version).orderBy("_NO")
    return (
        claims.where(F.col("CLAIM_ID").isNotNull())
        .repartition(max(1, ceil(claims.count() / ROWS_PER_TASK)), "CLAIM_ID")
        .distinct()
        .withColumn("_NO", F.dense_rank().over(by_date))
        .withColumn("_NEXT", F.min("DELIVERY_DATE").over(following))
        .withColumn("_RUN", F.col("_NO") - F.row_number().over(by_version))
        .groupBy("CLAIM_ID", *version, "_RUN")
        .agg(F.min("DELIVERY_DATE").alias("VALID_FROM"), F.max_by("_NEXT", "_NO").alias("VALID_TO"))
        .drop("_RUN")
    )


def loss_triangle(claims: DataFrame, deliveries: Sequence[date]) -> DataFrame:
    """Claims and claimed money per loss month, as known at each of ``deliveries``.

    A claim counts with the rows of its latest delivery so far. Each
    delivery of a claim adds its figures and takes back those of the one
    before, so the figures known at a delivery are running totals of few
    grouped changes; no claim is repeated for later deliveries.
    """
    states = (
        claims.where(F.col("CLAIM_ID").isNotNull())
        .distinct()
        .groupBy("CLAIM_ID", "DELIVERY_DATE", F.trunc("DATE_OF_LOSS", "month").alias("LOSS_MONTH"))
        .agg(F.sum("AMOUNT").alias("_SUM"), F.count("AMOUNT").alias("_AMOUNTS"))
    )
    by_date = Window.partitionBy("CLAIM_ID").orderBy("DELIVERY_DATE")
    following = Window.partitionBy("CLAIM_ID").orderBy("_NO").rangeBetween(1, 1)
    states = states.withColumn("_NO", F.dense_rank().over(by_date)).withColumn(
        "_NEXT", F.min("DELIVERY_DATE").over(following)
    )
    change = F.explode(
        F.array(
            F.struct(F.col("DELIVERY_DATE").alias("AT"), F.lit(1).alias("SIGN")),
            F.struct(F.col("_NEXT").alias("AT"), F.lit(-1).alias("SIGN")),
        )
    )
    changes = (
        states.withColumn("_C", change)
        .where(F.col("_C.AT").isNotNull())
        .groupBy("LOSS_MONTH", F.col("_C.AT").alias("_AT"))
        .agg(
            F.sum("_C.SIGN").alias("_CLAIMS"),
            F.sum(F.col("_SUM") * F.col("_C.SIGN")).alias("_SUM"),
            F.sum(F.col("_AMOUNTS") * F.col("_C.SIGN")).alias("_AMOUNTS"),
        )
    )
    in_order = Window.partitionBy("LOSS_MONTH").orderBy("_AT")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    dates = F.array(*[F.lit(d) for d in deliveries]).cast("array<date>")
    known = (
        changes.withColumn("CLAIMS", F.sum("_CLAIMS").over(so_far))
        .withColumn("_TOTAL", F.coalesce(F.sum("_SUM").over(so_far), F.lit(0)))
        .withColumn("_N", F.sum("_AMOUNTS").over(so_far))
        .withColumn("_UNTIL", F.lead("_AT").over(in_order))
        .where(F.col("CLAIMS") > 0)
    )
    until_next = F.filter(dates, lambda d: (d >= F.col("_AT")) & (F.col("_UNTIL").isNull() | (d < F.col("_UNTIL"))))
    return known.select(
        "LOSS_MONTH",
        F.explode(until_next).alias("DELIVERY_DATE"),
        "CLAIMS",
        F.when(F.col("_N") > 0, F.col("_TOTAL")).cast("decimal(26,5)").alias("INCURRED"),
    )


def claim_frequency(claims: DataFrame, contracts: DataFrame, months: Sequence[date]) -> DataFrame:
    """Claims per contract in force, for each loss month of ``months`` (first days of months).

    A contract id is in force in a month that one of its insured periods
    touches. Only claims whose contract is in force in the loss month count.
    """
    start, end = F.trunc("INSURED_PERIOD_FROM", "month"), F.col("INSUDRED_PERIOD_TO")
    all_months = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    in_force = (
        contracts.where(F.col("CONTRACT_ID").isNotNull() & (F.col("INSURED_PERIOD_FROM") <= end))
        .select("CONTRACT_ID", F.explode(F.filter(all_months, lambda m: (m >= start) & (m <= end))).alias("LOSS_MONTH"))
        .distinct()
    )
    losses = (
        claims.where(F.col("CLAIM_ID").isNotNull() & F.col("DATE_OF_LOSS").isNotNull())
        .select("CLAIM_ID", F.col("CONTRAT_ID").alias("CONTRACT_ID"), F.trunc("DATE_OF_LOSS", "month").alias("LOSS_MONTH"))
        .distinct()
    )
    covered = losses.join(in_force, ["CONTRACT_ID", "LOSS_MONTH"], "left_semi")
    counted = covered.groupBy("LOSS_MONTH").agg(F.count_distinct("CLAIM_ID").alias("CLAIMS"))
    contracts_per_month = in_force.groupBy("LOSS_MONTH").agg(F.count(F.lit(1)).alias("CONTRACTS_IN_FORCE"))
    every_month = claims.sparkSession.createDataFrame([(m,) for m in months], "LOSS_MONTH date")
    out = every_month.join(contracts_per_month, "LOSS_MONTH", "left").join(counted, "LOSS_MONTH", "left")
    out = out.na.fill(0, ["CONTRACTS_IN_FORCE", "CLAIMS"])
    frequency = F.when(F.col("CONTRACTS_IN_FORCE") > 0, F.col("CLAIMS") / F.col("CONTRACTS_IN_FORCE"))
    return out.select("LOSS_MONTH", "CONTRACTS_IN_FORCE", "CLAIMS", frequency.cast("double").alias("FREQUENCY"))


def reserve_estimate(triangle: DataFrame) -> DataFrame:
    """Each loss month's money as last known and as it will probably end (chain ladder), from its ``loss_triangle``.

    Of several deliveries in a calendar month the last counts. A loss month's
    AGE is the months from it to the delivery. The factor of an age is how
    much money grew to the next age, over the loss months known at both; it is
    1 if there are none. ULTIMATE applies the factors of all ages still to
    come. The triangle has a row per month and delivery, so it is small.
    """
    age = F.months_between(F.trunc("DELIVERY_DATE", "month"), "LOSS_MONTH").cast("int")
    known = triangle.where(F.col("LOSS_MONTH").isNotNull()).withColumn("AGE", age).where("AGE >= 0")
    month = triangle.groupBy(F.trunc("DELIVERY_DATE", "month")).agg(F.max("DELIVERY_DATE").alias("DELIVERY_DATE"))
    known = known.join(month.select("DELIVERY_DATE"), "DELIVERY_DATE", "left_semi")
    known = known.select("LOSS_MONTH", "AGE", F.coalesce("INCURRED", F.lit(0)).cast("decimal(26,5)").alias("INCURRED"))
    following = known.select("LOSS_MONTH", (F.col("AGE") - 1).alias("AGE"), F.col("INCURRED").alias("_NEXT"))
    factors = known.join(following, ["LOSS_MONTH", "AGE"], "left").groupBy("AGE").agg(
        F.sum(F.when(F.col("_NEXT").isNotNull(), F.col("INCURRED"))).cast("double").alias("_FROM"), F.sum("_NEXT").cast("double").alias("_TO")
    )
    factor = F.coalesce(F.when(F.col("_FROM") != 0, F.col("_TO") / F.col("_FROM")), F.lit(1.0))
    still_to_come = Window.orderBy(F.desc("AGE")).rowsBetween(Window.unboundedPreceding, 0)
    factors = factors.select("AGE", F.product(factor).over(still_to_come).alias("_FACTOR"))
    latest = known.groupBy("LOSS_MONTH").agg(F.max(F.struct("AGE", "INCURRED")).alias("_L")).select("LOSS_MONTH", "_L.*")
    return latest.join(factors, "AGE").select(
        "LOSS_MONTH", "AGE", "INCURRED", (F.col("INCURRED").cast("double") * F.col("_FACTOR")).alias("ULTIMATE")
    )
