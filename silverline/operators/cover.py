"""Cover of contracts over time, and likely contracts of claims that name none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cover_timeline(contracts: DataFrame, claims: DataFrame) -> DataFrame:
    """Stretches of days with equal cover per contract id, from its first to its last covered day.

    Each period adds one cover at its start and takes it back after its end;
    the running total of these few changes is the cover. COVERS 0 is a gap, 2
    or more an overlap. CLAIM_ROWS counts the claims with a loss in the stretch:
    they are summed per day and put in line with the changes, so no claim is compared with every stretch.
    """
    periods = contracts.where("CONTRACT_ID IS NOT NULL AND INSURED_PERIOD_FROM <= INSUDRED_PERIOD_TO").distinct()
    change = F.explode(
        F.array(
            F.struct(F.col("INSURED_PERIOD_FROM").alias("DAY"), F.lit(1).alias("BY")),
            F.struct(F.date_add("INSUDRED_PERIOD_TO", 1).alias("DAY"), F.lit(-1).alias("BY")),
        )
    )
    changes = periods.select("CONTRACT_ID", change.alias("C")).groupBy("CONTRACT_ID", F.col("C.DAY").alias("DAY"))
    changes = changes.agg(F.sum("C.BY").alias("BY")).where("BY <> 0")
    losses = claims.where("CONTRAT_ID IS NOT NULL AND DATE_OF_LOSS IS NOT NULL")
    losses = losses.groupBy(F.col("CONTRAT_ID").alias("CONTRACT_ID"), F.col("DATE_OF_LOSS").alias("DAY"))
    line = changes.withColumn("N", F.lit(0).cast("bigint")).unionByName(
        losses.agg(F.count(F.lit(1)).alias("N")), allowMissingColumns=True
    )
    # on a day with both, the cover changes before its losses count
    order = Window.partitionBy("CONTRACT_ID").orderBy("DAY", F.col("BY").isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumn("COVERS", F.sum("BY").over(so_far))
    line = line.withColumn("FROM_DAY", F.last(F.when(F.col("BY").isNotNull(), F.col("DAY")), True).over(so_far))
    found = line.where(F.col("FROM_DAY").isNotNull()).groupBy("CONTRACT_ID", "FROM_DAY")
    found = found.agg(F.first("COVERS").alias("COVERS"), F.sum("N").alias("CLAIM_ROWS"))
    until = F.date_sub(F.lead("FROM_DAY").over(Window.partitionBy("CONTRACT_ID").orderBy("FROM_DAY")), 1)
    found = found.withColumn("TO_DAY", until).where(F.col("TO_DAY").isNotNull())
    return found.select("CONTRACT_ID", "FROM_DAY", "TO_DAY", F.col("COVERS").cast("bigint").alias("COVERS"), "CLAIM_ROWS")


def _with_one_character_less(text: Column) -> Column:
    """The text, and the text without each one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )
    return F.array_distinct(F.concat(F.array(text), shorter))


def near_ids(ids: DataFrame, known: DataFrame) -> DataFrame:
    """(ID, NEAR_ID): each of ``ids`` with the ``known`` ids that one typing error makes of it.

    Two numbers are one error apart only if leaving out at most one digit of
    each can make them equal. So both sides are joined on such shortened
    forms, a dozen per id, and only those that meet are compared. Spark takes
    the forms to be as small as the ids and would send them all to every task;
    the join is told to shuffle them instead.
    """
    def forms(df: DataFrame, name: str) -> DataFrame:
        return df.toDF(name).distinct().withColumn("FORM", F.explode(_with_one_character_less(F.col(name).cast("string"))))

    met = forms(ids, "ID").join(forms(known, "NEAR_ID").hint("merge"), "FORM").select("ID", "NEAR_ID").distinct()
    return met.where(F.levenshtein(F.col("ID").cast("string"), F.col("NEAR_ID").cast("string")) == 1)


def likely_contracts(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Claims whose contract does not exist, with the one contract they probably meant.

    NEAR_IDS counts the contract ids one typing error away, COVERING_IDS those
    of them that covered the loss date; PROPOSED_ID is the covering one if
    there is just one. All is worked out once per contract id and loss date.
    Contracts are always shuffled to the joins: there may be too many to send to every task.
    """
    known = contracts.where(F.col("CONTRACT_ID").isNotNull()).select("CONTRACT_ID").distinct()
    orphans = claims.where(F.col("CONTRAT_ID").isNotNull())
    orphans = orphans.join(known.hint("merge"), F.col("CONTRAT_ID") == F.col("CONTRACT_ID"), "left_anti")
    near = near_ids(orphans.select("CONTRAT_ID"), known)
    counts = near.groupBy(F.col("ID").alias("CONTRAT_ID")).agg(F.count(F.lit(1)).alias("NEAR_IDS"))
    asked = orphans.where(F.col("DATE_OF_LOSS").isNotNull()).select(F.col("CONTRAT_ID").alias("ID"), F.col("DATE_OF_LOSS").alias("LOST")).distinct()
    periods = contracts.select(F.col("CONTRACT_ID").alias("NEAR_ID"), "INSURED_PERIOD_FROM", "INSUDRED_PERIOD_TO").distinct()
    covering = asked.join(near, "ID").join(periods.hint("merge"), "NEAR_ID").where("LOST BETWEEN INSURED_PERIOD_FROM AND INSUDRED_PERIOD_TO")
    covering = covering.select("ID", "LOST", "NEAR_ID").distinct().groupBy("ID", "LOST")
    covering = covering.agg(F.count(F.lit(1)).alias("COVERING_IDS"), F.min("NEAR_ID").alias("PROPOSED_ID"))
    found = orphans.join(counts, "CONTRAT_ID", "left").join(
        covering, (F.col("CONTRAT_ID") == F.col("ID")) & (F.col("DATE_OF_LOSS") == F.col("LOST")), "left"
    )
    return found.select(
        "CLAIM_ID", "CONTRAT_ID", "DATE_OF_LOSS", "DELIVERY_DATE",
        F.coalesce("NEAR_IDS", F.lit(0)).alias("NEAR_IDS"),
        F.coalesce("COVERING_IDS", F.lit(0)).alias("COVERING_IDS"),
        F.when(F.col("COVERING_IDS") == 1, F.col("PROPOSED_ID")).alias("PROPOSED_ID"),
    )
