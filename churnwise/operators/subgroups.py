"""Combinations of traits with unusually high churn, found level by level.

Customers are first reduced to counts for each combination of all their traits. A
combination of two or three traits can only be large enough if all of its parts are, so
small ones are dropped before longer ones are formed. With a least share of 1 %, at most
a hundred values of a column and some ten thousand combinations ever remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.storage import ensure_checkpoint_dir


def high_churn_groups(customers: DataFrame, traits: Sequence[str], label: str = "churned", percent: int = 1, lift_tenths: int = 15) -> DataFrame:
    """Groups of two or three ``traits`` with ``percent`` of all customers or more and high churn.

    Churn is high if it is ``lift_tenths`` tenths of the overall rate or more and above that
    of every group formed by only some of the traits. Limits are compared in whole numbers.
    Returns traits (column=value, joined by '; '), customers, churned and churn_rate.
    """
    ensure_checkpoint_dir(customers.sparkSession)
    named = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in traits]
    counted = customers.groupBy(F.array_compact(F.array(named)).alias("_all")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("c")
    ).checkpoint()
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("c"), F.lit(0)).alias("c")).first()

    def large(groups: DataFrame) -> DataFrame:
        sums = groups.groupBy("_group").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
        return sums.where(F.col("n") * 100 >= percent * total["n"]).checkpoint()

    longer, found = counted.withColumn("_group", F.array().cast("array<string>")), []
    for size in (1, 2, 3):
        # Each group grows by the traits that follow its last one, so every combination comes once.
        rest = F.expr("slice(_all, CAST(array_position(_all, element_at(_group, -1)) AS INT) + 1, size(_all))") if size > 1 else F.col("_all")
        longer = longer.select("_all", "n", "c", "_group", F.explode(rest).alias("_next"))
        longer = longer.select("_all", "n", "c", F.concat("_group", F.array("_next")).alias("_group"))
        if size == 3:
            pairs = F.broadcast(found[1].select(F.col("_group").alias("_pair")))
            longer = longer.join(pairs, F.array(F.col("_group")[1], F.col("_group")[2]) == F.col("_pair"), "left_semi")
        found.append(large(longer))
        longer = longer.join(F.broadcast(found[-1].select("_group")), "_group", "left_semi")

    every = found[0].unionAll(found[1]).unionAll(found[2])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "c", "_n", "_c")}
    high = every.where(
        (F.size("_group") > 1) & (F.col("c") > 0) & (wide["c"] * 10 * total["n"] >= wide["n"] * lift_tenths * total["c"])
    )
    one_less = F.transform("_group", lambda trait: F.array_remove("_group", trait))
    singles = F.when(F.size("_group") > 2, F.transform("_group", lambda trait: F.array(trait))).otherwise(F.array().cast("array<array<string>>"))
    parts = high.select("*", F.explode(F.concat(one_less, singles)).alias("_part"))
    of_part = F.broadcast(every.select(F.col("_group").alias("_part"), F.col("n").alias("_n"), F.col("c").alias("_c")))
    above = parts.join(of_part, "_part").groupBy("_group", "n", "c").agg(F.every(wide["c"] * wide["_n"] > wide["_c"] * wide["n"]).alias("_above"))
    return above.where("_above").select(
        F.array_join("_group", "; ").alias("traits"), F.col("n").alias("customers"), F.col("c").alias("churned"),
        (F.col("c") / F.col("n")).alias("churn_rate"),
    )
