"""How long establishments of an activity last, and which activities go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import month_end

KEY = schemas.ESTABLISHMENT_KEY


def lifetime_curve(establishments: DataFrame, first_day: str = "1900-01-01") -> DataFrame:
    """Share of an activity's establishments that survive each year of age (Kaplan-Meier), from one snapshot.

    An establishment closes on the status date of status '08'. Any other is
    still open on the snapshot's last day, and counts as at risk up to its age
    then. Openings before `first_day`, and dates that are missing or out of
    order, are left out. Windows run over one row for each year of age.
    """
    closed = F.coalesce(F.col("codigo_situacao_cadastral") == "08", F.lit(False))
    combinations = establishments.select(
        *KEY, "codigo_cnae_primario", "codigo_situacao_cadastral", "data_inicio_atividade", "data_situacao_cadastral", "reference"
    ).distinct()
    opening, end, last = F.col("data_inicio_atividade"), F.col("end"), month_end("reference")
    lives = combinations.withColumn("end", F.when(closed, F.col("data_situacao_cadastral")).otherwise(last))
    lives = lives.where((opening >= F.lit(first_day).cast("date")) & (end >= opening) & (end <= last))
    birthday_to_come = F.date_format(end, "MMdd") < F.date_format(opening, "MMdd")
    age = (F.year(end) - F.year(opening) - birthday_to_come.cast("int")).alias("age")
    ages = lives.groupBy("codigo_cnae_primario", age).agg(F.count("*").alias("lives"), F.count_if(closed).alias("closures"))
    by_age = Window.partitionBy("codigo_cnae_primario").orderBy("age")
    older = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = ages.withColumn("at_risk", F.sum("lives").over(older)).where("closures > 0")
    survival = F.product(1 - F.col("closures") / F.col("at_risk")).over(by_age)
    return curve.select("codigo_cnae_primario", "age", "at_risk", "closures", survival.alias("survival"))


def affinities(establishments: DataFrame) -> DataFrame:
    """Pairs of activities that establishments of one snapshot register together, and their lift over chance.

    Primary and secondary activities count alike. Establishments with the same
    set of activities are counted first, so each different set is paired once.
    """
    listed = F.struct("codigo_cnae_primario", "codigo_cnae_secundario")
    codes = F.flatten(
        F.transform(
            "listed",
            lambda row: F.concat(
                F.array(row["codigo_cnae_primario"]),
                F.coalesce(F.split(row["codigo_cnae_secundario"], ","), F.array().cast("array<string>")),
            ),
        )
    )
    codes = F.array_sort(F.array_distinct(F.filter(codes, lambda code: code != "")))
    sets = establishments.groupBy(*KEY).agg(F.collect_set(listed).alias("listed")).select(codes.alias("codes"))
    sets = sets.groupBy("codes").agg(F.count("*").alias("n"))
    total = sets.agg(F.sum("n")).scalar()  # every establishment has one set, be it empty
    single = sets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("n"))
    pairs = (
        sets.select("codes", F.posexplode("codes").alias("place", "activity_a"), "n")
        .select("activity_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("activity_b"), "n")
        .groupBy("activity_a", "activity_b")
        .agg(F.sum("n").alias("together"))
    )
    for side in "ab":
        named = single.select(F.col("code").alias(f"activity_{side}"), F.col("n").alias(f"establishments_{side}"))
        pairs = pairs.join(named, f"activity_{side}")
    lift = F.col("together") * total / (F.col("establishments_a").cast("double") * F.col("establishments_b"))
    return pairs.select(
        "activity_a", "activity_b", "together", "establishments_a", "establishments_b", lift.alias("lift")
    )
