"""Openings that aren't reported yet, and openings that continue a closed establishment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import month_start, next_month_str
from regstack.operators.groups import contacts
from regstack.operators.history import references

KEY = schemas.ESTABLISHMENT_KEY


def nowcast(establishments: DataFrame, ages: int = 12) -> DataFrame:
    """Openings of the last months, as reported and as expected once all are registered (chain ladder).

    A month's openings grow from one snapshot to the next, by a factor that
    depends on the month's age. What the newest snapshot reports is multiplied
    by the factors of all ages still ahead. One row per month, `ages` in all.
    """
    months = references(establishments)
    newest = months[-1] if months else None
    followed = [m for m in months if next_month_str(m) in months]
    following = [next_month_str(m) for m in followed]
    opened, seen = F.col("data_inicio_atividade"), month_start("reference")
    age = ((F.year(seen) - F.year(opened)) * 12 + F.month(seen) - F.month(opened)).alias("age")
    reported = establishments.select("reference", age, *KEY).where(F.col("age").between(0, ages)).distinct()
    reported = reported.groupBy("reference", "age").agg(F.count("*").alias("n"))

    def openings(snapshots: list[str]) -> F.Column:
        return F.when(F.col("reference").isin(snapshots), F.col("n")).otherwise(0)

    # Each count is the later one of the age before, and the earlier one of its own.
    sides = F.array(
        F.struct("age", openings(followed).alias("before"), F.lit(0).alias("after"), openings([newest]).alias("newest")),
        F.struct((F.col("age") - 1).alias("age"), F.lit(0).alias("before"), openings(following).alias("after"), F.lit(0).alias("newest")),
    )
    sums = reported.select(F.inline(sides)).groupBy("age").agg(*[F.sum(c).alias(c) for c in ("before", "after", "newest")])
    growth = F.coalesce(F.try_divide("after", "before"), F.lit(1.0))
    ahead = Window.orderBy(F.desc("age"))  # over one row for each age
    spine = establishments.sparkSession.range(ages if newest else 0).select(F.col("id").cast("int").alias("age"))
    return spine.join(sums, "age", "left").select(
        F.date_format(F.add_months(month_start(F.lit(newest)), -F.col("age")), "yyyy-MM").alias("mes_abertura"),
        "age",
        F.coalesce("newest", F.lit(0)).cast("bigint").alias("reported"),
        (F.coalesce("newest", F.lit(0)) * F.product(growth).over(ahead)).alias("expected"),
    )


def successors(establishments: DataFrame, days: int = 365) -> DataFrame:
    """Closed establishments of one snapshot, each with the first of another company that opened soon after with a contact of theirs.

    For every contact and day, the two first openings by different companies
    are enough: whoever closed, one of them is another company's. So a contact
    that very many share holds no more than a few rows for each day, and no
    pairs of establishments are listed.
    """
    closed = F.when(F.col("codigo_situacao_cadastral") == "08", F.col("data_situacao_cadastral"))
    lives = establishments.groupBy(*KEY).agg(F.max(closed).alias("closed_on"), F.min("data_inicio_atividade").alias("opened_on"))
    reachable = contacts(establishments, *KEY).join(lives, KEY)

    opening = F.struct("opened_on", *KEY).alias("opening")
    of_day = Window.partitionBy("contact", "opened_on").orderBy("opening")
    firsts = reachable.where("opened_on is not null").groupBy("contact", "opened_on", "cnpj_basico").agg(F.min(opening).alias("opening"))
    firsts = firsts.withColumn("place", F.row_number().over(of_day)).where("place <= 2")

    # From the last day backwards, what was seen before a row opened after it.
    backwards = Window.partitionBy("contact").orderBy(F.desc("day"), F.desc("opening"))
    next_one, company = F.col("next"), F.col("opening.cnpj_basico")
    openings = firsts.select("contact", F.col("opened_on").alias("day"), "opening").withColumn("next", F.lag("opening").over(backwards))
    other = F.last(F.when(next_one["cnpj_basico"] != company, next_one), ignorenulls=True).over(backwards)
    openings = openings.select("contact", "day", "opening", other.alias("other"))
    closings = reachable.where("closed_on is not null")
    days_closed = closings.select("contact", F.col("closed_on").alias("day")).distinct()
    events = openings.unionByName(days_closed, allowMissingColumns=True)
    pair = F.when(F.col("opening").isNotNull(), F.struct("opening", "other"))
    found = events.withColumn("first", F.last(pair, ignorenulls=True).over(backwards)).where("opening is null and first is not null")
    found = found.select("contact", F.col("day").alias("closed_on"), "first")

    foreign = F.when(F.col("first.opening.cnpj_basico") != F.col("cnpj_basico"), F.col("first.opening")).otherwise(F.col("first.other"))
    candidates = closings.join(found, ["contact", "closed_on"]).select(*KEY, "closed_on", foreign.alias("successor"))
    candidates = candidates.where(F.datediff("successor.opened_on", "closed_on") <= days)
    return candidates.groupBy(*KEY, "closed_on").agg(F.min("successor").alias("successor")).select(
        *KEY, "closed_on", *[F.col(f"successor.{k}").alias(f"successor_{k}") for k in KEY], "successor.opened_on"
    )
