"""Groups of things that are linked directly or through others, at any size.

Links are brought together in stars around the smallest member, again and
again, until every group is one star. The members of a group are dealt into
SPREAD parts, of which only the smallest members meet, so a group with a third
of all rows keeps many tasks busy instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regstack.sources.tables import checkpoint_dir

SPREAD = 256


def with_smallest(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Adds `smallest`, the least member of each row's group."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(member), F.lit(SPREAD)))
    parts = rows.groupBy(group, "part").agg(F.min(member).alias("smallest"))  # SPREAD rows at most in a group
    parts = parts.withColumn("smallest", F.min("smallest").over(Window.partitionBy(group)))
    return rows.join(parts, [group, "part"]).drop("part")


def star_links(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Links (high, low) from each member of a group to the smallest one."""
    links = with_smallest(rows, group, member).where(F.col(member) != F.col("smallest"))
    return links.select(F.col(member).alias("high"), F.col("smallest").alias("low")).distinct()


def _move_up(links: DataFrame) -> DataFrame:
    """Larger neighbours of a node move on to the smallest neighbour of that node, or to the node itself."""
    both = links.select(F.col("low").alias("node"), F.col("high").alias("next")).union(links.select("high", "low"))
    moved = with_smallest(both, "node", "next").where("next > node")
    return moved.select(F.col("next").alias("high"), F.least("node", "smallest").alias("low")).distinct()


def _join_smaller(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours form a star."""
    own = links.select("high", F.col("high").alias("member")).distinct()
    return star_links(links.select("high", F.col("low").alias("member")).union(own), "high", "member")


def connected_groups(links: DataFrame) -> DataFrame:
    """One row (member, smallest) for each member of a link; `smallest` is the least that it is connected with.

    `links` has the columns high and low, with high > low. Each pass is
    checkpointed, and the number of passes grows with the logarithm of the
    longest chain.
    """
    checkpoint_dir(links.sparkSession)
    links, state = links.distinct().checkpoint(), None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        links = _join_smaller(_move_up(links)).checkpoint()
    return links.select(F.col("high").alias("member"), F.col("low").alias("smallest")).union(links.select("low", "low").distinct())


def contacts(establishments: DataFrame, *owner: str) -> DataFrame:
    """The e-mail addresses and telephone numbers of each owner, once each, in the column `contact`.

    Spaces around a value don't count, nor does the case of an e-mail. A value
    of nothing but zeros is missing, and a telephone needs both its parts.
    """

    def value(column: str) -> F.Column:
        trimmed = F.trim(column)
        return F.when(~trimmed.rlike(r"\A0*\z"), trimmed)

    def telephone(number: int) -> F.Column:
        return F.struct(value(f"ddd_telefone{number}").alias("area"), value(f"telefone{number}").alias("number"))

    email = F.struct(F.lit("").alias("area"), F.lower(value("email")).alias("number"))
    found = establishments.select(*owner, F.explode(F.array(email, telephone(1), telephone(2))).alias("contact"))
    return found.where("contact.area is not null and contact.number is not null").distinct()


def company_contact_groups(establishments: DataFrame) -> DataFrame:
    """Companies linked through a shared e-mail address or telephone number, with the size of their group."""
    groups = connected_groups(star_links(contacts(establishments, "cnpj_basico"), "contact", "cnpj_basico"))
    sizes = groups.groupBy("smallest").agg(F.count("*").alias("companies"))
    return groups.join(sizes, "smallest").select(
        F.col("member").alias("cnpj_basico"), F.col("smallest").alias("group_id"), "companies"
    )
