"""Exact copies of documents by a tree merge of sorted digest runs.

Every input partition is a run: its documents by digest, each digest once,
with the document that stays and a count. Runs then meet in rounds. In each
round FAN_IN neighbouring runs send their entries, split by digest, to the
same tasks, which merge them in sorted order into one entry a digest. So an
entry never has more than FAN_IN others to meet in a run, however many
documents share its text, and no task holds a whole run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.sources.tables import checkpoint_dir

#: Runs that merge into one in each round.
FAN_IN = 8
#: Texts are equal where these are.
TEXT = ["digest", "bytes"]


def _merge(entries: DataFrame) -> DataFrame:
    """One round: FAN_IN runs become one, which keeps the greatest `stays` of each text and adds up `n`."""
    merged = entries.groupBy(F.floor(F.col("run") / FAN_IN).alias("run"), *TEXT)
    return merged.agg(F.max("stays").alias("stays"), F.sum("n").alias("n"))


def exact_copies(documents: DataFrame, smallest: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Which documents have the same text, and the one of them that stays.

    One row for each row of `documents`, with doc_id, keep_id (the doc_id of
    the row that stays), group_size, kept, text_sha256 and the columns named
    in `also`. The row with the largest doc_id stays, or with the smallest. A
    null text counts as empty. Texts are equal if their SHA-256 and their
    length in bytes are. A null doc_id stays only where no other row of its
    group has one. Of rows that repeat both text and doc_id one stays.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    order = F.bitwise_not("doc_id") if smallest else F.col("doc_id")
    rows = documents.select(
        "doc_id",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("bytes"),
        # The upper bits of the number say which partition the row is in.
        F.struct(order.alias("order"), F.monotonically_increasing_id().alias("row")).alias("own"),
        F.struct(F.lit(None).alias("_"), *also).alias("also"),
    ).checkpoint()
    run = F.shiftright("own.row", 33)
    first = _merge(rows.select(run.alias("run"), *TEXT, F.col("own").alias("stays"), F.lit(1).alias("n"))).checkpoint()
    whole, runs = first, first.agg(F.max("run")).first()[0] or 0
    while runs:
        whole, runs = _merge(whole), runs // FAN_IN
    # The answer goes back through the runs of the first round, which hold few rows of any text.
    repeated = whole.where("n > 1").drop("run")
    answers = first.select("run", *TEXT).join(repeated, TEXT)
    answered = rows.withColumn("run", F.floor(run / FAN_IN)).join(answers, ["run", *TEXT], "left")
    keep = F.bitwise_not("stays.order") if smallest else F.col("stays.order")
    return answered.select(
        "doc_id",
        F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(keep).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("own.row") == F.col("stays.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *[F.col(f"also.`{name}`") for name in also],
    )
