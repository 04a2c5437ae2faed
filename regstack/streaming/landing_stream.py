"""Ingest landed archives continuously, exactly once across restarts.

The file source records which archive files make up each micro-batch in its
checkpoint before the batch runs, so after a crash the same batch id is
replayed with the same files. Each batch writes its parsed rows into its own
`batch_id=N` folder with overwrite, so a replayed batch replaces its earlier
partial output instead of adding to it: every archive's records land exactly
once however often the query restarts.

An archive whose manifest entry isn't active yet is set aside beside the output.
Every later batch takes those that have become active since, and notes which
it took. A batch looks only at the notes of earlier ones, so a replay decides
afresh and replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regstack import schemas
from regstack.sources import landing
from regstack.sources.tables import Lakehouse, stream_table

BATCH = T.StructField("batch_id", T.LongType())
SET_ASIDE = T.StructType([*schemas.LANDING.fields, BATCH])
TAKEN = T.StructType([T.StructField("path", T.StringType()), BATCH])


def landing_to_bronze_stream(
    spark: SparkSession,
    source: str,
    manifest: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    file_glob: str = "*.parquet",
    dialect: landing.CsvDialect = landing.CsvDialect(),
) -> StreamingQuery:
    """Start the stream from Parquet archive listings, a file or folder `source`, into `out`.

    The manifest is the one given at the start; restart to use a newer one.
    """
    archives = stream_table(spark, source, schemas.LANDING, files_per_batch, file_glob)
    target = out.rstrip("/")
    aside = Lakehouse(spark, f"{target}_inactive")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*schemas.LANDING.fieldNames())  # without columns of partitioned folders
        waiting = aside.read("archives", SET_ASIDE).where(f"batch_id < {batch_id}").drop("batch_id")
        taken = aside.read("taken", TAKEN).where(f"batch_id < {batch_id}")
        late = landing.select_active(waiting.join(taken, "path", "left_anti"), manifest)
        aside.replace_partition(landing.select_active(batch, manifest, active=False), "archives", "batch_id", str(batch_id))
        aside.replace_partition(late.select("path"), "taken", "batch_id", str(batch_id))
        rows = landing.parse_archives(landing.select_active(batch, manifest).unionByName(late), dialect)
        rows.write.mode("overwrite").partitionBy("entity", "reference", "file_num").parquet(
            f"{target}/batch_id={batch_id}"
        )

    writer = archives.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_output(spark: SparkSession, out: str) -> DataFrame:
    """Everything the stream has written, in the ingested-row layout."""
    df = spark.read.schema(schemas.INGESTED).parquet(out)
    return df.select(*[f.name for f in schemas.INGESTED.fields])
