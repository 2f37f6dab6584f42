"""Continuous loading of daily archives from a landing folder.

A file stream over the landing folder feeds each micro-batch of new archives
to the same merge as the batch load (``foreachBatch``). The stream's
checkpoint records which files were taken, so a stop and restart resumes
where it left off and never loads an archive twice; a corrected archive is
simply a new file, loaded as one more upsert, so no watermark is needed.

Files are taken oldest first by modification time; inside a micro-batch the
archives are merged in (modification_time, path) order. The table keeps each
archive row's landing stamp and never lets an older archive replace a newer
one's row, so it does not depend on where batch boundaries fall. Empty micro-batches are
skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.plans.ingest import ingest_archives
from tickwise.sources.history_table import create_empty_like

log = logging.getLogger(__name__)

# Fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


# A micro-batch rewrites every month it touches, so a backlog of any length is taken in few of them.
BACKLOG_BATCHES = 4


def files_per_batch(backlog: int, least: int = 4) -> int:
    """Files that a micro-batch takes for a backlog of so many: at least ``least``."""
    return max(least, -(-backlog // BACKLOG_BATCHES))


def archive_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of newly landed archives (path, modification_time, length, content)."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        # an archive is loaded however long after its time it lands
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing)
    return stream.withColumnRenamed("modificationTime", "modification_time")


def _batch_loader(table_path: str, quarantine_path: str):
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            log.info("archive batch %d is empty; skipped", batch_id)
            return
        report = ingest_archives(spark, batch, table_path, quarantine_path)
        log.info(
            "archive batch %d: rows=%d earliest=%s latest=%s",
            batch_id,
            report.stats.total_records,
            report.stats.earliest,
            report.stats.latest,
        )

    return load


def start_archive_ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    quarantine_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading the landing folder into the history table.

    With ``available_now`` the query processes every file present and stops
    (a scheduled run); otherwise it keeps watching the folder.
    """
    create_empty_like(spark, table_path)
    stream = archive_stream(spark, landing, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_batch_loader(table_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


__all__ = ["archive_stream", "files_per_batch", "start_archive_ingest"]
