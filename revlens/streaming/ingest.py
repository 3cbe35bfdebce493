"""Streaming ingest of the primary export.

Files of the export land in a folder; the jobs read them as a stream with the
export's declared schema, keep their progress in a checkpoint folder, and
write to a folder sink. A stopped job resumes where it stopped: Spark's file
sink records each committed batch in its log, so no row is written twice, and
aggregation state is restored from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.prepare import label_sentiment
from revlens.plans.corpus import complete
from revlens.plans.sqlparts import TEXT_PRESENT_SQL, WITH_EXPORTS_SQL
from revlens.session import work_folder
from revlens.sources.exports import export_schema, review_rows, table_path, with_normalized_names

LABELLED_COLUMNS = ["review_id", "text", "rating", "label", "sentiment"]


def review_stream(spark: SparkSession, folder: str, file_glob: str, schema,
                  files_per_batch: int | None = None) -> DataFrame:
    """Export files in ``folder`` matching ``file_glob``, as a stream of standard rows.

    A batch takes all files that have arrived, unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return review_rows(with_normalized_names(reader.parquet(folder)), "main")


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored export as a stream, be it one file or a folder of part files."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder, file_glob = (path, "*.parquet") if files.getFileStatus(where).isDirectory() else path.rsplit("/", 1)
    return review_stream(spark, folder, file_glob, export_schema(spark, path), files_per_batch)


def start_labelled_ingest(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Label complete reviews and append them to a Parquet folder sink."""
    labelled = label_sentiment(complete(stream)).select(*LABELLED_COLUMNS)
    writer = (labelled.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_rating_counts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Running count of complete reviews per rating, rewritten to ``sink`` each batch.

    The counts live in the streaming state store (restored from the
    checkpoint on restart); each batch replaces the sink folder with the
    complete table, which makes a replayed batch harmless.
    """
    counts = complete(stream).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _run_twice(start) -> None:
    """Run to the end of the available files, then restart and run again."""
    for _ in range(2):
        query = start()
        query.awaitTermination()


def incremental_review_ingest(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the primary export into a labelled sink, with a restart midway."""
    base = work_folder(spark, "stream-ingest")
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    _run_twice(lambda: start_labelled_ingest(
        table_stream(spark, table_path(data_dir, "reviews_main"), files_per_batch), sink, ckpt))
    return spark.read.parquet(sink).select(*LABELLED_COLUMNS)


def streaming_rating_counts(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Final running counts per rating of the streamed primary export."""
    base = work_folder(spark, "stream-counts")
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    _run_twice(lambda: start_rating_counts(
        table_stream(spark, table_path(data_dir, "reviews_main"), files_per_batch), sink, ckpt))
    return spark.read.parquet(sink).select("rating", "n")


INCREMENTAL_REVIEW_INGEST_SQL = WITH_EXPORTS_SQL + f"""
SELECT review_id, text, rating,
       CAST(CASE WHEN rating IN (1, 2, 3) THEN 0 WHEN rating IN (4, 5) THEN 1 END AS INTEGER) AS label,
       CASE WHEN rating IN (1, 2, 3) THEN 'NEGATIVE' WHEN rating IN (4, 5) THEN 'POSITIVE' END AS sentiment
FROM export_rows WHERE source = 'main' AND {TEXT_PRESENT_SQL} AND rating IS NOT NULL"""

STREAMING_RATING_COUNTS_SQL = WITH_EXPORTS_SQL + f"""
SELECT rating, COUNT(*) AS n FROM export_rows
WHERE source = 'main' AND {TEXT_PRESENT_SQL} AND rating IS NOT NULL GROUP BY rating"""
