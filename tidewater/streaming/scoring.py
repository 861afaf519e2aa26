"""Score the arriving request stream and keep running label counts.

Scoring needs batch operations (tokens are exploded, joined to the lemma dictionary and
regrouped), so each micro-batch is scored with ``foreachBatch`` and written to a folder named
after its batch id with overwrite: a batch replayed after a failure replaces its own output,
which together with the checkpointed source offsets gives exactly-once results.

The counts read the scored output as a second stream, drop resent requests with
state keyed by request id, and keep (channel, label) totals as streaming state; every batch
rewrites the complete, small totals table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ml import MessageClassifier
from tidewater.sources.schemas import MESSAGE_REQUESTS

SCORED_COLUMNS = ["request_id", "received_at", "channel", "labels", "flagged"]


def file_glob(path: str) -> str:
    """A glob matching exactly the file ``path`` (the file source streams globs and folders)."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def request_stream(spark: SparkSession, path: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The request files at ``path`` (a folder or a glob) as a stream, with the declared schema.

    A batch takes files in order up to ``bytes_per_batch``, so many small files don't make many batches.
    """
    reader = spark.readStream.schema(MESSAGE_REQUESTS).option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


def start_scoring(stream: DataFrame, model: MessageClassifier, out_path: str, checkpoint: str,
                  available_now: bool = True):
    """Start the scoring query; returns the running ``StreamingQuery``."""

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        scored = model.predict(batch, "query").select(*SCORED_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(*SCORED_COLUMNS)


def scored_schema(spark: SparkSession, out_path: str):
    return spark.read.parquet(out_path).schema


def start_counting(spark: SparkSession, scored_path: str, counts_path: str, checkpoint: str,
                   available_now: bool = True):
    """Start the running count of distinct flagged requests per channel and label."""
    scored = spark.readStream.schema(scored_schema(spark, scored_path)).parquet(scored_path)
    distinct = scored.dropDuplicates(["request_id"])
    per_label = distinct.select("request_id", "channel", F.explode("labels").alias("label", "cls"))
    counts = per_label.groupBy("channel", "label").agg(
        F.sum((F.col("cls") == 1).cast("long")).alias("n_flagged"),
        F.count(F.lit(1)).alias("n_requests"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_counts)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
