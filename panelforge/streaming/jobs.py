"""Streaming jobs over the raw lines and the fetched responses.

* ``landing_counts``: lines per source file and landing day.  Event time is
  ``landed_at``; the watermark allowance covers the lateness of landings, so
  state holds (file, day) keys only within that allowance.
* ``series_summary``: running mean per indicator and country over every raw
  line, in complete mode (state is one sum and count per series).
* ``quarantine_counts``: dropped lines per source file and reason.
* ``responses_to_raw``: accepted observations landed continuously, rejected
  responses written to a quarantine sink with their reason.

Each ``start_*`` function returns the running ``StreamingQuery``; each
``read_*`` function reads the final result back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge.operators import responses as resp
from panelforge.sources.files import is_file
from panelforge.operators.cleaning import MIN_YEAR, clean_observations, drop_reason
from panelforge.operators.labels import label_by_api_code, tag_indicator
from panelforge.workspace import discard


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) as a stream, with the schema of what is there now."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_file(spark, path):
        # The file source lists folders; a one-file glob streams a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _batch_writer(path: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def _run(query, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ landing counts


def landing_counts(raw_stream: DataFrame, lateness: str) -> DataFrame:
    """Streaming aggregate of lines per (source_file, landing day).

    The watermark needs a zoned timestamp, so event time is ``landed_at``
    read as one; the calendar day is taken from the original value, and a day
    may be split across two day-windows, which ``read_landing_counts`` adds up.
    """
    events = raw_stream.select(
        "source_file",
        F.to_date("landed_at").alias("day"),
        F.col("landed_at").cast("timestamp").alias("event_time"),
    ).withWatermark("event_time", lateness)
    return events.groupBy("source_file", F.window("event_time", "1 day"), "day").agg(
        F.count(F.lit(1)).alias("lines")
    )


def start_landing_counts(
    raw_stream: DataFrame, output: str, checkpoint: str, lateness: str, available_now: bool = True
) -> StreamingQuery:
    counts = landing_counts(raw_stream, lateness).select(
        "source_file", "day", F.col("window.start").alias("window_start"), "lines"
    )
    query = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(output))
    return _run(query, checkpoint, available_now)


def landing_span(raw: DataFrame) -> str:
    """A watermark allowance that covers every landing of ``raw``, in whatever order they stream in."""
    first, last = raw.agg(F.min("landed_at"), F.max("landed_at")).first()
    return f"{(last - first).days + 1 if first else 1} days"


def await_without_loss(query: StreamingQuery) -> None:
    """Wait for ``query`` to end; stop and fail once the watermark has dropped a row."""
    ended = False
    while not ended:
        ended = query.awaitTermination(5)
        dropped = sum(
            state["numRowsDroppedByWatermark"] for p in query.recentProgress for state in p["stateOperators"]
        )
        if dropped:
            query.stop()
            raise RuntimeError(f"{dropped} rows came later than the watermark allows; restart with a larger allowance")


def read_landing_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count of every (file, day, window), summed per (file, day)."""
    changes = spark.read.parquet(output)
    latest = changes.groupBy("source_file", "day", "window_start").agg(
        F.max_by("lines", "batch_id").alias("lines")
    )
    return latest.groupBy("source_file", "day").agg(F.sum("lines").cast("bigint").alias("lines"))


# ------------------------------------------------------------ series summary


def series_summary(raw_stream: DataFrame, catalog: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    labelled = tag_indicator(raw_stream, catalog)
    kept = clean_observations(labelled, min_year, empty_country_as_null=False)
    return kept.groupBy("indicator", "country").agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("rows")
    )


def _complete_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_series_summary(
    raw_stream: DataFrame, catalog: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    summary = series_summary(raw_stream, catalog)
    query = summary.writeStream.outputMode("complete").foreachBatch(_complete_writer(output))
    return _run(query, checkpoint, available_now)


def read_latest_complete(spark: SparkSession, output: str) -> DataFrame:
    """The table written by the last micro-batch of a complete-mode query."""
    snapshots = spark.read.parquet(output)
    last = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(last, "batch_id", "left_semi").drop("batch_id")


# ------------------------------------------------------------ quarantine counts


def quarantine_counts(raw_stream: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    reasons = raw_stream.select("source_file", drop_reason(min_year).alias("reason"))
    return reasons.where(F.col("reason").isNotNull()).groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def start_quarantine_counts(
    raw_stream: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    query = quarantine_counts(raw_stream).writeStream.outputMode("complete").foreachBatch(
        _complete_writer(output)
    )
    return _run(query, checkpoint, available_now)


# ------------------------------------------------------------ responses to raw


def start_responses_to_raw(
    response_stream: DataFrame,
    catalog: DataFrame,
    raw_output: str,
    quarantine_output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Land accepted observations and quarantine rejected responses, per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Stored as observations: whole bodies would be kept and read again in tasks as large as the input's.
        judged = resp.judged_observations(batch)
        try:
            accepted = judged.where(F.col("position").isNotNull())
            obs = label_by_api_code(accepted, catalog, label_col="extract_name").select(
                "response_id", "batch_id", "indicator", "country", "date", "value"
            )
            obs.write.mode("overwrite").parquet(f"{raw_output}/micro_batch={batch_id}")
            rejected = resp.rejections(judged).drop("indicator_code")
            rejected.write.mode("overwrite").parquet(f"{quarantine_output}/micro_batch={batch_id}")
        finally:
            discard(judged)

    query = response_stream.writeStream.foreachBatch(write)
    return _run(query, checkpoint, available_now)


def read_landed(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("micro_batch")


__all__ = [
    "await_without_loss",
    "landing_counts",
    "landing_span",
    "quarantine_counts",
    "read_landed",
    "read_landing_counts",
    "read_latest_complete",
    "read_stream",
    "series_summary",
    "start_landing_counts",
    "start_quarantine_counts",
    "start_responses_to_raw",
    "start_series_summary",
]
