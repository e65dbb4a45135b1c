"""Keyword counts kept current as text files land, surviving restarts.

Files land in a folder as plain text, or as Parquet with the ``text_lines`` columns (file_name, line_no, value,
arrived_at), each source file whole inside one landing file. Spark's file source picks up new
landing files in modification order and records which it has taken in the checkpoint, so a
restarted query neither loses nor repeats a file. The counts are streaming aggregation state,
kept in the same checkpoint; after each micro-batch the full updated table is published as a
new snapshot under the output folder (see :mod:`tally.streaming.landing`), which makes a
replayed batch harmless; :func:`tally.streaming.landing.latest_snapshot` reads the current one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tally.operators.keywords import DEFAULT_KEYWORDS, matching_tokens
from tally.streaming.landing import landing_stream, publish_snapshots, shuffle_partitions, text_stream

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)


# Partitions of the counting state. The state holds one row per keyword (per hour), so a few
# partitions are plenty; Spark fixes the number in the checkpoint when a query first starts.
STATE_PARTITIONS = 8


def _start(
    counts: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool, state_partitions: int | None
) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish_snapshots(output_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with shuffle_partitions(counts.sparkSession, state_partitions):
        return writer.start()


def _lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None, plain_text: bool) -> DataFrame:
    if plain_text:
        return text_stream(spark, landing_dir, files_per_batch)
    return landing_stream(spark, landing_dir, TEXT_LINES_SCHEMA, files_per_batch)


def keyword_count_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = STATE_PARTITIONS,
    plain_text: bool = False,
) -> StreamingQuery:
    """Start the incremental keyword count; ``word, count`` snapshots are published in ``output_dir``.

    With ``available_now`` the query takes every file present, in batches of
    ``files_per_batch``, and stops; run it again later to take the files landed since. With
    ``plain_text`` the landing files are text files themselves.
    """
    lines = _lines(spark, landing_dir, files_per_batch, plain_text)
    counts = matching_tokens(lines, keywords).groupBy("word").count()
    return _start(counts, output_dir, checkpoint_dir, available_now, state_partitions)


def keyword_count_hourly(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = STATE_PARTITIONS,
    plain_text: bool = False,
) -> StreamingQuery:
    """Keyword counts per UTC hour of file arrival: ``window_start, word, count``.

    No watermark is set, so a line is never dropped for arriving out of order; the state holds
    one row per (hour, keyword) seen, which stays small. With ``plain_text`` the landing files are
    text files themselves, and arrive when they were last modified.
    """
    lines = _lines(spark, landing_dir, files_per_batch, plain_text)
    hits = matching_tokens(lines, keywords, keep=["arrived_at"])
    counts = hits.groupBy(F.window("arrived_at", "1 hour").alias("w"), "word").count()
    shaped = counts.select(F.col("w.start").alias("window_start"), "word", "count")
    return _start(shaped, output_dir, checkpoint_dir, available_now, state_partitions)
