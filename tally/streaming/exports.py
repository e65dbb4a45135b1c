"""Export files loaded and scored continuously as they land, each exactly once.

Files land as tab-separated text, or as Parquet with the ``export_lines`` columns, each export
file whole inside one landing file, and are taken in modification order by Spark's file source. Binding a record
needs its own file's header, so every micro-batch is bound as a static DataFrame inside
``foreachBatch`` with the same code as the batch loader (:mod:`tally.sources.exports`).

Exactly once across restarts: the checkpoint records which files each batch took, and each
batch writes only into folders named by its batch id, replaced on write. A batch replayed
after a failure rewrites the same folders, so nothing is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tally.operators.scoring import filter_equals, score_groups
from tally.sources import exports as ex
from tally.streaming.landing import batch_dir, file_stream, landing_stream, literal_path, read_batches, reusing_batch, write_batch

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)


def _start(stream: DataFrame, handle, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(reusing_batch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None, plain_text: bool) -> DataFrame:
    if plain_text:
        return file_stream(spark, landing_dir, files_per_batch)
    return landing_stream(spark, landing_dir, EXPORT_LINES_SCHEMA, files_per_batch)


def _bind(batch: DataFrame, plain_text: bool) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected files of one batch.

    A batch of plain files holds only their paths, which the folder loader then reads, so a large
    file is split across tasks. Files of zero bytes have no lines and are passed over.
    """
    if not plain_text:
        typed, bindings = ex.ingest_table(batch, store=False)
        return typed, ex.rejected_files(bindings).unionByName(ex.headerless_files(batch, bindings))
    paths = [literal_path(file.path) for file in batch.select("path").collect()]
    typed, bindings = ex.ingest_folder(batch.sparkSession, paths)
    return typed, ex.rejected_files(bindings)


def export_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    plain_text: bool = False,
) -> StreamingQuery:
    """Append each batch's typed records to ``table_dir`` and its rejected files to ``rejected_dir``.

    With ``plain_text`` the landing files are tab-separated exports themselves; their records carry
    ``source_file`` but no line number.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        typed, rejected = _bind(batch, plain_text)
        write_batch(typed, table_dir, batch_id)
        write_batch(rejected, rejected_dir, batch_id)

    stream = _stream(spark, landing_dir, files_per_batch, plain_text)
    return _start(stream, load, checkpoint_dir, available_now)


def city_score_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    country: str = "United States",
    files_per_batch: int | None = 1,
    available_now: bool = True,
    plain_text: bool = False,
) -> StreamingQuery:
    """Keep one country's city score current in ``output_dir`` as export files land.

    Batch ``n`` adds its (state, city) unit totals to the running totals left by batch
    ``n - 1`` and writes the sum as running totals ``n`` under ``work_dir``; the score table
    derived from them is published as snapshot ``n`` under ``output_dir``. Each batch therefore costs one row
    per city, however many batches came before, and a replayed batch rewrites the same folders.
    With ``plain_text`` the landing files are tab-separated exports themselves.
    """
    totals_dir = os.path.join(work_dir, "running_totals")

    def update(batch: DataFrame, batch_id: int) -> None:
        typed, _ = _bind(batch, plain_text)
        kept = filter_equals(typed.select("country", "state", "city", "quantity"), "country", country)
        added = kept.select("state", "city", "quantity")
        if batch_id > 0:
            added = added.unionByName(_earlier_totals(spark, batch_dir(totals_dir, batch_id - 1)))
        running = added.groupBy("state", "city").agg(F.sum("quantity").alias("quantity"))
        write_batch(running, totals_dir, batch_id)
        scores = score_groups(spark.read.parquet(batch_dir(totals_dir, batch_id)), ["state", "city"])
        write_batch(scores, output_dir, batch_id)

    stream = _stream(spark, landing_dir, files_per_batch, plain_text)
    return _start(stream, update, checkpoint_dir, available_now)


def _earlier_totals(spark: SparkSession, path: str) -> DataFrame:
    """The running totals that the batch before left at ``path``; without them counting would start anew."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise RuntimeError(f"the running totals of the batch before are missing: {path}") from error


def late_export_rows(
    spark: SparkSession,
    landing_dir: str,
    totals_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    lateness_days: int = 40,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """City unit totals per order month, setting aside records that arrive after their month closed.

    An order month closes ``lateness_days`` after its last day. A record whose file arrived
    later than that - or that has no valid order date - is written to ``late_dir`` with its
    source and reason instead of being counted. The rule depends only on the record's order
    date and its file's arrival time, so the split does not depend on how files fall into
    batches. Each batch writes partial monthly totals under ``totals_dir``.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        typed, _ = ex.ingest_table(batch, store=False)
        arrivals = batch.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
        rows = ex.join_small(typed, arrivals.withColumnRenamed("file_name", "source_file"), "source_file", store=False)
        month = F.trunc("order_date", "month")
        # The month closes at UTC midnight after its last day plus the lateness limit; epoch
        # arithmetic keeps that instant independent of the session time zone.
        closes_at = (F.unix_date(F.last_day("order_date")) + F.lit(lateness_days + 1)) * F.lit(86400)
        marked = rows.select(
            "*",
            month.alias("order_month"),
            F.when(F.col("order_date").isNull(), F.lit("no order date"))
            .when(F.unix_seconds("arrived_at") >= closes_at, F.lit("month closed"))
            .alias("late_reason"),
        )
        late = marked.where(F.col("late_reason").isNotNull())
        columns = ["source_file", "source_line", "order_date", "state", "city", "quantity", "arrived_at", "late_reason"]
        write_batch(late.select(*columns), late_dir, batch_id)
        on_time = marked.where(F.col("late_reason").isNull())
        totals = on_time.groupBy("order_month", "state", "city").agg(
            F.sum("quantity").alias("orders"), F.count(F.lit(1)).alias("n_records")
        )
        write_batch(totals, totals_dir, batch_id)

    stream = landing_stream(spark, landing_dir, EXPORT_LINES_SCHEMA, files_per_batch)
    return _start(stream, split, checkpoint_dir, available_now)


def monthly_totals(spark: SparkSession, totals_dir: str, late_dir: str) -> DataFrame:
    """Current on-time totals per (order_month, state, city) with the records set aside for each."""
    on_time = read_batches(spark, totals_dir).groupBy("order_month", "state", "city").agg(
        F.sum("orders").alias("orders"), F.sum("n_records").alias("n_records")
    )
    late = (
        read_batches(spark, late_dir)
        .select(F.trunc("order_date", "month").alias("order_month"), "state", "city", "quantity")
        .groupBy("order_month", "state", "city")
        .agg(F.count(F.lit(1)).alias("n_late"), F.sum("quantity").alias("late_orders"))
    )
    keys = ["order_month", "state", "city"]
    cond = [on_time[k].eqNullSafe(late[k]) for k in keys]
    joined = on_time.join(late, cond, "full_outer")
    return joined.select(
        *[F.coalesce(on_time[k], late[k]).alias(k) for k in keys],
        F.col("orders"),
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        F.coalesce("n_late", F.lit(0)).alias("n_late"),
        F.col("late_orders"),
    )
