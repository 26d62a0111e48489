"""Structured Streaming jobs: landed-line ingest, CSV conversion, cache upkeep,
the budget tracker and running spend totals.

Each job reads its table as a file stream (the table is first laid out as a
sequence of files in arrival order, which is how landed data shows up), keeps
its progress in a checkpoint under the work folder, and writes every
micro-batch to a folder named by the batch id, so a batch replayed after a
restart overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.functions.urls import url_source
from textsieve.operators import cache as C
from textsieve.operators import costs as K
from textsieve.operators.ordering import running_aggregate
from textsieve.session import materialize, scratch_path
from textsieve.sources.jsonl import RECORD_COLUMNS, classify_lines
from textsieve.sources.tables import table

ARRIVALS = 8
# Rows of one file; an arrival of more has several, so that many tasks read it.
FILE_ROWS = 100_000


def lay_out_as_arrivals(df: DataFrame, order: Sequence[str], path: str, arrivals: int = ARRIVALS, file_rows: int = FILE_ROWS) -> int:
    """Write ``df`` as ``arrivals`` sets of Parquet files in key order, one after another, so a
    file stream sees them arrive in that order. Returns the number of files in each set."""
    spark, staged = df.sparkSession, scratch_path(df.sparkSession, "arrivals")
    files = max(1, df.count() // (arrivals * file_rows))
    place = F.floor(F.spark_partition_id() / files).cast("int")
    df.repartitionByRange(arrivals * files, *order).withColumn("_arrival", place).write.partitionBy("_arrival").parquet(staged)
    ranged = spark.read.schema(T.StructType([*df.schema, T.StructField("_arrival", T.IntegerType())])).parquet(staged)
    sizes = [r["count"] for r in ranged.groupBy("_arrival").count().collect()]
    if len(sizes) < arrivals or min(sizes) < files ** 2:
        files = 1  # A set with too few rows would leave out files, and the next one would arrive with it.
    for i in range(arrivals):
        part = ranged.filter(F.col("_arrival") == i).drop("_arrival")
        part = part.repartition(files) if files > 1 else part.coalesce(1)
        part.sortWithinPartitions(*order).write.mode("overwrite").parquet(os.path.join(path, f"arrival={i:05d}"))
    return files


def arrivals_stream(spark: SparkSession, df: DataFrame, order: Sequence[str], run: str) -> DataFrame:
    source = os.path.join(run, "incoming")
    files = lay_out_as_arrivals(df, order, source)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:08d}")


# ---------------------------------------------------------------- landed lines


def ingest_lines(lines: DataFrame, run: str) -> tuple[str, str]:
    """Stream landed lines into an append-only records table and a quarantine table."""
    records_dir, rejects_dir = os.path.join(run, "records"), os.path.join(run, "rejects")

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        classified.filter(F.col("_kind") == "record").select("file", "line_no", *RECORD_COLUMNS).write.mode(
            "overwrite"
        ).parquet(_batch_dir(records_dir, batch_id))
        classified.filter(F.col("_kind") == "reject").select("file", "line_no", "line").write.mode(
            "overwrite"
        ).parquet(_batch_dir(rejects_dir, batch_id))
        classified.unpersist()

    _run(lines.writeStream.foreachBatch(each), os.path.join(run, "checkpoint"))
    return records_dir, rejects_dir


def stream_landed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines ingested as a stream; the records table read back."""
    run = scratch_path(spark, "stream-ingest")
    lines = table(spark, root, "landed_lines")
    records_dir, _ = ingest_lines(arrivals_stream(spark, lines, ["file", "line_no"], run), run)
    schema = "file string, line_no bigint, url string, title string, content string, score double, scraped_at string"
    return spark.read.schema(schema).parquet(records_dir).drop("batch")


CSV_STREAM_SCHEMA = (
    "file string, line_no bigint, url string, title string, content string, score double, source string"
)


def stream_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines converted to detailed-mode CSV per micro-batch; the CSV read back."""
    from textsieve.sinks.files import csv_options

    run = scratch_path(spark, "stream-csv")
    lines = arrivals_stream(spark, table(spark, root, "landed_lines"), ["file", "line_no"], run)
    csv_dir, rejects_dir = os.path.join(run, "csv"), os.path.join(run, "rejects")

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        records = classified.filter(F.col("_kind") == "record").select(
            "file", "line_no",
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("url", "title", "content")],
            "score", url_source(F.col("url")).alias("source"),
        )
        records.write.mode("overwrite").options(**csv_options(",")).csv(_batch_dir(csv_dir, batch_id))
        classified.filter(F.col("_kind") == "reject").select("file", "line_no", "line").write.mode(
            "overwrite"
        ).parquet(_batch_dir(rejects_dir, batch_id))
        classified.unpersist()

    _run(lines.writeStream.foreachBatch(each), os.path.join(run, "checkpoint"))
    from textsieve.sinks.files import read_csv

    return read_csv(spark, csv_dir, CSV_STREAM_SCHEMA, ",").drop("batch")


# ----------------------------------------------------------------------- cache


def stream_cache_merge(spark: SparkSession, root: str) -> DataFrame:
    """Cache writes applied to a snapshot per micro-batch, highest version winning."""
    run = scratch_path(spark, "stream-cache")
    entries = table(spark, root, "cache_entries")
    # Read back by schema: a namespace such as "007" would otherwise turn into a number.
    schema = entries.select(*C.SNAPSHOT_COLUMNS).schema
    writes = arrivals_stream(spark, entries, ["version"], run)
    snapshots = os.path.join(run, "snapshot")
    latest = {"path": None}

    updates = writes.groupBy("namespace", "key").agg(
        F.max_by(F.struct("version", "value", "written_at"), F.col("version")).alias("_w")
    ).select("namespace", "key", "_w.version", "_w.value", "_w.written_at")

    def each(batch: DataFrame, batch_id: int) -> None:
        target = _batch_dir(snapshots, batch_id)
        previous = sorted(p for p in _list_dirs(spark, snapshots) if p < os.path.basename(target))
        if previous:
            base = spark.read.schema(schema).parquet(os.path.join(snapshots, previous[-1]))
            merged = C.upsert(base, batch)
        else:
            merged = C.cache_merge(batch)
        merged.write.mode("overwrite").partitionBy("namespace").parquet(target)
        latest["path"] = target

    _run(updates.writeStream.outputMode("update").foreachBatch(each), os.path.join(run, "checkpoint"))
    final = sorted(_list_dirs(spark, snapshots))
    if not final:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(snapshots, final[-1])).select(*C.SNAPSHOT_COLUMNS)


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


# ------------------------------------------------------------------- the ledger
#
# Both jobs keep their state as small tables, one version per micro-batch: a batch reads what the
# one before it left and writes its own version, so a batch that runs again after a restart starts
# from the same state and replaces its own output. Entries that were counted are remembered as bitmaps,
# a bit for each entry_id, so copies are known however late they come and whatever the order of the ledger.

SEEN = "block bigint, bits binary"
PROGRESS = "latest timestamp"
OPEN_DAYS = "day date, spent_nano bigint"
BUDGET_OUTPUT = "entry_id long, day date, cost_usd double, status string, admitted_usd double"
LATENESS_DAYS = 1


def _left_by_previous(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The state after the micro-batch before this one; empty for the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_batch_dir(root, batch_id - 1))


def _new_entries(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The entries of a micro-batch that no earlier one held, each once."""
    placed = K.dedup_ledger(batch).withColumn("block", F.bitmap_bucket_number("entry_id"))
    place = F.bitmap_bit_position("entry_id")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    known = F.coalesce(F.call_function("shiftright", byte, (place % 8).cast("int")) % 2 == 1, F.lit(False))
    return placed.join(seen, "block", "left").filter(~known).drop("block", "bits")


def _with_entries(seen: DataFrame, batch: DataFrame) -> DataFrame:
    """The bitmaps of all entries up to and including a micro-batch."""
    own = batch.groupBy(F.bitmap_bucket_number("entry_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("entry_id")).alias("bits")
    )
    return seen.unionByName(own).groupBy("block").agg(F.bitmap_or_agg("bits").alias("bits"))


def track_budget(calls: DataFrame, prices: DataFrame, run: str) -> str:
    """Admit streamed ledger calls under the daily budget; returns the folder of decisions.

    A day closes once a call arrives that is stamped a day or more after its end. Calls of a closed
    day that come later are ``late`` and change nothing. Which calls are late depends on their order
    alone, not on how the stream is cut into batches. Closed days leave the state.
    """
    decisions, days_dir, progress_dir, seen_dir = (os.path.join(run, d) for d in ("decisions", "open-days", "progress", "seen"))

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = _left_by_previous(spark, progress_dir, batch_id, PROGRESS)
        open_days = _left_by_previous(spark, days_dir, batch_id, OPEN_DAYS)
        entries = _left_by_previous(spark, seen_dir, batch_id, SEEN)
        before = progress.first()
        latest = before.latest if before else None
        priced = materialize(K.billed_only(K.with_cost(_new_entries(batch, entries), prices)).withColumn(
            "_at", F.col("ts").cast("timestamp")
        ))
        ordered = running_aggregate(
            priced.withColumn("_us", F.unix_micros("_at")), ["entry_id"], "_us", "_seen", "max", inclusive=False
        )
        seen = F.greatest(F.timestamp_micros("_seen"), F.lit(latest).cast("timestamp"))
        closed = F.date_add(F.to_date("_at"), 1 + LATENESS_DAYS).cast("timestamp") <= seen
        judged = materialize(ordered.withColumn("_late", F.coalesce(closed, F.lit(False))))
        admission = materialize(K.budget_admission(judged.filter("not _late"), ts="_at", spent=open_days))
        late = judged.filter("_late").select(
            "entry_id", F.to_date("_at").alias("day"), "cost_usd", F.lit("late").alias("status"),
            F.lit(None).cast("double").alias("admitted_usd"),
        )
        admission.select(late.columns).unionByName(late).write.mode("overwrite").parquet(_batch_dir(decisions, batch_id))
        now = materialize(progress.unionByName(judged.select(F.col("_at").alias("latest"))).agg(F.max("latest").alias("latest")))
        reached = now.first().latest
        spent = open_days.unionByName(admission.select("day", F.col("admitted_nano").alias("spent_nano")))
        still_open = F.date_add("day", 1 + LATENESS_DAYS).cast("timestamp") > F.lit(reached).cast("timestamp")
        spent.groupBy("day").agg(F.max("spent_nano").alias("spent_nano")).filter(still_open).write.mode(
            "overwrite"
        ).parquet(_batch_dir(days_dir, batch_id))
        now.write.mode("overwrite").parquet(_batch_dir(progress_dir, batch_id))
        _with_entries(entries, batch).write.mode("overwrite").parquet(_batch_dir(seen_dir, batch_id))

    _run(calls.writeStream.foreachBatch(each), os.path.join(run, "checkpoint"))
    return decisions


def read_decisions(spark: SparkSession, decisions: str) -> DataFrame:
    """All decisions of the budget tracker; late calls show what their day had admitted when it closed."""
    rows = spark.read.schema(BUDGET_OUTPUT).parquet(decisions).drop("batch")
    totals = rows.groupBy("day").agg(F.coalesce(F.max("admitted_usd"), F.lit(0.0)).alias("_total"))
    return rows.join(totals, "day").select(
        "entry_id", "day", "cost_usd", "status", F.coalesce("admitted_usd", "_total").alias("admitted_usd")
    )


def stream_budget(spark: SparkSession, root: str) -> DataFrame:
    """The budget tracker over the ledger read as a stream in entry order."""
    run = scratch_path(spark, "stream-budget")
    calls = arrivals_stream(spark, table(spark, root, "api_ledger"), ["entry_id"], run)
    return read_decisions(spark, track_budget(calls, table(spark, root, "price_list"), run))


SPEND_STATE = "day date, service string, calls bigint, nano bigint"


def track_spend(calls: DataFrame, prices: DataFrame, run: str) -> str:
    """Add streamed ledger calls to the totals of their day and service, however late they come;
    returns the folder that holds one version of the totals per micro-batch."""
    totals_dir, seen_dir = os.path.join(run, "totals"), os.path.join(run, "seen")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entries = _left_by_previous(spark, seen_dir, batch_id, SEEN)
        added = K.billed_only(K.with_cost(_new_entries(batch, entries), prices)).select(
            K.utc_day(F.col("ts")).alias("day"), "service", F.lit(1).cast("long").alias("calls"), F.col("cost_nano").alias("nano")
        )
        _left_by_previous(spark, totals_dir, batch_id, SPEND_STATE).unionByName(added).groupBy("day", "service").agg(
            F.sum("calls").alias("calls"), F.sum("nano").alias("nano")
        ).write.mode("overwrite").parquet(_batch_dir(totals_dir, batch_id))
        _with_entries(entries, batch).write.mode("overwrite").parquet(_batch_dir(seen_dir, batch_id))

    _run(calls.writeStream.foreachBatch(each), os.path.join(run, "checkpoint"))
    return totals_dir


def read_spend(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The latest version of the running totals."""
    versions = sorted(_list_dirs(spark, totals_dir))
    state = (
        spark.read.schema(SPEND_STATE).parquet(os.path.join(totals_dir, versions[-1]))
        if versions else spark.createDataFrame([], SPEND_STATE)
    )
    return state.select("day", "service", "calls", (F.col("nano") / F.lit(float(K.NANO))).alias("total_usd"))


def stream_spend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running calls and spend per UTC day and service; late rows count in their own day."""
    run = scratch_path(spark, "stream-spend")
    calls = arrivals_stream(spark, table(spark, root, "api_ledger"), ["entry_id"], run)
    return read_spend(spark, track_spend(calls, table(spark, root, "price_list"), run))
