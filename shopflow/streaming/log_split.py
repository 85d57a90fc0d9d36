"""Streaming ingest of the behaviour-log topic into quarantine and the five split outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.keyed import latest_per_key
from shopflow.operators.stage import table_of
from shopflow.plans import applog
from shopflow.session import use_utc

RAW_COLUMNS = ["log_offset", "log_partition", "arrival_ts", "line"]


def log_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The log topic as a stream of raw rows.

    ``source`` is a folder or glob of Parquet files; with Kafka the same rows come
    from ``readStream.format("kafka")`` with ``value`` cast to the line.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).select(*RAW_COLUMNS)


def split_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch: dirty records and the start, page, error, action and display outputs.

    The batch is parsed once, into a table that its outputs read.  A replayed batch adds its rows again; readers
    take each row once.
    """
    parsed = applog.typed_records(applog.parse_log(batch), also=["arrival_ts", "valid"])
    with table_of(parsed.withColumn("line", F.when(~F.col("valid"), F.col("line")))) as parsed:
        records = parsed.filter("valid")
        outputs = {
            "quarantine": parsed.filter(~F.col("valid")).select("log_offset", "log_partition", "line", "arrival_ts"),
            "error": applog.error_rows_from(records),
            "action": applog.action_rows_from(records),
            "display": applog.display_rows_from(records),
            "device": applog.device_first_record(records),
        }
        for name, rows in outputs.items():
            rows.write.mode("append").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
        _write_repaired(records, batch_id, out_dir)


def _write_repaired(records: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write start and page rows with the repaired is_new.

    A late record can move its device's first-visit day.  Rows of such devices from earlier batches are written
    again with the new flag; the newest version of a row counts.
    """
    spark = records.sparkSession
    devices = spark.read.parquet(f"{out_dir}/device").filter(F.col("batch_id") <= batch_id)
    visits = applog.device_first_visit(devices)
    before = applog.device_first_visit(devices.filter(F.col("batch_id") < batch_id))
    moved = visits.join(before.withColumnRenamed("first_visit_day", "old_day"), "mid").filter(
        "first_visit_day <> old_day").select("mid", "first_visit_day").persist()
    try:
        any_moved = not moved.isEmpty()
        for kind in ("start", "page"):
            folder = f"{out_dir}/{kind}/batch_id={batch_id}"
            rows = applog.repair_is_new(applog.unrepaired_rows(records, kind), visits)
            rows.drop("first_visit_day").write.mode("append").parquet(f"{folder}/cause=arrived")
            if any_moved:
                earlier = spark.read.parquet(f"{out_dir}/{kind}").filter(F.col("batch_id") < batch_id)
                earlier = earlier.drop("is_new", "batch_id", "cause").join(moved.select("mid"), "mid", "left_semi")
                again = applog.repair_is_new(earlier.dropDuplicates(applog.KEY), moved)
                again.drop("first_visit_day").write.mode("append").parquet(f"{folder}/cause=moved")
    finally:
        moved.unpersist()


def start_log_split(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True,
                    then: Callable[[SparkSession, int], None] | None = None) -> StreamingQuery:
    """Start the split stream; restarting with the same checkpoint resumes without loss or repeats.

    ``then`` is called with the session and the batch id once a batch's outputs are written.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        split_batch(batch, batch_id, out_dir)
        if then:
            then(batch.sparkSession, batch_id)

    use_utc(spark)
    writer = (log_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(save)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _landed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{name}").drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return _landed(spark, out_dir, "quarantine").dropDuplicates(applog.KEY)


def newest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The newest version of each start or page row."""
    return latest_per_key(rows, applog.KEY, ["batch_id"], columns).select(*columns)


def read_page_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The page output: the newest version of every row, its is_new repaired against the whole history."""
    return newest(spark.read.parquet(f"{out_dir}/page"), applog.PAGE_COLUMNS)


def read_start_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The start output, likewise."""
    return newest(spark.read.parquet(f"{out_dir}/start"), applog.START_COLUMNS)


def read_output(spark: SparkSession, out_dir: str, name: str, key: list[str]) -> DataFrame:
    """An error, action or display output, each row once across replays and copies."""
    return _landed(spark, out_dir, name).dropDuplicates(key)


def app_log_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split as a stream over the log table to completion; return the page output."""
    from shopflow.session import run_dir
    from shopflow.sources.tables import read_table
    out = run_dir(spark, "app_log_split")
    schema = read_table(spark, data_dir, "app_log").schema
    query = start_log_split(spark, f"{data_dir.rstrip('/')}/app_log*.parquet", schema, f"{out}/data",
                            f"{out}/checkpoint")
    query.awaitTermination()
    return read_page_output(spark, f"{out}/data")
