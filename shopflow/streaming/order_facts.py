"""The order wide table as a changelog that grows with the shop's change stream, and its summary per SKU.

Every micro-batch keeps its typed records in folders by the hour of their own time.  Changes join only if they lie at
most 905 s apart, so a batch reads the hours around its records and nothing else, however long the stream has run.  A record
that arrives late takes the same way into the hours where it belongs.

A later order change takes the place of an earlier one.  The summary therefore follows the newest message of each detail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.timefmt import from_seconds, label
from shopflow.operators.keyed import latest_per_key
from shopflow.operators.stage import stage
from shopflow.plans import catalog as K, changes as C
from shopflow.session import run_dir, use_utc
from shopflow.sources.tables import read_table

HOUR = 3600
# A detail lies within the retention of a new record, and its other changes within that of the detail.
REACH = 2 * C.RETENTION_SECONDS
PAIR = ["detail_offset", "order_offset"]


def _hour(epoch: Column) -> Column:
    return F.floor(epoch / HOUR)


def _near(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """The stored records of the hours within reach of ``rows``; other hours are not even listed."""
    ends = F.array(*[F.try_add("ts", F.lit(shift)) for shift in (-REACH, 0, REACH)])
    hours = rows.select(F.explode(ends).alias("ts")).filter("ts IS NOT NULL").select(_hour(F.col("ts")).alias("hour")).distinct().collect()
    names = ",".join(str(r.hour) for r in hours)
    return spark.read.option("basePath", folder).parquet(f"{folder}/hour={{{names}}}")


def add_messages(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store a micro-batch's records and write the messages of all details that they concern.

    A detail's messages are written anew when its activity or coupon arrives after them; the newest version counts.  A batch
    that is repeated after a failure writes the same rows again.
    """
    spark, folder = batch.sparkSession, f"{out_dir}/changes"
    rows = stage(C.typed_rows(batch.select(F.lit("biz").alias("source"), "change_offset", "arrival_ts", "line"), C.ORDER_TABLES,
                              also=["arrival_ts"]))
    if rows.isEmpty():
        return
    (rows.withColumn("hour", _hour(F.col("ts"))).withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "hour")
         .write.mode("append").partitionBy("hour", "batch_id").parquet(folder))
    stored = stage(_near(spark, rows, folder).filter(F.col("batch_id") <= batch_id))
    details = C.table_changes(stored, "order_detail", ["insert"])
    orders = C.table_changes(rows, "order_info", ["insert", "update"]).select(F.col("id").alias("order_id"))
    extras = [C.table_changes(rows, t, ["insert"]).select(F.col("order_detail_id").alias("id")) for t in C.ORDER_TABLES[2:]]
    concerned = (C.table_changes(rows, "order_detail", ["insert"]).unionByName(details.join(orders, "order_id", "left_semi"))
                 .unionByName(details.join(extras[0].union(extras[1]), "id", "left_semi")).dropDuplicates(C.KEY))
    messages = C.order_messages(stored, concerned)
    # A message arrives with the later of its two records.
    at = stored.groupBy("change_offset").agg(F.min("arrival_ts").alias("at"))
    for offset in PAIR:
        messages = messages.join(at.select(F.col("change_offset").alias(offset), F.col("at").alias(f"{offset}_at")), offset)
    messages = messages.withColumn("arrival_ts", F.greatest(*[f"{offset}_at" for offset in PAIR])).drop(*[f"{offset}_at" for offset in PAIR])
    messages.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/messages")


def start_writer(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_order_messages(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the changelog of order details in ``out_dir`` from a stream of change lines."""
    use_utc(spark)
    return start_writer(stream.writeStream.foreachBatch(lambda df, n: add_messages(df, n, out_dir)), checkpoint, available_now)


def read_order_messages(spark: SparkSession, out_dir: str, dictionary: DataFrame) -> DataFrame:
    """The whole changelog, each message once, with the names that source types have now."""
    messages = latest_per_key(spark.read.parquet(f"{out_dir}/messages"), PAIR, ["batch_id"]).drop("batch_id")
    return C.named_messages(messages, dictionary).select(*PAIR, *C.WIDE_COLUMNS)


AMOUNTS = ["original_amount", "activity_amount", "coupon_amount", "order_amount"]


def start_sku_amounts(spark: SparkSession, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow the changelog in ``out_dir`` and write what each detail adds to its SKU whenever it gets new messages.

    The newest message of a detail counts, also if it is read before older ones.
    """
    use_utc(spark)
    messages = spark.readStream.schema(spark.read.parquet(f"{out_dir}/messages").schema).parquet(f"{out_dir}/messages")
    original = (F.col("sku_num") * F.col("order_price")).try_cast("decimal(16,2)")
    sent = [original, *[F.col(f"split_{c}_amount") for c in ("activity", "coupon", "total")]]
    amounts = [F.coalesce(c, F.lit(0)).cast("decimal(16,2)").alias(name) for c, name in zip(sent, AMOUNTS)]
    message = F.struct(*C.LAST_MESSAGE)
    newest = messages.filter("id IS NOT NULL").groupBy("id").agg(
        F.max(message).alias("message"), F.max_by(F.struct("od_ts_s", "sku_id", "source_type", *amounts), message).alias("added"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", "message", "added.*").write.mode("append").parquet(f"{out_dir}/amounts/batch_id={batch_id}")

    return start_writer(newest.writeStream.outputMode("update").foreachBatch(save), checkpoint, available_now)


def read_sku_summary(spark: SparkSession, out_dir: str, changes: DataFrame, seconds: int = 10) -> DataFrame:
    """The summary per window and SKU as it stands, with the names of the catalog in ``changes``."""
    rows = latest_per_key(spark.read.parquet(f"{out_dir}/amounts"), ["id"], ["message"])
    known = C.dictionary(changes).select(F.col("dic_code").alias("source_type"))
    start = F.floor(F.col("od_ts_s") / seconds) * seconds
    sums = rows.join(known, "source_type", "left_semi").groupBy(start.alias("start"), "sku_id").agg(
        *[F.sum(c).try_cast("decimal(18,2)").alias(c) for c in AMOUNTS])
    stamp = lambda epoch: label(from_seconds(epoch))
    return K.with_names(sums.select(stamp(F.col("start")).alias("stt"), stamp(F.col("start") + seconds).alias("edt"), "sku_id", *AMOUNTS),
                        K.sku_names(changes))


# ---- jobs ------------------------------------------------------------------------------

def stream_change_log(spark: SparkSession, data_dir: str, out: str) -> None:
    """Stream the shop's change log to its end, with the changelog of order details in ``out``."""
    schema = read_table(spark, data_dir, "biz_changes").schema
    stream = spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/biz_changes*.parquet")
    start_order_messages(spark, stream, out, f"{out}/checkpoint/messages").awaitTermination()


def order_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's change log to its end; return the changelog of order details."""
    out = run_dir(spark, "order_stream")
    stream_change_log(spark, data_dir, out)
    return read_order_messages(spark, out, C.dictionary(C.records(spark, data_dir, ("catalog",))))


def sku_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's change log and then its changelog to their ends; return the summary per window and SKU."""
    out = run_dir(spark, "sku_stream")
    stream_change_log(spark, data_dir, out)
    start_sku_amounts(spark, out, f"{out}/checkpoint/amounts").awaitTermination()
    return read_sku_summary(spark, out, C.split_tables(C.records(spark, data_dir, ("catalog",)), [*K.NAME_TABLES, "base_dic"]))
