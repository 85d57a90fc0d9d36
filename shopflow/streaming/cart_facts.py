"""Cart-add facts from the shop change stream, named by a dictionary looked up per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans import changes as C
from shopflow.plans.orders import cart_user_summary
from shopflow.session import use_utc


def fact_batch(batch: DataFrame, batch_id: int, dictionary: Callable[[], DataFrame], out_dir: str) -> None:
    """Facts of one micro-batch, joined to the dictionary as it stands when the batch runs.

    Re-reading the dictionary every batch is a processing-time lookup: a new code is
    seen from the next batch on.  A replay adds the same facts again; readers take each once.
    """
    records = C.usable(C.parse_changes(batch, "biz")).select(
        "source", "change_offset", "table", "type", "ts", "data", "old").dropDuplicates(C.KEY)
    facts = C.cart_additions(records, dictionary())
    facts.write.mode("append").parquet(f"{out_dir}/facts/batch_id={batch_id}")


def start_cart_facts(spark: SparkSession, stream: DataFrame, dictionary: Callable[[], DataFrame],
                     out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    use_utc(spark)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: fact_batch(df, bid, dictionary, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_cart_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact table: each change record once, across replays and copies in different batches."""
    return spark.read.parquet(f"{out_dir}/facts").drop("batch_id").dropDuplicates(["change_offset"])


def read_cart_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per window, the users who first added to their cart that day; facts count however late they came."""
    return cart_user_summary(read_cart_facts(spark, out_dir))
