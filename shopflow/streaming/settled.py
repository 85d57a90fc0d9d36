"""One message for each burst of changes to an order detail, published once the burst has settled.

The changelog of order details has a message for every state that a detail passes through, often several within a second.
The first message of a detail opens a hold; what arrives within the next seconds belongs to it, and only the newest
state of the hold is published.  A timer publishes a hold when no further message comes.

Messages may be read late or in any order.  Each detail therefore remembers its messages, which are as few as the changes
of its order, and a hold that turns out differently is published again or withdrawn.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopflow.functions.timefmt import from_seconds
from shopflow.operators.keyed import latest_per_key
from shopflow.operators.stage import stage
from shopflow.plans import changes as C
from shopflow.session import run_dir, use_utc
from shopflow.streaming import order_facts

HOLD_SECONDS = 5
MESSAGE = ["arrival", "order_offset", "detail_offset", "oi_ts_s", "order_status", "split_total_amount"]
HOLD = ["id", "start", "version", "message_ct", *MESSAGE[1:]]
HOLD_TYPE = ", ".join(f"{c} {'STRING' if c in ('order_status', 'split_total_amount') else 'BIGINT'}" for c in HOLD)
COLUMNS = ["id", "hold_start", "message_ct", "detail_offset", "order_offset", "order_status", "oi_ts", "split_total_amount"]


def holds(messages: list[list], micros: int) -> dict[int, list]:
    """The number of messages and the newest one of each hold, by the arrival that opened it."""
    found, start = {}, None
    for message in sorted(messages, key=lambda m: m[:3]):
        if start is None or message[0] - start >= micros:
            start = message[0]
            found[start] = [1, message]
        else:
            count, best = found[start]
            found[start] = [count + 1, message if message[3] > best[3] else best]
    return found


def settle(seconds: int):
    """The function that keeps one detail's messages and returns the holds that are new or have changed.

    Messages and holds are JSON texts: Spark converts every column for every detail by itself, which takes longer than the work.
    """
    micros = seconds * 1_000_000

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        messages, sent, version = json.loads(state.get[0]) if state.exists else ([], [], 0)
        known = {tuple(m[1:3]): m for m in messages}
        for rows in batches:
            for text in rows["message"]:
                message = list(json.loads(text).values())
                known[tuple(message[1:3])] = message
        now = state.getCurrentProcessingTimeMs() * 1000
        current = holds(list(known.values()), micros)
        due = {start: hold for start, hold in current.items() if start + micros <= now}
        before = {start: hold for start, hold in sent}
        changed = [(start, *hold) for start, hold in due.items() if before.get(start) != hold]
        changed += [(start, 0, hold[1]) for start, hold in before.items() if start not in due]
        state.update((json.dumps([list(known.values()), list(due.items()), version + 1]),))
        if len(due) < len(current):
            state.setTimeoutDuration(max(1, (min(current.keys() - due.keys()) + micros - now) // 1000 + 1))
        if changed:
            rows = [(int(key[0]), start, version, count, *message[1:]) for start, count, message in changed]
            yield pd.DataFrame({"hold": [json.dumps(dict(zip(HOLD, row))) for row in rows]})

    return run


def start_settled(spark: SparkSession, out_dir: str, checkpoint: str, dictionary: DataFrame, available_now: bool = True,
                  seconds: int = HOLD_SECONDS) -> StreamingQuery:
    """Follow the changelog of order details in ``out_dir`` and publish each hold once its time has passed.

    Messages whose source type is not in ``dictionary`` don't count, nor do those without a detail id.  With
    ``available_now``, holds that are still open at the end are published by the next start.
    """
    session = spark.newSession()
    use_utc(session)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    # Timers make Spark add batches without data for ever, also where the stream should end with its input.
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", str(not available_now).lower())
    path = f"{out_dir}/messages"
    messages = session.readStream.schema(spark.read.parquet(path).schema).parquet(path)
    known = dictionary.select(F.col("dic_code").alias("source_type"))
    sent = messages.filter("id IS NOT NULL").join(known, "source_type", "left_semi").withColumns(
        {"arrival": F.unix_micros("arrival_ts"), "split_total_amount": F.col("split_total_amount").cast("string")})
    rows = sent.select("id", F.to_json(F.struct(*MESSAGE), {"ignoreNullFields": "false"}).alias("message"))
    found = rows.groupBy("id").applyInPandasWithState(
        settle(seconds), "hold STRING", "kept STRING", "append", GroupStateTimeout.ProcessingTimeTimeout)
    found = found.select(F.from_json("hold", HOLD_TYPE).alias("hold")).select("hold.*")
    writer = found.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/settled")
    return order_facts.start_writer(writer, checkpoint, available_now)


def read_settled(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published holds as they stand."""
    newest = latest_per_key(spark.read.parquet(f"{out_dir}/settled"), ["id", "start"], ["version"]).filter("message_ct > 0")
    return newest.withColumns({
        "hold_start": F.timestamp_micros("start"), "oi_ts": from_seconds(F.col("oi_ts_s")),
        "split_total_amount": F.col("split_total_amount").cast("decimal(16,2)")}).select(*COLUMNS)


def settled_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's change log and then its changelog to their ends; return the settled states of order details."""
    out = run_dir(spark, "settled_stream")
    order_facts.stream_change_log(spark, data_dir, out)
    dictionary = stage(C.dictionary(C.records(spark, data_dir, ("catalog",))))
    start_settled(spark, out, f"{out}/checkpoint/settled", dictionary).awaitTermination()
    return read_settled(spark, out)
