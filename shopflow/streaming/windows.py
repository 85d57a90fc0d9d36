"""Window summaries kept up to date while the log split runs.

After each micro-batch, the days for which it brought rows are summed anew from the split's outputs and replaced in
standing tables.  No state expires: a record counts in its own window however late it arrives, also if it changes who
was a new visitor earlier.  Split outputs hold few days per file, so their time range skips the others.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.timefmt import day_of
from shopflow.operators.stage import stage, table_of
from shopflow.plans import applog, traffic
from shopflow.session import run_dir
from shopflow.sources.standing import VERSION, read_partitions, write_partitions
from shopflow.sources.tables import read_table
from shopflow.streaming import log_split

# A page's outcome depends on its device's next page only if that follows within this time.
REACH = timedelta(seconds=10)


def _touched_days(rows: DataFrame, time: str, batch_id: int) -> list:
    """Days whose summaries the rows of one batch can change; as many as the calendar days it holds."""
    near = F.array(day_of(F.col(time)), day_of(F.col(time) - F.lit(REACH)))
    arrived = rows.filter((F.col("batch_id") == batch_id) & F.col(time).isNotNull())
    return sorted(r.day for r in arrived.select(F.explode(near).alias("day")).distinct().collect())


def _on_days(rows: DataFrame, time: str, days: list) -> DataFrame:
    """Rows of ``days`` and those that follow within reach."""
    at = F.col(time)
    span = (at >= F.lit(days[0]).cast("timestamp")) & (at < F.lit(days[-1] + timedelta(days=2)).cast("timestamp"))
    return rows.filter(span & (day_of(at).isin(days) | day_of(at - F.lit(REACH)).isin(days)))


def _replace(summary: DataFrame, time: str, days: list, path: str) -> None:
    write_partitions(summary.withColumn("dt", F.to_date(time)).filter(F.col("dt").isin(days)), path, ["dt"])


PAGE_SUMMARIES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "keyword": (traffic.keyword_counts, "stt"),
    "home_detail": (traffic.home_detail_summary, "stt"),
    "traffic": (lambda pages: traffic.traffic_summary(traffic.traffic_measures(pages)), "stt"),
    "sequence_match": (traffic.sequence_matches, "first_ts"),
}


def refresh(spark: SparkSession, batch_id: int, split_dir: str, out_dir: str) -> None:
    """Bring all summaries up to date with one batch of the split; repeating it changes nothing."""
    pages = spark.read.parquet(f"{split_dir}/page")
    if days := _touched_days(pages, "event_ts", batch_id):
        rows = log_split.newest(_on_days(pages, "event_ts", days), applog.PAGE_COLUMNS)
        with table_of(rows.withColumn("day", day_of(F.col("event_ts")))) as rows:
            for name, (summarise, time) in PAGE_SUMMARIES.items():
                _replace(summarise(rows), time, days, f"{out_dir}/{name}")

    # Actions have a time of their own, so item logs are dated by the log and not by its record.
    displays, actions = (spark.read.parquet(f"{split_dir}/{name}") for name in ("display", "action"))
    times = [(pages, "event_ts"), (displays, "event_ts"), (actions, "action_ts")]
    if days := sorted({day for rows, time in times for day in _touched_days(rows, time, batch_id)}):
        keys = [applog.KEY, [*applog.KEY, "display_index"], [*applog.KEY, "action_index"]]
        found = [_on_days(rows, time, days).dropDuplicates(key) for (rows, time), key in zip(times, keys)]
        _replace(traffic.item_action_summary(traffic.item_logs(*found)), "stt", days, f"{out_dir}/item_action")


def start_summaries(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str,
                    files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the log split with its summaries; its own outputs go to ``out_dir/split``."""
    split = f"{out_dir}/split"
    return log_split.start_log_split(spark, source, schema, split, checkpoint, files_per_batch, available_now,
                                     then=lambda session, batch: refresh(session, batch, split, out_dir))


def read_summary(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A summary as it stands: keyword, home_detail, traffic, sequence_match or item_action."""
    path = f"{out_dir}/{name}"
    schema = spark.read.parquet(f"{path}/data").drop(VERSION).schema
    return read_partitions(spark, path, schema, ["dt"]).drop("dt")


def read_logins(spark: SparkSession, out_dir: str) -> DataFrame:
    """The login summary, from the page output: who is back depends on a user's whole history."""
    pages = log_split.read_page_output(spark, f"{out_dir}/split")
    return traffic.login_summary(stage(pages.withColumn("day", day_of(F.col("event_ts"))).filter(traffic.LOGINS)))


# ---- jobs ------------------------------------------------------------------------------

def _streamed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    out = run_dir(spark, "log_summaries")
    schema = read_table(spark, data_dir, "app_log").schema
    start_summaries(spark, f"{data_dir.rstrip('/')}/app_log*.parquet", schema, f"{out}/data", f"{out}/checkpoint").awaitTermination()
    return read_summary(spark, f"{out}/data", name)


def traffic_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log to its end; return the traffic summary as it then stands."""
    return _streamed(spark, data_dir, "traffic")


def sequence_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log to its end; return the matches and timeouts of product views as they then stand."""
    return _streamed(spark, data_dir, "sequence_match")
