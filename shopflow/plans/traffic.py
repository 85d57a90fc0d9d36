"""Traffic facts and windowed summaries derived from the page output of the log split.

Per-device ordering uses (event_ts, log_partition, log_offset).  First-of-day
facts are partial aggregates (``min_by``); "next page" uses the bucketed
sequence operator, so a device that sends a large share of all records is never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.text import keyword_words
from shopflow.functions.timefmt import day_of, epoch_window, from_millis, label
from shopflow.operators.keyed import first_per_key
from shopflow.operators.sequence import with_next_row
from shopflow.operators.stage import stage
from shopflow.plans import applog
from shopflow.session import use_utc
from shopflow.sources.tables import read_table

ORDER = ["event_ts", "log_partition", "log_offset"]
GROUP4 = ["vc", "ch", "ar", "is_new"]


# Page views that a summary counts, as SQL.
SEARCHES = "last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL"
HOME_OR_DETAIL = "page_id IN ('home', 'good_detail')"
LOGINS = "uid IS NOT NULL AND (last_page_id IS NULL OR last_page_id = 'login')"
LOGGED_IN = "uid IS NOT NULL"
MOVES = "last_page_id IS NOT NULL"


def read_views(spark: SparkSession, data_dir: str, keep: str = "true") -> DataFrame:
    """Page rows without the repaired ``is_new``, for jobs that do not need it; ``keep`` is one of the conditions above."""
    use_utc(spark)
    return applog.page_views(read_table(spark, data_dir, "app_log"), keep)


def read_pages(spark: SparkSession, data_dir: str, staged: bool = False) -> DataFrame:
    """Page rows of the log; ``staged`` pins them once for jobs that read them in several branches."""
    use_utc(spark)
    pages = applog.page_rows(read_table(spark, data_dir, "app_log"))
    return stage(pages) if staged else pages


def windowed(df: DataFrame, ts_col: str, seconds: int, keys: list[str], aggs: list) -> DataFrame:
    """Tumbling event-time summary: ``stt``, ``edt`` ('yyyy-MM-dd HH:mm:ss'), keys, measures."""
    out = df.groupBy(epoch_window(F.col(ts_col), seconds).alias("w"), *keys).agg(*aggs)
    return out.select(label(F.col("w.start")).alias("stt"), label(F.col("w.end")).alias("edt"),
                      *keys, *[c for c in out.columns if c not in ("w", *keys)])


# ---- facts ---------------------------------------------------------------------------

UV_COLUMNS = ["mid", "dt", "log_offset", "log_partition", "event_ts", "uid", "is_new", "vc", "ch",
              "ar", "page_id"]


def unique_visitors(pages: DataFrame) -> DataFrame:
    """Each device's first entry page (no last_page_id) per UTC day."""
    entries = pages.filter(F.col("last_page_id").isNull()).withColumnRenamed("day", "dt")
    return first_per_key(entries, ["mid", "dt"], ORDER, UV_COLUMNS[2:]).select(*UV_COLUMNS)


def bounces(pages: DataFrame, within_seconds: int = 10, bucket_seconds: int = 60) -> DataFrame:
    """Entries whose device's next page is absent, at least ``within`` later, or another entry."""
    seq = with_next_row(pages, "mid", ORDER, "event_ts", ["event_ts", "last_page_id"],
                        bucket_seconds=bucket_seconds)
    entries = seq.filter(F.col("last_page_id").isNull())
    gap_ok = (F.unix_micros(F.col("next.event_ts")) - F.unix_micros(F.col("event_ts"))
              >= within_seconds * 1_000_000)
    bounce = F.col("next").isNull() | gap_ok | F.col("next.last_page_id").isNull()
    return entries.filter(bounce).select("log_offset", "log_partition", "mid", "event_ts", "page_id",
                                         "is_new", "vc", "ch", "ar")


def sequence_matches(pages: DataFrame, first: str = "good_detail", second: str = "cart",
                     within_seconds: int = 10, bucket_seconds: int = 60) -> DataFrame:
    """``first`` followed immediately by ``second`` less than ``within`` later: match or timeout.

    A timely successor that is not ``second`` yields no row.
    """
    seq = with_next_row(pages, "mid", ORDER, "event_ts",
                        ["event_ts", "page_id", "log_offset", "log_partition"],
                        bucket_seconds=bucket_seconds)
    starts = seq.filter(F.col("page_id") == first)
    gap = F.unix_micros(F.col("next.event_ts")) - F.unix_micros(F.col("event_ts"))
    late = F.col("next").isNull() | (gap >= within_seconds * 1_000_000)
    outcome = (F.when(late, F.lit("timeout"))
                .when(F.col("next.page_id") == second, F.lit("match")))
    out = starts.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull())
    matched = F.col("outcome") == "match"
    return out.select("log_offset", "log_partition", "mid", F.col("event_ts").alias("first_ts"),
                      "outcome",
                      F.when(matched, F.col("next.log_offset")).alias("second_offset"),
                      F.when(matched, F.col("next.log_partition")).alias("second_partition"))


def user_days(pages: DataFrame) -> DataFrame:
    """Distinct (uid, UTC day) of logged-in page views."""
    return pages.filter(LOGGED_IN).select("uid", F.col("day").alias("dt")).distinct()


def longest_streaks(visits: DataFrame, user_col: str = "uid", days: int = 2) -> DataFrame:
    """Users whose longest run of consecutive days is at least ``days`` (gaps and islands).

    ``visits`` holds distinct (user, dt); the per-user window sees one row per active
    day, which is bounded by the calendar, not by the user's traffic.
    """
    w = Window.partitionBy(user_col).orderBy("dt")
    islands = visits.withColumn("_island", F.date_sub("dt", F.row_number().over(w).cast("int")))
    runs = islands.groupBy(user_col, "_island").agg(F.count(F.lit(1)).alias("run"),
                                                    F.min("dt").alias("start"))
    best = runs.groupBy(user_col).agg(
        F.max("run").alias("longest_run"),
        F.min_by("start", F.struct(-F.col("run"), F.col("start"))).alias("run_start"))
    return best.filter(F.col("longest_run") >= days).select(
        user_col, F.col("longest_run").cast("bigint").alias("longest_run"), "run_start")


def monthly_visits(pages: DataFrame) -> DataFrame:
    """Page views per user and month with a running total over the user's months."""
    monthly = (pages.filter(LOGGED_IN)
               .groupBy("uid", F.date_format("event_ts", "yyyy-MM").alias("month"))
               .agg(F.count(F.lit(1)).alias("visit_count")))
    w = Window.partitionBy("uid").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_count", F.sum("visit_count").over(w))


# ---- window summaries ------------------------------------------------------------------

def keyword_counts(pages: DataFrame, seconds: int = 10) -> DataFrame:
    """Search keywords per window: words of ``item`` on pages reached from search."""
    words = pages.filter(SEARCHES).select("event_ts", F.explode(keyword_words(F.col("item"))).alias("keyword"))
    out = windowed(words, "event_ts", seconds, ["keyword"],
                   [F.count(F.lit(1)).alias("keyword_count")])
    return out.select("stt", "edt", F.lit("search").alias("source"), "keyword", "keyword_count")


def traffic_measures(pages: DataFrame, within_seconds: int = 10) -> DataFrame:
    """Measure rows (uv, sv, pv, dur, uj) of visitors, pages and bounces, one stream to sum."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    uv = unique_visitors(pages).select("event_ts", *GROUP4, one.alias("uv"), zero.alias("sv"),
                                       zero.alias("pv"), zero.alias("dur"), zero.alias("uj"))
    pv = pages.select("event_ts", *GROUP4, zero.alias("uv"),
                      F.col("last_page_id").isNull().cast("bigint").alias("sv"), one.alias("pv"),
                      F.coalesce("during_time", zero).alias("dur"), zero.alias("uj"))
    uj = bounces(pages, within_seconds).select("event_ts", *GROUP4, zero.alias("uv"),
                                               zero.alias("sv"), zero.alias("pv"),
                                               zero.alias("dur"), one.alias("uj"))
    return uv.unionByName(pv).unionByName(uj)


def traffic_summary(measures: DataFrame, seconds: int = 10) -> DataFrame:
    out = windowed(measures, "event_ts", seconds, GROUP4, [
        F.sum("uv").alias("uv_ct"), F.sum("sv").alias("sv_ct"), F.sum("pv").alias("pv_ct"),
        F.try_sum("dur").alias("dur_sum"), F.sum("uj").alias("uj_ct")])
    # Each measure counts by itself: a negative duration may cancel the others in a sum.
    return out.filter("uv_ct <> 0 OR sv_ct <> 0 OR pv_ct <> 0 OR dur_sum <> 0 OR uj_ct <> 0")


def home_detail_summary(pages: DataFrame, seconds: int = 10) -> DataFrame:
    """Per window: devices' first home and first good_detail views of the day."""
    visits = pages.filter(HOME_OR_DETAIL)
    firsts = first_per_key(visits, ["mid", "day", "page_id"], ORDER, ["event_ts"])
    zero = F.lit(0).cast("bigint")
    every = visits.select("event_ts", zero.alias("home"), zero.alias("detail"))
    flags = firsts.select("event_ts", (F.col("page_id") == "home").cast("bigint").alias("home"),
                          (F.col("page_id") == "good_detail").cast("bigint").alias("detail"))
    out = windowed(every.unionByName(flags), "event_ts", seconds, [],
                   [F.sum("home").alias("home_uv_ct"), F.sum("detail").alias("good_detail_uv_ct")])
    return out


def login_summary(pages: DataFrame, seconds: int = 10, gap_days: int = 7) -> DataFrame:
    """Per window: users' first login of the day, and those back after ``gap_days`` or more."""
    logins = pages.filter(LOGINS)
    firsts = first_per_key(logins, ["uid", "day"], ORDER, ["event_ts"])
    w = Window.partitionBy("uid").orderBy("day")
    prev = F.lag("day").over(w)
    firsts = firsts.withColumn(
        "back", F.coalesce((F.datediff("day", prev) >= gap_days).cast("bigint"), F.lit(0).cast("bigint")))
    zero = F.lit(0).cast("bigint")
    every = logins.select("event_ts", zero.alias("back"), zero.alias("uu"))
    flags = firsts.select("event_ts", "back", F.lit(1).cast("bigint").alias("uu"))
    return windowed(every.unionByName(flags), "event_ts", seconds, [],
                    [F.sum("back").alias("back_ct"), F.sum("uu").alias("uu_ct")])


def item_logs(pages: DataFrame, displays: DataFrame, actions: DataFrame) -> DataFrame:
    """Item logs: buys from 'sku_ids' pages, a 'refresh' per display, actions named by action_id."""
    buys = pages.filter(F.col("item_type") == "sku_ids").select(
        F.lit("buy").alias("log_name"), F.col("event_ts").alias("ts"),
        F.explode(F.split("item", ",", -1)).alias("item_id"))
    refresh = displays.select(F.lit("refresh").alias("log_name"), F.col("event_ts").alias("ts"),
                              F.col("item").alias("item_id"))
    acts = actions.filter(F.col("item_type") == "sku_id").select(
        F.col("action_id").alias("log_name"), F.col("action_ts").alias("ts"),
        F.col("item").alias("item_id"))
    logs = buys.unionByName(refresh).unionByName(acts).withColumn("item_id", F.trim("item_id"))
    return logs.filter((F.col("item_id") != "") & F.col("ts").isNotNull())


def item_action_summary(logs: DataFrame, seconds: int = 5) -> DataFrame:
    is_buy = F.coalesce(F.col("log_name") == "buy", F.lit(False))
    return windowed(logs, "ts", seconds, ["item_id"], [
        F.count_if(is_buy).alias("buy"), F.count_if(~is_buy).alias("refresh")])


def daily_visitor_estimate(pages: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct devices per day and channel from mergeable HLL sketches.

    Sketches combine map-side and merge in the final aggregate, so a day's count
    never needs the day's devices in one place.  Small counts are exact (the sketch
    keeps individual hashes until it fills); with ``lg_k=14`` the relative error is
    about 0.8%.
    """
    out = pages.groupBy(F.col("day").alias("dt"), "ch").agg(
        F.hll_sketch_agg("mid", lg_k).alias("_sk"), F.count(F.lit(1)).alias("pv_ct"))
    return out.select("dt", "ch", F.hll_sketch_estimate("_sk").cast("double").alias("uv_estimate"),
                      "pv_ct")


# ---- jobs ------------------------------------------------------------------------------

def unique_visitor_job(spark, data_dir):
    return unique_visitors(read_pages(spark, data_dir))


def bounce_job(spark, data_dir):
    return bounces(read_pages(spark, data_dir))


def sequence_match_job(spark, data_dir):
    return sequence_matches(stage(read_views(spark, data_dir).select("mid", "page_id", *ORDER)))


def consecutive_day_users_job(spark, data_dir):
    return longest_streaks(user_days(read_views(spark, data_dir, LOGGED_IN)))


def cumulative_monthly_visits_job(spark, data_dir):
    return monthly_visits(read_views(spark, data_dir, LOGGED_IN))


def write_summary(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write window rows to the summary table ``name`` by column name, one folder per day of stt."""
    from shopflow.session import run_dir
    from shopflow.sources.sinks import publish
    return publish(rows, run_dir(spark, f"summary/{name}"), {"dt": F.substring("stt", 1, 10)})


def keyword_window_job(spark, data_dir):
    return write_summary(spark, keyword_counts(read_views(spark, data_dir, SEARCHES)), "keyword_window")


def traffic_window_job(spark, data_dir):
    pages = read_pages(spark, data_dir, staged=True)
    return write_summary(spark, traffic_summary(traffic_measures(pages)), "traffic_window")


def home_detail_window_job(spark, data_dir):
    views = stage(read_views(spark, data_dir, HOME_OR_DETAIL).select("mid", "day", "page_id", *ORDER))
    return write_summary(spark, home_detail_summary(views), "home_detail_window")


def login_window_job(spark, data_dir):
    logins = stage(read_views(spark, data_dir, LOGINS).select("uid", "day", "last_page_id", *ORDER))
    return write_summary(spark, login_summary(logins), "login_window")


def item_log_rows(raw: DataFrame) -> DataFrame:
    """The item logs of :func:`item_logs` from one parse of the log.

    Page items, display items and actions are read from each record in the same
    pass and staged once; the three log kinds are then projections of that.
    """
    from shopflow.functions import jsonv as J
    v = F.col("v")

    def elements(path, fields):
        items = F.try_variant_get(v, path, "array<variant>")
        return F.transform(items, lambda e: F.struct(J.is_object(e).alias("ok"), *[f(e).alias(n) for n, f in fields]))

    records = applog.valid_records(raw).filter(~F.col("has_start")).select(
        *applog.KEY, "has_page", "event_ts",
        J.text(v, "$.page.item").alias("item"), J.text(v, "$.page.item_type").alias("item_type"),
        elements("$.displays", [("item", lambda e: J.text(e, "$.item"))]).alias("displays"),
        elements("$.actions", [("action_id", lambda e: J.text(e, "$.action_id")),
                               ("item", lambda e: J.text(e, "$.item")),
                               ("item_type", lambda e: J.text(e, "$.item_type")),
                               ("ts", lambda e: J.whole_number(e, "$.ts"))]).alias("actions"))
    records = stage(records.dropDuplicates(applog.KEY))
    buys = records.filter(F.col("has_page") & (F.col("item_type") == "sku_ids")).select(
        F.lit("buy").alias("log_name"), F.col("event_ts").alias("ts"),
        F.explode(F.split("item", ",", -1)).alias("item_id"))
    shown = records.select("event_ts", F.explode("displays").alias("d")).filter("d.ok")
    refresh = shown.select(F.lit("refresh").alias("log_name"), F.col("event_ts").alias("ts"),
                           F.col("d.item").alias("item_id"))
    acted = records.select(F.explode("actions").alias("a")).filter(
        F.col("a.ok") & (F.col("a.item_type") == "sku_id"))
    acts = acted.select(F.col("a.action_id").alias("log_name"),
                        from_millis(F.col("a.ts")).alias("ts"), F.col("a.item").alias("item_id"))
    logs = buys.unionByName(refresh).unionByName(acts).withColumn("item_id", F.trim("item_id"))
    return logs.filter((F.col("item_id") != "") & F.col("ts").isNotNull())


def item_action_window_job(spark, data_dir):
    use_utc(spark)
    return item_action_summary(item_log_rows(read_table(spark, data_dir, "app_log")))


def approx_daily_visitors_job(spark, data_dir):
    return daily_visitor_estimate(read_views(spark, data_dir))


# ---- further summaries -------------------------------------------------------------------

def visitor_retention(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per first-visit cohort day: new devices and how many came back on each of the next ``days`` days.

    A device's cohort is the day of its first record; devices that were known before it (sent
    with is_new '0') are in no cohort.  Activity is the distinct
    (device, day) set, so a device sending a huge share of records adds only one row
    per active day before the join to its cohort.
    """
    records = stage(applog.valid_records(raw).select("mid", "ts_ms", *applog.KEY, "day", "is_new_sent")
                    .dropDuplicates(applog.KEY))
    firsts = first_per_key(records, ["mid"], ["ts_ms", *applog.KEY], ["day", "is_new_sent"]).filter(
        F.coalesce(F.col("is_new_sent") != "0", F.lit(True))).select("mid", F.col("day").alias("first_visit_day"))
    active = records.select("mid", "day").distinct()
    back = (active.join(firsts, "mid").withColumn("offset", F.datediff("day", "first_visit_day"))
                  .filter(F.col("offset").between(1, days)))
    returned = back.groupBy("first_visit_day", "offset").agg(F.count(F.lit(1)).alias("retained_devices"))
    cohorts = firsts.groupBy("first_visit_day").agg(F.count(F.lit(1)).alias("new_devices"))
    grid = cohorts.select("first_visit_day", "new_devices", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("offset"))
    out = grid.join(returned, ["first_visit_day", "offset"], "left")
    kept = F.coalesce("retained_devices", F.lit(0)).cast("bigint")
    return out.select("first_visit_day", F.col("offset").cast("int").alias("day_offset"), "new_devices",
                      kept.alias("retained_devices"),
                      F.round(kept / F.col("new_devices"), 4).alias("retention_rate"))


def top_transitions(pages: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` most frequent (previous page -> page) moves, ties kept."""
    from shopflow.operators.ranking import top_n_with_ties
    moves = pages.filter(MOVES).groupBy(
        F.col("day").alias("dt"), F.col("last_page_id").alias("from_page"), F.col("page_id").alias("to_page")
    ).agg(F.count(F.lit(1)).alias("move_count"))
    ranked = top_n_with_ties(moves, ["dt"], [F.desc("move_count")], n)
    return ranked.select("dt", "from_page", "to_page", "move_count", F.col("rnk").cast("int"))


def visitor_retention_job(spark, data_dir):
    use_utc(spark)
    return visitor_retention(read_table(spark, data_dir, "app_log"))


def page_transitions_job(spark, data_dir):
    return top_transitions(read_views(spark, data_dir, MOVES))
