"""Behaviour-log ingest: quarantine, new-visitor repair and the five split outputs.

A record is one (log_partition, log_offset).  Its line is parsed once into a
VARIANT; every output reads its fields from that value.  Replayed copies are
dropped per output after projecting only what the output needs, so the shuffle
carries narrow rows rather than whole JSON lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import jsonv as J
from shopflow.functions.timefmt import day_of, from_millis
from shopflow.operators.keyed import first_per_key
from shopflow.operators.stage import stage
from shopflow.session import use_utc
from shopflow.sources.tables import read_table, spread

KEY = ["log_partition", "log_offset"]


def parse_log(raw: DataFrame) -> DataFrame:
    """Raw log rows with the parsed record ``v`` and a ``valid`` flag.

    Valid: the unchanged line is one JSON object whose ``common`` is an object
    holding ``mid`` as a non-empty string, and whose ``ts`` is a JSON whole number.
    """
    df = J.with_parsed(spread(raw.select("log_offset", "log_partition", "arrival_ts", "line")))
    return df.withColumn("valid", parse_validity(F.col("v")))


def parse_validity(v):
    """True for a parsed record with an object ``common`` holding a non-empty string mid and a whole ``ts``."""
    return (v.isNotNull()
            & J.is_object_at(v, "$.common")
            & J.is_string(J.field(v, "$.common.mid"))
            & (F.coalesce(J.text(v, "$.common.mid"), F.lit("")) != "")
            & J.is_integer(J.field(v, "$.ts")))


def dirty_records(raw: DataFrame) -> DataFrame:
    """Dirty records, each once: log_offset, log_partition, line, arrival_ts."""
    parsed = parse_log(raw).filter(~F.col("valid"))
    return parsed.select("log_offset", "log_partition", "line", "arrival_ts").dropDuplicates(KEY)


def _common(v):
    return {
        "mid": J.text(v, "$.common.mid"),
        "uid": J.text(v, "$.common.uid"),
        "is_new_sent": J.text(v, "$.common.is_new"),
        "vc": J.text(v, "$.common.vc"),
        "ch": J.text(v, "$.common.ch"),
        "ar": J.text(v, "$.common.ar"),
    }


def valid_records(raw: DataFrame) -> DataFrame:
    """Valid records with ``v``, their device fields, event time and record kind (not deduplicated)."""
    return typed_records(parse_log(raw).filter("valid"))


def typed_records(parsed: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Device fields, event time, UTC day and record kind of parsed valid records; ``also`` names further columns to keep."""
    v = F.col("v")
    cols = {k: c for k, c in _common(v).items()}
    cols["ts_ms"] = J.whole_number(v, "$.ts")
    cols["has_start"] = J.is_object_at(v, "$.start")
    cols["has_page"] = J.is_object_at(v, "$.page")
    out = parsed.select("log_offset", "log_partition", "line", "v", *also,
                        *[c.alias(k) for k, c in cols.items()])
    return (out.withColumn("event_ts", from_millis(F.col("ts_ms")))
               .withColumn("day", day_of(F.col("event_ts"))))


def device_first_record(records: DataFrame) -> DataFrame:
    """Per device: time, key, day and sent is_new of its first record; also merges earlier results of its own."""
    columns = ["ts_ms", *KEY, "day", "is_new_sent"]
    return first_per_key(records.select("mid", *columns), ["mid"], ["ts_ms", *KEY], columns)


def device_first_visit(records: DataFrame) -> DataFrame:
    """Per device: the first-visit day fixed by its first record in (ts, partition, offset).

    The first record's day, or the day before when it was sent with is_new '0'.
    Computed as a partial aggregate, so a device with a huge share of records is
    combined map-side.
    """
    first = device_first_record(records)
    fixed = F.when(F.coalesce(F.col("is_new_sent") != "0", F.lit(True)), F.col("day")) \
             .otherwise(F.date_sub("day", 1))
    return first.select("mid", fixed.alias("first_visit_day"))


def repair_is_new(records: DataFrame, first_visit: DataFrame) -> DataFrame:
    """Add the repaired ``is_new``: '0' stays '0'; other values become '0' off the first-visit day.

    The join to the one-row-per-device table is on a possibly hot device id; adaptive
    skew handling splits the hot side's partition.
    """
    out = records.join(first_visit, "mid", "left")
    is_new = (F.when(F.col("is_new_sent") == "0", F.lit("0"))
               .when(F.col("day") != F.col("first_visit_day"), F.lit("0"))
               .otherwise(F.col("is_new_sent")))
    return out.withColumn("is_new", is_new)


def new_visitor_flags(raw: DataFrame) -> DataFrame:
    """Every valid record with its sent and repaired is_new and the device's first-visit day."""
    records = _slim_records(raw, {})
    out = _with_repair(records, records)
    return out.select("log_offset", "log_partition", "mid", "event_ts", "is_new_sent", "is_new",
                      "first_visit_day")


PAGE_COLUMNS = ["log_offset", "log_partition", "mid", "uid", "is_new", "vc", "ch", "ar", "page_id",
                "last_page_id", "item", "item_type", "during_time", "event_ts"]

START_COLUMNS = ["log_offset", "log_partition", "mid", "uid", "is_new", "vc", "ch", "ar", "entry", "loading_time",
                 "open_ad_id", "open_ad_ms", "open_ad_skip_ms", "event_ts"]

_BASE = ["log_offset", "log_partition", "mid", "uid", "is_new_sent", "vc", "ch", "ar", "ts_ms",
         "event_ts", "day", "has_start", "has_page"]


def _slim_records(raw: DataFrame, extra: dict) -> DataFrame:
    """Valid records, each once, with the device fields and ``extra`` columns read from ``v``.

    Fields are extracted before the de-duplicating shuffle, so it moves typed narrow
    rows; the result is staged once and feeds both the output rows and the
    first-visit table without a second parse.
    """
    records = valid_records(raw)
    return stage(records.select(*_BASE, *[c.alias(k) for k, c in extra.items()]).dropDuplicates(KEY))


def _with_repair(records: DataFrame, rows: DataFrame) -> DataFrame:
    return repair_is_new(rows, device_first_visit(records))


def page_fields(v) -> dict:
    """The page fields of a parsed record."""
    return {
        "page_id": J.text(v, "$.page.page_id"),
        "last_page_id": J.text(v, "$.page.last_page_id"),
        "item": J.text(v, "$.page.item"),
        "item_type": J.text(v, "$.page.item_type"),
        "during_time": J.whole_number(v, "$.page.during_time"),
    }


def start_fields(v) -> dict:
    """The start fields of a parsed record."""
    return {
        "entry": J.text(v, "$.start.entry"),
        "loading_time": J.whole_number(v, "$.start.loading_time"),
        "open_ad_id": J.whole_number(v, "$.start.open_ad_id"),
        "open_ad_ms": J.whole_number(v, "$.start.open_ad_ms"),
        "open_ad_skip_ms": J.whole_number(v, "$.start.open_ad_skip_ms"),
    }


def unrepaired_rows(records: DataFrame, kind: str, keep: str = "true") -> DataFrame:
    """Start or page rows (``kind``) of parsed records, each once, with ``is_new_sent`` and ``day`` for the later repair.

    Rows that ``keep`` (SQL) does not hold for are left out before copies are looked for.
    """
    start = kind == "start"
    rows = records.filter("has_start" if start else "has_page AND NOT has_start")
    fields = (start_fields if start else page_fields)(F.col("v"))
    columns = [c for c in (START_COLUMNS if start else PAGE_COLUMNS) if c != "is_new" and c not in fields]
    return rows.select(*columns, *[c.alias(k) for k, c in fields.items()], "is_new_sent", "day").filter(keep).dropDuplicates(KEY)


def page_views(raw: DataFrame, keep: str = "true") -> DataFrame:
    """The page rows that ``keep`` holds for, for jobs that do not ask who is new: without the repaired ``is_new``.

    Only columns that the job reads are shuffled, and nothing is stored.
    """
    return unrepaired_rows(valid_records(raw), "page", keep)


def page_rows(raw: DataFrame) -> DataFrame:
    """The page output of the split: one row per valid non-start record with a page object.

    Keeps ``ts_ms`` and ``day`` for downstream jobs; :data:`PAGE_COLUMNS` is the published row.
    """
    records = _slim_records(raw, page_fields(F.col("v")))
    pages = records.filter(~F.col("has_start") & F.col("has_page"))
    return _with_repair(records, pages).select(*PAGE_COLUMNS, "ts_ms", "day")


def start_rows(raw: DataFrame) -> DataFrame:
    """The start output: valid records whose start is an object, with repaired is_new."""
    records = _slim_records(raw, start_fields(F.col("v")))
    starts = records.filter("has_start")
    return _with_repair(records, starts).select(*START_COLUMNS)


def error_rows(raw: DataFrame) -> DataFrame:
    """The error output: every valid record whose err is an object, start or page alike."""
    return error_rows_from(valid_records(raw))


def error_rows_from(records: DataFrame) -> DataFrame:
    v = F.col("v")
    records = records.filter(J.is_object_at(v, "$.err"))
    kind = (F.when(F.col("has_start"), F.lit("start"))
             .when(F.col("has_page"), F.lit("page")).otherwise(F.lit("other")))
    return records.select(
        "log_offset", "log_partition", "mid", kind.alias("kind"),
        J.whole_number(v, "$.err.error_code").alias("error_code"),
        J.text(v, "$.err.msg").alias("msg"), "event_ts").dropDuplicates(KEY)


def _array_rows(records: DataFrame, path: str, index_col: str) -> DataFrame:
    v = F.col("v")
    records = records.filter(~F.col("has_start"))
    items = F.try_variant_get(v, path, "array<variant>")
    exploded = records.select("log_offset", "log_partition", "mid", "uid",
                              J.text(v, "$.page.page_id").alias("page_id"),
                              J.text(v, "$.page.last_page_id").alias("last_page_id"),
                              "event_ts", F.posexplode(items).alias(index_col, "e"))
    return exploded.filter(J.is_object(F.col("e")))


def action_rows(raw: DataFrame) -> DataFrame:
    """One row per action object of a non-start record; its own ts, not the record's."""
    return action_rows_from(valid_records(raw))


def action_rows_from(records: DataFrame) -> DataFrame:
    rows = _array_rows(records, "$.actions", "action_index")
    e = F.col("e")
    return rows.select(
        "log_offset", "log_partition", F.col("action_index").cast("int").alias("action_index"),
        "mid", "uid", "page_id", "last_page_id",
        J.text(e, "$.action_id").alias("action_id"), J.text(e, "$.item").alias("item"),
        J.text(e, "$.item_type").alias("item_type"),
        from_millis(J.whole_number(e, "$.ts")).alias("action_ts"),
    ).dropDuplicates([*KEY, "action_index"])


def display_rows(raw: DataFrame) -> DataFrame:
    """One row per display object of a non-start record, with the record's time."""
    return display_rows_from(valid_records(raw))


def display_rows_from(records: DataFrame) -> DataFrame:
    rows = _array_rows(records, "$.displays", "display_index")
    e = F.col("e")
    return rows.select(
        "log_offset", "log_partition", F.col("display_index").cast("int").alias("display_index"),
        "mid", "uid", "page_id",
        J.text(e, "$.display_type").alias("display_type"), J.text(e, "$.item").alias("item"),
        J.text(e, "$.item_type").alias("item_type"),
        J.whole_number(e, "$.order").alias("display_order"),
        J.whole_number(e, "$.pos_id").alias("pos_id"), "event_ts",
    ).dropDuplicates([*KEY, "display_index"])


def landing_rows(raw: DataFrame) -> DataFrame:
    """Valid records for landing: offset, partition, UTC event day and the unchanged line."""
    return (valid_records(raw).select("log_offset", "log_partition", F.col("day").alias("dt"), "line")
            .dropDuplicates(KEY))


# ---- jobs over a data folder ---------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "app_log")


def log_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirty records, written to the quarantine output and read back."""
    from shopflow.session import run_dir
    from shopflow.sources.sinks import publish
    return publish(dirty_records(_log(spark, data_dir)), run_dir(spark, "log_quarantine"))


def new_visitor_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_visitor_flags(_log(spark, data_dir))


def page_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rows(_log(spark, data_dir)).select(*PAGE_COLUMNS)


def start_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return start_rows(_log(spark, data_dir))


def error_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rows(_log(spark, data_dir))


def action_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return action_rows(_log(spark, data_dir))


def display_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return display_rows(_log(spark, data_dir))
