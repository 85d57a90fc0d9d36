"""Which devices and accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.components import connected_components
from shopflow.operators.stage import stage
from shopflow.plans import applog
from shopflow.session import use_utc
from shopflow.sources.tables import read_table


def persons(seen: DataFrame, max_accounts: int = 5) -> DataFrame:
    """``kind`` ('device' or 'account'), ``id``, ``person_id`` and ``shared`` of every device ``mid`` and account ``uid``.

    A device and an account seen together are one person, and so is whatever such links join, through any number of steps.
    A device with more than ``max_accounts`` accounts is shared, such as one in a shop, and links nobody.  ``person_id`` is
    the least name (kind, colon, id) among a person's devices and accounts.
    """
    def name(kind: str, column: str) -> Column:
        return F.concat(F.lit(f"{kind}:"), F.col(column))

    pairs = stage(seen.select("mid", "uid").distinct())
    devices = stage(pairs.filter("mid IS NOT NULL").groupBy("mid").agg((F.count("uid") > max_accounts).alias("shared")))
    links = pairs.filter("uid IS NOT NULL").join(devices.filter("NOT shared"), "mid").select(
        name("device", "mid").alias("a"), name("account", "uid").alias("b"))
    accounts = pairs.filter("uid IS NOT NULL").select("uid").distinct()
    members = devices.select(F.lit("device").alias("kind"), F.col("mid").alias("id"), "shared").unionByName(
        accounts.select(F.lit("account").alias("kind"), F.col("uid").alias("id"), F.lit(False).alias("shared")))
    members = members.withColumn("node", F.concat_ws(":", "kind", "id"))
    return members.join(connected_components(links), "node", "left").select(
        "kind", "id", F.coalesce("root", "node").alias("person_id"), "shared")


def visitor_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons behind the devices and accounts of the behaviour log."""
    use_utc(spark)
    return persons(applog.valid_records(read_table(spark, data_dir, "app_log")))
