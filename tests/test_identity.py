"""Persons behind devices and accounts, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shopflow.plans import applog, identity
from shopflow.sources.tables import read_table
from tests.test_pipelines_vs_python import folder


def plain_persons(pairs, max_accounts=5) -> list:
    accounts, person = defaultdict(set), {}
    for mid, uid in pairs:
        if mid is not None:
            person[f"device:{mid}"] = f"device:{mid}"
            accounts[mid] |= {uid} - {None}
        if uid is not None:
            person[f"account:{uid}"] = f"account:{uid}"
    for mid, uids in accounts.items():
        for uid in uids if len(uids) <= max_accounts else ():
            low, high = sorted((person[f"device:{mid}"], person[f"account:{uid}"]))
            person = {k: low if v == high else v for k, v in person.items()}
    return sorted((*k.split(":", 1), v, k.startswith("device:") and len(accounts[k[7:]]) > max_accounts) for k, v in person.items())


def test_persons_of_small_rows(spark):
    rng = random.Random(4)
    pairs = [(f"d{i}", f"u{i + j}") for i in range(40) for j in (0, 1)]  # a chain of eighty links
    pairs += [("kiosk", f"u{i * 9}") for i in range(6)] + [("five", f"v{i}") for i in range(5)] + [("five", "v0"), ("kiosk", "alone")]
    pairs += [("alone", None), (None, "alone"), (None, None), ("D1", "U1"), (" d1", "u1 "), ("", ""), ("漢", "🙂"), ("￿", "🙂")]
    pairs += [(f"r{rng.randrange(60)}", f"s{rng.randrange(80)}") for _ in range(60)]
    rng.shuffle(pairs)
    df = spark.createDataFrame(pairs, "mid STRING, uid STRING")
    got = sorted(tuple(r) for r in identity.persons(df).collect())
    assert got == plain_persons(pairs)
    assert {r[2] for r in got if r[1] in ("kiosk", "alone")} == {"device:kiosk", "device:alone", "account:alone"}
    assert identity.persons(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_persons_of_the_log(spark, scale):
    seen = applog.valid_records(read_table(spark, folder(scale), "app_log")).select("mid", "uid").collect()
    assert sorted(tuple(r) for r in identity.visitor_identity_job(spark, folder(scale)).collect()) == plain_persons(map(tuple, seen))
