"""Search words against a plain restatement; the table function with a caller's tokenizer."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
import regex

from shopflow.plans import applog, changes, searches, traffic
from tests.conftest import data_root


def cut(phrase: str | None) -> list[str]:
    words = regex.findall(r"[\p{L}\p{N}]+", phrase or "")
    return [p.lower() for w in words for p in regex.findall(r"\p{Han}+|\P{Han}+", w)]


def split(piece: str, known: set[str]) -> list[str]:
    if not regex.match(r"\p{Han}", piece):
        return [piece]
    found = []
    while piece:
        n = max((n for n in range(1, len(piece) + 1) if piece[:n] in known), default=1) if len(piece) < 200 else \
            max((len(w) for w in known if piece.startswith(w)), default=1)
        found.append(piece[:n])
        piece = piece[n:]
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_search_words(spark, scale):
    data = os.path.join(data_root(), scale)
    sku = changes.table_changes(changes.records(spark, data, ("catalog",)), "sku_info")
    names = {}
    for r in sorted(sku.filter("id IS NOT NULL").collect(), key=lambda r: (r.ts, r.change_offset)):
        names[r.id] = r.sku_name
    known = {p for name in names.values() for p in cut(name) if regex.match(r"\p{Han}", p)}
    pages = defaultdict(list)
    for r in applog.page_log_job(spark, data).collect():
        pages[r.mid].append(r)
    want = defaultdict(lambda: [0, set(), 0])
    for mid, rows in pages.items():
        rows.sort(key=lambda r: (r.event_ts, r.log_partition, r.log_offset))
        for row, after in zip(rows, [*rows[1:], None]):
            if row.last_page_id == "search" and row.item_type == "keyword":
                for word in {w for p in cut(row.item) for w in split(p, known)}:
                    want[word][0] += 1
                    want[word][1].add(mid)
                    want[word][2] += after is not None and after.page_id == "good_detail"
    got = {r.keyword: (r.search_ct, r.device_ct, r.detail_ct) for r in searches.search_word_report_job(spark, data).collect()}
    assert got == {w: (n, len(devices), found) for w, (n, devices, found) in want.items()} and len(got) > 10


def test_own_tokenizer_in_sql(spark):
    searches.register_splitter(spark, "by_comma", lambda phrase: phrase.split(","))
    rows = spark.sql("SELECT id, word FROM VALUES (1, 'a,b'), (2, NULL), (3, '') AS t(id, phrase), LATERAL by_comma(phrase)").collect()
    assert sorted(map(tuple, rows)) == [(1, "a"), (1, "b"), (3, "")]


def test_longest_words_from_the_left():
    assert list(searches.LongestWords(["手机", "手机壳", "壳子"])("红手机壳子手")) == ["红", "手机壳", "子", "手"]
    assert list(searches.LongestWords([])("手机")) == ["手", "机"]
