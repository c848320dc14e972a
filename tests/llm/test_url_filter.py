"""Captures judged by dated block lists. All addresses and entries are made up for the tests."""

from __future__ import annotations

import datetime
import os

from blotter.llm import jobs, url_filter
from blotter.llm.common import read_table

CAPTURES = "capture_id long, url string, fetch_date date, categories string"


def _categories(spark, cases, entries):
    rows = spark.createDataFrame([(i, u, d, "x") for i, (u, d, _) in enumerate(cases * 2)], CAPTURES)
    found = {r.capture_id: (r.categories, r.blocked) for r in url_filter.judge_captures(rows, entries).collect()}
    assert found == {i: (lists, bool(lists)) for i, (_, _, lists) in enumerate(cases * 2)}
    assert url_filter.judge_captures(rows, entries.limit(0)).filter("blocked").count() == 0
    assert url_filter.judge_captures(rows.limit(0), entries).count() == 0


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = datetime.date
    entries = url_filter.validity(spark.createDataFrame([
        ("spam", "bad.org", "add", day(2024, 1, 10)), ("spam", "bad.org", "remove", day(2024, 2, 1)),
        ("spam", "BAD.org", "add", day(2024, 3, 1)), ("spam", "bad.org", "add", day(2024, 3, 5)),
        ("adult", "x.bad.org", "add", day(2024, 1, 1)), ("spam", None, "add", day(2024, 1, 1)), ("spam", "ok.org", "remove", day(2024, 1, 1)),
    ], "category string, pattern string, action string, since date"))
    _categories(spark, [
        ("http://bad.org/", day(2024, 1, 9), []), ("http://bad.org/", day(2024, 1, 10), ["spam"]),
        ("https://u:p@X.Bad.org.:80/a", day(2024, 1, 31), ["adult", "spam"]), ("http://x.bad.org", day(2024, 2, 1), ["adult"]),
        ("http://bad.org?q", day(2024, 3, 7), ["spam"]), ("http://notbad.org", day(2024, 1, 20), []),
        ("http://ok.org", day(2024, 1, 20), []), ("nonsense", day(2024, 1, 20), []), (None, day(2024, 1, 20), []), ("http://bad.org", None, []),
    ], entries)


def test_captures_are_judged_by_the_lists_of_their_minute(spark):
    at = lambda day, hour: datetime.datetime(2024, 1, day, hour)
    entries = url_filter.validity(spark.createDataFrame([
        ("spam", "bad.org", "add", at(10, 9)), ("spam", "bad.org", "remove", at(10, 17)),
        ("spam", "bad.org", "add", at(10, 20)), ("spam", "bad.org", "remove", at(10, 20)), ("spam", "bad.org", "remove", at(12, 8)),
    ], "category string, pattern string, action string, since timestamp"))
    times = [(at(10, 8), False), (at(10, 9), True), (at(10, 16), True), (at(10, 17), False), (at(10, 20), True), (at(12, 7), True),
             (at(12, 8), False), (at(13, 0), False)]
    captures = spark.createDataFrame([(i, "http://x.bad.org/", t) for i, (t, _) in enumerate(times)],
                                     "capture_id long, url string, fetch_date timestamp")
    found = {r.capture_id: r.blocked for r in url_filter.judge_captures(captures, entries).collect()}
    assert found == {i: blocked for i, (_, blocked) in enumerate(times)}


def test_entries_may_name_the_start_of_a_path(spark):
    day = datetime.date(2024, 1, 5)
    entries = spark.createDataFrame([
        ("a", " HTTP://Site.org/Forum/ ", day, None), ("b", "site.org/forum/x?y", day, None), ("c", "/forum", day, None),
        ("d", "site.org", day, day), ("e", "org/", day, None), (None, "site.org", day, None), ("a", "site.org/forum", day, None),
    ], "category string, pattern string, added_on date, removed_on date")
    _categories(spark, [
        ("http://site.org/forum", day, ["a", "e"]), ("www.site.org/forum#top", day, ["a", "e"]), ("site.org/forums", day, ["e"]),
        ("site.org/forum/x?y/z?http://other.com", day, ["a", "b", "e"]), ("site.org/forum/x?yy", day, ["a", "e"]), ("site.com/forum", day, []),
        ("", day, []), ("/forum", day, []), ("?site.org/forum", day, []),
    ], entries)


def _address(url):
    """Host and rest of an address, in plain Python."""
    url = url.strip(" ").lower()
    for scheme in ("http://", "https://"):
        if url.startswith(scheme):
            url = url[len(scheme):]
            break
    cut = min((url.find(c) for c in "/?#" if c in url), default=len(url))
    return url[:cut].split("@")[-1].split(":")[0].removesuffix("."), url[cut:]


def test_verdicts_equal_the_comparison_with_every_entry(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    entries = [(*_address(e.pattern), e) for e in read_table(spark, folder, "block_list_entries").collect()]
    judged = jobs.judged_captures(spark, folder).collect()
    blocked = 0
    for capture in judged:
        host, rest = _address(capture.url)
        expected = {e.category for h, path, e in entries
                    if h and (host == h or host.endswith("." + h)) and (rest + "/").startswith((path.removesuffix("/") + "/", path.removesuffix("/") + "?",
                                                                                                path.removesuffix("/") + "#"))
                    and e.added_on <= capture.fetch_date and (e.removed_on is None or capture.fetch_date < e.removed_on)}
        assert capture.categories == sorted(expected), capture
        blocked += capture.blocked
    assert blocked and len(judged) == read_table(spark, folder, "captures").count()
