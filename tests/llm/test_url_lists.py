"""Captures are judged by the list entries in force at their fetch time."""

from datetime import datetime

from lotwise.llm.url_lists import judge_captures

day = lambda m, d=1, h=0: datetime(2024, m, d, h)


def test_entries_hold_between_their_dates(spark):
    changes = [
        ("example.com", "ads", "add", day(2)), ("example.com", "ads", "remove", day(4)), ("example.com", "ads", "add", day(6)),
        (" Sub.Example.com ", "spam", "add", day(3)), ("other.org/bad/page", "spam", "add", day(1)),
        ("tie.net", None, "add", day(2)), ("tie.net", None, "remove", day(2)), (None, "x", "add", day(1)), ("late.net", "x", "add", None),
    ]
    captures = [
        (1, "https://www.example.com/a?x#y", day(1)), (2, "https://www.example.com/a", day(2)), (3, "http://EXAMPLE.com:80", day(3, 31, 23)),
        (4, "http://example.com./", day(4)), (5, "http://a.sub.example.com", day(7, 9)), (6, "http://notexample.com", day(3)),
        (7, "https://user@other.org/bad/page/?q=1", day(8)), (8, "https://other.org/bad", day(8)), (9, "http://tie.net", day(3)),
        (10, None, day(3)), (11, "no address", day(3)), (12, "http://example.com", None), (2, "https://www.example.com/a", day(2)),
        (None, "http://example.com", day(3)), (13, "http://late.net", day(9)),
    ]
    got = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, category string, action string, changed_at timestamp"),
    ).collect()
    assert len(got) == len(captures)
    blocked = sorted((r.page_id or 0, r.entries, r.categories) for r in got if r.blocked)
    assert blocked == [
        (0, ["example.com"], ["ads"]), (2, ["example.com"], ["ads"]), (2, ["example.com"], ["ads"]), (3, ["example.com"], ["ads"]),
        (5, ["example.com", "sub.example.com"], ["ads", "spam"]), (7, ["other.org/bad/page"], ["spam"]),
    ]
    assert all(r.entries == [] for r in got if not r.blocked)


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.b", day(1))], "page_id long, url string, fetched_at timestamp")
    changes = spark.createDataFrame([], "entry string, category string, action string, changed_at timestamp")
    assert [r.blocked for r in judge_captures(captures, changes).collect()] == [False]
    assert judge_captures(captures.limit(0), changes).collect() == []
