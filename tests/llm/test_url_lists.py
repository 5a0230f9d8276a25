import random
from datetime import datetime, timedelta

from silverline.llm.url_lists import entries_in_force, filter_captures

CAPTURES, ENTRIES = "page_id long, url string, fetched timestamp, value string, row int", "list string, value string, action string, dated timestamp, url string"
DAY0 = datetime(2024, 1, 1)


def listed(url, value):
    host, _, path = url.split("://")[1].partition("/")
    if "/" in value:
        return f"{host}/{path}/".startswith(value + "/")
    return host == value or host.endswith("." + value)


def test_captures_meet_the_entries_of_their_time(spark):
    rng = random.Random(6)
    values = ["example.com", "a.example.com", "example.com/x", "b.org", "b.org/x/y", "com"]
    entries = [(rng.choice(["one", "two"]), rng.choice(values), rng.choice(["add", "remove"]), DAY0 + timedelta(days=rng.randint(0, 20)), "x") for _ in range(60)]
    entries += [("one", None, "add", DAY0, None), ("one", "b.org", "add", None, None), entries[0]]
    urls = ["http://example.com", "https://a.example.com/x", "http://example.com/x/z", "http://b.org/x/y", "http://b.org/xx", "http://notexample.com/x"]
    captures = [(i, rng.choice(urls), DAY0 + timedelta(days=rng.randint(-2, 23)), "x", 1) for i in range(200)]
    captures += [(900, None, DAY0, None, None), (901, "no url", DAY0, None, None), (902, urls[0], None, None, None), (None, *captures[0][1:]), captures[1]]
    got = filter_captures(spark.createDataFrame(captures, CAPTURES).repartition(3), spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(got) == len(captures) and any(r.blocked for r in got) and not all(r.blocked for r in got)
    for r in got:
        expected = []
        for name, value in {(e[0], e[1]) for e in entries if e[1]}:
            past = [(d, a) for n, v, a, d, _ in entries if (n, v) == (name, value) and d and r.fetched and d <= r.fetched]
            if past and max(past)[1] == "add" and "://" in (r.url or "") and listed(r.url, value):
                expected.append(f"{name}:{value}")
        assert r.matched == sorted(expected) and r.blocked == bool(expected)


def test_only_the_host_is_the_same_in_any_case(spark):
    captures = [(i, url, DAY0, "", 0) for i, url in enumerate(["http://Example.com/Login", "http://example.com/login", "http://example.com/Login/x"])]
    got = filter_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame([("one", "EXAMPLE.com/Login", "add", DAY0, "")], ENTRIES)).collect()
    assert {r.page_id: r.matched for r in got} == {0: ["one:example.com/Login"], 1: [], 2: ["one:example.com/Login"]}


def test_entries_may_end_in_a_slash(spark):
    captures = [(i, url, DAY0, "", 0) for i, url in enumerate(["http://example.com/phish/", "http://example.com/phish", "http://example.com/", "http://example.com/phishing"])]
    for value, hits in (("example.com/phish/", [0, 1]), ("example.com/", [0, 1, 2, 3]), ("example.com.//phish", [0, 1])):
        got = filter_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame([("one", value, "add", DAY0, "")], ENTRIES)).collect()
        assert sorted(r.page_id for r in got if r.blocked) == hits


def test_a_long_history_does_not_multiply_a_busy_hosts_captures(spark):
    hours = 10_000
    entries = [("one", "busy.example", "remove" if i % 3 == 2 else "add", DAY0 + timedelta(hours=i), "") for i in range(hours)]
    captures = [(i, "http://busy.example/", DAY0 + timedelta(minutes=37 * i), "", 0) for i in range(20_000)]
    got = filter_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(entries, ENTRIES))
    last = hours - 1
    expected = {i for i, *_ in captures if min(37 * i // 60, last) % 3 != 2}
    assert {r.page_id for r in got.where("blocked").collect()} == expected and 0 < len(expected) < len(captures)


def test_every_capture_meets_only_the_last_interval_begun(spark):
    rng = random.Random(2)
    marks = sorted(rng.sample(range(5000), 400))
    intervals = [("one", "v", DAY0 + timedelta(minutes=a), DAY0 + timedelta(minutes=b)) for a, b in zip(marks[::2], marks[1::2])]
    intervals.append(("two", "v", DAY0 + timedelta(minutes=100), None))
    asked = [(i, "v", DAY0 + timedelta(minutes=i)) for i in range(5100)]
    got = entries_in_force(spark.createDataFrame(asked, "row long, value string, fetched timestamp"), spark.createDataFrame(intervals, "list string, value string, valid_from timestamp, valid_to timestamp"))
    expected = sorted((i, name) for i, _, at in asked for name, _, start, end in intervals if start <= at and (end is None or at < end))
    assert sorted((r.row, r.list) for r in got.collect()) == expected


def test_no_rows(spark):
    captures, entries = spark.createDataFrame([], CAPTURES), spark.createDataFrame([], ENTRIES)
    assert filter_captures(captures, entries).count() == 0
    assert not filter_captures(spark.createDataFrame([(1, "http://a.b/c", DAY0, "", 0)], CAPTURES), entries).first().blocked
