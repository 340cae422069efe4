"""Tests for point-in-time URL blocklist filtering of crawl captures. All hosts are fictional."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import expr, lit, unix_seconds

from tests.rows import df_from_tuples, values
from tillhouse.llm.url_filter import ACTIONS, flag_blocked_captures, validity_intervals

pytestmark = pytest.mark.usefixtures("no_python_workers")


def entries(spark, rows):
    blocklist_df = df_from_tuples(
        spark, rows, "pattern string, action string, hour long"
    )
    return blocklist_df.withColumn("listed_at", expr("timestamp_seconds(3600 * hour)"))


def make_captures(spark, rows):
    rows = [(i, *row) for i, row in enumerate(rows)]
    captures_df = df_from_tuples(spark, rows, "n int, url string, hour long")
    return captures_df.withColumn("fetched_at", expr("timestamp_seconds(3600 * hour)"))


def collect_decisions(flagged_df):
    return [row[1:] for row in values(flagged_df, "n", "blocked", "rule")]


def test_builds_validity_intervals_from_changelog(spark):
    log = [
        ("a.example", "remove", 0),
        ("a.example", "block", 1),
        ("A.example.", " Block", 2),
    ]
    log += [
        ("a.example", "block", 30),
        ("a.example", "remove", 50),
        ("*.a.example", "allow", 70),
    ]
    log += [("https://b.example/x/", action, 5) for action in ACTIONS]
    log += [(None, "block", 1), ("", "block", 1)]
    log += [("c.example", "?", 1), ("c.example", "block", None)]
    hour_cols = [unix_seconds(name) / 3600 for name in ("valid_from", "valid_to")]
    assert values(
        validity_intervals(entries(spark, log * 2)), "rule", *hour_cols, "action"
    ) == [
        ("a.example", 1, 50, "block"),
        ("a.example", 70, None, "allow"),
        ("b.example/x", 5, None, "block"),
    ]


def test_most_specific_active_rule_takes_precedence(spark):
    log = [
        ("bad.example", "block", 10),
        ("bad.example", "remove", 20),
        ("2.1", "block", 0),
    ]
    log += [("bad.example/wiki", "allow", 12), ("ads.bad.example", "block", 0)]
    log += [("192.0.2.7", "block", 0), ("[2001:db8::1]", "block", 0)]
    cases = [
        ("http://bad.example/", 9, False, None),
        ("http://bad.example/", 10, True, "bad.example"),
        ("http://bad.example/", 20, False, None),
        (" HTTPS://user:x@WWW.Bad.Example.:8080?q=/wiki", 15, True, "bad.example"),
        ("bad.example:80/wiki/page", 11, True, "bad.example"),
        ("//bad.example//wiki/page#top", 12, False, "bad.example/wiki"),
        ("http://bad.example/wikipedia", 15, True, "bad.example"),
        ("http://ads.bad.example/wiki", 15, True, "ads.bad.example"),
        ("http://notbad.example/bad.example", 15, False, None),
        ("http://bad.example@good.example/", 15, False, None),
        ("http://192.0.2.1/", 15, False, None),
        ("http://192.0.2.7/", 15, True, "192.0.2.7"),
        ("http://[2001:DB8::1]:80/", 15, True, "[2001:db8::1]"),
        (
            "http://" + "a." * 20_000 + "bad.example" + "/b" * 20_000,
            15,
            True,
            "bad.example",
        ),
        ("http://bad.example/", None, False, None),
        *((url, 15, False, None) for url in (None, "", "http://", ":::")),
    ]
    flagged_df = flag_blocked_captures(
        make_captures(spark, [case[:2] for case in cases]), entries(spark, log)
    )
    assert collect_decisions(flagged_df) == [case[2:] for case in cases]


def test_skewed_host_with_long_history_matches_changelog_replay(spark):
    rng = Random(1)
    hosts = ["hot.example"] * 4 + ["sub.hot.example", "other.example"]
    log = [tuple(map(rng.choice, (hosts, ACTIONS, range(200)))) for _ in range(150)]
    captures = [(rng.choice(hosts), rng.randrange(-5, 210)) for _ in range(1500)]

    def replay_log(host, hour):
        for rule in (host, host.partition(".")[2]):
            history = [
                (ts, ACTIONS.index(action))
                for pattern, action, ts in log
                if pattern == rule and ts <= hour
            ]
            if history and ACTIONS[max(history)[1]] != "remove":
                return ACTIONS[max(history)[1]] == "block", rule
        return False, None

    urls = [(f"https://{host}/{n}", hour) for n, (host, hour) in enumerate(captures)]
    flagged_df = flag_blocked_captures(make_captures(spark, urls), entries(spark, log))
    assert collect_decisions(flagged_df) == [
        replay_log(*capture) for capture in captures
    ]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    conflicting_cols = dict.fromkeys(
        ["row", "capture", "verdict", "time", "blocked"], lit("mine")
    )
    captures_df = make_captures(spark, [("a.example", 1)]).withColumns(conflicting_cols)
    blocklist_df = entries(spark, [("example", "block", 0)]).withColumn(
        "rule", lit(None)
    )
    flagged_df = flag_blocked_captures(captures_df.union(captures_df), blocklist_df)
    assert (
        values(flagged_df, *conflicting_cols)
        == [("mine", "mine", "mine", "mine", True)] * 2
    )


def test_handles_empty_inputs(spark):
    blocklist_df = entries(spark, [("a.example", "block", 0)])
    captures_df = make_captures(spark, [("a.example", 1)])
    assert collect_decisions(
        flag_blocked_captures(captures_df, entries(spark, []))
    ) == [(False, None)]
    assert (
        collect_decisions(flag_blocked_captures(make_captures(spark, []), blocklist_df))
        == []
    )
