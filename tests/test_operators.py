"""Tests comparing general-purpose operators with brute-force results on small random inputs."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations_with_replacement, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, unix_seconds

from tests.brute_force import edit_distance
from tests.rows import INFINITY, df_from_tuples, values
from tillhouse.functions.dates import event_time, parse_date_strict
from tillhouse.functions.quantiles import discrete_quantile, interpolated_quantile
from tillhouse.functions.values import sum_in_cents
from tillhouse.operators.components import connected_components
from tillhouse.operators.ordered import running_totals
from tillhouse.operators.similarity import similar_texts
from tillhouse.operators.skew import repeat_rows, tiled_join
from tillhouse.operators.timeline import fill_calendar
from tillhouse.session import session_settings


@pytest.fixture
def many_slices(spark):
    """Force small shuffles to use many partitions to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "11",
    }
    with session_settings(spark, settings):
        yield


def test_parses_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "0001-01-01",
        "2025-02-29",
        "0000-01-01",
        "2025-1-01",
        "2025-01-01\n",
    ]
    texts += [
        " 2025-01-01",
        "2025-01-01T",
        "2025-01",
        "2025-01-1 ",
        "٢٠٢٥-٠١-٠١",
        "",
        None,
    ]
    parsed_df = df_from_tuples(spark, zip(texts), "text string").select(
        parse_date_strict("text").alias("date")
    )
    assert values(parsed_df.dropna(), "date") == [date(1, 1, 1), date(2024, 2, 29)]


def test_event_times_are_utc_regardless_of_session_time_zone(spark):
    rows = [
        ("1970-01-02", time)
        for time in ("01:02:03", "24:00:00", "1:02:03", "01:02", None)
    ]
    seconds = unix_seconds(event_time("day", "time")).alias("seconds")
    parsed_df = df_from_tuples(spark, rows, "day string, time string").select(seconds)
    assert values(parsed_df.dropna(), "seconds") == [86_400 + 3_723]


def test_amounts_are_summed_exactly_and_rounded_once(spark):
    cases = {
        (0.1, 0.7, 0.005): 0.81,
        (1.0049,): 1.0,
        (1.005,): 1.01,
        (10.0049996,): 10.0,
        (5e11, *[0.001] * 5): 500_000_000_000.01,
        (1e300, 1.0): 1e300,
        (INFINITY, 1.0): INFINITY,
    }
    rows = [
        (case_id, amount) for case_id, amounts in enumerate(cases) for amount in amounts
    ]
    grouped = df_from_tuples(spark, rows, "n int, amount double").groupBy("n")
    assert values(grouped.agg(sum_in_cents("amount").alias("sum")), "sum") == list(
        cases.values()
    )


def test_running_totals_across_partitions(spark, many_slices):
    rng = Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), n, rng.randint(0, 9))
        for n in range(400)
    ]
    totals, expected = Counter(), {}
    for group, position, weight in reversed(rows):
        expected[position] = totals[group]
        totals[group] += weight
    df = df_from_tuples(spark, rows, "g string, place int, w long")
    result_df = running_totals(df, ["g"], [desc("place")], ["w"])
    assert values(result_df, "place", "w_before", "w_total") == [
        (position, expected[position], totals[group]) for group, position, _ in rows
    ]


def test_histogram_quantiles_are_exact(spark, many_slices):
    rng = Random(2)
    samples = {
        size: [rng.randint(0, 30) / 4 for _ in range(size)] for size in (1, 2, 20, 301)
    }
    rows = [
        (g, value, n)
        for g, sample in samples.items()
        for value, n in Counter(sample).items()
    ]
    result_df = (
        running_totals(
            df_from_tuples(spark, rows, "g int, value double, n long"),
            ["g"],
            ["value"],
            ["n"],
        )
        .groupBy("g")
        .agg(
            *(
                interpolated_quantile("value", "n", percentile)
                for percentile in (50, 90)
            ),
            discrete_quantile("value", "n", 95),
        )
    )
    assert {group: tuple(quantiles) for group, *quantiles in result_df.collect()} == {
        group: pytest.approx(
            (
                *np.quantile(sample, [0.5, 0.9]),
                np.quantile(sample, 0.95, method="inverted_cdf"),
            )
        )
        for group, sample in samples.items()
    }


def test_calendar_gaps_are_filled_to_global_max_date(spark):
    rows = [
        ("a", date(2024, 12, 1), 5),
        ("b", date(2025, 1, 1), 1),
        ("b", date(2025, 3, 1), 2),
    ]
    filled_df = fill_calendar(
        df_from_tuples(spark, rows, "g string, m date, n int"), "m", "month", ["g"]
    )
    assert [(g, m.month, n) for g, m, n in values(filled_df, "g", "m", "n")] == [
        *[("a", 12, 5), ("a", 1, 0), ("a", 2, 0), ("a", 3, 0)],
        *[("b", 1, 1), ("b", 2, 0), ("b", 3, 2)],
    ]


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    rows = [("crowded", n) for n in range(40)] + [("single", 1), (None, 2)]
    left = df_from_tuples(spark, rows, "k string, a int")
    right = df_from_tuples(spark, rows, "k string, b int")
    joined_df = tiled_join(left, right, ["k"], rows_per_tile=3)
    assert values(joined_df, "k", "a", "b") == sorted(
        (k, a, b)
        for (k, a), (right_key, b) in product(rows, rows)
        if k and k == right_key
    )
    skewed_key_df = joined_df.withColumn("task", spark_partition_id()).where(
        "k = 'crowded'"
    )
    assert len(set(values(skewed_key_df, "task"))) > 1


@pytest.mark.parametrize("sizes", [(400, 20_000), (20_000, 400)])
def test_tiled_join_balances_asymmetric_skew_across_shuffle_partitions(
    spark, many_slices, sizes
):
    left, right = (
        spark.range(n).selectExpr("id DIV 99999 AS k", f"id AS id{n}") for n in sizes
    )
    counts = values(
        tiled_join(left, right, ["k"]).groupBy(spark_partition_id()).count(), "count"
    )
    assert (
        sum(counts) == 8_000_000 and max(counts) <= 2_000_000 and 8 < len(counts) <= 11
    )


def test_repeat_rows_uses_configured_shuffle_partitions(spark, many_slices):
    assert repeat_rows(spark.range(1), lit(9), "i").rdd.getNumPartitions() == 11


def test_repeat_rows_indexes_are_contiguous_across_chunks(spark):
    df = df_from_tuples(
        spark, [("none", 0), ("one", 1), ("even", 6), ("odd", 7)], "name string, n long"
    )
    assert values(repeat_rows(df, col("n"), "i", per_chunk=3), "n", "i") == [
        (n, i) for n in (1, 6, 7) for i in range(n)
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(3).sample(range(-60, 60), 120)
    edges = list(zip(chain, chain[1:]))
    edges += [(999, leaf) for leaf in range(200, 260)]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (700, 700)]
    actual = dict(
        connected_components(df_from_tuples(spark, edges, "a long, b long")).collect()
    )
    assert actual == (
        dict.fromkeys(chain, -60)
        | dict.fromkeys([999, *range(200, 260)], 200)
        | dict.fromkeys([500, 501, 502], 500)
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_texts_finds_all_pairs_within_edit_distance(spark, max_edits):
    rng = Random(max_edits)
    texts = {"".join(rng.choices("ab😀", k=rng.randint(0, 9))) for _ in range(200)}
    rows = [("here", text) for text in texts] * 2 + [("elsewhere", "ab")]
    result_df = similar_texts(
        df_from_tuples(spark, rows, "block string, t string"), ["block"], "t", max_edits
    )
    pairs = combinations_with_replacement(
        sorted(texts, key=lambda text: (len(text), text)), 2
    )
    expected = [
        ("here", a, b, d) for a, b in pairs if (d := edit_distance(a, b)) <= max_edits
    ]
    assert values(result_df, *result_df.columns) == sorted(
        [("elsewhere", "ab", "ab", 0), *expected]
    )
