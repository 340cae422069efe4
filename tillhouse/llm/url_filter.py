"""Flag web captures using a point-in-time blocklist lookup at each page's fetch time.

Host ownership and blocklists change over time, so the current list would misclassify old
captures. The blocklist is a change log of timestamped entries:

- ``pattern``: a host, which also matches its subdomains, with an optional path, which also matches
  its subpaths. A scheme, port, query or leading ``*.`` is ignored.
- ``action``: ``block``, ``allow`` (an exception to a broader block) or ``remove``.
- ``listed_at``: when the entry took effect. It is valid until the pattern's action next changes.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    btrim,
    call_function,
    ceil,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tillhouse.operators.skew import detach_key
from tillhouse.session import materialize

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
PROBES_PER_SLICE = 128

_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(?:\*\.)?+"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?+(/[^?#\s]*+)?+(?:[?#\s]|$)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each normalized ``rule``'s ``action`` intervals, from ``valid_from`` to ``valid_to``.

    ``valid_to`` is exclusive, and null while the rule is active. Repeated entries have no effect,
    and entries missing a host, a known action or a timestamp are ignored.
    """
    actions = array(*map(lit, ACTIONS))
    host = _extract_host(col("pattern"))
    segments = _extract_path_segments(col("pattern"))
    rule_events = (
        entries.where(host.isNotNull())
        .select(
            concat_ws("/", host, segments).alias("rule"),
            col("listed_at").try_cast("timestamp").alias("valid_from"),
            array_position(actions, lower(trim("action"))).cast("int").alias("rank"),
        )
        .where("rank > 0 AND valid_from IS NOT NULL")
        .groupBy("rule", "valid_from")
        .agg(element_at(actions, F.max("rank")).alias("action"))
    )
    # A feed may repeat an entry every second. Deduplicate per day first to keep rule windows small.
    day = expr("unix_seconds(valid_from) DIV 86400")
    rule_window = Window.partitionBy("rule").orderBy("valid_from")
    return (
        _filter_changed_rows(
            _filter_changed_rows(
                rule_events, Window.partitionBy("rule", day).orderBy("valid_from")
            ),
            rule_window,
        )
        .withColumn("valid_to", lead("valid_from").over(rule_window))
        .where("action != 'remove'")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``blocked`` and the matched ``rule``, ``valid_from`` and ``valid_to``.

    Each capture has a ``url`` and a ``fetched_at`` timestamp. Among the matching rules active at
    that time, the longest host takes precedence, followed by the longest path.

    Returns one row per input row, including duplicates. Input columns are preserved unless an added
    column has the same name. A row without a host or timestamp matches no rule and is not blocked.
    URLs may be any length, and either input may be empty.
    """
    intervals = materialize(validity_intervals(entries), "intervals")
    keyed_captures = captures.select(
        struct("url", col("fetched_at").try_cast("timestamp").alias("time")).alias(
            "capture"
        ),
        struct("*").alias("row"),
    )
    rule_host = substring_index("rule", "/", 1)
    precedence = struct(length(rule_host), length("rule"))
    best_matches = (
        _join_as_of(
            _candidate_rules(keyed_captures.select("capture").distinct(), intervals),
            intervals,
        )
        .groupBy("capture")
        .agg(max_by(struct("rule", "interval.*"), precedence).alias("verdict"))
    )
    return (
        keyed_captures.join(detach_key(best_matches, "capture"), "capture", "left")
        .select(
            col("row")
            .withField("host", _extract_host(col("capture.url")))
            .withField("blocked", expr("verdict.action <=> 'block'"))
            .withField("rule", col("verdict.rule"))
            .withField("valid_from", col("verdict.valid_from"))
            .withField("valid_to", col("verdict.valid_to"))
            .alias("row")
        )
        .select("row.*")
    )


def _extract_host(url: Column) -> Column:
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _filter_changed_rows(rule_events: DataFrame, window: Window) -> DataFrame:
    changed = ~lag("action").over(window).eqNullSafe(col("action"))
    return rule_events.withColumn("changed", changed).where("changed").drop("changed")


def _candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each capture with every ``rule`` that could match, up to the blocklist's max depth."""
    max_labels, max_parts = intervals.select(
        F.max(size(split(substring_index("rule", "/", 1), r"\."))),
        F.max(size(split("rule", "/"))),
    ).first()
    url = col("capture.url")
    host = col("host")
    segments = col("segments")
    label_counts = sequence(
        lit(1), least(size(split(host, r"\.")), lit(max_labels or 1))
    )
    host_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    is_ip_address = host.rlike(r"^(\[|[0-9.]+$)")
    depths = sequence(lit(0), least(size(segments), lit((max_parts or 1) - 1)))
    return (
        captures.select(
            "capture",
            _extract_host(url).alias("host"),
            _extract_path_segments(url).alias("segments"),
        )
        .where("host IS NOT NULL AND capture.time IS NOT NULL")
        .withColumn(
            "domain", explode(when(is_ip_address, array(host)).otherwise(host_suffixes))
        )
        .withColumn("depth", explode(depths))
        .selectExpr(
            "capture", "concat_ws('/', domain, slice(segments, 1, depth)) AS rule"
        )
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join each probe to its rule's ``interval`` that was active at capture time.

    Probes and intervals are unioned and sorted to avoid comparing each probe with a rule's full
    history. To handle skew, a hot rule's probes are salted into slices. The history is replicated
    to each slice, so the target number of probes per slice is at least the rule's interval count.
    """
    interval_counts = intervals.groupBy("rule").agg(F.count("*").alias("intervals"))
    slice_size = greatest("intervals", lit(PROBES_PER_SLICE))
    rule_stats = probes.groupBy("rule").count().join(interval_counts, "rule")
    num_slices = ceil(col("count") / slice_size).alias("n")
    slice_counts = materialize(rule_stats.select("rule", num_slices), "slices")
    salted_probes = probes.join(slice_counts, "rule").selectExpr(
        "rule", "pmod(xxhash64(capture), n) AS slice", "capture.time", "capture"
    )
    replicated_intervals = intervals.join(slice_counts, "rule").selectExpr(
        "rule",
        "explode(sequence(0, n - 1)) AS slice",
        "valid_from AS time",
        "struct(action, valid_from, valid_to) AS `interval`",
    )
    running_window = (
        Window.partitionBy("rule", "slice")
        .orderBy("time", col("interval").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    valid_to = col("interval.valid_to")
    return (
        salted_probes.unionByName(replicated_intervals, allowMissingColumns=True)
        .transform(
            detach_key, "rule"
        )  # Otherwise the window reuses the joins' skewed partitioning.
        .withColumn("interval", last("interval", ignorenulls=True).over(running_window))
        .dropna(subset=["capture", "interval"])
        .where(valid_to.isNull() | (col("time") < valid_to))
    )
