"""Detect documents that contain benchmark items, to keep test questions out of training data.

Sliding windows of each item's size move over every document one word at a time. Each window's
SimHash is looked up among the item fingerprints (``simhash``), and each candidate is verified with
the exact weighted Jaccard similarity of the two shingle multisets. Shingles are IDF-weighted
across items, so a shared question template contributes little. A document that is shorter than an
item is compared with it as a whole.

A true match can fall outside the Hamming radius by chance, so prefix filtering covers the rest: a
window is also a candidate for each item whose *keys* it may contain. The keys are the item's rarest
shingles, whose combined weight is high enough that any match must contain at least one.

Most windows are pruned before fingerprinting. Shingles absent from the benchmark have the maximum
weight, so a window can reach similarity ``t`` only if at least that fraction of its shingles occurs
in the benchmark. Pruning the others causes no false negatives. Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import simhash
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.tasks import broadcast_if_small
from tillhouse.session import materialize, shuffle_tasks

_TILE_KEYS = ["doc_id", "tile"]
_WINDOW_KEYS = [*_TILE_KEYS, "start", "size"]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    A window matches an item if the similarity of their ``shingle_words``-word shingles is at least
    ``threshold``. Each item line with at least ``line_words`` words is also matched separately,
    since a question often leaks without its answer.

    Fingerprints are searched within a Hamming distance of ``radius``: a verbatim copy has distance
    0, and one at similarity 0.8 about 10. Texts are processed in overlapping tiles of
    ``tile_words`` words. Neither setting affects the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 16
    line_words: int = 13
    tile_words: int = 2048


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` matched and highest ``similarity``.

    Null and empty texts are clean, and long texts are searched in full. Rows without an id are
    dropped, duplicate ids count once, other columns are ignored, and empty input returns no rows.
    If the benchmark is empty, every document is clean.
    """
    texts = select_texts(docs)
    match_stats = (
        _find_matches(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(
            count_distinct(struct("item_id")).alias("n"),
            F.max("similarity").alias("best"),
        )
    )
    return texts.join(match_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "coalesce(best, 0D) AS similarity",
    )


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matching window's ``doc_id``, ``item_id``, span, ``distance`` and ``similarity``.

    The span is given by ``first_word`` (zero-based) and ``n_words``; words are lowercased runs of
    letters and digits. ``benchmark`` must have ``item_id`` and ``text`` columns. Items shorter than
    one shingle are too weak as evidence and never match, duplicate items count once, and items
    without an id are reported with a null id.
    """
    return _find_matches(select_texts(docs), benchmark, config)


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    if not 0 < config.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    index = _BenchmarkIndex(benchmark, config)
    spans = materialize(_candidate_spans(texts, index, config), "stretches")
    windows = materialize(_fingerprint_windows(spans, index, config), "windows")
    within_radius = simhash.join_by_hamming_distance(
        windows, index.passages, config.radius
    )
    beyond_radius = _prefix_filter_candidates(windows, spans, index).where(
        col("distance") > config.radius
    )
    meets_min_weight = col("window_weight") / col("passage_weight") >= config.threshold
    size_filter = (
        expr("size = passage_size")
        | expr("whole AND size < passage_size") & meets_min_weight
    )
    candidates = materialize(
        within_radius.unionByName(beyond_radius).where(size_filter), "candidates"
    )

    window_shingles = explode(expr("slice(shingles, start - origin + 1, size)"))
    pair_columns = [
        *_WINDOW_KEYS,
        "passage",
        "distance",
        "window_weight",
        "passage_weight",
    ]
    similarity = expr("common / (window_weight + passage_weight - common)")
    return (
        candidates.join(spans.select(*_TILE_KEYS, "origin", "shingles"), _TILE_KEYS)
        .withColumn("shingle", window_shingles)
        .groupBy(*pair_columns, "shingle")
        .agg(count("*").alias("in_window"))
        .join(index.bags, ["passage", "shingle"])
        .groupBy(*pair_columns)
        .agg(F.sum(col("weight") * least("in_window", "in_passage")).alias("common"))
        .where(similarity >= config.threshold)
        .join(index.owners, "passage")
        .select(
            "doc_id",
            "item_id",
            (col("tile") + col("start")).alias("first_word"),
            (col("size") + config.shingle_words - 1).alias("n_words"),
            "distance",
            similarity.alias("similarity"),
        )
    )


class _BenchmarkIndex:
    """Index of benchmark *passages* (distinct items and long lines) and their weighted shingles."""

    def __init__(self, benchmark: DataFrame, config: MatchConfig) -> None:
        text = col("text").cast("string")
        parts = posexplode(array_prepend(split(text, "\n"), text)).alias("line", "part")
        tokenized = (
            benchmark.select("item_id", parts)
            .select("item_id", "line", _extract_words(col("part")).alias("words"))
            .where((col("line") == 0) | (F.size("words") >= config.line_words))
            .select("item_id", xxhash64("words").alias("passage"), "words")
        )
        tokenized = materialize(tokenized.distinct(), "passages")
        n_items = tokenized.select("item_id").distinct().count()
        self.unknown_weight = n_items.bit_length()
        weights = (
            _explode_shingles(tokenized, config)
            .groupBy("shingle")
            .agg(count_distinct(struct("item_id")).alias("holders"))
            .selectExpr("shingle", f"length(bin({n_items} DIV holders)) AS weight")
        )
        self.weights = broadcast_if_small(materialize(weights, "weights"))
        bags = (
            _explode_shingles(tokenized.drop("item_id").distinct(), config)
            .groupBy("passage", "shingle")
            .agg(count("*").alias("in_passage"))
            .join(self.weights, "shingle")
        )
        bags = materialize(bags, "bags")
        sizes = tokenized.select(
            collect_set(F.size("words") - config.shingle_words + 1)
        ).first()[0]
        self.sizes = sorted(size for size in sizes if size > 0)
        max_tile_shingles = config.tile_words + max(self.sizes, default=0) + 1
        self.tally = simhash.PackedBitCounter(
            most_weight=max_tile_shingles * self.unknown_weight
        )
        weight = col("weight") * col("in_passage")
        vote_sums = [F.sum(votes) for votes in self.tally.votes(col("shingle"), weight)]
        passages = bags.groupBy("passage").agg(
            F.sum("in_passage").alias("passage_size"),
            F.sum(weight).alias("passage_weight"),
            self.tally.fingerprint(vote_sums, F.sum(weight)).alias("fingerprint"),
        )
        self.passages = materialize(passages, "fingerprints")
        self.keys = broadcast_if_small(
            materialize(_prefix_filter_keys(bags, config), "keys")
        )
        self.bags = broadcast_if_small(bags)
        self.owners = broadcast_if_small(tokenized.select("passage", "item_id"))


def _prefix_filter_keys(bags: DataFrame, config: MatchConfig) -> DataFrame:
    """Select each passage's rarest shingles, until the rest cannot reach the threshold alone."""
    by_passage = Window.partitionBy("passage")
    weight_sum = F.sum(col("weight") * col("in_passage"))
    cumulative_share = weight_sum.over(
        by_passage.orderBy("weight", "shingle")
    ) / weight_sum.over(by_passage)
    keys = bags.withColumn("share", cumulative_share).where(
        col("share") >= config.threshold
    )
    return keys.select("passage", "shingle")


def _prefix_filter_candidates(
    windows: DataFrame, spans: DataFrame, index: _BenchmarkIndex
) -> DataFrame:
    """Pair each window with the passages whose keys it may contain, adding Hamming ``distance``."""
    position = col("origin") + col("step")
    key_ranges = (
        spans.select(
            *_TILE_KEYS, "origin", posexplode("shingles").alias("step", "shingle")
        )
        .join(index.keys, "shingle")
        .groupBy(*_TILE_KEYS, "passage")
        .agg(F.min(position).alias("first_key"), F.max(position).alias("last_key"))
        .join(index.passages.withColumnRenamed("fingerprint", "indexed"), "passage")
    )
    return (
        windows.join(key_ranges, _TILE_KEYS)
        .where("start <= last_key AND first_key < start + size")
        .withColumn("distance", expr("bit_count(fingerprint ^ indexed)"))
        .drop("first_key", "last_key", "fingerprint", "indexed")
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_shingles(tokenized: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` hash, with its starting ``position``."""
    last_start = F.size("words") - config.shingle_words
    words = [
        get("words", col("position") + offset) for offset in range(config.shingle_words)
    ]
    return (
        tokenized.withColumn(
            "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("shingle", xxhash64(*words))
        .drop("words")
    )


def _split_into_tiles(
    texts: DataFrame, max_size: int, config: MatchConfig
) -> DataFrame:
    """Split texts into overlapping tiles of ``words``, each covering all windows starting in it."""
    tile_starts = sequence(lit(0), F.size("words"), lit(config.tile_words))
    tile_length = config.tile_words + max_size + config.shingle_words
    return (
        texts.select("doc_id", _extract_words(col("text")).alias("words"))
        .withColumn("tile", explode(tile_starts))
        .withColumn("words", F.slice("words", col("tile") + 1, tile_length))
    )


def _min_required_hits(size: Column, config: MatchConfig) -> Column:
    """Return the minimum number of benchmark shingles that a matching window must contain."""
    return ceil(size * config.threshold - 1e-9).cast("int")


def _candidate_spans(
    texts: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return the span of each tile that could contain a matching window.

    ``hits`` lists the positions of benchmark shingles. ``shingles`` starts at position ``origin``,
    and ``sums`` holds the prefix sums of their SimHash votes and weights, starting with zeros.
    ``short_size`` is the shingle count of a document shorter than the longest item, otherwise null.
    """
    min_size = min(index.sizes, default=1)
    max_size = max(index.sizes, default=1)
    size = F.size("words") - config.shingle_words + 1
    short_size = when((col("tile") == 0) & (size < max_size), size)
    candidate_tiles = (
        _explode_shingles(
            _split_into_tiles(texts, max_size, config).withColumn(
                "short_size", short_size
            ),
            config,
        )
        .join(index.weights, "shingle")
        .groupBy(*_TILE_KEYS, "short_size")
        .agg(sort_array(collect_list("position")).alias("hits"))
        .where(
            F.size("hits")
            >= _min_required_hits(least("short_size", lit(min_size)), config)
        )
    )
    candidate_tiles = materialize(candidate_tiles, "suspects")
    margin = max_size - _min_required_hits(lit(max_size), config)
    bounds = broadcast_if_small(
        candidate_tiles.select(
            *_TILE_KEYS,
            (array_min("hits") - margin).alias("low"),
            (array_max("hits") + margin).alias("high"),
        )
    )
    tiles = _split_into_tiles(
        texts.join(bounds, "doc_id", "left_semi"), max_size, config
    ).join(bounds, _TILE_KEYS)

    running_window = Window.partitionBy(*_TILE_KEYS).orderBy("position")
    weight = coalesce("weight", lit(index.unknown_weight))
    terms = [*index.tally.votes(col("shingle"), weight), weight]
    prefix_sums = array(*(F.sum(term).over(running_window) for term in terms))
    zeros = array_repeat(lit(0).cast("long"), len(terms))
    return (
        _explode_shingles(tiles, config)
        .where("position BETWEEN low AND high")
        .join(index.weights, "shingle", "left")
        .select(
            *_TILE_KEYS,
            struct("position", "shingle", prefix_sums.alias("sums")).alias("step"),
        )
        .groupBy(*_TILE_KEYS)
        .agg(sort_array(collect_list("step")).alias("steps"))
        .join(candidate_tiles, _TILE_KEYS)
        .select(
            *_TILE_KEYS,
            "hits",
            "short_size",
            col("steps")[0].position.alias("origin"),
            col("steps.shingle").alias("shingles"),
            array_prepend("steps.sums", zeros).alias("sums"),
        )
    )


def _fingerprint_windows(
    spans: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Fingerprint each window with enough benchmark shingles, emitting it once at its first hit."""
    size = col("size")
    start = col("start")
    origin = col("origin")
    last_required_hit = get(
        "hits", col("number") + _min_required_hits(size, config) - 1
    )
    min_start = greatest(
        last_required_hit - size + 1, get("hits", col("number") - 1) + 1, origin
    )
    max_start = least(
        "hit", origin + F.size("shingles") - size, lit(config.tile_words - 1)
    )
    starts = when(
        last_required_hit.isNotNull() & (min_start <= max_start),
        sequence(min_start, max_start),
    )
    boundary_sums = {
        "before": get("sums", start - origin),
        "after": get("sums", start + size - origin),
    }
    term_indices = range(index.tally.width + 1)
    *vote_sums, weight = (get("after", i) - get("before", i) for i in term_indices)
    fingerprint = index.tally.fingerprint(vote_sums, col("window_weight"))
    sizes = array_union(lit(index.sizes).cast("array<int>"), array("short_size"))
    # Each span explodes into many windows, so Spark must not coalesce partitions by input size.
    return (
        spans.repartition(shuffle_tasks(spans.sparkSession), *_TILE_KEYS)
        .withColumn("size", explode(sizes))
        .where(size.isNotNull() & (_min_required_hits(size, config) <= F.size("hits")))
        .select("*", posexplode("hits").alias("number", "hit"))
        .withColumn("start", explode(starts))
        .withColumns(boundary_sums)
        .withColumn("window_weight", weight)
        .withColumn("whole", size.eqNullSafe(col("short_size")))
        .select(
            *_WINDOW_KEYS, "whole", "window_weight", fingerprint.alias("fingerprint")
        )
    )
