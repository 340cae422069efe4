"""Exact item co-occurrence counts that avoid enumerating all pairs in very large baskets.

A narrow basket has at most ``width_limit`` items, so its pairs per item are bounded and are
counted directly. Items in the remaining, wide baskets are grouped into equivalence classes of
items that occur in exactly the same wide baskets, and co-occurrence is counted between classes.
One very large basket thus yields a single class instead of billions of pairs, and no basket is
dropped or truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
)

from tillhouse.functions.values import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.operators.skew import detach_key, tiled_join
from tillhouse.session import materialize

MAX_BASKET_SIZE = 64

BASKET_KEY = list(FINGERPRINT_COLUMNS)


class Baskets:
    """Item sets, represented as distinct (basket fingerprint, ``item``) rows in ``entries``."""

    def __init__(self, entries: DataFrame, width_limit: int = MAX_BASKET_SIZE) -> None:
        self.entries = materialize(entries, "basket-entries")
        self.width_limit = width_limit
        widths = self.entries.groupBy(*BASKET_KEY).agg(count("*").alias("width"))
        is_wide = col("width") > width_limit
        self.count, wide_count = widths.agg(count("*"), count_if(is_wide)).first()
        self.has_wide = wide_count > 0
        self._wide = (
            materialize(widths.where(is_wide), "wide-baskets")
            if self.has_wide
            else None
        )

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], item_col: str, width_limit: int
    ) -> Baskets:
        """Build baskets of distinct ``item_col`` values, grouped by the non-null ``key``."""
        entries = df.select(
            *fingerprint(key, nullable=False), col(item_col).alias("item")
        )
        return cls(entries.distinct(), width_limit)

    def without_rare_items(self, min_baskets: int) -> Baskets:
        """Filter the baskets to items that occur in at least ``min_baskets`` baskets."""
        frequent = detach_key(
            self.item_counts().where(col("baskets") >= min_baskets), "item"
        )
        return Baskets(
            self.entries.join(frequent, "item", "left_semi"), self.width_limit
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.entries.groupBy("item").agg(count("*").alias("baskets"))

    def pair_counts(self, min_baskets: int, best: int | None = None) -> DataFrame:
        """Return (``item``, ``partner``) pairs that share at least ``min_baskets`` ``baskets``.

        Pairs appear in both directions. If ``best`` is set, pairs that cannot rank in an item's
        top ``best`` (by shared baskets descending, then partner) may be pruned.
        """
        is_frequent = col("baskets") >= min_baskets
        if not self.has_wide:
            return self.narrow_pair_counts.where(is_frequent)
        partners = self._classes.selectExpr(
            "item AS partner", "item_class AS partner_class"
        )
        if best:
            partners = top_n_per_group(
                partners, ["partner_class"], ["partner"], best + 1, "place"
            )
        candidates = self._class_links.where(col("wide_baskets") >= min_baskets)
        candidates = candidates.join(partners, "partner_class")
        if best:
            order_by = [desc("wide_baskets"), "partner"]
            candidates = top_n_per_group(
                candidates, ["item_class"], order_by, best + 1, "place"
            )
        wide_pairs = tiled_join(self._classes, candidates, ["item_class"]).where(
            "item != partner"
        )
        return (
            self._narrow_pairs_with_wide_baskets()
            .selectExpr("item", "partner", "baskets + wide_baskets AS baskets")
            .union(wide_pairs.select("item", "partner", "wide_baskets"))
            .groupBy("item", "partner")
            .agg(F.max("baskets").alias("baskets"))
            .where(is_frequent)
        )

    def partner_counts(self) -> DataFrame:
        """Count the distinct ``partners`` of each ``item`` that co-occurs with another item."""
        if not self.has_wide:
            return self.narrow_pair_counts.groupBy("item").agg(
                count("*").alias("partners")
            )
        class_sizes = self._classes.groupBy(
            col("item_class").alias("partner_class")
        ).count()
        partners_per_class = (
            self._class_links.join(class_sizes, "partner_class")
            .groupBy("item_class")
            .agg((F.sum("count") - 1).alias("partners"))
        )
        narrow_only_pairs = self._narrow_pairs_with_wide_baskets().where(
            "wide_baskets = 0"
        )
        return (
            self._classes.join(
                materialize(partners_per_class, "class-reach"), "item_class"
            )
            .select("item", "partners")
            .union(narrow_only_pairs.select("item", lit(1)))
            .groupBy("item")
            .agg(F.sum("partners").alias("partners"))
        )

    def holding(self, pairs: DataFrame) -> DataFrame:
        """Match each basket to the ``pairs`` it contains. Expects ``item`` < ``partner``."""
        pair_key = ["item", "partner"]
        narrow_matches = self._narrow_pairs().join(pairs, pair_key, "left_semi")
        if not self.has_wide:
            return narrow_matches
        partners = self.wide_entries.withColumnRenamed("item", "partner")
        candidates = tiled_join(self.wide_entries, pairs.select(*pair_key), ["item"])
        wide_matches = candidates.join(partners, [*BASKET_KEY, "partner"], "left_semi")
        return narrow_matches.unionByName(wide_matches.select(*narrow_matches.columns))

    @cached_property
    def narrow_pair_counts(self) -> DataFrame:
        """Count of narrow ``baskets`` per (``item``, ``partner``) pair, in both directions."""
        counts = (
            self._narrow_pairs()
            .groupBy("item", "partner")
            .agg(count("*").alias("baskets"))
        )
        symmetric_pairs_expr = (
            "stack(2, item, partner, partner, item) AS (item, partner)"
        )
        return materialize(counts, "pair-counts").selectExpr(
            symmetric_pairs_expr, "baskets"
        )

    @cached_property
    def wide_entries(self) -> DataFrame:
        """The entries of the wide baskets, with their ``width``. Requires ``has_wide``."""
        return materialize(self.entries.join(self._wide, BASKET_KEY), "wide-entries")

    def _narrow_pairs(self) -> DataFrame:
        narrow = self.entries
        if self.has_wide:
            narrow = detach_key(
                narrow.join(self._wide, BASKET_KEY, "left_anti"), *BASKET_KEY
            )
        return (
            narrow.groupBy(*BASKET_KEY)
            .agg(sort_array(collect_list("item")).alias("items"))
            .selectExpr("*", "posexplode(items) AS (at, item)")
            .selectExpr(
                *BASKET_KEY,
                "item",
                "explode(slice(items, at + 2, size(items))) AS partner",
            )
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """Each wide-basket item's equivalence class: a fingerprint of its set of wide baskets."""
        item_class = struct(*(bit_xor(name).alias(name) for name in BASKET_KEY))
        classes = self.wide_entries.groupBy("item").agg(item_class.alias("item_class"))
        return materialize(classes, "item-classes")

    @cached_property
    def _class_links(self) -> DataFrame:
        """Count of shared ``wide_baskets`` per ordered pair of classes, including self-pairs."""
        classified = self.wide_entries.join(self._classes, "item")
        classes = classified.select(*BASKET_KEY, "item_class").distinct()
        links = (
            tiled_join(
                classes,
                classes.withColumnRenamed("item_class", "partner_class"),
                BASKET_KEY,
            )
            .groupBy("item_class", "partner_class")
            .agg(count("*").alias("wide_baskets"))
        )
        return materialize(links, "class-links")

    def _narrow_pairs_with_wide_baskets(self) -> DataFrame:
        partners = self._classes.selectExpr(
            "item AS partner", "item_class AS partner_class"
        )
        return (
            self.narrow_pair_counts.join(self._classes, "item", "left")
            .join(partners, "partner", "left")
            .join(self._class_links, ["item_class", "partner_class"], "left")
            .fillna(0, ["wide_baskets"])
        )
