"""Exact top-N co-occurring item pairs, computed without enumerating the pairs in each basket."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.dedupe import top_n_per_key
from stakebook.operators.joins import skew_join
from stakebook.session import checkpoint, default_task_count

# Approximate dimensions (baskets by items) of the two binary matrices multiplied for each tile.
BASKETS_PER_TILE = 8192
ITEMS_PER_TILE = 1024


def _count_tile_pairs(tile: pd.DataFrame, top_n: int) -> pd.DataFrame:
    """Count how many of the tile's baskets contain each pair of items from its two item blocks."""
    first_row = tile.iloc[0]
    basket_codes, _ = pd.factorize(tile["basket"])
    item_codes, unique_items = pd.factorize(tile["item"], sort=True)
    matrix = np.zeros((len(unique_items), basket_codes.max() + 1), np.float32)
    matrix[item_codes, basket_codes] = 1
    low_items, high_items = (
        np.unique(item_codes[tile["block"] == block])
        for block in (first_row["low"], first_row["high"])
    )
    cooccurrence = matrix[low_items] @ matrix[high_items].T
    low_idx, high_idx = np.nonzero(
        np.triu(cooccurrence, 1)
        if first_row["low"] == first_row["high"]
        else cooccurrence
    )
    codes_a, codes_b = np.sort([low_items[low_idx], high_items[high_idx]], axis=0)
    pair_counts = cooccurrence[low_idx, high_idx].astype(np.int64)
    # With a single shard the tile covers all of the group's baskets, so counts are final and only the top N are needed.
    selected = (
        np.lexsort((codes_b, codes_a, -pair_counts))[:top_n]
        if first_row["shards"] == 1
        else slice(None)
    )
    pairs = {
        "item_a": unique_items[codes_a[selected]],
        "item_b": unique_items[codes_b[selected]],
        "common": pair_counts[selected],
    }
    return pd.DataFrame({"group": first_row["group"], **pairs})


def _rank_pairs(rows: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent pairs per group among those where at least one item has ``leads`` set.

    The basket-item matrix is multiplied by its transpose in tiles, each covering one basket shard and two item blocks.
    Items with ``leads`` set occupy the first blocks, and the remaining blocks are paired only with those.
    """
    grid = rows.groupBy("group").agg(
        F.expr(f"ceil(approx_count_distinct(basket) / {BASKETS_PER_TILE}) AS shards"),
        F.expr(
            f"ceil(approx_count_distinct(item) FILTER (WHERE leads) / {ITEMS_PER_TILE}) AS leading"
        ),
        F.expr(
            f"ceil(approx_count_distinct(item) FILTER (WHERE NOT leads) / {ITEMS_PER_TILE}) AS following"
        ),
    )
    tile_key = ["group", "shard", "low", "high"]
    schema = rows.selectExpr(
        "group", "item AS item_a", "item AS item_b", "1L AS common"
    ).schema.toNullable()
    pairs = (
        skew_join(rows, grid, "group")
        .withColumn(
            "partner",
            F.expr(
                "explode(sequence(0L, greatest(leading + if(leads, following, 0) - 1, 0)))"
            ),
        )
        .selectExpr(
            "group",
            "basket",
            "item",
            "shards",
            "pmod(hash(basket), shards) AS shard",
            "if(leads, pmod(hash(item), leading), leading + pmod(hash(item), following)) AS block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
        .repartition(default_task_count(rows.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInPandas(lambda tile: _count_tile_pairs(tile, top_n), schema)
        .groupBy("group", "item_a", "item_b")
        .agg(F.sum("common").alias("common"))
    )
    return top_n_per_key(
        pairs, ["group"], [F.desc("common"), "item_a", "item_b"], top_n
    )


def top_cooccurring_pairs(rows: DataFrame, support: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` pairs per group and their ``rank``, by ``common`` baskets, then ``item_a`` and ``item_b``.

    ``rows`` must be distinct on (``group``, ``basket``, ``item``). ``support`` has each item's number of ``baskets``.

    The Nth-ranked pair among the most frequent items gives a minimum support threshold. A pair can't be more frequent
    than its rarer item, so items below the threshold are pruned. An item exactly at the threshold can at best tie, so
    it or its partner must sort early enough to win the tie-break. If pairs that occur only once can make the top N,
    they are ranked by item order, so only the first ``top_n + 1`` items of each basket are needed to find them.
    """
    item_key = ["group", "item"]
    # Seed with about twice as many items as are needed to form `top_n` pairs.
    seed_items = top_n_per_key(
        support, ["group"], [F.desc("baskets"), "item"], 2 * math.isqrt(2 * top_n) + 4
    )
    seed_pairs = _rank_pairs(
        skew_join(rows, seed_items.selectExpr(*item_key, "true AS leads"), item_key),
        top_n,
    )
    cutoff_pairs = seed_pairs.where(f"rank = {top_n} AND common > 1")
    thresholds = checkpoint(
        cutoff_pairs.selectExpr("group", "common AS floor", "item_a AS last_item")
    )

    frequent_items = skew_join(support, thresholds, "group", "left").where(
        "baskets >= coalesce(floor, 2)"
    )
    fallback_items = top_n_per_key(
        skew_join(rows, thresholds, "group", "left_anti"),
        ["group", "basket"],
        ["item"],
        top_n + 1,
    )
    candidates = (
        frequent_items.selectExpr(
            *item_key, "floor IS NULL OR baskets > floor OR item <= last_item AS leads"
        )
        .union(fallback_items.selectExpr(*item_key, "true"))
        .distinct()
    )
    return _rank_pairs(checkpoint(skew_join(rows, candidates, item_key)), top_n)
