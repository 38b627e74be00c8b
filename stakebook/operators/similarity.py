"""Set similarity join using MinHash LSH for candidate generation and exact Jaccard similarity for verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.joins import semi_join, many_to_many_join, skew_join
from stakebook.session import checkpoint

_HASHES_PER_BAND = 7

# False negative rate for a pair exactly at the threshold. The rate is much lower for more similar pairs.
_MISS_RATE = 0.002


def _lsh_band_keys(members: DataFrame, threshold: float) -> DataFrame:
    """Compute one LSH ``bucket`` per set and band. Sets collide with probability ``similarity ** _HASHES_PER_BAND``."""
    num_bands = (
        1
        if threshold == 1
        else math.ceil(math.log(_MISS_RATE) / math.log(1 - threshold**_HASHES_PER_BAND))
    )
    minhash_exprs = ", ".join(
        f"min(xxhash64(salted, {index}))" for index in range(_HASHES_PER_BAND)
    )
    return (
        members.selectExpr(
            "group",
            "id",
            "xxhash64(item) AS item",
            f"explode(sequence(1, {num_bands})) AS band",
        )
        .withColumn("salted", F.xxhash64("item", "band"))
        .groupBy("group", "id", "band")
        .agg(F.expr(f"xxhash64({minhash_exprs}) AS bucket"))
    )


def _suffix_columns(
    df: DataFrame, suffix: str, key_cols: list[str], value_cols: list[str]
) -> DataFrame:
    return df.selectExpr(
        *key_cols, *(f"{column} AS {column}_{suffix}" for column in value_cols)
    )


def find_similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return the pairs of sets within each group whose Jaccard similarity is at least ``threshold``.

    ``members`` must hold distinct (``group``, ``id``, ``item``) rows. The result has ``id_a`` < ``id_b``, both set
    sizes and the intersection size ``common``. Identical sets are matched by fingerprint, so they are never missed, and
    only one representative (``model``) takes part in the search. Sets are never collected into a single row.
    """
    members = checkpoint(members)
    fingerprint = F.expr(
        "struct(bit_xor(xxhash64(item, 1)), bit_xor(xxhash64(2, item))) AS fingerprint"
    )
    sets = (
        members.groupBy("group", "id")
        .agg(F.count("*").alias("size"), fingerprint)
        .where(F.col("size") >= min_size)
    )
    dedup_key = ["group", "size", "fingerprint"]
    representatives = sets.groupBy(*dedup_key).agg(
        F.min("id").alias("model"), F.count("*").alias("copies")
    )
    sets = checkpoint(skew_join(sets, representatives, dedup_key).drop("fingerprint"))
    representatives = sets.where("id = model")

    # Co-locate each set's items so that its MinHash values are fully aggregated before the shuffle.
    members = checkpoint(
        semi_join(members, representatives.select("group", "id")).hint(
            "rebalance", "group", "id"
        )
    )
    buckets = _lsh_band_keys(members, threshold).join(representatives, ["group", "id"])
    shared_buckets = buckets.groupBy("group", "bucket").count().where("count > 1")
    buckets = checkpoint(
        skew_join(buckets, shared_buckets, ["group", "bucket"], "left_semi")
    )
    join_sides = [
        _suffix_columns(buckets, suffix, ["group", "bucket"], ["model", "size"])
        for suffix in "ab"
    ]
    pair_cols = ["group", "model_a", "model_b", "size_a", "size_b"]
    candidates = (
        many_to_many_join(*join_sides, ["group", "bucket"])
        .where(
            f"model_a < model_b AND least(size_a, size_b) / greatest(size_a, size_b) >= {threshold}"
        )
        .select(pair_cols)
        .distinct()
    )
    candidate_items = skew_join(
        members.withColumnRenamed("id", "model_a"), candidates, ["group", "model_a"]
    )
    similar_pairs = (
        skew_join(
            candidate_items,
            members.withColumnRenamed("id", "model_b"),
            ["group", "model_b", "item"],
            "left_semi",
        )
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("common"))
        .where(f"common / (size_a + size_b - common) >= {threshold}")
    )
    identical_pairs = representatives.where("copies > 1").select(
        "group", "model", "model", "size", "size", "size"
    )
    similar_pairs = checkpoint(similar_pairs.union(identical_pairs))

    sets_a, sets_b = (
        _suffix_columns(sets, suffix, ["group"], ["model", "id"]) for suffix in "ab"
    )
    pairs = many_to_many_join(
        skew_join(sets_a, similar_pairs, ["group", "model_a"]),
        sets_b,
        ["group", "model_b"],
    )
    return pairs.where("model_a != model_b OR id_a < id_b").selectExpr(
        "group",
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "if(id_a < id_b, size_a, size_b) AS size_a",
        "if(id_a < id_b, size_b, size_a) AS size_b",
        "common",
    )
