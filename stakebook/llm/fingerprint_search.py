"""Exact clustering of documents by spot signature similarity, entirely in the JVM and without materializing pairs.

1. Identical signature sets are deduplicated. A signature unique to one set adds to no overlap, so each set is reduced
   to its length and its shared signatures (``core``). Most sets share too few to match any other and are pruned.
2. Sets with the same core and length (``twins``) have the same matches, so they are merged into one graph node.
3. Prefix filtering indexes each node by its rarest signatures, in its own length partition and the next. Nodes that
   share a posting form a bucket, and a pair is compared only in its first common bucket, which is the largest.
4. Bucket members are delta-encoded against a pivot member, which is compact for near-duplicates. They are hashed into
   shards (``lane``), and each pair of shards forms a tile of bounded size. A tile emits a row per member, not per pair.

Bucket sizes are not capped. Comparing distinct near-duplicates of one text is quadratic work, spread across the tiles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.llm.expressions import bind_once
from stakebook.llm.spot_signatures import SpotSigs, length_partition
from stakebook.operators.joins import skew_join
from stakebook.session import (
    materialize_with_metrics,
    scratch_table,
    default_task_count,
)

# Limits on the average shard size. They bound each task's work and memory and do not affect the result.
MAX_NODES_PER_SHARD = 1024
MAX_SIGNATURES_PER_SHARD = 1 << 17

# Prevents floating-point rounding from dropping a pair that lies exactly on a bound.
_TOLERANCE = 1e-7

_POSTING_KEY = ["signature", "partition"]
_TILE_KEY = ["bucket", "first_lane", "second_lane"]


def _min_overlap(threshold: float) -> Column:
    """Return the minimum number of signatures that a set of a given ``length`` must share with any similar set."""
    return F.greatest(F.ceil(F.col("length") * threshold - _TOLERANCE), F.lit(1)).cast(
        "int"
    )


def _build_candidate_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the sets that could have a match, each with its shared signatures (``core``) sorted rarest first."""
    counts = (
        sets.select("set", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.count("*").alias("count"), F.min("set").alias("set"))
        .groupBy(
            F.expr("if(count > 1, signature, NULL) AS signature"),
            F.expr("if(count = 1, set, NULL) AS set"),
        )
        .agg(F.sum("count").alias("count"))
    )
    # Each row counts either the sets that contain a shared signature or the signatures unique to one set.
    counts = scratch_table(counts)
    unique_counts = counts.where("set IS NOT NULL").selectExpr("set", "count AS own")
    pruned = (
        sets.select("set", "length")
        .join(unique_counts, "set")
        .where(F.expr("length - own") < _min_overlap(threshold))
    )
    candidates = sets.join(pruned, "set", "left_anti")
    exploded = candidates.select(
        "set", "length", "copies", F.explode("signatures").alias("signature")
    )
    return (
        skew_join(
            exploded, counts.where("signature IS NOT NULL").drop("set"), "signature"
        )
        .groupBy("set", "length", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "signature")))[
                "signature"
            ].alias("core")
        )
    )


def _digest(*columns: str) -> Column:
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def _assign_buckets(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each node's ``buckets``, largest first. Buckets with identical members are deduplicated."""
    partition = length_partition(F.col("length"), threshold)
    postings = nodes.select(
        "node",
        F.size("core").alias("size"),
        F.explode(
            F.slice("core", 1, F.size("core") - _min_overlap(threshold) + 1)
        ).alias("signature"),
        F.array(partition, partition + 1).alias("partition"),
    ).withColumn("partition", F.explode("partition"))
    buckets = (
        postings.groupBy(*_POSTING_KEY)
        .agg(
            F.count("*").alias("count"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("members"),
        )
        .where("count > 1")
        .dropDuplicates(["count", "first", "members"])
        .select(*_POSTING_KEY, "count", F.monotonically_increasing_id().alias("bucket"))
    )
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("count", "bucket")), asc=False
    )["bucket"]
    return (
        skew_join(postings, scratch_table(buckets), _POSTING_KEY)
        .groupBy("node", "size")
        .agg(sorted_buckets.alias("buckets"))
    )


def _in_lanes(nodes: DataFrame, memberships: DataFrame, lane_nodes: int) -> DataFrame:
    """Assign bucket members to shards (``lane``), adding their ``difference`` and ``distance`` from the pivot's core.

    Members with the same first bucket (``home``) are already compared there. The largest such group (``settled``) gets
    its own ``closed`` shards, which are compared only with the ``open`` shards that hold the other members. A large
    group is therefore compared once, even if it appears in many buckets.
    """
    members = memberships.selectExpr(
        "node", "size", "buckets[0] AS home", "posexplode(buckets) AS (place, bucket)"
    )
    members = members.withColumn("home", F.expr("if(place > 0, home, NULL)"))

    def shard_count(node_count: Column, signature_count: Column) -> Column:
        return F.least(
            F.ceil(
                F.greatest(
                    node_count / lane_nodes, signature_count / MAX_SIGNATURES_PER_SHARD
                )
            ),
            node_count,
        )

    closed_totals = [
        F.coalesce(f"settled.{field}", F.lit(0)) for field in ("count", "size")
    ]
    buckets = (
        members.groupBy("bucket", "home")
        .agg(
            F.count("*").alias("count"),
            F.sum("size").alias("size"),
            F.min("node").alias("node"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.when(F.isnotnull("home"), F.struct("count", "size", "home"))).alias(
                "settled"
            ),
            *(F.sum(field).alias(field) for field in ("count", "size")),
            F.min("node").alias("node"),
        )
        .withColumn(
            "open",
            shard_count(
                F.col("count") - closed_totals[0], F.col("size") - closed_totals[1]
            ),
        )
        .where("open > 0")
        .join(nodes.selectExpr("node", "core AS pivot"), "node")
        .select(
            "bucket",
            "pivot",
            "open",
            shard_count(*closed_totals).alias("closed"),
            F.col("settled.home").alias("settled"),
        )
    )
    buckets = scratch_table(buckets)
    members = skew_join(members, buckets.select("bucket"), "bucket")
    enriched = members.join(nodes.join(memberships.drop("size"), "node"), "node")
    enriched = enriched.withColumn("earlier", F.expr("slice(buckets, 1, place)")).drop(
        "buckets"
    )
    return skew_join(enriched, buckets, "bucket").selectExpr(
        "bucket",
        "node",
        "copies",
        "length",
        "earlier",
        "open",
        "closed",
        "if(home = settled, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS lane",
        "array_except(core, pivot) || array_except(pivot, core) AS difference",
        "size(difference) + length - size(core) AS distance",
    )


def _tiles(sharded: DataFrame) -> DataFrame:
    """Collect the ``members`` of each pair of shards to compare, including each open shard paired with itself."""
    member = F.struct(*sharded.drop("bucket", "open", "closed").columns)
    return (
        sharded.withColumn(
            "partner",
            F.expr("explode(sequence(0, open - 1 + if(lane < open, closed, 0)))"),
        )
        .withColumns(
            {
                "first_lane": F.least("lane", "partner"),
                "second_lane": F.greatest("lane", "partner"),
            }
        )
        .repartition(default_task_count(sharded.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .agg(F.collect_list(member).alias("members"))
    )


def _aggregate_tile_matches(
    tiles: DataFrame, threshold: float, aggregate_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return ``aggregate_fn(member, matches)`` for each tile member that matches members with a different ``label``.

    Predicates run cheapest first. The ``difference`` arrays are intersected only if the size bounds are inconclusive.
    """

    def is_match(left: Column, right: Column) -> Column:
        max_distance = (left["length"] + right["length"]) * (
            (1 - threshold) / (1 + threshold)
        ) + _TOLERANCE
        upper_bound = left["distance"] + right["distance"]
        distance = upper_bound - 2 * F.size(
            F.array_intersect(left["difference"], right["difference"])
        )
        return (
            (left["label"] != right["label"])
            & (
                (left["lane"] != right["lane"])
                | (F.col("first_lane") == F.col("second_lane"))
            )
            & (F.abs(left["length"] - right["length"]) <= max_distance)
            & (F.abs(left["distance"] - right["distance"]) <= max_distance)
            & ~F.arrays_overlap(left["earlier"], right["earlier"])
            & ((upper_bound <= max_distance) | (distance <= max_distance))
        )

    def aggregate_member(member: Column) -> Column:
        similar = F.filter("members", lambda other: is_match(member, other))
        return bind_once(
            similar,
            lambda matches: F.when(F.size(matches) > 0, aggregate_fn(member, matches)),
        )

    return tiles.select(
        F.inline(F.array_compact(F.transform("members", aggregate_member)))
    )


def _label_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return the connected ``component`` of each vertex (``label``) in an edge list with columns ``one`` and ``other``.

    Each level contracts every vertex into the minimum of itself and its neighbours, under a new random ordering. This
    shrinks the graph by a constant factor per level, regardless of its diameter.
    """
    edges, metrics = materialize_with_metrics(
        edges.where("one != other").distinct(), edges=F.count("*")
    )
    if not metrics["edges"]:
        return edges.toDF("label", "component")
    neighbours = edges.selectExpr(
        "stack(4, one, other, other, one, one, one, other, other) AS (label, near)"
    )
    min_neighbour = F.min(F.struct(F.xxhash64("near", F.lit(level)), "near"))["near"]
    parents = scratch_table(
        neighbours.groupBy("label").agg(min_neighbour.alias("first"))
    )
    for endpoint in ("one", "other"):
        edges = (
            skew_join(edges, parents.toDF(endpoint, "first"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("first", endpoint)
        )
    components = _label_components(
        edges.selectExpr("least(one, other) AS one", "greatest(one, other) AS other"),
        level + 1,
    )
    labelled = skew_join(
        parents, components.toDF("first", "component"), "first", "left"
    )
    return scratch_table(
        labelled.selectExpr("label", "coalesce(component, first) AS component")
    )


def _find_linked_nodes(sharded: DataFrame, threshold: float) -> DataFrame:
    """Return the number of matching rows (``links``) and the connected ``component`` of each node that has a match.

    The first pass labels each node with the smallest id among itself and its neighbours, which already merges dense
    clusters. The second pass finds the edges between different labels.
    """

    def summarize_matches(member: Column, matches: Column) -> Column:
        link_count = F.aggregate(
            matches["copies"], F.lit(0).cast("bigint"), lambda acc, copies: acc + copies
        )
        return F.struct(
            member["node"],
            link_count,
            F.least(member["node"], F.array_min(matches["node"])),
        )

    def collect_labels(member: Column, matches: Column) -> Column:
        return F.struct(member["label"], F.array_distinct(matches["label"]))

    match_stats = _aggregate_tile_matches(
        _tiles(sharded.withColumn("label", F.col("node"))), threshold, summarize_matches
    )
    by_node = match_stats.toDF("node", "links", "label").groupBy("node")
    linked_nodes = scratch_table(
        by_node.agg(F.sum("links").alias("links"), F.min("label").alias("label"))
    )
    labelled_tiles = _tiles(sharded.join(linked_nodes.drop("links"), "node"))
    multi_label_tiles = labelled_tiles.where(
        "array_min(members.label) < array_max(members.label)"
    )
    label_edges = _aggregate_tile_matches(
        multi_label_tiles, threshold, collect_labels
    ).toDF("one", "other")
    components = _label_components(label_edges.withColumn("other", F.explode("other")))
    return skew_join(linked_nodes, components, "label", "left").selectExpr(
        "node", "links", "nvl(component, label) component"
    )


def cluster_by_fingerprint(
    docs: DataFrame,
    threshold: float = 0.8,
    spots: SpotSigs = SpotSigs(),
    lane_nodes: int = MAX_NODES_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``representative_id`` for every row of ``docs``.

    Two rows are linked if their signature sets have a Jaccard similarity of at least ``threshold``. A class is a
    connected component of the links, identified by its smallest ``doc_id``. The representative is the smallest id with
    identical signatures. Null texts are treated as empty, repeated rows count as exact duplicates, and null ids sort
    first. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    doc_signatures = docs.select("doc_id", spots.signatures("text").alias("signatures"))
    doc_signatures = scratch_table(
        doc_signatures.withColumn("digest", _digest("signatures"))
    )
    sets = doc_signatures.groupBy("digest").agg(
        F.min(F.struct("doc_id")).alias("first"),
        F.count("*").alias("copies"),
        F.first("signatures").alias("signatures"),
    )
    sets = scratch_table(
        sets.withColumns(
            {"length": F.size("signatures"), "set": F.monotonically_increasing_id()}
        )
    )
    candidates = scratch_table(
        _build_candidate_sets(sets, threshold).withColumn(
            "twins", _digest("length", "core")
        )
    )
    nodes = candidates.groupBy("twins", "length").agg(
        F.first("core").alias("core"), F.sum("copies").alias("copies")
    )
    nodes = scratch_table(nodes.withColumn("node", F.monotonically_increasing_id()))
    sharded = scratch_table(
        _in_lanes(nodes, scratch_table(_assign_buckets(nodes, threshold)), lane_nodes)
    )

    matches_within_node = F.expr("size(core) / (2 * length - size(core))") >= threshold
    node_results = nodes.join(
        _find_linked_nodes(sharded, threshold), "node", "left"
    ).select(
        "twins",
        "links",
        F.when(matches_within_node, F.col("copies")).alias("twin_copies"),
        F.coalesce("component", F.when(matches_within_node, F.col("node"))).alias(
            "component"
        ),
    )
    # Node ids are non-negative, so unlinked sets can use negative component ids without colliding.
    set_results = sets.join(
        skew_join(candidates.select("set", "twins"), node_results, "twins"),
        "set",
        "left",
    ).selectExpr(
        "digest",
        "first",
        "copies",
        "nvl(twin_copies, copies) - 1 + nvl(links, 0) AS n_links",
        "nvl(component, -1 - set) AS component",
    )
    set_results = scratch_table(set_results)
    clusters = set_results.groupBy("component").agg(
        F.min("first").alias("smallest"), F.sum("copies").alias("class_size")
    )
    set_results = skew_join(set_results, clusters, "component").selectExpr(
        "digest",
        "smallest.doc_id AS class_id",
        "n_links",
        "class_size",
        "first.doc_id AS representative_id",
    )
    return skew_join(
        doc_signatures.select("doc_id", "digest"), set_results, "digest"
    ).drop("digest")
