"""A self-join of documents on the Jaccard similarity of their word n-grams, by MinHash banding.

1. Every text is reduced to a digest of its n-gram set and its band hashes. Equal sets are merged into one *node*.
2. The band hashes are shuffled. Nodes that share one form a *bucket*.
3. Only the nodes in buckets get their texts back. A large bucket is dealt into *lanes*, and each two lanes form a
   *tile* of bounded size, in which one matrix product gives the exact overlaps of all the full n-gram sets.
4. A tile passes on one row per node, not per pair: its number of links and its place in a spanning forest. A pair
   counts only in the first band in which it meets.

No bucket is capped. Counting the links within a group of different near copies is quadratic work, as their number is,
but it is spread over the tiles. Merely keeping one of the group takes far less: see ``NearDuplicates.survivors``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.llm.corpus import (
    select_one_per_key,
    row_key,
    text_or_empty,
    map_text_batches,
)
from stakebook.llm.id_filter import split_by_bloom_filter
from stakebook.llm.minhash import LshBanding, NgramSets
from stakebook.llm.ragged import lengths_to_segment_ids
from stakebook.operators.components import connected_components, min_component_labels
from stakebook.operators.dedupe import top_n_per_key
from stakebook.operators.joins import skew_join
from stakebook.session import materialize_with_metrics, scratch_table

_MATMUL_BLOCK_COLUMNS = 2048
_SMALL_BUCKET_SIZE = 8
_BUCKET_KEY = ["band", "bucket"]

# Makes rows of a tile, its similar pairs and their similarities.
type Report = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


@dataclass(frozen=True)
class SimilarityConfig:
    """When texts are near duplicates, and how hard to look for them.

    ``recall`` is the chance of finding a pair that is right at the threshold; closer pairs are missed far less often.
    ``lane_sets`` and ``lane_bytes`` bound a task's memory and have no bearing on the result.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    max_hashes: int = 256
    lane_sets: int = 1024
    lane_bytes: int = 1 << 22

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def _intersection_sizes(
    sets: NgramSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """How many n-grams each ``left`` set shares with each ``right`` one. Only repeated n-grams need a column."""
    _, ngram, counts = np.unique(sets.hashes, return_inverse=True, return_counts=True)
    repeated = (counts > 1)[ngram]
    owner = lengths_to_segment_ids(np.diff(sets.offsets))[repeated]
    column = (np.cumsum(counts > 1) - 1)[ngram[repeated]]
    overlaps = np.zeros((len(left), len(right)))
    columns = np.count_nonzero(counts > 1)
    for first in range(0, columns, _MATMUL_BLOCK_COLUMNS):
        holds = np.zeros(
            (len(sets.offsets) - 1, min(_MATMUL_BLOCK_COLUMNS, columns - first)),
            np.float32,
        )
        inside = (column >= first) & (column < first + _MATMUL_BLOCK_COLUMNS)
        holds[owner[inside], column[inside] - first] = 1
        overlaps += holds[left] @ holds[right].T
    return overlaps


def _verify_candidates(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """The tile's similar pairs that met in no earlier band, as two rows of row numbers, and their similarities."""
    sets = NgramSets.of(tile["text"].combine_chunks(), similarity.words)
    sizes = np.diff(sets.offsets)
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    overlaps = _intersection_sizes(sets, left, right)
    jaccard = overlaps / (sizes[left, None] + sizes[right] - overlaps)
    rows, columns = np.nonzero(
        (jaccard >= similarity.threshold) & (side.any() | (left[:, None] < right))
    )
    for keys in (
        tile["earlier_buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)
        .T
    ):
        apart = keys[left[rows]] != keys[right[columns]]
        rows, columns = rows[apart], columns[apart]
    return np.stack([left[rows], right[columns]]), jaccard[rows, columns]


def _build_spanning_forest(
    tile: pa.Table, pairs: np.ndarray, _: np.ndarray
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes)).astype(
        np.int64
    )
    roots = nodes[min_component_labels(pairs, len(nodes))]
    linked = links > 0
    return pa.table(
        {"node": nodes[linked], "root": roots[linked], "links": links[linked]}
    )


def _build_pair_table(
    tile: pa.Table, pairs: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "one": tile["doc_id"].take(pairs[0]),
            "other": tile["doc_id"].take(pairs[1]),
            "jaccard": jaccard,
        }
    )


def _find_components(forest: DataFrame) -> DataFrame:
    return connected_components(
        forest.where("node != root").selectExpr("node AS source", "root AS target")
    )


def _row_key() -> Column:
    return row_key(F.xxhash64("text"), "bigint")


class NearDuplicates:
    """The near duplicates among ``docs``.

    Case and punctuation are ignored. A text with fewer words than an n-gram matches only the same words, and one
    without words only the same text; null equals empty. Repeated rows are copies of each other, and a null id is the
    smallest. An empty table gives no rows.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self.docs, self.similarity = docs, similarity

    @cached_property
    def _sketches(self) -> DataFrame:
        words = self.similarity.words
        banding = self.similarity.banding

        def sketch(texts: pa.Array) -> list:
            sets = NgramSets.of(texts, words)
            return [
                list(map(xxhash.xxh3_128_digest, sets.as_bytes())),
                list(banding.keys(sets)),
            ]

        rows = self.docs.select(
            _row_key().alias("row"),
            F.octet_length(text_or_empty()).alias("size"),
            "text",
        )
        return scratch_table(
            map_text_batches(rows, sketch, "digest binary, bands array<bigint>").drop(
                "text"
            )
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """The distinct sets, each represented by its first ``row``. Storing them fixes their numbers."""
        merged = self._sketches.groupBy("digest").agg(
            F.min(F.struct("row", "size", "bands")).alias("first"),
            F.count("*").alias("copies"),
        )
        return scratch_table(
            merged.select(
                "digest",
                "first.*",
                "copies",
                F.monotonically_increasing_id().alias("node"),
            )
        )

    def _shared_postings(self) -> DataFrame:
        """The band hashes that several nodes have, with those nodes.

        One shuffle settles all small buckets, as every task passes on only a few nodes of each. The rare buckets that
        turn out larger are then filled by a join, which is free to split a hot one.
        """
        postings = self._nodes.select("node", F.posexplode("bands").alias(*_BUCKET_KEY))
        first = top_n_per_key(postings, ["bucket"], ["node"], _SMALL_BUCKET_SIZE + 1)
        first = scratch_table(
            first.withColumn(
                "seen", F.expr("count(*) OVER (PARTITION BY bucket)")
            ).where("seen > 1")
        )
        large = scratch_table(
            first.where(F.col("rank") > _SMALL_BUCKET_SIZE).select("bucket")
        )
        small = first.where(F.col("seen") <= _SMALL_BUCKET_SIZE).select(
            postings.columns
        )
        return scratch_table(
            small.unionByName(postings.join(large, "bucket", "left_semi"))
        )

    @cached_property
    def _members(self) -> DataFrame:
        """The nodes of each bucket. Of buckets with the same members, as pairs have many, the first is enough."""
        postings = self._shared_postings()
        buckets = (
            postings.groupBy(*_BUCKET_KEY)
            .agg(
                F.struct(
                    F.min("node"), F.count("*"), F.bit_xor(F.xxhash64("node"))
                ).alias("members")
            )
            .groupBy("members")
            .agg(F.min(F.struct(*_BUCKET_KEY)).alias("first"))
            .select("first.*")
        )
        return scratch_table(
            skew_join(postings, buckets, _BUCKET_KEY).join(
                self._nodes.select("node", "size"), "node"
            )
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """The nodes that are in some bucket, with their texts. Hardly any other text is shuffled."""
        wanted = scratch_table(
            self._nodes.drop("digest").join(self._members, "node", "left_semi")
        )
        in_doubt, _ = split_by_bloom_filter(
            self.docs.select("doc_id", "text"), wanted.select("row.doc_id")
        )
        texts = in_doubt.select(
            _row_key().alias("row"), F.make_valid_utf8(text_or_empty()).alias("text")
        )
        found = texts.dropDuplicates(["row"]).join(wanted, "row")
        return scratch_table(
            found.select("node", "row.doc_id", "copies", "bands", "text")
        )

    def _in_lanes(self, members: DataFrame, settled: Column) -> DataFrame:
        """Give each member its ``lane``, and the ``partners``: the lanes to meet. Two ``settled`` members needn't."""

        def lanes_for(chosen: Column) -> Column:
            count = F.count_if(chosen)
            size = F.sum(F.when(chosen, F.col("size")))
            needed = F.greatest(
                count / self.similarity.lane_sets, size / self.similarity.lane_bytes
            )
            return F.least(F.ceil(needed), count)

        lanes = members.groupBy(*_BUCKET_KEY).agg(
            lanes_for(~settled).alias("open"), lanes_for(settled).alias("closed")
        )
        dealt = F.xxhash64("node")
        open_lanes = F.col("open")
        closed_lanes = F.col("closed")
        lane = F.when(settled, open_lanes + F.pmod(dealt, closed_lanes)).otherwise(
            F.pmod(dealt, open_lanes)
        )
        partners = F.sequence(
            F.lit(0), open_lanes + F.when(settled, 0).otherwise(closed_lanes) - 1
        )
        return skew_join(members, lanes.where(open_lanes > 0), _BUCKET_KEY).withColumns(
            {"lane": lane, "partners": partners}
        )

    def _per_tile(self, laned: DataFrame, report: Report, schema: str) -> DataFrame:
        """Verify every tile and ``report`` its pairs. ``side`` tells its two lanes apart, and is 0 if they are one."""
        similarity = self.similarity

        def verify(tile: pa.Table) -> pa.Table:
            return report(tile, *_verify_candidates(tile, similarity))

        return (
            self._candidates.join(laned, "node")
            .withColumn("partner", F.explode("partners"))
            .selectExpr(
                *_BUCKET_KEY,
                "least(lane, partner) AS first_lane",
                "greatest(lane, partner) AS second_lane",
                "lane - partner AS side",
                "slice(bands, 1, band) AS earlier_buckets",
                *self._candidates.drop("bands").columns,
            )
            .groupBy(*_BUCKET_KEY, "first_lane", "second_lane")
            .applyInArrow(verify, schema)
        )

    def _spanning_forest(self, laned: DataFrame) -> DataFrame:
        return scratch_table(
            self._per_tile(
                laned, _build_spanning_forest, "node bigint, root bigint, links bigint"
            )
        )

    def _with_components(self, components: DataFrame) -> DataFrame:
        return self._nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    def per_document(self) -> DataFrame:
        """For every row: ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``representative_id``.

        A row is linked with every other row that is similar enough. A class is what chains of links connect, and its
        id is its smallest. The representative is the smallest id with the very same set of n-grams.
        """
        forest = self._spanning_forest(
            self._in_lanes(self._members, settled=F.lit(False))
        )
        linked = (
            forest.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(_find_components(forest), "node")
        )
        nodes = scratch_table(self._with_components(linked).drop("bands"))
        classes = nodes.groupBy("component").agg(
            F.min("row").alias("first_row"), F.sum("copies").alias("class_size")
        )
        nodes = skew_join(nodes, classes, "component").selectExpr(
            "digest",
            "first_row.doc_id AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "class_size",
            "row.doc_id AS representative_id",
        )
        return skew_join(
            self._sketches.select("row.doc_id", "digest"), nodes, "digest"
        ).drop("digest")

    def pairs(self) -> DataFrame:
        """Every link between two representatives, once: the smaller ``id_a``, ``id_b`` and the exact ``jaccard``."""
        laned = self._in_lanes(self._members, settled=F.lit(False))
        pairs = self._per_tile(
            laned, _build_pair_table, "one bigint, other bigint, jaccard double"
        )
        ids = F.sort_array(F.array("one", "other"))
        return pairs.select(ids[0].alias("id_a"), ids[1].alias("id_b"), "jaccard")

    def survivors(self) -> DataFrame:
        """One row of each class, that with the smallest id, with all its columns.

        Classes need only enough links to connect them. So every lane is first verified on its own, which is linear work
        and already joins up a large group. In a bucket of several lanes, the members of its largest class are then
        settled, and only the others still meet everyone. The classes are exactly those of ``per_document``.
        """
        laned = self._in_lanes(self._members, settled=F.lit(False))
        is_unfinished = F.col("open") > 1
        laned, counted = materialize_with_metrics(
            laned.withColumn("partners", F.array("lane")),
            left=F.count_if(is_unfinished),
        )
        components = _find_components(self._spanning_forest(laned))
        if counted["left"]:
            unfinished = laned.where(is_unfinished).select(self._members.columns)
            members = scratch_table(unfinished.join(components, "node", "left"))
            sizes = members.groupBy(*_BUCKET_KEY, "component").agg(
                F.count("component").alias("count")
            )
            largest = sizes.groupBy(*_BUCKET_KEY).agg(
                F.max(F.struct("count", "component"))["component"].alias("largest")
            )
            members = scratch_table(skew_join(members, largest, _BUCKET_KEY))
            rest = self._spanning_forest(
                self._in_lanes(members, settled=F.expr("(component = largest) IS TRUE"))
            )
            components = _find_components(rest.select("node", "root").union(components))
        first_rows = (
            self._with_components(components)
            .groupBy("component")
            .agg(F.min("row").alias("row"))
        )
        first_rows = scratch_table(first_rows.drop("component"))
        losers = self._sketches.select("row").exceptAll(first_rows)
        in_doubt, safe = split_by_bloom_filter(self.docs, losers.select("row.doc_id"))
        return safe.union(select_one_per_key(in_doubt, _row_key(), first_rows))
