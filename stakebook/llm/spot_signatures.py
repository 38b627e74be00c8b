"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, SIGIR 2008).

Stop words such as "the" are frequent in prose and rare in menus and advertisements. A *spot signature* is one such
anchor word plus the chain of content words that follows it, so a document's signature set represents its main content
and largely ignores boilerplate. Two sets can only be similar if their lengths are close, so a similarity search can
partition by length and compare each partition only with itself and its neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakebook.llm.corpus import text_or_empty
from stakebook.llm.expressions import bind_once, indices_where
from stakebook.llm.slices import RangePartitioner
from stakebook.operators.joins import many_to_many_join, skew_join
from stakebook.session import scratch_table

# Articles, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as at be by for from in is it not of on or that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich sind und von zu
    au aux dans de du en est et la le les pas pour que qui sont sur un une
    al con del el es las lo los no para por se son su una y
    """.split())

# Floating-point tolerance, so that rounding never prunes a pair that lies exactly on a bound.
_MARGIN = 1 - 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor. A chain takes every ``distance``-th content word after an anchor, ``chain_length`` times."""

    anchors: tuple[str, ...] = ANCHORS
    distance: int = 1
    chain_length: int = 2

    def signatures(self, text: Column | str) -> Column:
        """Return the full text's signatures as sorted, distinct 64-bit hashes, ignoring case and punctuation.

        The set is never empty. Chains are truncated at the end of the text. If a text has no anchors, every word starts
        a chain; if it has no words, the text itself is hashed. Null is treated as an empty string.
        """
        text = F.coalesce(text, F.lit(""))

        def is_anchor(word: Column) -> Column:
            return word.isin(*self.anchors)

        def hash_chains(words: Column, content: Column) -> Column:
            def hash_chain(anchor: Column, start: Column) -> Column:
                steps = range(
                    self.distance - 1, self.distance * self.chain_length, self.distance
                )
                return F.xxhash64(
                    anchor, *(F.get(content, start + step) for step in steps)
                )

            # An anchor at word index ``pos`` is preceded by ``rank`` anchors, and so by ``pos - rank`` content words.
            anchor_positions = indices_where(words, is_anchor)
            anchor_hashes = F.transform(
                anchor_positions, lambda pos, rank: hash_chain(words[pos], pos - rank)
            )
            return (
                F.when(F.size(content) < F.size(words), anchor_hashes)
                .when(
                    F.size(words) > 0,
                    F.transform(words, lambda word, pos: hash_chain(word, pos + 1)),
                )
                .otherwise(F.array(F.xxhash64(text)))
            )

        def build_signatures(words: Column) -> Column:
            return bind_once(
                F.filter(words, lambda word: ~is_anchor(word)),
                lambda content: hash_chains(words, content),
            )

        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.sort_array(F.array_distinct(bind_once(words, build_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Serialize a signature set to a string that ``fingerprint_similarity`` can compare without the documents."""
    return F.array_join(signatures, " ")


def with_fingerprints(docs: DataFrame, extractor: SpotSigs = SpotSigs()) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` to every row, including duplicates. Empty input yields empty output."""
    return docs.withColumn("signatures", extractor.signatures("text")).withColumn(
        "fingerprint", fingerprint("signatures")
    )


def with_next_document(docs: DataFrame, extractor: SpotSigs = SpotSigs()) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``signatures``, along with ``next_text`` and ``next_signatures``.

    Rows are ordered by descending id (nulls last), then descending text. The order wraps around, so a single row is its
    own successor. Each id range is sorted in its own task, and its first row is replicated to the end of the next
    higher range so that ``lead`` works across partition boundaries.
    """
    key = F.struct("doc_id")
    partitioner = RangePartitioner.of(docs, key)
    is_first_in_range = key == F.get(partitioner.bounds, F.col("slice"))
    partitioned = (
        docs.select(
            "doc_id",
            text_or_empty().alias("text"),
            partitioner.number_of(key).alias("slice"),
        )
        .withColumn(
            "lent", F.explode(F.sequence(F.lit(0), is_first_in_range.cast("int")))
        )
        .withColumn("slice", (F.col("slice") + F.col("lent")) % partitioner.count)
        .repartitionById(partitioner.count, "slice")
        .withColumn("signatures", extractor.signatures("text"))
    )
    window = Window.partitionBy("slice").orderBy(
        "lent", F.desc("doc_id"), F.desc("text")
    )
    lead_columns = {
        f"next_{column}": F.lead(column).over(window)
        for column in ("text", "signatures")
    }
    return partitioned.withColumns(lead_columns).where("lent = 0").drop("slice", "lent")


def length_partition(length: Column, threshold: float) -> Column:
    """Return the partition id for a set length.

    Partitions grow by a factor of ``1 / threshold``, so sets that meet the threshold are at most one partition apart.
    """
    return F.floor(F.log(length) / -math.log(threshold * _MARGIN))


def pruned_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or null if it is below ``threshold``.

    The intersection is skipped when the size ratio, an upper bound on the similarity, is already below the threshold.
    """
    sizes = F.size(left), F.size(right)

    def compute_similarity(intersection_size: Column) -> Column:
        jaccard = intersection_size / (sizes[0] + sizes[1] - intersection_size)
        return F.when(jaccard >= threshold, jaccard)

    passes_length_filter = F.least(*sizes) / F.greatest(*sizes) >= threshold
    return F.when(
        passes_length_filter,
        bind_once(F.size(F.array_intersect(left, right)), compute_similarity),
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the ``pruned_jaccard`` similarity of two serialized fingerprints."""
    return pruned_jaccard(F.split(left, " "), F.split(right, " "), threshold)


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index per length partition, using prefix filtering.

    Each set indexes just enough of its rarest signatures to share at least one with every similar set.
    """
    exploded = signature_sets.select(
        "set",
        F.size("signatures").alias("length"),
        F.explode("signatures").alias("signature"),
    )
    frequencies = exploded.groupBy("signature").count()
    prefix_length = (
        F.col("length") - F.ceil(F.col("length") * (threshold * _MARGIN)) + 1
    ).cast("int")
    return (
        skew_join(exploded, frequencies, "signature")
        .groupBy("set", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "signature"))).alias(
                "by_rarity"
            )
        )
        .select(
            "set",
            "length",
            F.posexplode(F.slice("by_rarity", 1, prefix_length)).alias("rank", "entry"),
        )
        .where("entry.count > 1")
        .select("set", "length", "rank", "entry.signature")
        .withColumn("partition", length_partition(F.col("length"), threshold))
    )


def find_similar_fingerprints(
    fingerprinted: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of distinct fingerprints with a Jaccard similarity of at least ``threshold``.

    Takes the output of ``with_fingerprints`` and returns ``fingerprint_a`` < ``fingerprint_b`` and ``jaccard``. The
    result is exact: only pairs that can't meet the threshold are pruned. Identical fingerprints are deduplicated first.
    """
    signature_sets = fingerprinted.select("signatures").distinct()
    signature_sets = scratch_table(
        signature_sets.withColumn("set", F.monotonically_increasing_id())
    )
    postings = scratch_table(_build_inverted_index(signature_sets, threshold))

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        non_key_columns = [
            column for column in df.columns if column not in ("signature", "partition")
        ]
        return df.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in non_key_columns}
        )

    probes = postings.withColumn(
        "partition", F.explode(F.array("partition", F.col("partition") + 1))
    )
    max_overlap = F.expr("least(length_a - rank_a, length_b - rank_b)")
    candidates = (
        many_to_many_join(
            add_suffix(probes, "a"),
            add_suffix(postings, "b"),
            ["signature", "partition"],
        )
        .where("(length_a, set_a) < (length_b, set_b)")
        .where(max_overlap / (F.expr("length_a + length_b") - max_overlap) >= threshold)
        .select("set_a", "set_b")
        .distinct()
    )
    fingerprint_pair = fingerprint("signatures_a"), fingerprint("signatures_b")
    return (
        skew_join(
            skew_join(candidates, add_suffix(signature_sets, "a"), "set_a"),
            add_suffix(signature_sets, "b"),
            "set_b",
        )
        .select(
            F.least(*fingerprint_pair).alias("fingerprint_a"),
            F.greatest(*fingerprint_pair).alias("fingerprint_b"),
            pruned_jaccard(
                F.col("signatures_a"), F.col("signatures_b"), threshold
            ).alias("jaccard"),
        )
        .where("jaccard IS NOT NULL")
    )
