"""Exact BM25 search over a whole corpus for a set of query items, such as benchmark questions.

1. Items are split into blocks of bounded size, which are sent to the tasks. Documents are never shuffled.
2. Each text is reduced to its length and its counts of the block's terms. Spark aggregates these into corpus statistics.
3. Each task builds frequent-pattern trees from its vectors and searches them by branch and bound (``document_tree``).
4. Spark merges the per-task hits into the top k for each item.

Scores are integers, so rankings do not depend on partitioning or summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stakebook.llm.corpus import map_text_batches
from stakebook.llm.document_tree import TopKSearcher, Node, build_tree
from stakebook.llm.expressions import ascii_lower
from stakebook.llm.ragged import (
    TokenizedTexts,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from stakebook.operators.dedupe import top_n_per_key
from stakebook.session import scratch_table

# Matches a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Approximate memory overhead of a node's objects, expressed as an equivalent number of terms.
_NODE_OVERHEAD = 32


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the number of results per item, and BM25's ``k1`` in tenths and ``b`` in percent.

    ``block_bytes`` limits the total size of the query terms searched in one pass; only a single-item block can exceed
    it. ``tree_terms`` limits the size of each tree. Neither affects the result.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    block_bytes: int = 1 << 22
    tree_terms: int = 1 << 20

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"top must be positive, k1 not negative and b from 0 to 100: {self}"
            )


class _CorpusStats(NamedTuple):
    """The number of documents with any terms, their total length, and the document frequency of each query term."""

    documents: int
    length: int
    frequencies: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, vocabulary_size: int) -> _CorpusStats:
        doc_count, total_length = vectors.agg(
            F.count_if(F.col("length") > 0), F.zeroifnull(F.sum("length"))
        ).first()
        term_doc_counts = (
            vectors.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        frequencies = np.zeros(vocabulary_size, np.int64)
        frequencies[term_doc_counts["term"].to_numpy()] = term_doc_counts[
            "count"
        ].to_numpy()
        return cls(doc_count, total_length, frequencies)

    def weight(self, doc_frequency: int) -> int:
        return math.floor(
            1000 * math.log((2 * self.documents + 2) / (2 * doc_frequency + 1))
        )

    def norm(self, length: int, b_percent: int) -> int:
        return 100 - b_percent + b_percent * length * self.documents // self.length


def _iter_query_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield blocks of rows with each ``item_id`` and its distinct ``terms``, skipping items without terms."""
    terms = F.regexp_extract_all(
        ascii_lower(F.make_valid_utf8("text")), F.lit(TERM_PATTERN), 0
    )
    item_terms = items.select("item_id", F.explode(terms).alias("term"))
    block, remaining_bytes = [], block_bytes
    for item in scratch_table(
        item_terms.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    ).toLocalIterator():
        item_bytes = len(" ".join(item.terms).encode())
        if block and item_bytes > remaining_bytes:
            yield block
            block, remaining_bytes = [], block_bytes
        block.append(item)
        remaining_bytes -= item_bytes
    if block:
        yield block


def _vectorize_texts(texts: pa.Array, vocabulary: pa.Array) -> list:
    """Return each text's length in terms, the ids of the vocabulary terms it contains, and their term frequencies."""
    tokens = TokenizedTexts.at_ascii_marks(pc.ascii_lower(texts))
    lengths = np.diff(tokens.offsets)
    term_ids = (
        pc.index_in(tokens.distinct, vocabulary).fill_null(-1).to_numpy()[tokens.codes]
    )
    pairs, counts = np.unique(
        (lengths_to_segment_ids(lengths) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    return [
        lengths,
        *(
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (pairs, counts)
        ),
    ]


def _iter_document_nodes(
    vectors: pa.RecordBatch,
    ranks: np.ndarray,
    stats: _CorpusStats,
    config: SearchConfig,
) -> Iterator[Node]:
    """Yield a node per vector, with its term ids mapped to ``ranks`` and sorted. A null id gets the lowest key."""
    sizes = vectors["terms"].value_lengths().to_numpy()
    terms = ranks[vectors["terms"].flatten().to_numpy()]
    order = np.argsort(lengths_to_segment_ids(sizes) << 32 | terms)
    terms = terms[order]
    counts = vectors["counts"].flatten().to_numpy()[order]
    spans = pairwise(lengths_to_offsets(sizes).tolist())
    for doc_id, length, (start, end) in zip(
        vectors["doc_id"].to_pylist(), vectors["length"].to_pylist(), spans
    ):
        doc_key = -math.inf if doc_id is None else doc_id
        yield Node(
            terms[start:end],
            counts[start:end],
            stats.norm(length, config.b_percent),
            doc_key,
        )


def _build_trees(documents: Iterator[Node], tree_terms: int) -> Iterator[Node]:
    buffer, remaining_terms = [], tree_terms
    for document in documents:
        buffer.append(document)
        remaining_terms -= len(document.terms) + _NODE_OVERHEAD
        if remaining_terms <= 0:
            yield build_tree(buffer)
            buffer, remaining_terms = [], tree_terms
    if buffer:
        yield build_tree(buffer)


def _search_partitions(
    docs: DataFrame, items: list[Row], config: SearchConfig
) -> DataFrame:
    term_ids = {
        term: term_id
        for term_id, term in enumerate(
            sorted({term for item in items for term in item.terms})
        )
    }
    vectorize = partial(
        _vectorize_texts, vocabulary=pa.array(term_ids, pa.large_string())
    )
    vectors = map_text_batches(
        docs, vectorize, "length bigint, terms array<int>, counts array<int>"
    )
    vectors = scratch_table(vectors.drop("text"))
    stats = _CorpusStats.of(vectors, len(term_ids))

    frequency_order = np.argsort(-stats.frequencies, kind="stable")
    ranks = np.argsort(frequency_order).astype(np.int32)
    idf_weights = np.array(
        [
            stats.weight(frequency)
            for frequency in stats.frequencies[frequency_order].tolist()
        ]
    )
    queries = [
        ranks[[term_ids[term] for term in item.terms]].astype(np.intp) for item in items
    ]
    item_ids = [item.item_id for item in items]

    def score_terms(terms: np.ndarray, counts: np.ndarray, norm: int) -> np.ndarray:
        counts = counts.astype(np.int64)
        return idf_weights[terms] * (
            1_000_000_000 * counts // (1000 * counts + config.k1_tenths * norm)
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = TopKSearcher(queries, len(idf_weights), score_terms, config.top)
        documents = (
            document
            for batch in batches
            for document in _iter_document_nodes(batch, ranks, stats, config)
        )
        for tree in _build_trees(documents, config.tree_terms):
            searcher.search(tree)
        if hits := [
            (item_ids[query], None if key == -math.inf else key, score)
            for query, key, score in searcher.hits()
        ]:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*hits)],
                ["item_id", "doc_id", "score"],
            )

    return vectors.where(F.size("terms") > 0).mapInArrow(search_partition, _HITS_SCHEMA)


def search_documents(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top documents (``rank``, ``doc_id``, ``score``) for each of ``items`` (bigint ``item_id``, ``text``).

    Terms are the matches of ``TERM_PATTERN`` in the full text, with only A to Z lower-cased. Let ``N`` be the number of
    documents with terms, ``L`` their total length and ``df`` a term's document frequency. For a document of length
    ``n``, each distinct query term with term frequency ``tf`` adds to the score::

        floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + k1 m)),  m = 100 - b + (b n N div L)

    Only positive scores are returned, so null or empty queries and documents never match, and empty input returns no
    rows. Ties are broken by ascending id, nulls first. Duplicate documents are counted and ranked once per occurrence.
    Rows with the same ``item_id``, including null, are merged into one query with the union of their terms. Other
    columns are ignored.
    """
    docs, blocks = docs.select("doc_id", "text"), _iter_query_blocks(
        items, config.block_bytes
    )
    hits_per_block = (_search_partitions(docs, block, config) for block in blocks)

    def rank_hits(hits: DataFrame) -> DataFrame:
        top_hits = top_n_per_key(
            hits, ["item_id"], [F.desc("score"), "doc_id"], config.top
        )
        return top_hits.select("item_id", "rank", "doc_id", "score")

    rankings = [scratch_table(rank_hits(hits)) for hits in hits_per_block]
    return (
        reduce(DataFrame.union, rankings)
        if rankings
        else rank_hits(docs.sparkSession.createDataFrame([], _HITS_SCHEMA))
    )
