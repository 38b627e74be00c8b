"""Exact token counts per document."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakebook.llm.byte_pairs import BytePairEncoder
from stakebook.llm.corpus import map_text_batches


def count_tokens(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full text after applying the encoder's BPE merges.

    Rows are processed independently, including duplicates, with no shuffle. Null or empty text has 0 tokens, and empty
    input produces empty output.
    """
    return map_text_batches(
        docs, lambda texts: [encoder.count(texts)], "n_tokens bigint"
    )
