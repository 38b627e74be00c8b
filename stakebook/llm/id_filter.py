"""A Bloom filter on document ids, used before a join so that only the documents that may match are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.llm.corpus import unique_column_name
from stakebook.session import scratch_table

# Maximum number of 64-bit words in the broadcast filter table. Ten million ids give a 6% false positive rate.
MAX_BLOOM_WORDS = 1 << 20


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` and rows whose ``doc_id`` definitely is not.

    Matching is null-safe, and neither output is shuffled. Each id sets three bits of one word, so the false positive
    rate grows with the number of ids.
    """
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    hash_sql = "xxhash64(bigint(doc_id))"
    word_index = F.expr(f"pmod({hash_sql}, {MAX_BLOOM_WORDS})")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = scratch_table(
        ids.groupBy(word_index.alias(word_col)).agg(F.bit_or(bit_mask).alias(bits_col))
    )
    probed = docs.withColumn(word_col, word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    might_contain = F.col(bits_col).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed.where(might_contain).drop(word_col, bits_col), probed.where(
        ~might_contain
    ).drop(word_col, bits_col)
