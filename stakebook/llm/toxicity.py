"""Toxicity scoring with a recurrent network applied to overlapping windows of each document.

A document's score is the maximum over its windows, so a single insult in a long text is not diluted. Labels are per
document, so training alternates between selecting each document's top-scoring window and fitting on those windows.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.llm.corpus import (
    release_memory,
    unique_column_name,
    text_or_empty,
    map_text_batches,
)
from stakebook.llm.lexicon import Lexicon
from stakebook.llm.minhash import NgramSets
from stakebook.llm.ragged import (
    TokenizedTexts,
    get_utf8_buffers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_batch_slices,
)
from stakebook.llm.recurrent import PADDING, AttentiveGru
from stakebook.llm.training import Adam, sigmoid
from stakebook.operators.joins import skew_join
from stakebook.session import scratch_table

TOXICITY_THRESHOLD = 0.7
WINDOW_WORDS = 32
STRIDE_WORDS = 24

_WINDOW_BATCH_SIZE = 1024

# The embeddings hold most of the parameters, so they use low learning rates to avoid overfitting the sample.
_EMBEDDING_LEARNING_RATES = {"words": 0.001, "trigrams": 0.0005}

# Fraction of clean training windows that receive each augmentation.
_CLEAN_SUBSTITUTION_RATE = 0.25
_CLEAN_REPETITION_RATE = 0.15


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the network.

    Training uses a sample of whole labelled documents, capped per class at ``sample_documents`` documents and
    ``sample_bytes`` bytes in total. This bounds the single training task regardless of corpus size.

    ``swapped_words`` is the fraction of context words around a toxic word that are randomly replaced at each step.
    Lower it when labels depend on a word's context rather than on the word itself.
    """

    sample_documents: int = 10_000
    sample_bytes: int = 8 << 20
    common_words: int = 500
    telling_words: int = 20_000
    rounds: int = 3
    steps_per_round: int = 80
    batch_windows: int = 192
    swapped_words: float = 0.75
    seed: int = 0


class SlidingWindows:
    """Overlapping windows covering every word in a batch of texts. Texts without words produce no windows."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts.split(texts)
        lengths = np.diff(self.words.offsets)
        max_starts = np.maximum(lengths - WINDOW_WORDS, 0)
        window_counts = (lengths > 0) - (-max_starts // STRIDE_WORDS)
        self.text = lengths_to_segment_ids(window_counts)
        relative_starts = np.minimum(
            STRIDE_WORDS * concat_ranges(0, window_counts), max_starts[self.text]
        )
        self._starts = self.words.offsets[self.text] + relative_starts
        self._firsts = lengths_to_offsets(window_counts)[:-1][window_counts > 0]

    def codes(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the padded word IDs of the selected windows, with one row per time step."""
        positions = self._starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        in_bounds = positions < self.words.offsets[self.text[indices] + 1]
        return np.where(
            in_bounds, self.words.codes.take(positions, mode="clip"), PADDING
        )

    def logits(self, network: AttentiveGru) -> np.ndarray:
        embeddings = network.embed(network.spell(self.words.distinct))
        logits = np.empty(len(self.text))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch_slice] = network.logits(embeddings, self.codes(batch_slice))
        return logits

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the top-scoring window for each text that has windows."""
        return np.lexsort((-scores, self.text))[self._firsts]


class _WindowAugmenter:
    """Applies label-preserving augmentations to training windows to reduce overfitting."""

    def __init__(
        self,
        words: TokenizedTexts,
        word_scores: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ):
        self._leans = np.append(word_scores > 0, False)
        self._training = config
        self._random = rng
        self._neutral_words = words.codes[~self._leans[words.codes]]

    def _reworded(self, codes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Randomly replace neutral words. Skip toxic windows with no known toxic word, as any word may be the insult."""
        should_augment = self._leans[codes].any(axis=0) | (
            ~toxic & (self._random.random(len(toxic)) < _CLEAN_SUBSTITUTION_RATE)
        )
        is_sampled = self._random.random(codes.shape) < self._training.swapped_words
        should_replace = (
            should_augment & is_sampled & ~self._leans[codes] & (codes != PADDING)
        )
        return np.where(
            should_replace, self._random.choice(self._neutral_words, codes.shape), codes
        )

    def _stuttered(self, codes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Simulate spam by repeating words consecutively in a random subset of clean windows."""
        should_augment = (
            ~toxic
            & ~self._leans[codes].any(axis=0)
            & (self._random.random(len(toxic)) < _CLEAN_REPETITION_RATE)
        )
        repeats = np.where(
            should_augment, self._random.integers(2, 2 * WINDOW_WORDS, len(toxic)), 1
        )
        return np.take_along_axis(
            codes, np.arange(WINDOW_WORDS)[:, None] // repeats * repeats, axis=0
        )

    def __call__(self, codes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return self._stuttered(self._reworded(codes, toxic), toxic)


def _drop_near_duplicates(texts: pa.Array) -> pa.Array:
    """Keep texts whose MinHash values are all unseen, since near-duplicates would bias the scores of their words."""
    keep_mask = np.ones(len(texts), bool)
    signatures = [
        NgramSets.of(texts[batch_slice], 5).minima(2)
        for batch_slice in iter_batch_slices(get_utf8_buffers(texts)[1], 1 << 20)
    ]
    for minhashes in np.concatenate(signatures).T if signatures else ():
        keep_mask &= np.isin(
            np.arange(len(texts)), np.unique(minhashes, return_index=True)[1]
        )
    return texts.filter(keep_mask)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. If either class had no example with words, ``network`` is None and all scores are 0."""

    network: AttentiveGru | None

    @classmethod
    def fit(
        cls,
        clean_texts: pa.Array,
        toxic_texts: pa.Array,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        texts_by_class = [
            _drop_near_duplicates(texts) for texts in (clean_texts, toxic_texts)
        ]
        windows = SlidingWindows(pa.concat_arrays(texts_by_class))
        toxic = np.repeat([False, True], [len(texts) for texts in texts_by_class])
        in_toxic_text = toxic[windows.text]
        if in_toxic_text.all() or not in_toxic_text.any():
            return cls(None)

        rng = np.random.default_rng(config.seed)
        vocabulary = windows.words.distinct
        lexicon = Lexicon.learn(
            windows.words, toxic, config.common_words, config.telling_words
        )
        network = AttentiveGru(*lexicon, rng)
        word_scores = lexicon.leanings_of(vocabulary)
        augmenter = _WindowAugmenter(windows.words, word_scores, config, rng)
        learning_rates = (
            dict.fromkeys(network.weights, 0.02) | _EMBEDDING_LEARNING_RATES
        )
        optimiser = Adam(network.weights, learning_rates, decay=0.05)
        clean_windows = np.flatnonzero(~in_toxic_text)
        for round_number in range(config.rounds):
            if round_number:
                top_windows = windows.worst(windows.logits(network))
            else:
                top_windows = windows.worst(
                    np.append(word_scores, 0)[windows.codes(slice(None))].max(axis=0)
                )
            sampling_pools = [
                top_windows[in_toxic_text[top_windows]],
                top_windows[~in_toxic_text[top_windows]],
                clean_windows,
            ]
            for _ in range(config.steps_per_round):
                batch = np.concatenate(
                    [
                        rng.choice(pool, config.batch_windows // 3)
                        for pool in sampling_pools
                    ]
                )
                codes = augmenter(windows.codes(batch), in_toxic_text[batch])
                unique_codes = np.unique(codes[codes != PADDING])
                local_codes = np.where(
                    codes == PADDING, PADDING, np.searchsorted(unique_codes, codes)
                )
                gradients = network.gradients(
                    network.spell(vocabulary.take(unique_codes)),
                    local_codes,
                    in_toxic_text[batch],
                )
                optimiser.step(gradients, slowdown=1 - round_number / config.rounds)
        return cls(network)

    def scores(self, texts: pa.Array) -> np.ndarray:
        scores = np.zeros(len(texts))
        if self.network:
            windows = SlidingWindows(texts)
            np.maximum.at(scores, windows.text, sigmoid(windows.logits(self.network)))
        return scores


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct clean and toxic texts within the limits, by hash so the result is independent of partitioning."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    labelled = scratch_table(
        skew_join(
            texts.select("doc_id", "text_hash", F.octet_length("text").alias("size")),
            doc_labels,
            "doc_id",
        )
        .groupBy("text_hash")
        .agg(F.max("size").alias("size"), F.max("toxic").alias("toxic"))
    )
    class_dfs = (
        labelled.where(F.col("toxic") == toxic).orderBy("text_hash")
        for toxic in (False, True)
    )
    candidates = scratch_table(
        DataFrame.union(*(df.limit(config.sample_documents) for df in class_dfs))
    )
    label_by_hash = {}
    remaining_bytes = [config.sample_bytes] * 2
    for text_hash, size, toxic in sorted(candidates.collect()):
        if size <= remaining_bytes[toxic]:
            label_by_hash[text_hash] = toxic
            remaining_bytes[toxic] -= size
    sampled_labels = pa.table(
        {
            "text_hash": pa.array(label_by_hash, pa.int64()),
            "toxic": pa.array(label_by_hash.values(), pa.bool_()),
        }
    )
    return (
        texts.join(
            F.broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "text_hash"
        )
        .select("text_hash", "toxic", F.make_valid_utf8("text").alias("text"))
        .dropDuplicates(["text_hash"])
    )


def _fit_network(
    batches: list[pa.RecordBatch], config: TrainingConfig
) -> AttentiveGru | None:
    if not batches:
        return None
    sample = pa.Table.from_batches(batches).sort_by("text_hash")
    texts_by_class = (
        sample["text"].filter(sample["toxic"].to_numpy() == toxic).combine_chunks()
        for toxic in (False, True)
    )
    return ToxicityModel.fit(*texts_by_class, config).network


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Labels containing a null are ignored, and a text with conflicting labels is treated as toxic. The bounded sample is
    fitted in a single task that is deterministic on retry. Only the weights are collected to the driver, never text.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = _fit_network(list(batches), config)
        release_memory()
        if network:
            yield pa.record_batch({"network": [network.to_bytes()]})

    model_rows = (
        sample_training_data(docs, labels, config)
        .repartition(1)
        .mapInArrow(fit_partition, "network binary")
        .collect()
    )
    if not model_rows:
        warnings.warn(
            "toxicity can't be learnt without both clean and toxic examples; all scores will be 0"
        )
    return ToxicityModel(
        AttentiveGru.from_bytes(model_rows[0].network) if model_rows else None
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1, the maximum over the text's windows. It depends only on the row's text.

    Rows are scored independently, including duplicates, with no shuffle. Text that is null, empty or has no words
    scores 0, and empty input produces empty output.
    """
    return map_text_batches(
        docs, lambda texts: [model.scores(texts)], f"`{output_col}` double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .where(F.col(score_col) < threshold)
        .drop(score_col)
    )
