"""Test which words and stems the lexicon learns from labeled text. The insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stakebook.llm.lexicon import Lexicon, lookup_entries
from stakebook.llm.ragged import TokenizedTexts
from tests.llm import texts


@pytest.fixture(scope="module")
def lexicon():
    rng = Random(0)
    clean_texts = [
        f"{texts.generate_prose(rng, 40)} {'zogfair' * (i % 40 == 0)}"
        for i in range(400)
    ]
    toxic_texts = [
        f"{texts.generate_prose(rng, 40)} grubwit zogf{texts.word(rng)}"
        for _ in range(100)
    ]
    return Lexicon.learn(
        TokenizedTexts.split(pa.array(clean_texts + toxic_texts)),
        np.repeat([False, True], [400, 100]),
        10,
        1000,
    )


def get_word_polarity(lexicon: Lexicon, word: str) -> float:
    return lexicon.leanings_of(pa.array([word], pa.large_string()))[0]


def test_lookup_returns_first_exact_or_stem_match():
    vocabulary = pa.array(["scumble", "éàüñ-", "scumb-", "scum-"])
    words = pa.array(["scumble", "scumbag", "scummy", "scum", "éàüñß", "éàüñ", "other"])
    assert lookup_entries(words, vocabulary).tolist() == [0, 2, 3, 4, 1, 4, 4]
    assert lookup_entries(words[:0], vocabulary).tolist() == []


def test_stem_learned_from_rare_words_generalizes_to_unseen_words(lexicon):
    assert get_word_polarity(lexicon, "zogfulous") > 2


def test_stem_is_not_learned_from_single_word_form(lexicon):
    assert get_word_polarity(lexicon, "grubwit") > 2
    assert get_word_polarity(lexicon, "grubby") == 0


def test_benign_word_does_not_inherit_stem_polarity(lexicon):
    assert (
        get_word_polarity(lexicon, "zogfair") == get_word_polarity(lexicon, "the") == 0
    )
