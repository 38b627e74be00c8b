"""Licence detection using a positional inverted index of rare words.

The index weights each template word by its inverse document frequency (IDF) in the corpus, and indexes each template by
the rarest words of its first key phrase and their offsets. A scan looks up a text's words in the index. Each hit implies
a start position for the phrase; key phrases are verified and the notice is scored only where all of a template's
postings agree on that position. A key phrase always contains its indexed words, so this filter has no false negatives.

The scan is a single row-level expression: it needs no shuffle and runs in time linear in the text length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.llm.corpus import text_or_empty, with_struct_fields
from stakebook.llm.expressions import ascii_lower, bind_once, indices_where
from stakebook.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    Template,
)

POSTINGS_PER_TEMPLATE = 2

# Number of inserted words, such as a name or a year, allowed on either side of a notice's first key phrase.
SLACK_WORDS = 8


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _string_array_literal(words: Sequence[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


@dataclass(frozen=True)
class LicenseIndex:
    """Licence templates and the IDF of their words. The index size is independent of the corpus size."""

    templates: Sequence[Template]
    idf: Mapping[str, float]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        templates: Sequence[Template] = BASE_TEMPLATES + NOTICE_TEMPLATES,
    ) -> LicenseIndex:
        """Compute IDF weights over all documents. Each task shuffles at most one row per template word."""
        if not templates:
            raise ValueError("there are no templates to look for")
        vocabulary = sorted({word for template in templates for word in template.words})
        matched_words = F.array_distinct(
            F.filter(_words(), lambda word: word.isin(vocabulary))
        )
        # Append an empty-string sentinel to each document so that the same pass also counts the documents.
        occurrences = docs.select(
            F.explode(F.array_append(matched_words, "")).alias("word")
        )
        doc_counts = dict(occurrences.groupBy("word").count().collect())
        idf = {
            word: math.log(
                (doc_counts.get("", 0) + 1) / (doc_counts.get(word, 0) + 0.5)
            )
            for word in vocabulary
        }
        return cls(tuple(templates), idf)

    def postings(self, template: Template) -> list[tuple[int, str]]:
        """Return ``(offset, word)`` pairs for the rarest words in the template's first key phrase."""
        return sorted(
            enumerate(template.phrases[0]), key=lambda posting: -self.idf[posting[1]]
        )[:POSTINGS_PER_TEMPLATE]

    def _aligned_starts(
        self, template: Template, words: Column, hits: Column
    ) -> Column:
        def candidate_starts(offset: int, word: str) -> Column:
            return F.transform(
                F.filter(hits, lambda pos: (words[pos] == word) & (pos >= offset)),
                lambda pos: pos - offset,
            )

        return reduce(
            F.array_intersect,
            [candidate_starts(*posting) for posting in self.postings(template)],
        )

    def _score(self, template: Template, window: Column) -> Column:
        """Return the IDF-weighted fraction of template words in ``window``, or null if a later key phrase is missing."""
        distinct_words = sorted(set(template.words))
        weights = _string_array_literal(
            [repr(self.idf[word]) for word in distinct_words]
        ).cast("array<double>")
        missing_weights = F.zip_with(
            _string_array_literal(distinct_words),
            weights,
            lambda word, idf: F.when(~F.array_contains(window, word), idf),
        )
        missing_total = F.aggregate(
            F.array_compact(missing_weights), F.lit(0.0), lambda acc, idf: acc + idf
        )
        score = 1 - missing_total / sum(self.idf[word] for word in distinct_words)
        for phrase in template.phrases[1:]:
            score = F.when(
                F.concat_ws(" ", F.lit(""), window, F.lit("")).contains(
                    f" {' '.join(phrase)} "
                ),
                score,
            )
        return score

    def _matches(self, template_id: int, words: Column, hits: Column) -> Column:
        template = self.templates[template_id]
        first_phrase = template.phrases[0]

        def match_at(start: Column) -> Column:
            window_start = F.greatest(
                start - (template.lead_offset + SLACK_WORDS), F.lit(0)
            )
            window_end = start + (
                len(template.words) - template.lead_offset + SLACK_WORDS
            )
            score = bind_once(
                F.slice(words, window_start + 1, window_end - window_start),
                lambda window: self._score(template, window),
            )
            fields = {
                "word": start,
                "template": F.lit(template_id),
                "label": F.lit(template.label),
                "score": score,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        starts = self._aligned_starts(template, words, hits)
        verified = F.filter(
            starts,
            lambda start: F.slice(words, start + 1, len(first_phrase))
            == _string_array_literal(first_phrase),
        )
        return F.filter(
            F.transform(verified, match_at),
            lambda match: match["score"] >= template.min_score,
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words`` and ``licenses``, an array of every notice found in the full text, ordered by position.

        Each notice has ``word`` (the 0-based position of its first key phrase), ``template`` (the template index),
        ``label`` and ``score`` (0 to 1). Overlapping notices are all reported. Rows are scanned independently, including
        duplicates. A null or empty text has zero words and an empty array. Empty input returns no rows.
        """
        indexed_words = sorted(
            {word for template in self.templates for _, word in self.postings(template)}
        )

        def scan_words(words: Column) -> Column:
            def find_matches(hits: Column) -> Column:
                matches = F.concat(
                    *(
                        self._matches(template_id, words, hits)
                        for template_id in range(len(self.templates))
                    )
                )
                return F.when(F.size(hits) > 0, F.sort_array(matches)).otherwise(
                    F.array()
                )

            licenses = bind_once(
                indices_where(words, lambda word: word.isin(indexed_words)),
                find_matches,
            )
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                licenses.alias("licenses"),
            )

        return with_struct_fields(docs, bind_once(_words(), scan_words))
