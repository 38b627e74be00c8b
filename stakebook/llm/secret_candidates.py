"""Regex rules that find candidate secrets in text."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakebook.llm.convolution import AFTER_CHARS, BEFORE_CHARS, Finding


class Rule(NamedTuple):
    """A detection rule. The pattern's only capture group is a candidate if it has at least ``min_length`` characters.

    Candidates from a ``certain`` rule are reported regardless of their score.
    """

    kind: str
    pattern: str
    min_length: int
    certain: bool


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_WEAK_KEYWORDS = "auth|credential|key|pass|passphrase|pwd"

RULES = (
    Rule(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
        True,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 20, True),
    Rule("hex", r"([0-9a-f]{24,})", 24, True),
    Rule(
        "pem",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/][A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        32,
        False,
    ),
    Rule(
        "keyed",
        rf"(?i)(?:(?:{_WEAK_KEYWORDS}){_ASSIGNMENT_PATTERN}|bearer )([\w+/.=~!@#$%^&*-]+)",
        8,
        False,
    ),
    Rule("userinfo", r"://[^\s/:@]+:([^\s/@]+)@", 6, False),
    Rule("opaque", r"([A-Za-z0-9+/_-]{20,}={0,2})", 20, False),
)


class Candidate(NamedTuple):
    """A possible secret. ``start`` and ``end`` (exclusive) are code point offsets into the text at index ``row``.

    ``match_start`` is the start of the full regex match, including any prefix before the value, such as ``token=``.
    """

    row: int
    start: int
    end: int
    rule: Rule
    finding: Finding
    match_start: int


def find_candidates(texts: pa.Array) -> list[Candidate]:
    """Return each rule's leftmost, non-overlapping matches in the full texts, sorted by row, start and rule order."""
    candidates = []
    for rule in RULES:
        pattern = re.compile(rule.pattern, re.ASCII)
        # Prefilter with Arrow's regex engine: it can't enumerate matches, but skips non-matching texts much faster.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).tolist():
            text = texts[row].as_py()
            for match in pattern.finditer(text):
                start, end = match.span(1)
                if end - start >= rule.min_length:
                    before = text[max(start - BEFORE_CHARS, 0) : start]
                    after = text[end : end + AFTER_CHARS]
                    candidates.append(
                        Candidate(
                            row,
                            start,
                            end,
                            rule,
                            Finding(before, match[1], after),
                            match.start(),
                        )
                    )
    return sorted(candidates, key=lambda candidate: (candidate.row, candidate.start))
