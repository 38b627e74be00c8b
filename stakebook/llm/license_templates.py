"""Templates for detecting licence notices in text."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches a run of ASCII letters, digits and non-ASCII characters. A to Z must already be lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """One variant of a licence notice. Square brackets mark the key phrases, which must match word for word.

    ``min_score`` is the minimum IDF-weighted fraction of the notice's words that must also be present.
    """

    label: str
    text: str
    min_score: float = 0.5

    def __post_init__(self) -> None:
        if not self.phrases or not all(self.phrases):
            raise ValueError(
                f"a template needs key phrases, each with a word: {self.text!r}"
            )

    @property
    def words(self) -> list[str]:
        return tokenize_words(self.text)

    @property
    def phrases(self) -> list[list[str]]:
        return [
            tokenize_words(phrase)
            for phrase in re.findall(r"\[(.*?)\]", self.text, re.DOTALL)
        ]

    @property
    def lead_offset(self) -> int:
        """The number of words before the first key phrase."""
        return len(tokenize_words(self.text.partition("[")[0]))


# Short declarations that match regardless of the surrounding text.
BASE_TEMPLATES = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the [GNU {name} Public License] as published by the"
    " Free Software Foundation, either [version {version}] of the License"
)

# Excerpts from official licence texts and headers, plus the licences' common names.
NOTICE_TEMPLATES = (
    Template("agpl-3", _GNU_NOTICE.format(name="Affero General", version="3")),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
        0.2,
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided"
        " that the following conditions are met",
    ),
    Template("bsl-1", "Distributed under the [Boost Software License], Version 1.0"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by", "[CC BY 4.0]"),
    Template(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] License",
    ),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] License"
    ),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-2", _GNU_NOTICE.format(name="General", version="2")),
    Template("gpl-3", "licensed under the [GNU General Public License, version 3]"),
    Template("gpl-3", _GNU_NOTICE.format(name="General", version="3")),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted",
    ),
    Template("lgpl-2.1", _GNU_NOTICE.format(name="Lesser General", version="2.1")),
    Template("lgpl-3", _GNU_NOTICE.format(name="Lesser General", version="3")),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
        0.3,
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
