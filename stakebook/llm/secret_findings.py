"""Synthetic and auto-labelled findings for training until manually reviewed ones are available.

A finding is a row of ``FINDING_SCHEMA``. Reviewed findings share this schema and can be unioned with these.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.llm.corpus import text_or_empty
from stakebook.llm.secret_candidates import Candidate, find_candidates

FINDING_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_BASE62 = ascii_letters + digits
_BASE36 = ascii_lowercase + digits
_TOKEN_ALPHABETS = [
    _BASE62,
    _BASE62,
    _BASE62 + "+/",
    _BASE62 + "-_",
    _BASE36.upper(),
    _BASE36,
]

# Token prefixes used by well-known services.
_TOKEN_PREFIXES = [
    "",
    "",
    "",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
    "eyJ",
]

_CODE_WORDS = """
    access account application auth build cache client config content data default example file handler here index key
    manager message name password path private public request resource secret server service session settings static
    test token user value version your
""".split()

# Context templates for secrets and for benign strings that look random. The value replaces the braces.
_SECRET_TEMPLATES = [
    "{}",
    '"{}"',
    "use {} to sign in",
    "Authorization: Bearer {}",
    "export ACCESS_KEY={}",
    'private_key: "{}"',
    '"auth": "{}"',
    "?key={}&",
    "credential = '{}'",
]
_PASSWORD_TEMPLATES = [
    "pwd={}",
    "DB_PASS={}",
    'passphrase: "{}"',
    "postgres://admin:{}@db",
    "https://deploy:{}@git",
]
_BENIGN_TEMPLATES = [
    "data:image/png;base64,{}",
    'integrity="sha512-{}"',
    "checksum: {}",
    "request_id={}",
    "ETag: {}",
]


def _to_record_batch(
    labelled: Iterable[tuple[Candidate, bool]],
) -> Iterator[pa.RecordBatch]:
    rows = [
        {"kind": cand.rule.kind, **cand.finding._asdict(), "is_secret": label}
        for cand, label in labelled
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_word(rng: Random, num_syllables: int) -> str:
    def random_syllable() -> str:
        return _random_string(
            rng, "bcddfghhkllmnnnprrrssstttvwz", 1, 3
        ) + _random_string(rng, "aaeeeiiou", 1, 2)

    return "".join(random_syllable() for _ in range(num_syllables))


def _random_prose(rng: Random) -> str:
    words = (
        rng.choice([_random_word(rng, rng.randint(1, 3)), rng.choice(_CODE_WORDS)])
        for _ in range(4)
    )
    return rng.choice(["", " ".join(words)]).capitalize() + rng.choice(
        ["", "", ",", "."]
    )


def _generate_secret(rng: Random) -> tuple[str, str]:
    """Return a template and a synthetic secret to insert into it."""
    token = rng.choice(_TOKEN_PREFIXES) + _random_string(
        rng, rng.choice(_TOKEN_ALPHABETS), 20, 60
    )
    password = _random_string(rng, _BASE62 + "!#$%^&*", 8, 20)
    key = "\n".join(_random_string(rng, _BASE62 + "+/", 64, 64) for _ in range(2))
    choices = [
        (rng.choice(_SECRET_TEMPLATES), token),
        (rng.choice(_PASSWORD_TEMPLATES), password),
        ("-----BEGIN PRIVATE KEY-----\n{}\n-----END", key),
    ]
    return rng.choices(choices, [14, 5, 1])[0]


def _generate_hard_negative(rng: Random) -> tuple[str, str]:
    """Return a template and a benign value designed to match a detection rule."""
    words = [
        rng.choice([rng.choice(_CODE_WORDS), _random_word(rng, 2)])
        for _ in range(rng.randint(3, 6))
    ]
    words[-1] += rng.choice(["", str(rng.randrange(10_000))])
    name = rng.choice(["_".join, "-".join, "/".join])(words)
    names = [name, name.upper(), "".join(map(str.capitalize, words))]
    placeholders = [
        "x" * rng.randint(8, 32),
        "*" * 8,
        "changeme",
        "$" + "_".join(words[:2]).upper(),
        words[0] * 2,
    ]
    long_word = _random_word(rng, rng.randint(6, 9))
    other_values = [
        long_word,
        long_word.capitalize(),
        _random_string(rng, digits + "-", 20, 30),
    ]
    choices = [
        (rng.choice(_SECRET_TEMPLATES), rng.choice(names)),
        (rng.choice(_PASSWORD_TEMPLATES), rng.choice(placeholders)),
        (
            "{}",
            rng.choice(
                [*names, *other_values, str(uuid.UUID(int=rng.getrandbits(128)))]
            ),
        ),
        ("https://www.example.{}", "com/" + name),
        (rng.choice(_BENIGN_TEMPLATES), _random_string(rng, _BASE62 + "+/", 24, 60)),
    ]
    return rng.choices(choices, [3, 3, 9, 1, 4])[0]


def generate_synthetic_findings(
    spark: SparkSession, num_snippets: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings from synthetic snippets, half with a random credential, half with a hard negative."""

    def build_snippet(snippet_id: int) -> tuple[str, range, bool]:
        rng = Random(f"{seed}/{snippet_id}")
        is_secret = snippet_id % 2 == 0
        template, value = (
            _generate_secret(rng) if is_secret else _generate_hard_negative(rng)
        )
        parts = [
            _random_prose(rng),
            rng.choice(" \n"),
            template,
            rng.choice(" \n"),
            _random_prose(rng),
        ]
        before, after = "".join(parts).split("{}")
        return (
            before + value + after,
            range(len(before), len(before) + len(value)),
            is_secret,
        )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, labels = zip(*map(build_snippet, batch["id"].to_pylist()))
            candidates = find_candidates(pa.array(texts))
            injected = (
                cand
                for cand in candidates
                if (cand.start + cand.end) // 2 in spans[cand.row]
            )
            yield from _to_record_batch((cand, labels[cand.row]) for cand in injected)

    return spark.range(num_snippets).mapInArrow(generate_batches, FINDING_SCHEMA)


def auto_label_findings(docs: DataFrame) -> DataFrame:
    """Label the candidates in the corpus that need no manual review, and drop the rest.

    A match of a ``certain`` rule is a secret unless it is a plain word. A plain word matched by another rule is benign.
    """

    def is_plain_word(value: str) -> bool:
        return value.isalpha() and value[1:].islower()

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = find_candidates(batch["text"])
            unambiguous = (
                cand
                for cand in candidates
                if cand.rule.certain != is_plain_word(cand.finding.value)
            )
            yield from _to_record_batch(
                (cand, cand.rule.certain) for cand in unambiguous
            )

    return docs.select(F.make_valid_utf8(text_or_empty()).alias("text")).mapInArrow(
        label_batches, FINDING_SCHEMA
    )
