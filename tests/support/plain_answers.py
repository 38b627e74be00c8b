"""Reference implementation of model answer cleaning and parsing, using Python's JSON parser."""

from __future__ import annotations

import json

from tests.support.building import read_table
from tests.support.plain_archives import strip


def clean_answer(content: str | None) -> str | None:
    if content is None:
        return None
    if content.startswith("```"):
        content = strip(content[3:].removeprefix("json").partition("```")[0])
    return content[max(content.find("{"), 0) :]


def parse_answer(content: str | None) -> dict | None:
    try:
        answer = json.loads(clean_answer(content) or "", parse_constant=int)
    except ValueError:
        return None
    return answer if isinstance(answer, dict) else None


def calls(folder: str, *analysis_types: str) -> list[dict]:
    """Return model calls deduplicated by ``call_id``, each with its parsed ``answer``."""
    unique_calls = {
        call["call_id"]: call for call in read_table(folder, "model_calls")
    }.values()
    matching_calls = (
        call
        for call in unique_calls
        if not analysis_types or call["analysis_type"] in analysis_types
    )
    return [
        {**call, "answer": parse_answer(call["content"])} for call in matching_calls
    ]


def get_nested_value(value: object, path: str) -> object:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def text(answer: object, path: str) -> str:
    return value if isinstance(value := get_nested_value(answer, path), str) else ""


def number(answer: object, path: str) -> float:
    return (
        float(value)
        if type(value := get_nested_value(answer, path)) in (int, float)
        else 0.0
    )


def items(answer: object, path: str) -> list:
    return value if isinstance(value := get_nested_value(answer, path), list) else []


def texts(answer: object, path: str, key: str | None = None) -> list[str]:
    values = (
        get_nested_value(item, key) if key else item for item in items(answer, path)
    )
    return [value for value in values if isinstance(value, str)]
