"""Render prompt templates and clean model responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakebook.functions.text import is_non_empty, trim, trim_end

_CODE_FENCE = "```"


def _remove_section(template: Column, label: Column, placeholder: Column) -> Column:
    section = F.concat_ws("\n", label, placeholder)
    other_lines = F.filter(
        F.split(F.replace(template, placeholder), "\n"),
        lambda line: trim(line) != label,
    )
    return (
        F.when(template.contains(section), trim_end(F.replace(template, section)))
        .when(template.contains(placeholder), trim_end(F.array_join(other_lines, "\n")))
        .otherwise(template)
    )


def build_analysis_prompt(
    template: Column,
    output_format: Column,
    content: Column,
    placeholder: Column,
    label: Column,
) -> Column:
    """Render the template by literal substitution of ``{output_format}`` and then the content placeholder.

    If ``content`` is null, remove the placeholder and its label instead, so the content can be sent separately.
    """
    with_format = F.replace(template, F.lit("{output_format}"), output_format)
    without_content = F.concat(
        _remove_section(with_format, label, placeholder), F.lit("\n")
    )
    return F.when(content.isNull(), without_content).otherwise(
        F.replace(with_format, placeholder, content)
    )


def build_plain_prompt(template: Column, content: Column) -> Column:
    """Substitute ``{content}`` and unescape doubled braces. Return null if the template contains any other brace.

    If the template is null or empty, return the content unchanged.
    """
    tokens = F.regexp_extract_all(
        template, F.lit(r"[^{}]+|\{\{|\}\}|\{content\}|[{}]"), 0
    )

    def render_token(token: Column) -> Column:
        return (
            F.when(token == "{content}", content)
            .when(token.isin("{{", "}}"), token.substr(1, 1))
            .otherwise(token)
        )

    is_valid = ~F.arrays_overlap(tokens, F.lit(["{", "}"]))
    return F.when(~is_non_empty(template), content).when(
        is_valid, F.array_join(F.transform(tokens, render_token), "")
    )


def build_chat_messages(system_prompt: Column, user_text: Column) -> Column:
    """Build the messages for a chat model: an optional system message followed by the user message."""
    system_message, user_message = (
        F.struct(F.lit(role).alias("role"), text.alias("content"))
        for role, text in [("system", system_prompt), ("user", user_text)]
    )
    messages = F.when(
        is_non_empty(system_prompt), F.array(system_message, user_message)
    ).otherwise(F.array(user_message))
    return F.when(user_text.isNotNull(), messages)


def single_prompt(system_prompt: Column, user_text: Column) -> Column:
    """Concatenate the optional system prompt and the user text into one prompt for a completion model."""
    return F.when(
        is_non_empty(system_prompt), F.concat(system_prompt, F.lit("\n\n"), user_text)
    ).otherwise(user_text)


def strip_code_fence(response: Column) -> Column:
    """Extract the contents of a leading code fence. Responses without one are returned unchanged."""
    prefix_length = F.when(
        response.startswith(f"{_CODE_FENCE}json"), len(f"{_CODE_FENCE}json")
    ).otherwise(len(_CODE_FENCE))
    fenced_text = trim(
        F.substring_index(F.substr(response, prefix_length + 1), _CODE_FENCE, 1)
    )
    return F.when(response.startswith(_CODE_FENCE), fenced_text).otherwise(response)


def clean_answer(response: Column) -> Column:
    """Strip the code fence and any text before the first opening brace. Text after the JSON object is kept."""
    text = strip_code_fence(response)
    return F.substr(text, F.greatest(F.instr(text, "{"), F.lit(1)))
