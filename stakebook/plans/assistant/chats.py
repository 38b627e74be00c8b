"""Batch chat completion: send full conversations to a model and store its responses in the common record schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.joins import skew_join
from stakebook.operators.ranking import number_rows
from stakebook.plans.assistant.answer_formats import read_distinct_calls
from stakebook.plans.assistant.inference import (
    COMMON_RECORD_SCHEMA,
    Provider,
    replay_requests,
    send_requests,
)
from stakebook.plans.assistant.requests import MESSAGE_ROLES
from stakebook.session import materialize_with_metrics, new_scratch_path
from stakebook.sources.dataset import Dataset
from stakebook.sources.http import HttpClient
from stakebook.sources.stored_table import StoredTable

CHAT_RESPONSES_SCHEMA = (
    "conv_id bigint, call_id bigint, provider string, model string,"
    f" messages array<struct<role string, content string>>, prompt string, {COMMON_RECORD_SCHEMA}, chat_sha256 string"
)

# Name used in the call log for the provider that takes a single prompt instead of a message list.
PROMPT_PROVIDER = "local"

# The key includes the content hash, so a conversation with new turns since its last response is a new request.
_CHAT_KEY = ["conv_id", "chat_sha256"]


def aggregate_chat_turns(turns: DataFrame) -> DataFrame:
    """Aggregate turns into one row per ``conv_id``, with its ``messages`` and a ``prompt`` as in ``flatten_chats``.

    Null roles default to ``user`` and null text to an empty string. Turns are ordered by ``turn`` (nulls last), then by
    role and text. Duplicate rows are kept. Unknown roles are kept in ``messages`` but omitted from the prompt. Each
    request is a single value, so a conversation must fit in one row.
    """

    def format_message(message: Column) -> Column:
        role = message["role"]
        return F.when(
            role.isin(*MESSAGE_ROLES),
            F.concat(F.initcap(role), F.lit(": "), message["content"]),
        )

    sortable_turn = "struct(turn IS NULL AS unnumbered, turn, struct(role, text AS content) AS message)"
    prompt = F.concat(
        F.array_join(F.transform("messages", format_message), "\n\n"),
        F.lit("\n\nAssistant:"),
    )
    return (
        turns.fillna({"role": "user", "text": ""})
        .groupBy("conv_id")
        .agg(F.expr(f"sort_array(collect_list({sortable_turn})).message AS messages"))
        .withColumns(
            {"prompt": prompt, "chat_sha256": F.sha2(F.to_json("messages"), 256)}
        )
    )


def _mask_unsent_formats(chats: DataFrame, uses_messages: Column) -> DataFrame:
    send_conditions = {"messages": uses_messages, "prompt": ~uses_messages}
    return chats.withColumns(
        {
            column: F.when(is_sent, F.col(column))
            for column, is_sent in send_conditions.items()
        }
    )


def send_chats(
    turns: DataFrame,
    provider: Provider,
    responses: StoredTable,
    client: HttpClient | None = None,
) -> DataFrame:
    """Send conversations with ``send_requests`` and store the results in a table with ``CHAT_RESPONSES_SCHEMA``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation is sent in full regardless
    of the role of its last turn. Conversations that are unchanged since this model answered them are skipped.
    """
    chats = _mask_unsent_formats(aggregate_chat_turns(turns), F.lit(provider.is_chat))
    payload = provider.request_body(F.col("messages"), F.col("prompt"))
    requests = chats.withColumns(
        {"call_id": F.lit(None).cast("bigint"), "payload": payload}
    )
    return send_requests(requests, _CHAT_KEY, provider, responses, client)


def _assign_recorded_calls(chats: DataFrame, calls: DataFrame) -> DataFrame:
    numbered_calls, metrics = materialize_with_metrics(
        number_rows(calls, [], ["call_id"]), calls=F.count("*")
    )
    position = F.pmod("conv_id", F.lit(max(metrics["calls"], 1))) + 1
    return skew_join(chats.withColumn("position", position), numbered_calls, "position")


def continue_chats(
    spark: SparkSession,
    folder: str,
    provider: Provider | None = None,
    output: str | None = None,
    client: HttpClient | None = None,
) -> DataFrame:
    """Send each conversation to ``provider`` and store the request and response in the table at ``output``.

    Failures are recorded and don't affect other conversations. Without a provider, the job replays logged calls
    offline: with ``n`` calls ordered by id, each conversation uses the provider, model and recorded response of the
    call at index ``conv_id`` modulo ``n``.
    """
    dataset = Dataset(spark, folder)
    responses = StoredTable(
        spark,
        output or new_scratch_path(spark, "chat-responses"),
        CHAT_RESPONSES_SCHEMA,
    )
    if provider:
        records = send_chats(
            dataset.table("conversations"), provider, responses, client
        )
    else:
        calls = read_distinct_calls(spark, folder, ["provider", "model"])
        chats = _assign_recorded_calls(
            aggregate_chat_turns(dataset.table("conversations")), calls
        )
        requests = _mask_unsent_formats(
            chats, ~F.col("provider").eqNullSafe(PROMPT_PROVIDER)
        )
        records = replay_requests(
            requests,
            _CHAT_KEY,
            F.lit(True),
            dataset.table("provider_responses"),
            responses,
        )
    return records.drop("tries", "chat_sha256").withColumn(
        "metadata", F.to_json("metadata")
    )
