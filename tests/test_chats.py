"""Tests for sending full conversations as model requests. All chat turns and responses are synthetic."""

import io
import json

import pytest

from stakebook.plans.assistant.chats import continue_chats, aggregate_chat_turns
from stakebook.plans.assistant.inference import Provider, batch_model_inference
from stakebook.plans.assistant.requests import flatten_chats
from stakebook.sources.dataset import Dataset
from stakebook.sources.http import HttpClient
from tests.support.building import call_row, read_table, write_dataset
from tests.support.comparing import assert_rows_equal


def make_turn_rows(*rows: tuple) -> list[dict]:
    return [dict(zip(["conv_id", "turn", "role", "text"], row)) for row in rows]


def test_conversations_replay_recorded_calls(spark, tmp_path):
    turns = [
        (None, "assistant", "last"),
        (2, "tool", "x"),
        (1, None, "b"),
        (1, "user", None),
        (1, "user", "b"),
    ]
    chat_response = {
        "id": "r",
        "choices": [{"message": {"content": "yes"}}],
        "usage": {"total_tokens": 5},
    }
    calls = [
        call_row(10, "webdata", provider="cloud"),
        call_row(20, "plain"),
        call_row(30, "plain", provider="Local"),
    ]
    bodies = {10: json.dumps(chat_response), 20: '{"response": "no"}'}
    responses = [
        {"call_id": call_id, "http_status": 200, "body": body, "seconds": 0.5}
        for call_id, body in bodies.items()
    ]
    folder = write_dataset(
        tmp_path,
        conversations=make_turn_rows(
            *((conv_id, *turn) for conv_id in (3, -2) for turn in turns),
            (2, 1, "user", "hi"),
        ),
        model_calls=calls * 2,
        provider_responses=responses,
    )
    messages = [
        ("user", ""),
        ("user", "b"),
        ("user", "b"),
        ("tool", "x"),
        ("assistant", "last"),
    ]
    prompt = "User: \n\nUser: b\n\nUser: b\n\nAssistant: last\n\nAssistant:"
    result_df = continue_chats(spark, folder)
    assert_rows_equal(
        result_df.drop("model", "prompt_tokens", "completion_tokens", "metadata"),
        [
            (3, 10, "cloud", messages, None, "ok", "yes", 5, 0.5, None),
            (-2, 20, "local", None, prompt, "ok", "no", None, 0.5, None),
            (
                2,
                30,
                "Local",
                [("user", "hi")],
                None,
                "failed",
                None,
                None,
                None,
                "no reply",
            ),
        ],
    )
    assert json.loads(result_df.where("conv_id = 3").first().metadata)["id"] == "r"


def test_replay_is_empty_without_recorded_calls(spark, tmp_path):
    assert continue_chats(
        spark,
        write_dataset(tmp_path, conversations=make_turn_rows((1, 1, "user", "hi"))),
    ).isEmpty()


def test_prompts_match_flattened_chats(spark, folder):
    chats_df = aggregate_chat_turns(Dataset(spark, folder).table("conversations"))
    flattened_df = flatten_chats(spark, folder).selectExpr(
        "conv_id", "prompt", "turns_kept + turns_dropped"
    )
    assert_rows_equal(
        chats_df.selectExpr("conv_id", "prompt", "size(messages)"), flattened_df
    )


def test_sample_conversations_match_results_of_assigned_calls(spark, sample):
    calls = sorted(batch_model_inference(spark, sample).collect())
    records = continue_chats(spark, sample).collect()
    assert_rows_equal(
        [row[:1] for row in records],
        {(turn["conv_id"],) for turn in read_table(sample, "conversations")},
    )
    for record in records:
        call = calls[record.conv_id % len(calls)]
        columns = [
            "call_id",
            "provider",
            "model",
            *["status", "content", "total_tokens", "error"] * call.tries,
        ]
        assert [record[name] for name in columns] == [call[name] for name in columns]


@pytest.mark.parametrize("is_chat", [True, False])
def test_live_provider_receives_full_history_and_only_unanswered_chats(
    spark, tmp_path, is_chat
):
    def echo_transport(url, headers, body, timeout):
        if b"refuse" in body:
            raise ConnectionError("refused")
        return io.BytesIO(json.dumps({"response": body.decode()}).encode())

    provider = Provider(
        "test", "tiny", "http://models.invalid", is_chat, parameters={"max_tokens": 9}
    )
    client = HttpClient(
        requests_per_second=1000, retry_seconds=0, transport=echo_transport
    )
    turns = make_turn_rows(
        (1, 1, "system", "Be brief."),
        (1, 2, "user", "Hi"),
        (2, 1, "user", "refuse"),
        (3, 1, "user", "Ho"),
    )

    def send_chats(conversations: list[dict]) -> dict:
        folder = write_dataset(
            tmp_path / str(len(conversations)), conversations=conversations
        )
        records_df = continue_chats(spark, folder, provider, f"{tmp_path}/out", client)
        return {row.conv_id: row for row in records_df.collect()}

    first_run = send_chats(turns)
    messages = [
        {"role": "system", "content": "Be brief."},
        {"role": "user", "content": "Hi"},
    ]
    request = (
        {"messages": messages}
        if is_chat
        else {"prompt": "System: Be brief.\n\nUser: Hi\n\nAssistant:"}
    )
    assert json.loads(first_run[1].content) == {
        **request,
        "model": "tiny",
        "stream": False,
        "max_tokens": 9,
    }
    assert [first_run[conv_id].status for conv_id in (1, 2, 3)] == [
        "ok",
        "failed",
        "ok",
    ] and first_run[1].call_id is None
    assert send_chats(
        [*turns, *make_turn_rows((3, 2, "assistant", "Yes?"))]
    ).keys() == {2, 3}
