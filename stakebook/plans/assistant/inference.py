"""Batch inference: send prompts to a model provider and store the responses in a provider-independent schema.

Spark builds the request bodies and parses the responses. Python only makes the HTTP calls.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.prompts import build_chat_messages, single_prompt
from stakebook.functions.strict_json import JsonSchema, with_json_object
from stakebook.operators.flat_map import flat_map
from stakebook.operators.joins import skew_join
from stakebook.plans.assistant.answer_formats import read_distinct_calls
from stakebook.plans.assistant.requests import PROMPT_INPUT_COLUMNS, with_prompts
from stakebook.session import new_scratch_path, scratch_table, default_task_count
from stakebook.sources.dataset import Dataset
from stakebook.sources.http import HttpClient, RequestResult
from stakebook.sources.stored_table import StoredTable

# Columns stored for every response, regardless of provider.
COMMON_RECORD_SCHEMA = (
    "status string, content string, prompt_tokens int, completion_tokens int, total_tokens int, processing_time double,"
    " metadata map<string, string>, tries int, error string, run string"
)
RESPONSES_SCHEMA = (
    f"call_id bigint, provider string, model string, {COMMON_RECORD_SCHEMA}"
)
CALLS_PER_COMMIT = 10_000

# Fields parsed from a response body, covering both the chat-completions and Ollama formats.
_PROVIDER_RESPONSE_SCHEMA = JsonSchema(
    "reply",
    {
        "id": str,
        "choices": [{"message": {"content": str}, "finish_reason": str}],
        "usage": {
            "prompt_tokens": float,
            "completion_tokens": float,
            "total_tokens": float,
        },
        "response": str,
        "done_reason": str,
        "prompt_eval_count": float,
        "eval_count": float,
    },
)

_NO_PROMPT_ERROR = "the prompt could not be rendered"


@dataclass(frozen=True)
class Provider:
    """An HTTP model endpoint that accepts either ``messages`` (``is_chat``) or a single ``prompt``.

    The API key is read from the environment variable ``key_variable`` on each executor, so it never appears in a query
    plan or log. ``parameters``, such as temperature, are included in every request.
    """

    name: str
    model: str
    url: str
    is_chat: bool = True
    key_variable: str | None = None
    key_header: tuple[str, str] = ("Authorization", "Bearer ")
    parameters: Mapping[str, str | float | bool] = field(default_factory=dict)

    def headers(self) -> dict[str, str]:
        header_name, prefix = self.key_header
        auth_header = (
            {header_name: prefix + os.environ[self.key_variable]}
            if self.key_variable
            else {}
        )
        return {"Content-Type": "application/json", **auth_header}

    def request_body(self, messages: Column, prompt: Column) -> Column:
        """Build the JSON request body from ``messages`` for a chat provider, or from ``prompt`` otherwise."""
        model_input = (
            messages.alias("messages") if self.is_chat else prompt.alias("prompt")
        )
        settings = {"model": self.model, "stream": False, **self.parameters}
        return F.to_json(
            F.struct(
                model_input,
                *(F.lit(value).alias(name) for name, value in settings.items()),
            )
        )


def openai(
    model: str,
    base_url: str = "https://api.openai.com/v1",
    **parameters: str | float | bool,
) -> Provider:
    """Create a provider for OpenAI or any OpenAI-compatible API."""
    return Provider(
        "openai",
        model,
        f"{base_url}/chat/completions",
        key_variable="OPENAI_API_KEY",
        parameters=parameters,
    )


def azure_openai(
    deployment: str, endpoint: str, api_version: str, **parameters: str | float | bool
) -> Provider:
    url = f"{endpoint.rstrip('/')}/openai/deployments/{deployment}/chat/completions?api-version={api_version}"
    auth_options = {
        "key_variable": "AZURE_OPENAI_API_KEY",
        "key_header": ("api-key", ""),
    }
    return Provider(
        "azure_openai", deployment, url, parameters=parameters, **auth_options
    )


def ollama(model: str, base_url: str, **parameters: str | float | bool) -> Provider:
    return Provider(
        "ollama",
        model,
        f"{base_url}/api/generate",
        is_chat=False,
        parameters=parameters,
    )


def _post_requests(
    requests: DataFrame, provider: Provider, client: HttpClient
) -> DataFrame:
    routed, request = client.route(requests, key="_request_key")

    def post(payload: str | None, route: int) -> Iterator[RequestResult]:
        if payload is None:
            yield RequestResult(None, _NO_PROMPT_ERROR, 0, None, None)
        else:
            yield request(
                route,
                provider.url,
                lambda response: response.read(),
                provider.headers(),
                payload.encode(),
            )

    result_schema = (
        "body binary, error string, tries int, seconds double, http_status int"
    )
    return flat_map(
        routed, post, ["payload", "route"], result_schema, drop=["payload", "route"]
    )


def _parse_responses(raw_responses: DataFrame) -> DataFrame:
    """Parse ``body``, in either wire format, into the common record. Token counts of the wrong type become null."""

    def token_count(*paths: str) -> Column:
        return F.coalesce(*map(_PROVIDER_RESPONSE_SCHEMA.get, paths)).try_cast("int")

    choice = F.get(_PROVIDER_RESPONSE_SCHEMA.get("choices"), 0)
    finish_reason = F.coalesce(
        choice["finish_reason"], _PROVIDER_RESPONSE_SCHEMA.get("done_reason")
    )
    parsed_cols = {
        "content": F.coalesce(
            choice["message"]["content"], _PROVIDER_RESPONSE_SCHEMA.get("response")
        ),
        "prompt_tokens": token_count("usage.prompt_tokens", "prompt_eval_count"),
        "completion_tokens": token_count("usage.completion_tokens", "eval_count"),
        "metadata": F.create_map(
            F.lit("id"),
            _PROVIDER_RESPONSE_SCHEMA.get("id"),
            F.lit("finish_reason"),
            finish_reason,
        ),
        "processing_time": F.col("seconds"),
    }
    derived_cols = {
        "total_tokens": F.coalesce(
            token_count("usage.total_tokens"),
            F.try_add("prompt_tokens", "completion_tokens"),
        ),
        "status": F.expr("if(content IS NULL, 'failed', 'ok')"),
        "error": F.expr(
            "if(content IS NULL, coalesce(error, 'the response holds no answer'), NULL)"
        ),
    }
    decoded = raw_responses.withColumn(
        "body", F.when(F.isnull("error"), F.col("body").cast("string"))
    )
    return (
        with_json_object(decoded, "body", "reply")
        .withColumns(parsed_cols)
        .withColumns(derived_cols)
    )


def _filter_pending_requests(
    requests: DataFrame, key_cols: Sequence[str], responses: StoredTable
) -> DataFrame:
    return requests.join(
        responses.read().where("status = 'ok'"),
        [*key_cols, "provider", "model"],
        "left_anti",
    )


def send_requests(
    requests: DataFrame,
    key_cols: Sequence[str],
    provider: Provider,
    responses: StoredTable,
    client: HttpClient | None = None,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> DataFrame:
    """POST each request's ``payload``, append the results to ``responses``, and return the appended rows.

    Each row has the request's other columns plus the common record. Rows are committed in batches of about
    ``calls_per_commit``, and keys that already have a successful response from this model are skipped. A lost task or
    failed job therefore wastes at most one batch, and a rerun retries only the failures.
    By default each core has one request in flight and is rate limited to ten requests per second.
    """
    parallelism = default_task_count(requests.sparkSession)
    client = client or HttpClient(
        requests_per_second=10 * parallelism,
        connections=parallelism,
        timeout_seconds=300,
    )
    model_requests = requests.withColumns(
        {"provider": F.lit(provider.name), "model": F.lit(provider.model)}
    )
    pending = _filter_pending_requests(model_requests, key_cols, responses).withColumn(
        "_request_key", F.xxhash64(*key_cols)
    )
    num_batches = max(math.ceil(pending.count() / calls_per_commit), 1)
    pending = scratch_table(
        pending.withColumn("chunk", F.pmod("_request_key", F.lit(num_batches))), "chunk"
    )
    run_id = uuid.uuid4().hex
    for batch_id in range(num_batches):
        raw_responses = _post_requests(
            pending.where(F.col("chunk") == batch_id), provider, client
        )
        responses.append(
            _parse_responses(raw_responses).withColumn("run", F.lit(run_id))
        )
    return responses.read().where(F.col("run") == run_id).drop("run")


def replay_requests(
    requests: DataFrame,
    key_cols: Sequence[str],
    is_sendable: Column,
    recorded: DataFrame,
    responses: StoredTable,
) -> DataFrame:
    """Like ``send_requests``, but replay the ``provider_responses`` recorded for each request's ``call_id``."""
    error = (
        F.when(~is_sendable, _NO_PROMPT_ERROR)
        .when(F.isnull("http_status"), "no reply")
        .when(
            F.col("http_status") >= 400, F.concat(F.lit("HTTP status "), "http_status")
        )
    )
    result_cols = {
        "error": error,
        "tries": is_sendable.cast("int"),
        "seconds": F.when(is_sendable, F.col("seconds")),
    }
    raw_responses = skew_join(
        _filter_pending_requests(requests, key_cols, responses),
        recorded.dropDuplicates(["call_id"]),
        "call_id",
        "left",
    )
    records = _parse_responses(raw_responses.withColumns(result_cols))
    return responses.append(records.withColumn("run", F.lit(uuid.uuid4().hex))).drop(
        "run"
    )


def run_inference(
    requests: DataFrame,
    provider: Provider,
    responses: StoredTable,
    client: HttpClient | None = None,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> DataFrame:
    """Send rows of ``call_id``, ``system_prompt`` and ``prompt``, storing results in a ``RESPONSES_SCHEMA`` table."""
    prompt_cols = F.col("system_prompt"), F.col("prompt")
    payload = F.when(
        F.isnotnull("prompt"),
        provider.request_body(
            build_chat_messages(*prompt_cols), single_prompt(*prompt_cols)
        ),
    )
    requests = requests.select("call_id", payload.alias("payload"))
    return send_requests(
        requests, ["call_id"], provider, responses, client, calls_per_commit
    )


def batch_model_inference(
    spark: SparkSession,
    folder: str,
    provider: Provider | None = None,
    output: str | None = None,
    client: HttpClient | None = None,
) -> DataFrame:
    """Render the prompt for every logged call, send it to ``provider``, and store the responses in table ``output``.

    Without a provider, responses are replayed from the folder's ``provider_responses`` table.
    """
    requests = with_prompts(
        read_distinct_calls(
            spark, folder, [*PROMPT_INPUT_COLUMNS, "system_prompt", "provider", "model"]
        )
    )
    responses = StoredTable(
        spark, output or new_scratch_path(spark, "responses"), RESPONSES_SCHEMA
    )
    if provider is None:
        recorded = Dataset(spark, folder).table("provider_responses")
        return replay_requests(
            requests, ["call_id"], F.isnotnull("prompt"), recorded, responses
        )
    return run_inference(requests, provider, responses, client)
