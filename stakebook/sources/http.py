"""Polite HTTP from tasks, with a few tries per request and a cap on the rate; or the replay of recorded replies."""

from __future__ import annotations

import io
import time
import urllib.request
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.dedupe import top_n_per_key
from stakebook.operators.joins import skew_join

# Takes the address, the headers, the body (None for GET) and a timeout in seconds; returns the open response.
Transport = Callable[[str, Mapping[str, str], bytes | None, float], BinaryIO]

# Reads an open response, which may have a `status` and `headers`.
Consumer = Callable[[BinaryIO], object]


def open_url(
    url: str, headers: Mapping[str, str], body: bytes | None, timeout: float
) -> BinaryIO:
    """The default transport. Addresses come from crawled pages, so anything but HTTP, such as ``file:``, is refused."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"not an http or https address: {url}")
    request = urllib.request.Request(
        quote(url, safe="%/:?#[]@!$&'()*+,;="), body, dict(headers)
    )
    return urllib.request.urlopen(request, timeout=timeout)


class RequestResult(NamedTuple):
    """The outcome of a request, with the time and status of its last try."""

    result: object
    error: str | None
    tries: int
    seconds: float
    http_status: int | None


# Requests an address from within a task, given the `route` of its row.
Requester = Callable[[object, str, Consumer], RequestResult]


def _attempt_request(
    number: int, open_response: Callable[[], BinaryIO], consume: Consumer
) -> RequestResult:
    started, status = time.monotonic(), None
    try:
        with open_response() as response:
            status = getattr(response, "status", None)
            result, problem = consume(response), None
    except (OSError, HTTPException, ValueError) as error:
        result, problem, status = (
            None,
            f"{type(error).__name__}: {error}",
            getattr(error, "status", status),
        )
    return RequestResult(result, problem, number, time.monotonic() - started, status)


@dataclass
class HttpClient:
    """The live web. The rate holds for a whole job, however many executors it has.

    A job's requests are split into ``connections`` lanes. Each lane runs in one task, at its share of the rate.
    """

    requests_per_second: float = 10.0
    connections: int = 4
    tries: int = 3
    retry_seconds: float = 1.0
    timeout_seconds: float = 30.0
    user_agent: str = "stakebook"
    transport: Transport = open_url
    _next_start: dict[Hashable, float] = field(
        default_factory=dict, init=False, repr=False
    )

    def route(
        self, requests: DataFrame, key: str = "url"
    ) -> tuple[DataFrame, Requester]:
        """The requests in their lanes, and the function by which tasks make them."""
        laned = requests.withColumn(
            "route", F.pmod(F.hash(key), F.lit(self.connections))
        )
        return laned.repartitionById(self.connections, "route"), self.request

    def request(
        self,
        lane: Hashable,
        url: str,
        consume: Consumer,
        headers: Mapping[str, str] | None = None,
        body: bytes | None = None,
    ) -> RequestResult:
        """Pass the response to ``consume``. A request that fails every time is reported in the reply, not raised."""
        all_headers = {"User-Agent": self.user_agent, **(headers or {})}
        for number in range(1, self.tries + 1):
            time.sleep(
                max(
                    self.retry_seconds * (number - 1),
                    self._next_start.get(lane, 0) - time.monotonic(),
                )
            )
            self._next_start[lane] = (
                time.monotonic() + self.connections / self.requests_per_second
            )
            reply = _attempt_request(
                number,
                lambda: self.transport(url, all_headers, body, self.timeout_seconds),
                consume,
            )
            if not reply.error:
                break
        return reply


class RecordedFailure(OSError):
    def __init__(self, error: str | None, status: int | None):
        super().__init__(error or (f"HTTP status {status}" if status else "no reply"))
        self.status = status


class _RecordedResponse(io.BytesIO):
    def __init__(self, reply: Mapping):
        self.status = reply.get("http_status")
        if (
            reply.get("error") is not None
            or self.status is None
            or 400 <= self.status <= 599
        ):
            raise RecordedFailure(reply.get("error"), self.status)
        super().__init__(reply["body"] or b"")
        self.headers = {"Content-Type": reply["content_type"]}


@dataclass(frozen=True)
class ReplayClient:
    """Replays a table of ``web_responses``, to repeat a crawl offline. Nothing waits, and all tasks work at once.

    The nth try for an address gets its nth reply, or the last if there are fewer.
    """

    responses: DataFrame
    tries: int = HttpClient.tries

    def route(self, requests: DataFrame) -> tuple[DataFrame, Requester]:
        """The requests with the replies that they can get, and the function by which tasks play them."""
        tries = self.tries

        def replay(
            replies: list[dict] | None, url: str, consume: Consumer
        ) -> RequestResult:
            for number in range(1, tries + 1):
                reply = _attempt_request(
                    number,
                    lambda: _RecordedResponse((replies or [{}])[:number][-1]),
                    consume,
                )
                if not reply.error:
                    break
            return reply

        recorded = F.struct("rank", "http_status", "content_type", "body", "error")
        routes = (
            top_n_per_key(self.responses, ["url"], ["response_id"], tries)
            .groupBy(F.col("url").alias("requested"))
            .agg(F.sort_array(F.collect_list(recorded)).alias("route"))
        )
        addressed = requests.withColumn("requested", F.substring_index("url", "#", 1))
        return (
            skew_join(addressed, routes, "requested", "left").drop("requested"),
            replay,
        )


type Web = HttpClient | ReplayClient
