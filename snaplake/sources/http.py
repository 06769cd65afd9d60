"""Fetching URLs from the executors, under one request budget."""

import gzip
import json
import logging
import sys
import time
import urllib.error
import urllib.request
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from typing import NamedTuple
from urllib.parse import SplitResult, urljoin, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snaplake.sources.files import scratch_folder

log = logging.getLogger(__name__)

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds, gives an Answer's fields, and raises OSError on no answer.
Transport = Callable[[str, float], tuple]

LOG_FIELDS = (
    "attempt bigint, status int, body string, elapsed_ms int, "
    "requested_at timestamp_ntz, logged_at timestamp_ntz"
)
_ROWS_PER_BATCH = 100
_POLL_INTERVAL_S = 0.25
_RETRYABLE_STATUSES = {None, 200, 408, 425, 429}
_REDIRECT_STATUSES = {301, 302, 303, 307, 308}
_MAX_REDIRECTS = 10
_MAX_OPEN_CONNECTIONS = 32
_CONNECTION_CLASSES = {"http": HTTPConnection, "https": HTTPSConnection}


class FetchResponse(NamedTuple):
    """What a request brought, and how long the server wants to be left alone after it."""

    status: int | None
    body: str | None
    retry_after_s: float = 0.0


@dataclass(frozen=True)
class FetchPolicy:
    """How hard the API may be asked. ``requests_per_second`` is shared by all ``workers``.

    A worker that is told to come back later sends nothing until then, or for ``max_pause_s``,
    and the others send nothing to that host.
    """

    requests_per_second: float = 2.0
    workers: int = 4
    timeout_s: float = 30.0
    attempts: int = 3
    backoff_s: float = 1.0
    max_pause_s: float = 300.0

    def __post_init__(self) -> None:
        if (
            min(self.requests_per_second, self.workers, self.timeout_s, self.attempts)
            <= 0
        ):
            raise ValueError(
                f"Rate, workers, timeout and attempts must be positive: {self}"
            )


def http_get(
    url: str, timeout_s: float, headers: Mapping[str, str] | None = None
) -> FetchResponse:
    """A request on a connection of its own. Hosts come from a table, so only HTTP is allowed."""
    if not url.lower().startswith(("http://", "https://")):
        raise OSError(f"Not an HTTP address: {url}")
    try:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        for name, value in (headers or {}).items():
            request.add_unredirected_header(name, value)
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return FetchResponse(
                response.status, response.read().decode("utf-8-sig", "replace")
            )
    except urllib.error.HTTPError as refusal:
        pause = _parse_retry_after(refusal.headers.get("Retry-After", ""))
        return FetchResponse(
            refusal.code, refusal.read().decode("utf-8-sig", "replace"), pause
        )
    except (HTTPException, ValueError) as error:
        raise OSError(f"No usable answer from {url}") from error


class HttpSession:
    """The default transport, which keeps its connections open and asks for compressed answers.

    ``headers`` go with every request, but do not follow a redirect to another host. Each task
    works on a copy of the session, and so has connections of its own.
    """

    def __init__(self, headers: Mapping[str, str] | None = None):
        self._headers = {name.title(): value for name, value in (headers or {}).items()}
        self._idle: dict[tuple[str, str], HTTPConnection] = {}

    def __reduce__(self):
        return HttpSession, (self._headers,)

    def __call__(self, url: str, timeout_s: float) -> FetchResponse:
        try:
            asked = address = urlsplit(url)
            for _ in range(_MAX_REDIRECTS):
                headers = self._headers if address[:2] == asked[:2] else {}
                if address.scheme not in _CONNECTION_CLASSES or _needs_proxy(address):
                    return http_get(address.geturl(), timeout_s, headers)
                response, body = self._exchange(address, timeout_s, headers)
                if (
                    response.status not in _REDIRECT_STATUSES
                    or "Location" not in response.headers
                ):
                    break
                address = urlsplit(
                    urljoin(address.geturl(), response.headers["Location"])
                )
            if response.headers.get("Content-Encoding", "").lower() == "gzip":
                body = gzip.decompress(body)
        except (HTTPException, ValueError, EOFError, zlib.error) as error:
            raise OSError(f"No usable answer from {url}") from error
        pause = _parse_retry_after(response.headers.get("Retry-After", ""))
        return FetchResponse(
            response.status, body.decode("utf-8-sig", "replace"), pause
        )

    def _exchange(
        self, address: SplitResult, timeout_s: float, headers: Mapping[str, str]
    ) -> tuple[HTTPResponse, bytes]:
        reused = self._idle.pop(address[:2], None)
        connection = reused or _CONNECTION_CLASSES[address.scheme](
            address.netloc, timeout=timeout_s
        )
        target = SplitResult("", "", address.path or "/", address.query, "").geturl()
        wanted = {
            "Accept": "application/json",
            "Accept-Encoding": "gzip",
            "User-Agent": "snaplake",
        }
        try:
            connection.request("GET", target, headers=wanted | headers)
            response = connection.getresponse()
            body = response.read()
        except Exception as error:
            connection.close()
            # A server may close an idle connection at any time, which is no failed attempt.
            if reused and isinstance(error, ConnectionError):
                return self._exchange(address, timeout_s, headers)
            raise
        self._idle[address[:2]] = connection
        if len(self._idle) > _MAX_OPEN_CONNECTIONS:
            self._idle.pop(next(iter(self._idle))).close()
        return response, body


class HostBackoffRegistry:
    """A shared folder through which workers tell each other which hosts want to be left alone.

    A notice is an empty file named for its host and its end, so one listing reads them all, and a
    worker has one notice up at a time. A worker that cannot reach the folder with Arrow's file
    systems says so once, and goes by the answers that it gets itself.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._opened = None
        self._own_notice = None
        self._ends: dict[str, float] = {}
        self._next_look, self._has_warned = 0.0, False

    def post(self, url: str, seconds: float) -> None:
        name = f"{_host_key(url)}-{time.time() + seconds:.3f}-{uuid.uuid4().hex}"

        def put_up(file_system: FileSystem, path: str) -> None:
            file_system.open_output_stream(f"{path}/{name}").close()
            earlier, self._own_notice = self._own_notice, f"{path}/{name}"
            if earlier:
                file_system.delete_file(earlier)

        self._if_reachable(put_up)

    def seconds_left(self, url: str) -> float:
        """How long the URL's host still wants to rest, as of a moment ago."""

        def look(file_system: FileSystem, path: str) -> None:
            notices = file_system.get_file_info(FileSelector(path))
            names = [notice.base_name.split("-") for notice in notices]
            self._ends = dict(sorted((host, float(end)) for host, end, _ in names))

        if time.monotonic() >= self._next_look:
            self._if_reachable(look)
            self._next_look = time.monotonic() + _POLL_INTERVAL_S
        return max(0.0, self._ends.get(_host_key(url), 0.0) - time.time())

    def _if_reachable(self, action: Callable[[FileSystem, str], None]) -> None:
        try:
            self._opened = self._opened or FileSystem.from_uri(self._folder)
            action(*self._opened)
        except (OSError, ValueError) as error:
            if not self._has_warned:
                log.warning(
                    "Pauses cannot be shared through %s: %s", self._folder, error
                )
            self._has_warned = True


class RateLimitedClient:
    """One worker's share of the budget: it starts a request every ``workers / rate`` seconds."""

    def __init__(
        self,
        transport: Transport,
        policy: FetchPolicy,
        worker: int = 0,
        board: HostBackoffRegistry | None = None,
    ):
        self._transport = transport
        self._policy = policy
        self._board = board
        # Workers start one after the other, also when a pause ends.
        self._delay = worker / policy.requests_per_second
        self._next_start = time.monotonic() + self._delay

    def attempts(self, url: str, expected: type) -> Iterator[dict]:
        """Ask until the body is the ``expected`` dict, or list of dicts, logging every attempt."""
        for attempt in range(1, self._policy.attempts + 1):
            answer = self._request(url)
            yield {"attempt": attempt, **answer}
            status = answer["status"]
            if status == 200 and _is_expected_json(answer["body"], expected):
                return
            if status not in _RETRYABLE_STATUSES and status < 500:
                return
            self._pause(self._policy.backoff_s * 2 ** (attempt - 1))

    def _pause(self, seconds: float) -> None:
        self._next_start = max(self._next_start, time.monotonic() + seconds)

    def _request(self, url: str) -> dict:
        time.sleep(max(0.0, self._next_start - time.monotonic()))
        while self._board and (seconds := self._board.seconds_left(url)):
            time.sleep(seconds + self._delay)
        requested_at = _utc_now()
        started = time.monotonic()
        self._next_start = (
            started + self._policy.workers / self._policy.requests_per_second
        )
        try:
            status, body, pause = FetchResponse(
                *self._transport(url, self._policy.timeout_s)
            )
        except OSError:
            status, body, pause = FetchResponse(None, None)
        pause = min(pause, self._policy.max_pause_s)
        self._pause(pause)
        if pause and self._board:
            self._board.post(url, pause)
        return {
            "status": status,
            "body": body,
            "elapsed_ms": int(1000 * (time.monotonic() - started)),
            "requested_at": requested_at,
            "logged_at": _utc_now(),
        }


def fetch(
    requests: DataFrame,
    expected: type,
    policy: FetchPolicy,
    transport: Transport | None = None,
) -> DataFrame:
    """One log row per attempt at each ``url``, beside the request's other columns.

    Requests are dealt out by all their columns, so a large feed is shared by all workers, and each
    worker takes its share host by host. Evaluating the result sends the requests: write it once
    and work from the copy.
    """
    transport = transport or HttpSession()
    schema = StructType([*requests.drop("url").schema, *StructType.fromDDL(LOG_FIELDS)])
    arrow_schema = to_arrow_schema(schema)
    pauses = scratch_folder(requests.sparkSession, "pauses")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = TaskContext.get().partitionId() % policy.workers
        client = RateLimitedClient(
            transport, policy, worker, HostBackoffRegistry(pauses)
        )
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                rows = [
                    request | attempt
                    for request in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                    for attempt in client.attempts(request["url"], expected)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    shares = requests.repartition(policy.workers, *requests.columns)
    return shares.sortWithinPartitions("url").mapInArrow(send, schema)


def _host_key(url: str) -> str:
    """A file name for the URL's host and port, which gives away no credentials in it."""
    host = url.partition("://")[2].partition("/")[0].rpartition("@")[2]
    return f"{zlib.crc32(host.lower().encode()):08x}"


def _needs_proxy(address: SplitResult) -> bool:
    is_configured = address.scheme in urllib.request.getproxies()
    return is_configured and not urllib.request.proxy_bypass(address.netloc)


def _parse_retry_after(retry_after: str) -> float:
    """The header is a number of seconds or a date. Anything else asks for no wait."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        until = parsedate_to_datetime(retry_after)
    except (ValueError, OverflowError):
        return 0.0
    return max(
        0.0,
        until.replace(tzinfo=until.tzinfo or timezone.utc).timestamp() - time.time(),
    )


def _is_expected_json(body: str | None, expected: type) -> bool:
    try:
        value = json.loads(body or "")
    except (ValueError, RecursionError):
        return False
    objects = value if isinstance(value, list) else [value]
    return isinstance(value, expected) and all(
        isinstance(item, dict) for item in objects
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
