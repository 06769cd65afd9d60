import gzip
import io
import json
import os
import time
import urllib.error
import urllib.request
from dataclasses import replace
from http.client import HTTPConnection

import pytest
from pyspark.sql import functions as F

from snaplake.functions.dates import epoch_micros
from snaplake.plans.extract import Extractor
from snaplake.sources.http import (
    RateLimitedClient,
    FetchPolicy,
    HttpSession,
    HostBackoffRegistry,
    fetch,
    http_get,
)
from tests.builders import DAY_2, to_multiset, read_landed_lines, table

FAST_POLICY = FetchPolicy(requests_per_second=1000, workers=2, backoff_s=0)


def make_stub_transport(*responses):
    remaining = list(responses)

    def transport(url, timeout_s):
        response = remaining.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return transport


@pytest.mark.parametrize(
    "answers, statuses",
    [
        ([(200, "[]")], [200]),
        ([TimeoutError(), (429, ""), (200, "[{}]")], [None, 429, 200]),
        ([(200, "<html>"), (200, "{}"), (200, "[1]"), (200, "[]")], [200, 200, 200]),
        ([(503, ""), (404, ""), (200, "[]")], [503, 404]),
    ],
)
def test_retries_transient_failures_up_to_max_attempts(answers, statuses):
    attempts = list(
        RateLimitedClient(make_stub_transport(*answers), FAST_POLICY).attempts(
            "https://a.example", list
        )
    )
    assert [(row["attempt"], row["status"]) for row in attempts] == list(
        enumerate(statuses, 1)
    )


def test_default_transport_passes_timeout_and_returns_error_responses(monkeypatch):
    def raise_http_error(request, timeout):
        body = io.BytesIO(f"{timeout} é".encode())
        raise urllib.error.HTTPError(request.full_url, 429, "", {}, body)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://a.example", 2.5) == (429, "2.5 é", 0)
    with pytest.raises(OSError, match="Not an HTTP address"):
        http_get("file:///etc/hostname", 1)


@pytest.mark.parametrize(
    "header, seconds",
    [
        (" 120", 120),
        ("Thu, 01 Jan 1970 00:17:10 GMT", 30),
        ("Thu Jan  1 00:17:10 1970", 30),
        ("Thu, 01 Jan 1970 00:00:00 GMT", 0),
        ("-5", 0),
        ("soon", 0),
    ],
)
def test_retry_after_is_parsed_as_seconds_or_http_date(monkeypatch, header, seconds):
    def raise_http_error(request, timeout):
        headers = {"Retry-After": header}
        raise urllib.error.HTTPError(request.full_url, 503, "", headers, io.BytesIO())

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    monkeypatch.setattr(time, "time", lambda: 1000.0)
    assert http_get("https://a.example", 1).retry_after_s == seconds


class FakeNetwork:
    """Fake socket shared by all connections that records requests and returns canned responses."""

    def __init__(self):
        self.answers = []
        self.hosts = []
        self.requests = []

    def will_answer(
        self, status: int, body: bytes = b"", header: str = "Server: none"
    ) -> None:
        head = f"HTTP/1.1 {status} X\r\n{header}\r\nContent-Length: {len(body)}\r\n\r\n"
        self.answers.append(head.encode() + body)

    def sendall(self, request: bytes) -> None:
        self.requests.append(request.decode())

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self.answers.pop(0))

    def close(self) -> None:
        pass


@pytest.fixture
def wire(monkeypatch) -> FakeNetwork:
    fake_network = FakeNetwork()

    def connect(connection: HTTPConnection) -> None:
        fake_network.hosts.append(connection.host)
        connection.sock = fake_network

    monkeypatch.setattr(HTTPConnection, "connect", connect)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    return fake_network


def test_session_reuses_connection_and_reconnects_when_closed(wire):
    wire.will_answer(200, gzip.compress("[é]".encode()), "Content-Encoding: gzip")
    wire.will_answer(429, header="Retry-After: 3")
    wire.answers.append(b"")
    wire.will_answer(200, b"[]")
    session = HttpSession()
    responses = [session(f"http://a.example/v1?page={page}", 1) for page in (1, 2, 3)]
    assert responses == [(200, "[é]", 0), (429, "", 3), (200, "[]", 0)]
    assert wire.hosts == ["a.example"] * 2
    assert [request.split()[1] for request in wire.requests] == [
        f"/v1?page={n}" for n in "1233"
    ]


def test_headers_are_forwarded_only_on_same_host_redirects(wire):
    wire.will_answer(301, header="Location: /moved")
    wire.will_answer(302, header="Location: http://b.example/")
    wire.will_answer(200, b"[]")
    # Dummy token, not a real credential.
    assert (
        HttpSession({"authorization": "Bearer made-up"})("http://a.example", 1).body
        == "[]"
    )
    assert ["Bearer made-up" in request for request in wire.requests] == [
        True,
        True,
        False,
    ]
    assert wire.hosts == ["a.example", "b.example"]


@pytest.mark.parametrize(
    "header", ["Location: file:///etc/hostname", "Content-Encoding: gzip"]
)
def test_invalid_redirect_or_corrupt_body_raises_os_error(wire, header):
    wire.will_answer(302, gzip.compress(b"[]")[:-9], header)
    with pytest.raises(OSError):
        HttpSession()("http://a.example", 1)


def test_client_honours_retry_after_up_to_max_pause(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    transport = make_stub_transport((429, "", 7), (429, "", 9000), (200, "[]"))
    client = RateLimitedClient(
        transport, replace(FAST_POLICY, attempts=2, max_pause_s=60)
    )
    for url in ("https://a.example/1", "https://a.example/2"):
        list(client.attempts(url, list))
    assert sleep_durations == pytest.approx([0, 7, 60], abs=0.5)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_registry_returns_longest_backoff_per_host_and_stores_one_entry_per_worker(
    root, scheme
):
    first_writer, second_writer, reader = (
        HostBackoffRegistry(scheme + root) for _ in range(3)
    )
    first_writer.post("https://b.example/1", 0.001)
    first_writer.post("https://a.example/1", 90)
    second_writer.post("https://A.example/2", 30)
    assert reader.seconds_left("https://a.example/3") == pytest.approx(90, abs=5)
    assert reader.seconds_left("https://b.example/1") == 0
    assert len(os.listdir(root)) == 2


def test_unreachable_backoff_registry_does_not_block_requests(caplog):
    transport = make_stub_transport((429, "", 0.01), (200, "[]"))
    client = RateLimitedClient(
        transport, FAST_POLICY, board=HostBackoffRegistry("unknown://folder")
    )
    assert [row["status"] for row in client.attempts("https://a.example", list)] == [
        429,
        200,
    ]
    assert caplog.text.count("Pauses cannot be shared") == 1


def test_one_throttled_response_pauses_all_workers(spark):
    def fake_api(url, timeout_s):
        return (429, "", 2.5) if url.endswith("/040") else (200, "[]")

    requests = spark.range(120).withColumn(
        "url", F.format_string("http://a.example/%03d", "id")
    )
    policy = FetchPolicy(requests_per_second=30, workers=3, attempts=1, backoff_s=0)
    log = fetch(requests, list, policy, fake_api).collect()
    [throttled_row] = [row for row in log if row.status == 429]
    offsets_s = [
        (row.requested_at - throttled_row.logged_at).total_seconds() for row in log
    ]
    assert len(log) == 120 and not [
        seconds for seconds in offsets_s if 0.8 < seconds < 2.2
    ]


def test_workers_respect_global_rate_limit(spark):
    policy = FetchPolicy(requests_per_second=40, workers=4)
    requests = spark.range(60).withColumn("url", F.col("id").cast("string"))
    log = fetch(requests, list, policy, lambda url, timeout_s: (200, "[]"))
    request_times = log.select(
        F.spark_partition_id(), epoch_micros(F.col("requested_at"))
    ).collect()
    assert (
        len(request_times) == 60 and len({worker for worker, _ in request_times}) == 4
    )
    for (worker, sent_at), (next_worker, next_sent_at) in zip(
        request_times, request_times[1:]
    ):
        assert worker != next_worker or next_sent_at - sent_at >= 99_000


def test_feeds_are_fetched_into_bronze(spark, root):
    timed_out_urls = set()

    def fake_api(url, timeout_s):
        if url.startswith("https://down.example"):
            return 500, ""
        if url.endswith("/v1/breweries/meta"):
            return 200, '{"total": "51"}'
        if url not in timed_out_urls:
            timed_out_urls.add(url)
            raise TimeoutError
        return 200, json.dumps([{"id": url}])

    base_urls = ["https://a.example", None, "https://down.example"]
    feeds = table(
        spark,
        "feeds",
        [{"feed_id": n, "base_url": url} for n, url in enumerate(base_urls)],
    )
    extractor = Extractor(feeds, f"{root}/logs", policy=FAST_POLICY, transport=fake_api)
    outcomes = extractor.to_bronze(f"{root}/bronze", DAY_2)
    assert to_multiset(outcomes, "outcome", "pages_landed") == {
        ("published", 2): 2,
        ("no_total", 0): 1,
    }
    assert [
        json.loads(line)[0]["id"] for line in read_landed_lines(f"{root}/bronze")
    ] == [
        f"https://{host}.example/v1/breweries?page={page}&per_page=50"
        for host in ("a", "api.directory")
        for page in (1, 2)
    ]


def test_refetch_requests_only_missing_pages(spark, root):
    def fake_api_with_outage(url, timeout_s):
        if url.endswith("/meta"):
            return 200, '{"total": 150}'
        return (503, "") if "?page=2&" in url else (200, "[{}]")

    feeds = table(spark, "feeds", [{"feed_id": 1}])
    Extractor(feeds, root, policy=FAST_POLICY, transport=fake_api_with_outage).pull(
        DAY_2
    )
    extractor = Extractor(
        feeds, root, policy=FAST_POLICY, transport=lambda *_: (200, "[{}]")
    )
    for _ in range(2):
        extractor.refetch(DAY_2)
    _, responses = extractor.logs(DAY_2)
    assert to_multiset(responses.filter("status = 200"), "page", "attempt") == {
        (1, 1): 1,
        (2, 4): 1,
        (3, 1): 1,
    }
