"""Tests for link discovery, page monitoring and downloads."""

import io
import json
import time
from collections import defaultdict
from itertools import pairwise

import pytest

from stakebook.plans.crawl.discovery import (
    discover_file_links,
    discover_zip_links,
    page_anchor_links,
)
from stakebook.plans.crawl.downloads import (
    FAILED_PAGES_REPORT,
    crawl,
    download_archives,
    fetch_pages,
    plan_downloads,
    read_listings,
)
from stakebook.plans.crawl.monitoring import (
    click_strategy_matches,
    link_changes_between_crawls,
    page_snapshots,
    read_snapshot,
)
from stakebook.sources.http import HttpClient
from stakebook.sources.manifests import read_totals
from tests.support import plain_pages as plain
from tests.support.building import archive_row, page_row, read_table, write_dataset
from tests.support.comparing import assert_rows_equal
from tests.support.plain_archives import strip


def get_page_name(page: dict) -> str:
    return f"page_{page['page_id']}" if page["name"] is None else page["name"]


def test_file_links(spark, folder, tmp_path):
    expected = []
    for page in read_table(folder, "index_pages"):
        status, error = (
            ("failed", page["fetch_error"])
            if page["html"] is None
            else ("success", None)
        )
        urls = plain.file_urls(page)
        expected.append(
            (
                page["page_id"],
                get_page_name(page),
                page["url"],
                status,
                page["file_type"] or ".zip",
                len(urls),
                urls,
                error,
            )
        )
    assert_rows_equal(discover_file_links(spark, folder, str(tmp_path)), expected)
    totals = read_totals(spark, str(tmp_path))
    assert (totals["total_pages"], totals["total_files"]) == (
        len(expected),
        sum(row[5] for row in expected),
    )


def test_zip_links(spark, folder, tmp_path):
    pages = [
        (page, plain.extract_zip_urls(page))
        for page in read_table(folder, "index_pages")
    ]
    expected = [
        (page["page_id"], url, page["url"], plain.path_name(url), position, len(urls))
        for page, urls in pages
        for position, url in enumerate(urls, 1)
    ]
    assert_rows_equal(discover_zip_links(spark, folder, str(tmp_path)), expected)
    assert read_totals(spark, str(tmp_path))["pages_without_archives"] == sum(
        not urls for _, urls in pages
    )


def test_anchor_links(spark, folder):
    expected = [
        (
            page["page_id"],
            position,
            href,
            strip(text),
            url,
            url and plain.path_name(url),
            url and url.rpartition("/")[2],
        )
        for page in read_table(folder, "pages")
        for position, (href, text, url) in enumerate(plain.anchors(page), 1)
    ]
    assert_rows_equal(page_anchor_links(spark, folder), expected)


def test_anchor_extraction_follows_html_parsing_rules(spark, tmp_path):
    # Synthetic, deliberately malformed HTML.
    html = (
        '<textarea><a href="no"></textarea><![odd]><a href=1 href=2><img><!-- c -->a < b<br>c</a>'
        '<a href="2?x&copy=1&lt;"><b><i>deep</b>after<a href/>unclosed</p> still<a href="cut'
    )
    links_df = page_anchor_links(
        spark, write_dataset(tmp_path, pages=[page_row(1, html)])
    )
    assert_rows_equal(
        links_df.select("href", "anchor_text"),
        [("1", "a < b"), ("2?x&copy=1<", "after"), ("", "unclosed still")],
    )


def test_catalogue_file_selects_pages_and_settings(spark, tmp_path):
    pages = [
        page_row(1, '<a href="old.pdf">'),
        page_row(2, '<a href="new.pdf"><a href="new.zip">'),
    ]
    entries = [
        {"url": pages[0]["url"], "file_type": "pdf", "wait_time": 5},
        {"name": "Other", "url": "https://other.example/"},
    ]
    (tmp_path / "pages.json").write_text(json.dumps({"pages": entries}, indent=2))
    links_df = discover_file_links(
        spark,
        write_dataset(tmp_path, index_pages=pages),
        catalogue=f"{tmp_path}/pages.json",
    )
    assert_rows_equal(
        links_df.select("name", "file_urls", "error"),
        [
            ("page_1", ["https://files.example/a/new.pdf"], None),
            ("Other", [], "never fetched"),
        ],
    )


def test_link_changes(spark, folder):
    expected, previous_by_url = [], {}
    for page in sorted(
        read_table(folder, "index_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        if page["html"] is not None:
            (previous_id, previous_urls), current_urls = previous_by_url.get(
                page["url"], (None, set())
            ), set(plain.file_urls(page))
            previous_by_url[page["url"]] = page["page_id"], current_urls
            for url in previous_urls ^ current_urls:
                change = "added" if url in current_urls else "removed"
                expected.append(
                    (
                        page["page_id"],
                        url,
                        page["url"],
                        page["fetched_at"],
                        previous_id,
                        change,
                    )
                )
    assert_rows_equal(link_changes_between_crawls(spark, folder), expected)


def test_click_strategies(spark, tmp_path):
    html = (
        '<head><title>More</title></head><body class="tab">more<script>more</script>'
        '<div id="x" class="tab\topen"><b>MORE é</b>less, <i>a</i>more</div>'
        '<p id="x" class="tabs Tab">Show more<p class=tab>'
    )
    cases = [
        (("css", "div", True), ("css", None, None, False)),
        (("text", "more É", True), ("text", 0, 0, False)),
        (("TEXT", "mORe", None), ("text", 2, 1, True)),
        (("class", "tab", True), ("class", 2, 2, False)),
        (("class", "tab\topen", True), ("class", 0, 0, False)),
        (("id", "x", True), ("id", 1, 1, False)),
        (("id", "X", True), ("id", 0, 0, False)),
        (("text", "", True), ("text", 0, 0, False)),
        ((None, "more", True), ("", 0, 0, False)),
    ]
    strategies = [
        dict(zip(["type", "value", "click_all"], strategy)) for strategy, _ in cases
    ]
    pages = [
        page_row(1, html, click_strategies=strategies),
        page_row(2, None, click_strategies=strategies),
        page_row(3, html),
    ]
    matches_df = click_strategy_matches(
        spark,
        write_dataset(
            tmp_path, index_pages=[*pages, page_row(4, "", click_strategies=[None])]
        ),
    )
    expected = [(1, position, *result) for position, (_, result) in enumerate(cases, 1)]
    assert_rows_equal(matches_df, [*expected, (4, 1, "", 0, 0, False)])


def test_older_fetch_does_not_overwrite_snapshot(spark, tmp_path):
    snapshots_path = f"{tmp_path}/snapshots"
    html = " <p>é\r\n"
    for name, page in [
        ("new", page_row(2, html, save_path="../a.html")),
        ("old", page_row(1, "old", save_path="../a.html")),
    ]:
        page_snapshots(
            spark, write_dataset(tmp_path / name, index_pages=[page]), snapshots_path
        )
    assert read_snapshot(spark, snapshots_path, "../a.html") == html
    assert read_snapshot(spark, snapshots_path, "a.html") is None


def test_download_plan(spark, folder, tmp_path):
    pages = read_table(folder, "index_pages")
    listings = defaultdict(list)
    for page in pages:
        for url in plain.file_urls(page):
            listings[url.rpartition("/")[2]].append((url, get_page_name(page)))
        for url in plain.extract_zip_urls(page):
            listings[plain.path_name(url)].append((url, "unknown"))
    downloaded = {archive["filename"] for archive in read_table(folder, "archives")}
    expected = [
        (
            filename,
            *min(entries),
            len(entries),
            "skip" if filename in downloaded else "fetch",
        )
        for filename, entries in listings.items()
        if "form13f" in filename.lower()
    ]
    assert_rows_equal(plan_downloads(spark, folder, output=str(tmp_path)), expected)
    assert FAILED_PAGES_REPORT.read(spark, f"{tmp_path}/failed_pages").count() == sum(
        page["html"] is None for page in pages
    )


def test_reads_single_document_manifests_in_both_formats(spark, tmp_path):
    documents = {
        "results.json": {
            "results": [
                {"status": status, "file_urls": [f"http://h/{status}.zip?v=1"]}
                for status in ("success", "failed")
            ]
        },
        "flat.json": {
            "zip_count": 1,
            "zip_files": [{"url": "http://h/b.zip", "filename": "b.zip"}],
        },
    }
    for name, document in documents.items():
        (tmp_path / name).write_text(json.dumps(document, indent=2))
    listings_df = read_listings(spark, [f"{tmp_path}/{name}" for name in documents])
    assert_rows_equal(
        listings_df.drop("url"), [("success.zip?v=1", "unknown"), ("b.zip", "unknown")]
    )


def test_downloads_retry_and_leave_no_partial_files(spark, tmp_path):
    class TruncatedResponse(io.BytesIO):
        length = 7

    failed_once = set()

    def transport(url, headers, body, timeout):
        if "flaky" in url and url not in failed_once:
            failed_once.add(url)
            raise TimeoutError
        return (
            TruncatedResponse(b"half")
            if "cut" in url
            else io.BytesIO(headers["User-Agent"].encode())
        )

    html = "".join(
        f'<a href="{name}.zip">' for name in ("held", "fine", "fine", "flaky", "cut")
    )
    folder = write_dataset(
        tmp_path,
        index_pages=[page_row(1, html)],
        archives=[archive_row("held.zip", b"")],
    )
    client = HttpClient(
        requests_per_second=1000,
        retry_seconds=0,
        user_agent="tests",
        transport=transport,
    )

    def download() -> list:
        report_df = download_archives(spark, folder, f"{tmp_path}/out", client)
        return report_df.select("filename", "status", "tries").collect()

    unchanged = [("held.zip", "skipped", 0), ("cut.zip", "failed", 3)]
    assert_rows_equal(
        download(),
        [*unchanged, ("fine.zip", "downloaded", 1), ("flaky.zip", "downloaded", 2)],
    )
    assert_rows_equal(
        download(),
        [*unchanged, ("fine.zip", "skipped", 0), ("flaky.zip", "skipped", 0)],
    )
    saved_files = {
        path.name: path.read_text() for path in (tmp_path / "out/files").iterdir()
    }
    assert saved_files == {"fine.zip": "tests", "flaky.zip": "tests"}


def test_crawling_twice_appends_pages_but_downloads_once(spark, tmp_path):
    def transport(url, headers, body, timeout):
        if "down.example" in url:
            raise TimeoutError("no answer")
        return io.BytesIO(b'<a href="a%20b.zip">\xff')

    catalogue = tmp_path / "pages.json"
    folder = f"{tmp_path}/data"
    catalogue.write_text(
        json.dumps(
            {"pages": [{"url": f"http://{host}.example/"} for host in ("up", "down")]}
        )
    )
    for status in ("downloaded", "skipped"):
        report_df = crawl(
            spark,
            str(catalogue),
            folder,
            HttpClient(retry_seconds=0, transport=transport),
        )
        assert_rows_equal(
            report_df.select("filename", "status"), [("a%20b.zip", status)]
        )
    success = (["http://up.example/a%20b.zip"], None)
    failure = ([], "TimeoutError: no answer")
    links_df = discover_file_links(spark, folder).select(
        "page_id", "file_urls", "error"
    )
    assert_rows_equal(
        links_df, [(1, *success), (2, *failure), (3, *success), (4, *failure)]
    )


def make_recorded_responses(**responses: list[dict]) -> list[dict]:
    """Build synthetic HTTP response rows in descending response_id order."""
    rows = [
        {"url": f"http://h/{name}.zip", "http_status": 200, **response}
        for name in responses
        for response in responses[name]
    ]
    return [
        {"response_id": response_id, **row} for response_id, row in enumerate(rows)
    ][::-1]


def test_replayed_fetches_make_up_to_three_attempts_and_decode_body(spark, tmp_path):
    responses = make_recorded_responses(
        latin=[
            {"http_status": 503},
            {"body": b"\x80\xe9", "content_type": 'text/html;Charset="Windows-1252"'},
        ],
        unknown=[
            {
                "body": b"\xef\xbb\xbf\xff\r\n",
                "content_type": "text/html; charset=base64",
            }
        ],
        empty=[{"http_status": 304}],
        late=[
            {"http_status": None},
            {"http_status": 404},
            {"http_status": 500},
            {"body": b"too late"},
        ],
        cut=[{"body": b"half", "error": "reset"}],
    )
    names = ["latin", "latin", "unknown", "empty", "late", "cut", "absent"]
    pages = [
        page_row(page_id, "stale", url=f"http://h/{name}.zip#top")
        for page_id, name in enumerate(names)
    ]
    fetched_df = fetch_pages(
        spark,
        write_dataset(tmp_path, index_pages=pages, web_responses=responses),
        f"{tmp_path}/new",
    )
    outcomes = [("€é", 2, 200)] * 2 + [("\ufeff\ufffd\r\n", 1, 200), ("", 1, 304)]
    outcomes += [(None, 3, 500), (None, 3, 200), (None, 3, None)]
    assert_rows_equal(
        fetched_df.select("page_id", "html", "attempts", "http_status"),
        [(page_id, *row) for page_id, row in enumerate(outcomes)],
    )
    assert fetched_df.columns == [
        *read_table(str(tmp_path), "index_pages")[0],
        "attempts",
        "http_status",
    ]
    assert fetched_df.where(
        "fetched_at IS NULL OR (html IS NULL) = (fetch_error IS NULL)"
    ).isEmpty()
    assert (
        discover_file_links(spark, f"{tmp_path}/new")
        .where("status = 'success'")
        .count()
        == 4
    )


def test_replayed_downloads_save_first_complete_response(spark, tmp_path):
    responses = make_recorded_responses(
        a=[{"body": b"ha", "error": "reset"}, {"body": b"whole"}, {"body": b"later"}]
    )
    page = page_row(1, '<a href="http://h/a.zip"><a href="http://h/b.zip">')
    report_df = download_archives(
        spark,
        write_dataset(tmp_path, index_pages=[page], web_responses=responses),
        f"{tmp_path}/out",
    )
    assert_rows_equal(
        report_df.select("filename", "status", "tries"),
        [("a.zip", "downloaded", 2), ("b.zip", "failed", 3)],
    )
    assert {
        path.name: path.read_text() for path in (tmp_path / "out/files").iterdir()
    } == {"a.zip": "whole"}


def test_every_discovered_sample_file_is_skipped_or_attempted(spark, sample):
    report = download_archives(spark, sample).collect()
    discovered = {
        url.rpartition("/")[2]
        for page in read_table(sample, "index_pages")
        for url in plain.file_urls(page)
    }
    downloaded = {archive["filename"] for archive in read_table(sample, "archives")}
    assert_rows_equal(
        [(row.filename, row.status == "skipped") for row in report],
        [(name, name in downloaded) for name in discovered],
    )
    outcomes = {(row.status, row.tries) for row in report}
    assert outcomes == {
        ("skipped", 0),
        ("downloaded", 1),
        ("downloaded", 2),
        ("downloaded", 3),
        ("failed", 3),
    }


def test_rate_limit_is_split_across_connections():
    client = HttpClient(
        requests_per_second=40, connections=2, transport=lambda *_: io.BytesIO()
    )
    timestamps = [
        client.request("lane", "http://h/", lambda _: time.monotonic()).result
        for _ in range(4)
    ]
    assert all(later - earlier > 0.04 for earlier, later in pairwise(timestamps))


@pytest.mark.parametrize("url", ["file:///etc/hostname", "ftp://files.example/a.zip"])
def test_rejects_non_http_urls(url):
    assert (
        "not an http"
        in HttpClient(tries=1)
        .request("lane", url, lambda response: response.read())
        .error
    )
