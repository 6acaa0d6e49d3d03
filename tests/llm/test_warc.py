"""WARC archive and capture index tests. The pages built here are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealcast.llm import capture_index, queries, warc
from tests.helpers import day, make_df, sorted_rows
from tests.llm.corpus import SCHEMAS, random_text, records


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@given(st.lists(st.lists(st.integers(0, 9))))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(capture_index.merge_sorted([sorted(run) for run in runs])) == sorted(
        sum(runs, [])
    )


def test_archive_pages_returns_size_and_digest_for_every_page(spark, small_dir):
    result_df = queries.archive_pages(spark, small_dir)
    assert sorted_rows(result_df.select(result_df.columns[:5])) == [
        (
            page["page_id"],
            len(page["html"].encode()),
            digest(page["html"]),
            "response",
            None,
        )
        for page in records(small_dir, "pages")
    ]


def test_edge_case_pages_round_trip_through_standard_warc_files(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    large_html = "x" * 2**24
    pages = [
        (7, "http://a.test/", warc_like_html),
        (3, "http://a.test/é\r\nX: y", warc_like_html),
        (3, "http://a.test/é\r\nX: y", warc_like_html),
        (None, "http://b.test/", warc_like_html),
        (4, None, None),
        (5, "", ""),
        (6, "http://c.test/", large_html),
    ]
    archive_dir = tmp_path / "archives"
    pages_df = make_df(spark, SCHEMAS["pages"], *pages).withColumn("record", F.lit(1))
    warc.write_archives(pages_df.coalesce(2), str(archive_dir), archive_bytes=800)
    captures_df = warc.read_archives(spark, str(archive_dir))

    size = len(warc_like_html.encode())
    payload = warc_like_html.encode()
    escaped_url = "http://a.test/%C3%A9%0D%0AX:%20y"
    columns = (
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    assert sorted_rows(captures_df.select(*columns, "payload")) == [
        *[(3, escaped_url, "response", None, size, digest(warc_like_html), payload)]
        * 2,
        (4, None, "response", None, 0, digest(""), b""),
        (5, "", "revisit", 4, 0, digest(""), None),
        (
            6,
            "http://c.test/",
            "response",
            None,
            len(large_html),
            digest(large_html),
            large_html.encode(),
        ),
        (7, "http://a.test/", "revisit", 3, size, digest(warc_like_html), None),
        (None, "http://b.test/", "revisit", 3, size, digest(warc_like_html), None),
    ]
    resolved_df = warc.resolve_revisits(captures_df).select(
        "page_id", F.col("payload").cast("string")
    )
    assert Counter(sorted_rows(resolved_df)) == Counter(
        (page_id, html or "") for page_id, _, html in pages
    )
    assert len(list(archive_dir.glob("*.warc.gz"))) > 2
    for file_name, offset, length in captures_df.select(
        "archive", "offset", "length"
    ).collect():
        content = (archive_dir / file_name).read_bytes()
        record = gzip.decompress(content[offset : offset + length])
        assert record.startswith(b"WARC/1.1\r\n") and record in gzip.decompress(content)
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )


def test_respects_min_revisit_bytes_and_writes_utc_timestamps(spark, tmp_path):
    noon = datetime(2024, 7, 1, 12, tzinfo=UTC)
    pages = [
        (i, "http://a.test/", html, noon)
        for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    pages_df = make_df(spark, SCHEMAS["pages"] + ", seen timestamp", *pages)
    warc.write_archives(
        pages_df, f"{tmp_path}/out", min_revisit_bytes=3, time_column="seen"
    )
    captures_df = warc.read_archives(spark, f"{tmp_path}/out").select(
        "page_id", "refers_to", "date"
    )
    assert sorted_rows(captures_df) == [
        (i, 2 if i == 3 else None, "2024-07-01T12:00:00Z") for i in range(4)
    ]


def test_reading_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(random_text(0, 500).encode())[:-20]
    )
    with pytest.raises(Exception, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_url_key_canonicalizes_urls_to_surt_form(spark):
    expected_keys = {
        "HTTP://www.Example.org:80/A?b=1&a=2#top": "org,example)/a?a=2&b=1",
        "https://me@blog.example.org:8443": "org,example,blog:8443)/",
        "example.org/x": "org,example)/x",
        None: ")/",
    }
    urls_df = make_df(spark, "url string", *zip(expected_keys))
    assert (
        dict(urls_df.select("url", capture_index.url_key(F.col("url"))).collect())
        == expected_keys
    )


def test_captures_are_ordered_and_numbered_across_range_partitions(spark, tmp_path):
    rng = random.Random(5)
    hosts = [
        rng.choice(["hot", "hot", f"{rng.choice('az')}{i % 40}"]) for i in range(600)
    ]
    pages = [
        (i, f"http://{hosts[i]}.test/", str(i), day(rng.randint(1, 9)))
        for i in range(600)
    ]
    pages_df = make_df(
        spark, SCHEMAS["pages"] + ", seen timestamp_ntz", *pages
    ).repartition(5)
    warc.write_archives(pages_df, f"{tmp_path}/out", time_column="seen")
    index_df = capture_index.build_capture_index(
        warc.read_archives(spark, f"{tmp_path}/out"), 50
    )

    expected, capture_counts = [], Counter()
    for position, (page_id, *_) in enumerate(
        sorted(pages, key=lambda p: (hosts[p[0]], p[3], p[0]))
    ):
        capture_counts[hosts[page_id]] += 1
        expected.append((position, page_id, capture_counts[hosts[page_id]]))
    assert (
        sorted_rows(index_df.select("position", "page_id", "capture_number"))
        == expected
    )
