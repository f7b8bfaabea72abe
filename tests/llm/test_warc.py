"""WARC tests. All archives are synthetic, including those with corrupt or embedded records."""

import base64
import gzip
import hashlib
from functools import partial
from itertools import accumulate

import numpy as np
import pytest

from spokeflow.functions.lookup import Lookup
from spokeflow.llm import queries, warc
from spokeflow.llm.warc import index_pages, read_archives, write_archives
from spokeflow.llm.warc_records import ArchiveReader, resolve_chain_ends
from tests.helpers import bag, make_df, write_files
from tests.llm.corpus import read_rows, with_conflicting_columns


def make_warc_record(payload):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
    return header % len(payload) + payload + b"\r\n\r\n"


def stored(content):
    """Wrap content in an uncompressed gzip member so embedded magic bytes stay visible."""
    return gzip.compress(content, compresslevel=0)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


def test_pointer_jumping_resolves_chain_ends():
    offsets = np.array([0, 3, 5, 10, 20])
    successors = np.array([10, 5, 7, 20, 35])
    assert resolve_chain_ends(offsets, successors).tolist() == [35, 7, 7, 35, 35]


@pytest.mark.parametrize("range_bytes", [151, 10**6])
def test_records_embedded_in_payloads_are_rejected(spark, tmp_path, range_bytes):
    embedded = make_warc_record(b"decoy")
    # The record embedded in the second payload ends with its enclosing record, so its successor is real.
    payloads = [
        embedded * 6,
        embedded[:-4],
        b"",
        stored(embedded) * 3,
        b"WARC/1.1\r\n" * 40,
        b"last",
    ]
    files = {
        "plain.warc": [make_warc_record(payload) for payload in payloads],
        "a folder/members.warc.gz": [
            stored(make_warc_record(payload)) for payload in payloads
        ],
    }
    write_files(tmp_path, {name: b"".join(records) for name, records in files.items()})
    expected = {}
    for name, records in files.items():
        *offsets, size = accumulate(map(len, records), initial=0)
        expected |= {
            (name.split("/")[-1], *entry, None): 1 for entry in zip(offsets, payloads)
        }
        with ArchiveReader((tmp_path / name).as_uri(), size) as reader:
            assert set(reader.candidates(0, size)[0]) > set(offsets)
    records_df = read_archives(spark, tmp_path, range_bytes)
    actual_df = records_df.selectExpr(
        "substring_index(file, '/', -1)", "offset", "payload", "error"
    )
    assert bag(actual_df) == expected


def test_corruption_is_reported_at_first_invalid_offset(spark, tmp_path):
    valid_record = make_warc_record(b"good")
    files = {
        "cut.warc": valid_record * 2 + valid_record[:-9],
        "cut.warc.gz": stored(valid_record) + stored(valid_record)[:-3],
        "garbled.warc": valid_record + b"garbage" * 50 + valid_record,
        "one-member.warc.gz": gzip.compress(valid_record * 3),
        "empty.warc": b"",
        "notes.txt": b"not an archive",
    }
    records_df = read_archives(spark, write_files(tmp_path, files), range_bytes=200)
    rows = bag(records_df.selectExpr("if(error IS NULL, fields.note, string(offset))"))
    assert rows == {("folded line",): 7} | {
        (str(len(prefix)),): 1
        for prefix in (valid_record * 2, stored(valid_record), valid_record)
    }


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, compress):
    html = "é\r\n\r\n" + make_warc_record(b"decoy").decode() * 2000
    rows = [
        (10, "http://a/", html),
        (9, "http://b/ \r\nX: y", html),
        (None, None, html),
    ]
    rows += [
        (1, "http://c/", None),
        (2, "http://d/", ""),
        (3, "u", "twice"),
        (3, "u", "twice"),
    ]
    folder = tmp_path / "archives"
    write_archives(pages(spark, rows), folder, min_revisit_bytes=1, compress=compress)
    records_df = read_archives(spark, folder, range_bytes=100_000)
    payload = html.encode()
    assert bag(records_df.filter("page_id = '9'"), "payload") == {(payload,): 1}
    assert bag(index_pages(records_df).drop("file", "offset")) == {
        (
            "9",
            len(payload),
            digest(payload),
            "response",
            None,
            "http://b/%20%0D%0AX:%20y",
        ): 1,
        ("10", len(payload), digest(payload), "revisit", "9", "http://a/"): 1,
        (None, len(payload), digest(payload), "revisit", "9", "about:blank"): 1,
        ("1", 0, digest(b""), "response", None, "http://c/"): 1,
        ("2", 0, digest(b""), "response", None, "http://d/"): 1,
        ("3", 5, digest(b"twice"), "response", None, "u"): 2,
    }


def test_empty_input_creates_empty_folder_and_second_write_raises(spark, tmp_path):
    assert not bag(write_archives(pages(spark, []), tmp_path / "none"))
    assert not bag(index_pages(read_archives(spark, tmp_path / "none")))
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), tmp_path / "none")


def test_archived_pages_round_trips_every_page(spark, sample_dir):
    expected, first_page_ids = {}, {}
    for page in sorted(
        read_rows(sample_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        type_and_ref = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        expected[page["page_id"], len(payload), digest(payload), *type_and_ref] = 1
        first_page_ids.setdefault(payload, page["page_id"])
    assert bag(queries.archived_pages(spark, sample_dir)) == expected


def test_revisits_are_detected_when_lookup_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "Lookup", partial(Lookup, broadcast_limit=0))
    rows = [
        (1, "a", "same"),
        (2, "b", "alone"),
        (3, "c", "same"),
        (4, "d", None),
        (5, "e", ""),
    ]
    write_archives(pages(spark, rows), tmp_path / "out")
    index_df = index_pages(read_archives(spark, tmp_path / "out"))
    assert bag(index_df, "page_id", "record_type", "refers_to", "payload_bytes") == {
        ("1", "response", None, 4): 1,
        ("2", "response", None, 5): 1,
        ("3", "revisit", "1", 4): 1,
        ("4", "response", None, 0): 1,
        ("5", "revisit", "4", 0): 1,
    }
