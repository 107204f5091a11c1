"""Tests for export paths, CSV reading and writing, and the bronze layer. All data is synthetic."""

import csv
import hashlib
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.model import AIRPORT_FEED, AIRPORTS, FLIGHT_FEED
from tarmac.plans import conform, loads, quarantine
from tarmac.sources import csv_text, segments
from tarmac.sources.export_folder import ExportFolder
from tarmac.sources.export_paths import identify_exports, find_unrecognized_files
from tarmac.sources.feed_tables import SCHEMAS, FeedTables
from tarmac.streaming.runs import SnapshotBuffer
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.feeds import as_csv, day, inbox, row, write_export, write_tables

AIRPORT_HEADER = ",".join(AIRPORT_FEED.columns)


def read_csv(spark, contents: list[str], columns: list[str]):
    files_df = spark.createDataFrame(
        [(text.encode(),) for text in contents], "content binary"
    )
    return csv_text.bind_columns(segments.as_single_segments(files_df), columns)


def test_recognizes_only_valid_export_paths(spark):
    exports = [
        ("2025-09/flights_2025-09-03.csv", "flights", date(2025, 9, 3)),
        ("2025-10/bookings_2025-10-01.000017.csv", "bookings", date(2025, 10, 1)),
        ("init/passengers_fr.csv", "passengers_fr", date(2025, 8, 31)),
    ]
    invalid_paths = [
        "2025-09/flights_2025-09-31.csv",
        "2025-09/flights_2025-10-01.csv",
        "2025-09/Flights_2025-09-03.csv",
        "2025-09/flights_2025-09-03.csv.tmp",
        "2025-09/crews_2025-09-03.csv",
        "init/flights.csv\n",
        "old/init/flights.csv",
    ]
    paths = [(path,) for path in [export[0] for export in exports] + invalid_paths]
    files_df = spark.createDataFrame(paths, "file_path string")
    assert collect_sorted_rows(identify_exports(files_df)) == exports
    assert [
        path for (path,) in collect_sorted_rows(find_unrecognized_files(files_df))
    ] == sorted(invalid_paths)


FIELDS = st.text(alphabet=',"\r\n\\ aé李😀\0', max_size=6)
FILES = st.tuples(
    st.permutations(["a", "b", "extra"]),
    st.lists(
        st.fixed_dictionaries({"a": FIELDS, "b": FIELDS, "extra": FIELDS}), max_size=8
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(FILES, min_size=4, max_size=12))
def test_csv_writer_output_round_trips(spark, files):
    contents = [
        as_csv(columns, records, quoting=quoting, lineterminator=line_end)
        for columns, records, quoting, line_end in files
    ]
    expected = [
        (record["a"], record["b"], None)
        for _, records, _, _ in files
        for record in records
    ]
    assert_same_rows(read_csv(spark, contents, ["a", "b"]), expected)


def test_csv_reader_handles_bom_blank_lines_ragged_records_and_missing_columns(spark):
    contents = [
        "\N{BYTE ORDER MARK}\r\nb,a\r\n\r\n1,2\n3\n4,5,6\n7,5'9\"",
        "a,c\n1,2\n",
        "",
        "a,b",
    ]
    assert_same_rows(
        read_csv(spark, contents, ["a", "b"]),
        [
            ("2", "1", None),
            (None, None, "3"),
            (None, None, "4,5,6"),
            ("5'9\"", "7", None),
        ],
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_text = 'say "hi",\n' * 50_000
    content = as_csv(["a", "b"], [{"a": long_text, "b": "x"}])
    assert collect_sorted_rows(read_csv(spark, [content], ["a", "b"])) == [
        (long_text, "x", None)
    ]


def test_exported_rows_round_trip_through_bronze_and_streaming(
    spark, warehouse, tmp_path
):
    names = [
        " pad ",
        'q"q',
        '""',
        "a,b",
        "l\nf",
        "c\rr",
        "c\r\nl",
        "back\\",
        "#",
        "NA",
        "\0",
    ]
    names += ["", None]
    rows = [row("airports", name, i % 3, city=name) for i, name in enumerate(names)]
    tables = FeedTables(spark, write_tables(tmp_path / "tables", airports=rows))
    exports = ExportFolder(spark, str(tmp_path / "exports"))
    exports.write(AIRPORT_FEED, tables.records(AIRPORT_FEED))
    loads.land(warehouse, exports.path)
    buffer = SnapshotBuffer(exports, str(tmp_path / "stream"))
    buffer.take_in([AIRPORT_FEED])

    expected_df = conform.read_raw_rows(tables, AIRPORTS).drop("file_path")
    for source in (warehouse.bronze, buffer):
        assert_same_rows(
            conform.read_raw_rows(source, AIRPORTS).drop("file_path"), expected_df
        )


def test_stream_ignores_unrecognized_files(spark, tmp_path):
    path = write_export(tmp_path, "airports", 1, [row("airports", "A1", 1)], ".7")
    for suffix in (
        "2025-09-31.csv",
        "2025-10-01.csv",
        "2025-09-02.csv.tmp",
        "2025-09-02.old.csv",
    ):
        path.with_name(f"airports_{suffix}").write_bytes(path.read_bytes())
    buffer = SnapshotBuffer(
        ExportFolder(spark, str(tmp_path)), str(tmp_path / "stream")
    )
    buffer.take_in([AIRPORT_FEED])
    assert collect_sorted_rows(
        buffer.records(AIRPORT_FEED).select("snapshot_date")
    ) == [(day(1),)]


def test_modified_file_is_not_reingested(warehouse, tmp_path):
    export_dir = tmp_path / "exports"
    original = write_export(
        export_dir, "airports", 1, [row("airports", "A1", 1)]
    ).read_bytes()
    write_export(export_dir, "airports", 2, [])
    loads.land(warehouse, str(export_dir), last=day(1))
    write_export(export_dir, "airports", 1, [row("airports", "A2", 1)])
    loads.land(warehouse, str(export_dir), last=day(1))

    (entry,) = warehouse.bronze.manifest().collect()
    assert (entry.nb_bytes, entry.sha256) == (
        len(original),
        hashlib.sha256(original).hexdigest(),
    )


def test_large_files_are_segmented_losslessly(
    warehouse, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(segments, "SEGMENT_BYTES", 200)
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    cities = ["plain", 'say "hi"', "two\r\nlines", "é" * 30, "many\n" * 60]
    rows = [row("airports", f"A{i}", 1, city=cities[i % 5]) for i in range(40)]
    columns = list(AIRPORT_FEED.columns)
    bom = "\N{BYTE ORDER MARK}"
    lf_csv = as_csv(columns[::-1], rows, lineterminator="\n")
    texts = [
        bom + as_csv(columns, rows),
        lf_csv + "\n",
        lf_csv[:-1],
        bom + lf_csv[:-1],
        AIRPORT_HEADER,
    ]
    for chunk, text in enumerate(texts):
        path = write_export(tmp_path / "exports", "airports", 1, [], f".{chunk}")
        path.write_bytes(text.encode())
    for _ in range(2):
        loads.land(warehouse, str(tmp_path / "exports"))

    stored_segments = collect_sorted_rows(
        warehouse.bronze.files.read().select("file_path", "segment", "content")
    )
    assert (
        b"".join(content for *_, content in stored_segments) == "".join(texts).encode()
    )
    assert max(len(content) for *_, content in stored_segments) < 600
    records_df = warehouse.bronze.records(AIRPORT_FEED).select("airport_id", "city")
    assert_same_rows(
        records_df, [(record["airport_id"], record["city"]) for record in rows] * 4
    )


def test_malformed_quotes_parse_identically_with_and_without_segmentation(
    spark, warehouse, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(segments, "SEGMENT_BYTES", 100)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    # Synthetic fields with malformed quoting.
    malformed_fields = ["5'9\"", '"a"b"', '"never closed']
    cities = [
        [field, *[filler] * 60]
        for field in malformed_fields
        for filler in ("plain", '"two\nlines"')
    ]
    bodies = [
        "".join(f"A,B,C,{city},D\n" for city in file_cities) for file_cities in cities
    ]
    rng = random.Random(1)
    bodies += ["".join(rng.choices('"",,\n\n\ra', k=3000)) for _ in range(4)]
    texts = [f"{AIRPORT_HEADER}\n{body}" for body in bodies]
    for chunk, text in enumerate(texts):
        path = write_export(tmp_path / "exports", "airports", 1, [], f".{chunk}")
        path.write_bytes(text.encode())
    loads.land(warehouse, str(tmp_path / "exports"))

    unsegmented_df = read_csv(spark, texts, list(AIRPORT_FEED.columns))
    assert_same_rows(
        warehouse.bronze.records(AIRPORT_FEED).select(unsegmented_df.columns),
        unsegmented_df,
    )
    stored_segments = collect_sorted_rows(
        warehouse.bronze.files.read().select("file_path", "segment", "content")
    )
    assert (
        b"".join(content for *_, content in stored_segments) == "".join(texts).encode()
    )
    assert max(len(content) for *_, content in stored_segments) < 200


def test_inbox_ingests_first_delivery_once_and_reports_invalid_files(spark, warehouse):
    files = inbox(
        ("init/airports.csv", "airport_id,iata_code,city\n"),
        ("init/airports.csv", AIRPORT_HEADER),
        ("init/airports.csv.tmp", AIRPORT_HEADER),
    )
    deliveries_df = spark.createDataFrame(files, SCHEMAS["inbox_files"])
    bronze = warehouse.bronze
    assert collect_sorted_rows(bronze.land_inbox(deliveries_df).select("file_id")) == [
        (files[0]["file_id"],)
    ]
    assert bronze.land_inbox(deliveries_df).isEmpty()
    assert collect_sorted_rows(bronze.strays.read().select("file_path")) == [
        ("init/airports.csv.tmp",)
    ]
    missing_columns_df = quarantine.find_file_defects(bronze, AIRPORTS).select(
        "column_name"
    )
    assert collect_sorted_rows(missing_columns_df) == [("airport_name",), ("country",)]


def test_export_raises_if_file_exists(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    df = spark.createDataFrame([row("airports", "A1", 1)], SCHEMAS["airports"])
    exports.write(AIRPORT_FEED, df)
    with pytest.raises(FileExistsError):
        exports.write(AIRPORT_FEED, df)


def test_completion_is_tracked_per_feed(spark, tmp_path):
    exports = ExportFolder(spark, str(tmp_path))
    for day_offset in (0, 31):
        exports.declare_complete(AIRPORT_FEED, day(day_offset))
        assert exports.complete_through(AIRPORT_FEED) == day(day_offset)
    assert exports.complete_through(FLIGHT_FEED) == date.min


def test_unchunked_file_completes_its_day_and_chunk_completes_only_prior_days(
    spark, tmp_path
):
    exports = ExportFolder(spark, str(tmp_path))
    for day_offset, chunk, expected_offset in [
        (0, "", 0),
        (3, ".1", 2),
        (3, ".2", 2),
        (4, "", 4),
    ]:
        path = write_export(tmp_path, "airports", day_offset, [], chunk)
        path.with_name("airports_2025-09-31.csv").touch()
        path.with_name("airports_2025-10-01.csv").touch()
        assert exports.complete_through(AIRPORT_FEED) == day(expected_offset)
