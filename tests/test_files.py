"""Tests for JSON and CSV files as other tools write them. Edge-case strings and corrupt files are synthetic."""

import csv
import json
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, when

from tests.support import evaluate_column_function, day, make_dataframe, hit, rows
from tonemill.errors import DataError
from tonemill.functions.strict_json import parse_object
from tonemill.functions.text import bind
from tonemill.session import preferring
from tonemill.sources import csv_files
from tonemill.sources.csv_files import CsvExport, zip_csv_columns
from tonemill.sources.dataset_files import PublishedDatasets, read_dataset
from tonemill.sources.json_arrays import scan_json_arrays
from tonemill.sources.lake import RawLake
from tonemill.sources.raw_files import (
    count_new_records,
    list_new_files,
    read_named_files,
    read_raw_files,
)
from tonemill.sources.schemas import RAW_POSTS
from tonemill.sources.storage import Storage
from tonemill.sources.versioned import Segment

EDGE_CASE_STRINGS = [
    "plain",
    "  padded\t",
    'say "hi", \\"',
    "\\",
    "a\r\nb\nc\rd\n",
    "null",
    "NaN",
    '{"text"',
    '},{"',
    "#x",
    '"',
]
EDGE_CASE_STRINGS += ["😀 é\u2028", "text", ",", "\x00", "\ufeffx", " "]
TIME = "2024-01-20 18:00:00"

SINGLE_DOCUMENT = b'[{"text": "a"}]'
MALFORMED_DOCUMENTS = {
    "appended": SINGLE_DOCUMENT + b"\n" + SINGLE_DOCUMENT,
    "appended_cut": SINGLE_DOCUMENT + b'[{"text": "b"}, {"te',
    "blank": b" \n\t",
    "closed_twice": SINGLE_DOCUMENT + b"]",
    "comma_between": SINGLE_DOCUMENT + b"," + SINGLE_DOCUMENT,
    "escapes_envelope": SINGLE_DOCUMENT + b',[{}]],"other":[1',
    "latin_1": '[{"text": "é"}]'.encode("latin-1"),
    "line_break_in_text": b'[{"text": "cut\n}, {"text": "b"}]',
    "null_record": b'[{"text": "a"}, null]',
    "prose_after": SINGLE_DOCUMENT + b" done",
    "trailing_comma": b'[{"text": "a"},]',
}


@pytest.fixture
def reading(spark):
    """Lower the maximum partition size so that even small test files exceed one input split."""
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": 333}):
        yield


def test_json_arrays_preserve_record_order_with_any_formatting(spark, folder, reading):
    records = [
        {"topic": "first has no text"},
        *({"text": text, "date_created": TIME} for text in EDGE_CASE_STRINGS * 2),
        {},
    ]
    options_by_file = {
        "a 1.json": {"indent": 2},
        "b+%.json": {"separators": (",", ":")},
        "c.json": {"ensure_ascii": False},
    }
    for name, options in options_by_file.items():
        Path(folder, name).write_text(json.dumps(records, **options), "utf-8")
    result = read_raw_files(spark, folder)
    assert result.unreadable == []
    assert rows(result.posts()) == [
        (
            name,
            record_no,
            record.get("text"),
            record.get("topic"),
            day(20, 18) if "text" in record else None,
            None,
        )
        for name in options_by_file
        for record_no, record in enumerate(records, 1)
    ]


def test_malformed_files_are_skipped_entirely(spark, folder, reading):
    valid_json = json.dumps([{"text": f"post {n}"} for n in range(40)], indent=2)
    malformed_files = {
        "cut.json": valid_json[:500],
        "cut_between.json": valid_json[: valid_json.rindex(",") + 1],
        "empty.json": "",
        "hole.json": valid_json.replace('"post 20"', "post 20"),
        "prose.json": "not found",
        "scalar.json": '[{"text": "a"}, 3]',
    }
    for name, content in {
        **malformed_files,
        "good.json": valid_json,
        "none.json": "[]",
        ".init": "",
        "notes.txt": "x",
    }.items():
        Path(folder, name).write_text(content)
    result = read_raw_files(spark, folder)
    assert result.unreadable == list(malformed_files)
    assert rows(result.records, "file_name", "record_no") == [
        ("good.json", n) for n in range(1, 41)
    ]
    assert dict(rows(count_new_records(spark, folder))) == {
        **dict.fromkeys(malformed_files),
        "good.json": 40,
        "none.json": 0,
    }


def test_raw_file_must_be_a_single_json_array(spark, folder):
    invalid_files = {
        **MALFORMED_DOCUMENTS,
        "lines": b'{"text": "a"}\n{"text": "b"}',
        "object": b'{"text": "a"}',
    }
    valid_files = {
        "marked": b"\xef\xbb\xbf" + SINGLE_DOCUMENT,
        "odd [name] {*}": SINGLE_DOCUMENT,
        "padded": b" " * 5_000 + SINGLE_DOCUMENT + b"\r\n",
    }
    for name, content in {**invalid_files, **valid_files}.items():
        Path(folder, f"{name}.json").write_bytes(content)
    result = read_raw_files(spark, folder)
    assert result.unreadable == sorted(f"{name}.json" for name in invalid_files)
    assert rows(result.records, "file_name", "text") == [
        (f"{name}.json", "a") for name in valid_files
    ]


def test_long_text_is_not_truncated(spark, folder):
    Path(folder, "long.json").write_text(json.dumps([{"text": "x" * 20_000_100}]))
    assert rows(read_raw_files(spark, folder).records.selectExpr("length(text)")) == [
        (20_000_100,)
    ]


def test_parse_object_matches_stdlib_on_fuzzed_json(spark):
    def parse_with_stdlib(document):
        try:
            return [json.loads(document).get("text")]
        except (ValueError, AttributeError):
            return None

    def parse_with_spark(document):
        return bind(
            parse_object(document, "text string"),
            lambda item: when(item.isNotNull(), array(item["text"])),
        )

    rng = random.Random(5)
    valid_json = json.dumps({"text": 'é "b"\n', "tags": [1.5, {"c": None}, {}]})
    positions = [rng.randint(0, len(valid_json)) for _ in range(3_000)]
    documents = [
        valid_json[:pos]
        + rng.choice([*'[]{}",:\\ \n0x', "", valid_json])
        + valid_json[pos + pos % 2 :]
        for pos in positions
    ]
    documents += [f"{valid_json},{valid_json}", f'{valid_json},{{}}],"other":[1']
    assert evaluate_column_function(spark, "string", documents, parse_with_spark) == [
        parse_with_stdlib(document) for document in documents
    ]


def test_files_deleted_or_modified_during_read_are_skipped(spark, folder, monkeypatch):
    def rewrite_and_scan(*args):
        Path(folder, "busy.json").write_text("[{}, {}]")
        return scan_json_arrays(*args)

    for name in ("busy.json", "still.json"):
        Path(folder, name).write_bytes(SINGLE_DOCUMENT)
    monkeypatch.setattr("tonemill.sources.raw_files.scan_json_arrays", rewrite_and_scan)
    result = read_named_files(spark, folder, ["busy.json", "gone.json", "still.json"])
    assert (result.unreadable, rows(result.records, "file_name")) == (
        ["busy.json", "gone.json"],
        [("still.json",)],
    )


def test_json_array_validation_is_independent_of_file_size(spark, folder):
    record = json.dumps({"text": "x" * 450, "tags": [{"tag": "a"}, {"tag": "b"}]})
    for name, count in (("large", 40_000), ("small", 100)):
        Path(folder, f"{name}.json").write_text(f"[{','.join([record] * count)}]")
        Path(folder, f"{name}_without_commas.json").write_text(f"[{record * count}]")
    assert Path(folder, "large.json").stat().st_size > 16 << 20
    assert [count for _, count in rows(count_new_records(spark, folder))] == [
        40_000,
        None,
        100,
        None,
    ]


def test_only_files_after_watermark_are_opened(spark, folder):
    # The older entries are directories, so any attempt to open them fails.
    for name in ("raw_1.json", "raw_2.json"):
        Path(folder, name).mkdir()
    Path(folder, "raw_3.json").write_text("[{}, {}]")
    assert rows(count_new_records(spark, folder, after="raw_2.json")) == [
        ("raw_3.json", 2)
    ]
    with pytest.raises(Exception, match="raw_2.json"):
        count_new_records(spark, folder, after="raw_1.json").collect()
    assert rows(count_new_records(spark, folder, after="raw_3.json")) == []
    with pytest.raises(DataError):
        list_new_files(spark, f"{folder}/missing")


def test_glob_matches_exactly_the_names_after_watermark(spark, folder):
    names = [
        "a",
        "a-",
        "a.json",
        "a]b",
        "a^",
        "a{1,2}",
        "a*",
        "a!",
        "a\\b",
        "a&&b",
        "ab",
        "b (1)",
        "é",
        "😀",
        "😁",
    ]
    for name in [*names, ".hidden", "_SUCCESS"]:
        Path(folder, name).touch()
    for watermark in ["", "a]", "zz", *names]:
        assert Storage(spark).names_after(folder, watermark) == sorted(
            name for name in names if name > watermark
        )


def test_listing_makes_no_extra_py4j_calls_for_older_files(spark, folder):
    def count_py4j_calls():
        client = spark.sparkContext._gateway._gateway_client
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as mock_send:
            assert list_new_files(spark, folder, after="raw_1999.json") == [
                "raw_2000.json"
            ]
        return sum(call.args[0].startswith("c") for call in mock_send.call_args_list)

    Path(folder, "raw_2000.json").touch()
    baseline_calls = count_py4j_calls()
    for number in range(1_000, 2_000):
        Path(folder, f"raw_{number}.json").touch()
    assert count_py4j_calls() == baseline_calls


def test_read_dataset_supports_json_arrays_and_json_lines(spark, folder, reading):
    pairs = [
        *((text, "1") for text in EDGE_CASE_STRINGS),
        ("", "NaN"),
        (None, None),
        (None, None),
    ]
    records = [{"text": text, "sentiment": label} for text, label in pairs]
    Path(folder, "array.json").write_text("\n " * 5_000 + json.dumps(records, indent=1))
    Path(folder, "none.json").write_text("[]")
    Path(folder, "lines.json").write_text("\n".join(map(json.dumps, records)))
    for name in ("array.json", "lines.json"):
        assert Counter(rows(read_dataset(spark, f"{folder}/{name}"))) == Counter(pairs)
        assert read_dataset(spark, f"{folder}/{name}").count() == len(pairs)
    assert Counter(rows(read_dataset(spark, folder))) == Counter(pairs * 2)
    Path(folder, "0 first.json").write_text("\n".join(map(json.dumps, records)))
    assert Counter(rows(read_dataset(spark, folder))) == Counter(pairs * 3)


@pytest.mark.parametrize(
    "content", [None, "", "not found", '[{"text": "a"}, {"te', '{"text": "a"}\n{"te']
)
def test_missing_or_unreadable_dataset_raises(spark, folder, content):
    if content is not None:
        Path(folder, "set.json").write_text(content)
    with pytest.raises(Exception, match="no data set|unreadable JSON"):
        read_dataset(spark, f"{folder}/set.json").collect()


@pytest.mark.parametrize(
    "content",
    [
        *MALFORMED_DOCUMENTS.values(),
        b"{}{}",
        b"{},{}",
        b"{} done",
        b"{}\n" + SINGLE_DOCUMENT,
    ],
)
def test_malformed_dataset_raises_on_count(spark, folder, content):
    Path(folder, "set.json").write_bytes(content)
    with pytest.raises(Exception, match=r"unreadable JSON .*: set\.json"):
        read_dataset(spark, folder).count()


def test_dataset_publish_is_atomic_and_rejects_empty_splits(spark, folder):
    datasets = PublishedDatasets(spark, folder)
    schema = "dataset string, text string, sentiment string"
    with pytest.raises(DataError):
        datasets.read()
    for text in ("old", "new"):
        datasets.publish(
            make_dataframe(
                spark, schema, [("test", text, "NEUTRAL"), ("train", text, None)]
            )
        )
    with pytest.raises(DataError):
        datasets.publish(make_dataframe(spark, schema, [("train", "alone", "NEUTRAL")]))
    assert rows(datasets.read()) == [("test", "new", "NEUTRAL"), ("train", "new", None)]
    assert len(set(rows(datasets.examples(), "example_id"))) == 2


def write_csv(path, header, records, **dialect):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows([header, *records])
    return str(path)


def test_csv_columns_zip_by_position_regardless_of_partitioning(spark, folder, reading):
    texts = [*EDGE_CASE_STRINGS, "", "many\n\n" * 150, *EDGE_CASE_STRINGS]
    write_csv(Path(folder, "texts/0.csv"), ["text"], zip(texts[:3]))
    write_csv(Path(folder, "texts/1.csv"), ["text"], zip(texts[3:]))
    labels_path = write_csv(
        Path(folder, "y.csv"),
        ["id", "sentiment"],
        enumerate(map(repr, texts)),
        lineterminator="\n",
    )
    zipped_df = zip_csv_columns(
        spark, {"text": f"{folder}/texts", "sentiment": labels_path}
    )
    assert rows(zipped_df) == [
        (n, text or None, repr(text)) for n, text in enumerate(texts, 1)
    ]
    with pytest.raises(DataError, match="counts differ"):
        zip_csv_columns(
            spark, {"text": f"{folder}/texts/0.csv", "sentiment": labels_path}
        )
    with pytest.raises(DataError, match="missing columns: text"):
        zip_csv_columns(spark, {"text": labels_path, "sentiment": labels_path})


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_rows_stay_aligned_with_blank_records_and_unescaped_quotes(
    spark, folder, end
):
    Path(folder, "x.csv").write_bytes(
        end.join(["text", 'a 5" nail', "", "bad", "meh", ""]).encode()
    )
    Path(folder, "y.csv").write_bytes(
        end.join(["sentiment", "POSITIVE", "NEUTRAL", "NEGATIVE", "", ""]).encode()
    )
    zipped_df = zip_csv_columns(
        spark, {"text": f"{folder}/x.csv", "sentiment": f"{folder}/y.csv"}
    )
    assert rows(zipped_df) == [
        (1, 'a 5" nail', "POSITIVE"),
        (2, None, "NEUTRAL"),
        (3, "bad", "NEGATIVE"),
        (4, "meh", None),
    ]


def test_large_csv_with_bom_preserves_record_order(spark, folder):
    lines = ["text,id", *(f"{n},{n}" for n in range(1, 250_001)), "", ""]
    Path(folder, "x.csv").write_text("\n".join(lines), "utf-8-sig")
    zipped_df = zip_csv_columns(spark, {"text": f"{folder}/x.csv"})
    assert (
        zipped_df.count()
        == zipped_df.filter("text = string(record_no)").count()
        == 250_000
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text('a",\r\n é', max_size=40), max_size=30),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_csv_values_round_trip_across_block_boundaries(values, line_end, quote_empty):
    quoted = (
        '"{}"'.format(value.replace('"', '""')) if value or quote_empty else ""
        for value in values
    )
    content = line_end.join(["text", *quoted, ""]).encode()
    with patch.object(csv_files, "_BLOCK_SIZES", (7, 48, 200)):
        blocks = csv_files._iter_column_values(lambda: pa.BufferReader(content), "text")
        assert [value for block in blocks for value in block.to_pylist()] == [
            value or None for value in values
        ]


@pytest.mark.parametrize(
    "content", ['text\n"cut off', 'text\n"cut off\n', 'id,text\n1,"cut', "text\na,b\n"]
)
def test_malformed_csv_is_rejected(spark, folder, content):
    Path(folder, "x.csv").write_text(content)
    with pytest.raises(DataError, match="in x.csv"):
        zip_csv_columns(spark, {"text": f"{folder}/x.csv"})


def test_csv_export_round_trips_through_spark_and_stdlib(spark, folder):
    export = CsvExport(spark, folder)
    schema = "id bigint, text string"
    records = list(enumerate([*EDGE_CASE_STRINGS, ""]))
    export.publish({"gone": make_dataframe(spark, schema, records[:1])})
    export.publish({"texts": make_dataframe(spark, schema, records).coalesce(1)})
    assert list(export.paths()) == ["texts"]
    assert rows(export.read("texts", schema)) == records
    (csv_path,) = Path(export.paths()["texts"]).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as file:
        assert [
            (int(row["id"]), row["text"]) for row in csv.DictReader(file)
        ] == records


def test_lake_appends_to_hourly_partition_and_preserves_exact_run_timestamps(
    spark, folder
):
    lake = RawLake(spark, folder)
    hits = [
        hit(1, "a\n😀"),
        hit(2, None, day(20, 18) + timedelta(microseconds=7)),
        hit(3, "b", day(20, 19)),
    ]
    lake.append(make_dataframe(spark, RAW_POSTS, hits[:1]).drop("seq"))
    (first_file,) = Path(lake.folder.locations(lake.snapshot().segments)[0]).glob(
        "*.json"
    )
    assert first_file.parent.name.endswith("raw_20240121_01")
    assert list(json.loads(first_file.read_text("utf-8"))) == [
        "text",
        "date_created",
        "date_scrape",
        "topic",
    ]
    lake.append(make_dataframe(spark, RAW_POSTS, hits))
    assert rows(lake.read(), *RAW_POSTS.columns) == [*hits, (None, *hits[0][1:])]
    assert rows(lake.summary()) == [("20240121_01", 3, 1, 6), ("20240121_02", 1, 0, 1)]


def test_missing_or_empty_output_is_not_published(spark, folder):
    lake = RawLake(spark, folder)
    Path(folder, "data/empty").mkdir(parents=True)
    Path(folder, "data/empty/part-0.json").touch()
    for path in ("data/missing", "data/empty"):
        with pytest.raises(DataError, match="refusing"):
            lake.publish(lake.snapshot(), [Segment(path, "raw_20240121_01")])
    assert lake.snapshot().version == 0
