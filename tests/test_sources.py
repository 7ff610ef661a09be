"""Test payload validation, versioned tables, CSV I/O, shard discovery and the checkpoint directory."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from candleworks import schemas, scratch
from candleworks.operators.joins import upsert
from candleworks.sources import csv_files, payloads, shards, tables
from candleworks.sources.tables import Table, read_path
from tests.dirty_tables import make_payload_candle
from tests.support import assert_rows_equal, make_dataframe

DAILY_SCHEMA = schemas.struct(key=schemas.STRING, day=schemas.DATE, n=schemas.INT)
MONDAY = dt.date(2024, 1, 1)
TUESDAY = dt.date(2024, 1, 2)

# All payloads are synthetic test data, and most are intentionally malformed.
TICKER_JSON = '{"symbol": "AUSDT", "quoteVolume": "1.5"}'
CANDLE_JSON = json.dumps(make_payload_candle(MONDAY))
# X is a placeholder for a valid element.
BAD_ARRAYS = [None, "", " ", "null", "X", "[X", "[X]]", "[X] x", "[X]}", "[X][X]"]
BAD_ARRAYS += ["[X,]", "[X,null]", '[X,""]', "[[X]]"]
# JSON injection cases: these try to extend or close any wrapper the parser puts around the payload.
BAD_ARRAYS += [
    '[X],"x":1',
    '[X],"complete":true} garbage',
    '[],"entries":[X]',
    "[X],[X]",
    "[X],[]]}",
    '[X]],"x":[[]',
]


def assert_verdicts(spark, classify, expected):
    responses_df = make_dataframe(spark, "payload string", zip(expected)).selectExpr(
        "*", "200 AS http_status", "'A' AS symbol"
    )
    assert_rows_equal(
        classify(responses_df).select("payload", "verdict"), expected.items()
    )


def test_classifies_ticker_payloads(spark):
    valid_entries = [
        TICKER_JSON.replace('"1.5"', number)
        for number in ("0", "-2.5e-3", '"+1E5"', '"007"', '1, "x": [{"symbol": 5}]')
    ]
    invalid_entries = [
        TICKER_JSON.replace('"1.5"', value)
        for value in ("null", "NaN", '"NaN"', '"1d"', '" 1"', '"1\\n"', "true", "[1]")
    ]
    invalid_entries += [
        TICKER_JSON.replace('"AUSDT"', value) for value in ("5", "null", "{}", "'A'")
    ]
    invalid_entries += [TICKER_JSON.replace("symbol", "Symbol"), "{}"]
    expected = {" [ ]\n": "empty", **{f" [{entry}]\n": "ok" for entry in valid_entries}}
    expected |= {f"[{TICKER_JSON},{entry}]": "bad_payload" for entry in invalid_entries}
    expected |= {
        template and template.replace("X", TICKER_JSON): "bad_payload"
        for template in BAD_ARRAYS
    }
    assert_verdicts(spark, payloads.classify_tickers, expected)


def generate_mutations(text, count):
    """Yield fuzzed copies of the text with up to three substrings deleted, duplicated or replaced by JSON fragments."""
    rng = random.Random(0)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(mutated))
            end = min(start + rng.choice([0, 1, 1, 5, 44]), len(mutated))
            replacement = rng.choice(
                ["", mutated[start:end] * 2, *'[]{},:" 1\\\n', ",[]", ',"x":1', "null"]
            )
            mutated = mutated[:start] + replacement + mutated[end:]
        yield mutated


def strict_ticker_verdict(payload):
    def is_valid_entry(entry):
        volume = entry["quoteVolume"]
        is_number = type(volume) in (int, float) or re.fullmatch(
            r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", volume
        )
        return isinstance(entry["symbol"], str) and is_number

    try:
        entries = json.loads(payload)
        if isinstance(entries, list) and all(map(is_valid_entry, entries)):
            return "ok" if entries else "empty"
    except (ValueError, LookupError, TypeError):
        pass
    return "bad_payload"


def test_ticker_classification_matches_strict_parser(spark):
    expected = {
        payload: strict_ticker_verdict(payload)
        for payload in generate_mutations(f"[{TICKER_JSON}, {TICKER_JSON}]", 4000)
    }
    assert list(expected.values()).count("ok") > 100
    assert_verdicts(spark, payloads.classify_tickers, expected)


def test_parse_candles_preserves_literal_text_of_last_element(spark):
    unquoted_tokens = ["0.10", "1e3", "-0", "12345678901234567890.123456789", "true"]
    expected = {
        **dict(zip(unquoted_tokens, unquoted_tokens)),
        "1.50 ": "1.50",
        "null": None,
        '"1.0]"': "1.0]",
        '"\\u0000,[1"': "\0,[1",
    }
    payload = (
        "["
        + ",".join(CANDLE_JSON.replace('"0"]', f"{token}]") for token in expected)
        + "]"
    )
    parsed_df = payloads.parse_candles(
        make_dataframe(spark, "payload string", [(payload,)])
    )
    assert [row.ignore for row in parsed_df.collect()] == list(expected.values())


def test_classifies_candle_payloads(spark):
    valid_candles = [
        CANDLE_JSON.replace('"1.5"', number)
        for number in ("null", "-2", "1e-3", '"+1E5"')
    ]
    valid_candles += [
        CANDLE_JSON.replace('"0"]', scalar + "]")
        for scalar in ("null", "false", '"[\\"]"')
    ]
    valid_candles += [CANDLE_JSON.replace(", 7,", ', "0007",')]
    invalid_candles = [
        CANDLE_JSON.replace('"1.5"', value)
        for value in ('"n/a"', '"1,000.5"', '""', "01", "NaN", "true")
    ]
    invalid_candles += [
        CANDLE_JSON.replace(", 7,", f", {value},")
        for value in ("7.0", "-7", "null", "12345678901234")
    ]
    invalid_candles += [
        CANDLE_JSON.replace(', "0"]', suffix)
        for suffix in ("]", ", 0, 0]", ", []]", ", {}]")
    ]
    expected = {
        " [ ]\n": "empty",
        **{f" [\t{candle} ]\n": "ok" for candle in valid_candles},
    }
    expected |= {
        f"[{CANDLE_JSON},{candle}]": "bad_payload" for candle in invalid_candles
    }
    expected |= {
        template and template.replace("X", CANDLE_JSON): "bad_payload"
        for template in BAD_ARRAYS
    }
    assert_verdicts(spark, payloads.classify_candles, expected)


def test_detects_malformed_element_at_end_of_large_payload(spark):
    candles_json = ",".join([CANDLE_JSON] * 30_000)
    rows = [
        {"http_status": 200, "symbol": "A", "payload": f"[{candles_json}{suffix}]"}
        for suffix in ("", ",[]")
    ]
    classified_df = payloads.classify_candles(
        make_dataframe(spark, schemas.CANDLE_RESPONSES_SCHEMA, rows)
    )
    assert_rows_equal(
        classified_df.select("verdict", "elements"),
        [("ok", 30_000), ("bad_payload", None)],
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, f"{tmp_path}/a table", DAILY_SCHEMA, partition_by="day", required=["key"]
    )


def test_unwritten_table_is_empty_and_cannot_be_pinned(spark, table):
    assert table.append(make_dataframe(spark, DAILY_SCHEMA, [])) == 0
    assert_rows_equal(table.read(), [])
    for operation in (table.pin, table.read):
        with pytest.raises(LookupError):
            operation("audit")


def test_pinned_snapshot_is_immutable(spark, table):
    first_row = ("a", MONDAY, 1)
    second_row = ("a", MONDAY, 2)
    for row in (first_row, second_row):
        table.append(make_dataframe(spark, DAILY_SCHEMA, [row]))
        table.pin("audit")
    assert_rows_equal(table.read("audit"), [first_row])
    assert_rows_equal(table.read(), [first_row, second_row])
    assert_rows_equal(
        table.read_between(table.pinned("audit"), table.snapshot()), [second_row]
    )


def test_uncommitted_writes_are_not_visible(spark, table):
    table.draft(make_dataframe(spark, DAILY_SCHEMA, [("abandoned", MONDAY, 0)]))
    with pytest.raises(SparkRuntimeException, match="key must not be null"):
        table.append(
            make_dataframe(
                spark, DAILY_SCHEMA, [("refused", MONDAY, 0), (None, TUESDAY, 0)]
            ).repartition(2)
        )
    assert table.append(make_dataframe(spark, DAILY_SCHEMA, [("kept", None, 1)])) == 1
    assert_rows_equal(table.read(), [("kept", None, 1)])


def test_write_conflict_raises_and_preserves_concurrent_commit(spark, table):
    def merge_with_concurrent_write(existing_df, changes_df):
        table.append(make_dataframe(spark, DAILY_SCHEMA, [("faster", TUESDAY, 1)]))
        return changes_df

    with pytest.raises(RuntimeError, match="Another writer"):
        table.merge(
            make_dataframe(spark, DAILY_SCHEMA, [("slower", MONDAY, 1)]),
            merge_with_concurrent_write,
        )
    assert_rows_equal(table.read(), [("faster", TUESDAY, 1)])


def test_append_rejects_partitioning_change(spark, table):
    df = make_dataframe(spark, DAILY_SCHEMA, [("a", MONDAY, 1)])
    table.append(df)
    with pytest.raises(ValueError, match="partitioning"):
        Table(spark, table.path, DAILY_SCHEMA, partition_by="n").append(df)
    assert table.read().count() == 1


def test_append_is_idempotent_for_repeated_token(spark, table):
    df = make_dataframe(spark, DAILY_SCHEMA, [("a", MONDAY, 1)])
    assert [table.append(df, token) for token in "xxy"] == [1, 0, 1]


def test_progress_is_tracked_per_writer(spark, table):
    df = make_dataframe(spark, DAILY_SCHEMA, [("a", MONDAY, 1)])
    assert [
        table.append(df, token) for token in ("one/1", "two/1", None, "one/1", "one/2")
    ] == [1, 1, 1, 0, 1]
    assert table.snapshot().progress == {"one": "2", "two": "1"}


def test_snapshot_finds_latest_commit_across_commit_log_directories(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "NOTES_PER_FOLDER", 1)
    for _ in range(11):
        snapshot = table.snapshot()
        table.commit(
            tables.StagedWrite(snapshot.version, table.next_version(snapshot), [])
        )
    Path(table.path, "_commits", "12").mkdir()
    assert table.snapshot().version == 11


def test_read_and_write_do_not_modify_spark_conf(spark, table, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "set", Mock(side_effect=AssertionError))
    Table(spark, table.path, DAILY_SCHEMA, partition_by="day").append(
        make_dataframe(spark, DAILY_SCHEMA, [("a", MONDAY, 1)])
    )
    assert table.read().count() == 1


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.append(
        make_dataframe(
            spark,
            DAILY_SCHEMA,
            [("a", MONDAY, 1), ("a", TUESDAY, 1), ("b", TUESDAY, 1), ("a", None, 1)],
        )
    )
    pre_merge_df = table.read()
    changes_df = make_dataframe(
        spark, DAILY_SCHEMA, [("a", TUESDAY, 2), ("a", None, 2)]
    )
    assert table.merge(changes_df, partial(upsert, keys=["key", "day"])) == 3

    expected = [("a", MONDAY, 1), ("a", TUESDAY, 2), ("b", TUESDAY, 1), ("a", None, 2)]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(read_path(spark, table.path).select(DAILY_SCHEMA.names), expected)
    assert_rows_equal(pre_merge_df.select("n").distinct(), [(1,)])
    assert "version=1/day=2024-01-01" in table.snapshot().folders
    assert len(table.unused_folders()) == 2


def test_replaced_data_is_unreferenced_unless_pinned(spark, table):
    for n in (1, 2, 3):
        table.replace(make_dataframe(spark, DAILY_SCHEMA, [("a", MONDAY, n)]))
        table.pin("first")
    assert_rows_equal(table.read(), [("a", MONDAY, 3)])
    assert table.unused_folders() == [f"{table.path}/version=2/day=2024-01-01"]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    schema = schemas.struct(
        text=schemas.STRING, number=schemas.DOUBLE, time=schemas.TIMESTAMP
    )
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "two\nlines",
        "c\r\nd",
        "back\\slash",
        "#é😀",
        '""',
        "\0",
        "a\0b",
    ]
    rows = [
        (text, 0.1 + 0.2, dt.datetime(2025, 3, 9, 2, 59, 59, 999_000)) for text in texts
    ]
    rows += [("extremes", 5e-324, None), (None, None, None)]
    export = csv_files.CsvExport(spark, str(tmp_path), schema)
    export.replace(make_dataframe(spark, schema, rows).coalesce(1))
    assert_rows_equal(export.read(), rows)


def test_load_seed_overwrites_lookup_table(spark, tmp_path):
    lookup_table = Table(spark, f"{tmp_path}/lookup", schemas.VALID_DOMAINS_SCHEMA)
    seed_path = tmp_path / "seed.csv"
    for content in (
        "valid_domain\n@old.example\n",
        "valid_domain\r\n @New.example\r\n",
    ):
        seed_path.write_bytes(content.encode())
        assert csv_files.load_seed(str(seed_path), lookup_table) == 1
    assert_rows_equal(lookup_table.read(), [(" @New.example",)])


def test_discovers_shards_in_directories_and_catalog(spark, tmp_path):
    spark.sql("CREATE DATABASE shards")
    for name in ("day_01", "day_02", "day_011", "other_01"):
        spark.range(1).write.option("path", f"{tmp_path}/{name}").saveAsTable(
            f"shards.{name}"
        )
    assert list(shards.find_folder_tables(spark, str(tmp_path), "DAY%")) == [
        "day_01",
        "day_011",
        "day_02",
    ]
    assert list(shards.find_folder_tables(spark, str(tmp_path), "day.0.")) == []
    assert list(shards.find_catalog_tables(spark, "SH%", "day_0_", exclude="%2")) == [
        "shards.day_01"
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    assert Path(scratch.new_scratch_path(spark, "job")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = scratch.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(mock_spark)
