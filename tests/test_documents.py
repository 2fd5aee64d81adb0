"""Tests for reading and parsing match documents. The malformed payloads are synthetic."""

import codecs
import gzip
import json

import pytest
from pyspark.sql.functions import array_size

from matchlake.analytics.schema_drift import field_census
from matchlake.errors import NoDataError
from matchlake.sources import schemas
from matchlake.sources.documents import parse_documents, explode_player_entries
from matchlake.sources.raw_input import read_raw_input, write_json_files
from tests.builders import (
    make_match_document,
    entries,
    make_participant_entry,
    make_df,
    make_raw_df,
    run_copy,
)
from tests.compare import collect_sorted_rows


def test_only_single_complete_json_object_is_readable(spark):
    text = make_match_document()
    readable = [
        text,
        f" \n{text}\r\n",
        json.dumps(json.loads(text), indent=2),
        "{}",
        '{"info": 3}',
    ]
    unreadable = [
        *(
            "",
            " ",
            "null",
            "7",
            '"text"',
            "<html></html>",
            "{'info': {}}",
            '{"info": NaN}',
        ),
        *(
            text[:-1],
            text[:200],
            text + "}",
            text + " x",
            text * 2,
            f"{text},{text}",
            f"[{text}]",
        ),
        *(
            text + '],"x":[1',
            text + '],"envelope_closed":true} junk',
            text + ",{}]}",
            text + ",",
        ),
    ]
    parsed_df = parse_documents(make_raw_df(spark, *readable, *unreadable))
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "source_key", "readable", "match_id")
    ] == [
        *[(True, "M1")] * 3,
        *[(True, None)] * 2,
        *[(False, None)] * len(unreadable),
    ]


def test_invalid_number_becomes_null_without_affecting_other_fields(spark):
    conversions = [
        *[(7, 7), ("7", 7), (7.9, 7), ("7.9", 7), (-7.9, -7), (1e3, 1000)],
        *[(2**31 - 1, 2**31 - 1), (2**31, None), (1e300, None)],
        *[
            ("n/a", None),
            ("", None),
            (None, None),
            (True, None),
            ([7], None),
            ({"a": 7}, None),
        ],
    ]
    payloads = [
        make_match_document(participants=[make_participant_entry(1, kills=value)])
        for value, _ in conversions
    ]
    parsed_df = explode_player_entries(parse_documents(make_raw_df(spark, *payloads)))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            parsed_df, "source_key", "kills", "deaths", "queue_id"
        )
    ] == [(expected, 2, 420) for _, expected in conversions]


def test_duplicate_json_keys_do_not_break_type_conversion(spark):
    text = make_match_document(
        participants=[make_participant_entry(1, kills="7", win="true")], queueId="420"
    )
    duplicate_keys = '"z": 1, "z": 2, '
    payloads = [
        text.replace(field, duplicate_keys + field)
        for field in ('"info"', '"queueId"', '"win"')
    ]
    parsed_df = explode_player_entries(parse_documents(make_raw_df(spark, *payloads)))
    assert (
        collect_sorted_rows(parsed_df, "queue_id", "kills", "won")
        == [(420, 7, True)] * 3
    )


def test_trims_only_ascii_spaces_from_identifiers(spark):
    player = make_participant_entry(
        1, puuid=" \tp ", championName=" Kappa\u00a0 ", summonerName=" N ", win="true"
    )
    parsed_df = parse_documents(
        make_raw_df(
            spark, make_match_document(" M1 ", gameMode=" X ", participants=[player])
        )
    )
    columns = (
        "match_id",
        "game_mode",
        "puuid",
        "champion_name",
        "summoner_name",
        "won",
    )
    assert collect_sorted_rows(explode_player_entries(parsed_df), *columns) == [
        ("M1", " X ", "\tp", "Kappa\u00a0", " N ", True)
    ]


def test_preserves_all_elements_of_participants_array(spark):
    cases = [
        [],
        None,
        "none",
        {"0": make_participant_entry(1)},
        [None, 5, make_participant_entry(1)],
        entries(17),
    ]
    parsed_df = parse_documents(
        make_raw_df(
            spark, *[make_match_document(participants=value) for value in cases]
        )
    )
    sizes = collect_sorted_rows(parsed_df.select("source_key", array_size("players")))
    assert [size for _, size in sizes] == [0, None, None, None, 3, 17]


def test_json_files_round_trip_unchanged(spark, tmp_path):
    payloads = [
        make_match_document(),
        '{\r\n  "name": "한 \U0001f600"\n}\n',
        "cut off {",
    ]
    output_dir = tmp_path / "with space"
    assert (
        write_json_files(make_raw_df(spark, *payloads, "", " \n"), str(output_dir)) == 5
    )
    assert collect_sorted_rows(read_raw_input(spark, str(output_dir)), "payload") == [
        (p,) for p in sorted(payloads)
    ]


def test_invalid_utf8_file_is_marked_unreadable(spark, tmp_path):
    (tmp_path / "noise.json").write_bytes(b'{"info": \xff\xfe\x00')
    assert collect_sorted_rows(
        parse_documents(read_raw_input(spark, str(tmp_path))), "readable"
    ) == [(False,)]


def test_glob_reads_plain_gzipped_and_bom_prefixed_files(spark, tmp_path):
    payload = make_match_document().encode()
    contents = {
        "a/plain.json": payload,
        "a/marked.json": codecs.BOM_UTF8 + payload,
        "b/packed.json.gz": gzip.compress(codecs.BOM_UTF8 + payload),
        "b/cut off.json.gz": gzip.compress(payload)[:40],
        "b/blank.json.gz": gzip.compress(b" "),
        "b/left out.tmp": payload,
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    raw_df = read_raw_input(spark, f"{tmp_path}/*/*.{{json,json.gz}}")
    assert collect_sorted_rows(raw_df, "payload") == [
        (None,),
        *[(make_match_document(),)] * 3,
    ]
    with pytest.raises(NoDataError):
        read_raw_input(spark, f"{tmp_path}/*/*.xml")


def test_reads_single_file_or_either_bronze_table(spark, tmp_path):
    (tmp_path / "one.json").write_text(make_match_document())
    copies_df = make_df(
        spark, schemas.BRONZE_RUN_COPIES, [run_copy("name", "key", "{}")]
    )
    copies_df.write.parquet(str(tmp_path / "copies"))
    copies_df.drop("object_name").write.parquet(str(tmp_path / "stored"))

    assert collect_sorted_rows(
        read_raw_input(spark, str(tmp_path / "one.json")), "payload"
    ) == [(make_match_document(),)]
    assert collect_sorted_rows(read_raw_input(spark, str(tmp_path / "copies"))) == [
        ("name", "{}")
    ]
    assert collect_sorted_rows(read_raw_input(spark, str(tmp_path / "stored"))) == [
        ("key", "{}")
    ]
    with pytest.raises(NoDataError):
        read_raw_input(spark, str(tmp_path / "nothing"))


def test_field_census_counts_nested_fields(spark):
    payloads = [
        '{"info": {"gameVersion": "1"}, "a": [[1, "2"], [{"b": null}], [], 3.5e999], "c": {}}',
        '{"info": {"gameVersion": "1"}, "a": [true, 4, 5]}',
        r'{"info": {"gameVersion": 2}, "\ud800": 1}',
        *("{}", "[1]", '{"a": NaN}', ""),
    ]
    assert collect_sorted_rows(field_census(make_raw_df(spark, *payloads))) == [
        (None, "?", "number", 1, 1, 0.5),
        (None, "info.gameVersion", "number", 1, 1, 0.5),
        ("1", "a[]", "boolean", 1, 1, 0.5),
        ("1", "a[]", "number", 3, 2, 1.0),
        ("1", "a[][]", "number", 1, 1, 0.5),
        ("1", "a[][]", "string", 1, 1, 0.5),
        ("1", "a[][].b", "null", 1, 1, 0.5),
        ("1", "info.gameVersion", "string", 2, 2, 1.0),
    ]


def test_field_census_handles_deep_nesting_and_duplicate_keys(spark):
    depth = 30_000
    nested_json = '{"info": {"gameVersion": "1"}, "d": %s"]"%s}' % (
        "[" * depth,
        "]" * depth,
    )
    payloads = [
        nested_json,
        '{"z": 1, "z": {"y": [null]}}',
        nested_json[:-1],
        nested_json + "}",
        '{"a": [1}]',
        "{} {}",
    ]
    assert collect_sorted_rows(field_census(make_raw_df(spark, *payloads))) == [
        (None, "z.y[]", "null", 1, 1, 1.0),
        ("1", "d" + "[]" * depth, "string", 1, 1, 1.0),
        ("1", "info.gameVersion", "string", 1, 1, 1.0),
    ]
