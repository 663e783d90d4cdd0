"""Tests for reading day files and user pages. All files are synthetic, some deliberately corrupt."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from tests.builders import (
    epoch_ts,
    make_delivery,
    make_df,
    message,
    reaction,
    write_files,
)
from tests.compare import assert_rows_equal
from tests.odd_export import MALFORMED_CONTENTS
from threadlake.functions.json_arrays import parse_objects
from threadlake.operators.profiling import build_field_inventory
from threadlake.schemas import DELIVERY_SCHEMA, MESSAGE_SCHEMA, USER_SCHEMA
from threadlake.sources.day_files import read_records
from threadlake.sources.deliveries import (
    read_deliveries,
    read_with_inferred_schema,
    read_lines,
)
from threadlake.sources.user_files import get_corrupt_pages, parse_pages, read_users

DAY_FILE = "general/2021-01-01.json"


def _serialize_json_variants(objects: list[dict]) -> list[str]:
    one_per_line = "[\n" + ",\n".join(map(json.dumps, objects)) + "\n]"
    return [
        json.dumps(objects),
        json.dumps(objects, indent=2, ensure_ascii=False),
        one_per_line,
    ]


def test_parsing_is_independent_of_json_formatting(spark):
    objects = [
        message(text='say "é"\n'),
        message(user="U2", reactions=[reaction("up", "U1")]),
    ]
    deliveries = [
        make_delivery(n, f"c{n}/2021-01-01.json", text)
        for n, text in enumerate(_serialize_json_variants(objects))
    ]
    records_df = read_records(make_df(spark, DELIVERY_SCHEMA, deliveries)).select(
        "user", "text", "reactions"
    )
    assert_rows_equal(
        records_df,
        [("U1", 'say "é"\n', None), ("U2", "hello", [(1, "up", ["U1"])])] * 3,
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_record = {
        "reply_count": "abc",
        "reactions": "bad",
        "blocks": [],
        "text": "kept",
        "ts": epoch_ts(0),
    }
    records_df = read_records(
        make_df(
            spark, DELIVERY_SCHEMA, [make_delivery(1, DAY_FILE, [mistyped_record, {}])]
        )
    )
    assert_rows_equal(
        records_df.select("reply_count", "reactions", "text"), [(None, None, "kept")]
    )


def test_nested_type_mismatch_does_not_affect_later_fields_or_records(spark):
    values = [
        [1, {"text": "in"}],
        [[{"ts": "2"}]],
        [{"users": {"user": "X"}}],
        [{"count": [{}]}],
    ]
    objects = [
        {"reply_count": value, "reactions": value, "text": "kept", "user": "U1"}
        for value in values
    ]
    records_df = read_records(
        make_df(spark, DELIVERY_SCHEMA, [make_delivery(1, DAY_FILE, objects)])
    )
    expected = [(None, "kept", "U1", None)] * len(values)
    assert_rows_equal(records_df.select("reply_count", "text", "user", "ts"), expected)


def test_uses_only_latest_delivery_even_if_corrupt(spark):
    deliveries = [
        make_delivery(9, DAY_FILE, [message(text="early")], on_day=1),
        make_delivery(2, DAY_FILE, [message(text="tie, lower id")], on_day=2),
        make_delivery(3, DAY_FILE, [message(text="tie, higher id")], on_day=2),
        make_delivery(4, "other/2021-01-01.json", [message()], on_day=1),
        make_delivery(5, "other/2021-01-01.json", "[{", on_day=2),
    ]
    assert_rows_equal(
        read_records(make_df(spark, DELIVERY_SCHEMA, deliveries)).select("text"),
        [("tie, higher id",)],
    )


def test_reads_directory_of_day_files(spark, tmp_path):
    contents = {
        "2021/2021-01-31.json": [message(text="digits")],
        "c++ 100% é/2021-02-01.json": [message(text="é")],
        "2021/2021-02-30.json": [message()],
        "users.json": [{"id": "U1", "user": "U1"}],
    }
    records_df = read_records(read_deliveries(spark, write_files(tmp_path, contents)))
    assert_rows_equal(
        records_df.select("channel_name", "file_date", "month", "text"),
        [
            ("2021", date(2021, 1, 31), "2021-01", "digits"),
            ("c++ 100% é", date(2021, 2, 1), "2021-02", "é"),
        ],
    )


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    excluded_paths = ["general/2021-02-01.json", "other/2021-01-01.json"]
    source_dir = write_files(
        tmp_path, dict.fromkeys([DAY_FILE, *excluded_paths], [message()])
    )
    deliveries_df = read_deliveries(spark, source_dir)
    for path in excluded_paths:
        (tmp_path / path).unlink()
    assert len(read_records(deliveries_df, ["general"], ["2021-01"]).collect()) == 1


def test_channel_and_month_filters_prune_file_listing(spark, tmp_path):
    paths = ["a,{b}*/2021-01-01.json", "a,{b}*/2021-02-01.json", "a/2021-01-01.json"]
    source_dir = write_files(tmp_path, dict.fromkeys(paths, [message()]))
    deliveries_df = read_deliveries(
        spark, source_dir, ["a,{b}*", "absent"], ["2021-01"]
    )
    assert len(deliveries_df.inputFiles()) == 1
    assert_rows_equal(deliveries_df.select("path"), [(paths[0],)])
    for filters in ((["absent"], None), ([], None), (None, []), (["a"], ["1999-01"])):
        assert read_deliveries(spark, source_dir, *filters).isEmpty()


def test_schema_inference_exposes_undeclared_fields(spark, tmp_path):
    source_dir = write_files(tmp_path, {DAY_FILE: [message(edited={"user": "U2"})]})
    assert_rows_equal(
        read_with_inferred_schema(spark, source_dir).select("edited.user"), [("U2",)]
    )


def test_filter_matching_no_files_returns_empty_df_with_same_schema(spark):
    deliveries_df = make_df(
        spark, DELIVERY_SCHEMA, [make_delivery(1, DAY_FILE, [message()])]
    )
    for filters in ({"channels": ["eral"]}, {"months": ["2021-02"]}, {"channels": []}):
        result_df = read_records(deliveries_df, **filters)
        assert (
            result_df.isEmpty()
            and result_df.schema == read_records(deliveries_df).schema
        )


def test_missing_source_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_deliveries(spark, str(tmp_path / "absent"))


def test_content_other_than_array_of_objects_is_corrupt(spark):
    contents = [*MALFORMED_CONTENTS, " [ ] ", '\n[{"id": "U1"}, {}]\n']
    pages_df = make_df(
        spark,
        DELIVERY_SCHEMA,
        [make_delivery(n, "page", text) for n, text in enumerate(contents)],
    )
    assert_rows_equal(
        get_corrupt_pages(parse_pages(pages_df)).select("content"),
        zip(MALFORMED_CONTENTS),
    )
    assert_rows_equal(read_users(pages_df).select("id"), [("U1",)])


def test_corruption_detection_matches_strict_parser_on_fuzzed_json(spark):
    rng = random.Random(8)
    nested_message = message(
        reactions=[reaction("up", "U2")], reply_count=12, blocks=[{"a": ["b,", 1]}]
    )
    valid_json = json.dumps([nested_message, message(text='x, "y"}')])
    contents = []
    for _ in range(20_000):
        offset = rng.randrange(len(valid_json))
        noise = "".join(rng.choices('[]{}",:\\\n0-.e x', k=rng.randrange(3)))
        contents.append(
            valid_json[:offset] + noise + valid_json[offset + rng.randrange(3) :]
        )

    def is_object_array(content: str) -> bool:
        try:
            value = json.loads(content)
        except ValueError:
            return False
        return isinstance(value, list) and all(
            isinstance(entry, dict) for entry in value
        )

    files_df = make_df(spark, "content string", zip(contents))
    valid_df = files_df.filter(parse_objects("content", MESSAGE_SCHEMA).isNotNull())
    assert {row.content for row in valid_df.collect()} == set(
        filter(is_object_array, contents)
    )


def test_users_file_with_one_object_per_line_is_splittable(spark, tmp_path):
    users = [
        {"id": "U1", "name": "ana"},
        {"name": "no id"},
        {"id": "U2", "tz_offset": "x"},
    ]
    source_dir = write_files(
        tmp_path, {"users.json": _serialize_json_variants(users)[-1]}
    )
    whole_file_df = read_users(read_deliveries(spark, f"{source_dir}/users.json"))
    assert_rows_equal(read_users(read_lines(spark, source_dir)), whole_file_df)
    assert get_corrupt_pages(parse_pages(read_lines(spark, source_dir))).isEmpty()
    assert_rows_equal(
        whole_file_df.select("id", "name", "tz_offset"),
        [("U1", "ana", None), ("U2", None, None)],
    )


def test_corrupt_line_does_not_affect_other_lines(spark, tmp_path):
    corrupt_lines = ['{"id": "U3"},{"id": "U4"}', '[{"id": "U5"}', '{"id":', '"U6"}']
    lines = [
        "[",
        ' \t{"id": "U1"}, \r[{"id": "U2"}, {"id": "U2"}]',
        *corrupt_lines,
        "",
        "],",
    ]
    lines_df = read_lines(
        spark, write_files(tmp_path, {"users.json": "\n".join(lines)})
    )
    assert_rows_equal(read_users(lines_df).select("id"), zip(["U1", "U2", "U2"]))
    assert_rows_equal(
        get_corrupt_pages(parse_pages(lines_df)).select("content"), zip(corrupt_lines)
    )


def test_field_inventory_detects_every_json_type(spark):
    literals_by_type = {
        "null": ["null"],
        "boolean": ["true", "false"],
        "number": ["0", "-1.5", "1e400", "9" * 60],
        "string": ['""', '"1"', '"null"', '"[]"'],
        "array": ["[]", '[1, "a", {}]'],
        "object": ["{}", '{"a": {"b": null}}'],
    }
    content = ", ".join(
        f'{{"x": {value}}}'
        for literals in literals_by_type.values()
        for value in literals
    )
    inventory_df = build_field_inventory(
        make_df(spark, DELIVERY_SCHEMA, [make_delivery(1, "f", f"[{content}]")]),
        USER_SCHEMA,
    )
    assert_rows_equal(
        inventory_df,
        [
            ("x", json_type, len(literals), 1, False)
            for json_type, literals in literals_by_type.items()
        ],
    )
