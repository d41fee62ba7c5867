"""Tests that the delivered records table preserves all values under schema evolution. All dumps are synthetic."""

import json

from quotemill.jobs.delivered_records import DeliveredRecords, schema_evolution_load
from quotemill.operators import sql
from tests.support import assert_same_rows, get_file_mtimes, make_df, parse_utc


def flatten_json(node, path: str = "") -> list[tuple]:
    if isinstance(node, (dict, list)):
        children = node.items() if isinstance(node, dict) else enumerate(node)
        escaped_children = (
            (str(key).replace("~", "~0").replace("/", "~1"), child)
            for key, child in children
        )
        return [
            leaf
            for segment, child in escaped_children
            for leaf in flatten_json(child, f"{path}/{segment}")
        ]
    if isinstance(node, bool):
        return [(path, "boolean", json.dumps(node), None)]
    if isinstance(node, str):
        return [(path, "string", node, None)]
    return [] if node is None else [(path, "number", None, float(node))]


def flatten_dumps(dumps: list[tuple[int, str]]) -> list[tuple]:
    records = (
        (dump_id, *entry)
        for dump_id, payload in dumps
        for entry in enumerate(json.loads(payload), 1)
    )
    return [
        (dump_id, record_no, *leaf)
        for dump_id, record_no, record in records
        for leaf in flatten_json(record)
    ]


def test_reports_new_fields_and_types_once_without_rewriting_files(spark, tmp_path):
    def load_dump(dump_id: int):
        return table.load(
            make_df(
                spark,
                "json_dumps",
                [(dump_id, "f", parse_utc("2024-03-01"), payloads[dump_id])],
            ),
            dump_id,
        )

    table = DeliveredRecords(spark, str(tmp_path))
    payloads = [
        '[{"p": "1.0", "gone": null}]',
        '[{"p": "x", "p": 1e2, "a/~": [[true, {}], {"": " "}]}, {"p": ""}]',
    ]
    assert_same_rows(load_dump(0), [("/p", "string")])
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        assert_same_rows(
            load_dump(1),
            [("/p", "number"), ("/a~1~0/*/*", "boolean"), ("/a~1~0/*/", "string")],
        )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(table.values(), flatten_dumps(list(enumerate(payloads))))
    assert_same_rows(
        table.records().selectExpr("record:p::string"), [("1.0",), ("100.0",), ("",)]
    )
