"""Tests for loading JSON Lines exports. The invalid records in this module are synthetic."""

import json
import random
import re
from datetime import UTC, datetime

import pyarrow as pa

from postlens.plans.ingest import load_exports
from postlens.queries.changes import load_post_exports
from postlens.schema import POST_COLUMNS
from tests import brute_force

PAYLOAD_CASES = {
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    '[{"id": 1}]': "malformed",
    '{"id": 1': "malformed",
    '{"id": 1} trailing': "malformed",
    '{"id": 1}}': "malformed",
    '{"id": 1}]': "malformed",
    '{"id": 1}, {"id": 2}': "malformed",
    '{"id": 1}, "more": 2': "malformed",
    "{'id': 1}": "malformed",
    '{"id": 01}': "malformed",
    '{"id": 1, "extra": NaN}': "malformed",
    '{"id": 1, "lang": "raw\ttab"}': "malformed",
    "{}": "bad_id",
    '{"ID": 1}': "bad_id",
    '{"id": null}': "bad_id",
    '{"id": "1"}': "bad_id",
    '{"id": 1.0}': "bad_id",
    '{"id": 1e3, "lang": 5}': "bad_id",
    '{"id": 9223372036854775808}': "bad_id",
    '{"id": 3, "desc_image": false}': "bad_field",
    '{"id": 3, "username": {"a": 1}}': "bad_field",
    '{"id": 3, "username": {"a": 1, "a": 2}}': "bad_field",
    '{"id": 3, "followers": "7"}': "bad_field",
    '{"id": 3, "created_at": "2023-02-29 00:00:00"}': "bad_field",
    '{"id": 3, "created_at": "2023-02-28 24:00:00"}': "bad_field",
    '{"id": 3, "created_at": "2023-02-28 23:59:60"}': "bad_field",
    '{"id": 3, "updated_at": "2023-02-28T00:00:00"}': "bad_field",
    '{"id": 3, "updated_at": "2023-02-28 00:00:00\\n"}': "bad_field",
    '{"id": 4, "lang": "first"}': "superseded",
    ' {"extra": {"id": "x"}, "lang": " \\u00e9 ", "id": 4, "full_name": null} ': "loaded",
    '{"id": 4, "lang": 1}': "bad_field",
    '{"id": -9223372036854775808, "created_at": "2024-02-29 23:59:59"}': "loaded",
    '{"id": 5, "lang": "en", "lang": "en", "username": "7", "full_name": ""}': "loaded",
}


def decode(payload: str | None) -> str | dict:
    """Parse a payload with Python's json module and return the post or its error status."""

    def is_int64(value) -> bool:
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        fields = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    if not is_int64(fields.get("id")):
        return "bad_id"
    post = {name: fields.get(name) for name in POST_COLUMNS}
    for name, value in post.items():
        if value is None:
            continue
        if not (
            is_int64(value) if name in ("id", "followers") else isinstance(value, str)
        ):
            return "bad_field"
        if name.endswith("_at"):
            try:
                timestamp = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value)[0]
                post[name] = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
            except (TypeError, ValueError):
                return "bad_field"
    return post


def assert_agrees_with_python(result, lines: list[dict]) -> None:
    expected, seen_ids = {}, set()
    for line in sorted(lines, key=lambda line: -line["line_id"]):
        decoded = decode(line["payload"])
        row = {
            "line_id": line["line_id"],
            "status": decoded,
            **dict.fromkeys(POST_COLUMNS),
        }
        if isinstance(decoded, dict):
            is_latest = decoded["id"] not in seen_ids
            row |= (
                {"status": "loaded", **decoded}
                if is_latest
                else {"status": "superseded"}
            )
            seen_ids.add(decoded["id"])
        expected[line["line_id"]] = row
    rows = result.toArrow().to_pylist()
    assert len(rows) == len(lines)
    assert {row["line_id"]: row for row in rows} == expected


def make_lines_table(payloads) -> pa.Table:
    return pa.table({"line_id": range(len(payloads)), "payload": list(payloads)})


def test_loads_valid_records_and_quarantines_invalid_records(spark, store):
    result = load_exports(store, spark.createDataFrame(make_lines_table(PAYLOAD_CASES)))
    assert (
        dict(
            zip(
                PAYLOAD_CASES,
                [row.status for row in result.orderBy("line_id").collect()],
            )
        )
        == PAYLOAD_CASES
    )
    assert_agrees_with_python(result, make_lines_table(PAYLOAD_CASES).to_pylist())

    assert store.read("posts").columns == list(POST_COLUMNS)
    languages = dict(store.read("posts").select("id", "lang").collect())
    assert languages == {4: " é ", 5: "en", -(2**63): None}
    valid_statuses = ("loaded", "superseded")
    rejected = {
        line: status
        for line, status in PAYLOAD_CASES.items()
        if status not in valid_statuses
    }
    assert (
        dict(store.read("quarantine").select("payload", "status").collect()) == rejected
    )


def test_fuzzed_payloads_match_python_parser(spark, store):
    rng, payloads = random.Random(3), []
    for post_id in range(3_000):
        post = {
            "id": post_id,
            "lang": "en",
            "x": [1, {}],
            "created_at": "2024-02-29 10:00:00",
        }
        chars = list(json.dumps(post))
        for _ in range(rng.randint(0, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*"{}[]\",:\\'. -e0139\t", ""]
            )
        payloads.append("".join(chars))
    lines = make_lines_table(payloads)
    assert_agrees_with_python(
        load_exports(store, spark.createDataFrame(lines)), lines.to_pylist()
    )


def test_export_dataset_matches_python_parser(spark, medium_dir):
    lines = brute_force.rows(medium_dir, "post_exports")
    assert_agrees_with_python(load_post_exports(spark, medium_dir), lines)
