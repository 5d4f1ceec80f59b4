"""Plain Python reference implementations that compute the expected output of the JSON jobs row by row."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import groupby, pairwise

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
LEAF_KINDS = JSON_TYPES | {
    int: "integer",
    float: "float",
    dict: "empty_object",
    list: "empty_array",
}


def parse_json_object(text: str | None) -> dict | None:
    """Parse text as a strict JSON object, returning None if it is invalid or not an object."""
    with suppress(TypeError, ValueError):
        value = json.loads(text, parse_constant=int)
        return value if isinstance(value, dict) else None
    return None


def canonical_json(value: object) -> str:
    """Serialize a value to JSON with sorted keys for comparison; 1 and 1.0 remain distinct."""
    return json.dumps(value, sort_keys=True)


def decode_typed_item(item: dict | None) -> dict | None:
    """Decode a DynamoDB item to plain values, returning None if it is missing or a number overflows."""
    with suppress(OverflowError):
        return None if item is None else _unwrap_typed_value({"M": item})
    return None


def walk_json(
    value: object, path: str = "", number_positions: bool = True
) -> Iterator[tuple[str, object]]:
    """Recursively yield the path and value of every descendant of a JSON value."""
    children = []
    if isinstance(value, dict):
        children = [
            (name.replace("~", "~0").replace("/", "~1"), child)
            for name, child in value.items()
        ]
    if isinstance(value, list):
        children = [
            (index if number_positions else "*", child)
            for index, child in enumerate(value)
        ]
    for segment, child in children:
        yield f"{path}/{segment}", child
        yield from walk_json(child, f"{path}/{segment}", number_positions)


def decoded_leaves(feed: list[dict]) -> Iterator[tuple]:
    for record in feed:
        for path, value in walk_json(
            decode_typed_item(parse_json_object(record["new_image"]))
        ):
            if not (value and isinstance(value, dict | list)):
                text = str(value) if isinstance(value, str | int) else None
                float_hex = value.hex() if isinstance(value, float) else None
                yield record["sequence_number"], record["batch_id"], path, LEAF_KINDS[
                    type(value)
                ], text, float_hex


def landed_envelopes(feed: list[dict]) -> Iterator[tuple]:
    for record in feed:
        has_image = (
            record["new_image"] is not None
            and parse_json_object(record["new_image"]) != {}
        )
        user_id, payload, attr_count = _split_key(
            parse_json_object(record["new_image" if has_image else "item_keys"])
        )
        if user_id and record["event_name"] is not None:
            cdc_type = {"INSERT": "I", "REMOVE": "D"}.get(record["event_name"], "U")
            ids = (record["sequence_number"], record["batch_id"])
            ts = record["received_at"]
            yield *ids, user_id, cdc_type, ts.isoformat(
                " ", "seconds"
            ), payload, attr_count, *_date_parts(ts)


def landed_wire_records(batches: list[dict]) -> Iterator[tuple]:
    for batch in batches:
        records = (parse_json_object(batch["body"]) or {}).get("Records")
        for index, record in enumerate(records if isinstance(records, list) else []):
            match record:
                case {"eventName": str(event_name), "dynamodb": dict(stream_record)}:
                    raw_seq = stream_record.get("SequenceNumber")
                    image = stream_record.get("NewImage")
                    seq = (
                        str(int(raw_seq))
                        if isinstance(raw_seq, str) and re.fullmatch("[0-9]+", raw_seq)
                        else None
                    )
                    row = batch | {
                        "sequence_number": seq,
                        "event_name": event_name,
                        "new_image": None,
                    }
                    row["item_keys"] = json.dumps(
                        stream_record.get("Keys") if image in (None, {}) else image
                    )
                    for _, _, *envelope_fields in landed_envelopes([row]):
                        yield batch["batch_id"], index, seq, *envelope_fields


def wire_history(batches: list[dict]) -> Iterator[tuple]:
    versions_by_user = defaultdict(dict)
    for batch_id, index, seq, user_id, cdc_type, _, payload, *_ in sorted(
        landed_wire_records(batches)
    ):
        with suppress(TypeError, ValueError):
            versions_by_user[user_id].setdefault(
                int(seq),
                (
                    cdc_type,
                    *_parse_tracked_attributes(json.loads(payload)),
                    batch_id,
                    index,
                ),
            )
    for user_id, versions in versions_by_user.items():
        for seq, next_seq in pairwise([*map(str, sorted(versions)), None]):
            yield user_id, seq, *versions[int(seq)], next_seq, next_seq is None


def missing_records(lines: list[dict]) -> Iterator[tuple]:
    def group_by_content(sink: str) -> dict[str, list[tuple]]:
        groups = defaultdict(list)
        sink_lines = [
            line | {"sink": "parquet"}
            for line in _filter_storable_lines(lines)
            if line["sink"] == sink
        ]
        for _, *row in converted_lines(sink_lines):
            payload = json.loads(
                row[3] or "null", parse_int=Fraction, parse_float=Fraction
            )
            groups[
                json.dumps([*row[:3], payload], sort_keys=True, default=repr)
            ].append(row)
        return groups

    parquet_records = group_by_content("parquet")
    for content_key, rows in group_by_content("json").items():
        if content_key not in parquet_records:
            yield *min(rows, key=lambda row: row[-3:]), len(rows)


def buffer_flushes(lines: list[dict]) -> Iterator[tuple]:
    partitions = defaultdict(list)
    flush_interval = timedelta(seconds=60)
    for line in sorted(
        _filter_storable_lines(lines),
        key=lambda line: (line["arrived_at"], line["line_id"]),
        reverse=True,
    ):
        for unit_bytes in (1024, 1024**2):
            partitions[unit_bytes, line["sink"], line["arrived_at"].date()].append(line)
    for (unit_bytes, sink, _), pending in partitions.items():
        while pending:
            first = pending[-1]
            max_bytes = unit_bytes * (1 if sink == "json" else 64)
            size = 0
            count = 0
            while (
                pending
                and size < max_bytes
                and pending[-1]["arrived_at"] < first["arrived_at"] + flush_interval
            ):
                last = pending.pop()
                size = size + len(last["line_text"].encode()) + 1
                count = count + 1
            flush = (
                (last["arrived_at"], "size")
                if size >= max_bytes
                else (first["arrived_at"] + flush_interval, "time")
            )
            yield unit_bytes, first["line_id"], sink, first[
                "arrived_at"
            ], *flush, count, size


def converted_lines(lines: list[dict]) -> Iterator[tuple]:
    for line in lines:
        envelope = parse_json_object(line["line_text"])
        if line["sink"] == "parquet" and envelope is not None:
            fields = (
                envelope.get(name)
                for name in ("user_id", "cdc_type", "processing_timestamp")
            )
            payload = envelope.get("user_attributes")
            yield (
                line["line_id"],
                *(value if isinstance(value, str) else None for value in fields),
                None if payload is None else canonical_json(payload),
                len(payload) if isinstance(payload, dict) else None,
                *_date_parts(line["arrived_at"]),
            )


def request_entries(requests: list[dict]) -> Iterator[tuple]:
    for request in requests:
        tables = parse_json_object(request["body"])
        if tables is None or not all(
            isinstance(entries, list) for entries in tables.values()
        ):
            yield request["request_id"], "", -1, "invalid", None, None, None
            continue
        for table, entries in tables.items():
            yield from (
                (request["request_id"], table, index, *_parse_entry(entry))
                for index, entry in enumerate(entries)
            )


def image_differences(feed: list[dict]) -> Iterator[tuple]:
    for record in _deduplicate_feed(feed):
        old_image = _parse_image(record["old_image"])
        new_image = _parse_image(record["new_image"])
        if old_image is None or new_image is None:
            continue
        for name in (old_image.keys() | new_image.keys()) - {"user_id"}:
            old, new = old_image.get(name, {}), new_image.get(name, {})
            if old != new:
                change_type = (
                    "changed" if old and new else "added" if new else "removed"
                )
                type_tags = (
                    next(iter(typed_value), None) for typed_value in (old, new)
                )
                text_values = (
                    typed_value.get("S", typed_value.get("N"))
                    for typed_value in (old, new)
                )
                yield record[
                    "sequence_number"
                ], name, change_type, *type_tags, *text_values


def continuity_gaps(feed: list[dict]) -> Iterator[tuple]:
    def get_user_id(record: dict) -> str:
        return (
            (parse_json_object(record["item_keys"]) or {})
            .get("user_id", {})
            .get("S", "")
        )

    for user_id, changes in groupby(
        sorted(filter(get_user_id, _deduplicate_feed(feed)), key=get_user_id),
        get_user_id,
    ):
        for previous, current in pairwise(changes):
            expected = _parse_image(previous["new_image"])
            actual = _parse_image(current["old_image"])
            if None not in (expected, actual) and expected != actual:
                gap_type = (
                    "missed_update"
                    if expected and actual
                    else "missed_insert" if actual else "missed_delete"
                )
                yield current["sequence_number"], user_id, previous[
                    "sequence_number"
                ], gap_type


def path_profile(documents: list[dict]) -> list[tuple]:
    value_counts = Counter()
    document_counts = Counter()
    for document in documents:
        nodes = walk_json(parse_json_object(document["doc"]), number_positions=False)
        path_types = [(path, JSON_TYPES[type(value)]) for path, value in nodes]
        value_counts.update(path_types)
        document_counts.update(set(path_types))
    return [
        (*path_type, count, document_counts[path_type])
        for path_type, count in value_counts.items()
    ]


def _filter_storable_lines(lines: list[dict]) -> Iterator[dict]:
    for line in lines:
        is_single_line = line["line_text"] is not None and not re.search(
            "[\r\n]", line["line_text"]
        )
        if {
            "json": is_single_line,
            "parquet": parse_json_object(line["line_text"]) is not None,
        }.get(line["sink"]):
            yield line


def _parse_tracked_attributes(payload: dict) -> list:
    """Cast the four tracked attributes to their target types, raising if any cast fails."""

    def parse_int32(value: object) -> int:
        if type(value) not in (int, float) and not re.fullmatch("[+-]?[0-9]+", value):
            raise ValueError(value)
        rounded = int(Fraction(value) + Fraction(1 if Fraction(value) > 0 else -1, 2))
        return rounded if -(2**31) <= rounded < 2**31 else parse_int32("")

    def parse_date(value: str) -> date:
        return date.fromisoformat(
            value if re.fullmatch(r"\d{4}-\d\d-\d\d", value) else ""
        )

    converters = {
        "partner_id": parse_int32,
        "program_id": parse_int32,
        "program_start_date": parse_date,
        "client_name": str.__str__,
    }
    return [
        None if payload.get(name) is None else convert(payload[name])
        for name, convert in converters.items()
    ]


def _unwrap_typed_value(typed_value: dict) -> object:
    match typed_value:
        case {"M": members}:
            return {
                name: decoded
                for name, value in members.items()
                if (decoded := _unwrap_typed_value(value)) is not None
            }
        case {"L": elements}:
            return list(map(_unwrap_typed_value, elements))
        case {"N": raw_number} if abs(Fraction(raw_number)) >= 10**38:
            raise OverflowError(raw_number)
        case {"N": raw_number}:
            return (
                Fraction(raw_number).numerator
                if Fraction(raw_number).denominator == 1
                else float(raw_number)
            )
    return typed_value.get("S")


def _split_key(item: dict | None) -> tuple:
    """Return the user ID, the non-key attributes as JSON, and their count; all None without a valid key."""
    match decode_typed_item(item):
        case {"user_id": str(user_id), **others} if user_id:
            return user_id, canonical_json(others), len(others)
    return None, None, None


def _parse_entry(entry: object) -> tuple:
    match entry:
        case {"PutRequest": {"Item": dict(item)}}:
            action, values = "put", _split_key(item)
        case {"DeleteRequest": {"Key": dict(item)}}:
            action, values = "delete", _split_key(item)
        case _:
            action, values = None, _split_key(None)
    return action if values[0] else "invalid", *values


def _deduplicate_feed(feed: list[dict]) -> list[dict]:
    sorted_records = sorted(
        feed, key=lambda record: (record["sequence_number"], record["batch_id"])
    )
    return [
        next(group)
        for _, group in groupby(
            sorted_records, lambda record: record["sequence_number"]
        )
    ]


def _parse_image(text: str | None) -> dict | None:
    return {} if text is None else parse_json_object(text)


def _date_parts(ts: datetime) -> list[str]:
    return ts.date().isoformat().split("-")
