"""Small input tables in which odd rows are the rule. All values, the corrupted ones too, are made up for the tests."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from varve.sources import inputs

HOT_USER = "700"
USER_IDS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a|b",
    "007",
    "7",
    "null",
    "\xe9",
    "e\u0301",
    "\U0001f600",
    'q"\\',
    *"bcdefghijk",
]
TEXTS = [
    *["", " x ", "null", "a,b", '"', "\\", '\\"', "a\r\nb", "\r", '\x00"'],
    *["}]}", '{"N":"1"}', "\u30df", "\U0001f600", "$1"],
]
ATTRIBUTE_NAMES = [
    "S",
    "N",
    "M",
    "L",
    "BOOL",
    "",
    "a/b",
    "~0",
    "a.b",
    "*",
    'q"',
    "user_id",
    "Partner_ID",
    "\xfc",
    "x,",
]
NUMBERS = [
    *[
        "0",
        "-0",
        "7",
        "-12",
        "1.0",
        "0.25",
        "47.10",
        "1E+2",
        "150E-1",
        "15E-1",
        "1E-20",
        "1E-130",
        "0E+60",
        "-0.00",
    ],
    *[
        "9" * 38,
        "-" + "9" * 38,
        "1E+37",
        "9007199254740993",
        "0.1234567890123456789012345",
        "1.00000000000000000001",
    ],
]
OUT_OF_RANGE_NUMBERS = ["1E+38", "-2.5E+40", "9.9E+125"]
INVALID_JSON_OBJECTS = [
    *[
        None,
        "",
        " \t",
        "null",
        "17",
        '"{}"',
        "[]",
        "[{}]",
        "true",
        "{",
        '{"a":',
        "{'a': 1}",
        '{"a":1,}',
        '{"a":NaN}',
    ],
    *[
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1}]',
        '{"a":1},2',
        '{"a":01}',
        '{"a":"\t"}',
        "\ufeff{}",
        "\x0c{}",
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        None,
        "",
        "2025-02-30 10:00:00",
        "2025-01-05 24:00:00",
        "2025-01-05 10:00:60",
        "2025-1-5 10:00:00",
        "2025-01-05",
    ],
    *[
        " 2025-01-05 10:00:00",
        "2025-01-05 10:00:00\n",
        "2025-01-05 10:00:00.0",
        "1736071200",
        "2025-02-30T10:00:00Z",
    ],
]
EDGE_CASE_DATES = [
    None,
    "2025-02-30",
    "2025-1-5",
    "",
    "2024-02-29",
    "2025-01-05T00:00:00",
    20250105,
    "1500-03-01",
]
EDGE_CASE_VALUES = {
    "partner_id": [
        None,
        "+5",
        "-3",
        "0007",
        " 1",
        "1\n",
        "",
        "1.5",
        "n/a",
        "\u0661",
        str(2**31),
        True,
        [1],
        2.5,
        -2.5,
    ],
    "program_id": [
        None,
        2147483647,
        2147483647.5,
        -2147483648.4,
        10**11,
        0.49,
        1e-20,
        3e22,
        "3e2",
        {},
        10**30,
    ],
    "program_start_date": EDGE_CASE_DATES,
    "client_name": [None, 5, False, {"name": "x"}, [], *TEXTS],
}


def write_tables(output_dir: Path, seed: int, size: int) -> str:
    """Write all input tables, with about ``size`` rows each."""
    generator = EdgeCaseRowGenerator(seed)
    for source, make_rows in (
        (inputs.USER_LANDING, generator.landing),
        (inputs.CHANGE_FEED, generator.feed),
        (inputs.DELIVERY_LINES, generator.lines),
        (inputs.OBJECT_EVENTS, generator.notifications),
        (inputs.PUT_REQUESTS, generator.requests),
        (inputs.SETTING_DOCS, generator.documents),
        (inputs.USER_ACTIVITY, generator.activity),
        (inputs.ORDERS, generator.orders),
        (inputs.EVENTS, generator.events),
        (inputs.RECORD_BATCHES, generator.batches),
    ):
        rows = [row for number in range(size) for row in make_rows(number)]
        generator.shuffle(rows)
        pq.write_table(
            make_arrow_table(source.schema, rows), output_dir / f"{source.name}.parquet"
        )
    return str(output_dir)


class EdgeCaseRowGenerator(random.Random):
    """Generate rows from small pools of users, timestamps and files so ties, duplicates and late data are common."""

    def __init__(self, seed: int):
        super().__init__(seed)
        boundaries = [
            datetime(2025, month, day)
            for month, day in ((1, 1), (1, 6), (1, 20), (1, 27), (2, 1))
        ]
        self.times = [
            boundary - timedelta(seconds=offset)
            for boundary in boundaries
            for offset in (0, 1)
        ]
        for _ in range(70):
            self.times.append(
                datetime(2024, 12, 5)
                + timedelta(self.randrange(0, 64, 2), hours=self.randrange(24))
            )
        self.images: dict[str, dict | None] = {}

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def user(self) -> str:
        return self.mostly(self.choice(USER_IDS), [HOT_USER], 1 / 3)

    def time(self) -> datetime:
        return self.choice(self.times)

    def later(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            seconds=self.choice([0, 0, 0.999999, 60.5, 61, -2, 86_400, 20 * 86_400])
        )

    def copies(self, row: tuple) -> list[tuple]:
        return [row] * self.mostly(1, [2, 3])

    def spelled(self, value) -> str:
        format_options = self.choice([{"separators": (",", ":")}, {}, {"indent": 1}])
        text = json.dumps(
            value,
            ensure_ascii=self.random() < 0.5,
            sort_keys=self.random() < 0.5,
            **format_options,
        )
        return self.mostly(
            text,
            [
                f" {text}\r\n",
                text.replace("/", "\\/"),
                text.replace("user_id", "user\\u005fid"),
            ],
        )

    def plain(self, depth: int = 3):
        kind = self.randrange(6 if depth else 4)
        if kind < 4:
            return self.choice([*TEXTS, None, True, 1, 2.5, 10**30, 1e-20])
        values = {
            name: self.plain(depth - 1)
            for name in self.sample(ATTRIBUTE_NAMES, self.randrange(3))
        }
        return values if kind == 4 else list(values.values())

    def typed(self, depth: int = 3) -> dict:
        other_values = [
            {"BOOL": False},
            {"NULL": True},
            {"B": "AA=="},
            {"SS": TEXTS},
            {"NS": ["1E+99"]},
            {"BS": []},
        ]
        kind = self.randrange(5 if depth else 3)
        if kind < 3:
            number = self.mostly(self.choice(NUMBERS), OUT_OF_RANGE_NUMBERS, 0.03)
            return [
                {"S": self.choice(TEXTS)},
                {"N": number},
                self.choice(other_values),
            ][kind]
        values = {
            name: self.typed(depth - 1)
            for name in self.sample(ATTRIBUTE_NAMES, self.randrange(4))
        }
        return {"M": values} if kind == 3 else {"L": list(values.values())}

    def tracked(self) -> dict:
        defaults = {
            "partner_id": self.choice("12"),
            "program_id": self.choice(["30", 30, 31]),
            "program_start_date": "2024-05-06",
            "client_name": "x",
        }
        return {
            name: self.mostly(value, EDGE_CASE_VALUES[name])
            for name, value in defaults.items()
            if self.random() < 0.95
        }

    def payload(self) -> dict:
        optional_fields = {
            "merged_into": self.mostly(self.choice(USER_IDS), ["nobody", 7, None], 0.2),
            "plan_tier": self.plain(1),
            "profile": self.mostly({"locale": self.plain(1)}, [["locale"], "locale"]),
            self.choice(ATTRIBUTE_NAMES): self.plain(),
        }
        return self.tracked() | {
            name: value
            for name, value in optional_fields.items()
            if self.random() < 0.8
        }

    def item(self, user_id: str) -> dict:
        item = {
            name: self.typed()
            for name in self.sample(ATTRIBUTE_NAMES, self.randrange(4))
        }
        for name, value in self.tracked().items():
            number = {"N": str(value)}
            encoded_by_type = {
                str: {"S": value},
                int: number,
                float: number,
                dict: {"M": {}},
                list: {"L": []},
            }
            item[name] = encoded_by_type.get(type(value), {"NULL": True})
        nested_value = self.typed(0)
        for _ in range(self.mostly(0, [30], 0.05)):
            nested_value = self.choice(
                [{"M": {"M": nested_value}}, {"L": [nested_value]}]
            )
        key = self.mostly(
            {"S": user_id}, [{"N": "7"}, {"BOOL": True}, {"M": {"S": {"S": "x"}}}], 0.05
        )
        return item | {"deep": nested_value, "user_id": key}

    def object_key(self, partition_time: datetime) -> str:
        return f"user-parquet/{partition_time:year=%Y/month=%m/day=%d}/part-{self.randrange(2)}"

    def landing(self, number: int) -> list[tuple]:
        event_time = self.time()
        landed_at = self.later(event_time)
        raw_timestamp = self.mostly(
            self.mostly(str(event_time), EDGE_CASE_TIMESTAMPS),
            [f"{event_time.isoformat()}Z"],
            0.05,
        )
        cdc_type = self.mostly(self.choice("IUUUD"), [None, "", "d", "X"])
        payload = self.mostly(
            self.spelled(self.payload()), ["{}", "{ }", *INVALID_JSON_OBJECTS], 0.15
        )
        user_id = self.mostly(self.user(), [None], 0.03)
        source_file = (
            f"lake-main/{self.object_key(self.mostly(landed_at, [event_time], 0.5))}"
        )
        return [
            (
                number * 3,
                user_id,
                cdc_type,
                raw_timestamp,
                payload,
                source_file,
                landed_at,
            )
        ]

    def feed(self, number: int) -> list[tuple]:
        user_id, created_at = self.user(), self.time()
        event_name = self.mostly(
            self.choice(["INSERT", "MODIFY", "MODIFY", "REMOVE"]),
            [None, "", "insert", "OTHER"],
        )
        keys = self.mostly(
            self.spelled({"user_id": {"S": user_id}}),
            [None, "{}", "{", '{"id":{"S":"1"}}'],
            0.15,
        )
        item = None if event_name == "REMOVE" else self.item(user_id)
        previous_item = self.mostly(
            self.images.get(user_id), [None, self.item(user_id)], 0.2
        )
        self.images[user_id] = item
        edge_case_images = ["{}", " {\n} ", *INVALID_JSON_OBJECTS]
        new_image, old_image = (
            self.mostly(image and self.spelled(image), edge_case_images)
            for image in (item, previous_item)
        )
        batch_ids = self.sample(range(40), self.mostly(1, [2, 3], 0.2))
        change = (created_at, event_name, keys, new_image, old_image)
        return [
            row
            for batch_id in batch_ids
            for row in self.copies((number, batch_id, self.later(created_at), *change))
        ]

    def record(self) -> object:
        user_id = self.user()
        seq_num = self.choice([0, 9, 10**21, 10**39]) + self.randrange(60)
        item = self.item(user_id)
        keys = {"user_id": {"S": user_id}}
        edge_case_seq_nums = [
            f"00{seq_num}",
            f"{seq_num}\n",
            "",
            "-1",
            "\u0661",
            seq_num,
            None,
        ]
        fields = {
            "SequenceNumber": self.mostly(str(seq_num), edge_case_seq_nums, 0.2),
            "Keys": self.mostly(keys, [None, {}]),
            "NewImage": self.mostly(
                item, [None, {}, [item], json.dumps(item), 17], 0.2
            ),
        }
        stream_record = {
            name: value for name, value in fields.items() if self.random() < 0.95
        }
        event_name = self.mostly(
            self.choice(["INSERT", "MODIFY", "REMOVE"]), [None, "", 5]
        )
        record = {
            "eventName": event_name,
            "dynamodb": self.mostly(stream_record, [None, [], "x"], 0.05),
        }
        return self.mostly(record, [None, 17, [record], json.dumps(record)], 0.05)

    def batches(self, number: int) -> list[tuple]:
        body = self.spelled(
            {"Records": [self.record() for _ in range(self.randrange(4))]}
        )
        edge_case_bodies = [
            body[:-3],
            body + body,
            body.replace("Records", "records"),
            '{"Records":{}}',
            *INVALID_JSON_OBJECTS,
        ]
        return [(number, self.later(self.time()), self.mostly(body, edge_case_bodies))]

    def lines(self, number: int) -> list[tuple]:
        defaults = {
            "user_id": self.user(),
            "cdc_type": "U",
            "processing_timestamp": str(self.time()),
            "user_attributes": self.payload() | {"big": 10**45},
        }
        envelope = {
            name: self.mostly(defaults[name], [self.plain(1)], 0.2)
            for name in defaults
            if self.random() < 0.9
        }
        text = self.mostly(
            self.spelled(envelope | self.mostly({}, [{"USER_ID": "x"}])),
            INVALID_JSON_OBJECTS,
            0.3,
        )
        edge_case_sinks = [
            ["json"],
            ["parquet"],
            ["json", "json", "parquet"],
            ["JSON", "error", ""],
        ]
        sinks = self.mostly(["json", "parquet"], edge_case_sinks, 0.4)
        return [
            (number * 3 + index, sink, self.later(self.time()), text)
            for index, sink in enumerate(sinks)
        ]

    def notifications(self, number: int) -> list[tuple]:
        key = self.object_key(self.time())
        prefix = key[: key.rindex("/") + 1]
        invalid_date_key = "user-parquet/year=0000/month=13/day=99/x"
        edge_case_keys = [
            None,
            f"tmp/{key}",
            key.title(),
            f"{key}/x",
            f"{key}\n",
            prefix,
            invalid_date_key,
        ]
        source = self.mostly("object.store", ["objectXstore"])
        bucket = self.mostly("lake-main", [None, "lake-other"])
        event_type = self.mostly(
            "Object Created", ["Object Deleted", "Object Deleted", "Object Tagged"], 0.3
        )
        event_time = self.choice(self.times[:6])
        key = self.mostly(key, edge_case_keys, 0.2)
        size = self.mostly(number, [None])
        return self.copies((number, event_time, source, event_type, bucket, key, size))

    def entry(self) -> dict | int | None:
        user_id = self.mostly(self.user(), [f"only-loaded-{n}" for n in range(20)], 0.5)
        put = {"PutRequest": {"Item": self.item(user_id)}}
        delete = {"DeleteRequest": {"Key": {"user_id": {"S": user_id}}}}
        invalid_put = {"PutRequest": {"Item": []}}
        empty_put = {"PutRequest": {"Item": {}}}
        return self.mostly(
            put,
            [
                delete,
                delete,
                put | delete,
                invalid_put | delete,
                {},
                None,
                5,
                empty_put,
            ],
            0.4,
        )

    def requests(self, number: int) -> list[tuple]:
        tables = self.sample(["user", "User", ""], self.randrange(3))
        body = {
            table: [self.entry() for _ in range(self.randrange(3))] for table in tables
        }
        edge_case_bodies = [
            '{"user":null}',
            '{"user":[{}],"other":{}}',
            *INVALID_JSON_OBJECTS,
        ]
        return [
            (
                number,
                self.choice(self.times[:3]),
                self.mostly(self.spelled(body), edge_case_bodies, 0.15),
            )
        ]

    def documents(self, number: int) -> list[tuple]:
        document = {
            "theme": self.plain(0),
            "locale": self.plain(1),
            "signature": self.choice(TEXTS) + self.choice(TEXTS),
            "page_size": self.choice(
                [25, 25.0, 25.5, "25", 1e9, 1e22, 1e-7, -(2**31), 2**31, True, None]
            ),
            "alerts": self.choice(
                [
                    {"email": True},
                    {"email": False},
                    {"email": "true"},
                    {"email": 1},
                    [True],
                    {},
                ]
            ),
            self.choice(ATTRIBUTE_NAMES): self.plain(5),
            "user_id": self.mostly(self.user(), [None, 7, "nobody"]),
        }
        text = self.spelled(
            {name: value for name, value in document.items() if self.random() < 0.9}
        )
        return [
            (
                f"{number:024x}",
                self.mostly(
                    text, [*INVALID_JSON_OBJECTS, *TEXTS, '{"page_size":2.5E1}'], 0.3
                ),
            )
        ]

    def activity(self, number: int) -> list[tuple]:
        event_time = self.time() + timedelta(
            microseconds=self.choice([0, 0, -1, 1, 120_000, 999_999])
        )
        edge_case_times = [
            None,
            datetime(2020, 1, 1),
            datetime(2025, 3, 9, 2, 30),
            datetime(9999, 12, 31),
        ]
        event_time = self.mostly(event_time, edge_case_times, 0.15)
        user_id = self.mostly(self.user(), [None, "nobody"])
        values = (
            user_id,
            event_time,
            self.choice(["visit", "", None]),
            self.choice([None, -5, 100]),
        )
        colliding_values = [
            (None,) * 4,
            ("a", None, "b", None),
            ("a|b", None, None, None),
        ]
        return self.copies((number, *self.mostly(values, colliding_values)))

    def orders(self, number: int) -> list[tuple]:
        ordered_at = self.mostly(self.later(self.choice(self.times[:4])), [None])
        customer_id = self.choice([1, 1, 2, 3, None])
        status = self.choice(["F", None])
        return [
            (number, customer_id, status, self.choice([1.5, None]), ordered_at, "low")
        ]

    def events(self, number: int) -> list[tuple]:
        event_time = self.choice([*self.times[:2], None])
        value = self.choice([None, 1.0, float("nan"), float("inf")])
        key = (self.choice([*range(20), None]), self.choice(["view", "View", None]))
        return self.copies(
            (
                number % 2,
                event_time,
                *key,
                value,
                self.choice([None, "a", "\uffff", "\U0001f600"]),
            )
        )
