"""Small edge-case datasets dominated by ties, nulls, duplicates and malformed records.

All data is synthetic, and the malformed JSON and CSV are intentional. Values are drawn from
small pools to produce many kinds of collisions.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    SCHEMAS,
    TRANSCRIPT_ATTRIBUTES,
    USER_ATTRIBUTES,
    make_csv_text,
    make_entity_declaration,
    csv_quote,
    write_tables,
)

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = [f"t{n}" for n in range(90)] + ["", "T1", "\uff5e", "\U0001f600"]
DIRECTORY_IDS = (
    [f"d{n}" for n in range(14)] + ["d0"] * 8 + ["D1", " d2", "", "s1", None, None]
)
TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "\u00a0",
        "Hello",
        " HELLO\n",
        "hello  there",
        "hello\tthere",
        "ÉTÉ",
    ),
    *(
        "été",
        "refund, REFUND!",
        "refunds",
        "my_password",
        "password1",
        "éRefund",
        'a "b"\\',
        "😀",
    ),
]
MALFORMED_CONTENTS = [
    None,
    "",
    " \n",
    '"',
    '""',
    "null",
    "[]",
    "{bad",
    "{} {}",
    "{'activities': []}",
    "7",
]
USAGE_FIELDS = {
    "Id": ("GUID", ["m1", "m2", "", " m1", "#3"]),
    "meter": ("string", ["a,b", "x\r\ny", "c:\\", ""]),
    "units": (
        "int64",
        ["1", "-7", "+2", "1.5", " 1", "9223372036854775808", "1,000", "1\n"],
    ),
    "turns": ("Int32", ["2147483647", "2147483648", "n/a", "007"]),
    "retries": ("smallInteger", ["-32768", "32768", ""]),
    "amount": (
        "decimal",
        ["0.0000005", "-0.0000005", "999999999999.9999996", "12.", ".5", "free"],
    ),
    "latency": ("double", ["1.5", "2E-3", "NaN", "5d", "0x10", "Infinity"]),
    "confidence": ("float", ["0.25", "1e2", "high"]),
    "billable": ("boolean", ["TRUE", "false", "1", "yes", " true"]),
    "createdon": (
        "dateTime",
        ["2025-04-05T16:30:00", "2025-01-02", "01/02/2025 03:04", "2025"],
    ),
    "closedon": (
        "dateTimeOffset",
        ["2025-01-02T03:04:05.1234560+05:30", "2025-02-30T00:00:00Z"],
    ),
    "billingdate": (
        "date",
        ["2024-02-29", "2025-02-29", "2025-1-2", "2025-01-02T00:00:00"],
    ),
    "cutofftime": ("time", ["25:00", " 9:00 "]),
    "etag": ("binary", ["QUJD", "é", ""]),
    "statecode": ("picklist", ["0", "null"]),
    "remark": (None, ["", "null", 'say "no"', "two\nlines", "ends\r\n"]),
}


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, **dict.fromkeys(SCHEMAS, ()))


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    pick = rng.choice
    transcripts = rng.with_repeats(
        [rng.transcript(rng.randrange(6)) for _ in range(170)]
    )
    change_types = ["insert"] * 3 + ["update_preimage", "update_postimage", "delete"]
    changes = [
        rng.transcript(rng.randrange(4, 15))
        | {"_change_type": pick(change_types), "_commit_timestamp": NEW_YEAR}
        for _ in range(140)
    ]
    history = [
        {
            "commit_version": n,
            "committed_at": NEW_YEAR + timedelta(79 + 3 * n),
            "commit_kind": "append",
        }
        for n in range(14)
        if n != 8
    ]
    days = [None, None, date(2025, 1, 15), date(2025, 1, 31), date(2025, 3, 15)]
    views = [
        {
            "view_id": n,
            "date_from": pick(days),
            "date_to": pick(days),
            "agent_name": pick([None, None, "Front Desk", "front desk", ""]),
            "channel": pick([None, None, "webchat", ""]),
        }
        for n in range(30)
    ]
    reviews = [
        {
            "transcript_id": transcript_id,
            "topic": pick(["a", "b", None]),
            "resolved": pick([True, False, None]),
        }
        for transcript_id in rng.sample(IDS, 30) + ["unknown"]
    ]
    return write_tables(
        folder,
        conversationtranscript=transcripts,
        transcript_changes=rng.with_repeats(changes),
        transcript_history=history,
        systemuser=rng.with_repeats([rng.user() for _ in range(34)]),
        export_files=[rng.delivery(n) for n in range(60)],
        export_manifest=rng.manifests(),
        report_views=views,
        transcript_reviews=reviews,
    )


class _RandomDataGenerator(random.Random):
    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 8)

    def moment(self):
        day = self.choice([0, 7, 14, 14, 29, 30, 35, 42, 73, 74, 94])
        second = self.choice(
            [0, 0, 1, 599, 600, 1800, 3600, 3601, 7200, 59_400, 86_399.5]
        )
        return NEW_YEAR + timedelta(day, second)

    def activity(self, epoch):
        pick = self.choice
        ts = epoch + pick([0, 0, 1, 5, 6, 1800, 1801, 3600, -40, 90_000])
        edge_case_timestamps = [
            ts + 0.9,
            str(ts),
            f"{ts}.5",
            ts * 1000,
            0,
            -1.5,
            "n/a",
            "5d",
            "NaN",
            None,
        ]
        activity = {
            "id": pick(["a", "b", "c", "d", "", None]),
            "replyToId": pick(["a", "b", "c", "z", "", None]),
            "type": pick(["message"] * 18 + ["Message", "event", "handoff", None]),
            "channelId": pick(["webchat", "webchat", "Webchat", "voice", "", None]),
            "text": pick(TEXTS),
            "timestamp": pick([ts] * 14 + edge_case_timestamps),
            "from": {
                "id": pick([f"s{n}" for n in range(400)] + ["", None] * 20),
                "aadObjectId": pick(DIRECTORY_IDS + [None] * 8),
                "role": pick([0, 1] * 8 + ["1", "0", 2, "user", 1.5, True, None]),
            },
        }
        return pick(
            [{k: v for k, v in activity.items() if self.random() > 0.03}] * 20 + [None]
        )

    def content(self, start):
        pick = self.choice
        epoch = int((start or NEW_YEAR).timestamp())
        activities = [self.activity(epoch) for _ in range(self.randrange(10))]
        document = {
            pick(["activities"] * 20 + ["turns"]): pick(
                [activities] * 20 + [None, "[]", {}]
            ),
            "locale": pick(["en", None]),
            "schemaVersion": pick([1, 2.5, "2.0"]),
            pick(["tags", "Tags_"]): pick([None, "x"]) if self.random() < 0.9 else None,
        } | pick(
            [
                {},
                {},
                {"tags": ["b", "a", None]},
                {"tags": []},
                {"deep": [[{"x": [True]}]]},
            ]
        )
        text = json.dumps(
            document, ensure_ascii=pick([True, False]), indent=pick([None, 1])
        )
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            text + "]",
            f"[{text}]",
            pick(MALFORMED_CONTENTS),
        ]
        return pick(
            [text] * 16
            + [csv_quote(text), f" {text}\r\n", csv_quote(csv_quote(text)), *malformed]
        )

    def transcript(self, commit):
        pick = self.choice
        start = pick([self.moment()] * 12 + [None])
        return {
            "id": pick(IDS),
            "content": self.content(start),
            "conversationstarttime": start,
            "conversationtranscriptid": pick(["x", None]),
            "bot_conversationtranscriptidname": pick(
                ["Front Desk"] * 3 + ["front desk", "", None]
            ),
            "bot_conversationtranscriptid": pick(["a1", "a1", "a2", "A1", None]),
            "versionnumber": pick([1, 1, 1, 2, None]),
            "_ingested_at": NEW_YEAR + timedelta(pick([16, 16, 31])),
            "_source_file": pick(["a.csv", "b.csv"]),
            "_commit_version": commit,
        }

    def user(self):
        pick = self.choice
        ids = [f"u{n}" for n in range(16)]
        return {
            "id": pick(ids),
            "azureactivedirectoryobjectid": pick(DIRECTORY_IDS),
            "fullname": pick(["Ada", "Ada", " Ada", "Bo", None]),
            "internalemailaddress": pick(["ada@example.invalid", None]),
            "parentsystemuserid": pick([*ids, "gone", None]),
            "isdisabled": pick([False] * 6 + [True, None]),
            "modifiedon": pick([self.moment()] * 6 + [NEW_YEAR] * 3 + [None]),
            "versionnumber": pick([1, 1, 2, None]),
            "_ingested_at": NEW_YEAR + timedelta(pick([16, 31])),
            "_source_file": pick(["a.csv", "b.csv"]),
        }

    def record(self, entity):
        pick = self.choice
        if entity == "botusage":
            record = [pick(pool[:1] * 20 + pool) for _, pool in USAGE_FIELDS.values()]
        else:
            row = self.user() if entity == "systemuser" else self.transcript(0)
            attribute_values = [
                value for name, value in row.items() if not name.startswith("_")
            ]
            record = [
                v.isoformat() if isinstance(v, datetime) else v
                for v in attribute_values
            ]
            record[0] = pick([record[0]] * 9 + [""])
        return pick(
            [record] * 4
            + [record[:3], [*record, "x"], [*record, "x", pick(["7", "UTC"])]]
        )

    def delivery(self, delivery_id):
        pick = self.choice
        entity = pick(["conversationtranscript"] * 2 + ["systemuser", "botusage"])
        file_names = [
            "a.csv",
            "b.csv",
            "c d+é%20[1].csv",
            f"{delivery_id}.csv",
            f"{delivery_id}.csv",
        ]
        ignored_paths = [
            "_a=1.csv",
            ".a.csv",
            "a.csv.tmp",
            "A.CSV",
            "Snapshot/a.csv",
            "year=2025/a.csv",
        ]
        lines = (
            make_csv_text(
                self.record(entity), line_end=pick(["\n", "\r\n", "\n\n", "\r\n\r\n"])
            )
            for _ in range(pick([0, 3, 8, 8]))
        )
        body = "".join(lines)
        return {
            "delivery_id": delivery_id,
            "file_path": f"{pick([entity] * 15 + ['undeclared'])}/{pick(file_names * 4 + ignored_paths)}",
            "landed_at": NEW_YEAR + timedelta(pick([-9, 3, 3, 35, 40, 50, 73, 100])),
            "body": pick([body, body.rstrip("\r\n")]),
        }

    def manifests(self):
        usage_attributes = {
            name: data_type for name, (data_type, _) in USAGE_FIELDS.items()
        }

        def build_manifest(evolved):
            types = ["guid", "string", "INT32", " int32", "", None]
            drifting_attributes = [
                (self.choice("abcdA"), self.choice(types)) for _ in range(4)
            ]
            added_user_attributes = (
                {"title": "string", "timezonecode": "int32"} if evolved else {}
            )
            added_transcript_attributes = {"schematype": "string"} if evolved else {}
            entities = [
                make_entity_declaration("systemuser", {"superseded": "int64"}),
                make_entity_declaration(
                    "conversationtranscript",
                    TRANSCRIPT_ATTRIBUTES | added_transcript_attributes,
                ),
                make_entity_declaration(
                    "systemuser", USER_ATTRIBUTES | added_user_attributes
                ),
                make_entity_declaration("botusage", usage_attributes),
                make_entity_declaration("drifting", drifting_attributes),
                {"name": "x_draft"},
                {"attributes": [{"name": "nameless"}]},
            ]
            return json.dumps({"entities": entities})

        # Revision 2 is truncated and arrives out of order, after revision 4 has superseded it.
        revisions = [
            (1, -1, build_manifest(False)),
            (2, 45, build_manifest(True)[:-1]),
            (4, 40, build_manifest(True)),
        ]
        return [
            {
                "revision": revision,
                "published_at": NEW_YEAR + timedelta(day),
                "body": text,
            }
            for revision, day, text in [
                *revisions,
                (7, 73, build_manifest(True)),
                (8, 90, build_manifest(True)),
            ]
        ]
