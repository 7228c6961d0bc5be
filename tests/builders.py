"""Builders for small test inputs. All users, chat messages and files are synthetic."""

import csv
import io
import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 1, 1, 2, tzinfo=UTC)
EPOCH = int(START.timestamp())

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_LINEAGE_SCHEMA = {"versionnumber": _LONG, "_ingested_at": _TIME, "_source_file": _TEXT}
_TRANSCRIPT_SCHEMA = {
    "id": _TEXT,
    "content": _TEXT,
    "conversationstarttime": _TIME,
    "conversationtranscriptid": _TEXT,
    "bot_conversationtranscriptidname": _TEXT,
    "bot_conversationtranscriptid": _TEXT,
    **_LINEAGE_SCHEMA,
    "_commit_version": _LONG,
}
SCHEMAS = {
    "conversationtranscript": _TRANSCRIPT_SCHEMA,
    "transcript_changes": {
        **_TRANSCRIPT_SCHEMA,
        "_change_type": _TEXT,
        "_commit_timestamp": _TIME,
    },
    "transcript_history": {
        "commit_version": _LONG,
        "committed_at": _TIME,
        "commit_kind": _TEXT,
    },
    "systemuser": {
        "id": _TEXT,
        "azureactivedirectoryobjectid": _TEXT,
        "fullname": _TEXT,
        "internalemailaddress": _TEXT,
        "parentsystemuserid": _TEXT,
        "isdisabled": pa.bool_(),
        "modifiedon": _TIME,
        **_LINEAGE_SCHEMA,
    },
    "export_files": {
        "delivery_id": _LONG,
        "file_path": _TEXT,
        "landed_at": _TIME,
        "body": _TEXT,
    },
    "export_manifest": {"revision": _LONG, "published_at": _TIME, "body": _TEXT},
    "report_views": {
        "view_id": _LONG,
        "date_from": pa.date32(),
        "date_to": pa.date32(),
        "agent_name": _TEXT,
        "channel": _TEXT,
    },
    "transcript_reviews": {
        "transcript_id": _TEXT,
        "topic": _TEXT,
        "resolved": pa.bool_(),
    },
}

TRANSCRIPT_ATTRIBUTES = {
    "Id": "guid",
    "content": "string",
    "conversationstarttime": "dateTime",
    "conversationtranscriptid": "guid",
    "bot_conversationtranscriptidname": "string",
    "bot_conversationtranscriptId": "guid",
    "versionnumber": "int64",
}
USER_ATTRIBUTES = {
    "Id": "guid",
    "azureactivedirectoryobjectid": "guid",
    "fullname": "string",
    "internalemailaddress": "string",
    "parentsystemuserid": "guid",
    "isdisabled": "boolean",
    "modifiedon": "dateTimeOffset",
    "versionnumber": "int64",
}


def make_message(
    text="hello", role=1, directory_id=None, at=EPOCH, sender="web-1", **more
):
    sender_fields = {"id": sender, "aadObjectId": directory_id, "role": role}
    fields = {"type": "message", "text": text, "timestamp": at, "channelId": "webchat"}
    return {**fields, "from": sender_fields, **more}


def content(*activities):
    return json.dumps({"activities": activities}, ensure_ascii=False)


def csv_quote(text):
    return '"' + text.replace('"', '""') + '"'


def transcript(
    transcript_id, *activities, start=START, agent="Helper", commit=0, **overrides
):
    return {
        "id": transcript_id,
        "content": content(*activities),
        "conversationstarttime": start,
        "bot_conversationtranscriptidname": agent,
        "bot_conversationtranscriptid": agent and agent.lower(),
        "versionnumber": 1,
        "_ingested_at": START,
        "_source_file": "a.csv",
        "_commit_version": commit,
        **overrides,
    }


def user(user_id, directory_id, name, **overrides):
    return {
        "id": user_id,
        "azureactivedirectoryobjectid": directory_id,
        "fullname": name,
        "versionnumber": 1,
        "_ingested_at": START,
        "_source_file": "a.csv",
        **overrides,
    }


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_csv_text(*records, line_end="\n"):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


def make_entity_declaration(entity, attributes):
    pairs = attributes.items() if isinstance(attributes, dict) else attributes
    return {
        "name": entity,
        "attributes": [{"name": n, "dataType": t} for n, t in pairs],
    }


class ExportBuilder:
    """Build a test export directory one file at a time."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.root = str(folder)
        self.declare(
            conversationtranscript=TRANSCRIPT_ATTRIBUTES, systemuser=USER_ATTRIBUTES
        )

    def declare(self, **entities):
        declarations = [make_entity_declaration(*entity) for entity in entities.items()]
        self.write("model.json", json.dumps({"entities": declarations}))

    def write(self, path, body):
        (self.folder / path).parent.mkdir(parents=True, exist_ok=True)
        (self.folder / path).write_bytes(body.encode())

    def add_transcript(self, transcript_id, *activities):
        record = [
            transcript_id,
            content(*activities),
            START.isoformat(),
            "",
            "Helper",
            "helper",
            1,
        ]
        self.write(f"conversationtranscript/{transcript_id}.csv", make_csv_text(record))

    def add_user(self, user_id, directory_id, name):
        self.write(
            f"systemuser/{user_id}.csv", make_csv_text([user_id, directory_id, name])
        )


def values(df, *columns):
    """Collect sorted column values, as scalars for one column or tuples for several."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows
