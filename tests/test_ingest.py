"""Tests for ingesting export files into silver tables. All records are synthetic."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from talkmill import ingest_entities, reingest_entities
from talkmill.sources.export import sample_records, scan_entity
from talkmill.sources.manifest import UndeclaredEntityError
from talkmill.sources.silver import IngestedSilver, SilverTable
from tests.builders import EPOCH, ExportBuilder, make_csv_text, make_message, values
from tests.stops import inject_commit_failure

NOTE_SCHEMA = {"Id": "guid", "text": "string"}


@pytest.fixture
def export(tmp_path):
    builder = ExportBuilder(tmp_path / "export [é]")
    builder.declare(note=NOTE_SCHEMA)
    return builder


@pytest.fixture
def ingest(spark, export, namespace, tmp_path):
    def run(entities="note", job=ingest_entities, **options):
        return job(
            spark,
            export.root,
            entities,
            namespace,
            str(tmp_path / "progress"),
            **options,
        )

    return run


@pytest.fixture
def notes(spark, namespace):
    return SilverTable(spark, namespace, "note")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_special_characters_round_trip_through_csv(spark, export, line_end):
    texts = [
        'a,"b"',
        '""',
        "x\r\ny\nz\r\n",
        "back\\",
        '\\"',
        " padded ",
        "#hash",
        "null",
        "😀" * 9,
    ]
    texts += ['\0"a,\0', '{"long": "a,b"}\n' * 100_000]
    export.write(
        "note/a.csv",
        make_csv_text(*([text, text] for text in texts), line_end=line_end),
    )
    notes_df = scan_entity(spark, export.root, "note")
    assert values(notes_df, "Id", "text") == sorted((text, text) for text in texts)


def test_extra_fields_from_unquoted_content_do_not_fail_read(spark, export):
    export.write("note/a.csv", "1," + ",".join(["x"] * 50_000) + "\n2,whole\n")
    assert values(scan_entity(spark, export.root, "note"), "text") == ["whole", "x"]


@pytest.fixture(params=["batch", "stream"])
def read_notes(request, spark, export, ingest, notes):
    def read(**options):
        if request.param == "batch":
            return scan_entity(spark, export.root, "note", **options)
        ingest(**options)
        return notes.read()

    return read


@pytest.mark.parametrize("options", [{}, {"multiLine": "true"}])
def test_line_with_two_megabytes_of_delimiters_parses_as_one_record(
    export, read_notes, options
):
    export.write(
        "note/a.csv", "1,before\n2,wide" + "," * (2 << 20) + "\n3,after\r\n\r\n"
    )
    export.write("note/empty.csv", "")
    assert values(read_notes(**options), "text") == ["after", "before", "wide"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_field_preserves_trailing_carriage_return(export, read_notes, line_end):
    lines = ['1,"ab\r",', '2,"ab\r"', '3,"\r",', "4,ab", "5,", '"\r"', ""]
    export.write("note/a.csv", line_end.join(lines))
    expected = {"1": "ab\r", "2": "ab\r", "3": "\r", "4": "ab", "5": None, "\r": None}
    assert values(read_notes(), "Id", "text") == sorted(expected.items())


@pytest.mark.parametrize(
    ("pattern", "written"),
    [
        ("yyyy-MM-dd HH:mm:ss", "2025-01-01 02:00:00"),
        ("d.M.y HH:mmXXX", "1.1.2025 04:00+02:00"),
    ],
)
def test_parses_custom_timestamp_and_date_formats(export, read_notes, pattern, written):
    export.declare(note={"at": "dateTime", "day": "date"})
    export.write("note/a.csv", f"{written},03/31/2025\nnever,2025/03/31")
    parsed_df = read_notes(timestampFormat=pattern, dateFormat="MM/dd/yyyy")
    epoch_df = parsed_df.selectExpr("unix_seconds(at) AS at", "day")
    assert values(epoch_df, "at", "day") == [(EPOCH, date(2025, 3, 31)), (None, None)]


def test_custom_formats_still_parse_iso_and_return_null_for_invalid_values(
    export, read_notes
):
    export.declare(note={"at": "dateTime", "day": "date"})
    valid = ["01/01/2025 02:00,03/31/2025", "2025-01-01T03:00+01:00,2025-03-31"]
    invalid = [
        "1/1/2025 2:00,3/31/2025",
        " 01/01/2025 02:00,03/31/2025 ",
        "01/01/2025 24:00,02/29/2025",
        "01/01/2025,03/31/2025 02:00",
        "01/01/25 02:00,03/31/20250",
        "01/01/-2025 02:00,03/31/+12025",
    ]
    export.write("note/a.csv", "\n".join(valid + invalid))
    parsed_df = read_notes(timestampFormat="MM/dd/yyyy HH:mm", dateFormat="MM/dd/yyyy")
    actual = values(parsed_df.selectExpr("unix_seconds(at) AS at", "day"), "at", "day")
    assert actual == [(EPOCH, date(2025, 3, 31))] * len(valid) + [(None, None)] * len(
        invalid
    )


def test_passes_dialect_options_to_csv_reader(export, read_notes):
    export.write("note/a.csv", '1;"a;b"\r\n2;c,d\r\n')
    assert values(read_notes(sep=";"), "text") == ["a;b", "c,d"]


def test_row_counts_do_not_read_files_from_previous_runs(ingest, export, tmp_path):
    export.write("note/a.csv", "1,one\n2,two")
    ingest()
    for data_file in (tmp_path / "tables").rglob("*.parquet"):
        data_file.write_text("corrupted on purpose, so that opening it fails")
    assert ingest() == {"note": 2}
    export.write("note/b.csv", "3,three")
    assert ingest() == {"note": 3}


def test_sample_records_selects_columns_and_limits_rows(spark, export):
    assert sample_records(spark, export.root, "note", ["text"]).count() == 0
    export.write("note/a.csv", make_csv_text(*([n, "same"] for n in range(9))))
    assert (
        values(sample_records(spark, export.root, "note", ["TEXT"], 2), "*")
        == ["same"] * 2
    )


def test_undeclared_entity_fails_before_any_write(ingest, export, tmp_path):
    export.write("note/a.csv", "1,one")
    with pytest.raises(
        UndeclaredEntityError, match=r"\['Note'\]; it declares \['note'\]"
    ):
        ingest("note, Note")
    assert not list((tmp_path / "tables").iterdir())
    assert not (tmp_path / "progress").exists()


def test_entities_that_differ_only_in_case_cannot_share_a_table(ingest, export):
    export.declare(note=NOTE_SCHEMA, Note=NOTE_SCHEMA)
    assert ingest("note") == {"note": 0}
    with pytest.raises(ValueError, match="cannot share"):
        ingest("Note")


def test_each_path_is_loaded_once(spark, ingest, export, notes):
    export.write("note/a.csv", "1,one")
    assert ingest() == ingest() == {"note": 1}
    assert notes.last_commit.number == 1

    export.write("note/a.csv", "1,rewritten")
    export.write("note/copy.csv", "1,one")
    os.utime(export.folder / "note/copy.csv", (86_400, 86_400))
    assert ingest() == {"note": 2}
    assert values(
        spark.table(notes.name), "text", "_source_file", "_commit_version"
    ) == [
        ("one", "note/a.csv", 1),
        ("one", "note/copy.csv", 2),
    ]
    assert None not in values(notes.read(), "_ingested_at")


@pytest.mark.parametrize("when", ["before", "after"])
def test_ingests_exactly_once_despite_commit_failure(ingest, export, notes, when):
    export.write("note/a.csv", "1,one")
    ingest()
    export.write("note/b.csv", "2,two")
    with inject_commit_failure(when), pytest.raises(StreamingQueryException):
        ingest()
    export.write("note/c.csv", "3,three")
    assert ingest() == {"note": 3}
    assert values(notes.read(), "Id") == ["1", "2", "3"]


def test_silver_schema_evolves_when_manifest_adds_columns(spark, ingest, export, notes):
    export.write("note/a.csv", "1,one,5")
    ingest()
    export.declare(note=NOTE_SCHEMA | {"rank": "int32"})
    assert ingest() == {"note": 1}
    assert values(notes.read(), "Id", "rank") == [("1", None)]
    export.write("note/b.csv", "2,two,6")
    ingest()
    assert values(spark.table(notes.name), "Id", "rank") == [("1", None), ("2", 6)]


def test_reingest_applies_rewritten_files_and_type_changes(
    spark, ingest, export, notes, tmp_path
):
    export.write("note/a.csv", "1,one")
    ingest()
    export.write("note/a.csv", "2,two")
    export.declare(note={"Id": "int64", "text": "string"}, unloaded=NOTE_SCHEMA)
    with pytest.raises(ValueError, match="is string, not bigint"):
        ingest()
    assert ingest("note,unloaded", reingest_entities) == {"note": 1, "unloaded": 0}
    assert values(spark.table(notes.name), "Id", "text") == [(2, "two")]
    assert len(list((tmp_path / "tables").rglob("*.parquet"))) == 1
    assert (export.folder / "note/a.csv").read_text() == "2,two"


def test_backlog_is_committed_in_micro_batches_readable_by_version(
    spark, namespace, tmp_path
):
    export = ExportBuilder(tmp_path / "export")
    for transcript_id in "abc":
        export.add_transcript(transcript_id, make_message())
    checkpoint_dir = str(tmp_path / "progress")
    entity = "conversationtranscript"
    ingest_entities(
        spark, export.root, entity, namespace, checkpoint_dir, maxFilesPerTrigger="1"
    )
    silver = IngestedSilver(spark, namespace)
    assert silver.latest_version == 3
    changes_df = silver.changes(after=1)
    assert values(changes_df, "_commit_version", "_change_type") == [
        (2, "insert"),
        (3, "insert"),
    ]
