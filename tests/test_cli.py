"""Test the command-line interface. All users and chat messages are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

from talkmill import refresh
from talkmill.cli import main
from talkmill.plans.gold import LoadReport
from talkmill.sources.catalog import create_namespace
from tests.builders import ExportBuilder, content, make_csv_text, make_message, values
from tests.conftest import FAST_JIT_OPTIONS


def test_checkpoints_persist_across_processes_without_metastore(
    spark, tmp_path, monkeypatch
):
    monkeypatch.chdir(Path(__file__).parents[1])
    monkeypatch.setenv("JAVA_TOOL_OPTIONS", FAST_JIT_OPTIONS)
    export = ExportBuilder(tmp_path / "export")
    checkpoint_dir = str(tmp_path / "progress")
    export.add_transcript("t1", make_message())
    command = [sys.executable, "-m", "talkmill", "--warehouse", tmp_path, "refresh"]
    command += ["--export-root", export.root, "--checkpoints", checkpoint_dir]
    command += ["--silver", "handed_over", "--target", "handed_over"]
    result = subprocess.run(command, capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr

    create_namespace(spark, "handed_over", str(tmp_path / "handed_over.db"))
    refresh_args = (spark, export.root, "handed_over", checkpoint_dir, "handed_over")
    assert refresh(*refresh_args) == LoadReport(baseline=1)
    assert values(spark.table("handed_over.conversations"), "id") == ["t1"]
    export.add_transcript("t2", make_message())
    assert refresh(*refresh_args) == LoadReport(baseline=2, change_rows=1, inserts=1)


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("talkmill.cli.build_session", lambda settings: spark)

    def run_cli(command):
        main(command.split())
        return capsys.readouterr().out

    return run_cli


def test_large_result_is_printed_or_written_without_truncation(
    spark, namespace, tmp_path, run
):
    export = ExportBuilder(tmp_path / "export")
    record = ["t1", content(*[make_message()] * 1500), "31.01.2025", "", "Helper"]
    export.write("conversationtranscript/a.csv", make_csv_text(record))
    location_args = (
        f"--checkpoints {tmp_path}/progress --silver {namespace} --target {namespace}"
    )
    run(
        f"refresh --export-root {export.root} {location_args} --csv-option timestampFormat dd.MM.yyyy"
    )
    assert "2025-01-31,Helper,webchat,1,1500,0" in run(f"summary --gold {namespace}")
    detail_command = f"detail --gold {namespace} --transcript-id t1"
    assert len(run(detail_command).splitlines()) == 1501
    assert run(f"{detail_command} --output {tmp_path}/lines") == ""
    assert spark.read.parquet(f"{tmp_path}/lines").count() == 1500


def test_synced_export_can_be_published(spark, namespace, tmp_path, run):
    export = ExportBuilder(tmp_path / "export")
    export.add_transcript("t1", make_message("good morning"))
    run(f"sync --export-root {export.root} --silver {namespace} --target {namespace}")
    run(
        f"publish --source-schema {namespace} --target-schema {namespace} --table report"
    )
    assert values(spark.table(f"{namespace}.report_detail"), "text") == ["good morning"]


def test_star_schema_picks_up_newly_ingested_transcripts(
    spark, namespace, tmp_path, run
):
    export = ExportBuilder(tmp_path / "export")
    for transcript_id in ("t1", "t2"):
        export.add_transcript(transcript_id, make_message())
        run(
            f"ingest --export-root {export.root} --target {namespace} --checkpoints {tmp_path}/at"
        )
        run(f"star --source {namespace} --target {namespace}")
    facts_df = spark.table(f"{namespace}.message_facts")
    assert values(facts_df, "id", "agent_key", "user_key") == [
        ("t1", 1, 0),
        ("t2", 1, 0),
    ]


def test_every_command_runs(namespace, tmp_path, run):
    export = ExportBuilder(tmp_path / "export")
    export.add_transcript("t1", make_message("good morning", 1, "d1"))
    location_args = f"--export-root {export.root} --target {namespace}"
    ingest_args = f"{location_args} --checkpoints {tmp_path}/progress"
    load_args = f"--source {namespace} --target {namespace}"
    gold_args = f"--gold {namespace}"

    assert "t1" in run(f"sample --export-root {export.root} --columns Id content")
    assert "'conversationtranscript': 1" in run(f"reingest {ingest_args}")
    with pytest.raises(SystemExit, match="Run the initial load first"):
        run(f"incremental-load {load_args}")
    assert run(f"initial-load {load_args}") == run(f"merge {load_args}")
    export.add_user("u1", "d1", "Ada")
    run(f"ingest {ingest_args} --entities systemuser")
    assert "systemuser/u1.csv" in run(f"newest --silver {namespace}")
    assert "\ntoo_few_fields,1\n" in run(
        f"quarantine {location_args} --silver {namespace}"
    )
    for job in ("backfill", "erase"):
        run(f"{job} {gold_args} --silver {namespace}")
    run(f"compact {gold_args}")
    assert "Ada" in run(f"detail {gold_args} --transcript-id t1")
    assert "Helper" in run(
        f"summary {gold_args} --first-date 2025-01-01 --channel webchat"
    )
    assert "Helper,t1," in run(f"drillthrough {gold_args} --agent Helper")
    run(f"archive {gold_args} --keep-days 30 --as-of 2025-06-01")
    assert "Helper" not in run(f"summary {gold_args}")
