"""Regression tests for query plan properties that affect performance at scale."""

import re

import pytest

from talkmill.operators.gold import build_gold_messages
from talkmill.queries import audits, loads, reports, stages
from talkmill.session import use_default_settings
from tests.builders import make_df, make_message, transcript


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query):
        result_df = query(spark, small_data)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_joins(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def get_executed_plan(df):
    """Run the query and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def test_gold_transform_avoids_sorts_hash_shuffles_and_python_udfs(plan_of):
    assert not re.search(
        r"Sort|Python|Arrow|hashpartitioning", plan_of(stages.gold_view)
    )


@pytest.mark.parametrize(
    "query",
    [
        stages.gold_view,
        stages.content_flatten,
        audits.gold_reconciliation,
        audits.message_field_audit,
        audits.sender_match_audit,
        reports.agent_response_times,
        reports.agent_switches,
        reports.approx_conversation_percentiles,
        reports.conversation_endings,
        reports.hourly_load,
        reports.message_search,
        reports.peak_concurrency,
        reports.reply_threads,
        reports.report_view_totals,
        reports.review_sample,
        reports.summary_subtotals,
        reports.top_opening_questions,
        reports.top_users_per_agent,
        reports.user_retention,
    ],
)
def test_parses_content_once_without_single_partition_or_cross_join(plan_of, query):
    plan = plan_of(query)
    assert plan.count("array(from_json(") == 1
    assert not re.search(r"SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [reports.weekly_agent_trend, audits.ingest_lag])
def test_metadata_reports_prune_content_column(spark, small_data, query):
    scans = re.findall(
        r"FileScan parquet \[.*?\]", get_executed_plan(query(spark, small_data))
    )
    assert scans and not any("content#" in scan for scan in scans)


@pytest.mark.parametrize(
    "query", [stages.gold_view, reports.conversation_detail, reports.weekly_agent_trend]
)
def test_shuffles_are_independent_of_data_size(
    spark, small_data, large_data, shuffled_joins, query
):
    executions = (
        query(spark, data_dir)._jdf.queryExecution()
        for data_dir in (small_data, large_data)
    )
    small_exchanges, large_exchanges = (
        re.findall(r"Exchange (\w+)", qe.executedPlan().toString()) for qe in executions
    )
    assert (
        small_exchanges == large_exchanges
        and "RoundRobinPartitioning" not in small_exchanges
    )


def test_json_profile_avoids_python_udfs(plan_of):
    assert not re.search("Python|Arrow", plan_of(stages.content_schema))


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(bot_conversationtranscriptidname,Front Desk)" in plan_of(
        reports.report_filter
    )
    assert "GreaterThan(_commit_version," in plan_of(loads.change_range_scan)


def test_deduplication_and_top_n_apply_window_group_limit_before_shuffle(plan_of):
    plan = plan_of(reports.top_opening_questions)
    assert "row_number(), 1, Partial" in plan
    assert "row_number(), 10, Partial" in plan


@pytest.fixture
def users(spark):
    return spark.range(9).selectExpr(
        "string(id) AS id",
        "string(id) AS azureactivedirectoryobjectid",
        "'' AS fullname",
        "'' AS internalemailaddress",
    )


def test_null_join_keys_are_distributed_across_partitions(spark, users, shuffled_joins):
    # Synthetic guest conversations, so no message has a directory ID.
    rows = (transcript(f"t{n}", make_message()) for n in range(400))
    transcripts_df = make_df(spark, "conversationtranscript", rows)
    partition_ids_df = build_gold_messages(transcripts_df, users).selectExpr(
        "spark_partition_id() AS task", "userid"
    )
    assert partition_ids_df.toPandas().task.value_counts().max() < 100


def test_skewed_join_key_is_split_across_partitions(spark, users, shuffled_joins):
    # Synthetic conversations, all from a single service account.
    rows = (
        transcript(f"t{n}", make_message(f"hello {n}", 1, "7")) for n in range(2000)
    )
    transcripts_df = make_df(spark, "conversationtranscript", rows).repartition(8)
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with use_default_settings(spark, skew_settings):
        gold_df = build_gold_messages(transcripts_df, users).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        gold_pdf = gold_df.toPandas()
    assert set(gold_pdf.userid) == {"7"} and gold_pdf.task.value_counts().max() < 500
