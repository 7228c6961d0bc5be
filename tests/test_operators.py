"""Compare generic operators with brute-force results, exercising their large-data code paths.

All users and transcripts are synthetic, and the malformed JSON is intentional.
"""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from talkmill.operators.census import profile_json_fields
from talkmill.operators.content import explode_array, flatten_inferred, flatten_known
from talkmill.operators.graphs import connected_components, compute_subtree_sums
from talkmill.operators.joins import as_of
from talkmill.operators.ranking import number_rows
from talkmill.operators.users import build_identity_periods
from talkmill.operators.versions import get_current_rows, get_current_values
from talkmill.queries.stages import content_flatten, content_flatten_inferred
from talkmill.session import use_default_settings
from tests.builders import EPOCH, START, make_df, transcript, user, values, csv_quote

TRANSCRIPTS_TABLE = "conversationtranscript"


@pytest.fixture
def lopsided(spark):
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None] * 3 + ["a", "b"]
    ranks = [7] * 30 + [None] * 5 + list(range(50))
    rows = [(rng.choice(keys), rng.choice(ranks)) for _ in range(900)]
    return spark.createDataFrame(rows, "key string, rank int")


def test_row_numbers_are_contiguous_across_partitions(lopsided):
    numbered_df = number_rows(lopsided, [F.asc_nulls_last("rank")], "place")
    assert len(numbered_df.inputFiles()) > 4
    assert values(numbered_df, "place", "rank") == list(
        enumerate(values(lopsided, "rank"), start=1)
    )


def test_row_numbers_match_window_function_for_skewed_groups(lopsided):
    order = [F.asc_nulls_last("rank")]
    numbered_df = number_rows(lopsided, order, "place", within=["key"], slices=12)
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    expected_df = lopsided.withColumn("place", row_number)
    assert len(numbered_df.inputFiles()) > 8
    assert values(numbered_df, "key", "place", "rank") == values(
        expected_df, "key", "place", "rank"
    )


@pytest.mark.parametrize("counted", ["true", "key = 'a'", "false"])
def test_row_numbers_are_independent_of_group_size_estimates(lopsided, counted):
    order = [F.asc_nulls_last("rank")]
    sizes_df = lopsided.filter(counted).selectExpr("key", "1 AS size")
    numbered_df = number_rows(
        lopsided, order, "place", within=["key"], slices=4, sizes=sizes_df
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order))
    expected_df = lopsided.withColumn("place", row_number)
    assert values(numbered_df, "key", "place", "rank") == values(
        expected_df, "key", "place", "rank"
    )


@pytest.mark.parametrize("contested_ids", [0, 3, 1100])
def test_current_values_break_ties_using_unselected_columns(spark, contested_ids):
    rows = [
        transcript("plain", agent="Old"),
        transcript("plain", agent="New", versionnumber=2),
    ]
    for n in range(contested_ids):
        rows += [
            transcript(f"t{n}", content="a", agent="Z"),
            transcript(f"t{n}", content="b"),
        ]
    df = make_df(spark, TRANSCRIPTS_TABLE, rows)
    agent_col = "bot_conversationtranscriptidname"
    current = values(get_current_values(df, agent_col), "id", agent_col)
    assert current == values(get_current_rows(df, "id"), "id", agent_col)
    assert {agent for _, agent in current} <= {"New", "Helper"}


def test_as_of_join_matches_latest_version_at_or_before_each_fact(spark):
    rng = random.Random(2)

    def make_timeline_df(points, step_col, time_col):
        rows = [
            (k, n, None if n is None else START + timedelta(minutes=20 * n))
            for k, n in points
        ]
        return spark.createDataFrame(
            rows, f"key string, {step_col} int, {time_col} timestamp"
        )

    versions = [
        (key, step) for key in ("a", "b", None) for step in rng.sample(range(60), 9)
    ]
    facts = [
        (key, step) for key in ("a", "b", "c", None) for step in [None, *range(-2, 65)]
    ] * 2
    input_dfs = make_timeline_df(facts, "n", "at"), make_timeline_df(
        versions, "v", "since"
    )
    joined_df = as_of(*input_dfs, "key", at="at", since="since")
    assert joined_df.count() == len(facts)
    for key, step, matched_step in values(joined_df, "key", "n", "v"):
        candidates = [
            s for k, s in versions if None not in (key, step) and k == key and s <= step
        ]
        assert matched_step == max(candidates, default=None)


def test_identity_periods_span_days_with_dense_and_sparse_changes(spark):
    rng = random.Random(6)
    hours = sorted(rng.sample(range(1500), 300))
    names = [rng.choice(["Ada", "Ada", "Ada", "Bo", None]) for _ in hours]
    times = (START + timedelta(hours=hour) for hour in hours)
    rows = [user("u", "d", name, modifiedon=time) for time, name in zip(times, names)]
    period_starts = [
        next(run) for _, run in groupby(zip(hours, names), key=lambda pair: pair[1])
    ]
    period_ends = [hour for hour, _ in period_starts[1:]] + [None]
    periods_df = build_identity_periods(make_df(spark, "systemuser", rows))
    bounds = [
        (F.unix_seconds(column) - EPOCH) / 3600 for column in ("valid_from", "valid_to")
    ]
    expected = [
        (hour, end, name) for (hour, name), end in zip(period_starts, period_ends)
    ]
    assert values(periods_df, *bounds, "userfullname") == expected


@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_handles_long_chains_stars_and_cycles(spark, in_one_task):
    nodes = [f"{n:03d}" for n in random.Random(3).sample(range(400), 400)]
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (chain[0], None),
    ]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": in_one_task}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
    expected = [
        (n, min(group))
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert values(components_df, "node", "component") == sorted(expected)


@pytest.mark.parametrize("cycle_lengths", [(), (1, 2, 3, 8, 37)])
def test_subtree_sums_handle_deep_chains_and_cycles(spark, cycle_lengths):
    rng = random.Random(4)
    parents = {"root": None, "orphan": "unknown", "chain0": "root"}
    parents |= {f"chain{n}": f"chain{n - 1}" for n in range(1, 20)}
    for length in cycle_lengths:
        members = [f"cycle{length}-{n}" for n in rng.sample(range(length), length)]
        parents |= dict(zip(members, members[1:] + members[:1]))
    for n in range(150):
        parents[f"leaf{n}"] = rng.choice(list(parents))
    weights = {node: rng.randrange(100) for node in parents}

    expected = dict.fromkeys(parents, 0)
    for start_node, weight in weights.items():
        visited, node = set(), start_node
        while node in parents and node not in visited:
            visited.add(node)
            expected[node] += weight
            node = parents[node]

    rows = [(node, parent, weights[node]) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node string, parent string, weight bigint")
    assert values(compute_subtree_sums(nodes_df, "weight"), "node", "weight") == sorted(
        expected.items()
    )


def contents(spark, *texts):
    rows = (transcript(f"t{n}", content=text) for n, text in enumerate(texts))
    return make_df(spark, TRANSCRIPTS_TABLE, rows)


def test_numeric_schema_version_preserves_original_text(spark):
    literals = ["1", "1.10", "1e2", "-0.0"]
    texts = [f'{{"schemaVersion" : {number}}}' for number in [*literals, "01"]]
    flattened_df = flatten_known(contents(spark, *texts))
    assert [version for _, version in values(flattened_df, "id", "schema_version")] == [
        *literals,
        None,
    ]


def test_schema_inference_scans_all_rows_and_resolves_name_collisions(spark):
    flattened_df = flatten_inferred(
        contents(
            spark,
            '{"version": 1, "id": "inner", "parts": [{"a": 1}], "never": null}',
            csv_quote(
                '{"version": "2.0", "Version": true, "parts": [{"b.c": "x"}], "OBJECT": 0.5}'
            ),
            '{"cut": "off"',
        )
    )
    inferred_columns = [
        "OBJECT",
        "Version",
        "content_id",
        "never",
        "parts",
        "content_version",
    ]
    assert flattened_df.columns[5:] == inferred_columns
    first, second, malformed = (
        row.asDict(True) for row in flattened_df.orderBy("id").collect()
    )
    assert [first[name] for name in inferred_columns] == [
        *(None, None, "inner", None),
        *([{"a": 1, "b.c": None}], "1"),
    ]
    assert [second[name] for name in inferred_columns] == [
        *(0.5, True, None, None),
        *([{"a": None, "b.c": "x"}], "2.0"),
    ]
    assert {malformed[name] for name in inferred_columns} == {None}


def test_inferred_fields_match_known_schema_fields(spark, awkward_data):
    inferred_df = content_flatten_inferred(spark, awkward_data)
    known_df = content_flatten(spark, awkward_data)
    assert {"activities", "turns", "deep"} <= set(inferred_df.columns)
    # Some rows store tags as a string, so the column is inferred as a JSON string.
    inferred_df = inferred_df.withColumn("tags", F.from_json("tags", "array<string>"))
    common_columns = ("id", "conversation_startdate", "locale", F.to_json("tags"))
    assert values(inferred_df, *common_columns, "schemaVersion") == values(
        known_df, *common_columns, "schema_version"
    )


def test_json_profile_includes_every_valid_document(spark):
    depth = 1100
    profile_df = profile_json_fields(
        contents(
            spark,
            f'{{"n": {"9" * 5000}, "a,\\"[": [1.{"0" * 5000}, {{"k": "]", "l": [ ]}}, null]}}',
            '{"n": 1, "n": "twice", "\\u006e" : false}',
            f'{{"deep": {"[" * depth}{"]" * depth}}}',
            '{"cut": "off"',
        )
    )
    actual = set(
        values(profile_df, "json_path", "json_kind", "value_count", "transcript_rows")
    )
    expected_once = [("$.n", "string"), ("$.n", "boolean"), ('$.a,"[', "array")]
    expected_once += [('$.a,"[[]', kind) for kind in ("number", "object", "null")]
    expected_once += [('$.a,"[[].k', "string"), ('$.a,"[[].l', "array")]
    expected_once += [("$.deep" + "[]" * level, "array") for level in range(depth)]
    assert actual == {
        ("$.n", "number", 2, 2),
        *((path, kind, 1, 1) for path, kind in expected_once),
    }


def test_json_profile_is_consistent_across_variant_and_text_parsers(spark):
    members = '"a.b": [1e999, -0.0, "[1]", "{}", null, true, [], {"": {"\\u00e9": [[2]]}}], "A": {}'
    # The variant parser rejects duplicate keys, which forces the text fallback.
    variant_df, text_df = (
        profile_json_fields(contents(spark, f"{{{members}{suffix}}}"))
        for suffix in ("", ', "z": 1, "z": 2')
    )
    assert "variant_get" in variant_df._jdf.queryExecution().optimizedPlan().toString()
    variant_rows = set(variant_df.collect())
    assert len(variant_rows) == 12 and variant_rows == set(
        text_df.filter("json_path <> '$.z'").collect()
    )


def test_content_cannot_spoof_end_of_document_sentinel(spark):
    spoofed_json = '{"locale": "en"},{"_end_of_document":true}]} junk'
    assert values(flatten_known(contents(spark, spoofed_json)), "locale") == [None]


def test_flatten_inferred_returns_only_metadata_without_valid_content(spark):
    assert len(flatten_inferred(contents(spark, None, "[]")).columns) == 5


def test_explode_array_uses_detected_or_specified_field(spark):
    df = contents(
        spark, '{"a": "[1]", "z": [{"text": "z"}]}', '{"b": [{"text": "b"}, 7]}'
    )
    columns = ("id", "array_name", "activity_index", "text")
    expected_detected = [
        ("t0", "b", None, None),
        ("t1", "b", 0, "b"),
        ("t1", "b", 1, None),
    ]
    assert values(explode_array(df), *columns) == expected_detected
    expected_specified = [("t0", "z", 0, "z"), ("t1", "z", None, None)]
    assert values(explode_array(df, "z"), *columns) == expected_specified
