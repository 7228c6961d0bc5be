"""Joins that handle data skew caused by hot keys or null keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import quote_identifier

_AS_OF_BUCKET_SECONDS = 3600


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str,
    spread_by: str,
) -> DataFrame:
    """Left join facts to a dimension on a string key. Null keys never match.

    There is no broadcast hint because both sides grow. In a shuffle join, null fact keys are
    salted with the ``spread_by`` column so they don't all land in one task, and adaptive query
    execution (AQE) splits partitions skewed by a hot key.
    """
    salted_key = f"coalesce(concat('=', {quote_identifier(fact_key)}), string(hash({quote_identifier(spread_by)})))"
    return facts.join(
        dimension,
        F.expr(f"{salted_key} = concat('=', {quote_identifier(dimension_key)})"),
        "left",
    )


def as_of(
    facts: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each fact to the latest version of its key effective at or before the fact's timestamp.

    ``at`` and ``since`` name the timestamp columns of ``facts`` and ``versions``. Versions must be
    unique per key and timestamp. Null keys and timestamps never match. ``facts`` is read twice.

    To avoid joining each fact to every version of its key, both inputs are unioned into one
    timeline and bucketed by hour, which spreads a hot key across tasks. Each fact uses the latest
    preceding version in its hour, falling back to the one forward-filled from earlier hours.
    """
    value_columns = [
        quote_identifier(column) for column in versions.columns if column != key
    ]
    key, at, since = (
        quote_identifier(key),
        quote_identifier(at),
        quote_identifier(since),
    )
    version_events = versions.filter(
        f"{key} IS NOT NULL AND {since} IS NOT NULL"
    ).selectExpr(
        f"{key} AS _key",
        f"floor(unix_seconds({since}) / {_AS_OF_BUCKET_SECONDS}) AS _hour",
        f"{since} AS _time",
        f"struct({', '.join(value_columns)}) AS _version",
    )
    fact_events = facts.selectExpr(
        f"IF({at} IS NULL, NULL, {key}) AS _key",
        f"""IF({key} IS NULL OR {at} IS NULL, xxhash64(*),
               floor(unix_seconds({at}) / {_AS_OF_BUCKET_SECONDS})) AS _hour""",
        f"{at} AS _time",
        "struct(*) AS _fact",
    )
    timeline = version_events.unionByName(fact_events, allowMissingColumns=True)
    prior_versions = (
        timeline.filter("_key IS NOT NULL")
        .groupBy("_key", "_hour")
        .agg(
            F.expr(
                "max_by(_version, _time) FILTER (WHERE _version IS NOT NULL) AS _closing"
            )
        )
        .selectExpr(
            "_key",
            "_hour",
            """last(_closing) IGNORE NULLS OVER (PARTITION BY _key ORDER BY _hour
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _carried""",
        )
    )
    latest_version_expr = """last(_version) IGNORE NULLS OVER (
        PARTITION BY _key, _hour ORDER BY _time, _version IS NULL ROWS UNBOUNDED PRECEDING)"""
    return (
        timeline.selectExpr(
            "_key", "_hour", "_fact", f"{latest_version_expr} AS _latest"
        )
        .filter("_fact IS NOT NULL")
        .join(prior_versions, ["_key", "_hour"], "left")
        .selectExpr("_fact", "coalesce(_latest, _carried) AS _version")
        .select("_fact.*", "_version.*")
    )
