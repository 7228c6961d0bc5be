"""Views of the user table, which holds one row per exported version of a user record."""

from pyspark.sql import DataFrame

from talkmill.functions.times import to_utc_date
from talkmill.operators.versions import get_current_rows

DIRECTORY_ID = "azureactivedirectoryobjectid"

# Maps each gold user column to its silver source column.
SENDER_COLUMNS = {
    "userid": "id",
    "userentraid": DIRECTORY_ID,
    "userfullname": "fullname",
    "useremailaddress": "internalemailaddress",
}


def select_senders(users: DataFrame) -> DataFrame:
    """Return user rows with a non-null directory id, using the gold column names."""
    select_exprs = (f"{source} AS {alias}" for alias, source in SENDER_COLUMNS.items())
    return users.filter(f"{DIRECTORY_ID} IS NOT NULL").selectExpr(*select_exprs)


def deduplicate_by_directory_id(users: DataFrame) -> DataFrame:
    """Return the current row for each non-null directory id."""
    return get_current_rows(users.filter(f"{DIRECTORY_ID} IS NOT NULL"), DIRECTORY_ID)


def get_disabled_directory_ids(users: DataFrame) -> DataFrame:
    """Return every ``directory_id`` ever assigned to a user who is currently disabled."""
    disabled_users = get_current_rows(users, "id").filter("isdisabled").select("id")
    directory_ids = (
        users.selectExpr("id", f"{DIRECTORY_ID} AS directory_id").dropna().distinct()
    )
    return (
        directory_ids.join(disabled_users, "id", "left_semi")
        .select("directory_id")
        .distinct()
    )


def build_identity_periods(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a user's identity is unchanged.

    Rows take effect at ``modifiedon``, regardless of arrival time. Periods are computed within
    each day first, and only each day's boundary rows are compared across days. This spreads a
    user with many versions across tasks.
    """
    versions = get_current_rows(
        users.filter("modifiedon IS NOT NULL"), "id", "modifiedon"
    ).selectExpr(
        "id AS userid",
        "modifiedon AS valid_from",
        f"{to_utc_date('modifiedon')} AS day",
        f"""named_struct('userentraid', {DIRECTORY_ID}, 'userfullname', fullname,
            'useremailaddress', internalemailaddress, 'isdisabled', isdisabled) AS identity""",
    )
    day_window = "OVER (PARTITION BY userid, day ORDER BY valid_from)"
    cross_day_window = "OVER (PARTITION BY userid, inner_day ORDER BY valid_from)"
    return (
        versions.selectExpr("*", f"identity <=> lag(identity) {day_window} AS repeats")
        .filter("NOT repeats")
        .selectExpr(
            "*",
            f"row_number() {day_window} AS place",
            f"lead(valid_from) {day_window} AS next",
        )
        # A day's second row is also a boundary: it closes an earlier period that the first continues.
        .selectExpr("*", "IF(place <= 2 OR next IS NULL, NULL, day) AS inner_day")
        .selectExpr(
            "*",
            f"place = 1 AND identity <=> lag(identity) {cross_day_window} AS continues",
        )
        .filter("NOT continues")
        .selectExpr(
            "userid",
            "valid_from",
            f"coalesce(next, lead(valid_from) {cross_day_window}) AS valid_to",
            "identity.*",
        )
    )
