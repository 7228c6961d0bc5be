"""Views of the transcript table with the column aliases used by reports."""

from pyspark.sql import DataFrame

from talkmill.functions.times import to_utc_date
from talkmill.operators.messages import with_activities
from talkmill.operators.versions import get_current_rows, get_current_values

START = "conversationstarttime"
AGENT_NAME = "bot_conversationtranscriptidname"
AGENT_ID = "bot_conversationtranscriptid"


def described(transcripts: DataFrame) -> DataFrame:
    """Add the start time, UTC start date, agent name and agent id columns used by reports."""
    return transcripts.selectExpr(
        "*",
        f"{START} AS conversation_starttime",
        f"{to_utc_date(START)} AS conversation_startdate",
        f"{AGENT_NAME} AS agent_name",
        f"{AGENT_ID} AS agent_id",
    )


def conversations(transcripts: DataFrame) -> DataFrame:
    """Return the current row for each transcript id, with the report columns added."""
    return described(get_current_rows(transcripts, "id"))


def get_conversation_headers(transcripts: DataFrame) -> DataFrame:
    """Return current conversations without their content, which is much cheaper than full rows."""
    return described(get_current_values(transcripts, START, AGENT_NAME, AGENT_ID))


def get_parsed_conversations(transcripts: DataFrame, *fields: str) -> DataFrame:
    """Return current conversations with their content replaced by the given message fields.

    Content is parsed before the shuffle, so deduplication shuffles only the requested fields.
    """
    columns = (START, AGENT_NAME, AGENT_ID, "readable", "activities")
    return described(
        get_current_values(with_activities(transcripts, *fields), *columns)
    )
