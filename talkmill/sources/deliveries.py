"""The delivery archive: one row per delivery of an export file.

Its columns are ``delivery_id``, ``file_path`` (relative to the export root), ``landed_at`` and
``body``. A path that was rewritten in place has several deliveries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkmill.functions.text import decode_path, quote_literal
from talkmill.functions.values import matches
from talkmill.sources import files
from talkmill.sources.export import DATA_FILE_PATTERN


def read_folder_deliveries(spark: SparkSession, export_root: str) -> DataFrame:
    """Read each CSV file in an export folder as one delivery, for deployments with no archive."""
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.csv")
    root = quote_literal(f"{files.get_encoded_path(spark, export_root)}/")
    path = "_metadata.file_path"
    relative_path = decode_path(
        f"substring({path}, instr({path}, {root}) + length({root}))"
    )
    return reader.text(files.escape_glob(export_root), wholetext=True).selectExpr(
        f"{relative_path} AS delivery_id",
        f"{relative_path} AS file_path",
        "_metadata.file_modification_time AS landed_at",
        "value AS body",
    )


def filter_data_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the deliveries that ingestion would read, and derive ``entity`` from the folder name."""
    data_files = deliveries.filter(matches("file_path", f"[^/]+/{DATA_FILE_PATTERN}"))
    return data_files.withColumn("entity", F.substring_index("file_path", "/", 1))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each path, i.e. the current state of the export folder."""
    window = Window.partitionBy("file_path").orderBy(
        F.desc("landed_at"), F.desc("delivery_id")
    )
    ranked = deliveries.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")
