"""Readers for a data folder: one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from talkmill.sources import files

TRANSCRIPTS = "conversationtranscript"
USERS = "systemuser"
CHANGES = "transcript_changes"
HISTORY = "transcript_history"
DELIVERIES = "export_files"
MANIFESTS = "export_manifest"
SAVED_VIEWS = "report_views"
REVIEWS = "transcript_reviews"

# By default, Spark's file stream source ignores files over a week older than the newest one.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}

_BATCH_BYTES_PER_CORE = 512 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder."""
    return spark.read.parquet(files.escape_glob(_location(data_dir, name)))


def read_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transcripts table from a data folder."""
    return read_table(spark, data_dir, TRANSCRIPTS)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder as a file stream."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    reader = reader.options(
        **FILE_STREAM_OPTIONS, maxBytesPerTrigger=get_max_batch_bytes(spark)
    )
    # Using a glob lets the path match a single file as well as a directory.
    return reader.parquet(f"{files.escape_glob(data_dir)}/{{{name}.parquet}}")


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch, which bounds reprocessing after a failure."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
