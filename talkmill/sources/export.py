"""Batch and streaming readers for the raw export: a folder of headerless CSV files per entity.

A single task splits each file into records and fields using the export's own quoting rules.
Fields are then cast individually, so a malformed value never affects the rest of its record.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from talkmill.functions import quoting
from talkmill.functions.text import decode_path, quote_literal, quote_identifier
from talkmill.functions.times import MIN_EPOCH_SECONDS
from talkmill.functions.values import parse_datetime, matches, cast_or_null
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.sources import files
from talkmill.sources.folder import FILE_STREAM_OPTIONS, get_max_batch_bytes
from talkmill.sources.manifest import read_entity_schemas
from talkmill.sources.tables import create_empty_df

DATA_FILE_PATTERN = r"[^/_.][^/]*\.csv"
LINEAGE_COLUMNS = {"_ingested_at": "timestamp", "_source_file": "string"}

_PATH = "_metadata.file_path"
_NAME = "_metadata.file_name"
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"
_MIN_TIMESTAMP_MICROS = MIN_EPOCH_SECONDS * 1_000_000

# The option that sets each type's fallback format, used for fields that are not ISO 8601.
_FORMAT_OPTIONS = {"timestamp": "timestampFormat", "date": "dateFormat"}
_STREAM_OPTIONS = {*FILE_STREAM_OPTIONS, "maxFilesPerTrigger", "maxBytesPerTrigger"}
# Without recursiveFileLookup, a subfolder named like a partition would hide its sibling files.
_LISTING_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_CSV_OPTIONS = {
    # CSV dialect: no header, quoted fields may span lines, and embedded quotes are doubled.
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    # This defaults to the NUL character, which would then be stripped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    # Auto-detection misreads files with mixed line endings and rewrites quoted CRLFs.
    "lineSep": "\n",
    # Unquoted JSON splits into many fields. This limit is more than can fit in two megabytes.
    "maxColumns": str(3 << 20),
}


def scan_entity(
    spark: SparkSession,
    export_root: str,
    entity: str,
    columns: dict[str, str] | None = None,
    since: int | None = _MIN_TIMESTAMP_MICROS,
    listing: DataFrame | None = None,
    **options: str,
) -> DataFrame:
    """Read an entity's data files, cast the records to the manifest types and add ``_source_file``.

    ``columns`` defaults to the schema in the manifest. Files modified before ``since``, in epoch
    microseconds, are skipped; ``None`` skips all files. Pass a ``listing`` from
    :func:`list_entity_files` to avoid listing the folder again.

    The ``timestampFormat`` and ``dateFormat`` options set a fallback Spark datetime pattern for
    fields that are not ISO 8601, so they only affect values that would otherwise be null. Passing
    any other Spark CSV option, such as ``sep`` or just ``multiLine``, switches to Spark's CSV
    reader. Use it for other dialects, or when a task cannot hold several times a file's size in
    memory. However, it cannot always distinguish a quoted trailing CR from the CR of a line ending.
    """
    if columns is None:
        columns = read_entity_schemas(spark, export_root, [entity])[entity]
    if since is None or not files.exists(spark, f"{export_root}/{entity}"):
        return create_empty_df(spark, {**columns, "_source_file": "string"})
    return _read_typed_records(
        spark, spark.read, export_root, entity, columns, options, since, listing
    )


def list_entity_files(
    spark: SparkSession, export_root: str, entity: str
) -> DataFrame | None:
    """List an entity's files for reuse across scans, or return None if its folder is missing."""
    folder = f"{export_root}/{entity}"
    return (
        _read_whole_files(spark.read, folder) if files.exists(spark, folder) else None
    )


def list_files(
    spark: SparkSession, export_root: str, entity: str, listing: DataFrame | None = None
) -> DataFrame:
    """Return each data file's ``_source_file``, ``size`` and ``modified`` time without opening it.

    The modification time is in epoch microseconds, and is null for empty files.
    """
    folder = f"{export_root}/{entity}"
    if not files.exists(spark, folder):
        return create_empty_df(
            spark, {"_source_file": "string", "size": "long", "modified": "long"}
        )
    files_df = _read_whole_files(spark.read, folder) if listing is None else listing
    # Use the listing's metadata, because scans filter on the listed time even after a rewrite.
    file_stats = files_df.selectExpr(
        f"{_PATH} AS path",
        "_metadata.file_size AS length",
        f"unix_micros({_MODIFICATION_TIME_COLUMN}) AS time",
    )
    # Scans skip empty files, so those appear only in Spark's file index.
    input_files = pa.array(files.list_input_files(files_df), pa.string())
    paths = spark.createDataFrame(pa.table({"path": input_files}))
    name = "substring_index(path, '/', -1)"
    return (
        file_stats.unionByName(paths, allowMissingColumns=True)
        .filter(_data_file_predicate(spark, folder, "path", name))
        .groupBy(F.expr(_source_file(entity, name)))
        .agg(
            F.expr("coalesce(max(length), 0) AS size"), F.expr("max(time) AS modified")
        )
    )


def compute_file_digests(
    spark: SparkSession,
    export_root: str,
    entity: str,
    since: int | None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Compute the SHA-256 ``digest`` of each file that :func:`scan_entity` reads for ``since``."""
    folder = f"{export_root}/{entity}"
    if since is None:
        return create_empty_df(spark, {"_source_file": "string", "digest": "string"})
    files_df = _read_whole_files(spark.read, folder) if listing is None else listing
    modified_files = files_df.filter(_modified_since_predicate(since))
    return modified_files.filter(_data_file_predicate(spark, folder)).selectExpr(
        _source_file(entity), "sha2(content, 256) AS digest"
    )


def stream_entity(
    spark: SparkSession,
    export_root: str,
    entity: str,
    columns: dict[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Stream an entity's records, reading each path once even if it is rewritten later.

    The output matches :func:`scan_entity`. ``columns`` defaults to the schema in the manifest.
    """
    if columns is None:
        columns = read_entity_schemas(spark, export_root, [entity])[entity]
    limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
    )
    options = {**FILE_STREAM_OPTIONS, **limit, **options}
    return _read_typed_records(
        spark, spark.readStream, export_root, entity, columns, options
    )


def with_lineage(records: DataFrame) -> DataFrame:
    """Add the ``_ingested_at`` timestamp and move ``_source_file`` after it."""
    return records.selectExpr(
        "* EXCEPT (_source_file)", "current_timestamp() AS _ingested_at", "_source_file"
    )


def sample_records(
    spark: SparkSession,
    export_root: str,
    entity: str,
    columns: Sequence[str],
    size: int = 5,
    **options: str,
) -> DataFrame:
    """Return a few records as ingestion would parse them, to check for misaligned columns."""
    records = scan_entity(spark, export_root, entity, **options)
    return records.select(*map(quote_identifier, columns)).limit(size)


def _read_typed_records(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    export_root: str,
    entity: str,
    columns: dict[str, str],
    options: dict[str, str],
    since: int = _MIN_TIMESTAMP_MICROS,
    listing: DataFrame | None = None,
) -> DataFrame:
    folder = f"{export_root}/{entity}"
    csv_options = options.keys() - _STREAM_OPTIONS - set(_FORMAT_OPTIONS.values())
    if csv_options:
        escaped_folder = files.escape_glob(folder)
        all_options = _LISTING_OPTIONS | options
        records = _parse_with_csv_reader(
            reader, escaped_folder, len(columns), all_options
        )
    else:
        files_df = (
            _read_whole_files(reader.options(**options), folder)
            if listing is None
            else listing
        )
        records = _parse_whole_file_csv(files_df, len(columns))

    select_exprs = []
    for index, (column, sql_type) in enumerate(columns.items()):
        raw_field = f"get(fields, {index})"
        pattern = options.get(_FORMAT_OPTIONS.get(sql_type))
        value = cast_or_null(raw_field, sql_type)
        if pattern:
            value = f"coalesce({value}, {parse_datetime(raw_field, sql_type, pattern)})"
        select_exprs.append(f"{value} AS {quote_identifier(column)}")
    filtered = records.filter(_data_file_predicate(spark, folder)).filter(
        _modified_since_predicate(since)
    )
    return filtered.selectExpr(*select_exprs, _source_file(entity))


def _read_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read one row per file using the ``binaryFile`` source.

    The text reader takes longer to initialize for a small file than to read it.
    """
    return reader.load(
        files.escape_glob(folder), "binaryFile", _BINARY_FILE_SCHEMA, **_LISTING_OPTIONS
    )


def _data_file_predicate(
    spark: SparkSession, folder: str, path: str = _PATH, name: str = _NAME
) -> str:
    expected_path = (
        f"concat({quote_literal(files.get_encoded_path(spark, folder))}, '/', {name})"
    )
    return f"endswith({path}, {expected_path}) AND {matches(name, DATA_FILE_PATTERN)}"


def _modified_since_predicate(micros: int) -> str:
    return f"{_MODIFICATION_TIME_COLUMN} >= timestamp_micros({micros:d})"


def _source_file(entity: str, name: str = _NAME) -> str:
    return f"concat({quote_literal(entity)}, '/', {decode_path(name)}) AS _source_file"


def _parse_whole_file_csv(files_df: DataFrame, num_columns: int) -> DataFrame:
    """Parse each record into its leading ``fields`` (null if empty) and its file ``_metadata``."""
    contents = files_df.selectExpr("_metadata", "string(content) AS value")
    records = contents.selectExpr(
        "_metadata", f"explode({quoting.split_records('value')}) AS record"
    )
    fields = f"transform({quoting.split_fields('record', num_columns)}, field -> IF(field = '', NULL, field))"
    return with_pushdown_barrier(records, "fields", fields)


def _parse_with_csv_reader(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    num_columns: int,
    options: dict[str, str],
) -> DataFrame:
    """Read ``fields`` and ``_metadata`` with Spark's CSV reader, which buffers only one record."""
    indices = range(max(num_columns, 1))
    # Read one extra field to detect whether the last declared field ends the record.
    schema = ", ".join(f"_{index} string" for index in range(len(indices) + 1))
    raw_df = reader.schema(schema).options(**_CSV_OPTIONS | options).csv(folder)
    is_empty_line = r"_0 <=> '\r' AND _1 IS NULL"
    separator = options.get("sep", options.get("delimiter", ","))
    fields = f"array({', '.join(_csv_field_expr(index, separator) for index in indices)}) AS fields"
    return raw_df.filter(f"NOT ({is_empty_line})").selectExpr("_metadata", fields)


def _csv_field_expr(index: int, separator: str) -> str:
    """Build a field expression that strips the CR left by a CRLF on an unquoted last field.

    The reader does not report whether a field was quoted, so a quoted field also loses a trailing
    CR if nothing else in it requires quoting and the next field is empty or missing.
    """
    field = f"_{index}"
    needs_no_quotes = rf"""{field} NOT RLIKE '["\n]' AND NOT contains({field}, {quote_literal(separator)})"""
    has_line_ending_cr = (
        rf"endswith({field}, '\r') AND _{index + 1} IS NULL AND {needs_no_quotes}"
    )
    return f"IF({has_line_ending_cr}, nullif(left({field}, length({field}) - 1), ''), {field})"
