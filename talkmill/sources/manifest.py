"""The export's manifest, ``model.json``, which defines the schemas of the headerless files.

Manifests are represented as a table of ``revision`` and ``body``, so the same code handles both
the single manifest in an export folder and an archive of revisions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.functions.documents import parse_json_object
from talkmill.functions.text import WHITESPACE
from talkmill.operators.columns import with_pushdown_barrier
from talkmill.sources import files

MANIFEST_FILE = "model.json"

# Maps lowercase manifest data types to Spark types. Unknown types default to string.
SPARK_TYPES = {
    "guid": "string",
    "string": "string",
    "int64": "bigint",
    "int32": "int",
    "smallinteger": "smallint",
    "decimal": "decimal(18,6)",
    "double": "double",
    "float": "float",
    "boolean": "boolean",
    "datetime": "timestamp",
    "datetimeoffset": "timestamp",
    "date": "date",
    "time": "string",
    "binary": "binary",
}

_ENTITIES_SCHEMA = (
    "entities: array<struct<name: string,"
    " attributes: array<struct<name: string, dataType: string>>>>"
)


class UndeclaredEntityError(ValueError):
    """A requested entity is not in the manifest."""


def read_manifest(spark: SparkSession, export_root: str) -> DataFrame:
    """Read an export folder's manifest as revision 0, which applies to all files in the export."""
    location = f"{export_root}/{MANIFEST_FILE}"
    if not files.exists(spark, location):
        raise FileNotFoundError(f"There is no {MANIFEST_FILE} in {export_root}")
    raw_df = spark.read.text(files.escape_glob(location), wholetext=True)
    return raw_df.selectExpr(
        "0L AS revision",
        "timestamp_seconds(-1) AS published_at",
        r"trim(LEADING '\uFEFF' FROM value) AS body",
    )


def get_declared_entities(manifests: DataFrame) -> DataFrame:
    """Return one row per revision and entity, with its ``attributes`` in order.

    Each attribute has a name, a declared type and the corresponding Spark type. If an entity is
    declared more than once, the last declaration is used. Invalid JSON produces no rows.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN '{sql_type}'" for name, sql_type in SPARK_TYPES.items()
    )
    attributes = f"""transform(coalesce(declaration.attributes, array()), a -> named_struct(
        'attribute_name', a.name,
        'cdm_type', a.dataType,
        'spark_type', CASE lower(a.dataType) {cases} ELSE 'string' END))"""
    reversed_entities = (
        f"reverse({parse_json_object('body', _ENTITIES_SCHEMA)}.entities)"
    )
    return (
        with_pushdown_barrier(manifests, "declarations", reversed_entities)
        .selectExpr(
            "*", "transform(declarations.name, name -> coalesce(name, '')) AS names"
        )
        .selectExpr(
            "revision", "names", "posexplode(declarations) AS (place, declaration)"
        )
        .filter("array_position(names, names[place]) = place + 1")
        .selectExpr("revision", "names[place] AS entity", f"{attributes} AS attributes")
    )


def get_declared_attributes(manifests: DataFrame) -> DataFrame:
    """Return one row per revision, entity and ``ordinal``, with the attribute's name and types."""
    return (
        get_declared_entities(manifests)
        .selectExpr(
            "revision", "entity", "posexplode(attributes) AS (ordinal, attribute)"
        )
        .select("revision", "entity", "ordinal", "attribute.*")
    )


def get_latest_manifest(manifests: DataFrame) -> DataFrame:
    """Return the manifest with the highest revision."""
    return manifests.orderBy(F.desc("revision")).limit(1)


def parse_entity_names(entity_names: str | Sequence[str]) -> list[str]:
    """Parse a comma-separated string or a sequence into trimmed, deduplicated entity names."""
    names = entity_names.split(",") if isinstance(entity_names, str) else entity_names
    return list(dict.fromkeys(name.strip(WHITESPACE) for name in names))


def check_request(manifest: DataFrame, entity_names: str | Sequence[str]) -> DataFrame:
    """Classify each requested or declared entity as selected, missing or available."""
    names = F.lit(parse_entity_names(entity_names)).cast("array<string>")
    requested = manifest.sparkSession.range(0, 1, 1, 1).select(
        F.explode(names).alias("entity"), F.lit(True).alias("requested")
    )
    return (
        get_declared_entities(manifest)
        .join(requested, "entity", "full")
        .selectExpr(
            "entity",
            """CASE WHEN attributes IS NULL THEN 'missing' WHEN requested THEN 'selected'
                    ELSE 'available' END AS status""",
            "array_size(attributes) AS attribute_count",
        )
    )


def read_entity_schemas(
    spark: SparkSession, export_root: str, entity_names: str | Sequence[str]
) -> dict[str, dict[str, str]]:
    """Return each requested entity's column names and SQL types, in file order."""
    names = parse_entity_names(entity_names)
    requested_attributes = F.when(F.col("entity").isin(names), F.col("attributes"))
    entities = get_declared_entities(read_manifest(spark, export_root))
    declared = dict(entities.select("entity", requested_attributes).collect())
    if missing := [name for name in names if name not in declared]:
        raise UndeclaredEntityError(
            f"{MANIFEST_FILE} does not declare {missing}; it declares {sorted(declared)}"
        )
    schemas = {}
    for name in names:
        attributes = declared[name]
        distinct_names = {
            a.attribute_name.lower() for a in attributes if a.attribute_name
        }
        if len(distinct_names) < len(attributes):
            raise ValueError(
                f"The attributes of {name} need names that differ by more than case"
            )
        schemas[name] = {a.attribute_name: a.spark_type for a in attributes}
    return schemas
