"""Temporary storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from talkmill.session import is_local
from talkmill.sources.catalog import create_namespace
from talkmill.sources.files import escape_glob, remove_at_exit


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/talkmill-scratch/{prefix}-{uuid.uuid4().hex}"


def create_scratch_namespace(spark: SparkSession, prefix: str) -> str:
    """Create a namespace located in a scratch directory and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    create_namespace(spark, name, new_scratch_path(spark, prefix))
    return name


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage, prevents recomputation and gives the optimizer an accurate size.
    The files are written to a new directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, mode="errorifexists")
    remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="talkmill-"))
    return sc.getCheckpointDir()
