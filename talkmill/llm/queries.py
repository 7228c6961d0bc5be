"""Preconfigured corpus queries over a directory of ``documents``, ``labels`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkmill.llm.decontamination import remove_benchmark_passages
from talkmill.llm.exact_dedup import group_exact_duplicates
from talkmill.llm.language_id import identify_language, train_language_identifier
from talkmill.llm.licenses import scan_licenses
from talkmill.llm.line_dedup import remove_repeated_lines
from talkmill.llm.packing import pack_pieces, tokenize_into_pieces
from talkmill.llm.simhash import group_near_duplicates
from talkmill.llm.substring_dedup import remove_repeated_passages
from talkmill.llm.tasks import limit_arrow_batch_size
from talkmill.llm.toxicity import grade_toxicity, train_severity_model
from talkmill.sources.folder import read_table

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"


def load_toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels table as severity grades: 0 for non-toxic documents, 1 for toxic ones."""
    return read_table(spark, data_dir, LABELS).selectExpr("doc_id", "toxic AS grade")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, data_dir)
    identifier = train_language_identifier(documents.filter(f"NOT {_HELD_OUT}"))
    return identify_language(documents, identifier).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "best_lang AS lang_pred",
        "confidence AS score",
        "cross_entropy",
        "rejected",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is classified as toxic."""
    documents = _read_documents(spark, data_dir)
    model = train_severity_model(documents, load_toxicity_grades(spark, data_dir))
    return grade_toxicity(documents, model).select("doc_id", "severity", "toxic")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    return build_packing_layout(_read_documents(spark, data_dir))


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(documents)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.select("doc_id", "license", "licenses")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""
    documents = _read_documents(spark, data_dir)
    items = read_table(spark, data_dir, BENCHMARK)
    return remove_benchmark_passages(documents, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among documents with the same text."""
    return group_exact_duplicates(_read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines from each document and report where they first occurred."""
    deduplicated = remove_repeated_lines(_read_documents(spark, data_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_removed", "removed_runs", "kept_text AS text"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, DOCUMENTS)
