"""Unsupervised topic discovery by clustering user questions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.functions.text import extract_terms
from talkmill.operators.messages import extract_opening_questions
from talkmill.sources.scratch import materialize

# Centroids are dense vectors, so use fewer hash buckets than the other models.
_TERM_BUCKETS = 1 << 13
# The fit has converged once no centroid moves by more than this cosine distance.
_TOLERANCE = 0.01
# Iteration limit in case the fit does not converge.
_MAX_ITERATIONS = 100


def cluster_questions(
    conversations: DataFrame, num_clusters: int = 40, seed: int = 0
) -> DataFrame:
    """Assign a ``cluster_id`` to each conversation's opening ``question``.

    Runs spherical k-means on the hashed TF-IDF vectors of all questions.
    Questions with identical terms are aggregated into one weighted point.
    """
    questions = materialize(
        extract_opening_questions(conversations).select("id", "question"), "questions"
    )
    if questions.isEmpty():
        return questions.withColumn("cluster_id", F.lit(0))

    # Cosine distance is undefined for zero vectors, so a question without terms gets the term ''.
    terms_expr = f"split(array_join(sort_array({extract_terms('question')}), ' '), ' ') AS subject"
    tokenized = questions.selectExpr("*", terms_expr)
    points = materialize(tokenized.groupBy("subject").count(), "subjects")
    hashing_tf = HashingTF(
        inputCol="subject", outputCol="counts", numFeatures=_TERM_BUCKETS
    )
    # Add an empty document so that a term present in every question still has a nonzero IDF.
    empty_document = points.sparkSession.range(1).selectExpr(
        "array() AS subject", "id AS count"
    )
    term_frequencies = hashing_tf.transform(points.union(empty_document))
    idf_model = IDF(inputCol="counts", outputCol="features").fit(term_frequencies)
    model = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        weightCol="count",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=seed,
    ).fit(idf_model.transform(hashing_tf.transform(points)))
    clustered = model.transform(idf_model.transform(hashing_tf.transform(tokenized)))
    return clustered.selectExpr("id", "question", "prediction AS cluster_id")
