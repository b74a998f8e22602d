"""N-gram frequency and TF-IDF analysis of review text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.functions.labels import (
    LABEL_NAMES,
    MIN_USEFUL,
    helpful_label,
    rating_category,
)
from starlode.operators.corpus import Corpus
from starlode.operators.joins import lookup_join
from starlode.operators.leading_terms import get_top_terms
from starlode.operators.ranking import rank_extremes, top_per_group
from starlode.operators.tfidf import (
    VocabularySettings,
    Vectorizer,
    fit_vocabulary,
    tokenize_text,
)
from starlode.plans.region import CITY, STATE, filter_businesses_by_region
from starlode.session import run_concurrently, materialize, repartition_small_scan
from starlode.sources.dataset import Dataset, read_file
from starlode.sources.schemas import REVIEWS
from starlode.sources.sinks import output_folder, write_json_lines, write_report

PHRASE_SIZES = (1, 2, 3, 5)
PHRASES_PER_LIST = 30
CENTROID_NGRAMS = range(1, 6)


def _tokenize_reviews(
    reviews: DataFrame, stop_words: Sequence[str], *columns: Column
) -> DataFrame:
    return tokenize_text(
        repartition_small_scan(
            reviews.select(F.col("review_id").alias("id"), *columns, "text"), "id"
        ),
        stop_words,
    )


def rating_phrase_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    review_file: str | None = None,
    sizes: Sequence[int] = PHRASE_SIZES,
    count: int = PHRASES_PER_LIST,
) -> DataFrame:
    """Return the most frequent n-grams of each size in high-rated and low-rated reviews.

    ``review_file`` overrides the input reviews, for example with a region extract. Writes a report with
    each list sorted alphabetically.
    """
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    reviews = read_file(spark, review_file, REVIEWS) if review_file else data["reviews"]
    documents = _tokenize_reviews(reviews, data.stop_words(), rating_category()).filter(
        "rating IS NOT NULL"
    )
    top_phrases = get_top_terms(documents, sizes, "rating", count).withColumnRenamed(
        "term", "phrase"
    )
    write_report(top_phrases.orderBy("rating", "n", "phrase"), folder, "phrases")
    return top_phrases


def region_phrase_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    state: str = STATE,
    city: str = CITY,
) -> DataFrame:
    """Save a region's reviews as JSON Lines, and return the most frequent n-grams in the saved reviews."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, output_dir, data_dir)
    path = f"{folder}/reviews.jsonl"
    region_reviews = lookup_join(
        data["reviews"],
        filter_businesses_by_region(data["businesses"], state, city),
        "business_id",
        "semi",
    )
    write_json_lines(region_reviews.select(REVIEWS.names), path)
    return rating_phrase_report(spark, data_dir, folder, review_file=path)


def rating_phrase_weights(
    spark: SparkSession, data_dir: str, *, size: int = 2, count: int = PHRASES_PER_LIST
) -> DataFrame:
    """Return the top n-grams by summed TF-IDF, treating high-rated and low-rated reviews as separate corpora."""
    data = Dataset(spark, data_dir)
    reviews = data["reviews"].filter("text IS NOT NULL")
    stop_words = data.stop_words()

    def sum_tfidf_weights(rating: str) -> DataFrame:
        documents = _tokenize_reviews(
            reviews.filter(rating_category() == rating),
            stop_words,
            F.lit(1).alias("label"),
        )
        term_sums = Corpus(documents, [size]).term_sums()
        return term_sums.selectExpr(
            f"'{rating}' AS rating", "term AS phrase", f"{LABEL_NAMES[1]} AS weight"
        )

    phrase_weights = DataFrame.union(
        *run_concurrently(spark, sum_tfidf_weights, ["high", "low"])
    )
    return top_per_group(
        phrase_weights, ["rating"], [F.round("weight", 6).desc(), "phrase"], count
    )


def helpfulness_phrases(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 2,
    count: int = 50,
    min_useful: int = MIN_USEFUL,
) -> DataFrame:
    """Find the n-grams whose mean TF-IDF differs most between helpful and unhelpful reviews."""
    data = Dataset(spark, data_dir)
    labelled_reviews = data["reviews"].filter("useful IS NOT NULL")
    corpus = Corpus(
        _tokenize_reviews(
            labelled_reviews, data.stop_words(), helpful_label(min_useful)
        ),
        [size],
    )
    mean_exprs = (
        f"{name} / {max(corpus.class_sizes[label], 1)} AS mean_{name}"
        for label, name in LABEL_NAMES.items()
    )
    phrases = corpus.term_sums().selectExpr("term AS phrase", *mean_exprs)
    phrases = phrases.selectExpr("*", "mean_helpful - mean_unhelpful AS difference")
    return rank_extremes(phrases, "difference", "phrase", count).select(
        "side", "rank", *phrases.columns
    )


def _documents_and_vocabulary(
    data: Dataset, pruning: VocabularySettings
) -> tuple[DataFrame, DataFrame]:
    documents = materialize(_tokenize_reviews(data["reviews"], data.stop_words()))
    return documents, fit_vocabulary(documents, data["reviews"].count(), pruning)


def tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    pruning: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Fit a pruned n-gram vocabulary on all reviews, with inverse document frequencies."""
    return _documents_and_vocabulary(Dataset(spark, data_dir), pruning)[1]


def tfidf_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    pruning: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Return L2-normalized TF-IDF weights over the pruned vocabulary, one row per review and term."""
    documents, vocabulary = _documents_and_vocabulary(Dataset(spark, data_dir), pruning)
    return (
        Vectorizer.of(vocabulary)
        .weights(documents)
        .withColumnRenamed("id", "review_id")
    )


def text_centroid_similarity(
    spark: SparkSession, data_dir: str, *, min_useful: int = MIN_USEFUL
) -> DataFrame:
    """Compute each review's text similarity to the helpful and unhelpful class centroids.

    Reviews with a null vote count are scored, but do not contribute to the vocabulary or the centroids.
    """
    data = Dataset(spark, data_dir)
    documents = _tokenize_reviews(
        data["reviews"], data.stop_words(), helpful_label(min_useful)
    )
    return (
        Corpus(documents, CENTROID_NGRAMS)
        .similarities()
        .withColumnRenamed("id", "review_id")
    )
