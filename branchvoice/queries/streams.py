"""Queries that run the streaming jobs by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from branchvoice.operators import loading, star
from branchvoice.plans.load import RAW_WITH_ORIGIN
from branchvoice.plans.star_schema import FACTS_WITH_LINEAGE
from branchvoice.queries.inputs import Inputs
from branchvoice.schemas import (
    CURRENT_REVIEWS,
    DAILY_TREND,
    LABELLED_TEXTS,
    LANDING_LINES,
    PLACE_DETAILS,
    RAW_REVIEWS,
    REVIEW_COLUMNS,
    UNIQUE_REVIEWS,
)
from branchvoice.streaming import jobs
from branchvoice.streaming.arrivals import replay_as_stream


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing records into the raw table and return the appended rows."""
    warehouse = Inputs(spark, data_dir).warehouse(reviews=True)
    jobs.load_landing(
        warehouse, replay_as_stream(spark, data_dir, LANDING_LINES)
    ).awaitTermination()
    appended = warehouse.read(RAW_WITH_ORIGIN).filter(col("file_name").isNotNull())
    return appended.select("id", *loading.RECORD, *REVIEW_COLUMNS)


def stream_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the place details into a table holding the latest version of each review."""
    warehouse = Inputs(spark, data_dir).warehouse()
    jobs.track_reviews(
        warehouse, replay_as_stream(spark, data_dir, PLACE_DETAILS)
    ).awaitTermination()
    return warehouse.read(CURRENT_REVIEWS)


def stream_dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw reviews into a deduplicated table."""
    warehouse = Inputs(spark, data_dir).warehouse()
    jobs.pass_on_new_reviews(
        warehouse, replay_as_stream(spark, data_dir, RAW_REVIEWS)
    ).awaitTermination()
    return warehouse.read(UNIQUE_REVIEWS)


def stream_sentiment_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw reviews into a table of cleaned text and sentiment labels."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse()
    reviews = replay_as_stream(spark, data_dir, RAW_REVIEWS)
    jobs.label_texts(
        warehouse, reviews, inputs.stop_words(), inputs.lexicon()
    ).awaitTermination()
    return warehouse.read(LABELLED_TEXTS)


def stream_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw reviews into daily rating and sentiment aggregates per bank."""
    warehouse = Inputs(spark, data_dir).warehouse()
    jobs.track_trend(
        warehouse, replay_as_stream(spark, data_dir, RAW_REVIEWS)
    ).awaitTermination()
    return warehouse.read(DAILY_TREND)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw reviews into the star schema and return each member's id and fact count."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(dimensions=True)
    jobs.load_star(
        warehouse, replay_as_stream(spark, data_dir, RAW_REVIEWS)
    ).awaitTermination()
    return star.member_usage(
        inputs.reviews(), warehouse.read(FACTS_WITH_LINEAGE), inputs.members()
    )
