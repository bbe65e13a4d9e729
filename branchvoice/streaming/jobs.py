"""Streaming jobs. Each starts a query that resumes from its checkpoint.

No job uses a watermark, because reviews can arrive years late and must still be processed. Apart
from the serial ids assigned, results don't depend on micro-batch boundaries or arrival order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    isnull,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from branchvoice.functions.hashing import FINGERPRINT_COLUMN, fingerprint
from branchvoice.operators import cleaning, dashboards, fetches, sentiment
from branchvoice.plans import load, star_schema
from branchvoice.schemas import (
    CURRENT_REVIEWS,
    DAILY_TREND,
    LABELLED_TEXTS,
    REJECTED_ENTRIES,
    REVIEW_COLUMNS,
    UNIQUE_REVIEWS,
)
from branchvoice.session import materialize
from branchvoice.sources.csv_records import scan_lines
from branchvoice.sources.landing import parse_files, parse_lines
from branchvoice.sources.warehouse import Warehouse
from branchvoice.streaming.arrivals import FILES_PER_BATCH
from branchvoice.streaming.sink import start


def _deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream on the given key columns.

    Streaming `dropDuplicates` does no partial aggregation before the shuffle, so a hot key would
    send all its duplicates to one task. Deduplicating each Arrow batch first reduces that skew by a
    factor of thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def load_landing(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append incoming landing records to the raw table, and quarantine the rejected ones."""

    def append_batch(batch_df: DataFrame) -> None:
        load.append_records(warehouse, materialize(batch_df))

    return start(
        parse_lines(lines), warehouse, "landing", append_batch, interval=interval
    )


def load_landing_files(
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
    date_formats: Sequence[str] = (),
) -> StreamingQuery:
    """Ingest new CSV files from a folder, skipping those already ingested by a batch load."""

    def load_batch(batch_df: DataFrame) -> None:
        load.load_files(warehouse, parse_files(batch_df, date_formats))

    reader = warehouse.spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    return start(
        scan_lines(reader, folder),
        warehouse,
        "landing_files",
        load_batch,
        interval=interval,
    )


def track_reviews(
    warehouse: Warehouse, details: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each fetched review, with its fetch count and first fetch time.

    Entries whose time is outside the timestamp range are quarantined.
    """
    # Null out later array entries with the same time, leaving one row per fetch and review.
    deduplicated_entries = transform(
        "reviews",
        lambda entry, i: when(array_position("times", entry["time"]) == i + 1, entry),
    )
    distinct_fetches = (
        _deduplicate_stream(details, ["fetch_id"])
        .withColumn("times", col("reviews.time"))
        .withColumn("reviews", deduplicated_entries)
    )
    # Each rejected entry forms its own group, so it is emitted only once.
    rejection = when(isnull("review_date"), fetches.rejection()).alias("rejection")
    reviews = (
        fetches.list_entries(distinct_fetches)
        .filter("time IS NOT NULL")
        .groupBy(*fetches.FETCHED_REVIEW, rejection)
        .agg(
            count("*").alias("fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            fetches.latest_version().alias("latest"),
        )
        .select("*", "latest.*")
    )
    changes = fetches.with_review_columns(reviews).select(
        *CURRENT_REVIEWS.columns, "rejection"
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        warehouse.upsert(
            CURRENT_REVIEWS, batch_df.filter("rejection IS NULL").drop("rejection")
        )
        if not (rejected_df := batch_df.filter("rejection IS NOT NULL")).isEmpty():
            warehouse.append(REJECTED_ENTRIES, rejected_df.select("rejection.*"))

    return start(
        changes, warehouse, CURRENT_REVIEWS.name, upsert_batch, "update", interval
    )


def pass_on_new_reviews(
    warehouse: Warehouse, reviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each review. State stores its fingerprint, not its text."""
    fingerprinted_df = reviews.select(*REVIEW_COLUMNS, fingerprint(REVIEW_COLUMNS))
    unique_df = _deduplicate_stream(fingerprinted_df, [FINGERPRINT_COLUMN])

    def append_batch(batch_df: DataFrame) -> None:
        warehouse.append(UNIQUE_REVIEWS, batch_df)

    return start(
        unique_df.select(*REVIEW_COLUMNS),
        warehouse,
        "unique",
        append_batch,
        interval=interval,
    )


def label_texts(
    warehouse: Warehouse,
    reviews: DataFrame,
    stop_words: DataFrame,
    lexicon: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each review's cleaned text and sentiment, computing the sentiment if it is null."""

    def append_batch(batch_df: DataFrame) -> None:
        scored_df = sentiment.with_polarity(
            cleaning.with_tokens(batch_df, stop_words), lexicon
        )
        label = coalesce("sentiment", sentiment.polarity_label())
        labelled_df = scored_df.select("id", cleaning.cleaned_text(), label)
        warehouse.append(LABELLED_TEXTS, labelled_df.toDF(*LABELLED_TEXTS.columns))

    texts = reviews.select("id", "review_text", "sentiment")
    return start(texts, warehouse, LABELLED_TEXTS.name, append_batch, interval=interval)


def track_trend(
    warehouse: Warehouse, reviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily metrics per bank. Each micro-batch writes only the days it changes."""

    def upsert_batch(batch_df: DataFrame) -> None:
        warehouse.upsert(DAILY_TREND, batch_df)

    daily_metrics = dashboards.aggregate_by_bank_and_day(reviews)
    return start(
        daily_metrics, warehouse, DAILY_TREND.name, upsert_batch, "update", interval
    )


def load_star(
    warehouse: Warehouse, reviews: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's new dimension rows, then its facts. Surrogate keys are stable."""

    def append_batch(batch_df: DataFrame) -> None:
        star_schema.append_reviews(warehouse, batch_df)

    return start(
        reviews.drop("language", "topic"),
        warehouse,
        "star",
        append_batch,
        interval=interval,
    )
