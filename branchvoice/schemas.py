"""Explicit schemas for every table the library reads or writes. Schema inference is never used.

Timestamps are timezone-naive and represent UTC, so results don't depend on the session time zone.
"""

from dataclasses import dataclass, replace

YEAR_COLUMN = "review_year"


@dataclass(frozen=True)
class Table:
    """A table definition with a name and columns, each given as "name type".

    `serial` names the surrogate key column, whose ids are assigned on load. A table with a `key`
    holds one current row per key and is written by upserts. If `by_year` is set, the table is
    partitioned by the year of review_date, exposed on read as the extra column `YEAR_COLUMN`.
    """

    name: str
    fields: tuple[str, ...]
    serial: str | None = None
    key: tuple[str, ...] = ()
    by_year: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split(" ", 1) for field in self.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(self.fields)

    def widened(self, *fields: str) -> "Table":
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, fields=self.fields + fields)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension that stores review column `source` as dimension column `label`."""

    name: str
    source: str
    label: str

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def table(self) -> Table:
        fields = (f"{self.id_column} bigint", f"{self.label} string")
        return Table(f"dim_{self.name}", fields, serial=self.id_column)


DIMENSIONS = (
    Dimension("bank", "bank_name", "bank_name"),
    Dimension("branch", "branch_name", "branch_name"),
    Dimension("location", "location", "location"),
    Dimension("sentiment", "sentiment", "sentiment_label"),
)
DIMENSION_IDS = [dimension.id_column for dimension in DIMENSIONS]

_PLACE_FIELDS = (
    "place_id string",
    "bank_name string",
    "branch_name string",
    "location string",
)
_LABEL_FIELDS = ("language string", "sentiment string", "topic string")
_REVIEW_FIELDS = ("review_text string", "rating double", "review_date timestamp_ntz")
_FOREIGN_KEYS = tuple(f"{name} bigint" for name in DIMENSION_IDS)
_RECORD_KEY_FIELDS = ("file_name string", "record_no bigint")

# Inputs

SEARCH_GRID = Table("search_grid", ("grid_no bigint", "lat double", "lng double"))
PLACES = Table(
    "places",
    (
        "place_id string",
        "name string",
        "lat double",
        "lng double",
        "types array<string>",
    ),
)
PLACE_DETAILS = Table(
    "place_details",
    (
        "fetch_id bigint",
        "place_id string",
        "fetched_at timestamp_ntz",
        "name string",
        "formatted_address string",
        "reviews array<struct<text: string, rating: double, time: bigint>>",
    ),
)
API_RESPONSES = Table(
    "api_responses",
    (
        "response_id bigint",
        "place_id string",
        "fetched_at timestamp_ntz",
        "body string",
    ),
)
LANDING_LINES = Table("landing_lines", (*_RECORD_KEY_FIELDS, "line string"))
STOP_WORDS = Table("stop_words", ("word string", "language string"))
SENTIMENT_LEXICON = Table("sentiment_lexicon", ("word string", "polarity double"))
LANGUAGE_SAMPLES = Table(
    "language_samples", ("sample_id bigint", "language string", "sample_text string")
)
STORED_DIMENSIONS = Table(
    "stored_dimensions", ("dimension string", "member_id bigint", "member_name string")
)
STORED_FACTS = Table(
    "stored_facts",
    ("review_id bigint", "place_id string", *_FOREIGN_KEYS, *_REVIEW_FIELDS),
)

# Reviews and facts

RAW_REVIEWS = Table(
    "raw_reviews",
    ("id bigint", *_PLACE_FIELDS, *_LABEL_FIELDS, *_REVIEW_FIELDS),
    serial="id",
)
CLEANED_REVIEWS = Table("cleaned_reviews", (*RAW_REVIEWS.fields, "raw_text string"))
ENRICHED_REVIEWS = Table("enriched_reviews", RAW_REVIEWS.fields, by_year=True)
FACT_REVIEWS = Table(
    "fact_reviews", STORED_FACTS.fields, serial="review_id", by_year=True
)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_REVIEWS)

# CSV files

LANDING_CSV = Table("landing", (*_PLACE_FIELDS, *_REVIEW_FIELDS))
SNAPSHOT_CSV = Table("raw_snapshot", RAW_REVIEWS.fields)
EXPORT_CSV = Table(
    "export", (*_PLACE_FIELDS, *_LABEL_FIELDS, *_REVIEW_FIELDS, *_FOREIGN_KEYS)
)

# Deduplication key: rows that match on these columns are duplicates of the same review.
REVIEW_COLUMNS = LANDING_CSV.columns
LABEL_COLUMNS = ["language", "sentiment", "topic"]
# Facts don't store dimension names, so these are the only columns shared with the source review.
FACT_NATURAL_KEY = ["place_id", "review_text", "rating", "review_date"]

# Quarantine and audit tables

REJECTED_RECORDS = Table(
    "rejected_records",
    (*_RECORD_KEY_FIELDS, "status string", "line string", "line_no bigint"),
)
REJECTED_ENTRIES = Table(
    "rejected_entries",
    (
        "fetch_id bigint",
        "position int",
        "place_id string",
        "reason string",
        "review_text string",
        "rating double",
        "time bigint",
    ),
)
MALFORMED_RESPONSES = Table("malformed_responses", API_RESPONSES.fields)
REMOVED_MEMBERS = Table("removed_members", STORED_DIMENSIONS.fields)
REPAIRED_FACTS = Table("facts_before_repair", STORED_FACTS.fields)
LOADED_FILES = Table("loaded_files", ("file_name string", "delivered_at timestamp"))

# Reports

COLLECTION_REPORT = Table(
    "collection_report",
    (
        "places_found bigint",
        "places_with_reviews bigint",
        "reviews bigint",
        "rejected bigint",
    ),
)
SCHEMA_TESTS = Table(
    "schema_tests",
    ("dimension string", "test_name string", "failures bigint", "passed boolean"),
)
CATALOG = Table(
    "column_catalog",
    (
        "table_name string",
        "column_name string",
        "position int",
        "data_type string",
        "row_count bigint",
        "null_count bigint",
        "distinct_count bigint",
    ),
)
FILTER_TOTALS = Table(
    "filter_totals",
    (
        "by_bank boolean",
        "by_sentiment boolean",
        "by_language boolean",
        "by_month boolean",
        "bank_name string",
        "sentiment string",
        "language string",
        "review_month date",
        "reviews bigint",
        "rated bigint",
        "avg_rating double",
    ),
)
MONTHLY_TREND = Table(
    "monthly_trend",
    (
        "bank_name string",
        "review_month date",
        "reviews bigint",
        "added bigint",
        "rated bigint",
        "rating_sum double",
        "avg_rating double",
    ),
    key=("bank_name", "review_month"),
)

# Models

LANGUAGE_PROFILE = Table(
    "language_profile",
    ("language string", "gram string", "occurrences bigint", "logp double"),
)
TOPIC_MODEL = Table(
    "topic_model",
    ("section string", "token string", "occurrences bigint", "counts array<double>"),
)
TOPIC_TERMS = Table(
    "topic_terms",
    (
        "topic_no int",
        "token string",
        "occurrences bigint",
        "weight double",
        "term_rank bigint",
    ),
)
NEW_REVIEW_TOPICS = Table(
    "new_review_topics", ("id bigint", "topic_no int", "topic string")
)

# Streaming sinks

UNIQUE_REVIEWS = Table("unique_reviews", LANDING_CSV.fields)
LABELLED_TEXTS = Table(
    "labelled_texts", ("id bigint", "cleaned_text string", "sentiment string")
)
CURRENT_REVIEWS = Table(
    "current_reviews",
    (*LANDING_CSV.fields, "fetches bigint", "first_fetched_at timestamp_ntz"),
    key=("place_id", "review_date"),
)
DAILY_TREND = Table(
    "daily_trend",
    (
        "bank_name string",
        "review_day date",
        "reviews bigint",
        "rated bigint",
        "avg_rating double",
        "positive bigint",
        "negative bigint",
    ),
    key=("bank_name", "review_day"),
)

WAREHOUSE_TABLES = {
    table.name: table
    for table in (
        *(RAW_REVIEWS, CLEANED_REVIEWS, ENRICHED_REVIEWS, *STAR_TABLES),
        *(REJECTED_RECORDS, REJECTED_ENTRIES, MALFORMED_RESPONSES, LOADED_FILES),
        *(REMOVED_MEMBERS, REPAIRED_FACTS),
        *(COLLECTION_REPORT, SCHEMA_TESTS, CATALOG, FILTER_TOTALS, MONTHLY_TREND),
        *(LANGUAGE_PROFILE, TOPIC_MODEL, TOPIC_TERMS, NEW_REVIEW_TOPICS),
        *(UNIQUE_REVIEWS, LABELLED_TEXTS, CURRENT_REVIEWS, DAILY_TREND),
    )
}
