"""Readers for the query input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators.cleaning import with_tokens
from branchvoice.operators.sentiment import with_polarity
from branchvoice.plans.star_schema import replace_members
from branchvoice.schemas import (
    FACT_REVIEWS,
    LANDING_LINES,
    LANGUAGE_SAMPLES,
    RAW_REVIEWS,
    SENTIMENT_LEXICON,
    STOP_WORDS,
    STORED_DIMENSIONS,
    STORED_FACTS,
    Table,
)
from branchvoice.session import new_scratch_dir
from branchvoice.sources.tables import read_table, repartition_small_scan, table_path
from branchvoice.sources.warehouse import Warehouse


class Inputs:
    """Read-only access to a data directory. Jobs write to a new warehouse on shared storage."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def stop_words(self) -> DataFrame:
        return self.table(STOP_WORDS)

    def lexicon(self) -> DataFrame:
        return self.table(SENTIMENT_LEXICON)

    def samples(self) -> DataFrame:
        return repartition_small_scan(self.table(LANGUAGE_SAMPLES), "sample_id")

    def landing_lines(self) -> DataFrame:
        return repartition_small_scan(
            self.table(LANDING_LINES), "file_name", "record_no"
        )

    def reviews(self) -> DataFrame:
        return self.table(RAW_REVIEWS)

    def texts(self) -> DataFrame:
        """Return the reviews, repartitioned as needed for parallel text processing."""
        return repartition_small_scan(self.reviews(), "id")

    def tokenized(self) -> DataFrame:
        return with_tokens(self.texts(), self.stop_words())

    def scored(self) -> DataFrame:
        return with_polarity(self.tokenized(), self.lexicon())

    def members(self) -> DataFrame:
        return self.table(STORED_DIMENSIONS)

    def facts(self) -> DataFrame:
        return self.table(STORED_FACTS)

    def warehouse(
        self, *, reviews: bool = False, dimensions: bool = False, facts: bool = False
    ) -> Warehouse:
        """Create a warehouse seeded with the selected tables from the data directory."""
        warehouse = Warehouse(self.spark, new_scratch_dir(self.spark, "warehouse"))
        with warehouse.transaction():
            if reviews:
                warehouse.adopt(RAW_REVIEWS, table_path(self.data_dir, RAW_REVIEWS))
            if facts:
                warehouse.adopt(FACT_REVIEWS, table_path(self.data_dir, STORED_FACTS))
            if dimensions:
                replace_members(warehouse, self.members())
        return warehouse
