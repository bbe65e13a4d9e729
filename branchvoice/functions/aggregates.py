"""Aggregate expressions shared by reports and models."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, count_if, expr


def rating_aggregates() -> list[Column]:
    """Return aggregates for the review count, non-null rating count and average rating."""
    return [
        count("*").alias("reviews"),
        count("rating").alias("rated"),
        avg("rating").alias("avg_rating"),
    ]


def sentiment_counts() -> list[Column]:
    """Return aggregates for the `positive` and `negative` review counts."""
    return [
        count_if(col("sentiment") == "Positive").alias("positive"),
        count_if(col("sentiment") == "Negative").alias("negative"),
    ]


def vector_sum(column: str, size: int) -> Column:
    """Sum an array column element-wise, using scalar sums to allow map-side aggregation."""
    return expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(size))})")
