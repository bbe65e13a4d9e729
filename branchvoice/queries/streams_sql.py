"""Expected results of the streaming jobs after all input is processed, in DuckDB SQL."""

from branchvoice.queries.common_sql import (
    REVIEW_ENTRIES,
    ENTRY_AS_REVIEW,
    IS_LATEST_VERSION,
    MEMBER_NAME_COUNTS,
    RATING_AGGREGATES,
    REVIEW_COLUMNS_SQL,
    scored,
)

STREAM_LATEST_REVIEWS = f"""
SELECT {ENTRY_AS_REVIEW},
       count(DISTINCT fetch_id) OVER (PARTITION BY place_id, review_date) AS fetches,
       min(fetched_at) OVER (PARTITION BY place_id, review_date) AS first_fetched_at
FROM {REVIEW_ENTRIES} WHERE review_date IS NOT NULL QUALIFY {IS_LATEST_VERSION}
"""

STREAM_DEDUPE_REVIEWS = f"SELECT DISTINCT {REVIEW_COLUMNS_SQL} FROM raw_reviews"

STREAM_SENTIMENT_ENRICHMENT = f"""
SELECT id, cleaned_text, coalesce(sentiment, computed) AS sentiment FROM {scored()}
"""

STREAM_RATING_TREND = f"""
SELECT bank_name, review_date::DATE AS review_day, {RATING_AGGREGATES},
       count(*) FILTER (sentiment = 'Positive') AS positive,
       count(*) FILTER (sentiment = 'Negative') AS negative
FROM raw_reviews WHERE review_date IS NOT NULL GROUP BY ALL
"""

# Result of the streaming star schema load. Omits new member ids, which depend on batch boundaries.
FACTS_BY_MEMBER = f"""
SELECT dimension, member_name, count(s.dimension) = 0 AS is_new, min(member_id) AS stored_id,
       reviews AS facts
FROM {MEMBER_NAME_COUNTS} LEFT JOIN stored_dimensions s USING (dimension, member_name) GROUP BY ALL
"""
