"""Expected results of the pipeline runs, in DuckDB SQL, excluding trained model output."""

from branchvoice.queries.collection_sql import COLLECT_REVIEWS
from branchvoice.queries.common_sql import (
    ACCEPTED_RECORDS,
    NULL_MARKERS,
    RAW_AFTER_LOAD,
    REBUILT_IDS,
    REVIEW_COLUMNS_SQL,
    DIMENSION_SOURCE_COLUMNS,
    cleaned,
    deduplicated,
    next_ids,
    with_sentiment,
)

_TEXT_FIELDS = ", ".join(
    f"if({name} IN {NULL_MARKERS}, NULL, {name}) AS {name}"
    for name in REVIEW_COLUMNS_SQL.split(", ")[:5]
)
_RAW_AFTER_COLLECTION = f"""(
    SELECT * FROM raw_reviews
    UNION ALL BY NAME
    SELECT {next_ids("raw_reviews", "id", "grid_no, c.place_id, position")} AS id,
           {_TEXT_FIELDS}, rating, review_date
    FROM ({COLLECT_REVIEWS}) c)"""

FINISHED_REVIEWS_WITHOUT_LEARNED_LABELS = f"""
SELECT * EXCLUDE (language, topic, copies), {REBUILT_IDS}
FROM {with_sentiment(cleaned(deduplicated(_RAW_AFTER_COLLECTION)))}
"""

FACTS_AFTER_LANDING_RUN = f"""
SELECT id, copies, place_id, {REBUILT_IDS}, review_text, rating, review_date
FROM {with_sentiment(cleaned(deduplicated(RAW_AFTER_LOAD)))}
"""

_LANDED = f"""(
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS id, {REVIEW_COLUMNS_SQL},
           NULL::VARCHAR AS sentiment
    FROM {ACCEPTED_RECORDS})"""

_DIMENSION_SIZES = "\nUNION ALL\n".join(
    f"""SELECT 'dim_{name}', (SELECT count(*) FROM stored_dimensions WHERE dimension = '{name}'),
       count(DISTINCT {source}), min(1) FILTER ({source} IS NOT NULL),
       nullif(count(DISTINCT {source}), 0) FROM reloaded"""
    for name, source in DIMENSION_SOURCE_COLUMNS.items()
)

RESET_AND_RELOAD_WAREHOUSE = f"""
WITH reloaded AS {with_sentiment(deduplicated(_LANDED))}
SELECT 'raw_reviews' AS table_name, (SELECT count(*) FROM raw_reviews) AS rows_before,
       count(*) AS rows_after, min(id) AS least_id, max(id) AS greatest_id FROM reloaded
UNION ALL
SELECT 'fact_reviews', (SELECT count(*) FROM stored_facts), count(*), min(1), nullif(count(*), 0)
FROM reloaded
UNION ALL
{_DIMENSION_SIZES}
"""
