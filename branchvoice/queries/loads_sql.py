"""DuckDB reference SQL for the load queries."""

from branchvoice.queries.common_sql import (
    REVIEW_ENTRIES,
    IS_LATEST_VERSION,
    NEW_REVIEWS,
    RAW_AFTER_LOAD,
    PARSED_RECORDS,
    REVIEW_COLUMNS_SQL,
    deduplicated,
    tokenized,
)

PARSE_LANDING_RECORDS = f"SELECT * FROM {PARSED_RECORDS}"

LANDING_FILE_AUDIT = f"""
SELECT file_name, bool_or(record_no = 0 AND line = '{REVIEW_COLUMNS_SQL.replace(" ", "")}') AS header_ok,
       count(status) AS records, count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'bad_shape') AS bad_shape,
       count(*) FILTER (status = 'bad_rating') AS bad_rating,
       count(*) FILTER (status = 'bad_date') AS bad_date,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM landing_lines LEFT JOIN {PARSED_RECORDS} USING (file_name, record_no) GROUP BY 1
"""

LOAD_LANDING_REVIEWS = f"SELECT * FROM {RAW_AFTER_LOAD}"

LOAD_NEW_REVIEWS_ONLY = f"SELECT * FROM {NEW_REVIEWS}"

MERGE_REFETCHED_REVIEWS = f"""
WITH latest AS (SELECT * FROM {REVIEW_ENTRIES} WHERE review_date IS NOT NULL QUALIFY {IS_LATEST_VERSION})
SELECT id AS stored_id,
       CASE WHEN id IS NULL THEN 'inserted'
            WHEN fetch_id IS NULL THEN 'kept'
            WHEN text IS DISTINCT FROM r.review_text OR stars IS DISTINCT FROM r.rating
                THEN 'updated'
            ELSE 'kept' END AS action,
       place_id, review_date, if(id IS NULL, name, r.bank_name) AS bank_name,
       if(action = 'kept', r.review_text, text) AS review_text,
       if(action = 'kept', r.rating, stars) AS rating,
       if(action = 'kept', r.language, NULL) AS language,
       if(action = 'kept', r.sentiment, NULL) AS sentiment,
       if(action = 'kept', r.topic, NULL) AS topic
FROM raw_reviews r FULL JOIN latest USING (place_id, review_date)
"""

RAW_SNAPSHOT_ROUNDTRIP = """
SELECT id, nullif(COLUMNS(* EXCLUDE (id, rating, review_date)), ''), rating, review_date
FROM raw_reviews
"""

REMOVE_DUPLICATE_REVIEWS = f"SELECT * EXCLUDE (copies) FROM {deduplicated()}"

DUPLICATE_REVIEW_GROUPS = f"""
SELECT min(id) AS kept_id, max(id) AS last_id, count(*) AS copies, place_id, review_date,
       first(language ORDER BY id) IS NULL AND count(language) > 0
       OR first(sentiment ORDER BY id) IS NULL AND count(sentiment) > 0
       OR first(topic ORDER BY id) IS NULL AND count(topic) > 0 AS loses_label
FROM raw_reviews GROUP BY {REVIEW_COLUMNS_SQL} HAVING copies > 1
"""

DUPLICATES_AFTER_CLEANING = f"""
SELECT min(id) AS first_id, place_id, cleaned_text, count(*) AS row_count,
       count(DISTINCT review_text) AS raw_texts
FROM {tokenized()} WHERE review_text IS NOT NULL
GROUP BY cleaned_text, place_id, bank_name, branch_name, location, rating, review_date
HAVING raw_texts > 1
"""

REDELIVERED_LANDING_FILES = """
SELECT file_name, copy_of, count(*) AS repeated, records
FROM (SELECT file_name, min(file_name) OVER (PARTITION BY record_no, line) AS copy_of,
             count(*) OVER (PARTITION BY file_name) AS records
      FROM landing_lines WHERE record_no <> 0)
WHERE file_name <> copy_of GROUP BY ALL HAVING repeated > records / 2
"""

EDITED_REVIEW_VERSIONS = """
SELECT place_id, review_date, count(*) AS versions, min(id) AS first_id, max(id) AS latest_id,
       first(rating ORDER BY id) AS first_rating, last(rating ORDER BY id) AS latest_rating
FROM (SELECT DISTINCT ON (place_id, review_date, review_text, rating) *
      FROM raw_reviews ORDER BY id)
WHERE place_id IS NOT NULL AND review_date <> TIMESTAMP '1970-01-01'
GROUP BY ALL HAVING versions > 1
"""
