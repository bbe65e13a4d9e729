"""Expected results of the star schema queries, in DuckDB SQL."""

from branchvoice.queries.common_sql import (
    MEMBER_NAME_COUNTS,
    MEMBER_NAMES,
    REBUILT_IDS,
    DIMENSION_SOURCE_COLUMNS,
    with_sentiment,
)
from branchvoice.queries.loads_sql import MERGE_REFETCHED_REVIEWS
from branchvoice.schemas import RAW_REVIEWS, STORED_DIMENSIONS, STORED_FACTS

_FACT_NATURAL_KEY = "place_id, review_text, rating, review_date"
_JOINED_IDS = ", ".join(
    f"dim_{name}.member_id AS {name}_id" for name in DIMENSION_SOURCE_COLUMNS
)
_JOIN_MEMBERS = "\n".join(
    f"LEFT JOIN members dim_{name} "
    f"ON dim_{name}.dimension = '{name}' AND dim_{name}.member_name = r.{source}"
    for name, source in DIMENSION_SOURCE_COLUMNS.items()
)

BUILD_DIMENSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member_name NULLS LAST) AS member_id
FROM {MEMBER_NAMES}
"""

REBUILD_STAR_SCHEMA = f"""
SELECT place_id, {REBUILT_IDS}, review_text, rating, review_date FROM raw_reviews
"""

UPSERT_DIMENSIONS = f"""
SELECT dimension, member_name, member_id, member_id AS stored_id, false AS is_new
FROM stored_dimensions
UNION ALL
SELECT dimension, member_name,
       (SELECT coalesce(max(member_id), 0) FROM stored_dimensions s WHERE s.dimension = n.dimension)
       + row_number() OVER (PARTITION BY dimension ORDER BY member_name), NULL, true
FROM (SELECT * FROM {MEMBER_NAMES} WHERE member_name IS NOT NULL
      EXCEPT SELECT dimension, member_name FROM stored_dimensions) n
"""

# The review_id assignment order is unspecified, so the next two queries omit that column.
FACTS_OF_ALL_REVIEWS = f"""
WITH members AS (
    SELECT dimension, member_name, min(member_id) AS member_id, max(is_new::INTEGER) AS is_new
    FROM ({UPSERT_DIMENSIONS}) GROUP BY ALL)
SELECT id AS source_id, place_id, {_JOINED_IDS},
       {" + ".join(f"coalesce(dim_{name}.is_new, 0)" for name in DIMENSION_SOURCE_COLUMNS)} AS new_names,
       review_text, rating, review_date
FROM raw_reviews r {_JOIN_MEMBERS}
"""

FACTS_OF_MISSING_REVIEWS = f"""
WITH members AS (
    SELECT dimension, member_name, min(member_id) AS member_id FROM stored_dimensions GROUP BY ALL),
firsts AS (
    SELECT * FROM (FROM raw_reviews UNION ALL BY NAME SELECT {_FACT_NATURAL_KEY} FROM stored_facts)
    QUALIFY row_number() OVER (PARTITION BY {_FACT_NATURAL_KEY} ORDER BY id NULLS FIRST) = 1)
SELECT id AS source_id, place_id, {_JOINED_IDS},
       review_text, rating, review_date
FROM firsts r {_JOIN_MEMBERS} WHERE id IS NOT NULL
"""

DIMENSION_ID_CHANGES = f"""
WITH stored AS (
    SELECT dimension, member_name, min(member_id) AS stored_id, true AS is_stored
    FROM stored_dimensions WHERE dimension IN {tuple(DIMENSION_SOURCE_COLUMNS)} GROUP BY ALL)
SELECT dimension, member_name, stored_id, member_id AS rebuilt_id,
       CASE WHEN member_id IS NULL THEN 'removed' WHEN is_stored IS NULL THEN 'added'
            WHEN stored_id = member_id THEN 'same' ELSE 'renumbered' END AS change
FROM stored FULL JOIN ({BUILD_DIMENSIONS}) USING (dimension, member_name)
WHERE member_name IS NOT NULL
"""

TEST_STAR_SCHEMA = f"""
WITH failing AS (
    SELECT dimension, 'id_not_null' AS test_name FROM stored_dimensions WHERE member_id IS NULL
    UNION ALL
    SELECT dimension, 'name_not_null' FROM stored_dimensions WHERE member_name IS NULL
    UNION ALL
    SELECT dimension, 'id_unique' FROM stored_dimensions
    GROUP BY dimension, member_id HAVING count(member_id) > 1)
SELECT d.dimension, t.test_name, count(f.test_name) AS failures, failures = 0 AS passed
FROM unnest({list(DIMENSION_SOURCE_COLUMNS)}) d(dimension)
CROSS JOIN unnest(['id_not_null', 'id_unique', 'name_not_null']) t(test_name)
LEFT JOIN failing f ON f.dimension = d.dimension AND f.test_name = t.test_name
GROUP BY 1, 2
"""

DIMENSION_KEY_CONFLICTS = """
SELECT dimension, 'id' AS conflict, member_id, NULL AS member_name, count(*) AS row_count,
       count(DISTINCT s.member_name) AS partners
FROM stored_dimensions s GROUP BY dimension, member_id HAVING count(member_id) > 1
UNION ALL
SELECT dimension, 'name', NULL, member_name, count(*), count(DISTINCT member_id)
FROM stored_dimensions GROUP BY dimension, member_name HAVING count(member_name) > 1
"""

FACT_ORPHAN_KEYS = "\nUNION ALL\n".join(
    f"""SELECT review_id, '{name}' AS dimension, {name}_id AS missing_id FROM stored_facts
    WHERE {name}_id IS NOT NULL AND NOT EXISTS (
        FROM stored_dimensions s WHERE s.dimension = '{name}' AND member_id = {name}_id)"""
    for name in DIMENSION_SOURCE_COLUMNS
)

RECONCILE_RAW_AND_FACTS = f"""
WITH raw AS (SELECT {_FACT_NATURAL_KEY} FROM raw_reviews), facts AS (SELECT {_FACT_NATURAL_KEY} FROM stored_facts),
findings AS (
    SELECT place_id, 'raw' AS kind FROM raw
    UNION ALL SELECT place_id, 'fact' FROM facts
    UNION ALL SELECT place_id, 'both' FROM (FROM raw INTERSECT FROM facts)
    UNION ALL SELECT place_id, 'only raw' FROM (FROM raw EXCEPT FROM facts)
    UNION ALL SELECT place_id, 'only fact' FROM (FROM facts EXCEPT FROM raw)
    UNION ALL SELECT place_id, 'repeated' FROM facts GROUP BY {_FACT_NATURAL_KEY} HAVING count(*) > 1)
SELECT place_id, count(*) FILTER (kind = 'raw') AS raw_rows,
       count(*) FILTER (kind = 'fact') AS fact_rows, count(*) FILTER (kind = 'both') AS in_both,
       count(*) FILTER (kind = 'only raw') AS only_raw,
       count(*) FILTER (kind = 'only fact') AS only_facts,
       count(*) FILTER (kind = 'repeated') AS repeated_facts
FROM findings GROUP BY 1
"""

STAR_BANK_SENTIMENT_REPORT = """
WITH named AS (
    SELECT *, (SELECT min(member_name) FROM stored_dimensions
               WHERE dimension = 'bank' AND member_id = bank_id) AS bank_name,
              (SELECT min(member_name) FROM stored_dimensions
               WHERE dimension = 'sentiment' AND member_id = sentiment_id) AS sentiment_label
    FROM stored_facts)
SELECT bank_name, sentiment_label, count(*) AS reviews, count(DISTINCT location_id) AS locations,
       avg(rating) AS avg_rating
FROM named GROUP BY ALL
"""

DOCUMENT_WAREHOUSE = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS position,
       '{data_type}' AS data_type, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(DISTINCT {column}) AS distinct_count FROM {table.name}"""
    for table in (RAW_REVIEWS, STORED_DIMENSIONS, STORED_FACTS)
    for position, (column, data_type) in enumerate(table.types.items(), start=1)
)

EXPORT_REVIEWS = f"""
WITH members AS (FROM stored_dimensions)
SELECT DISTINCT r.* EXCLUDE (id), {_JOINED_IDS} FROM raw_reviews r {_JOIN_MEMBERS}
"""

_NORMALIZED_NAME = (
    r"lower(strip_accents(trim(regexp_replace(member_name, '[\s\p{Z}]+', ' ', 'g'))))"
)

DIMENSION_NAME_VARIANTS = f"""
SELECT *, first(member_name) OVER alike AS usual_name, first(reviews) OVER alike AS usual_reviews
FROM {MEMBER_NAME_COUNTS}
WINDOW alike AS (PARTITION BY dimension, {_NORMALIZED_NAME} ORDER BY reviews DESC, member_name)
QUALIFY member_name <> usual_name
"""

_REMAPPED_IDS = ", ".join(
    f"new_{name}.new_id AS {name}_id" for name in DIMENSION_SOURCE_COLUMNS
)
_CHANGED_ID_COUNT = " + ".join(
    f"(f.{name}_id IS DISTINCT FROM new_{name}.new_id)::INTEGER"
    for name in DIMENSION_SOURCE_COLUMNS
)
_JOIN_ID_MAPPINGS = "\n".join(
    f"LEFT JOIN successors new_{name} "
    f"ON new_{name}.dimension = '{name}' AND new_{name}.member_id = f.{name}_id"
    for name in DIMENSION_SOURCE_COLUMNS
)

REPAIR_STAR_SCHEMA = f"""
WITH meanings AS (
    SELECT dimension, member_id, min(member_name) AS meant FROM stored_dimensions
    WHERE member_id IS NOT NULL AND member_name IS NOT NULL GROUP BY ALL),
successors AS (
    SELECT *, min(member_id) OVER (PARTITION BY dimension, meant) AS new_id FROM meanings),
moved AS (
    SELECT review_id, place_id, {_REMAPPED_IDS}, review_text, rating, review_date,
           {_CHANGED_ID_COUNT} AS changed
    FROM stored_facts f {_JOIN_ID_MAPPINGS})
SELECT min(review_id) AS review_id, * EXCLUDE (review_id, changed), count(*) AS copies,
       arg_min(changed, review_id) AS changed_ids
FROM moved GROUP BY ALL
"""

_MERGED = f"""(
    SELECT row_number() OVER (ORDER BY stored_id, place_id, review_date) AS id, *
    FROM ({MERGE_REFETCHED_REVIEWS}))"""

FACTS_AFTER_EDITS_WITHOUT_IDS = f"""
SELECT stored_id, m.place_id, m.review_date,
       CASE WHEN stored_id IS NULL THEN 'inserted'
            WHEN action = 'updated' OR r.sentiment IS NULL THEN 'replaced'
            ELSE 'kept' END AS change,
       m.bank_name, m.sentiment, m.review_text, m.rating
FROM {with_sentiment(_MERGED)} m LEFT JOIN raw_reviews r ON r.id = stored_id
"""
