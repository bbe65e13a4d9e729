"""DuckDB reference SQL for the collection queries."""

from branchvoice.queries.common_sql import (
    REVIEW_ENTRIES,
    ENTRY_AS_REVIEW,
    epoch_to_timestamp,
)

_DISTANCES = """(
    SELECT grid_no, place_id, name, 2 * 6371000 * asin(sqrt(
               pow(sin(radians(p.lat - g.lat) / 2), 2)
               + cos(radians(g.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - g.lng) / 2), 2)
           )) AS distance_m
    FROM search_grid g, places p WHERE list_contains(types, 'bank'))"""

PLACES_NEAR_GRID = f"""
SELECT *, grid_no = min(grid_no) OVER (PARTITION BY place_id) AS first_seen
FROM {_DISTANCES} WHERE distance_m <= 70000
"""

GRID_POINT_YIELD = f"""
WITH near AS ({PLACES_NEAR_GRID})
SELECT grid_no,
       (SELECT count(*) FROM near n WHERE n.grid_no = g.grid_no) AS in_range,
       (SELECT count(*) FROM near n WHERE n.grid_no = g.grid_no AND n.first_seen) AS first_seen,
       (SELECT count(*) FROM near n WHERE n.grid_no = g.grid_no AND place_id NOT IN (
           SELECT place_id FROM near GROUP BY 1 HAVING count(*) > 1)) AS only_here,
       (SELECT count(DISTINCT place_id) FROM near n WHERE n.grid_no <= g.grid_no) AS seen_so_far
FROM search_grid g
"""

UNCOVERED_BANKS = f"""
SELECT place_id, name, if(distance_m IS NULL, NULL, grid_no) AS nearest_grid_no, distance_m
FROM {_DISTANCES}
QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_m, grid_no) = 1
    AND coalesce(distance_m > 70000, true)
"""

COLLECT_REVIEWS = f"""
SELECT grid_no, position, {ENTRY_AS_REVIEW}
FROM {REVIEW_ENTRIES}
JOIN (SELECT place_id, grid_no FROM ({PLACES_NEAR_GRID}) WHERE first_seen) USING (place_id)
WHERE review_date IS NOT NULL AND fetch_id IN (
    SELECT first(fetch_id ORDER BY fetched_at DESC, fetch_id DESC)
    FROM place_details GROUP BY place_id)
"""

FLATTEN_PLACE_REVIEWS = f"""
SELECT fetch_id, position, fetched_at, {ENTRY_AS_REVIEW}
FROM {REVIEW_ENTRIES} WHERE review_date IS NOT NULL
"""


def _has_json_type(json_expr: str, path: str, *types: str) -> str:
    return f"coalesce(json_type({json_expr}, '{path}'), 'NULL') IN {('NULL', *types)}"


READ_API_RESPONSES = f"""
WITH parsed AS (
    SELECT response_id, place_id, try_cast(body AS JSON) AS doc,
           json_extract(doc, '$.result.reviews[*]') AS entries
    FROM api_responses),
judged AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT'
                    AND {_has_json_type("doc", "$.status", "VARCHAR")}
                    AND {_has_json_type("doc", "$.result", "OBJECT")}
                    AND {_has_json_type("doc", "$.result.name", "VARCHAR")}
                    AND {_has_json_type("doc", "$.result.formatted_address", "VARCHAR")}
                    AND {_has_json_type("doc", "$.result.reviews", "ARRAY")}
                    AND NOT list_contains(list_transform(entries, lambda e:
                        {_has_json_type("e", "$", "OBJECT")}
                        AND {_has_json_type("e", "$.text", "VARCHAR")}
                        AND {_has_json_type("e", "$.rating", "BIGINT", "UBIGINT", "DOUBLE")}
                        AND {_has_json_type("e", "$.time", "BIGINT", "UBIGINT")}), false)
                   THEN if((doc ->> '$.status') = 'OK', 'ok', 'failed')
                   ELSE 'malformed' END AS outcome,
           if(outcome = 'ok', doc, NULL) AS answer
    FROM parsed),
listed AS (
    SELECT *, unnest(if(outcome = 'ok' AND len(entries) > 0,
                        generate_series(1, len(entries)), [0]))::INTEGER AS position
    FROM judged)
SELECT response_id, position, outcome, place_id, answer ->> '$.result.name' AS name,
       answer ->> '$.result.formatted_address' AS formatted_address,
       entries[position] ->> '$.text' AS review_text,
       (entries[position] ->> '$.rating')::DOUBLE AS rating,
       {epoch_to_timestamp("(entries[position] ->> '$.time')::BIGINT")} AS review_date
FROM listed
"""

COLLECTION_COUNTS = """
SELECT fetched_at::DATE AS fetch_day, count(*) AS fetches, count(DISTINCT place_id) AS places_seen,
       count(DISTINCT place_id) FILTER (dated > 0) AS places_with_reviews,
       coalesce(sum(dated), 0)::BIGINT AS reviews,
       coalesce(sum(listed - dated), 0)::BIGINT AS rejected
FROM (SELECT DISTINCT fetch_id, place_id, fetched_at, len(reviews) AS listed,
             len(list_filter(reviews, lambda r: r.time IS NOT NULL)) AS dated
      FROM place_details)
GROUP BY 1
"""

DAILY_NEW_REVIEWS = f"""
WITH fetched AS (
    SELECT DISTINCT fetched_at::DATE AS fetch_day, place_id, review_date
    FROM {REVIEW_ENTRIES} WHERE review_date IS NOT NULL),
judged AS (
    SELECT fetch_day,
           EXISTS (FROM raw_reviews r WHERE r.place_id = f.place_id
                   AND r.review_date = f.review_date) AS is_stored,
           EXISTS (FROM fetched e WHERE e.place_id = f.place_id AND e.review_date = f.review_date
                   AND e.fetch_day < f.fetch_day) AS is_old
    FROM fetched f)
SELECT fetch_day, count(*) AS fetched, count(*) FILTER (is_stored) AS already_stored,
       count(*) FILTER (NOT is_stored AND is_old) AS seen_earlier,
       count(*) FILTER (NOT is_stored AND NOT is_old) AS first_seen
FROM judged GROUP BY 1
"""

_HAS_DETAILS = (
    "(name IS NOT NULL OR formatted_address IS NOT NULL OR reviews IS NOT NULL)"
)

PLACES_DUE_FOR_FETCH = f"""
SELECT * FROM (
    SELECT place_id, grid_no,
           CASE WHEN fetched IS NULL THEN 'never_fetched'
                WHEN answered IS DISTINCT FROM fetched THEN 'failed'
                WHEN answered::DATE + 3 < (SELECT max(fetched_at)::DATE FROM place_details)
                    THEN 'stale' END AS reason,
           answered AS last_answered_at
    FROM (SELECT place_id, grid_no FROM ({PLACES_NEAR_GRID}) WHERE first_seen)
    LEFT JOIN (SELECT place_id, max(fetched_at) AS fetched,
                      max(fetched_at) FILTER ({_HAS_DETAILS}) AS answered
               FROM place_details GROUP BY ALL) USING (place_id))
WHERE reason IS NOT NULL
"""

MISSED_REVIEW_GAPS = f"""
WITH entries AS (SELECT *, fetched_at::DATE AS fetch_day FROM {REVIEW_ENTRIES}),
known AS (
    SELECT place_id, fetch_day, review_date FROM entries
    UNION ALL SELECT place_id, DATE '-infinity', review_date
    FROM raw_reviews ANTI JOIN entries USING (place_id, review_date)),
full_lists AS (
    SELECT place_id, fetch_day, min(review_date) AS gap_to
    FROM entries GROUP BY ALL HAVING max(position) >= 5)
SELECT f.place_id, f.fetch_day, max(review_date) AS gap_from, gap_to
FROM full_lists f JOIN known k ON k.place_id = f.place_id AND k.fetch_day < f.fetch_day
GROUP BY ALL HAVING gap_from < gap_to
"""

PLACE_LISTING_HISTORY = f"""
WITH days AS (
    SELECT place_id, fetched_at::DATE AS fetch_day, name, formatted_address
    FROM place_details WHERE {_HAS_DETAILS}
    QUALIFY row_number() OVER (
        PARTITION BY place_id, fetch_day ORDER BY fetched_at DESC, fetch_id DESC) = 1),
changes AS (
    SELECT * FROM days WINDOW w AS (PARTITION BY place_id ORDER BY fetch_day)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
        OR formatted_address IS DISTINCT FROM lag(formatted_address) OVER w)
SELECT place_id, (row_number() OVER w)::INTEGER AS version, name, formatted_address,
       fetch_day AS valid_from, lead(fetch_day) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY place_id ORDER BY fetch_day)
"""
