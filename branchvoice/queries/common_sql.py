"""Shared DuckDB SQL fragments for the reference queries, favouring readability over speed."""

REVIEW_COLUMNS_SQL = (
    "place_id, bank_name, branch_name, location, review_text, rating, review_date"
)
RATING_AGGREGATES = (
    "count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating"
)
REVIEW_MONTH = "date_trunc('month', review_date)::DATE AS review_month"
DIMENSION_SOURCE_COLUMNS = {
    "bank": "bank_name",
    "branch": "branch_name",
    "location": "location",
    "sentiment": "sentiment",
}


def split_words(text_expr: str) -> str:
    normalized = (
        f"regexp_replace(lower(coalesce({text_expr}, '')), '[[:punct:]]', '', 'g')"
    )
    return rf"regexp_extract_all({normalized}, '[^\t-\r\x{{85}}\p{{Z}}]+')"


def tokenized(reviews: str = "raw_reviews") -> str:
    """Return a subquery that adds `tokens` and `cleaned_text` to the reviews."""
    return f"""(
    SELECT r.*, list_filter({split_words("review_text")}, lambda w: NOT list_contains(stop, w)) AS tokens,
           if(review_text IS NULL, 'Avis non disponible',
              coalesce(array_to_string(tokens, ' '), '')) AS cleaned_text
    FROM {reviews} r,
         (SELECT coalesce(list(word), []) AS stop FROM stop_words WHERE language = 'en'))"""


def scored(reviews: str = "raw_reviews") -> str:
    """Return a subquery that tokenizes and scores the reviews.

    Adds `matched`, `polarity` and `computed`, the sentiment label derived from the polarity.
    """
    return f"""(
    WITH texts AS {tokenized(reviews)},
    means AS (
        SELECT id, count(*) AS hits, avg(polarity) AS mean
        FROM (SELECT id, unnest(tokens) AS word FROM texts)
        JOIN (SELECT word, avg(polarity) AS polarity FROM sentiment_lexicon GROUP BY 1) USING (word)
        GROUP BY id)
    SELECT texts.*, coalesce(hits, 0) AS matched, if(abs(mean) > 1e-9, mean, 0) AS polarity,
           CASE WHEN mean > 1e-9 THEN 'Positive' WHEN mean < -1e-9 THEN 'Negative'
                ELSE 'Neutral' END AS computed
    FROM texts LEFT JOIN means USING (id))"""


def deduplicated(reviews: str = "raw_reviews") -> str:
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {REVIEW_COLUMNS_SQL}) AS copies FROM {reviews}
    QUALIFY id = min(id) OVER (PARTITION BY {REVIEW_COLUMNS_SQL}))"""


def cleaned(reviews: str = "raw_reviews") -> str:
    rating_expr = "if(isnan(rating), NULL, rating)"
    return f"""(
    SELECT * EXCLUDE (tokens, cleaned_text)
           REPLACE (cleaned_text AS review_text, coalesce({rating_expr}, avg({rating_expr}) OVER ()) AS rating)
    FROM {tokenized(reviews)})"""


def with_sentiment(reviews: str) -> str:
    return f"""(
    SELECT * EXCLUDE (tokens, cleaned_text, matched, polarity, computed)
           REPLACE (coalesce(sentiment, computed) AS sentiment)
    FROM {scored(reviews)})"""


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp({seconds} * 1000000)"


def next_ids(table: str, column: str, order_by: str) -> str:
    max_id = f"(SELECT coalesce(max({column}), 0) FROM {table})"
    return f"{max_id} + row_number() OVER (ORDER BY {order_by})"


REBUILT_IDS = ", ".join(
    f"if({source} IS NULL, NULL, dense_rank() OVER (ORDER BY {source} NULLS LAST)) AS {name}_id"
    for name, source in DIMENSION_SOURCE_COLUMNS.items()
)

MEMBER_NAMES = "({})".format(
    " UNION ".join(
        f"SELECT '{name}' AS dimension, {source} AS member_name FROM raw_reviews"
        for name, source in DIMENSION_SOURCE_COLUMNS.items()
    )
)

MEMBER_NAME_COUNTS = "({})".format(
    " UNION ALL ".join(
        f"SELECT '{name}' AS dimension, {source} AS member_name, count(*) AS reviews "
        f"FROM raw_reviews WHERE {source} IS NOT NULL GROUP BY ALL"
        for name, source in DIMENSION_SOURCE_COLUMNS.items()
    )
)

REVIEW_ENTRIES = f"""(
    SELECT * EXCLUDE (entry), entry.text, entry.rating AS stars,
           {epoch_to_timestamp("entry.time")} AS review_date
    FROM (SELECT * EXCLUDE (reviews), unnest(reviews) AS entry,
                 generate_subscripts(reviews, 1)::INTEGER AS position
          FROM (SELECT DISTINCT * FROM place_details)))"""

ENTRY_AS_REVIEW = """
    place_id, coalesce(name, '') AS bank_name, coalesce(name, '') || ' Branch' AS branch_name,
    coalesce(formatted_address, '') AS location, coalesce(text, '') AS review_text,
    coalesce(stars, 0) AS rating, review_date"""

IS_LATEST_VERSION = """row_number() OVER (
    PARTITION BY place_id, review_date ORDER BY fetched_at DESC, fetch_id DESC, position) = 1"""

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
NULL_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

_CSV_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 7)
_EXTRACTED_FIELDS = ", ".join(
    f"regexp_extract(line, '^{_CSV_RECORD_PATTERN}$', {n})" for n in range(1, 8)
)

PARSED_RECORDS = rf"""(
    WITH split AS (
        SELECT file_name, record_no, regexp_full_match(line, '{_CSV_RECORD_PATTERN}') AS well_formed,
               list_transform([{_EXTRACTED_FIELDS}],
                   lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS unquoted
        FROM landing_lines WHERE record_no <> 0),
    checked AS (
        SELECT file_name, record_no,
               list_transform(unquoted, lambda u: if(u IN {NULL_MARKERS}, NULL, u)) AS f,
               CASE WHEN NOT well_formed THEN 'bad_shape'
                    WHEN NOT regexp_full_match(f[6], '-?\d+(\.\d+)?') THEN 'bad_rating'
                    WHEN f[7] IS DISTINCT FROM strftime(
                        try_strptime(f[7], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                        THEN 'bad_date'
                    ELSE 'accepted' END AS status,
               if(status = 'accepted', f, NULL) AS v
        FROM split)
    SELECT file_name, record_no, status, v[1] AS place_id, v[2] AS bank_name, v[3] AS branch_name,
           v[4] AS location, v[5] AS review_text, v[6]::DOUBLE AS rating,
           v[7]::TIMESTAMP AS review_date
    FROM checked)"""

_NEXT_RAW_IDS = next_ids("raw_reviews", "id", "file_name, record_no")

ACCEPTED_RECORDS = (
    f"(SELECT * EXCLUDE (status) FROM {PARSED_RECORDS} WHERE status = 'accepted')"
)

RAW_AFTER_LOAD = f"""(
    SELECT * FROM raw_reviews
    UNION ALL BY NAME SELECT {_NEXT_RAW_IDS} AS id, {REVIEW_COLUMNS_SQL} FROM {ACCEPTED_RECORDS})"""

NEW_REVIEWS = f"""(
    SELECT {_NEXT_RAW_IDS} AS id, file_name, record_no, {REVIEW_COLUMNS_SQL}
    FROM (SELECT * FROM (FROM {ACCEPTED_RECORDS} UNION ALL BY NAME SELECT {REVIEW_COLUMNS_SQL} FROM raw_reviews)
          QUALIFY row_number() OVER (
              PARTITION BY {REVIEW_COLUMNS_SQL} ORDER BY file_name NULLS FIRST, record_no) = 1)
    WHERE file_name IS NOT NULL)"""
