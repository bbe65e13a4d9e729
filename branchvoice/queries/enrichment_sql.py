"""DuckDB reference SQL for the cleaning and labelling queries."""

from branchvoice.queries.common_sql import cleaned, scored, split_words

ENRICHMENT_BACKLOG = """
SELECT bank_name, count(*) AS reviews, count(*) - count(review_text) AS text_missing,
       count(*) - count(rating) AS rating_missing, count(*) - count(language) AS language_pending,
       count(*) - count(sentiment) AS sentiment_pending, count(*) - count(topic) AS topic_pending,
       count(*) FILTER (language = '') AS language_blank,
       min(id) FILTER (language || sentiment || topic IS NULL) AS first_pending_id
FROM raw_reviews GROUP BY 1
"""

CLEAN_REVIEWS = f"SELECT * FROM {cleaned()}"

CLEAN_TEXT_BY_LANGUAGE = f"""
WITH split AS (
    SELECT id, review_text, {split_words("review_text")} AS pieces,
           if(language IN (SELECT language FROM stop_words), language, 'en') AS stop_language
    FROM raw_reviews),
filtered AS (
    SELECT *, list_filter(pieces, lambda w: NOT list_contains(coalesce(stop, []), w)) AS kept
    FROM split
    LEFT JOIN (SELECT language AS stop_language, list(word) AS stop FROM stop_words GROUP BY 1)
    USING (stop_language))
SELECT id, stop_language,
       if(review_text IS NULL, 'Avis non disponible',
          coalesce(array_to_string(kept, ' '), '')) AS cleaned_text,
       len(pieces) - len(kept) AS removed
FROM filtered
"""


def _trigrams(table: str, key_column: str, text_column: str) -> str:
    return f"""(
    SELECT {key_column}, unnest(list_transform(range(1, len(c) - 1),
                                        lambda i: c[i] || c[i + 1] || c[i + 2])) AS gram
    FROM (SELECT {key_column}, regexp_extract_all(array_to_string({split_words(text_column)}, ' '), '(?s).') AS c
          FROM {table}))"""


_PROFILE = f"""
counts AS (
    SELECT language, gram, count(*) AS occurrences
    FROM {_trigrams("language_samples", "language", "sample_text")}
    WHERE language IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT language, sum(occurrences) + (SELECT count(DISTINCT gram) FROM counts) AS denominator
    FROM counts GROUP BY 1)"""

LANGUAGE_TRIGRAM_PROFILE = f"""
WITH {_PROFILE}
SELECT language, gram, occurrences, ln((occurrences + 1) / denominator) AS logp
FROM counts JOIN totals USING (language)
"""

LANGUAGE_TRIGRAM_SCORES = f"""
WITH {_PROFILE},
scores AS (
    SELECT id, language, count(*) AS grams,
           sum(ln((coalesce(occurrences, 0) + 1) / denominator)) AS score
    FROM (SELECT * FROM {_trigrams("raw_reviews", "id", "review_text")}, totals
          WHERE gram IN (SELECT gram FROM counts))
    LEFT JOIN counts USING (language, gram)
    GROUP BY id, language
    QUALIFY score >= max(score) OVER (PARTITION BY id) - 1e-9)
SELECT id, coalesce(max(grams), 0) AS grams, coalesce(min(s.language), 'unknown') AS best_language,
       max(score) AS score
FROM raw_reviews LEFT JOIN scores s USING (id) GROUP BY id
"""

ANALYZE_REVIEW_SENTIMENT = f"""
SELECT id, coalesce(s.sentiment, computed) AS sentiment, s.sentiment IS NULL AS filled
FROM {scored()} s
"""

REVIEW_POLARITY_SCORES = (
    f"SELECT id, len(tokens) AS tokens, matched, polarity FROM {scored()}"
)

LEXICON_COVERAGE_BY_LANGUAGE = f"""
SELECT language, count(*) AS reviews, count(*) FILTER (size = 0) AS without_tokens,
       count(*) FILTER (size > 0 AND hits = 0) AS without_match, sum(size)::BIGINT AS tokens,
       sum(hits)::BIGINT AS matched, sum(hits) / nullif(sum(size), 0) AS coverage
FROM (SELECT language, len(tokens) AS size, matched AS hits FROM {scored()}) GROUP BY 1
"""

SENTIMENT_RATING_AGREEMENT = f"""
SELECT rating, computed AS sentiment, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM {scored()} GROUP BY rating, computed
"""

NEGATION_AWARE_SENTIMENT = f"""
WITH clauses AS (
    SELECT id, generate_subscripts(parts, 1) AS clause_no, unnest(parts) AS clause
    FROM (SELECT id, regexp_split_to_array(lower(review_text), '[.,;:!?…]') AS parts
          FROM raw_reviews)),
tokens AS (
    SELECT id, clause_no, generate_subscripts(list, 1) AS place, unnest(list) AS word
    FROM (SELECT *, {split_words("replace(clause, '’', '')")} AS list FROM clauses)),
kinds AS (
    SELECT *, word IN ('no', 'not', 'never', 'isnt', 'wasnt', 'dont', 'pas', 'jamais', 'nunca')
                  AS negates,
              word IN ('very', 'really', 'too', 'très', 'vraiment', 'trop', 'muy', 'realmente',
                       'demasiado') AS intensifies
    FROM tokens),
modified AS (
    SELECT *, lag(intensifies, 1, false) OVER clause AS is_intensified,
           coalesce(bool_or(negates) OVER (clause ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), false)
               AS is_negated
    FROM kinds WINDOW clause AS (PARTITION BY id, clause_no ORDER BY place)),
matches AS (
    SELECT *, if(is_intensified, greatest(-1, least(1, if(is_negated, p / 1.3, p * 1.3))), p)
              * if(is_negated, -0.5, 1) AS score
    FROM modified
    JOIN (SELECT word, avg(polarity) AS p FROM sentiment_lexicon GROUP BY 1) USING (word)
    WHERE NOT negates AND NOT intensifies)
SELECT id, count(score) AS matched, count(*) FILTER (is_negated) AS negated,
       count(*) FILTER (is_intensified) AS intensified,
       if(abs(avg(score)) > 1e-9, avg(score), 0) AS polarity,
       CASE sign(polarity) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END
           AS sentiment
FROM raw_reviews LEFT JOIN matches USING (id) GROUP BY id
"""
