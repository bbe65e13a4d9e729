"""Expected results of the dashboard queries, in DuckDB SQL."""

from branchvoice.queries.common_sql import (
    REVIEW_MONTH,
    NEW_REVIEWS,
    RATING_AGGREGATES,
    REVIEW_COLUMNS_SQL,
    cleaned,
    deduplicated,
    with_sentiment,
)

RATING_TREND_DAILY = f"""
SELECT bank_name, branch_name, review_date::DATE AS review_day, {RATING_AGGREGATES}
FROM raw_reviews WHERE review_date IS NOT NULL GROUP BY ALL
"""

SENTIMENT_SHARE_MONTHLY = f"""
SELECT *, reviews / sum(reviews) OVER (PARTITION BY bank_name, branch_name, review_month) AS share
FROM (SELECT bank_name, branch_name, {REVIEW_MONTH}, sentiment, count(*) AS reviews
      FROM raw_reviews WHERE review_date IS NOT NULL GROUP BY ALL)
"""

FILTERED_SENTIMENT_TREND = """
SELECT bank_name, branch_name, date_trunc('week', review_date)::DATE AS week_start,
       count(*) FILTER (sentiment = 'Positive') AS positive,
       count(*) FILTER (sentiment = 'Negative') AS negative,
       count(rating) AS rated, avg(rating) AS avg_rating
FROM raw_reviews
WHERE review_date::DATE BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  AND bank_name IN ('Banque Orvanelle', 'Crédit Tessavir', 'Quillamar Bank')
  AND sentiment IN ('Positive', 'Negative')
GROUP BY ALL
"""

EXPERIENCE_CURVE = f"""
SELECT {REVIEW_MONTH}, {RATING_AGGREGATES},
       count(*) FILTER (sentiment = 'Positive') / nullif(count(sentiment), 0) AS positive_share
FROM raw_reviews WHERE review_date IS NOT NULL GROUP BY ALL
"""

REFRESH_RATING_TREND = f"""
SELECT bank_name, {REVIEW_MONTH}, count(*) AS reviews, count(file_name) AS added, count(rating) AS rated,
       avg(rating) AS avg_rating
FROM (FROM raw_reviews UNION ALL BY NAME FROM {NEW_REVIEWS})
WHERE review_date IS NOT NULL GROUP BY ALL
"""

TOP_TOPICS_BY_SENTIMENT = """
SELECT sentiment, topic, count(*) AS reviews,
       rank() OVER (PARTITION BY sentiment ORDER BY count(*) DESC) AS topic_rank
FROM raw_reviews WHERE sentiment IN ('Positive', 'Negative') AND topic IS NOT NULL
GROUP BY sentiment, topic
"""


def _ranking(condition: str) -> str:
    return f"""(
    SELECT branch_name, {RATING_AGGREGATES}, rank() OVER (ORDER BY round(avg(rating), 9) DESC) AS branch_rank
    FROM raw_reviews WHERE branch_name IS NOT NULL AND {condition}
    GROUP BY branch_name HAVING rated > 0)"""


_RANKING_FILTER = """bank_name LIKE '%Banque%' AND language IN ('fr', 'ar')
    AND (location LIKE '%Rue%' OR location LIKE '%Avenue%')"""

BRANCH_RANKING = f"SELECT * FROM {_ranking('true')}"

FILTERED_BRANCH_RANKING = f"SELECT * EXCLUDE (reviews) FROM {_ranking(_RANKING_FILTER)}"

TOP_RATED_BRANCHES = f"""
SELECT row_number() OVER (ORDER BY branch_rank, rated DESC, branch_name)::INTEGER AS position,
       branch_name, rated, avg_rating
FROM ({BRANCH_RANKING}) QUALIFY position <= 10
"""


def _distribution(column: str) -> str:
    return f"""
    SELECT {column}, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
    FROM raw_reviews GROUP BY 1"""


SENTIMENT_DISTRIBUTION = _distribution("sentiment")
LANGUAGE_DISTRIBUTION = _distribution("language")
RATING_DISTRIBUTION = _distribution("rating")

DASHBOARD_FILTER_TOTALS = f"""
SELECT grouping(bank_name) = 0 AS by_bank, grouping(sentiment) = 0 AS by_sentiment,
       grouping(language) = 0 AS by_language, grouping(review_month) = 0 AS by_month,
       bank_name, sentiment, language, review_month, {RATING_AGGREGATES}
FROM (SELECT *, {REVIEW_MONTH} FROM raw_reviews)
GROUP BY CUBE (bank_name, sentiment, language, review_month)
"""

CUSTOMER_EXPERIENCE_OVERVIEW = f"""
WITH finished AS {with_sentiment(cleaned(deduplicated()))}
SELECT 'sentiment' AS tile, sentiment AS label, count(*) AS reviews, avg(rating) AS avg_rating
FROM finished GROUP BY ALL
UNION ALL
SELECT 'language', language, count(*), avg(rating) FROM finished GROUP BY ALL
UNION ALL
SELECT 'stars', round(rating)::BIGINT::VARCHAR, count(*), avg(rating) FROM finished GROUP BY ALL
UNION ALL
SELECT 'month', strftime(review_date, '%Y-%m'), count(*), avg(rating)
FROM finished WHERE review_date IS NOT NULL GROUP BY ALL
UNION ALL
(SELECT 'top_branch', branch_name, count(*), avg(rating)
 FROM finished WHERE branch_name IS NOT NULL GROUP BY branch_name
 ORDER BY round(avg(rating), 9) DESC, count(*) DESC, branch_name LIMIT 10)
"""

_STAR_RATINGS = f"""(
    SELECT DISTINCT {REVIEW_COLUMNS_SQL} FROM raw_reviews
    WHERE rating BETWEEN 1 AND 5 AND branch_name IS NOT NULL)"""

CREDIBLE_BRANCH_RANKING = f"""
SELECT *, rank() OVER (ORDER BY round(credible_rating, 9) DESC) AS branch_rank
FROM (SELECT branch_name, count(*) AS rated, avg(rating) AS avg_rating,
             (sum(rating) + 10 * (SELECT avg(rating) FROM {_STAR_RATINGS})) / (rated + 10)
                 AS credible_rating
      FROM {_STAR_RATINGS} GROUP BY branch_name)
"""

BRANCH_RATING_DROPS = f"""
WITH ratings AS (SELECT branch_name, {REVIEW_MONTH}, rating FROM {_STAR_RATINGS}),
months AS (
    SELECT branch_name, review_month, count(*) AS rated, avg(rating) AS avg_rating
    FROM ratings GROUP BY ALL HAVING rated >= 3),
compared AS (
    SELECT m.*, count(*) AS baseline_rated, avg(rating) AS baseline_rating,
           greatest(var_pop(rating), 0.25) AS spread
    FROM months m JOIN ratings r ON r.branch_name = m.branch_name
        AND date_diff('month', r.review_month, m.review_month) BETWEEN 1 AND 12
    GROUP BY ALL HAVING baseline_rated >= 10)
SELECT * EXCLUDE (spread),
       (avg_rating - baseline_rating) / sqrt(spread * (1 / rated + 1 / baseline_rated)) AS z_score
FROM compared WHERE round(z_score, 9) <= -2
"""
