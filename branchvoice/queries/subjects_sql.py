"""Expected results of the vocabulary queries, in DuckDB SQL."""

from branchvoice.queries.common_sql import tokenized

_TOKEN_OCCURRENCES = f"""(
    SELECT id, bank_name, sentiment, len(tokens) AS review_tokens, unnest(tokens) AS token
    FROM {tokenized()})"""

REVIEW_VOCABULARY = f"""
SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS token_id,
       count(*) AS occurrences, count(DISTINCT id) AS reviews
FROM {_TOKEN_OCCURRENCES} GROUP BY token
"""

REVIEW_BAG_OF_WORDS = f"""
SELECT id, token, count(*) AS occurrences, review_tokens FROM {_TOKEN_OCCURRENCES} GROUP BY ALL
"""

TOP_TERMS_BY_BANK_SENTIMENT = f"""
SELECT bank_name, sentiment,
       row_number() OVER (
           PARTITION BY bank_name, sentiment ORDER BY count(DISTINCT id) DESC, token
       )::INTEGER AS position,
       token, count(DISTINCT id) AS reviews
FROM {_TOKEN_OCCURRENCES} WHERE sentiment IN ('Positive', 'Negative')
GROUP BY bank_name, sentiment, token QUALIFY position <= 10
"""
