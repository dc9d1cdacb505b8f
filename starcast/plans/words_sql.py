"""DuckDB SQL equivalents of the queries in `plans.words`."""

_WORD = r"unnest(string_split(regexp_replace(text, '\r\n|\r|\n', ' ', 'g'), ' '))"


def word_count_sql(table: str) -> str:
    """Return a query that counts the words in a table's `text` column."""
    return f"SELECT word, count(*) AS n FROM (SELECT {_WORD} AS word FROM {table}) GROUP BY word"


REVIEW_WORDS = f"SELECT review_id, {_WORD} AS word FROM reviews"

WORD_COUNT = word_count_sql("reviews")
