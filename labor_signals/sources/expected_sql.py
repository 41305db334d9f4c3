"""Reference DuckDB SQL that the tests compare with the output of the file queries."""

LAYOFFS_AS_STAGED = "SELECT * EXCLUDE (loaded_at) FROM raw_layoffs"

HEADLINES_AS_STAGED = "SELECT * EXCLUDE (loaded_at) FROM raw_news_headlines"
