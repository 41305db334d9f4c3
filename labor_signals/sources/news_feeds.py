"""Parsers that normalize the news search, press archive and forum feeds to one headline schema.

An article's ID is the MD5 of its unmodified URL, so the same link has the same ID in all three
feeds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.parsing import (
    compact_time_to_utc,
    epoch_to_utc,
    iso_time_to_utc,
)
from labor_signals.functions.text import is_empty, strip_whitespace
from labor_signals.presets import (
    ARCHIVE_FALLBACK_SOURCE,
    FORUM_SOURCE,
    FORUM_THREAD_PREFIX,
)
from labor_signals.sources.payloads import (
    select_record_columns,
    parse_json_records,
    mark_rejected,
)
from labor_signals.sources.tables import HEADLINES

_NEWS_ARTICLE_SCHEMA = """struct<source: struct<name: string>, author: string, title: string,
    description: string, url: string, publishedAt: string>"""
_ARCHIVE_ARTICLE_SCHEMA = (
    "struct<url: string, title: string, seendate: string, domain: string>"
)
_FORUM_STORY_SCHEMA = "struct<objectID: string, title: string, url: string, author: string, created_at_i: string>"


def parse_news_articles(payloads_df: DataFrame) -> DataFrame:
    """Parse the `news` feed, concatenating the title and description into `full_text`."""
    title = _null_to_empty("record.title")
    description = _null_to_empty("record.description")
    articles_df = parse_json_records(
        payloads_df, "news", _NEWS_ARTICLE_SCHEMA
    ).withColumns(
        {
            "source_name": _null_to_empty("record.source.name"),
            "author": F.col("record.author"),
            "title": title,
            "description": description,
            "url": F.col("record.url"),
            "published_at": iso_time_to_utc("record.publishedAt"),
            "full_text": F.btrim(F.concat_ws(". ", title, description), F.lit(". ")),
        }
    )
    return _to_headline_records(articles_df)


def parse_archive_articles(payloads_df: DataFrame) -> DataFrame:
    """Parse the `archive` feed, using each article's domain as its source name."""
    articles_df = parse_json_records(
        payloads_df, "archive", _ARCHIVE_ARTICLE_SCHEMA
    ).withColumns(
        {
            "source_name": F.coalesce("record.domain", F.lit(ARCHIVE_FALLBACK_SOURCE)),
            "author": F.lit(""),
            "url": F.col("record.url"),
            "published_at": compact_time_to_utc("record.seendate"),
            **_title_only_columns(),
        }
    )
    return _to_headline_records(articles_df, missing_title=is_empty("title"))


def parse_forum_stories(
    payloads_df: DataFrame, thread_prefix: str = FORUM_THREAD_PREFIX
) -> DataFrame:
    """Parse the `forum` feed, falling back to the thread URL for stories without a link."""
    thread_url = F.concat(F.lit(thread_prefix), "record.objectID")
    stories_df = parse_json_records(
        payloads_df, "forum", _FORUM_STORY_SCHEMA
    ).withColumns(
        {
            "source_name": F.lit(FORUM_SOURCE),
            "author": _null_to_empty("record.author"),
            "url": F.coalesce(F.nullif("record.url", F.lit("")), thread_url),
            "published_at": epoch_to_utc("record.created_at_i"),
            **_title_only_columns(),
        }
    )
    return _to_headline_records(stories_df, missing_title=is_empty("title"))


def _null_to_empty(field: str) -> Column:
    return F.coalesce(field, F.lit(""))


def _title_only_columns() -> dict[str, Column]:
    title = strip_whitespace("record.title")
    return {"title": title, "description": F.lit(""), "full_text": title}


def _to_headline_records(
    articles_df: DataFrame, **extra_reject_rules: Column
) -> DataFrame:
    reject_rules = {
        "missing_key": is_empty("url"),
        **extra_reject_rules,
        "bad_date": F.isnull("published_at"),
    }
    headlines_df = mark_rejected(articles_df, reject_rules).withColumn(
        "article_id", F.md5("url")
    )
    return select_record_columns(headlines_df, HEADLINES.data_columns)
