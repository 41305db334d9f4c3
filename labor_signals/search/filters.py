"""Search request filters on category, source and publication date.

`with_filter_columns` fills in defaults for unset filters. The resulting predicate is applied to
joined rows in keyword search, and as a request-by-article mask in semantic search.
"""

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.marts.news import is_from_forum


def with_filter_columns(requests: DataFrame) -> DataFrame:
    """Return the requests with explicit filter columns. Null `categories` matches any category."""
    source_pick = F.col("source_pick")
    return requests.select(
        "request_id",
        "query_text",
        F.when(F.array_size("categories") > 0, F.array_compact("categories")).alias(
            "categories"
        ),
        (~source_pick.eqNullSafe("forum")).alias("wants_press"),
        (~source_pick.eqNullSafe("press")).alias("wants_forum"),
        F.coalesce("date_from", F.lit(date.min.isoformat()).cast("date")).alias(
            "date_from"
        ),
        F.coalesce("date_to", F.lit(date.max.isoformat()).cast("date")).alias(
            "date_to"
        ),
    )


def filter_attributes() -> list[Column | str]:
    """Return the article columns needed to evaluate the filters."""
    return ["category", "published_at", is_from_forum().alias("is_forum")]


def pushdown_filter(requests: DataFrame) -> Column:
    """Build an article predicate that covers the date ranges and categories of all requests."""
    filters = with_filter_columns(requests).withColumn(
        "category", F.explode_outer("categories")
    )
    min_date, max_date, any_category, categories = filters.agg(
        F.min("date_from").cast("string"),
        F.max("date_to").cast("string"),
        F.bool_or(F.isnull("categories")),
        F.collect_set("category"),
    ).first()
    start = F.to_date(F.lit(min_date))
    stop = F.date_add(F.to_date(F.lit(max_date)), 1)
    in_range = (F.col("published_at") >= start) & (F.col("published_at") < stop)
    return in_range if any_category else in_range & F.col("category").isin(categories)


def is_eligible() -> Column:
    """Check whether the article in a joined row passes the filters of that row's request."""
    return F.expr("""(categories is null or array_contains(categories, category))
        and if(is_forum, wants_forum, wants_press)
        and date(published_at) between date_from and date_to""")


def eligibility_mask(requests: pa.Table, articles: pa.Table) -> np.ndarray:
    """Evaluate `is_eligible` as a boolean matrix of shape (requests, articles)."""

    def request_column(column: str) -> np.ndarray:
        return requests[column].to_numpy()[:, None]

    categories = pc.unique(articles["category"])
    category_mask = np.array(
        [
            [
                allowed is None or category in allowed
                for category in categories.to_pylist()
            ]
            for allowed in requests["categories"].to_pylist()
        ]
    )
    category_indices = pc.index_in(articles["category"], categories).to_numpy()
    is_forum = articles["is_forum"].to_numpy()
    published_date = articles["published_at"].to_numpy().astype("datetime64[D]")
    return (
        category_mask[:, category_indices]
        & np.where(
            is_forum, request_column("wants_forum"), request_column("wants_press")
        )
        & (published_date >= request_column("date_from"))
        & (published_date <= request_column("date_to"))
    )
