"""Detect upstream revisions to stored values, which the insert-only loads never apply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.ingest.loads import LoadSpec
from labor_signals.operators.dedup import first_per_key


def find_revised_values(
    load: LoadSpec, payloads: DataFrame, stored_df: DataFrame, value_col: str
) -> DataFrame:
    """Return the series keys whose latest fetched value is newer than and differs from the stored one.

    Records are deduplicated by key within each payload, and the most recently fetched non-null
    value is compared with the key's earliest-loaded row. A stored null differs from any value.
    """
    series_col, *period_cols = key_cols = list(load.table.key)
    fetch_times = payloads.select("payload_id", "fetched_at").distinct()
    deduplicated = first_per_key(
        load.candidates(), [*key_cols, "payload_id"], load.order
    )
    latest_fetched = (
        deduplicated.filter(F.isnotnull(value_col))
        .join(fetch_times, "payload_id")
        .groupBy(key_cols)
        .agg(F.max(F.struct("fetched_at", "payload_id", value_col)).alias("landed"))
    )
    earliest_stored = stored_df.groupBy(key_cols).agg(
        F.min(F.struct("loaded_at", value_col)).alias("held")
    )
    old_value = F.col("held")[value_col]
    new_value = F.col("landed")[value_col]
    is_revised = (
        F.col("landed.fetched_at") > F.col("held.loaded_at")
    ) & ~new_value.eqNullSafe(old_value)
    return (
        latest_fetched.join(earliest_stored, key_cols)
        .filter(is_revised)
        .select(
            F.col(series_col).alias("series_id"),
            F.concat_ws("-", *period_cols).alias("observation"),
            old_value.alias("stored_value"),
            new_value.alias("landed_value"),
            (new_value - old_value).alias("change"),
            "landed.payload_id",
        )
    )
