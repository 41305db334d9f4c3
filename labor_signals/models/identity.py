"""Tracking and validation of the model that produced an embedding.

Comparing vectors from different models raises no error but gives meaningless results. To prevent
this, the `embedding` column carries its model name as metadata, which is persisted in Parquet and
preserved in every copy of the column. New vectors are validated against stored ones before use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ModelMismatchError(ValueError):
    """Raised when stored vectors are searched or appended to using a different model."""


def with_model_name(embedded_df: DataFrame, model_name: str) -> DataFrame:
    """Record the model name in the `embedding` column's metadata."""
    return embedded_df.withMetadata("embedding", {"model": model_name})


def get_model_name(df: DataFrame) -> str | None:
    """Return the `embedding` column's model name, or None if the column is missing or untagged."""
    return (
        df.schema["embedding"].metadata.get("model")
        if "embedding" in df.columns
        else None
    )


def require_same_model(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return `new_df`, validating that its vectors come from the same model as `stored_df`'s.

    A model name mismatch raises immediately, before the model is called. A dimension mismatch under
    the same name fails the job at the first such vector. Two tables without vectors are compatible.
    """
    stored_model = get_model_name(stored_df)
    new_model = get_model_name(new_df)
    if stored_model != new_model:
        raise ModelMismatchError(
            f"the stored vectors' model is {stored_model}, not {new_model}"
        )
    size_rows = (
        stored_df.select(F.array_size("embedding")).take(1) if stored_model else []
    )
    if not size_rows:
        return new_df
    dimensions = size_rows[0][0]
    mismatch_error = F.raise_error(
        f"the stored vectors of {stored_model} have {dimensions} components, unlike these"
    )
    validated_embedding = F.when(
        F.array_size("embedding") == dimensions, F.col("embedding")
    ).otherwise(mismatch_error)
    return with_model_name(
        new_df.withColumn("embedding", validated_embedding), stored_model
    )
