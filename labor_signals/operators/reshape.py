"""Union, pivot and align DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading `label_col` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single wide row, without a cross join."""
    unioned_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), single_row_dfs
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns, filling missing ones with null and dropping extras."""
    existing_cols = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in existing_cols else "null" for name in schema
    }
    return df.selectExpr(
        *(f"cast({source_exprs[name]} as {schema[name]}) `{name}`" for name in schema)
    )


def pivot_measures(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    columns: Mapping[str, tuple[str | Sequence[str], str]],
    how: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Pivot long to wide in one aggregation. `columns` maps output names to (pivot values, measure).

    Every index value produces a row, even if it has none of the listed pivot values.
    """
    aggs = []
    for name, (pivot_values, measure) in columns.items():
        matches = F.col(pivot_col).isin(
            [pivot_values] if isinstance(pivot_values, str) else list(pivot_values)
        )
        aggs.append(how(F.when(matches, F.col(measure))).alias(name))
    return df.groupBy(index_col).agg(*aggs)


def pivot(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    columns: Mapping[str, str | Sequence[str]],
    how: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Apply `pivot_measures` to a single measure. `columns` maps output names to pivot values."""
    column_specs = {
        name: (pivot_values, value_col) for name, pivot_values in columns.items()
    }
    return pivot_measures(df, index_col, pivot_col, column_specs, how)


def crosstab(
    df: DataFrame, index_col: str, pivot_col: str, pivot_values: Sequence[str]
) -> DataFrame:
    """Count rows per index value, with one column per pivot value and 0 where no rows match."""
    counts = [
        F.count_if(F.col(pivot_col) == value).alias(value) for value in pivot_values
    ]
    return df.groupBy(index_col).agg(*counts)


def unpivot(
    wide_df: DataFrame,
    index_cols: Sequence[str],
    series: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot wide to long, with one row per input row and series. Values are cast to double."""
    structs = [
        F.struct(F.lit(label).alias(name_col), column.cast("double").alias(value_col))
        for label, column in series.items()
    ]
    return wide_df.select(*index_cols, F.inline(F.array(*structs)))


def join_to_spine(
    spine_df: DataFrame, dfs: Iterable[DataFrame], on: str = "month"
) -> DataFrame:
    """Left-join tables with one row per period to the spine, dropping periods outside it."""
    return reduce(lambda acc, df: acc.join(df, on, "left"), dfs, spine_df)
