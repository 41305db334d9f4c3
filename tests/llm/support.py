"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.llm.documents import DOCUMENTS
from tests.support import make_df, make_table_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc version doc_version rows copies count size line lines number removed spans start cut score"
    " ids secrets n_removed fingerprint node position block cell keys content lot rank decoded"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]), in up to three partitions."""
    records = [dict(zip(DOCUMENTS.types, row)) for row in rows]
    return make_table_df(spark, DOCUMENTS, records).coalesce(3)


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (vec_id, embedding, label) tuples."""
    return make_df(
        spark, "vec_id bigint, embedding array<float>, label int", rows
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    letters = (
        rng.choices("abdeéiklmnorstu", k=rng.randint(2, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read a table's rows from a data directory without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
        return connection.sql(sql).fetchall()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
