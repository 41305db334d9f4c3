"""The documents table, and helpers for joining per-key results back to its rows.

Operators shuffle a document's `doc_id` and `version` rather than its text. The version is a content
hash, so different documents that accidentally share an id never receive each other's results.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.llm.texts import WORD_PATTERN
from labor_signals.sources.tables import Table
from labor_signals.storage.folders import MaterializedRows, materialize

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
DOC_KEY = ["doc_id", "version"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as its result is written.

    By default, cleanup waits for garbage collection. With eager cleanup, an operator that shuffles
    a large corpus twice needs only enough disk for its largest step, not for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def version(*extra_cols: str) -> Column:
    """Return a content hash of `text` and any extra columns."""
    hash_inputs = [
        expr for name in extra_cols for expr in (F.col(name), F.isnull(name))
    ]
    return F.xxhash64("text", *hash_inputs).alias("version")


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def join_doc_results(
    docs: DataFrame, results: MaterializedRows, *version_cols: str
) -> DataFrame:
    """Left join `results` to `docs` on the document key, nesting each document in a `doc` struct.

    The struct prevents name collisions between the caller's columns and the operator's.
    """
    nested_docs = docs.select(
        F.struct("*").alias("doc"), version(*version_cols).alias("doc_version")
    )
    same_id = F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
    joined = nested_docs.join(
        results.join_side(),
        same_id & (F.col("doc_version") == F.col("version")),
        "left",
    )
    return joined.drop("doc_version", *DOC_KEY)


def unpack_doc(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `doc` struct into top-level columns, adding or replacing the given `columns`."""
    doc = F.col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    return rows.select(doc.alias("doc")).select("doc.*")


def replicate_documents(
    docs: DataFrame, copy_counts: DataFrame, *version_cols: str
) -> DataFrame:
    """Repeat each document the number of times specified in `copy_counts`.

    `copy_counts` contains the document key, the number of input `rows` with that key and the total
    number of output `copies`. Rows that share a key are deduplicated to the one that sorts first.
    """
    changes = materialize(copy_counts.filter("rows != 1 OR copies != 1"), "copies")
    joined = join_doc_results(docs, changes, *version_cols).fillna(
        {"rows": 1, "copies": 1}
    )
    unique_docs = joined.filter("rows = 1").select("doc", "copies")
    if not changes.read().filter("rows > 1").isEmpty():
        dedup_key = [f"doc.{name}" for name in ("doc_id", "text", *version_cols)]
        first_doc = F.min_by("doc", F.to_json("doc")).alias("doc")
        deduplicated = (
            joined.filter("rows > 1").groupBy(*dedup_key, "copies").agg(first_doc)
        )
        unique_docs = unique_docs.union(deduplicated.select("doc", "copies"))
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unique_docs.select("doc", explode_copies).select("doc.*")
