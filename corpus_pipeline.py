"""Convert raw documents to training token IDs: filter by language, deduplicate, mix and tokenize.

Every stage takes (spark, docs, data directory) and processes the full output of the previous stage.
All but the last return the `documents` schema. Each result is materialized as Parquet and read
back, so no stage depends on the executors of an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.llm import language_id, line_dedup, mixing, pieces, simhash
from labor_signals.llm.documents import DOCUMENTS
from labor_signals.llm.queries import mixture_plan
from labor_signals.llm.texts import WORD_PATTERN
from labor_signals.sources.tables import read_table
from labor_signals.storage.folders import materialize

COLUMNS = list(DOCUMENTS.types)

# Spark sends Arrow batches of up to 64 MB to Python, and each task holds several off-heap copies.
# The stages apply this lower limit unless the session already configures one.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one of the languages learned from the labels.

    Null texts and texts without letters are dropped; if no document is labeled, all others are
    kept. Missing labels are filled in. This and later stages drop extra columns and return an empty
    result for empty input.
    """
    docs = _select_stage_input(spark, docs)
    return language_id.filter_by_language(docs, language_id.train_language_models(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents this leaves blank.

    Recomputes `n_chars`. Null or already blank texts, rows without an ID and duplicate rows are kept.
    """
    cleaned = line_dedup.remove_repeated_lines(_select_stage_input(spark, docs))
    retained = cleaned.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return retained.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents are linked when their SimHashes of 4-word shingles are within Hamming distance 4.
    Null texts and texts without words form one cluster, duplicate rows are kept once, and rows
    without an ID are kept.
    """
    return simhash.drop_near_duplicates(
        _select_stage_input(spark, docs), shingle_words=4, radius=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that the sources match their target weights.

    Copies keep their ID. A null source counts as its own source, and a null text as zero words.
    """
    docs = _select_stage_input(spark, docs)
    return mixing.apply_mixture(docs, mixture_plan(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and flag whether its tokens decode to the exact text.

    `packed_ids` holds the token IDs, including BOS and EOS, as little-endian unsigned 32-bit
    integers. A null text is encoded as an empty string.
    """
    encoded = pieces.round_trip(
        _select_stage_input(spark, docs), pieces.PieceModel.load()
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        "packed_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, then restore the session config."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    original_limit = spark.conf.get(_BATCH_SETTING, None)
    try:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name).read()
    finally:
        if original_limit is None:
            spark.conf.unset(_BATCH_SETTING)
    return docs


def _select_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs.select(COLUMNS)
