"""Queries that run each operator on a full table in a data directory with production settings.

Large outputs, such as rewritten text or token id lists, are reported as digests so that two runs
or two implementations can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labor_signals.llm import (
    conversation_repair,
    embedding_dedup,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    nearest,
    pieces,
    simhash,
    substring_dedup,
    token_alignment,
)
from labor_signals.llm.documents import DOCUMENTS
from labor_signals.llm.token_counts import WORD_TOKENIZER, Tokenizer, TokenLedger
from labor_signals.llm.vocabularies import Vocabulary
from labor_signals.sources.tables import Table, read_table, table_path
from labor_signals.storage.warehouse import Warehouse

PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
NEIGHBOURS = 5
QUERY_ID_MODULUS = 50


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines within edit distance 1 of an earlier line."""
    deduped = line_dedup.remove_repeated_lines(read_table(spark, data_dir, DOCUMENTS))
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    deduped = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS)
    )
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), whitespace_pattern, " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def mixture_plan(docs: DataFrame) -> DataFrame:
    """Plan the production mixture: cyclic weights 5, 2, 1, 1.5x the words, at most 2 copies."""
    return mixing.plan_mixture(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_COPIES
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = mixture_plan(read_table(spark, data_dir, DOCUMENTS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", hex_fingerprint, "component_id")


def token_totals(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count documents, words and SentencePiece tokens by source and language in a new ledger.

    Word counts are cheap, so they are committed first. A second batch updates every document with
    its SentencePiece count, and the word totals can be read while that batch is running.
    """
    docs = read_table(spark, data_dir, DOCUMENTS)
    warehouse = Warehouse.scratch(spark)
    TokenLedger(warehouse, [WORD_TOKENIZER]).commit("words", docs)
    piece_tokenizer = Tokenizer.of_pieces(pieces.PieceModel.load(model_path))
    ledger = TokenLedger(warehouse, [WORD_TOKENIZER, piece_tokenizer])
    ledger.commit("words-and-pieces", docs)
    return ledger.totals()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is divisible by 50."""
    vectors = _read_embeddings(spark, data_dir)
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest.nearest_neighbours(vectors, queries, NEIGHBOURS)


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return pieces.round_trip(docs, pieces.PieceModel.load(model_path)).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the 75% that are not `held_out`."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine threshold 0.98) and duplicate group."""
    return embedding_dedup.find_near_duplicate_vectors(
        _read_embeddings(spark, data_dir)
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    byte_level_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score corpus-wide agreement."""
    byte_vocab = Vocabulary.byte_level(byte_level_path)
    piece_vocab = Vocabulary.of_pieces(pieces.PieceModel.load(model_path))
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = token_alignment.align_tokens(docs, byte_vocab, piece_vocab).withColumn(
        "groups_sha256", digest
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    scored = token_alignment.compute_link_agreement(aligned.drop("text", "groups"))
    return scored.select("doc_id", *count_cols, "groups_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, PAGES))
    return extracted.select("page_id", "url", "text", "n_chars")


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's violations, minimum-cost repair and a digest of the result."""
    turns = read_table(spark, data_dir, conversation_repair.CONVERSATIONS)
    return conversation_repair.build_repair_report(
        conversation_repair.repair_conversations(turns)
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read embeddings with an inferred schema, since vector precision and label type can vary."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))
