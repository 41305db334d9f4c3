"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

The ledger is a warehouse table. Each batch appends one folder that contains the batch's signed
*entries* and the resulting *totals*:

    insert      +1 document, +its token count
    delete      -1 document, -its previously recorded token count
    update      a delete of the stored version and an insert of the new one

Only the texts in the batch are tokenized. Entries, totals and the batch name are committed
atomically, so a batch that fails midway has no effect and replaying a batch is idempotent.

Entries are sorted by id, so a batch reads only the Parquet pages around its own ids, even if those
ids are far apart. Folders from small batches are merged by tiered compaction.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.llm.documents import DOC_KEY, version, word_count
from labor_signals.llm.pieces import PieceModel, count_pieces
from labor_signals.storage.folders import materialize, write_folder
from labor_signals.storage.warehouse import Warehouse

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, version long, {_TOTALS_SCHEMA}"
# Maximum number of id ranges that a batch pushes down to the entries scan.
_ID_RANGES = 128


@dataclass(frozen=True)
class Tokenizer:
    """A token counter for a text column. `version` must change whenever the counting logic does."""

    version: str
    count: Callable[[Column | str], Column]

    @classmethod
    def of_pieces(cls, model: PieceModel) -> "Tokenizer":
        """Create a tokenizer that counts the pieces of a SentencePiece model."""
        return cls(model.version, partial(count_pieces, model=model))


WORD_TOKENIZER = Tokenizer("words-1", word_count)


@dataclass(frozen=True)
class TokenLedger:
    """Tracks the token counts of a changing corpus. Supports only one writer at a time."""

    warehouse: Warehouse
    tokenizers: Sequence[Tokenizer] = (WORD_TOKENIZER,)
    table: str = "token_ledger"

    def commit(
        self,
        batch_name: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a named batch and return True, or return False if it was already committed.

        `upserts` contains new or updated documents, which replace everything stored under their
        ids, and `deletes` contains the `doc_id`s to remove. An id in both is upserted, and deleting
        an unknown id is a no-op. Counts from other tokenizers are kept while their document is
        unchanged, so a new tokenizer version can be tracked alongside the old one.

        Null text counts as zero tokens, long texts are not truncated, and null is a valid id,
        source or language. Rows with duplicate ids are all counted. Other columns are ignored, and
        an empty batch is committed without changing any totals.
        """
        if batch_name in self.batches():
            return False
        added = (
            self._empty(_ENTRIES_SCHEMA) if upserts is None else self._count(upserts)
        )
        deltas_df = added
        if self.warehouse.exists(self.table):
            deltas_df = added.union(self._retractions(added, deletes))
        with self.warehouse.new_folder(
            self.table, note={"batches": [batch_name]}
        ) as path:
            entries_df = write_folder(
                deltas_df.sortWithinPartitions("doc_id"), f"{path}/entries"
            ).read()
            write_folder(
                _aggregate_deltas(self.totals().union(entries_df.drop(*DOC_KEY))),
                f"{path}/totals",
            )
        while small_folders := self.warehouse.mergeable_folders(self.table):
            self._merge(small_folders, replace=small_folders)
        return True

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        notes = self.warehouse.notes(self.table, history=False)
        return [name for note in notes for name in note["batches"]]

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` per non-empty (`source`, `lang`, `tokenizer`) group."""
        return self._read(
            "totals", _TOTALS_SCHEMA, self.warehouse.folders(self.table)[-1:]
        )

    def counts(self) -> DataFrame:
        """Return the current counts for each document and tokenizer."""
        return _aggregate_deltas(self._entries(), *DOC_KEY)

    def compact(self) -> None:
        """Replace the entry history with its net counts, preserving the batch names."""
        self._merge(self.warehouse.folders(self.table), replace=True)

    def _merge(self, latest_folders: list[str], replace: bool | list[str]) -> None:
        notes = self.warehouse.notes(self.table, history=False)[-len(latest_folders) :]
        batch_names = [name for note in notes for name in note["batches"]]
        totals_df = self.totals()
        entries_df = _aggregate_deltas(
            self._read("entries", _ENTRIES_SCHEMA, latest_folders), *DOC_KEY
        )
        with self.warehouse.new_folder(
            self.table, replace, {"batches": batch_names}
        ) as path:
            write_folder(entries_df.orderBy("doc_id"), f"{path}/entries")
            write_folder(totals_df, f"{path}/totals")

    def _count(self, docs_df: DataFrame) -> DataFrame:
        map_entries = (
            (F.lit(tok.version), tok.count("text")) for tok in self.tokenizers
        )
        map_args = [column for entry in map_entries for column in entry]
        counts_df = docs_df.select(
            F.col("doc_id").cast("long"),
            version("source", "lang"),
            F.col("source").cast("string"),
            F.col("lang").cast("string"),
            F.create_map(*map_args).alias("counts"),
        )
        exploded_df = (
            materialize(counts_df, "token-counts")
            .read()
            .select("*", F.explode("counts"))
        )
        return exploded_df.selectExpr(
            *DOC_KEY,
            "source",
            "lang",
            "key AS tokenizer",
            "1L AS n_docs",
            "value AS n_tokens",
        )

    def _retractions(self, added: DataFrame, deletes: DataFrame | None) -> DataFrame:
        """Negate the counts that the batch supersedes. Only the affected entries are shuffled."""
        affected_ids_df = added.select("doc_id")
        if deletes is not None:
            affected_ids_df = affected_ids_df.union(deletes.select("doc_id"))
        affected_ids_df = materialize(
            affected_ids_df.distinct().toDF("touched"), "touched-ids"
        ).join_side()
        pruned_df = self._entries().filter(
            build_id_range_filter(affected_ids_df, "doc_id")
        )
        current_df = _aggregate_deltas(
            pruned_df.join(affected_ids_df, F.expr("doc_id <=> touched"), "left_semi"),
            *DOC_KEY,
        )
        is_recounted = F.col("tokenizer").isin([tok.version for tok in self.tokenizers])
        is_still_valid = (
            F.expr("doc_id <=> new_id AND version = new_version") & ~is_recounted
        )
        stale_df = current_df.join(
            added.select(*DOC_KEY).toDF("new_id", "new_version"), is_still_valid, "anti"
        )
        return stale_df.withColumns(
            {name: -F.col(name) for name in ("n_docs", "n_tokens")}
        )

    def _entries(self) -> DataFrame:
        return self._read(
            "entries", _ENTRIES_SCHEMA, self.warehouse.folders(self.table)
        )

    def _read(self, part: str, schema: str, folders: list[str]) -> DataFrame:
        paths = [f"{folder}/{part}" for folder in folders]
        reader = self.warehouse.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else self._empty(schema)

    def _empty(self, schema: str) -> DataFrame:
        return self.warehouse.spark.createDataFrame([], schema).limit(0)


def build_id_range_filter(ids: DataFrame, column: str) -> Column:
    """Build a range predicate on `column` that matches all `ids` and lets Parquet skip pages.

    The ids are grouped into equal-width buckets, and each bucket is narrowed to its min and max id.
    Nearly adjacent ranges are merged, so a dense batch needs only one range.
    """
    ids = ids.toDF("id")
    bounds = (F.min("id"), F.max("id"))
    min_id, max_id, has_null = ids.agg(*bounds, F.bool_or(F.isnull("id"))).first()
    ranges = []
    if min_id is not None:
        bucket_width = (max_id - min_id) // (_ID_RANGES - 1) + 1
        buckets_df = ids.dropna().groupBy(F.expr(f"id div {bucket_width}")).agg(*bounds)
        for _, first, last in sorted(buckets_df.collect()):
            if ranges and first - ranges[-1][1] <= bucket_width // 2 + 1:
                first, _ = ranges.pop()
            ranges.append((first, last))
    predicates = [
        f"(`{column}` >= {first}L AND `{column}` <= {last}L)" for first, last in ranges
    ]
    in_any_range = F.expr(" OR ".join(predicates) or "false")
    return in_any_range | F.isnull(column) if has_null else in_any_range


def _aggregate_deltas(signed: DataFrame, *extra_keys: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    return signed.groupBy(*extra_keys, *_GROUP_COLUMNS).agg(*sums).filter("n_docs != 0")
