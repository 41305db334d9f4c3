"""SentencePiece encoding and decoding, with a lookup table of pre-tokenized chunks.

SentencePiece replaces spaces with a word-boundary marker. If no piece contains a marker after a
non-marker character, no piece crosses the start of a run of markers, so a text's token ids are the
concatenated ids of its *chunks* (marker-prefixed words). Chunks repeat heavily in a corpus, so each
distinct chunk is tokenized once and the ids are reassembled by position.

The most frequent chunks in the corpus form a bounded table that is broadcast to every task. Rare
chunks are tokenized once per batch, since deduplicating them globally would require shuffling every
text to join the ids back.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.llm.arrays import iter_bounded_slices, lengths_to_offsets
from labor_signals.llm.texts import (
    to_binary_array,
    flatten_to_bytes,
    map_texts,
    text_slices,
)
from labor_signals.storage.folders import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
TABLE_CHUNKS = 500_000
TABLE_CHUNK_BYTES = 48

_WORD_BOUNDARY_MARKER = "▁"
# Counting does not build per-text id arrays, so it can use larger slices, which deduplicate better.
_COUNT_SLICE_BYTES = 2**22
_DECODE_SLICE_IDS = 2**18
_IDS_TYPE = pa.list_(pa.int32())
# Protobuf fields that disable normalization when appended to a model: a `normalizer_spec` with an
# empty `precompiled_charsmap`, and `add_dummy_prefix` and `remove_extra_whitespaces` set to false.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, shipped with the job so executors need no local file."""

    proto: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model from `path`, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        model = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )
        processor = model.processor()
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError(
                "this model has pieces that span words, so chunks are not independent"
            )
        return model

    @property
    def version(self) -> str:
        """Version identifier derived from the model's content hash."""
        return f"sentencepiece-{hashlib.sha256(self.proto).hexdigest()[:12]}"

    def processor(
        self, normalizing: bool = True
    ) -> sentencepiece.SentencePieceProcessor:
        """Create a SentencePiece processor. Disable `normalizing` for already normalized text."""
        proto = self.proto if normalizing else self.proto + _IDENTITY_NORMALIZER_SPEC
        return sentencepiece.SentencePieceProcessor(model_proto=proto, num_threads=1)

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function for use within a task that encodes texts to ids, without BOS/EOS."""
        return _Codec(self, framed=False).encode


def encode(
    docs: DataFrame,
    model: PieceModel,
    table_chunks: int = TABLE_CHUNKS,
    framed: bool = True,
) -> DataFrame:
    """Add an `ids` column of SentencePiece token ids, including BOS and EOS if `framed`.

    `table_chunks` limits the broadcast table's size and does not affect the result. Texts are never
    truncated, and null is encoded as empty text. Rows are encoded independently, so document ids
    may be null or duplicated. Empty input returns no rows. All rows and columns are preserved, and
    an existing `ids` column is overwritten.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, model, table_chunks)
    )
    ids = map_texts(
        "text", lambda: _Codec(model, table.value, framed).encode, "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, skipping null elements. A null array returns null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Codec(model).decode, batches)

    return decoded(F.array_compact(ids))


def round_trip(
    docs: DataFrame, model: PieceModel, table_chunks: int = TABLE_CHUNKS
) -> DataFrame:
    """Encode and decode in one pass, to store a tokenized corpus and audit the text a model sees.

    Adds `packed_ids` (token ids with BOS and EOS, as little-endian uint32) and `decoded`. Texts are
    never truncated. Null or empty text encodes to just BOS and EOS and decodes to an empty string.
    Rows are encoded independently, so document ids may be null or duplicated. Empty input returns
    no rows. All rows and columns are preserved, and existing output columns are overwritten.
    """
    table = docs.sparkSession.sparkContext.broadcast(
        build_chunk_table(docs, model, table_chunks)
    )
    return_type = "struct<packed_ids: binary, decoded: string>"
    result = map_texts(
        "text", lambda: _Codec(model, table.value).round_trip, return_type
    )
    fields = {name: F.col("decoded")[name] for name in ("packed_ids", "decoded")}
    return docs.withColumn("decoded", result).withColumns(fields)


def count_pieces(text: Column | str, model: PieceModel) -> Column:
    """Count the tokens in a text, excluding BOS and EOS. Null text returns 0."""
    return map_texts(text, lambda: _Codec(model).count, "long", _COUNT_SLICE_BYTES)


def build_chunk_table(
    docs: DataFrame, model: PieceModel, size: int = TABLE_CHUNKS
) -> pa.Table:
    """Build a `chunk` to `ids` lookup table of the most frequent chunks, tokenized on executors.

    The table has at most `size` chunks, each at most `TABLE_CHUNK_BYTES` long.
    """
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_chunks, model), "chunk binary, uses long"
    )
    counts = (
        partial_counts.groupBy("chunk")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    # Bin frequencies into fewer than 256 log-scale bands to find a cutoff without sorting chunks.
    banded = counts.select("chunk", F.floor(4 * F.log2("uses")).alias("band"))
    banded = materialize(banded, "chunks").read()
    selected_bands, capacity = [], size
    for band, num_chunks in sorted(
        banded.groupBy("band").count().collect(), reverse=True
    ):
        if (capacity := capacity - num_chunks) >= 0:
            selected_bands.append(band)
    ids = map_texts("chunk", lambda: _Codec(model).segment, "array<int>")
    table = (
        banded.filter(F.col("band").isin(selected_bands))
        .select("chunk", ids.alias("ids"))
        .toArrow()
    )
    return table.cast(
        pa.schema({"chunk": pa.binary(), "ids": _IDS_TYPE})
    ).combine_chunks()


class _Codec:
    """Per-task encoder and decoder holding the SentencePiece processors and chunk lookup table."""

    def __init__(
        self, model: PieceModel, table: pa.Table | None = None, framed: bool = True
    ):
        self._whole = model.processor()
        self._marked = model.processor(normalizing=False)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], _IDS_TYPE)
        if table is not None and table.num_rows:
            self._known, self._known_ids = (
                table.combine_chunks().to_batches()[0].columns
            )
        self._frame = (
            (self._whole.bos_id(), self._whole.eos_id()) if framed else (-1, -1)
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded chunks of all texts and each text's offset into them."""
        normalized = map(
            self._whole.normalize, texts.fill_null("").to_numpy(zero_copy_only=False)
        )
        data, offsets = flatten_to_bytes(pa.array(normalized, pa.large_string()))
        byte0, byte1, byte2 = _WORD_BOUNDARY_MARKER.encode()
        is_marker = (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        marker_positions = np.flatnonzero(is_marker)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[marker_positions] = True
        is_start[marker_positions + 3] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        return to_binary_array(data, starts).dictionary_encode(), np.searchsorted(
            starts, offsets
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        normalized = (
            chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        return pa.array(
            self._marked.encode(normalized) if normalized else [], _IDS_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        table, row_indices, text_offsets = self._look_up(texts)
        ids_per_chunk = table.take(row_indices)
        ids = ids_per_chunk.values.to_numpy()
        offsets = ids_per_chunk.offsets.to_numpy()[text_offsets]
        for special_id, boundaries in zip(
            self._frame, (slice(None, -1), slice(1, None))
        ):
            if special_id >= 0:
                ids = np.insert(ids, offsets[boundaries], special_id)
                offsets = offsets + np.arange(len(offsets), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    def count(self, texts: pa.Array) -> pa.Array:
        table, row_indices, text_offsets = self._look_up(texts)
        lengths = pc.list_value_length(table).to_numpy()[row_indices]
        return pa.array(np.diff(lengths_to_offsets(lengths)[text_offsets]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        texts = []
        for row_slice in iter_bounded_slices(
            pc.list_value_length(ids).fill_null(0).to_numpy(), _DECODE_SLICE_IDS
        ):
            for token_ids in ids[row_slice].to_numpy(zero_copy_only=False):
                texts.append(
                    None
                    if token_ids is None
                    else self._whole.decode(token_ids.tolist())
                )
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        data = ids.values.to_numpy().astype("<u4").view(np.uint8)
        packed = to_binary_array(
            data, 4 * ids.offsets.to_numpy().astype(np.int64)
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [packed, self.decode(ids)], ["packed_ids", "decoded"]
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return ids per distinct chunk, each chunk's index into them, and per-text chunk offsets."""
        chunks, text_offsets = self.chunks(texts)
        match_indices = pc.index_in(self._known, chunks.dictionary.cast(pa.binary()))
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks.dictionary)), hit_indices)
        segmented = self.segment(chunks.dictionary.take(miss_indices))
        id_arrays = [self._known_ids.filter(match_indices.is_valid()), segmented]
        row_indices = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return (
            pa.concat_arrays(id_arrays),
            row_indices[chunks.indices.to_numpy()],
            text_offsets,
        )


def _count_chunks(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = _Codec(model)
    for batch in batches:
        for row_slice in text_slices(batch["text"], _COUNT_SLICE_BYTES):
            chunks, _ = codec.chunks(batch["text"][row_slice])
            distinct_chunks = chunks.dictionary.cast(pa.binary())
            counts = pa.record_batch(
                {"chunk": distinct_chunks, "uses": np.bincount(chunks.indices)}
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(distinct_chunks), TABLE_CHUNK_BYTES)
            )
