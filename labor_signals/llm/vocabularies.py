"""A common interface to tokenizer libraries: encode texts to ids and decode ids to bytes."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from labor_signals.llm.arrays import lengths_to_offsets, find_run_starts
from labor_signals.llm.pieces import PieceModel
from labor_signals.llm.texts import SPACE_BYTE, to_binary_array, flatten_to_bytes

DEFAULT_BYTE_LEVEL = "byte_bpe_50k.json"

Encoder = Callable[[pa.Array], pa.ListArray]

# Batch distinct words into lines of about this size to amortize the tokenizer's per-call overhead.
_LINE_BYTES = 2**11


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that encodes each text with one leading space and no special tokens.

    `spellings` holds the bytes of each token id. `open` is called once per task and returns the
    encoder. The model is serialized with the job, so executors do not need a copy of its file.
    """

    spellings: pa.Array
    open: Callable[[], Encoder]

    @classmethod
    def of_pieces(cls, model: PieceModel) -> "Vocabulary":
        """Wrap a SentencePiece model, decoding its marker as a space and byte pieces as bytes."""
        processor = model.processor()

        def decode_token(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace("▁", " ").encode()

        token_bytes = pa.array(
            map(decode_token, range(processor.get_piece_size())), pa.large_binary()
        )
        return cls(token_bytes, model.encoder)

    @classmethod
    def byte_level(cls, path: str | None = None) -> "Vocabulary":
        """Load a byte-level `tokenizers` file, by default `DEFAULT_BYTE_LEVEL` in TOKENIZER_DIR."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a byte-level tokenizer, or set TOKENIZER_DIR"
            )
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_BYTE_LEVEL))
        tokenizer_json = file.read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        all_added_special = all(token["special"] for token in config["added_tokens"])
        if config["normalizer"] or not (splits_words and all_added_special):
            raise ValueError(
                f"{file.name} does not encode the bytes of each word on their own"
            )

        vocab = tokenizers.Tokenizer.from_str(tokenizer_json).get_vocab()
        char_to_byte = _byte_alphabet()
        token_bytes = [b""] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(char_to_byte).encode(
                "latin-1", "replace"
            )
        token_array = pa.array(token_bytes, pa.large_binary())
        return cls(
            token_array,
            partial(_ByteLevelEncoder, tokenizer_json, _lengths(token_array)),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return _lengths(self.spellings)

    @property
    def space_marked(self) -> np.ndarray:
        """Whether each token starts with a space, indexed by id."""
        return pc.starts_with(self.spellings, " ").to_numpy(zero_copy_only=False)

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = flatten_to_bytes(self.spellings.take(ids.flatten()))
        return to_binary_array(
            data, offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
        )


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text, giving the bytes that its tokens should decode to.

    Nulls are treated as empty strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    return pc.binary_join_element_wise(empty, texts, space)


class _ByteLevelEncoder:
    """Encodes each distinct word in a batch once, giving the same ids as encoding whole texts.

    The pre-tokenizer regex never joins a visible character with a following space, so texts can be
    split there and the segments concatenated in any order without changing their tokens.
    """

    def __init__(self, tokenizer_json: str, lengths: np.ndarray):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lengths = lengths

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(with_leading_space(texts))
        spaces = np.flatnonzero(data == SPACE_BYTE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_follows_visible_char(data, spaces)]] = is_boundary[
            offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return pa.ListArray.from_arrays(id_offsets, ids.values)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(words)
        is_break = ~_follows_visible_char(data, offsets)
        is_break[find_run_starts(offsets // _LINE_BYTES)] = is_break[-1] = True
        lines = (
            to_binary_array(data, offsets[is_break]).cast(pa.large_string()).to_pylist()
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encode([line])[0].ids for line in lines), np.int32
        )
        id_offsets = np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


def _follows_visible_char(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Check whether the character before each offset is visible ASCII or in U+00C0 to U+07FF."""
    last = data.take(offsets - 1, mode="clip")
    second_last = data.take(offsets - 2, mode="clip")
    return ((last > SPACE_BYTE) & (last < 0x7F)) | (second_last >= 0xC3)


def _lengths(token_bytes: pa.Array) -> np.ndarray:
    return pc.binary_length(token_bytes).to_numpy()


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level placeholder code points, from U+0100 up, back to their unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == SPACE_BYTE or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))
