"""The default text embedding: signed feature hashing (Weinberger et al., 2009) of words and stems.

Nothing is fitted, so a vector depends only on its text and stays valid as the corpus grows. Each
feature is hashed to several dimensions, so two words rarely collide in all of them.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from labor_signals.functions.text import STOP_WORDS, distinct_words
from labor_signals.operators.matrices import to_list_array, normalize_rows

# The low seven bits of each hash byte select the dimension, and the high bit selects the sign.
DIMENSIONS = 128

_STOP_WORD_WEIGHT = 0.25
_STEM_PATTERN = r"^(.{3,}?)(?:ements?|ments?|ions?|ers?|ing|ed|es?|s)$"

# Changing a hash key, or anything else here, makes new vectors incompatible with stored ones and
# requires a new model name.
MODEL_NAME = "hashed-words-1"
_WORD_HASH_KEY = "labor-signals-wd"
_STEM_HASH_KEY = "labor-signals-st"


def embed_text(text: Column | str) -> Column:
    """Embed the text as a unit-length `array<float>`, or a zero vector if it has no words."""

    @F.arrow_udf("array<float>")
    def hashed_embedding(word_lists: pa.Array) -> pa.Array:
        return to_list_array(hash_word_lists(word_lists).astype(np.float32))

    return hashed_embedding(distinct_words(text))


def hash_word_lists(word_lists: pa.ListArray) -> np.ndarray:
    """Return one normalised row per word list. Each distinct word in the batch is hashed once."""
    tokens = word_lists.flatten().dictionary_encode()
    stems = pc.replace_substring_regex(tokens.dictionary, _STEM_PATTERN, r"\1")
    hash_codes = np.hstack(
        [
            _hash_bytes(tokens.dictionary, _WORD_HASH_KEY),
            _hash_bytes(stems, _STEM_HASH_KEY),
        ]
    )
    is_stop_word = pc.is_in(tokens.dictionary, pa.array(STOP_WORDS)).to_numpy(
        zero_copy_only=False
    )
    weights = np.where(is_stop_word, _STOP_WORD_WEIGHT, 1.0)[:, None]
    signed_weights = np.where(hash_codes < DIMENSIONS, weights, -weights)

    word_indices = tokens.indices.to_numpy()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    flat_indices = (
        row_indices[:, None] * DIMENSIONS + (hash_codes % DIMENSIONS)[word_indices]
    )
    sums = np.bincount(
        flat_indices.ravel(),
        signed_weights[word_indices].ravel(),
        len(word_lists) * DIMENSIONS,
    )
    return normalize_rows(sums.reshape(len(word_lists), DIMENSIONS))


def _hash_bytes(features: pa.Array, key: str) -> np.ndarray:
    """Return one row per feature, containing the eight bytes of its SipHash."""
    texts = features.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(texts, hash_key=key, categorize=False)
    return hashes.astype("<u8").view(np.uint8).reshape(len(features), 8)
