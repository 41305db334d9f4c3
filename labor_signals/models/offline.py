"""Lightweight models that need no weights or network, for dry runs and as reference implementations."""

import hashlib
import re
import textwrap
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labor_signals.functions.text import STOP_WORDS
from labor_signals.models.embedding import hash_word_lists

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")


class SimilarityModel:
    """A zero-shot `TextModel` that compares text embeddings with label or statement embeddings."""

    def __init__(self, min_similarity: float = 0.15):
        self._min_similarity = min_similarity
        self._latest: dict[str, tuple[list[str], np.ndarray]] = {}

    def classify(self, texts: list[str], labels: Sequence[str]) -> list[str | None]:
        """Return the most similar label for each text, or None if it is below the threshold."""
        similarity = self._vectors("texts", texts) @ self._vectors("labels", labels).T
        meets_threshold = similarity.max(axis=1) >= self._min_similarity
        return [
            labels[idx] if is_match else None
            for idx, is_match in zip(similarity.argmax(axis=1), meets_threshold)
        ]

    def flag(self, texts: list[str], statement: str) -> np.ndarray:
        """Return whether each text's similarity to the statement meets the threshold."""
        similarity = (
            self._vectors("texts", texts) @ self._vectors("statement", [statement])[0]
        )
        return similarity >= self._min_similarity

    def embed(self, texts: list[str]) -> np.ndarray:
        """Embed each text by hashing its words and stems."""
        word_lists = [_WORD_PATTERN.findall(text.lower()) for text in texts]
        return hash_word_lists(pa.array(word_lists, pa.list_(pa.string())))

    def _vectors(self, cache_key: str, texts: Sequence[str]) -> np.ndarray:
        """Embed texts, caching the latest result per key.

        This avoids re-embedding a batch between `classify` and `flag`, or the labels for each batch.
        """
        texts = list(texts)
        if cache_key not in self._latest or self._latest[cache_key][0] != texts:
            self._latest[cache_key] = texts, self.embed(texts)
        return self._latest[cache_key][1]


class WordCountModel(SimilarityModel):
    """A `TextModel` that counts words in 256 hash buckets, keyed by the first byte of their MD5."""

    def embed(self, texts: list[str]) -> np.ndarray:
        """Return hashed term frequencies of the lower-cased alphanumeric tokens in each text."""
        lowercase_texts = pa.array([text.lower() for text in texts], pa.string())
        word_lists = pc.split_pattern_regex(lowercase_texts, r"[^\pL\p{Nd}]+")
        encoded_words = word_lists.flatten().dictionary_encode()
        vocabulary = encoded_words.dictionary.to_pylist()
        word_indices = encoded_words.indices.to_numpy()
        buckets = np.array(
            [hashlib.md5(word.encode()).digest()[0] for word in vocabulary], int
        )
        is_word = np.array([bool(word) for word in vocabulary], float)
        counts = np.zeros((len(texts), 256))
        row_indices = pc.list_parent_indices(word_lists).to_numpy()
        np.add.at(counts, (row_indices, buckets[word_indices]), is_word[word_indices])
        return counts


class ExtractiveModel:
    """A `LanguageModel` that extracts the most representative sentences from a prompt's body.

    It is based on SumBasic (Nenkova and Vanderwende, 2005) and ignores the prompt's instruction.
    Sentences longer than `max_sentence_chars` are split into chunks, each scored as a sentence.
    """

    def __init__(self, sentences: int = 3, max_sentence_chars: int = 600):
        self._sentences = sentences
        self._max_sentence_chars = max_sentence_chars

    def complete(self, prompts: list[str]) -> list[str]:
        """Return each prompt's most representative sentences in their original order."""
        return [self._extract(prompt.partition("\n\n")[2]) for prompt in prompts]

    def _parts(self, sentence: str) -> list[str]:
        normalized = " ".join(sentence.split())
        max_chars = self._max_sentence_chars
        return (
            [normalized]
            if len(normalized) <= max_chars
            else textwrap.wrap(normalized, max_chars)
        )

    def _extract(self, text: str) -> str:
        sentences = [
            chunk
            for sent in _SENTENCE_END_PATTERN.split(text)
            for chunk in self._parts(sent)
        ]
        words_by_sentence = {
            sent: set(_WORD_PATTERN.findall(sent.lower())) for sent in sentences
        }
        word_counts = Counter(
            word for sent in sentences for word in words_by_sentence[sent]
        )
        candidates = [sent for sent in words_by_sentence if words_by_sentence[sent]]
        covered_words, selected = set(STOP_WORDS), set()

        def score_sentence(sent: str) -> float:
            return sum(
                word_counts[word] for word in words_by_sentence[sent] - covered_words
            ) / len(words_by_sentence[sent])

        for _ in range(min(self._sentences, len(candidates))):
            best = max(
                (sent for sent in candidates if sent not in selected),
                key=score_sentence,
            )
            selected.add(best)
            covered_words |= words_by_sentence[best]
        summary = [
            sent if sent[-1] in ".!?" else f"{sent}."
            for sent in candidates
            if sent in selected
        ]
        return " ".join(summary) or "There is nothing to quote."
