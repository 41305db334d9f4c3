"""All credentials in this file are fake test data."""

import argparse
import contextlib
import hashlib
import http.client
import inspect
import json
import random
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from labor_signals.llm import queries
from labor_signals.llm.crf import OUTSIDE, Crf
from labor_signals.sources.tables import read_table
from tests.llm.support import read_stored_rows

HEX = "9f86d081884c7d659a2feaa0c55ad015"


def find_matching_pattern_names(text: str) -> list[str]:
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += r"([A-Za-z0-9+/_.=-]+)"
    searches = (
        (
            "assign",
            re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE),
            2,
            6,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    )
    spans = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, matches, group, min_length) in enumerate(searches)
        for match in matches
        if len(match[group]) >= min_length
    ]
    return [name for *_, name in sorted(spans)]


def test_crf_decode_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 6, 6, 7, 12, 15])
    for _ in range(30):
        crf = Crf(np.zeros((1, 3)), rng.normal(size=(3, 3)))
        emissions = 3 * rng.normal(size=(15, 3)) + (2, 0, 0)

        def score_path(path, start):
            transition_score = crf.transitions[[OUTSIDE, *path], [*path, OUTSIDE]].sum()
            return transition_score + sum(
                emissions[start + i, tag] for i, tag in enumerate(path)
            )

        best_paths = [
            max(
                product(range(3), repeat=stop - start),
                key=lambda path: score_path(path, start),
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        assert crf.decode(emissions, offsets).tolist() == [
            tag for path in best_paths for tag in path
        ]


def test_crf_fit_learns_tags_that_depend_on_transitions():
    features = np.array([0, 2, 1, 2, 0, 1, 2, 2, 2, 2] * 20)
    tags = np.array([0, 0, 1, 2, 0, 1, 2, 2, 0, 0] * 20)
    offsets = np.sort(np.append(np.arange(0, 201, 10), np.arange(8, 200, 10)))
    crf = Crf.fit([features], 3, tags, offsets)
    assert crf.decode(crf.emissions([features]), offsets).tolist() == tags.tolist()
