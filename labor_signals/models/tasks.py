"""Headline classification tasks and their default keyword rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Cue:
    """Matches text that contains any of `substrings`, or any of `terms` as a whole word."""

    substrings: Sequence[str]
    terms: Sequence[str] = ()


@dataclass(frozen=True)
class Task:
    """A task that assigns one of a fixed set of categories and sets `flag` if `statement` is true.

    With keyword scoring, the first category with a matching keyword is assigned, and the flag is
    set only if every rule in `flag_cues` matches.
    """

    category_cues: Mapping[str, Sequence[str]]
    flag: str
    statement: str
    flag_cues: Sequence[Cue]
    default_category: str = "neutral"

    @property
    def categories(self) -> tuple[str, ...]:
        """All categories, with the default last."""
        return (*self.category_cues, self.default_category)


NEWS_TASK = Task(
    category_cues={
        "layoff": ("layoff", "job cuts"),
        "ai_fear": ("replace", "displace"),
        "hiring": ("hiring", "recruit"),
        "ai_positive": ("productivity", "new jobs"),
        "policy": ("regulat", "lawmaker"),
    },
    flag="ai_causal_flag",
    statement="The text gives AI, automation or machine learning as a reason why people lose jobs.",
    flag_cues=(
        Cue(
            ("artificial intelligence", "automation", "machine learning"), terms=("ai",)
        ),
        Cue(("job loss", "layoff", "unemployment")),
    ),
)
LISTINGS_TASK = Task(
    category_cues={
        "layoff_fear": ("layoff",),
        "ipo_pessimism": ("delay", "bubble"),
        "ipo_optimism": ("demand", "debut"),
        "valuation_hype": ("valuation",),
    },
    flag="ipo_flag",
    statement="The text is about a firm's valuation or funding, or a sale or listing of stock.",
    flag_cues=(
        Cue(
            ("valuation", "funding round", "investment", "secondary sale"),
            terms=("ipo",),
        ),
    ),
)
