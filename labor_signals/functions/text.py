"""Tokenization, keyword matching and rule-based labeling.

The keyword matchers expect lowercased text, so one `lower` call can be shared across predicates.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equivalent to [\p{L}\p{Nd}], but about twice as fast to match.
_LETTER_OR_DIGIT = r"\p{javaLetterOrDigit}"

# The characters with the Unicode White_Space property.
_WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# English function words and reporting verbs, which do not indicate a headline's topic.
STOP_WORDS = tuple("""
    a about after against ahead all also amid an and any are as at be been before but by can could
    did do does for from had has have he her his how if in into is it its may more most new no not
    of off on or our out over per s said say says she should shows so such t than that the their
    them they this to under up was we were what when which while who why will with would you your
    """.split())


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(_WHITESPACE))


def is_empty(text: Column | str) -> Column:
    """Check whether the text is null or an empty string."""
    return F.coalesce(text, F.lit("")) == ""


def words(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of Unicode letters or digits, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_LETTER_OR_DIGIT}+"), 0)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(words(text))


def is_stop_word_or_number(word: Column | str) -> Column:
    """Check whether the word is a stop word or all digits, and so unsuitable as a theme label."""
    return F.rlike(word, F.lit(rf"^(?:\d+|{'|'.join(STOP_WORDS)})\z"))


def contains_any(lower_text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a substring: 'ipo' matches 'tripod'."""
    conditions = [
        F.contains(lower_text, F.lit(keyword.lower())) for keyword in keywords
    ]
    return reduce(or_, conditions) if conditions else F.lit(False)


def has_any_term(lower_text: Column, terms: Sequence[str]) -> Column:
    """Check whether any term occurs as a whole word or phrase, with no adjacent letter or digit."""
    alternation = "|".join(re.escape(term.lower()) for term in terms)
    pattern = f"(?<!{_LETTER_OR_DIGIT})(?:{alternation})(?!{_LETTER_OR_DIGIT})"
    # The byte-wise substring check short-circuits the much slower regex for most rows.
    return contains_any(lower_text, terms) & F.rlike(lower_text, F.lit(pattern))


def matches_all_term_groups(
    lower_text: Column, term_groups: Iterable[Sequence[str]]
) -> Column:
    """Check whether the text matches at least one word or phrase from every group."""
    return reduce(and_, (has_any_term(lower_text, terms) for terms in term_groups))


def first_matching_label(
    lower_text: Column, rules: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Return the first label with a keyword match, or `default` for unmatched or null text."""
    labels = [
        F.when(contains_any(lower_text, keywords), label)
        for label, keywords in rules.items()
    ]
    return F.coalesce(*labels, F.lit(default))


def map_display_name(
    code: Column | str, display_names: Mapping[str, str], keep_unmapped: bool = False
) -> Column:
    """Map a code to its display name. Unknown codes are null, or unchanged if `keep_unmapped`."""
    lookup = F.create_map(
        *(F.lit(text) for pair in display_names.items() for text in pair)
    )
    display_name = F.try_element_at(lookup, code)
    return F.coalesce(display_name, code) if keep_unmapped else display_name
