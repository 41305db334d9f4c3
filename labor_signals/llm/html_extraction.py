"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

Article paragraphs share a tag path and a container, and are long and heavily punctuated. Menus are
short and unpunctuated, while comments and teasers each have their own container. Each path
therefore gets two ratios: text length per container and punctuation count per container. Both are
smoothed over the path tree, which propagates them to the article's headings, lists and quotations,
and then combined into one score. Blocks whose path scores close to the page's maximum are content.

Pages are processed independently with no shuffle, so a host with many pages causes no data skew.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labor_signals.llm.html_blocks import (
    HEADING_TAGS,
    LAYOUT_TAGS,
    Block,
    Container,
    Page,
    Path,
    parse_page,
)
from labor_signals.llm.texts import map_texts

CONTENT_THRESHOLD = 0.6

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，；：！？]")

# Comment section headings in English, German, French and Spanish. Without a count or a prompt such
# as "leave a", the same word could also be a section heading within the article.
_COMMENTS = (
    "(?:comments?|repl(?:y|ies)|responses?|kommentare?|commentaires?|comentarios?)"
)
_BARE_THREAD_HEADING = re.compile(f"{_COMMENTS} ?:?", re.IGNORECASE)
_THREAD_HEADING = re.compile(
    rf"(?:(?:\d+|reader(?:s['’]?)?|leave a|add a|post a) {_COMMENTS}|{_COMMENTS} ?\(\d+\))"
    r"(?: (?:on|to) [\"“].*| ?:)?",
    re.IGNORECASE,
)

# Decay factors for propagating a ratio across a layout element: to the parent, to a child, and from
# the body to its children, which are the page's top-level regions.
_OUTWARDS, _INWARDS, _INTO_REGION = 0.2, 0.9, 0.3
# Weight multipliers for text inside declared main content and for text near the headline.
_DECLARED_WEIGHT, _HEADLINED_WEIGHT = 8.0, 3.0


def extract_main_text(
    pages_df: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add the article `text` extracted from each page's full `html`, and its length `n_chars`.

    A path is content if it scores at least `threshold` times the page's maximum, so tied paths are
    all kept. Their blocks are joined in document order with a blank line, and line breaks within a
    block become spaces. Null, empty or boilerplate-only pages yield an empty string. Malformed,
    deeply nested and very long markup is supported. Rows are processed independently, so ids may be
    null or duplicated, and empty input gives empty output. All rows and columns are preserved,
    except that existing `text` and `n_chars` columns are overwritten.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        html_bytes = sources.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = (
            extract_page_text(source.decode(errors="replace"), threshold)
            for source in html_bytes
        )
        return pa.array(texts, pa.string())

    extracted_df = pages_df.withColumn(
        "text", map_texts("html", lambda: extract_batch, "string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(source: str, threshold: float = CONTENT_THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(source.removeprefix("\ufeff"))
    page.blocks = _remove_comment_threads(page.blocks)
    scores = score_paths(page)
    min_score = threshold * max(scores.values(), default=0.0)
    content_paths = {
        path for path, score in scores.items() if score >= min_score and score > 0
    }
    return "\n\n".join(
        block.text for block in page.blocks if block.path in content_paths
    )


def score_paths(page: Page) -> dict[Path, float]:
    """Score each non-boilerplate path that has text by combining its smoothed ratios.

    Paths that are mostly link text are penalized, except for the headline.
    """
    path_stats = _compute_path_stats(page)
    headline_centres = {
        stats.centre for path, stats in path_stats.items() if path.tag == "h1"
    }
    length_ratios, punct_ratios = Counter(), Counter()
    for path, stats in path_stats.items():
        weight = (_DECLARED_WEIGHT if path.declared else 1.0) / len(stats.containers)
        if not headline_centres.isdisjoint((stats.centre, stats.centre.parent)):
            weight *= _HEADLINED_WEIGHT
        length_ratios[stats.centre] += weight * stats.plain
        # Add a pseudocount of one punctuation mark so that unpunctuated text still gets a score.
        punct_ratios[stats.centre] += weight * (
            stats.marks + stats.plain / stats.length
        )

    length_ratios, punct_ratios = _smooth_ratios(page, length_ratios), _smooth_ratios(
        page, punct_ratios
    )
    scores = {
        path: math.sqrt(length_ratios[s.centre] * punct_ratios[s.centre])
        for path, s in path_stats.items()
    }
    link_penalties = {
        path: min(2 * s.plain / s.length, 1.0) for path, s in path_stats.items()
    }
    if intro_paths := _find_headline_and_lead(path_stats, scores):
        scores |= dict.fromkeys(intro_paths, max(scores.values()))
        link_penalties[intro_paths[0]] = 1.0
    return {path: scores[path] * link_penalties[path] for path in path_stats}


@dataclass(slots=True)
class _PathStats:
    """Aggregate statistics for the blocks of one path.

    `length` is the total text length, while `plain` and `marks` are the text length and punctuation
    count outside links. `first` and `last` are block indices.

    `centre` is the path that receives the ratios for smoothing. It is the path's own layout element,
    or the enclosing one if the blocks are individually wrapped and form a sequence with others there.
    """

    centre: Path
    first: int
    last: int = 0
    length: int = 0
    plain: float = 0.0
    marks: float = 0.0
    containers: set[Container] = field(default_factory=set)


def _compute_path_stats(page: Page) -> dict[Path, _PathStats]:
    # A container with a single block is just a wrapper, so assign the block to the enclosing one.
    owners = {}
    for container in page.containers:
        is_wrapper = container.blocks == 1 and container.parent is not None
        owners[container] = owners[container.parent] if is_wrapper else container

    unnamed_wrappers = {
        c: owner for c, owner in owners.items() if c.path.unnamed and c is not owner
    }
    boilerplate_paths = _find_boilerplate_paths(page)
    path_stats = {}
    blocks = [block for block in page.blocks if block.path not in boilerplate_paths]
    padded_containers = [None, *(block.container for block in blocks), None]
    for index, (before, block, after) in enumerate(
        zip(padded_containers, blocks, padded_containers[2:])
    ):
        stats = path_stats.setdefault(
            block.path, _PathStats(block.container.path, index)
        )
        stats.last = index
        stats.length += len(block.text)
        stats.plain += len(block.text) * (1 - block.link_share)
        stats.marks += len(_PUNCTUATION.findall(block.text)) * (1 - block.link_share)
        container = owners[block.container]
        in_sequence = block.container in unnamed_wrappers and container in map(
            unnamed_wrappers.get, (before, after)
        )
        if in_sequence or container in stats.containers or before is container is after:
            stats.centre = container.path
        stats.containers.add(container)
    return path_stats


def _find_headline_and_lead(
    path_stats: dict[Path, _PathStats], scores: dict[Path, float]
) -> list[Path]:
    """Return the headline in or just outside the top-scoring container, then any lead between them."""
    headlines = [path for path in path_stats if path.tag == "h1"]
    if not headlines:
        return []
    headline = max(headlines, key=scores.get)
    best_path = max(path_stats, key=scores.get)
    if scores[headline] < scores[best_path] * _OUTWARDS / 2:
        return []
    headline_stats = path_stats[headline]
    body_stats = path_stats[best_path]
    if headline_stats.centre is not body_stats.centre.parent:
        return [headline]
    lead_paths = (
        path
        for path, s in path_stats.items()
        if headline_stats.first < s.first and s.last < body_stats.last
    )
    return [headline, *lead_paths]


def _remove_comment_threads(blocks: list[Block]) -> list[Block]:
    """Remove comment threads that can only be identified by their heading.

    A thread extends to the end of its heading's container, or to the next heading of the same or a
    higher level in that container. After a bare heading such as "Comments", the thread must start
    in a nested container.
    """
    filtered_blocks, thread_heading = [], None
    for block, next_block in zip(blocks, [*blocks[1:], None]):
        if thread_heading and _ends_section(block, thread_heading):
            thread_heading = None
        if (
            not thread_heading
            and block.path.tag in HEADING_TAGS[1:]
            and _starts_comment_thread(block, next_block)
        ):
            thread_heading = block
        if not thread_heading:
            filtered_blocks.append(block)
    return filtered_blocks


def _starts_comment_thread(heading: Block, next_block: Block | None) -> bool:
    if _BARE_THREAD_HEADING.fullmatch(heading.text):
        return next_block is not None and heading.container.encloses(
            next_block.container
        )
    return _THREAD_HEADING.fullmatch(heading.text) is not None


def _ends_section(block: Block, heading: Block) -> bool:
    if block.container is heading.container:
        return block.path.tag in HEADING_TAGS and block.path.tag <= heading.path.tag
    return not heading.container.encloses(block.container)


def _find_boilerplate_paths(page: Page) -> set[Path]:
    """Return the paths flagged as boilerplate or suspected boilerplate, and their descendants.

    A suspect element that contains the headline and most of the text is a page wrapper and is kept.
    """
    non_link_chars = defaultdict(float)
    headline_ancestors = set()
    for block in page.blocks:
        non_link_chars[block.path] += len(block.text) * (1 - block.link_share)
    root, *descendants = page.paths
    for path in reversed(descendants):
        non_link_chars[path.parent] += non_link_chars[path]
        if path.tag == "h1" or path in headline_ancestors:
            headline_ancestors.add(path.parent)

    boilerplate_paths = set()
    for path in descendants:
        is_page_wrapper = (
            path in headline_ancestors
            and non_link_chars[path] > non_link_chars[root] / 2
        )
        inherits_boilerplate = path.parent in boilerplate_paths and path.tag != "main"
        if (
            inherits_boilerplate
            or path.furniture
            or (path.suspect and not is_page_wrapper)
        ):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _smooth_ratios(page: Page, ratios: Counter) -> dict[Path, float]:
    """For each path, sum the ratios of all paths, decayed by each element in between."""
    root, *descendants = page.paths
    subtree_sums = ratios.copy()
    for path in reversed(descendants):
        subtree_sums[path.parent] += _passing(path)[0] * subtree_sums[path]
    smoothed = {root: subtree_sums[root]}
    for path in descendants:
        outward_decay, inward_decay = _passing(path)
        outside_sum = max(
            smoothed[path.parent] - outward_decay * subtree_sums[path], 0.0
        )
        smoothed[path] = subtree_sums[path] + inward_decay * outside_sum
    return smoothed


def _passing(path: Path) -> tuple[float, float]:
    """Return the outward and inward decay factors for the path's last element."""
    if path.parent.in_article or path.tag not in LAYOUT_TAGS:
        return 1.0, 1.0
    if path.parent.parent is None:
        return _OUTWARDS, _INTO_REGION
    return _INWARDS if path.tag == "section" else _OUTWARDS, _INWARDS
