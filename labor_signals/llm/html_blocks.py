"""Parse an HTML page into text blocks, each with its tag path from the root.

The parser tolerates malformed markup as browsers do and runs in linear time on any input. It builds
no DOM tree: it only tracks the stack of open elements and stores each distinct path once.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Tags grouped by layout role. All other tags are inline and do not appear in paths.
LAYOUT_TAGS = frozenset(
    "article aside center details div footer form header main nav section td".split()
)
_PROSE_TAGS = frozenset(
    """address blockquote caption dd dialog dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup hr legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# The open elements that each start tag implicitly closes, in addition to any open paragraph.
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, ARIA roles and class/id words that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup sponsor sponsored subscribe toolbar topbar""".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as `has-sidebar` or `tag-cookies` do not identify an element's purpose.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A zero-padded or far out-of-range decimal character reference may be too long to convert to int.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*+")


@dataclass(eq=False, slots=True)
class Path:
    """A path of block elements from the root, with steps keyed by tag, class/id words and flags.

    `furniture` flags boilerplate identified by tag, role or being hidden, and `suspect` flags likely
    boilerplate based on weaker signals. `declared` means the markup labels the path as the article
    or main content. `unnamed` elements have no class or id to show that they serve the same
    purpose, so each gets its own path.
    """

    tag: str
    parent: "Path | None"
    furniture: bool = False
    suspect: bool = False
    declared: bool = False
    in_article: bool = False
    unnamed: bool = False


@dataclass(eq=False, slots=True)
class Container:
    """A layout element with its preorder index (`place`) and counts of nested content.

    `blocks` counts the text blocks it contains, and `inner` counts its descendant containers.
    """

    path: Path
    parent: "Container | None"
    place: int = 0
    blocks: int = 0
    inner: int = 0

    def encloses(self, other: "Container") -> bool:
        """Return whether `other` is a descendant of this container, at any depth."""
        return self.place < other.place <= self.place + self.inner


@dataclass(slots=True)
class Block:
    """A run of text between block tags, with its link density (`link_share`)."""

    text: str
    link_share: float
    path: Path
    container: Container


@dataclass
class Page:
    """A parsed page. Blocks are in document order; paths and containers follow their parents."""

    paths: list[Path] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    parser, pos = _PageParser(), 0
    while tag_match := _MARKUP.search(source, pos):
        parser.add_text(source[pos : tag_match.start()])
        closing, name, raw_attributes = tag_match.groups()
        pos = tag_match.end()
        if name is None or (name := name.lower()) in _IMPLIED_TAGS:
            continue
        if name in _RAW_TEXT_END_PATTERNS:
            if not (closing or raw_attributes.endswith("/")):
                pos = _RAW_TEXT_END_PATTERNS[name].search(source, pos).start()
        elif closing and name != "br":
            parser.close(name)
        else:
            parser.open(name, raw_attributes)
    parser.add_text(source[pos:])
    return parser.finish()


@dataclass(slots=True)
class _OpenElement:
    """An open element. Inline elements inherit the enclosing block's path and container."""

    name: str
    path: Path
    container: Container
    in_link: bool = False
    muted: bool = False


class _PageParser:
    def __init__(self):
        root = Path("body", None)
        self._page = Page([root], [Container(root, None)])
        self._stack = [_OpenElement("body", root, self._page.containers[0])]
        self._open_names = Counter()
        self._steps = {}
        self._pieces = []
        self._linked = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if text and not current.muted:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._linked += len(text.strip()) if current.in_link else 0
            self._after_break = self._after_break and text.isspace()

    def open(self, name: str, raw_attributes: str) -> None:
        is_block = name in LAYOUT_TAGS or name in _PROSE_TAGS
        if name == "br":
            self._break_line()
        elif name == "a":
            self.close(name)
        elif is_block:
            self._end_block()
            while (
                tag := self._stack[-1].path.tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_TAGS.get(name, ()):
                self.close(tag)
        if name in _VOID_TAGS or (
            not is_block and name != "a" and raw_attributes.endswith("/")
        ):
            return

        parent = self._stack[-1]
        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        words = _class_and_id_words(name, attributes)
        is_boilerplate, is_suspect, _ = flags = _classify_element(
            name, attributes, words, parent.path
        )
        is_heading_anchor = parent.path.tag in HEADING_TAGS and attributes.get(
            "href", ""
        ).startswith("#")
        in_link = parent.in_link or (
            name == "a" and "href" in attributes and not is_heading_anchor
        )
        element = _OpenElement(
            name, parent.path, parent.container, in_link, parent.muted
        )
        if is_block:
            element.path = self._path(parent.path, name, words, flags)
        else:
            # Inside prose, a class such as `comment` or `share` is only used for styling.
            element.muted |= is_boilerplate or (
                is_suspect and parent.path.tag not in _PROSE_TAGS
            )
        if name in LAYOUT_TAGS:
            index = len(self._page.containers)
            element.container = Container(element.path, parent.container, index)
            self._page.containers.append(element.container)
        self._stack.append(element)
        self._open_names[name] += 1

    def close(self, name: str) -> None:
        if name == "p":
            self._end_block()
        open_count = self._open_names[name]
        while open_count and self._open_names[name] == open_count:
            if self._stack[-1].path is not self._stack[-2].path:
                self._end_block()
            self._open_names[self._stack.pop().name] -= 1

    def finish(self) -> Page:
        self._end_block()
        for container in reversed(self._page.containers[1:]):
            container.parent.blocks += container.blocks
            container.parent.inner += container.inner + 1
        return self._page

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            current = self._stack[-1]
            link_density = min(self._linked / len(text), 1.0)
            self._page.blocks.append(
                Block(text, link_density, current.path, current.container)
            )
            current.container.blocks += 1
        self._pieces, self._linked = [], 0

    def _path(
        self, parent: Path, tag: str, words: frozenset[str], flags: tuple[bool, ...]
    ) -> Path:
        key = (parent, tag, words, flags)
        is_unnamed = tag in ("div", "td") and not words
        if is_unnamed or key not in self._steps:
            is_boilerplate, is_suspect, is_declared = flags
            inherited_flags = (
                is_declared or parent.declared,
                tag == "article" or parent.in_article,
            )
            self._steps[key] = Path(
                tag, parent, is_boilerplate, is_suspect, *inherited_flags, is_unnamed
            )
            self._page.paths.append(self._steps[key])
        return self._steps[key]


def _class_and_id_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize an element's classes and id, dropping digits so that `post-7` matches `post-8`."""
    names = attributes.get("class", "").split()
    # Skip heading ids, which are generated from the heading text.
    names += (
        [attributes["id"]] if "id" in attributes and tag not in HEADING_TAGS else []
    )
    semantic_names = " ".join(
        name for name in names if not _MODIFIER_CLASS.search(name)
    )
    return frozenset(map(str.lower, _NAME_WORD.findall(semantic_names)))


def _classify_element(
    tag: str, attributes: dict[str, str], words: frozenset[str], parent_path: Path
) -> tuple[bool, bool, bool]:
    """Return whether the element is boilerplate, suspected boilerplate, and declared main content.

    An article's own header is not treated as boilerplate.
    """
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag == "header" and not parent_path.declared)
        or is_hidden
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
    belongs_to_article = parent_path.declared or not words.isdisjoint(
        ("article", "entry", "post", "story")
    )
    is_suspect = (
        tag == "form"
        or (tag == "article" and parent_path.in_article)
        or ("header" in words and not belongs_to_article and tag not in HEADING_TAGS)
        or (not words.isdisjoint(_BOILERPLATE_WORDS) and tag != "main")
    )
    has_main_attribute = role == "main" or attributes.get("itemprop") == "articleBody"
    return is_boilerplate, is_suspect, tag in ("article", "main") or has_main_attribute
