"""Parse an HTML page into text blocks, each with its tag path."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from seamline.llm.html_marks import is_hidden, has_boilerplate_marker

# Elements whose content is never rendered as text, void elements, and elements that start a new block.
NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# A start tag implicitly closes the elements listed for it, as long as they are the innermost open blocks.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Standard inline elements and document structure elements. Any other tag is treated as *unknown*.
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp
    small span strike strong sub sup time tt u var""".split()
)
DOCUMENT_TAGS = {"body", "head", "html"}

MAX_LINK_SHARE = 0.6

_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？،؟।]")


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of elements reached from the body through the same tags and classes.

    An ``anonymous`` container differs from its siblings only by position, so each gets its own path.
    An ``inline`` element interrupts the enclosing block without ending it.
    """

    tag: str
    parent: TagPath | None
    marked: bool = False
    anonymous: bool = False
    inline: bool = False
    n_elements: int = 0
    children: dict[tuple, TagPath] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    path: TagPath
    text: str
    n_link_chars: int


@dataclass(slots=True)
class PathStats:
    """Aggregate statistics for the blocks of one tag path."""

    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the blocks in document order and all tag paths, parents first. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    # HTMLParser fails on character references with thousands of digits, and is slow on unterminated tags or quotes.
    parser.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html) + """<!--'"-->""")
    parser.close()
    parser.end_block()
    return parser.blocks, parser.paths


def compute_path_stats(blocks: list[Block]) -> dict[TagPath, PathStats]:
    path_stats = defaultdict(PathStats)
    for block in blocks:
        stats = path_stats[block.path]
        stats.n_blocks += 1
        stats.n_chars += len(block.text)
        stats.n_link_chars += block.n_link_chars
        stats.n_marks += len(_PUNCTUATION.findall(block.text))
    return dict(path_stats)


def is_prose(path: TagPath, stats: PathStats) -> bool:
    return (
        path.tag in HEADING_TAGS or stats.n_link_chars <= MAX_LINK_SHARE * stats.n_chars
    )


def above(path: TagPath) -> frozenset[TagPath]:
    """Return the path and all its ancestors."""
    ancestors = []
    while path:
        ancestors.append(path)
        path = path.parent
    return frozenset(ancestors)


def get_subtree_paths(roots: set[TagPath], paths: list[TagPath]) -> frozenset[TagPath]:
    """Return ``roots`` and all their descendants."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return frozenset(subtree_paths)


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and their tag paths.

    Path segments are block elements, unknown elements that contain blocks, and elements marked as boilerplate.
    Other inline markup is never part of a path, whether or not it is closed.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.paths = [TagPath("body", None, n_elements=1)]
        self._path = self.paths[0]
        self._open = Counter()
        self._parts = []
        self._link_parts = []
        self._in_link = False
        self._in_code = False
        self._unseen_tag, self._unseen = None, Counter()
        # Open unknown elements that contain no block yet, and the text interrupted by an inline boilerplate element.
        self._unknown: dict[str, dict] = {}
        self._interrupted, self._n_nested = ([], []), 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attrs = dict(attrs)
        if self._unseen_tag:
            self._unseen[tag] += 1
        elif tag in BLOCK_TAGS:
            self._begin_block(tag, attrs)
        elif tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag in NON_CONTENT_TAGS or attrs and is_hidden(attrs):
            self._unseen_tag, self._unseen = tag, Counter([tag])
        elif tag in INLINE_TAGS:
            self._begin_inline(tag, attrs)
        elif self._is_marked(tag, attrs):
            self._begin_block(tag, attrs)
        else:
            self._unknown[tag] = attrs

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and (self._unseen[tag] or not self._open[tag]):
            self._unseen[tag] -= bool(self._unseen[tag])
            self._unseen_tag = (
                self._unseen_tag if self._unseen[self._unseen_tag] else None
            )
        elif tag in INLINE_TAGS:
            self._unseen_tag = None
            self._end_inline(tag)
        elif self._unknown.pop(tag, None) is None and (
            tag in BLOCK_TAGS or self._open[tag]
        ):
            self.end_block()
            self._unseen_tag, self._in_link, self._in_code, self._unknown = (
                None,
                False,
                False,
                {},
            )
            tag = (
                self._path.tag
                if tag in HEADING_TAGS and self._path.tag in HEADING_TAGS
                else tag
            )
            while self._open[tag] and self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._parts.append(data)
            if self._in_link:
                self._link_parts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._path.inline:
            self._add_block(self._path.parent, *self._interrupted)
        self._add_block(self._path, self._parts, self._link_parts)

    def _add_block(
        self, path: TagPath, parts: list[str], link_parts: list[str]
    ) -> None:
        if text := " ".join("".join(parts).split()):
            self.blocks.append(
                Block(path, text, len(" ".join("".join(link_parts).split())))
            )
        parts.clear()
        link_parts.clear()

    def _begin_block(self, tag: str, attrs: dict) -> None:
        self.end_block()
        tags_to_close = {"p", *IMPLIED_END_TAGS.get(tag, ())}
        while (
            self._path.parent if self._path.inline else self._path
        ).tag in tags_to_close:
            self._leave()
        for element in [*self._unknown.items(), (tag, attrs)]:
            self._enter(*element)
        self._unknown = {}

    def _begin_inline(self, tag: str, attrs: dict) -> None:
        """Open an inline element. Inside code, classes such as ``comment`` are syntax highlighting, not boilerplate."""
        self._in_link = "href" in attrs if tag == "a" else self._in_link
        self._in_code = self._in_code or tag == "code"
        if self._path.inline:
            self._n_nested += tag == self._path.tag
        elif (
            "class" in attrs
            and not (self._in_code or self._open["pre"])
            and self._is_marked(tag, attrs)
        ):
            self._interrupted, self._n_nested = (self._parts, self._link_parts), 0
            self._parts, self._link_parts = [], []
            self._enter(tag, attrs)

    def _end_inline(self, tag: str) -> None:
        self._in_link, self._in_code = (
            self._in_link and tag != "a",
            self._in_code and tag != "code",
        )
        if tag == self._path.tag and self._n_nested:
            self._n_nested -= 1
        elif tag == self._path.tag:
            self._add_block(self._path, self._parts, self._link_parts)
            (self._parts, self._link_parts), self._interrupted = self._interrupted, (
                [],
                [],
            )
            self._leave()

    def _is_marked(self, tag: str, attrs: dict) -> bool:
        """Check for a boilerplate marker. Ids on headings, paragraphs and inline elements are ignored as anchors."""
        if tag in HEADING_TAGS or tag in INLINE_TAGS or tag == "p":
            attrs = {} if tag == "h1" else attrs | {"id": None}
        return has_boilerplate_marker(
            tag, attrs, in_article=self._open["article"] + self._open["main"] > 0
        )

    def _enter(self, tag: str, attrs: dict) -> None:
        identifiers = (
            attrs.get("class"),
            attrs.get("role"),
            None if tag in HEADING_TAGS or tag == "p" else attrs.get("id"),
        )
        anonymous = tag in ("div", "td") and not any(identifiers)
        hidden = is_hidden(attrs)
        child_key = tag, len(self.paths) if anonymous else identifiers, hidden
        if child_key not in self._path.children:
            self.paths.append(
                TagPath(
                    tag,
                    self._path,
                    hidden or self._is_marked(tag, attrs),
                    anonymous,
                    tag in INLINE_TAGS,
                )
            )
            self._path.children[child_key] = self.paths[-1]
        self._path = self._path.children[child_key]
        self._path.n_elements += 1
        self._open[tag] += 1

    def _leave(self) -> str:
        closed_path, self._path = self._path, self._path.parent
        self._open[closed_path.tag] -= 1
        return closed_path.tag
