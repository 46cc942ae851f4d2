"""Parse HTML pages into block-level DOM trees with text leaves, and extract node features."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ordergate.llm.arrays import hash_pairs, sizes_to_offsets

HASHED_FEATURES = 1 << 15

_BLOCK_TAGS = (
    "#page #text address article aside blockquote button caption center dd details dialog div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main"
    " menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
_TAG_NUMBERS = {tag: tag_id for tag_id, tag in enumerate(_BLOCK_TAGS)}
_PAGE, TEXT = _TAG_NUMBERS["#page"], _TAG_NUMBERS["#text"]
_IGNORED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|template|noscript|svg|iframe|select|video|audio)
      (?=[\s/>]) [^>]*+ (?<!/)> .*? (?:</\1\s*>|\Z)
    | <(/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE)
_HIDDEN = re.compile(
    r"""display\s*:\s*none|\shidden(?:=|\s*/?$|\s+[\w-]+=)""", re.IGNORECASE
)
_MODIFIER = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Keywords in tags, classes, ids and roles that suggest a region type. The first matching type takes
# precedence. The weight of each hint is learned.
_HINTS = {
    "comments": "comment comments discussion disqus replies reply respond responses thread",
    "furniture": (
        "ad ads adsbygoogle advert advertisement advertising alert aside author banner breadcrumb"
        " breadcrumbs button byline complementary consent contentinfo cookie cookies copyright"
        " dialog disclaimer foot footer gdpr label legal login masthead menu meta modal nav navbar"
        " navigation newsletter notice overlay pager pagination popular popup promo rail"
        " recommended related search share sharing side sidebar signup social sponsor sponsored"
        " subscribe tags teaser toolbar topbar trending widget"
    ),
    "form": "form",
    "header": "head header",
    "article": "article content entry main post story",
}
_HINT_BITS = {
    word: 1 << i for i, words in enumerate(_HINTS.values()) for word in words.split()
}
_COMMENTS, _FURNITURE, _FORM, _, _ARTICLE = (1 << i for i in range(len(_HINTS)))


@dataclass(frozen=True)
class DomForest:
    """DOM nodes of multiple pages in document order. `levels` groups node indices by depth."""

    parents: np.ndarray
    pages: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    leaves: np.ndarray
    blocks: list[str]

    @classmethod
    def of(cls, documents: Iterable[str]) -> DomForest:
        parser = _DomParser()
        for document in documents:
            parser.read(document)
        nodes = np.array(parser.nodes, np.int64).reshape(-1, 9).T.copy()
        parents, depths, tags = nodes[:3]
        by_depth = np.argsort(depths, kind="stable")
        levels = np.split(by_depth, np.cumsum(np.bincount(depths))[:-1])
        pages = np.cumsum(tags == _PAGE) - 1
        features = _extract_features(nodes, pages, levels)
        return cls(
            parents,
            pages,
            levels,
            features,
            np.flatnonzero(tags == TEXT),
            parser.blocks,
        )


class _DomParser:
    """Builds nodes of (parent, depth, tag, hint, name hash, size, link size, is prose, inputs)."""

    def __init__(self):
        self.nodes: list[tuple] = []
        self.blocks: list[str] = []
        self._described: dict[tuple[str, str], tuple[int, int, int]] = {}

    def read(self, document: str) -> None:
        # Stack of open elements. Each entry is (tag, stack index of its block, node index of its
        # block, is inside a link, is hidden).
        self._open = [("#page", 0, len(self.nodes), False, False)]
        self._places = defaultdict(list)
        self._pieces, self._linked, self._after_break = [], 0, False
        self.nodes.append((len(self.nodes), 0, _PAGE, 0, 0, 0, 0, 0, 0))
        parts = _MARKUP.split(document.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        _, _, _, in_link, hidden = self._open[-1]
        if not hidden:
            self._pieces.append(html.unescape(text))
            self._linked += in_link and len(text.strip())
            self._after_break = self._after_break and text.isspace()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            self._stand_alone(tag)
            return
        if tag in _TAG_NUMBERS:
            self._end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[self._open[-1][1]][0] in tags_to_close:
                self._close_from(self._open[-1][1])
        elif tag == "a":
            self._end("a")
        _, index, node, in_link, hidden = self._open[-1]
        if tag in _TAG_NUMBERS:
            self._add_node(node, *self._describe(tag, attributes), 0, 0, 0, 0)
            index, node = len(self._open), len(self.nodes) - 1
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        self._places[tag].append(len(self._open))
        self._open.append(
            (tag, index, node, in_link, hidden or bool(_HIDDEN.search(attributes)))
        )

    def _stand_alone(self, tag: str) -> None:
        """Handle void tags. One <br> is whitespace; two in a row, or an <hr>, end the block."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "input":
            self._add_node(self._open[-1][2], _TAG_NUMBERS["button"], 0, 0, 0, 0, 0, 1)

    def _end(self, tag: str) -> None:
        """Handle an end tag. Inline end tags only close elements within the current block."""
        indices = self._places.get(tag)
        if indices and tag in _TAG_NUMBERS:
            self._end_block()
            self._close_from(indices[-1])
        elif indices and indices[-1] > self._open[-1][1]:
            self._close_from(indices[-1])

    def _close_from(self, index: int) -> None:
        while len(self._open) > index:
            self._places[self._open.pop()[0]].pop()

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            is_prose = block[-1] in '.!?"”。' and "©" not in block
            link_size = min(self._linked, len(block))
            self._add_node(
                self._open[-1][2], TEXT, 0, 0, len(block), link_size, is_prose, 0
            )
            self.blocks.append(block)
        self._pieces, self._linked = [], 0

    def _add_node(self, parent: int, *fields: int) -> None:
        self.nodes.append((parent, self.nodes[parent][1] + 1, *fields))

    def _describe(self, tag: str, attributes: str) -> tuple[int, int, int]:
        if (tag, attributes) not in self._described:
            names = _MODIFIER.sub("", " ".join(_NAMES.findall(attributes)))
            words = [word.lower() for word in _NAME_PARTS.findall(names)]
            hint = min(filter(None, map(_HINT_BITS.get, (tag, *words))), default=0)
            name_hash = zlib.crc32(" ".join(words).encode())
            self._described[tag, attributes] = _TAG_NUMBERS[tag], hint, name_hash
        return self._described[tag, attributes]


def _extract_features(
    nodes: np.ndarray, pages: np.ndarray, levels: list[np.ndarray]
) -> np.ndarray:
    """Return hashed features, with one row per feature template and one column per node."""
    parents, depths, tags, hints, name_hashes, sizes, link_sizes, is_prose, inputs = (
        nodes
    )
    index = np.arange(len(tags))
    is_text = tags == TEXT
    roots = levels[0]
    stops = index + 1
    for level in reversed(levels[1:]):
        np.maximum.at(stops, parents[level], stops[level])

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[stops] - prefix_sums[:-1]

    def page_argmax(scores: np.ndarray) -> np.ndarray:
        """For each node, return its page's first top-scoring node (the root if all score 0)."""
        is_max = scores == np.maximum.reduceat(scores, roots)[pages]
        return np.minimum.reduceat(np.where(is_max, index, len(index)), roots)[pages]

    def encode_position(anchors: np.ndarray, max_depth: int) -> np.ndarray:
        """Encode position relative to the anchor: 0 no anchor, 1 ancestor, 2 before, 3 after, or
        4 plus the capped relative depth for nodes in the anchor's subtree."""
        cases = [
            tags[anchors] == _PAGE,
            (index < anchors) & (anchors < stops),
            index < anchors,
        ]
        depth_code = 4 + np.minimum(depths - depths[anchors], max_depth)
        return np.select([*cases, index >= stops[anchors]], [0, 1, 2, 3], depth_code)

    size = subtree_sum(sizes)
    num_blocks = subtree_sum(is_text)
    is_h1 = tags == _TAG_NUMBERS["h1"]
    # An element containing the article and most of the page is a wrapper, regardless of its name.
    is_wrapper = (2 * size > size[roots][pages]) & (
        subtree_sum(is_h1 | (hints == _ARTICLE)) > 0
    )
    hints = np.where(is_wrapper, hints & ~(_FURNITURE | _FORM), hints)
    path_hints = hints.copy()
    nearest_hint = hints.copy()
    for level in levels[1:]:
        path_hints[level] |= path_hints[parents[level]]
        nearest_hint[level] = np.where(
            hints[level] > 0, hints[level], nearest_hint[parents[level]]
        )
    is_boilerplate = (path_hints & (_COMMENTS | _FURNITURE | _FORM)) > 0
    prose = np.where(is_boilerplate, 0, sizes - link_sizes)
    subtree_prose = subtree_sum(prose)
    # Three anchors per page: the element with the most prose in its own paragraphs (core), the
    # deepest one containing a headline plus other prose (story), and the article-hinted one with
    # the most prose (article).
    direct_prose = np.bincount(parents, prose, len(tags))
    is_container = (num_blocks > 1) | np.isin(
        tags, [_TAG_NUMBERS[tag] for tag in ("div", "td")]
    )
    child_prose = np.bincount(
        parents, np.where(num_blocks == 1, direct_prose, 0), len(tags)
    )
    core_pos = encode_position(
        page_argmax(np.where(is_container, direct_prose + child_prose, 0)), 4
    )
    is_headline = is_h1 & (subtree_prose > 0)
    has_story = (subtree_sum(is_headline) > 0) & (
        subtree_sum(prose * is_prose * ~is_headline[parents]) > 0
    )
    story_pos = encode_position(page_argmax(np.where(has_story, depths, 0)), 5)
    article_pos = encode_position(
        page_argmax(np.where(hints == _ARTICLE, subtree_prose, 0)), 0
    )

    log_size = np.frexp(np.minimum(size, 1024))[1]
    link_density = -(-4 * subtree_sum(link_sizes) // np.maximum(size, 1))
    templates = [
        (tags,),
        (tags, tags[parents]),
        (name_hashes,),
        (hints,),
        (nearest_hint, is_text),
        (path_hints,),
        (is_boilerplate, is_text),
        (nearest_hint, tags[parents], is_text),
        (log_size, is_text),
        (link_density, is_text),
        (link_density[parents[parents]], is_text),
        (5 * subtree_prose // np.maximum(subtree_prose[roots][pages], 1), is_text),
        (
            2 * subtree_sum(is_prose) // np.maximum(num_blocks, 1),
            np.minimum(num_blocks, 3),
        ),
        (subtree_sum(inputs) > 0, log_size // 3),
        (core_pos, is_text),
        (story_pos, is_text),
        (article_pos, is_text),
        (np.minimum(core_pos, 4), np.minimum(story_pos, 4), article_pos),
    ]
    hashed = np.empty((len(templates), len(tags)), np.int64)
    for row, parts in enumerate(templates):
        packed = sum(part.astype(np.int64) << 8 * i for i, part in enumerate(parts))
        hashed[row] = hash_pairs(packed.view(np.uint64), row + 1) & (
            HASHED_FEATURES - 1
        )
    return hashed
