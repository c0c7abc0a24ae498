"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page's tags and text.  Text is gathered
in blocks (the lines of the page as a reader sees them); parts that are marked
as menus, adverts, forms and the like are left out.  The ratio of text to tags
of each block, smoothed with a Gaussian over its neighbours and split by
two-means clustering, tells dense text from link lists.  The innermost element
that holds nearly all dense text is the content region, and all its blocks are
kept, short ones included.  Dense text outside it is kept too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmwatch.llm.rows import annotate

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template "
    "textarea".split()
)
_BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li main ol "
    "p pre section summary table tbody tfoot thead tr ul".split()
)
#: Blocks that are a part of a text, never the region that holds it.
_LINES = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p summary tr".split())
_ARTICLES = frozenset(("article", "main"))
_LABELS = (
    r"ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|notification|pagination|popup|promo\w*|related|share|sharing|sidebar|site-header|social|"
    r"sponsor\w*|subscribe|toolbar|widget"
)
_NOT_CONTENT = re.compile(rf"(?:^|[\s_-])(?:{_LABELS})(?:$|[\s_-])", re.IGNORECASE)
#: Within an article a class like "share-prices" names its subject; only these endings leave a word a label.
_LABEL_IN_ARTICLE = re.compile(
    rf"(?:^|\s)(?:[\w-]*[_-])?(?:{_LABELS})(?:[_-](?:area|bar|block|box|buttons?|container|content|form|group|icons?|inner|item|"
    r"links?|list|panel|section|signup|slot|text|unit|wrap|wrapper|\d+))*(?:$|\s)",
    re.IGNORECASE,
)
#: Elements whose end tag may be missing: which open ones a new one ends, and where the search for them stops.
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table", "thead", "tbody", "tfoot")),
}
_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())


class Blocks(HTMLParser):
    """Collects (path of open elements, tag, pieces of text with their innermost labelled element, tags) for each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[int, ...], str, list[tuple[str, int]], int]] = []
        #: Tag, whether its content is skipped, whether it is in ``path``, whether it is in ``labels``.
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.names: Counter[str] = Counter()
        self.path: list[int] = []
        #: Open elements whose class or id suggests a menu, advert or the like; the one around each; those with an article.
        self.labels: list[int] = []
        self.around: dict[int, int] = {}
        self.holders: set[int] = set()
        self.articles: set[int] = set()
        self.skipping = 0
        self.count = self.tags = 0
        self.parts: list[tuple[str, int]] = []
        self.tag = ""

    def end_block(self) -> None:
        if any(piece.strip() for piece, _ in self.parts):
            self.found.append((tuple(self.path), self.tag, self.parts, self.tags))
        self.parts, self.tags, self.tag = [], 0, ""

    def _leave(self, places: int) -> None:
        for _ in range(places):
            name, skipped, in_path, labelled = self.open.pop()
            self.names[name] -= 1
            self.skipping -= skipped
            if in_path:
                self.path.pop()
            if labelled:
                self.labels.pop()

    def _end_open(self, ended: tuple[str, ...], within: Collection[str]) -> None:
        """End the innermost open element named in ``ended``, unless one of ``within`` is opened inside it."""
        if not any(self.names[name] for name in ended):
            return
        for back, (name, *_) in enumerate(reversed(self.open), 1):
            if name in ended:
                self._leave(back)
                break
            if name in within:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "body":
            self._leave(len(self.open))
        if tag in _BLOCKS or tag in _LEFT_OUT:
            self.end_block()
            self._end_open(("p",), _BLOCKS)
            self.tag = tag
        elif tag in ("br", "td", "th"):
            self._add(" ")
        if tag in _ENDS:
            self._end_open(*_ENDS[tag])
        if tag in _VOID or tag == "p" and not attrs:
            return
        named = dict(attrs)
        label = f"{named.get('class') or ''} {named.get('id') or ''}"
        in_article = bool(self.articles.intersection(self.path))
        left_out = (tag in _LEFT_OUT and not (tag == "header" and in_article)) or (
            tag not in _ARTICLES and tag != "body" and named.get("role") in _ROLES
        )
        if left_out or "hidden" in named:
            self.skipping += 1
            self.names[tag] += 1
            self.open.append((tag, True, False, False))
            return
        self.count += 1
        suspect = bool((_LABEL_IN_ARTICLE if in_article else _NOT_CONTENT).search(label))
        in_path = tag in _BLOCKS and tag not in _LINES
        if in_path:
            if tag in _ARTICLES or named.get("role") == "main":
                self.articles.add(self.count)
                if not suspect and not self.skipping:
                    self.holders.update(self.labels)
            self.path.append(self.count)
        labelled = suspect and tag not in _ARTICLES and tag != "body"
        if labelled:
            self.around[self.count] = self.labels[-1] if self.labels else 0
            self.labels.append(self.count)
        self.names[tag] += 1
        self.open.append((tag, False, in_path, labelled))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in _BLOCKS or tag in _LEFT_OUT:
            self.end_block()
        for back, (name, *_) in enumerate(reversed(self.open if self.names[tag] else []), 1):
            if name == tag:
                self._leave(back)
                break
            if name in _BLOCKS and tag not in _BLOCKS and tag not in _LEFT_OUT:
                break  # a stray end of an inline element closes no block

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self._add(data)

    def _add(self, text: str) -> None:
        self.parts.append((text, self.labels[-1] if self.labels else 0))

    def content(self) -> list[tuple[tuple[int, ...], str, str, int]]:
        """The blocks with their text, without labelled elements.

        A labelled element stays if an article lies in it or it holds most of
        the dense text: then the label is that of a wrapper around the content.
        Beside an article elsewhere, that takes nine tenths in several blocks,
        which an advert or the readers' comments seldom have.
        """
        if not self.around or not self.found:
            return _with_text(self.found, set())
        held = dict.fromkeys(self.around, 0)
        places: dict[int, set[int]] = {label: set() for label in self.around}
        total = 0
        dense = dense_blocks(_ratios(_with_text(self.found, set())))
        for place in np.flatnonzero(dense).tolist():
            for piece, label in self.found[place][2]:
                size = len(piece.strip())
                total += size
                if label and size:
                    held[label] += size
                    places[label].add(place)
        for label in sorted(held, reverse=True):  # inner elements come after those around them
            if self.around[label]:
                held[self.around[label]] += held[label]
                places[self.around[label]] |= places[label]
        dropped: set[int] = set()
        for label, around in self.around.items():
            wraps = len(places[label]) > 1 and held[label] >= 0.9 * total if self.articles else 2 * held[label] > total
            if around in dropped or not (wraps or label in self.holders):
                dropped.add(label)
        return _with_text(self.found, dropped)


def _with_text(found: list, dropped: set[int]) -> list[tuple[tuple[int, ...], str, str, int]]:
    texts = [" ".join("".join(piece for piece, label in parts if label not in dropped).split()) for _, _, parts, _ in found]
    return [(path, tag, text, tags) for (path, tag, _, tags), text in zip(found, texts, strict=True) if text]


def _ratios(blocks: list[tuple[tuple[int, ...], str, str, int]]) -> np.ndarray:
    return np.array([len(text) / (1 + tags) for _, _, text, tags in blocks])


def dense_blocks(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Which blocks are dense text: smoothed ratios split by two-means clustering."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    threshold = smooth.mean()
    for _ in range(20):
        low, high = smooth[smooth < threshold], smooth[smooth >= threshold]
        moved = (low.mean() + high.mean()) / 2 if len(low) and len(high) else threshold
        if moved == threshold:
            break
        threshold = moved
    return smooth >= threshold


def main_text(html: str | None, most: float = 0.9) -> str:
    """The content blocks of a page in order, one per line; empty if there are none.

    Within a block white space becomes one space.  The region is the innermost
    element with at least ``most`` of the dense text, widened to the article or
    main part around it if the page marks one, and else joined by the heading
    before it.  All dense text elsewhere is kept too.
    """
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.content()
    if not blocks:
        return ""
    dense = dense_blocks(_ratios(blocks))
    weights: dict[int, int] = {}
    for (path, _, text, _), is_dense in zip(blocks, dense, strict=True):
        for element in path if is_dense else ():
            weights[element] = weights.get(element, 0) + len(text)
    total = sum(len(b[2]) for b, is_dense in zip(blocks, dense, strict=True) if is_dense)
    region = max((e for e, w in weights.items() if w >= most * total), default=0)
    # An article or main part around the region belongs to it as a whole.
    around = next((path[: path.index(region) + 1] for path, *_ in blocks if region in path), ())
    region = next((e for e in around if e in parser.articles), region)
    around = around[: around.index(region)] if around else ()
    # Dense text elsewhere is content too, with what else its own article or element holds.
    others = {
        next((e for e in path if e in parser.articles), path[-1])
        for (path, *_), is_dense in zip(blocks, dense, strict=True) if is_dense and path
    }.difference(around)
    inside = [i for i, (path, *_) in enumerate(blocks) if not region or region in path or dense[i] or others.intersection(path)]
    before = () if region in parser.articles else range(inside[0] - 1, -1, -1)
    first = next((i for i in before if blocks[i][1] == "h1"), None)
    return "\n".join(blocks[i][2] for i in ([] if first is None else [first]) + inside)


def extract_main_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns in ``keep``, default all) and ``result`` (``text``, ``n_chars``) of each page's ``html``."""

    def worker():
        def extract(rows: pa.StructArray) -> list[list]:
            texts = [main_text(html) for html in rows.field("html").to_pylist()]
            return [texts, [len(t) for t in texts]]

        return extract

    return annotate(pages, worker, "text string, n_chars long", keep)
