"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of the test items are compiled into one automaton that
recognises every run of item words.  Training texts are streamed through it
word by word; the longest match ending at each word tells whether a window of
test words occurs there.  Automata are bounded: items are dealt into blocks of
about ``block_words`` words, and texts are streamed once per block.  A task builds
each block's automaton and leaves it in the shared folder for the scanning tasks.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.rows import annotate, read_file, shared_folder, utf8, write_file
from firmwatch.sources.store import durable

#: ASCII letters and digits and every non-ASCII byte belong to words, the rest separates them.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)
) + bytes(range(0x80, 0x100))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: The same words in column functions.
_WORD_CHARS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def match_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """Every run of words of a set of items, with the items that hold it.

    A state stands for runs that end at the same places; ``link`` leads to the
    state of the longest shorter suffix.  A window is ``window`` consecutive
    item words, or a whole item that has fewer.
    """

    def __init__(self, window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        self.shortest = window
        self.n_words = 0

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """Give the runs of ``target`` that extend ``state`` a state of their own."""
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, symbol: int) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][symbol]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, symbol, target)
        return new

    def add(self, words: list[bytes]) -> None:
        state = 0
        for word in words:
            state = self._extend(state, self.ids.setdefault(word, len(self.ids)))
        self.n_words += len(words)
        if words:
            self.shortest = min(self.shortest, len(words))

    def own(self, item: str, words: list[bytes]) -> None:
        """Note which states an item's windows end in; call after every ``add``."""
        state = 0
        for word in words:
            state = self.next[state][self.ids[word]]
            if self.length[state] >= self.window:
                self.owners.setdefault(state, set()).add(item)
        if 0 < len(words) < self.window:
            self.whole.setdefault(state, set()).add(item)

    def finish(self) -> SuffixAutomaton:
        """Index the states below each one and the nearest whole short item above it."""
        self.children: dict[int, list[int]] = {}
        for state, link in enumerate(self.link):
            if link > 0 and self.length[link] >= self.window:
                self.children.setdefault(link, []).append(state)
        self.short_above = [0] * len(self.link)
        if self.whole:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                self.short_above[state] = state if state in self.whole else self.short_above[self.link[state]]
        self.items_at: dict[int, frozenset[str]] = {}
        return self

    def _items(self, state: int) -> frozenset[str]:
        """Items that hold the runs of a state: its own and those of all states below."""
        if state not in self.items_at:
            found, todo = set(), [state]
            while todo:
                below = todo.pop()
                found |= self.owners.get(below, set())
                todo += self.children.get(below, [])
            self.items_at[state] = frozenset(found)
        return self.items_at[state]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside any occurring window, and the items with such windows."""
        symbols = list(map(self.ids.get, words))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        start, n = 0, len(symbols)
        while start < n:
            # No match crosses a word that no item has, and none fits a run shorter than every window.
            try:
                end = symbols.index(None, start)
            except ValueError:
                end = n
            if end - start >= self.shortest:
                self._scan_run(symbols, start, end, spans, items)
            start = end + 1
        return merge_spans(spans), items

    def _scan_run(self, symbols: list, start: int, end: int, spans: list, items: set[str]) -> None:
        following, link, lengths = self.next, self.link, self.length
        state = matched = 0
        for i in range(start, end):
            symbol = symbols[i]
            while state and symbol not in following[state]:
                state = link[state]
                matched = lengths[state]
            state = following[state].get(symbol, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                at = state
                while lengths[link[at]] >= self.window:
                    at = link[at]
                items |= self._items(at)
                spans.append((i + 1 - self.window, i + 1))
            if self.whole:
                # A state's longest run may be longer than the match, its suffixes are not.
                short = self.short_above[state if lengths[state] <= matched else link[state]] if state else 0
                while short:
                    items |= self.whole[short]
                    spans.append((i + 1 - lengths[short], i + 1))
                    short = self.short_above[link[short]]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def build_automata(items: DataFrame, window: int, block_words: int) -> list[str]:
    """Build an automaton per block of items; the paths of their files in the shared folder.

    Each item goes whole to the block that its hash names.  Without any item
    text there is no block.
    """
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    rows = items.select(item, "text").where("text is not null").distinct()
    n_words = rows.agg(F.sum(F.regexp_count("text", F.lit(_WORD_CHARS)))).first()[0] or 0
    blocks = -(-n_words // block_words)
    if not blocks:
        return []
    folder = shared_folder(items.sparkSession, "automata")

    def build(block: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(window)
        parts = [(item, match_words(text.encode())) for item, text in zip(*block.select(["item", "text"]).to_pydict().values(), strict=True)]
        for _, words in parts:
            automaton.add(words)
        for item, words in parts:
            automaton.own(item, words)
        path, out = write_file(folder, "automaton")
        with out:
            out.write(pickle.dumps(automaton.finish()))
        return pa.table({"path": [path]})

    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return [r.path for r in rows.groupBy(block.alias("block")).applyInArrow(build, "path string").collect()]


@lru_cache(maxsize=1)
def load_automaton(path: str) -> SuffixAutomaton:
    """Read an automaton; a Python worker keeps the last one for its next tasks."""
    with read_file(path) as source:
        return pickle.loads(source.read())


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given spans of words and what stands between their words."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 1_000_000, keep: list[str] | None = None
) -> DataFrame:
    """Find the words of each text that lie inside an occurring test window.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``.  Returns
    ``row`` (the columns in ``keep``, default all) and ``result``: ``n_words``,
    ``n_hit``, ``item_ids`` (distinct, sorted as strings) and ``spans`` (flat
    start and end word positions).  Null and empty texts have no words; null
    items match nothing; repeated rows each get their own result.
    """
    schema = "n_words long, n_hit long, item_ids array<string>, spans array<long>"

    def scanner(path: str | None, earlier: bool) -> Callable[[], Callable[[pa.StructArray], list[list]]]:
        def worker():
            found = load_automaton(path) if path else SuffixAutomaton(window).finish()

            def scan(rows: pa.StructArray) -> list[list]:
                if earlier:
                    before = rows.field("result").to_pylist()
                    rows = rows.field("row")
                out: list[list] = [[], [], [], []]
                for i, text in enumerate(utf8(rows)):
                    words = match_words(text)
                    spans, ids = found.scan(words)
                    if earlier:
                        flat = before[i]["spans"]
                        spans = merge_spans(spans + list(zip(flat[::2], flat[1::2], strict=True)))
                        ids |= set(before[i]["item_ids"])
                    row = (len(words), sum(b - a for a, b in spans), sorted(ids), [x for s in spans for x in s])
                    for column, value in zip(out, row, strict=True):
                        column.append(value)
                return out

            return scan

        return worker

    first, *others = build_automata(items, window, block_words) or [None]
    hits = annotate(docs, scanner(first, False), schema, None if others else keep)
    for path in others:
        again = annotate(durable(hits), scanner(path, True), schema, ["row"])
        hits = again.select("row.row", "result")
    if keep is not None:
        hits = hits.select(F.struct(*[F.col("row").getField(c).alias(c) for c in keep]).alias("row"), "result")
    return hits


def is_contaminated(result: str = "result", words_per_hit: int = 20) -> F.Column:
    """Whether at least one word in ``words_per_hit`` lies inside a test window."""
    hit = F.col(f"{result}.n_hit")
    return (hit > 0) & (hit * words_per_hit >= F.col(f"{result}.n_words"))


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 13, words_per_hit: int = 20, cut_spans: bool = False
) -> DataFrame:
    """Drop the texts that test items cover beyond the limit; the rest keep all their columns.

    With ``cut_spans`` the windows found in the remaining texts are cut out of
    them; otherwise these texts stay as they are.
    """
    hits = benchmark_hits(docs, items, window).where(~is_contaminated(words_per_hit=words_per_hit))
    if not cut_spans:
        return hits.select("row.*")

    def worker():
        def cut(rows: pa.StructArray) -> list[list]:
            spans = rows.field("result").field("spans").to_pylist()
            texts = rows.field("row").field("text").to_pylist()
            pairs = [list(zip(s[::2], s[1::2], strict=True)) for s in spans]
            return [[cut_words(t.encode(), p).decode() if p else t for t, p in zip(texts, pairs, strict=True)]]

        return cut

    cleaned = annotate(hits, worker, "text string", ["row"]).select("row.row", "result")
    return cleaned.select(F.col("row").withField("text", F.col("result.text")).alias("row")).select("row.*")
