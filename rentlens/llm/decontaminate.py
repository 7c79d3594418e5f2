"""Find and remove benchmark passages in documents with a suffix automaton.

The words of all test items fill one generalised suffix automaton.  Documents are
streamed through it word by word; where the longest match reaches ``window``
words (or a whole shorter item), the words matched are hit.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z
lower-cased.  Null texts have no words.  Items of equal text are all reported;
items without an id mark words but are not listed.  Items are gathered in automata
of at most ``shard_words`` words, broadcast one by one, so memory is bounded
however large the benchmark is; the documents are streamed once through each.
"""

from __future__ import annotations

import re
import zlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import new_work_dir
from rentlens.sources.tables import number_rows

WINDOW = 10
SHARD_WORDS = 1_000_000
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_ASCII = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SCAN_SCHEMA = "doc_id long, text_hash long, n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_ASCII).split()


class SuffixAutomaton:
    """All word sequences of the added items, with the items that hold each window."""

    def __init__(self, window: int = WINDOW):
        self.window, self.vocabulary = window, {}
        self.step, self.link, self.length = [{}], [-1], [0]
        self.owners: dict[int, set[str]] = {}  # of the state that holds a window
        self.short: dict[int, list[tuple[int, str | None]]] = {}  # whole items below the window

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        self.step.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        new, at = len(self.step) - 1, last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.step[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the shorter sequences that end in ``known`` by way of ``at`` a state of their own."""
        self.step.append(dict(self.step[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        copy = self.link[known] = len(self.step) - 1
        while at >= 0 and self.step[at].get(word) == known:
            self.step[at][word] = copy
            at = self.link[at]
        return copy

    def build(self, items: list[tuple[str | None, list[bytes]]]) -> SuffixAutomaton:
        coded = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for name, words in coded:
            if 0 < len(words) < self.window:
                self.short.setdefault(self._holder(self._walk(words), len(words)), []).append((len(words), name))
                continue
            state = 0
            for i, word in enumerate(words):
                state = self.step[state][word]
                if i + 1 >= self.window:
                    self.owners.setdefault(self._holder(state, self.window), set()).add(name)
        # The nearest state up the links, itself included, where a short item ends.
        self.above = [0] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.above[state] = state if state in self.short else self.above[self.link[state]]
        return self

    def _walk(self, words: list[int]) -> int:
        return reduce(lambda state, word: self.step[state][word], words, 0)

    def _holder(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit spans of word positions (last inclusive), and the items whose windows occur."""
        step, link, size, window, above = self.step, self.link, self.length, self.window, self.above
        spans: list[list[int]] = []
        items: set[str | None] = set()
        state = length = 0

        def hit(first: int, last: int) -> None:
            while spans and first <= spans[-1][1] + 1:
                first = min(first, spans.pop()[0])
            spans.append([first, last])

        for i, word in enumerate(map(self.vocabulary.get, words)):
            if word is None:
                state = length = 0
                continue
            follow = step[state].get(word)
            while follow is None and state:
                state = link[state]
                length = size[state]
                follow = step[state].get(word)
            if follow is None:
                continue
            state, length = follow, length + 1
            if length >= window:
                hit(i - window + 1, i)
                items |= self.owners.get(self._holder(state, window), set())
            at = above[state]
            while at > 0:
                for n, name in self.short[at]:
                    if at != state or length >= n:
                        hit(i - n + 1, i)
                        items.add(name)
                at = above[link[at]]
        return spans, items - {None}


def _automata(items: DataFrame, window: int, shard_words: int):
    """Automata of at most ``shard_words`` words (or one longer item) over (item_id, text)."""
    held, size = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(text)
        if held and size + len(words) > shard_words:
            yield SuffixAutomaton(window).build(held)
            held, size = [], 0
        held.append((name, words))
        size += len(words)
    yield SuffixAutomaton(window).build(held)


def _scan_with(docs: DataFrame, automaton) -> DataFrame:
    def rows(batches):
        scan = automaton.value.scan
        for batch in batches:
            out = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                spans, items = scan(words)
                out.append((zlib.crc32(b" ".join(words)), len(words), [{"first": a, "last": b} for a, b in spans], sorted(items)))
            hashes, n, spans, items = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hashes, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text_hash", "n_words", "spans", "items"])

    return docs.mapInArrow(rows, SCAN_SCHEMA)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, n_words, spans, items) of every document.

    ``spans`` are disjoint runs of hit word positions, ``items`` the sorted ids of
    the test items whose windows occur.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    scans = [_scan_with(docs, context.broadcast(a)) for a in _automata(items, window, shard_words)]
    if len(scans) == 1:
        return scans[0].drop("text_hash")
    positions = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    rows = reduce(DataFrame.union, scans).groupBy("doc_id", "text_hash", "n_words").agg(
        F.count("*").alias("n"), F.array_sort(F.array_distinct(F.flatten(F.collect_list(positions)))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    # Neighbouring positions form one span, as with a single automaton.
    firsts = F.filter("hit", lambda x, i: F.coalesce(F.get("hit", i - 1) != x - 1, F.lit(True)))
    lasts = F.filter("hit", lambda x, i: F.coalesce(F.get("hit", i + 1) != x + 1, F.lit(True)))
    spans = F.zip_with(firsts, lasts, lambda first, last: F.struct(first.alias("first"), last.alias("last")))
    return rows.select("doc_id", "n_words", spans.alias("spans"), "items",
                       F.explode(F.sequence(F.lit(1), (F.col("n") / len(scans)).cast("int"))).alias("copy")).drop("copy")


def hit_words(spans: str = "spans") -> Column:
    """Number of words in disjoint ``spans``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5,
                    shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` without hit spans, and without documents of which more than ``max_coverage`` of the words are hit.

    All columns are kept; ``text`` loses the characters from the first to the last
    word of each span.  Spans of all automata are found on the whole text and merged
    before a document is judged and cut, so the result does not depend on ``shard_words``.
    """
    spark = docs.sparkSession
    automata = [spark.sparkContext.broadcast(a) for a in _automata(items, window, shard_words)]
    if len(automata) == 1:
        return docs.mapInArrow(_cutter(docs.columns.index("text"), max_coverage, automata[0]), docs.schema)
    # Each automaton has tasks of its own, so that no worker holds several; rows are told apart by number.
    frame = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    frame = number_rows(frame, new_work_dir(spark, "benchmark-passages"))
    texts = frame.select(F.col("row_number").alias("doc_id"), F.col("doc.text").alias("text"))
    hits = reduce(DataFrame.union, [_scan_with(texts, a).where(F.size("spans") > 0) for a in automata])
    hits = hits.groupBy(F.col("doc_id").alias("row_number")).agg(F.flatten(F.collect_list("spans")).alias("hits"))
    found = frame.join(hits, "row_number", "left").select("doc.*", "hits")
    return found.mapInArrow(_cutter(docs.columns.index("text"), max_coverage), docs.schema)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans, in order, of the positions that any of ``spans`` covers."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            first, last = merged[-1][0], max(merged.pop()[1], last)
        merged.append((first, last))
    return merged


def _cutter(at: int, max_coverage: float, automaton=None):
    """Cuts the text in column ``at`` by the spans of ``automaton``, or by those in a last column, which goes."""

    def rows(batches):
        for batch in batches:
            texts, keep = [], []
            hits = [None] * len(batch) if automaton else batch.column(batch.num_columns - 1).to_pylist()
            for text, hit in zip(batch.column(at).to_pylist(), hits):
                words = words_of(text) if automaton or hit else []
                spans = automaton.value.scan(words)[0] if automaton else merge_spans(
                    [(s["first"], s["last"]) for s in hit or []])
                keep.append(sum(b - a + 1 for a, b in spans) <= max_coverage * len(words))
                if spans and keep[-1]:
                    places, parts, done = [m.span() for m in WORD.finditer(_lower_marks(text))], [], 0
                    for a, b in spans:
                        parts.append(text[done:places[a][0]])
                        done = places[b][1]
                    text = "".join(parts) + text[done:]
                texts.append(text)
            if not automaton:
                batch = batch.select(range(batch.num_columns - 1))
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).filter(
                pa.array(keep, pa.bool_()))

    return rows


def _lower_marks(text: str) -> str:
    """``text`` with A-Z lower-cased, so that letters of either case match ``WORD``."""
    return text.translate({c: c + 32 for c in range(65, 91)})
