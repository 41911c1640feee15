"""Group words that differ by one letter, to find misspellings of frequent words.

One edit adds a letter, removes one, or does both; so of two such words each
has at most one letter too many and one too few. Words are arranged in a trie
by how often they have the first letter group, the second, and so on. A search
for a word's neighbours goes down the trie and may deviate once upwards and
once downwards; the words at the leaves it reaches are compared letter by
letter.

The trie is dealt over the cluster: nodes above many words form its small top,
which every task has, and each subtree below belongs to one task. Searches walk
the top where a word is, then go on in the subtrees that they have reached.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.session import checkpoint

RUN = re.compile("[A-Za-zÀ-ÿ]+")
# One level of the trie each; letters that split words well come first, and the last level counts all others.
LETTERS = "eanirstoldcumphgbvfyzwkjxq"
LEVELS = len(LETTERS) + 4
# Counts take two bits each in a word's shape. Larger ones count as 3, which only adds candidates.
_BITS, _MOST = 2, 3
# Nodes above more words than this belong to the top of the trie, which ends after TOP_LEVELS.
SUBTREE_WORDS = 50_000
TOP_LEVELS = 12
HELD_WORDS = 200_000
_QUERIES, _PAIRS = 20_000, 1_000_000
_WIDTH = 24
_SHAPED = "word string, n bigint, shape bigint"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) of all letter runs in whole texts, with A-Z in lower case. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(RUN.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(held) > HELD_WORDS:
                    yield _words(held)
                    held = Counter()
        yield _words(held)

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _words(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())],
                                      ["word", "n"])


def spelling_forms(words: DataFrame, ratio: float = 5, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """Add to distinct ``words(word, n)`` which more frequent word each may be a variant of.

    Two words are near if one inserted, deleted or replaced code point turns
    one into the other. Returns ``word``, ``form`` (the most frequent near word,
    the first in code-point order among equals, if it is at least ``ratio``
    times as frequent), ``root`` (the end of the chain of forms; the word itself
    without one), ``n``, ``n_near`` and ``form_n``. Null words are left out.
    """
    words = checkpoint(words.select("word", "n").filter("word IS NOT NULL").mapInArrow(
        _with_shapes, _SHAPED))
    top = words.sparkSession.sparkContext.broadcast(_top_of_trie(words, subtree_words))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES):
                part = batch.slice(start, _QUERIES)
                found = _routes(part["shape"].to_numpy(), *top.value)
                which, *columns = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(which)).columns, *map(pa.array, columns)],
                                                 [*part.schema.names, "level", "node", "more", "less"])

    near = (words.mapInArrow(route, f"{_SHAPED}, level int, node bigint, more boolean, less boolean")
            .groupBy("level", "node").applyInArrow(_near_words, "word string, n_near bigint, form string, form_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")))
    taken = -F.col("best.order") >= F.col("n") * ratio
    found = checkpoint(words.join(near, "word", "left").select(
        "word", F.when(taken, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, -F.col("best.order")).alias("form_n")))
    roots = _ends_of_chains(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends_of_chains(links: DataFrame) -> DataFrame:
    """Follow (word, root) to the end, twice as far in each pass. A form is more frequent than its word, so chains end."""
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        links = checkpoint(links.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def _with_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the letter counts of each word, packed into one number."""
    level_of = np.arange(256) % 3 + len(LETTERS)
    level_of[[ord(c) for c in LETTERS]] = range(len(LETTERS))
    for batch in batches:
        words = batch["word"].to_pylist()
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        levels = np.where(letters < 256, level_of[letters & 255], LEVELS - 1)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        counts = np.bincount(word * LEVELS + levels, minlength=len(words) * LEVELS).reshape(-1, LEVELS)
        shape = np.zeros(len(words), dtype=np.int64)
        for level in range(LEVELS):
            shape = shape << _BITS | np.minimum(counts[:, level], _MOST)
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(shape)], ["word", "n", "shape"])


def _node(shapes, level: int):
    """The node of a level above each shape."""
    return shapes >> _BITS * (LEVELS - level)


def _top_of_trie(words: DataFrame, subtree_words: int) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
    """Nodes by level: those whose parent is above many words, and those that are above many words themselves.

    For each ``subtree_words`` words there are at most TOP_LEVELS nodes with
    many words, and four nodes below each, so all fit in the memory of a task.
    """
    places = F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright("shape", _BITS * (LEVELS - level)).alias("node"))
                       for level in range(TOP_LEVELS + 1)])
    nodes = checkpoint(words.groupBy("shape").agg(F.count("*").alias("n")).select("n", F.inline(places))
                       .groupBy("level", "node").agg(F.sum("n").alias("n")))
    large = nodes.filter((F.col("n") > subtree_words) & (F.col("level") < TOP_LEVELS))
    parents = large.select((F.col("level") + 1).alias("level"), F.col("node").alias("above"))
    below = nodes.withColumn("above", F.shiftright("node", _BITS)).join(parents, ["level", "above"], "leftsemi")

    def by_level(rows: DataFrame) -> dict[int, np.ndarray]:
        found: dict[int, list[int]] = {}
        for level, node in rows.select("level", "node").orderBy("level", "node").collect():
            found.setdefault(level, []).append(node)
        return {level: np.array(nodes) for level, nodes in found.items()}

    return by_level(below), by_level(large)


def _among(nodes: np.ndarray | None, wanted: np.ndarray) -> np.ndarray:
    if nodes is None or not len(nodes):
        return np.zeros(len(wanted), dtype=bool)
    return nodes[np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)] == wanted


def _descend(shapes: np.ndarray, level: int, at: tuple[np.ndarray, ...], nodes: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Take searches from nodes of one level to those below them that exist.

    ``at`` has the number of each search's word, its node, and whether one more
    and one less of a letter are still allowed.
    """
    which, node, more, less = at
    count = shapes[which] >> _BITS * (LEVELS - level - 1) & _MOST
    steps = []
    for change, allowed in ((0, count >= 0), (1, more & (count < _MOST)), (-1, less & (count > 0))):
        there = np.flatnonzero(allowed)
        below = node[there] << _BITS | count[there] + change
        found = _among(nodes, below)
        there = there[found]
        steps.append((which[there], below[found], more[there] & (change != 1), less[there] & (change != -1)))
    return tuple(map(np.concatenate, zip(*steps)))


def _routes(shapes: np.ndarray, below: dict[int, np.ndarray], large: dict[int, np.ndarray]) -> Iterator[tuple]:
    """(word, level, node, more, less) of every subtree that a word's search reaches."""
    free = np.ones(len(shapes), dtype=bool)
    at = (np.arange(len(shapes)), np.zeros(len(shapes), dtype=np.int64), free, free)
    for level in range(TOP_LEVELS + 1):
        goes_on = _among(large.get(level), at[1])
        which, node, more, less = (a[~goes_on] for a in at)
        yield which, np.full(len(which), level, dtype=np.int32), node, more, less
        if not goes_on.any():
            return
        at = _descend(shapes, level, tuple(a[goes_on] for a in at), below.get(level + 1))


def _near_words(key: tuple, table: pa.Table) -> pa.Table:
    """For each word that reaches a subtree, how many words in it are near, and the most frequent of them."""
    level = key[0].as_py()
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    shapes, more, less = (table[c].to_numpy() for c in ("shape", "more", "less"))
    # Only the words of the subtree itself have come here without any deviation.
    home = np.flatnonzero(more & less)
    home = home[np.argsort(shapes[home], kind="stable")]
    leaves = shapes[home]
    nodes = [np.unique(_node(leaves, deeper)) for deeper in range(LEVELS + 1)]
    rank = np.empty(len(words), dtype=np.int64)
    rank[sorted(home.tolist(), key=lambda i: (-n[i], words[i]))] = np.arange(len(home))
    compare = Comparison(words)
    found = []
    for start in range(0, len(words), _QUERIES):
        which = np.arange(start, min(start + _QUERIES, len(words)))
        at = (which, np.full(len(which), key[1].as_py()), more[which], less[which])
        for deeper in range(level, LEVELS):
            at = _descend(shapes, deeper, at, nodes[deeper + 1])
        first, last = (np.searchsorted(leaves, at[1], side) for side in ("left", "right"))
        for a, b in _pairs(at[0], first, last):
            near = compare.near(a, home[b])
            found.append((a[near], home[b[near]]))
    a, b = map(np.concatenate, zip((np.empty(0, np.int64),) * 2, *found))
    order = np.lexsort((rank[b], a))
    a, b = a[order], b[order]
    top = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.table({"word": pa.array([words[i] for i in a[top]], pa.string()), "n_near": np.diff(top, append=len(a)),
                     "form": pa.array([words[i] for i in b[top]], pa.string()), "form_n": n[b[top]]})


def _pairs(which: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each search with each place from ``first`` to ``last``, a bounded number at a time."""
    ends = np.cumsum(last - first)
    for start in range(0, int(ends[-1]) if len(ends) else 0, _PAIRS):
        pair = np.arange(start, min(start + _PAIRS, ends[-1]))
        search = np.searchsorted(ends, pair, "right")
        yield which[search], last[search] - (ends[search] - pair)


class Comparison:
    """Tells which pairs of words are one edit apart, for many at once."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.array([len(w) for w in words], dtype=np.int64)
        short = [w if len(w) <= _WIDTH else "" for w in words]
        self.left, self.right = (np.array(side, dtype=f"<U{_WIDTH}").view(np.uint32).reshape(-1, _WIDTH)
                                 for side in (short, [w[::-1] for w in short]))

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """True where one edit turns ``a`` into ``b``: their common start and end leave at most one letter."""
        longest = np.maximum(self.lengths[a], self.lengths[b])
        same = [np.argmin(np.column_stack([side[a] == side[b], np.zeros(len(a), bool)]), axis=1)
                for side in (self.left, self.right)]
        near = (same[0] < _WIDTH) & (same[0] + same[1] >= longest - 1)
        for i in np.flatnonzero(longest > _WIDTH):
            near[i] = _one_edit(self.words[a[i]], self.words[b[i]])
        return near & (np.abs(self.lengths[a] - self.lengths[b]) <= 1)


def _one_edit(a: str, b: str) -> bool:
    start = len(os.path.commonprefix([a, b]))
    end = len(os.path.commonprefix([a[::-1], b[::-1]]))
    return a != b and start + end >= max(len(a), len(b)) - 1
