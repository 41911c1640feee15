"""Remove every passage of 50 or more words that an earlier document already has.

Suffix automata of earlier documents tell, at each word of a later one, whether
the last 50 words stand there as well. To compare only what can match, windows
of 50 words are dealt out by the least hash of eight neighbouring words in
them, which equal windows share:

1. Neighbouring windows with the same least hash form a region. Most regions
   have no counterpart, or only equal ones; these need no automaton.
2. The different regions that share a hash are read in the order of their
   documents by one task, which follows each through the automaton of those
   before it and then adds what is new.
3. Where a hash stands in very many different regions (a common line in
   different surroundings), their windows are compared singly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.hashes import BLOCK, Hashes, least_places, mixed
from cuadra.session import checkpoint

WINDOW_WORDS = 50
GRAM_WORDS = 8
# Different regions that one automaton compares, about; a hash with more has its windows compared singly.
SHARD_REGIONS = 2000
_NO_ID = -1 << 63
_REGION = "gram bigint, around bigint, doc bigint, variant bigint, first bigint, n int"
_PART = "gram bigint, around bigint, doc bigint, words binary"
_FOUND = "gram bigint, around bigint, skip int, n int"
_WINDOW = "gram bigint, around bigint, doc bigint, skip int, window bigint"


def _numbers(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def regions_of(words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(gram, around, first window, number of windows) of a document's regions."""
    for start in range(0, max(0, len(words) - WINDOW_WORDS + 1), BLOCK - WINDOW_WORDS):
        part = words[start:start + BLOCK - 1]
        hashes = Hashes(part)
        grams = hashes.all(GRAM_WORDS)
        place = least_places(grams, WINDOW_WORDS - GRAM_WORDS + 1)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        n = np.diff(first, append=len(place))
        around = hashes.of(first, first + n - 1 + WINDOW_WORDS)
        shape = (n * 128 + place[first] - first).astype(np.uint64)
        yield grams[place[first]].view(np.int64), mixed(around ^ shape).view(np.int64), first + start, n


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, variant, text in zip(*batch.columns):
            for gram, around, first, n in regions_of(_numbers(text.as_py())):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (
                    gram, around, np.full(len(n), doc.as_py()), np.full(len(n), variant.as_py()), first,
                    n.astype(np.int32)))), ["gram", "around", "doc", "variant", "first", "n"])


class SuffixAutomaton:
    """All parts of the sequences added so far, each with the first document that has it."""

    def __init__(self):
        self.after, self.link, self.length, self.doc = [{}], [-1], [0], [0]
        self.last = 0

    def _state(self, after: dict, link: int, length: int, doc: int) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        self.doc.append(doc)
        return len(self.link) - 1

    def add(self, word: int, doc: int) -> None:
        after, link, length = self.after, self.link, self.length
        at, new = self.last, self._state({}, 0, length[self.last] + 1, doc)
        while at >= 0 and word not in after[at]:
            after[at][word] = new
            at = link[at]
        if at >= 0:
            known = after[at][word]
            if length[known] != length[at] + 1:
                longer = known
                known = self._state(dict(after[longer]), link[longer], length[at] + 1, self.doc[longer])
                link[longer] = known
                while at >= 0 and after[at].get(word) == longer:
                    after[at][word] = known
                    at = link[at]
            link[new] = known
        self.last = new

    def repeats(self, words: list[int], doc: int, length: int) -> list[bool]:
        """For each part of ``length`` words, whether a document with a smaller id than ``doc`` has it."""
        after, link, lengths = self.after, self.link, self.length
        at = matched = 0
        found = []
        for word in words:
            while at and word not in after[at]:
                at = link[at]
                matched = lengths[at]
            at = after[at].get(word, 0)
            matched = matched + 1 if at else 0
            while matched >= length and lengths[link[at]] >= length:
                at = link[at]
                matched = lengths[at]
            found.append(matched >= length and self.doc[at] < doc)
        return found[length - 1:]


def _compare(table: pa.Table) -> pa.Table:
    """Runs of windows of each region that an earlier document of the shard has."""
    automaton = SuffixAutomaton()
    found = []
    for n, row in enumerate(table.select(["doc", "gram", "around", "words"]).sort_by("doc").to_pylist()):
        words = np.frombuffer(row["words"], np.uint32).tolist()
        repeated = np.array(automaton.repeats(words, row["doc"], WINDOW_WORDS))
        if not repeated.all():
            for word in words:
                automaton.add(word, row["doc"])
            automaton.add(-1 - n, row["doc"])  # nothing continues across regions
        edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
        found += [(row["gram"], row["around"], a, b - a) for a, b in edges.reshape(-1, 2).tolist()]
    kinds = {"gram": pa.int64(), "around": pa.int64(), "skip": pa.int32(), "n": pa.int32()}
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*found) if found else [[]] * 4, kinds.values())],
                    list(kinds))


def cut_shared_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shard_regions: int = SHARD_REGIONS) -> DataFrame:
    """Remove each word in a window of WINDOW_WORDS words that also starts in a document with a smaller id.

    Words stand between ASCII white space. Returns the id, ``kept`` (the other
    words, joined by one blank), ``n_words`` and ``n_removed``. Null texts have
    no words; a null id comes before all others. Rows that share an id take
    nothing from each other.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    # Both joins below use this frame as it is, so that the texts are shuffled once for the two.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"),
                        F.xxhash64(body).alias("variant"), body.cast("binary").alias("body"))
    # Sums per key are stored before they are joined: then Spark can split the rows of a frequent key.
    regions = checkpoint(texts.mapInArrow(_regions, _REGION))
    shared = checkpoint(regions.groupBy("gram").agg(
        F.min("doc").alias("low"), F.max("doc").alias("high"),
        (F.min("around") == F.max("around")).alias("alike")).filter("low < high").drop("high"))
    regions = checkpoint(regions.join(shared, "gram"))
    unlike = regions.filter("NOT alike").drop("low", "alike")
    kinds = checkpoint(unlike.groupBy("gram", "around").agg(F.min(F.struct("doc", "variant", "first", "n")).alias("at"))
                       .select("gram", "around", "at.*"))
    counts = checkpoint(kinds.groupBy("gram").agg((F.count("*") > shard_regions).alias("common")))
    asked = kinds.join(counts, "gram").groupBy("doc", "variant").agg(
        F.collect_list(F.struct("gram", "around", "first", "n", "common")).alias("asked"))
    parts = checkpoint(texts.join(asked, ["doc", "variant"]).mapInArrow(_parts, f"{_PART}, window bigint, skip int"))
    shards = 1 + kinds.count() // shard_regions
    compared = (parts.filter("words IS NOT NULL").select("gram", "around", "doc", "words", F.pmod("gram", F.lit(shards)).alias("shard"))
                .groupBy("shard").applyInArrow(_compare, _FOUND))
    windows = parts.filter("words IS NULL").drop("words")
    lows = checkpoint(windows.groupBy("window").agg(F.min("doc").alias("low")))
    single = (windows.join(lows, "window").filter("doc > low")
              .select("gram", "around", "skip", F.lit(1).alias("n")))
    firsts = kinds.select("gram", "around", F.col("doc").alias("low"))
    found = compared.unionByName(single).select("gram", "around", "skip", F.col("n").alias("n_found"))
    unlike = checkpoint(unlike.join(firsts, ["gram", "around"]))
    spans = (regions.filter("alike AND doc > low").select("doc", "variant", "first", "n")
             .unionByName(unlike.filter("doc > low").select("doc", "variant", "first", "n"))
             .unionByName(unlike.filter("doc = low").join(found, ["gram", "around"]).select(
                 "doc", "variant", (F.col("first") + F.col("skip")).alias("first"), F.col("n_found").alias("n"))))
    repeats = spans.groupBy("doc", "variant").agg(F.collect_list(F.struct("first", "n")).alias("repeats"))
    cut = F.arrow_udf(_cut, "kept string, n_words bigint, n_removed bigint")
    return (texts.join(repeats, ["doc", "variant"], "left")
            .select(F.nullif("doc", F.lit(_NO_ID)).cast(docs.schema[id_col].dataType).alias(id_col),
                    cut(F.col("body"), F.col("repeats")).alias("cut")).select(id_col, "cut.*"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the regions that are asked for, or the hash of each window where a region is of a common kind."""
    kinds = {"gram": pa.int64(), "around": pa.int64(), "doc": pa.int64(), "words": pa.binary(), "window": pa.int64(),
             "skip": pa.int32()}
    for batch in batches:
        for doc, text, asked in zip(*(batch[c] for c in ("doc", "body", "asked"))):
            numbers, doc, rows = _numbers(text.as_py()), doc.as_py(), []
            for r in asked.as_py():
                words = numbers[r["first"]:r["first"] + r["n"] - 1 + WINDOW_WORDS]
                if r["common"]:
                    rows += [(r["gram"], r["around"], doc, None, window, skip) for skip, window in
                             enumerate(Hashes(words).all(WINDOW_WORDS).view(np.int64).tolist())]
                else:
                    rows.append((r["gram"], r["around"], doc, (words >> np.uint64(32)).astype(np.uint32).tobytes(), None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds.values())],
                                             list(kinds))


def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts, repeats):
        words = text.as_py().split()
        removed = np.zeros(len(words) + 1, dtype=np.int64)
        for span in spans.as_py() or []:
            removed[span["first"]] += 1
            removed[span["first"] + span["n"] - 1 + WINDOW_WORDS] -= 1
        kept = np.cumsum(removed)[:-1] == 0
        rows.append({"kept": b" ".join(w for w, keep in zip(words, kept.tolist()) if keep).decode("utf-8", "replace"),
                     "n_words": len(words), "n_removed": len(words) - int(kept.sum())})
    return pa.array(rows, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))
