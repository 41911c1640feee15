"""Find benchmark passages inside documents by a prefix-filtered join on rare words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.session import scratch_dir

WINDOW_WORDS = 13
# Benchmark words held by one index, which bounds what is broadcast at once
# (about 100 bytes each); a larger benchmark is searched for in several blocks,
# one after the other.
INDEX_WORDS = 1_000_000

# Every ASCII byte but digits and letters separates words; A-Z become a-z.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOUND = "n_words bigint, spans array<struct<first:int,stop:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all other non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


def passage_hits(docs: DataFrame, items: DataFrame, text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text",
                 window_words: int = WINDOW_WORDS, index_words: int = INDEX_WORDS) -> DataFrame:
    """Add what each document shares with the benchmark ``items``.

    A window is ``window_words`` consecutive words of an item, or a whole
    shorter item. New columns, all non-null: ``n_words``; ``n_hit``, the words
    inside any occurrence of a window; ``hit_items``, the sorted distinct ids
    (as text) of the items whose windows occur. Null and blank texts have no
    words; items without words match nothing; an item without an id counts
    for ``n_hit`` but is not listed. Columns of those names are replaced.

    A document can only hold a window if it holds the window's rarest word,
    rarity being the word's count over all documents. So each window is filed
    under that word alone, and at each place where a document has the word,
    windows that would start before or end after the document are left out
    and the rest are compared word by word.
    """
    blocks = _blocks(items.select(F.col(item_id).cast("string"), F.col(item_text).cast("binary")), index_words)
    first, second = next(blocks, {}), next(blocks, None)
    if second is None:
        index = _shared_index(docs, first, text_col, window_words)
        found = docs.withColumn("_found", _search(F.col(text_col), index))
        n_words, spans, ids = (F.col(f"_found.{c}") for c in ("n_words", "spans", "items"))
    else:
        hits = _hits_by_text(docs, chain([first, second], blocks), text_col, window_words)
        found = docs.join(hits, F.sha2(F.col(text_col).cast("binary"), 256) == hits["_digest"], "left")
        n_words = F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long")
        spans, ids = (F.coalesce(F.flatten(c), F.array()) for c in ("_found.spans", "_found.items"))
    return (found.withColumn("n_words", n_words)
            .withColumn("n_hit", _covered(F.array_sort(spans)))
            .withColumn("hit_items", F.array_sort(F.array_distinct(ids))).drop("_found", "_digest"))


def _shared_index(docs: DataFrame, block: dict[tuple, list[bytes]], text_col: str, window_words: int) -> Broadcast:
    counts = word_counts(docs, {w for words in block.values() for w in words}, text_col)
    return docs.sparkSession.sparkContext.broadcast(_window_index(block, counts, window_words))


def _hits_by_text(docs: DataFrame, blocks: Iterable[dict], text_col: str, window_words: int) -> DataFrame:
    """``_digest`` of each distinct text with hits, and its ``_found.spans`` and ``_found.items``, an array per block.

    The hits of a block are written out and its index is dropped before the
    next is made, so no worker ever holds two.
    """
    path = scratch_dir(docs.sparkSession, "benchmark-hits")
    text = F.col(text_col).cast("binary")
    for block in blocks:
        index = _shared_index(docs, block, text_col, window_words)
        hits = docs.select(F.sha2(text, 256).alias("_digest"), _search(F.col(text_col), index).alias("found"))
        (hits.filter(F.size("found.spans") > 0).groupBy("_digest").agg(F.first("found").alias("found"))
         .write.mode("append").parquet(path))
        index.destroy()
    return docs.sparkSession.read.parquet(path).groupBy("_digest").agg(F.struct(
        F.collect_list("found.spans").alias("spans"), F.collect_list("found.items").alias("items")).alias("_found"))


def is_contaminated(n_words: Column, n_hit: Column, least_share: float = 0.05) -> Column:
    """True if at least ``least_share`` of a document's words stand in benchmark passages."""
    return (n_hit > 0) & (n_hit >= F.lit(least_share).cast("decimal(9,6)") * n_words)


def word_counts(docs: DataFrame, vocabulary: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How often each word of ``vocabulary`` stands in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(known.value.__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()),
                                          pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "word binary, n bigint")
    total = {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    known.destroy()
    return total


def _blocks(items: DataFrame, index_words: int) -> Iterator[dict[tuple, list[bytes]]]:
    """Items as word lists, keyed by (position, id), in blocks of about ``index_words`` words."""
    block, held = {}, 0
    for position, (key, text) in enumerate(items.toLocalIterator()):
        block[position, key] = words = words_of(text)
        held += len(words)
        if held >= index_words:
            yield block
            block, held = {}, 0
    if held:
        yield block


def _window_index(block: dict[tuple, list[bytes]], counts: dict[bytes, int], window_words: int) -> dict:
    """rarest word -> (its place in the window, window length) -> window -> ids of its items."""
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for (_, key), words in block.items():
        for start in range(max(1, len(words) - window_words + 1) if words else 0):
            window = tuple(words[start:start + window_words])
            place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
            index[window[place]][place, len(window)][window].add(key)
    return {word: {shape: {w: sorted(k for k in keys if k is not None) for w, keys in windows.items()}
                   for shape, windows in shapes.items()} for word, shapes in index.items()}


def _search(text: Column, index) -> Column:
    def hits(words: list[bytes]) -> tuple[list[dict], list[str]]:
        spans, items, windows_by_word = [], set(), index.value
        for at, word in enumerate(words):
            if word not in windows_by_word:
                continue
            for (place, length), windows in windows_by_word[word].items():
                first, stop = at - place, at - place + length
                if first >= 0 and stop <= len(words) and (
                        keys := windows.get(tuple(words[first:stop]))) is not None:
                    spans.append({"first": first, "stop": stop})
                    items.update(keys)
        return spans, sorted(items)

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            spans, items = hits(words)
            rows.append({"n_words": len(words), "spans": spans, "items": items})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())]))),
            ("items", pa.list_(pa.string()))]))

    return search(text.cast("binary"))


def _covered(spans: Column) -> Column:
    """Number of words in the union of sorted (first, stop) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(acc["reach"], s["first"]))).alias("n"),
        F.greatest(acc["reach"], s["stop"]).alias("reach")), lambda acc: acc["n"])
