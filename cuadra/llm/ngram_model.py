"""Score texts by a bigram language model that is kept in compact tries, spread over the cluster.

The model is p(w | v) = (c(v, w) + STRENGTH * p(w)) / (c(v) + STRENGTH) with
p(w) = (c(w) + 0.1) / (N + 0.1 * (V + 1)). Its logarithm splits into parts that
each depend on the counts of one word, so all that is known about a word can
stay in one shard: shards are sent the places where documents use their words
and answer with sums per document. No machine ever holds the whole model.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.session import checkpoint

STRENGTH = 50.0
PSEUDO_COUNT = 0.1
# Probabilities are stored in steps of 1/CODES_PER_LOG10 of a decimal power.
CODES_PER_LOG10 = 2048
CHUNK_TOKENS = 2_000_000
CHUNK_DOCS = 1 << 13
SHARD_TOKENS = 1_000_000
# A word that would take up a tenth of a shard is spread over several by its
# contexts, if it is more than one in FREQUENT tokens; there are no more than
# FREQUENT such words.
FREQUENT = 200_000

_END = xxhash.xxh64_intdigest(b"\n")
_START = xxhash.xxh64_intdigest(b" ")
_MESSAGE = ("shard int, chunk bigint, ids array<string>, lengths binary, learn binary, words binary, "
            "runs binary, contexts binary, docs binary, times binary")
_ANSWER = "chunk bigint, ids array<string>, lengths binary, docs binary, base binary, score binary, known binary"


def words_of(text: bytes | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, with A-Z in lower case."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
# For each byte, its number of zeros and their places.
_ZEROS = 8 - _BITS.sum(axis=1, dtype=np.int8)
_ZERO_PLACES = np.argsort(_BITS, axis=1, kind="stable")


class Rising:
    """An Elias-Fano coded rising sequence of 64-bit numbers, searched without decoding it.

    Each number's upper bits are coded in unary, all in one bit string: a zero
    for each step up, a one for each number. The lower ``low_bytes`` are kept
    as they are. A count of zeros for every 64 bits leads to a number's place.
    """

    def __init__(self, values: np.ndarray, low_bytes: int, store=lambda array: array):
        self.n, self.low = len(values), np.uint64(8 * low_bytes)
        high = (values >> self.low).astype(np.int64)
        self.top = int(high[-1]) if self.n else 0
        bits = np.zeros(-(-(self.n + self.top + 2) // 64) * 64, dtype=np.uint8)
        bits[high + np.arange(self.n)] = 1
        self.zeros = np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))
        self.unary = store(np.packbits(bits).reshape(-1, 8))
        self.lows = store(np.ascontiguousarray(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - low_bytes:]))

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have smaller upper bits: the ones before the zero of that rank."""
        rank = np.clip(high, 1, self.top + 1)
        block = np.searchsorted(self.zeros, rank)
        within = rank - np.where(block, self.zeros[block - 1], 0)
        bytes_ = self.unary[block]
        zeros = np.cumsum(_ZEROS[bytes_], axis=1, dtype=np.int64)
        full = (zeros < within[:, None]).sum(axis=1)
        row = np.arange(len(block))
        within = within - np.where(full, zeros[row, full - 1], 0)
        place = block * 64 + full * 8 + _ZERO_PLACES[bytes_[row, full], within - 1]
        return np.where(high > 0, place + 1 - rank, 0)

    def range_of(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last place (exclusive) of the numbers with these upper bits."""
        return self._below(high), self._below(high + 1)

    def find(self, first: np.ndarray, last: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the successor of some lower bits within each range, and whether it is equal."""
        at, high = first.copy(), last.copy()
        while (open_ := at < high).any():
            middle = (at + high) // 2
            below = open_ & (self._low(middle) < low)
            at, high = np.where(below, middle + 1, at), np.where(open_ & ~below, middle, high)
        return at, (at < last) & (self._low(at) == low)

    def _low(self, places: np.ndarray) -> np.ndarray:
        if not self.n:
            return np.zeros(len(places), dtype=np.uint64)
        width = self.lows.shape[1]
        if width == 4:
            return self.lows.view(">u4").ravel()[np.minimum(places, self.n - 1)]
        padded = np.zeros((len(places), 8), dtype=np.uint8)
        padded[:, 8 - width:] = self.lows[np.minimum(places, self.n - 1)]
        return padded.view(">u8").ravel()


class Trie:
    """Two levels: words, and below each word the contexts it was seen after.

    Both are Elias-Fano coded. A pair's upper bits are the place of its word,
    so their unary code is the rising pointers from words to contexts, and a
    context (a 32-bit fingerprint) is searched only among those of its word.
    The levels and the quantised log10(c(v, w) + STRENGTH * p(w)) of each pair
    lie in a memory-mapped file.
    """

    def __init__(self, words: np.ndarray, contexts: np.ndarray, times: np.ndarray, counts_of, p_word):
        """From parallel arrays of training bigrams, in any order and with repeats."""
        distinct, place = np.unique(words, return_inverse=True)
        pairs, which = np.unique(place.astype(np.uint64) << np.uint64(32) | contexts, return_inverse=True)
        seen = np.bincount(which, weights=times, minlength=len(pairs))
        place = (pairs >> np.uint64(32)).astype(np.int64)
        self.counts = counts_of(distinct, np.bincount(place, weights=seen, minlength=len(distinct)))
        codes = np.log10(seen + STRENGTH * p_word(self.counts)[place]) * CODES_PER_LOG10
        self.file = tempfile.TemporaryFile()
        self.words = Rising(distinct, 6, self._stored)
        self.pairs = Rising(pairs, 4, self._stored)
        self.codes = self._stored(np.round(codes).astype(np.int32))

    def _stored(self, array: np.ndarray) -> np.ndarray:
        if not array.size:
            return array
        start = self.file.seek(0, 2)
        self.file.write(array.tobytes())
        self.file.flush()
        return np.memmap(self.file, array.dtype, "r", start, array.shape)

    def find(self, words: np.ndarray, runs: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of ``words``, and log10 numerators of their ``runs`` of contexts (NaN: never seen)."""
        if not self.words.n:
            return np.zeros(len(words)), np.full(len(contexts), np.nan)
        high, low = (words >> self.words.low).astype(np.int64), words & np.uint64((1 << 48) - 1)
        at, known = self.words.find(*self.words.range_of(high), low)
        at = np.minimum(at, self.words.n - 1)
        first, last = self.pairs.range_of(at)
        place, seen = self.pairs.find(np.repeat(first, runs), np.repeat(np.where(known, last, first), runs), contexts)
        codes = self.codes[np.minimum(place, self.pairs.n - 1)] / CODES_PER_LOG10
        return np.where(known, self.counts[at], 0), np.where(seen, codes, np.nan)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """(id, words, learn) of documents, a bounded number of documents and words at a time."""
    chunk, held = [], 0
    for batch in batches:
        for key, text, learn in zip(*(batch.column(i) for i in range(3))):
            chunk.append((key.as_py(), words_of(text.as_py()), bool(learn.as_py())))
            held += len(chunk[-1][1])
            if held >= CHUNK_TOKENS or len(chunk) >= CHUNK_DOCS:
                yield chunk
                chunk, held = [], 0
    if chunk:
        yield chunk


def _word_counts(rows: DataFrame) -> DataFrame:
    """Counts of all training tokens by word hash; the null hash has the number of tokens in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *[np.append(text, np.uint64(_END))
                                                                           for _, text, learn in chunk if learn]]),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array([*words.view(np.int64).tolist(), None], pa.int64()),
                pa.array([*n.tolist(), sum(len(text) + 1 for _, text, _ in chunk)], pa.int64())], ["word", "n"])

    return rows.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter("n > 0")


def _messages(chunk: list[tuple], number: int, frequent: np.ndarray, parts: np.ndarray, shards: int) -> Iterator[dict]:
    """What each shard needs to know of a chunk: its words, after which words and in which documents."""
    lengths = np.array([len(text) + 1 for _, text, _ in chunk])
    tokens = np.concatenate([*[np.append(text, np.uint64(_END)) for _, text, _ in chunk], np.array([_START], np.uint64)])
    hashes, word = np.unique(tokens, return_inverse=True)
    before = np.roll(word, 1)
    before[np.cumsum(lengths) - lengths] = word[-1]
    doc, bits = np.repeat(np.arange(len(chunk)), lengths), len(hashes).bit_length()
    keys, times = np.unique(doc << 2 * bits | word[:-1] << bits | before[:-1], return_counts=True)
    del tokens, doc
    before = hashes[keys & (1 << bits) - 1]
    word = keys >> bits & (1 << bits) - 1
    docs = (keys >> 2 * bits).astype(np.uint16)
    # A frequent word is spread by its contexts over as many shards as it needs.
    at = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
    spread = np.where(frequent[at] == hashes, parts[at], 1).astype(np.uint64) if len(frequent) else np.ones(
        len(hashes), np.uint64)
    shard = ((hashes[word] % np.uint64(shards) + (before >> np.uint64(32)) % spread[word]) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard * len(hashes) + word, kind="stable")
    shard, word, before, docs, times = (a[order] for a in (shard, word, before, docs, times))
    learn = np.packbits([learn for *_, learn in chunk]).tobytes()
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(shard)]):
        first = np.flatnonzero(np.diff(word[a:b], prepend=-1))
        yield {"shard": int(shard[a]), "chunk": number, "learn": learn, "words": hashes[word[a:b][first]].tobytes(),
               "runs": np.diff(first, append=b - a).astype(np.uint32).tobytes(),
               "contexts": (before[a:b] >> np.uint64(32)).astype(np.uint32).tobytes(), "docs": docs[a:b].tobytes(),
               "times": times[a:b].astype(np.uint32).tobytes()}
    yield {"shard": number % shards, "chunk": number, "ids": [key for key, *_ in chunk],
           "lengths": lengths.tobytes()}


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Score every whole text by a model of the texts for which ``learn`` holds.

    A text's tokens are its words and one end. Returns one row per document:
    the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (sum of log10 p(w)) and ``score`` (log10 of the text's
    probability under the bigram model). Null and blank texts are one end; a
    null ``learn`` is false. Repeated rows are scored, and learned, each time.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("binary").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = checkpoint(_word_counts(rows))
    n_learned, n_words, n_all, n_texts = counts.agg(
        F.expr("coalesce(sum(n) FILTER (WHERE word IS NOT NULL), 0)"), F.count("word"),
        F.expr("coalesce(sum(n) FILTER (WHERE word IS NULL), 0)"),
        F.expr(f"coalesce(sum(n) FILTER (WHERE word = {_signed(_END)}), 0)")).first()
    often = counts.filter(F.col("word").isNotNull() & (F.col("n") * FREQUENT > n_learned)
                          & (F.col("n") * 10 > shard_tokens)).collect()
    often = sorted((r.word % (1 << 64), r.n) for r in often)
    frequent = np.array([word for word, _ in often], dtype=np.uint64)
    frequent_counts = np.array([n for _, n in often], dtype=float)
    shards = max(1, -(-n_all // shard_tokens))
    parts = np.minimum(np.ceil(frequent_counts * 10 / shard_tokens), shards)

    def p_word(count: np.ndarray) -> np.ndarray:
        return (count + PSEUDO_COUNT) / (n_learned + PSEUDO_COUNT * (n_words + 1))

    def counts_of(words: np.ndarray, within_shard: np.ndarray) -> np.ndarray:
        if not len(frequent):
            return within_shard
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        return np.where(frequent[at] == words, frequent_counts[at], within_shard)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for chunk in _chunks(batches):
            yield pa.RecordBatch.from_pylist(list(_messages(chunk, number, frequent, parts, shards)), _arrow(_MESSAGE))
            number += 1

    def answer(messages: pa.Table) -> pa.Table:
        uses = [m for m in messages.to_pylist() if m["words"] is not None]
        trie = _learn(uses, counts_of, p_word)
        answers = [_sums(m, trie, counts_of, p_word) for m in uses]
        answers += [{"chunk": m["chunk"], "ids": m["ids"], "lengths": m["lengths"]}
                    for m in messages.filter(pc.is_valid(messages["ids"])).to_pylist()]
        return pa.Table.from_pylist(answers, _arrow(_ANSWER))

    def add_up(answers: pa.Table) -> pa.Table:
        parts = answers.to_pylist()
        ids, lengths = next((p["ids"], np.frombuffer(p["lengths"], np.int64)) for p in parts if p["ids"] is not None)
        totals = {name: np.zeros(len(ids)) for name in ("base", "score", "known")}
        for part in parts:
            if part["docs"] is not None:
                places = np.frombuffer(part["docs"], np.uint16)
                for name, total in totals.items():
                    total[places] += np.frombuffer(part[name], np.float64 if name == "base" else np.float32)
        return pa.table({"id": pa.array(ids, pa.string()), "n_tokens": lengths,
                         "n_known": np.round(totals["known"]).astype(np.int64), "base_score": totals["base"],
                         "score": totals["score"] - np.log10(n_texts + STRENGTH)})

    sent = rows.mapInArrow(send, _MESSAGE)
    scored = (sent.groupBy("shard").applyInArrow(answer, _ANSWER).groupBy("chunk").applyInArrow(
        add_up, "id string, n_tokens bigint, n_known bigint, base_score double, score double"))
    return scored.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_tokens", "n_known",
                         F.lit(n_learned).cast("long").alias("train_tokens"), "base_score", "score")


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _arrays(message: dict) -> tuple[np.ndarray, ...]:
    kinds = {"words": np.uint64, "runs": np.uint32, "contexts": np.uint32, "docs": np.uint16, "times": np.uint32}
    return tuple(np.frombuffer(message[name], kind) for name, kind in kinds.items())


def _learn(uses: list[dict], counts_of, p_word) -> Trie:
    """The trie of a shard, from what its words' uses in training documents are."""
    parts = []
    for message in uses:
        words, runs, contexts, docs, times = _arrays(message)
        learned = np.unpackbits(np.frombuffer(message["learn"], np.uint8)).astype(bool)[docs]
        parts.append((np.repeat(words, runs)[learned], contexts[learned], times[learned]))
    empty = (np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint32))
    return Trie(*map(np.concatenate, zip(empty, *parts)), counts_of, p_word)


def _sums(message: dict, trie: Trie, counts_of, p_word) -> dict:
    """Per document of a chunk, the sums over the words of this shard."""
    words, runs, contexts, docs, times = _arrays(message)
    counts, numerators = trie.find(words, runs, contexts)
    counts = counts_of(words, counts)
    p = p_word(counts)
    unseen = np.repeat(np.log10(STRENGTH * p), runs)
    as_context = np.repeat(np.where(words == np.uint64(_END), 0.0, np.log10(counts + STRENGTH)), runs)
    score = np.where(np.isnan(numerators), unseen, numerators) - as_context
    places, which = np.unique(docs, return_inverse=True)
    return {"chunk": message["chunk"], "docs": places.tobytes(),
            "base": np.bincount(which, times * np.repeat(np.log10(p), runs)).tobytes(),
            "score": np.bincount(which, times * score).astype(np.float32).tobytes(),
            "known": np.bincount(which, times * np.repeat(counts > 0, runs)).astype(np.float32).tobytes()}
