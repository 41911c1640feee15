"""Remove every passage of 100 or more bytes that an earlier document already has.

Suffixes need no complete order for this: sorting them by their first 100
bytes puts equal windows next to each other. The sort goes digit by digit,
most significant first, and drops what has become unique after each pass:

1. The first digit is the least 32-byte string (by hash) of a window.
   Neighbouring windows share it, so one entry stands for up to 69 of them.
   Entries with the same string and the same surroundings are repeats as a
   whole, all but the first.
2. Where a string occurs in differing surroundings, the suffixes that start
   there are sorted by eight bytes at a time, up to 100. Groups that are still
   together then are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.hashes import BLOCK, Hashes, least_places, mixed
from cuadra.session import checkpoint

WINDOW_BYTES = 100
GRAM_BYTES = 32
SHARD_BYTES = 16 << 20
CHUNK_ROWS = 1 << 19
# Parts of texts whose suffixes one task sorts, about; a string that is in more of them is split up.
SHARD_PARTS = 30_000
_NO_ID = -1 << 63
_ENTRY = {"gram": np.uint64, "around": np.uint64, "doc": np.int64, "variant": np.int64, "first": np.int64,
          "n": np.uint8}
_PART = "gram bigint, doc bigint, variant bigint, first bigint, n int, part binary"
_SPANS = "doc bigint, variant bigint, first bigint, n int, settled boolean, gram bigint"
_BYTE_NUMBERS = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64)


def _blocks(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together have each of its windows once, with their offsets."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(0, len(data) - WINDOW_BYTES + 1), BLOCK - WINDOW_BYTES):
        yield start, data[start:start + BLOCK - 1]


def entries_of(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """(gram, around, first window, number of windows) of a text's entries."""
    for offset, data in _blocks(text):
        hashes = Hashes(_BYTE_NUMBERS[data])
        grams = hashes.all(GRAM_BYTES)
        place = least_places(grams, WINDOW_BYTES - GRAM_BYTES + 1)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=len(place))
        around = hashes.of(first, first + count - 1 + WINDOW_BYTES)
        shape = (count * 128 + place[first] - first).astype(np.uint64)
        yield grams[place[first]], mixed(around ^ shape), first + offset, count


def _send(rows: Iterator[dict[str, np.ndarray]], shards: int) -> Iterator[pa.RecordBatch]:
    """Pack rows into one message for each shard, a bounded number of rows at a time."""
    def packed(held: list[dict]) -> pa.RecordBatch:
        columns = {name: np.concatenate([h[name] for h in held]) for name in held[0]}
        shard = (columns["gram"] % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        used = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32())] + [
            pa.array([zstandard.compress(values[order[cuts[s]:cuts[s + 1]]].tobytes()) for s in used], pa.binary())
            for values in columns.values()], ["shard", *columns])

    held, n = [], 0
    for row in rows:
        held.append(row)
        n += len(row["gram"])
        if n >= CHUNK_ROWS:
            yield packed(held)
            held, n = [], 0
    if n:
        yield packed(held)


def _received(messages: pa.Table, kinds: dict) -> dict[str, np.ndarray]:
    """The rows of a shard whose gram occurs more than once, sorted by its columns and each only once."""
    columns = {name: np.frombuffer(
        b"".join(map(zstandard.decompress, messages[name].to_pylist())), kind) for name, kind in kinds.items()}
    _, which, times = np.unique(columns["gram"], return_inverse=True, return_counts=True)
    again = times[which] > 1
    columns = {name: values[again] for name, values in columns.items()}
    order = np.lexsort([columns[name] for name in reversed(list(kinds)) if name != "n"])
    columns = {name: values[order] for name, values in columns.items()}
    once = _starts(*(values for name, values in columns.items() if name != "n"))
    return {name: values[once] for name, values in columns.items()}


def _starts(*keys: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the row before in any of the keys."""
    new = np.zeros(len(keys[0]), dtype=bool)
    for key in keys:
        new |= np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
    return new


def _settle(messages: pa.Table) -> pa.Table:
    """Repeats among equal entries, and the entries whose windows must be looked at singly."""
    e = _received(messages, _ENTRY)
    new = _starts(e["gram"], e["around"])
    group = np.cumsum(_starts(e["gram"])) - 1
    differing = np.bincount(group, weights=new) > 1 if len(group) else np.zeros(0, bool)
    kept = ~new | differing[group]
    return _spans({name: values[kept] for name, values in e.items()}, ~new[kept])


def _repeated_windows(parts: pa.Table) -> pa.Table:
    """All but the first of equal windows, by a radix sort of the suffixes that start in some parts of texts."""
    gram, doc, variant, first, n = (parts[c].to_numpy() for c in ("gram", "doc", "variant", "first", "n"))
    data = np.frombuffer(b"".join(parts["part"].to_pylist()), np.uint8)
    part = np.repeat(np.arange(len(n)), n)
    skip = np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n)
    at = part * (WINDOW_BYTES - 1) + np.arange(len(part))  # each part is that much longer than it has windows
    group = np.unique(gram, return_inverse=True)[1][part]
    for depth in range(0, WINDOW_BYTES, 8):
        digit = np.zeros(len(at), dtype=np.uint64)
        for byte in range(depth, min(depth + 8, WINDOW_BYTES)):
            digit = digit << np.uint64(8) | data[at + byte]
        order = np.lexsort((digit, group))
        group = np.cumsum(_starts(group[order], digit[order])) - 1
        again = np.bincount(group)[group] > 1
        group, order = group[again], order[again]
        at, part, skip = at[order], part[order], skip[order]
    first = first[part] + skip
    order = np.lexsort((first, variant[part], doc[part], group))
    order = order[~_starts(group[order])]
    w = {"doc": doc[part[order]], "variant": variant[part[order]], "first": first[order], "gram": gram[part[order]]}
    order = np.lexsort((w["first"], w["variant"], w["doc"]))
    w = {name: values[order] for name, values in w.items()}
    run = np.flatnonzero(_starts(w["doc"], w["variant"], w["first"] - np.arange(len(order))))
    return _spans({name: values[run] for name, values in w.items()} | {"n": np.diff(run, append=len(order))},
                  np.ones(len(run), dtype=bool))


def _spans(rows: dict[str, np.ndarray], settled: np.ndarray) -> pa.Table:
    return pa.table({"doc": rows["doc"], "variant": rows["variant"], "first": rows["first"],
                     "n": rows["n"].astype(np.int32), "settled": settled, "gram": rows["gram"].view(np.int64)})


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                common_parts: int = SHARD_PARTS) -> DataFrame:
    """Cut out each byte that lies in a WINDOW_BYTES string which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same
    document; strings may overlap and never cross documents. Returns the id,
    ``kept`` (binary: the remaining UTF-8 bytes), ``n_bytes``, ``n_removed``
    and ``n_spans`` (removed runs). Null texts are empty; a null id comes
    first. Rows that share an id are ordered by a hash of their text, and equal
    ones count as one document that is listed again.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    # Both joins below use this frame as it is, so that the texts are shuffled once for the two.
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc"),
                        F.xxhash64(body).alias("variant"), body.cast("binary").alias("body"))
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = 1 + n_bytes // SHARD_BYTES

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _send(({"gram": gram, "around": around, "doc": np.full(len(n), doc.as_py()),
                           "variant": np.full(len(n), variant.as_py()), "first": first, "n": n.astype(np.uint8)}
                          for batch in batches for doc, variant, text in zip(*batch.columns)
                          for gram, around, first, n in entries_of(text.as_py())), shards)

    settled = checkpoint(texts.mapInArrow(entries, _message(_ENTRY))
                         .groupBy("shard").applyInArrow(_settle, _SPANS))
    unlike = settled.filter("NOT settled")
    counts = checkpoint(unlike.groupBy("gram").agg(F.count("*").alias("times")))
    asked = (unlike.join(counts, "gram").groupBy("doc", "variant")
             .agg(F.collect_list(F.struct("first", "n", "gram", (F.col("times") > common_parts).alias("common"))).alias("asked")))
    parts = 1 + (counts.agg(F.sum("times")).first()[0] or 0) // SHARD_PARTS
    single = (texts.join(asked, ["doc", "variant"]).mapInArrow(_parts, _PART)
              .groupBy(F.pmod("gram", F.lit(parts))).applyInArrow(_repeated_windows, _SPANS))
    repeats = settled.filter("settled").unionByName(single).groupBy("doc", "variant").agg(
        F.collect_list(F.struct("first", "n")).alias("repeats"))
    cut = F.arrow_udf(_cut, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return (texts.join(repeats, ["doc", "variant"], "left")
            .select(F.nullif("doc", F.lit(_NO_ID)).cast(docs.schema[id_col].dataType).alias(id_col),
                    cut(F.col("body"), F.col("repeats")).alias("cut"))
            .select(id_col, "cut.*"))


def _message(kinds: dict) -> str:
    return ", ".join(["shard int", *(f"{name} binary" for name in kinds)])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the entries that are asked for; those with a common string are dealt out window by window."""
    for batch in batches:
        for doc, variant, text, asked in zip(*(batch[c] for c in ("doc", "variant", "body", "asked"))):
            text, rows = text.as_py(), []
            for first, n, gram, common in (r.values() for r in asked.as_py()):
                if common:
                    rows += [(_mark(gram, text[i:i + 8]), i, 1, text[i:i + WINDOW_BYTES]) for i in range(first, first + n)]
                else:
                    rows.append((gram, first, n, text[first:first + n - 1 + WINDOW_BYTES]))
            gram, first, n, part = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(gram, pa.int64()), pa.array([doc.as_py()] * len(rows), pa.int64()),
                pa.array([variant.as_py()] * len(rows), pa.int64()), pa.array(first, pa.int64()),
                pa.array(n, pa.int32()), pa.array(part, pa.binary())], ["gram", "doc", "variant", "first", "n", "part"])


def _mark(gram: int, start: bytes) -> int:
    """A number for windows that have a common string and begin alike."""
    return xxhash.xxh64_intdigest(start, gram & (1 << 64) - 1) - (1 << 63)


def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(texts, repeats):
        text, parts, reach, n_spans = text.as_py(), [], 0, 0
        for span in sorted(spans.as_py() or [], key=lambda s: s["first"]):
            if span["first"] > reach or not n_spans:
                parts.append(text[reach:span["first"]])
                n_spans += 1
            reach = max(reach, span["first"] + span["n"] - 1 + WINDOW_BYTES)
        kept = b"".join([*parts, text[reach:]])
        rows.append({"kept": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": n_spans})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                     ("n_spans", pa.int64())]))
