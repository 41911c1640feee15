"""Language identification: sparse logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LONGEST_NGRAM = 3
# Documents that the classifier is fitted on at most, shared out evenly among
# the languages; the document frequencies behind the weights cover all.
SAMPLE_ROWS = 3000
UNKNOWN = "und"
_BLOCK = 1 << 20
# ASCII characters other than letters count as blanks.
_FOLDED = np.array([ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)], dtype=np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams of one to LONGEST_NGRAM characters, and how often each occurs."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), _BLOCK):
        chars = np.frombuffer(text[start:start + _BLOCK + LONGEST_NGRAM - 1].lower().encode(
            "utf-32-le", "replace"), dtype=np.uint32)
        chars = np.where(chars < 128, _FOLDED[np.minimum(chars, 127)], chars)
        chars = chars[np.append(True, (chars[1:] != 32) | (chars[:-1] != 32))]
        rolled = np.zeros(len(chars), dtype=np.uint32)
        for n in range(min(LONGEST_NGRAM, len(chars))):
            rolled = rolled[:len(chars) - n] * np.uint32(0x01000193) + chars[n:] + np.uint32(n)
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass(frozen=True)
class LanguageModel:
    """Weights by bucket and language, inverse document frequencies and the softmax temperature."""

    languages: tuple[str, ...]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its calibrated probability; ``und`` and 0 without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, counts = ngram_counts(text)
        shares = _softmax((_features(used, counts, self.rarity) @ self.weights[used] + self.bias) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _features(used: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF of the used buckets, scaled to length one."""
    values = np.log1p(counts) * rarity[used]
    return values / max(float(np.linalg.norm(values)), 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    shares = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """Number of documents, and for each bucket how many of them have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                held[ngram_counts(text.as_py() or "")[0]] += 1
                rows += 1
        held[BUCKETS] = rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS + 1, dtype=np.int64)
    counted = docs.select(text_col).mapInArrow(count, "bucket bigint, n bigint")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return int(total[BUCKETS]), total[:BUCKETS]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the documents that have a text and a language.

    Weights come from follow-the-regularised-leader steps with an
    elastic-net penalty over a sample of at most ``sample_rows``, drawn by a
    hash of the id; a fifth of it is held back to set the temperature. Without
    any such document the model knows no language.
    """
    labelled = docs.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    languages = tuple(sorted(r[0] for r in labelled.select(lang_col).distinct().collect()))
    n_docs, held = document_frequencies(labelled, text_col)
    rarity = np.log((1 + n_docs) / (1 + held)) + 1
    if not languages:
        return LanguageModel((), rarity, np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    drawn = (labelled.select(id_col, lang_col).withColumn("_n", F.row_number().over(order))
             .filter(F.col("_n") <= max(5, sample_rows // len(languages)))
             .select(F.col(id_col).alias("_id"), F.col("_n").alias("_n")))

    @F.arrow_udf("buckets array<int>, counts array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = [ngram_counts(t.as_py()) for t in texts]
        return pa.array([{"buckets": b.astype(np.int32), "counts": c.astype(np.int32)} for b, c in rows],
                        pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    sample = (labelled.join(F.broadcast(drawn), labelled[id_col] == drawn["_id"])
              .select("_n", F.col(lang_col).alias("lang"), counted(F.col(text_col)).alias("f"))
              .select("_n", "lang", "f.buckets", "f.counts").orderBy("_n", "lang").toArrow())
    place = {language: i for i, language in enumerate(languages)}
    examples = [(n, place[lang], used, _features(used, counts, rarity)) for n, lang, used, counts in zip(
        sample["_n"].to_pylist(), sample["lang"].to_pylist(),
        (x.values.to_numpy() for x in sample["buckets"]), (x.values.to_numpy() for x in sample["counts"]))]
    weights, bias = _follow_leader([e[1:] for e in examples if e[0] % 5], len(languages))
    return LanguageModel(languages, rarity, weights, bias,
                         _temperature([e[1:] for e in examples if e[0] % 5 == 0], weights, bias))


def _follow_leader(examples: list, n_languages: int, passes: int = 3, rate: float = 1.0, smooth: float = 1.0,
                   l1: float = 0.02, l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal steps; the last bucket row is the bias."""
    pull = np.zeros((BUCKETS + 1, n_languages))
    power = np.zeros_like(pull)

    def weights_at(rows) -> np.ndarray:
        z = pull[rows]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(power[rows])) / rate + l2))

    for _ in range(passes):
        for language, used, values in examples:
            rows, x = np.append(used, BUCKETS), np.append(values, 1.0)
            current = weights_at(rows)
            error = _softmax(x @ current)
            error[language] -= 1
            slope = np.outer(x, error)
            grown = power[rows] + slope ** 2
            pull[rows] += slope - (np.sqrt(grown) - np.sqrt(power[rows])) / rate * current
            power[rows] = grown
    everything = weights_at(slice(None))
    return everything[:-1], everything[-1]


def _temperature(examples: list, weights: np.ndarray, bias: np.ndarray) -> float:
    """The softmax temperature that makes held-back languages most likely."""
    if not examples:
        return 1.0
    logits = np.array([x @ weights[used] + bias for _, used, x in examples])
    truth = (np.arange(len(examples)), [e[0] for e in examples])
    steps = np.geomspace(0.05, 5, 60)
    return float(min(steps, key=lambda t: -np.log(_softmax(logits / t)[truth] + 1e-12).sum()))


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text; the model is of fixed size."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.array([{"lang": lang, "score": score} for lang, score in found],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return identify(F.col(text_col))
