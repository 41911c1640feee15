"""Byte-level BPE over whole texts of any length, by joining encoded halves."""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that are encoded in one piece; longer texts are halved.
LEAF_CHARS = 4096
# Between a character that is no white space and a blank or line break, pieces
# of the split pattern always end, whatever stands before or after.
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


class BytePairs:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS):
        self.leaf = max(2, leaf_chars)
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.whole = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece = tiktoken.Encoding("piece", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Ids of a text: both halves are encoded, then joined at their boundary."""
        if len(text) <= self.leaf:
            return self.whole.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of the whole text from those of its halves.

        The window around the boundary grows on each side until it ends at a
        place where pieces always end. Tokens never span pieces, so those
        outside the window are final and only the window is encoded again.
        """
        size = 16
        while True:
            start = max(0, middle - size)
            cuts = [m.start() for m in _CUT.finditer(text, start, middle)]
            if cuts or not start:
                start = cuts[-1] if cuts else 0
                break
            size *= 4
        size = 16
        while True:
            cut = _CUT.search(text, middle, min(len(text), middle + size))
            if cut or middle + size >= len(text):
                stop = cut.start() if cut else len(text)
                break
            size *= 4
        keep = self._tokens_in(reversed(left), text[start:middle])
        skip = self._tokens_in(right, text[middle:stop])
        return [*left[:len(left) - keep], *self._window(text[start:stop]), *right[skip:]]

    def _tokens_in(self, tokens, part: str) -> int:
        """How many of the next tokens make up the text ``part``."""
        n_bytes, n = len(part.encode()), 0
        for token in tokens:
            if n_bytes <= 0:
                break
            n_bytes -= len(self.bytes_of[token])
            n += 1
        return n

    def _window(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.whole.encode_ordinary(text)
        # An unbroken run longer than a leaf: split it here, as backtracking in
        # the encoder's own splitter overflows on very long runs of blanks.
        return [t for m in regex.finditer(SPLIT_PATTERN, text) for t in self.piece.encode_ordinary(m[0])]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of a list of ids, concatenated half by half."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Byte sequences and their ranks from the contents of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@functools.lru_cache(maxsize=2)
def _coder(ranks: bytes, leaf_chars: int) -> BytePairs:
    return BytePairs(parse_ranks(ranks), leaf_chars)


def _shared_ranks(docs: DataFrame, folder: str | None):
    """The rank file (under 1 MB) of ``folder`` (default: $TOKENIZER_DIR), broadcast."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def with_token_ids(docs: DataFrame, text_col: str = "text", folder: str | None = None,
                   leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Add ``token_ids`` (array<int>), the ids of each whole text; null counts as empty."""
    ranks = _shared_ranks(docs, folder)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks.value, leaf_chars)
        offsets, ids = [0], []
        for text in texts:
            ids.append(np.array(coder.encode(text.as_py() or ""), dtype=np.int32))
            offsets.append(offsets[-1] + len(ids[-1]))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return docs.withColumn("token_ids", encode(F.col(text_col)))


def with_decoded_bytes(docs: DataFrame, ids_col: str = "token_ids", folder: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the UTF-8 bytes that a list of ids stands for; null counts as empty."""
    ranks = _shared_ranks(docs, folder)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        coder = _coder(ranks.value, LEAF_CHARS)
        ids = lists.values.to_numpy(zero_copy_only=False)
        offsets, present = lists.offsets.to_pylist(), lists.is_valid().to_pylist()
        return pa.array([coder.decode(ids[a:b].tolist()) if there else b""
                         for a, b, there in zip(offsets, offsets[1:], present)], pa.binary())

    return docs.withColumn("decoded", decode(F.col(ids_col)))
