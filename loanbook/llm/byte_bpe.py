"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Encoded text forms a monoid: two neighbouring pieces join into the encoding of
their concatenation. A text is cut in halves down to leaves, the leaves are
encoded, and neighbours join up the tree. Only tokens near the seam can
change. A join re-encodes a window around it that grows until both of its ends
lie where a space follows a character that is none: the split pattern always
cuts there, and what it matches from there on does not depend on the text
before. Tokens outside the window are therefore final. Decoding concatenates
the bytes of the tokens up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField

from loanbook.llm.columns import add_columns

#: How the vocabulary's texts are cut before merging: contractions, then runs of letters, digits, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
#: The library's pattern matcher runs out of stack on white space of some 300,000 characters.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")
_SEAM = re.compile(r"(?<=\S)[ \n]")

Encoded = tuple[str, list[int]]


class Tokenizer:
    """Encodes texts by a table of merge ranks, given as the bytes of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.vocabulary = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.pieces = {i: b for b, i in table.items()}

    def join(self, a: Encoded, b: Encoded) -> Encoded:
        """The encoding of two neighbouring texts together."""
        (left, before), (right, after) = a, b
        if not left or not right:
            return left + right, before + after
        reach, start, end = 64, 0, len(right)
        while reach < 2 * len(left):
            if seams := [m.start() for m in _SEAM.finditer(left, max(0, len(left) - reach))]:
                start = seams[-1]
                break
            reach *= 2
        reach = 64
        while reach < 2 * len(right):
            if seam := _SEAM.search(right, 0, reach):
                end = seam.start()
                break
            reach *= 2
        size, keep = len(left[start:].encode()), len(before)
        while size > 0:
            keep -= 1
            size -= len(self.pieces[before[keep]])
        size, skip = len(right[:end].encode()), 0
        while size > 0:
            size -= len(self.pieces[after[skip]])
            skip += 1
        window = self.vocabulary.encode_ordinary(left[start:] + right[:end])
        return left + right, before[:keep] + window + after[skip:]

    def _reduce(self, text: str) -> Encoded:
        if len(text) <= LEAF_CHARS:
            return text, self.vocabulary.encode_ordinary(text)
        half = len(text) // 2
        return self.join(self._reduce(text[:half]), self._reduce(text[half:]))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        ids, done = [], 0
        for blank in LONG_BLANK.finditer(text):
            # A run of white space is one match, without its last character if text follows.
            end = blank.end() - (blank.end() < len(text))
            ids += self._reduce(text[done:blank.start()])[1]
            ids += self.vocabulary._encode_single_piece(text[blank.start():end])
            done = end
        return ids + self._reduce(text[done:])[1]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the tokens stand for."""
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self.pieces.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=4)
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file that the driver can read; by default the 50k one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def _ids_field(name: str) -> StructField:
    return StructField(name, ArrayType(IntegerType(), False))


def _ids_array(rows: list[list[int]]) -> pa.Array:
    return pa.array((np.array(ids, np.int32) for ids in rows), pa.list_(pa.int32()))


def encode_text(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; a null or empty text has none.

    Other columns pass through; one that has the name ``ids`` is replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file: under 1 MB
    return add_columns(df, text, [_ids_field(ids)], lambda texts: [_ids_array([_tokenizer(sent.value).encode(x.as_py() or "") for x in texts])])


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes behind each row's token ids; null or no ids give no bytes."""
    sent = df.sparkSession.sparkContext.broadcast(ranks)
    return add_columns(df, ids, [StructField(out, BinaryType())],
                       lambda rows: [pa.array((_tokenizer(sent.value).decode(x.as_py() or []) for x in rows), pa.binary())])


def encode_and_decode(df: DataFrame, ranks: bytes, text: str = "text", ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the token ids of each whole text and the bytes decoded from them, in one pass.

    Does what ``encode_text`` and ``decode_ids`` do one after the other, which
    would keep two Python workers busy for each task.
    """
    sent = df.sparkSession.sparkContext.broadcast(ranks)

    def both(texts: pa.Array) -> list[pa.Array]:
        tokenizer = _tokenizer(sent.value)
        rows = [tokenizer.encode(x.as_py() or "") for x in texts]
        return [_ids_array(rows), pa.array(map(tokenizer.decode, rows), pa.binary())]

    return add_columns(df, text, [_ids_field(ids), StructField(out, BinaryType())], both)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sent = spark.sparkContext.broadcast(read_ranks())

    def digest(texts: pa.Array) -> list[pa.Array]:
        tokenizer = _tokenizer(sent.value)
        rows = [tokenizer.encode(x.as_py() or "") for x in texts]
        return [
            pa.array(map(len, rows), pa.int64()),
            pa.array((hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest() for ids in rows), pa.string()),
            pa.array((hashlib.sha256(tokenizer.decode(ids)).hexdigest() for ids in rows), pa.string()),
        ]

    new = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    return add_columns(docs, "text", new, digest).drop("text")
