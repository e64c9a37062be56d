"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every shingle of a text is hashed once. The top bits of the hash choose a bin,
and each bin keeps its smallest hash. Empty bins copy a bin that is not empty,
found by a hash sequence that depends on the bin alone, so that equal sets
give equal fingerprints and the likeness stays unbiased. Only the lowest bits
of each bin are kept; ``likeness`` corrects for chance matches of those bits.

The work is one pass over the rows without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanbook.llm.words import Words, chunks, mix, shingles
from loanbook.session import ship_package

BINS = 256
SHINGLE_WORDS = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _fill_empty_bins(bins: np.ndarray) -> None:
    """Optimal densification, in place; rows without any value stay empty."""
    n = bins.shape[1]
    filled = bins != _EMPTY
    rows, cols = np.nonzero(~filled & filled.any(axis=1)[:, None])
    attempt = 0
    while len(rows):
        attempt += 1
        source = (mix(cols.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(attempt << 32)) % np.uint64(n)).astype(np.int64)
        hit = filled[rows, source]
        bins[rows[hit], cols[hit]] = bins[rows[hit], source[hit]]
        rows, cols = rows[~hit], cols[~hit]


def minhash(texts: pa.Array, bins: int = BINS, shingle_words: int = SHINGLE_WORDS) -> list[str]:
    """The fingerprint of each text, in hexadecimal: one byte for each bin."""
    out: list[str] = []
    for _, _, data, offsets in chunks(texts):
        words = Words(data, offsets, lower=True)
        hashes, bounds = shingles(words, shingle_words)
        table = np.full((len(words), bins), _EMPTY)
        owner = np.repeat(np.arange(len(words)), np.diff(bounds))
        # Bin and value come from separate halves of the hash.
        place = owner * bins + ((hashes >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
        np.minimum.at(table.reshape(-1), place, mix(hashes))
        _fill_empty_bins(table)
        packed = (table & np.uint64(0xFF)).astype(np.uint8)
        out += [row.tobytes().hex() if n else "" for row, n in zip(packed, np.diff(bounds), strict=True)]
    return out


def fingerprint(df: DataFrame, columns: dict[str, str], bins: int = BINS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps each text column to its new name.

    Letters A-Z count as a-z, and any white space separates words. A text with
    fewer than ``shingle_words`` words is one shingle. A null text, or one
    without words, has the empty string as its fingerprint. Other columns
    pass through; one that has the name of a new column, in any case, is
    dropped. Repeated rows stay.
    """
    ship_package(df.sparkSession)
    replaced = {name.lower() for pair in columns.items() for name in pair}
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced]
    schema = StructType([*kept, *(StructField(new, StringType()) for new in columns.values())])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [batch.column(batch.schema.get_field_index(c)) for c in names]
            new = [pa.array(minhash(batch.column(batch.schema.get_field_index(c)), bins, shingle_words), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*own, *new], names=[*names, *columns.values()])

    return df.select(*names, *columns).mapInArrow(run, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Two texts without words are alike (1.0); one without words is unlike any
    other text (0.0).
    """

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: str | None, y: str | None) -> float:
            if not x or not y:
                return float((x or "") == (y or ""))
            p, q = np.frombuffer(bytes.fromhex(x), np.uint8), np.frombuffer(bytes.fromhex(y), np.uint8)
            chance = 1 / 256
            return float(min(1.0, max(0.0, ((p == q).mean() - chance) / (1 - chance))))

        return pd.Series([one(x, y) for x, y in zip(left, right, strict=True)], dtype="float64")

    return compare(a, b)
