"""New columns from a text column, computed a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from loanbook.session import ship_package

#: Rows whose results are held together in a Python worker.
ROWS = 500


def add_columns(df: DataFrame, column: str, new: list[StructField], compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``new``, which ``compute`` makes from ``column``.

    Other columns pass through. One that has the name of a new column, in any
    case, is replaced, also if it is ``column`` itself.
    """
    ship_package(df.sparkSession)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    names = [f.name for f in kept]
    source = next((i for i, name in enumerate(names) if name.lower() == column.lower()), len(names))
    sent = names if source < len(names) else [*names, column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(names)], *compute(part.column(source))], names=[*names, *(f.name for f in new)])

    return df.select(*(f"`{name}`" for name in sent)).mapInArrow(run, StructType([*kept, *new]))
