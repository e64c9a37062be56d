"""People who signed up more than once under different ids.

Names are compared only between registrations that share a birth date or a
phone. Two names at most two edits apart have, when one is cut in three, at
least one piece in common at nearly the same place. So the pieces are joined by
equality, and only names that share one are compared letter by letter.
Registrations with the same spelling are one name, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.graph import components

#: Edits that may lie between two spellings of a name; each takes a piece, so one more piece is cut.
EDITS = 2
PIECES = EDITS + 1


def _piece(of: Column, length: Column, i: int, shift: int) -> Column:
    """Piece ``i`` of a name of ``length`` characters, looked up in ``of`` up to ``shift`` places further; NULL where it can't be."""
    short = F.floor(length / PIECES).cast("int")
    size = short if i < PIECES - 1 else length - short * (PIECES - 1)
    start = short * i + 1 + shift
    fits = (length >= 0) & ((size == 0) | ((start >= 1) & (start + size - 1 <= F.length(of))))
    return F.when(fits, F.xxhash64("shared", length, F.lit(i), F.when(size == 0, F.lit("")).otherwise(F.substring(of, start, size))))


def close_names(names: DataFrame) -> DataFrame:
    """(first, second): ids of rows of ``names`` (shared, name, id) with equal ``shared`` and names at most ``EDITS`` apart.

    ``names`` holds each (shared, name) once. Each pair is found from its longer name.
    """
    size = F.length("name")
    own = F.array(*[_piece(F.col("name"), size, i, 0) for i in range(PIECES)])
    looked_up = [
        _piece(F.col("name"), size - fewer, i, shift)
        for fewer in range(EDITS + 1) for i in range(PIECES)
        for shift in range(-((EDITS - fewer) // 2), (EDITS + fewer) // 2 + 1)
    ]
    short = names.select("shared", F.col("name").alias("a"), F.col("id").alias("first"), F.explode(own).alias("piece"))
    long = names.select(F.col("shared").alias("also"), F.col("name").alias("b"), F.col("id").alias("second"), F.explode(F.array_distinct(F.array(*looked_up))).alias("piece"))
    near = (F.col("shared") == F.col("also")) & ((F.length("b") > F.length("a")) | (F.col("b") > F.col("a")))
    return short.join(long.where("piece is not null"), "piece").where(near & (F.levenshtein("a", "b", EDITS) >= 0)).select("first", "second")


def duplicate_applicants(registrations: DataFrame) -> DataFrame:
    """(registration_id, person_id, registrations): who is the same person as whom.

    Two registrations agree if at least two of name (up to ``EDITS`` edits, without
    case and white space), birth date and phone (digits only) agree; NULL agrees
    with nothing. ``person_id`` is the smallest id reached through agreeing ones.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    rows = registrations.select(
        F.col("registration_id").alias("id"),
        F.regexp_replace(F.lower("full_name"), r"(?U)\s+", "").alias("name"),
        F.date_format("birth_date", "yyyy-MM-dd").alias("born"),
        F.when(digits != "", digits).alias("phone"),
    )
    smallest = lambda df, *by: df.groupBy(*by).agg(F.min("id").alias("least"))
    shares = rows.select("id", "name", F.explode(F.array("born", "phone")).alias("shared")).where("name is not null and shared is not null")
    spellings = smallest(shares, "shared", "name")
    known = rows.where("born is not null and phone is not null")
    edges = shares.join(spellings, ["shared", "name"]).select("id", "least") \
        .unionByName(known.join(smallest(known, "born", "phone"), ["born", "phone"]).select("id", "least")) \
        .unionByName(close_names(spellings.withColumnRenamed("least", "id")).toDF("id", "least"))
    persons = components(edges, "id", "least").select(F.col("node").alias("id"), "component")
    placed = rows.select("id").join(persons, "id", "left").select("id", F.coalesce("component", "id").alias("person_id"))
    sizes = placed.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations"))
    return placed.join(sizes, "person_id").select(F.col("id").alias("registration_id"), "person_id", "registrations")
