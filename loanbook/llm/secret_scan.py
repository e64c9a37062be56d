"""Passwords, keys and tokens in documents.

Some secrets have a form of their own: a value assigned to a telling name, an
access key, a long hexadecimal number. Others are just long random strings. To
find these, every long word of letters, digits and signs is tested for
randomness under the encoding that it seems to have:

- chi-squared: are all characters of the alphabet about as frequent?
- runs: do characters of its lower and upper half alternate as often as by chance?
- serial correlation: does a character tell something about the next?

Text made of words or names fails at least one of them. Out of very many words
some random ones fail by chance as well. How clearly a word must fail is
therefore set apart for each encoding and length (Benjamini and Hochberg's
rule), so that at most ``LOST`` of the words that are given up as ordinary are
random. Words that don't fail are reported.

All work is done by built-in DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Kind, pattern, the group that must have some length, and that length. Of equal starts, the first kind comes first.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMS = [("assign", ASSIGNED, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]{24,}", 0, 24)]
RANDOM = ("random", "[A-Za-z0-9+/_=-]{20,}", 0, 20)
KINDS = [*(f[0] for f in FORMS), RANDOM[0]]

#: Encodings in the order in which they are tried: pattern and alphabet.
ENCODINGS = [
    ("[0-9a-f]+", digits + "abcdef"),
    ("[0-9A-F]+", digits + "ABCDEF"),
    ("[A-Z2-7]+=*", ascii_uppercase + "234567"),
    (".*", ascii_uppercase + ascii_lowercase + digits + "+/"),
]
LOST = 0.05
#: Bins of the p-values' histogram for each step of e.
BINS = 20


def matches(docs: DataFrame) -> DataFrame:
    """(doc_id, content, kind, start, end, found): all places in the texts that have one of the forms, in code points.

    ``kind`` is the place in ``KINDS``; ``content`` is a hash of the whole text.
    """
    text = F.coalesce("text", F.lit(""))

    def places(kind: int, pattern: str, group: int) -> Column:
        # What stands between matches, and the matches, give all positions.
        between = F.transform(F.split(text, pattern), lambda x: F.length(x))
        found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
        return F.when(text.rlike(pattern), F.struct(
            F.lit(kind).alias("kind"), F.arrays_zip(F.slice(between, 1, F.size(between) - 1).alias("gap"), F.transform(found(0), F.length).alias("size"), found(group).alias("found")).alias("places")))

    forms = [places(i, pattern, group) for i, (_, pattern, group, _) in enumerate([*FORMS, RANDOM])]
    each = docs.select("doc_id", F.xxhash64(text).alias("content"), F.explode(F.array_compact(F.array(*forms))).alias("m")) \
        .select("doc_id", "content", "m.kind", F.posexplode("m.places").alias("n", "p")).select("doc_id", "content", "kind", "n", "p.gap", "p.size", "p.found") \
        .distinct()  # a repeated row has the same places
    upto = Window.partitionBy("doc_id", "content", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*[F.lit(f[3]) for f in [*FORMS, RANDOM]]), F.col("kind") + 1)
    return each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto)).where(F.length("found") >= least) \
        .select("doc_id", "content", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "found")


def _beyond(z: Column) -> Column:
    """About the share of a normal distribution above ``z``."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(words: DataFrame, word: str = "found") -> DataFrame:
    """``words`` with ``encoding`` and ``p``: how likely a random word of that encoding looks at least as ordered."""
    case = F.lit(len(ENCODINGS) - 1)
    for i, (pattern, _) in reversed(list(enumerate(ENCODINGS[:-1]))):
        case = F.when(F.col(word).rlike(f"^{pattern}$"), i).otherwise(case)
    plain = F.translate(F.rtrim(word, F.lit("=")), "-_", "+/")  # the variant for addresses
    coded = words.withColumn("encoding", case).withColumn("_word", plain) \
        .withColumn("_alphabet", F.element_at(F.array(*[F.lit(a) for _, a in ENCODINGS]), F.col("encoding") + 1)) \
        .withColumn("_codes", F.transform(F.split("_word", ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double"))) \
        .withColumns({"_n": F.length("_word").cast("double"), "_k": F.length("_alphabet").cast("double")})
    n, k, codes = F.col("_n"), F.col("_k"), F.col("_codes")
    total = lambda array, of: F.aggregate(array, F.lit(0.0), lambda s, x: s + of(x))
    squares = total(F.split("_alphabet", ""), lambda c: F.pow(n - F.length(F.replace(F.col("_word"), c, F.lit(""))), F.lit(2.0)))
    free = k - 1
    chi = F.greatest(k * squares / n - n, F.lit(0.0))
    uneven = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))  # Wilson and Hilferty
    neighbours = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = total(neighbours, lambda x: ((x["a"] > k / 2) != (x["b"] > k / 2)).cast("double"))
    runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    middle = (k + 1) / 2
    serial = total(neighbours, lambda x: (x["a"] - middle) * (x["b"] - middle)) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    p = F.least(F.lit(1.0), 3 * F.least(_beyond(uneven), 2 * _beyond(F.abs(runs)), 2 * _beyond(F.abs(serial))))
    # A long run of one sign has next to no probability.
    return coded.withColumn("p", F.greatest(F.when(n >= 2, p).otherwise(0.0), F.lit(1e-300))).drop("_word", "_alphabet", "_codes", "_n", "_k")


def random_words(words: DataFrame) -> DataFrame:
    """Those of ``words`` (found, ...) that pass as random, by encoding and length."""
    tested = randomness(words.where(~F.col("found").rlike("^[0-9]+$"))) \
        .withColumn("length", F.floor(2 * F.log2(F.length("found"))).cast("int")).withColumn("bin", F.floor(-BINS * F.log("p")).cast("int"))
    groups = ["encoding", "length"]
    # A row for each bin: bounded by the range of p. Bins go from clear failures to passes.
    failing = Window.partitionBy(*groups).orderBy(F.desc("bin"))
    bins = tested.groupBy(*groups, "bin").count().withColumn("upto", F.sum("count").over(failing)) \
        .withColumn("all", F.sum("count").over(Window.partitionBy(*groups)))
    fails = F.exp(-F.col("bin") / BINS) <= LOST * F.col("upto") / F.col("all")
    limits = bins.groupBy(*groups).agg(F.min(F.when(fails, F.col("bin"))).alias("limit"))
    return tested.join(F.broadcast(limits), groups).where("limit is null or bin < limit").drop("encoding", "length", "bin", "limit", "p")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, content, kind, start, end) of all secrets in ``docs`` (doc_id, text); ``kind`` as in ``KINDS``.

    A random word that overlaps a secret of a known form is not reported again.
    A null text has none. Rows that repeat both id and text are one.
    """
    found = matches(docs)
    formed, others = found.where(F.col("kind") < len(FORMS)), random_words(found.where(F.col("kind") == len(FORMS)))
    spans = formed.unionByName(others).drop("found")
    before = Window.partitionBy("doc_id", "content").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("doc_id", "content").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    known = F.col("kind") < len(FORMS)
    return spans.withColumn("reach", F.max(F.when(known, F.col("end"))).over(before)).withColumn("next", F.min(F.when(known, F.col("start"))).over(after)) \
        .where(known | ((F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("end"))))).drop("reach", "next")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many secrets of each form each document has, and where all of them stand."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    name = F.element_at(F.array(*[F.lit(k) for k in KINDS]), F.col("kind") + 1)
    place = F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("span"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["span"]), ",")
    sums = find_secrets(docs).groupBy("doc_id", "content").agg(
        *[F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(KINDS[:-1])], F.sort_array(F.collect_list(place)).alias("places"))
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("content")).alias("d")
    both = rows.join(sums.alias("s"), F.expr("d.doc_id <=> s.doc_id and d.content = s.content"), "left")
    counts = [F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KINDS[:-1]]
    formed = F.filter("places", lambda s: s["kind"] < len(FORMS))
    return both.select("d.doc_id", *counts, F.sha2(F.coalesce(joined(formed), F.lit("")), 256).alias("base_sha256"), F.coalesce(joined(F.col("places")), F.lit("")).alias("spans"))
