"""Benchmark passages in training documents, found with a positional inverted index.

Benchmark items are cut into phrases of ten consecutive words. One pass over
the documents counts how often each benchmark word occurs. The index then
holds postings (word, document, position) of the rarest words of each phrase
only. Shifted by the word's place in its phrase, the postings of one
occurrence all give the same start; where these lists intersect, the whole
phrase is compared with the text.

All work is done by built-in DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir

PHRASE_WORDS = 10
#: Words of each phrase that are looked up before the whole phrase is compared.
RARE_WORDS = 2
#: A table of benchmark words is sent to every task up to so many rows (some 20 MB); larger ones are joined by a shuffle.
SENT_ROWS = 200_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | Column) -> Column:
    """Lower-case words of a text: digits, letters a-z and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _BETWEEN_WORDS), "")


def phrases(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """(item_id, phrase): every run of ``size`` words; an item with fewer, but not none, is one phrase."""
    w = items.select("item_id", words("text").alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return w.select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, size), " "))).alias("phrase")).distinct()


def _sent(terms: DataFrame) -> DataFrame:
    """``terms``, kept, and marked for broadcast if it is small."""
    checkpoint_dir(terms.sparkSession)
    terms = terms.checkpoint()
    return F.broadcast(terms) if terms.count() <= SENT_ROWS else terms


def word_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, n): how often each word of ``vocabulary`` occurs in all documents; words that don't are left out."""
    return docs.select(F.explode(words("text")).alias("word")).join(_sent(vocabulary), "word").groupBy("word").agg(F.count("*").alias("n"))


def _placed(found: DataFrame, key: str) -> DataFrame:
    """(key, place, word): the words of each distinct phrase or item."""
    return found.select(key, F.posexplode(F.split(key if key == "phrase" else "words", " ")).alias("place", "word"))


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(word, doc_id, position) of the words in ``terms``, with its other columns."""
    return docs.select("doc_id", F.posexplode(words("text")).alias("position", "word")).join(_sent(terms), "word")


def occurrences(docs: DataFrame, found: DataFrame, rare: int = RARE_WORDS) -> DataFrame:
    """(doc_id, start, phrase): where the rarest words of a phrase stand as they do in the phrase."""
    placed = _placed(found.select("phrase").distinct(), "phrase")
    counted = placed.join(word_counts(docs, placed.select("word").distinct()), "word", "left")
    by_phrase = Window.partitionBy("phrase")  # at most PHRASE_WORDS rows
    terms = counted.withColumn("missing", F.max(F.col("n").isNull()).over(by_phrase)).where("not missing") \
        .withColumn("rank", F.row_number().over(by_phrase.orderBy("n", "place"))).where(F.col("rank") <= rare) \
        .withColumn("needed", F.count("*").over(by_phrase)).select("word", "place", "phrase", "needed")
    return postings(docs, terms).withColumn("start", F.col("position") - F.col("place")).where("start >= 0") \
        .groupBy("doc_id", "start", "phrase").agg(F.count("*").alias("lists"), F.first("needed").alias("needed")) \
        .where("lists >= needed").select("doc_id", "start", "phrase")


def near_matches(docs: DataFrame, items: DataFrame, within: int = 50, rare: int = 4) -> DataFrame:
    """(doc_id, item_id): documents where the ``rare`` rarest words of an item stand within so many words, in any order.

    An item with a word that no document has is judged by its other words.
    """
    placed = items.select("item_id", F.explode(F.array_distinct(words("text"))).alias("word")).distinct()
    order = Window.partitionBy("item_id").orderBy("n", "word")
    terms = placed.join(word_counts(docs, placed.select("word").distinct()), "word") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rare) \
        .withColumn("needed", F.count("*").over(Window.partitionBy("item_id"))).select("word", "item_id", "needed")
    reach = Window.partitionBy("doc_id", "item_id").orderBy("position").rangeBetween(1 - within, 0)
    return postings(docs, terms).withColumn("together", F.size(F.collect_set("word").over(reach))) \
        .where("together >= needed").select("doc_id", "item_id").distinct()


def find_benchmark(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each doc_id of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of a phrase of ``items``
    (item_id, text); ``item_ids`` are the items with such phrases, sorted as
    strings. A null text has no words. Rows that repeat a doc_id are one
    document, with the largest of their counts; rows without a doc_id are one
    document without matches. Items without an id count for ``n_hit`` only.
    """
    docs, found = docs.select("doc_id", "text"), phrases(items, size)
    spots = occurrences(docs, found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase")).alias("spots"))
    texts = docs.join(spots, "doc_id", "left").select("doc_id", F.coalesce(words("text"), F.array().cast("array<string>")).alias("w"), "spots")
    length = lambda x: F.size(F.split(x["phrase"], " "))
    hits = F.filter("spots", lambda x: F.array_join(F.slice("w", x["start"] + 1, length(x)), " ") == x["phrase"])
    places = F.flatten(F.transform("hits", lambda x: F.sequence(x["start"], x["start"] + length(x) - 1)))
    judged = texts.select("doc_id", F.size("w").cast("long").alias("n_words"), F.coalesce(hits, F.array()).alias("hits")) \
        .select("doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), F.array_distinct("hits.phrase").alias("own"))
    return judged.select("doc_id", "n_words", "n_hit", F.explode_outer("own").alias("phrase")).join(found, "phrase", "left") \
        .groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.max("n_hit").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = find_benchmark(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
