"""From raw documents to token ids, in five stages.

Each stage takes all documents that the one before it kept. ``run`` writes the
result of each as Parquet, so that a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.byte_bpe import encode_and_decode, read_ranks
from loanbook.llm.decontaminate import find_benchmark
from loanbook.llm.line_templates import drop_boilerplate
from loanbook.llm.ngram_join import similar_groups
from loanbook.llm.quality import fit_quality, score_quality
from loanbook.session import run_dir

#: Documents that are more likely bad than good go.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    unused = "_".join(["quality", *docs.columns])  # longer than any column's name
    return score_quality(docs, model, out=unused).where(F.col(unused) >= LEAST_QUALITY).drop(unused)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across documents."""
    return drop_boilerplate(docs).drop("n_dropped").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows without an id stay. Rows that share an id stay or go together.
    """
    copies = similar_groups(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    hit = find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text as decoded from them."""
    coded = encode_and_decode(docs, read_ranks(), out="text")
    return coded.withColumn("text", F.col("text").cast("string")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    out = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
