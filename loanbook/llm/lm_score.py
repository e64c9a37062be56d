"""Language-model scores of documents by a log-bilinear neural model.

Word counts and pairs of neighbouring words come from all training documents.
The most frequent words are classes of their own, the more the larger the
corpus; the others fall into groups by their ending. Two log-bilinear models (Mnih and Hinton, 2007) predict the
class of a word, one from the word before it, one from the word before that.
They are trained by noise-contrastive estimation on the pair counts, with the
expectation over the noise taken exactly, so the cost of training depends on
the number of classes only. One matrix product each then gives the
normalised probabilities of all pairs of classes. Both are mixed with the
plain frequencies of the classes; the weights are those that suit a tenth of
the training documents best, which the models have not seen. Within its group,
a word has its share of the counts.

The driver and all tasks hold tables over pairs of classes, which grow with the
cube root of the number of distinct words: 20 MB for a million words, 200 MB
for a billion. The counts of rarer words stay distributed and are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.words import Words, chunks, mix
from loanbook.session import checkpoint_dir, ship_package

#: Words with a class of their own: so many times the sixth root of the number of distinct words.
CLASS_FACTOR = 150
ENDINGS = 128
#: Counts of at most so many words are sent to all tasks; a count takes 16 bytes.
SENT_WORDS = 250_000
DIMENSIONS = 32
NOISE = 10
STEPS = 150
#: Words before a word that help to predict it.
CONTEXT = 2
#: Weights of the models and the plain frequencies that are tried, in tenths.
MIXTURES = np.array([(a, b, 10 - a - b) for a in range(10) for b in range(10 - a)]) / 10


@dataclass(frozen=True)
class Corpus:
    """Sizes of the training text and the counts that every task gets."""

    tokens: int
    distinct: int
    frequent: np.ndarray  # hashes of the words that are classes, sorted
    words: np.ndarray  # hashes of words with known counts, sorted
    counts: np.ndarray
    group_size: np.ndarray  # (c + 1) summed over the words of each ending, and 1 for all unseen ones
    texts: int  # how often the end of a text occurs

    @property
    def classes(self) -> int:
        return len(self.frequent) + ENDINGS + 1


def _find(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``words`` in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return place, table[place] == words


def _endings(words: Words) -> np.ndarray:
    """A group for each word by its last two bytes."""
    last, before = words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, words.starts)]
    return (mix(last.astype(np.uint64) << np.uint64(8) | before) % np.uint64(ENDINGS)).astype(np.int64)


def _steps(words: Words, corpus: Corpus) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Classes of all tokens, the nearest classes before each, and the row of each; every text ends with a token of its own.

    Before its first word, a text has nothing but ends.
    """
    place, frequent = _find(words.hashes, corpus.frequent)
    own = np.where(frequent, place, len(corpus.frequent) + _endings(words))
    row = np.repeat(np.arange(len(words)), words.counts() + 1)
    classes = np.full(len(row), corpus.classes - 1)
    ends = np.cumsum(words.counts() + 1) - 1
    inside = np.ones(len(row), bool)
    inside[ends] = False
    classes[inside] = own
    before = [classes]
    for _ in range(CONTEXT):
        shifted = np.concatenate([[corpus.classes - 1], before[-1][:-1]])
        shifted[ends[:-1] + 1] = corpus.classes - 1
        before.append(shifted)
    return classes, before[1:], row


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n): occurrences of every word, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for _, _, data, offsets in chunks(batch.column(0)):
                words = Words(data, offsets, lower=True)
                hashes.append(words.hashes)
                endings.append(_endings(words))
            word, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.concatenate(endings)[first].astype(np.int32)), pa.array(n)],
                                             names=["word", "ending", "n"])

    ship_package(texts.sparkSession)
    return texts.select("text").mapInArrow(run, "word long, ending int, n long").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _at_most(counts: DataFrame, rows: int) -> DataFrame:
    """The most frequent words, all down to some frequency: ``rows`` at most."""
    level = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # under 512 rows
    total, least = 0, float("inf")
    for r in sizes:
        total += r["count"]
        if total > rows:
            break
        least = r["level"]
    return counts.where(level >= F.lit(least))


def measure_corpus(counts: DataFrame, texts: int) -> Corpus:
    """What all tasks need to know of the word counts."""
    groups = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    sent = _at_most(counts, SENT_WORDS).select("word", "ending", "n").toArrow()
    word, n = sent["word"].to_numpy().view(np.uint64), sent["n"].to_numpy()
    order = np.argsort(word)
    top = np.lexsort((word, -n))[:int(CLASS_FACTOR * groups["v"].sum() ** (1 / 6))]
    group_size = np.ones(ENDINGS)
    np.add.at(group_size, groups["ending"].to_numpy(np.int64), (groups["n"] + groups["v"]).to_numpy(float))
    np.subtract.at(group_size, sent["ending"].to_numpy()[top], n[top] + 1.0)
    return Corpus(int(groups["n"].sum()) + texts, int(groups["v"].sum()) + (texts > 0), np.sort(word[top]), word[order], n[order], group_size, texts)


def count_pairs(texts: DataFrame, corpus: Corpus) -> np.ndarray:
    """How often each class follows each other one, at each distance: a matrix for each distance."""
    sent = texts.sparkSession.sparkContext.broadcast(corpus)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        pairs = np.zeros((CONTEXT, known.classes**2), np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                now, before, _ = _steps(Words(data, offsets, lower=True), known)
                for distance, context in enumerate(before):
                    pairs[distance] += np.bincount(context * known.classes + now, minlength=known.classes**2)
        filled = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(pairs.ravel()[filled])], names=["pair", "n"])

    rows = texts.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CONTEXT * corpus.classes**2)
    out[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(CONTEXT, corpus.classes, corpus.classes)


def train_log_bilinear(pairs: np.ndarray, seed: int = 0) -> np.ndarray:
    """P(class | class before), from counts of pairs, by noise-contrastive estimation."""
    n, total = len(pairs), max(pairs.sum(), 1.0)
    rng = np.random.default_rng(seed)
    noise = (pairs.sum(axis=0) + 1) / (pairs.sum() + n)
    before = (pairs.sum(axis=1) / total).astype(np.float32)[:, None]
    real = (pairs / total).astype(np.float32)
    against = (NOISE * noise).astype(np.float32)
    params = [rng.normal(0, 0.1, (n, DIMENSIONS)), np.eye(DIMENSIONS), rng.normal(0, 0.1, (n, DIMENSIONS)), np.log(noise)]
    params = [p.astype(np.float32) for p in params]  # context vectors, their transformation, target vectors, biases
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        context, turn, target, bias = params
        sight = context @ turn
        is_real = 1 / (1 + np.exp(np.minimum(np.log(against) - bias - sight @ target.T, 80)))
        error = real * (1 - is_real) - before * against * is_real
        back = error @ target
        # Rare contexts learn at the pace of common ones: Adam scales each weight's step.
        for i, g in enumerate((back @ turn.T, context.T @ back, error.T @ sight, error.sum(axis=0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            params[i] = params[i] + 0.05 * (1 - step / (STEPS + 1)) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-9)
    context, turn, target, bias = params
    scores = context @ turn @ target.T + bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return (scores / scores.sum(axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class Mixture:
    """Probabilities of classes after each class before, at each distance, and without any context."""

    after: np.ndarray
    plain: np.ndarray
    weights: np.ndarray

    def parts(self, now: np.ndarray, before: list[np.ndarray]) -> np.ndarray:
        """What each part of the mixture says of each token."""
        return np.stack([*(table[context, now] for table, context in zip(self.after, before, strict=True)), self.plain[now]])


def fit_mixture(texts: DataFrame, corpus: Corpus) -> Mixture:
    """Train a model for each distance on nine tenths of ``texts``, and weigh them on the rest."""
    tenth = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    pairs = count_pairs(texts.where(~F.coalesce(tenth, F.lit(False))), corpus)
    plain = (pairs[0].sum(axis=0) + 1) / (pairs[0].sum() + corpus.classes)
    draft = Mixture(np.stack([train_log_bilinear(p) for p in pairs]), plain, MIXTURES[0])
    sent = texts.sparkSession.sparkContext.broadcast((corpus, draft))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = sent.value
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                now, before, _ = _steps(Words(data, offsets, lower=True), known)
                parts = model.parts(now, before)
                fit = [float(np.log(w @ parts).sum()) for w in MIXTURES]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(fit)), pa.int32()), pa.array(fit)], names=["mixture", "fit"])

    rows = texts.where(tenth).select("text").mapInArrow(run, "mixture int, fit double").groupBy("mixture").agg(F.sum("fit").alias("fit"))
    best = rows.orderBy(F.desc("fit"), "mixture").first()
    return Mixture(draft.after, plain, MIXTURES[best["mixture"] if best else 0])


def score_texts(docs: DataFrame, counts: DataFrame, corpus: Corpus, model: Mixture) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of each text.

    ``base_score`` is the log10 probability of all tokens by their counts plus
    one, ``score`` the model's. A null text is empty: only its end is a token.
    Rows that repeat a doc_id are scored together.
    """
    sent = docs.sparkSession.sparkContext.broadcast((corpus, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mixture = sent.value
        whole, groups = np.log10(known.tokens + known.distinct + 1), np.log10(known.group_size)
        for batch in batches:
            for start, end, data, offsets in chunks(batch.column(1)):
                words = Words(data, offsets, lower=True)
                n = end - start
                now, before, row = _steps(words, known)
                owner = np.repeat(np.arange(n), words.counts())
                place, has = _find(words.hashes, known.words)
                logs = np.where(has, np.log10((known.counts[place] if len(known.counts) else place) + 1.0), 0.0)
                grouped = ~_find(words.hashes, known.frequent)[1]
                own = np.where(grouped, logs - groups[_endings(words)], 0.0)
                tokens = words.counts() + 1
                base = np.bincount(owner, logs, n) + np.log10(known.texts + 1) - tokens * whole
                score = np.bincount(row, np.log10(mixture.weights @ mixture.parts(now, before)), n) + np.bincount(owner, own, n)
                seen = np.bincount(owner, has, n).astype(np.int64) + (known.texts > 0)
                # Words whose counts are not here, once for each text.
                rare = np.flatnonzero(~has)
                order = rare[np.lexsort((words.hashes[rare], owner[rare]))]
                fresh = np.ones(len(order), bool)
                fresh[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
                firsts = np.flatnonzero(fresh)
                times = np.diff(np.append(firsts, len(order)))
                ids = batch.column(0).slice(start, n)
                none = np.zeros(len(firsts))
                # A text's own row carries an arbitrary word zero times, which spreads these rows in the join.
                spread = mix(np.arange(n, dtype=np.uint64) + np.uint64(len(data)) + words.offsets[1:].astype(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([ids, ids.take(pa.array(owner[order][firsts]))]),
                    pa.array(np.concatenate([spread, words.hashes[order][firsts]]).view(np.int64)),
                    pa.array(np.concatenate([np.zeros(n, np.int64), times])),
                    pa.array(np.concatenate([tokens, none.astype(np.int64)])), pa.array(np.concatenate([seen, none.astype(np.int64)])),
                    pa.array(np.concatenate([base, none])), pa.array(np.concatenate([score, none])),
                ], names=["doc_id", "word", "times", "n_tokens", "n_known", "base", "score"])

    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, word long, times long, n_tokens long, n_known long, base double, score double")
    rest = F.coalesce(F.col("times") * F.log10(F.col("n") + 1), F.lit(0.0))
    return parts.join(counts.select("word", "n"), "word", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + rest).alias("base_score"),
        F.sum(F.col("score") + rest).alias("score"),
    )


def held_out(column: str = "doc_id"):
    """True for the seventh of ids that the model does not learn from."""
    return F.crc32(F.col(column).cast("string")) % 7 == 2


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under the model and under plain word counts."""
    checkpoint_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    training = docs.where(~held_out())
    counts = count_words(training).checkpoint()
    corpus = measure_corpus(counts, training.count())
    return score_texts(docs, counts, corpus, fit_mixture(training, corpus)).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")
