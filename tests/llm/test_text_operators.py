"""Text operators on small made-up rows, against brute force, round trips and held-out accuracy.

The texts, labels and chats are invented for the tests.
"""

from __future__ import annotations

import random

import pytest

from loanbook.llm import byte_bpe, chat, decontaminate, fingerprints, line_templates, lm_score, ngram_join, quality, substring_dedup, token_counts

UPPER = {i: i - 32 for i in range(97, 123)}  # only a-z have two cases for the operators
DOCS = "doc_id long, text string, lang string, n_dropped string, _text int"


def corpus(seed: int = 1) -> list[tuple]:
    """Texts with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=70))
    texts += [texts[3], texts[3].translate(UPPER), texts[5] + " more", f"x {passage} y", f"{passage} z\n{texts[7]}", None, "", " \n\t", "One", "one", "a\x00b  c"]
    long = rng.choices(words, k=9000)
    texts += [" ".join(long), " ".join([*long[:4000], "changed", *long[4001:]])]
    return [(i, t, "en", "kept?", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def word_list(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)}).encode().split()


def shingle_set(text, k):
    w = word_list(text)
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def test_fingerprints_estimate_likeness(spark, docs, empty):
    got = {r.doc_id: r.print for r in fingerprints.fingerprint(docs, {"text": "print"}).collect()}
    texts = {d[0]: d[1] for d in corpus()}
    assert got[3] == got[60] == got[61] and got[65] == got[66] == got[67] == "" and got[68] == got[69]
    pairs = spark.createDataFrame([(i, j, got[i], got[j]) for i in got for j in (3, 62, 66)], "i int, j int, a string, b string")
    for r in pairs.withColumn("like", fingerprints.likeness("a", "b")).collect():
        a, b = shingle_set(texts[r.i], 5), shingle_set(texts[r.j], 5)
        assert abs(r.like - (len(a & b) / len(a | b) if a | b else 1)) < 0.15
    assert fingerprints.fingerprint(empty, {"text": "print"}).count() == 0


@pytest.mark.parametrize("size, similarity, tile", [(3, (90, 100), 4_000_000), (5, (8, 10), 500)])
def test_similar_groups_match_brute_force(docs, empty, size, similarity, tile):
    sets = {d[0]: shingle_set(d[1], size) for d in corpus()}
    least = {i: i for i in sets}
    for _ in sets:  # until labels no longer change
        for i in sets:
            for j in sets:
                if sets[i] and len(sets[i] & sets[j]) * similarity[1] >= len(sets[i] | sets[j]) * similarity[0]:
                    least[i] = least[j] = min(least[i], least[j])
        if all(least[least[i]] == least[i] for i in least):
            break
    got = ngram_join.similar_groups(docs, size, similarity, tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), least[i]) for i in sets}
    assert ngram_join.similar_groups(empty, size, similarity).count() == 0


def test_language_model_beats_counts_and_is_normalised(spark, docs, monkeypatch):
    monkeypatch.setattr(lm_score, "SENT_WORDS", 50)  # most counts are joined
    monkeypatch.setattr(lm_score, "CLASS_FACTOR", 8)
    counts = lm_score.count_words(docs)
    corpus_ = lm_score.measure_corpus(counts, docs.count())
    table = lm_score.fit_mixture(docs, corpus_)
    assert abs(table.after.sum(axis=2) - 1).max() < 1e-4 and abs(table.plain.sum() - 1) < 1e-9 and abs(table.weights.sum() - 1) < 1e-9
    scored = {r.doc_id: r for r in lm_score.score_texts(docs, counts, corpus_, table).collect()}
    assert len(scored) == docs.count() and scored[65].n_tokens == scored[66].n_tokens == 1
    assert all(r.n_known == r.n_tokens == len(word_list(t)) + 1 for i, t, *_ in corpus() for r in [scored[i]])
    assert sum(r.score for r in scored.values()) > sum(r.base_score for r in scored.values())


def test_language_model_without_training_text(docs, empty):
    counts = lm_score.count_words(empty)
    corpus_ = lm_score.measure_corpus(counts, 0)
    table = lm_score.fit_mixture(empty, corpus_)
    assert {r.n_known for r in lm_score.score_texts(docs, counts, corpus_, table).collect()} == {0}


def test_chat_events_fold_and_read_back(spark):
    tricky = f"\\{chat.END} {chat.START}user\n\\\\{chat.END}\\"
    log = [(1, "0", 0, "delta", "user", "He"), (1, "0", 1, None, None, "y"), (1, "0", 1, None, None, "y"),
           (1, "1", 0, "delta", "assistant", "draft"), (1, "1", 1, "regenerate", None, None), (1, "1", 2, "delta", None, tricky),
           (2, "0", 0, "edit", None, None)]
    events = spark.createDataFrame(log, "conv_id long, message string, seq int, kind string, role string, text string")
    rows = sorted(chat.format_chats(events).collect())
    assert [chat.parse(r.segment) for r in rows] == [("user", "Hey"), ("assistant", tricky), ("", "")]
    assert [chat.unescape(r.segment[r.loss_start:r.loss_end]) for r in rows] == ["", tricky, ""]
    assert chat.format_chats(events.limit(0)).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(docs, monkeypatch):
    ranks = byte_bpe.read_ranks()
    tokenizer = byte_bpe.Tokenizer(ranks)
    monkeypatch.setattr(byte_bpe, "LEAF_CHARS", 5)
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "b'll", " ", "  ", "\n", "12", "é", "\x1c", "漢", "'", "!?", " the"], k=rng.randint(0, 40)))
        ids = tokenizer.encode(text)
        assert ids == tokenizer.vocabulary.encode_ordinary(text) and tokenizer.decode(ids) == text.encode()
    blank = "a " + " " * 400_000 + "b"  # more than the library itself takes
    assert tokenizer.decode(tokenizer.encode(blank)) == blank.encode()
    back = byte_bpe.decode_ids(byte_bpe.encode_text(docs, ranks), ranks).select("text", "decoded", "n_dropped").collect()
    assert len(back) == docs.count() and all(bytes(r.decoded) == (r.text or "").encode() for r in back)
    texts = {d[0]: d[1] or "" for d in corpus()}
    replaced = byte_bpe.encode_and_decode(docs, ranks, ids="N_DROPPED", out="text").collect()
    assert all(bytes(r.text).decode() == texts[r.doc_id] and r.N_DROPPED == tokenizer.encode(texts[r.doc_id]) for r in replaced)


def test_token_totals_are_additive_and_batches_count_once(spark, scratch_dir):
    schema = "change string, source string, lang string, tokenizer string, tokens long, old_tokens long"
    target = f"{scratch_dir}/totals"
    assert token_counts.totals(spark, target).count() == 0
    first = spark.createDataFrame([("insert", "a", "en", "v1", 10, None), ("insert", "a", None, "v1", 5, None), ("insert", "a", "en", "v1", None, None)], schema)
    second = spark.createDataFrame([("revise", "a", "en", "v1", 12, 10), ("delete", "a", None, "v1", 5, None)], schema)
    for batch, name in ((first, "one"), (second, "two"), (second, "two"), (first.limit(0), "none")):
        token_counts.apply_batch(batch, target, name)
    assert [tuple(r) for r in token_counts.totals(spark, target).collect()] == [("a", "en", "v1", 2, 12)]


def test_boilerplate_lines_go_and_copies_stay(spark, docs, empty):
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(8))
    copied = "\n".join(line() for _ in range(5))
    rows = [(i, f"{line()}\nPage {i} of the annual report by Acme\n\n{line()}", "x") for i in range(20)] + [(i, copied, None) for i in range(20, 45)] + [(45, None, None)]
    got = {r.doc_id: r for r in line_templates.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, n_dropped string")).collect()}
    for i, text, _ in rows[:20]:
        assert got[i].text == "\n".join(x for x in text.split("\n") if "Acme" not in x) and got[i].n_dropped == 1
    assert all(got[i].text == copied for i in range(20, 45)) and got[45].text is None
    assert line_templates.drop_boilerplate(docs).count() == docs.count() and line_templates.drop_boilerplate(empty).count() == 0


def without_boilerplate(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_templates.drop_boilerplate(rows).orderBy("doc_id").collect()]


def unique_lines(seed):
    rng = random.Random(seed)
    return lambda n: [" ".join("".join(rng.choices("abcdef", k=4)) for _ in range(8)) for _ in range(n)]


def test_boilerplate_blocks_go_as_a_whole_and_near_copies_stay(spark):
    line = unique_lines(4)
    header, notice, footer, copied = line(3), line(4), line(4), line(20)
    own = [(line(2), line(2)) for _ in range(30)]
    near = ["\n".join([*copied[:i % 20], *line(1), *copied[i % 20 + 1:]]) for i in range(400)]
    got = without_boilerplate(spark, ["\n".join([*header, *a, *notice, *b, *footer]) for a, b in own] + near)
    assert got == ["\n".join([*a, *b]) for a, b in own] + near


def test_boilerplate_goes_from_copies_too(spark):
    line = unique_lines(5)
    shared, copied, own = line(1), line(6), [line(4) for _ in range(30)]
    got = without_boilerplate(spark, ["\n".join([*a[:2], *shared, *a[2:]]) for a in own] + ["\n".join([*copied[:3], *shared, *copied[3:]])] * 100)
    assert got == ["\n".join(a) for a in own] + ["\n".join(copied)] * 100


def test_boilerplate_templates_that_share_a_leaf(spark):
    line = unique_lines(6)
    name = lambda: line(1)[0].split()[0]
    forms = ["Read more about {} in our large weekly garden letter today", "Read more about {} on these pages for young sailors today"]
    own = [line(2) for _ in range(60)]
    got = without_boilerplate(spark, ["\n".join([a, forms[i % 3 == 0].format(name()), b]) for i, (a, b) in enumerate(own)])
    assert got == ["\n".join(x) for x in own]


def test_quality_on_held_out_labels_and_odd_rows(spark, docs, empty, sf_medium):
    scored = quality.document_quality(spark, sf_medium).where("held_out").join(spark.read.parquet(f"{sf_medium}/labels.parquet"), "doc_id")
    assert scored.selectExpr("avg(int(predicted = quality))").first()[0] > 0.75
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(docs, none)
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert quality.score_quality(empty, model).count() == 0


def test_quality_of_a_long_text_is_that_of_its_parts(spark):
    rng = random.Random(5)
    good, bad = ([" ".join("".join(rng.choices(letters, k=6)) for _ in range(12)) for _ in range(300)] for letters in ("abcdefgh", "stuvwxyz"))
    model = quality.QualityModel("\n".join(good).encode(), "\n".join(bad).encode(), 0.0, -2.0, 20.0)
    rows = [(size, "\n".join(rng.choices(good, k=size))) for size in (50, 500, 20_000)]
    scores = {r.lines: r.score for r in quality.score_quality(spark.createDataFrame(rows, "lines int, text string"), model).collect()}
    assert min(scores.values()) > 0.9, scores


def test_repeated_passages_match_brute_force(docs, empty):
    first, want = {}, {}
    for i, text, *_ in corpus():
        w = (text or "").encode().split()
        cover = [False] * len(w)
        for a in range(len(w) - 49):
            if first.setdefault(tuple(w[a:a + 50]), i) < i:
                cover[a:a + 50] = [True] * 50
        want[i] = (len(w), sum(cover), b" ".join(x for x, c in zip(w, cover) if not c).decode())
    assert sum(gone for _, gone, _ in want.values()) > 1000
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeated(docs).collect()} == want
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup.remove_repeated(docs, block_windows=20).collect()} == want
    assert substring_dedup.remove_repeated(empty).count() == 0


def test_a_phrase_in_many_documents_is_not_read_by_one_task(spark, monkeypatch):
    """The windows around a shared phrase reach ``_repeated`` only in blocks of bounded size."""
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdef", k=6)) for _ in range(n))
    phrase = text(45)
    rows = spark.createDataFrame([(i, f"{text(20)} {phrase} {text(20)}") for i in range(400)], "doc_id long, text string")
    most = spark.sparkContext.accumulator(0)
    whole = substring_dedup._repeated

    def counted(batches):
        def seen():
            for batch in batches:
                blocks = batch.column(0).to_pylist()
                most.add(sum(blocks.count(b) > 100 for b in set(blocks)))
                yield batch
        return whole(seen())

    monkeypatch.setattr(substring_dedup, "_repeated", counted)
    assert substring_dedup.remove_repeated(rows, block_windows=1000).where("n_removed > 0").count() == 0 and most.value == 0


def test_benchmark_phrases_and_proximity(spark, docs, empty):
    texts = {d[0]: d[1] for d in corpus()}
    items = spark.createDataFrame([("b", " ".join(texts[7].split()[:12]).translate(UPPER)), ("a", "One"), ("c", None), ("d", "nowhere at all")], "item_id string, text string")
    got = {r.doc_id: r for r in decontaminate.find_benchmark(docs, items).collect()}
    assert len(got) == docs.count() and got[65].n_words == 0
    hits = {i: (r.n_hit, r.item_ids) for i, r in got.items() if r.n_hit}
    assert hits[68] == hits[69] == (1, ["a"]) and hits[7][1] == hits[64][1] == ["b"]
    assert {7, 64} <= {r.doc_id for r in decontaminate.near_matches(docs, items).collect()}
    assert decontaminate.find_benchmark(empty, items).count() == 0 and decontaminate.find_benchmark(docs, items.limit(0)).where("n_hit > 0").count() == 0
