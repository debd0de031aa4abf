import random

import numpy as np
import pyarrow as pa

from ridestack.llm.quality_classifier import classify_quality, count_grams, drop_low_quality, log_probabilities
from ridestack.llm.texts import text_slices
from ridestack.llm.toxicity import WINDOW, ToxicityNetwork, learn_toxicity, score_toxicity, word_table


def test_probabilities_of_all_next_letters_sum_to_one(spark, documents):
    counts = count_grams(documents([(1, "abracadabra abra"), (2, "banana band"), (3, None)])).checkpoint()
    letters = [r[0] for r in counts.selectExpr("gram & 4095").distinct().collect()]
    context = (ord("a") + 1) << 24 | (ord("b") + 1) << 12 | (ord("r") + 1)
    every = spark.range(4096).selectExpr(f"{context << 12} + id as gram")
    found = {r.gram & 4095: 2**-r.bits for r in log_probabilities(counts, every).collect()}
    assert abs(sum(found.values()) - 1) < 1e-6 and max(found, key=found.get) == ord("a") + 1 and len(letters) > 5


def test_unlike_texts_are_rejected(spark):
    """Made-up texts of common syllables, and some of signs."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ba", "no", "ti", "re", "lo"]) for _ in range(3))
    rows = [(i, " ".join(word() for _ in range(80)), "en") for i in range(120)]
    rows += [(200 + i, " | ".join("#" + word().upper() for _ in range(80)), "en") for i in range(5)]
    rows += [(300, None, None), (301, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in classify_quality(docs, docs.where("doc_id < 60")).collect()}
    assert kept == {doc_id: doc_id < 120 for doc_id, *_ in rows}
    assert classify_quality(docs.limit(0), docs.where("doc_id < 60")).collect() == []
    without_ids = docs.selectExpr("if(doc_id < 60, doc_id, null) as doc_id", "text", "lang")
    assert drop_low_quality(without_ids, docs.where("doc_id < 60")).count() == 120
    own = drop_low_quality(docs.selectExpr("*", "'mine' as row_key"), docs.where("doc_id < 60"))
    assert own.columns == [*docs.columns, "row_key"] and {r.row_key for r in own.collect()} == {"mine"}


def test_doubled_words_are_rejected(spark):
    """Made-up texts of common words; some say every word twice, as a deliberately corrupted text does."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ba", "no", "ti", "re", "lo"]) for _ in range(rng.randrange(2, 5))) for _ in range(2000)]
    text = lambda size: [rng.choice(words) for _ in range(size)]
    rows = [(i, " ".join(text(rng.randrange(40, 400))), "en") for i in range(150)]
    rows += [(200 + i, " ".join(f"{w} {w}" for w in text(20 * (i + 1))), "en") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in classify_quality(docs, docs.where("doc_id < 80")).collect()}
    assert kept == {doc_id: doc_id < 200 for doc_id, *_ in rows}


def test_network_finds_unseen_texts_with_insults(spark, documents):
    """Made-up insults in made-up texts; the last two hundred texts are held out."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice(["ba", "no", "ti", "re", "lo"]) for _ in range(3))
    rows, labels = [], []
    for i in range(800):
        words = [word() for _ in range(rng.randrange(30, 150))]
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = "zukk" + rng.choice(["er", "ig", "o"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = documents([*rows, (900, None), (901, "")])
    network = learn_toxicity(docs, spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, network).collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[600:])
    assert right >= 190 and scores[900] == scores[901] == 0


def test_every_window_is_scored():
    """Each window's score equals that of its words, read with the words around them in one go."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 50, size)) for size in (1, 23, 24, 25, 60, 0, 200)]
    (part,) = text_slices(pa.array(texts, pa.large_string()))
    table, network = word_table(part), ToxicityNetwork(2)
    scores, row = network.score_windows(table)
    assert np.bincount(row, minlength=7).tolist() == [1, 1, 1, 2, 37, 0, 177]
    inputs, w, expected = network.vectors(table), network.weights, []
    for a, b in zip(table.first, table.first[1:]):
        words = inputs[table.index[a:b]][:, None]
        whole = np.ones((b - a, 1), bool)
        states = [network._read(words @ w["inputs"][i] + w["bias"][i], whole, i, None)[:, 0] for i in (0, 1)]
        states = np.concatenate(states, axis=1)
        for start in range(max(b - a - WINDOW, 0) + 1 if b > a else 0):
            own = states[start : start + WINDOW]
            share = np.exp(own @ w["attention"])
            expected.append(1 / (1 + np.exp(-(share @ own @ w["output"] / share.sum() + w["offset"][0]))))
    assert np.abs(scores - expected).max() < 0.002


def test_no_labels_and_no_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents([(1, "some words"), (2, None)])
    assert all(r.score < 0.5 for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect())
    assert score_toxicity(documents([]), learn_toxicity(documents([]), labels)).collect() == []
