import random
import sys

import corpus_pipeline
from ridestack.llm.near_duplicates import SHINGLE_WORDS, drop_near_duplicates, near_duplicates


def expected(rows, percent=85):
    """All pairs of shingle sets compared, then components by repeated merging."""
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}
        sets[doc_id] = shingles if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {d: low if c == high else c for d, c in component.items()}
    return sorted((d, len(sets[d]), component[d], component[d] == d) for d in ids)


def test_groups_match_comparing_all_pairs(documents):
    """Made-up texts: chains of small edits, where only neighbours are alike, and copies in other letters."""
    rng = random.Random(9)
    rows, doc_id = [], 0
    for _ in range(25):
        words = [rng.choice("abcdefghijklmnopqrst") + str(rng.randrange(30)) for _ in range(rng.randrange(3, 300))]
        for _ in range(rng.randrange(1, 9)):
            rows.append((doc_id, " ".join(words)))
            doc_id += 1
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
    rows += [(900, rows[0][1].upper()), (901, rows[0][1]), (902, "one two"), (903, "ONE  two"), (904, ""), (905, None), (906, "")]
    found = sorted(tuple(r) for r in near_duplicates(documents(rows)).collect())
    assert found == expected(rows)
    kept = {r.doc_id for r in drop_near_duplicates(documents(rows)).collect()}
    assert kept == {d for d, _, _, k in found if k}
    assert sorted(tuple(r) for r in near_duplicates(documents(rows), 80).collect()) == expected(rows, 80)


def test_corpus_has_one_of_texts_that_share_four_fifths(spark, documents):
    """Made-up texts of 100 word sequences, 10 of them changed: 90 of 110 are shared."""
    words = [f"w{i}" for i in range(104)]
    changed = [f"new{i}" if i in (30, 70) else w for i, w in enumerate(words)]
    docs = documents([(1, " ".join(words)), (2, " ".join(changed)), (3, "quite another text")])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()) == [1, 3]


def test_odd_rows(documents):
    rows = [(None, "a b c d e f"), (None, None), (7, "x" * 50_000), (7, "x" * 50_000)]
    found = near_duplicates(documents(rows)).collect()
    assert len(found) == 4 and all(r.kept for r in found)
    assert near_duplicates(documents([])).collect() == []


def test_a_stray_beside_a_large_group_adds_few_rows_and_meets_every_member(spark, monkeypatch):
    operator = sys.modules["ridestack.llm.near_duplicates"]
    monkeypatch.setattr(operator, "BLOCK", 8)
    for size in (400, 800):
        rows = [(n, 0, 7, 0) for n in range(size)] + [(size + n, 0, 7, size + n // 2) for n in range(20)]
        members = spark.createDataFrame(rows, "node long, band int, bucket long, component long")
        dealt = operator._block_pairs(members).collect()
        # Three blocks of the rest: each member of the large group goes to three tasks.
        assert len(dealt) <= 3 * size + 20 * (size // 8 + 3)
        tasks = {}
        for row in dealt:
            tasks.setdefault(row.task, []).append(row)
        met = {(a.node, b.node) for own in tasks.values() for a in own if a.node >= size for b in own if a.component != b.component}
        assert met == {(a[0], b[0]) for a in rows if a[0] >= size for b in rows if a[3] != b[3]}
