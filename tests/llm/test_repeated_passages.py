import random
from collections import Counter

from ridestack.llm.repeated_passages import WINDOW, remove_repeated_passages


def expected(rows):
    """Every window of every document counted in one table."""
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    seen = Counter(tuple(w[i : i + WINDOW]) for _, w in texts for i in range(len(w) - WINDOW + 1))
    result = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            if seen[tuple(words[i : i + WINDOW])] > 1:
                gone.update(range(i, i + WINDOW))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        result.append((doc_id, len(words), len(gone), kept))
    return sorted(result, key=str)


def found(documents, rows):
    return sorted((tuple(r) for r in remove_repeated_passages(documents(rows)).collect()), key=str)


def test_planted_passages_match_a_count_of_all_windows(documents):
    """Made-up texts that share passages of many lengths, runs and near copies."""
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd ef gh ij kl é ñ of the in".split())
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 50, 120, 300)]
    rows = []
    for doc_id in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += [word() for _ in range(rng.randrange(60))]
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += passage[cut:] if rng.random() < 0.5 else passage[: cut + 20]
        if doc_id % 10 == 0:
            words += ["la"] * rng.choice([34, 35, 36, 90]) + ["la", "lo"] * rng.choice([10, 18, 40])
        rows.append((doc_id, rng.choice([" ", "\n", "\t "]).join(words)))
    copy = rows[3][1].split()
    copy[len(copy) // 2 : len(copy) // 2 + 1] = ["changed"]
    rows += [(500, " ".join(copy)), (501, rows[4][1]), (502, rows[4][1])]
    assert found(documents, rows) == expected(rows)


def test_odd_rows(documents):
    long_word = "x" * 100_000
    rows = [(1, None), (2, ""), (3, " \n "), (None, "a b c"), (5, long_word), (6, "one two"), (6, "one two")]
    assert found(documents, rows) == expected(rows)
    assert found(documents, []) == []
