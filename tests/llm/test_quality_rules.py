import random
import re
from collections import Counter

from ridestack.llm.quality_rules import apply_quality_rules, text_statistics


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_counts(documents):
    rng = random.Random(2)
    parts = ["a", "né", "漢字", "#x", "|", " ", " ", "\n", "\n\n", "\t", "b b", "ab\n"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(80)))) for i in range(200)] + [(200, None), (201, "")]
    found = {r.doc_id: tuple(r)[1:] for r in text_statistics(documents(rows)).collect()}
    assert found == {doc_id: counted(text) for doc_id, text in rows}


def test_outliers_of_a_group_are_rejected(spark):
    """Made-up texts: 300 of ordinary words, a few with symbols on every word, and short or missing ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioubcd") for _ in range(rng.randrange(2, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(80, 300))), "en", "web") for i in range(300)]
    rows += [(1000 + i, " ".join(word() + "###" for _ in range(100)), "en", "web") for i in range(5)]
    rows += [(2000, "too short", None, None), (2001, None, "en", None), (2002, "same again " * 100, "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in apply_quality_rules(docs).collect()}
    assert kept == {doc_id: doc_id < 300 for doc_id, *_ in rows}
    assert apply_quality_rules(docs.limit(0)).collect() == []


def test_junk_of_a_rare_source_is_rejected(spark):
    """Made-up texts: sources of three documents, of which one or all have symbols on every word."""
    rng = random.Random(5)
    word = lambda end="": "".join(rng.choice("aeioubcd") for _ in range(rng.randrange(2, 9))) + end
    text = lambda end="": " ".join(word(end) for _ in range(rng.randrange(80, 300)))
    rows = [(i, text(), "en", "web") for i in range(200)]
    rows += [(1000, text(), "en", "rare"), (1001, text(), "en", "rare"), (1002, text("#|#"), "en", "rare")]
    rows += [(2000 + i, text("#|#"), "en", "junk") for i in range(3)] + [(3000, text(), "en", ""), (3001, text(), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = {r.doc_id for r in apply_quality_rules(docs).collect() if not r.kept}
    assert rejected == {1002, 2000, 2001, 2002}
