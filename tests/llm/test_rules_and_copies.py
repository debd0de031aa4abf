import random

from ridestack.llm.credentials import find_credentials, infer_automaton, redact_credentials
from ridestack.llm.exact_duplicates import CuckooIndex, drop_exact_duplicates, exact_duplicates
from ridestack.llm.frames import has_row_keys, mark_row_keys
from ridestack.llm.near_duplicates import drop_near_duplicates
from ridestack.llm.url_rules import judge_urls


def test_index_inserts_deletes_and_grows():
    index, rng = CuckooIndex(buckets=2), random.Random(1)
    digests = [rng.randbytes(32) for _ in range(3000)]
    for i, digest in enumerate(digests):
        index.add(digest, i)
    index.add(digests[0], 7000)
    assert index.find(digests[0])[1:] == [7000, 2] and index.size == 3000
    assert all(index.delete(d) for d in digests[:1000]) and not index.delete(digests[0])
    assert all((index.find(d) is None) == (i < 1000) for i, d in enumerate(digests))


def test_largest_id_of_equal_texts_stays(documents):
    rows = [(1, "Ab é"), (2, "aB é"), (3, "ab É"), (4, None), (5, ""), (9, "x"), (None, "x"), (None, "alone"), (6, "y" * 99_999)]
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(rows)).collect()}
    assert found == {
        (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
        (9, 9, 2, True), (None, 9, 2, False), (None, None, 1, True), (6, 6, 1, True),
    }
    assert sorted(r.doc_id or 0 for r in drop_exact_duplicates(documents(rows)).collect()) == [0, 2, 3, 5, 6, 9]
    assert exact_duplicates(documents([])).collect() == []


def test_one_row_stays_of_repeated_deliveries(documents):
    """Made-up rows: one received twice, one id with two texts, and copies without an id."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (2, "own text"), (2, "copied text"), (3, "copied text"), (None, long), (None, "x y"), (None, "x y")]
    left = lambda docs: sorted((r.doc_id or 0, r.text) for r in docs.collect())
    assert left(drop_exact_duplicates(documents(rows))) == [(0, "x y"), (1, long), (2, "own text"), (3, "copied text")]
    assert left(drop_near_duplicates(documents(rows))) == [(0, "x y"), (1, long), (2, "copied text"), (2, "own text")]


def test_callers_own_row_key_stays(spark, documents):
    """The table's own column ``row_key`` repeats, so it tells no rows apart."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = documents([(1, text), (2, text), (3, "other")]).selectExpr("7 as row_key", "*")
    for drop, stays in ((drop_exact_duplicates, 2), (drop_near_duplicates, 1)):
        assert sorted(map(tuple, drop(rows).collect())) == sorted([(7, stays, text), (7, 3, "other")])


def test_marked_keys_survive_writing(spark, documents, tmp_path):
    mark_row_keys(documents([(1, "a"), (2, "a")])).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    kept = drop_exact_duplicates(stored)
    assert has_row_keys(stored) and has_row_keys(kept) and kept.columns == stored.columns and kept.count() == 1


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/x/", "block"), ("b.a.com/x/y", "allow")], "rule string, verdict string")
    urls = {
        "http://A.com/x/1": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://b.a.com/x/yes?q=/": ("b.a.com", "/x/yes", "b.a.com/x/y", "allow"),
        "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        "http://a.com?x": ("a.com", "", None, "none"),
        "a.com/x/": ("", "", None, "none"),
        None: ("", "", None, "none"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, default="none").collect()}
    assert found == urls


def test_equally_long_rules_and_clashing_columns(spark):
    rules = spark.createDataFrame([("b.com/x", "block"), ("com/xyz", "allow")], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b.com/xyz", "mine")], "page_id long, url string, best string")
    assert [tuple(r) for r in judge_urls(pages, rules).select("best", "rule", "verdict").collect()] == [("mine", "b.com/x", "block")]


def test_credentials_by_pattern_and_by_learned_format(documents):
    """Credentials here are made up for the test."""
    rng = random.Random(6)
    key = lambda: "AKIA" + "".join(rng.choice("ABCDEFGHIJ234567") for _ in range(16))
    rows = [(i, f"é key {key()} end") for i in range(60)] + [(60, None), (61, "token: short"), (62, 'Secret = "abcd1234"')]
    rows.append((63, f"bare QWER{key()[4:]} and plain-words-only-here"))
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in find_credentials(documents(rows)).collect()}
    assert spans[0] == [(6, 26, "access")] and spans[60] == spans[61] == [] and spans[62] == [(0, 18, "assign")]
    assert spans[63] == [(5, 25, "format")]
    texts = {r.doc_id: r.text for r in redact_credentials(documents(rows)).collect()}
    assert texts[0] == "é key [access] end" and texts[63] == "bare [format] and plain-words-only-here"
    automaton = infer_automaton([b"ab12", b"cd34", b"ef56"])
    assert automaton.accepts(b"ba99") and not automaton.accepts(b"ba999") and not automaton.accepts(b"99ba")


def test_short_and_dotted_credentials_without_a_telling_word(documents):
    """Credentials and texts here are made up for the test."""
    rng = random.Random(9)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    draw = lambda size: "".join(rng.choice(signs) for _ in range(size - 2)) + "4k"
    short, dotted = lambda: draw(rng.randrange(10, 16)), lambda: ".".join(draw(12) for _ in range(3))
    word = lambda: "".join(rng.choice(["ba", "no", "ti", "re", "lo", "mail", "ex"]) for _ in range(rng.randrange(2, 5)))
    ordinary = lambda: f"{word()}{rng.randrange(10)}.{word()}.com {word()}.{rng.randrange(100)} {word()}-v1.2.3 2024-05-1{rng.randrange(10)}T10.30"
    text = lambda: " ".join(f"{word()} {ordinary()} {word().title()}" for _ in range(20))
    rows = [(i, f"{text()} password = {short() if i % 2 else dotted()} {text()}") for i in range(200)]
    bare = {1000 + i: short() if i % 2 else dotted() for i in range(40)}
    rows += [(i, f"{text()} {secret}. {text()}") for i, secret in bare.items()] + [(2000 + i, text()) for i in range(100)]
    texts, found = dict(rows), {r.doc_id: r.spans for r in find_credentials(documents(rows)).collect()}
    spans = {i: [texts[i][s.start : s.end] for s in found[i] if s.kind == "format"] for i in texts}
    assert sum(spans[i] == [secret] for i, secret in bare.items()) >= 36
    assert not any(spans[i] for i in texts if i not in bare)
