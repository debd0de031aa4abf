"""Find credentials in texts: fixed patterns, and formats learned from what they find.

The patterns label credentials by kind. From a bounded sample of each kind a
probabilistic automaton is inferred: the prefix tree of the sample, with states
merged as long as their outgoing frequencies are compatible. Every other
candidate string of a text is then scored by all automata, which finds
credentials that stand without a telling word or prefix. Host names, versions
and the like can have the same format, so a candidate must also be far more
likely as a credential than as ordinary text, whose pairs of neighbouring
characters are counted over the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.frames import map_texts
from ridestack.llm.texts import TextSlice

#: Patterns by kind; the last group is the credential, with the fewest characters it must have.
PATTERNS = {
    "assign": (
        re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
        8,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(rb"([0-9a-f]{32,})"), 32),
}
#: Kind of the spans that only an automaton finds.
LEARNED = "format"
#: Without one of these, in small letters, a text has no ``assign`` span.
_TELLING = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
#: A candidate has letters and digits, as many characters as the shortest credential, and no full stop at its end.
_CANDIDATE = re.compile(
    rb"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{%d,}[A-Za-z0-9+/_=-]"
    % (min(shortest for _, shortest in PATTERNS.values()) - 1)
)
#: At most so many labelled credentials of each kind are learned from.
MAX_EXAMPLES = 300
#: Confidence of the test whether two states are alike.
ALPHA = 0.05
#: States that lie at so few different distances from the end must also agree in these, which keeps fixed lengths.
FIXED_LENGTHS = 2
#: Bits a symbol by which a candidate may be less likely than the least likely examples.
SLACK_BITS = 0.1
#: Bits by which a candidate must be likelier as a credential than as ordinary text.
EVIDENCE_BITS = 12

_END = "$"
#: Bits that choose one character of each symbol.
_CHOICE = {"9": math.log2(10), "f": math.log2(6), "z": math.log2(20), "A": math.log2(26), "-": math.log2(6)}
#: Number of each character that candidates consist of; 0 is any other byte.
_NUMBERS = np.zeros(256, dtype=np.int64)
_NUMBERS[[b for b in range(128) if chr(b).isalnum() or chr(b) in "+/_.=-"]] = range(1, 69)
_KINDS = 69
#: Name of the rows that count pairs of neighbouring characters.
_PAIRS = "pairs"


def _symbols(text: bytes) -> str:
    """Hex letters, other small letters, capitals, digits and signs as one symbol each."""
    return "".join(
        "9" if 48 <= c <= 57 else "f" if 97 <= c <= 102 else "z" if 97 <= c <= 122 else "A" if 65 <= c <= 90 else "-"
        for c in text
    )


@dataclass
class FormatAutomaton:
    """States as ``{symbol: (probability, next state)}``; ``least`` is the lowest score it accepts."""

    states: list[dict[str, tuple[float, int]]]
    least: float = -math.inf

    def score(self, text: bytes) -> float:
        """Mean log2 probability of a symbol, the end included; minus infinity for another format."""
        state, total = 0, 0.0
        for symbol in _symbols(text) + _END:
            step = self.states[state].get(symbol)
            if step is None:
                return -math.inf
            total += math.log2(step[0])
            state = step[1]
        return total / (len(text) + 1)

    def accepts(self, text: bytes) -> bool:
        return self.score(text) >= self.least


@dataclass
class CredentialFormats:
    """Automata by kind, and ``ordinary[a, b]``, the bits of character ``b`` after ``a`` in ordinary text."""

    automata: dict[str, FormatAutomaton]
    ordinary: np.ndarray

    def fits(self, text: bytes) -> bool:
        """Whether a learned format accepts the text, and ordinary text hardly ever has it."""
        scores = [a.score(text) for a in self.automata.values() if a.accepts(text)]
        if not scores:
            return False
        as_credential = sum(_CHOICE[symbol] for symbol in _symbols(text)) - max(scores) * (len(text) + 1)
        numbers = _NUMBERS[np.frombuffer(b" " + text + b" ", np.uint8)]
        return self.ordinary[numbers[:-1], numbers[1:]].sum() - as_credential >= EVIDENCE_BITS


def infer_automaton(examples: list[bytes], alpha: float = ALPHA) -> FormatAutomaton:
    """Merge compatible states of the examples' prefix tree, breadth first."""
    counts: list[dict[str, int]] = [{}]
    nexts: list[dict[str, int]] = [{}]
    to_end: list[set[int]] = [set()]
    for example in examples:
        state = 0
        for left, symbol in zip(range(len(example), -1, -1), _symbols(example) + _END):
            to_end[state].add(left)
            counts[state][symbol] = counts[state].get(symbol, 0) + 1
            if symbol not in nexts[state]:
                nexts[state][symbol] = len(counts)
                counts.append({})
                nexts.append({})
                to_end.append(set())
            state = nexts[state][symbol]

    def alike(a: int, b: int) -> bool:
        """Whether all outgoing frequencies agree within Hoeffding's bound, here and below."""
        if to_end[a] != to_end[b] and min(len(to_end[a]), len(to_end[b])) <= FIXED_LENGTHS:
            return False
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            in_a, in_b = sum(counts[a].values()), sum(counts[b].values())
            if not in_a or not in_b:
                if in_a != in_b:
                    return False
                continue
            bound = math.sqrt(0.5 * math.log(2 / alpha)) * (in_a**-0.5 + in_b**-0.5)
            for symbol in counts[a].keys() | counts[b].keys():
                if abs(counts[a].get(symbol, 0) / in_a - counts[b].get(symbol, 0) / in_b) > bound:
                    return False
                if symbol in nexts[a] and symbol in nexts[b]:
                    pending.append((nexts[a][symbol], nexts[b][symbol]))
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            to_end[a] |= to_end[b]
            for symbol, count in counts[b].items():
                counts[a][symbol] = counts[a].get(symbol, 0) + count
                if symbol in nexts[a]:
                    pending.append((nexts[a][symbol], nexts[b][symbol]))
                else:
                    nexts[a][symbol] = nexts[b][symbol]

    kept, frontier = [0], [(0, s) for s in sorted(nexts[0])]
    while frontier:
        parent, symbol = frontier.pop(0)
        state = nexts[parent][symbol]
        if state in kept:
            continue
        same = next((k for k in kept if alike(k, state)), None)
        if same is None:
            kept.append(state)
            frontier += [(state, s) for s in sorted(nexts[state])]
        else:
            nexts[parent][symbol] = same
            fold(same, state)
            frontier += [(k, s) for k in kept for s in sorted(nexts[k]) if nexts[k][s] not in kept and (k, s) not in frontier]
    number = {state: i for i, state in enumerate(kept)}
    automaton = FormatAutomaton(
        [{s: (c / sum(counts[k].values()), number[nexts[k][s]]) for s, c in counts[k].items()} for k in kept]
    )
    automaton.least = min(map(automaton.score, examples), default=math.inf) - SLACK_BITS
    return automaton


def pattern_spans(text: bytes) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in bytes of what the fixed patterns find, left to right for each kind."""
    spans = []
    small = text.lower()
    for kind, (pattern, shortest) in PATTERNS.items():
        if kind == "assign" and not any(word in small for word in _TELLING):
            continue
        for match in pattern.finditer(text):
            if len(match[match.lastindex]) >= shortest:
                spans.append((match.start(), match.end(), kind))
    return spans


def _in_characters(text: bytes, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Spans with code points for bytes, ordered by start, then by kind."""
    order = [*PATTERNS, LEARNED]
    found, characters, at = {}, 0, 0
    for place in sorted({p for start, end, _ in spans for p in (start, end)}):
        characters += len(text[at:place].decode("utf-8", "replace"))
        found[place], at = characters, place
    return sorted(((found[s], found[e], k) for s, e, k in spans), key=lambda x: (x[0], order.index(x[2]), x[1]))


def _span_table(docs: DataFrame, find: Callable[[bytes], list[tuple[int, int, str]]]) -> DataFrame:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def spans(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        rows = []
        for row in range(part.rows):
            text = part.text(row)
            found = _in_characters(text, find(text))
            rows.append([{"start": s, "end": e, "kind": k} for s, e, k in found])
        return {"doc_id": ids, "spans": pa.array(rows, kind)}

    return map_texts(docs, spans, "doc_id long, spans array<struct<start:long,end:long,kind:string>>")


def learn_formats(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> CredentialFormats:
    """An automaton for each kind, from its ``max_examples`` distinct credentials with the smallest hashes.

    Ordinary text is all text but what the patterns find and the candidates.
    """

    def label(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        kinds, values = [], []
        numbers = _NUMBERS[part.data]
        for row in range(part.rows):
            text = part.text(row)
            for start, end, kind in pattern_spans(text):
                match = PATTERNS[kind][0].match(text, start)
                kinds.append(kind)
                values.append(match[match.lastindex])
                numbers[part.offsets[row] + start : part.offsets[row] + end] = 0
            for match in _CANDIDATE.finditer(text):
                numbers[part.offsets[row] + match.start() : part.offsets[row] + match.end()] = 0
        pairs = numbers[:-1] * _KINDS + numbers[1:]
        pairs[[at - 1 for at in part.offsets[1:-1] if 0 < at < len(numbers)]] = 0  # the next character is another text's
        counts = np.bincount(pairs, minlength=_KINDS**2)
        seen = np.flatnonzero(counts)
        return {
            "kind": pa.array(kinds + [_PAIRS] * len(seen), pa.string()),
            "value": pa.array(values + [int(pair).to_bytes(2, "big") for pair in seen], pa.binary()),
            "n": np.append(np.ones(len(kinds), np.int64), counts[seen]),
        }

    labelled = map_texts(docs, label, "kind string, value binary, n long").groupBy("kind", "value").agg(F.sum("n").alias("n"))
    labelled = labelled.checkpoint()
    automata = {}
    for kind in PATTERNS:
        smallest = labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples)
        automata[kind] = infer_automaton(sorted(bytes(row.value) for row in smallest.collect()))
    pairs = np.full(_KINDS**2, 0.5)
    for row in labelled.where(F.col("kind") == _PAIRS).collect():  # at most _KINDS ** 2 rows
        pairs[int.from_bytes(row.value, "big")] += row.n
    pairs = pairs.reshape(_KINDS, _KINDS)
    return CredentialFormats(automata, np.log2(pairs.sum(axis=1, keepdims=True) / pairs))


def _finder(docs: DataFrame, formats: CredentialFormats | None) -> Callable[[bytes], list[tuple[int, int, str]]]:
    """What finds all spans of a text, in bytes."""
    formats = learn_formats(docs) if formats is None else formats

    def learned(text: bytes, start: int, end: int) -> list[tuple[int, int, str]]:
        """The candidate if it fits, else those of its parts between full stops and equals signs that do."""
        if formats.fits(text[start:end]):
            return [(start, end, LEARNED)]
        parts = [(start + m.start(), start + m.end()) for m in re.finditer(rb"[^.=]+", text[start:end])]
        return [(s, e, LEARNED) for s, e in parts if e - s < end - start and _CANDIDATE.fullmatch(text[s:e]) and formats.fits(text[s:e])]

    def find(text: bytes) -> list[tuple[int, int, str]]:
        spans = pattern_spans(text)
        taken = list(spans)
        for match in _CANDIDATE.finditer(text):
            if all(match.end() <= s or match.start() >= e for s, e, _ in taken):
                spans += learned(text, *match.span())
        return spans

    return find


def find_credentials(docs: DataFrame, formats: CredentialFormats | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (start, end, kind; in code points, end exclusive) of every whole text.

    Pattern spans are always there; candidates apart from them that fit a
    learned format get kind ``format``. NULL and empty texts have no spans,
    and repeated rows get equal ones. ``formats`` are learned from ``docs``
    unless given.
    """
    return _span_table(docs, _finder(docs, formats))


def redact_credentials(docs: DataFrame, formats: CredentialFormats | None = None) -> DataFrame:
    """All rows and columns, with every credential in ``text`` replaced by its kind in brackets; NULL becomes empty."""
    find = _finder(docs, formats)

    def redact(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        texts = []
        for row in range(part.rows):
            text, pieces, at = part.text(row), [], 0
            for start, end, kind in sorted(find(text)):
                if end > at:
                    pieces += [text[at : max(start, at)], b"" if start < at else f"[{kind}]".encode()]
                    at = end
            texts.append(b"".join([*pieces, text[at:]]).decode("utf-8"))
        return {"doc_id": ids, "text": pa.array(texts, pa.string())}

    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    return map_texts(docs, redact, "doc_id long, text string", carry=others).select(*docs.columns)
