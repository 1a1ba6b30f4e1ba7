"""Finding credentials, also of formats that no pattern describes.

Patterns find three kinds of credentials. Those found are labelled examples
from which the grammar of each kind is inferred: the examples form a prefix
tree, and states whose continuations do not differ more than chance allows are
merged, which leaves a small probabilistic automaton (the ALERGIA algorithm).
Every other long token is then a candidate. It is reported if some automaton
finds it far more likely than the statistics of ordinary tokens do.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and the least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Shorter runs fail anyway: the whole run is tried at once.
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
#: The kind of spans that only the automata find.
INFERRED = "format"
#: Tokens that may be credentials: long, with a letter and a digit.
CANDIDATE = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: Examples of each kind that the automata are fitted to.
MAX_EXAMPLES = 1000
#: Longer examples are not learnt from; they are still scored.
MAX_EXAMPLE_CHARS = 128
#: Confidence of the test that two states differ.
ALPHA = 0.05
#: Natural logarithm of the odds from which a candidate is reported.
LEAST_LOG_ODDS = 12.0

#: Tokens whose statistics are the ordinary ones, unless they are part of a credential.
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{8,}")

#: Kind of the ordinary tokens' pairs of symbols while examples are gathered.
ORDINARY_KIND = "ordinary"
#: What stands for a credential in redacted text.
MASK = "[secret]"
#: What stands before a token's first symbol, and the step that ends a token.
START, END = "^", "$"
#: Different ordinary tokens held at once while their pairs are counted.
TOKENS_AT_ONCE = 50_000
#: The least probability of a step in ordinary tokens.
ODD_STEP = 1e-4


def _symbol(c: str) -> str:
    """Characters that formats treat alike share a symbol."""
    if c.isdigit():
        return "0"
    if c.isalpha():
        return ("a" if c in "abcdef" else "g") if c.islower() else ("A" if c in "ABCDEF" else "G")
    return c


#: Characters behind each symbol; within one, each is as likely as the others.
SPREAD = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}


@dataclass
class Automaton:
    """States with the probability and the target of each symbol; ``END`` leaves."""

    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, text: str) -> float:
        """Of the whole text, its end included; a step that the format never takes rules it out."""
        state, total = 0, 0.0
        for c in text:
            symbol = _symbol(c)
            if symbol not in self.states[state]:
                return -math.inf
            p, state = self.states[state][symbol]
            total += math.log(p / SPREAD.get(symbol, 1))
        return total + math.log(self.states[state].get(END, (1e-3, 0))[0])


def infer_automaton(examples: Iterable[str]) -> Automaton:
    """Merges the compatible states of the examples' prefix tree.

    States are compared from the root on. Two are compatible if no symbol's
    share differs by more than Hoeffding's bound, here and along every common
    continuation. Without examples the automaton has one state without steps.
    """
    counts: list[Counter] = [Counter()]
    steps: list[dict[str, int]] = [{}]
    for text in sorted(examples):
        at = 0
        for symbol in [*map(_symbol, text), END]:
            counts[at][symbol] += 1
            if symbol == END:
                break
            if symbol not in steps[at]:
                steps[at][symbol] = len(steps)
                steps.append({})
                counts.append(Counter())
            at = steps[at][symbol]

    bound = math.sqrt(0.5 * math.log(2 / ALPHA))

    def compatible(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = counts[a].total(), counts[b].total()
            if not n or not m:
                continue
            most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(counts[a][s] / n - counts[b][s] / m) > most for s in counts[a].keys() | counts[b].keys()):
                return False
            todo += [(steps[a][s], steps[b][s]) for s in steps[a].keys() & steps[b].keys()]
        return True

    def fold(into: int, other: int) -> None:
        todo = [(into, other)]
        while todo:
            a, b = todo.pop()
            counts[a] += counts[b]
            for symbol, target in steps[b].items():
                if symbol in steps[a]:
                    todo.append((steps[a][symbol], target))
                else:
                    steps[a][symbol] = target

    settled = [0]
    frontier = [(0, s) for s in sorted(steps[0])]
    while frontier:
        parent, symbol = frontier.pop(0)
        state = steps[parent][symbol]
        if state in settled:
            continue
        match = next((r for r in settled if compatible(r, state)), None)
        if match is None:
            settled.append(state)
            frontier += [(state, s) for s in sorted(steps[state])]
        else:
            steps[parent][symbol] = match
            fold(match, state)
            frontier += [(r, s) for r in settled for s in sorted(steps[r]) if steps[r][s] not in settled and (r, s) not in frontier]
    number = {state: i for i, state in enumerate(settled)}
    return Automaton(
        [
            {s: (n / counts[state].total(), number.get(steps[state].get(s, 0), 0)) for s, n in counts[state].items()}
            for state in settled
        ]
    )


@dataclass
class OrdinaryTokens:
    """How likely each symbol follows another in tokens that are no credentials."""

    pairs: dict[str, dict[str, float]]
    #: For each symbol, the probability of one that never followed it: that of one seen once.
    unseen: dict[str, float]

    @classmethod
    def fitted(cls, pairs: Mapping[str, int]) -> OrdinaryTokens:
        """From the number of times that each pair of symbols occurs, see ``symbol_pairs``."""
        seen: dict[str, Counter] = defaultdict(Counter)
        for (a, b), n in pairs.items():
            seen[a][b] += n
        pairs = {a: {b: max(n / (own.total() + 20), ODD_STEP) for b, n in own.items()} for a, own in seen.items()}
        return cls(pairs, {a: max(1 / (own.total() + 20), ODD_STEP) for a, own in seen.items()})

    def log_likelihood(self, text: str) -> float:
        total, last = 0.0, START
        for symbol in [*map(_symbol, text), END]:
            p = self.pairs.get(last, {}).get(symbol) or self.unseen.get(last, 1 / 20)
            total += math.log(p / SPREAD.get(symbol, 1))
            last = symbol
        return total


def symbol_pairs(tokens: Mapping[str, int]) -> Counter:
    """How often each symbol follows another in tokens that occur so many times."""
    pairs: Counter = Counter()
    for token, n in tokens.items():
        line = [START, *map(_symbol, token), END]
        for a, b in zip(line, line[1:], strict=False):
            pairs[a + b] += n
    return pairs


def _apart(pattern: re.Pattern, text: str, spans: Iterable[tuple[str, int, int, str]]) -> Iterator[re.Match]:
    """The pattern's matches that overlap none of the spans."""
    taken = sorted((start, end) for _, start, end, _ in spans)
    at, reached = 0, 0
    for m in pattern.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reached = max(reached, taken[at][1])
            at += 1
        if m.start() >= reached:
            yield m


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Credentials that the patterns find: kind, start, end, the credential itself."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        found += [(kind, m.start(), m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


@dataclass
class SecretDetector:
    """The automata of the known kinds and the statistics of ordinary tokens."""

    formats: list[Automaton]
    ordinary: OrdinaryTokens

    def log_odds(self, token: str) -> float:
        """How much likelier the best automaton makes a token than ordinary text does."""
        return max((f.log_likelihood(token) for f in self.formats), default=-math.inf) - self.ordinary.log_likelihood(token)

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """Start, kind and end of every credential, by start and kind.

        Spans of different patterns may overlap. An inferred one overlaps none.
        """
        base = pattern_spans(text)
        found = [(start, KINDS.index(kind), kind, end) for kind, start, end, _ in base]
        for m in _apart(CANDIDATE, text, base):
            if self.log_odds(m[0]) >= LEAST_LOG_ODDS:
                found.append((m.start(), len(KINDS), INFERRED, m.end()))
        return [(start, kind, end) for start, _, kind, end in sorted(found)]


def fit_detector(docs: DataFrame) -> SecretDetector:
    """Infers the formats from the credentials that the patterns find in ``text``.

    All texts are searched; ``MAX_EXAMPLES`` different credentials of each kind,
    chosen by a hash, are learnt from. Kinds without examples have no automaton;
    without any, only the patterns count. The statistics of ordinary tokens are
    those of all such tokens in all texts.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tokens, pairs = set(), Counter(), Counter()
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                rows.update((kind, value) for kind, _, _, value in spans if len(value) <= MAX_EXAMPLE_CHARS)
                tokens.update([m[0] for m in _apart(ORDINARY, text, spans)] if spans else ORDINARY.findall(text))
                if len(tokens) > TOKENS_AT_ONCE:
                    pairs += symbol_pairs(tokens)
                    tokens.clear()
            pairs += symbol_pairs(tokens)
            counted = [(kind, value, 1) for kind, value in rows] + [(ORDINARY_KIND, pair, n) for pair, n in pairs.items()]
            columns = zip(*counted, strict=True) if counted else ((), (), ())
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["kind", "value", "times"])

    searched = docs.where(F.length("text") > 0).select("text").mapInArrow(examples, "kind string, value string, times long")
    found = searched.groupBy("kind", "value").agg(F.sum("times").alias("times"))
    chosen = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    by_kind, pairs = defaultdict(list), {}
    # The window keeps no more than the examples wanted of each task's rows. There are far fewer pairs of symbols.
    for r in found.withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= MAX_EXAMPLES).collect():
        if r["kind"] == ORDINARY_KIND:
            pairs[r["value"]] = r["times"]
        else:
            by_kind[r["kind"]].append(r["value"])
    return SecretDetector([infer_automaton(by_kind[kind]) for kind in sorted(by_kind)], OrdinaryTokens.fitted(pairs))


def _with_column(docs: DataFrame, detector: SecretDetector, name: str, kind: pa.DataType, ddl: str, value: Callable) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    at = docs.columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array([value(shared.value, text) for text in batch.column(at).to_pylist()], kind)
            kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != name]
            yield pa.RecordBatch.from_arrays([*[c for _, c in kept], new], names=[*[n for n, _ in kept], name])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != name]
    return docs.mapInArrow(apply, ", ".join([*columns, f"`{name}` {ddl}"]))


def find_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Adds ``secrets``: the spans of credentials in the whole ``text``, by start and kind.

    Positions count code points; the end is exclusive. A null text has none. A
    column of that name is replaced; all rows and other columns stay.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])
    return _with_column(
        docs,
        detector,
        "secrets",
        pa.list_(span),
        "array<struct<start: long, kind: string, end: long>>",
        lambda d, text: [dict(zip(("start", "kind", "end"), s, strict=True)) for s in d.spans(text or "")],
    )


def redacted(detector: SecretDetector, text: str | None) -> str | None:
    """The text with ``MASK`` in place of every credential; overlapping ones get one mask."""
    if text is None:
        return None
    parts, reached = [], 0
    for start, _, end in detector.spans(text):
        if start >= reached:
            parts += [text[reached:start], MASK]
        reached = max(reached, end)
    return "".join([*parts, text[reached:]])


def redact_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """The same rows with credentials masked in ``text``; null texts stay null."""
    return _with_column(docs, detector, "text", pa.string(), "string", redacted).select(docs.columns)
