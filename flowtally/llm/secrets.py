"""Finds credentials in texts: a trigram index chooses the texts that can match
a rule, and the rule's own pattern decides.

Each rule is a regular expression. From its syntax tree comes a Boolean query
over trigrams: what any match must contain. Each small batch of texts is a
shard with a small inverted index from the trigrams in use to the rows that
hold them; a rule's query joins those row sets with "and" and "or", and only
the remaining rows are searched with the pattern. A rule without a mandatory
trigram (a run of hex digits, say) searches every row. The index is exact: it
never loses a match.

Null and empty texts have no findings. Texts are searched whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as C
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.llm.arrays import LOWER, blocks, slices, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments of passwords and keys, cloud access keys, long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)

#: A private key from its BEGIN line to its END line. Without an END line before the
#: next mark, the key is the header fields and base64 lines that follow, also where
#: line ends are written as ``\n`` or became blanks.
_PRIVATE_KEY = r"""(?x:
    -----BEGIN\x20[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----
    (?:
        [^-]*+ (?: -(?!----(?:BEGIN|END)\x20) [^-]*+ )*+
        -----END\x20[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----
    |
        (?:
            (?: \s | \\[nr] )*+
            (?:
                (?:Proc-Type|DEK-Info|Version|Comment|MessageID|Hash|Charset): (?: (?!\\[nr]) [^\r\n] )*+
            |
                [A-Za-z0-9+/=]{40,}+
            |
                (?: (?<=[\r\n]) | (?<=[\r\n][\x20\t]) | (?<=[\x20\t]{2}) | (?<=\\[nr]) )
                [A-Za-z0-9+/=]++ (?= [\x20\t]* (?: [\r\n] | \\[nr] | \Z ) )
            )
        )*+
    )
)"""

#: Key files, signed web tokens, tokens of code hosts and chat services, and
#: passwords inside addresses.
RULES = BASE_RULES + (
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("address", r"://[^\s/:@]*:[^\s/:@]+@"),
)

#: Literal texts kept apart while a pattern is read; beyond it, a part of the
#: pattern asks for nothing.
MOST_LITERALS = 64

# A query is a set of alternatives; each is a set of trigrams that must all
# occur. None asks for nothing.
Query = frozenset[frozenset[str]] | None


def _trigrams(texts: set[str]) -> Query:
    if any(len(t) < 3 for t in texts):
        return None
    return frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts)


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return a if b is None else b
    joined = frozenset(x | y for x in a for y in b)
    return joined if len(joined) <= MOST_LITERALS else min(a, b, key=len)


def _letters(items: list) -> set[str] | None:
    """The characters of a small class, lower-cased; None for a large one."""
    out: set[str] = set()
    for op, value in items:
        if op is C.LITERAL:
            out.add(chr(value).lower())
        elif op is C.RANGE and value[1] - value[0] < 8:
            out |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return out if len(out) <= 8 else None


def _read(parts) -> tuple[set[str] | None, Query]:
    """All texts a part can match, where they are few, else what they contain."""
    open_texts, needs, whole = {""}, None, True
    for op, value in parts:
        texts: set[str] | None = None
        inner: Query = None
        if op is C.LITERAL:
            texts = {chr(value).lower()}
        elif op is C.IN:
            texts = _letters(value)
        elif op is C.SUBPATTERN:
            texts, inner = _read(value[3])
        elif op is C.BRANCH:
            read = [_read(x) for x in value[1]]
            if all(t is not None for t, _ in read):
                texts = set().union(*(t for t, _ in read))
            else:
                asks = [_trigrams(t) if t is not None else q for t, q in read]
                inner = None if None in asks else frozenset().union(*asks)
        elif op in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT):
            least, most, again = value
            texts, inner = _read(again)
            if texts is not None and most == 1:
                texts = texts | {""} if least == 0 else texts
            elif least == 0:
                texts = inner = None
            elif texts is not None:
                inner, texts = _trigrams(texts), None
        elif op is C.AT:
            texts = {""}
        if texts is not None and len(open_texts) * len(texts) <= MOST_LITERALS:
            open_texts = {a + b for a in open_texts for b in texts}
            continue
        needs, whole = _both(_both(needs, _trigrams(open_texts)), inner), False
        open_texts = {""}
        if texts is not None:
            open_texts = texts if len(texts) <= MOST_LITERALS else open_texts
    if whole:
        return open_texts, None
    return None, _both(needs, _trigrams(open_texts))


def trigram_query(pattern: str) -> Query:
    """What a match of ``pattern`` must contain, as alternatives of trigrams in
    lower case; None if nothing is mandatory."""
    texts, needs = _read(parser.parse(pattern))
    query = _trigrams(texts) if texts is not None else needs
    # Only ASCII folds the same way in the index; other trigrams ask for nothing.
    if query is None:
        return None
    query = frozenset(frozenset(t for t in x if t.isascii()) for x in query)
    return None if frozenset() in query else query


class _Shard:
    """The inverted index of one batch, for the trigrams that rules ask for."""

    def __init__(self, queries: list[Query]) -> None:
        self.names = sorted({t for q in queries if q for x in q for t in x})
        self.slot = np.zeros(1 << 24, np.uint8 if len(self.names) < 255 else np.uint32)
        for i, t in enumerate(self.names):
            a, b, c = t.encode()
            self.slot[a << 16 | b << 8 | c] = i + 1

    def postings(self, column: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = utf8(column)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for low, high in blocks(offsets):
            text = LOWER[data[offsets[low] : offsets[high]]].astype(np.uint32)
            if len(text) < 3:
                continue
            slots = self.slot[text[:-2] << 16 | text[1:-1] << 8 | text[2:]]
            at = np.flatnonzero(slots)
            rows = np.searchsorted(offsets, at + offsets[low], side="right") - 1
            own = at + offsets[low] + 3 <= offsets[rows + 1]
            pairs = np.unique(rows[own] * (len(self.names) + 1) + slots[at[own]])
            found.append((pairs % (len(self.names) + 1), pairs // (len(self.names) + 1)))
        slots, rows = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0), np.zeros(0))
        return {t: rows[slots == i + 1] for i, t in enumerate(self.names)}


def _candidates(query: Query, postings: dict[str, np.ndarray], rows: int) -> np.ndarray:
    if query is None:
        return np.arange(rows)
    out = np.zeros(0, np.int64)
    for needed in query:
        lists = sorted((postings[t] for t in needed), key=len)
        both = lists[0]
        for other in lists[1:]:
            both = np.intersect1d(both, other, assume_unique=True)
        out = np.union1d(out, both)
    return out.astype(np.int64)


def _search(rules: tuple[Rule, ...]):
    """A function from a batch of texts to each row's findings, in text order."""
    queries = [trigram_query(r.pattern) for r in rules]
    patterns = [re.compile(r.pattern) for r in rules]

    def search(batches: Iterator[pa.Array]) -> Iterator[tuple[list, list]]:
        shard = _Shard(queries)
        for column in slices(batches):
            postings, texts = shard.postings(column), column.to_pylist()
            found: list[list] = [[] for _ in texts]
            for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for row in _candidates(query, postings, len(texts)).tolist():
                    for m in pattern.finditer(texts[row] or ""):
                        start, end = m.span(rule.group)
                        if end - start >= rule.least:
                            found[row].append((m.start(), k, m.end()))
            yield texts, [sorted(f) for f in found]

    return search


def find_secrets(text: str | Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of ``kind``, ``start`` and ``end`` for each secret in ``text``.

    Positions count characters, the end is exclusive. The findings are in the
    order of their start, then of the rules. Findings of one rule never
    overlap; those of different rules may.
    """
    search = _search(rules)
    kinds = [r.kind for r in rules]

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for _, found in search(batches):
            rows = [[{"kind": kinds[k], "start": s, "end": e} for s, k, e in f] for f in found]
            yield pa.array(rows, pa.list_(kind))

    return spans(F.col(text) if isinstance(text, str) else text)


def redact_secrets(
    text: str | Column, rules: tuple[Rule, ...] = RULES, instead: str = "[secret]"
) -> Column:
    """``text`` with each secret, or run of overlapping ones, replaced by
    ``instead``. Texts without a finding, null included, stay as they are."""
    search = _search(rules)

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, found in search(batches):
            out = list(texts)
            for row, spans in enumerate(found):
                if spans:
                    kept, end = [], 0
                    for start, _, stop in spans:
                        if start >= end:
                            kept += [texts[row][end:start], instead]
                        end = max(end, stop)
                    out[row] = "".join(kept) + texts[row][end:]
            yield pa.array(out, pa.string())

    return redacted(F.col(text) if isinstance(text, str) else text)
