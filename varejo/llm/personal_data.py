"""Find and mask personal data, also when it is written in disguise.

Plain e-mail addresses, IPv4 addresses, payment cards and phone numbers are
found in the text as it stands.  Texts that hold look-alike letters, spelled-out
digits or "at" and "dot" in place of the signs are also rewritten to plain form,
searched again, and what is found is mapped back to the characters it came from.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from varejo.llm.tables import map_rows

KINDS = ["email", "ip", "card", "phone"]


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    start: int
    kind: int
    end: int


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: the leftmost of each kind that do not overlap."""
    found, done = [], 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(Span(start, 0, m.end()))
                done = m.end()
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


#: Letters and digits of other scripts and styles that look like ASCII ones.
_LOOKALIKES = dict(zip("авекмнорстухіјѕАВЕКМНОРСТУХІЈЅοαρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abekmhopctyxijsABEKMHOPCTYXIJSoapvABEZHIKMNOPTYX", strict=True))
_LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
_LOOKALIKES |= {chr(zero + d): str(d) for zero in (0x0660, 0x06F0, 0x0966) for d in range(10)}
_HIDDEN = "​‌‍⁠﻿­"
_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGITS) + "|[0-9])"
#: "dot" in brackets or between blanks.  Signs start behind the blanks before them: searching from
#: every blank of a long run for what follows the run would take the square of its length.
_DOT = r"(?:[(\[{<]\s*+dot\s*+[)\]}>]\s*+|(?<=\s)dot\s++)"

_ODD = re.compile("[" + re.escape("".join(_LOOKALIKES)) + _HIDDEN + "]")
#: Each disguise and what stands for it; the first that matches counts.
_SIGNS = re.compile(
    rf"(?P<at>[(\[{{<]\s*+at\s*+[)\]}}>]\s*+|(?<=\s)at\s++(?=[a-z0-9-]++\s*+{_DOT}[a-z]))"
    rf"|(?P<dot>{_DOT})(?=[a-z0-9])"
    rf"|(?P<spelled>\b(?:plus[ -]++)?(?:{_DIGIT}[ -]++){{6,}}{_DIGIT}\b)",
    re.IGNORECASE,
)
#: What every sign above holds, in lower case; much faster to search for.
_CLUE = re.compile(rf"dot|[(\[{{<]\s*+at\s*+[)\]}}>]|\b(?:{_DIGIT}[ -]++){{6}}{_DIGIT}\b")


def _rewrite(text: str, rule: re.Pattern[str], plain) -> tuple[str, list[int], list[int]]:
    """Replace each match and remember, for each run of output, where it starts in and out.

    A sign that stands for "at" or "dot" takes the blanks before it along.
    """
    out, sources, targets, at, size = [], [0], [0], 0, 0
    for m in rule.finditer(text):
        new, before = plain(m), text[at : m.start()]
        if new in ("@", ".") and rule is _SIGNS:
            before = before.rstrip()
        for piece, source in ((before, at + len(before)), (new, m.end())):
            out.append(piece)
            size += len(piece)
            sources.append(source)
            targets.append(size)
        at = m.end()
    out.append(text[at:])
    return "".join(out), sources, targets


def _source(position: int, sources: list[int], targets: list[int], end: bool) -> int:
    """Where a position of the rewritten text lies in the original.

    Inside a replacement, a start moves to its beginning and an end past it.
    """
    i = bisect_right(targets, position - end) - 1
    if i % 2:
        return sources[i + 1] if end else sources[i]
    return sources[i] + position - targets[i]


def _plain_sign(m: re.Match[str]) -> str:
    if m["spelled"] is None:
        return "@" if m["at"] is not None else "."
    words = re.split("[ -]+", m[0].lower())
    return "".join("+" if w == "plus" else _DIGITS.get(w, w) for w in words)


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only after undoing disguises, as spans of the text itself."""
    layers, plain = [], text
    if not text.isascii() and _ODD.search(text):
        plain, *layer = _rewrite(plain, _ODD, lambda m: _LOOKALIKES.get(m[0], ""))
        layers.append(layer)
    if _CLUE.search(plain.lower()):
        plain, *layer = _rewrite(plain, _SIGNS, _plain_sign)
        layers.append(layer)
    if not layers or plain == text:
        return []
    found = []
    for start, kind, end in plain_spans(plain):
        for layer in reversed(layers):
            start, end = _source(start, *layer, end=False), _source(end, *layer, end=True)
        found.append(Span(start, kind, end))
    return found


def find(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans: those and the disguised ones that reach beyond each of them."""
    plain = plain_spans(text)
    starts, reach = [p.start for p in plain], [0, *accumulate((p.end for p in plain), max)]
    added = [s for s in disguised_spans(text) if reach[bisect_right(starts, s.start)] < s.end]
    return plain, sorted(plain + added) if added else plain


def listed(spans: list[Span]) -> str:
    """The spans as kind:start:end, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each identifier replaced by its kind in brackets."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def with_spans(docs: DataFrame, text_column: str = "text", into: str = "personal_data") -> DataFrame:
    """The rows with a struct column ``into``: plain and all spans as text, and the masked text.

    A null text has no spans and stays null.  ``into`` must not be a column yet.
    """
    fields = ["plain", "spans", "masked"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(text_column).to_pylist():
                plain, spans = find(text or "")
                rows.append((listed(plain), listed(spans), masked(text, spans) if text else text))
            columns = [pa.array([r[i] for r in rows], pa.string()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.StructArray.from_arrays(columns, fields)], [*batch.schema.names, into])

    added = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return map_rows(docs, run, T.StructType([*docs.schema.fields, T.StructField(into, added)]))
