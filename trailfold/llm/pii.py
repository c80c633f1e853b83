"""Personal data in free text, plain or disguised, with offsets into the source.

Four kinds are found: e-mail addresses, IPv4 addresses, payment card numbers
(Luhn) and international phone numbers. The plain forms are searched in the
text as it stands. A chain of small transducers then undoes common disguises
(look-alike characters, spelled-out digits, "at"/"dot" in words or brackets),
the same search runs over the normalised text, and what it finds there is
mapped back to the source characters it was written with.

A bare "at" also stands in phrases such as "look at site.example". It is taken
for an @ only where the host has a spelled "dot", or where words like "write to"
or "e-mail:" announce an address; "jo at mail.example" on its own stays.

Texts that are null count as empty. Offsets are code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailfold.llm.batches import map_columns

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is read from its start, so a long run is scanned once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧονα",
    "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXova",
)
# Full-width forms of the printable ASCII characters.
LOOKALIKES |= {c: c - 0xFEE0 for c in range(0xFF01, 0xFF5F)}
INVISIBLE = re.compile("[­​-‍⁠﻿]+")

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
# ASCII letters only: other alphabets have letters that match "i" or "s" in any case.
_DIGIT = rf"(?ai:{'|'.join(DIGIT_WORDS)})"
SPELLED = re.compile(rf"\b{_DIGIT}(?:[ -]{_DIGIT})*\b")
AT = re.compile(r"(?i)\s?[\[({<]\s?at\s?[\])}>]\s?|(?<=\w) at (?=[\w-]+(?:\.[\w-]+)*(?: dot |\s?[\[({<]\s?dot))")
# The "at" of an address that the words before it announce.
ANNOUNCED_AT = re.compile(
    r"(?i)\b(?:(?:write|mail) to|e-?mail(?: address)?(?: is| to| (?:me|us) at|:)|address(?: is|:)) "
    r"(?!(?:me|us|him|her|them|it|you) )[\w.%+-]*\w( at )(?=(?:[a-z0-9-]+\.)+[a-z]{2})"
)
DOT = re.compile(r"(?i)\s?[\[({<]\s?dot\s?[\])}>]\s?|(?<=\w) dot (?=\w)")

# What makes a text worth normalising. A spelled digit counts if only characters
# that an identifier may have between digits part it from another digit.
ODD_CHARACTER = re.compile("[­​-‍⁠﻿！-～Ͱ-ϿЀ-ԯ]")
AT_OR_DOT = re.compile(r"(?i)[\[({<]\s?(?:at|dot)\s?[\])}>]|\bdot\b")
NEAR_DIGITS = re.compile(rf"\b{_DIGIT}\b[ ().-]++(?:[0-9]|{_DIGIT}\b)|[0-9][ ().-]++{_DIGIT}\b")


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _emails(text: str):
    floor = 0
    for m in MAIL_HOST.finditer(text):
        at = m.start()
        local = text[floor:at]
        start = floor + len(local.rstrip(LOCAL_PART))
        floor = m.end() if start < at else at + 1
        if start < at:
            yield start, m.end()


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_plain(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind, ordered by start, then kind."""
    found = [Span(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(Span(*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append(Span(*m.span(), "card"))
    if "+" in text:
        found += [Span(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


class Tape(NamedTuple):
    """Normalised text; character i stands for source characters start[i] to end[i]."""

    text: str
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, text: str) -> Tape:
        at = np.arange(len(text), dtype=np.int64)
        return cls(text, at, at + 1)

    def rewrite(self, pattern: re.Pattern, output, group: int = 0) -> Tape:
        """Replace each match, or a group of it, by output(match), keeping track of its source."""
        texts, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new, (start, end) = output(m), m.span(group)
            texts += [self.text[done:start], new]
            starts += [self.start[done:start], np.full(len(new), self.start[start])]
            ends += [self.end[done:start], np.full(len(new), self.end[end - 1])]
            done = end
        if not done:
            return self
        texts.append(self.text[done:])
        return Tape(
            "".join(texts),
            np.concatenate([*starts, self.start[done:]]),
            np.concatenate([*ends, self.end[done:]]),
        )


def _spelled_digits(m: re.Match) -> str:
    return "".join(DIGIT_WORDS[w] for w in re.split("[ -]", m[0].lower()))


def normalise(text: str) -> Tape:
    """Undo disguises: look-alikes, invisible characters, at/dot, spelled digits."""
    tape = Tape.of(text)._replace(text=text.translate(LOOKALIKES))
    tape = tape.rewrite(INVISIBLE, lambda m: "")
    tape = tape.rewrite(ANNOUNCED_AT, lambda m: "@", group=1)
    tape = tape.rewrite(AT, lambda m: "@").rewrite(DOT, lambda m: ".")
    return tape.rewrite(SPELLED, _spelled_digits)


def may_be_disguised(text: str) -> bool:
    """Whether normalising could show an identifier; plain substrings rule most texts out."""
    if not text.isascii() and ODD_CHARACTER.search(text):
        return True
    lower = text.lower()
    if ("dot" in lower or "at" in lower) and AT_OR_DOT.search(text):
        return True
    if " at " in lower and ANNOUNCED_AT.search(text):
        return True
    return any(word in lower for word in DIGIT_WORDS) and bool(NEAR_DIGITS.search(text))


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, as source spans."""
    if not may_be_disguised(text):
        return []
    tape, found = normalise(text), []
    for a, b, kind in find_plain(tape.text):
        start, end = int(tape.start[a]), int(tape.end[b - 1])
        known = any(p.kind == kind and p.start <= start and end <= p.end for p in plain)
        if text[start:end] != tape.text[a:b] and not known:
            found.append(Span(start, end, kind))
    return found


def spans_text(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def all_spans(plain: list[Span], disguised: list[Span]) -> list[Span]:
    return sorted(plain + disguised, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts and spans of personal data.

    n_email, n_ip, n_card and n_phone count the plain forms, base_sha256 is
    the digest of their spans, `spans` lists plain and disguised ones and
    n_disguised counts the latter. Repeated rows give repeated results.
    """

    def step(ids, texts):
        rows = []
        for i, text in zip(ids, texts, strict=True):
            plain = find_plain(text or "")
            extra = find_disguised(text or "", plain)
            counts = [sum(s.kind == k for s in plain) for k in KINDS]
            digest = hashlib.sha256(spans_text(plain).encode()).hexdigest()
            rows.append((i, *counts, digest, spans_text(all_spans(plain, extra)), len(extra)))
        return list(zip(*rows, strict=True))

    columns = {
        "doc_id": "long", "n_email": "long", "n_ip": "long", "n_card": "long", "n_phone": "long",
        "base_sha256": "string", "spans": "string", "n_disguised": "long",
    }
    return map_columns(docs.select(F.col(id_col).cast("long"), F.col(text_col)), step, columns)


def mask(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind in brackets."""
    if text is None:
        return None
    plain = find_plain(text)
    pieces, done = [], 0
    for s in all_spans(plain, find_disguised(text, plain)):
        if s.start >= done:
            pieces += [text[done : s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join(pieces) + text[done:] if pieces else text


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same table with identifiers masked in the text column; nulls stay null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn(text_col, masked(F.col(text_col)))
