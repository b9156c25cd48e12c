"""Personal data in texts, plain and disguised.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text as it stands. Disguises are then undone step by step: look-alike
letters, "at" and "dot" in brackets or between words, and digits written as
words. Every character of the rewritten text remembers the source characters
that it came from, so what is found there is reported by its place in the
source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from pinglake.llm.workers import ship_package

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive runs and look-behinds only spare retries inside a run that has failed as a whole.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters and signs that look like ASCII ones: Cyrillic, Greek and full-width.
LOOKALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТУХІЈЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsABEKMHOPCTYXIJSaopvABEZHIKMNOPTYX"))
LOOKALIKES |= {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")

#: A word (or number) between separators, and the place where one starts.
NAME = r"[A-Za-z0-9_%+-]++"
NAME_START = r"(?<![A-Za-z0-9_%+-])"
LOOKALIKE = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "]")
BRACKETED = re.compile(r" ?[\[({<] ?(at|@|dot|\.) ?[\])}>] ?", re.I)
#: Only before a name with a disguised dot: "us at mail.example" speaks of a site.
SPELLED_AT = re.compile(rf"(?<=[A-Za-z0-9_%+-]) at (?={NAME}(?:\.{NAME}){{0,4}}(?: dot | ?[\[({{<] ?(?:dot|\.) ?[\])}}>] ?){NAME})", re.I)
SPELLED_POINT = re.compile(r"(?<=[0-9]) dot (?=[0-9])", re.I)
SPELLED_ADDRESS = re.compile(rf"{NAME_START}{NAME}(?:(?: dot |\.){NAME}){{0,5}}@{NAME}(?:(?: dot |\.){NAME}){{1,5}}", re.I)
SPELLED_DIGITS = re.compile(rf"\b(?:plus[ -])?(?:{'|'.join(DIGIT_WORDS)}|[0-9])(?:[ -](?:{'|'.join(DIGIT_WORDS)}|[0-9])){{6,}}\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def detect(text: str) -> set[tuple[str, int, int]]:
    """Plain identifiers as (kind, start, end), in characters, end exclusive."""
    found = set()
    if "@" in text:
        found |= {("email", *m.span()) for m in EMAIL.finditer(text) if m[1]}
    found |= {("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))}
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.add((kind, *m.span()))
    return found


@dataclass
class Rewritten:
    """A text with the source start and end of each of its characters."""
    text: str
    starts: list[int]
    ends: list[int]

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> Rewritten:
        """Replace matches; new characters stand for the whole match. Matches
        that stay the same keep the places of their characters."""
        text, starts, ends, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b, put = m.start(), m.end(), new(m)
            if put == m[0]:
                continue
            text += [self.text[last:a], put]
            starts += self.starts[last:a] + [self.starts[a]] * len(put)
            ends += self.ends[last:a] + [self.ends[b - 1]] * len(put)
            last = b
        return Rewritten("".join(text) + self.text[last:], starts + self.starts[last:], ends + self.ends[last:])


def spelled_number(match: re.Match) -> str:
    words = re.split("[ -]", match[0].lower())
    return "".join("+" if w == "plus" else str(DIGIT_WORDS.index(w)) if w in DIGIT_WORDS else w for w in words)


def spelled_address(match: re.Match) -> str:
    return re.sub(" dot ", ".", match[0], flags=re.I)


def disguised(text: str, plain: set[tuple[str, int, int]]) -> set[tuple[str, int, int]]:
    """Identifiers that show only once disguises are undone, by their place in
    the text. Those that lie within a plain one of their kind are left out."""
    steps = [(LOOKALIKE, lambda m: LOOKALIKES[m[0]]), (SPELLED_AT, lambda m: "@"),
             (BRACKETED, lambda m: "@" if m[1].lower() in ("at", "@") else "."), (SPELLED_POINT, lambda m: "."),
             (SPELLED_ADDRESS, spelled_address), (SPELLED_DIGITS, spelled_number)]
    now = None
    for pattern, new in steps:
        if pattern.search(now.text if now else text):
            now = now or Rewritten(text, list(range(len(text))), list(range(1, len(text) + 1)))
            now = now.replace(pattern, new)
    if not now:
        return set()
    known = {kind: sorted((start, end) for other, start, end in plain if other == kind) for kind in KINDS}

    def is_plain(kind: str, start: int, end: int) -> bool:
        """Plain spans of a kind don't overlap, so only the last one that starts in time can hold this one."""
        place = bisect_right(known[kind], (start, len(text)))
        return place > 0 and end <= known[kind][place - 1][1]

    found = {(kind, now.starts[a], now.ends[b - 1]) for kind, a, b in detect(now.text)}
    return {span for span in found if not is_plain(*span)}


def listed(spans: set[tuple[str, int, int]]) -> str:
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text.as_py() or ""
            plain = detect(text)
            counts = [sum(kind == k for k, _, _ in plain) for kind in KINDS]
            rows.append((*counts, sha256(listed(plain).encode()).hexdigest(), listed(plain | disguised(text, plain))))
        columns = [list(column) for column in zip(*rows)] or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: how many plain identifiers of each kind it holds, a
    checksum of their spans, and ``spans``, all identifiers as
    ``kind:start:end``, disguised ones included. A null text is empty."""
    ship_package(docs.sparkSession)
    schema = ", ".join(["doc_id long", *(f"n_{kind} long" for kind in KINDS), "base_sha256 string", "spans string"])
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
