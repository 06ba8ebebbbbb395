"""Personal data in texts: email addresses, IP addresses, card and phone numbers.

They are looked for in the text as it stands and again in a plainer form of it. Three
rewriting steps make that form: characters that look like others (full-width, other scripts'
digits, Cyrillic letters in Latin words) become those, digits written as words become
digits, and ``name (at) host dot com`` becomes an address. Each step keeps the place in the
source of every character that it writes, so what is found has exact places in the text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyroframe.llm.files import table

KINDS = ("email", "ip", "card", "phone")
PIECE = 1024  # texts that are copied and searched at a time
_SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

# Letters and signs that look like ASCII ones but have no such compatibility form.
LOOKALIKES = dict(zip(
    "аАВсСԁеЕНһіІјЈКӏМоОрРԛѕЅТуУѵԝхХ" "ΑΒΕΖΗΙΚΜΝΟοΡΤΥΧν" "‐‑‒–—−" "。",
    "aABcCdeEHhiIjJKlMoOpPqsSTyYvwxX" "ABEZHIKMNOoPTYXv" "------" ".", strict=True))
# The digits from 0 in English, German, French and Spanish.
DIGIT_WORDS = {word: str(n) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for n, word in enumerate(words.split())}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DOT = "dot|punkt|punto|point"
_NUMBER = "|".join(sorted({case(word) for word in DIGIT_WORDS for case in (str.lower, str.title, str.upper)}, key=len, reverse=True))
_SPELLED = re.compile(rf"(?:^|\W)(?:{_NUMBER})(?:[ ,-]{{1,2}}(?:{_NUMBER}|(?i:{_DOT})|[0-9]+)\b)+")
_PLUS = re.compile(r"\bplus[ -](?=[0-9])", re.I)
_TOKEN = re.compile(r"\w+")
_MIXED = re.compile(r"\b(?:[0-9]+[OolI]|[OolI]+[0-9])[0-9OolI]*\b")
_BRACKETED = re.compile(rf" {{0,3}}[(\[{{<] ?(?:(at|@|arroba|arobase)|{_DOT}|\.) ?[)\]}}>] {{0,3}}", re.I)
_BETWEEN_DIGITS = re.compile(rf"(?<=[0-9]) {{1,3}}(?:{_DOT}) {{1,3}}(?=[0-9])", re.I)
_DOTTED = rf"(?:\.|[ _]{{1,3}}(?:{_DOT})[ _]{{1,3}}| \. (?-i:(?=[a-z])))"
_ADDRESS = re.compile(
    rf"(?<=[a-z0-9])(?:[ _]{{1,3}}(?:at|arroba|arobase)[ _]{{1,3}}| {{0,2}}@ {{0,2}})(?=[a-z0-9])[a-z0-9-]+(?:{_DOTTED}[a-z0-9-]+)+", re.I)
# What every text in plain characters has that holds an identifier or that a rewriting step
# changes. Arrow searches many texts for all of it in one pass, but cannot look around a match.
_SIGN = "|".join((
    "@", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "[0-9](?:[ -]?[0-9]){15}", r"\+[0-9][ ().0-9-]+[0-9]",
    rf"(?i:[(\[{{<] ?(?:at|arroba|arobase|{_DOT}|\.) ?[)\]}}>])",
    rf"(?:{_NUMBER})[ ,-]{{1,2}}(?:{_NUMBER}|(?i:{_DOT})|[0-9])",
    r"\b(?i:plus)[ -][0-9]",
    r"\b(?:[0-9]+[OolI]|[OolI]+[0-9])[0-9OolI]*\b",
    rf"[0-9] {{1,3}}(?i:{_DOT}) {{1,3}}[0-9]",
    rf"(?i:[a-z0-9][ _]{{1,3}}(?:at|arroba|arobase)[ _]{{1,3}}[a-z0-9-]+(?:\.|[ _]{{1,3}}(?:{_DOT})[ _]{{1,3}}| \. )[a-z0-9-])",
    "[\u0130\u0131]"))  # Turkish letters that Python, unlike Arrow, takes for an i if case doesn't matter
_PART = re.compile(rf"^(?:[ _]+(?:at|arroba|arobase)[ _]+| *@ *)|[ _]+(?:{_DOT})[ _]+| \. ", re.I)


def _luhn(digits: str) -> bool:
    doubled = sum(int("0246813579"[int(d)]) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """The kind, start and end of every identifier written plainly in a text; by kind, those
    of a kind in order and without overlaps. The work is linear in the text's length."""
    found, behind = [], 0  # the end of the last address, or of the last at sign without one
    for m in _HOST.finditer(text):
        behind = max(behind, text.rfind("@", behind, m.start()) + 1)
        start = behind + len(text[behind:m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append(("email", start, m.end()))
            behind = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


@lru_cache(maxsize=1)
def _plain_characters() -> np.ndarray:
    """The character that each one stands for; -1 for invisible ones."""
    plain = np.arange(0x20000, dtype=np.int32)
    for code in range(128, len(plain)):
        char = chr(code)
        form, digit = unicodedata.normalize("NFKC", char), unicodedata.decimal(char, None)
        if unicodedata.category(char) == "Cf":
            plain[code] = -1
        elif digit is not None or (len(form) == 1 and form.isascii()) or char in LOOKALIKES:
            plain[code] = ord(str(digit) if digit is not None else LOOKALIKES.get(char, form))
    return plain


class Rewritten:
    """A text in another form, with the source's place of each character."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, None, None
        if not text.isascii():
            codes = np.frombuffer(text.encode("utf-32-le"), "<i4")
            plain = _plain_characters()
            new = np.where(codes < len(plain), plain[np.minimum(codes, len(plain) - 1)], codes)
            if (new != codes).any():
                stays = np.flatnonzero(new >= 0)
                self.text, self.starts, self.ends = new[stays].astype("<i4").tobytes().decode("utf-32-le"), stays, stays + 1

    def replace(self, pattern: re.Pattern, parts: Callable[[re.Match], Iterable[tuple[int, int, str]]]) -> None:
        """Write other characters for parts of every match."""
        changes = [part for m in pattern.finditer(self.text) for part in parts(m)]
        if not changes:
            return
        if self.starts is None:
            self.starts = np.arange(len(self.text))
            self.ends = self.starts + 1
        text, starts, ends, behind = [], [], [], 0
        for start, end, new in [*changes, (len(self.text), len(self.text), "")]:
            text += [self.text[behind:start], new]
            starts += [self.starts[behind:start], np.repeat(self.starts[start:start + 1], len(new))]
            ends += [self.ends[behind:start], np.repeat(self.ends[end - 1:end], len(new))]
            behind = end
        self.text, self.starts, self.ends = "".join(text), np.concatenate(starts), np.concatenate(ends)


def _digits(m: re.Match) -> list[tuple[int, int, str]]:
    """Digits for a run of number words, if it has two at least, and nothing between them."""
    out, behind, words = [], None, 0
    for token in _TOKEN.finditer(m.string, m.start(), m.end()):
        word = token.group().lower()
        words += word in DIGIT_WORDS
        new = DIGIT_WORDS.get(word) or (word if word.isdigit() else ".")
        out += [(behind, token.start(), "")] * (behind is not None) + [(*token.span(), new)]
        behind = token.end()
    return out if words > 1 else []


def _address(m: re.Match) -> list[tuple[int, int, str]]:
    """At and dot signs for the words. Where only the at sign is a word, the name before it
    must look like an account's: 'see j.doe at mail.com', but not 'meet us at mail.com'."""
    parts = [(m.start() + p.start(), m.start() + p.end(), "." if k else "@") for k, p in enumerate(_PART.finditer(m.group()))]
    name = m.string[max(0, m.start() - 64):m.start()].split()[-1:]
    return parts if len(parts) > 1 or "@" in m.group() or re.search(r"[0-9._+-]", name[0] if name else "") else []


def disguised(text: str) -> list[tuple[str, int, int]]:
    """The kind, start and end in the text of the identifiers in its plainer form; none if
    that form is the text itself."""
    plain = Rewritten(text)
    plain.replace(_BRACKETED, lambda m: [(*m.span(), "@" if m.group(1) else ".")])
    plain.replace(_SPELLED, _digits)
    plain.replace(_PLUS, lambda m: [(*m.span(), "+")])
    plain.replace(_MIXED, lambda m: [(*m.span(), m.group().translate(str.maketrans("OolI", "0011")))])
    plain.replace(_BETWEEN_DIGITS, lambda m: [(*m.span(), ".")])
    plain.replace(_ADDRESS, _address)
    if plain.starts is None:
        return []
    return [(kind, int(plain.starts[a]), int(plain.ends[b - 1])) for kind, a, b in identifiers(plain.text)]


def text_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers of a text, by kind and place, and whether each is disguised. Plain ones
    stay as they are; what the plainer form shows beyond them comes on top, so that a span may
    hold a plain one that is only its end."""
    plain, hidden = ([(KINDS.index(kind), a, b) for kind, a, b in find(text or "")] for find in (identifiers, disguised))
    found = [(*span, False) for span in plain]
    for kind, start, end in hidden:
        before = bisect_left(plain, (kind, start + 1))  # the last plain span that begins no later
        if not before or plain[before - 1][0] < kind or plain[before - 1][2] < end:
            found.append((kind, start, end, True))
    return [(KINDS[kind], *place) for kind, *place in sorted(found)]


def column_spans(texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
    """The :func:`text_spans` of every text. Most texts have no sign of any, and are not looked
    at any closer."""
    spans = []
    for start in range(0, len(texts), PIECE):
        piece = texts.slice(start, PIECE).to_pylist()
        plain = pa.array([Rewritten(text or "").text for text in piece], pa.large_string())
        spans += [text_spans(text) if sign else [] for text, sign in zip(piece, pc.match_substring_regex(plain, _SIGN).to_pylist())]
    return spans


def _found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    names = [f.name for f in kind.value_type]
    for batch in batches:
        spans = [[dict(zip(names, s)) for s in found] for found in column_spans(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["row", "spans"])


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its id and the ``spans`` of personal data in its text, by kind and place.

    Places count code points from 0, the end is the first behind the span. A missing or
    empty text has no spans; repeated rows and missing ids stay.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_found, f"row {kind}, spans {_SPANS}").withColumnRenamed("row", id_column)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: how many plain identifiers of each kind, a digest
    of their places, and the places of all, disguised ones included."""
    found = personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
