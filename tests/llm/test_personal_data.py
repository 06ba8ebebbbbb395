"""Personal data against plain regular expressions, and disguised forms. All names, addresses
and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest

from pyroframe.llm.personal_data import KINDS, column_spans, document_identifiers, identifiers, personal_data, text_spans

from .rows import documents, odd_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")), "phone": 8 <= len(digits) <= 15}[kind]


def expected(text: str) -> list[tuple[str, int, int]]:
    return [(k, *m.span()) for k in KINDS for m in re.finditer(PATTERNS[k], text) if valid(k, m.group())]


def test_plain_identifiers_equal_the_patterns():
    draw = random.Random(5)
    samples = ["".join(draw.choices("ab@@..-1234+ (_%é", k=draw.randint(1, 60))) for _ in range(20_000)]
    samples += ["".join(draw.choices("0123456789 -", k=30)) for _ in range(5_000)]
    samples += [".".join(draw.choices(["1", "255", "256", "007", "0"], k=6)) for _ in range(500)]
    for text in samples:
        assert identifiers(text) == expected(text)


@pytest.mark.parametrize("kind, hidden", [
    ("email", "j.doe (at) mail (dot) example (dot) com"), ("email", "jdoe at mail dot example dot com"), ("email", "jdoe[@]example[.]com"),
    ("email", "jdoe AT example DOT com"), ("email", "jd\N{CYRILLIC SMALL LETTER O}e@ex\N{CYRILLIC SMALL LETTER A}mple.com"), ("email", "jdoe@ex\N{SOFT HYPHEN}ample.com"),
    ("email", "j.doe at example.com"), ("email", "jdoe @ example . com"), ("ip", "192 dot 0 dot 2 dot 17"), ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"), ("card", "４１１１ １１１１ １１１１ １１１１"), ("card", "4lll 1111 1111 1111"),
    ("card", "four one one one 1111 1111 one one one one"), ("phone", "plus one five five five, zero one two, three four five six"),
    ("phone", "+1 fünf fünf fünf null eins zwei drei"),
])
def test_disguised_identifiers_have_their_places(kind, hidden):
    text = f"Ça suffit: {hidden}, and so on"
    assert text_spans(text) == [(kind, 11, 11 + len(hidden), True)]


def test_ordinary_words_are_no_identifiers():
    for text in ("meet us at mail.com", "one at a time, two at most", "look at this point. We", "seven eight", "at school . He was one", "4111 1111 1111 1112", None, ""):
        assert text_spans(text) == []


def test_plain_spans_stay_beside_longer_disguised_ones():
    text = "one 4111111111111111 and a@b.com (dot) org"
    assert text_spans(text) == [("email", 25, 32, False), ("email", 25, 42, True), ("card", 4, 20, False)]


def test_columns_have_the_spans_of_their_texts():
    draw = random.Random(6)
    parts = [*"abcdelnOoIl0159@.,-_ ()[]<>+\n", " ", " ", "  ", " at ", "_at_", " AT ", "arroba", "dot", " DOT ", "punkt", "point", "po\u0131nt", "PO\u0130NT", " one", "two ",
             "Three", "f\u00fcnf", "plus ", "plu\u017f ", "\N{SOFT HYPHEN}", "\u0131", "\u00e9", "\uff14", "\u2013", "\u00a0", ".com", " . ", "192.0.2.1", "a@b.com", "4111 1111", "+1 017 555"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)] + [None, ""]
    assert column_spans(pa.array(texts)) == [text_spans(text) for text in texts]


def test_texts_without_any_sign_are_not_searched(monkeypatch):
    searched = []
    monkeypatch.setattr("pyroframe.llm.personal_data.text_spans", lambda text: searched.append(text) or text_spans(text))
    texts = ["One day we met at the station, plus two friends (at last).", "In 1999 it cost 3.50 \u2013 not more", None, "", "jdoe (at) b.com", "call +1 017 555 7713"]
    assert [len(spans) for spans in column_spans(pa.array(texts))] == [0, 0, 0, 0, 1, 1]
    assert searched == texts[4:]


def test_long_texts_take_linear_time():
    for part in ("a", "1", "@", "a@", "1.", "+1 ", " ", "one ", " at a", "a@b.c (at) ", "("):
        text_spans(part * (200_000 // len(part)))


def test_every_row_has_its_spans(spark):
    rows = [*odd_rows(), (None, "a@b.com", None, None, None), (13, "a@b.com", None, None, None)]
    found = personal_data(documents(spark, rows)).collect()
    assert sorted((str(r[0]), [tuple(s) for s in r[1]]) for r in found) == sorted((str(r[0]), text_spans(r[1])) for r in rows)
    assert personal_data(documents(spark, [])).count() == 0


def test_documents_have_counts_and_places(spark, tmp_path):
    texts = [None, "a@b.com, 192.0.2.1 or b@c.org", "jdoe (at) b.com", "+1 (017) 555-7713 and +1 017 555 7714"]
    documents(spark, [(k, t, None, None, None) for k, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: [*r][1:] for r in document_identifiers(spark, str(tmp_path)).collect()}
    places = ["", "email:0:7,email:22:29,ip:9:18", "email:0:15", "phone:0:17,phone:22:37"]
    plain = [hashlib.sha256(p.encode()).hexdigest() for p in ["", places[1], "", places[3]]]
    assert found == {k: [*counts, plain[k], places[k]] for k, counts in enumerate([(0, 0, 0, 0), (2, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 2)])}
