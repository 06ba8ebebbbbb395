"""Fingerprints and deduplication against plain versions on small made-up documents."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from pyroframe.llm.boilerplate_lines import without_widespread_lines
from pyroframe.llm.lexicon_fingerprints import edited_fingerprints
from pyroframe.llm.near_duplicates import near_duplicates, signature_form
from pyroframe.llm.repeated_spans import without_repeats

from .rows import documents, odd_rows, sentence, story


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows: list[tuple]) -> dict[int, int]:
    """The smallest id that chains of similar texts reach, comparing all pairs."""
    sets = {r[0]: shingles(r[1]) for r in rows}
    names = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
    return names


def test_near_duplicates_equal_all_pairs(spark):
    words = story(5, 20).split()
    chain = [(100 + k, " ".join(["new"] * k * 3 + words[k * 3:]), "en", "a", 1) for k in range(12)]
    rows = [*odd_rows(), *chain, (200, story(2), "en", "a", 1), (201, story(2).upper(), "en", "a", 1)]
    names = groups(rows)
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["component_id"], r["kept"]) == (names[r["doc_id"]], names[r["doc_id"]] == r["doc_id"])
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {r[0]: len(shingles(r[1])) for r in rows}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_few_pairs_of_the_least_similarity_are_missed():
    rng = np.random.default_rng(3)
    for least in (20, 50, 70, 80, 85, 95):
        parts, size, most = signature_form(least)
        assert most < 2 * parts  # so some part has one difference at most
        differ = rng.random((200_000, parts, size)) * 100 >= least
        met = (differ.sum(2) <= 1).any(1) & (differ.sum((1, 2)) <= most)
        assert (~met).sum() <= 20  # 4 are expected at most


def test_a_large_group_is_compared_in_parts(spark, monkeypatch):
    from pyroframe.llm import near_duplicates as module

    monkeypatch.setattr(module, "KEY_MEMBERS", 4)
    monkeypatch.setattr(module, "GROUP_MEMBERS", 4)
    words = story(9, 30).split()
    rows = [(k, " ".join([*words[:k * 7 + 40], f"other{k}", *words[k * 7 + 41:]]), "en", "a", 1) for k in range(20)]
    names = groups(rows)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, rows)).collect()} == names


def test_widespread_lines_stay_once(spark):
    line, few, short = "All rights are reserved here", "Only a few sites say this", "Read more"
    sites = [(k, f"{story(k)}\n {line} \n{short}\n{few if k < 5 else sentence(k)}\n{sentence(50 + k)}", "en", f"site{k}", 1) for k in range(12)]
    again = [(50 + k, few, "en", "site0", 1) for k in range(30)]
    found = {r["doc_id"]: r for r in without_widespread_lines(documents(spark, [*sites, *again, *odd_rows()[1:4]][:-3])).collect()}
    for number, text, *_ in sites:
        lines = text.split("\n")
        assert found[number]["text"] == "\n".join(x for x in lines if number == 0 or x.strip() not in (line, short))
        assert found[number]["removed_lines"] == 2 * (number > 0) and found[number]["row"] == "row"
    assert all(found[50 + k]["text"] == few for k in range(30))
    odd = without_widespread_lines(documents(spark)).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in odd) == sorted((r[0], r[1] or "") for r in odd_rows())
    assert without_widespread_lines(documents(spark, [])).count() == 0


def test_repeated_passages_stay_once(spark):
    passage = " ".join(sentence(900 + k) for k in range(5))
    rows = [(1, f"{story(1)} {passage} {story(2)}", "en", "a", 1), (2, f"{sentence(3)}\n{passage} {story(4)}", "en", "a", 1),
            (3, f"{story(6)} some words and {passage} then more of {story(7)}", "en", "a", 1), (4, story(8), "en", "a", 1), (5, None, "en", "a", 1)]
    found = {r["doc_id"]: r for r in without_repeats(documents(spark, rows)).collect()}
    assert found[1]["text"] == rows[0][1] and found[4]["text"] == rows[3][1] and found[5]["text"] is None
    assert found[2]["text"].startswith(f"{sentence(3)}\n") and found[2]["text"].endswith(story(4))
    assert 48 <= found[2]["removed_words"] <= 60  # a few words after the last whole run may stay
    kept = found[3]["text"]
    assert kept.startswith(story(6)) and kept.endswith(story(7).split(". ", 1)[1]) and sentence(902) not in kept
    odd = {r["doc_id"]: r["text"] for r in without_repeats(documents(spark)).collect()}
    assert odd[1] == story(1) and odd[6] == "" and odd[2] is None and odd[5] == odd_rows()[4][1]
    assert without_repeats(documents(spark, [])).count() == 0


def test_passages_amid_other_words_go_whatever_their_sentences(spark):
    rng = np.random.default_rng(5)
    rows, planted = [], []
    for k in range(200):
        words = sentence(5000 + k, 55)[:-1].split()
        short = [w + "." * bool(rng.random() < 0.6) for w in words]  # most sentences have one or two words
        planted.append(set(words))
        passage = " ".join(short if k % 2 else words)
        rows += [(i, f"{sentence(i * 3 + 9000)[:-1]} {passage} {sentence(i * 3 + 9001)}", "en", "a", 1) for i in (k, 1000 + k)]
    found = {r["doc_id"]: r["text"] for r in without_repeats(documents(spark, rows)).collect()}
    stay = np.array([sum(w.rstrip(".") in planted[k] for w in found[1000 + k].split()) for k in range(200)])
    assert all(found[k] == text for k, text, *_ in rows if k < 1000)
    assert stay.mean() < 0.16 * 55 and (stay > 27).sum() <= 2


def test_fingerprints_of_texts_and_edits(spark):
    rows = sorted({r[0]: r for r in odd_rows()}.values(), key=lambda r: r[0])
    found = {r["doc_id"]: r for r in edited_fingerprints(documents(spark, rows)).collect()}
    texts = [r[1] or "" for r in rows]
    for (number, *_), text, following in zip(rows, texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (found[number]["n_chars"], found[number]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[number]["near_edited"] <= 1 and 0 <= found[number]["near_next"] <= 1
    assert found[1]["fingerprint"] == found[6]["fingerprint"] != found[10]["fingerprint"]
    assert found[2]["fingerprint"] == found[3]["fingerprint"] and found[2]["near_next"] == 1
    assert edited_fingerprints(documents(spark, [])).count() == 0
    assert edited_fingerprints(documents(spark)).count() == len(odd_rows())
    unnamed = [(None, "last one", "en", "a", 1), (4, "first", "en", "a", 1), (None, "last two", "en", "a", 1), (7, None, "en", "a", 1)]
    shas = [hashlib.sha256(t.encode()).hexdigest() for t in ("firs"[:3], "", "last" + "last", "last" + "firs")]
    for rows, number in ((unnamed, 4), (unnamed[:1], 1)):
        found = edited_fingerprints(documents(spark, rows))
        assert found.count() == number
    assert {r["edited_sha256"] for r in edited_fingerprints(documents(spark, unnamed)).collect()} == set(shas)
