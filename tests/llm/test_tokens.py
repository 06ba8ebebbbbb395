"""Encoding, packing and token files against the tokenizer library itself."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pyroframe.llm import lexicon, packing, token_files
from pyroframe.llm.tokens import decode, tokenizer_file
from pyroframe.llm.wordpieces import word_pieces

from .rows import documents, odd_rows


def expected(name: str, text: str | None) -> list[int]:
    return word_pieces(tokenizer_file(name)).library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    texts = [r[1] for r in odd_rows()] + ["'s 'll''ve don'T x'd've", "a  b\n\n c \n", "12³ 4½ Ⅷ", "J̌ ΑΣ Σ İ ǅ ß", "   a b́ ", "naïve—“quoted”…"]
    ids, starts = word_pieces(tokenizer_file(name)).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [expected(name, t) for t in texts]


def test_lexicon_finds_its_words_only():
    words = sorted({b"tap", b"taps", b"top", b"tops", b"stop", b"a", "é".encode()})
    flat, bounds = np.arange(2 * len(words)), np.arange(0, 2 * len(words) + 1, 2)
    machine = lexicon.Transducer(lexicon.Transducer.build(words, flat, bounds))
    assert machine.find(pa.array([*words, b"", b"ta", b"tapss", b"b", b"x" * 99], pa.binary())).tolist() == [*range(len(words)), -1, -1, -1, -1, -1]
    assert len(machine.final) < 1 + sum(map(len, words)) - 6  # endings are shared
    empty = lexicon.Transducer(lexicon.Transducer.build([], np.zeros(0), np.zeros(1)))
    assert empty.find(pa.array([b"a"], pa.binary())).tolist() == [-1]


def test_encoded_texts_decode_to_themselves(spark):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = lexicon.encode(documents(spark), tokenizer, least_share=0.01)
    found = sorted((r["doc_id"], r["token_ids"]) for r in encoded.collect())
    assert found == sorted((r[0], expected("byte_bpe_50k.json", r[1])) for r in odd_rows())
    assert sorted(map(tuple, decode(encoded, tokenizer).collect())) == sorted((r[0], r[1] or "") for r in odd_rows())
    assert lexicon.encode(documents(spark, []), tokenizer).count() == 0


def test_packing_plan_holds_every_length():
    histogram = {4096: 3, 3000: 5, 1500: 2, 1096: 9, 7: 1000, 1: 1}
    patterns = packing.plan(histogram)
    held = {length: sum(p.count * p.lengths.count(length) for p in patterns) for length in histogram}
    assert held == histogram and all(sum(p.lengths) <= 4096 for p in patterns)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    cut = packing.pieces(documents(spark), tokenizer_file("word_bpe_49k.json"), size=64).checkpoint()
    rows = packing.pack(cut, size=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for number, text in {r[0]: r[1] for r in odd_rows()}.items():
        copies = 2 if number == 1 else 1
        assert [x for _, ids in sorted(pieces[number])[::copies] for x in ids] == expected("word_bpe_49k.json", text) + [2]
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert packing.pack(packing.pieces(documents(spark, []), tokenizer_file("word_bpe_49k.json")).checkpoint()).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**k for k in range(30)] + [0, 1])
    lengths = token_files.code_lengths(counts, 12)
    assert lengths.max() <= 12 and lengths[30] == 0 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    assert token_files.code_lengths(np.array([0, 5])).tolist() == [0, 1]
    free = token_files.code_lengths(np.array([1, 1, 2, 4]), 16)
    assert free.tolist() == [3, 3, 2, 1]


def test_token_file_gives_back_all_ids_in_order(spark, tmp_path):
    for name, rows in (("odd", odd_rows()), ("none", []), ("unnamed", [(None, "one", "en", "a", 1), (5, "two", "en", "a", 1)])):
        path = f"{tmp_path}/{name}"
        token_files.write_tokens(documents(spark, rows), path, tokenizer_file("word_bpe_49k.json"))
        at, found = 0, token_files.read_tokens(spark, path).orderBy("start").collect()
        assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is None, i))
        texts = {r[0]: r[1] for r in rows}
        for r in found:
            ids = np.array([*expected("word_bpe_49k.json", texts[r["doc_id"]]), 2], "<u4").tobytes()
            assert (r["start"], r["n_tokens"], zlib.crc32(r["token_ids"])) == (at, len(ids) // 4, zlib.crc32(ids))
            at += r["n_tokens"]
