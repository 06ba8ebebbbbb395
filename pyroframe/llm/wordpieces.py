"""Byte-pair encoding of whole columns of text with NumPy and Arrow.

A tokenizer file of the ``tokenizers`` library is read once per process. Texts are cut
into words for a whole block at a time by character class, equal words are collapsed, and
the merges run on all distinct words of one length together. The ids equal those that the
library gives for the same file. Texts that spell a special token, and words longer than
``LONG_WORD`` bytes, are handed to the library itself.

Two word rules are supported: the byte-level rule, where a space leads the word behind it,
and the lower-casing rule with ``</w>`` word ends, where white space is dropped.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

LONG_WORD = 64
BLOCK_CHARS = 4_000_000
SPACE, LETTER, NUMBER, OTHER = range(4)
_NO_PAIR = np.int32(2**31 - 1)

Words = tuple[np.ndarray, np.ndarray]  # flat ids and, per word, where its ids begin


@lru_cache(maxsize=1)
def _char_classes() -> np.ndarray:
    import regex

    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            table[ord(run[0][0]):ord(run[0][0]) + len(run[0])] = kind
    return table


def _byte_chars() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of each (start, count) pair, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def _points(text: str) -> np.ndarray:
    """The code points of a text, in one byte each where all fit."""
    try:
        return np.frombuffer(text.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _content(words: pa.Array, kind: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The data of a binary array and where each value begins in it."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    width = np.dtype(kind).itemsize
    return np.frombuffer(words.buffers()[2] or b"", np.uint8)[:offsets[-1]].view(kind), offsets // width


def _utf8(points: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Words given as code points, as a binary array of UTF-8."""
    text = points.tobytes().decode("latin-1" if points.itemsize == 1 else "utf-32-le").encode()
    if len(text) > len(points):
        ends = np.concatenate([[0], np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), dtype=np.int64)])
        offsets = ends[offsets]
    return _binary(offsets, np.frombuffer(text, np.uint8))


class WordPieces:
    """A tokenizer file, ready to encode and decode blocks of texts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.library = spec["model"], Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.word_end = model.get("end_of_word_suffix") or ""
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, chars = model["vocab"], _byte_chars()
        self.size = 1 + max([*vocab.values(), *self.specials.values()])
        self._inner = np.array([vocab[c] for c in chars], np.int32)
        self._last = np.array([vocab[c + self.word_end] for c in chars], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        keys, first = np.unique(keys, return_index=True)
        self._table_bits = 20
        self._table(keys, first.astype(np.int32))
        back = {c: b for b, c in enumerate(chars)}
        cut = len(self.word_end)
        self.token_bytes = [b""] * self.size
        for token, number in vocab.items():
            ends = bool(cut) and token.endswith(self.word_end)
            raw = bytes(back[c] for c in (token[:-cut] if ends else token))
            self.token_bytes[number] = raw + b" " * ends
        for token, number in self.specials.items():
            self.token_bytes[number] = token.encode()

    def _table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """An open-addressed table of the pairs, filled and probed for many pairs at once."""
        size = 1 << self._table_bits
        self._slots, self._ranks, self._probes = np.full(size, -1, np.int64), np.full(size, _NO_PAIR, np.int32), 0
        at, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self._slots[at[left]] < 0]
            taken, first = np.unique(at[free], return_index=True)
            self._slots[taken], self._ranks[taken] = keys[free[first]], ranks[free[first]]
            left = np.setdiff1d(left, free[first])
            at[left] = (at[left] + 1) & (size - 1)
            self._probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._table_bits)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = self._slot(keys)
        found = np.where(self._slots[at] == keys, self._ranks[at], _NO_PAIR)
        open_ = np.flatnonzero((self._slots[at] != keys) & (self._slots[at] >= 0))
        for _ in range(1, self._probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & (len(self._slots) - 1)
            held, wanted = self._slots[at[open_]], keys[open_]
            hit = held == wanted
            found[open_[hit]] = self._ranks[at[open_[hit]]]
            open_ = open_[~hit & (held >= 0)]
        return found

    def merge(self, words: pa.Array) -> Words:
        """Ids of distinct UTF-8 words (an Arrow binary array) by their merges in rank order."""
        data, offsets = _content(words)
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        edges = np.searchsorted(sizes[order], np.arange(1, LONG_WORD + 2))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for size in range(1, LONG_WORD + 1):
            which = order[edges[size - 1]:edges[size]]
            if len(which):
                raw = data[offsets[which][:, None] + np.arange(size)]
                ids = self._inner[raw]
                ids[:, -1] = self._last[raw[:, -1]]
                done += self._merge_equal(which, ids)
        for i in order[edges[LONG_WORD]:]:
            text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
            done.append((np.array([i]), np.array([self.library.encode(text, add_special_tokens=False).ids], np.int32)))
        counts = np.zeros(len(words), np.int64)
        for which, ids in done:
            counts[which] = ids.shape[1]
        starts = np.concatenate([[0], np.cumsum(counts)])
        flat = np.empty(starts[-1], np.int32)
        for which, ids in done:
            flat[starts[which][:, None] + np.arange(ids.shape[1])] = ids
        return flat, starts

    def _merge_equal(self, which: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of equal length: each step joins the best pair of every word left, so
        their lengths stay equal."""
        ranks = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while ranks.shape[1]:
            best = ranks.argmin(1)
            rank = ranks[np.arange(len(ids)), best]
            more = rank != _NO_PAIR
            if not more.all():
                yield which[~more], ids[~more]
                which, ids, ranks, best, rank = which[more], ids[more], ranks[more], best[more], rank[more]
                if not len(which):
                    return
            rows, column = np.arange(len(ids)), np.arange(ids.shape[1] - 1)
            ids = np.where(column <= best[:, None], ids[:, :-1], ids[:, 1:])
            ids[rows, best] = self._merged[rank]
            ranks = np.where(column[:-1] < best[:, None], ranks[:, :-1], ranks[:, 1:])
            before, behind = rows[best > 0], rows[best < ids.shape[1] - 1]
            ranks[before, best[before] - 1] = self._rank(ids[before, best[before] - 1], ids[before, best[before]])
            ranks[behind, best[behind]] = self._rank(ids[behind, best[behind]], ids[behind, best[behind] + 1])
        yield which, ids

    def normalized(self, text: str) -> str:
        if not self.word_end:
            return text
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of the texts in UTF-8, which of them yield ids (white space may
        not), the words of the texts in order as indices, and how many each text has."""
        points = _points("".join(texts))
        n = len(points)
        heads = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        kind = _char_classes()[points]
        first = np.zeros(n + 4, bool)
        first[heads] = True
        start = np.zeros(n + 4, bool)
        start[:n] = first[:n]
        start[1:n] |= kind[1:] != kind[:-1]
        if self.word_end:
            start[:n] |= kind == NUMBER
        else:
            after = np.flatnonzero(start[:n] & ~first[:n] & (kind != SPACE))
            after = after[kind[after - 1] == SPACE]
            start[after - 1] = True
            start[after[points[after - 1] == 0x20]] = False
        self._keep_contractions(points, start, first)
        at = np.flatnonzero(start[:n])
        words = _binary(np.append(at, n) * points.itemsize, points).dictionary_encode()
        forms, offsets = _content(words.dictionary, points.dtype)
        solid = _char_classes()[forms[offsets[:-1]]] != SPACE if self.word_end and len(forms) else np.ones(len(offsets) - 1, bool)
        return _utf8(forms, offsets), solid, words.indices.to_numpy(), np.diff(np.searchsorted(at, heads))

    @staticmethod
    def _keep_contractions(points: np.ndarray, start: np.ndarray, first: np.ndarray) -> None:
        """An apostrophe that begins a word keeps a following s, t, m, d, re, ve or ll."""
        at = np.flatnonzero((points == ord("'")) & start[:len(points)])
        if not len(at):
            return
        padded = np.append(points, np.zeros(3, points.dtype))
        one, two = padded[at + 1], padded[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[at + 1]
        long = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~first[at + 1] & ~first[at + 2]
        start[at[short | long] + 1] = False
        start[at[short] + 2] = True
        start[at[long] + 3] = True

    def encode(self, texts: list[str | None], known: Callable[[pa.Array], Words] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the texts and where each text's ids begin (one entry more than texts).

        ``known`` may replace ``merge`` for the distinct words. A missing text is empty.
        """
        texts = [t or "" for t in texts]
        odd = [i for i, t in enumerate(texts) if any(s in t for s in self.specials)]
        whole = {i: self.library.encode(texts[i], add_special_tokens=False).ids for i in odd}
        plain = [self.normalized("" if i in whole else t) for i, t in enumerate(texts)] if whole else [self.normalized(t) for t in texts]
        forms, solid, which, per_text = self.words(plain)
        flat, starts = (known or self.merge)(forms if solid.all() else forms.filter(pa.array(solid)))
        sizes = np.zeros(len(forms), np.int64)
        sizes[solid] = np.diff(starts)
        begins = np.cumsum(sizes) - sizes
        counts = sizes[which]
        ids = flat[spread(begins[which], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        starts = ends[np.concatenate([[0], np.cumsum(per_text)])]
        if not whole:
            return ids, starts
        parts = [np.array(whole[i], np.int32) if i in whole else ids[starts[i]:starts[i + 1]] for i in range(len(texts))]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, ids: np.ndarray) -> str:
        """The text of byte-level ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def word_pieces(path: str) -> WordPieces:
    """The tokenizer of a file, read once in each process."""
    return WordPieces(path)


def text_blocks(texts: list[str | None], size: int = BLOCK_CHARS) -> Iterator[slice]:
    """Slices of the texts of about ``size`` characters each, to bound memory."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size or i == len(texts) - 1:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
