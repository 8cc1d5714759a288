"""Pre-tokens of many texts at once, and what a tokenizer makes of each.

A byte-pair tokenizer first splits a text by a pattern and then works on each
part alone.  Texts repeat their parts all the time, so the parts are found for
many texts together with numpy, and the tokenizer sees each different one once.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

from ratingflow.llm.words import mix, powers_to

#: Characters of text that are worked on at once; longer texts are taken alone.
CHUNK_CHARS = 1 << 19
#: Different pre-tokens that a process keeps; beyond that it starts anew.
KEPT = 2_000_000

SPACE, LETTER, NUMBER, OTHER = range(4)


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """White space, letter, number or other, for every code point.

    Libraries know different versions of Unicode.  Characters that only the
    newer ones have are classed as the tokenizer itself splits them.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    recent = []
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        found = regex.findall(pattern, every)
        table[[ord(c) for c in found]] = kind
        recent += [c for c in found if unicodedata.category(c) == "Cn"]
    for mark, kind in (("a", LETTER), ("!", OTHER)):
        parts = tokenizer.pre_tokenizer.pre_tokenize_str("".join(f"{mark}{c}\n" for c in recent))
        begins = {begin for _, (begin, _) in parts}
        if mark == "a":
            table[[ord(c) for c in recent]] = NUMBER
        table[[ord(c) for k, c in enumerate(recent) if 3 * k + 1 not in begins]] = kind
    return table


class Pretokenizer:
    """One tokenizer file, and what its pre-tokens have given so far.

    Two split patterns are known: words with single digits and no white space
    (lower-cased), and runs of one kind with the blank before them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.lower = parts["normalizer"] is not None
        self.classes = character_classes(self.tokenizer)
        special = [t["content"] for t in parts["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.holds_ids = False
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.count = np.zeros(0, np.int64)
        self.place = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def segments(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Texts cut around special tokens: parts, the text of each, and which are special."""
        parts: list[str] = []
        owner, special = [], []
        for k, text in enumerate(texts):
            for n, part in enumerate(self.special.split(text) if text and "<|" in text else [text or ""]):
                if self.lower and not n % 2:
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                parts.append(part)
                owner.append(k)
                special.append(n % 2)
        return parts, np.array(owner, np.int64), np.array(special, bool)

    def split(self, parts: list[str], special: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """All parts in one text, the bounds of its pre-tokens, and the hash of each."""
        text = "".join(parts)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(codes)
        edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        edge = np.zeros(n + 1, bool)
        edge[edges] = True
        kind = self.classes[codes]
        before = np.concatenate([[SPACE], kind[:-1]])
        start = edge[:-1] | (kind != before)
        after = np.concatenate([kind[1:], [SPACE]])
        if self.lower:
            start |= kind == NUMBER
        else:
            # The last character of white space before a word stands alone; a blank joins the word.
            last = (kind == SPACE) & (after != SPACE) & ~edge[1:]
            start |= last
            joined = np.flatnonzero(last & (codes == 0x20)) + 1
            start[joined] = False
        quotes = np.flatnonzero(start & (codes == ord("'")) & ~edge[1:])
        for q, end in self._contractions(codes, quotes, edge):
            start[q + 1] = False
            if end < n and kind[end] == LETTER:
                start[end] = True
        for k in np.flatnonzero(special):
            start[edges[k]:edges[k + 1]] = False
            start[edges[k]] = True
        begin = np.flatnonzero(start)
        end = np.append(begin[1:], n)
        if self.lower:
            word = kind[begin] != SPACE
            begin, end = begin[word], end[word]
        up, down = powers_to(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(codes + np.uint64(1)) * up[:n], out=total[1:])
        return text, begin, end, mix((total[end] - total[begin]) * down[begin])

    @staticmethod
    def _contractions(codes: np.ndarray, quotes: np.ndarray, edge: np.ndarray) -> Iterator[tuple[int, int]]:
        """Quotes with one of the endings 's 't 'm 'd 're 've 'll, and where it ends."""
        s, t, m, d, r, v, l, e = map(ord, "stmdrvle")
        for q in quotes:
            one = codes[q + 1]
            if one in (s, t, m, d):
                yield q, q + 2
            elif one in (r, v, l) and q + 2 < len(codes) and not edge[q + 2] and codes[q + 2] == (l if one == l else e):
                yield q, q + 3

    def look_up(self, hashes: np.ndarray, part: Callable[[int], str], with_ids: bool) -> np.ndarray:
        """Where the tables of this object hold each hashed part; ``part`` gives new ones, to be tokenized."""
        if len(self.known) > KEPT or with_ids != self.holds_ids:
            self.forget()
            self.holds_ids = with_ids
        different, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != different[inside]
        if new.any():
            made = self.tokenizer.encode_batch_fast(
                [part(k) for k in first[new]], add_special_tokens=False)
            count = np.array([len(x) for x in made], np.int64)
            self.known = np.insert(self.known, at[new], different[new])
            self.count = np.insert(self.count, at[new], count)
            if with_ids:
                self.place = np.insert(self.place, at[new], len(self.ids) + np.cumsum(count) - count)
                self.ids = np.concatenate([self.ids, *(np.array(x.ids, np.uint32) for x in made)])
            at = np.searchsorted(self.known, different)
        return at[back]

    def chunks(self, texts: list[str | None], with_ids: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Some texts (from, to) at a time: the table place and the text of each pre-token."""
        row = 0
        while row < len(texts):
            end, chars = row, 0
            while end < len(texts) and (end == row or chars + len(texts[end] or "") <= CHUNK_CHARS):
                chars += len(texts[end] or "")
                end += 1
            parts, owner, special = self.segments(texts[row:end])
            text, begin, stop, hashes = self.split(parts, special)
            sizes = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            part = np.searchsorted(sizes, begin, "right") - 1
            at = self.look_up(hashes, lambda k: text[begin[k]:stop[k]], with_ids)
            yield row, end, at, owner[part]
            row = end

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text: the counts of its pre-tokens, summed."""
        out = np.zeros(len(texts), np.int64)
        for row, end, at, owner in self.chunks(texts, with_ids=False):
            out[row:end] = np.bincount(owner, self.count[at], end - row)
        return out

    def ids_at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids at some table places, joined, and how many each gives."""
        count = self.count[at]
        stop = np.cumsum(count)
        within = np.arange(stop[-1] if len(stop) else 0)
        return self.ids[np.repeat(self.place[at] - stop + count, count) + within], count

    def encoded(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text."""
        for row, end, at, owner in self.chunks(texts, with_ids=True):
            ids, count = self.ids_at(at)
            yield from np.split(ids, np.cumsum(np.bincount(owner, count, end - row).astype(np.int64))[:-1])


@cache
def pretokenizer(path: str) -> Pretokenizer:
    """The tokenizer of a file, with its tables, once per process."""
    return Pretokenizer(path)
