"""Byte-level BPE: vocabulary files, text splitting and merging in numpy.

A vocabulary is read once from a tokenizer's JSON file and travels to the
tasks as bytes (a few MB, fixed by the vocabulary and not by the data), so
executors need no copy of the file.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import regex
from tokenizers import pre_tokenizers

# The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Texts are split this many characters at a time, so that the list of pieces
# of a very long text never exists as a whole.
SPLIT_CHARS = 1_000_000

# Pieces whose encoding a worker remembers (some 200 bytes each), and pieces
# that are merged at a time.
REMEMBERED_PIECES = 250_000
PIECES_PER_MERGE = 20_000

_SPLIT = regex.compile(SPLIT_PATTERN)
# The same pattern for texts in Latin script, in terms that the standard
# library's faster matcher knows.
_LATIN_SPLIT = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\w\t-\r \x85\xa0]|_)+"
    r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"
)
_BEYOND_LATIN = re.compile("[^\0-\u02ff]")
# A piece never extends over a space that follows a visible character and
# precedes another one, so a text may be cut there.
_SAFE_CUT = regex.compile(r"\S(?= [^\s])")
_NO_PAIR = np.int32(2**31 - 1)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def _letters_of_newer_unicode() -> re.Pattern[str]:
    """Letters and digits that this process's splitter knows but older Unicode tables don't."""
    known = regex.compile(r"[\p{L}\p{N}]")
    new = [c for c in itertools.chain(range(0x80, 0xD800), range(0xE000, 0x110000))
           if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c))]
    ranges = [[c for _, c in run] for _, run in itertools.groupby(enumerate(new), lambda x: x[1] - x[0])]
    return re.compile("[" + "".join(f"{chr(r[0])}-{chr(r[-1])}" for r in ranges) + "]" if ranges else r"(?!)")


def split_text(text: str) -> Iterator[list[str]]:
    """The pieces of ``text`` within which merges happen, in lists of bounded length."""
    start = 0
    while start < len(text):
        end = len(text)
        if end - start > SPLIT_CHARS and (cut := _SAFE_CUT.search(text, start + SPLIT_CHARS)):
            end = cut.end()
        part = text[start:end] if start or end < len(text) else text
        if part.isascii() or not _BEYOND_LATIN.search(part):
            yield _LATIN_SPLIT.findall(part)
        elif not _letters_of_newer_unicode().search(part):
            yield _SPLIT.findall(part)
        else:
            splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
            yield [part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part)]
        start = end


class Vocabulary:
    """Merge table, token bytes and special tokens of a byte-level BPE tokenizer."""

    def __init__(self, source: bytes) -> None:
        spec = json.loads(source)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        alphabet = byte_alphabet()
        size = 1 + max(*ids.values(), *self.specials.values(), 0)
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(map(alphabet.__getitem__, token))
        for token, i in self.specials.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int32)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = ids[char]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._size = size
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        # Most neighbours in a text never merge; a table by hash tells most
        # of them without a search among the keys.
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[self._slot(keys)] = True
        self._special_split = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
            if self.specials else None
        )

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of neighbours, or a maximum where none exists."""
        keys = left.astype(np.int64) * self._size + right
        out = np.full(len(keys), _NO_PAIR, np.int32)
        some = np.flatnonzero(self._maybe[self._slot(keys)])
        if len(some) and len(self._keys):
            wanted = keys[some]
            at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
            found = self._keys[at] == wanted
            out[some[found]] = self._ranks[at[found]]
        return out

    def parts(self, text: str) -> Iterator[tuple[int | None, list[str]]]:
        """Special tokens as ``(id, [])`` and the text between them as ``(None, pieces)``."""
        if self._special_split is None or not any(s in text for s in self.specials):
            for pieces in split_text(text):
                yield None, pieces
            return
        for part in self._special_split.split(text):
            if part in self.specials:
                yield self.specials[part], []
            else:
                for pieces in split_text(part):
                    yield None, pieces

    def merge(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all ``units`` at once: surviving token ids, end to end, and how many each has.

        The units lie end to end in one ragged array.  In each round every
        unit applies its own lowest-rank pair at all its places; a unit
        without a mergeable pair leaves the array.
        """
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        symbols = self.byte_ids[np.frombuffer(b"".join(units), np.uint8)]
        unit = np.flatnonzero(lengths)
        size = lengths[unit]
        rank = np.full(len(symbols), _NO_PAIR, np.int32)
        if len(symbols) > 1:
            rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
            rank[np.cumsum(size) - 1] = _NO_PAIR
        done_unit, done_size, done_symbols = [], [], []
        while len(unit):
            starts = np.cumsum(size) - size
            lowest = np.minimum.reduceat(rank, starts)
            over = lowest == _NO_PAIR
            if over.any():
                mask = np.repeat(over, size)
                done_unit.append(unit[over])
                done_size.append(size[over])
                done_symbols.append(symbols[mask])
                keep = ~mask
                symbols, rank = symbols[keep], rank[keep]
                unit, size, lowest = unit[~over], size[~over], lowest[~over]
                if not len(unit):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, size))
            if len(hits) > 1 and (np.diff(hits) == 1).any():
                # In a run of one repeated symbol, pairs overlap: every second one merges.
                first = np.r_[True, np.diff(hits) != 1]
                run_start = np.maximum.accumulate(np.where(first, np.arange(len(hits)), 0))
                hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            owner = np.searchsorted(np.cumsum(size), hits, side="right")
            symbols[hits] = self._merged[rank[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, rank = symbols[keep], rank[keep]
            size = size - np.bincount(owner, minlength=len(size))
            at = hits - np.arange(len(hits))
            last = np.cumsum(size) - 1
            # Only pairs beside a merged symbol have a new rank.
            stale = np.unique(np.r_[at, at[at > 0] - 1])
            stale = stale[stale < len(symbols) - 1]
            rank[stale] = self.ranks(symbols[stale], symbols[stale + 1])
            rank[last] = _NO_PAIR
        counts = np.zeros(len(units), np.int64)
        if not done_unit:
            return np.zeros(0, np.int32), counts
        unit, size, flat = map(np.concatenate, (done_unit, done_size, done_symbols))
        counts[unit] = size
        source = (np.cumsum(size) - size)[np.argsort(unit, kind="stable")]
        size = counts[counts > 0]
        target = np.cumsum(size) - size
        return flat[np.repeat(source - target, size) + np.arange(len(flat))], counts


class PieceMemory:
    """What ``encode`` makes of text pieces, remembered up to a bound.

    Most pieces of a corpus repeat, so each worker encodes a piece once and
    looks it up from then on.  At the bound the memory starts anew.
    """

    def __init__(self, vocab: Vocabulary, encode: Callable[[list[str]], Iterable]) -> None:
        self.vocab, self._encode = vocab, encode
        self.known: dict = {}

    def _learn(self, pieces: set[str]) -> None:
        fresh = [p for p in pieces if p not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED_PIECES:
            self.known.clear()
            fresh = list(pieces)
        for i in range(0, len(fresh), PIECES_PER_MERGE):
            some = fresh[i:i + PIECES_PER_MERGE]
            self.known.update(zip(some, self._encode(some), strict=True))

    def look_up(self, texts: list[str]) -> Iterator[tuple[int, int | None, Iterable]]:
        """The parts of all texts in order: text number, special token or None, encoded pieces.

        Pieces are gathered over several texts before new ones are encoded.
        """
        waiting: list[tuple[int, int | None, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            for special, pieces in self.vocab.parts(text):
                waiting.append((i, special, pieces))
                size += len(pieces)
                if size > REMEMBERED_PIECES // 2:
                    yield from self._settle(waiting)
                    waiting, size = [], 0
        yield from self._settle(waiting)

    def _settle(self, waiting: list[tuple[int, int | None, list[str]]]) -> Iterator[tuple[int, int | None, Iterable]]:
        self._learn(set(itertools.chain.from_iterable(pieces for _, _, pieces in waiting)))
        for i, special, pieces in waiting:
            yield i, special, map(self.known.__getitem__, pieces)


@functools.lru_cache(maxsize=2)
def vocabulary(source: bytes) -> Vocabulary:
    """The vocabulary of a tokenizer file's bytes, kept for a worker's later tasks."""
    return Vocabulary(source)


def read_vocabulary(path: str) -> bytes:
    """The bytes of a tokenizer's JSON file, to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()
