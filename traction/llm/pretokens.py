"""Exact byte-pair encoding in which each distinct pre-token is merged only once.

A byte-pair tokenizer cuts a text into pre-tokens and merges each of them on
its own, so the ids of a text are the joined ids of its pre-tokens. Texts repeat
their words, so a table of pre-tokens already merged saves most of the work.

Pre-tokens are cut here with a pattern of the standard library. It agrees with
the tokenizer's own on the characters of ``PLAIN``; a text that holds any other
character, or a special token, is given to the tokenizer library as a whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Characters on which the patterns below and the tokenizer's agree: printable
# ASCII, three white-space characters, Latin letters with marks, common marks.
PLAIN = re.compile("[\t\n\r -~¡§«»¿À-įĲ-ňŊ-ž–—‘’“”„…€]+")
BLANK = "[ \t\n\r]"
MARKS = "(?:[^ \t\n\r\\w]|_)+"
# Byte-level pre-tokens keep the blank before a word; word-level ones drop blanks.
BYTE_LEVEL = re.compile(
    f"'(?:s|t|re|ve|m|ll|d)| ?[^\\W\\d_]+| ?\\d+| ?{MARKS}|{BLANK}+(?![^ \t\n\r])|{BLANK}+"
)
WORD_LEVEL = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[^\\W\\d_]+|\\d|{MARKS}")
BETWEEN_WORDS = re.compile("(?<=[^ \t\n\r])(?=[ \t\n\r])")

MAX_ENTRIES = 600_000
SEGMENT_CHARS = 1 << 20


class NotPlain(Exception):
    """A pre-token holds a character on which the patterns may disagree."""


def tokenizer_json(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's definition; ``path`` defaults to ``name`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PretokenTable(dict):
    """Pre-token -> what ``value`` makes of its ids, filled as texts need it.

    Beyond ``max_entries`` new pre-tokens are merged each time they occur, so
    memory stays bounded whatever the vocabulary of the corpus.
    """

    letters = _byte_letters()

    def __init__(self, definition: str, value, max_entries: int = MAX_ENTRIES):
        super().__init__()
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.value, self.max_entries = self.tokenizer.model, value, max_entries
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        steps = spec["pre_tokenizer"] or {}
        steps = [s["type"] for s in steps.get("pretokenizers", [steps]) if s]
        folds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.lower = folds == ["NFC", "Replace", "Lowercase"]
        self.pattern = None
        if steps == ["ByteLevel"] and spec["normalizer"] is None and not spec["pre_tokenizer"]["add_prefix_space"]:
            self.pattern = BYTE_LEVEL
        elif steps == ["Split", "ByteLevel"] and self.lower:
            self.pattern = WORD_LEVEL

    def merged(self, pretoken: str) -> list[int]:
        letters = pretoken.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(letters)]

    def __missing__(self, pretoken: str):
        if not PLAIN.fullmatch(pretoken):
            raise NotPlain
        found = self.value(self.merged(pretoken))
        if len(self) < self.max_entries:
            self[pretoken] = found
        return found

    def parts(self, text: str) -> Iterator:
        """The value of each pre-token of the text, or one value for the whole text."""
        if self.pattern and not any(s in text for s in self.special):
            try:
                found = []
                for segment in segments(text):
                    cut = self.pattern.findall(segment.lower() if self.lower else segment)
                    found.append(self.joined(map(self.__getitem__, cut)))
                return iter(found)
            except NotPlain:
                pass
        return iter([self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)])

    def joined(self, values):
        raise NotImplementedError


class TokenIds(PretokenTable):
    """Texts to token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, max_entries: int = MAX_ENTRIES):
        super().__init__(definition, lambda ids: np.array(ids, "<u4").tobytes(), max_entries)

    joined = staticmethod(b"".join)

    def encode(self, text: str | None) -> bytes:
        return b"".join(self.parts(text or ""))


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only where a word ends, so no pre-token is split."""
    start = 0
    while len(text) - start > size:
        cut = BETWEEN_WORDS.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


@lru_cache(maxsize=2)
def token_ids(definition: str) -> TokenIds:
    """One table per worker process and tokenizer, kept from task to task."""
    return TokenIds(definition)


def slices(batches, rows: int = 500) -> Iterator:
    """Arrow batches in slices of a few rows, so few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
