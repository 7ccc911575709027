"""Token ids of texts by a ``tokenizers`` file.

Byte-pair merges of the two common kinds of vocabulary, byte-level and with word
ends, run in ``tiktoken``, which takes a fraction of the time and gives the same
ids.  Its ranks are made from the merges in the file.  A vocabulary with word
ends drops white space, so one space behind each word can stand for its end.
Other kinds of files, and texts that ``tiktoken`` is slow at, go to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Ends every document.
END_ID = 1
#: Merging takes time that grows with the square of a word's length, so texts with longer runs go to ``tokenizers``.
_LONGEST_RUN = 2000

_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_ENDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: White space other than the space itself.
_OTHER_SPACE = re.compile(r"[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Characters that libraries may classify differently, as Unicode got them lately, all stand here.
_NEWER = re.compile(r"[\u0530-\U0010ffff]")
#: Everything but letters that forms a word of its own.
_NO_LETTERS = regex.compile(r"(?=[^\p{L}\s])(?:'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+)")


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _spaced(text: str) -> str:
    """``text`` as a vocabulary with word ends sees it, each word with a space behind it."""
    # Capital sigma becomes the same letter everywhere, also at the end of a word.
    lower = _OTHER_SPACE.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ").lower()
    return _NO_LETTERS.sub(r" \g<0> ", lower) + " "


def _has_long_run(text: str) -> bool:
    """Whether words or spaces may go on for ``_LONGEST_RUN`` characters: such a run fills a block of half that size."""
    half = _LONGEST_RUN // 2
    return any(text.find(" ", at, at + half) < 0 or text[at: at + half].isspace() for at in range(0, len(text) - half + 1, half))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._plain = Tokenizer.from_file(path)
        self._plain.encode_special_tokens = True
        #: Ids are below this.
        self.size = self._plain.get_vocab_size()
        self._prepare: Callable[[str], str] | None = None
        file = json.loads(self._plain.to_str())
        steps = file["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        if [s.get("type") for s in steps] == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"] and not file["normalizer"]:
            self._prepare, self._merges = str, self._ranked(file["model"], "", _BYTE_LEVEL)
        elif [s.get("pattern", {}).get("Regex") for s in steps] == [_WORD_ENDS, None] and file["model"]["end_of_word_suffix"]:
            self._prepare, self._merges = _spaced, self._ranked(file["model"], file["model"]["end_of_word_suffix"], "[^ ]+ ")

    def _ranked(self, model: dict, end: str, pattern: str) -> tiktoken.Encoding:
        """The merges of ``model`` in their order; ``_ids`` has the vocabulary's id for each rank."""
        byte, vocabulary = byte_of_character(), model["vocab"]

        def data(token: str) -> bytes:
            word_end = bool(end) and token.endswith(end)
            return bytes(byte[c] for c in (token[: -len(end)] if word_end else token)) + b" " * word_end

        tokens = [*byte, *(c + end for c in byte if end), *("".join(pair) for pair in model["merges"])]
        ranks: dict[bytes, int] = {}
        for rank, token in enumerate(tokens):
            ranks.setdefault(data(token), rank)
        self._ids = np.array([vocabulary[t] for t in tokens], "<u4")
        return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _encoded(self, text: str) -> bytes:
        if (self._prepare is None or _has_long_run(text)
                or self._prepare is _spaced and _NEWER.search(text) and "Cn" in map(unicodedata.category, set(text))):
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._ids[self._merges.encode_ordinary(self._prepare(text))].tobytes() if text else b""

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        return [self._encoded(t or "") for t in texts]


@cache
def encoder(path: str) -> TextEncoder:
    """This process's encoder for ``path``, which tasks that follow each other share."""
    return TextEncoder(path)
