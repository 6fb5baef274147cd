"""Token ids of whole texts, encoded with a public tokenizer file."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import regex

#: Closes every document's ids.
END_ID = 0
ID_BYTES = 4
_TOKENIZER_FILE = "byte_bpe_50k.json"
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers cut text into words, and the characters for which this cut is taken here.
_WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_OTHER_CHARACTER = re.compile("[^\t\n\r\x20-\x7e\u00a1-\u024f]")


def _byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes in turn for the letters from U+0100 on.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    other = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(other)}


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text, which tasks receive instead of a path of the driver's machine."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of frequent pieces.

    A byte-level tokenizer never joins text across a single space that stands
    between two visible characters, so texts are cut there and each distinct
    piece is encoded once. Other tokenizers encode the whole text at once.
    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, definition: str, remembered: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.remembered = remembered
        rules = json.loads(definition)
        split = rules.get("pre_tokenizer") or {}
        self.cuts = (
            split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
            and not rules.get("normalizer")
        )
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _ids(self, piece: str) -> bytes:
        """The ids of a short piece, word by word where the cut into words is certain."""
        if _OTHER_CHARACTER.search(piece):
            return self._whole(piece)
        ids = []
        for word in _WORD.findall(piece):
            known = self.words.get(word)
            if known is None:
                tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
                known = self.words[word] = b"".join([t.id.to_bytes(ID_BYTES, "little") for t in tokens])
            ids.append(known)
        return b"".join(ids)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that follow a space."""
        if len(self.known) + len(pieces) > self.remembered:
            self.known.clear()
            self.words.clear()
        for piece in pieces:
            if piece not in self.known:
                self.known[piece] = self._ids(" " + piece)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` without any end id; NULL is empty."""
        if not text:
            return b""
        if not self.cuts:
            return self._whole(text)
        head, *rest = text.split(" ")
        try:  # remembered pieces begin with a visible character, so each of these cuts was a safe one
            return self._ids(head) + b"".join([self.known[p] for p in rest])
        except KeyError:
            pass
        head, *rest = _SAFE_CUT.split(text)
        self._learn(rest)
        return self._ids(head) + b"".join([self.known[p] for p in rest])
