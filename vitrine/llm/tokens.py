"""Token ids of whole texts, with the ids of words already seen kept at hand.

A byte-level BPE vocabulary never merges across the gap between two words, so
a text's ids are the ids of its words in turn. Each word is encoded once by
the tokenizer and then looked up; texts with unusual white space (runs of
blanks, tabs, blank lines) are encoded as a whole.
"""

from __future__ import annotations

import os
from array import array
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
KNOWN_WORDS = 900_000

_encoders: dict[str, TextEncoder] = {}


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # These are found before words are, wherever they stand in a text.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in encoded]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; a comma or full stop after a letter is an id of its own."""
        ended = [word for word in words if word[-1] in ",." and word[-2:-1].isalpha()]
        stems = {word[:-1] for word in ended}.difference(self.known)
        new = list(stems.union(words).difference(ended).union(",."))
        self.known.update(zip(new, self._encode_all(new), strict=True))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1]]) for word in ended)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a missing text has none."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        pieces = [self._pieces(text) if text else [] for text in texts]
        new = set(chain.from_iterable(filterfalse(self.known.__contains__, words) for words in pieces))
        self._learn([word for word in new if _stands_alone(word)])
        out: list[bytes] = []
        for text, words in zip(texts, pieces, strict=True):
            try:
                out.append(b"".join(map(self.known.__getitem__, words)))
            except KeyError:
                out.append(self._encode_all([text])[0])
        return out

    def _pieces(self, text: str) -> list[str]:
        """The text cut before every blank and line feed, unless it holds the cutting mark or a special token."""
        if "\0" in text or any(token in text for token in self.special):
            return [""]
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def _stands_alone(piece: str) -> bool:
    """Whether a piece is a word with at most one blank or line feed before it."""
    word = piece[1:] if piece[:1] in (" ", "\n") else piece
    return bool(word) and not word[0].isspace() and not word[-1].isspace()


def with_end(ids: bytes) -> np.ndarray:
    """A document's ids followed by the end id."""
    return np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(END_ID)).astype("<u4")
