"""Token ids of whole texts from a public vocabulary, tokenizing each distinct word once."""

from __future__ import annotations

import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Words that a process remembers before it starts anew.
CACHE_WORDS = 300_000
# The vocabulary splits words before letters and after them, so that each such piece has the same
# ids wherever it stands. Letters after an apostrophe stay with it, as contractions do.
_PIECES = re.compile(r"[^\W\d_]+|(?:[^\w]|[\d_])+(?:(?<=')[^\W\d_]+)?")
_LATIN = re.compile(r"[a-zß-öø-ÿ]+")


class _Pieces(dict):
    """Ids of parts of words. Lower-case Latin letters need no more than the byte-pair model."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.alphabet = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}

    def __missing__(self, piece: str) -> bytes:
        if _LATIN.fullmatch(piece):
            ids = [token.id for token in self.model.tokenize(piece.translate(self.alphabet))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = found = np.array(ids, "<u4").tobytes()
        return found


class _Words(dict):
    """Ids of words without white space."""

    def __init__(self, tokenizer: Tokenizer):
        self.pieces = _Pieces(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        self[word] = found = b"".join(map(self.pieces.__getitem__, _PIECES.findall(word.decode())))
        return found


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit numbers, equal to tokenizing them whole.

    For vocabularies that ignore case and white space and join no tokens across it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = _Words(self.tokenizer)

    def encode(self, text: str) -> bytes:
        if "<|" in text or not unicodedata.is_normalized("NFC", text):  # special tokens, or marks apart from their letters
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.words) > CACHE_WORDS:
            self.words = _Words(self.tokenizer)
        return b"".join(map(self.words.__getitem__, text.encode().lower().split()))


@lru_cache(maxsize=4)
def word_tokenizer(folder: str | None, name: str) -> WordTokenizer:
    """One per Python process; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return WordTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
