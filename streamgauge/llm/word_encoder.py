"""Token ids of whole texts, with the ids of every distinct word remembered."""

from __future__ import annotations

import functools

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

#: ASCII marks that end a run of letters. The apostrophe is left out: the tokenizer keeps endings such as 's together.
MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def byte_letters() -> list[str]:
    """The character by which a byte-level vocabulary writes each byte: printable Latin-1 stands for itself, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class WordEncoder(dict):
    """Encodes whole texts exactly as the tokenizer does, calling it once for each new word.

    A byte-level tokenizer never joins a character to the space after it, so the
    ids of a text are those of its words, each with the space before it, one
    after the other. The exception is a space that other white space follows:
    such texts, and all texts for other kinds of tokenizers, are encoded whole.
    A new word is put together from its letters, the marks after them and the
    lines around them where these are known.
    At most ``limit`` words are remembered, at about 300 bytes each. The names
    of special tokens are ordinary text if ``plain_specials``.
    """

    def __init__(self, path: str, limit: int = 500_000, plain_specials: bool = False):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.by_word = isinstance(self.tokenizer.pre_tokenizer, ByteLevel) and self.tokenizer.normalizer is None
        self.model = self.tokenizer.model
        self.by_letters = self.by_word and isinstance(self.model, BPE) and self.tokenizer.pre_tokenizer.use_regex
        self.letters = dict(enumerate(byte_letters()))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.specials = [] if plain_specials else [token.content for token in added]
        self.limit = limit

    def __missing__(self, word: str) -> bytes | None:
        ids = self._put_together(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def _put_together(self, word: str) -> bytes | None:
        if word.startswith(" ") and not word[1:2].strip():
            return None  # needs its neighbours
        if not self.by_letters or any(name in word for name in self.specials):
            return self.whole(word)
        line, newline, rest = word.partition("\n")
        if newline and line[-1:].strip() and rest[:1].strip():
            return self[line] + self[newline] + self[rest]
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if word.removeprefix(" ").isalpha() and max(word) < "Ԁ":
            # One run of letters is one piece for the model; newer alphabets are left to the tokenizer's own tables.
            pieces = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
            return np.array([piece.id for piece in pieces], "<u4").tobytes()
        return self.whole(word)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of the whole text as unsigned 32-bit integers (none for a null text)."""
        if not text:
            return np.empty(0, "<u4")
        parts = [None]
        if self.by_word and "\0" not in text:
            parts = [self[word] for word in text.replace(" ", "\0 ").split("\0")]
        return np.frombuffer(self.whole(text) if None in parts else b"".join(parts), "<u4")


@functools.lru_cache(maxsize=2)
def word_encoder(path: str, plain_specials: bool = False) -> WordEncoder:
    """The encoder that all tasks of one Python worker share."""
    return WordEncoder(path, plain_specials=plain_specials)
