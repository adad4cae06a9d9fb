"""Token ids of whole texts, with every word encoded once per Python worker."""

from __future__ import annotations

import sys
import types

import numpy as np

ENTRIES = 400_000
# Byte-level vocabularies write bytes as visible characters: printable Latin-1 bytes as themselves, the others
# as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES_AS_LETTERS = dict(zip(sorted(set(range(256)) - _PRINTABLE), range(256, 512)))


class WordEncoder(dict):
    """Maps a word (UTF-8) to its token ids (packed as ``dtype``).

    For tokenizers that lower-case and never join characters over white space, such as word-level BPE
    with word ends. There a text's ids are its words' ids in order, so each word is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(".,!;:*%&$#|")
        plain = letters.isalpha() and letters == letters.lower()
        if plain and letters != text:
            ids = self[letters.encode()] + self[text[len(letters):].encode()]  # marks never join letters
        else:
            ids = np.array(self.of_letters(text) if plain and max(text) <= "\xff" else self.of_text(text), self.dtype).tobytes()
        if len(self) >= ENTRIES:
            self.clear()
        self[word] = ids
        return ids

    def of_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def of_letters(self, word: str) -> list[int]:
        """As ``of_text`` for a word that is already in its normal form and one piece: several times faster."""
        return [t.id for t in self.tokenizer.model.tokenize(
            word.encode().decode("latin-1").translate(BYTES_AS_LETTERS))]

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            text = text.lower()  # one letter for one, as the tokenizer does it; lets "The" and "the" share an entry
        except UnicodeEncodeError:
            pass
        return b"".join([self[w] for w in text.encode("utf-8", "replace").split()])


def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker. It is kept outside this module because functions that travel by
    value bring their own copy of the module's variables to every task."""
    kept = sys.modules.setdefault("word_encoders_of_this_worker", types.ModuleType("word_encoders_of_this_worker"))
    if not hasattr(kept, "encoders"):
        kept.encoders = {}
    if path not in kept.encoders:
        kept.encoders[path] = WordEncoder(path)
    return kept.encoders[path]
