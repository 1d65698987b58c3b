"""Token ids of texts by a public tokenizer file, with repeated words encoded once per process."""

from __future__ import annotations

import functools
import os
import string
import unicodedata

import numpy as np

ID_BYTES = 4
# Marks that often follow a word. The apostrophe isn't among them: it can belong to the word's end.
_MARKS = string.punctuation.replace("'", "")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Symbols(dict):
    """For ``str.translate``: how a tokenizer writes a letter before it looks up its vocabulary."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter = self.tokenizer.normalizer.normalize_str(chr(code))
        self[code] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter))
        return self[code]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, returned as bytes.

    Some tokenizers drop white space and never join characters across it. For
    those, a text's ids are its words' ids in a row, so every word is encoded
    once and looked up afterwards; this is several times faster than encoding
    whole texts. Words of letters alone, with or without marks behind them, go
    straight to the tokenizer's model. Other tokenizers encode whole texts. At most ``max_words``
    words are remembered, which bounds memory and never changes a result.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.known: dict[str, bytes] = {"": b""}
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.separator, self.separator_id = next(iter(special.items()), (None, None))
        self.special = tuple(special)
        # White space may be dropped only if it leaves no trace in the ids.
        probe = ["Ab", "c", "ab1'd", "x"]
        self.by_word = self.separator is not None and all(
            np.concatenate([self._ids(w) for w in probe]).tolist() == self._ids(gap.join(probe)).tolist()
            for gap in (" ", "\n", "  ")
        )
        self.model = self.tokenizer.model
        self.mark_ids = functools.lru_cache(10_000)(lambda marks: self._ids(marks).tobytes())
        self.symbols = _Symbols(self.tokenizer)
        probe = ["Abc", "unseenwordé", "Größe"]
        parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.by_letters = self.by_word and None not in parts and all(
            self._letter_ids(w) + self._ids(marks).tobytes() == self._ids(w + marks).tobytes()
            for w in probe
            for marks in ("", ",", ".%%", '")')
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _letter_ids(self, word: str) -> bytes:
        """The ids of a word that has only letters."""
        tokens = self.model.tokenize(word.translate(self.symbols))
        return b"".join([t.id.to_bytes(ID_BYTES, "little") for t in tokens])

    def _learn(self, words: list[str]) -> None:
        """Encode unseen words: those of letters by the model, the rest as one text with a special token between them."""
        if self.by_letters:
            words = [w for w in words if not self._learn_letters(w)]
        plain = [w for w in words if not any(s in w for s in self.special)]
        for w in set(words).difference(plain):
            self.known[w] = self._ids(w).tobytes()
        if not plain:
            return
        ids = self._ids(self.separator.join(plain))
        ends = np.append(np.flatnonzero(ids == self.separator_id), len(ids)) * ID_BYTES
        raw, start = ids.tobytes(), 0
        for w, end in zip(plain, ends.tolist(), strict=True):
            self.known[w] = raw[start:end]
            start = end + ID_BYTES

    def _learn_letters(self, word: str) -> bool:
        """Encode a word of letters and the marks behind it; false if it has anything else."""
        letters = word.rstrip(_MARKS)
        # One letter, the dotted capital I, turns into a letter and a mark in lower case.
        if not letters.isalpha() or not letters.lower().isalpha():
            return False
        # Letters that normalisation would join or split, or that the tokenizer may not know as such, are left to it.
        if not letters.isascii() and (max(letters) > "\uffff" or not unicodedata.is_normalized("NFC", letters)):
            return False
        ids = self.known.get(letters) or self._letter_ids(letters)
        marks = word[len(letters) :]
        self.known[word] = ids + self.mark_ids(marks) if marks else ids
        return True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if not self.by_word:
            return [self._ids(t or "").tobytes() for t in texts]
        split = []
        for t in texts:
            t = t or ""
            # Lower-casing plain ASCII first changes no id here, and makes more words alike.
            if t.isascii() and "<|" not in t:
                t = t.lower()
            split.append(t.replace("\n", " ").split(" "))
        missing = set().union(*split).difference(self.known)
        if missing:
            self._learn(list(missing))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if len(self.known) > self.max_words:
            # Frequent words were met early and stay; rarer ones are encoded again when they return.
            for w in missing:
                del self.known[w]
        return ids


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per path and Python process."""
    return WordEncoder(path)
