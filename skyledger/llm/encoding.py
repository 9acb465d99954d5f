"""Token ids of whole texts by a public tokenizer file."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
CACHED_WORDS = 600_000
WORDS_PER_TEXT = 2000
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_encoders: dict[str, WordEncoder] = {}


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class WordEncoder:
    """Encodes texts word by word and remembers words.

    For tokenizers that drop white space and never join characters across it, so
    that a text's ids are its words' ids in order. No special tokens are added.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        # Lower-case ASCII letters need no normalising.
        self.plain = Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))
        vocabulary, suffix = self.tokenizer.get_vocab(), parts["model"].get("end_of_word_suffix")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Each text's ids as unsigned little-endian 32-bit numbers; nothing for a null text."""
        split = []
        for text in texts:
            data = (text or "").encode()
            # A text may spell a special token, which has no capitals.
            split.append((data if b"<|" in data else data.lower()).split())
        known = self.known
        words = set().union(*split)
        new = words.difference(known)
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = words
        self._learn(new)
        return [b"".join(map(known.__getitem__, line)) for line in split]

    def _learn(self, new: set[bytes]) -> None:
        """Encode new words; marks after a letter or digit are encoded apart, as the tokenizer does."""
        known, ended, parts = self.known, [], set()
        for word in new:
            core = word.rstrip(PUNCTUATION)
            if len(core) < len(word) and core[-1:].isalnum() and b"<|" not in word:
                tail = word[len(core):]
                ended.append((word, core, tail))
                parts.add(core)
                parts.add(tail)
            else:
                parts.add(word)
        parts.difference_update(known)
        plain = [p for p in parts if p.isalpha() and p.islower()]
        other = [p for p in parts.difference(plain)]
        letters = [p for p in other if p.decode().isalpha()]
        self._learn_letters(self.plain, plain)
        self._learn_letters(self.tokenizer, letters)
        self._learn_each(list(set(other).difference(letters)))
        known.update((word, known[core] + known[tail]) for word, core, tail in ended)

    def _learn_letters(self, tokenizer: Tokenizer, words: list[bytes]) -> None:
        """Encode many words of letters as one text; each of them ends at an end-of-word token."""
        for i in range(0, len(words), WORDS_PER_TEXT):
            part = words[i:i + WORDS_PER_TEXT]
            ids = np.array(tokenizer.encode(b" ".join(part).decode(), add_special_tokens=False).ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                self.known.update((w, data[a:b]) for w, a, b in zip(part, [0, *ends], ends))
            else:
                self._learn_each(part)

    def _learn_each(self, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(words, encoded))


def encoder(path: str) -> WordEncoder:
    """The encoder for a file, loaded once per worker process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def chunked_texts(texts: Sequence[str | None], limit: int = 4 << 20) -> Iterator[slice]:
    """Consecutive slices of about ``limit`` characters, to bound what is encoded at once."""
    begin = held = 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= limit:
            yield slice(begin, i + 1)
            begin, held = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))
