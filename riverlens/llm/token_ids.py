"""Encode texts with a tokenizer file, word by word from a bounded cache.

The tokenizers this serves drop white space before they split a text, so a
text's ids are those of its white-space separated words, one after the other.
Words repeat far more often than texts do, which makes a lookup per word many
times faster than encoding each text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Words an encoder remembers before it starts over, about 200 bytes each: most words never come back, so more would not help.
CACHE_WORDS = 400_000
#: Words that are looked up together.
PART_WORDS = 200_000
STOPS = frozenset((b",", b"."))


def default_tokenizer() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces(ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """The bytes of consecutive runs of 32-bit ids, given where each run ends."""
    packed, ends = ids.tobytes(), (ends * 4).tolist()
    return map(lambda a, b: packed[a:b], [0, *ends], ends)


class WordEncoder:
    """Encodes whole texts to little-endian 32-bit ids, without special tokens.

    ``tokenizer`` is the content of a tokenizers JSON file that drops white
    space (word-end BPE). Ids equal those of encoding the whole text.
    """

    def __init__(self, tokenizer: str, cache_words: int = CACHE_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.cache_words = cache_words
        self.known: dict[bytes, bytes] = {}
        rules = json.loads(tokenizer)
        # Added tokens are found before letters are folded, so their spelling matters.
        self.added = [t["content"].lower().encode() for t in rules.get("added_tokens") or ()]
        self.folds_case = self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        suffix = rules["model"].get("end_of_word_suffix") or ""
        vocabulary = self.tokenizer.get_vocab()
        self.last_in_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last_in_word[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True

    def _plain_ids(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of words of ASCII letters, encoded as one text that is cut where a word ends."""
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.last_in_word[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the vocabulary does not mark word ends, so its texts cannot be encoded word by word")
        return pieces(ids, ends)

    def _other_ids(self, words: list[bytes]) -> Iterator[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return pieces(np.fromiter(chain.from_iterable(ids), "<u4"), np.cumsum([len(i) for i in ids], dtype=np.int64))

    def _learn(self, words: set[bytes]) -> None:
        """Add words to the cache. A comma or full stop after an ASCII letter is always a token of its own."""
        known = self.known
        ended = [w for w in words if w[-1:] in STOPS and w[-2:-1].isalpha()]
        new = words.difference(ended).union([w[:-1] for w in ended], STOPS).difference(known)
        plain = [w for w in new if w.isalpha()]
        other = list(new.difference(plain))
        known.update(zip(plain, self._plain_ids(plain)))
        known.update(zip(other, self._other_ids(other)))
        known.update([(w, known[w[:-1]] + known[w[-1:]]) for w in ended])

    def _words(self, text: str | None) -> list[bytes]:
        """The words of a text, ASCII letters in lower case where that cannot change its ids."""
        data = (text or "").encode("utf-8", "replace")
        if self.folds_case:
            lower = data.lower()
            if not any(token in lower for token in self.added):
                data = lower
        return data.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, four bytes each; none for a null text."""
        out: list[bytes] = []
        part: list[list[bytes]] = []
        size = 0
        for text in texts:
            part.append(self._words(text))
            size += len(part[-1])
            if size > PART_WORDS:
                out += self._encode(part)
                part, size = [], 0
        return out + self._encode(part)

    def _encode(self, part: list[list[bytes]]) -> list[bytes]:
        new = set().union(*part).difference(self.known)
        if new and len(self.known) + len(new) > self.cache_words:
            self.known = {}
            new = set().union(*part)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in part]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python process: tasks that follow each other share the words it knows."""
    return WordEncoder(tokenizer)
