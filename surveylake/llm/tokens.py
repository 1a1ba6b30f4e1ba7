"""Token ids of whole texts, with a cache of the words seen so far."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

#: Words and stems a worker remembers. Frequent ones come early, so they stay.
MAX_WORDS, MAX_STEMS = 600_000, 400_000
#: Longer words are never remembered.
MAX_WORD_CHARS = 40
#: Separators on which a tokenizer's white space and Python's differ.
_UNSURE = "\x1c\x1d\x1e\x1f"
#: Letters below are precomposed and have one lower case in every Unicode version, but for one that becomes two.
_LATIN_END, _TWO = "\u0250", "\u0130"


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters across white space.

    A text's ids are then the ids of its words one after another, so each
    distinct word is encoded once. Plain words are looked up again without
    case and end punctuation.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # Stems are lower-case letters already: they go to the merges as they are.
        self._merges = Tokenizer.from_file(path)
        self._merges.normalizer = normalizers.Sequence([])
        self._merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._words: dict[str, bytes] = {}
        self._stems: dict[str, bytes] = {}

    @staticmethod
    def _encoded(tokenizer, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are not remembered."""
        stems, others = [], []
        for w in words:
            stem = w.rstrip(".,")
            if stem.isalpha() and (stem.isascii() or (max(stem) < _LATIN_END and _TWO not in stem)):
                stems.append((w, stem.lower(), w[len(stem) :]))
            else:
                others.append(w)
        found = dict(zip(others, self._encoded(self._tokenizer, others), strict=True))
        known = self._stems
        missing = list({s for _, s, _ in stems if s not in known})
        new = dict(zip(missing, self._encoded(self._merges, missing), strict=True))
        ends = {end for _, _, end in stems if end}
        end_ids = dict(zip(ends, self._encoded(self._tokenizer, list(ends)), strict=True))
        for w, stem, end in stems:
            ids = known[stem] if stem in known else new[stem]
            found[w] = ids + end_ids[end] if end else ids
        if len(known) < MAX_STEMS:
            known.update((s, x) for s, x in new.items() if len(s) <= MAX_WORD_CHARS)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        split = [t.split() if not any(c in t for c in _UNSURE) else None for t in texts]
        known = self._words
        new = self._look_up(set().union(*filter(None, split)).difference(known))
        known.update(new)
        out = [
            b"".join(map(known.__getitem__, words)) if words is not None else self._encoded(self._tokenizer, [text])[0]
            for text, words in zip(texts, split, strict=True)
        ]
        for w in new:
            if len(w) > MAX_WORD_CHARS:
                del known[w]
        # The words that came last go first.
        while len(known) > MAX_WORDS:
            known.popitem()
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for a file; it stays for later tasks."""
    # One thread per task: Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)
