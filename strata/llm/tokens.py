"""Token ids of whole texts, with a cache of words."""

from __future__ import annotations

import os
import re

# Words whose ids a task remembers; the cache is emptied when it is full.
CACHED_WORDS = 600_000

# A word that ends in a letter followed by ASCII punctuation, apostrophes
# excepted. The tokenizer always splits there.
_TAIL = re.compile(rb"(.*(?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf]))([!-&(-/:-@\[-`{-~]+)", re.S).fullmatch

# Lower-case letters of English and Western European languages: such a word is
# not changed by normalisation and not split.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\xa0-\xb6\xb8-\xbf])+").fullmatch

# The characters that byte-level vocabularies write for bytes: visible Latin-1
# characters stand for themselves, the others for those from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _SHOWN)}

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of a byte-level tokenizer that lower-cases its input, drops white
    space and keeps runs of letters together.

    No token of such a vocabulary reaches across white space, so a text's ids
    are those of its words in order, and a word that was met before needs no
    second encoding. Ids come as little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str) -> None:
        # One thread for each task; Spark runs the tasks side by side.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        merge, other = self.tokenizer.model.tokenize, []
        for word in words:
            if _PLAIN(word):  # goes straight to the merges, which is much faster
                ids = [t.id for t in merge(word.decode("latin-1").translate(_BYTE_CHARS))]
                self.known[word] = b"".join([i.to_bytes(4, "little") for i in ids])
            else:
                other.append(word)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        for word, encoding in zip(other, found, strict=True):
            self.known[word] = b"".join([i.to_bytes(4, "little") for i in encoding.ids])

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:  # may hold the name of a special token, which is matched as it stands
            words, tail = text.split(), None
        else:
            words, tail = text.lower().split(), _TAIL
        known = self.known
        new = {w for w in words if w not in known}
        if new:
            if len(known) + len(new) > CACHED_WORDS:
                known.clear()
                new = set(words)
            split = {w: m.groups() for w in new if (m := tail(w))} if tail else {}
            parts = (new - split.keys()) | {p for pair in split.values() for p in pair}
            self._learn([p for p in parts if p not in known])
            for word, (head, rest) in split.items():
                known[word] = known[head] + known[rest]
        return b"".join(map(known.__getitem__, words))


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
