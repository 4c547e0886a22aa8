"""Token ids of whole texts at the speed of a dictionary lookup.

Both supported vocabularies split a text into words before merging bytes, and no word
starts before a run of white space and ends after it. So a text's ids are the ids of
its pieces (white space plus the word after it) one after another. Each distinct piece
goes through the tokenizer once; the ids of all later ones come from a bounded cache.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import islice

import numpy as np

#: A run of plain white space and the characters up to the next such run.
PIECE = re.compile(r"[ \n\t]*[^ \n\t]+|[ \n\t]+\Z")
#: Where a text has none of these, each piece but the first begins with a single space or line break.
RUNS = ("  ", " \n", "\n ", "\n\n", "\t")
#: White space outside that class; a text with any of it is encoded in one call.
RARE_SPACE = re.compile(r"[^\S \n\t]")
RARE_ASCII_SPACE = "\r\x0b\x0c\x1c\x1d\x1e\x1f"
#: Letters whose lower case or composed form can depend on the tokenizer's own rules.
BEYOND_LATIN = re.compile("[^\x00-\xff]")
#: A longer piece is hardly met twice, so it is not worth keeping.
LONGEST_KEPT = 64


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids; strings of special tokens count as text."""

    def __init__(self, path: str, kept: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        #: White space and capitals change no id here, so a word has one cache entry wherever it stands.
        self.plain = len(self.tokenizer.encode("  A  ", add_special_tokens=False).ids) == 1
        #: Bytes of text that each id stands for. A vocabulary writes one character for each byte.
        vocabulary = self.tokenizer.get_vocab()
        self.size = np.zeros(max(vocabulary.values()) + 1, "int64")
        for token, i in vocabulary.items():
            self.size[i] = len(token.removesuffix("</w>") if self.plain else token)
        self.kept = kept
        self.cache: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        """The ids of ``text`` by one call of the tokenizer."""
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _pieces(self, text: str) -> list[str]:
        if self.plain:
            return text.lower().split()
        if text[0] in " \n" or any(map(text.__contains__, RUNS)):
            return PIECE.findall(text)
        # Splitting takes a fraction of the time. The mark is rare white space, which no text has that comes here.
        return text.replace(" ", "\x1f ").replace("\n", "\x1f\n").split("\x1f")

    def _learn(self, pieces: set[str]) -> None:
        """Add pieces to the cache. A comma or full stop behind a letter is a word of its own."""
        cache = self.cache
        ended = [p for p in pieces if p.endswith((".", ",")) and p[-2:-1].isalpha() and p[-2] < "ɐ"]
        wanted = pieces.difference(ended).union([p[:-1] for p in ended], [".", ","]).difference(cache)
        # A piece that begins or ends otherwise would run into its neighbours.
        apart = [] if self.plain else [x for x in wanted if not x.startswith((" ", "\n", "\t")) or x.endswith((" ", "\n", "\t"))]
        cache.update([(x, self.whole(x)) for x in apart])
        joined = list(wanted.difference(apart))
        if joined:
            # One call for all of them; the bytes behind each id tell where a piece ends.
            text = (" " if self.plain else "").join(joined)
            found = np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum(list(map(len, joined if text.isascii() else map(str.encode, joined))))
            ends = (4 * np.searchsorted(self.size[found].cumsum(), ends) + 4).tolist()
            raw = found.tobytes()
            cache.update(zip(joined, [raw[a:b] for a, b in zip([0, *ends], ends)]))
        cache.update([(p, cache[p[:-1]] + cache[p[-1]]) for p in ended])

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; a missing text has none."""
        if not text:
            return b""
        if text.isascii():
            special = any(map(text.__contains__, RARE_ASCII_SPACE))
        else:
            special = RARE_SPACE.search(text) or self.plain and BEYOND_LATIN.search(text)
        if special:
            return self.whole(text)
        pieces, cache = self._pieces(text), self.cache
        new = set(pieces).difference(cache)
        if new:
            self._learn(new)
        out = b"".join(map(cache.__getitem__, pieces))
        if len(cache) > self.kept:
            # Common words are met early, so the first ones stay.
            self.cache = cache = dict(islice(cache.items(), self.kept * 4 // 5))
        for p in [p for p in new if len(p) > LONGEST_KEPT]:
            cache.pop(p, None)
        return out


@functools.cache
def encoder(path: str) -> TextEncoder:
    """One encoder for each vocabulary file and Python worker."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
