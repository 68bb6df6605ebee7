"""Token ids of whole texts, with each distinct word encoded once per process.

Byte-pair tokenizers split text into words before they merge, and no word
crosses the start of a run of white space or the end of a run of letters. So a
text's ids are those of its words in a row, and a word's ids can be remembered.
A word here keeps the white space before it, which byte-level tokenizers encode
too.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse
from struct import pack

# A word of Latin letters before a full stop or comma, or all up to white space.
# U+001C to U+001F count as white space in Python, but not in the tokenizers.
WORD = re.compile(
    r"[^\S\x1c-\x1f]*+(?:[A-Za-zÀ-ÖØ-öø-ɏ]++(?=[.,])|[\S\x1c-\x1f]++)|[^\S\x1c-\x1f]++")
MOST_WORDS = 800_000
GROUP_CHARS = 100_000  # words of one group stay in the processor's cache while they are looked up


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts into little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _group(self, texts: list[str]) -> list[bytes]:
        words = [WORD.findall(t) for t in texts]
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(words))))
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = pack(f"<{len(encoded)}I", *encoded.ids)
        ids = [b"".join(map(self.known.__getitem__, w)) for w in words]
        if len(self.known) > MOST_WORDS:  # the words met first are the frequent ones
            for word in new:
                del self.known[word]
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, NULL as empty. Texts are taken in groups of bounded length."""
        group: list[str] = []
        chars = 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                yield from self._group(group)
                group, chars = [], 0
        yield from self._group(group)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; its words stay known from task to task."""
    return WordEncoder(path)
