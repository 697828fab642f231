"""Token ids of whole texts by a byte-level tokenizer, looked up by word.

Such a tokenizer first splits a text into words and then joins bytes within each. So a word has the
same ids wherever it stands, and a corpus has far fewer different words than words.
"""

from __future__ import annotations

import os
import re
from array import array

_LETTERS, _DIGITS, _BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
#: How byte-level tokenizers split Latin-1 text: contractions, letters, digits, other signs, white space.
_WORDS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_BLANKS}{_LETTERS}{_DIGITS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+"
)
_MOST_WORDS = 500_000


def load_tokenizer(path: str, plain_specials: bool = False):
    """A byte-level tokenizer from its JSON file. With ``plain_specials``, special strings in a text are ordinary text.

    Tokenizers that change a text or split it in another way raise ValueError: lookups by word and
    cuts between words are proven for this kind only.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks fill the cores already
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    split = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(split, pre_tokenizers.ByteLevel) or split.add_prefix_space or not split.use_regex:
        raise ValueError(f"not a plain byte-level tokenizer: {path}")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


class ByteEncoder:
    """Ids of texts as unsigned 32-bit numbers. Texts beyond Latin-1 are encoded as they are; a full table is emptied."""

    def __init__(self, path: str, plain_specials: bool = False):
        self.tokenizer = load_tokenizer(path, plain_specials)
        self.specials = [] if plain_specials else special_strings(self.tokenizer)
        self.table: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids."""
        split = [_WORDS.findall(t) if _is_latin(t) and not any(s in t for s in self.specials) else None for t in texts]
        words = set().union(*(s for s in split if s is not None))
        if len(self.table) + len(words) > _MOST_WORDS:
            self.table.clear()
        new = [w for w in words if w not in self.table]
        for at in range(0, len(new), 10_000):
            self.table.update(zip(new[at : at + 10_000], self._plain(new[at : at + 10_000])))
        others = iter(self._plain([t for t, s in zip(texts, split) if s is None]))
        return [next(others) if s is None else b"".join(map(self.table.__getitem__, s)) for s in split]


def special_strings(tokenizer) -> list[str]:
    """The strings that a tokenizer takes for tokens of their own."""
    return [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True
