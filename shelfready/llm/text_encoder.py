"""Encoding texts with a tokenizer of the ``tokenizers`` library, inside tasks."""

import re
import string
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from shelfready.llm.arrays import to_object_array
from shelfready.llm.pieces import PieceCache, to_token_id_array

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?([{_LETTERS}]+)")
# Made-up text with every kind of place at which texts are cut into pieces.
_PROBE_TEXT = f"It's  over, Zoë.\n\nA.B... 12 x,y (Élan)\tend; the {_LETTERS} {' '.join(_LETTERS)}. "


class TextEncoder:
    """Gives the ids that ``encode(text, add_special_tokens=False)`` of the tokenizer gives.

    A tokenizer that drops white space and parts punctuation from letters treats a word alike
    wherever it stands. If a trial shows that, each distinct word is encoded once, and a word of
    plain letters goes straight to the tokenizer's model. Any other tokenizer gets whole texts.
    """

    def __init__(self, path: str | Path):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._spelling = {ord(letter): self._pre_token(letter) for letter in _LETTERS}
        self._cache = PieceCache(self._encode_pieces)
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *(f"a {token} b" for token in added)])
        self.by_word = self._cache(probe).equals(self._encode_whole(probe))

    def __call__(self, texts: pa.StringArray) -> pa.ListArray:
        return self._cache(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        return to_token_id_array(
            [self._encode(text) for text in to_object_array(texts)]
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        spelling = self._spelling
        return to_token_id_array(
            [
                (
                    [token.id for token in tokenize(plain[1].translate(spelling))]
                    if (plain := _PLAIN_WORD.fullmatch(piece))
                    else self._encode(piece)
                )
                for piece in to_object_array(pieces)
            ]
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pre_token(self, text: str) -> str:
        """What the tokenizer's model gets to see of a text."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        if splitter is None:
            return text
        return "".join(part for part, _ in splitter.pre_tokenize_str(text))
