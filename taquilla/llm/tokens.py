"""Token ids of many texts by one tokenizer file."""

from __future__ import annotations

import re
from functools import cached_property, lru_cache

import numpy as np
from tokenizers import Tokenizer, decoders

#: Memory for pieces, in bytes, after which a worker starts anew.
REMEMBERED_BYTES = 120_000_000
#: What a remembered piece takes besides its characters and ids.
PIECE_BYTES = 200
#: A word and the punctuation after it.
WORD = re.compile(r"(\s*[^\W\d_]+)([!-/:-@\[-`{-~]+)")
#: Words that a tokenizer which writes bytes as characters hands to its model whole.
LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
BEYOND_LATIN = re.compile(r"[^\x00-\xff]")
PIECE = re.compile(r"\s*\S+|\s+", re.ASCII)
#: White space that PIECE does not cut at. Texts that hold it are encoded whole.
OTHER_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
ID = np.dtype("<u4")

# Such tokenizers write visible Latin-1 characters as they are, and the other bytes in order as characters from 256 up.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
CHARACTER_OF = {b: b for b in _VISIBLE} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - _VISIBLE))}


class TextEncoder(dict):
    """Encodes texts as the tokenizer does, each word only once.

    Tokenizers that split at white space give a word the same ids wherever it
    stands. The encoder tries whether its tokenizer is one of them; if so, it
    cuts texts before white space and remembers each piece's ids, packed as
    little-endian unsigned 32-bit integers. Punctuation after a word is a piece of
    its own; white space and upper case count only if the tokenizer minds them.
    Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.held = 0
        parts = ("Ab", ",", " it's", " cd", ".", "\n  Ef", "  gh", "!?", " ij", "$", " kl", "*&'", " É", "-")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_piece = self._whole("".join(parts)) == b"".join(map(self._whole, parts)) and not any(WORD.fullmatch("a" + t) for t in special)
        ignores_space = not self._whole(" \n") and all(self._whole(x) == self._whole(x.strip()) for x in parts)
        self.find_pieces = (re.compile(r"\S+", re.ASCII) if ignores_space else PIECE).findall
        self.ignores_case = all(self._whole(x) == self._whole(x.lower()) for x in parts)
        self.model = self.tokenizer.model
        probes = ("cd", "été", "internationalisation") if ignores_space else ("Ab", " cd", " Été", " Internationalisation")
        self.knows_letters = all(self._letters(x) == self._whole(x) for x in probes)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID).tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of a word that needs no splitting or normalising, by the model alone."""
        written = word.encode().decode("latin-1").translate(CHARACTER_OF)
        return np.array([t.id for t in self.model.tokenize(written)], dtype=ID).tobytes()

    @cached_property
    def token_bytes(self) -> list[bytes] | None:
        """What each id stands for, if the tokenizer writes bytes as characters; else null."""
        if not isinstance(self.tokenizer.decoder, decoders.ByteLevel):
            return None
        byte_of = {chr(c): b for b, c in CHARACTER_OF.items()}
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return [bytes(map(byte_of.__getitem__, t)) if byte_of.keys() >= set(t) else t.encode() for t in tokens]

    def text(self, ids: list[int]) -> str:
        """The text that ids stand for, special tokens included."""
        if self.token_bytes is None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def __missing__(self, piece: str) -> bytes:
        if self.knows_letters and LETTERS.fullmatch(piece) and not (self.ignores_case and piece != piece.lower()):
            ids = self._letters(piece)
        elif parts := WORD.fullmatch(piece):
            ids = self[parts[1]] + self[parts[2]]
        else:
            ids = self._whole(piece)
        self.held += len(piece) + len(ids) + PIECE_BYTES
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self[piece] = ids
        return ids

    def packed(self, text: str | None) -> bytes:
        """The text's ids, packed; none for null."""
        if not text:
            return b""
        if not self.by_piece or OTHER_SPACE.search(text):
            return self._whole(text)
        if self.ignores_case and not BEYOND_LATIN.search(text):
            text = text.lower()
        return b"".join(map(self.__getitem__, self.find_pieces(text)))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder for a tokenizer file, kept for all tasks of a worker."""
    return TextEncoder(path)
