"""Token ids of whole texts, reusing the ids of word-sized pieces.

A tokenizer never joins characters across the boundary between a letter and a single space, nor across
that between a letter and the stop or comma after it, so a text's ids are those of its pieces one after
the other. Pieces repeat far more often than texts: the ids of those met lately are kept, and the tokenizer
itself only sees pieces that are new to a worker. Texts whose spaces touch other white space, or that hold
the name of a special token, are encoded as a whole.
"""

from __future__ import annotations

import functools
import gc
import os
import re
from array import array

from tokenizers import Tokenizer

# About 50 MB in each worker. Workers outlive their tasks, so all of an executor's workers come to hold as much.
KEPT_PIECES = 250_000
# Letters whose lower-case form is one letter: \u0130 becomes an i with a mark that belongs to what follows.
_LETTERS = "A-Za-zÀ-ÖØ-öø-\u012f\u0131-ɏ"
_PLAIN = re.compile(rf" ?[{_LETTERS}]+|[!-&(-/:-@\[-`{{-~]+|\n(?!\n)")
_STOP = re.compile(rf"[.,](?<=[{_LETTERS}][.,])(?=[\0 \n])")
_LINE_END = re.compile(r"\n(?<=[^\s\0]\n)(?=[^\s\0])")
# Elsewhere lower-casing and composing accents may depend on each other, or on the letters around.
_BEYOND_LATIN = re.compile("[\u0130\u0250-\U0010ffff]")


class PieceEncoder:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids with one tokenizer file.

    `spaces_matter`: the vocabulary has ids for a space with the word after it. The ids are those that the
    tokenizer gives without adding special tokens: a special token's name inside a text becomes its id.
    """

    def __init__(self, tokenizer_file: str, spaces_matter: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._spaces_matter = spaces_matter
        self._tokenize = self._tokenizer.model.tokenize
        cut = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {code: "".join(part for part, _ in cut(chr(code))) or " " for code in range(32, 0x250)}
        # Lower-casing first means fewer pieces, where the tokenizer would do the same.
        self._any_case = self._whole(["Ab Éß"]) == self._whole(["ab éß"])
        self._pieces: dict[str, bytes | None] = {}
        self._older: dict[str, bytes | None] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _uncut(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that the tokenizer would not cut before its model sees them, straight from that model."""
        text = "\0".join(pieces)
        spelled = (text.lower() if self._any_case else text).translate(self._spelling)
        return [array("I", [token.id for token in self._tokenize(piece)]).tobytes() for piece in spelled.split("\0")]

    def _split(self, text: str) -> list[str]:
        """Pieces of a text; each holds the space before it where spaces matter."""
        if self._any_case and not _BEYOND_LATIN.search(text):
            text = text.lower()
        if not self._spaces_matter:
            return _STOP.sub(r" \g<0>", text).replace("\n", " ").split(" ")
        if "\0" in text:
            return [""]  # encoded as a whole
        return _LINE_END.sub("\0\n\0", _STOP.sub("\0\\g<0>", text.replace(" ", "\0 "))).split("\0")

    def _learn(self, pieces: set[str]) -> None:
        """Ids of new pieces, put together from letters and punctuation where that is certain.

        A piece next to other white space has no ids of its own and gets None.
        """
        known, single, compound = self._pieces, ["\n"], []
        parts = {piece for piece in pieces if piece.lstrip(" ").isalpha() and (piece.isascii() or not _BEYOND_LATIN.search(piece))}
        for piece in pieces - parts:
            inner = piece.removeprefix(" ")
            if self._spaces_matter and piece != "\n" and inner != (inner.strip() or " "):
                known[piece] = None
                continue
            found = _PLAIN.findall(piece)
            if len(found) < 2 or len("".join(found)) != len(piece):
                single.append(piece)
            else:
                parts.update(found)
                compound.append((piece, found))
        parts.discard("\n")
        plain = list(parts - known.keys())
        if plain:
            known.update(zip(plain, self._uncut(plain), strict=True))
        known.update(zip(single, self._whole(single), strict=True))
        for piece, found in compound:
            known[piece] = b"".join([known[x] for x in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self._pieces) > KEPT_PIECES // 2:
            self._pieces, self._older = {}, self._pieces
        gc.disable()  # the many small objects below hold no cycles
        try:
            split = [*map(self._split, texts)]
            new = set().union(*split) - self._pieces.keys()
            again = new & self._older.keys()
            self._pieces.update((piece, self._older[piece]) for piece in again)
            if len(new) > len(again):
                self._learn(new - again)
            get, out = self._pieces.__getitem__, []
            for text, pieces in zip(texts, split, strict=True):
                ids = [*map(get, pieces)]
                whole = None in ids or any(name in text for name in self._special)
                out.append(self._whole([text])[0] if whole else b"".join(ids))
            return out
        finally:
            gc.enable()


@functools.cache
def piece_encoder(tokenizer_file: str, spaces_matter: bool) -> PieceEncoder:
    """One encoder for each worker process, so that later tasks find the pieces of earlier ones."""
    return PieceEncoder(tokenizer_file, spaces_matter)
