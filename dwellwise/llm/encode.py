"""Token ids of whole texts through the ``tokenizers`` library, each distinct piece encoded once.

A vocabulary's pre-tokeniser never joins characters across certain blanks, so a text may be cut
there and the ids of its pieces put on end. Words repeat a lot; encoding distinct pieces only is
several times faster than encoding the texts and gives the same ids.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Cuts on both sides of a single line break, and before a single blank: that blank goes with its word.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)")
#: With none of these, blanks and line breaks stand alone, and plain splitting cuts at the same places.
_UNEVEN = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
#: A word of Latin-1 letters, perhaps with marks behind it: two pre-tokens in every vocabulary here.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(rf"( ?[{_LETTERS}]+)([.,;:!?]*)")


class PieceEncoder:
    """Encodes texts with the vocabulary file at ``path``.

    ``drops_space``: the vocabulary ignores white space, so pieces are plain words. Otherwise
    pieces begin with the blank before them. Known pieces are kept in two generations of
    ``generation`` entries at most, which bounds the memory and keeps frequent pieces.
    """

    def __init__(self, path: str, drops_space: bool, generation: int = 400_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model  # each access makes a new one
        self.drops_space, self.generation = drops_space, generation
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = " " + "".join(chr(c) for c in range(0x41, 0x100) if re.match(f"[{_LETTERS}]", chr(c)))
        self.spelled = {ord(c): level.pre_tokenize_str(c.lower() if drops_space else c)[0][0] for c in letters}
        self.known: dict = {}
        self.older: dict = {}
        self.marks: dict = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def pieces(self, text: str) -> list:
        if self.drops_space:
            return text.encode().split()
        if any(c in text for c in _UNEVEN):
            return _CUT.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def learn(self, piece: str | bytes) -> bytes:
        """Ids of a piece not among the known: plain words go straight to the vocabulary's merges, the rest the whole way."""
        if (ids := self.older.get(piece)) is None:
            text = piece.decode() if self.drops_space else piece
            if m := _WORD.fullmatch(text):
                word, mark = m.groups()
                bare = word.encode() if self.drops_space else word
                if (ids := self.known.get(bare)) is None:
                    ids = self.known[bare] = array(self.dtype.char, [t.id for t in self.model.tokenize(word.translate(self.spelled))]).tobytes()
                if mark:
                    if mark not in self.marks:
                        self.marks[mark] = self.ids(mark)
                    ids += self.marks[mark]
            else:
                ids = self.ids(text)
        self.known[piece] = ids
        return ids

    def encode(self, texts: list[str | None], end: int) -> list[bytes]:
        """Ids of each text and then ``end``, as little-endian integers of ``dtype``; null counts as empty."""
        if len(self.known) > self.generation:
            self.known, self.older = {}, self.known
        last, out = np.array([end], self.dtype).tobytes(), []
        for text in texts:
            pieces = self.pieces(text or "")
            ids = list(map(self.known.get, pieces))
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                ids[at] = self.learn(pieces[at])
            ids.append(last)
            out.append(b"".join(ids))
        return out


@lru_cache(maxsize=1)
def piece_encoder(path: str, drops_space: bool) -> PieceEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return PieceEncoder(path, drops_space)
