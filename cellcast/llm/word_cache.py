"""Token ids of whole texts from the ids of their space-separated pieces.

Byte-pair encoders split a text into words before they merge, and never join a non-space with
the space after it. A text cut before single spaces thus has the ids of its pieces, in order, and
each distinct piece needs encoding only once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space that isn't followed by a word: such runs of white space stay whole.
RUN = r" ([\s\x0b\x1c-\x1f\x{85}\pZ]|$)"
BEFORE_WORD = re.compile(r" (?=\S)")
#: A word of one control character, which encoders keep apart from the words around it.
MARK = " \x01"
TOGETHER = 200  # pieces in one text
SPACE = "\u0120"  # as byte-level vocabularies write it


class PieceCache:
    """Little-endian 32-bit ids by piece; the less used half goes when ``limit`` characters are kept."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 6_000_000):
        self.encode, self.limit, self.size = encode, limit, 0
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        missing = pieces.difference(self.new)
        if self.size > self.limit:
            self.old, self.new, self.size, missing = self.new, {}, 0, pieces
        known = {piece: self.old[piece] for piece in missing if piece in self.old}
        unseen = [piece for piece in missing if piece not in known]
        known.update(zip(unseen, self.encode([" " + piece for piece in unseen])))
        self.new.update(known)
        self.size += sum(map(len, known))

    def ids(self, texts: pa.Array | list[str | None]) -> list[bytes]:
        """The ids of each whole text; null counts as empty."""
        column = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        if pc.any(pc.match_substring_regex(column, RUN)).as_py():
            cut = pa.array(map(BEFORE_WORD.split, column.to_pylist()), pa.list_(pa.string()))
        else:
            cut = pc.split_pattern(column, " ")
        # Only the first piece has no space before it.
        words, first = cut.flatten(), cut.offsets.to_numpy()
        first = first - first[:1]
        later = np.ones(len(words), bool)
        later[first[:-1]] = False
        heads = self.encode(words.take(pa.array(first[:-1])).to_pylist())
        coded = words.filter(pa.array(later)).dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(pieces))
        found = pa.array(map(self.new.__getitem__, pieces), pa.large_binary(), size=len(pieces)).take(coded.indices)
        data = found.buffers()[2].to_pybytes() if len(found) else b""
        ends = np.frombuffer(found.buffers()[1], np.int64)[first - np.arange(len(first))].tolist() if len(found) else [0] * len(first)
        return [head + data[a:b] for head, a, b in zip(heads, ends, ends[1:])]


@lru_cache(1)
def library_cache(tokenizer_file: str) -> PieceCache:
    """A worker's cache over a tokenizers file, kept from task to task; special tokens' text is ordinary text."""
    import os
    from array import array

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    vocabulary = tokenizer.get_vocab()
    starts_word, ends_word = np.zeros((2, max(vocabulary.values()) + 1), bool)
    starts_word[[number for token, number in vocabulary.items() if token.startswith(SPACE)]] = True
    ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
    spaced = not ends_word.any()

    def singly(pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def together(pieces: list[str], marked: bool) -> list[bytes]:
        """Ids of pieces that each begin with a space and a word, from a single text; ``marked``: with ``MARK`` after each."""
        text = MARK.join([*pieces, ""]) if marked else "".join(pieces)
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        if marked:
            ends = np.flatnonzero(ids == mark[-1]) + 1
        elif spaced:
            ends = np.append(np.flatnonzero(starts_word[ids])[1:], len(ids))
        else:
            ends = np.flatnonzero(ends_word[ids]) + 1
        # No piece is without an end, so as many ends as pieces are one for each.
        if len(ends) != len(pieces):
            return singly(pieces) if marked else together(pieces, True)
        data, ends, gap = ids.tobytes(), (4 * ends).tolist(), 4 * len(mark) * marked
        return [data[a : b - gap] for a, b in zip([0, *ends], ends)]

    def encode(pieces: list[str]) -> list[bytes]:
        """Ids of each piece; many are encoded as one text, which takes about half the time."""
        if not all(piece[:1] == " " and piece[1:2].strip() for piece in pieces):
            return singly(pieces)
        plain = [spaced or piece[1:].isalpha() for piece in pieces]
        found: list[bytes] = [b""] * len(pieces)
        for marked in (False, True):
            chosen = [k for k, own in enumerate(plain) if own != marked]
            for at in range(0, len(chosen), TOGETHER):
                some = chosen[at : at + TOGETHER]
                for k, ids in zip(some, together([pieces[k] for k in some], marked)):
                    found[k] = ids
        return found

    return PieceCache(encode)
