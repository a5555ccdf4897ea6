"""Fast encoding of many texts with a byte-level BPE vocabulary.

Such a tokenizer never merges across the borders between words, so a text is cut at borders that are
certain, every distinct piece is encoded once by the tokenizers library (a plain word straight by the
library's merges), and the ids are put together with NumPy. The ids are those of encoding each text as a whole. Tokens added to the vocabulary, such as
``<|endoftext|>``, have their own ids wherever a text holds them, and divide it as the library does.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa

from rankframe.llm.arrays import byte_set, text_bytes

#: Pieces that each Python worker remembers of late; as many from before stay until these are full.
REMEMBERED_PIECES = 200_000
#: Text that one call of ``encode`` should hold at most, for speed and memory.
ENCODE_BYTES = 4 << 20

_SPACE = byte_set((0x09, 0x0D), (0x20, 0x20))
#: First bytes of the characters beyond ASCII that may be white space.
_WIDE_SPACE = byte_set((0xC2, 0xC2), (0xE1, 0xE3))
_ALNUM = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
_MARK = byte_set((0x21, 0x7E)) & ~_ALNUM
_MARK[0x27] = False  # an apostrophe may start a contraction
#: A word of Latin, Greek or Cyrillic letters, which the tokenizer never divides before its merges.
_WORD = re.compile(rb" ?(?:[A-Za-z]|[\xc3-\xd4][\x80-\xbf])+")


def _border_tables() -> tuple[np.ndarray, np.ndarray]:
    """For two neighbouring bytes: is there a border before the first; is there one between them?"""
    before, between = np.zeros((2, 256, 256), bool)
    before[[0x20, 0x0A]] = ~(_SPACE | _WIDE_SPACE)
    between[np.ix_(_ALNUM, _MARK)] = between[np.ix_(_MARK, _ALNUM)] = True
    return before.ravel(), between.ravel()


_BEFORE, _BETWEEN = _border_tables()


class Encoder:
    """Encodes Arrow text columns with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        added = parts.get("added_tokens") or []
        self._added_texts = {x["content"].encode() for x in added}
        longest_first = sorted(self._added_texts, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        splitter = parts["pre_tokenizer"] or {}
        self._in_pieces = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                           and not splitter.get("add_prefix_space") and not parts["normalizer"]
                           and not any(x["lstrip"] or x["rstrip"] or x["single_word"] for x in added)
                           and len({x["normalized"] for x in added}) < 2)
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        #: Bytes of an id: two where the vocabulary allows it.
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._newline = self._ids_of([b"\n"])[0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and for each text the position of its first id, with the total at the end."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self._in_pieces:
            cut = np.zeros(len(data) + 1, bool)
            pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
            cut[:-2] = _BEFORE[pairs]
            cut[1:-1] |= _BETWEEN[pairs]
            cut[offsets[1:] - 1] = False  # what follows there is the next text
            added = [x.span() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())
                     for x in self._added.finditer(data, a, b)]
            for start, end in added:  # an added token ends what stands before it, as the end of a text does
                cut[max(start - 1, 0):end] = False
            for span in added:
                cut[list(span)] = True
            cut[offsets] = True
            borders = np.flatnonzero(cut)
        else:
            borders = np.unique(offsets)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        known = self._ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self.id_type.itemsize
        numbers = coded.indices.to_numpy()
        starts, lengths = (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]
        before = np.zeros(len(numbers) + 1, np.int64)
        np.cumsum(lengths, out=before[1:])
        ids = np.frombuffer(b"".join(known), self.id_type)
        ids = ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], lengths)]
        return ids.astype(np.uint32), before[np.searchsorted(borders, offsets)]

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, from memory where it has been seen lately."""
        found = list(map(self._recent.get, pieces))
        missing = [i for i, x in enumerate(found) if x is None]
        others = []
        for i in missing:
            piece = pieces[i]
            ids = self._older.get(piece) or self._word_ids(piece)
            if ids is None:
                others.append(i)
            else:
                found[i] = ids
        texts = [pieces[i].decode(errors="replace") for i in others]
        for i, x in zip(others, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[i] = np.array(x.ids, self.id_type).tobytes()
        if len(self._recent) > REMEMBERED_PIECES:
            self._older, self._recent = self._recent, {}
        self._recent.update((pieces[i], found[i]) for i in missing)
        return found

    def _word_ids(self, piece: bytes) -> bytes | None:
        """The ids of a single word, straight from the merges; none where the piece is anything else."""
        word = piece[1:] if piece[0] == 0x0A else piece
        if not self._in_pieces or piece in self._added_texts:
            return None
        if not (word[word[:1] == b" ":].isalpha() or _WORD.fullmatch(word) and word.decode().strip(" ").isalpha()):
            return None
        letters = word.decode("latin-1").translate(self._letters)
        ids = array(self.id_type.char, [x.id for x in self._model.tokenize(letters)]).tobytes()
        return ids if word is piece else self._newline + ids


def _byte_letters() -> dict[int, int]:
    """The character by which a byte-level vocabulary writes each byte: visible ones stand for themselves."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [x for x in range(256) if x not in visible]
    return {x: x for x in visible} | {x: 256 + i for i, x in enumerate(hidden)}


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; kept, as Python workers serve many tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
