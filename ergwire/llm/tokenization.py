"""Fast exact encoding of whole texts with a tokenizer file.

A byte-pair tokenizer first cuts a text into small units and then encodes
each unit by itself. Most units of a corpus repeat, so :class:`Encoder` cuts
texts at places where the tokenizer always starts a new unit, encodes every
distinct piece once with the ``tokenizers`` library and reuses the ids. The
result equals encoding the whole text at once. Pieces are looked up by a
64-bit hash of their bytes. For tokenizer files whose cutting rules are not
known here, whole texts are encoded directly.

Strings that look like special tokens are ordinary text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ergwire.llm.text_arrays import PrefixHash, TextSlice, kept_for_stage, text_slices

#: One Python worker remembers the ids of at most this many distinct pieces.
MEMORY = 1_500_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_ONE_WORD = re.compile(rf" ?[{_LETTERS}]+")
_NO_IDS = np.empty(0, dtype=np.uint32)


def default_file(name: str) -> str:
    """A tokenizer file in the folder that the TOKENIZER_DIR variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _keeps_space(description: dict) -> bool | None:
    """Whether a known kind of tokenizer keeps white space; None for unknown kinds."""
    cutter = description.get("pre_tokenizer") or {}
    normalizer = description.get("normalizer")
    if (description.get("model") or {}).get("type") != "BPE":
        return None
    if cutter.get("type") == "ByteLevel" and cutter.get("use_regex") and not normalizer:
        return None if cutter.get("add_prefix_space") else True
    steps = cutter.get("pretokenizers") or []
    kinds = {step.get("type") for step in (normalizer or {}).get("normalizers", [])}
    if (
        [step.get("type") for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["behavior"] == "Removed"
        and steps[0]["invert"]
        and r"[^\s\p{L}\p{N}]+" in steps[0]["pattern"].get("Regex", "")
        and r"[\p{L}]+" in steps[0]["pattern"].get("Regex", "")
        and not steps[1].get("use_regex")
        and kinds == {"NFC", "Replace", "Lowercase"}
    ):
        return False
    return None


def _shifted(flags: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(flags)
    out[by:] = flags[: len(flags) - by]
    return out


def _pieces(part: TextSlice, keeps_space: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each piece of a slice.

    Cuts stand before a space or line break that follows a visible character,
    between a letter and a full stop or comma, and between a single line
    break and a visible character. Where white space is dropped, spaces and
    line breaks lie outside the pieces.
    """
    data = part.data
    blank = (data == 0x20) | (data == 0x0A)
    accented = _shifted(data == 0xC3, 1) & (data != 0x97) & (data != 0xB7)
    letter = (((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)) | accented
    visible = ((data > 0x20) & (data < 0x7F)) | accented
    first = np.zeros(len(data) + 1, dtype=bool)
    first[part.offsets] = True
    first = first[:-1]
    cut = first | (((data == 0x2E) | (data == 0x2C)) & _shifted(letter, 1))
    if not keeps_space:
        cut = (cut | _shifted(blank, 1)) & ~blank
        last = np.ones(len(data), dtype=bool)
        last[:-1] = cut[1:] | blank[1:] | first[1:]
        return np.flatnonzero(cut), np.flatnonzero(last & ~blank) + 1
    cut |= blank & _shifted(visible, 1)
    single_break = (data == 0x0A) & _shifted(visible, 1) & ~first
    cut |= (visible | (data == 0xC3)) & _shifted(single_break, 1)
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))


class Encoder:
    """Encodes texts to ids, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        self._keeps_space = _keeps_space(description)
        # A piece that is one word needs no cutting rules, only the merges.
        description |= {
            "normalizer": None,
            "added_tokens": [],
            "pre_tokenizer": {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False,
            },
        }
        known_kind = self._keeps_space is not None
        self._merger = Tokenizer.from_str(json.dumps(description)) if known_kind else None
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, dtype=np.uint64)
        self._starts = np.empty(0, dtype=np.int32)
        self._counts = np.empty(0, dtype=np.int32)
        self._pool = _NO_IDS

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and merge them into the sorted table."""
        simple = [_ONE_WORD.fullmatch(piece) is not None for piece in pieces]
        words = [piece if self._keeps_space else piece.lower() for piece, one in zip(pieces, simple, strict=True) if one]
        others = [piece for piece, one in zip(pieces, simple, strict=True) if not one]
        fast = iter(self._merger.encode_batch_fast(words, add_special_tokens=False))
        slow = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        ids = [next(fast if one else slow).ids for one in simple]
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter((i for one in ids for i in one), dtype=np.uint32, count=int(counts.sum()))
        starts = len(self._pool) + np.cumsum(counts) - counts
        self._pool = np.concatenate([self._pool, flat])
        keys = np.concatenate([self._keys, keys])
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._starts = np.concatenate([self._starts, starts.astype(np.int32)])[order]
        self._counts = np.concatenate([self._counts, counts.astype(np.int32)])[order]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        at[at == len(self._keys)] = 0
        return at

    def encode_slice(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the offset of each text's ids."""
        if not len(part.data):
            return _NO_IDS, np.zeros(len(part.offsets), dtype=np.int64)
        if self._keeps_space is None:
            texts = [part.text_bytes(row).decode() for row in range(len(part))]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            each = [np.array(one.ids, dtype=np.uint32) for one in found]
            return np.concatenate(each), np.cumsum([0, *map(len, each)])
        starts, ends = _pieces(part, self._keeps_space)
        hashes = PrefixHash(part.data).ranges(starts, ends)
        keys, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) > MEMORY:
            self._forget()
        new = np.ones(len(keys), dtype=bool)
        if len(self._keys):
            new = self._keys[self._find(keys)] != keys
        if new.any():
            raw = part.data.tobytes()
            chosen = where[new]
            spans = zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)
            self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
        at = self._find(keys)[which] if len(keys) else np.empty(0, dtype=np.int64)
        counts = self._counts[at].astype(np.int64)
        ends_of_ids = np.cumsum(counts)
        total = int(ends_of_ids[-1]) if len(ends_of_ids) else 0
        shift = np.repeat(self._starts[at] - (ends_of_ids - counts), counts)
        ids = self._pool[np.arange(total) + shift]
        before = np.concatenate([[0], ends_of_ids])
        return ids, before[np.searchsorted(starts, part.offsets)]

    def ids(self, text: str | None) -> np.ndarray:
        """All ids of one text; none for a null."""
        return next(self.encode_column(pa.array([text], pa.string())))[1]

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """The row number and the ids of each text of a column, in order."""
        for part in text_slices(column):
            ids, offsets = self.encode_slice(part)
            for row in range(len(part)):
                yield part.first + row, ids[offsets[row] : offsets[row + 1]]


def encoder(path: str) -> Encoder:
    """The encoder of one file, kept by the Python worker until it works for another stage."""
    return kept_for_stage(path, Encoder)
