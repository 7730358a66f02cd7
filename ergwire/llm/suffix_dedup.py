"""Remove passages that occur more than once in a corpus.

A byte is removed if it lies in a string of ``length`` bytes that also starts
anywhere else in the corpus. To find such strings without sorting every suffix
in one place, each string of that length is represented by its anchor, the
short string inside it with the smallest hash. Equal strings have equal
anchors at the same place, so only texts around equal anchors can match.
Counting anchors leaves a small part of the corpus. Texts around the same anchor
are sorted by what follows it and by what precedes it, with the hash-compared
suffix sort, and two strings are equal if they agree on both sides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergwire.llm.exchange import consult, occurrences, packed, unpacked
from ergwire.llm.suffix_sort import SuffixSorter
from ergwire.llm.text_arrays import PrefixHash, TextSlice, mix, text_slices

#: Bytes of an anchor, at most a third of the length of the strings.
ANCHOR = 64
_NOTHING = 65_535


def _anchor_size(length: int) -> int:
    return max(1, min(ANCHOR, length // 3))


def anchors(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, PrefixHash]:
    """Anchors of a slice: hash, position, and the first and last string they stand for."""
    size, count = _anchor_size(length), len(part.data)
    width, hashes = length - size + 1, PrefixHash(part.data)
    none = np.empty(0, np.int64)
    if count < length:
        return np.empty(0, np.uint64), none, none, none, hashes
    places = np.arange(count - size + 1)
    grams = hashes.raw(places, places + size)
    low_bits = np.uint64((1 << max(24, count.bit_length())) - 1)
    keys = (grams & ~low_bits) | places.astype(np.uint64)
    whole = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    whole[: len(keys)] = keys
    blocks = whole.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    strings = count - length + 1
    least = np.minimum(behind[:strings], ahead[width - 1 : width - 1 + strings]) & low_bits
    change = np.zeros(count + 1, np.int32)
    long = np.flatnonzero(np.diff(part.offsets) >= length)
    np.add.at(change, part.offsets[long], 1)
    np.add.at(change, part.offsets[long + 1] - length + 1, -1)
    valid = np.cumsum(change[:strings]) > 0
    fresh = valid.copy()
    fresh[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
    first = np.flatnonzero(fresh)
    final = valid.copy()
    final[:-1] &= ~valid[1:] | fresh[1:]
    last = np.flatnonzero(final)
    at = least[first].astype(np.int64)
    return mix(grams[at]), at, first, last, hashes


def _repeated_anchors(documents: DataFrame, length: int) -> DataFrame:
    """_key and flags of texts with repeated anchors; one byte for each anchor, 1 if it is repeated."""

    def find(batch: pa.RecordBatch) -> list[np.ndarray]:
        found = []
        for part in text_slices(batch.column(1)):
            keys, at, *_ = anchors(part, length)
            bounds = np.searchsorted(at, part.offsets).tolist()
            found += [keys[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return found

    def mark(ids: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
        some = [k for k, one in enumerate(counts) if (one > 1).any()]
        flags = pa.array([(counts[k] > 1).tobytes() for k in some], pa.binary())
        return pa.table([pa.array(ids[some]), flags], names=["_key", "flags"])

    counts = occurrences(documents.select("_key", "text"), find, mark, "_key long, flags binary")
    return counts.dropDuplicates(["_key"])


def _equal_bytes(data: np.ndarray, one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether ``sizes`` bytes from ``one`` equal those from ``other``; no size is 0."""
    equal = np.empty(len(sizes), bool)
    rows = max(1, 2_000_000 // int(sizes.max(initial=1)))
    for at in range(0, len(sizes), rows):
        size = sizes[at : at + rows]
        begin = np.cumsum(size) - size
        step = np.arange(int(size.sum())) - np.repeat(begin, size)
        same = data[np.repeat(one[at : at + rows], size) + step] == data[np.repeat(other[at : at + rows], size) + step]
        equal[at : at + rows] = np.logical_and.reduceat(same, begin)
    return equal


def equal_contexts(
    names: np.ndarray, starts: np.ndarray, left: np.ndarray, sizes: np.ndarray, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of contexts with the same bytes: one member of each, the class of every context, and class sizes.

    Equal contexts have equal ``names``. Those with equal names are compared
    byte by byte, and contexts that only share a name get classes of their own.
    """
    members, place, rest = np.empty(0, np.int64), np.empty(len(names), np.int64), np.arange(len(names))
    while len(rest):
        _, first, which = np.unique(names[rest], return_index=True, return_inverse=True)
        model = rest[first][which]
        same = (sizes[rest] == sizes[model]) & (left[rest] == left[model])
        unsure = np.flatnonzero(same & (rest != model))
        mine, its = rest[unsure], model[unsure]
        same[unsure] = _equal_bytes(data, starts[mine], starts[its], sizes[mine])
        place[rest[same]] = len(members) + which[same]
        members, rest = np.append(members, rest[first]), rest[~same]
    return members, place, np.bincount(place, minlength=len(members))


def matching_ranges(
    anchor: np.ndarray, left: np.ndarray, sizes: np.ndarray, repeated: np.ndarray, data: np.ndarray, length: int
) -> np.ndarray:
    """First and last repeated string of each context, as starts from its beginning.

    A context is the text around an anchor: ``left`` bytes before the anchor
    and all strings that it stands for. ``repeated`` marks contexts that occur
    more than once as a whole. Rows without a repeated string hold 65535.
    """
    out = np.full((len(anchor), 2), _NOTHING, np.uint16)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    hashes = mix(PrefixHash(data).ranges(starts, ends) + left.astype(np.uint64)) ^ anchor
    chosen, which, times = equal_contexts(hashes, starts, left, sizes, data)
    again = np.zeros(len(chosen), bool)
    np.logical_or.at(again, which, repeated)
    again |= times > 1
    chosen = chosen[np.argsort(anchor[chosen], kind="stable")]
    again = again[which[chosen]]
    groups = np.unique(anchor[chosen], return_inverse=True)[1]
    shared = np.bincount(groups)[groups] > 1
    found = np.full((len(chosen), 2), _NOTHING, np.int64)
    some = chosen[shared]
    if len(some):
        found[shared] = _equal_strings(groups[shared], starts[some], left[some], ends[some], data, length)
    found[again, 0], found[again, 1] = 0, (sizes[chosen] - length)[again]
    place = np.empty(len(chosen), np.int64)
    place[which[chosen]] = np.arange(len(chosen))
    out[:] = found[place[which]]
    return out


def _equal_strings(
    groups: np.ndarray, starts: np.ndarray, left: np.ndarray, ends: np.ndarray, data: np.ndarray, length: int
) -> np.ndarray:
    """First and last string of each different context that another one of its group holds too."""
    number, at = len(groups), starts + left

    def agreement(text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sorter = SuffixSorter(text, begin, end)
        order = sorter.sort(groups)
        common = sorter.checked_common(order)
        common[np.append(True, groups[order][1:] != groups[order][:-1])] = -1
        return order, common

    after, common_after = agreement(data, at, ends)
    before, common_before = agreement(data[::-1], len(data) - at, len(data) - starts)
    found = np.full((number, 2), _NOTHING, np.int64)
    side, other = np.empty(number, np.int64), np.empty(number, np.int64)
    for back in range(int(left.max()), -1, -1):
        fits = np.flatnonzero((back <= left) & (length - back <= ends - at))
        if len(fits) < 2:
            continue
        # Contexts in the same class agree on the whole side of the string.
        side[after] = np.cumsum(common_after < length - back)
        other[before] = np.cumsum(common_before < back)
        both = side[fits] * (number + 1) + other[fits]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        equal = np.zeros(len(fits), bool)
        equal[order[1:][same]] = equal[order[:-1][same]] = True
        hit = fits[equal]
        place = left[hit] - back
        found[hit, 0] = np.minimum(found[hit, 0], place)
        found[hit, 1] = place
    return found


def _repeated_ranges(documents: DataFrame, length: int) -> DataFrame:
    """_key and ranges (pairs of 64-bit integers, from and to) of texts with repeated strings."""
    marked = _repeated_anchors(documents, length)
    columns = documents.columns

    def prepare(batch: pa.RecordBatch, bits: int) -> tuple[dict[int, bytes], bytes]:
        keys, flags = batch.column("_key").to_numpy().astype(np.int64), batch.column("flags").to_pylist()
        every = {name: [] for name in ("anchor", "left", "size", "again", "bytes", "place", "row", "start")}
        made = 0
        for part in text_slices(batch.column("text")):
            anchor, at, first, last, hashes = anchors(part, length)
            wanted = np.frombuffer(b"".join(flags[part.first : part.first + len(part)]), bool)
            anchor, at, first, last = anchor[wanted], at[wanted], first[wanted], last[wanted]
            names = mix(hashes.ranges(first, last + length) + (at - first).astype(np.uint64)) ^ anchor
            one, place, times = equal_contexts(names, first, at - first, last + length - first, part.data)
            sizes = (last + length - first)[one]
            step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            row = np.searchsorted(part.offsets, first, side="right") - 1
            for name, value in (
                ("anchor", anchor[one]), ("left", (at - first)[one]), ("size", sizes), ("again", times > 1),
                ("bytes", part.data[np.repeat(first[one], sizes) + step]), ("place", place + made),
                ("row", row + part.first), ("start", first - part.offsets[row]),
            ):
                every[name].append(value)
            made += len(one)
        got = {name: np.concatenate(values) for name, values in every.items()}
        order = np.argsort(got["anchor"], kind="stable")
        parts = (got["anchor"][order] >> np.uint64(64 - bits)).astype(np.int64)
        bounds = np.searchsorted(parts, np.arange((1 << bits) + 1))
        begin = np.cumsum(got["size"]) - got["size"]
        questions = {}
        for number in np.unique(parts).tolist():
            some = order[bounds[number] : bounds[number + 1]]
            text = b"".join([got["bytes"][begin[k] : begin[k] + got["size"][k]].tobytes() for k in some.tolist()])
            questions[number] = packed(
                got["anchor"][some], got["left"][some].astype(np.uint16), got["size"][some].astype(np.uint16),
                got["again"][some], np.frombuffer(text, np.uint8),
            )
        answered = np.empty(made, np.int64)
        answered[order] = np.arange(made)
        return questions, packed(keys, answered[got["place"]], got["row"], got["start"])

    def answer(questions: list[bytes]) -> list[bytes]:
        parts = [unpacked(body, np.uint64, np.uint16, np.uint16, bool, np.uint8) for body in questions]
        anchor, left, sizes, again, data = (np.concatenate([part[k] for part in parts]) for k in range(5))
        found = matching_ranges(anchor, left.astype(np.int64), sizes.astype(np.int64), again, data, length)
        ends = np.cumsum([len(part[0]) for part in parts])
        return [found[end - len(part[0]) : end].tobytes() for end, part in zip(ends, parts, strict=True)]

    def finish(memory: bytes, answers: dict[int, bytes]) -> pa.Table:
        keys, place, row, start = unpacked(memory, np.int64, np.int64, np.int64, np.int64)
        found = np.frombuffer(b"".join(answers[part] for part in sorted(answers)), np.uint16).reshape(-1, 2)[place]
        hit = found[:, 0] != _NOTHING
        row, found = row[hit], found[hit].astype(np.int64)
        ranges = np.stack([start[hit] + found[:, 0], start[hit] + found[:, 1] + length], axis=1)
        order = np.argsort(row, kind="stable")
        bounds = np.searchsorted(row[order], np.arange(len(keys) + 1))
        some = np.flatnonzero(np.diff(bounds))
        raw = [ranges[order[bounds[k] : bounds[k + 1]]].tobytes() for k in some.tolist()]
        return pa.table([pa.array(keys[some]), pa.array(raw, pa.binary())], names=["_key", "ranges"])

    around = documents.join(marked, "_key").select(*columns, "flags")
    return consult(around, prepare, answer, finish, "_key long, ranges binary").dropDuplicates(["_key"])


def _merged(ranges: bytes | None) -> np.ndarray:
    """Ranges as rows (from, to), joined where they overlap or touch."""
    rows = np.frombuffer(ranges or b"", np.int64).reshape(-1, 2)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    if not len(rows):
        return rows
    reach = np.maximum.accumulate(rows[:, 1])
    first = np.flatnonzero(np.append(True, rows[1:, 0] > reach[:-1]))
    return np.stack([rows[first, 0], reach[np.append(first[1:], len(rows)) - 1]], axis=1)


def remove_repeats(documents: DataFrame, length: int = 200, with_text: bool = True) -> DataFrame:
    """Cut every repeated string of ``length`` bytes (3 to 20,000) out of all texts.

    All copies go, the first one too. Adds n_bytes, n_removed, n_spans
    (removed runs) and kept_sha256 to the other columns. The text is what is
    left; where a cut splits a character, the rest of it goes too. With
    ``with_text=False`` the text column is left out. A null text counts as
    empty and stays null.
    """
    names = [name for name in documents.columns if name != "text"]
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("_key"), *names, "text")
    ranges = _repeated_ranges(keyed, length)
    joined = keyed.join(ranges, "_key", "left").select(*names, "text", "ranges")
    schema = documents.select(*names, *(["text"] if with_text else [])).schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    schema = schema.add("kept_sha256", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw_ranges = batch.column(len(names) + 1)
            texts, rows = [], []
            for part in text_slices(batch.column(len(names))):
                for row in range(len(part)):
                    text = part.text_bytes(row)
                    spans = _merged(raw_ranges[part.first + row].as_py())
                    edges = [0, *spans.reshape(-1).tolist(), len(text)]
                    kept = b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])
                    rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
                    if with_text:
                        null = not text and not batch.column(len(names))[part.first + row].is_valid
                        texts.append(None if null else kept.decode(errors="ignore"))
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(names)], *([pa.array(texts, pa.string())] if with_text else []), *columns],
                names=schema.names,
            )

    return joined.mapInArrow(cut, schema)
