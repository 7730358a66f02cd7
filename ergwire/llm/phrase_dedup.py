"""Remove passages that an earlier document holds too.

A suffix tree of all texts would show every passage that two of them share as a
node at its depth, but it would not fit in one place. So the tree is built in
parts. Of all suffixes only those count that begin at an anchor, the few words
of a passage with the smallest hash: equal passages have equal anchors at the
same place, so every shared passage shows at one of them. These suffixes are
split by prefixes of variable length, the anchor alone where few suffixes begin
with it, and more words where many do. All suffixes with the same prefix, and the
words just before them, form a subtree, which one task builds by sorting. Its
deep nodes name the first document that holds each passage.

Most passages occur once and need no tree. Counting anchors leaves them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergwire.llm.exchange import consult, packed, small_batches, unpacked
from ergwire.llm.numbering import stored
from ergwire.llm.text_arrays import PrefixHash, TextSlice, flat_bytes, mix, words

#: Words of an anchor, at most half of a passage.
ANCHOR = 5
#: Prefixes are counted in this many classes for each length.
_CLASSES = 1 << 12
_CLASS_SHIFT = np.uint64(52)
#: A prefix class with a larger share of a group's fair size gets longer prefixes.
_LARGEST_SHARE = 0.25
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max


def _squeezed(*arrays: np.ndarray) -> bytes:
    body = packed(*arrays)
    return len(body).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(body, asbytes=True)


def _unsqueezed(body: bytes, *kinds: type) -> list[np.ndarray]:
    raw = pa.Codec("zstd").decompress(body[8:], int.from_bytes(body[:8], "little"), asbytes=True)
    return unpacked(raw, *kinds)


def _by_digit(values: np.ndarray) -> np.ndarray:
    """Bytes of unsigned 32-bit integers, the lowest of all first, which compress better so."""
    return np.ascontiguousarray(values.astype("<u4").reshape(-1, 1).view(np.uint8).T).reshape(-1)


def _from_digits(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(4, -1).T).view("<u4").reshape(-1)


def _saved(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _restored(body: np.ndarray) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(body)).read_all()


class Passages:
    """Words and passages of a column of texts. A passage is ``length`` consecutive words of one text."""

    def __init__(self, column: pa.Array, length: int):
        data, offsets = flat_bytes(column)
        self.part = TextSlice(0, data[offsets[0] : offsets[-1]], offsets - offsets[0])
        self.starts, self.ends, self.bounds = words(self.part)
        sizes = np.diff(self.bounds)
        count = np.maximum(sizes - length + 1, 0)
        #: First passage of each row, and the first word of each passage.
        self.rows = np.append(0, np.cumsum(count))
        self.first = np.arange(self.rows[-1]) + np.repeat(self.bounds[:-1] - self.rows[:-1], count)
        self.row = np.repeat(np.arange(len(count)), count)


def _word_hashes(passages: Passages) -> np.ndarray:
    return PrefixHash(passages.part.data).ranges(passages.starts, passages.ends)


def _anchors(word: np.ndarray, first: np.ndarray, length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor, ``size`` words long, of each passage that begins at the words ``first``."""
    if not len(first):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = np.zeros(len(word) - size + 1, np.uint64)
    for k in range(size):
        grams = grams * _STEP + word[k : k + len(grams)]
    grams = mix(grams + np.uint64(size))
    low = np.uint64((1 << len(grams).bit_length()) - 1)
    keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    least = keys[: len(word) - length + 1].copy()
    for k in range(1, length - size + 1):
        np.minimum(least, keys[k : k + len(least)], out=least)
    at = (least[first] & low).astype(np.int64)
    return grams[at], at


def _anchor_sizes(length: int) -> list[int]:
    """Words of an anchor and of the longer prefixes that take its place where it is frequent."""
    size = min(ANCHOR, -(-length // 2))
    return sorted({size, (size + length) // 2, length})


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Positions where a value of any column differs from the one before it."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.append(True, np.any([column[1:] != column[:-1] for column in columns], axis=0)))


def _bits_by_row(flags: np.ndarray, rows: np.ndarray) -> pa.Array:
    return pa.array([
        np.packbits(flags[a:b]).tobytes() if flags[a:b].any() else None
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)
    ], pa.binary())


def _flags(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    flags = np.zeros(rows[-1], bool)
    for row, bits in enumerate(column.to_pylist()):
        if bits:
            flags[rows[row] : rows[row + 1]] = np.unpackbits(
                np.frombuffer(bits, np.uint8), count=int(rows[row + 1] - rows[row])
            )
    return flags


def _ranges(parts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Part number, begin and end of each run of equal numbers in ascending order."""
    if len(parts):
        first = _run_starts(parts)
        yield from zip(parts[first].tolist(), first.tolist(), [*first[1:].tolist(), len(parts)], strict=True)


def _replies(answers: dict[int, bytes], sizes: np.ndarray) -> np.ndarray:
    """The bits of all answers in the order of their parts."""
    bits = [
        np.unpackbits(np.frombuffer(answers[part], np.uint8), count=size).astype(bool)
        for part, size in zip(sorted(answers), sizes.tolist(), strict=True)
    ]
    return np.concatenate([*bits, np.empty(0, bool)])


def _candidates(rows: DataFrame, length: int) -> DataFrame:
    """Add ``candidates``: a bit for each passage of the text, set if its anchor occurs more than once."""
    schema = rows.select("*").schema.add("candidates", "binary")

    def prepare(batch: pa.RecordBatch, bits: int) -> tuple[dict[int, bytes], bytes]:
        passages = Passages(batch.column("text"), length)
        names, at = _anchors(_word_hashes(passages), passages.first, length, _anchor_sizes(length)[0])
        first = _run_starts(at, passages.row)
        runs = np.diff(np.append(first, len(at)))
        known, place, times = np.unique(names[first] >> np.uint64(32 - bits), return_inverse=True, return_counts=True)
        questions = {
            part: _squeezed(_by_digit(np.diff(known[a:b].astype(np.uint32), prepend=np.uint32(0))))
            for part, a, b in _ranges((known >> np.uint64(32)).astype(np.int64))
        }
        sizes = np.array([b - a for _, a, b in _ranges((known >> np.uint64(32)).astype(np.int64))], np.int64)
        memory = _squeezed(runs.astype(np.uint16), _by_digit(place), times > 1, sizes)
        return questions, packed(np.frombuffer(memory, np.uint8), np.frombuffer(_saved(batch), np.uint8))

    def answer(questions: list[bytes]) -> list[bytes]:
        parts = [np.cumsum(_from_digits(_unsqueezed(body, np.uint8)[0]), dtype=np.uint32) for body in questions]
        _, place, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        again = (times > 1)[place]
        ends = np.cumsum([len(part) for part in parts]).tolist()
        return [np.packbits(again[end - len(part) : end]).tobytes() for end, part in zip(ends, parts, strict=True)]

    def finish(memory: bytes, answers: dict[int, bytes]) -> pa.Table:
        anchors, saved = unpacked(memory, np.uint8, np.uint8)
        runs, place, again, sizes = _unsqueezed(anchors.tobytes(), np.uint16, np.uint8, bool, np.int64)
        again = again | _replies(answers, sizes)
        batch = _restored(saved)
        passages = Passages(batch["text"].combine_chunks(), length)
        flags = np.repeat(again[_from_digits(place)], runs) if len(runs) else np.empty(0, bool)
        return batch.append_column("candidates", _bits_by_row(flags, passages.rows))

    return consult(rows, prepare, answer, finish, schema)


class _Prefixes:
    """Assigns passages to groups by the prefix of the suffix that begins at their anchor."""

    def __init__(self, length: int, crowded: np.ndarray | None = None, bits: int = 1):
        self.length, self.sizes = length, _anchor_sizes(length)
        #: For each prefix length, the classes that need a longer prefix.
        self.crowded, self.bits = crowded, bits

    def counts(self, word: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Number of passages in each class of prefixes, for each prefix length."""
        return np.stack([
            np.bincount((_anchors(word, first, self.length, size)[0] >> _CLASS_SHIFT).astype(np.int64), minlength=_CLASSES)
            for size in self.sizes
        ])

    def groups(self, word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group of each passage, the place of its prefix, and a hash of all of its words."""
        chosen, place = np.zeros(len(first), np.uint64), np.zeros(len(first), np.int64)
        open_ = np.ones(len(first), bool)
        for level, size in enumerate(self.sizes):
            names, at = _anchors(word, first, self.length, size)
            fits = open_ & ~self.crowded[level][(names >> _CLASS_SHIFT).astype(np.int64)] if size < self.length else open_
            chosen[fits], place[fits] = names[fits], at[fits]
            open_ = open_ & ~fits
        return (chosen >> np.uint64(64 - self.bits)).astype(np.int64), place, names


def _split_prefixes(rows: DataFrame, length: int, group_size: int) -> _Prefixes:
    """Choose prefixes so that groups have about ``group_size`` passages."""
    plain = _Prefixes(length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(plain.sizes), _CLASSES), np.int64)
        for batch in batches:
            passages = Passages(batch.column("text"), length)
            chosen = passages.first[_flags(batch.column("candidates"), passages.rows)]
            if len(chosen):
                total += plain.counts(_word_hashes(passages), chosen)
        level, which = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(level.astype(np.int32)), pa.array(which.astype(np.int32)), pa.array(total[level, which])],
            names=["level", "class", "n"],
        )

    counts = np.zeros((len(plain.sizes), _CLASSES), np.int64)
    # At most 4096 numbers for each prefix length, whatever the size of the table.
    found = rows.select("text", "candidates").where("candidates IS NOT NULL").mapInArrow(count, "level int, class int, n long")
    for row in found.groupBy("level", "class").agg(F.sum("n").alias("n")).collect():
        counts[row["level"], row["class"]] = row["n"]
    bits = max(1, int(-(-counts[0].sum() // group_size) - 1).bit_length())
    # In a large corpus every class holds many groups, so only one well above the others is crowded.
    limit = max(group_size * _LARGEST_SHARE, 4 * counts[0].sum() / _CLASSES)
    return _Prefixes(length, counts > limit, min(bits, 24))


def _spelled(passages: Passages, first: np.ndarray, length: int) -> tuple[np.ndarray, pa.Array]:
    """A code for each word of the passages that begin at the words ``first``, and the words themselves."""
    change = np.zeros(len(passages.starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + length, -1)
    used = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    sizes = passages.ends[used] - passages.starts[used]
    ends = np.cumsum(sizes)
    step = np.arange(int(ends[-1])) - np.repeat(ends - sizes, sizes)
    text = passages.part.data[np.repeat(passages.starts[used], sizes) + step]
    offsets = np.append(0, ends).astype(np.int64)
    spelled = pa.Array.from_buffers(pa.large_binary(), len(used), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    coded = spelled.dictionary_encode()
    codes = np.zeros(len(passages.starts), np.uint32)
    codes[used] = coded.indices.to_numpy()
    return codes, coded.dictionary


def _steps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _different(
    start: np.ndarray, sizes: np.ndarray, codes: np.ndarray, names: tuple[np.ndarray, np.ndarray], ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each stretch among the different ones, one place of each of these, and its smallest id.

    ``names`` are numbers that equal stretches share. The different ones are in their order.
    """
    order = np.lexsort((sizes, names[1], names[0]))
    line, width = start[order], sizes[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (names[0][order][1:] != names[0][order][:-1]) | (names[1][order][1:] != names[1][order][:-1]) | (width[1:] != width[:-1])
    # Equal numbers may be chance, so the words decide.
    again = np.flatnonzero(~fresh)
    step = _steps(width[again])
    wrong = codes[np.repeat(line[again], width[again]) + step] != codes[np.repeat(line[again - 1], width[again]) + step]
    fresh[np.repeat(again, width[again])[wrong]] = True
    lead = np.flatnonzero(fresh)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(fresh) - 1
    return which, order[lead], np.minimum.reduceat(ids[order], lead)


def _question(first: np.ndarray, sizes: np.ndarray, codes: np.ndarray, known: pa.Array, earliest: np.ndarray) -> bytes:
    """Stretches of text as word codes, the words they use, and the first document of each."""
    used, spelled = np.unique(codes[np.repeat(first, sizes) + _steps(sizes)], return_inverse=True)
    text, offsets = flat_bytes(known.take(pa.array(used)))
    return _squeezed(
        sizes.astype(np.uint16), _by_digit(spelled), earliest, _by_digit(np.diff(offsets)), text[offsets[0] : offsets[-1]]
    )


def earlier_elsewhere(suffixes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Whether each suffix, a row of word codes, also begins in a document with a smaller number.

    In the order of their words, suffixes that begin alike are neighbours. The
    runs that agree in all words are the deep nodes of the subtree.
    """
    wide = suffixes.astype(np.uint64)
    pairs = [wide[:, k] << np.uint64(32) | (wide[:, k + 1] if k + 1 < wide.shape[1] else 0) for k in range(0, wide.shape[1], 2)]
    order = np.lexsort(pairs[::-1])
    line = suffixes[order]
    node = np.flatnonzero(np.append(True, (line[1:] != line[:-1]).any(axis=1)))
    least = np.minimum.reduceat(documents[order], node)
    earlier = np.empty(len(order), bool)
    earlier[order] = np.repeat(least, np.diff(np.append(node, len(order)))) < documents[order]
    return earlier


def _answer(questions: list[bytes], length: int) -> list[bytes]:
    """Build the subtree of one group from the passages of its stretches of text."""
    suffixes, documents, counts, known = [], [], [], []
    for body in questions:
        sizes, spelled, earliest, widths, text = _unsqueezed(body, np.uint16, np.uint8, np.int64, np.uint8, np.uint8)
        sizes, offsets = sizes.astype(np.int64), np.append(0, np.cumsum(_from_digits(widths), dtype=np.int64))
        passages = sizes - length + 1
        first = np.repeat(np.cumsum(sizes) - sizes, passages) + _steps(passages)
        suffixes.append(_from_digits(spelled)[first[:, None] + np.arange(length)])
        documents.append(np.repeat(earliest, passages))
        counts.append(len(offsets) - 1)
        known.append(pa.Array.from_buffers(pa.large_binary(), counts[-1], [None, pa.py_buffer(offsets), pa.py_buffer(text)]))
    common = pa.concat_arrays(known).dictionary_encode().indices.to_numpy().astype(np.uint32)
    begin = np.cumsum(counts) - counts
    every = np.concatenate([common[at + part] for at, part in zip(begin.tolist(), suffixes, strict=True)])
    earlier = earlier_elsewhere(every, np.concatenate(documents))
    ends = np.cumsum([len(part) for part in documents]).tolist()
    return [np.packbits(earlier[end - len(part) : end]).tobytes() for end, part in zip(ends, documents, strict=True)]


def _without_passages(passages: Passages, gone: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Removed words of each row, and the other words joined by spaces, as bytes and offsets."""
    change = np.zeros(len(passages.starts) + 1, np.int64)
    np.add.at(change, passages.first[gone], 1)
    np.add.at(change, passages.first[gone] + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    row = np.searchsorted(passages.bounds, kept, side="right") - 1
    inner = kept[:-1][row[1:] == row[:-1]]
    data = np.append(passages.part.data, np.uint8(0x20))
    edge = np.zeros(len(data) + 1, np.int8)
    edge[passages.starts[kept]] += 1
    edge[passages.ends[kept]] -= 1
    wanted = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    # A word that is followed by another one of its text has a space after it.
    data[passages.ends[inner]], wanted[passages.ends[inner]] = 0x20, True
    offsets = np.append(0, np.cumsum(wanted))[passages.part.offsets]
    removed = np.diff(passages.bounds) - np.bincount(row, minlength=len(passages.part))
    return removed, data[wanted], offsets


def remove_repeated_passages(
    documents: DataFrame, length: int = 13, with_text: bool = True, group_size: int = 300_000
) -> DataFrame:
    """Cut passages of ``length`` words out of every text if a document with a smaller doc_id holds them too.

    So the first document keeps each passage. Words are separated by spaces
    and the control characters from tab to carriage return. Passages are judged
    on the texts as they came. Rows with the same doc_id leave each other's
    passages alone; a null doc_id counts as larger than all others.

    Other columns stay, and n_words, n_removed and kept_sha256 are added or
    replaced. The text is what is left, with one space between words, and a null
    text stays null; ``with_text=False`` leaves the column out. ``group_size`` is
    about how many passages are sorted together.
    """
    if length < 2:
        raise ValueError("a passage has at least two words")
    small_batches(documents.sparkSession)
    names = [name for name in documents.columns if name not in ("text", "n_words", "n_removed", "kept_sha256")]
    rows = documents.select(
        F.struct(*names).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), "text"
    )
    rows = stored(_candidates(rows, length), "passages")
    prefixes = _split_prefixes(rows, length, group_size)
    schema = rows.select("row", "text").schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string")):
        schema = schema.add(name, kind)

    def prepare(batch: pa.RecordBatch, bits: int) -> tuple[dict[int, bytes], bytes]:
        passages = Passages(batch.column("text"), length)
        chosen = np.flatnonzero(_flags(batch.column("candidates"), passages.rows))
        questions, asked = {}, []
        runs, which, later = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        if len(chosen):
            first, row = passages.first[chosen], passages.row[chosen]
            codes, known = _spelled(passages, first, length)
            group, place, names = prefixes.groups(_word_hashes(passages), first)
            # Consecutive passages with the same prefix travel as one stretch of text.
            begin = _run_starts(place, group, row, first - np.arange(len(first)))
            runs = np.diff(np.append(begin, len(first)))
            start, group, ids = first[begin], group[begin], batch.column("id").to_numpy()[row[begin]]
            which, lead, earliest = _different(
                start, runs + length - 1, codes, (group, names[begin] ^ mix(names[begin + runs - 1])), ids
            )
            later = ids > earliest[which]
            for part, a, b in _ranges(group[lead]):
                some = lead[a:b]
                questions[part] = _question(start[some], runs[some] + length - 1, codes, known, earliest[a:b])
                asked.append(int(runs[some].sum()))
        memory = _squeezed(runs.astype(np.uint16), _by_digit(which), later, np.array(asked, np.int64))
        return questions, packed(np.frombuffer(memory, np.uint8), np.frombuffer(_saved(batch), np.uint8))

    def finish(memory: bytes, answers: dict[int, bytes]) -> pa.Table:
        squeezed, saved = unpacked(memory, np.uint8, np.uint8)
        runs, which, later, asked = _unsqueezed(squeezed.tobytes(), np.uint16, np.uint8, bool, np.int64)
        runs, which = runs.astype(np.int64), _from_digits(which).astype(np.int64)
        batch = _restored(saved)
        texts = batch["text"].combine_chunks()
        passages = Passages(texts, length)
        gone = _flags(batch["candidates"], passages.rows)
        if len(runs):
            sizes = np.zeros(int(which.max()) + 1, np.int64)
            sizes[which] = runs
            reply = _replies(answers, asked)[np.repeat((np.cumsum(sizes) - sizes)[which], runs) + _steps(runs)]
            gone[gone] = np.repeat(later, runs) | reply
        removed, data, offsets = _without_passages(passages, gone, length)
        left = [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        kept = pa.array(left, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)).cast(pa.string())
        return pa.table(
            [batch["row"], kept if with_text else pa.nulls(len(left), pa.string()), pa.array(np.diff(passages.bounds)),
             pa.array(removed), pa.array([hashlib.sha256(text).hexdigest() for text in left])], names=schema.names,
        )

    done = consult(rows, prepare, lambda questions: _answer(questions, length), finish, schema)
    return done.select(
        *[F.col("row")[name].alias(name) for name in names], *(["text"] if with_text else []), "n_words", "n_removed",
        "kept_sha256",
    )
