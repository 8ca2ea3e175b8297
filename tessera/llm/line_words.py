"""Words of text lines as numbers, and lines compared by them, for whole Arrow batches at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# So much text is taken apart at once.
_TEXT_AT_ONCE = 4 << 20
# A key is a class of how common it is, and below it a hash; above both stands the line's place among so many.
_CLASS_BITS, _HASH_BITS, _LINE_BITS = 5, 45, 14
# Bits of a hash that choose its cell in the table of common words and pairs.
_CELL_BITS = 22
# Units that a sample has at least so often (as a power of two) are too common to lead to a line by themselves.
_COMMON_CLASS = 5
# Lines that share a key are first compared with one of them only if they are more, or have more near pairs for each line.
_SMALL_GROUP, _NEAR_PAIRS = 1_000, 16
# So many pairs of lines are compared at once.
_PAIRS_AT_ONCE = 1 << 21

# Lines of more words have counters as well, as their parities no longer tell them apart.
_LONG_LINE = 64
# Counts of 0 to 7 in four bits, of which each next count, and 0 after 7, changes one.
_COUNT_BITS = np.array([0, 1, 3, 7, 15, 14, 12, 8], np.uint8)
COUNTERS = [f"counts{k}" for k in range(8)]

_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# A line under one of its keys; ``low`` and ``high`` are its parities.
_KEYED = np.dtype([("key", "<i8"), ("line", "<i8"), ("size", "<i4"), ("low", "<i8"), ("high", "<i8")])
Batches = Iterator[pa.RecordBatch]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """A different, evenly spread number for each number."""
    found = (numbers ^ np.uint64(0x5851F42D4C957F2D)) * np.uint64(0x9E3779B97F4A7C15)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def allowed_edits(sizes: np.ndarray, similarity: float) -> np.ndarray:
    """The most edits between a line of so many words and one that is no longer."""
    return np.floor((1 - similarity) * sizes + 1e-9).astype(np.int64)


def _content(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each value starts and the last one ends."""
    _, at, data = column.buffers()
    ends = np.frombuffer(at, np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    return np.frombuffer(data or b"", np.uint8), ends[column.offset:column.offset + len(column) + 1].astype(np.int64)


def _words(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text that ends with a line break starts, and its hash."""
    edges = np.flatnonzero(np.diff((text == 32) | (text - np.uint8(9) < 5), prepend=True))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    found = _mixed(eight[starts] & _FIRST_BYTES[np.minimum(sizes, 8)]) + sizes.astype(np.uint64)
    longer, done = np.flatnonzero(sizes > 8), 8
    while len(longer):
        more = eight[starts[longer] + done] & _FIRST_BYTES[np.minimum(sizes[longer] - done, 8)]
        found[longer] = _mixed(found[longer] ^ more)
        done += 8
        longer = longer[sizes[longer] > done]
    return starts, _mixed(found)


def _letters(words: np.ndarray) -> np.ndarray:
    """One of 1,048,576 characters for each word, as the four bytes that it has in UTF-8."""
    point = (words >> np.uint64(44)).astype(np.uint32) + np.uint32(0x10000)
    low = lambda shift: (point >> np.uint32(shift) & np.uint32(63)) | np.uint32(0x80)
    return (point >> np.uint32(18) | np.uint32(0xF0)) | low(12) << np.uint32(8) | low(6) << np.uint32(16) | low(
        0) << np.uint32(24)


def _counters(words: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
    """How many words of each of 128 classes a long line has, modulo 8, as ``COUNTERS``; null for other lines.

    An edit changes two bits at most, as with the parities.
    """
    long = sizes > _LONG_LINE
    line = np.repeat(np.cumsum(long) - 1, np.where(long, sizes, 0))
    counts = np.bincount(line << 7 | (words[np.repeat(long, sizes)] & np.uint64(127)).astype(np.int64), minlength=long.sum() << 7)
    bits = _COUNT_BITS[counts & 7]
    found = np.zeros((len(sizes), len(COUNTERS)), np.int64)
    found[long] = (bits[::2] | bits[1::2] << np.uint8(4)).view(np.int64).reshape(-1, len(COUNTERS))
    return [pa.array(column, mask=~long) for column in found.T]


def read_lines(min_words: int) -> Callable[[Batches], Batches]:
    """From ``doc_key, doc_id, text`` to ``doc_key, doc_id, pos, line, size, low, high, letters`` and ``COUNTERS`` for each line with words.

    A text is binary and ends with a line break; words are parted by the white space of ASCII.
    ``line`` is a hash of the words and ``size`` their number.  ``low`` and ``high``
    have the bit of each of 128 classes of words of which the line has an odd
    number, so an edit changes two at most.  ``letters`` has a character for each word; lines of
    fewer than ``min_words`` have none.
    """
    def read(batches: Batches) -> Batches:
        for batch in batches:
            data, ends = _content(batch.column(2))
            cuts = np.flatnonzero(np.diff(ends[:-1] // _TEXT_AT_ONCE, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
                text = data[ends[a]:ends[b]]
                starts, words = _words(text)
                breaks = np.flatnonzero(text == 10)
                upto = np.searchsorted(starts, breaks)
                doc = np.searchsorted(ends[a + 1:b + 1] - ends[a], breaks, "right")
                pos = np.arange(len(breaks)) - np.searchsorted(doc, doc)
                sizes = np.diff(upto, prepend=0)
                some = np.flatnonzero(sizes)
                if not len(some):
                    continue
                begin, sizes = (upto - sizes)[some], sizes[some]
                place = (np.arange(len(words)) - np.repeat(begin, sizes)).astype(np.uint64)
                line = _mixed(np.add.reduceat(_mixed(words + place * np.uint64(0xA0761D6478BD642F)), begin))
                bit, upper = np.uint64(1) << (words & np.uint64(63)), words >> np.uint64(6) & np.uint64(1)
                low, high = (np.bitwise_xor.reduceat(bit * half, begin) for half in (np.uint64(1) - upper, upper))
                long = sizes >= min_words
                at = np.concatenate([[0], np.cumsum(np.where(long, sizes, 0) * 4)]).astype(np.int32)
                letters = pa.StringArray.from_buffers(len(some), pa.py_buffer(at), pa.py_buffer(
                    _letters(words[np.repeat(long, sizes)])))
                rows = pa.array(doc[some] + a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(pos[some].astype(np.int32)),
                     pa.array(line.view(np.int64)), pa.array(sizes.astype(np.int32)), pa.array(low.view(np.int64)),
                     pa.array(high.view(np.int64)), letters, *_counters(words, sizes)],
                    ["doc_key", "doc_id", "pos", "line", "size", "low", "high", "letters", *COUNTERS])
    return read


def _units(letters: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and the pairs of neighbouring words, of lines given by their letters, each with its line's place."""
    data, ends = _content(letters)
    words = data[ends[0]:ends[-1]].view(np.uint32).astype(np.uint64)
    line = np.repeat(np.arange(len(letters), dtype=np.uint64), np.diff(ends) // 4)
    together = np.flatnonzero(line[1:] == line[:-1])
    return (_mixed(words), line, _mixed(words[together] << np.uint64(32) | words[together + 1]), line[together])


def _parts(batches: Batches) -> Batches:
    for batch in batches:
        for at in range(0, batch.num_rows, 1 << _LINE_BITS):
            yield batch.slice(at, 1 << _LINE_BITS)


def unit_cells(batches: Batches) -> Batches:
    """The cell of each different word and pair of neighbouring words of each line (``letters``)."""
    for batch in _parts(batches):
        words, line, pairs, pair_line = _units(batch.column(0))
        for units, of in ((words, line), (pairs, pair_line)):
            found = np.unique(of << np.uint64(_CELL_BITS) | units >> np.uint64(64 - _CELL_BITS))
            yield pa.RecordBatch.from_arrays(
                [pa.array((found & np.uint64((1 << _CELL_BITS) - 1)).astype(np.int32))], ["cell"])


def _first(units: np.ndarray, line: np.ndarray, classes: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``most[line]`` different keys of each line, rare ones first, and their lines."""
    key_bits = np.uint64(_CLASS_BITS + _HASH_BITS)
    found = np.sort(line << key_bits | classes[units >> np.uint64(64 - _CELL_BITS)] << np.uint64(_HASH_BITS) |
                    units & np.uint64((1 << _HASH_BITS) - 1))
    found = found[np.concatenate([np.ones(min(len(found), 1), bool), found[1:] != found[:-1]])]
    line = (found >> key_bits).astype(np.int64)
    taken = np.arange(len(found)) - np.searchsorted(line, np.arange(len(most)))[line] < most[line]
    return found[taken] & ((np.uint64(1) << key_bits) - np.uint64(1)), line[taken]


def line_keys(similarity: float, cells: np.ndarray, counts: np.ndarray, share: int, shares: int,
              buckets: int) -> Callable[[Batches], Batches]:
    """From ``line, size, low, high, letters`` to the lines under their keys: any two of the similarity share one.

    An edit changes one word and at most two pairs of neighbouring words.  Put
    in one order for all lines, the first word that two lines share therefore
    comes after at most as many others as there are edits, and the first pair
    after twice as many (and one more, if the other line is longer and so may
    have one more edit).  Any order finds all; those come first that are rare
    in a sample (``counts`` of ``cells``), so that few unlike lines share a key.

    Pairs are rarer than words and are the keys.  Where common pairs would be
    among them, as in lines around the same passage, the line's first words
    take their place: they tell lines apart that share less than they must.
    Below a similarity of 0.75 short lines may share no pair, and all keys are words.

    Of all keys only one of ``shares`` equal shares is made.  It comes as blocks of
    lines (``lines``, binary), each for one of ``buckets`` of keys (``bucket``), as single rows would cost far more to shuffle.
    """
    def make(batches: Batches) -> Batches:
        classes = np.zeros(1 << _CELL_BITS, np.uint64)
        classes[cells] = np.minimum(np.log2(counts) + 1, (1 << _CLASS_BITS) - 1).astype(np.uint64)
        for batch in _parts(batches):
            words, word_line, pairs, pair_line = _units(batch.column(4))
            edits = allowed_edits(batch.column(1).to_numpy(), similarity)
            if similarity < 0.75:
                keys, line = _first(words, word_line, classes, edits + 1)
            else:
                keys, line = _first(pairs, pair_line, classes, 2 * edits + 2)
                common = keys >> np.uint64(_HASH_BITS) >= _COMMON_CLASS
                by_word = np.zeros(batch.num_rows, bool)
                by_word[line[common]] = True
                chosen = by_word[word_line.astype(np.int64)]
                more, more_line = _first(words[chosen], word_line[chosen], classes, edits + 1)
                keys, line = np.concatenate([keys[~common], more]), np.concatenate([line[~common], more_line])
            own = np.flatnonzero(keys % np.uint64(shares) == share)
            bucket = (keys[own] // np.uint64(shares) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, own = bucket[order], own[order]
            keyed = np.empty(len(own), _KEYED)
            keyed["key"] = keys[own]
            for name, column in zip(("line", "size", "low", "high"), batch.columns):
                keyed[name] = column.to_numpy()[line[own]]
            begin = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = np.append(begin, len(own)).astype(np.int32) * np.int32(_KEYED.itemsize)
            yield pa.RecordBatch.from_arrays([pa.array(bucket[begin]), pa.Array.from_buffers(
                pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(keyed)])], ["bucket", "lines"])
    return make


def _whole_groups(batches: Batches) -> Iterator[np.ndarray]:
    """The lines of each bucket in order of their keys, from blocks in order of ``bucket``."""
    held: list[np.ndarray] = []
    current = None
    for batch in batches:
        for bucket, block in zip(batch.column(0).to_pylist(), batch.column(1)):
            if held and bucket != current:
                found, held = np.concatenate(held), []
                yield found[np.argsort(found["key"])]
            current = bucket
            held.append(np.frombuffer(block.as_py(), _KEYED))
    if held:
        found = np.concatenate(held)
        yield found[np.argsort(found["key"])]


def _may_be_near(a, b, size: np.ndarray, bits: list[np.ndarray], allowed: np.ndarray) -> np.ndarray:
    """Whether lines ``a`` and ``b`` can be within the allowed edits, by their number of words and their parities or counts.

    An edit that changes two bits leaves the number of words as it is; one that changes that number changes one bit.
    """
    most, more = np.maximum(allowed[a], allowed[b]), np.abs(size[a] - size[b])
    changed = sum(np.bitwise_count((part[a] ^ part[b]).view(np.uint64)).astype(np.int16) for part in bits)
    return (changed + more <= 2 * most) & (more <= most)


def _pair_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Different pairs of line hashes as ``src, dst``."""
    pairs = np.stack([a, b], axis=1)[a != b]
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    pairs = pairs[np.concatenate([np.ones(min(len(pairs), 1), bool), (pairs[1:] != pairs[:-1]).any(axis=1)])]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])


def first_pairs(similarity: float) -> Callable[[Batches], Batches]:
    """From the blocks of ``line_keys``, in order of ``bucket``, to the pairs ``src, dst`` of lines of a key that may be near.

    Where a key has many lines, or many near ones, only pairs with its first line are made.  Its lines follow
    as rows with ``key, size, low, high``, to be compared with each other when those near the first are known.
    """
    def compare(batches: Batches) -> Batches:
        for lines in _whole_groups(batches):
            key, line, size, *parity = (np.ascontiguousarray(lines[name]) for name in _KEYED.names)
            of_line = size, parity, allowed_edits(size, similarity)
            begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            number = np.diff(begin, append=len(key))
            group = np.repeat(np.arange(len(begin)), number)
            large, found = number > _SMALL_GROUP, np.zeros(len(begin), np.int64)
            a, b = [], []
            at, apart = np.flatnonzero(~large[group]), 1
            while len(at):
                at = at[at + apart < len(key)]
                at = at[(key[at] == key[at + apart]) & ~large[group[at]]]
                near = at[_may_be_near(at, at + apart, *of_line)]
                a.append(near)
                b.append(near + apart)
                np.add.at(found, group[near], 1)
                large |= found > _NEAR_PAIRS * number
                apart += 1
            a, b = np.concatenate([*a, begin[:0]]), np.concatenate([*b, begin[:0]])
            small, rows = ~large[group[a]], np.flatnonzero(large[group])
            first = begin[group[rows]]
            near = _may_be_near(rows, first, *of_line)
            a, b = line[a[small]], line[b[small]]
            # The line that many are compared with comes first, so that work dealt out by the second is even.
            pairs = _pair_rows(np.concatenate([np.minimum(a, b), line[first[near]]]),
                               np.concatenate([np.maximum(a, b), line[rows[near]]]))
            names, n = ["src", "dst", "key", "size", "low", "high"], pairs.num_rows
            yield pa.RecordBatch.from_arrays([*pairs.columns, pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()),
                                              pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(line[rows]), pa.nulls(len(rows), pa.int64()), pa.array(key[rows]), pa.array(size[rows]),
                 *[pa.array(half[rows]) for half in parity]], names)
    return compare


def _whole_keys(batches: Batches) -> Iterator[list[np.ndarray]]:
    """The columns of all rows of each key, from rows in order of ``key``."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        cuts = np.flatnonzero(np.diff(columns[0], prepend=held[-1][0][-1] if held else columns[0][:1]))
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start in cuts and held:
                yield [np.concatenate(parts) for parts in zip(*held)]
                held = []
            if end > start:
                held.append([column[start:end] for column in columns])
    if held:
        yield [np.concatenate(parts) for parts in zip(*held)]


def pairs_between_parts(similarity: float) -> Callable[[Batches], Batches]:
    """From ``key, line, size, low, high, part`` and ``COUNTERS``, in order of ``key``, to all pairs of a key's lines in different parts that may be near."""
    def compare(batches: Batches) -> Batches:
        for _, line, size, low, high, part, *counts in _whole_keys(batch for batch in batches if batch.num_rows):
            names, part, number = np.unique(part, return_inverse=True, return_counts=True)
            if len(names) == 1:
                continue
            # The largest part comes last: its lines need no comparison with each other.
            order = np.lexsort((part, number[part]))
            line, size, low, high, part, *counts = (column[order] for column in (line, size, low, high, part, *counts))
            allowed = allowed_edits(size, similarity)
            others, step = int(np.flatnonzero(part != part[-1])[-1]) + 1, max(1, _PAIRS_AT_ONCE // len(line))
            for at in range(0, others, step):
                a, b = np.arange(at, min(at + step, others))[:, None], np.arange(at, len(line))[None, :]
                i, j = np.nonzero(_may_be_near(a, b, size, [low, high], allowed) & (part[a] != part[b]) & (a < b))
                i, j = i + at, j + at
                counted = np.minimum(size[i], size[j]) > _LONG_LINE
                near = ~counted
                near[counted] = _may_be_near(i[counted], j[counted], size, counts, allowed)
                if near.any():
                    a, b = line[i[near]], line[j[near]]
                    yield _pair_rows(np.minimum(a, b), np.maximum(a, b))
    return compare
