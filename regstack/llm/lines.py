"""Repeated lines across documents, found even where they differ by a few characters.

Each different line gets a MinHash signature over its character shingles.
Lines that agree on a whole band of the signature, and on most of the rest, are
compared exactly. The links form components over the corpus, and one line of
each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.llm import compare, graph, words
from regstack.llm.columns import unused
from regstack.llm.storage import stored
from regstack.operators.groups import with_smallest

#: Shorter lines, such as headings and closing words, repeat in honest text and always stay.
LEAST_CHARACTERS = 40
#: One changed character in the middle breaks SHINGLE_CHARACTERS shingles on each side. With these
#: two values even the shortest lines stay similar then, and lines from 67 characters on when a word of five changes.
SHINGLE_CHARACTERS = 5
SIMILARITY = 0.75
#: At SIMILARITY, lines agree on one band at least with a probability of 0.997.
BANDS, ROWS = 22, 5
#: Bytes of a band key that tell it from others of its task. Lines of different keys that agree in them hardly ever agree in more.
KEY_BYTES = 4
#: Bits that travel with each band key, one of a minimum each, and how many of them must agree before lines sharing the
#: key are looked at further. At SIMILARITY, fewer do with a probability below one in ten thousand.
MARK_BITS, MARK_AGREES = 64, 45
#: Groups of up to so many lines are cut into like ones many groups at a time.
SMALL_GROUP = 32
#: Bits that stand for a line's shingles while unlike lines are told apart.
BITMAP_BITS = 1024
#: Bytes of lines compared in one block.
BLOCK_BYTES = 400_000
#: Text that a task has in memory at once. Signatures take more room than other operators' arrays.
PART_BYTES = 1 << 20
#: Bytes of text, or shingles, that are worked on at once, so that arrays stay in the processor's cache.
SLICE = 1 << 17
#: Text whose band keys are looked through in one task.
TASK_BYTES = 8 << 20
#: Lines that agree on a band and are compared with one other in one task.
CHUNK = 4_096
#: What a place of a signature holds until a shingle is thrown into it.
EMPTY = np.iinfo(np.uint32).max
#: Places of a signature that may be filled from others. Few enough that bands stay nearly independent.
MOST_EMPTY = BANDS * ROWS // 8
#: In each column, all places of a signature in an order of its own.
DONORS = np.argsort(words.mix(np.arange(1, (BANDS * ROWS) ** 2 + 1, dtype=np.uint64)).reshape(BANDS * ROWS, -1), axis=0)


def long_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, A-Z as a-z, then each long line's text, start and end."""
    data, offsets = words.text_bytes(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    starts, ends = np.sort(np.append(offsets[:-1], newlines + 1)), np.sort(np.append(newlines, offsets[1:]))
    long = ends - starts >= LEAST_CHARACTERS
    starts, ends = starts[long], ends[long]
    inside = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that begin no character
    long = ends - starts - np.searchsorted(inside, ends) + np.searchsorted(inside, starts) >= LEAST_CHARACTERS
    starts, ends = starts[long], ends[long]
    return words.lower(data), np.searchsorted(offsets, starts, "right") - 1, starts, ends


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each line, as two columns. Lines are equal if both are."""
    view = memoryview(np.ascontiguousarray(data))
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    made = b"".join([blake2b(view[a:b], digest_size=16).digest() for a, b in spans])
    return np.frombuffer(made, np.int64).reshape(-1, 2)


def _slices(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of each run of equal numbers."""
    begins = np.flatnonzero(np.diff(numbers, prepend=-1)).tolist()
    return list(zip(begins, [*begins[1:], len(numbers)], strict=True)) if begins else []


def shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raw hashes of every SHINGLE_CHARACTERS characters of each line, and the line each belongs to.

    Lines must ascend and be at least that long.
    """
    made, of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for begin, end in _slices(starts // SLICE):
        low, high = starts[begin], ends[end - 1]
        later, hashes = words.hash_windows(data[low:high], SHINGLE_CHARACTERS)
        first, last = (places - low - np.searchsorted(later, places - low) for places in (starts[begin:end], ends[begin:end]))
        last = last - SHINGLE_CHARACTERS + 1
        of.append(np.repeat(np.arange(begin, end, dtype=np.int32), last - first))
        inside = np.zeros(len(hashes) + 1, np.int8)
        inside[first] += 1
        inside[last] -= 1
        made.append(hashes[np.cumsum(inside[:-1], dtype=np.int8).view(bool)])
    return np.concatenate(made), np.concatenate(of)


def signatures(hashes: np.ndarray, line: np.ndarray, n: int) -> np.ndarray:
    """BANDS * ROWS minima for each of n lines, by fast similarity sketching. `line` must ascend.

    Every round throws each shingle into one place of the signature, and lines
    with more than MOST_EMPTY empty places go on to the next round. Later
    throws never replace the minima of earlier ones, so long lines need one
    round. The last rounds throw everything into one place each and leave none
    empty. Places that are still empty then take the minimum of another one.
    """
    size = BANDS * ROWS
    made = np.full((n, size), EMPTY, np.uint32)
    going, counts = np.arange(n), np.bincount(line, minlength=n)
    for turn in range(2 * size):
        ends, more = np.cumsum(counts), np.zeros(len(going), bool)
        for begin, end in _slices((ends - counts) // SLICE):
            new = _thrown(hashes[ends[begin] - counts[begin] : ends[end - 1]], counts[begin:end], turn)
            own = made[going[begin:end]]
            made[going[begin:end]] = own = np.where(own == EMPTY, new, own)
            more[begin:end] = (own == EMPTY).sum(axis=1) > MOST_EMPTY
        if not more.any():
            break
        hashes = hashes[np.repeat(more, counts)]
        going, counts = going[more], counts[more]
    return _filled(made)


def _thrown(hashes: np.ndarray, counts: np.ndarray, turn: int) -> np.ndarray:
    """The minima of one round for a few lines, with `counts` shingles each."""
    size, half = BANDS * ROWS, np.uint64(32)
    # The raw hashes need their high bits spread over the low ones and back; two products do for minima.
    thrown = hashes * np.uint64((2 * turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    thrown ^= thrown >> half
    thrown *= np.uint64(0x94D049BB133111EB)
    value = thrown.astype(np.uint32)
    new = np.full(len(counts) * size, EMPTY, np.uint32)
    place = np.repeat(np.arange(0, len(new), size), counts)
    if turn < size:
        thrown >>= half
        thrown *= np.uint64(size)
        thrown >>= half
        place += thrown.view(np.int64)
    else:
        place += turn - size
    np.minimum.at(new, place, value)
    return new.reshape(-1, size)


def _filled(made: np.ndarray) -> np.ndarray:
    """The signatures with each empty place filled from the first other one, in an order of its own, that is not empty.

    Lines agree there as often as anywhere else.
    """
    line, place = np.nonzero(made == EMPTY)
    filled = made.copy()
    for others in DONORS:
        if not len(line):
            break
        value = made[line, others[place]]
        filled[line, place] = value
        line, place = line[value == EMPTY], place[value == EMPTY]
    return filled


def band_keys(made: np.ndarray) -> np.ndarray:
    """One key for each band of each signature. Only those of the first band are odd."""
    bands = made.reshape(len(made), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    keys &= ~np.uint64(1)
    keys[:, 0] |= np.uint64(1)
    return keys


def marks(made: np.ndarray) -> np.ndarray:
    """One bit of each of the first MARK_BITS minima of every signature, as bytes."""
    return np.packbits((made[:, :MARK_BITS] & 1).astype(bool), axis=1)


def like_parts(marks: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each member of the groups, the first of its group that it is connected with through agreeing marks."""
    heads = np.arange(len(marks))
    most = MARK_BITS - MARK_AGREES
    for size in np.unique(sizes[sizes <= SMALL_GROUP]).tolist():
        places = begins[sizes == size][:, None] + np.arange(size)
        own = marks[places]
        like = np.bitwise_count(own[:, :, None] ^ own[:, None, :]) <= most
        head = np.broadcast_to(np.arange(size), places.shape)
        while True:
            smallest = np.where(like, head[:, None, :], size).min(axis=2)
            if (smallest == head).all():
                break
            head = smallest
        heads[places] = places[:, :1] + head
    for begin, size in zip(begins[sizes > SMALL_GROUP].tolist(), sizes[sizes > SMALL_GROUP].tolist(), strict=True):
        left = np.arange(begin, begin + size)
        while len(left):
            head, waiting, left = left[0], [left[0]], left[1:]
            while waiting and len(left):
                like = np.bitwise_count(marks[left] ^ marks[waiting.pop()]) <= most
                heads[left[like]] = head
                waiting += left[like].tolist()
                left = left[~like]
    return heads


def line_places(documents: DataFrame, wanted: DataFrame, repeated: DataFrame) -> DataFrame:
    """The places of listed lines: doc_id and mark of the document, place (the first byte there), and the digest as line and check.

    Lines that `wanted` lists have their text as content at one place or more. Those that only `repeated`
    lists have places alone. A few lines of neither list are among the rows.
    """
    with_text, listed = compare.bitmap(wanted, "line"), compare.bitmap(wanted.union(repeated), "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.in_parts(batches, size=PART_BYTES):
            data, owner, starts, ends = long_lines(batch["text"])
            made = digests(data, starts, ends)
            found = compare.in_bitmap(listed, made[:, 0])
            made, owner, starts, ends = made[found], owner[found], starts[found], ends[found]
            place = starts - words.text_bytes(batch["text"])[1][owner]
            content = np.full(len(starts), None)
            _, own = np.unique(made[:, 0], return_index=True)
            for i in own[compare.in_bitmap(with_text, made[own, 0])].tolist():
                content[i] = data[starts[i] : ends[i]].tobytes()
            of = pa.array(owner)
            columns = [batch["doc_id"].take(of), batch["mark"].take(of), *map(pa.array, (place, made[:, 0], made[:, 1]))]
            columns.append(pa.array(content, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "place", "line", "check", "content"])

    schema = "doc_id bigint, mark bigint, place bigint, line bigint, check bigint, content binary"
    return documents.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(run, schema)


def shared_bands(documents: DataFrame) -> DataFrame:
    """Lines that agree on a band with different ones, next to the smallest of these.

    Columns: group, first, line, chunk (CHUNK lines of the group at most) and
    more (whether the group has further lines). Most lines with a band in
    common have little else, and their number grows with the square of the
    corpus. So some bits of the signature travel with each key, and a key's
    lines are cut at once into groups that these bits connect. Keys travel
    packed, many in a row, which takes half the space of a row for each. A
    group is named by its lines, so it comes once, however many bands they share.

    A line that stands at several places has a row with itself as `first`.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = size // TASK_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.in_parts(batches, size=PART_BYTES):
            data, _, starts, ends = long_lines(batch["text"])
            lines, own, times = np.unique(digests(data, starts, ends)[:, 0], return_index=True, return_counts=True)
            order = np.argsort(own)
            lines, own, times = lines[order], own[order], times[order]
            made = signatures(*shingles(data, starts[own], ends[own]), len(own))
            keys = band_keys(made).ravel()
            task = ((keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).view(np.int64)
            # The first key of a line that repeats here goes out twice, as if from two places far apart.
            order = np.append(np.arange(len(keys)), np.flatnonzero(times > 1) * BANDS)
            order = order[np.argsort(task[order], kind="stable")]
            used, begins = np.unique(task[order], return_index=True)
            begins = np.append(begins, len(order))
            # The first bytes of a key say which task it goes to, and the last ones tell it from others there.
            short = np.ascontiguousarray(keys[order].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
            packed = [
                pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer((begins * width).astype(np.int32)), pa.py_buffer(values)])
                for width, values in (
                    (KEY_BYTES, short), (8, lines[order // BANDS]), (MARK_BITS // 8, marks(made)[order // BANDS])
                )
            ]
            yield pa.RecordBatch.from_arrays([pa.array(used), *packed], ["task", "keys", "lines", "marks"])

    def widened(column: pa.ChunkedArray, width: int) -> np.ndarray:
        short = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)
        wide = np.zeros((len(short), 8), np.uint8)
        wide[:, :width] = short
        return wide.view(np.uint64).ravel()

    def find(table: pa.Table) -> pa.Table:
        keys, like = widened(table["keys"], KEY_BYTES), widened(table["marks"], MARK_BITS // 8)
        lines = np.frombuffer(b"".join(table["lines"].to_pylist()), np.int64)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((lines[order], keys[order]))]
        keys, lines, like = keys[order], lines[order], like[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1]))[: len(keys)]
        repeated = lines[~new & (keys & np.uint64(1) == 1)]
        repeated = repeated[np.append(True, repeated[1:] != repeated[:-1])[: len(repeated)]]
        keys, lines, like = keys[new], lines[new], like[new]
        _, begins, sizes = np.unique(keys, return_index=True, return_counts=True)
        heads = like_parts(like, begins, sizes)
        order = np.argsort(heads, kind="stable")
        heads, lines = heads[order], lines[order]
        _, begins, sizes = np.unique(heads, return_index=True, return_counts=True)
        place = np.arange(len(heads)) - np.repeat(begins, sizes)
        group = np.repeat(np.add.reduceat(words.mix(lines.view(np.uint64)), begins), sizes)
        columns = [group.view(np.int64), np.repeat(lines[begins], sizes), lines, place // CHUNK, np.repeat(sizes > 2, sizes)]
        alone = np.zeros(len(repeated), np.int64)
        columns = zip(columns, (alone, repeated, repeated, alone, alone > 0), strict=True)
        return pa.table([pa.array(np.append(c[place > 0], more)) for c, more in columns], ["group", "first", "line", "chunk", "more"])

    dealt = documents.select("text").mapInArrow(deal, "task bigint, keys binary, lines binary, marks binary")
    found = dealt.groupBy("task").applyInArrow(find, "group bigint, first bigint, line bigint, chunk bigint, more boolean")
    return found.distinct()


class Shingles:
    """The shingles of many lines, with a bitmap of each line's shingles that tells most unlike lines apart."""

    def __init__(self, texts: pa.Array):
        data, offsets = words.text_bytes(texts.cast(pa.string()))
        self.hashes, self.line = shingles(data, offsets[:-1], offsets[1:])
        self.sizes = np.bincount(self.line, minlength=len(texts))
        self.ends = np.cumsum(self.sizes)
        bits = np.zeros(len(texts) * BITMAP_BITS, bool)
        place = self.hashes * np.uint64(0xD6E8FEB86659FD93)  # its first bits depend on all of the hash
        place >>= np.uint64(64 - BITMAP_BITS.bit_length() + 1)
        bits[self.line * np.int64(BITMAP_BITS) + place.view(np.int64)] = True
        self.bits = np.packbits(bits.reshape(-1, BITMAP_BITS), axis=1).view(np.uint64)

    def __getitem__(self, part: slice) -> Shingles:
        """Some of the lines. They share the hashes of all."""
        made = copy(self)
        made.sizes, made.ends, made.bits = self.sizes[part], self.ends[part], self.bits[part]
        return made

    def set_of(self, i: int) -> np.ndarray:
        """The different shingles of a line, sorted."""
        return words.distinct(self.hashes[self.ends[i] - self.sizes[i] : self.ends[i]])

    def similar(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether the two lines of each pair are similar enough. Not for a slice of the lines."""
        linked, n = may_be_similar(self.bits[one], self.bits[other], self.sizes[one] + self.sizes[other]), len(self.sizes)
        one, other = one[linked], other[linked]
        needed = np.zeros(n, bool)
        needed[one] = needed[other] = True
        needed = np.repeat(needed, self.sizes)
        # All sets in a row, sorted, with the line's number ahead of each hash.
        bits = np.uint64(64 - n.bit_length())
        sets = words.mix(self.hashes[needed]) >> (np.uint64(64) - bits)
        sets = words.distinct((self.line[needed].astype(np.uint64) << bits) | sets)
        sizes = np.bincount((sets >> bits).view(np.int64), minlength=n)
        # Each hash of the one line is sought in the other's set.
        counts = sizes[one]
        pair = np.repeat(np.arange(len(one)), counts)
        places = np.arange(len(pair)) + np.repeat(np.cumsum(sizes)[one] - np.cumsum(counts), counts)
        sought = sets[places] & ((np.uint64(1) << bits) - np.uint64(1))
        sought |= other.astype(np.uint64)[pair] << bits
        found = sets[np.minimum(np.searchsorted(sets, sought), len(sets) - 1)] == sought
        common = np.bincount(pair[found], minlength=len(one))
        linked[linked] = common >= SIMILARITY * (counts + sizes[other] - common) - 1e-9
        return linked


def may_be_similar(bits: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """False only for lines that are surely unlike. `sizes` are the shingles of both together.

    Each bit that only one line has stands for a shingle or more that only it
    has, and similar lines have few of those.
    """
    apart = np.bitwise_count(bits ^ others).sum(axis=-1, dtype=np.int64)
    return (1 + SIMILARITY) * apart <= (1 - SIMILARITY) * sizes + 1e-9


def link_exactly(lines: Shingles, sides: np.ndarray, links: compare.Links) -> None:
    """Join lines whose shingles are similar enough. Only those that may be like another are compared by their sets."""
    n, sizes = len(sides), lines.sizes
    step, near = max(1, 8192 // n), np.zeros(n, bool)
    two = bool(sides.any()) and not bool(sides.all())
    for begin in range(0, n, step):
        own = np.arange(begin, min(n, begin + step))
        like = may_be_similar(lines.bits[own, None], lines.bits, sizes[own, None] + sizes)
        like &= sides[own, None] != sides if two else own[:, None] != np.arange(n)
        near[own] = like.any(axis=1)
    near = np.flatnonzero(near)
    if len(near):
        found = compare.Links(len(near))
        compare.link_similar_sets([lines.set_of(i) for i in near.tolist()], sides[near], found, SIMILARITY)
        links.root[near] = near[found.root]


def link_small_groups(lines: Shingles, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each line, the first one that it is linked with inside its group. All groups are compared at once."""
    pairs = [np.zeros((2, 0), np.int64)]
    for size in np.unique(sizes).tolist():
        both = begins[sizes == size][:, None] + np.stack(np.triu_indices(size, 1))[:, None]
        pairs.append(both.reshape(2, -1))
    one, other = np.concatenate(pairs, axis=1)
    may = may_be_similar(lines.bits[one], lines.bits[other], lines.sizes[one] + lines.sizes[other])
    one, other = one[may], other[may]
    root = np.arange(len(lines.sizes))
    # One pair of each line connects most of what belongs together, and few pairs are left to be compared then.
    turn = np.zeros(len(one), bool)
    turn[np.unique(other, return_index=True)[1]] = True
    for turn in (turn, ~turn):
        turn = np.flatnonzero(turn & (root[one] != root[other]))
        a, b = one[turn], other[turn]
        linked = lines.similar(a, b)
        a, b = root[a[linked]], root[b[linked]]
        label = np.arange(len(root))
        while (label[a] != label[b]).any():
            smallest = np.minimum(label[a], label[b])
            np.minimum.at(label, a, smallest)
            np.minimum.at(label, b, smallest)
        root = label[root]
    return root


def alike(texts: pa.Array, others: np.ndarray) -> np.ndarray:
    """Whether each line is similar enough to the one at its place in `others`."""
    linked = others == np.arange(len(others))
    asked = np.flatnonzero(~linked)
    linked[asked] = Shingles(texts).similar(asked, others[asked])
    return linked


def contents_of(places: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each wanted line, with the check of its digest: line, check and content."""
    found = places.where("content is not null").select("line", "check", "content").join(wanted, "line", "left_semi")
    return found.groupBy("line").agg(F.min(F.struct("check", "content")).alias("found")).select("line", "found.*")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches with about PART_BYTES of content, or one longer one."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["content"]).to_numpy()) // PART_BYTES
        begins = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for begin, end in zip(begins, [*begins[1:], batch.num_rows], strict=True):
            yield batch.slice(begin, end - begin)


def compare_with_first(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Whether each line of a group is linked with the group's first: first, line, linked.

    A pair is compared once, however many bands it shares. The first line's
    text goes ahead of every chunk of the others.
    """
    pairs = members.groupBy("first", "line").agg(F.min("chunk").alias("chunk"))
    heads = pairs.select("first", F.col("first").alias("line"), "chunk").distinct()
    rows = pairs.union(heads).join(contents.select("line", "content"), "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = pa.array([], pa.binary())
        for batch in _pieces(batches):
            first, line = batch["first"].to_numpy(), batch["line"].to_numpy()
            texts = pa.concat_arrays([head, batch["content"]])
            # The last first line before each row, which may be that of an earlier batch.
            places = np.where(first == line, np.arange(len(line)) + len(head), 0)
            places = np.append(np.zeros(len(head), np.int64), np.maximum.accumulate(places))
            linked = alike(texts, places)[len(head) :]
            head, others = texts.slice(int(places[-1]), 1), first != line
            yield pa.RecordBatch.from_arrays([pa.array(c[others]) for c in (first, line, linked)], ["first", "line", "linked"])

    dealt = rows.repartition("first", "chunk").sortWithinPartitions("first", "chunk", F.col("line") != F.col("first"))
    return dealt.select("first", "line", "content").mapInArrow(run, "first bigint, line bigint, linked boolean")


def linked_lines(members: DataFrame, contents: DataFrame) -> DataFrame:
    """Lines linked within their groups, directly or through others: line, check and component.

    All are compared with the first line of their group. One that is unlike it
    may still be like another, so the groups of such lines are compared in full.
    """
    compared = stored(compare_with_first(members, contents))
    unlike = members.where("more").join(compared.where("not linked"), ["first", "line"], "left_semi")
    rest = members.join(unlike.select("group").distinct(), "group", "left_semi")
    rest = rest.select("group", F.col("line").alias("id")).union(rest.select("group", "first").distinct())
    rest = rest.join(contents.select(F.col("line").alias("id"), "content"), "id")
    rest = rest.withColumn("weight", F.octet_length("content"))
    rest = compare.linked_members(rest, "content", BLOCK_BYTES, Shingles, link_exactly, link_small_groups)
    links = compared.where("linked").select(F.col("first").alias("a"), F.col("line").alias("b")).union(rest)
    return graph.components(links, "a", "b").withColumnRenamed("id", "line").join(contents.select("line", "check"), "line")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, mark, place): the long lines that a document loses, because another place keeps one like them.

    Of each component the line stays that comes first in the document with the
    smallest doc_id. `mark` is the hash of the document's text, and `place` the
    line's first byte in it.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    found = stored(shared_bands(documents))
    members, repeated = found.where("first != line"), found.where("first = line").select("line")
    wanted = stored(members.select("line").union(members.select("first")).distinct())
    places = stored(line_places(documents, wanted, repeated))
    similar = linked_lines(members, stored(contents_of(places, wanted)))
    places = places.drop("content").join(similar, ["line", "check"], "left")
    # Lines without a component are still equal to themselves.
    same = F.when(F.col("component").isNull(), F.struct(F.col("line").alias("component"), "check")).otherwise(F.struct("component", F.lit(0).cast("bigint").alias("check")))
    places = places.select(same.alias("same"), F.struct("doc_id", "mark", "place").alias("here"))
    return with_smallest(places, "same", "here").where("here != smallest").select("here.*")


def drop_repeated_lines(documents: DataFrame, least_left: float = 0.0) -> DataFrame:
    """The documents without lines that repeat across them, columns unchanged.

    A line of LEAST_CHARACTERS or more stays once in the whole corpus,
    together with no other that is at least SIMILARITY alike. Shorter lines
    stay, as does the text of documents that lose nothing. A document that
    loses lines goes if no more than the share `least_left` of its characters
    is left, by default if nothing is. If there is a column n_chars, it
    is counted anew where lines go. Documents with a null text or doc_id stay
    as they are. Rows that repeat both doc_id and text lose the same lines.
    """
    places, mark, lost_from = unused(documents, "_places"), unused(documents, "_mark"), unused(documents, "_lost_from")
    listed = repeated_lines(documents).groupBy(F.col("doc_id").alias(lost_from), F.col("mark").alias(mark))
    listed = stored(listed.agg(F.collect_list("place").alias(places)))
    names = documents.columns

    def without(text: bytes, lost: list[int]) -> str:
        parts, at = [], 0
        for begin in sorted(lost):
            parts.append(text[at:begin])
            end = text.find(b"\n", begin)
            at = end + 1 if end >= 0 else len(text)
        return b"".join([*parts, text[at:]]).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            changed = columns[places].is_valid()
            old = columns["text"].filter(changed).cast(pa.binary()).to_pylist()
            lost = columns[places].filter(changed).to_pylist()
            new = pa.array([without(*row) for row in zip(old, lost, strict=True)], pa.string())
            columns["text"] = pc.replace_with_mask(columns["text"], changed, new.cast(columns["text"].type))
            if "n_chars" in columns:
                sizes = pc.utf8_length(new).cast(columns["n_chars"].type)
                columns["n_chars"] = pc.replace_with_mask(columns["n_chars"], changed, sizes)
            left = pc.utf8_length(pc.utf8_trim_whitespace(new)).to_numpy(zero_copy_only=False)
            stays = np.ones(batch.num_rows, bool)
            stays[np.flatnonzero(changed)] = left > least_left * np.array([len(text.decode()) for text in old])
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names).filter(pa.array(stays))

    same = (documents["doc_id"] == listed[lost_from]) & (F.xxhash64(documents["text"]) == listed[mark])
    return documents.join(listed, same, "left").drop(lost_from, mark).mapInArrow(run, documents.schema)
