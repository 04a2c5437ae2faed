"""Repeated lines against exact similarities of all pairs of lines."""

import random

import numpy as np
import pyarrow as pa

from regstack.llm import lines


def _shingles(line):
    line = "".join(c.lower() if c.isascii() else c for c in line)
    return {line[i : i + 5] for i in range(len(line) - 4)}


def _documents():
    made = random.Random(12)
    sentence = lambda: "".join(made.choices("abcdefgh éü", k=made.randrange(40, 200)))
    common = [sentence() for _ in range(6)]

    def edited(line):
        at = made.randrange(len(line))
        return line[:at] + "#" + line[at + 1 :]

    rows = [[edited(made.choice(common)) if made.random() < 0.3 else sentence() for _ in range(made.randrange(1, 8))] for _ in range(150)]
    texts = ["\n".join([*row[:2], "short", "", *row[2:], "short"]) for row in rows]
    return list(enumerate([*texts, texts[4], texts[4].upper(), None, "", "\n\n", common[0] + "\n" + common[0]], 3))


def _expected(documents):
    """Text of each document with the first line of every component kept."""
    places = [(i, n, line) for i, t in documents for n, line in enumerate((t or "").split("\n")) if len(line) >= 40]
    kinds = sorted({_key(line) for *_, line in places})
    sets = [_shingles(k) for k in kinds]
    label = list(range(len(kinds)))
    for a in range(len(kinds)):
        for b in range(a):
            if label[a] != label[b] and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
                old = label[a]
                label = [label[b] if x == old else x for x in label]
    component, seen, gone = dict(zip(kinds, label, strict=True)), set(), set()
    for i, n, line in sorted(places):
        if component[_key(line)] in seen:
            gone.add((i, n))
        seen.add(component[_key(line)])
    return {i: [line for n, line in enumerate((t or "").split("\n")) if (i, n) not in gone] for i, t in documents}


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line)


def test_one_line_of_each_component_stays(spark):
    documents = _documents()
    rows = spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in documents], "doc_id bigint, text string, line string, n_chars bigint")
    left = lines.drop_repeated_lines(rows)
    assert left.columns == rows.columns
    found = {r.doc_id: r for r in left.collect()}
    texts = dict(documents)
    for i, expected in _expected(documents).items():
        if (texts[i] or "").split("\n") == expected:
            assert found[i].text == texts[i]
        elif not "".join(expected).strip():
            assert i not in found
        else:
            assert found[i].text.rstrip("\n") == "\n".join(expected).rstrip("\n"), i
            assert found[i].n_chars == len(found[i].text)
    assert lines.drop_repeated_lines(rows.limit(0)).count() == 0


def test_small_edits_in_short_lines_are_repeats(spark):
    made = random.Random(21)
    letters = lambda n: "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    rows = []
    for size in range(40, 131, 5):
        line = " ".join(letters(5) for _ in range(size // 6 + 1))[:size]
        middle = size // 2 // 6 * 6
        rows += [line, line[: middle + 2] + "#" + line[middle + 3 :]]
        if size >= 70:
            rows.append(line[:middle] + "WORDS" + line[middle + 5 :])
        rows.append(letters(size))
    left = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string"))
    assert {r.text for r in left.collect()} == {row for row in rows if "#" not in row and "WORDS" not in row}


def test_signatures_estimate_similarity():
    made = random.Random(3)
    line = "".join(made.choices("abcdefghij ", k=400))
    texts = [line, line[:370] + "".join(made.choices("xyz", k=30)), line[:50], "".join(made.choices("abcdefghij ", k=400))]
    data, offsets = lines.words.text_bytes(pa.array(texts))
    made = lines.signatures(*lines.shingles(data, offsets[:-1], offsets[1:]), 4)
    share = lambda a, b: float(np.mean(made[a] == made[b]))
    assert abs(share(0, 1) - 366 / 426) < 0.2
    assert share(0, 3) < 0.1
    assert (made < lines.EMPTY).all()


def test_lines_are_compared_by_their_sets_of_shingles():
    made = random.Random(9)
    texts = ["".join(made.choices("abé ", k=made.randrange(40, 400))) for _ in range(60)]
    texts += [text[:-3] + "xyz" for text in texts]
    others = [*range(60, 120), *(made.randrange(120) for _ in range(60))]
    sets = [_shingles(text) for text in texts]
    expected = [len(a & sets[i]) >= 0.75 * len(a | sets[i]) for a, i in zip(sets, others)]
    assert lines.alike(pa.array([text.encode() for text in texts], pa.binary()), np.array(others)).tolist() == expected


def test_small_groups_are_linked_together_as_each_alone():
    made = random.Random(23)
    texts, begins, expected = [], [], []
    for size in [1, 2, 2, 3, 5, 8, 13, 32] * 3:
        begin = len(texts)
        begins.append(begin)
        for _ in range(size):
            old = made.choice(texts[begin:]) if len(texts) > begin and made.random() < 0.7 else ""
            texts.append(old[: -len(old) // 10] + "".join(made.choices("abcdeé ", k=len(old) // 10 if old else 150)))
        sets, label = [_shingles(text) for text in texts[begin:]], list(range(begin, begin + size))
        for a in range(size):
            for b in range(a):
                if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
                    low, high = sorted((label[a], label[b]))
                    label = [low if x == high else x for x in label]
        expected += label
    contents = lines.Shingles(pa.array([text.encode() for text in texts], pa.binary()))
    assert len(set(expected)) < len(texts) - 50
    assert lines.link_small_groups(contents, np.array(begins), np.diff([*begins, len(texts)])).tolist() == expected


def test_a_group_comes_once_however_many_bands_it_shares(spark):
    made = random.Random(29)
    line = "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=300))
    unlike = ["".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=300)) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate([line, line[:-1] + "#", *unlike])), "doc_id bigint, text string")
    assert lines.shared_bands(rows).count() == 1


def _kept(spark, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    return {r.doc_id for r in lines.drop_repeated_lines(rows).collect()}


def test_different_lines_with_equal_polynomial_hashes_both_stay(spark):
    """Of a and b in Thue-Morse order and the reverse, every polynomial hash of 64 bits is the same."""
    order = "".join("ab"[bin(n).count("1") % 2] for n in range(1024))
    other = order.translate(str.maketrans("ab", "ba"))
    data, offsets = lines.words.text_bytes(pa.array([order, other]))
    assert len({tuple(d) for d in lines.digests(data, offsets[:-1], offsets[1:])}) == 2
    plain = "".join(random.Random(2).choices("cdefgh", k=900))
    assert _kept(spark, [order + plain, plain[::-1] + other]) == {0, 1}


def test_a_line_unlike_the_first_of_its_group_still_finds_its_like(spark, monkeypatch):
    """Every line changes a little from the last, so the ends of the chain have nothing in common."""
    made = random.Random(31)
    line = made.choices("abcdefghijklmnopqrstuvwxyz", k=300)
    chain = []
    for start in range(0, 300, 30):
        chain.append("".join(line))
        line[start : start + 30] = made.choices("abcdefghijklmnopqrstuvwxyz", k=30)
    monkeypatch.setattr(lines, "CHUNK", 2)
    assert _kept(spark, chain) == {0}


def test_recall_of_pairs_just_similar_enough(spark):
    """Of pairs with a similarity barely over the threshold, 99 in 100 or more are found."""
    made = random.Random(5)
    letters = lambda n: "".join(made.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=n))
    texts = []
    for _ in range(1500):
        line = letters(200)
        texts += [line, line[:172] + letters(28)]  # 168 of 224 shingles in common
    share = len(_shingles(texts[0]) & _shingles(texts[1])) / len(_shingles(texts[0]) | _shingles(texts[1]))
    assert 0.75 <= share < 0.76
    found = _kept(spark, texts)
    assert all(i in found for i in range(0, 3000, 2))
    assert sum(i in found for i in range(1, 3000, 2)) <= 15



def test_groups_are_cut_where_no_marks_agree(monkeypatch):
    """Of marks in two or three clusters, every member finds the first of its own, in groups of any size."""
    made = np.random.default_rng(8)
    sizes = np.array([2, 3, 3, 31, 40, 200])
    begins = np.cumsum(sizes) - sizes
    centres = np.array([0, (1 << 48) - 1, 0xAAAAAAAAAAAA], np.uint64)
    cluster = made.integers(0, 3, sizes.sum())
    flipped = np.uint64(1) << made.integers(0, 48, len(cluster)).astype(np.uint64)
    expected = [
        begin + np.flatnonzero(cluster[begin : begin + size] == cluster[i])[0]
        for begin, size in zip(begins, sizes) for i in range(begin, begin + size)
    ]
    assert lines.like_parts(centres[cluster] ^ flipped, begins, sizes).tolist() == expected
    chain = np.array([(1 << bits) - 1 for bits in range(0, 49, 12)], np.uint64)  # each is like the next one only
    assert lines.like_parts(np.tile(chain, 9), np.array([0, 5]), np.array([5, 40])).tolist() == [0] * 5 + [5] * 40


def test_only_repeated_and_similar_lines_are_placed(spark):
    """A line that stands once and is like no other needs no further look. There are few of these among the places."""
    made = random.Random(17)
    letters = lambda n: "".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    twice, like = letters(90), letters(90)
    texts = [twice, letters(80) + "\n" + twice, like, like[:-2] + "éé", *(letters(70) for _ in range(200))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = lines.shared_bands(rows).cache()
    repeated, similar = found.where("first = line").select("line"), found.where("first != line")
    wanted = similar.select("line").union(similar.select("first")).distinct()
    assert (repeated.distinct().count(), wanted.count()) == (1, 2)
    places = lines.line_places(rows, wanted, repeated).collect()
    assert {0, 1, 2, 3} <= {r.doc_id for r in places} and len(places) < 20
    assert {bytes(r.content).decode() for r in places if r.doc_id in (2, 3)} == {texts[2], texts[3]}


def test_bitmaps_never_part_similar_lines():
    made = random.Random(14)
    texts = ["".join(made.choices("abcdefgé ", k=made.randrange(40, 900))) for _ in range(200)]
    texts += [text[: -made.randrange(1, 1 + len(text) // 4)] for text in texts]
    sets, found = [_shingles(text) for text in texts], lines.Shingles(pa.array([text.encode() for text in texts], pa.binary()))
    may = [lines.may_be_similar(found.bits[i], found.bits, found.sizes[i] + found.sizes) for i in range(400)]
    similar = [(i, j) for i in range(400) for j in range(400) if len(sets[i] & sets[j]) >= 0.75 * len(sets[i] | sets[j])]
    assert len(similar) > 600 and all(may[i][j] for i, j in similar)
    assert sum(map(sum, may)) < len(similar) + 8000  # of 160,000 pairs
