"""Removal of repeated byte strings against a dictionary of all strings, over made-up texts."""

import bisect
import random

import numpy as np
import pytest

from hygrolake.llm import byte_repeats, suffix_sort


def plain_removal(texts, length):
    """Sizes and kept bytes by looking at every string."""
    data = [(text or "").encode() for text in texts]
    times = {}
    for d in data:
        for i in range(len(d) - length + 1):
            times[d[i : i + length]] = times.get(d[i : i + length], 0) + 1
    for d in data:
        removed = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                removed[i : i + length] = True
        yield len(d), int(removed.sum()), int((np.diff(removed.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(d, np.uint8)[~removed])


@pytest.fixture(scope="module")
def rows():
    made = random.Random(5)
    words = lambda n: " ".join("".join(made.choices("abcdeé🙂", k=made.randint(1, 9))) for _ in range(n))
    passages = [words(made.randint(5, 60)) for _ in range(6)]
    text = lambda: " ".join(made.choice([words(made.randint(1, 30)), made.choice(passages)]) for _ in range(made.randint(0, 9)))
    found = [(i, text()) for i in range(100)]
    periodic = [(500, "ab" * 60), (501, "x" * 3000), (502, " " * 70), (503, "lone " + "xyzuvw" * 30), (504, "")]
    return [*found, *periodic, (None, None), (None, ""), found[3], found[3], (7, found[5][1]), (700, found[6][1] + "!")]


@pytest.mark.parametrize("length, bucket", [(50, byte_repeats.BUCKET), (100, 500)])
def test_every_repeated_string_goes(spark, rows, length, bucket):
    """Also where many different stretches share an anchor, so that its windows are counted instead of sorted."""
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, ranges string, place int").repartition(5)
    found = byte_repeats.remove_repeated_bytes(docs, length=length, bucket=bucket).collect()
    wanted = [(row[0], *cut) for row, cut in zip(rows, plain_removal([text for _, text in rows], length))]
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in found), key=str) == sorted(wanted, key=str)


def test_nothing_to_sort(spark):
    schema = "doc_id long, text string"
    assert byte_repeats.remove_repeated_bytes(spark.createDataFrame([], schema)).count() == 0
    (only,) = byte_repeats.remove_repeated_bytes(spark.createDataFrame([(1, "short")], schema)).collect()
    assert (only.n_bytes, only.n_removed, only.spans, bytes(only.kept)) == (5, 0, [], b"short")


@pytest.mark.parametrize("length", [40, 47, 400])
def test_window_ranks_are_those_of_sorted_strings(length):
    made = random.Random(length)
    for alphabet, piece in ((b"ab", 30), (b"ab\x00\xff", 900), (b"a", 5)):
        base = bytes(made.choices(alphabet, k=piece))
        text = b"".join(base[made.randrange(len(base)) :] + bytes(made.choices(b"abc", k=made.randint(0, 2))) for _ in range(4000 // piece + 9)) + bytes(length)
        starts = np.array(sorted(made.sample(range(len(text) - length + 1), k=(len(text) - length) // 2)))
        windows = [text[s : s + length] for s in starts]
        in_order = sorted(windows)
        assert suffix_sort.window_ranks(np.frombuffer(text, np.uint8), starts, length).tolist() == [bisect.bisect_left(in_order, w) for w in windows]
