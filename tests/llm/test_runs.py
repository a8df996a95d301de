import random
import time

import pytest

from tickerlens.llm.runs import find_runs, word_runs


def plain_runs(words, min_words=6, repeats=4):
    """Runs from a comparison at every distance."""
    found, taken = [], set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_words, repeats * period) and (start, length) not in taken:
                taken.add((start, length))
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(chance):
    """Random words with planted repetitions, some inside others."""
    words = [b"%d" % chance.randrange(chance.choice([2, 5, 40])) for _ in range(chance.randrange(60))]
    for _ in range(chance.randrange(4)):
        start = chance.randrange(len(words) + 1)
        part = words[start : start + chance.randrange(1, 9)]
        words[start:start] = part * chance.randrange(1, 9)
    return words[:400]


def test_equals_comparison_at_every_distance():
    chance = random.Random(11)
    for _ in range(60):
        texts = [made_up(chance) for _ in range(40)]
        for text, runs in zip(texts, find_runs(texts), strict=True):
            assert runs == plain_runs(text), text
    strict = [made_up(chance) for _ in range(40)]
    assert find_runs(strict, 12, 5) == [plain_runs(t, 12, 5) for t in strict]


@pytest.mark.parametrize("period", [1, 7, 2500])
def test_long_repetitions_take_little_time(period):
    words = [b"%d" % (k % period) for k in range(200_000)]
    began = time.process_time()
    assert find_runs([words]) == [[(0, 200_000, period)]]
    assert time.process_time() - began < 10


def test_column_on_odd_texts(spark):
    rows = [
        (1, None), (2, ""), (3, " \n"), (4, "a a a a a"), (5, "a a a a a a"), (6, "x  é b\té b é b é b y"), (6, "A a A a A a A a A"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.f.collapsed, [tuple(x) for x in r.f.runs]) for r in docs.select(word_runs("text").alias("f")).collect()]
    assert got == [
        ("", []), ("", []), ("", []), ("a a a a a", []), ("a", [(0, 6, 1)]), ("x é b y", [(1, 8, 2)]), ("A a", [(0, 9, 2)]),
    ]
    assert docs.limit(0).select(word_runs("text")).collect() == []
