import random
import re

import numpy as np
import pytest

from tickerlens.llm.quality import FLOOR, SIZE, count_text, judge, keep_good, least_determinants

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    inside = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", "".join(words))),
        sum(line in lines[:k] for k, line in enumerate(lines)),
        len(inside),
    )


@pytest.mark.parametrize(
    "text", [None, "", " \n ", "a a a a", "a b c\na b c\n\n\na b c ", "é # x\x1cy | <b>\r\n", "a b c d a b c d e a b", "ab " * 40]
)
def test_counts_equal_plain_counts(text):
    assert count_text(text) == plain_counts(text)


def sentence(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words))


def test_junk_goes_and_clean_documents_stay(spark):
    rng = random.Random(4)
    clean = [(k, sentence(rng, rng.randint(60, 300)), rng.choice(["en", None]), rng.choice("ab"), 0) for k in range(700)]
    # Made-up junk: symbols behind every word, shouting marks, a table of symbols.
    junk = [(1000 + k, sentence(rng, 80).replace(" ", m), "en", "a", 0) for k, m in enumerate(["*** ", "!!!! ", " | "] * 20)]
    short = [(2000, None, "en", "a", 0), (2001, "", None, None, 0), (2002, "tiny", "xx", "b", 0), (2003, sentence(rng, 70), "xx", "b", 0)]
    docs = spark.createDataFrame([*clean, *junk, *short, clean[0]], "doc_id bigint, text string, lang string, source string, distance int")
    judged = judge(docs).collect()
    assert len(judged) == docs.count()
    kept = {r.doc_id for r in judged if r.kept}
    assert kept == {c[0] for c in clean} | {2003}
    left = keep_good(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted([*kept, clean[0][0]])
    assert judge(docs.limit(0)).count() == 0 and keep_good(docs.limit(0)).count() == 0


#: In four dimensions, the closest half of a normal sample has this share of its variance.
HALF_VARIANCE = 0.47414


def plain_least_determinant(x, rng, starts=150):
    """The half with the least determinant that random starts lead to: its centre and covariance."""
    half, factor, best = len(x) // 2, 1 / HALF_VARIANCE, (np.inf, None, None)
    for _ in range(starts):
        part = x[rng.choice(len(x), SIZE + 1, replace=False)]
        last = np.inf
        while True:
            center, covariance = part.mean(0), np.cov(part.T, bias=True) * factor + FLOOR
            size = np.linalg.slogdet(covariance)[1]
            if len(part) == half and size > last - 1e-9:
                break
            last = size if len(part) == half else np.inf
            away = x - center
            part = x[np.argsort(np.einsum("ni,ij,nj->n", away, np.linalg.inv(covariance), away), kind="stable")[:half]]
        best = min(best, (last, center.tolist(), covariance.tolist()))
    return best


def test_estimates_equal_a_plain_search(spark):
    rng = np.random.default_rng(6)
    groups = {}
    for name, away in (("far", 9.0), ("near", 4.0), ("clean", 0.0)):
        mix = rng.normal(size=(SIZE, SIZE)) + 2 * np.eye(SIZE)
        x = rng.normal(size=(1500, SIZE)) @ mix
        x[: 450 if away else 0] = rng.normal(size=(450 if away else 0, SIZE)) * 0.5 + away * np.array([1, -1, 1, 1])
        groups[name] = x
    groups["alike"] = np.ones((120, SIZE))
    rows = [(name, row.tolist()) for name, x in groups.items() for row in x] + [("few", [0.0] * SIZE)] * 99
    got = {r.group: r for r in least_determinants(spark.createDataFrame(rows, "group string, x array<double>")).collect()}
    assert got.keys() == groups.keys()
    for name, x in groups.items():
        size, center, covariance = plain_least_determinant(x, rng)
        assert got[name].determinant == pytest.approx(size, abs=0.05)
        away = np.array(got[name].center) - center
        assert away @ np.linalg.inv(covariance) @ away < 0.01
