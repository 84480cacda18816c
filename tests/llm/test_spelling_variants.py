"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from sitewatch.llm.spelling_variants import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, min_chars, min_count):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= min_chars and c >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("letters, longest, min_chars, min_count", [
    ("ab", 7, 5, 1), ("aé𝒳", 6, 2, 2), ("abcdefgh", 5, 1, 1)])
def test_equals_all_pairs(spark, letters, longest, min_chars, min_count):
    rng = random.Random(letters)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(400)]
    # Chains of ever more frequent forms, and ties.
    words += [w for k in range(6) for w in ["a" * (5 + k)] * 3 ** k] + [None, ""]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = spelling_variants(df, min_chars, min_count).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == expected(words, min_chars, min_count)


def test_runs_of_letters(spark):
    rows = [(1, "Straße Ünder x2y don't 日本", "mine"), (2, None, None), (3, "", None), (1, "A", None), (None, "b-c", None)]
    got = letter_runs(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()
    assert sorted((r.doc_id or 0, r.word) for r in got) == [
        (0, "b"), (0, "c"), (1, "a"), (1, "don"), (1, "straße"), (1, "t"), (1, "x"), (1, "y"), (1, "Ünder")]


def test_long_text_and_empty_table(spark):
    text = " ".join(["separate"] * 300_000 + ["seperate"] * 3)
    out = spelling_variants(letter_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).collect()
    assert {(r.word, r.root, r.n) for r in out} == {("separate", "separate", 300_000), ("seperate", "separate", 3)}
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
