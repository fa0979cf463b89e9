"""Periodic runs against a search of all periods."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.periodic_runs import SHORTEST, collapse_runs, find_runs


def all_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                run = words[start:end]
                smaller = any(run[p:] == run[:-p] for p in range(1, period))
                if len(run) >= max(shortest, 2 * period) and not smaller:
                    found.append((start, len(run), period))
                start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_a_full_search(letters):
    rng = random.Random(letters)
    for _ in range(500):
        words = [rng.choice("abcdef"[:letters]) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randrange(1, 9)
            words[start:] = [words[start + (i - start) % period] for i in range(start, len(words))]
            words = words[: start + len(words)]
        shortest = rng.choice([2, 5, SHORTEST])
        assert find_runs([b"other text", " ".join(words).encode()], shortest).get(1, []) == all_runs(words, shortest)


def test_long_texts_take_little_time():
    for words in (["a"] * 100_000, [f"w{i % 777}" for i in range(100_000)]):
        assert [(s, n) for s, n, _ in find_runs([" ".join(words).encode()])[0]] == [(0, 100_000)]


def test_collapsed_texts_of_odd_rows(spark):
    schema = "doc_id int, text string, runs int, collapsed string"
    texts = {1: None, 2: "", 3: " \n\t", 4: "one", 5: "x\u00a0y " * 12, 6: "go on " * 6 + "then stop", 7: "a b\n" * 5}
    rows = [(k, t, 1, "c") for k, t in texts.items()] + [(6, texts[6], 1, "c"), (None, texts[6], 1, "c")]
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(spark.createDataFrame(rows, schema)).collect()]
    again = ([(0, 12, 2)], "go on then stop")
    assert sorted(got, key=lambda r: r[0] or 0) == [
        (None, *again), (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "one"), (5, [(0, 12, 1)], "x\u00a0y"), (6, *again), (6, *again), (7, [], "a b a b a b a b a b"),
    ]
    assert collapse_runs(spark.createDataFrame([], schema)).isEmpty()
