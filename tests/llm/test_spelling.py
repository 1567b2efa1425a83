"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from cartwright.llm import spelling


def one_change(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(texts: list[str | None], times: int = 10) -> dict:
    words = Counter(w.translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)}))
                    for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_change(w, x)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best is not None and words[best] >= times * words[word]:
            form[word] = best
    out = {}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n, len(near[word]), words.get(form.get(word)))
    return out


def found(spark, texts: list[str | None], **options) -> dict:
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    rows = spelling.spelling_variants(docs, **options).collect()
    result = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    assert len(result) == len(rows)
    return result


def test_all_near_words_are_found(spark):
    # Made-up words: short alphabets give many near words, and one subtree holds most of them.
    rng = random.Random(3)
    texts: list[str | None] = [None, "", "1 2 3", "Étonnant Étonnant étonnant étonnant"]
    for alphabet in ("ab", "exz", "taéÿ"):
        words = {"".join(rng.choices(alphabet, k=rng.randint(7, 9))) for _ in range(400)}
        texts += [" ".join([w] * rng.choice([1, 2, 3, 25, 400])) for w in sorted(words)]
    want = expected(texts)
    assert sum(v[3] for v in want.values()) > 500 and any(v[0] for v in want.values())
    assert found(spark, texts) == want
    assert found(spark, texts, subtree_words=7) == want  # crowded subtrees are divided by halves


def test_chains_of_forms_and_very_long_words(spark):
    # Made-up words, each ten times as common as the one before.
    texts = ["planting " * 2, "plantings " * 20, "plantingss " * 200, "plantingsss " * 2000,
             "A" * 3000 + " " + "a" * 3000, "b" + "a" * 2999 + " b" + "a" * 2999]
    got = found(spark, texts)
    assert got == expected(texts)
    assert got["planting"][:2] == ("plantings", "plantingsss")


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_memory_does_not_grow_with_the_pairs_compared():
    # Made-up words of the same letters, so that every word must be compared with every other one.
    rng = random.Random(4)
    words = sorted({"".join(rng.sample("eettaaoiin", 10)) for _ in range(3000)})
    rows = pa.RecordBatch.from_pylist([{"subtree": "x", "length": 10, "half": 0, "own": True, "word": w, "n": 2} for w in words])
    tracemalloc.start()
    try:
        near = sum(batch.num_rows for batch in spelling.compare_subtrees(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert near == 0 and peak < 80_000_000
