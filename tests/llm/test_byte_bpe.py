"""Encoding agrees with tiktoken, and decoding returns the text's bytes."""

from __future__ import annotations

import hashlib
import random
import time

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwright.llm import byte_bpe

RANKS = byte_bpe.read_ranks()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe.codec(RANKS).ranks)


def check(texts: list[str], library: tiktoken.Encoding) -> None:
    own = byte_bpe.codec(RANKS)
    ids, offsets = own.encode(pa.array(["skipped", *texts], pa.large_string()).slice(1))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [library.encode_ordinary(t) for t in texts]
    data, ends = own.decode(ids, offsets)
    assert [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:])] == [t.encode() for t in texts]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(" \t\n\r\x0b\x1c\x85\xa0 　a'sthellré漢字9٣.,!😀́")
                              | st.characters(exclude_categories=["Cs"]), max_size=40), max_size=5))
def test_equals_tiktoken_on_any_text(library, texts):
    check(texts, library)


def test_long_pieces(library):
    check(["", "a" * 5001, "thentionerhe" * 300, " " * 700 + "x", "!?" * 400 + "\n" * 301, "ß漢é" * 333,
           "".join(chr(97 + i * i * 7 % 26) for i in range(2500))], library)


def test_hundred_thousand_letters_without_a_space(library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=n)) for letters, n in (("ACGT", 100_000), ("ab", 999), ("éàüß", 3000), ("=-", 2000))]
    begin = time.monotonic()
    check(texts, library)
    assert time.monotonic() - begin < 30


def test_rows_of_a_table(spark, library):
    docs = spark.createDataFrame([(1, "One text, once.", 5), (2, None, 6), (None, "", 7), (1, "One text, once.", 8)],
                                 "doc_id long, text string, ids int")
    empty = hashlib.sha256(b"").hexdigest()
    ids = library.encode_ordinary("One text, once.")
    text = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(b"One text, once.").hexdigest())
    got = [tuple(r) for r in byte_bpe.round_trip(docs, RANKS).collect()]
    assert got == [(1, *text), (2, 0, empty, empty), (None, 0, empty, empty), (1, *text)]
    back = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert [r.text for r in back] == ["One text, once.", "", "", "One text, once."]
    assert byte_bpe.round_trip(docs.limit(0), RANKS).count() == 0
