"""Groups spelling variants of a corpus's words: each word points to a far commoner near word.

Two words are near if they differ by exactly one inserted, deleted or replaced letter.  Such
a change adds at most one letter to one group of letters and takes at most one from another.
So words are arranged in a trie by their length and then by how many letters of each group
they have.  A word walks down the trie with a budget of one surplus and one missing letter,
and is compared letter by letter only with the words of the leaves it reaches.

The length and the first groups make the top of the trie, and Spark spreads its subtrees
over the cluster: every word is sent to the few subtrees that its budget allows.  Near words
of the same length also agree in their first or in their last half, so a subtree of very many
words is divided by a hash of either half.

Defined results: a null text has no words and a null id counts as the empty text; letters
are A-Z, a-z and U+00C0 to U+00FF, of which only A-Z are lower-cased.  Repeated rows count
each time.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.common import TO_LOWER, text_array, written
from cartwright.llm.grouping import runs

#: Letters counted together, one group per level of the trie.  All other letters are the last level.
LETTER_GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "d", "cu", "mf", "pgwy", "bvkxjqz")
#: So many levels, after the length, name a subtree.
TOP_LEVELS = 3
#: A subtree with more words is divided.
SUBTREE_WORDS = 50_000
#: A node with at most so many words is compared at once with all words that reached it.
LEAF_WORDS = 48
#: So many words of a subtree are looked up together, and about so many pairs compared.
VISITORS, PAIRS = 20_000, 200_000

MIN_LETTERS, MIN_COUNT = 7, 2
#: A word is a variant of a near word that is so many times as common.
TIMES_COMMONER = 10

IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True
LEVEL_OF_LETTER = np.full(256, len(LETTER_GROUPS), np.int64)
for _level, _letters in enumerate(LETTER_GROUPS):
    LEVEL_OF_LETTER[[ord(x) for x in _letters]] = _level


def count_words(min_letters: int):
    """A mapInArrow function from texts to (word, n) with the counts of each batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            parts = []
            for start in range(0, whole.num_rows, 500):
                texts = text_array(whole.slice(start, 500), "text")
                _, where, data = texts.buffers()
                bounds = np.frombuffer(where, np.int64)[texts.offset: texts.offset + len(texts) + 1]
                raw = np.frombuffer(data or b"", np.uint8)[bounds[0]: bounds[-1]]
                inside = IS_LETTER[raw]  # U+00C0 to U+00FF are the byte C3 and one more
                inside[1:] |= raw[:-1] == 0xC3
                fresh = np.ones(len(raw) + 1, bool)
                np.logical_not(inside, out=fresh[1:])
                fresh[bounds - bounds[0]] = True
                starts = np.flatnonzero(inside & fresh[:-1])
                cuts = np.append(np.cumsum(inside)[starts] - 1, inside.sum()).astype(np.int64)
                words = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(cuts), pa.py_buffer(TO_LOWER[raw[inside]]))
                counted = words.filter(pc.greater_equal(pc.utf8_length(words), min_letters)).value_counts()
                parts.append(pa.table({"word": counted.field("values").cast(pa.string()), "n": counted.field("counts")}))
            if parts:
                total = pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")])
                yield from total.select(["word", "n_sum"]).rename_columns(["word", "n"]).combine_chunks().to_batches()
    return run


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of every word of at least ``min_letters`` letters that occurs ``min_count`` times in all texts."""
    return (docs.select("text").mapInArrow(count_words(min_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letters(words: pa.Array, length: int) -> np.ndarray:
    """The words as rows of Latin-1 codes, padded with zeros to ``length``."""
    out = np.zeros((len(words), length), np.uint8)
    raw = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    out[np.arange(length) < sizes[:, None]] = np.frombuffer(b"".join(raw), np.uint8)
    return out


def level_counts(codes: np.ndarray) -> np.ndarray:
    """How many letters of each group each word has."""
    n, levels = len(codes), len(LETTER_GROUPS) + 1
    row, at = np.nonzero(codes)
    flat = row * levels + LEVEL_OF_LETTER[codes[row, at]]
    return np.bincount(flat, minlength=n * levels).reshape(n, levels).astype(np.int16)


def reachable(visitors: np.ndarray, words: np.ndarray, surplus: int, missing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (visitor, word) whose group counts differ by at most the budget, in parts of about ``PAIRS``.

    ``words`` is sorted by its columns, the levels of the trie, and is walked depth first by all
    visitors together.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    stack = [(0, 0, len(words), np.arange(len(visitors)), np.full(len(visitors), surplus, np.int16),
              np.full(len(visitors), missing, np.int16))]
    while stack:
        level, low, high, who, more, less = stack.pop()
        if level == words.shape[1] or high - low <= LEAF_WORDS:
            step = max(1, PAIRS // (high - low))
            for at in range(0, len(who), step):
                own = who[at: at + step]
                apart = visitors[own, None, level:] - words[None, low:high, level:]
                over = np.maximum(apart, 0).sum(axis=2, dtype=np.int16)
                under = over - apart.sum(axis=2, dtype=np.int16)
                v, w = np.nonzero((over <= more[at: at + step, None]) & (under <= less[at: at + step, None]))
                found.append((own[v], w + low))
                waiting += len(v)
                if waiting >= PAIRS:
                    yield tuple(np.concatenate(side) for side in zip(*found))
                    found, waiting = [], 0
            continue
        column = words[low:high, level]
        cuts = np.flatnonzero(np.diff(column)) + 1
        for a, b in zip([0, *cuts], [*cuts, high - low]):
            apart = visitors[who, level] - column[a]
            left, lack = more - np.maximum(apart, 0), less - np.maximum(-apart, 0)
            fits = np.flatnonzero((left >= 0) & (lack >= 0))
            if len(fits):
                stack.append((level + 1, low + a, low + b, who[fits], left[fits], lack[fits]))
    if found:
        yield tuple(np.concatenate(side) for side in zip(*found))


def one_edit(longer: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Which rows differ by exactly one letter, replaced or (if ``longer`` has one more) inserted."""
    same = longer[:, :length] == words[:, :length]
    if longer.shape[1] == length:
        return length - same.sum(axis=1) == 1
    shifted = longer[:, 1:] == words[:, :length]
    head = np.where(same.all(axis=1), length, same.argmin(axis=1))
    tail = np.where(shifted.all(axis=1), length, shifted[:, ::-1].argmin(axis=1))
    return head + tail >= length


def compare_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs, listed both ways, from rows (subtree, length, half, own, word, n) sorted by subtree."""
    for group in runs(batches, "subtree"):
        own = group.column("own").to_numpy()
        if not own.any():
            continue
        length, half = group.column("length")[0].as_py(), group.column("half")[0].as_py()
        word, n = group.column("word").combine_chunks(), group.column("n").to_numpy()
        size = pc.utf8_length(word).to_numpy(zero_copy_only=False)
        index = np.flatnonzero(own)
        codes = letters(word.take(pa.array(index)), length)
        counts = level_counts(codes)
        order = np.lexsort(counts.T[::-1])
        index, codes, counts = index[order], codes[order], counts[order]
        for extra in (0, 1):
            every = np.flatnonzero(size == length + extra)
            for at in range(0, len(every), VISITORS):
                visitor = every[at: at + VISITORS]
                visitor_codes = letters(word.take(pa.array(visitor)), length + extra)
                for v, w in reachable(level_counts(visitor_codes), counts, 1, 1 - extra):
                    fits = ~own[visitor[v]] | (visitor[v] < index[w])  # two words of this subtree meet twice
                    v, w = v[fits], w[fits]
                    a, b = visitor_codes[v], codes[w]
                    near = one_edit(a, b, length)
                    if half:  # equal first halves count in part 1 alone, others in part 2
                        alike = (a[:, :length // 2] == b[:, :length // 2]).all(axis=1)
                        near &= alike == (half == 1)
                    v, w = visitor[v[near]], index[w[near]]
                    a, b = np.concatenate([v, w]), np.concatenate([w, v])
                    yield pa.RecordBatch.from_arrays(
                        [word.take(pa.array(a)), word.take(pa.array(b)), pa.array(n[b])], names=["word", "near", "near_n"])


def subtree_visits() -> list[tuple[int, ...]]:
    """What a word subtracts from its length and top counts to name each subtree it must visit.

    The first visit is its own subtree.  Of two subtrees with words of one length, only one is visited.
    """
    unit = np.eye(TOP_LEVELS, dtype=int)
    replaced = [*unit, *(a - b for i, a in enumerate(unit) for b in unit[i + 1:])]
    return [(0,) * (TOP_LEVELS + 1), *((0, *map(int, d)) for d in replaced),
            (1,) + (0,) * TOP_LEVELS, *((1, *map(int, d)) for d in unit)]


def near_words(words: DataFrame, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """(word, near, near_n) for all near pairs of ``words`` (word, n), listed both ways."""
    top = [F.length("word").alias("length"),
           *(F.regexp_count("word", F.lit(f"[{group}]")).alias(f"level_{i}")
             for i, group in enumerate(LETTER_GROUPS[:TOP_LEVELS]))]
    names = ["length", *(f"level_{i}" for i in range(TOP_LEVELS))]
    placed = words.select("word", "n", *top)
    crowded = (placed.groupBy(*names).agg(F.ceil(F.count("*") / subtree_words).cast("int").alias("parts"))
               .where("parts > 1"))  # at most one row for every ``subtree_words`` words
    visits = F.explode(F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(visit, names)))
                                 for visit in subtree_visits()))).alias("visit")
    sent = placed.select("word", "n", *names, visits).select(
        "word", "n", F.expr(" and ".join(f"visit.{c} = 0" for c in names)).alias("own"),
        *((F.col(c) - F.col(f"visit.{c}")).alias(c) for c in names))
    sent = sent.where(F.least(*names) >= 0).join(F.broadcast(crowded), names, "left")
    middle = F.expr("length div 2")
    halves = F.when(F.col("parts").isNull(), F.array(F.struct(F.lit(0).alias("half"), F.lit(0).alias("part")))).otherwise(
        F.array(*(F.struct(F.lit(i).alias("half"), F.pmod(F.xxhash64(part), "parts").cast("int").alias("part"))
                  for i, part in ((1, F.col("word").substr(F.lit(1), middle)),
                                  (2, F.expr("right(word, length - length div 2)"))))))
    rows = sent.withColumn("at", F.explode(halves)).select(
        F.concat_ws(".", *names, "at.half", "at.part").alias("subtree"), "length", F.col("at.half").alias("half"),
        "own", "word", "n")
    return (rows.repartition("subtree").sortWithinPartitions("subtree")
            .mapInArrow(compare_subtrees, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) ends.  Each round doubles the steps taken."""
    steps = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(steps.join(further, "root", "left"), "spelling-roots")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, times: int = TIMES_COMMONER, subtree_words: int = SUBTREE_WORDS) -> DataFrame:
    """Every word of ``docs`` (text) with its form: word, form, root, n, n_near, form_n.

    ``form`` is the commonest near word (ties: the first in code-point order) if it is at least
    ``times`` as common; ``root`` is where a chain of forms ends.
    """
    words = written(word_counts(docs), "spelling-words")
    nearest = near_words(words, subtree_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("top"))
    found = written(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("top.order") >= times * F.col("n"), F.struct(F.col("top.near").alias("form"),
                                                                   (-F.col("top.order")).alias("n"))).alias("best")),
        "spelling-forms")
    roots = last_forms(found.where("best is not null").select("word", "best.form"))
    return found.join(roots, "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("best.n").alias("form_n"))
