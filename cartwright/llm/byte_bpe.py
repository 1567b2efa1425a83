"""Byte-level BPE encoding and decoding with recursive SQL inside each task.

A text is cut by the split pattern.  Every distinct piece that isn't a token by itself
starts as one token per byte.  A recursive DuckDB query joins the token positions of each
piece with the merge table and contracts the leftmost pair of the lowest rank, until no pair
can be merged.  Decoding joins ids with the vocabulary and concatenates their bytes in
order of position.

Pieces don't depend on each other, so a task solves each distinct piece of a batch once, in
blocks of ``BLOCK_PIECES``.  Pieces over ``LONG_PIECE`` bytes, such as a text without spaces,
are merged in the same order with a queue of pairs instead, in time that hardly grows faster
than their length.  Repeated rows are encoded alike.

Defined results: a null or empty text has no tokens and decodes to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import text_array
from cartwright.sources.tables import read_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_PIECES, LONG_PIECE, DECODE_RUN = 50_000, 200, 2
#: Bytes that may begin a white-space character: ASCII ones and the first bytes of U+0085, U+00A0, U+1680, U+2000...
MAY_BE_BLANK = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])

IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
IS_MARK = np.isin(np.arange(256), range(33, 127)) & ~IS_LETTER

#: Each piece has its tokens between two sentinels, and the rank of every neighbouring pair.  A step
#: merges the leftmost pair of the lowest rank and looks up the two pairs that the new token forms.
NO_MERGE = 2**30
MERGE_PIECES = f"""
with recursive state(piece, tokens, ranks, lowest) as (
    select piece, tokens, ranks, list_min(ranks) from start
    union all
    select piece, tokens, ranks, list_min(ranks) from (
        select piece, tokens[:spot - 1] || [lowest::int] || tokens[spot + 2:] as tokens,
               ranks[:spot - 2] || [coalesce(l.rank, {NO_MERGE})::int, coalesce(r.rank, {NO_MERGE})::int]
                   || ranks[spot + 2:] as ranks
        from (select *, list_position(ranks, lowest) as spot from state where lowest < {NO_MERGE})
        left join merges l on l.pair = tokens[spot - 1]::bigint * 4294967296 + lowest
        left join merges r on r.pair = lowest::bigint * 4294967296 + tokens[spot + 2])
)
select tokens[2:-2] as tokens from state where lowest = {NO_MERGE} order by piece
"""

DECODE_RUNS = """
select string_agg(hex, '' order by pos) as hex
from (select run, unnest(ids) as id, unnest(range(len(ids))) as pos from runs) join vocabulary using (id)
group by run order by run
"""


class Codec:
    """The merge table and vocabulary of one rank file in a DuckDB database in memory."""

    def __init__(self, rank_lines: bytes) -> None:
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        ranks = self.ranks
        cuts = np.array([(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                         if t[:i] in ranks and t[i:] in ranks], np.int64).reshape(-1, 3)
        ids, tokens = list(ranks.values()), list(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.byte_pairs = np.full((257, 257), NO_MERGE, np.int32)  # 256 stands for a piece's ends
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank
        self.tokens, self.ids = pa.array(tokens, pa.large_binary()), np.array(ids, np.int32)
        decimal = [""] * (max(ids) + 1)
        for i in ids:
            decimal[i] = f"{i},"
        self.decimal = pa.array(decimal, pa.large_binary())
        self.sql = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        self.load("merges", pair=(cuts[:, 0] << 32) + cuts[:, 1], rank=cuts[:, 2])
        self.load("vocabulary", id=pa.array(ids, pa.int32()), hex=[t.hex() for t in tokens])

    def load(self, name: str, **columns) -> None:
        self.sql.register("given", pa.table(columns))
        self.sql.execute(f"create or replace table {name} as select * from given")
        self.sql.unregister("given")

    def solve(self, pieces: pa.Array) -> pa.Array:
        """The token ids of each piece."""
        whole = pc.index_in(pieces, value_set=self.tokens).fill_null(-1).to_numpy(zero_copy_only=False)
        size = pc.binary_length(pieces).to_numpy(zero_copy_only=False)
        ready = np.flatnonzero(whole >= 0)
        parts, where = [lists_of(self.ids[whole[ready]], np.ones(len(ready), np.int64))], [ready]
        short = np.flatnonzero((whole < 0) & (size <= LONG_PIECE))
        for at in range(0, len(short), BLOCK_PIECES):
            block = short[at: at + BLOCK_PIECES]
            data = np.frombuffer(joined_bytes(pieces, pa.array(block))[0], np.uint8)
            ends = np.cumsum(size[block] + 2)
            inner = np.ones(ends[-1], bool)
            inner[ends - 1] = inner[ends - size[block] - 2] = False
            tokens, bytes_ = np.full(ends[-1], -1, np.int32), np.full(ends[-1], 256)
            tokens[inner], bytes_[inner] = self.of_byte[data], data
            ranks = np.append(self.byte_pairs[bytes_[:-1], bytes_[1:]], 0)
            within = np.ones(ends[-1], bool)
            within[ends - 1] = False
            self.load("start", piece=np.arange(len(block), dtype=np.int32), tokens=lists_of(tokens, size[block] + 2),
                      ranks=lists_of(ranks[within], size[block] + 1))
            parts.append(self.sql.sql(MERGE_PIECES).to_arrow_table().column(0).combine_chunks().cast(pa.list_(pa.int32())))
            where.append(block)
        for i in np.flatnonzero((whole < 0) & (size > LONG_PIECE)):
            tokens = self.solve_long(pieces[i].as_py())
            parts.append(lists_of(tokens, np.array([len(tokens)])))
            where.append(np.array([i]))
        order = np.argsort(np.concatenate(where), kind="stable")
        return pa.concat_arrays(parts).take(pa.array(order))

    def solve_long(self, piece: bytes) -> np.ndarray:
        """The token ids of a long piece, by the same merges in the same order.

        A queue holds the places of pairs by rank, so the time hardly grows faster than the length.
        """
        rank_of, end = self.ranks.get, len(piece)
        stop, before = list(range(1, end + 1)), list(range(-1, end - 1))  # of the token that begins at a place
        queue = [(rank, at) for at in range(end - 1) if (rank := rank_of(piece[at: at + 2])) is not None]
        current = dict((at, rank) for rank, at in queue)
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            if current.get(at) != rank:
                continue  # one of the pair's tokens has been merged since
            middle = stop[at]
            current.pop(middle, None)
            stop[at] = stop[middle]
            if stop[at] < end:
                before[stop[at]] = at
            for left in (before[at], at):
                if left < 0:
                    continue
                current.pop(left, None)
                right = stop[left]
                if right < end and (rank := rank_of(piece[left: stop[right]])) is not None:
                    current[left] = rank
                    heapq.heappush(queue, (rank, left))
        ids, at = [], 0
        while at < end:
            ids.append(rank_of(piece[at: stop[at]]))
            at = stop[at]
        return np.array(ids, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and the offsets of each text's ids."""
        codes, offsets, chunks = distinct_chunks(texts)
        bare = pc.utf8_ltrim(chunks, " ")
        one_piece = pc.and_(pc.utf8_is_alpha(bare), pc.less_equal(
            pc.subtract(pc.binary_length(chunks), pc.binary_length(bare)), 1)).to_numpy(zero_copy_only=False)
        rest = np.flatnonzero(~one_piece)
        seen: dict[str, int] = {}
        used, counts = [], []
        find = regex.compile(PATTERN).findall
        for chunk in chunks.take(pa.array(rest)).to_pylist():
            pieces = find(chunk)
            counts.append(len(pieces))
            used += [seen.setdefault(piece, len(seen)) for piece in pieces]
        words = chunks.filter(pa.array(one_piece)).cast(pa.large_binary())
        solved = self.solve(pa.concat_arrays([words, pa.array([p.encode() for p in seen], pa.large_binary())]))
        found = solved.slice(len(words)).take(pa.array(used, pa.int64()))
        ends = offsets_of(found)[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        solved = pa.concat_arrays([solved.slice(0, len(words)), lists_of(found.flatten(), np.diff(ends))])
        place = np.empty(len(chunks), np.int64)
        place[one_piece], place[rest] = np.arange(len(words)), len(words) + np.arange(len(rest))
        lists = solved.take(pa.array(place[codes]))
        return lists.flatten().to_numpy(zero_copy_only=False), offsets_of(lists)[offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The bytes of all texts in a row, and the offsets of each text's bytes.

        Ids are cut into runs of ``DECODE_RUN``, and each distinct run is decoded once.
        """
        nth = np.arange(len(ids)) - np.repeat(offsets[:-1], np.diff(offsets))
        fresh = np.append(nth % DECODE_RUN == 0, True)
        starts = np.flatnonzero(fresh)
        raw = pa.py_buffer(np.ascontiguousarray(ids, np.int32))
        runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1,
                                                [None, pa.py_buffer(starts.astype(np.int64) * 4), raw])
        coded = runs.dictionary_encode()
        values = np.frombuffer(joined_bytes(coded.dictionary, pa.array(np.arange(len(coded.dictionary))))[0], np.int32)
        sizes = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) // 4
        self.load("runs", run=np.arange(len(sizes), dtype=np.int32), ids=lists_of(values, sizes))
        texts = map(bytes.fromhex, self.sql.sql(DECODE_RUNS).to_arrow_table().column(0).to_pylist())
        joined, ends = joined_bytes(pa.array(texts, pa.large_binary()), coded.indices)
        return joined, ends[np.searchsorted(starts, offsets)]


def lists_of(values, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """Batches in parts that bound a task's memory; what a part has used goes back to the system."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
            pa.default_memory_pool().release_unused()


def offsets_of(lists: pa.Array) -> np.ndarray:
    lengths = np.asarray(lists.value_lengths().fill_null(0), np.int64)
    return np.concatenate([[0], np.cumsum(lengths)])


def joined_bytes(values: pa.Array, picked: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The picked values one after another, and the offset of each."""
    taken = values.take(picked)
    if len(taken) == 0:
        return memoryview(b""), np.zeros(1, np.int64)
    _, where, data = taken.buffers()
    return memoryview(data or b""), np.frombuffer(where, np.int64)[: len(taken) + 1]


def distinct_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Texts cut at places where a piece always begins.

    These are a space that a visible character follows, and an ASCII mark or digit after an ASCII letter.

    Returns a code for each chunk, the offsets of each text's chunks, and the distinct chunks.
    """
    _, where, data = texts.buffers()
    bounds = np.frombuffer(where, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0]: bounds[-1]]
    bounds = bounds - bounds[0]
    if len(raw) == 0:
        return np.zeros(0, np.int64), bounds, pa.array([], pa.large_string())
    fresh = np.zeros(len(raw) + 1, bool)
    fresh[:-2] = (raw[:-1] == 32) & ~MAY_BE_BLANK[raw[1:]]
    fresh[1:-1] |= IS_LETTER[raw[:-1]] & IS_MARK[raw[1:]]
    fresh[bounds] = True
    starts = np.flatnonzero(fresh)
    chunks = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(raw))
    coded = chunks.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(starts, bounds), coded.dictionary


@lru_cache(maxsize=2)
def codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines)


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's lines; by default the multilingual file in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """doc_id and the token ids of each row's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, offsets = codec(rank_lines).encode(text_array(batch, "text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """doc_id and the text that each row's token ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lists = batch.column(1).fill_null([])
            data, ends = codec(rank_lines).decode(lists.flatten().to_numpy(zero_copy_only=False), offsets_of(lists))
            texts = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])
    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, rank_lines: bytes, with_ids: bool = False) -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 digests of the encoded ids and of the bytes decoded from them.

    The digests tell whether two corpora or two versions of a tokenizer agree without
    keeping the ids; ``with_ids`` adds them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in slices(batches):
            own = codec(rank_lines)
            texts = text_array(whole, "text")
            ids, offsets = own.encode(texts)
            listed, ends = joined_bytes(own.decimal, pa.array(ids))
            ends = ends[offsets]
            of_ids = [hashlib.sha256(listed[a: max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            data, ends = own.decode(ids, offsets)
            of_text = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            columns = {"doc_id": whole.column(0), "n_tokens": pa.array(np.diff(offsets)),
                       "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_text, pa.string())}
            if with_ids:
                columns["ids"] = lists_of(ids, np.diff(offsets))
            yield pa.RecordBatch.from_pydict(columns)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of all documents."""
    return round_trip(read_table(spark, data_dir, "documents"), read_ranks())
