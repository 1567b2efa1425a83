"""Near-duplicate groups of documents through an inverted join over MinHash signatures.

Every distinct shingle set gets a signature of ``n_hashes`` coordinates.  Sets are posted
under (coordinate, value) pairs, and two sets are a candidate pair when they agree on at
least ``min_matches`` coordinates.  Such a pair must share one of its rarest
``n_hashes - min_matches + 1`` values, so only that prefix is posted, and sets that share
fewer than ``min_matches`` values with anyone are skipped altogether.

A large posting list isn't expanded into pairs.  Each member is compared with the list's
most central member, its pivot.  Those that aren't linked to it are then compared with a few of
those that are, which leaves few members outside a dense group (see ``gathered``).  Two
similar members that aren't both inside must differ from it in the same shingles, and by more of them the further they are from it.
So a second inverted join, over (pivot, differing shingle), finds the remaining pairs and
keeps only those that share enough differences.  No link between components is lost, and a
cloud of copies at the edge of the threshold stays cheap.  All links are confirmed on the
full sets of shingles.

Defined results: a text without words is linked with nothing and is its own component;
equal texts always share a component; rows with a repeated id are judged by their own
texts; a null id is never the smallest of a component that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.llm.common import small_or_shuffled, split_words, text_array, written
from cartwright.sources.tables import read_table

SHINGLE_WORDS = 3
#: Two sets at a similarity of 0.85 agree on fewer than 16 of 32 coordinates about once in two million.
#: At 0.8 that holds for fewer than 13.
N_HASHES, MIN_MATCHES = 32, 16
MARK_BITS = 2048
#: Members outside a pivot's group are compared with at most so many inside it.
HELPERS = 8

SIGNATURE_SCHEMA = ("doc_id long, text_hash long, n_shingles long, set_key binary, "
                    "signature array<int>")


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The distinct 64-bit shingle hashes of each text, sorted."""
    codes, offsets, words = split_words(texts, lower=True)
    word_hash = np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()),
                            np.uint64, len(words))[codes]
    out = []
    mix = np.uint64(0x9E3779B97F4A7C15)
    for a, b in zip(offsets[:-1], offsets[1:]):
        own = word_hash[a:b]
        if len(own) == 0:
            out.append(own)
            continue
        size = min(width, len(own))
        total = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            total = (total ^ own[i: len(own) - size + 1 + i]) * mix
            total ^= total >> np.uint64(29)
        out.append(np.unique(total))
    return out


def signatures(n_hashes: int, width: int, seed: int = 7):
    """A mapInArrow function from (doc_id, text_hash, text) to ``SIGNATURE_SCHEMA`` rows."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 2**63, n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, n_hashes, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = shingle_hashes(text_array(batch, "text"), width)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                signature: list = [None] * len(sets)
                if len(full):
                    flat = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    least = np.stack([np.minimum.reduceat(flat * f + s, starts)
                                      for f, s in zip(factors, shifts)], axis=1)
                    values = (least ^ (least >> np.uint64(32))).astype(np.uint32).view(np.int32)
                    for i, row in zip(full, values):
                        signature[i] = row
                keys = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(sizes), pa.array(keys, pa.binary()),
                     pa.array(signature, pa.list_(pa.int32()))],
                    names=["doc_id", "text_hash", "n_shingles", "set_key", "signature"])
    return run


def compare(percent: int, width: int):
    """A mapInArrow function that compares the full sets of pairs of texts (a, b, text_a, text_b).

    ``differing`` has the shingles that only one of the two has, a's own first, as far as a text
    that is similar to a must share one of them (see ``remaining_pairs``).  ``marks`` is a bitmap
    of all of them by hash, and ``doubled`` says how many fell on a bit that was taken.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, np.zeros(0, np.uint64)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                b, text_b = batch.column(1).to_pylist(), batch.column(3)
                linked, sizes, apart, doubled, marks, differing = [], [], [], [], [], []
                for i, own in enumerate(shingle_hashes(text_array(batch, "text_a"), width)):
                    if b[i] != last:
                        last = b[i]
                        pivot = shingle_hashes(pa.array([text_b[i].as_py()], pa.large_string()), width)[0]
                    added = np.setdiff1d(own, pivot, assume_unique=True)
                    both = len(own) - len(added)
                    apart.append(len(own) + len(pivot) - 2 * both)
                    linked.append(100 * both >= percent * (len(added) + len(pivot)))
                    most = len(own) * (100 - percent) // percent + 1
                    others = np.concatenate([added, np.setdiff1d(pivot, own, assume_unique=True)])
                    differing.append(others[:most].view(np.int64))
                    bits = np.zeros(MARK_BITS, bool)
                    bits[others % np.uint64(MARK_BITS)] = True
                    marks.append(np.packbits(bits).view(np.int64))
                    doubled.append(len(others) - int(bits.sum()))
                    sizes.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int32()),
                     pa.array(apart, pa.int32()), pa.array(doubled, pa.int32()),
                     pa.array(marks, pa.list_(pa.int64())), pa.array(differing, pa.list_(pa.int64()))],
                    names=["a", "b", "linked", "size", "apart", "doubled", "marks", "differing"])
    return run


COMPARED_SCHEMA = ("a binary, b binary, linked boolean, size int, apart int, doubled int, marks array<long>, "
                   "differing array<long>")


def compared(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs of set keys (a, b) with whether their full sets are similar, and how a differs from b."""
    pairs = written(pairs, "dedup-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    wanted = small_or_shuffled(written(
        wanted.join(classes, "set_key").select("set_key", "first.doc_id", "first.text_hash"), "dedup-wanted"))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    same = keyed["doc_id"].eqNullSafe(wanted["doc_id"]) & (keyed["text_hash"] == wanted["text_hash"])
    texts = written(keyed.join(wanted, same).select("set_key", "text").dropDuplicates(["set_key"]),
                    "dedup-texts")
    joined = (pairs.join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))
    return written(joined.mapInArrow(compare(percent, width), COMPARED_SCHEMA), "dedup-compared")


def remaining_pairs(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar among members of one pivot, of which one at least isn't linked to it.

    Let x and y differ from the pivot in p and q shingles, and from each other in at most d.
    They then share at least (p + q - d) / 2 of those shingles.  From the first that they share,
    at positions i and j, there are at most min(p - i, q - j) left.  Nor can they share more than
    the bits that both have set and the shingles that have no bit of their own.
    """
    entry = stars.select("b", "a", "linked", F.posexplode("differing").alias("at", "shingle"))
    often = entry.groupBy("b", "shingle").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked"))
    entry = entry.drop("linked").join(often.where("n > 1 and not all_linked").select("b", "shingle"), ["b", "shingle"])
    entry = entry.join(stars.drop("differing"), ["b", "a"])
    x, y = (entry.select("b", "shingle", *(F.col(c).alias(f"{side}_{c}") for c in
                                           ("a", "linked", "size", "apart", "at", "doubled", "marks"))) for side in "xy")
    needed = f"x_apart + y_apart - {100 - percent} * (x_size + y_size) / {100 + percent}"
    common = "aggregate(zip_with(x_marks, y_marks, (x, y) -> bit_count(x & y)), 0, (sum, n) -> sum + n)"
    similar = (F.expr("x_a > y_a and not (x_linked and y_linked)")
               & F.expr(f"2 * least(x_apart - x_at, y_apart - y_at) >= {needed}")
               & F.expr(f"2 * ({common} + least(x_doubled, y_doubled)) >= {needed}"))
    return (x.join(y, (x["b"] == y["b"]) & (x["shingle"] == y["shingle"]) & similar)
            .select(F.col("x_a").alias("a"), F.col("y_a").alias("b")).distinct())


def gathered(stars: DataFrame, classes: DataFrame, docs: DataFrame, percent: int, width: int,
             n_hashes: int) -> tuple[DataFrame, DataFrame]:
    """``stars`` with ``linked`` true for all members known to hang together with their pivot, and the links found.

    In a cloud of near copies half of the members may lie too far from the pivot, but each of them is
    similar to many that don't.  Each is compared with at most ``HELPERS`` of those whose signatures
    make a link likely, so the work grows with the members, not with their pairs.  What this misses is
    left for ``remaining_pairs``.
    """
    bucket = F.pmod(F.xxhash64("a"), F.lit(HELPERS))
    helpers = stars.where("linked").groupBy("b", bucket.alias("bucket")).agg(F.min("a").alias("helper")).drop("bucket")
    asked = written(stars.where("not linked").select("b", "a").join(helpers, "b"), "dedup-asked")
    likely = agreeing(asked.select("a", F.col("helper").alias("b")).distinct(), classes, n_hashes * (percent - 8) // 100)
    links = compared(likely, classes, docs, percent, width).where("linked").select("a", "b")
    reached = asked.join(links.withColumnRenamed("b", "helper"), ["a", "helper"]).select(
        "b", "a", F.lit(True).alias("reached")).distinct()
    inside = stars.join(reached, ["b", "a"], "left").withColumn("linked", F.coalesce("reached", "linked")).drop("reached")
    return written(inside, "dedup-stars"), links


def agreeing(pairs: DataFrame, classes: DataFrame, min_matches: int) -> DataFrame:
    """The pairs whose signatures agree on at least ``min_matches`` coordinates."""
    sides = [classes.select(F.col("set_key").alias(k), F.col("signature").alias(f"signature_{k}")) for k in "ab"]
    equal = F.expr("size(filter(zip_with(signature_a, signature_b, (x, y) -> x = y), same -> same))")
    return pairs.join(sides[0], "a").join(sides[1], "b").where(equal >= min_matches).select("a", "b")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root), roots included.

    Alternates star contractions towards larger and smaller neighbours until nothing
    changes.  Every round is written, so no lineage grows and nothing is collected.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("low").alias("root"))).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        small = (small.select("node", F.col("low").alias("root"))
                 .union(small.select(F.col("root").alias("node"), F.col("low").alias("root")))
                 .where("node != root").distinct())
        links = written(small, "dedup-round")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.union(links.select("root", "root").distinct())


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = SHINGLE_WORDS,
                    n_hashes: int = N_HASHES, min_matches: int = MIN_MATCHES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, text_hash, component.

    ``docs`` needs doc_id and text.  ``component_id`` is the smallest doc_id that can be
    reached over links of ``percent`` / 100 similarity or more; ``kept`` marks its rows.
    ``component`` tells components apart even where ids are null or repeated.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = written(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                   .mapInArrow(signatures(n_hashes, width), SIGNATURE_SCHEMA), "dedup-signatures")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    classes = written(rows.where("n_shingles > 0").groupBy("set_key")
                      .agg(F.min(order).alias("first"), F.first("signature").alias("signature")),
                      "dedup-classes")

    coordinate = classes.select("set_key", F.posexplode("signature").alias("at", "value"))
    coordinate = coordinate.select("set_key", (F.col("at") * F.lit(2**32) + F.col("value")).alias("posting"))
    shared = coordinate.groupBy("posting").count().where("count > 1")
    values = F.array_sort(F.collect_list(F.struct("count", "posting"))).alias("shared")
    posted = (coordinate.join(shared, "posting").groupBy("set_key").agg(values, F.sum("count").alias("weight"))
              .where(F.size("shared") >= min_matches)
              .select("set_key", "weight",
                      F.explode(F.expr(f"slice(shared, 1, size(shared) - {min_matches - 1})")).alias("entry"))
              .select("set_key", "weight", "entry.posting"))
    posted = written(posted, "dedup-postings")

    centres = (posted.groupBy("posting").agg(F.max(F.struct("weight", "set_key")).alias("top"))
               .select("posting", F.col("top.set_key").alias("b")))
    stars = (posted.join(centres, "posting").where("set_key != b")
             .select(F.col("set_key").alias("a"), "b").distinct())
    tested = compared(stars, classes, docs, percent, width)
    inside, links = gathered(tested, classes, docs, percent, width, n_hashes)
    rest = agreeing(remaining_pairs(inside, percent), classes, min_matches)
    more = compared(rest, classes, docs, percent, width)
    roots = connected(tested.union(more).where("linked").select("a", "b").union(links))
    grouped = classes.join(roots, classes["set_key"] == roots["node"], "left").select(
        "set_key", F.col("first.doc_id").alias("doc_id"), F.coalesce("root", "set_key").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    member = grouped.join(lowest, "root").select("set_key", "component_id", F.col("root").alias("component"))
    found = rows.join(member, "set_key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash", "component")


def without_near_duplicates(docs: DataFrame, percent: int = 85, width: int = SHINGLE_WORDS,
                            min_matches: int = MIN_MATCHES) -> DataFrame:
    """One row of each group of near copies, with all columns of ``docs``.

    Texts without words stay, apart from rows that repeat both id and text.
    """
    alone = F.struct("doc_id", "text_hash")
    group = F.when(F.col("n_shingles") == 0, F.xxhash64(alone).cast("string").cast("binary")).otherwise(F.col("component"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    chosen = (near_duplicates(docs, percent, width, min_matches=min_matches).groupBy(group.alias("component")).agg(first)
              .select(F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    chosen = small_or_shuffled(written(chosen, "dedup-chosen"))
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    same = docs["doc_id"].cast("long").eqNullSafe(chosen["id"]) & (text_hash == chosen["hash"])
    kept = written(docs.join(chosen, same, "left_semi"), "dedup-kept")
    often = kept.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id"))
    repeated = kept["doc_id"].eqNullSafe(often["id"])
    return (kept.join(often, repeated, "left_anti")
            .union(kept.join(often, repeated, "left_semi").dropDuplicates(["doc_id", "text"])))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, at a similarity of 0.85 over 3-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash", "component")
