"""Groups of documents whose sets of word n-grams are alike (Jaccard similarity), without all pairs.

Two sets that are alike enough share a member among the first few of each, in whatever order all
members are put. So documents meet at the members of their prefixes in a first order, where
members that many documents have come last. Pairs whose marks show that too much is only in one
of the sets are left out before any text moves. The others must share prefix members in two further
orders as well before their whole sets are compared.

Equal sets count as one document. A member that many similar documents share would give all their
pairs, so the search has two rounds:

1. At each shared member, all documents are compared with the first of them. The links found form groups.
2. Pairs that share a member but are in different groups are compared too, where more than two documents have it.

In both, a pair counts only where the member stands early enough in both sets for their sizes.

What round 1 leaves out, round 2 finds, and pairs within a group add nothing to the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costflow.llm import hashes, tables
from costflow.llm.components import components

LOWER = np.arange(256, dtype="uint8") + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype("uint8")
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: At most so many common members are put last. Any choice gives a valid order and the same result;
#: it only keeps small the groups of documents that meet at a member.
MOST_COMMON = 1_000_000
#: A member is counted in a batch where at least this many documents have it, and is common from this sum on.
COUNTED_FROM, COMMON_FROM = 2, 4


#: Texts whose sets are held at the same time.
TEXTS = 2000


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS))


def ngram_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word windows; a shorter text is one window."""
    data, rows = hashes.text_bytes(column)
    sets = []
    for first, behind in hashes.slices(rows):
        some = LOWER[data[rows[first] : rows[behind]]]
        words, at = hashes.word_hashes(some, rows[first : behind + 1] - rows[first], SPACES)
        grams = hashes.windows(words, size)
        for a, b in zip(at, at[1:]):
            sets.append(np.unique(grams[a : b - size + 1] if b - a >= size else hashes.windows(words[a:b], max(1, b - a))))
    return sets


def prefix_length(n: int, percent: int) -> int:
    return n - -(-percent * n // 100) + 1


def prefix(members: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The members that come first in one of several random orders."""
    p = prefix_length(len(members), percent)
    keys = hashes.mix(members ^ np.uint64(order))
    return members if p >= len(members) else members[np.argpartition(keys, p - 1)[:p]]


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share prefix members in both further orders and then enough of all members."""
    for order in (1, 2):
        if not np.isin(prefix(x, order, percent), prefix(y, order, percent)).any():
            return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def marks(members: np.ndarray) -> np.ndarray:
    """For each of at least as many places as there are members, a bit: whether an odd number of them fall there.

    The number of places is a power of two.
    """
    places = max(64, 1 << (len(members) - 1).bit_length())
    at = (members & np.uint64(places - 1)).astype("int64")
    return np.packbits(np.bincount(at, minlength=places) % 2 == 1)


def differing_marks(x: np.ndarray, y: np.ndarray) -> int:
    """How many bits of two sets' marks differ: no more than there are members in only one of the sets.

    A member of both changes both alike. The longer marks are folded to what they are for fewer places.
    """
    if len(x) < len(y):
        x, y = y, x
    x = np.bitwise_xor.reduce(x.reshape(-1, len(y)), axis=0)
    return int(np.unpackbits(x ^ y).sum())


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, the number of n-grams, a hash of their set and its marks; a batch's first row also has its common members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            sets = ngram_sets(batch.column("text"), size)
            members, n = np.unique(_short(np.concatenate([*sets, np.zeros(0, "uint64")])), return_counts=True)
            common = pa.StructArray.from_arrays([pa.array(x[n >= COUNTED_FROM]) for x in (members, n)], names=["member", "n"])
            ends = np.full(len(sets) + 1, len(common), "int32")
            ends[0] = 0
            columns = {
                "doc_id": batch.column("doc_id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "sum": pa.array(np.array([s.sum(dtype="uint64") for s in sets], "uint64").view("int64")),
                "marks": pa.array([marks(s).tobytes() for s in sets], pa.binary()),
                "common": pa.ListArray.from_arrays(ends, common),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, "doc_id long, n long, sum long, marks binary, common array<struct<member:long,n:long>>")


def _short(members: np.ndarray) -> np.ndarray:
    """48 bits are enough to meet by; whole hashes are compared later."""
    return (members >> np.uint64(16)).view("int64")


def _prefix_rows(docs: DataFrame, size: int, percent: int, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """(member, doc_id, n, at) for the prefix of each set of n members in the first order; at counts from 0.

    Equal sets in a batch count once. ``common`` is in ascending order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            ids, seen, rows = batch.column("doc_id").to_numpy(), set(), []
            for doc, s in zip(ids, ngram_sets(batch.column("text"), size)):
                key = (len(s), int(s.sum(dtype="uint64")))
                if not len(s) or key in seen:
                    continue
                seen.add(key)
                p, first = prefix_length(len(s), percent), _short(s)
                if len(common):
                    i = np.minimum(np.searchsorted(common, first), len(common) - 1)
                    how_common = np.where(common[i] == first, counts[i], 0)
                    if how_common.any():
                        first = first[np.argsort(how_common, kind="stable")]
                rows.append((first[:p], np.full(p, doc), np.full(p, len(s), "int32"), np.arange(p, dtype="int32")))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], names=["member", "doc_id", "n", "at"])

    return docs.mapInArrow(run, "member long, doc_id long, n int, at int")


def _verified(docs: DataFrame, profiles: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are alike."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            n, m, x, y = (batch.column(c).to_pylist() for c in ("a_n", "b_n", "a_marks", "b_marks"))
            differ = np.array([differing_marks(np.frombuffer(s, "uint8"), np.frombuffer(t, "uint8")) for s, t in zip(x, y)])
            # Alike sets have at most this share of their members in only one of them.
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * differ <= (100 - percent) * np.add(n, m)))

    for c in "ab":
        pairs = pairs.join(profiles.select(F.col("doc_id").alias(c), F.col("n").alias(f"{c}_n"), F.col("marks").alias(f"{c}_marks")), c)
    pairs = tables.stored(pairs.select("a", "b", "a_n", "b_n", "a_marks", "b_marks").mapInArrow(near, "a long, b long"), "pairs")
    wanted = tables.stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = tables.stored(docs.join(wanted, "doc_id"), "texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            x, y = (ngram_sets(batch.column(c), size) for c in ("x", "y"))
            yield batch.select(["a", "b"]).filter(pa.array([alike(s, t, percent) for s, t in zip(x, y)], pa.bool_()))

    both = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
    both = both.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a")
    return tables.stored(both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long"), "alike")


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a column key that no two rows share: the doc_id, where no other row has it.

    Of the rows with one doc_id, one has it as its key. The others, and those without a doc_id, get numbers
    above all ids; rows are numbered in a written copy for that.
    """
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
    if ids.where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("key", F.col("doc_id").cast("long"))
    rows = tables.stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    ids = rows.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("key")).agg(F.min("row").alias("row"))
    ids = tables.stored(ids, "ids")
    start = max(-1, ids.agg(F.max("key")).first()[0] or 0) + 1
    # Beyond the largest number, as with hashes for ids, the count goes on from the smallest.
    number = F.coalesce(F.try_add(F.lit(start).cast("long"), F.col("row")), F.col("row") + F.lit(-(2**63)))
    return rows.join(ids, "row", "left").withColumn("key", F.coalesce("key", number)).select(*docs.columns, "key")


def similar_groups(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """For each document (doc_id, text): n_shingles, its group's component_id, and the same for equal sets.

    Two documents are linked if ``percent`` of all their different ``size``-word windows are in both.
    component_id is the smallest doc_id that links lead to. Texts without words, null ones included,
    are linked with nothing. Each row counts as a document of its own, by its key from ``with_keys``, where
    a doc_id is null or occurs more than once; such a key is also the component_id of a group without another.
    """
    keyed = with_keys(docs.select("doc_id", "text"))
    groups = keyed_groups(keyed.select(F.col("key").alias("doc_id"), "text"), percent, size)
    others = keyed.where("doc_id IS NULL OR key <> doc_id").select("key", F.col("doc_id").cast("long").alias("own"), F.lit(True).alias("other"))
    named = groups.join(others, F.col("doc_id") == F.col("key"), "left")
    return named.select(F.when(F.col("other"), F.col("own")).otherwise(F.col("doc_id")).alias("doc_id"), "n_shingles", "component_id", "set_id")


def keyed_groups(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """The groups of documents whose doc_id is a long, never null and unique."""
    profiles = tables.stored(_profiles(docs, size), "profiles")
    counts = profiles.select(F.explode("common").alias("c")).groupBy("c.member").agg(F.sum("c.n").alias("n"))
    common = counts.where(F.col("n") >= COMMON_FROM).orderBy(F.desc("n"), "member").limit(MOST_COMMON).toPandas().sort_values("member")
    rows = _prefix_rows(docs, size, percent, common["member"].to_numpy("int64"), common["n"].to_numpy("int64"))

    equal = profiles.where("n > 0").groupBy("n", "sum").agg(F.min("doc_id").alias("set_id"))
    sets = tables.stored(profiles.select("doc_id", "n", "sum").join(equal, ["n", "sum"], "left").select("doc_id", "n", "set_id"), "sets")
    # (member, document, first of the k documents there) wherever at least two meet
    there = Window.partitionBy("member")
    shared = rows.withColumns({"first": F.min(F.struct("doc_id", "n", "at")).over(there), "k": F.count(F.lit(1)).over(there)})
    meets = tables.stored(shared.where("k > 1"), "meets")
    name = sets.where("set_id IS NOT NULL").select("doc_id", "set_id")

    def early(x: str, y: str) -> str:
        """Whether a member stands early enough in both sets.

        Alike sets of n and m members share at least ``least`` of them. So they share one that has
        at least least - 1 members behind it in either set.
        """
        least = f"ceil({percent} * ({x}.n + {y}.n) / (100 + {percent}))"
        return f"{x}.at <= {x}.n - {least} AND {y}.at <= {y}.n - {least}"

    stars = meets.alias("x").where("first.doc_id <> x.doc_id").where(early("x", "first")).select("doc_id", F.col("first.doc_id").alias("other")).distinct()
    stars = stars.join(name.toDF("doc_id", "a"), "doc_id").join(name.toDF("other", "b"), "other").where("a <> b")
    links = _verified(docs, profiles, stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), size, percent)

    grouped = name.join(components(links), F.col("set_id") == F.col("id"), "left").select("doc_id", "set_id", F.coalesce("component", "set_id").alias("g"))
    # Where only two documents meet, the first round has compared them.
    placed = meets.where("k > 2").select("member", "doc_id", "n", "at").join(tables.stored(grouped, "grouped"), "doc_id").drop("doc_id").distinct()
    mixed = (
        placed.groupBy("member", "g").agg(F.count(F.lit(1)).alias("k")).groupBy("member")
        .agg(F.max_by("g", F.struct("k", "g")).alias("largest"), F.count(F.lit(1)).alias("k")).where("k > 1").drop("k")
    )
    # All of a member's documents against those outside its largest group
    placed = tables.stored(placed.join(mixed, "member"), "placed")
    x, y = placed.where("g <> largest").alias("x"), placed.alias("y")
    across = x.join(y, F.expr(f"x.member = y.member AND x.g <> y.g AND (y.g = y.largest OR x.set_id < y.set_id) AND {early('x', 'y')}"))
    across = across.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    groups = components(links.union(_verified(docs, profiles, across, size, percent)))
    return sets.join(groups, F.col("set_id") == F.col("id"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "set_id", "doc_id").alias("component_id"), "set_id"
    )


def corpus_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents of the whole corpus."""
    return similar_groups(tables.read(spark, root, "documents", "doc_id", "text")).drop("set_id")
