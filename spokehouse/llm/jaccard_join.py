"""Near-duplicate documents by a prefix-tree join on word shingles.

Every document is the set of its five-word shingles, in one global order: common shingles
first, rare ones last. Similar sets share many of their rare shingles. How many documents have each of
these is counted, and only documents that share enough, apart from the most common ones, become
candidates; a passage that unlike documents quote brings none of them together. Candidates are stored
in a trie, so that documents which begin alike share one partial overlap, and subtrees whose
remaining lengths cannot reach the similarity are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.textops import hash_words, mix, shingles, slices
from spokehouse.operators.graph import link_components
from spokehouse.session import new_run_folder

WIDTH = 5
EXTRA = 8  # percent of a set that is looked at beyond the shingles of which similar sets share one
SKETCH_BITS = 20
KEY_BITS = 48  # of a shingle's hash, to move less data; a chance match costs one comparison
TRIE_ITEMS = 200_000
PAIRS_PER_MEMBER = 20
ANY_SIZE = 1 << 40
MEMBER = ["doc", "n", "most", "begin"]


def document_sets(part: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    hashes, bounds, _, _ = hash_words(part["text"])
    return shingles(hashes, bounds, width)


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """How common each shingle is, by the upper bits of its hash; 0 for all but common ones.

    Each task reports the places of its sketch that stand far above the average. The sketch has
    a fixed size. It only orders the shingles, so its errors cost time but never a link.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = np.concatenate([np.zeros(0, np.uint64), *document_sets(part, width)])
                counts += np.bincount((found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
        places = np.flatnonzero(counts > 3 * counts.mean() + 3)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(counts[places])], names=["place", "n"])

    sums = docs.select("text").mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n")).collect()
    sketch = np.zeros(1 << SKETCH_BITS, np.int64)
    for place, n in sums:
        sketch[place] = n
    return sketch


def in_order(found: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """A set in the global order: common shingles first, ties by hash."""
    common = sketch[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
    return found[np.argsort(-common, kind="stable")] if common.any() else found


def shared_at_least(size: int) -> int:
    """How many of the rare shingles of a set of this size similar sets have in common."""
    return max(size * EXTRA // 100, 1)


def rare_keys(docs: DataFrame, sketch: np.ndarray, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, spare, begin, keys): the rare shingles of each document.

    Two similar sets share ``shared_at_least`` of these, for the smaller of both. ``spare`` is how many a
    document can ignore and still share one with any similar set. Equal sets have equal ``set_key``. The
    larger ``begin``, the later the keys begin in the global order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = document_sets(part, width)
                least = [-(-percent * len(s) // 100) for s in sets]
                keys = [in_order(s, sketch)[max(n - shared_at_least(len(s)), 0):] for s, n in zip(sets, least)]
                places = [int(k[0] >> np.uint64(64 - SKETCH_BITS)) if len(k) else 0 for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                     pa.array([shared_at_least(n) - 1 for n in least], pa.int32()),
                     pa.array([place - (int(sketch[place]) << SKETCH_BITS) for place in places], pa.int64()),
                     pa.array([(k >> np.uint64(64 - KEY_BITS)).view(np.int64) for k in keys], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "spare", "begin", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key long, spare int, begin long, keys array<long>")


def telling_keys(keyed: DataFrame, percent: int) -> DataFrame:
    """(doc, n, most, begin, key): the keys by which similar documents are sure to meet, with the documents'
    sizes and what ``can_be_similar`` needs.

    Of the keys that a document shares with others, as many as it can spare are left out, the most common
    first. A document that shares no more than these is similar to none. ``most`` is the largest size of a
    similar set that lacks the keys which only this document has: sets of n and m shingles must share
    p(n + m) / (100 + p) of them.
    """
    keys = keyed.select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ranked = keys.join(shared, "key").groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("found"))
    about = keyed.groupBy(F.col("doc_id").alias("doc")).agg(
        F.min("spare").alias("spare"), F.min("n_shingles").alias("n"), F.max("begin").alias("begin"),
        F.min(F.size("keys")).alias("keys"), (F.min("set_key") == F.max("set_key")).alias("one_text"))
    kept = ranked.join(about, "doc").where(F.size("found") > F.col("spare"))
    own = F.greatest(F.col("keys") - F.size("found"), F.lit(0))
    most = F.floor((F.col("n") - own) * (100 + percent) / percent) - F.col("n")
    return kept.select("doc", "n", F.when(F.col("one_text"), most).otherwise(F.lit(ANY_SIZE)).alias("most"), "begin", F.explode(
        F.slice("found", 1, F.size("found") - F.col("spare"))).alias("k")).select(*MEMBER, "k.key")


def can_be_similar(percent: int) -> Column:
    """Whether a document and a hub can be similar by their sizes and own keys.

    If the keys of one set begin later, each of them that the other set holds is a key there, too. So the
    other set lacks all keys that only the first one has, and must not be larger than its ``most``.
    """
    lacking = "(hub_begin < begin AND hub_n > most) OR (begin < hub_begin AND n > hub_most)"
    return (F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * percent) & ~F.expr(lacking)


def of_possible_size(members: DataFrame) -> DataFrame:
    """The members of keys but for those that can be similar to no other member of their key: all members
    are too large for them and for those whose keys begin later."""
    least = members.groupBy("key").agg(F.min("n").alias("_least"))
    sized = members.join(least, "key")
    last = sized.where("most >= _least").groupBy("key").agg(F.max("begin").alias("_last"))
    return sized.join(last, "key").where("most >= _least OR begin <= _last").select(*members.columns)


def without_equal_keys(members: DataFrame) -> DataFrame:
    """One key for all that the same documents have, such as those of one passage; none that only one has."""
    signs = members.groupBy("key").agg(F.count("*").alias("c"), F.bit_xor(F.xxhash64("doc")).alias("x"),
                                       F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("y")).where("c > 1")
    return members.join(signs.groupBy("c", "x", "y").agg(F.min("key").alias("key")).select("key"), "key").select(*members.columns)


def ordered_sets(docs: DataFrame, sketch: np.ndarray, width: int) -> DataFrame:
    """(doc_id, items): the whole set of each document in the global order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = document_sets(part, width)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array([in_order(s, sketch).tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "items"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, items binary")


class Trie:
    """Sets in global order, stored by their shared beginnings."""

    __slots__ = ("children", "shortest", "longest", "ids")

    def __init__(self) -> None:
        self.children: dict[int, Trie] = {}
        self.shortest, self.longest = 1 << 60, 0
        self.ids: list[int] = []

    def add(self, doc_id: int, items: list[int]) -> None:
        node, size = self, len(items)
        for item in items:
            node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
            below = node.children.get(item)
            if below is None:
                below = node.children[item] = Trie()
            node = below
        node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
        node.ids.append(doc_id)

    def similar(self, items: list[int], percent: int) -> list[int]:
        """The ids of stored sets whose similarity to ``items`` is at least ``percent`` / 100.

        Each node is met with the overlap of the path to it. A subtree is left out if neither its
        longest set has enough items to come nor the given set enough for the shortest.
        """
        rank, size, found = {item: at for at, item in enumerate(items)}, len(items), []
        stack = [(self, 0, 0, size)]
        while stack:
            node, depth, overlap, left = stack.pop()
            if node.ids and overlap * (100 + percent) >= percent * (size + depth):
                found.extend(node.ids)
            for item, below in node.children.items():
                at = rank.get(item)
                same, rest = (overlap, left) if at is None else (overlap + 1, size - at - 1)
                if ((same + below.longest - depth - 1) * (100 + percent) >= percent * (size + below.longest)
                        and (same + rest) * (100 + percent) >= percent * (size + below.shortest)):
                    stack.append((below, depth + 1, same, rest))
        return found


def possible_pairs(pairs: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, doc) that share as many keys as similar sets of their sizes must.

    Similar sets of n and m shingles share p(n + m) / (100 + p) of them. Those that are not among the keys
    of one set are no more than its other shingles, and the keys of the set whose keys begin later in the
    global order hold the rest, which are keys of the other set, too. Keys are shortened to 31 bits.
    """
    def side(name: str, size: str, keys: str) -> DataFrame:
        return keyed.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(size), F.col("short_keys").alias(keys))

    both = pairs.join(side("doc", "n", "k"), "doc").join(side("hub", "m", "l"), "hub")
    overlap = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    needed = overlap - F.greatest(F.col("n") - F.size("k"), F.col("m") - F.size("l"))
    merged = F.size("k") - F.size(F.array_distinct("k"))  # keys that became equal when shortened
    shared = F.size(F.array_intersect("k", "l")) + merged
    alike = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    return both.where(alike).where(shared >= needed).select("hub", "doc").distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (hub, doc) whose sets are similar enough, as links (a, b)."""
    def match(hub: int, items: bytes, trie: Trie) -> list[tuple[int, int]]:
        return [(hub, other) for other in trie.similar(np.frombuffer(items, np.uint64).tolist(), percent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs = np.array(batch["hub"])
            links, trie, stored, last = [], Trie(), 0, None
            for row in np.argsort(hubs, kind="stable").tolist():
                items = np.frombuffer(batch["items"][row].as_py(), np.uint64).tolist()
                if last is not None and (hubs[row] != hubs[last] or stored + len(items) > TRIE_ITEMS):
                    links += match(int(hubs[last]), batch["hub_items"][last].as_py(), trie)
                    trie, stored = Trie(), 0
                trie.add(batch["doc"][row].as_py(), items)
                stored, last = stored + len(items), row
            if last is not None:
                links += match(int(hubs[last]), batch["hub_items"][last].as_py(), trie)
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.int64()),
                                              pa.array([b for _, b in links], pa.int64())], names=["a", "b"])

    docs = sets.select(F.col("doc_id").alias("doc"), "items")
    hubs = sets.select(F.col("doc_id").alias("hub"), F.col("items").alias("hub_items"))
    return pairs.join(docs, "doc").join(hubs, "hub").select(
        "hub", "doc", "items", "hub_items").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns doc_id, n_shingles and component_id, the smallest id that a document is linked with,
    over any number of links. A text with fewer than ``width`` words has its whole sequence as
    one shingle; one that is NULL or has no words has none and is linked with nothing. Rows
    with equal ids are returned once each. Other columns are not used.

    Links are found exactly. Of documents with equal sets only one is compared. For each key, one
    document is compared with all others that have it, then another, until the remaining pairs of
    documents that are not yet connected are few, or hardly fewer than before. These are compared one
    by one. A large group of copies is thus joined in time that grows with its size, not with its pairs.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "jaccard")
    sketch = common_shingles(docs, width)
    rare_keys(docs, sketch, width, percent).write.parquet(f"{folder}/keys")
    keyed = spark.read.parquet(f"{folder}/keys")
    first = keyed.where("n_shingles > 0").groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first"))
    first.write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    again = keyed.select("doc_id", "n_shingles", "set_key").join(first, ["n_shingles", "set_key"]).where("doc_id <> first")
    again.select("doc_id").write.parquet(f"{folder}/again")
    distinct = keyed.where("doc_id IS NOT NULL").join(spark.read.parquet(f"{folder}/again"), "doc_id", "left_anti")
    telling_keys(distinct, percent).write.parquet(f"{folder}/telling")
    without_equal_keys(of_possible_size(spark.read.parquet(f"{folder}/telling"))).write.parquet(f"{folder}/members-0")
    members = spark.read.parquet(f"{folder}/members-0")

    # Whole sets are needed for documents with candidates only, and written once.
    members.select(F.col("doc").alias("doc_id")).distinct().write.parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    short = F.transform("keys", lambda key: F.shiftrightunsigned(key, KEY_BITS - 31).cast("int"))
    keyed.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", "n_shingles", short.alias("short_keys")).write.parquet(f"{folder}/short")
    ordered_sets(docs.join(ids, "doc_id", "left_semi"), sketch, width).write.parquet(f"{folder}/sets")
    short_keys, sets = spark.read.parquet(f"{folder}/short"), spark.read.parquet(f"{folder}/sets")

    links, turn, last, before = None, 0, False, float("inf")
    while not last:
        if turn:
            # Only keys whose documents are not all connected can still give a link.
            labels = link_components(links)
            named = members.join(labels, F.col("doc") == F.col("_node"), "left").select(
                "key", *MEMBER, F.coalesce("_root", "doc").alias("root"))
            parted = named.groupBy("key").agg(F.min("root").alias("l"), F.max("root").alias("h")).where("l < h")
            named.join(parted.select("key"), "key").write.parquet(f"{folder}/members-{turn}")
            members = spark.read.parquet(f"{folder}/members-{turn}")
            by_root = members.groupBy("key", "root").agg(F.count("*").alias("c"))
            per_key = by_root.groupBy("key").agg(F.sum("c").alias("c"), F.sum(F.col("c") * F.col("c")).alias("same"))
            rows, open_pairs = per_key.agg(F.sum("c"), F.sum((F.col("c") * F.col("c") - F.col("same")) / 2)).first()
            if not rows:
                break
            # A turn pays only while it connects many documents; what it leaves is compared pair by pair.
            last = open_pairs <= PAIRS_PER_MEMBER * max(rows, 100_000) or 2 * open_pairs > before
            before = open_pairs
        if last:
            other = members.select("key", F.col("root").alias("_r"), F.col("doc").alias("hub"), *[
                F.col(c).alias(f"hub_{c}") for c in MEMBER[1:]])
            met = members.join(other, "key").where("hub < doc AND root <> _r")
        else:
            # The document with the fewest shingles of its own is the likeliest to be similar to the others.
            order = F.struct((F.col("most") / F.col("n")).alias("o"), F.xxhash64("doc").alias("h"), *MEMBER)
            hubs = members.groupBy("key").agg(F.max(order).alias("hub")).select(
                "key", F.col("hub.doc").alias("_hub"), *[F.col(f"hub.{c}").alias(f"hub_{c}") for c in MEMBER[1:]])
            met = members.join(hubs, "key").where("doc <> _hub").withColumnRenamed("_hub", "hub")
            members = met.select("key", *MEMBER)
        met = met.where(can_be_similar(percent))
        possible_pairs(met.select("hub", "doc").distinct(), short_keys, percent).write.parquet(f"{folder}/pairs-{turn}")
        pairs = spark.read.parquet(f"{folder}/pairs-{turn}")
        similar_pairs(pairs, sets, percent).write.parquet(f"{folder}/links/turn={turn}")
        links = spark.read.parquet(f"{folder}/links").select("a", "b")
        turn += 1
    roots = first.join(link_components(links), F.col("first") == F.col("_node"), "left").select(
        "n_shingles", "set_key", F.coalesce("_root", "first").alias("component_id"))
    return keyed.join(roots, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
