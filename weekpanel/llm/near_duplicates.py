"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles; two documents are linked if their
Jaccard similarity is at least ``SIMILARITY``. The join runs in four steps:

1. Documents with the same set form one class, and only the class's smallest id goes on.
2. Chosen paths: in each of ``TREES`` independent trees a document follows ``BRANCHES``
   randomly chosen minwise tokens from every node, so similar documents keep meeting. Nodes
   that are small enough are compared exhaustively on sketches. A large node is compared with
   a few of its documents, the heads: whatever is near enough is tied to a head, and what is so
   close to one that all of its own partners must be tied to it too (the Jaccard distance is a
   metric) leaves the node.
   The rest branches on. The result is a set of loose clusters that no link crosses.
3. Exact links: each document's text goes once to its cluster, where full sets are compared.
   Pairs that are already connected are skipped, so a group of n copies costs about n
   comparisons. A large cluster is dealt over blocks that share some of its documents. Between
   blocks, documents of different components are compared if they share one of their rarest
   shingles, as any two linked documents do. So pages with a common footer cost no more than others.
4. Connected components of the links.

A pair at the threshold shares a small node of at least one tree with probability above
0.99999; that is the only step that could miss a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekpanel.llm.graph import components
from weekpanel.llm.text import mix, shingle_sets, slices
from weekpanel.sources.warehouse import new_run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.75

COORDINATES = 128  # minwise hashes of a document
TREES = 6
BRANCHES = 2
SMALL_NODE = 32
DEPTH = 3
# Estimates on 128 hashes are off by 0.04 on average. If a document is at least 0.62 similar to a
# head, each of its partners is at least 0.37 similar to it (distances add up: 0.38 + 0.25), which
# leaves both estimates three such errors of room.
TIED, CLOSE, ALIKE = 0.25, 0.7, 0.55
HEADS = 8  # documents that stand for a large node
BLOCK = 512  # documents of a cluster that one task compares
SHARED = 16  # documents that all blocks of a cluster have in common, on average

_RANDOM = np.random.default_rng(8)
_FACTOR = _RANDOM.integers(1, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, COORDINATES, dtype=np.uint32)


def sketches(docs: DataFrame) -> DataFrame:
    """Per row: ``id``, set size ``n``, ``fingerprint`` of the set, 128-byte ``sketch`` and the tree ``roots``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TREES * BRANCHES
        for batch in batches:
            ids = batch.column("id")
            for texts in slices(batch.column("text")):
                hashes, offsets = shingle_sets(texts, SHINGLE_WORDS)
                n = np.diff(offsets)
                full = np.flatnonzero(n)
                lows = np.zeros((texts.rows, COORDINATES), np.uint32)
                prints = np.zeros(texts.rows, np.uint64)
                if len(full):
                    short, at = hashes.astype(np.uint32), offsets[full]
                    for k in range(COORDINATES):
                        lows[full, k] = np.minimum.reduceat(short * _FACTOR[k] + _SHIFT[k], at)
                    prints[full] = mix(np.add.reduceat(mix(hashes), at))
                mixed = mix(lows.astype(np.uint64) + (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(texts.first, texts.rows),
                        pa.array(n, pa.int64()),
                        pa.array(prints.view(np.int64)),
                        pa.array([row.tobytes() for row in mixed.astype(np.uint8)], pa.binary()),
                        pa.array(list(mixed[:, :first].view(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["id", "n", "fingerprint", "sketch", "roots"],
                )

    return docs.mapInArrow(sketch, "id long, n long, fingerprint long, sketch binary, roots array<long>")


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _compare_small_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties within nodes; rows come sorted by node, and a node may run on into the next batch."""
    rest = None
    for batch in _with_end(batches):
        table = pa.Table.from_batches([x for x in (rest, batch) if x is not None]).combine_chunks()
        node = table["node"].to_numpy()
        end = len(node) if batch is None else int(np.searchsorted(node, node[-1])) if len(node) else 0
        rest = table.slice(end).combine_chunks().to_batches()[0] if end < len(node) else None
        if end < 2:
            continue
        node, ids = node[:end], table["id"].to_numpy()[:end]
        sketch = _sketch_rows(table["sketch"].slice(0, end))
        label = table["label"].to_numpy()[:end]
        group = np.arange(end)  # equal groups are tied already, and so are equal labels
        a, b = [], []
        for gap in range(1, SMALL_NODE):
            i = np.flatnonzero((node[gap:] == node[:-gap]) & (group[gap:] != group[:-gap]) & (label[gap:] != label[:-gap]))
            if not len(i) and not (node[gap:] == node[:-gap]).any():
                break
            i = i[(sketch[i] == sketch[i + gap]).mean(axis=1) >= ALIKE]
            group[i + gap] = group[i]
            a.append(ids[i])
            b.append(ids[i + gap])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    some = False
    for batch in batches:
        if batch.num_rows:
            some = True
            yield batch
    if some:
        yield None


def _compare_with_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties each document to the heads it resembles, without ties that others imply, and says how alike the nearest one is."""
    for batch in batches:
        if batch.num_rows:
            sketch, heads = _sketch_rows(batch["sketch"]), batch["heads"]
            of = np.repeat(np.arange(len(heads)), np.diff(heads.offsets.to_numpy()))
            ids, others, labels = (heads.flatten().field(name) for name in ("id", "sketch", "label"))
            own, label = batch["id"].to_numpy(), batch["label"].to_numpy()
            alike = (sketch[of] == _sketch_rows(others)).mean(axis=1)
            nearest = np.zeros(len(heads))
            np.maximum.at(nearest, of, alike)
            near = np.flatnonzero((alike >= TIED) & (label[of] != labels.to_numpy()))
            head, of = ids.to_numpy()[near], of[near]
            lowest = np.full(len(heads), np.iinfo(np.int64).max)
            np.minimum.at(lowest, of, head)
            # The tie to its lowest head is enough, unless a document is the first to connect two heads.
            needed = head == lowest[of]
            needed[np.unique(np.stack([lowest[of], head]), axis=1, return_index=True)[1]] = True
            offsets = np.concatenate([[0], np.cumsum(np.bincount(of[needed], minlength=len(heads)))])
            tied_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(head[needed]))
            # The first head that a document is tied to labels it on its way down the tree.
            label = np.where((label == own) & (lowest < np.iinfo(np.int64).max), lowest, label)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["id"], batch["sketch"], pa.array(label), tied_ids, pa.array(nearest)], ["node", "id", "sketch", "label", "tied", "alike"]
            )


def loose_clusters(sets: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``cluster`` of every document that may have a partner; no link crosses clusters."""
    spark = sets.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    roots = sets.select("id", F.explode("roots").alias("node"))
    sizes = roots.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    rows = roots.join(sizes, "node").join(sets.select("id", "sketch", F.col("id").alias("label")), "id")
    ties, small = [], []
    for depth in range(DEPTH + 1):
        rows = kept(rows, f"level-{depth}")
        small.append(rows.where(F.col("size") <= SMALL_NODE).select("node", "id", "sketch", "label"))
        large = rows.where(F.col("size") > SMALL_NODE)
        if large.isEmpty():
            break
        heads = large.groupBy("node", F.pmod(F.xxhash64("id"), F.lit(HEADS)).alias("k")).agg(F.min(F.struct("id", "sketch", "label")).alias("head"))
        heads = heads.groupBy("node").agg(F.collect_list("head").alias("heads"))
        compared = kept(
            large.join(heads, "node").select("node", "id", "sketch", "label", "heads").mapInArrow(_compare_with_heads, "node long, id long, sketch binary, label long, tied array<long>, alike double"),
            f"compared-{depth}",
        )
        ties.append(compared.select(F.col("id").alias("a"), F.explode("tied").alias("b")).where("a <> b"))
        if depth == DEPTH:
            # Sharing so many tokens, what is left of a node is one cluster for the exact step.
            left = compared.where(F.col("alike") < CLOSE)
            lowest = left.groupBy("node").agg(F.min("id").alias("b"))
            ties.append(left.join(lowest, "node").select(F.col("id").alias("a"), "b").where("a <> b"))
            break
        branch = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1)))
        place = F.pmod(F.xxhash64("node", "branch"), F.lit(COORDINATES)).cast("int")
        rows = (
            compared.where(F.col("alike") < CLOSE)
            .select("node", "id", "sketch", "label", branch.alias("branch"))
            .withColumn("token", F.substring("sketch", place + 1, F.lit(1)))
            .select(F.xxhash64("node", "branch", "token").alias("node"), "id", "sketch", "label")
        )
        sizes = rows.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        rows = rows.join(sizes, "node")
    together = small[0]
    for more in small[1:]:
        together = together.union(more)
    links = together.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_small_nodes, "a long, b long")
    for more in ties:
        links = links.union(more)
    found = components(links, f"{folder}/clusters")
    return found.select("id", F.col("component").alias("cluster")).union(found.select("component", "component").distinct())


def _linked(similarity: float):
    """Compares the full sets of one block, skipping pairs that are known to be connected, and
    returns which labels verified links connect."""

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, table = ids[order], table.take(order)
        label = ids.copy()
        sketch = _sketch_rows(table["sketch"])
        sets: list[np.ndarray] = []
        for texts in slices(table["text"]):
            hashes, offsets = shingle_sets(texts, SHINGLE_WORDS)
            sets += [hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        n = np.array([len(x) for x in sets])
        for i in range(1, len(ids)):
            at = np.flatnonzero((label[:i] != label[i]) & (np.minimum(n[:i], n[i]) >= similarity * np.maximum(n[:i], n[i])))
            if not len(at):
                continue
            alike = (sketch[at] == sketch[i]).mean(axis=1)
            for j in at[np.argsort(-alike, kind="stable")][: int((alike >= ALIKE).sum())]:
                if label[j] == label[i]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= round(100 * similarity) * (n[i] + n[j] - shared):
                    label[(label == label[i]) | (label == label[j])] = min(label[i], label[j])
        # One link from each document to the smallest one it is connected to.
        changed = ids != label
        return pa.table({"a": pa.array(ids[changed]), "b": pa.array(label[changed])})

    return link


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            hashes, offsets = shingle_sets(texts, SHINGLE_WORDS)
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"].slice(texts.first, texts.rows), sets], ["id", "shingles"])


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which each document (``id``, ``shingles``) meets its partners.

    With every set in the same order, rarest first, two sets that share enough shingles share one
    near the start of both. ``place`` counts from the start, and ``short`` marks the part that
    counts if the document is the smaller of the two; if it is the larger one, it has a longer start.
    Shingles that only one document has take up places, but nobody can be met by them.
    """
    n = F.size("shingles").cast("long")
    rows = sets.select("id", n.alias("n"), F.explode("shingles").alias("shingle"))
    rows = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("docs")).where("docs > 1"), "shingle")
    own = Window.partitionBy("id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("docs", "shingle"))
    rows = rows.withColumn("place", place)
    start = F.expr(f"n - ({percent} * n + 99) div 100 + 1")
    short = F.expr(f"n - (2 * {percent} * n + {99 + percent}) div {100 + percent} + 1")
    return rows.where(F.col("place") <= start).select("shingle", "id", "n", "place", (F.col("place") <= short).alias("short"))


def _meetings(rare: DataFrame, labels: DataFrame, percent: int, lowest: bool) -> DataFrame:
    """Pairs of documents with different labels that meet by a rare shingle: all of them, or, with
    ``lowest``, each document's with the smallest id that has the shingle.

    Linked documents share a number of shingles that follows from their sizes. The first one that they
    share has all others behind it in both sets, so it must leave room for them in each. Near copies
    that differ too much have so many shingles of their own before it that they do not meet.
    """
    rows = rare.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    groups = rows.groupBy("shingle", "label").agg(F.count("*").alias("rows"), F.min("id").alias("low"), F.max("short").alias("short"))
    groups = groups.groupBy("shingle").agg(F.max(F.struct("rows", "label"))["label"].alias("top"), F.min("low").alias("low"), F.count("*").alias("labels"), F.max("short").alias("counts"))
    rows = rows.join(groups.where("labels > 1 and counts").drop("counts"), "shingle")
    # Most documents with a shingle are often connected already, so only the others look for partners.
    seekers = rows if lowest else rows.where("label <> top")
    others = rows.where("id = low") if lowest else rows
    others = others.select("shingle", *(F.col(x).alias(f"other_{x}") for x in ("id", "n", "place", "label")))
    shared = f"({percent} * (n + other_n) + {99 + percent}) div {100 + percent}"
    fits = F.expr(f"least(n - place, other_n - other_place) + 1 >= {shared}")
    met = seekers.join(others, "shingle").where("label <> other_label").where(fits)
    return met.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()


def linked_components(docs: DataFrame, sets: DataFrame, clusters: DataFrame, folder: str, similarity: float = SIMILARITY) -> DataFrame:
    """Components of the verified links: ``id`` and ``component`` of all but each one's smallest id."""
    spark = docs.sparkSession
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK)
    members = (
        clusters.join(sizes, "cluster")
        .join(sets.select("id", "sketch"), "id")
        .join(docs, "id")
        .select("cluster", "id", "members", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).alias("block"), "sketch", "text")
    )
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    split = members.where("blocks > 1")
    columns = ["cluster", "block", "id", "sketch", "text"]
    guests = (
        split.where(F.pmod(F.xxhash64("id", F.lit(1)), "members") < SHARED)
        .withColumn("home", F.col("block"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("block <> home")
    )
    links = members.select(columns).union(guests.select(columns)).groupBy("cluster", "block").applyInArrow(_linked(similarity), "a long, b long")
    links.write.parquet(f"{folder}/links")
    found = components(spark.read.parquet(f"{folder}/links"), f"{folder}/blocks")
    if split.isEmpty():
        return found

    # Links between blocks: whatever may still join two components meets by a rare shingle.
    percent = round(100 * similarity)
    split.select("id", "text").mapInArrow(_shingles, "id long, shingles array<long>").write.parquet(f"{folder}/shingles")
    full = spark.read.parquet(f"{folder}/shingles")
    rare_shingles(full, percent).write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    for step, lowest in (("lowest", True), ("all", False)):
        labels = found.select("id", F.col("component").alias("label"))
        # A pair is a few bytes but long to compare, so pairs are dealt by number and not by size.
        pairs = _meetings(rare, labels, percent, lowest).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
        for end in ("a", "b"):
            pairs = pairs.join(full.select(F.col("id").alias(end), F.col("shingles").alias(f"of_{end}")), end)
        shared = F.size(F.array_intersect("of_a", "of_b"))
        linked = (100 + percent) * shared >= percent * (F.size("of_a") + F.size("of_b"))
        pairs.where(linked).select("a", "b").write.parquet(f"{folder}/links-{step}")
        more = spark.read.parquet(f"{folder}/links-{step}")
        if not more.isEmpty():
            found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more), f"{folder}/joined-{step}")
    return found


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The group of near-duplicates of every document.

    One row per row of ``docs``: the id column, ``n_shingles`` (set size), ``component_id``
    (smallest id reachable over links, the document's own included) and ``kept`` (true for that
    smallest document). A NULL, empty or blank text has an empty set and no links. Rows that
    repeat an id belong together and get the same component; rows without an id keep a NULL
    component and are kept. Other columns of ``docs`` are ignored.

    Work tables go to a fresh folder inside the cluster's shared checkpoint folder.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "near-duplicates")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches(docs).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    full = sets.where("n > 0 and id is not null")
    classes = full.groupBy("fingerprint", "n").agg(F.min("id").alias("low"))
    # The smallest id's row stands for its class.
    lows = classes.select(F.col("low").alias("id"), "fingerprint", "n")
    single = full.join(lows, ["id", "fingerprint", "n"], "left_semi").dropDuplicates(["id"])
    single.write.parquet(f"{folder}/single")
    single = spark.read.parquet(f"{folder}/single")
    clusters = loose_clusters(single, f"{folder}/paths")
    clusters.write.parquet(f"{folder}/loose")
    clusters = spark.read.parquet(f"{folder}/loose")
    texts = docs.join(clusters.select("id"), "id", "left_semi").dropDuplicates(["id"])
    found = linked_components(texts, single, clusters, folder, similarity)
    own = classes.join(found.withColumnRenamed("id", "low"), "low", "left").select("fingerprint", "n", F.coalesce("component", "low").alias("component"))
    out = sets.select("id", "n", "fingerprint").join(own, ["fingerprint", "n"], "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def documents_near_duplicates(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
