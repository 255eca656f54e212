"""Log probability of whole texts under a probabilistic suffix tree of words.

Tokens are the lower-cased words of a text and its end; words never seen in training count as one
more symbol. States of the tree are contexts of up to ``DEPTH`` preceding tokens. A context that
occurs ``CONTEXT_COUNT`` times becomes a state if its next-token distribution diverges from that of
its longest shorter state by more than its parameters cost; next words need ``NEXT_COUNT``
occurrences after it. Distributions are smoothed towards the shorter state, down to the discounted
word frequencies at the root. Each token is scored in the longest state that is a suffix of what
came before it.

These are counts, not shares, so the tree grows with the corpus and is a Spark table. Most word
sequences occur once or twice and are in no table, but they have to be counted. Tasks send them as
sorted word numbers, a few bytes each, in buckets whose number grows with the corpus. The logarithm
of a text's probability is a sum over its word sequences of up to ``DEPTH + 1`` tokens: a sequence
adds what it passes on as a context and what it gains as a next word. The table has that figure by
the sequence's hash. Its most frequent rows are broadcast, all others are joined; how many are
broadcast changes no result. Sieves of a fixed largest size keep most sequences that cannot be in a table
from being sent. Each step's shuffle files go when it is done, so they never add up on disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpanel.llm.text import Texts, mix, remainder, slices, words
from weekpanel.sources.warehouse import new_run_folder, short_lived_shuffles

DEPTH = 4  # at most five, the longest sequence that two packed numbers hold
CONTEXT_COUNT = 20
NEXT_COUNT = 3
DISCOUNT = 0.8  # taken off each count inside a state
PRIOR = 5.0  # occurrences that a state lends to the shorter state at least
PAIR_COST = 3.0  # nats that each next word of a state must save
END_WORD = 0x5851F42D4C957F2D  # stands for the end of a text among the word hashes; with 0, two ends would be one
PENDING = 1_000_000
NUMBERED_WORDS = (1 << 21) - 1  # three word numbers fill 63 bits; sequences of other words are sent as hashes
BUCKET_TOKENS = 1 << 21
BROADCAST_ROWS = 1 << 22  # 12 bytes each, 20 for single words
SIEVE_BITS = 22  # a sieve has at most 2^22 numbers of 64 bits
HELD_OUT_FOLD = 2


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each row closed by its end, and the rows' offsets in them."""
    found = words(texts, fold_case=True)
    return np.insert(found.hashes, found.of_row[1:], np.uint64(END_WORD)), found.of_row + np.arange(len(found.of_row))


def joined(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hashes of all before its last token and of that token."""
    with np.errstate(over="ignore"):
        return mix(before * np.uint64(0x9E3779B97F4A7C15) + last)


def sequences(texts: Texts, depth: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the sequences that end at each token, by the length of their context, each token's
    place in its row, and the rows' offsets.

    A text's first token follows an end. Contexts of k tokens exist from place k - 1 on.
    """
    hashes, offsets = tokens(texts)
    out = [hashes]
    for _ in range(depth):
        out.append(joined(np.roll(out[-1], 1), hashes))
    return out, np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets)), offsets


def add_up(keys: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of the key columns in ascending order, and the sum of ``n`` for each."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    first = np.flatnonzero(fresh)
    return [k[first] for k in keys], np.add.reduceat(n[order], first) if len(first) else n


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token (``key``) occurs over all texts; tasks add up before they send."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple[np.ndarray, np.ndarray]] = []

        def merge() -> tuple[np.ndarray, np.ndarray]:
            keys, n = (np.concatenate(x) for x in zip(*pending, strict=True))
            (keys,), n = add_up([keys], n)
            return keys, n

        def batch_of(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        size = 0
        for batch in batches:
            for texts in slices(batch.column("text")):
                keys, _ = tokens(texts)
                pending.append((keys, np.ones(len(keys), np.int64)))
                size += len(keys)
                if size > 2 * PENDING:
                    pending = [merge()]
                    size = len(pending[0][0])
                    if size > PENDING:
                        yield batch_of(*pending.pop())
                        size = 0
        if pending:
            yield batch_of(*merge())

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def pack(columns: list[np.ndarray]) -> bytes:
    """Compresses columns of 64-bit numbers, of which the first ascends, byte by byte."""
    columns = [np.diff(columns[0], prepend=np.uint64(0)), *columns[1:]]
    planes = np.stack([x.view(np.uint64) for x in columns]).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def unpack(packed: bytes, width: int, rows: int) -> np.ndarray:
    """The columns that ``pack`` was given, one per row of the result."""
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed, width * rows * 8), np.uint8).reshape(width, 8, rows)
    columns = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]
    columns[0] = np.cumsum(columns[0])
    return columns


def count_sequences(training: DataFrame, length: int, buckets: int, numbered: Broadcast, sieves: Broadcast) -> DataFrame:
    """Sequences of ``length + 1`` tokens that occur ``NEXT_COUNT`` times: the hashes of all but the
    last token (``before``), of all but the first (``own``) and of all (``key``), and the count ``n``.

    A sequence goes to a bucket by its hash, so a frequent word's sequences spread over all buckets.
    """
    size = length + 1
    bits = np.uint64(21)

    def send(pending: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys = [np.concatenate(x) for x in zip(*pending, strict=True)]
        keys, n = add_up(keys, np.ones(len(keys[0]), np.int64))
        bucket = (mix(np.bitwise_xor.reduce(keys)) & np.uint64(buckets - 1)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        columns, bucket = [x[order] for x in (*keys, n)], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
        found = [(int(bucket[a]), len(keys), int(b - a), pack([x[a:b] for x in columns])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)], ["bucket", "width", "size", "packed"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, shorter = sieves.value
        pending: dict[bool, list[list[np.ndarray]]] = {True: [], False: []}
        held = {True: 0, False: 0}
        for batch in batches:
            for texts in slices(batch.column("text")):
                found, place, _ = sequences(texts, length)
                before = np.roll(found[length - 1], 1)
                at = np.flatnonzero((place >= length - 1) & passes(contexts, before) & passes(shorter, found[length - 1]))
                needed = np.zeros(len(place), bool)
                for back in range(size):
                    needed[at - back] = True
                number = np.zeros(len(place), np.uint64)
                number[needed] = position(numbered.value, found[0][needed])
                parts = [number[at - back] for back in range(length, -1, -1)]
                known = np.all([x < len(numbered.value) for x in parts], axis=0)
                packed = []
                for first in range(0, size, 3):
                    packed.append(np.zeros(int(known.sum()), np.uint64))
                    for x in parts[first : first + 3]:
                        packed[-1] = packed[-1] << bits | x[known]
                other = at[~known]
                for kind, keys in ((True, packed), (False, [found[length][other], before[other], found[length - 1][other]])):
                    pending[kind].append(keys)
                    held[kind] += len(keys[0])
                    if held[kind] > PENDING:
                        yield from send(pending[kind])
                        pending[kind], held[kind] = [], 0
        for rest in pending.values():
            if rest:
                yield from send(rest)

    def count(group: pa.Table) -> pa.Table:
        width = group["width"][0].as_py()
        columns = np.concatenate([unpack(x, width + 1, n) for x, n in zip(group["packed"].to_pylist(), group["size"].to_pylist(), strict=True)], axis=1)
        keys, n = add_up(list(columns[:-1]), columns[-1].astype(np.int64))
        keys, n = [k[n >= NEXT_COUNT] for k in keys], n[n >= NEXT_COUNT]
        if width < 3:
            words_of = []
            for first in range(0, size, 3):
                here = min(3, size - first)
                words_of += [numbered.value[keys[first // 3] >> np.uint64(21 * (here - 1 - i)) & np.uint64(NUMBERED_WORDS)] for i in range(here)]
            before, own = reduce(joined, words_of[:-1]), reduce(joined, words_of[1:])
            keys = [joined(before, words_of[-1]), before, own]
        return pa.table([*(pa.array(k.view(np.int64)) for k in keys), pa.array(n)], ["key", "before", "own", "n"])

    sent = training.select("text").mapInArrow(follow, "bucket int, width int, size int, packed binary")
    return sent.groupBy("bucket", "width").applyInArrow(count, "key long, before long, own long, n long")


def sieve(keys: DataFrame) -> np.ndarray:
    """Two bits for each ``key``; other keys may share both, so a sieve never misses a key."""
    size = 1 << min(SIEVE_BITS, (keys.count() // 4).bit_length())
    bits = F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 58) as int)) | shiftleft(1L, cast(shiftrightunsigned(key, 52) & 63 as int))")
    found = keys.groupBy(F.col("key").bitwiseAND(F.lit(size - 1)).alias("at")).agg(F.bit_or(bits).alias("bits")).toArrow()
    out = np.zeros(size, np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def bits_of(keys: np.ndarray) -> np.ndarray:
    """The two bits that stand for each key in its number of a sieve."""
    one = np.uint64(1)
    return one << (keys >> np.uint64(58)) | one << (keys >> np.uint64(52) & np.uint64(63))


def local_sieve(keys: np.ndarray) -> np.ndarray:
    """As ``sieve``, for keys in memory."""
    out = np.zeros(1 << min(SIEVE_BITS, (len(keys) // 4).bit_length()), np.uint64)
    np.bitwise_or.at(out, (keys & np.uint64(len(out) - 1)).view(np.int64), bits_of(keys))
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the sieve."""
    wanted = bits_of(keys)
    return bits[(keys & np.uint64(len(bits) - 1)).view(np.int64)] & wanted == wanted


def position(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key, or the number of keys if it is missing."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64)
    order = np.argsort(wanted)  # sorted searches stay in the processor's cache
    at = np.empty(len(wanted), np.int64)
    at[order] = np.minimum(np.searchsorted(sorted_keys, wanted[order]), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == wanted, at, len(sorted_keys))


def grow(training: DataFrame, shorter: DataFrame, length: int, folder: str, buckets: int, numbered: Broadcast) -> tuple[DataFrame, DataFrame]:
    """The states with contexts of ``length`` tokens, and all frequent sequences of one token more.

    ``shorter`` has the sequences of ``length`` tokens: ``key``, how often they occur (``n``), and
    ``log_p``, the log probability of their last token after the others. So has the second result,
    with ``value``, what the last token gains over the shorter state. The first has each state's
    ``key``, ``n`` and, as ``value``, the log weight that it passes on to the shorter state.
    """
    spark = training.sparkSession
    contexts = shorter.where(F.col("n") >= CONTEXT_COUNT)
    shared = spark.sparkContext.broadcast((sieve(contexts), sieve(shorter)))
    counted = count_sequences(training, length, buckets, numbered, shared)
    counted = counted.join(shorter.select(F.col("key").alias("own"), F.col("log_p").alias("log_shorter")), "own").drop("own")
    counted = counted.join(contexts.select(F.col("key").alias("before"), F.col("n").alias("total")), "before")

    n, total, lower = F.col("n"), F.col("total"), F.col("log_shorter")
    share = (n - DISCOUNT) / (total + PRIOR)
    saved = n * (F.log(share) - lower) - PAIR_COST
    # The join has brought each context's sequences together: one row for each next word.
    context = Window.partitionBy("before")
    kept, seen, saved_by_all = (F.sum(F.when(saved > 0, x)).over(context) for x in (n - DISCOUNT, n, saved))
    counted = counted.withColumns({"kept": kept, "seen": seen, "saved": saved_by_all, "one": F.max("key").over(context)}).withColumn("log_pass", F.log((total - F.col("kept") + PRIOR) / (total + PRIOR)))
    is_state = F.col("saved") + (total - F.col("seen")) * F.col("log_pass") > 0
    counted = counted.withColumn("log_pass", F.when(is_state, F.col("log_pass")))

    passed = lower + F.coalesce("log_pass", F.lit(0.0))
    own = F.when(F.col("log_pass").isNotNull() & (saved > 0), F.log(share + F.exp(passed))).otherwise(passed)
    state = F.when(F.col("log_pass").isNotNull() & (F.col("key") == F.col("one")), F.struct(F.col("before").alias("key"), F.col("total").alias("n"), F.col("log_pass").alias("value")))
    counted.select("key", "n", own.alias("log_p"), (own - passed).alias("value"), state.alias("state")).write.parquet(f"{folder}/sequences-{length}")
    shared.destroy()
    found = spark.read.parquet(f"{folder}/sequences-{length}")
    return found.where("state is not null").select("state.*"), found.select("key", "n", "log_p", "value")


def most_frequent(tree: DataFrame, limit: int) -> Column:
    """Condition for the most frequent rows of the tree, ``limit`` at most."""
    band = F.floor(8 * F.log2("n"))
    lowest, rows = 1 << 20, 0
    for b, more in sorted(tree.groupBy(band).count().collect(), reverse=True):
        rows += more
        if rows > limit:
            break
        lowest = b
    return band >= lowest


def table(rows: DataFrame) -> list[np.ndarray]:
    """The columns, sorted by the first one, ``key``; the others end with a zero for missing keys."""
    found = rows.toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *(np.append(found[name].to_numpy()[order], found[name].type.to_pandas_dtype()(0)) for name in found.column_names[1:])]


def grow_tree(training: DataFrame, folder: str) -> tuple[DataFrame, int, int, float]:
    """The tree, how many tokens and distinct tokens it was learned from, and the log probability of an unseen word.

    A sequence that is a word, a context and a next word has a row for each (``key``, ``n``,
    ``known``, ``value``, ``gain``), whose figures add up.
    """
    spark = training.sparkSession
    count_words(training).write.parquet(f"{folder}/words")
    vocabulary = spark.read.parquet(f"{folder}/words")
    figures = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    distinct, total, once, twice = map(int, figures)
    # Each seen word gives up `discount` of its count to the words that training has not seen.
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    unseen = float(np.log(discount * distinct / total)) if total else 0.0
    vocabulary = vocabulary.withColumn("log_p", F.log((F.col("n") - discount) / max(1, total)))

    parts = [vocabulary.select("key", "n", F.lit(1).alias("known"), (F.col("log_p") - unseen).alias("value"))]
    shorter = vocabulary.where(F.col("n") >= NEXT_COUNT)
    numbers = shorter.where(most_frequent(shorter, NUMBERED_WORDS)).select("key").toArrow()["key"].to_numpy().view(np.uint64)
    numbered = spark.sparkContext.broadcast(np.sort(numbers))
    buckets = 1 << (total // BUCKET_TOKENS).bit_length()
    for length in range(1, DEPTH + 1):
        states, shorter = grow(training, shorter, length, folder, buckets, numbered)
        parts += [x.select("key", "n", F.lit(0).alias("known"), "value") for x in (states, shorter.where("value <> 0"))]
    numbered.destroy()
    tree = reduce(DataFrame.union, parts)
    return tree.withColumn("gain", F.when(F.col("known") == 1, F.log10(F.col("n") + 1)).otherwise(F.lit(0.0))), total, distinct, unseen


def look_up(docs: DataFrame, tree: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Each text's sums over the most frequent rows of the tree, with the keys that may be among the others, and those others."""
    spark = docs.sparkSession
    # All rows of a key have the same count, so they are on the same side.
    frequent = most_frequent(tree, BROADCAST_ROWS)
    top = tree.where(frequent).groupBy("key").agg(F.max("known").alias("known"), F.sum("value").cast("float").alias("value"), F.sum("gain").alias("gain"))
    top.write.parquet(f"{folder}/frequent")
    top = spark.read.parquet(f"{folder}/frequent")
    words_of = table(top.where("known = 1").select("key", "value", "gain"))
    longer = table(top.where("known = 0").select("key", "value"))
    shared = spark.sparkContext.broadcast((words_of, longer, local_sieve(longer[0]), sieve(tree.where(~frequent))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, longer, likely, others = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in slices(batch.column("text")):
                found, place, offsets = sequences(texts, DEPTH)
                value = np.zeros(len(place))
                rare = np.zeros((len(place), DEPTH + 1), bool)
                for length, own in enumerate(found):
                    keys, values, *gains = longer if length else words_of
                    exists = place >= length - 1
                    sought = exists & passes(likely, own) if length else exists
                    at = np.full(len(own), len(keys))
                    at[sought] = position(keys, own[sought])
                    value += values[at]
                    rare[:, length] = exists & (at == len(keys)) & passes(others, own)
                    if not length:
                        known, gain = (at < len(keys)).astype(np.int64), gains[0][at]
                ends = np.concatenate([[0], np.cumsum(rare.sum(axis=1))])[offsets]
                joins = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.stack(found, axis=1)[rare].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, texts.rows), pa.array(row + np.arange(texts.rows)), pa.array(np.diff(offsets)), *(pa.array(np.add.reduceat(x, offsets[:-1])) for x in (known, gain, value)), joins],
                    ["doc_id", "row", "n_tokens", "known", "gain", "value", "rare"],
                )
                row += texts.rows

    docs.select("doc_id", "text").mapInArrow(score, "doc_id long, row long, n_tokens long, known long, gain double, value double, rare array<long>").write.parquet(f"{folder}/scored")
    shared.destroy()
    return spark.read.parquet(f"{folder}/scored"), tree.where(~frequent)


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) with models of the rows in ``learn_from``.

    ``n_tokens`` counts words and one end per text, ``n_known`` those seen in training,
    ``train_tokens`` all training tokens. ``base_score`` is the log10 probability of the text under
    word frequencies with add-one smoothing, ``score`` that under the suffix tree. NULL and empty
    texts consist of their end alone. Without training rows all counts and scores are zero.
    """
    folder = new_run_folder(docs.sparkSession, "suffix-tree")
    with short_lived_shuffles(docs.sparkSession):
        tree, total, distinct, unseen = grow_tree(docs.where(learn_from), folder)
        scored, others = look_up(docs, tree, folder)
    nothing = F.lit(0.0)
    rare = scored.select("row", F.explode("rare").alias("key")).join(others, "key")
    rare = rare.groupBy("row").agg(*(F.sum(x).alias(f"more_{x}") for x in ("known", "gain", "value")))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more_gain", nothing) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        ((F.col("value") + F.coalesce("more_value", nothing) + F.col("n_tokens") * unseen) / float(np.log(10))).alias("score"),
    )


def documents_score(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned outside the held-out seventh of ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = remainder("doc_id", 7) == HELD_OUT_FOLD
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
