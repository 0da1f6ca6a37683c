"""Mines phrases whose words occur together far more often than chance has it.

Set-oriented mining over relations.  The relation of word occurrences, sorted by
piece of text and position, is stored in blocks of whole pieces.  Each further
length drops the phrases that are not frequent (a semi-join), merge-joins what is
left with the word that follows in the same piece, and counts the groups.

A block counts its own phrases first, so a phrase that is everywhere costs one entry
a block.  Entries carry a hash of their phrase; the phrases themselves are spelt out
and counted again only where the hash is frequent.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftwise.llm.common import drop_worker_objects, stored, table, texts, work_dir

MAX_WORDS = 3
MIN_COUNT = 10
CONTAINED = 50      # per cent of a phrase's occurrences that lie inside a longer one, from which on it is dropped
TOP = 2000          # phrases reported per language
BLOCK = 1 << 20     # words a block gathers
BUCKET = 1 << 22    # words whose phrases are counted in one group
UNKNOWN = "und"

_ENDS = b".,;:!?\x0b\x0c\r"
_PLAIN = bytes.maketrans(_ENDS + bytes(range(65, 91)), b"\n" * len(_ENDS) + bytes(range(97, 123)))
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number
# words holds the occurrences as numbers of the vocabulary, lengths the number of words of each piece (both int32).
RELATION = "block long, lang string, words binary, lengths binary, vocabulary array<string>"


def occurrences(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The relation of single words, in blocks of one language each."""
    def run(batches):
        drop_worker_objects()
        blocks = TaskContext.get().partitionId() << 32
        open_blocks: dict[str, tuple] = {}
        held = 0  # words of all open blocks

        def close(name: str) -> pa.RecordBatch:
            nonlocal blocks, held
            words, lengths, vocabulary = open_blocks.pop(name)
            held -= len(words)
            blocks += 1
            spelt = pa.array([[w.decode() for w in vocabulary]], type=pa.list_(pa.string()))
            numbers = [pa.array([np.array(n, dtype=np.int32).tobytes()]) for n in (words, lengths)]
            return pa.RecordBatch.from_arrays([pa.array([blocks]), pa.array([name]), *numbers, spelt],
                                              ["block", "lang", "words", "lengths", "vocabulary"])

        for b in batches:
            for t, name in zip(texts(b, text), b.column(1).to_pylist()):
                name = UNKNOWN if name is None else name
                if name not in open_blocks:
                    vocabulary: dict[bytes, int] = defaultdict()
                    vocabulary.default_factory = vocabulary.__len__
                    open_blocks[name] = [], [], vocabulary
                words, lengths, vocabulary = open_blocks[name]
                before = len(words)
                for piece in (t or "").encode("utf-8", "replace").translate(_PLAIN).split(b"\n"):
                    if found := piece.split():
                        words.extend(map(vocabulary.__getitem__, found))
                        lengths.append(len(found))
                held += len(words) - before
                if len(words) >= BLOCK:
                    yield close(name)
                elif held >= 2 * BLOCK:
                    yield close(max(open_blocks, key=lambda n: len(open_blocks[n][0])))
        for name in list(open_blocks):
            yield close(name)

    return docs.select(text, lang).mapInArrow(run, RELATION)


def stored_by_block(relation: DataFrame) -> DataFrame:
    """The relation stored in buckets, so that joins on the block don't move it."""
    spark = relation.sparkSession
    name = f"occurrences_{uuid.uuid4().hex}"
    (relation.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").sortBy("block")
     .option("path", work_dir(spark, "occurrences")).saveAsTable(name))
    return spark.table(name)


class Block:
    """One block of the relation, with the frequent phrases found so far.

    Phrases are known by keys: a bucket and 40 bits of their hash."""

    def __init__(self, batch: pa.RecordBatch, row: int, lengths: int, buckets: int):
        def numbers(name: str) -> np.ndarray:
            return np.frombuffer(batch.column(name)[row].as_py(), dtype=np.int32)

        self.block, self.lang = (batch.column(n)[row].as_py() for n in ("block", "lang"))
        self.buckets = np.uint64(buckets)
        self.words = numbers("words")
        self.piece = np.repeat(np.arange(len(numbers("lengths"))), numbers("lengths"))
        self.vocabulary = batch.column("vocabulary")[row].values
        seed = xxhash.xxh64_intdigest(self.lang.encode())
        self.hash = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.vocabulary.to_pylist()], dtype=np.uint64)
        self.kept = [[np.frombuffer(k["kept"], dtype=np.uint8) for k in batch.column(f"kept_{length}")[row].as_py() or []]
                     for length in range(1, lengths + 1)]  # one bit for each of a bucket's keys in order

    def levels(self):
        """Yields, for each length, the rows where frequent phrases start and the phrases'
        numbers; for the length still to be counted, all rows and the phrases' keys.

        Phrases that are not frequent are dropped before the next word joins."""
        rows, hashes = np.arange(len(self.words)), self.hash[self.words]
        for length in range(1, len(self.kept) + 2):
            keys = ((hashes & np.uint64(0xFFFFFF)) % self.buckets << np.uint64(40)) | hashes >> np.uint64(24)
            if length > len(self.kept):
                yield rows, keys
                break
            kept = self.kept_keys(keys, length)
            number = np.searchsorted(kept, keys)
            frequent = np.append(kept, np.uint64(2**64 - 1))[number] == keys
            rows, hashes = rows[frequent], hashes[frequent]
            yield rows, number[frequent]
            # Rows are sorted by piece and position, so a phrase's partner, the next word of the piece, is the next row.
            partner = np.minimum(rows + length, len(self.words) - 1)
            joined = (partner == rows + length) & (self.piece[partner] == self.piece[rows])
            rows, partner = rows[joined], partner[joined]
            hashes = (hashes[joined] ^ (hashes[joined] >> np.uint64(29))) * _MIX + self.hash[self.words[partner]]

    def kept_keys(self, keys: np.ndarray, length: int) -> np.ndarray:
        distinct = np.unique(keys)
        sizes = np.unique(distinct >> np.uint64(40), return_counts=True)[1]
        bits = [np.unpackbits(b, count=n) for b, n in zip(self.kept[length - 1], sizes)]
        return distinct[np.concatenate(bits).astype(bool)] if bits else distinct[:0]

    def phrases(self, rows: np.ndarray, numbers: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The phrases that start at ``rows``, each once, and how often they do."""
        counts = np.bincount(numbers)
        some = np.zeros(len(counts), dtype=np.int64)
        some[numbers] = rows  # a row of each phrase
        words = [self.words[rows + k] for k in range(length)]
        spelt = [self.words[some + k] for k in range(length)]
        if any((w != s[numbers]).any() for w, s in zip(words, spelt)):  # two phrases share a key
            spelt, counts = np.unique(np.stack(words), axis=1, return_counts=True)
        order = np.lexsort(spelt[::-1])  # phrases with the same first words stand together and pack well
        spelt, counts = [s[order] for s in spelt], counts[order]
        parts = [self.vocabulary.take(pa.array(w)) for w in spelt]
        return (parts[0] if length == 1 else pc.binary_join_element_wise(*parts, " ")), counts


def frequent_groups(relation: DataFrame, lengths: int, buckets: int, min_count: int) -> DataFrame:
    """(block, kept): which of the block's phrases, one word longer than those kept before,
    are frequent everywhere.  Counts travel in packed rows, one a block and bucket."""
    enough = np.min_scalar_type(min_count)  # counts beyond min_count say no more than min_count

    def count(batches):
        drop_worker_objects()
        for b in batches:
            for i in range(b.num_rows):
                block = Block(b, i, lengths, buckets)
                *_, (_, keys) = block.levels()
                keys, counts = np.unique(keys, return_counts=True)
                counts = np.minimum(counts, min_count).astype(enough)
                # Within a bucket 5 bytes of the key differ.
                packed = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
                found, starts = np.unique(keys >> np.uint64(40), return_index=True)
                ends = np.append(starts[1:], len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int32)), pa.array(np.full(len(found), block.block)),
                     pa.array([packed[a:b].tobytes() for a, b in zip(starts, ends)], type=pa.binary()),
                     pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], type=pa.binary())],
                    ["bucket", "block", "keys", "counts"])

    def decide(rows: pa.Table) -> pa.Table:
        sizes = [len(k.as_buffer()) // 5 for k in rows["keys"]]
        keys = np.zeros((sum(sizes), 8), dtype=np.uint8)
        keys[:, :5] = np.frombuffer(b"".join(rows["keys"].to_pylist()), dtype=np.uint8).reshape(-1, 5)
        keys = keys.view("<u8").ravel()
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=enough)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        totals = np.add.reduceat(counts[order].astype(np.int64), starts)
        frequent = np.zeros(len(keys), dtype=bool)
        frequent[order] = np.repeat(totals >= min_count, np.diff(np.append(starts, len(keys))))
        kept = [np.packbits(f).tobytes() for f in np.split(frequent, np.cumsum(sizes)[:-1])]
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "kept": pa.array(kept, type=pa.binary())})

    return (relation.mapInArrow(count, "bucket int, block long, keys binary, counts binary")
            .groupBy("bucket").applyInArrow(decide, "block long, bucket int, kept binary")
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "kept"))).alias("kept")))


def spell_frequent(relation: DataFrame, lengths: int, buckets: int, min_count: int) -> DataFrame:
    """(lang, phrase, words, n) of all phrases that occur ``min_count`` times or more."""
    def run(batches):
        drop_worker_objects()
        for b in batches:
            for i in range(b.num_rows):
                block = Block(b, i, lengths, buckets)
                for length, (rows, numbers) in zip(range(1, lengths + 1), block.levels()):
                    if len(rows):
                        spelt, counts = block.phrases(rows, numbers, length)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block.lang] * len(spelt)), spelt, pa.array(counts)], ["lang", "phrase", "n"])

    return (relation.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .withColumn("words", F.size(F.split("phrase", " "))))


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS,
                 min_count: int = MIN_COUNT, contained: int = CONTAINED) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): phrases of 2 to ``max_words`` words.

    a, l and r count the phrase and its two parts at the weakest cut, n all words
    of the language; score is a million times a * a / (l * r), rounded down.
    Phrases that mostly occur inside a longer one are left out.  Words end at
    blanks and tabs, phrases also at punctuation and line ends.  Null and blank
    texts have no words, a null language counts as ``und``, repeated rows count
    each time, very long texts are read whole, and other columns are ignored.
    """
    words = stored_by_block(occurrences(docs, text, lang))
    totals = words.groupBy("lang").agg(F.sum(F.octet_length("words") / 4).cast("long").alias("n"))
    relation = words
    buckets = 1 + int((totals.agg(F.sum("n")).first()[0] or 0) // BUCKET)
    for length in range(1, max_words + 1):
        kept = frequent_groups(relation, length - 1, buckets, min_count).withColumnRenamed("kept", f"kept_{length}")
        relation = relation.join(stored(kept, "kept"), "block", "left")
    counts = stored(spell_frequent(relation, max_words, buckets, min_count), "frequent")
    phrases = counts.where("words > 1")

    def counted(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    exact = "decimal(18,0)"
    cuts = (phrases.withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("l_part", _part(1, F.col("cut"))).withColumn("r_part", _part(F.col("cut") + 1, F.col("words")))
            .join(counted("l"), ["lang", "l_part"]).join(counted("r"), ["lang", "r_part"])
            .withColumns({c: F.col(c).cast(exact) for c in ("a", "l", "r")})
            .withColumn("score", F.expr("(a * a * 1000000BD) div (l * r)")))
    weakest = F.min(F.struct("score", "cut", F.col("a").cast("long").alias("a"), F.col("l").cast("long").alias("l"),
                             F.col("r").cast("long").alias("r")))
    scored = cuts.groupBy("lang", "phrase").agg(weakest.alias("w")).select("lang", "phrase", "w.*").drop("cut")
    inner = (phrases.where("words > 2")
             .select("lang", "n", "words", "phrase", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)")))
             .select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("inside")))
    return (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("inside") < contained * F.col("a"), F.lit(True)))
            .join(totals, "lang").select("lang", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The strongest phrases of each language."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(table(spark, location, "documents")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= TOP)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
