"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is the majority vote of the text's shingle hashes, so
similar texts differ in few bits.  To find all pairs within a few bits, a
fingerprint is cut into two halves.  If two fingerprints are close, one half
is nearly equal: its small Hamming ball is enumerated and looked up.  The
other half is cut into one more piece than bits may differ, of which one must
be equal; it joins the lookup key and keeps the matches few.  Every match is
verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftwise.llm.common import add_columns, stored, table, texts
from shiftwise.llm.components import components

SHINGLE = 3        # words
MAX_DISTANCE = 2   # bits
SEED = 42

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)  # bits of each byte value
_HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Unsigned 64-bit fingerprint; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    else:
        parts = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(p, SEED) for p in parts], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Adds ``fingerprint``, the 64 bits as a signed long."""
    def start():
        def compute(batch: pa.RecordBatch):
            prints = np.array([fingerprint(t, shingle) for t in texts(batch, text)], dtype=np.uint64)
            return {"fingerprint": pa.array(prints.view(np.int64))}

        return compute

    return add_columns(docs, [T.StructField("fingerprint", T.LongType())], start)


def _keys(values: np.ndarray, distance: int, probe: bool) -> list[np.ndarray]:
    """Lookup keys of fingerprints: the ones they are stored under, or the ones they look up.

    The upper half may differ by half the distance and the lower half by what
    then remains, less one.  A single differing bit is 0 on one side, so only
    zeros are flipped and each pair is found from that side.
    """
    high, low = values >> np.uint64(32), values & _HALF
    cuts = np.linspace(0, 32, distance + 2).astype(int)
    keys = []
    for side, (ball, rest, radius) in enumerate(((high, low, distance // 2), (low, high, distance - distance // 2 - 1))):
        if radius < 0:
            continue
        near = [ball]
        if probe and radius:
            flips = [np.uint64(1 << b) for b in range(32)]
            near += [np.where(ball & f, np.uint64(1 << 32), ball | f) for f in flips]  # 2^32: no key
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            part = (rest >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1)
            tag = np.uint64(side * (distance + 1) + piece)
            keys += [np.where(n >> np.uint64(32), np.uint64(2**64 - 1),
                              (((part << np.uint64(3)) | tag) << np.uint64(32)) | n) for n in near]
    return keys


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b): nodes whose distinct fingerprints differ in at most ``distance``
    bits (3 at most), each pair at least once.  ``prints`` has node and fingerprint."""
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3 bits")

    def spread(probe: bool):
        def run(batches):
            for b in batches:
                node, value = b.column(0).to_numpy(), b.column(1).to_numpy()
                for keys in _keys(value.view(np.uint64), distance, probe):
                    used = keys != np.uint64(2**64 - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[used].view(np.int64)), pa.array(node[used]), pa.array(value[used])],
                        ["key", "node", "fingerprint"])
        return run

    rows = prints.select(F.col("node").cast("long"), "fingerprint")
    schema = "key long, node long, fingerprint long"
    held, asked = (rows.mapInArrow(spread(p), schema).alias(n) for p, n in ((False, "h"), (True, "q")))
    apart = F.bit_count(F.col("h.fingerprint").bitwiseXOR(F.col("q.fingerprint")))
    return (asked.join(held, (F.col("h.key") == F.col("q.key")) & (F.col("h.node") != F.col("q.node"))
                       & (apart <= distance))
            .select(F.col("q.node").alias("a"), F.col("h.node").alias("b")))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, fingerprint, component_id): documents linked directly or through
    others share a component, named after its smallest key.

    Texts without words, null ones too, have fingerprint 0 and are linked like
    any other.  Documents with equal fingerprints are one node of the search.
    ``key`` is an integer column; rows with a null key get a component but
    never name one.
    """
    prints = stored(fingerprints(docs.select(key, text), text, shingle).select(key, "fingerprint"), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node")), "nodes")
    found = components(close_pairs(nodes.where("node is not null"), distance)).withColumnRenamed("node", "_node")
    classes = nodes.join(found, F.col("node") == F.col("_node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, F.col("fingerprint") == F.col("_print")).drop("_print")


def keep_first(docs: DataFrame, text: str = "text", key: str = "doc_id", **limits) -> DataFrame:
    """docs with only the smallest key of each group of near duplicates."""
    groups = near_duplicates(docs, text, key, **limits)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("_dropped"))
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group of near duplicates of every document."""
    found = near_duplicates(table(spark, location, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
