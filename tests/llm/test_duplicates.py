import random

import pytest

from shiftwise.llm import simhash
from shiftwise.llm.components import components

from .rows import no_documents, odd_documents


def plain_removal(docs):
    first = {}
    for key, t in sorted(docs):
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], key)
    out = {}
    for key, t in docs:
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < key:
                gone[k:k + 50] = b"\1" * 50
        runs = sum(1 for k in range(len(t)) if gone[k] and not (k and gone[k - 1]))
        out[key] = (bytes(b for b, g in zip(t, gone) if not g), runs)
    return out


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 100 for i in range(100, 161))
    assert all(found[i] == 7 for i in [7, *range(1000, 1100)]) and 5 not in found


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_close_pairs_equal_plain_comparison(spark, distance):
    r = random.Random(distance)
    centres = [r.getrandbits(64) for _ in range(12)]
    prints = {r.choice(centres) ^ sum({1 << r.randrange(64) for _ in range(r.randrange(4))}) for _ in range(500)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {tuple(sorted(x)) for x in simhash.close_pairs(table, distance).collect()}
    wanted = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
              if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= distance}
    assert found == wanted


def test_near_duplicates_of_odd_documents(spark):
    rows = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd_documents(spark)).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[3] == rows[4] == 3
    assert simhash.keep_first(odd_documents(spark)).count() == len(set(rows.values()))
    assert simhash.near_duplicates(no_documents(spark)).count() == 0
