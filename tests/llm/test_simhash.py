from collections import Counter
from itertools import combinations

import numpy as np
from strata.llm import simhash
from strata.llm.components import connected_components
from xxhash import xxh64_intdigest

SCHEMA = "doc_id long, text string, fp string, root string"


def groups_by_hand(values, max_bits):
    """Component of each value, by comparing all pairs."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(values, 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def partition_of(groups):
    by_root = {}
    for node, root in groups.items():
        by_root.setdefault(root, set()).add(node)
    return {frozenset(g) for g in by_root.values() if len(g) > 1}


def made_up_values():
    """Clusters of 64-bit values around random centres, with up to three bits changed in each."""
    rng = np.random.default_rng(3)
    out = []
    for centre in rng.integers(0, 2**63, 12):
        for _ in range(25):
            value = int(centre)
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                value ^= 1 << int(bit)
            out.append(value if value < 2**63 else value - 2**64)
    return sorted(set(out))


def test_links_connect_what_all_pairs_connect(spark):
    values = made_up_values()
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    expected = partition_of(groups_by_hand(values, 4))
    for max_compared in (20_000, 3):
        links = simhash.near_links(df, 4, max_compared)
        got = {r.node: r.root for r in connected_components(links).collect() if r.node in set(values)}
        got.update({root: root for root in set(got.values()) if root in set(values)})
        assert partition_of(got) == expected, max_compared


def test_index_finds_every_pair_with_enough_equal_bytes():
    for matches in (4, 6):
        groups = simhash.index_positions(matches)
        assert all(any(set(g) <= set(s) for g in groups) for s in combinations(range(8), matches))


def test_fingerprint_equals_plain_bit_count():
    text = "One two three\tfour five, SIX seven\n\nfünf one two three four"
    words = text.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words if w]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % 2**64 == expected
    assert simhash.fingerprint(b"Two words") % 2**64 == xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n") == 0


def test_odd_documents(spark):
    long_text = "word and another " * 20_000
    texts = [
        (5, "a b c d e f g"),
        (3, "A b c d e f g"),
        (4, "a b c d e f g"),
        (9, None),
        (8, " "),
        (None, "lone text without an id"),
        (7, long_text),
        (7, long_text),
    ]
    docs = spark.createDataFrame([(*text, "x", None) for text in texts], SCHEMA)
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == Counter([(5, 3), (3, 3), (4, 3), (9, 8), (8, 8), (None, None), (7, 7), (7, 7)])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([3, 8, None, 7])
    empty = docs.limit(0)
    assert simhash.near_duplicate_groups(empty).count() == 0 and simhash.keep_one_per_group(empty).count() == 0
