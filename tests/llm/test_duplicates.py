"""Duplicate removal against brute-force versions, on small tables with odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from clickpath.llm import exact_dedup, repeated_passages, simhash
from clickpath.llm.components import connected_components

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, kept STRING, fingerprint STRING"


def table(spark, texts, start=0):
    """Documents with null columns and two extra columns whose names the operators also use."""
    rows = [(start + i, t, None, f"s{i % 2}", None, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeéß日") for _ in range(rnd.randint(1, 7)))
    long = " ".join(word() for _ in range(900))
    edited = long.split()
    edited[400] = "changed"
    return [None, "", " \n", "a", "a ", " a", "one two three", long, long, long + "\n", " ".join(edited), long[500:1500] * 2, "x" * 350, "x" * 99, "x" * 100]


def test_exact_groups(spark):
    texts = odd_texts()
    expected = {}
    for i, t in enumerate(texts):
        expected.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    got = exact_dedup.exact_groups(table(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        squeezed = re.sub(r"[\x20\x09-\x0D]", "", texts[r.doc_id] or "")
        group = expected[squeezed]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(squeezed.encode()).hexdigest()


def test_colliding_hashes_do_not_join_different_texts(spark):
    weak = lambda c: exact_dedup.F.substring(c, 1, 1)
    groups = exact_dedup.exact_groups(table(spark, ["ab", "ac", "a b", "b"]), content_hash=weak)
    assert sorted((r.doc_id, r.keep_id) for r in groups.collect()) == [(0, 2), (1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_copies, simhash.drop_near_copies])
def test_dropping_keeps_columns_and_empty_tables(spark, drop):
    docs = table(spark, ["same text here", "same text here", "other words altogether"])
    left = drop(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 2]
    assert drop(docs.limit(0)).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(spark):
    texts = odd_texts()
    texts += [t.upper() for t in texts[7:11]]
    prints = [brute_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [
            min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints
        ]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(table(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("count", [10, 10**7, 10**12])
def test_segments_cover_the_distance(count):
    cuts = simhash._segments(count, 4)
    assert sum(w for _, w, _ in cuts) == 64
    assert sum(r + 1 for _, _, r in cuts) > 4


def test_links_match_all_pairs(spark):
    rnd = random.Random(5)
    prints = [rnd.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for p in prints for _ in range(3)]
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print LONG"))
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert {tuple(r) for r in links.collect()} == expected and expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a LONG, b LONG")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200}


def passages_in_new_contexts():
    """Made-up texts that share passages of many lengths, in changing surroundings."""
    rnd = random.Random(5)
    letters = lambda n: "".join(rnd.choices("abcd ", k=n))
    shared = [letters(n) for n in (90, 99, 100, 101, 130, 180, 400)]
    return [letters(rnd.randint(0, 90)).join(rnd.sample(shared, 4)) for _ in range(60)]


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeated_passages(spark, crowd):
    texts, seen, expected = odd_texts() + passages_in_new_contexts(), set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            gone[p : p + 100] |= data[p : p + 100] in seen
            seen.add(data[p : p + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        expected[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    got = repeated_passages.remove_repeated(table(spark, texts), crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert repeated_passages.remove_repeated(table(spark, [])).count() == 0


def test_blocks_of_long_texts_agree(monkeypatch):
    """Windows are the same however a long text is cut into blocks."""
    data = bytes(random.Random(2).choices(b"ab", k=5000))
    windows = lambda: [w for f, l, _, _ in repeated_passages.segments(data) for a, b in zip(f, l) for w in range(a, b + 1)]
    assert windows() == list(range(4901))
    monkeypatch.setattr(repeated_passages, "BLOCK", 700)
    assert windows() == list(range(4901))
