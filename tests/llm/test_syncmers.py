"""Anchors against a brute-force choice of closed syncmers, and passages placed by them."""

import random

import xxhash

from clickpath.llm import syncmers

from tests.llm.test_duplicates import table


def brute_anchors(text):
    """The places of the runs of four words whose smallest word, by hash, comes first or last."""
    hashes = [(xxhash.xxh64_intdigest(w, 42) + 2**63) % 2**64 for w in text.split()]  # in signed order
    runs = [hashes[i : i + 4] for i in range(len(hashes) - 3)]
    return [i for i, run in enumerate(runs) if min(run) in (run[0], run[-1])]


def words(rnd, n):
    return ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]


def test_anchors_are_closed_syncmers(spark):
    rnd = random.Random(1)
    texts = [" ".join(words(rnd, n)) for n in (4, 5, 60, 400)] + [" ".join(rnd.choices("abc", k=80))]
    rows = syncmers.with_anchors(table(spark, texts), "text", "a").collect()
    for r in rows:
        assert [i for i, a in enumerate(r.a) if a is not None] == brute_anchors(texts[r.doc_id])


def test_short_passage_of_long_texts_is_placed(spark):
    rnd = random.Random(2)
    passage, changed = words(rnd, 40), words(rnd, 1)
    long = lambda at, inner: " ".join(words(rnd, at) + inner + words(rnd, 4000 - at))
    edited = passage[:20] + changed + passage[21:]
    texts = [long(3000, passage), long(700, passage), long(1500, edited), long(0, []), None, "", "one two"]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in syncmers.shared_passages(docs.where("doc_id = 0"), docs).collect()}
    assert found.keys() == {1, 2}
    for doc_id, start in ((1, 700), (2, 1500)):
        r = found[doc_id]
        assert r.doc_start - r.query_start == start - 3000
        assert start <= r.doc_start < start + 12 and start + 28 < r.doc_start + r.n_pieces <= start + 40


def test_every_matching_place_lies_in_one_passage(spark):
    """Also in texts that repeat themselves, where places could match many times."""
    rnd = random.Random(3)
    shared = [words(rnd, n) for n in (5, 9, 30)]
    mixed = lambda: " ".join(w for _ in range(30) for w in rnd.choice([*shared, words(rnd, 7)]))
    texts = [mixed() for _ in range(6)]
    docs = table(spark, texts)
    anchors = {r.doc_id: r.a for r in syncmers.with_anchors(docs, "text", "a").collect()}
    matches = {}
    for r in syncmers.shared_passages(docs.where("doc_id < 2"), docs, min_anchors=1).collect():
        key = (r.query_id, r.doc_id)
        matches[key] = matches.get(key, 0) + r.n_anchors
        assert anchors[r.query_id][r.query_start] == anchors[r.doc_id][r.doc_start] is not None
    expected = {
        (q, d): n for q in (0, 1) for d in anchors if q != d if (n := sum(a in {*anchors[q]} - {None} for a in anchors[d]))
    }
    assert matches == expected


def test_no_passages_in_empty_tables(spark):
    docs = table(spark, ["some text that has words enough"])
    assert syncmers.shared_passages(docs.limit(0), docs).count() == syncmers.shared_passages(docs, docs.limit(0)).count() == 0
