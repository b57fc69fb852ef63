"""Periodic runs, quality rules and tokenizer alignment against brute-force versions."""

import collections
import random
import re

import pytest
import sentencepiece
import tokenizers
import zstandard

from clickpath.llm import alignment, periodic_runs, pieces, quality_rules

ODD = [None, "", " ", "  a  ", "a\x00b", "▁x ▁", "日本語 テスト 🙂🙂", "<s> <|endoftext|>", "é ﷺ　x", "\t\r\n", "tab\there \n  x", "a" * 3000]
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, runs STRING, pairs STRING")


def runs_by_definition(w):
    found = []
    for q in range(1, len(w) // 2 + 1):
        start = 0
        for i in range(len(w) - q + 1):
            if i + q == len(w) or w[i] != w[i + q]:
                length = i - start + q
                smaller = (all(w[x] == w[x + d] for x in range(start, start + length - d)) for d in range(1, q))
                if length >= max(12, 2 * q) and not any(smaller):
                    found.append((start, length, q))
                start = i + 1
    return sorted(found)


def repetitive(rnd):
    """Made-up words that repeat in many ways: periods within periods, neighbouring and broken ones."""
    base = rnd.choices("abcde"[: rnd.choice([1, 2, 3, 5])], k=rnd.randint(0, 40))
    words = base * rnd.randint(1, 5) + rnd.choices("ab", k=rnd.randint(0, 30)) + base * rnd.randint(0, 3)
    if words and rnd.random() < 0.3:
        words[rnd.randrange(len(words))] = "z"
    return words


def test_runs_match_their_definition():
    rnd = random.Random(1)
    for _ in range(1500):
        words = repetitive(rnd)
        assert [tuple(r) for r in periodic_runs.find_runs(words)] == runs_by_definition(words)


@pytest.mark.parametrize("words", [["a"] * 60_000, (["a"] * 20 + ["b"]) * 3_000, ["a"] * 30_000 + ["b"] + ["a"] * 30_000])
def test_long_repetitive_texts_take_few_steps(words, monkeypatch):
    seeds = []
    found = periodic_runs._seeds
    monkeypatch.setattr(periodic_runs, "_seeds", lambda *a: seeds.append(found(*a)) or seeds[-1])
    assert periodic_runs.find_runs(words)
    assert sum(map(len, seeds)) < 2 * len(words)


def test_runs_of_documents(spark):
    rnd = random.Random(2)
    texts = ODD + ["\t".join(repetitive(rnd)) for _ in range(60)]
    got = periodic_runs.with_periodic_runs(table(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        words = WORDS.findall(texts[r.doc_id] or "")
        runs = runs_by_definition(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.longest == (min(((s, n, p) for s, n, p in runs), key=lambda x: (-x[1], x[0], x[2])) if runs else None)
    assert periodic_runs.with_periodic_runs(table(spark, [])).count() == 0


def test_quality_measures(spark):
    rnd = random.Random(3)
    texts = ODD + ["".join(rnd.choices(["a ", "b ", "#", "x\n", "\n", " $", "é"], k=rnd.randint(0, 300))) for _ in range(80)]
    for r in quality_rules.judge(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars) == (len(words), len("".join(words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == sum(line in lines[:k] for k, line in enumerate(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        size = len(text.encode())
        assert r.ratio == (size / len(zstandard.ZstdCompressor(level=3).compress(text.encode())) if size else 1)
    assert quality_rules.judge(table(spark, [])).count() == 0


def test_prose_is_kept_and_junk_is_not(spark):
    """The prose and the junk are made up for the test."""
    rnd = random.Random(4)
    syllables = [a + b for a in ("b", "d", "f", "gr", "k", "l", "m", "st", "th", "") for b in ("a", "e", "in", "on", "er", "us")]
    lexicon = ["".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(3000)]
    prose = lambda n: " ".join(lexicon[int(3000 ** rnd.random()) - 1] for _ in range(n))
    noise = lambda n: " ".join("".join(chr(rnd.randrange(33, 127)) for _ in range(20)) for _ in range(n))
    few = rnd.sample(lexicon, 12)
    shuffled = lambda n: " ".join(rnd.choices(few, k=n))
    clean = [prose(n) for n in (60, 150, 400, 1200, 5000, 20000)]
    junk = [noise(n) for n in (60, 400, 3000)] + [shuffled(n) for n in (200, 2000)] + [prose(800) + noise(900)]
    got = {r.doc_id: r.kept for r in quality_rules.judge(table(spark, clean + junk)).collect()}
    assert [got[i] for i in range(len(clean + junk))] == [True] * len(clean) + [False] * len(junk)


def aligned_by_bytes(text, a, b):
    """Groups and links from the tokens' bytes alone, all pairs compared; None if a tokenizer changes the text."""
    full = (" " + text).encode()
    byte_of = {c: bytes([v]) for c, v in alignment._byte_alphabet().items()}
    found, contents = a.encode(" " + text, add_special_tokens=False), []
    contents.append([b"".join(map(byte_of.get, t)) for t in found.tokens])
    b_ids = b.encode(text)
    names = map(b.id_to_piece, b_ids)
    contents.append([bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, names)])
    if any(b"".join(c) != full for c in contents):
        return None
    spans = []
    for ids, tokens in zip((found.ids, b_ids), contents):
        ends = [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]
        spans.append([(i, e - len(t), e) for i, t, e in zip(ids, tokens, ends)])
    cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    part = lambda side, low, high: ",".join(str(i) for i, _, e in side if low < e <= high)
    groups = ";".join(f"{part(spans[0], x, y)}|{part(spans[1], x, y)}" for x, y in zip([0] + cuts, cuts))
    links = [i << 32 | j for i, s, e in spans[0] for j, t, f in spans[1] if max(s, t) < min(e, f)]
    return groups, collections.Counter(links), len(found.ids), len(b_ids)


def test_alignment_and_link_counts(spark):
    rnd = random.Random(5)
    signs = ["the ", "ing", " ", "  ", "\n", "don't", "é", "日本", "🙂", "ﷺ", "\x00", "\x1c", "\xa0", "12", ", ", "ation", "<s>", "▁"]
    texts = ODD + ["".join(rnd.choices(signs[:-1] if i % 4 else signs, k=rnd.randint(1, 40))) for i in range(250)]
    a = tokenizers.Tokenizer.from_file(alignment.default_byte_model())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    expected = {i: aligned_by_bytes(t, a, b) if t else None for i, t in enumerate(texts)}
    held = collections.Counter(pair for x in expected.values() if x for pair in x[1])
    highest = collections.defaultdict(int)
    for pair, count in held.items():
        highest[pair >> 32] = max(highest[pair >> 32], count)
    aligned = table(spark, texts).select("doc_id", alignment.align("text").alias("x")).select("doc_id", "x.*")
    got = alignment.score_links(aligned).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        groups, links, n_a, n_b = expected[r.doc_id] or ("", {}, 0, 0)
        assert (r.groups, r.n_a, r.n_b) == (groups, n_a, n_b)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.n_links == sum(links.values())
        assert r.count_sum == sum(n * held[p] for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if held[p] == highest[p >> 32])
    assert alignment.score_links(aligned.limit(0)).count() == 0
