"""Fingerprints, tokens, classifiers, personal data and packing on small tables."""

import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from clickpath.llm import language, packing, pieces, private_data, syncmers, token_counts, toxicity

ODD = [None, "", " ", "  a  ", "a\x00b", "▁x ▁", "日本語 テスト 🙂🙂", "<s> </s>", "é ﷺ　x", "\t\r\n", "tab\there", "a" * 3000]


def table(spark, texts):
    """Documents with two extra columns whose names the operators also use."""
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, scores STRING, source STRING")


def test_tokens_match_the_library(spark):
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choices("etaoin shrdlu  ,.\n", k=rnd.randint(1, 80))) for _ in range(400)]
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    got = table(spark, texts).select("doc_id", pieces.encode("text").alias("ids"), token_counts.token_count("text").alias("n"))
    for r in got.withColumn("decoded", pieces.decode("ids")).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert r.n == len(ids)
        assert r.ids == (None if texts[r.doc_id] is None else ids)
        assert r.decoded == (None if texts[r.doc_id] is None else library.decode(ids))


def test_fingerprints_tell_shared_passages(spark):
    rnd = random.Random(4)
    words = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))
    a, b, c = words(400), words(400), words(400)
    docs = table(spark, [f"{a} {b}", f"{c} {a}", c, f"{a} {b}", None, "", "one two"])
    prints = syncmers.with_anchors(docs, "text", "anchors").select("doc_id", syncmers.fingerprint("anchors").alias("p"))
    pairs = prints.alias("x").join(prints.select(F.col("doc_id").alias("other"), F.col("p").alias("q")), F.lit(True))
    near = {(r.doc_id, r.other): r.n for r in pairs.select("doc_id", "other", syncmers.likeness("p", "q").alias("n")).collect()}
    assert near[0, 3] == near[4, 5] == near[6, 6] == 1.0
    assert 0.25 < near[0, 1] < 0.75 and near[0, 2] == near[0, 4] == 0.0
    assert all(abs(near[i, j] - near[j, i]) < 1e-9 for i, j in near)


def test_anchors_do_not_depend_on_what_surrounds_them(spark):
    passage = " ".join(f"w{i * i % 97}" for i in range(60))
    rows = syncmers.with_anchors(table(spark, [passage, f"before it {passage} after"]), "text", "a").orderBy("doc_id").collect()
    assert rows[1].a[2 : 2 + 57] == rows[0].a[:57] and any(rows[0].a)


def test_anchors_of_unspaced_text_do_not_depend_on_their_offset(spark):
    rnd = random.Random(5)
    signs = lambda n: "".join(chr(rnd.randrange(0x4E00, 0x9F00)) for _ in range(n))
    letters = lambda n: "".join(rnd.choices("abcdefghijklmnop", k=n))
    for make in (signs, letters):
        passage = make(600)
        texts = [passage, make(1) + passage, passage[:300] + make(1) + passage[300:], make(200) + passage, make(600)]
        rows = syncmers.with_anchors(table(spark, texts), "text", "a").select("doc_id", "a", syncmers.fingerprint("a").alias("p"))
        first = rows.where("doc_id = 0").select(F.col("p").alias("q"), F.col("a").alias("b"))
        got = rows.crossJoin(first).withColumn("n", syncmers.likeness("p", "q")).orderBy("doc_id").collect()
        assert got[1].a[1:] == got[0].a and got[3].a[200:] == got[0].a
        assert got[1].n > 0.9 and got[2].n > 0.85 and got[3].n > 0.65 and got[4].n == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    rnd = random.Random(6)
    sounds = {"aa": ["ka", "ro", "ti"], "bb": ["schi", "mpf", "ö"], "cc": ["the", "ing", "wh"]}
    text = lambda k: " ".join("".join(rnd.choices(sounds[k], k=3)) for _ in range(20))
    rows = [(i, text(k), k) for i, k in enumerate(list(sounds) * 40)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    model = language.fit(docs.where("doc_id < 60"))
    rest = docs.where("doc_id >= 60").select("lang", language.predict(model, "text").alias("p")).collect()
    assert all(r.lang == r.p.lang and 0.5 < r.p.score <= 1 for r in rest)
    odd = table(spark, [None, "", "123 !", "½ 10² ①", "² thing"]).select(language.predict(model, "text").alias("p")).collect()
    assert [r.p.lang for r in odd] == ["und", "und", "und", "und", "cc"]
    none = language.fit(docs.limit(0))
    assert table(spark, ["word"]).select(language.predict(none, "text").alias("p")).first().p.lang == "und"


def test_many_languages_are_learnt(spark):
    """A hundred made-up languages, each with syllables of its own."""
    rnd = random.Random(7)
    sounds = [["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(8)] for _ in range(100)]
    text = lambda k: " ".join("".join(rnd.choices(sounds[k], k=3)) for _ in range(20))
    rows = [(i, text(i % 100), f"l{i % 100:02d}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING")
    model = language.fit(docs.where("doc_id < 1500"))
    rest = docs.where("doc_id >= 1500").select("lang", language.predict(model, "text").alias("p")).collect()
    assert len(model.languages) == 100 and sum(r.lang == r.p.lang for r in rest) > 0.95 * len(rest)


def labelled(spark):
    """Made-up comments; the insulting ones hold a made-up slur."""
    rnd = random.Random(8)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("ala", "ero", "ini", "usu")]
    rows = []
    for i in range(600):
        own = rnd.choices(words, k=30)
        if i % 4 == 0:
            own[rnd.randrange(30)] = own[rnd.randrange(30)] = "zworgle" + rnd.choice(["", "s", "d"])
        rows.append((i, " ".join(own), int(i % 7 > 0), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, quality INT, toxic INT")


def test_toxic_texts_are_found_among_held_out_ones(spark):
    rows = labelled(spark)
    found = toxicity.score_documents(rows, rows.where("doc_id < 400").drop("text")).join(rows.select("doc_id", F.col("toxic").alias("y")), "doc_id")
    held_out = found.where("doc_id >= 400").collect()
    assert sum(r.toxic == bool(r.y) for r in held_out) >= 0.97 * len(held_out)
    labels = rows.drop("text")
    docs = table(spark, [None, "", "bala zworgles zworgle kero", "bala kero"])
    left = toxicity.drop_toxic(docs.union(rows.where("doc_id > 3").select("doc_id", "text", F.lit("x"), F.lit(None))), labels)
    assert left.columns == docs.columns and {0, 1, 3} <= {r.doc_id for r in left.collect()}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 4


def base_by_rule(text):
    """The fixed formats, stated as plain patterns."""
    digits = lambda s: re.sub(r"\D", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m[0]))


def test_personal_data(spark):
    """The addresses and numbers are made up for the test."""
    rnd = random.Random(9)
    texts = ["mail a.b@c.example.org now", "a@b@c.de x@y", "4111 1111 1111 1111", "+1 (555) 010-9999 or 1.2.3.4.5.6.7.8", "300.1.1.1"]
    texts += ["".join(rnd.choices("a1.@+- 0()", k=60)) for _ in range(3000)]
    assert all(private_data.base_spans(t) == base_by_rule(t) for t in texts)
    docs = table(spark, [None, "", *texts[:5]])
    left = private_data.redact(docs)
    assert left.columns == docs.columns
    assert [r.text for r in left.orderBy("doc_id").collect()][:5] == [None, "", "mail [email] now", "a@b@c.de x@y".replace("b@c.de", "[email]"), "[card]"]
    assert private_data.redact(docs.limit(0)).count() == 0


def test_personal_data_outside_the_fixed_formats(spark):
    """The addresses and numbers are made up for the test."""
    rnd = random.Random(10)
    number = lambda: f"1 (555) {rnd.randrange(100, 999)}-{rnd.randrange(1000, 9999)}"
    texts = []
    for i in range(400):
        day = f"2021-{rnd.randrange(10, 13)}-{rnd.randrange(10, 29)} {rnd.randrange(10, 24)}:15"
        texts.append(f"on {day} user{i} wrote from user{i}@mail.example.com or +{number()} about order {rnd.randrange(10**10, 10**11)}")
    hidden = [f"ask {number()} today", "ask jo.doe (at) example.com today", "ask jo[at]example.com today"]
    plain = ["on 2021-11-12 13:15 it was sent", "about order 48213077125 again", "look (at) this"]
    left = [r.text for r in private_data.redact(table(spark, hidden + plain + texts)).orderBy("doc_id").collect()]
    assert left[:3] == ["ask [phone] today", "ask [email] today", "ask [email] today"]
    assert left[3:6] == plain
    assert all(re.fullmatch(r"on [-0-9]+ [0-9:]+ user\d+ wrote from \[email\] or \[phone\] about order \d+", t) for t in left[6:])


def test_personal_data_is_learnt_from_every_document(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(private_data.boosting, "fit", lambda x, y, weight: seen.append(weight.sum()) or [])
    # Made-up address; two thirds of the documents are for the trees.
    docs = spark.range(9_000).select(F.col("id").alias("doc_id"), F.lit("write to anna@example.org").alias("text"))
    private_data.fit(docs)
    apart = docs.where("pmod(xxhash64(doc_id, 1), 3) = 0").count()
    assert seen == [9_000 - apart] and 2_700 < apart < 3_300


@pytest.mark.parametrize("capacity", [50, 1000])
def test_packing_places_every_character_once(spark, capacity):
    rnd = random.Random(2)
    rows = [(i, None if i == 3 else f"{i} " * rnd.randint(0, 60), None if i % 5 == 0 else f"s{i % 9}") for i in range(150)]
    rows += [(200, "copy", "s1"), (201, "co py", "s2")]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")
    packed = packing.pack_documents(docs, capacity).toPandas()
    sizes = packed.groupby("doc_id").length.sum()
    assert all(sizes[i] == len(t or "") for i, t, _ in rows)
    source = {i: s for i, _, s in rows}
    for _, bin_ in packed.groupby(["pack", "sequence"]):
        assert bin_.length.sum() == bin_.sequence_length.iloc[0] <= capacity
        known = [source[i] for i in bin_.doc_id if source[i]]
        assert len(known) == len(set(known)) and not {200, 201} <= set(bin_.doc_id)
    texts = {i: t or "" for i, t, _ in rows}
    placed = packing.with_texts(packing.pack_documents(docs, capacity), docs, capacity).collect()
    assert len(placed) == len(packed) and all(r.text == texts[r.doc_id][r.start : r.start + r.length] for r in placed)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    # 70 and 60 open bins; 30 fits the first exactly but shares its source, so it goes to the second.
    assert packing.best_fit([70, 60, 30, 30], [0, 1, 0, 2], [-1] * 4, 100) == [0, 1, 1, 0]
