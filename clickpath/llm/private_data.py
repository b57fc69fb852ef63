"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed formats with checks (the base) always count.  High-recall generators also propose spans
that only resemble those formats.  Boosted trees score them by format and context, and a span is
added if its score passes its kind's threshold.  The trees learn from base items rewritten in ways
that the fixed formats miss (without the +, with a spelled-out @, with other separators), against
what else resembles an item.  Each threshold is calibrated on documents kept apart, and only on
proposals outside the base, as only those can be added.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm import boosting
from clickpath.llm.frames import documents, whole_text

KINDS = ("email", "ip", "card", "phone")
# Share of proposals above a threshold that must hold a valid item, and how many are needed to tell.
PRECISION = 0.97
LEAST_EVIDENCE = 30
CONTEXT = 24  # characters looked at before and after a proposal

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Proposals: anything before an @ or a spelled-out one with a domain after it, and any run of digits with separators.
_AT = r" ?(?:@|[(\[]at[)\]]) ?"
_DOT = r"(?:\.| ?[(\[]dot[)\]] ?)"
_SPELLED_AT, _SPELLED_DOT = re.compile(_AT, re.I), re.compile(_DOT, re.I)
_LIKE_EMAIL = re.compile(rf"[^\s@<>()\[\],;:\"]{{1,64}}{_AT}[\w-]+(?:{_DOT}[\w-]+)+", re.I)
_LIKE_NUMBER = re.compile(r"[+(]?[0-9](?:[ \xa0().\-/\u2011\u2013\[\]]{0,3}[0-9]){3,}")
_LIKE_ANY = re.compile(r"[0-9@]|[(\[]at[)\]]", re.I)
_DIGITS = re.compile(r"[0-9]+")
_SPACED_DOT = re.compile(r" \. |\[\.\]|\(\.\)")
# Fewest and most digits of each kind of number.
_DIGIT_COUNTS = {1: (4, 12), 2: (14, 19), 3: (7, 15)}
_HINTS = tuple(
    re.compile(p, re.I)
    for p in (r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|account|pay", r"phone|tel|call|mobile|fax")
)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every item in a fixed format that passes its check, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _runs(lengths: list[int], kind: int) -> Iterator[tuple[int, int]]:
    """Which groups of digits can be one item: all of them, or else every shorter run that can."""
    least, most = _DIGIT_COUNTS[kind]
    fits = lambda part: least <= sum(part) <= most and (kind != 1 or (len(part) == 4 and max(part) <= 3))
    if fits(lengths):
        yield 0, len(lengths)
    elif sum(lengths) > least:
        for first in range(len(lengths)):
            for end in range(first + 1, min(len(lengths), first + most) + 1):
                if fits(lengths[first:end]):
                    yield first, end


def proposals(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything that resembles an item; spans may overlap."""
    found = [(m.start(), 0, m.end()) for m in _LIKE_EMAIL.finditer(text)] if _SPELLED_AT.search(text) else []
    for m in _LIKE_NUMBER.finditer(text):
        groups = [g.span() for g in _DIGITS.finditer(text, m.start(), m.end())]
        for kind in _DIGIT_COUNTS:
            for first, end in _runs([e - s for s, e in groups], kind):
                start = groups[first][0]
                while start > m.start() and text[start - 1] in "+(":
                    start -= 1
                found.append((start, kind, groups[end - 1][1]))
    return found


def _restored(span: str, kind: int) -> str:
    """A proposal in its kind's fixed format, as far as it can be read as one."""
    if kind == 0:
        return _SPELLED_DOT.sub(".", _SPELLED_AT.sub("@", span))
    if kind == 1:
        return _SPACED_DOT.sub(".", span)
    return "+" * (kind == 3) + (" " * (kind == 3)).join(_DIGITS.findall(span))


def _is_item(span: str, kind: int) -> bool:
    return (0, kind, len(span)) in base_spans(span)


def _rewritings(item: str, kind: int) -> list[str]:
    """A base item in forms that people use and the fixed formats miss."""
    if kind == 0:
        name, _, domain = item.partition("@")
        return [f"{name}{at}{domain}" for at in ("(at)", " (at) ", "[at]", " [at] ", " @ ")] + [
            f"{name} (at) {domain.replace('.', ' (dot) ')}"
        ]
    if kind == 1:
        return [item.replace(".", dot) for dot in ("[.]", "(.)", " . ")]
    groups = _DIGITS.findall(item)
    if kind == 2:
        digits = "".join(groups)
        return [mark.join(re.findall("[0-9]{1,4}", digits)) for mark in (".", "/", " - ", "  ", "\xa0")]
    forms = [item[1:], *(mark.join(groups) for mark in "-./ \xa0"), "+" + "/".join(groups)]
    if len(groups) > 3:  # also without the country code
        forms += [item[1 + len(groups[0]) :].lstrip(" .-)"), *(mark.join(groups[1:]) for mark in "-. ")]
    return forms


def _features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a proposal, and whether it passes its kind's check once restored."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    groups = [len(g) for g in _DIGITS.findall(span)] or [0]
    return [
        kind,
        len(span),
        sum(groups),
        len(groups),
        max(groups),
        groups[0],
        groups[-1],
        span.count("."),
        span.count("-") + span.count(" "),
        span[0] == "+" or before[-1:] == "+",
        "(" in span,
        "@" in span,
        before[-1:].isalnum(),
        after[:1].isalnum(),
        _HINTS[kind].search(before) is not None,
        _is_item(_restored(span, kind), kind),
    ]


class _Taken:
    """The characters of a text that spans cover."""

    def __init__(self, text: str, spans: list[tuple[int, int, int]]):
        self.marks = bytearray(len(text))
        for span in spans:
            self.add(span)

    def add(self, span: tuple[int, int, int]) -> None:
        self.marks[span[0] : span[2]] = b"\1" * (span[2] - span[0])

    def meets(self, span: tuple[int, int, int]) -> bool:
        return self.marks.find(1, span[0], span[2]) >= 0


@dataclass
class SpanModel:
    trees: list = field(default_factory=list)
    thresholds: tuple[float, ...] = (2.0,) * len(KINDS)  # above 1: nothing of this kind is added


def find_spans(text: str, model: SpanModel) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The base spans of a text and those that the model adds; added ones overlap no others."""
    if not text or not _LIKE_ANY.search(text):
        return [], []
    base, added = base_spans(text), []
    if min(model.thresholds) > 1:
        return base, added
    taken = _Taken(text, base)
    rest = [p for p in proposals(text) if model.thresholds[p[1]] <= 1 and not taken.meets(p)]
    if rest:
        scores = boosting.predict(model.trees, np.array([_features(text, *p) for p in rest], float))
        for score, span in sorted(zip(scores, rest), key=lambda x: (-x[0], x[1][0], -x[1][2], x[1][1])):
            if score >= model.thresholds[span[1]] and not taken.meets(span):
                added.append(span)
                taken.add(span)
    return base, sorted(added)


def _rewritten(text: str) -> tuple[str, list[list[tuple[int, int]]]]:
    """The text with its base items rewritten, and where those of each kind are now."""
    parts, items, done, length = [], [[] for _ in KINDS], 0, 0
    for start, kind, end in base_spans(text):
        if start >= done:
            forms = _rewritings(text[start:end], kind)
            form = forms[zlib.crc32(text[start:end].encode()) % len(forms)]
            length += start - done
            items[kind].append((length, length + len(form)))
            parts += [text[done:start], form]
            done, length = end, length + len(form)
    return "".join([*parts, text[done:]]), items


def _example_rows(text: str) -> Iterator[list[float]]:
    """Features, grouping and label of each proposal outside the base, once the base items are rewritten.

    The label is 1 for an item, 0 for none and -1 if it may be one: it was there before, stands
    by itself and would be an item in its fixed format.
    """
    text, items = _rewritten(text)
    taken = _Taken(text, base_spans(text))
    for start, kind, end in proposals(text):
        if taken.meets((start, kind, end)):
            continue
        features, at = _features(text, start, kind, end), bisect_left(items[kind], (start,))
        groups = [len(g) for g in _DIGITS.findall(text[start:end])]
        apart = not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())
        if (at < len(items[kind]) and items[kind][at][1] <= end) or _is_item(text[start:end], kind):
            label = 1
        else:
            label = -1 if features[-1] and apart and (kind != 3 or len(groups) > 1) else 0
        yield [*features, zlib.crc32(bytes(groups)) if kind == 3 else kind, label]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different example rows of each batch of ``apart, text``, and how often each occurs."""
    for batch in batches:
        found: Counter = Counter()
        for apart, text in zip(batch["apart"].to_pylist(), batch["text"].to_pylist()):
            found.update((apart, *map(float, row)) for row in _example_rows(text))
        rows = [list(row[1:]) for row in found]
        yield pa.RecordBatch.from_pydict(
            {"apart": pa.array([r[0] for r in found], pa.bool_()), "x": pa.array(rows, pa.list_(pa.float64())), "n": list(found.values())}
        )


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> SpanModel:
    """Fit the trees on two thirds of all documents and set each kind's threshold on the third kept apart.

    Spark counts equal example rows together, so only the different ones reach the fit.  A kind
    without enough evidence, or whose proposals are seldom valid, adds no spans.  What may be an
    item teaches nothing, unless no known item groups its digits that way: then it counts as none.
    """
    likely = docs.where(F.col(text_column).rlike(f"(?i){_LIKE_ANY.pattern}"))
    apart = F.pmod(F.xxhash64(id_column, F.lit(1)), F.lit(3)) == 0
    rows = (
        likely.select(apart.alias("apart"), F.col(text_column).alias("text"))
        .mapInArrow(_examples, "apart BOOLEAN, x ARRAY<DOUBLE>, n BIGINT")
        .groupBy("apart", "x")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    if not len(rows):
        return SpanModel()
    x = np.asarray(rows["x"].combine_chunks().flatten()).reshape(len(rows), -1)
    order = np.lexsort(x.T)  # the same trees whatever order Spark gives
    x, apart, weight = x[order], rows["apart"].to_numpy()[order], rows["n"].to_numpy()[order].astype(float)
    x, grouping, y = np.split(x, [-2, -1], axis=1)
    unknown = (y[:, 0] < 0) & np.isin(grouping[:, 0], grouping[y > 0])
    x, y, apart, weight = x[~unknown], np.maximum(y[~unknown, 0], 0), apart[~unknown], weight[~unknown]
    if not y[~apart].any():
        return SpanModel()
    trees = boosting.fit(x[~apart], y[~apart], weight[~apart])
    thresholds = []
    for kind in range(len(KINDS)):
        take = apart & (x[:, 0] == kind)
        scores = boosting.predict(trees, x[take])
        order = np.argsort(-scores, kind="stable")
        seen = np.cumsum(weight[take][order])
        right = np.cumsum((weight * y)[take][order]) / seen
        last = np.append(np.diff(scores[order]) < 0, True)[: len(order)]  # equal scores pass together
        passing = np.flatnonzero((right >= PRECISION) & last & (seen > LEAST_EVIDENCE))
        # Halfway to the next lower score, as nothing tells where between them precision falls; but
        # a span that is more likely none is never added.
        around = np.append(scores[order], 0.0)[passing[-1] : passing[-1] + 2] if len(passing) else 2.0
        thresholds.append(max(0.5, float(np.mean(around))))
    return SpanModel(trees, tuple(thresholds))


def private_spans(model: SpanModel, text: Column | str) -> Column:
    """``array<struct<kind, start, end, base>>`` by start, then kind; positions count characters.

    Null and empty texts have no spans.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,base:boolean>>")
    def spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        for batch in texts:
            out = []
            for t in batch:
                base, added = find_spans(t.as_py() or "", model)
                both = sorted([(*s, True) for s in base] + [(*s, False) for s in added])
                out.append([{"kind": KINDS[k], "start": s, "end": e, "base": b} for s, k, e, b in both])
            yield pa.array(out, pa.list_(kind))

    return spans(text)


def redact(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, they are replaced together, named after the first.  Null texts stay null
    and other columns are unchanged.
    """
    model = fit(docs, id_column, text_column)

    @F.arrow_udf("string")
    def redacted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            out = []
            for t in batch:
                text = t.as_py()
                parts, done = [], 0
                for start, kind, end in sorted(sum(find_spans(text or "", model), [])):
                    if start >= done:
                        parts += [text[done:start], f"[{KINDS[kind]}]"]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if parts else text)
            yield pa.array(out, pa.string())

    return docs.withColumn(text_column, redacted(text_column))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts per kind, a digest of the base spans, and all spans."""
    docs = documents(spark, folder)
    found = docs.select("doc_id", private_spans(fit(docs), whole_text()).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    of_kind = lambda k: F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *map(of_kind, KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: ~s["base"])).cast("long").alias("n_added"),
    )
