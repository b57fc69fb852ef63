"""Strict parsing and classification of landed JSON Lines.

Every line gets exactly one outcome, the first that applies:

``blank``          empty or white space only, of any kind (ignored, never rejected)
``malformed``      not exactly one strict JSON object; one that repeats a key or nests over 1,000 deep is none
``mistyped``       a known field has the wrong JSON type
``anonymous``      no customer id (or no event object)
``no_ip``          a customer id but no IP
``missing_id``     identified, but no id
``bad_timestamp``  identified, but no usable event time
``kept``           a clean event

Parsing is JVM-side: ``try_parse_json`` builds a VARIANT (strict: no single quotes,
NaN, leading zeros or truncation) and ``schema_of_variant`` gives each scalar field's
exact JSON type.  Whether a value is an object is tested by casting it to an empty
struct, which succeeds only for objects and, unlike ``schema_of_variant``, does not
describe the whole nested object.  The line is parsed wrapped as ``[line,0]``: a line holding one JSON value
and nothing else gives exactly the two elements ``line`` and ``0``, so trailing content
after the object is caught too.

The classification is a wide projection; callers that filter it several ways should
materialize it first (``checkpoint``), or the optimizer copies it into each filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.timecols import parse_event_time

OUTCOMES = ("blank", "malformed", "mistyped", "anonymous", "no_ip", "missing_id", "bad_timestamp", "kept")
REJECT_REASONS = ("malformed", "mistyped", "missing_id", "bad_timestamp")

# Known fields: output name -> (path in the wrapped array, accepted JSON types besides null).
FIELDS = {
    "id": ("$[0].id", ("BIGINT",)),
    "type": ("$[0].type", ("STRING",)),
    "event": ("$[0].event", ("OBJECT",)),
    "user_agent": ("$[0].event['user-agent']", ("STRING",)),
    "ip": ("$[0].event.ip", ("STRING",)),
    "customer_id": ("$[0].event['customer-id']", ("STRING", "BIGINT")),
    "timestamp_text": ("$[0].event.timestamp", ("STRING",)),
    "query": ("$[0].event.query", ("STRING",)),
    "page": ("$[0].event.page", ("STRING",)),
    "referrer": ("$[0].event.referrer", ("STRING",)),
    "product": ("$[0].event.product", ("BIGINT",)),
    "position": ("$[0].event.position", ("BIGINT",)),
}

# A customer id beyond 64 bits is read as a decimal without fraction, of up to 38 digits.
LARGE_INTEGER = r"^DECIMAL\((19|[23]\d),0\)$"

# Output type of each extracted field.
_TARGET = {"id": "bigint", "product": "bigint", "position": "bigint"}


def classify_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, value``, the ``outcome`` and the typed payload fields of each line.

    Fields are null unless the line is a well-typed object.  ``customer_id`` is a
    number's decimal text or the string exactly as sent; ``timestamp`` is the parsed
    event time (null if unusable).  The line is parsed once; each field's type and value
    are read from the variant in one projection and combined in the next.
    """
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit(",0]"))
    v = F.col("_v")

    def at(path: str) -> Column:
        return F.variant_get(v, path, "variant")

    def is_object(path: str) -> Column:
        return F.try_variant_get(v, path, "struct<>").isNotNull()

    event_path = FIELDS["event"][0]
    scalars = {n: spec for n, spec in FIELDS.items() if n != "event"}

    # The parser stops at the bracket that closes the array.  A line that closes it early can
    # hide its end there, so such lines must also be the second and last element of an array.
    last = F.when(F.col("value").contains("]"), F.try_parse_json(F.concat(F.lit("[0,"), F.col("value"), F.lit("]"))))
    parsed = lines.select("file", "line_no", "value", F.try_parse_json(wrapped).alias("_v"), last.alias("_last"))
    # Type names: 'STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for a JSON null, SQL null if absent.
    typed = parsed.select(
        "file",
        "line_no",
        "value",
        F.try_variant_get(v, "$[1]", "bigint").alias("_tail"),
        F.schema_of_variant(at("$[2]")).alias("_extra"),
        is_object("$[0]").alias("_root_object"),
        (
            ~F.col("value").contains("]")
            | (F.try_variant_get("_last", "$[1]", "struct<>").isNotNull() & F.variant_get("_last", "$[2]", "variant").isNull())
        ).alias("_whole"),
        (at(event_path).isNull() | F.is_variant_null(at(event_path)) | is_object(event_path)).alias("_event_ok"),
        *[F.schema_of_variant(at(path)).alias(f"_t_{n}") for n, (path, _) in scalars.items()],
        *[F.try_variant_get(v, path, _TARGET.get(n, "string")).alias(f"_x_{n}") for n, (path, _) in scalars.items()],
        F.try_variant_get(v, FIELDS["customer_id"][0], "bigint").alias("_x_customer_num"),
    )
    single_object = (
        F.coalesce(F.col("_tail") == 0, F.lit(False))
        & F.col("_extra").isNull()
        & F.col("_root_object")
        & F.col("_whole")
    )
    well_typed = F.col("_event_ok")
    for n, (_, accepted) in scalars.items():
        t = F.col(f"_t_{n}")
        large = t.rlike(LARGE_INTEGER) if n == "customer_id" else F.lit(False)
        well_typed = well_typed & (t.isNull() | (t == "VOID") | t.isin(*accepted) | large)
    flags = typed.select(
        "*",
        F.col("value").rlike(r"(?U)^\s*$").alias("_blank"),
        single_object.alias("_single"),
        (single_object & well_typed).alias("_ok"),
    )
    ok = F.col("_ok")
    customer = F.when(F.col("_t_customer_id") == "BIGINT", F.col("_x_customer_num").cast("string")).when(
        F.col("_t_customer_id") != "VOID", F.col("_x_customer_id")
    )
    names = [n for n in FIELDS if n not in ("event", "customer_id")]
    out = flags.select(
        "file",
        "line_no",
        "value",
        "_blank",
        "_single",
        "_ok",
        *[F.when(ok, F.col(f"_x_{n}")).alias(n) for n in names],
        F.when(ok, customer).alias("customer_id"),
    ).withColumn("timestamp", parse_event_time(F.col("timestamp_text")))
    outcome = (
        F.when(F.col("_blank"), "blank")
        .when(~F.col("_single"), "malformed")
        .when(~ok, "mistyped")
        .when(F.col("customer_id").isNull(), "anonymous")
        .when(F.col("ip").isNull(), "no_ip")
        .when(F.col("id").isNull(), "missing_id")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
        .otherwise("kept")
    )
    return out.withColumn("outcome", outcome).drop("_blank", "_single", "_ok")


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Every well-typed object line, anonymous ones included, with all payload fields."""
    return classified.where(~F.col("outcome").isin("blank", "malformed", "mistyped")).select(
        "file", "line_no", "id", "type", "user_agent", "ip", "customer_id", "timestamp_text",
        "query", "page", "referrer", "product", "position",
    )


def kept_line_events(classified: DataFrame) -> DataFrame:
    """Identified lines with an id and usable time, in the stored layout plus ``file, line_no``."""
    return classified.where(F.col("outcome") == "kept").select(
        "file", "line_no", "id", F.col("type").alias("event_type"), "timestamp", "customer_id",
        "user_agent", "ip", "query", "page", "referrer",
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that cannot become events: ``file, line_no, value, reason``."""
    return classified.where(F.col("outcome").isin(*REJECT_REASONS)).select(
        "file", "line_no", "value", F.col("outcome").alias("reason")
    )


def line_audit(classified: DataFrame) -> DataFrame:
    """``file, outcome, lines``: what became of every landed line."""
    return classified.groupBy("file", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def landing_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest against the lines present: ``ok``, ``short``, ``long``, ``missing``,
    ``bytes_differ`` or ``unlisted`` per file."""
    actual = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("actual_lines"),
        F.sum(F.octet_length("value") + 1).cast("long").alias("actual_bytes"),
    )
    declared = files.select("file", F.col("line_count").alias("declared_lines"), F.col("byte_count").alias("declared_bytes"))
    j = declared.join(actual, "file", "full_outer").withColumn("_listed", F.col("declared_lines").isNotNull() | F.col("declared_bytes").isNotNull())
    listed = files.select("file", F.lit(True).alias("_in_manifest"))
    j = j.join(listed, "file", "left")
    al = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("long")
    ab = F.coalesce(F.col("actual_bytes"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_in_manifest").isNull(), "unlisted")
        .when(al == 0, "missing")
        .when(al < F.col("declared_lines"), "short")
        .when(al > F.col("declared_lines"), "long")
        .when(~ab.eqNullSafe(F.col("declared_bytes")), "bytes_differ")
        .otherwise("ok")
    )
    return j.select("file", "declared_lines", al.alias("actual_lines"), "declared_bytes", ab.alias("actual_bytes"), status.alias("status"))
