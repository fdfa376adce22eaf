"""Decoding of change messages: envelopes, report rows and evaluation requests.

Messages are JSON text.  The envelope is parsed once with a fixed schema; the
row image is kept as a map from lower-cased field name to the field's text,
so images with any subset of fields, in any key case, decode the same way.
Every message is either accepted or rejected with exactly one reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ENVELOPE_SCHEMA, REPORT_ID_FIELDS, REPORT_INT_FIELDS, REPORT_STRING_FIELDS

# Reasons a report message is rejected, in the order they are tested.
REJECT_REASONS = ["unreadable", "not_insert", "no_image", "bad_key", "bad_measurement"]

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decode_envelopes(changes: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``readable``, the envelope fields and the lower-cased ``image`` map.

    ``readable`` is true when the text is one JSON object and nothing else.
    Unreadable rows keep their text (for quarantine) and get NULL envelope
    fields.  An image that is no object is NULL.
    """
    # Read as the only element of an array, so that text after the object shows.
    parsed = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), T.ArrayType(ENVELOPE_SCHEMA))
    # The one-element explode pins its value: the text is parsed once per row,
    # however many fields and filters read it (filters are not pushed below a
    # generator, and a filter does not share repeated subexpressions).
    e = changes.select("*", F.explode(F.array(parsed)).alias("_e"))
    one = (F.size("_e") == 1) & F.get("_e", F.lit(0)).isNotNull() & trim_blanks(F.col(value)).startswith("{")
    e = e.withColumn("readable", F.coalesce(one, F.lit(False)))

    def field(name: str) -> Column:
        return F.when(F.col("readable"), F.get("_e", F.lit(0))[name])

    e = e.select(
        *changes.columns,
        "readable",
        field("table").alias("source_table"),
        *[field(name).alias(name) for name in ("op_type", "op_ts", "current_ts", "pos")],
        field("after").alias("raw_image"),
    )
    return e.select("*", F.explode(F.array(lower_keys(F.col("raw_image")))).alias("image"))


# Separator for joining field names; it cannot occur in a JSON field name
# that the producers write.
_KEY_SEP = "\u0001"


def lower_keys(m: Column) -> Column:
    """The map with lower-cased keys; of keys that differ only in case the last one counts.

    Built from array functions rather than a lambda, so that Spark can
    compute it once per row and share it between every field read from it.
    Lambdas serve only maps with such keys, or with the separator in a key.
    """
    keys = F.split(F.lower(F.array_join(F.map_keys(m), _KEY_SEP)), _KEY_SEP)
    lowered = F.transform(F.map_keys(m), F.lower)
    last = F.filter(
        F.transform(F.map_entries(m), lambda e, i: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("i"))),
        lambda e: e["i"] == F.size(m) - F.array_position(F.reverse(lowered), e["key"]))
    settled = F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"])))
    plain = (F.size(keys) == F.size(m)) & (F.size(F.array_distinct(keys)) == F.size(m))
    return F.when(F.size(m) == 0, m).when(plain, F.map_from_arrays(keys, F.map_values(m))).otherwise(settled)


def image_field(name: str, image: str = "image") -> Column:
    """Text of one image field by lower-case name (NULL when absent or null)."""
    return F.element_at(F.col(image), F.lit(name.lower()))


def has_field(name: str, image: str = "image") -> Column:
    return F.map_contains_key(F.col(image), F.lit(name.lower()))


def is_insert(op: str = "op_type") -> Column:
    return F.col(op).isin("I", "i")


# White space that producers put around values, the ideographic blank included.
BLANKS = " \t\n\x0b\f\r\u00a0\u3000"


def trim_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def as_integer(text: Column, dtype: T.DataType = T.LongType()) -> Column:
    """Text that reads as an integer (quoted digits allowed), else NULL."""
    t = trim_blanks(text)
    return F.when(t.rlike(_INTEGER), t.try_cast(dtype))


def as_decimal_number(text: Column) -> Column:
    """Text that, trimmed of white space, is a finite decimal number, as a double."""
    t = trim_blanks(text)
    d = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def reject_reason(decoded: DataFrame) -> Column:
    """First reason that applies to a decoded report message, NULL when accepted."""
    bad_key = F.lit(False)
    for f in REPORT_ID_FIELDS:
        bad_key = bad_key | as_integer(image_field(f), REPORT_INT_FIELDS.get(f, T.LongType())).isNull()
    rd = image_field("report_data")
    bad_measurement = rd.isNotNull() & as_decimal_number(rd).isNull()
    return (
        F.when(~F.col("readable"), F.lit("unreadable"))
        .when(~F.coalesce(is_insert(), F.lit(False)), F.lit("not_insert"))
        .when(F.col("image").isNull(), F.lit("no_image"))
        .when(bad_key, F.lit("bad_key"))
        .when(bad_measurement, F.lit("bad_measurement"))
    )


def classify_reports(changes: DataFrame) -> DataFrame:
    """Decoded report messages with a ``reason`` column (NULL = accepted)."""
    d = decode_envelopes(changes)
    return d.withColumn("reason", reject_reason(d))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def report_rows(accepted_messages: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Typed report rows from accepted messages.

    Integer fields that do not read as integers are NULL; ``report_data`` is
    the parsed number (NULL when null or absent; 999 stays 999).  ``carry``
    keeps extra input columns such as the stream offsets.
    """
    # All whole numbers are read by one expression.  With one for each, the
    # generated code is too long for the JVM to compile.
    names = F.array(*[F.lit(name.lower()) for name in REPORT_INT_FIELDS])
    numbers = F.transform(names, lambda name: as_integer(F.element_at(F.col("image"), name)))
    rows = accepted_messages.select("*", F.explode(F.array(numbers)).alias("_numbers"))
    cols: list[Column] = [F.col(c) for c in (carry or [])]
    cols.append(F.col("pos"))
    for i, (name, dtype) in enumerate(REPORT_INT_FIELDS.items()):
        cols.append(F.get("_numbers", F.lit(i)).try_cast(dtype).alias(name))
    for name in REPORT_STRING_FIELDS:
        cols.append(image_field(name).alias(name))
    cols.append(as_decimal_number(image_field("report_data")).alias("report_data"))
    return rows.select(*cols)


def destination(table: str = "source_table") -> Column:
    """Destination table: the source name without its schema, upper-cased, plus ``_BUCKET``."""
    return F.concat(F.upper(F.substring_index(F.col(table), ".", -1)), F.lit("_BUCKET"))


# Evaluation requests ----------------------------------------------------------------

_REQUEST_FIELDS = {
    "group_id": ("id", T.LongType()),
    "times_id": ("plan_times_id", T.LongType()),
    "item_id": ("project_id", T.IntegerType()),
    "rule_type": ("eva_stand_identy", T.IntegerType()),
}


def decode_requests(requests: DataFrame) -> DataFrame:
    """Evaluation requests: one current tolerance rule per (group, round, analyte).

    Accepts readable inserts with an image whose ids read as integers and
    whose tolerance, when given, reads as a number.  A NULL rule type drops
    the request; the highest ``pos`` wins per key.
    """
    d = decode_envelopes(requests).where(
        F.col("readable") & F.coalesce(is_insert(), F.lit(False)) & F.col("image").isNotNull()
    )
    cols = [F.col("pos")]
    ok = F.lit(True)
    for out, (src, dtype) in _REQUEST_FIELDS.items():
        raw = image_field(src)
        val = as_integer(raw, dtype)
        cols.append(val.alias(out))
        ok = ok & val.isNotNull()
    tol_raw = image_field("eva_stand_value")
    bare = trim_blanks(tol_raw)
    tol = F.when(bare.rlike(_DECIMAL), bare.try_cast("decimal(20,6)"))
    cols.append(tol.alias("tolerance"))
    ok = ok & (tol_raw.isNull() | tol.isNotNull())
    rules = d.where(ok).select(*cols)
    latest = rules.groupBy("group_id", "times_id", "item_id").agg(
        F.max(F.struct("pos", "rule_type", "tolerance")).alias("_r")
    )
    return latest.select(
        "group_id", "times_id", "item_id",
        F.col("_r.rule_type").alias("rule_type"),
        F.col("_r.tolerance").alias("tolerance"),
        F.col("_r.pos").alias("pos"),
    )


def explode_json_array(df: DataFrame, column: str, element_schema: T.StructType | str) -> DataFrame:
    """One row per element of a JSON array held as text, with the element's fields as columns.

    Rows whose text is not an array of objects give no rows; other columns
    of ``df`` are kept.
    """
    schema = T.ArrayType(element_schema) if isinstance(element_schema, T.StructType) \
        else f"array<struct<{element_schema}>>"
    parsed = F.from_json(F.col(column), schema)
    return df.select(*[c for c in df.columns if c != column], F.inline(parsed))
