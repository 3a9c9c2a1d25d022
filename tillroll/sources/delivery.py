"""Raw delivery text: cleaning, strict JSON checks and classification.

A delivery is a set of text files of one collection each, held as rows of
``(file_name, line_no, collection, line)``. Records come one per line in one of three
framings (bare lines; ``[`` and ``]`` on lines of their own with commas after records;
``[`` and ``]`` glued to the first and last record). Everything here is a per-line
projection that Spark runs in one stage without a shuffle. Files that are one JSON array
as a whole are read by :mod:`tillroll.sources.array_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text appended after a record before parsing: Spark's JSON parsers stop at the end of
# the first value and ignore what follows, so a record is exactly one JSON value only
# if "[record, SENTINEL]" parses to a two-element array ending in this sentinel.
_SENTINEL_JSON = '"\\u0000end-of-record"'
_SENTINEL = "\u0000end-of-record"

# Fields the load requires, as JSON paths, per collection; a JSON null counts as absent.
REQUIRED_PATHS = {
    "users": ["_id.$oid", "active", "createdDate.$date", "role"],
    "brands": ["_id.$oid", "barcode", "cpg.$id.$oid"],
    "receipts": ["_id.$oid", "userId", "createDate.$date", "dateScanned.$date", "rewardsReceiptStatus"],
}

# Typed fields whose values a loadable record must be able to convert.
INTEGER_FIELDS = {
    "receipts": ["bonusPointsEarned", "purchasedItemCount"],
    "items": ["quantityPurchased", "userFlaggedQuantity"],
}
DECIMAL_FIELDS = {
    "receipts": ["pointsEarned", "totalSpent"],
    "items": ["finalPrice", "itemPrice", "discountedItemPrice", "userFlaggedPrice"],
}
BOOLEAN_FIELDS = {
    "users": ["active"],
    "brands": ["topBrand"],
    "items": ["needsReview", "preventTargetGapPoints", "userFlaggedNewItem"],
}

DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+(\.0*)?\s*$"

STATUS_CORRUPT = "corrupt"
STATUS_MISSING_KEY = "missing_key"
STATUS_BAD_VALUE = "bad_value"
STATUS_OK = "ok"


# ---------------------------------------------------------------- text


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def trimmed(line: Column | str = "line") -> Column:
    return _trim_ws(F.col(line) if isinstance(line, str) else line)


def is_blank(line: Column | str = "line") -> Column:
    """Empty, white space only, or a lone bracket after trimming."""
    return trimmed(line).isin("", "[", "]")


def clean_record(line: Column | str = "line") -> Column:
    """Strip the framing around one record, leaving its text otherwise byte for byte.

    Trim; drop one leading ``[``; drop trailing commas; drop one trailing ``]``; drop
    trailing commas again; trim.
    """
    c = trimmed(line)
    c = F.regexp_replace(c, r"^\[", "")
    c = F.regexp_replace(c, r",+$", "")
    c = F.regexp_replace(c, r"\]$", "")
    c = F.regexp_replace(c, r",+$", "")
    return _trim_ws(c)


# ---------------------------------------------------------------- JSON


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))


def parse_one(text: Column, kind: str = "OBJECT") -> Column:
    """The text as a VARIANT when it is exactly one JSON value of ``kind``, else NULL.

    Strict JSON: no trailing text, no second value, no trailing comma, no NaN, no
    duplicate keys.
    """
    w = _wrapped(text)
    items = w.cast("array<variant>")
    value = F.variant_get(w, "$[0]", "variant")
    ok = (
        (F.array_size(items) == 2)
        & (F.variant_get(w, "$[1]", "string") == F.lit(_SENTINEL))
        & F.schema_of_variant(value).startswith(kind)
    )
    return F.when(ok, value)


def parsed_once(v: Column) -> Column:
    """Keep the optimizer from copying a parse into every expression that reads it.

    Filters on values derived from a parsed record would otherwise be pushed below the
    projection that parses it, each use replaced by the whole parse, so one line
    would be parsed dozens of times. An expression Spark treats as non-deterministic
    (here one that always yields ``v``) is neither inlined into consumers nor crossed by
    pushed-down filters.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), v)


def _json_path(path: str) -> str:
    return "$" + "".join(f"['{p}']" for p in path.split("."))


def get(v: Column, path: str, type_: str = "string") -> Column:
    """A field of a parsed record by dotted path (``_id.$oid``); NULL if absent or null."""
    return F.try_variant_get(v, _json_path(path), type_)


def field(v: Column, path: str) -> Column:
    """A field as a VARIANT (SQL NULL when absent, a variant null for JSON null)."""
    return F.variant_get(v, _json_path(path), "variant")


def present(v: Column, path: str) -> Column:
    return field(v, path).isNotNull()


def json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(field(v, path)), F.lit(False))


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _is_absent_or_null(x: Column) -> Column:
    return x.isNull() | (_kind(x) == F.lit("VOID"))


def _as_text(x: Column) -> Column:
    return F.variant_get(x, "$", "string")


def decimal_ok(x: Column) -> Column:
    """A numeric JSON value, or text holding a decimal number (absent and null pass)."""
    k = _kind(x)
    numeric = k.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    text_number = (k == F.lit("STRING")) & _as_text(x).rlike(DECIMAL_TEXT)
    return _is_absent_or_null(x) | numeric | text_number


def integer_ok(x: Column) -> Column:
    """A JSON integer (``5`` or ``5.0``), or text holding one, of at most 32 bits (absent
    and null pass)."""
    k = _kind(x)
    integral = k.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$")
    text_int = (k == F.lit("STRING")) & _as_text(x).rlike(INTEGER_TEXT)
    return _is_absent_or_null(x) | ((integral | text_int) & to_integer(x).isNotNull())


def to_integer(x: Column) -> Column:
    """An integer field, quoted or bare; NULL if it does not fit 32 bits."""
    return _as_text(x).try_cast("double").try_cast("int")


def boolean_ok(x: Column) -> Column:
    """``true``/``false``, or their text in any case (absent and null pass)."""
    k = _kind(x)
    text_bool = (k == F.lit("STRING")) & F.lower(_as_text(x)).isin("true", "false")
    return _is_absent_or_null(x) | (k == F.lit("BOOLEAN")) | text_bool


def to_boolean(x: Column) -> Column:
    """A boolean field: JSON booleans and their text in any case; else NULL."""
    return F.when(_kind(x) == F.lit("BOOLEAN"), F.variant_get(x, "$", "boolean")).when(
        _kind(x) == F.lit("STRING"),
        F.when(F.lower(_as_text(x)) == "true", F.lit(True)).when(
            F.lower(_as_text(x)) == "false", F.lit(False)
        ),
    )


def _typed_fields(scope: str) -> list[tuple[str, str]]:
    pairs = [(f, "int") for f in INTEGER_FIELDS.get(scope, [])]
    pairs += [(f, "dec") for f in DECIMAL_FIELDS.get(scope, [])]
    pairs += [(f, "bool") for f in BOOLEAN_FIELDS.get(scope, [])]
    return pairs


def _struct_type(scope: str) -> str:
    """A struct of the scope's typed fields, each kept as a VARIANT."""
    return "struct<" + ",".join(f"`{f}`:variant" for f, _ in _typed_fields(scope)) + ">"


_CHECKS = {"int": integer_ok, "dec": decimal_ok, "bool": boolean_ok}


def _fields_ok(fields: Column, scope: str) -> Column:
    out = F.lit(True)
    for f, kind in _typed_fields(scope):
        out = out & _CHECKS[kind](fields.getField(f))
    return out


def _values_ok(v: Column, scope: str) -> Column:
    """All typed fields of one object convert. Only those fields are extracted, in one
    cast to a struct, so an object's other fields are never copied."""
    if not _typed_fields(scope):
        return F.lit(True)
    return F.coalesce(_fields_ok(F.try_variant_get(v, "$", _struct_type(scope)), scope), F.lit(True))


def values_ok(v: Column, collection: Column) -> Column:
    """Every typed field of the record (item fields included) holds a convertible value."""
    items = F.coalesce(
        F.try_variant_get(v, "$.rewardsReceiptItemList", f"array<{_struct_type('items')}>"),
        F.array().cast(f"array<{_struct_type('items')}>"),
    )
    receipts_ok = _values_ok(v, "receipts") & F.coalesce(
        F.forall(items, lambda it: F.coalesce(_fields_ok(it, "items"), F.lit(True))), F.lit(True)
    )
    return (
        F.when(collection == "receipts", receipts_ok)
        .when(collection == "users", _values_ok(v, "users"))
        .when(collection == "brands", _values_ok(v, "brands"))
        .otherwise(F.lit(True))
    )


def keys_present(v: Column, collection: Column) -> Column:
    """Every required key of the collection is present and not null."""
    out = F.lit(True)
    for name, paths in REQUIRED_PATHS.items():
        ok = F.lit(True)
        for p in paths:
            ok = ok & F.coalesce(get(v, p).isNotNull(), F.lit(False))
        out = F.when(collection == name, ok).otherwise(out)
    return out


# ---------------------------------------------------------------- line tables


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over the cluster before per-line parsing when the scan is narrow.

    Parsing and checking JSON is CPU work per line. A delivery read from few large row
    groups yields few partitions, so it is redistributed round-robin to the default
    parallelism; a wide scan (the normal case at scale) is left as it is, adding no
    shuffle.
    """
    if lines.isStreaming:
        return lines
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target)



def repair_export_lines(lines: DataFrame) -> DataFrame:
    """One row per record line: cleaned text and whether it is exactly one JSON object."""
    kept = spread(lines).filter(~is_blank("line"))
    record = clean_record("line")
    return kept.select(
        "file_name",
        "line_no",
        "collection",
        record.alias("record"),
    ).withColumn("valid", parse_one(F.col("record")).isNotNull())


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Record lines with the cleaned text, the parsed object ``doc`` and a ``status``.

    ``status`` is the first of ``corrupt`` (not exactly one JSON object),
    ``missing_key`` (a required key absent or null), ``bad_value`` (a typed field that
    cannot convert) and ``ok``.
    """
    repaired = spread(lines).filter(~is_blank("line")).select(
        "file_name", "line_no", "collection", clean_record("line").alias("record")
    )
    return with_status(repaired.withColumn("doc", parsed_once(parse_one(F.col("record")))))


def with_status(records: DataFrame) -> DataFrame:
    """Add ``status`` and ``record_id`` to records parsed as ``doc`` (NULL: no JSON object)."""
    d, coll = F.col("doc"), F.col("collection")
    status = (
        F.when(d.isNull(), F.lit(STATUS_CORRUPT))
        .when(~keys_present(d, coll), F.lit(STATUS_MISSING_KEY))
        .when(~values_ok(d, coll), F.lit(STATUS_BAD_VALUE))
        .otherwise(F.lit(STATUS_OK))
    )
    return records.withColumn("status", status).withColumn("record_id", get(d, "_id.$oid"))


def classify_delivery_lines(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines).select(
        "file_name", "line_no", "collection", "status", "record_id"
    )


def ok_records(lines: DataFrame, collection: str) -> DataFrame:
    """Loadable records of one collection: ``file_name, line_no, doc``."""
    return (
        parsed_lines(lines.filter(F.col("collection") == collection))
        .filter(F.col("status") == STATUS_OK)
        .select("file_name", "line_no", "doc")
    )


def malformed_json(lines: DataFrame) -> DataFrame:
    """Lines per collection and status: blank, valid as is, repairable, or corrupt."""
    t = trimmed("line")
    status = (
        F.when(t.isin("", "[", "]"), F.lit("blank"))
        .when(parse_one(t).isNotNull(), F.lit("valid"))
        .when(parse_one(clean_record("line")).isNotNull(), F.lit("repairable"))
        .otherwise(F.lit("corrupt"))
    )
    return spread(lines).groupBy("collection", status.alias("status")).agg(
        F.count(F.lit(1)).alias("line_count")
    )


def field_presence(lines: DataFrame) -> DataFrame:
    """Per collection and top-level key: records carrying it, and those setting it null."""
    records = repair_export_lines(lines).filter("valid")
    totals = records.groupBy("collection").agg(F.count(F.lit(1)).alias("total_records"))
    entries = records.select(
        "collection",
        F.explode(F.from_json("record", "map<string,string>")).alias("field", "value"),
    )
    per_key = entries.groupBy("collection", "field").agg(
        F.count(F.lit(1)).alias("present_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
    )
    return per_key.join(totals, "collection").select(
        "collection", "field", "present_count", "null_count", "total_records"
    )
