"""Whole deliveries of JSON export files: loading them, applying one after the other,
the history they leave, and the values their senders have to correct.

Files may be one JSON array each or hold one record a line; see
:mod:`tillroll.sources.array_files`. Everything a delivery adds carries its number, so a row
tells which delivery its kept version came from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans import merge
from tillroll.plans.model import (
    BRAND_COLUMNS,
    ITEM_LIST,
    RECEIPT_COLUMNS,
    USER_COLUMNS,
    build_brands,
    build_receipt_items,
    build_receipts,
    build_users,
)
from tillroll.sources.array_files import records
from tillroll.sources.delivery import (
    BOOLEAN_FIELDS,
    DECIMAL_FIELDS,
    DECIMAL_TEXT,
    INTEGER_FIELDS,
    INTEGER_TEXT,
    STATUS_OK,
    values_ok,
)
from tillroll.sources.docs import BRAND_DOCS, EXPORT_LINES, LATER_EXPORT_LINES, RECEIPT_DOCS, USER_DOCS, Exports
from tillroll.sources.sinks import VersionedStore

COLLECTIONS = ("users", "brands", "receipts")


def _loadable(parsed: DataFrame, collection: str, columns: list[Column], number: int) -> DataFrame:
    ok = (F.col("collection") == collection) & (F.col("status") == STATUS_OK)
    return parsed.filter(ok).select("file_name", "line_no", *columns, "doc", F.lit(number).alias("_src"))


def _write_delivery(store: VersionedStore, version: str, before: dict[str, DataFrame], parsed: DataFrame,
                    number: int) -> dict[str, DataFrame]:
    """Write the tables as they are after one delivery; ``before`` may hold no rows."""
    users = _loadable(parsed, "users", merge.delivered_users(), number)
    brands = _loadable(parsed, "brands", merge.delivered_brands(), number)
    receipts = _loadable(parsed, "receipts", merge.delivered_receipts(), number)
    after = {
        "users": store.write_table(version, "users", merge.merge_first(before["users"], users, "user_id", USER_COLUMNS)),
        "brands": store.write_table(version, "brands", merge.merge_first(before["brands"], brands, "barcode", BRAND_COLUMNS)),
        "receipts": store.write_table(version, "receipts", merge.merge_receipts(before["receipts"], receipts)),
    }
    items = merge.items_after(before["receipts"], after["receipts"], before["receipt_items"], receipts)
    after["receipt_items"] = store.write_table(version, "receipt_items", items)
    refused = parsed.filter(F.col("status") != STATUS_OK).drop("doc")
    store.write_table(version, "quarantine", refused)
    return after


def load_json_exports(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load users, brands, receipts and their items from export files alone.

    Publishes the four tables and the quarantined records as one new version and returns
    its receipts. A load that fails leaves the version before it readable.
    """
    store = VersionedStore(spark, root)
    version = store.new_version()
    parsed = records(lines).checkpoint()
    none = parsed.filter(F.lit(False))
    before = {
        "users": none.select(*merge.delivered_users()),
        "brands": none.select(*merge.delivered_brands()),
        "receipts": none.select(*merge.delivered_receipts()),
        "receipt_items": none.select(
            F.col("line_no").alias("receipt_item_id"), F.col("record_id").alias("receipt_id"),
            *merge.delivered_item(F.col("doc")),
        ),
    }
    _write_delivery(store, version, before, parsed, 1)
    store.publish({}, version=version)
    return store.read("receipts", version).select(*RECEIPT_COLUMNS)


# ---------------------------------------------------------------- one delivery after the other


class ModelChain:
    """Versions of the model, each made from the one before by one delivery.

    A version is named after the files that led to it. One that is already published is
    never made again: a rerun changes nothing, and a run that was stopped goes on after the
    last complete version.
    """

    def __init__(self, spark: SparkSession, x: Exports, root: str):
        self.x, self.store, self.number = x, VersionedStore(spark, root), 0
        self.version = x.fingerprint(USER_DOCS, BRAND_DOCS, RECEIPT_DOCS)
        if not self.store.is_published(self.version):
            receipts = merge.with_origin(build_receipts(x.receipts), 0)
            self.store.publish({
                "users": merge.with_origin(build_users(x.users), 0),
                "brands": merge.with_origin(build_brands(x.brands), 0),
                "receipts": receipts, "receipt_items": build_receipt_items(x.receipts),
            }, version=self.version)

    def tables(self, version: str | None = None) -> dict[str, DataFrame]:
        names = (*COLLECTIONS, "receipt_items")
        return {name: self.store.read(name, version or self.version) for name in names}

    def apply(self, name: str, lines: DataFrame) -> DataFrame:
        """Apply the delivery in table ``name`` and return what it changed, by collection."""
        self.number += 1
        led_here = f"{self.version} {self.x.fingerprint(name)}"
        version = hashlib.sha256(led_here.encode()).hexdigest()[:16]
        if not self.store.is_published(version):
            before = self.tables()
            parsed = records(lines).checkpoint()
            after = _write_delivery(self.store, version, before, parsed, self.number)
            changes = _changes(before, after, parsed, self.number)
            self.store.publish({"changes": changes}, version=version)
        self.version = version
        return self.store.read("changes", version)


def _changes(before: dict[str, DataFrame], after: dict[str, DataFrame], parsed: DataFrame, number: int) -> DataFrame:
    """Rows inserted, updated, quarantined and held afterwards, one row per collection."""
    refused = F.count_if(F.col("status") != STATUS_OK)
    held = parsed.groupBy("collection").agg(refused.alias("quarantined_records"))
    out = None
    for name in COLLECTIONS:
        from_here = F.count_if(F.col("_src") == number).alias("_from_here")
        new = F.col("model_rows") - before[name].agg(F.count("*")).scalar()
        counts = after[name].agg(F.count("*").alias("model_rows"), from_here).select(
            F.lit(name).alias("collection"), new.alias("inserted_rows"),
            (F.col("_from_here") - new).alias("updated_rows"), "model_rows",
        )
        out = counts if out is None else out.unionByName(counts)
    return out.join(held, "collection", "left").select(
        F.lit(number).alias("delivery_no"), "collection", "inserted_rows", "updated_rows",
        F.coalesce("quarantined_records", F.lit(0)).alias("quarantined_records"), "model_rows",
    )


def apply_deliveries(spark: SparkSession, x: Exports, root: str) -> DataFrame:
    """Apply both deliveries to the exported model; one row of changes per delivery and collection."""
    chain = ModelChain(spark, x, root)
    first = chain.apply(EXPORT_LINES, x.lines)
    return first.unionByName(chain.apply(LATER_EXPORT_LINES, x.later_lines))


# ---------------------------------------------------------------- receipt versions


def receipt_versions(x: Exports) -> DataFrame:
    """Every exported and delivered version of every receipt, one per ``modify_date``."""
    versions = merge.with_origin(build_receipts(x.receipts), 0)
    for number, lines in enumerate((x.lines, x.later_lines), 1):
        parsed = records(lines.filter(F.col("collection") == "receipts"))
        versions = versions.unionByName(_loadable(parsed, "receipts", merge.delivered_receipts(), number).drop("doc"))
    origin = F.struct(*merge.ORIGIN)
    rest = [c for c in RECEIPT_COLUMNS if c not in ("receipt_id", "modify_date")]
    kept = versions.groupBy("receipt_id", "modify_date").agg(F.max_by(F.struct(*rest), origin).alias("_v"))
    return kept.select("receipt_id", "modify_date", "_v.*")


def receipt_version_history(spark: SparkSession, x: Exports, root: str) -> DataFrame:
    """Each version with the time it was valid; written as a new version of the history table.

    Versions are placed by their own ``modify_date``, so one that is delivered late ends the
    validity of the version before it and begins before the next.
    """
    by_time = Window.partitionBy("receipt_id").orderBy("modify_date")
    history = receipt_versions(x).select(
        "receipt_id", F.row_number().over(by_time).alias("version_no"), "rewards_receipt_status", "total_spent",
        F.col("modify_date").alias("valid_from"), F.lead("modify_date").over(by_time).alias("valid_to"),
        F.lead(F.lit(True)).over(by_time).isNull().alias("is_current"),
    )
    store = VersionedStore(spark, root)
    return store.read("history", store.publish({"history": history}))


# ---------------------------------------------------------------- values to correct


def _numbers_as_text():
    """UDF: a JSON record with every bare number in quotes, written as it was delivered."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import json

        for texts in batches:
            yield pd.Series([json.dumps(json.loads(t, parse_int=str, parse_float=str)) for t in texts], dtype=object)

    return F.pandas_udf(run, "string")


_EXPECTED = {
    "integer": (INTEGER_FIELDS, lambda v: v.rlike(INTEGER_TEXT) & v.try_cast("double").try_cast("int").isNotNull()),
    "decimal": (DECIMAL_FIELDS, lambda v: v.rlike(DECIMAL_TEXT)),
    "boolean": (BOOLEAN_FIELDS, lambda v: F.lower(v).isin("true", "false")),
}


_MISFITS = "array<struct<field string, item_no int, value string, expected string>>"


def _typed(scope: str) -> list[str]:
    """The fields of a collection, or of its items, whose values must fit a type."""
    return [f for fields, _ in _EXPECTED.values() for f in fields.get(scope, [])]


def _misfits(scope: str, record: Column, item_no: Column) -> Column:
    """The fields of one object whose text does not fit their column, as an array."""
    found = [
        F.when(record[f].isNotNull() & ~fits(record[f]), F.struct(
            F.lit(f).alias("field"), item_no.cast("int").alias("item_no"), record[f].alias("value"),
            F.lit(expected).alias("expected"),
        ))
        for expected, (fields, fits) in _EXPECTED.items()
        for f in fields.get(scope, [])
    ]
    return F.array_compact(F.array(*found))


def rejected_field_values(x: Exports) -> DataFrame:
    """Every delivered value that does not fit the type of its model column, as delivered.

    Spark's JSON functions normalise numbers (``3.50`` becomes ``3.5``), so the records that
    hold such a value, and only those, are read once more with their numbers kept as text.
    """
    bad = ~values_ok(F.col("doc"), F.col("collection"))
    first, later = (
        records(lines).filter(F.col("doc").isNotNull() & bad).drop("doc").withColumn("delivery_no", F.lit(number))
        for number, lines in enumerate((x.lines, x.later_lines), 1)
    )
    items = ", ".join(f"{f}: string" for f in _typed("items"))
    own_fields = [f"{f} string" for scope in COLLECTIONS for f in _typed(scope)]
    schema = ", ".join([*own_fields, f"{ITEM_LIST} array<struct<{items}>>"])
    read = first.unionByName(later).withColumn("_r", F.from_json(_numbers_as_text()("record"), schema))
    record, none = F.col("_r"), F.array().cast(_MISFITS)
    own = none
    for scope in COLLECTIONS:
        own = F.when(F.col("collection") == scope, _misfits(scope, record, F.lit(0))).otherwise(own)
    lists = F.transform(record[ITEM_LIST], lambda item, i: _misfits("items", item, i + 1))
    of_items = F.when(F.col("collection") == "receipts", F.flatten(lists))
    both = F.concat(own, F.coalesce(of_items, none))
    return read.select(
        "delivery_no", "file_name", F.col("line_no").alias("record_no"), "collection", "record_id", F.inline(both)
    )
