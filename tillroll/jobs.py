"""One entry point per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder holding the export tables (``user_docs``, ``brand_docs``,
``receipt_docs``, ``export_lines`` as Parquet). Each job reads what it needs, returns the
result as a lazy DataFrame, and writes tables only where writing is the job's purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import session
from tillroll.plans import approximate as AP
from tillroll.plans import brands as B
from tillroll.plans import deliveries as DL
from tillroll.plans import incremental as INC
from tillroll.plans import merge as MG
from tillroll.plans import model as M
from tillroll.plans import refresh as RF
from tillroll.plans import quality as Q
from tillroll.plans import receipts as R
from tillroll.plans import scorecards as SC
from tillroll.sources import array_files as AF
from tillroll.sources import delivery as D
from tillroll.sources import sinks as S
from tillroll.sources.docs import Exports
from tillroll.streaming import brand_state as BS
from tillroll.streaming import deliveries as ST
from tillroll.streaming import status_state as SS


def _exports(spark: SparkSession, source_dir: str) -> Exports:
    session.prepare(spark)
    return Exports(spark, source_dir)


# ---------------------------------------------------------------- brand scorecards


def brand_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return SC.brand_monthly_scorecard(x.receipts, x.brands)


def new_user_brand_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return SC.new_user_brand_scorecard(x.users, x.receipts, x.brands)


def brand_pairs_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return SC.brand_pairs_bought_together(x.receipts, x.brands)


def receipt_item_brand_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return SC.receipt_item_brand_share(_exports(spark, source_dir))


# ---------------------------------------------------------------- model tables


def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_users(_exports(spark, source_dir).users)


def build_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_receipts(_exports(spark, source_dir).receipts)


def build_receipt_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_receipt_items(_exports(spark, source_dir).receipts)


def build_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_brands(_exports(spark, source_dir).brands)


# ---------------------------------------------------------------- brand analytics


def resolve_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.resolve_brand(x.receipts, x.brands)


def monthly_brand_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.monthly_brand_ranking(x.receipts, x.brands)


def top_brands_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.top_brands_month_over_month(x.receipts, x.brands)


def monthly_brand_ranking_history(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.monthly_brand_ranking_history(x.receipts, x.brands)


def brand_rank_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.brand_rank_movement(x.receipts, x.brands)


def recent_user_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.recent_users(x.users, x.receipts)


def top_brand_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.top_brand_by_spend(x.users, x.receipts, x.brands)


def top_brand_by_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.top_brand_by_transactions(x.users, x.receipts, x.brands)


def top_catalogue_brand_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.top_catalogue_brand_by_spend(x.users, x.receipts, x.brands)


def top_catalogue_brand_by_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.top_catalogue_brand_by_transactions(x.users, x.receipts, x.brands)


# ---------------------------------------------------------------- receipt analytics


def avg_spend_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.avg_spend_by_status(_exports(spark, source_dir).receipts)


def items_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.items_by_status(_exports(spark, source_dir).receipts)


def user_spend_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return R.user_spend_summary(x.users, x.receipts)


def monthly_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_status_summary(_exports(spark, source_dir).receipts)


def user_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return R.user_cohort_activity(x.users, x.receipts)


def duplicate_receipt_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.duplicate_receipt_candidates(_exports(spark, source_dir).receipts)


def receipt_date_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return R.receipt_date_anomalies(x.receipts, x.users)


def processing_latency_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.processing_latency_by_month(_exports(spark, source_dir).receipts)


# ---------------------------------------------------------------- audits


def dq_users_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_users_completeness(build_users(spark, source_dir))


def dq_users_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_users_duplicates(build_users(spark, source_dir))


def dq_users_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_users_date_ranges(build_users(spark, source_dir))


def dq_brands_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_brands_completeness(build_brands(spark, source_dir))


def dq_brands_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_brands_duplicates(build_brands(spark, source_dir))


def dq_receipts_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_receipts_profile(build_receipts(spark, source_dir))


def dq_items_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["barcode", "description", "final_price", "item_price", "quantity_purchased"]
    return Q.dq_items_profile(M.build_receipt_items(_exports(spark, source_dir).receipts, columns))


def dq_receipts_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_receipts_duplicates(build_receipts(spark, source_dir))


def dq_items_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["quantity_purchased"]
    return Q.dq_items_duplicates(M.build_receipt_items(_exports(spark, source_dir).receipts, columns))


def dq_receipts_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_receipts_date_ranges(build_receipts(spark, source_dir))


def dq_price_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    columns = ["final_price", "item_price", "quantity_purchased"]
    return Q.dq_price_mismatch(M.build_receipt_items(_exports(spark, source_dir).receipts, columns))


def dq_raw_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return Q.dq_raw_duplicates(x.users, x.brands)


def dq_receipts_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_receipts_without_items(_exports(spark, source_dir).receipts)


def dq_receipts_unknown_user(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return Q.dq_receipts_unknown_user(x.receipts, x.users)


def dq_quantity_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_quantity_reconciliation(_exports(spark, source_dir).receipts)


def dq_barcode_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return Q.dq_barcode_formats(x.brands, x.receipts)


def dq_barcode_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return Q.dq_barcode_match_rate(x.receipts, x.brands)


def dq_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return Q.dq_control_totals(x.receipts, x.brands)


# ---------------------------------------------------------------- deliveries


def repair_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean record lines; also writes the valid records as JSON Lines per collection."""
    x = _exports(spark, source_dir)
    repaired = D.repair_export_lines(x.lines)
    S.write_json_lines_by_collection(
        repaired.filter("valid"), session.new_output_dir(spark, "repaired_records")
    )
    return repaired


def classify_delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every record line; writes ok records to staging, the rest to quarantine."""
    x = _exports(spark, source_dir)
    root = session.new_output_dir(spark, "delivery")
    S.write_staging_and_quarantine(D.parsed_lines(x.lines), root)
    return S.read_classified(spark, root)


def dq_malformed_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.malformed_json(_exports(spark, source_dir).lines)


def dq_field_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.field_presence(_exports(spark, source_dir).lines)


def scan_json_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elements of array files; writes the list of files that are not one JSON array."""
    x = _exports(spark, source_dir)
    elements, rejected = AF.scan_json_array(x.lines)
    rejected.write.mode("overwrite").parquet(
        session.new_output_dir(spark, "rejected_array_files")
    )
    return elements


def required_field_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return Q.required_field_violations(x.users, x.receipts, x.brands)


def dq_user_field_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dq_user_field_conflicts(_exports(spark, source_dir).users)


def brand_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.brand_name_variants(_exports(spark, source_dir).brands)


# ---------------------------------------------------------------- merges and publishing


def upsert_receipts_from_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge delivered receipts; publishes receipts and items as one new version.

    The delivery is parsed once (its classified receipt lines are checkpointed); the merged
    receipts are written with their provenance (``_src``, ``file_name``, ``line_no``) and
    the item replacement is derived from that written table.
    """
    x = _exports(spark, source_dir)
    store = S.VersionedStore(spark, session.output_dir(spark, "merged_receipts"))
    version = store.new_version()
    base = M.build_receipts(x.receipts)
    parsed = D.parsed_lines(x.lines.filter("collection = 'receipts'")).checkpoint()
    delivered = MG.delivered_from_parsed(parsed)
    merged = store.write_table(version, "receipts", MG.merge_receipts(base, delivered.drop("doc")))
    items = MG.items_after(
        base, merged, M.build_receipt_items(x.receipts), delivered, MG.exported_item_count(x.receipts)
    )
    store.write_table(version, "receipt_items", items)
    store.publish({}, version=version)
    S.write_staging_and_quarantine(
        parsed, session.new_output_dir(spark, "delivery_receipts"), materialize=False
    )
    return store.read("receipts", version).select(*M.RECEIPT_COLUMNS)


def upsert_users_from_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    store = S.VersionedStore(spark, session.output_dir(spark, "merged_users"))
    version = store.publish({"users": MG.upsert_users(x.users, x.lines)})
    S.write_staging_and_quarantine(
        D.parsed_lines(x.lines.filter("collection = 'users'")),
        session.new_output_dir(spark, "delivery_users"),
    )
    return store.read("users", version)


def upsert_brands_from_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    store = S.VersionedStore(spark, session.output_dir(spark, "merged_brands"))
    version = store.publish({"brands": MG.upsert_brands(x.brands, x.lines)})
    S.write_staging_and_quarantine(
        D.parsed_lines(x.lines.filter("collection = 'brands'")),
        session.new_output_dir(spark, "delivery_brands"),
    )
    return store.read("brands", version)


def load_json_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the model tables from the latest delivery's JSON files alone; its receipts."""
    x = _exports(spark, source_dir)
    return DL.load_json_exports(spark, x.later_lines, session.output_dir(spark, "json_exports"))


def apply_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply both deliveries, each as a new version of the model; what each one changed."""
    x = _exports(spark, source_dir)
    return DL.apply_deliveries(spark, x, session.output_dir(spark, "model_chain"))


def receipt_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return DL.receipt_version_history(spark, x, session.output_dir(spark, "receipt_history"))


def rejected_field_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return DL.rejected_field_values(_exports(spark, source_dir))


def load_model(spark: SparkSession, source_dir: str) -> DataFrame:
    counts, _ = RF.load_model(spark, _exports(spark, source_dir), session.output_dir(spark, "model"))
    return counts


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return RF.full_refresh(
        spark,
        _exports(spark, source_dir),
        session.output_dir(spark, "model"),
        session.output_dir(spark, "results"),
    )


def export_model_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return RF.export_model_json(
        spark, _exports(spark, source_dir), session.new_output_dir(spark, "model_json")
    )


def build_item_brand_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return RF.write_item_brand_fact(
        spark, _exports(spark, source_dir), session.new_output_dir(spark, "item_brand_fact")
    )


def dq_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return RF.audit_report(spark, _exports(spark, source_dir), session.output_dir(spark, "audits"))


# ---------------------------------------------------------------- sketches, graphs, models


def approx_distinct_users_by_brand_month(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return AP.approx_distinct_users_by_brand_month(x.receipts, x.brands)


def approx_spend_quantiles_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return AP.approx_spend_quantiles_by_status(_exports(spark, source_dir).receipts)


def approx_heavy_hitter_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return AP.approx_heavy_hitter_brands(x.receipts, x.brands)


def barcode_brand_components(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    session.shared_dir(spark)
    return AP.barcode_brand_components(x.receipts)


def item_brand_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predictions for unmatched lines; writes the held-out accuracy beside them."""
    x = _exports(spark, source_dir)
    predictions, accuracy = AP.item_brand_classifier(x.receipts, x.brands)
    accuracy.write.mode("overwrite").parquet(session.output_dir(spark, "classifier_accuracy"))
    return predictions


# ---------------------------------------------------------------- streams


def _stream_root(spark: SparkSession, name: str, source_dir: str) -> str:
    # One state and checkpoint folder per job and source, so runs on different sources
    # never share progress.
    import hashlib

    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return session.output_dir(spark, "streams", name, key)


def _delivery_stream(spark: SparkSession, x: Exports) -> DataFrame:
    from tillroll.sources.docs import EXPORT_LINES, stream_path

    return ST.delivery_stream(spark, stream_path(x.source_dir, EXPORT_LINES), x.lines.schema)


def stream_delivery_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    job = ST.DeliveryIngest(spark, _stream_root(spark, "delivery_ingest", source_dir), x)
    return job.summary(job.run(_delivery_stream(spark, x)))


def stream_quarantine_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined lines by reason, following the quarantine the ingest stream writes."""
    x = _exports(spark, source_dir)
    job = ST.DeliveryIngest(spark, _stream_root(spark, "delivery_ingest", source_dir), x)
    return job.quarantine_counts(job.run(_delivery_stream(spark, x)))


def stream_monthly_brand_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brand line counts kept current by a stream that keeps each receipt's first line."""
    x = _exports(spark, source_dir)
    job = BS.BrandCountStream(spark, _stream_root(spark, "brand_first_lines", source_dir), x.brands)
    return job.counts(job.run(_delivery_stream(spark, x)))


def stream_receipt_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status counts kept current by a stream that keeps each receipt's versions; each
    micro-batch costs in proportion to its own lines."""
    x = _exports(spark, source_dir)
    job = SS.StatusCountStream(spark, _stream_root(spark, "receipt_versions", source_dir), x.receipts)
    return job.counts(job.run(_delivery_stream(spark, x)))


def stream_late_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    job = ST.LateReceipts(spark, _stream_root(spark, "late_receipts", source_dir))
    job.run(_delivery_stream(spark, x))
    return job.flagged()


def incremental_brand_ranking_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the delivery and refresh only the affected months of the ranking table."""
    x = _exports(spark, source_dir)
    table = _stream_root(spark, "brand_ranking_table", source_dir)
    return INC.refresh_ranking(spark, x.receipts, x.brands, x.lines, table)


# ---------------------------------------------------------------- further reports


def category_spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return B.category_spend_by_month(x.receipts, x.brands)


def state_receipt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    x = _exports(spark, source_dir)
    return R.state_receipt_summary(x.users, x.receipts)
