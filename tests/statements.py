"""Map each job that has a SQL equivalent to its reference query."""

from feeledger.plans import (
    attachments,
    attachments_sql,
    audits,
    audits_sql,
    intake,
    intake_sql,
    reports,
    reports_sql,
    sessions,
    sessions_sql,
    steps,
    steps_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    workflows,
    workflows_sql,
)

SQL_BY_JOB = {
    intake.submit_work_orders: intake_sql.SUBMITTED_ROWS,
    intake.validate_submissions: intake_sql.SUBMISSION_STATUSES,
    intake.submit_in_batches: intake_sql.MONTHLY_BATCH_ORDERS,
    intake.submit_nested_baskets: intake_sql.NESTED_BASKET_ROWS,
    intake.catalog_load: intake_sql.PICK_LISTS,
    intake.submission_check_flags: intake_sql.CHECK_FLAGS,
    intake.fee_line_checks: intake_sql.LINE_CHECKS,
    intake.basket_contents: intake_sql.BASKET_CONTENTS,
    intake.fee_label_repair: intake_sql.LABEL_REPAIRS,
    intake.repaired_submissions: intake_sql.STATUSES_AFTER_REPAIR,
    intake.daily_reject_rates: intake_sql.DAILY_REJECT_RATES,
    intake.rejected_order_recovery: intake_sql.RECOVERED_REJECTS,
    workflows.submit_and_bill: workflows_sql.STATEMENTS_AFTER_POSTING,
    workflows.post_repaired_submissions: workflows_sql.REPAIRED_ROWS,
    workflows.all_feeds_to_ledger: workflows_sql.ALL_FEED_ROWS,
    storage.ledger_init: storage_sql.UNSTORED_BATCHES,
    storage.ledger_append: storage_sql.BATCH_SUMMARY,
    storage.ledger_scan: storage_sql.FULL_LEDGER,
    storage.ledger_append_and_scan: storage_sql.FULL_LEDGER,
    storage.ledger_compaction: storage_sql.MONTHLY_SUMMARY,
    storage.fee_totals_upsert: storage_sql.DAILY_FEE_TOTALS,
    sessions.replay_sessions_to_ledger: sessions_sql.BACKFILLED_ROWS,
    sessions.screen_form_events: sessions_sql.REJECTED_EVENTS,
    sessions.sticky_header: sessions_sql.HEADERS_AT_SUBMITS,
    sessions.basket_state: sessions_sql.BASKETS_AT_SUBMITS,
    sessions.abandoned_baskets: sessions_sql.ABANDONED_LINES,
    sessions.carried_over_headers: sessions_sql.INHERITED_HEADERS,
    sessions.order_entry_times: sessions_sql.ENTRY_TIMES,
    streams.stream_to_ledger: streams_sql.LEDGER_FROM_EVENTS,
    streams.stream_basket_state: sessions_sql.BASKETS_AT_SUBMITS,
    streams.stream_session_snapshot: streams_sql.SESSION_SNAPSHOT,
    streams.stream_late_events: streams_sql.LATE_EVENTS,
    streams.stream_hourly_fee_activity: streams_sql.HOURLY_FEE_ACTIVITY,
    streams.stream_session_bursts: streams_sql.ACTIVITY_WINDOWS,
    streams.stream_submissions_to_ledger: streams_sql.LEDGER_FROM_ARRIVALS,
    streams.stream_reference_reuse: streams_sql.REUSED_REFERENCES,
    streams.stream_link_attachments: streams_sql.SUBMISSION_LINKS,
    attachments.attachment_ingest: attachments_sql.STORED_ATTACHMENTS,
    attachments.attachment_content_store: attachments_sql.DISTINCT_CONTENTS,
    attachments.attachment_link_collisions: attachments_sql.LINK_COLLISIONS,
    attachments.unused_upload_cleanup: attachments_sql.UNUSED_UPLOADS,
    audits.next_work_order_id: audits_sql.NEXT_ID,
    audits.parse_work_order_ids: audits_sql.PARSED_IDS,
    audits.work_order_id_gaps: audits_sql.ID_GAPS,
    audits.work_order_id_collisions: audits_sql.ID_COLLISIONS,
    audits.work_order_renumbering: audits_sql.ID_CORRECTIONS,
    audits.ledger_numbering_breaks: audits_sql.NUMBERING_BREAKS,
    audits.ledger_row_audit: audits_sql.ROW_PROBLEMS,
    audits.double_entered_orders: audits_sql.DUPLICATE_ORDERS,
    audits.mistyped_references: audits_sql.SIMILAR_REFERENCES,
    audits.quantity_outliers: audits_sql.QUANTITY_OUTLIERS,
    audits.missing_companion_fees: audits_sql.MISSING_ASSOCIATED_FEES,
    reports.work_order_register: reports_sql.ORDER_REGISTER,
    reports.customer_fee_statement: reports_sql.FEE_STATEMENTS,
    reports.department_carrier_subtotals: reports_sql.SUBTOTALS,
    reports.top_fees_per_customer: reports_sql.TOP_FEES,
    reports.daily_department_workload: reports_sql.DAILY_WORKLOAD,
    reports.customer_monthly_change: reports_sql.MONTHLY_CHANGES,
    reports.catalog_usage: reports_sql.CATALOG_USAGE,
    reports.receipt_to_shipment_time: reports_sql.WAITING_TIMES,
    reports.linked_order_groups: reports_sql.ORDER_GROUPS,
    reports.frequent_fee_bundles: reports_sql.FEE_BUNDLES,
    steps.require_reference: steps_sql.REFERENCE_CHECKS,
    steps.check_carrier: steps_sql.CARRIER_CHECKS,
    steps.check_customer: steps_sql.CUSTOMER_CHECKS,
    steps.require_fees: steps_sql.LINE_COUNTS,
    steps.check_quantity: steps_sql.QUANTITY_CHECKS,
    steps.check_fee_allowed: steps_sql.FEE_CHECKS,
    steps.order_lines: steps_sql.LINE_NUMBERS,
    steps.tag_department: steps_sql.TAGGED_LINES,
    steps.union_baskets: steps_sql.FLATTENED_BASKETS,
    steps.attachment_path: steps_sql.UPLOAD_LINKS,
    steps.link_attachment: steps_sql.LINKED_SUBMISSIONS,
    steps.format_timestamp: steps_sql.TIMESTAMP_TEXTS,
    steps.parse_id: steps_sql.ROW_NUMBERS,
    steps.format_id: steps_sql.STANDARD_IDS,
    steps.sequence_ledger: steps_sql.ROW_POSITIONS,
    steps.last_work_order_id: steps_sql.LAST_ROW,
    steps.assign_work_order_ids: steps_sql.ASSIGNED_IDS,
    steps.expand_lines: steps_sql.EXPANDED_LINES,
    steps.project_ledger_rows: intake_sql.SUBMITTED_ROWS_WITH_SOURCE,
    steps.union_ledgers: steps_sql.EXTENDED_LEDGER,
}
