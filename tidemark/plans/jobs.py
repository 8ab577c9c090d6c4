"""The registered jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``.  Jobs
return lazy frames unless they have sinks to write (loads, backups,
streams), in which case they write to a fresh run folder under the shared
checkpoint directory and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contracts import CONTRACTS, STATISTICS, VISITOR
from tidemark.functions import (
    address_domain,
    coerce_date,
    counter_ok,
    counter_or_zero,
    is_valid_address,
    coerce_value,
    normalize_value,
    parse_counter,
    with_date_values,
)
from tidemark.operators import attribution, audit, engagement
from tidemark.operators import files as files_ops
from tidemark.operators import hits as hits_ops
from tidemark.operators.bursts import busiest_windows
from tidemark.operators.history import file_order, visitor_versions
from tidemark.operators.mailing import mailing_decisions
from tidemark.operators.mapping import sort_by_key
from tidemark.operators.merge import insert_only, new_records, upsert_visitors, visitor_changes
from tidemark.operators.quarantine import (
    dedupe_error_log,
    duplicate_documents,
    parse_error_log,
    summarize_error_log,
    text_documents,
)
from tidemark.operators.repair import suggest_addresses
from tidemark.operators.uniques import add_daily_visitors, rolling_visitors
from tidemark.operators.util import dense_ids
from tidemark.operators.validate import (
    VALUE_SUFFIX,
    apply_rules,
    contract_violations,
    fill_missing,
    prepare_statistics,
    strict_split,
)
from tidemark.operators.visitors import activity_bands, audit_columns, engagement_profile, field_changes, first_visit_cohorts
from tidemark.plans import batches, database
from tidemark.plans.erasure import erase_address
from tidemark.plans.loads import backup_raw_lines, run_landed_load, run_statistics_load, run_visitor_load
from tidemark.plans.replay import replay_errors
from tidemark.plans.warehouse import Warehouse
from tidemark.session import new_run_dir, shared_root
from tidemark.sources import read_table, table_path
from tidemark.sources.jdbc import Connection, jdbc_upsert
from tidemark.sources.landed import parse_landed, schema_drift

# Key collation of a database whose default comparison ignores case and accents.
ADDRESS_COLLATION = "UNICODE_CI_AI"


def _feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- column rules over the distinct values of both feeds -------------------------------


def _distinct_values(frames_cols: list[tuple[DataFrame, str]], name: str) -> DataFrame:
    parts = [df.select(F.col(c).alias(name)) for df, c in frames_cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def email_validity(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct address text of both feeds flagged valid or invalid."""
    v, m = _feed(spark, root, "visit_feed"), _feed(spark, root, "mail_feed")
    emails = _distinct_values([(v, "email"), (m, "email")], "email")
    return emails.select("email", is_valid_address(F.col("email")).alias("valid"))


def _feed_dates(spark: SparkSession, root: str) -> DataFrame:
    v, m = _feed(spark, root, "visit_feed"), _feed(spark, root, "mail_feed")
    pairs = [(v, c) for c in VISITOR.date_columns] + [(m, c) for c in STATISTICS.date_columns]
    return _distinct_values(pairs, "raw")


def normalize_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text rewritten zero-padded, or the sentinel."""
    parts = with_date_values(_feed_dates(spark, root), {"_dp": "raw"})
    return parts.select("raw", normalize_value(F.col("_dp")).alias("normalised"))


def coerce_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct date text as a zone-less timestamp, null when unusable."""
    parts = with_date_values(_feed_dates(spark, root), {"_dp": "raw"})
    return parts.select("raw", coerce_value(F.col("_dp")).alias("value"))


def visitor_counter_cast(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct visitor counter text as its stored long (0 when unparsable)."""
    v = _feed(spark, root, "visit_feed")
    raw = _distinct_values([(v, c) for c in VISITOR.counter_columns], "raw")
    return raw.select("raw", counter_or_zero(F.col("raw")).alias("value"))


def statistics_counter_cast(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct engagement counter text as a long, with ``ok`` false for non-numeric text."""
    m = _feed(spark, root, "mail_feed")
    raw = _distinct_values([(m, c) for c in STATISTICS.counter_columns], "raw")
    return raw.select("raw", parse_counter(F.col("raw")).alias("value"), counter_ok(F.col("raw")).alias("ok"))


# --- visitor load ------------------------------------------------------------------------


def _visitor_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _feed(spark, root, "visit_feed"), read_table(spark, root, "visitor_store")


def visitor_loaded_table(spark: SparkSession, root: str, merge: str = "design") -> DataFrame:
    """The visitor table after one batch, computed without writing."""
    feed, stored = _visitor_inputs(spark, root)
    return upsert_visitors(batches.visitor_kept_rows(feed), stored, merge)


def visitor_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First load into an empty warehouse: every kept row as it is; rejects go to the error log."""
    return run_visitor_load(_warehouse(spark, root, with_store=False), _feed(spark, root, "visit_feed")).table


def visitor_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """New and updated keys only, labelled ``insert`` or ``update``."""
    feed, stored = _visitor_inputs(spark, root)
    return visitor_changes(batches.visitor_kept_rows(feed), stored)


def visitor_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each value of the stored visitor table that today's load overwrites, before and after."""
    feed, stored = _visitor_inputs(spark, root)
    return field_changes(batches.visitor_kept_rows(feed), stored)


def visitor_batch_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Accepted visitor rows with the one kept row per address marked."""
    b = batches.visitor_batch(_feed(spark, root, "visit_feed"))
    return b.where(F.col("reason").isNull() | (F.col("reason") == "duplicate_key")).select(
        "source_file", "line_no", "email", "kept"
    )


def visitor_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Error documents for rejected and duplicate visitor rows."""
    return batches.visitor_errors(batches.visitor_batch(_feed(spark, root, "visit_feed")))


def visitor_load_sorted(spark: SparkSession, root: str) -> DataFrame:
    """The visitor table after the load, by address descending (range-partitioned sort)."""
    return sort_by_key(visitor_loaded_table(spark, root))


def visitor_script_merge_load(spark: SparkSession, root: str) -> DataFrame:
    """The load with the coded merge: batch counters + 1, first visit from the batch."""
    return run_visitor_load(_warehouse(spark, root), _feed(spark, root, "visit_feed"), merge="script").table


# --- statistics load ---------------------------------------------------------------------


def _statistics_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _feed(spark, root, "mail_feed"), read_table(spark, root, "mail_store")


def statistics_loaded_table(spark: SparkSession, root: str) -> DataFrame:
    """The statistics table after one insert-only batch, computed without writing."""
    feed, stored = _statistics_inputs(spark, root)
    return insert_only(batches.statistics_kept_rows(feed), stored)


def statistics_initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First load of engagement into an empty warehouse: every kept row as it is; rejects go to the error log."""
    return run_statistics_load(_warehouse(spark, root, with_store=False), _feed(spark, root, "mail_feed")).table


def statistics_new_records(spark: SparkSession, root: str) -> DataFrame:
    """Kept engagement rows whose address is not stored yet; stored addresses are never updated."""
    feed, stored = _statistics_inputs(spark, root)
    return new_records(batches.statistics_kept_rows(feed), stored)


def statistics_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Error documents for rejected and duplicate engagement feed rows, with file, line and reason."""
    return batches.statistics_errors(batches.statistics_batch(_feed(spark, root, "mail_feed")))


# --- loads with sinks --------------------------------------------------------------------


def _warehouse(spark: SparkSession, root: str, with_store: bool = True) -> Warehouse:
    """A fresh warehouse under the shared checkpoint folder, started from the input tables."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    tables = {"errors": table_path(root, "error_log")}
    if with_store:
        tables.update({"visitor": table_path(root, "visitor_store"), "statistics": table_path(root, "mail_store")})
    wh.register_many(tables)
    return wh


def visitor_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate, quarantine and upsert the visitor feed; the stored table after the load."""
    wh = _warehouse(spark, root)
    return run_visitor_load(wh, _feed(spark, root, "visit_feed")).table


def visitor_load_collated(spark: SparkSession, root: str) -> DataFrame:
    """The visitor load with the address key compared ignoring case and accents.

    A database whose default collation ignores case and accents treats
    ``Ana@Example.com`` and ``ana@example.com`` as one key; this load does the
    same, so its result is what such a database would hold after the load.
    """
    wh = _warehouse(spark, root)
    return run_visitor_load(wh, _feed(spark, root, "visit_feed"), collation=ADDRESS_COLLATION).table


def statistics_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate, quarantine and insert new engagement addresses; the stored table after the load."""
    wh = _warehouse(spark, root)
    return run_statistics_load(wh, _feed(spark, root, "mail_feed")).table


def load_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of one run of both daily loads, stored with the run id."""
    wh = _warehouse(spark, root)
    run_visitor_load(wh, _feed(spark, root, "visit_feed"))
    run_statistics_load(wh, _feed(spark, root, "mail_feed"))
    return wh.totals().drop("run_id")


def error_log_append(spark: SparkSession, root: str) -> DataFrame:
    """The shared error log after appending both feeds' documents of one run."""
    wh = _warehouse(spark, root)
    run_id = wh.new_run_id()
    wh.append_errors(batches.visitor_errors(batches.visitor_batch(_feed(spark, root, "visit_feed"))), run_id)
    wh.append_errors(batches.statistics_errors(batches.statistics_batch(_feed(spark, root, "mail_feed"))), run_id)
    return wh.error_log()


def feed_raw_backup(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed lines backed up by the business day of their file."""
    wh = _warehouse(spark, root, with_store=False)
    return backup_raw_lines(wh, read_table(spark, root, "landed_lines"), read_table(spark, root, "feed_files"))


# --- strict rule, defaults and text documents --------------------------------------------


def strict_visitor_split(spark: SparkSession, root: str) -> DataFrame:
    """Visitor feed rows labelled by the strict rule: a missing address or any unusable date rejects."""
    feed = _feed(spark, root, "visit_feed")
    return strict_split(feed, "email", VISITOR.date_columns).select("source_file", "line_no", "email", "accepted")


def strict_statistics_split(spark: SparkSession, root: str) -> DataFrame:
    """Engagement feed rows labelled by the strict rule: a missing address or any unusable date rejects."""
    feed = _feed(spark, root, "mail_feed")
    return strict_split(feed, "email", STATISTICS.date_columns).select("source_file", "line_no", "email", "accepted")


def feed_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Visitor feed rows with the default fill: null address 'missing', null visit dates '1000-01-01'."""
    feed = _feed(spark, root, "visit_feed")
    return fill_missing(feed).select("source_file", "line_no", *VISITOR.columns)


def error_text_documents(spark: SparkSession, root: str) -> DataFrame:
    """Strict-rule rejects of the visitor feed as text documents with dense integer ids."""
    feed = _feed(spark, root, "visit_feed")
    rejected = strict_split(feed, "email", VISITOR.date_columns).where(~F.col("accepted"))
    numbered = dense_ids(rejected, start=1, name="id").withColumn("id", F.col("id").cast("int"))
    return text_documents(numbered, VISITOR.columns)


def statistics_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """One row per engagement feed row and column that would not fit the stored table's type or width."""
    return contract_violations(_feed(spark, root, "mail_feed"))


def custom_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Caller rules applied to both feeds: derived domain and hour, and a reject reason.

    The rules here are an example set a team might add next to the built-in
    validation: reject placeholder and role addresses, and flag feeds from
    files without a date in their name.
    """
    rules = {
        "derive": {
            "domain": address_domain("email"),
            "address_ok": is_valid_address("email"),
        },
        "reject": {
            "missing_address": F.col("email").isNull() | (F.trim("email") == ""),
            "bad_address": ~is_valid_address("email"),
            "placeholder_address": F.lower(F.trim("email")).startswith("info@"),
            "undated_file": ~F.col("source_file").rlike(r"[0-9]{8}"),
        },
    }
    v = apply_rules(_feed(spark, root, "visit_feed"), **rules).select(
        F.lit("visitor").alias("feed"), "source_file", "line_no", "email", "domain", "address_ok", "reject_reason"
    )
    m = apply_rules(_feed(spark, root, "mail_feed"), **rules).select(
        F.lit("statistics").alias("feed"), "source_file", "line_no", "email", "domain", "address_ok", "reject_reason"
    )
    return v.unionByName(m)


# --- visitor and statistics reports -------------------------------------------------------


def audited_visitor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kept visitor rows stamped with run id, load time and source file."""
    rows = batches.visitor_kept_rows(_feed(spark, root, "visit_feed"), lineage=True)
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return audit_columns(rows, Warehouse.new_run_id(), loaded_at)


def visitor_activity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Visitors and month-active visitors per total-visit band, on the table after today's load."""
    return activity_bands(visitor_loaded_table(spark, root))


def visitor_first_visit_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Visitors per month of first visit after today's load: count, returned in a later month, visits."""
    return first_visit_cohorts(visitor_loaded_table(spark, root))


def visitor_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    """Site visits next to mail engagement for addresses in both loaded tables."""
    return engagement_profile(visitor_loaded_table(spark, root), statistics_loaded_table(spark, root))


def campaign_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Recipients, openers, clickers, opens, clicks, unsubscribes and open rate per campaign."""
    return engagement.campaign_engagement(statistics_loaded_table(spark, root))


def engagement_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Recipients, openers and clickers per lower-cased address domain of the loaded engagement table."""
    return engagement.engagement_by_domain(statistics_loaded_table(spark, root))


def top_clicked_links(spark: SparkSession, root: str) -> DataFrame:
    """The links named by the most engagement rows, ranked."""
    return engagement.top_clicked_links(statistics_loaded_table(spark, root))


def client_software_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows naming each browser and platform, and their share of rows that name one."""
    return engagement.client_software_share(statistics_loaded_table(spark, root))


def unsubscribe_list(spark: SparkSession, root: str) -> DataFrame:
    """Addresses to stop mailing: an unsubscribing stored row or valid feed row."""
    feed, stored = _statistics_inputs(spark, root)
    return engagement.unsubscribe_list(stored, feed.where(is_valid_address("email")))


def hard_bounce_list(spark: SparkSession, root: str) -> DataFrame:
    """Addresses the raw feed marked as hard bounces, with row count and the latest file naming them."""
    return engagement.hard_bounce_list(_feed(spark, root, "mail_feed"))


def open_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Send-to-open delay quantiles per campaign over accepted rows (before deduplication).

    Accepted rows already carry normalised dates; their timestamps equal
    those of the raw text, so each date is parsed once more from its
    fixed-width normal form.
    """
    prepared = prepare_statistics(_feed(spark, root, "mail_feed"))
    cols = prepared.select("jyv", "fecha_envio", "fecha_open", F.col("reason").isNull().alias("use"))
    parts = with_date_values(cols, {"_s": "fecha_envio", "_o": "fecha_open"})
    rows = parts.select("jyv", "use", coerce_value(F.col("_s")).alias("sent"), coerce_value(F.col("_o")).alias("opened"))
    return engagement.open_delay_quantiles(rows)


def statistics_skipped_changes(spark: SparkSession, root: str) -> DataFrame:
    """Kept engagement rows of stored addresses whose values differ: what the insert-only load leaves out."""
    feed, stored = _statistics_inputs(spark, root)
    kept = batches.statistics_kept_rows(feed)
    return engagement.skipped_changes(kept, stored, [c for c in STATISTICS.columns if c != "email"])


def stored_visitor_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rule checks on the stored visitor table: key shape and width, date format, sentinels, counter order."""
    return audit.audit_visitor_table(read_table(spark, root, "visitor_store"))


def stored_statistics_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rule checks on the stored engagement table: key, widths, date format, bounce flag, null counters."""
    return audit.audit_statistics_table(read_table(spark, root, "mail_store"))


def address_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that differ only by case or surrounding white space, across store and feed."""
    return audit.case_collisions(read_table(spark, root, "visitor_store"), _feed(spark, root, "visit_feed"))


def feed_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: rows, distinct and invalid addresses, sentinel dates and unusable counters."""
    v = audit.file_quality(_feed(spark, root, "visit_feed"), "visitor")
    m = audit.file_quality(_feed(spark, root, "mail_feed"), "statistics")
    return v.unionByName(m)


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per feed, file and reason, to see which files and rules cause the most rejects."""
    v = visitor_rejects(spark, root).select(F.lit("visitor").alias("feed"), "source_file", "reason")
    m = statistics_rejects(spark, root).select(F.lit("statistics").alias("feed"), "source_file", "reason")
    return v.unionByName(m).groupBy("feed", "source_file", "reason").agg(F.count("*").alias("rows"))


def next_mailing_list(spark: SparkSession, root: str) -> DataFrame:
    """For every address of both loaded tables, whether the next campaign may be sent to it."""
    feed, stored = _statistics_inputs(spark, root)
    return mailing_decisions(visitor_loaded_table(spark, root), statistics_loaded_table(spark, root), feed, stored, _hits(spark, root))


def rejected_address_repair(spark: SparkSession, root: str) -> DataFrame:
    """Stored addresses that are one typing error away from a rejected one."""
    shared_root(spark)
    feeds, stores = (("visit_feed", "mail_feed"), ("visitor_store", "mail_store"))
    return suggest_addresses([_feed(spark, root, f) for f in feeds], [read_table(spark, root, s) for s in stores])


def visitor_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each stored visitor row as the feed files are applied one after another."""
    feed, stored = _visitor_inputs(spark, root)
    files = file_order(read_table(spark, root, "feed_files"), VISITOR.name)
    return visitor_versions(batches.visitor_kept_by_file(feed), files, stored)


# --- error log ---------------------------------------------------------------------------


def _parsed_log(spark: SparkSession, root: str) -> DataFrame:
    return parse_error_log(read_table(spark, root, "error_log"))


def error_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each stored error document's shape, uuid, feed and address, read from its JSON."""
    return _parsed_log(spark, root).select("id", "shape", "uuid", "feed", "email")


def duplicate_error_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of error documents a rerun stored again (equal payloads): first id, copies and all ids."""
    return duplicate_documents(_parsed_log(spark, root))


def error_log_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The error log without rerun copies: the smallest id of each repeated payload stays."""
    return dedupe_error_log(_parsed_log(spark, root))


def error_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct addresses and distinct payloads per document shape and feed."""
    return summarize_error_log(_parsed_log(spark, root))


def error_log_replay(spark: SparkSession, root: str) -> DataFrame:
    """Load quarantined rows that pass today's rules; what became of every error document."""
    return replay_errors(_warehouse(spark, root))


ERASABLE = ("visit_feed", "mail_feed", "landed_lines", "visitor_store", "mail_store", "error_log", "site_hits")


def address_erasure(spark: SparkSession, root: str, address: str = "info@example.net") -> DataFrame:
    """Write all tables without one person's rows; how many each table had and lost."""
    tables = {name: read_table(spark, root, name) for name in ERASABLE}
    return erase_address(tables, read_table(spark, root, "feed_files"), address, new_run_dir(spark, "erased"))


# --- landing folder and manifest ---------------------------------------------------------


def _landed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "landed_lines"), read_table(spark, root, "feed_files")


def landed_visitor_parse(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of landed visitor files bound to the contract by each file's own header."""
    lines, files = _landed(spark, root)
    return parse_landed(lines, files, VISITOR)


def landed_statistics_parse(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of landed engagement files bound to the contract by each file's own header."""
    lines, files = _landed(spark, root)
    return parse_landed(lines, files, STATISTICS)


def landed_visitor_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse, back up and load the landed visitor files as one batch."""
    lines, files = _landed(spark, root)
    wh = _warehouse(spark, root)
    backup_raw_lines(wh, lines, files)
    return run_landed_load(wh, lines, files, VISITOR).table


def landed_statistics_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse, back up and insert the landed engagement files as one batch."""
    lines, files = _landed(spark, root)
    wh = _warehouse(spark, root)
    backup_raw_lines(wh, lines, files)
    return run_landed_load(wh, lines, files, STATISTICS).table


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: contract columns its header lacks and header columns the contract lacks."""
    lines, files = _landed(spark, root)
    return schema_drift(lines, files, CONTRACTS)


def pending_file_loads(spark: SparkSession, root: str) -> DataFrame:
    """Landed files none of whose arrivals has a successful load attempt yet."""
    return files_ops.pending_files(read_table(spark, root, "feed_files"), read_table(spark, root, "load_runs"))


def load_run_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Final state and duration of each finished load attempt, flagging the time limit."""
    return files_ops.run_notifications(read_table(spark, root, "load_runs"), read_table(spark, root, "feed_files"))


def load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per file arrival: load attempts, failures, first successful load and landing-to-load latency."""
    return files_ops.load_latency(read_table(spark, root, "feed_files"), read_table(spark, root, "load_runs"))


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """File arrivals after noon of their business day, and the day whose scheduled run takes them."""
    return files_ops.late_arrivals(read_table(spark, root, "feed_files"))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """File names that landed more than once."""
    return files_ops.redelivered(read_table(spark, root, "feed_files"))


def vanished_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed but are gone from the landing folder, and whether they were loaded first."""
    lines, files = _landed(spark, root)
    return files_ops.vanished_files(files, lines, read_table(spark, root, "load_runs"))


# --- hit log -----------------------------------------------------------------------------

# End of the hit log's data span: counts of the year and month are taken as of this instant.
HITS_AS_OF = dt.datetime(2025, 6, 30, 23, 59, 59, 999999)


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_hits")


def visits_from_hits(spark: SparkSession, root: str) -> DataFrame:
    """First and last visit and calendar-correct visit counts per address, derived from the hit log."""
    return hits_ops.visits_from_hits(_hits(spark, root), HITS_AS_OF)


def event_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Hit counts per address with one column per event type."""
    return hits_ops.event_type_pivot(_hits(spark, root))


def visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per address (a new one after 30 minutes without a hit): span, hits and distinct pages."""
    shared_root(spark)
    return hits_ops.visit_sessions(_hits(spark, root))


def daily_unique_visitors_approx(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct hits and approximately distinct addresses per day."""
    return hits_ops.daily_unique_visitors(_hits(spark, root))


def rolling_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """About how many different addresses were seen in the last 7 and 30 days, for every day, from stored daily summaries."""
    path = new_run_dir(spark, "daily-visitors")
    add_daily_visitors(_hits(spark, root), path)
    return rolling_visitors(spark, path)


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day, and how many of them get to a landing, cart, checkout and purchase."""
    shared_root(spark)
    return hits_ops.purchase_funnel(_hits(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: hits, late (over an hour) and early arrivals and the worst delay."""
    return hits_ops.late_arrivals(_hits(spark, root))


def late_hits_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Late and early hits per browser and platform, to find trackers whose clocks are off."""
    return hits_ops.late_hits_by_source(_hits(spark, root))


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-hit pages, ranked."""
    return engagement.ranked(hits_ops.page_counts(_hits(spark, root)), "page", "hits", 20)


def busiest_minute_by_ip(spark: SparkSession, root: str) -> DataFrame:
    """Hits of each IP and the most of them within any 60 seconds, to find crawlers and mail scanners."""
    return busiest_windows(_hits(spark, root), "ip")


def visitor_hits_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored visitor counters next to the counters the hit log gives, per stored address."""
    derived = hits_ops.visits_from_hits(_hits(spark, root), HITS_AS_OF)
    return hits_ops.reconcile(read_table(spark, root, "visitor_store"), derived)


def engagement_hits_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stored opens and clicks next to the open and click hits the tracker logged, per stored address."""
    return hits_ops.reconcile_engagement(read_table(spark, root, "mail_store"), _hits(spark, root))


def shared_ip_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of addresses linked through shared IPs, labelled by their smallest address."""
    shared_root(spark)
    return hits_ops.shared_ip_clusters(_hits(spark, root))


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases credited to the campaign whose mail the buyer last clicked within seven days."""
    shared_root(spark)
    return attribution.campaign_attribution(_feed(spark, root, "mail_feed"), _hits(spark, root))


# --- relational target -------------------------------------------------------------------

def visitor_jdbc_upsert(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Apply the visitor load's changed rows to a database table by key in one transaction.

    Without a URL, an embedded Derby database in a fresh run folder stands in
    for the target (visible only to this process); the stored table is
    loaded into it first.  Returns the database table read back.
    """
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    if url is None:
        url = "jdbc:derby:" + new_run_dir(spark, "derby") + ";create=true"
    conn = Connection(url, {"driver": driver})
    database.create_tables(spark, conn)
    feed, stored = _visitor_inputs(spark, root)
    changes = visitor_changes(batches.visitor_kept_rows(feed), stored).drop("change")
    for rows in (stored, changes):
        jdbc_upsert(database.with_key(rows), conn, VISITOR.name, database.KEY, database.column_types(VISITOR))
    return database.read_feed_table(spark, conn, VISITOR)


def daily_scheduled_run(spark: SparkSession, root: str) -> DataFrame:
    """The noon run after the latest arrival: back up, load both feeds, log errors, record states."""
    from tidemark.plans.daily import next_noon, scheduled_run

    lines, files = _landed(spark, root)
    runs = read_table(spark, root, "load_runs")
    latest = files.agg(F.max("landed_at").alias("t")).first()["t"]
    wh = _warehouse(spark, root)
    return scheduled_run(wh, lines, files, runs, next_noon(latest))
