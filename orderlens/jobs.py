"""Job entry points: one function per question, taking ``(spark, folder)``.

``folder`` holds the landed tables as ``<name>.parquet`` (``pedidos``,
``pagamentos``, ``pedidos_texto``, ``pagamentos_texto``).  Each job reads what
it needs and returns a DataFrame; nothing is collected.  Jobs that write
tables or keep stream checkpoints do so in a fresh folder under the session's
``spark.checkpoint.dir`` (see :mod:`orderlens.runtime`) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import columns, filters, joins, profiles, validation, versions
from orderlens.operators.filters import DEFAULT_YEAR
from orderlens.plans import allocation, attempt_history, closing, cohorts, companions, ledger, models, order_views, outages, payment_views, report, report_views, sketches
from orderlens.runtime import work_folder
from orderlens.sources import lines as raw_lines
from orderlens.sources import tables
from orderlens.sources.sinks import save_table
from orderlens.streaming import eventtime, joins as stream_joins, landing, merge, recovery
from orderlens.streaming import report as stream_report
from orderlens.streaming.sources import file_stream

# -- the report and its steps --------------------------------------------------


def declined_legit_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Orders of ``year`` with a declined-legitimate payment, priced and sorted."""
    return report.declined_legit_report(tables.orders(spark, folder), tables.payments(spark, folder), year)


def filter_declined(spark: SparkSession, folder: str) -> DataFrame:
    """Payment attempts the provider declined, every column unchanged."""
    return filters.filter_declined(tables.payments(spark, folder))


def filter_not_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Payment attempts the fraud check judged legitimate."""
    return filters.filter_not_fraud(tables.payments(spark, folder))


def filter_declined_legitimate(spark: SparkSession, folder: str) -> DataFrame:
    """Payment attempts declined although judged legitimate: the report's payments."""
    return filters.filter_declined_legitimate(tables.payments(spark, folder))


def filter_order_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Order rows created in UTC calendar year ``year``."""
    return filters.filter_order_year(tables.orders(spark, folder), year)


def derive_order_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row priced: ``valor_total`` = unit price x quantity."""
    return columns.derive_order_total(tables.orders(spark, folder))


def join_orders_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Every (order row, payment row) pair with the same exact id, lineage dropped.

    The result has both ``ID_PEDIDO`` and ``id_pedido``, which Spark tells apart only when
    ``spark.sql.caseSensitive`` is on.  So the pairs belong to a session of their own with that
    setting; a table written from them must be read with it as well.
    """
    own = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        own.conf.set(key, spark.conf.get(key))
    own.conf.set("spark.sql.caseSensitive", "true")
    spark = own
    return joins.join_orders_payments(tables.orders(spark, folder), tables.payments(spark, folder))


def project_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every order/payment pair in the five report columns, unfiltered."""
    return report.project_report_columns(tables.orders(spark, folder), tables.payments(spark, folder))


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order/payment pair in report columns, sorted by state, method, order time."""
    pairs = report.report_pairs(tables.orders(spark, folder), tables.payments(spark, folder), tiebreak=True)
    return report.sort_report(pairs)


def parse_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Payment processing times parsed as UTC instants (NULL when malformed)."""
    return columns.parse_processing_time(tables.payments(spark, folder))


def order_year(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC calendar year of every order's creation time."""
    return columns.order_year(tables.orders(spark, folder))


def order_amounts_as_double(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price and quantity of every order row as doubles."""
    return columns.order_amounts_as_double(tables.orders(spark, folder))


def write_orders_parquet(spark: SparkSession, folder: str, target: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write the order table to ``target`` with ``mode`` and read it back."""
    target = target or work_folder(spark, "orders_parquet")
    save_table(tables.orders(spark, folder), target, mode)
    return spark.read.parquet(target)


# -- raw delivered lines -------------------------------------------------------


def parse_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows from the raw lines of delivered order CSV files."""
    return raw_lines.parse_order_lines(tables.order_lines(spark, folder))


def parse_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment rows from the raw lines of delivered payment JSON files."""
    return raw_lines.parse_payment_lines(tables.payment_lines(spark, folder))


def quarantine_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed of good order lines and the quarantine of bad ones; return the quarantine."""
    out = work_folder(spark, "order_lines")
    lines = tables.order_lines(spark, folder)
    raw_lines.parse_order_lines(lines, good_only=True).write.mode("overwrite").parquet(f"{out}/pedidos")
    raw_lines.quarantine_order_lines(lines).write.mode("overwrite").parquet(f"{out}/quarentena")
    return spark.read.parquet(f"{out}/quarentena")


def quarantine_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of bad payment lines and return it."""
    out = work_folder(spark, "payment_lines")
    raw_lines.quarantine_payment_lines(tables.payment_lines(spark, folder)).write.mode("overwrite").parquet(
        f"{out}/quarentena"
    )
    return spark.read.parquet(f"{out}/quarentena")


def select_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files the feed globs take, with their line counts."""
    return raw_lines.select_feed_files(tables.order_lines(spark, folder), tables.payment_lines(spark, folder))


# -- cleaning and validation ---------------------------------------------------


def _write_validated(spark: SparkSession, checked: DataFrame, name: str) -> DataFrame:
    out = work_folder(spark, name)
    validation.write_split(checked, f"{out}/aceitos", f"{out}/quarentena")
    accepted = spark.read.parquet(f"{out}/aceitos").withColumn("valido", F.lit(True))
    rejected = spark.read.parquet(f"{out}/quarentena").withColumn("valido", F.lit(False))
    return accepted.unionByName(rejected)


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split orders into an accepted table and a quarantine; return both, flagged."""
    return _write_validated(spark, validation.validate_orders(tables.orders(spark, folder)), "validate_orders")


def validate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Split payments into an accepted table and a quarantine; return both, flagged."""
    return _write_validated(spark, validation.validate_payments(tables.payments(spark, folder)), "validate_payments")


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per order id, from the latest delivered file."""
    return versions.current_orders(tables.orders(spark, folder))


def dedupe_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Write the de-duplicated payments as a table and return it."""
    out = work_folder(spark, "dedupe_payments")
    versions.dedupe_payments(tables.payments(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def order_correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every field change between consecutive delivered versions of an order."""
    return versions.order_correction_history(tables.orders(spark, folder))


# -- profiles --------------------------------------------------------------------


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts per column of both feeds, fraud children included."""
    return profiles.column_null_profile(tables.orders(spark, folder), tables.payments(spark, folder))


def state_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every state code spelling with its frequency and validity."""
    return profiles.state_code_profile(tables.orders(spark, folder))


def payment_method_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment method spelling with its frequency and whether it is canonical."""
    return profiles.payment_method_profile(tables.payments(spark, folder))


def order_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per order file: rows, missing ids and times, repeats and lateness."""
    return profiles.order_file_profile(tables.orders(spark, folder))


def payment_file_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment file: rows, unparsed times, time range and lag to arrival."""
    return profiles.payment_file_lag(tables.payments(spark, folder))


def late_payments(
    spark: SparkSession, folder: str, limit_hours: float = payment_views.LATE_LIMIT_HOURS
) -> DataFrame:
    """Payment rows that arrived more than ``limit_hours`` (default a day) after processing."""
    return payment_views.late_payments(tables.payments(spark, folder), limit_hours)


# -- report summaries --------------------------------------------------------------


def _report_rows(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return report.declined_legit_rows(tables.orders(spark, folder), tables.payments(spark, folder), year)


def _report_rows_with(spark: SparkSession, folder: str, year: int, fields: list[str]) -> DataFrame:
    o = filters.filter_order_year(tables.orders(spark, folder), year)
    return report_views.with_order_fields(o, tables.payments(spark, folder), fields)


def declined_legit_by_state(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows, distinct orders and money per state."""
    return report_views.declined_legit_by_state(_report_rows(spark, folder, year))


def declined_legit_by_method(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows, distinct orders and money per payment method."""
    return report_views.declined_legit_by_method(_report_rows(spark, folder, year))


def declined_legit_by_month(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows, distinct orders and money per UTC month of order creation."""
    return report_views.declined_legit_by_month(_report_rows(spark, folder, year))


def declined_legit_by_product(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows, distinct orders and money per product."""
    return report_views.declined_legit_by_product(_report_rows_with(spark, folder, year, ["PRODUTO"]))


def top_customers_declined_legit(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ten customers with the most orders in the report."""
    return report_views.top_customers_declined_legit(_report_rows_with(spark, folder, year, ["ID_CLIENTE"]))


def declined_legit_state_method_cube(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report rows and money at every level of (state, method)."""
    return report_views.declined_legit_state_method_cube(_report_rows(spark, folder, year))


def declined_legit_orders(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per affected order version, with attempts and methods."""
    return report_views.declined_legit_orders(_report_rows(spark, folder, year))


def declined_legit_report_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts for every UTC order year."""
    return report_views.declined_legit_report_all_years(tables.orders(spark, folder), tables.payments(spark, folder))


def approx_top_products_declined_legit(spark: SparkSession, folder: str) -> DataFrame:
    """The top 20 products by report rows of all years."""
    dated = tables.orders(spark, folder).where(F.col("DATA_CRIACAO").isNotNull())
    return sketches.approx_top_products(report_views.with_order_fields(dated, tables.payments(spark, folder), ["PRODUTO"]))


# -- payments ----------------------------------------------------------------------


def decline_rate_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Approval and decline rates per payment method spelling."""
    return payment_views.decline_rate_by_method(tables.payments(spark, folder))


def fraud_rate_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud flag rate and mean risk score per payment method spelling."""
    return payment_views.fraud_rate_by_method(tables.payments(spark, folder))


def attempts_per_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many order ids have each number of payment attempts."""
    return payment_views.attempts_per_order_histogram(tables.payments(spark, folder))


def fraud_score_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts whose fraud flag contradicts the risk score."""
    return payment_views.fraud_score_disagreement(tables.payments(spark, folder))


def daily_payment_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Approved and declined attempts and approved amount per UTC day and method."""
    return payment_views.daily_payment_volume(tables.payments(spark, folder))


def running_approved_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Approved amount per UTC day with its running total."""
    return payment_views.running_approved_amount(tables.payments(spark, folder))


def payment_outcome_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order id: attempts, outcomes, first and last attempt, ended approved."""
    return payment_views.payment_outcome_per_order(tables.payments(spark, folder))


def chargebacks_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Chargebacks (negative amounts) per UTC processing month and payment method."""
    return payment_views.chargebacks_by_month(tables.payments(spark, folder))


def recovered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with a declined-legitimate attempt that were approved at some attempt."""
    return payment_views.recovered_orders(tables.payments(spark, folder))


def time_to_first_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Per approved order id: time from first attempt to first approval."""
    return payment_views.time_to_first_approval(tables.payments(spark, folder))


def payment_retry_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's attempts split into sessions at quiet gaps over 30 minutes."""
    return payment_views.payment_retry_sessions(tables.payments(spark, folder))


def card_testing_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids with at least five declines within one hour."""
    return payment_views.card_testing_suspects(tables.payments(spark, folder))


def first_attempt_approval_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """How often an order's first attempt succeeds, per method of that attempt."""
    return payment_views.first_attempt_approval_by_method(tables.payments(spark, folder))


def method_switch_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Method transitions after a declined attempt and how often they succeed."""
    return payment_views.method_switch_after_decline(tables.payments(spark, folder))


# -- orders ------------------------------------------------------------------------


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return versions.current_orders(tables.orders(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders without any payment attempt."""
    return order_views.unpaid_orders(_current(spark, folder), tables.payments(spark, folder))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows whose order id was never delivered."""
    return order_views.orphan_payments(tables.payments(spark, folder), tables.orders(spark, folder))


def lost_sales_by_state(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Orders of ``year`` with a legitimate decline and no approval, per state."""
    return order_views.lost_sales_by_state(_current(spark, folder), tables.payments(spark, folder), year)


def approved_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders whose approved amount differs from the order total."""
    return order_views.approved_amount_mismatch(_current(spark, folder), tables.payments(spark, folder))


def decline_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Decline rate of attempts per state of their current order."""
    return order_views.decline_rate_by_state(_current(spark, folder), tables.payments(spark, folder))


def customer_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, spend, paid orders, legitimate declines, first order."""
    return order_views.customer_payment_summary(_current(spark, folder), tables.payments(spark, folder))


def customer_order_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders numbered in time, flagged after legitimate declines."""
    return order_views.customer_order_sequence(_current(spark, folder), tables.payments(spark, folder))


def payments_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts processed before their current order was created."""
    return order_views.payments_before_order(_current(spark, folder), tables.payments(spark, folder))


def payment_delay_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median seconds from order creation to processing, per method."""
    pairs = order_views.payment_delays(_current(spark, folder), tables.payments(spark, folder))
    return payment_views.payment_delay_by_method(pairs)


def order_ledger(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the trusted order table and its two quarantines in ``target``; return the table."""
    target = target or work_folder(spark, "order_ledger")
    return ledger.rebuild_ledger(spark, tables.orders(spark, folder), tables.payments(spark, folder), target)


def unallocated_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Approved payments that fit no order, with the open order that each was probably for."""
    return allocation.unallocated_payments(tables.orders(spark, folder), tables.payments(spark, folder))


def monthly_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Declined-legitimate orders per month as known when the month closed and as known now."""
    return closing.monthly_close_restatement(tables.orders(spark, folder), tables.payments(spark, folder))


def decline_outage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Declines per UTC day and method against the 28 days before, with an alert for outages."""
    return outages.decline_outage_days(tables.payments(spark, folder))


def retention_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """How many new customers order again, by month of and fate of their first order."""
    return cohorts.retention_after_decline(_current(spark, folder), tables.payments(spark, folder))


def attempt_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment attempt with what was known about its order, customer and method just before it."""
    return attempt_history.attempt_history_features(tables.orders(spark, folder), tables.payments(spark, folder), work_folder(spark, "attempt_history"))


def product_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the five most often ordered by the same customers."""
    return companions.product_companions(_current(spark, folder), work_folder(spark, "companions"))


# -- approximate -------------------------------------------------------------------


def approx_distinct_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per state spelling."""
    return sketches.approx_distinct_customers_by_state(tables.orders(spark, folder))


def approx_fraud_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the risk score per method."""
    return sketches.approx_fraud_score_quantiles(tables.payments(spark, folder))


def approx_daily_paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct approved order ids per UTC day."""
    return sketches.approx_daily_paid_orders(tables.payments(spark, folder))


def approx_median_order_total_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median current order total per state."""
    return sketches.approx_median_order_total_by_state(_current(spark, folder))


# -- models ------------------------------------------------------------------------


def fraud_score_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The risk-score threshold that best reproduces the fraud flag (F1)."""
    return models.fraud_score_best_threshold(tables.payments(spark, folder))


def fraud_flag_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud probability for attempts from 2025-07-01, learned on older attempts."""
    return models.fraud_flag_model(tables.payments(spark, folder))


def approval_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Approval probability for recent attempts, learned on older attempts."""
    return models.approval_propensity_model(tables.payments(spark, folder), _current(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers clustered into segments by spend, frequency, methods and declines."""
    return models.customer_segments(_current(spark, folder), tables.payments(spark, folder))


# -- arriving files ------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a landed table's files.  The path is written as a glob, which
    also lets a table stored as a single file be streamed."""
    path = tables.table_path(folder, name)
    glob = f"{folder.rstrip('/')}/{{{name}}}.parquet"
    return file_stream(spark, glob, spark.read.parquet(path).schema)


def append_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Land the order files by appending, with a checkpoint; return the landed table."""
    out = work_folder(spark, "order_landing")
    landing.append_deliveries(_stream(spark, folder, "pedidos"), f"{out}/tabela", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/tabela")


def incremental_declined_legit_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Add report rows as payment files arrive; return the report table."""
    out = work_folder(spark, "incremental_report")
    stream_report.append_report_rows(
        _stream(spark, folder, "pagamentos"), tables.orders(spark, folder), f"{out}/relatorio", f"{out}/checkpoint", year
    )
    return spark.read.parquet(f"{out}/relatorio")


def stream_declined_legit_report(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Streaming report rows into a sink table; return the sink."""
    out = work_folder(spark, "stream_report")
    stream_report.append_report_rows(
        _stream(spark, folder, "pagamentos"), tables.orders(spark, folder), f"{out}/relatorio", f"{out}/checkpoint", year
    )
    return spark.read.parquet(f"{out}/relatorio")


def stream_declined_legit_by_state(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per-state report totals kept by a stateful stream; return the totals table."""
    out = work_folder(spark, "stream_by_state")
    stream_report.state_totals(
        spark, _stream(spark, folder, "pagamentos"), tables.orders(spark, folder), f"{out}/totais", f"{out}/checkpoint", year
    )
    return spark.read.parquet(f"{out}/totais")


def merge_order_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert arriving order files into a keyed target; return the target."""
    out = work_folder(spark, "order_merge")
    merge.merge_order_files(_stream(spark, folder, "pedidos"), f"{out}/alvo", f"{out}/checkpoint")
    return merge.read_merged_orders(spark, f"{out}/alvo")


def _windowed_counts_run(spark: SparkSession, folder: str) -> tuple[str, object]:
    out = work_folder(spark, "declined_counts")
    stream = _stream(spark, folder, "pagamentos")
    eventtime.windowed_decline_counts(spark, stream, f"{out}/estado", f"{out}/atrasados", f"{out}/checkpoint")
    return out, stream.schema


def stream_declined_counts_10min(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts and declines per method in 10-minute windows, one hour of lateness."""
    out, _ = _windowed_counts_run(spark, folder)
    return eventtime.read_window_counts(spark, f"{out}/estado")


def stream_late_payments_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the 10-minute window stream dropped as late, with their watermark."""
    out, schema = _windowed_counts_run(spark, folder)
    return eventtime.read_late_audit(spark, f"{out}/atrasados", eventtime.late_audit_schema(schema))


def stream_dedupe_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated payment notifications from the stream; return the kept rows."""
    out = work_folder(spark, "stream_dedupe")
    stream = _stream(spark, folder, "pagamentos")
    eventtime.dedupe_payment_stream(spark, stream, f"{out}/pagamentos", f"{out}/estado", f"{out}/checkpoint")
    kept = spark.read.parquet(f"{out}/pagamentos")
    return kept.select(*stream.columns)


def stream_order_payment_join(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Declined-legitimate report rows from the order and payment streams joined in a time bound."""
    out = work_folder(spark, "stream_join")
    stream_joins.append_stream_join(
        _stream(spark, folder, "pedidos"), _stream(spark, folder, "pagamentos"), f"{out}/relatorio", f"{out}/checkpoint", year
    )
    return spark.read.parquet(f"{out}/relatorio")


def stream_recovery_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers whose order was legitimately declined and not approved within a day, kept as payments arrive."""
    out = work_folder(spark, "recovery_contacts")
    recovery.keep_contacts(
        spark, _stream(spark, folder, "pagamentos"), tables.orders(spark, folder), f"{out}/contatos", f"{out}/mudancas", f"{out}/checkpoint"
    )
    return spark.read.parquet(f"{out}/contatos")
