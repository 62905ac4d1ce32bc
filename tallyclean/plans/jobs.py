"""One job per named query: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the stored tables as ``<name>.parquet``:
``town_returns`` (raw returns, one row per counted line), ``return_lines``
(the same returns as raw text lines), ``vote_messages`` (the message log) and
``region_registry`` (the official region list as fetched pages), and, for the
checks of deliveries, ``resent_lines`` (returns files sent again) and
``message_receipts`` (what a consumer confirmed of the log).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.operators import aggregate, audit, complete, conform, deliveries, log_checks, matching, ordering, profile
from tallyclean.operators import recover, routing, rules, town_models, towns
from tallyclean.plans import flows, reports
from tallyclean.session import fresh_dir, stored
from tallyclean.sources import lines as line_readers
from tallyclean.sources import registry, writers
from tallyclean.sources.tables import read_table, table_path
from tallyclean.streaming import messages as msg
from tallyclean.streaming import consumer
from tallyclean.streaming.consumer import publish, stream_totals, subscribe
from tallyclean.spec import COUNTS, PROVINCE, REGION, ROW_ID, TOWN

RETURNS = "town_returns"
LINES = "return_lines"
MESSAGES = "vote_messages"
REGISTRY = "region_registry"
RESENT = "resent_lines"
RECEIPTS = "message_receipts"


def load_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETURNS)


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES, ["line_id", "file_name", "line"])


def load_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.reference_regions(read_table(spark, tables_dir, REGISTRY, ["result"]))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.classified_returns(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


# --- reports ---------------------------------------------------------------------


def clean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnout and vote shares by region over valid returns (the flagship report).

    The report is written as one CSV file with display headers, rows ordered by
    region, into a fresh folder under the checkpoint root; the rows are returned
    as read back from that file.
    """
    path = f"{fresh_dir(spark, 'clean-report')}/returns-aggregated.csv"
    writers.write_report_csv(_clean_report(spark, tables_dir), path)
    return writers.read_report_csv(spark, path)


def _clean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clean_report(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def province_share_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean report by region and province."""
    return reports.province_share_report(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def recovered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning job (clean file, gated recovered file) and return the recovered report.

    The files go to a fresh folder under the checkpoint root; the result has no
    rows when the gate stays closed.
    """
    raw, regions = load_returns(spark, tables_dir), load_regions(spark, tables_dir)
    outcome = flows.clean_and_recover(raw, regions, fresh_dir(spark, "cleaning"))
    return flows.read_recovered(spark, outcome)


def lenient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report under the message-consumer rules, labelled by topic."""
    return reports.lenient_report(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def strict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the strict reading of raw lines, written as headerless part files and read back."""
    lines = line_readers.read_return_lines(load_lines(spark, tables_dir))
    path = f"{fresh_dir(spark, 'strict-report')}/strict"
    writers.write_report_parts(reports.strict_report(lines, load_regions(spark, tables_dir)), path)
    return writers.read_report_parts(spark, path)


def explore_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory clean and recovered reports."""
    return reports.explore_reports(load_returns(spark, tables_dir))


# --- conformance -----------------------------------------------------------------


def trim_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.trim_names(load_returns(spark, tables_dir))


def reference_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_regions(spark, tables_dir)


def repair_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    trimmed = conform.trim_names(load_returns(spark, tables_dir).select(ROW_ID, REGION), (REGION,))
    return conform.repair_regions(trimmed, load_regions(spark, tables_dir))


def unknown_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.unknown_regions(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def missing_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.missing_regions(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def keep_known_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.keep_known_regions(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def self_listed_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.self_listed_regions(load_returns(spark, tables_dir))


def region_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = conform.trim_names(load_returns(spark, tables_dir).select(ROW_ID, REGION, PROVINCE), (REGION, PROVINCE))
    return conform.region_provinces(conform.repair_regions(raw, load_regions(spark, tables_dir)))


def provinces_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = conform.trim_names(load_returns(spark, tables_dir).select(ROW_ID, REGION, PROVINCE), (REGION, PROVINCE))
    return conform.provinces_per_region(conform.repair_regions(raw, load_regions(spark, tables_dir)))


def lookup_town(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Returns of one town; with no ``name``, the town of the first return in input order."""
    raw = load_returns(spark, tables_dir)
    if name is None:
        first = raw.orderBy(ROW_ID).select(TOWN).where(F.col(TOWN).isNotNull()).first()
        name = first[0] if first else ""
    return conform.lookup_town(raw, name)


def drop_blank_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.drop_blank_towns(load_returns(spark, tables_dir))


# --- rules -------------------------------------------------------------------------


def classify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _classified(spark, tables_dir).select(ROW_ID, REGION, PROVINCE, TOWN, rules.STATUS)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected returns with their reason to a quarantine table and return it."""
    path = fresh_dir(spark, "quarantine")
    rules.quarantine(load_returns(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.status_counts(_classified(spark, tables_dir), [REGION])


def loss_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.loss_ratio(rules.classify(load_returns(spark, tables_dir)))


def dirty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.dirty_rows(load_returns(spark, tables_dir))


def drop_dirty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.drop_dirty(load_returns(spark, tables_dir))


def cast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.cast_counts(load_returns(spark, tables_dir))


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.fill_nulls(load_returns(spark, tables_dir))


def null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.null_rows(load_returns(spark, tables_dir))


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.drop_nulls(load_returns(spark, tables_dir))


def checksum_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.checksum_violations(load_returns(spark, tables_dir))


def enforce_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.enforce_checksum(load_returns(spark, tables_dir))


def checksum_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.checksum_summary(load_returns(spark, tables_dir))


def drop_zero_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.drop_zero_rows(load_returns(spark, tables_dir))


def all_zero_ballots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.all_zero_ballots(load_returns(spark, tables_dir))


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.outlier_rows(load_returns(spark, tables_dir))


def flagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.flagged_rows(load_returns(spark, tables_dir))


# --- totals and recovery ---------------------------------------------------------------


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clean_totals(_classified(spark, tables_dir), [REGION])


def province_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clean_totals(_classified(spark, tables_dir), [PROVINCE])


def province_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = reports.clean_totals(_classified(spark, tables_dir), [PROVINCE])
    return totals.select(PROVINCE, *aggregate.ratio_columns())


def recovery_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recover.recovery_candidates(_classified(spark, tables_dir))


def _salvaged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recover.salvage_digits(recover.recovery_candidates(_classified(spark, tables_dir)))


def salvage_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _salvaged(spark, tables_dir).select(ROW_ID, *COUNTS)


def attach_province_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = _classified(spark, tables_dir)
    candidates = recover.recovery_candidates(classified).select(ROW_ID, PROVINCE)
    return recover.attach_province_ratios(candidates, reports.recovery_ratios(classified))


def unrecoverable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recover.unrecoverable(_salvaged(spark, tables_dir)).select(ROW_ID)


def rebuild_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recover.rebuild_voters(_salvaged(spark, tables_dir))


def impute_by_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = _classified(spark, tables_dir)
    salvaged = recover.salvage_digits(recover.recovery_candidates(classified))
    return recover.impute_by_ratio(recover.attach_province_ratios(salvaged, reports.recovery_ratios(classified)))


def recover_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = _classified(spark, tables_dir)
    return recover.recover_rows(classified, reports.recovery_ratios(classified))


def recovery_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recovery_gate(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


# --- sources ------------------------------------------------------------------------


def read_returns_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_readers.read_returns_file(load_lines(spark, tables_dir))


def read_return_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_readers.read_return_lines(load_lines(spark, tables_dir))


# --- profiling ---------------------------------------------------------------------


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(load_returns(spark, tables_dir))


def describe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_text(load_returns(spark, tables_dir))


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_info(load_returns(spark, tables_dir))


def type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.type_census(load_returns(spark, tables_dir))


def dirty_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dirty_values(load_returns(spark, tables_dir))


def name_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.name_length_profile(load_returns(spark, tables_dir))


def zero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.zero_counts(load_returns(spark, tables_dir))


def describe_contested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_contested(load_returns(spark, tables_dir))


def measure_series(spark: SparkSession, tables_dir: str, bucket_size: int = 1000) -> DataFrame:
    return profile.measure_series(load_returns(spark, tables_dir), bucket_size)


def approx_distinct_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_towns(load_returns(spark, tables_dir))


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quartiles(load_returns(spark, tables_dir))


def profile_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profiles of the raw returns in one long table: profile, column, statistic, value.

    Every profile keeps its own shape in :func:`tallyclean.operators.profile.profile_returns`;
    here each of their rows is flattened to text so they fit one table.  ``key`` names the
    row as JSON, in which a null is absent and an empty cell is not.
    """
    parts = []
    for name, df in profile.profile_returns(load_returns(spark, tables_dir)).items():
        keys = [c for c in df.columns if c in ("column", "grp", "kind", "value", "bucket")]
        stats = [c for c in df.columns if c not in keys]
        label = F.to_json(F.struct(*keys)) if keys else F.lit("{}")
        melted = df.select(
            F.lit(name).alias("profile"),
            label.alias("key"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("string").alias("value")) for c in stats])),
        )
        parts.append(melted)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- ordering ----------------------------------------------------------------------


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20, offset: int = 0) -> DataFrame:
    return ordering.preview(load_returns(spark, tables_dir), ROW_ID, n, offset)


# --- messages ----------------------------------------------------------------------


def _conformed_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_names(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def partition_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = load_returns(spark, tables_dir).select(ROW_ID, REGION, PROVINCE)
    conformed = conform.repair_regions(conform.trim_names(raw, (REGION, PROVINCE)), load_regions(spark, tables_dir))
    return routing.partition_map(conformed)


def publish_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every return to a fresh message log and return the log's messages."""
    log = fresh_dir(spark, "message-log")
    publish(routing.publish_records(_conformed_returns(spark, tables_dir)), log)
    return spark.read.parquet(log).select("topic", "partition", "value")


def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.decode_messages(load_messages(spark, tables_dir))


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the messages the consumer drops, with their reason, and return them."""
    path = fresh_dir(spark, "message-quarantine")
    msg.message_quarantine(load_messages(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _message_files(tables_dir: str) -> str:
    """The message table as a glob: a stream takes a folder or a glob, but the table may be a single file."""
    return table_path(tables_dir, MESSAGES)[:-1] + "[t]"


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscribe(spark, _message_files(tables_dir))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the message log as a stream and return the running totals per topic."""
    return stream_totals(spark, _message_stream(spark, tables_dir), fresh_dir(spark, "running-totals"))


def stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the message log as a stream and return the report written at the end."""
    return flows.stream_report(spark, _message_files(tables_dir), fresh_dir(spark, "stream-report"))


def replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the returns to a fresh log, consume it as a stream and report."""
    raw, regions = load_returns(spark, tables_dir), load_regions(spark, tables_dir)
    return flows.replay_report(raw, regions, fresh_dir(spark, "replay"))


# --- report files ---------------------------------------------------------------------


def write_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean report as one CSV file with display headers; return it read back."""
    path = f"{fresh_dir(spark, 'report')}/returns-aggregated.csv"
    writers.write_report_csv(_clean_report(spark, tables_dir), path)
    return writers.read_report_csv(spark, path)


def write_report_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the strict report as headerless part files; return them read back."""
    return strict_report(spark, tables_dir)


# --- audits -----------------------------------------------------------------------------


def repeated_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns that repeat an earlier return cell for cell under a new row id."""
    repeats = audit.repeated_rows(load_returns(spark, tables_dir))
    return repeats.withColumnRenamed("first_id", "first_row_id")


def retried_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that repeat an earlier message of their topic partition byte for byte."""
    return msg.retried_messages(load_messages(spark, tables_dir))


def province_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province names found under more than one (repaired) region."""
    raw = conform.trim_names(load_returns(spark, tables_dir).select(ROW_ID, REGION, PROVINCE), (REGION, PROVINCE))
    return audit.province_region_conflicts(conform.repair_regions(raw, load_regions(spark, tables_dir)))


def early_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than a message at a lower offset of their topic partition."""
    return msg.early_messages(load_messages(spark, tables_dir))


def province_recovered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares by region and province over clean plus recovered returns."""
    return reports.province_recovered_report(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the message log as a stream; per topic, good messages and drops by reason."""
    return consumer.stream_status_counts(spark, _message_stream(spark, tables_dir), fresh_dir(spark, "stream-status"))


def turnout_by_arrival_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the message log as a stream; turnout per topic as the returns arrive, by hour."""
    return consumer.turnout_by_hour(spark, _message_stream(spark, tables_dir), fresh_dir(spark, "arrival-hours"))


def recount_partitions(spark: SparkSession, tables_dir: str, assignments: list[tuple[str, int]] | None = None) -> DataFrame:
    """Recount chosen ``(topic, partition)`` pairs of the message log, by default all that the returns map to.

    That default has one pair for each province of a region.
    """
    if assignments is None:
        assignments = [tuple(r) for r in partition_map(spark, tables_dir).select("topic", "partition").collect()]
    return consumer.recount_partitions(spark, _message_stream(spark, tables_dir), assignments, fresh_dir(spark, "recount"))


def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each returns file by what can be done with them."""
    return audit.file_audit(load_lines(spark, tables_dir))


def coverage_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """How much of the official town list has reported, by province.

    The listed towns without a return are written to ``silent`` and the unlisted ones to ``unlisted`` under
    ``path`` (by default a fresh folder under the checkpoint root), replacing earlier ones.
    """
    classified = rules.classify(conform.trim_names(load_returns(spark, tables_dir)))
    found = stored(towns.town_status(classified, load_records(spark, tables_dir)), "towns")
    path = path or fresh_dir(spark, "coverage")
    found.where("listed and not reported").select(PROVINCE, TOWN).write.mode("overwrite").parquet(f"{path}/silent")
    found.where("not listed").select(PROVINCE, TOWN).write.mode("overwrite").parquet(f"{path}/unlisted")
    return towns.coverage(found)


def town_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns whose turnout or yes share stands out in their province."""
    return towns.town_deviation(_classified(spark, tables_dir), reports.typed_values())


def _province_sums(classified: DataFrame) -> DataFrame:
    return stored(reports.clean_totals(classified, [PROVINCE]), "province-sums")


def complete_ballots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns rejected for missing ballot counts, completed from the checksum and their province's trend."""
    classified = _classified(spark, tables_dir)
    return complete.complete_ballots(classified, _province_sums(classified))


def curated_returns(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every usable return as one typed table; ``origin`` tells how it was obtained.

    Written to ``path`` (by default a fresh folder under the checkpoint root), replacing an earlier table, and read back.
    Provinces are summed once, for the ratios of recovery and for the trend of missing ballots.
    """
    classified = _classified(spark, tables_dir)
    sums = _province_sums(classified)
    origins = {
        "clean": reports.clean_rows(classified),
        "recovered": recover.recover_rows(classified, sums.select(PROVINCE, *aggregate.ratio_columns())),
        "completed": complete.complete_ballots(classified, sums),
    }
    parts = [df.withColumn("origin", F.lit(name)) for name, df in origins.items()]
    path = path or fresh_dir(spark, "curated-returns")
    parts[0].unionByName(parts[1]).unionByName(parts[2]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- deliveries -------------------------------------------------------------------------


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of all deliveries of the returns files."""
    return deliveries.all_deliveries(load_lines(spark, tables_dir), read_table(spark, tables_dir, RESENT))


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the official town list."""
    return read_table(spark, tables_dir, REGISTRY, ["result"]).select(F.inline("result.records"))


def town_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed town meant by each town name that the official list lacks, over all returns and files sent again."""
    resent = deliveries.read_deliveries(read_table(spark, tables_dir, RESENT))
    named = load_returns(spark, tables_dir).select(PROVINCE, TOWN).union(resent.select(PROVINCE, TOWN))
    return matching.town_name_matches(named, load_records(spark, tables_dir))


def file_differences(spark: SparkSession, tables_dir: str, old: int = 1, new: int | None = None) -> DataFrame:
    """What changed in each returns file that was sent again, by default from its first to its last delivery."""
    resent = read_table(spark, tables_dir, RESENT, ["file_name"])
    return deliveries.file_differences(load_deliveries(spark, tables_dir), resent, old, new)


def corrected_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Region totals after corrections, with the change against the first count.

    Written as one CSV file to ``path`` (by default in a fresh folder under the checkpoint root), replacing an earlier one.
    """
    lines = load_deliveries(spark, tables_dir)
    returns = deliveries.read_deliveries(lines).withColumnRenamed("line_id", ROW_ID)
    classified = reports.classified_returns(returns, load_regions(spark, tables_dir))
    report = stored(deliveries.corrected_report(classified, deliveries.latest_deliveries(lines)), "corrected-report")
    writers.write_one_csv(report, path or f"{fresh_dir(spark, 'corrected')}/returns-corrected.csv")
    return report


def stored_profile(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Take in all deliveries one after another, and return the profile by province as it then stands.

    Summaries are added to those at ``summaries`` (by default a fresh folder under the checkpoint root).
    """
    summaries = summaries or fresh_dir(spark, "profile-summaries")
    deliveries.add_to_profile(load_lines(spark, tables_dir).withColumn("delivery", F.lit(1)), summaries)
    resent = read_table(spark, tables_dir, RESENT)
    for (number,) in sorted(resent.select("delivery").distinct().collect()):
        deliveries.add_to_profile(resent.where(F.col("delivery") == number), summaries)
    return deliveries.stored_profile(spark, summaries)


# --- results of towns -------------------------------------------------------------------


def rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean report for the country and every region, province and town."""
    return reports.rollup_report(load_returns(spark, tables_dir), load_regions(spark, tables_dir))


def last_digit_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the last digits of each province's vote counts are spread evenly."""
    return town_models.last_digit_test(_classified(spark, tables_dir), reports.typed_values())


def share_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 95 % interval for each region's yes share, from how much its towns differ."""
    return town_models.share_intervals(stored(towns.town_shares(_classified(spark, tables_dir), reports.typed_values()), "town-shares"))


def turnout_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns against their region's robust line of yes share on turnout."""
    return town_models.turnout_fit(towns.town_shares(_classified(spark, tables_dir), reports.typed_values()))


# --- what the consumer received ---------------------------------------------------------


def _matched_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_checks.matched_receipts(load_messages(spark, tables_dir), read_table(spark, tables_dir, RECEIPTS))


def delivery_audit(spark: SparkSession, tables_dir: str, replay: str | None = None) -> DataFrame:
    """Whether the consumer received every message once and in time.

    The missed messages are written to ``replay`` (by default a fresh folder under the checkpoint root), replacing earlier ones.
    """
    missed = log_checks.missed_messages(load_messages(spark, tables_dir), read_table(spark, tables_dir, RECEIPTS))
    missed.write.mode("overwrite").parquet(replay or fresh_dir(spark, "replay"))
    return log_checks.delivery_audit(_matched_receipts(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of offsets that the consumer never received."""
    return log_checks.offset_gaps(_matched_receipts(spark, tables_dir))


def standing_at_deadlines(spark: SparkSession, tables_dir: str, deadlines: Sequence[datetime] | None = None) -> DataFrame:
    """The last message of each topic partition before each deadline, by default every full hour."""
    return log_checks.standing_at_deadlines(load_messages(spark, tables_dir), deadlines)


def reporting_sessions(spark: SparkSession, tables_dir: str, silence: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Consume the message log as a stream; bursts of messages of each topic partition, separated by silence."""
    return consumer.reporting_sessions(spark, _message_stream(spark, tables_dir), fresh_dir(spark, "sessions"), silence)
