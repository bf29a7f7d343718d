"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder that holds the input tables as ``<name>.parquet``
(``arrivals``, ``label_lines``, ``visa_types``, ``airlines``, ``demographics``), reads what it needs, and returns
its result as a DataFrame. Jobs that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderstar.operators import is_bounded, non_empty_report, null_profile, profile_columns
from borderstar.plans import (
    analytics, catalog, cleaning, deliveries, delivery_keys, dimensions, disclosure, fact, labels, matching, monthly, nowcast, quality,
    releases, seasonality, shifts, staging, star,
)
from borderstar.schemas import FACT_NAMES, RAW_ARRIVALS, RAW_NAMES
from borderstar.sources import read_raw_arrivals, read_table, transport, work_dir
from borderstar import streaming

logger = logging.getLogger(__name__)

# Parameters of the example runs: the month appended to a loaded fact, and the month rebuilt in place.
APPEND_MONTH = 12
BACKFILL_YEAR, BACKFILL_MONTH = 2016, 6
NOWCAST_AS_OF = datetime.date(2016, 12, 31)
PROFILE_EXCLUDED = ["cicid", "i94yr", "i94mon"]
INPUT_TABLES = ["arrivals", "label_lines", "visa_types", "airlines", "demographics"]


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_raw_arrivals(spark, f"{d.rstrip('/')}/arrivals.parquet")


def _arrivals_pattern(d: str) -> str:
    """A path pattern that matches only the arrivals table, whether it is one file or a folder that gains files."""
    return f"{d.rstrip('/')}/arrivals.parque[t]"


def _labels(spark: SparkSession, d: str) -> DataFrame:
    return labels.extract_value_labels(read_table(spark, d, "label_lines"))


def _dims(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    dims = labels.label_dimensions(read_table(spark, d, "label_lines"))
    dims["visa_types"] = read_table(spark, d, "visa_types")
    return dims


def _states(spark: SparkSession, d: str) -> DataFrame:
    return labels.build_states(_labels(spark, d))


def _small_dims(spark: SparkSession, d: str) -> bool:
    """Whether the code-list dimensions (and the visa-type list) may be broadcast."""
    return labels.dimensions_are_small(read_table(spark, d, "label_lines")) and is_bounded(
        read_table(spark, d, "visa_types")
    )


# --- code lists and dimensions --------------------------------------------------------------------------


def extract_value_labels(spark: SparkSession, d: str) -> DataFrame:
    """Entries of the code-list text: (format_name, code, label, line_no) per coded entry."""
    return _labels(spark, d)


def build_ports(spark: SparkSession, d: str) -> DataFrame:
    """Ports dimension: place and state split from each port label, tags and placeholders removed."""
    return labels.build_ports(_labels(spark, d))


def build_countries(spark: SparkSession, d: str) -> DataFrame:
    """Countries dimension: country names without prefixes, qualifiers or placeholder entries."""
    return labels.build_countries(_labels(spark, d))


def build_states(spark: SparkSession, d: str) -> DataFrame:
    """States dimension from the state block, without the catch-all code 99."""
    return labels.build_states(_labels(spark, d))


def build_modes(spark: SparkSession, d: str) -> DataFrame:
    """Travel-mode dimension; 'Not reported' (9) is a mode of its own, unlike a missing mode."""
    return labels.build_modes(_labels(spark, d))


def build_visa_categories(spark: SparkSession, d: str) -> DataFrame:
    """Visa-category dimension from the pairs listed inside the visa comment."""
    return labels.build_visa_categories(_labels(spark, d))


def clean_airlines(spark: SparkSession, d: str) -> DataFrame:
    """Airline list with valid two-character IATA codes only and special characters removed."""
    return dimensions.clean_airlines(read_table(spark, d, "airlines"))


def airline_by_code(spark: SparkSession, d: str) -> DataFrame:
    """One airline per IATA code, so arrivals can be labelled without multiplying rows."""
    return dimensions.airline_by_code(dimensions.clean_airlines(read_table(spark, d, "airlines")))


def city_demographics(spark: SparkSession, d: str) -> DataFrame:
    """One row per city with its totals counted once (the input repeats them per race group)."""
    return dimensions.city_demographics(read_table(spark, d, "demographics"))


def load_dimension_tables(spark: SparkSession, d: str) -> DataFrame:
    """Typed loads of the collected lists by column position; a value that does not fit fails the load."""
    inputs = {name: read_table(spark, d, name) for name in ["visa_types", "airlines", "demographics"]}
    return dimensions.load_dimension_tables(spark, inputs, work_dir(spark, "dimension-lists"))


def prepare_dimensions(spark: SparkSession, d: str) -> DataFrame:
    """Builds and writes the eight dimension tables; reports each table's row count."""
    dims = dimensions.dimension_tables(
        read_table(spark, d, "label_lines"), read_table(spark, d, "visa_types"),
        read_table(spark, d, "airlines"), read_table(spark, d, "demographics"),
    )
    return dimensions.write_dimensions(spark, dims, work_dir(spark, "dimensions"))


# --- raw arrivals: load steps ---------------------------------------------------------------------------


def count_raw_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Row count of the raw arrivals, taken through the SQL view the load registers."""
    return staging.count_with_view(spark, _raw(spark, d))


def preview_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Any 100 raw arrival rows with all columns, for a quick look at a new file."""
    return staging.preview(_raw(spark, d), 100)


def convert_raw_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Checks the raw schema, stages the 28 columns with three integer casts and writes the staged dataset."""
    _, staged = staging.convert_raw_arrivals(spark, _raw(spark, d), work_dir(spark, "staged") + "/immigration_staging")
    return staged


def _exports(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "sas_exports").select("file_id", "content")


def convert_sas_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Decodes the monthly SAS exports and stages their records like those of the raw arrivals."""
    raw = transport.read_observations(_exports(spark, d), RAW_ARRIVALS)
    _, staged = staging.convert_raw_arrivals(spark, raw, work_dir(spark, "staged-sas") + "/immigration_staging")
    return staged


def load_sas_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Appends the monthly SAS exports to the fact of all arrivals, offering each twice; reports the rows of each."""
    root, exports = work_dir(spark, "sas-deliveries"), _exports(spark, d)
    deliveries.begin_fact(spark, root, _raw(spark, d))
    for _ in range(2):  # the second offer finds every delivery loaded and adds nothing
        deliveries.append_sas_deliveries(spark, root, exports)
    return deliveries.delivery_report(spark, root, exports)


def process_monthly_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Takes in all arrivals and then the monthly SAS exports, offered twice; returns the clean, current row of every record."""
    root, states, small = work_dir(spark, "monthly-fact"), _states(spark, d), _small_dims(spark, d)
    monthly.begin(spark, root)
    monthly.load_deliveries(spark, root, _raw(spark, d).withColumn("delivery", F.lit("arrivals")), states, small)
    files = _exports(spark, d).select(F.col("file_id").cast("string").alias("delivery"), "content")
    for _ in range(2):  # the second offer finds every delivery loaded and adds nothing
        new = monthly.not_loaded(spark, root, files)
        if not new.isEmpty():
            monthly.load_deliveries(spark, root, transport.read_observations(new, RAW_ARRIVALS), states, small)
    for r in monthly.read_log(spark, root).collect():
        logger.info("delivery %s: %d rows, %d held back, %d new records, %d replaced", r.delivery, r.n_rows, r.n_quarantined, r.n_new, r.n_replaced)
    return monthly.read_current(spark, root)


def create_star_tables(spark: SparkSession, d: str) -> DataFrame:
    """Creates, fills, resets and drops the star schema in a database of its own; reports each table's rows."""
    location = work_dir(spark, "star_schema")
    database = location.rsplit("/", 1)[1].replace("-", "_")
    lists = {name: read_table(spark, d, name) for name in ["visa_types", "airlines", "demographics"]}
    report = catalog.reset_report(spark, database, location, lists)
    spark.sql(f"DROP DATABASE {database}")
    return report


def insert_fact_positional(spark: SparkSession, d: str) -> DataFrame:
    """Inserts the arrivals of tourists and students by position into a catalog table that holds the business ones."""
    location = work_dir(spark, "star_insert")
    database = location.rsplit("/", 1)[1].replace("-", "_")
    catalog.create_tables(spark, database, location)
    table, raw = f"{database}.immigration", _raw(spark, d)
    business = F.col("i94visa").eqNullSafe(1)
    catalog.insert_rows(fact.build_fact(raw.where(business)), table)
    others = fact.build_fact(raw.where(~business), start=fact.next_id(spark.table(table)))
    catalog.insert_by_position(others.toDF("id", *[source for _, source in fact.FACT_SOURCES]), table)
    return spark.table(table)


def write_arrivals_by_port(spark: SparkSession, d: str) -> DataFrame:
    """Writes staged arrivals partitioned by port and counts the rows read back per port code."""
    staged = staging.stage_arrivals(_raw(spark, d))
    back = staging.write_by_port(spark, staged, work_dir(spark, "arrivals-by-port"))
    return back.groupBy("i94port").agg(F.count(F.lit(1)).alias("n"))


def build_fact(spark: SparkSession, d: str) -> DataFrame:
    """The 20-column arrival fact with dense surrogate ids from 0."""
    return fact.build_fact(_raw(spark, d))


def number_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Raw arrival rows with a dense surrogate id from 0, whatever the file layout."""
    return fact.number_rows(_raw(spark, d))


def reconcile_load_counts(spark: SparkSession, d: str) -> DataFrame:
    """Row counts of the raw table and of the staging and fact tables written from it, each compared with the one before."""
    raw, root = _raw(spark, d), work_dir(spark, "reconcile")
    _, staged = staging.convert_raw_arrivals(spark, raw, f"{root}/staging")
    fact.build_fact(staged).write.parquet(f"{root}/fact")
    return quality.reconcile_counts(raw, staged, spark.read.parquet(f"{root}/fact"))


def _star_inputs(spark: SparkSession, d: str) -> list[DataFrame]:
    return [_raw(spark, d), *(read_table(spark, d, name) for name in ["label_lines", "visa_types", "airlines", "demographics"])]


def load_star_schema(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The whole load into ``out_dir`` or a fresh folder: staging, dimensions, fact and the non-empty checks."""
    return star.load_star_schema(spark, *_star_inputs(spark, d), out_dir or work_dir(spark, "star"))


def recover_star_load(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """The whole load, ended after staging and taken up again; returns the fact that readers see once all tables are ready."""
    root = out_dir or work_dir(spark, "star-releases")
    for last_step in ("staging", None):
        releases.load_release(spark, *_star_inputs(spark, d), root, "arrivals", last_step)
    return releases.read_current(spark, root, "immigration")


def append_arrivals_month(spark: SparkSession, d: str) -> DataFrame:
    """Loads the fact without December, then appends December with ids after the current maximum, twice
    (the repeat finds the delivery present and adds nothing)."""
    raw = _raw(spark, d)
    path = work_dir(spark, "fact-append")
    in_month = F.col("i94mon").eqNullSafe(APPEND_MONTH)
    fact.start_fact(path, raw.where(~in_month), "earlier months")
    for _ in range(2):  # the second run finds the delivery present and appends nothing
        fact.append_delivery(spark, path, raw.where(in_month), f"month {APPEND_MONTH}")
    return fact.read_delivered_fact(spark, path).select(*FACT_NAMES)


def backfill_arrival_month(spark: SparkSession, d: str) -> DataFrame:
    """Rebuilds June 2016 of a partitioned fact twice and returns that partition."""
    raw = _raw(spark, d)
    path = work_dir(spark, "fact-backfill")
    fact.write_months(fact.build_fact(raw), path)
    month_rows = raw.where((F.col("i94yr") == BACKFILL_YEAR) & (F.col("i94mon") == BACKFILL_MONTH))
    for _ in range(2):
        start = fact.read_partitioned_fact(spark, path).agg(F.max("id")).first()[0]
        rows = fact.build_fact(month_rows, start=(start if start is not None else -1) + 1)
        fact.replace_month(rows, path, BACKFILL_YEAR, BACKFILL_MONTH)
    table = fact.read_partitioned_fact(spark, path)
    return table.where((F.col("i94yr") == BACKFILL_YEAR) & (F.col("i94mon") == BACKFILL_MONTH))


def incremental_ingest_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Streams the arrival files into the fact, then restarts with no new input."""
    root = work_dir(spark, "ingest")
    for _ in range(2):  # the second run finds no new files and adds nothing
        stream = streaming.arrival_stream(spark, _arrivals_pattern(d))
        streaming.ingest_fact(stream, f"{root}/fact", f"{root}/checkpoint")
    return streaming.read_ingested_fact(spark, f"{root}/fact")


def stream_upsert_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Streams the arrival files into a table of the latest version per record."""
    root = work_dir(spark, "upsert")
    for _ in range(2):
        stream = streaming.arrival_stream(spark, _arrivals_pattern(d))
        streaming.upsert_latest_versions(stream, f"{root}/table", f"{root}/checkpoint")
    return streaming.read_latest_versions(spark, f"{root}/table")


def stream_daily_port_counts(spark: SparkSession, d: str) -> DataFrame:
    """Streams the arrival files into distinct-record counts per port and arrival day."""
    root = work_dir(spark, "daily-port-counts")
    for _ in range(2):
        stream = streaming.arrival_stream(spark, _arrivals_pattern(d))
        streaming.maintain_daily_port_counts(stream, f"{root}/table", f"{root}/checkpoint")
    return streaming.read_daily_port_counts(spark, f"{root}/table")


# --- cleaning -------------------------------------------------------------------------------------------


def drop_incomplete_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Arrival rows with both a travel mode and a state of address."""
    return cleaning.drop_incomplete(_raw(spark, d))


def drop_unknown_states(spark: SparkSession, d: str) -> DataFrame:
    """Arrival rows whose state of address is a listed state code."""
    return cleaning.keep_listed_states(_raw(spark, d), _states(spark, d), _small_dims(spark, d))


def map_unknown_states_to_other(spark: SparkSession, d: str) -> DataFrame:
    """All arrival rows, unlisted or missing state codes replaced by the catch-all 99."""
    return cleaning.map_unlisted_states(_raw(spark, d), _states(spark, d), _small_dims(spark, d))


def quarantine_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Writes clean and quarantined rows; returns the quarantined ones with their reason."""
    _, quarantined = cleaning.quarantine(
        spark, _raw(spark, d), _states(spark, d), work_dir(spark, "quarantine"), _small_dims(spark, d)
    )
    return quarantined.select("cicid", "dtadfile", "reason")


def dedupe_arrival_records(spark: SparkSession, d: str) -> DataFrame:
    """One copy of every exact repeat; changed versions of a record all stay."""
    return cleaning.dedupe_records(_raw(spark, d))


def record_version_history(spark: SparkSession, d: str) -> DataFrame:
    """Every version of every record, with the dates between which it was the valid one."""
    return cleaning.version_history(_raw(spark, d))


def merge_arrival_updates(spark: SparkSession, d: str) -> DataFrame:
    """The latest version of every record, so departures filled in later win."""
    return cleaning.latest_records(_raw(spark, d))


def parse_int_codes(spark: SparkSession, d: str) -> DataFrame:
    """Citizenship code, flight number and admitted-until text as integers, null when malformed."""
    return cleaning.int_codes(_raw(spark, d))


def decode_sas_dates(spark: SparkSession, d: str) -> DataFrame:
    """Arrival and departure day counts as calendar dates, rounded to whole days."""
    return cleaning.decoded_dates(_raw(spark, d))


def parse_admitted_until(spark: SparkSession, d: str) -> DataFrame:
    """The admitted-until text as a date; duration-of-status and junk give null."""
    return cleaning.admitted_until(_raw(spark, d))


# --- profiles and checks --------------------------------------------------------------------------------


def port_value_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows per port-of-entry value, most frequent first, null as a group."""
    return analytics.port_value_counts(_raw(spark, d))


def null_profile_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Nulls per raw arrival column."""
    return null_profile(_raw(spark, d), RAW_NAMES)


def profile_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """The 100 most frequent values of every raw column except the id, year and month."""
    return profile_columns(_raw(spark, d), exclude=PROFILE_EXCLUDED, k=100)


def check_tables_non_empty(spark: SparkSession, d: str) -> DataFrame:
    """Row count of each input table and whether it has rows."""
    return non_empty_report({name: read_table(spark, d, name) for name in INPUT_TABLES})


def check_primary_keys(spark: SparkSession, d: str) -> DataFrame:
    """Duplicate and null values of the declared keys of the dimension tables."""
    lab = _labels(spark, d)
    return quality.primary_key_report({
        "visa_types": read_table(spark, d, "visa_types"),
        "airlines": read_table(spark, d, "airlines"),
        "demographics": read_table(spark, d, "demographics"),
        "ports": labels.build_ports(lab),
        "countries": labels.build_countries(lab),
    })


def check_foreign_keys(spark: SparkSession, d: str) -> DataFrame:
    """Codes in the fact and the lists that have no parent in their dimension."""
    return quality.foreign_key_report(
        fact.fact_columns(_raw(spark, d)), _dims(spark, d),
        read_table(spark, d, "airlines"), read_table(spark, d, "demographics"), broadcast=_small_dims(spark, d),
    )


def date_consistency_report(spark: SparkSession, d: str) -> DataFrame:
    """Date defects per monthly file: late rows, departures before arrival, missing dates."""
    return quality.date_consistency_report(_raw(spark, d))


def late_arrival_records(spark: SparkSession, d: str) -> DataFrame:
    """Records whose arrival lies outside their file's month, with the days until they were added."""
    return quality.late_arrival_records(_raw(spark, d))


def implausible_ages(spark: SparkSession, d: str) -> DataFrame:
    """Rows whose age is out of range or disagrees with the birth year."""
    return quality.implausible_ages(_raw(spark, d))


def duplicate_record_report(spark: SparkSession, d: str) -> DataFrame:
    """Record ids seen more than once, with exact resends told apart from changed versions."""
    return quality.duplicate_record_report(_raw(spark, d))


def check_delivery_keys(spark: SparkSession, d: str) -> DataFrame:
    """For each day's delivery: its rows, and how many record ids are new, known from earlier ones, or on several rows.

    All deliveries but the latest are checked in one go; the latest is then checked against the ids kept of them.
    """
    rows, store = delivery_keys.with_added_date(_raw(spark, d)), work_dir(spark, "delivery-keys")
    latest = rows.agg(F.max("added_date")).first()[0]
    is_latest = F.col("added_date").eqNullSafe(F.lit(latest).cast("date"))
    delivery_keys.remember(rows.where(~is_latest), store, "earlier")
    report = delivery_keys.delivery_report(rows.where(~is_latest))
    if rows.where(is_latest).isEmpty():
        return report
    return report.unionByName(delivery_keys.check_delivery(spark, rows.where(is_latest), store, str(latest)))


def monthly_shift_report(spark: SparkSession, d: str) -> DataFrame:
    """How far each column's content has moved from month to month, next to what chance would explain."""
    path = work_dir(spark, "month-summaries")
    shifts.summarize_months(_raw(spark, d), path)
    return shifts.monthly_shifts(spark, path)


def publish_arrivals_release(spark: SparkSession, d: str) -> DataFrame:
    """Traveller counts for publication, with details blanked until every group has at least ten travellers."""
    root = work_dir(spark, "open-release")
    published, withheld = disclosure.publish_release(spark, _raw(spark, d), f"{root}/release", f"{root}/work")
    logger.info("travellers withheld from the release: %d", withheld)
    return published


# --- analyses -------------------------------------------------------------------------------------------


def enrich_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Fact rows with the labels of all their codes; no row is lost or multiplied."""
    return star.enrich_raw(_raw(spark, d), _dims(spark, d), _small_dims(spark, d))


def top_ports_by_origin(spark: SparkSession, d: str) -> DataFrame:
    """The three ports of entry most used by each country of residence."""
    lab = _labels(spark, d)
    return analytics.top_ports_by_origin(
        _raw(spark, d), labels.build_countries(lab), labels.build_ports(lab), broadcast=_small_dims(spark, d)
    )


def top_ports_by_citizenship(spark: SparkSession, d: str) -> DataFrame:
    """The three ports of entry most used by each country of citizenship."""
    lab = _labels(spark, d)
    return analytics.top_ports_by_citizenship(
        _raw(spark, d), labels.build_countries(lab), labels.build_ports(lab), broadcast=_small_dims(spark, d)
    )


def arrivals_by_port_month(spark: SparkSession, d: str) -> DataFrame:
    """Arrivals per port and month, per port, and in total."""
    return analytics.arrivals_by_port_month(_raw(spark, d))


def arrivals_cube_residence_visa(spark: SparkSession, d: str) -> DataFrame:
    """Arrivals over every combination of residence country and visa category."""
    return analytics.arrivals_cube_residence_visa(_raw(spark, d))


def arrivals_by_port_state(spark: SparkSession, d: str) -> DataFrame:
    """Arrivals per state part of the port name; unmatched ports form their own group."""
    return analytics.arrivals_by_port_state(
        _raw(spark, d), labels.build_ports(_labels(spark, d)), broadcast=_small_dims(spark, d)
    )


def arrivals_by_airline(spark: SparkSession, d: str) -> DataFrame:
    """Arrivals per airline code and port, labelled with one airline name per code."""
    airlines = read_table(spark, d, "airlines")
    return analytics.arrivals_by_airline(_raw(spark, d), airlines, broadcast=is_bounded(airlines))


def residence_to_state_flows(spark: SparkSession, d: str) -> DataFrame:
    """How travellers from each residence country spread over states of address."""
    return analytics.residence_to_state_flows(_raw(spark, d))


def age_bands_by_residence(spark: SparkSession, d: str) -> DataFrame:
    """Arrivals per residence country in fixed age bands."""
    return analytics.age_bands_by_residence(_raw(spark, d))


def gender_mix_by_port(spark: SparkSession, d: str) -> DataFrame:
    """Gender counts of arrivals per port of entry."""
    return analytics.gender_mix_by_port(_raw(spark, d))


def visa_type_mix_by_month(spark: SparkSession, d: str) -> DataFrame:
    """Share of each class of admission in each month's arrivals."""
    return analytics.visa_type_mix_by_month(_raw(spark, d))


def top_flights_by_month(spark: SparkSession, d: str) -> DataFrame:
    """The ten busiest flights (airline and flight number) of each month."""
    return analytics.top_flights_by_month(_raw(spark, d), 10)


def monthly_peaks_national(spark: SparkSession, d: str) -> DataFrame:
    """Monthly arrivals with the year's peak and low months flagged."""
    return analytics.monthly_peaks_national(_raw(spark, d))


def monthly_peaks_by_state(spark: SparkSession, d: str) -> DataFrame:
    """Monthly arrivals per state of address with each year's peak and low months flagged."""
    return analytics.monthly_peaks_by_state(_raw(spark, d))


def seasonal_index_by_port(spark: SparkSession, d: str) -> DataFrame:
    """Each month's arrivals at a port relative to the port's average month."""
    return analytics.seasonal_index_by_port(_raw(spark, d))


def daily_arrivals_moving_average(spark: SparkSession, d: str) -> DataFrame:
    """Daily arrivals with a trailing seven-day average over every calendar day."""
    return analytics.daily_arrivals_moving_average(_raw(spark, d))


def busiest_day_per_port(spark: SparkSession, d: str) -> DataFrame:
    """Each port's busiest arrival day."""
    return analytics.busiest_day_per_port(_raw(spark, d))


def port_day_anomalies(spark: SparkSession, d: str) -> DataFrame:
    """Port-days whose arrivals lie more than three deviations from the port's mean."""
    return analytics.port_day_anomalies(_raw(spark, d))


def length_of_stay_by_visa_type(spark: SparkSession, d: str) -> DataFrame:
    """Length of stay per class of admission, over the latest version of each record."""
    return analytics.length_of_stay_by_visa_type(cleaning.latest_records(_raw(spark, d)))


def approx_stay_quantiles_by_visa(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th-percentile stay per visa category."""
    return analytics.approx_stay_quantiles_by_visa(cleaning.latest_records(_raw(spark, d)))


def departure_match_rate_by_port(spark: SparkSession, d: str) -> DataFrame:
    """Share of records per port with a matched departure."""
    return analytics.departure_match_rate_by_port(cleaning.latest_records(_raw(spark, d)))


def overstayed_admissions(spark: SparkSession, d: str) -> DataFrame:
    """Records that departed after their admitted-until date."""
    return analytics.overstayed_admissions(cleaning.latest_records(_raw(spark, d)))


def overstay_rate_by_citizenship(spark: SparkSession, d: str) -> DataFrame:
    """Per country of citizenship, how many travellers due to leave left late or have no recorded departure."""
    raw = _raw(spark, d)
    return analytics.overstay_rate_by_citizenship(
        cleaning.latest_records(raw), labels.build_countries(_labels(spark, d)), analytics.latest_added_date(raw),
        broadcast=_small_dims(spark, d),
    )


def travellers_present_by_state_day(spark: SparkSession, d: str) -> DataFrame:
    """How many travellers were in the country on each day, by state of address."""
    return analytics.travellers_present_by_state_day(cleaning.latest_records(_raw(spark, d)))


def approx_distinct_admissions_by_port(spark: SparkSession, d: str) -> DataFrame:
    """Approximate distinct admission numbers per port, with exact row counts."""
    return analytics.approx_distinct_admissions_by_port(_raw(spark, d))


def arrivals_vs_demographics(spark: SparkSession, d: str) -> DataFrame:
    """Arrivals and foreign-born share per state, with their correlation across states."""
    return analytics.arrivals_vs_demographics(_raw(spark, d), read_table(spark, d, "demographics"))


def regress_arrivals_on_foreign_born(spark: SparkSession, d: str) -> DataFrame:
    """Least-squares line of arrivals per state on the foreign-born share."""
    per_state = analytics.arrivals_vs_demographics(_raw(spark, d), read_table(spark, d, "demographics"))
    return analytics.regress_arrivals_on_foreign_born(per_state.where(F.col("foreign_born_share").isNotNull()))


def foreign_born_correlation_interval(spark: SparkSession, d: str) -> DataFrame:
    """The correlation of a state's arrivals with its foreign-born share, and an interval that says how sure it is."""
    per_state = analytics.arrivals_vs_demographics(_raw(spark, d), read_table(spark, d, "demographics")).drop("r")
    return analytics.correlation_interval(per_state, "arrivals", "foreign_born_share", "state_code").withColumnRenamed("n_points", "n_states")


def match_ports_to_cities(spark: SparkSession, d: str) -> DataFrame:
    """Port towns and the cities of the demographics that they match, despite small differences in spelling."""
    cities = dimensions.city_demographics(read_table(spark, d, "demographics"))
    return matching.match_ports_to_cities(labels.build_ports(_labels(spark, d)), cities)


def nowcast_recent_months(spark: SparkSession, d: str) -> DataFrame:
    """How many arrivals each month will have once late records are in, as estimated at the end of 2016."""
    return nowcast.nowcast_months(_raw(spark, d), NOWCAST_AS_OF)


def arrivals_per_capita_by_state(spark: SparkSession, d: str) -> DataFrame:
    """States ranked by arrivals per thousand residents of their listed cities."""
    return analytics.arrivals_per_capita_by_state(_raw(spark, d), read_table(spark, d, "demographics"))


def cluster_ports_by_seasonality(spark: SparkSession, d: str) -> DataFrame:
    """Ports grouped by the shape of their monthly arrival curve."""
    return seasonality.cluster_ports_by_seasonality(_raw(spark, d))


def forecast_monthly_arrivals(spark: SparkSession, d: str) -> DataFrame:
    """Next year's monthly arrivals, nationally and per port, from the latest seasonal pattern."""
    return seasonality.forecast_monthly_arrivals(_raw(spark, d))


def airline_share_by_port(spark: SparkSession, d: str) -> DataFrame:
    """Each port's five largest airlines and their share of the port's arrivals."""
    return analytics.airline_share_by_port(_raw(spark, d), 5)


def citizenship_residence_mismatch(spark: SparkSession, d: str) -> DataFrame:
    """Per residence country, the travellers who hold another citizenship."""
    return analytics.citizenship_residence_mismatch(_raw(spark, d))


def stay_length_histogram(spark: SparkSession, d: str) -> DataFrame:
    """Stays per visa category in fixed day buckets."""
    return analytics.stay_length_histogram(cleaning.latest_records(_raw(spark, d)))
