"""Each job compared with its reference query in DuckDB SQL, on regular and on odd tables."""

from __future__ import annotations

import pytest

from borderstar import jobs
from borderstar.streaming import ingest
from borderstar.plans import analytics, cleaning, dimensions, fact, labels, quality, seasonality, staging, star
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (jobs.port_value_counts, analytics.PORT_VALUE_COUNTS_SQL, None),
    (jobs.arrivals_by_port_month, analytics.ARRIVALS_BY_PORT_MONTH_SQL, None),
    (jobs.arrivals_cube_residence_visa, analytics.ARRIVALS_CUBE_RESIDENCE_VISA_SQL, None),
    (jobs.residence_to_state_flows, analytics.RESIDENCE_TO_STATE_FLOWS_SQL, None),
    (jobs.age_bands_by_residence, analytics.AGE_BANDS_BY_RESIDENCE_SQL, None),
    (jobs.gender_mix_by_port, analytics.GENDER_MIX_BY_PORT_SQL, None),
    (jobs.visa_type_mix_by_month, analytics.VISA_TYPE_MIX_BY_MONTH_SQL, None),
    (jobs.top_flights_by_month, analytics.TOP_FLIGHTS_BY_MONTH_SQL, None),
    (jobs.monthly_peaks_national, analytics.MONTHLY_PEAKS_NATIONAL_SQL, None),
    (jobs.monthly_peaks_by_state, analytics.MONTHLY_PEAKS_BY_STATE_SQL, None),
    (jobs.seasonal_index_by_port, analytics.SEASONAL_INDEX_BY_PORT_SQL, None),
    (jobs.daily_arrivals_moving_average, analytics.DAILY_ARRIVALS_MOVING_AVERAGE_SQL, None),
    (jobs.busiest_day_per_port, analytics.BUSIEST_DAY_PER_PORT_SQL, None),
    (jobs.port_day_anomalies, analytics.PORT_DAY_ANOMALIES_SQL, None),
    (jobs.arrivals_per_capita_by_state, analytics.ARRIVALS_PER_CAPITA_BY_STATE_SQL, None),
    (jobs.arrivals_vs_demographics, analytics.ARRIVALS_VS_DEMOGRAPHICS_SQL, None),
    (jobs.regress_arrivals_on_foreign_born, analytics.REGRESS_ARRIVALS_ON_FOREIGN_BORN_SQL, None),
    (jobs.top_ports_by_origin, analytics.TOP_PORTS_BY_ORIGIN_COUNTS_SQL, ["origin_id", "rank", "i94port_id", "n"]),
    (jobs.top_ports_by_citizenship, analytics.TOP_PORTS_BY_CITIZENSHIP_COUNTS_SQL, ["origin_id", "rank", "i94port_id", "n"]),
    (jobs.date_consistency_report, quality.DATE_CONSISTENCY_REPORT_SQL, None),
    (jobs.late_arrival_records, quality.LATE_ARRIVAL_RECORDS_SQL, None),
    (jobs.implausible_ages, quality.IMPLAUSIBLE_AGES_SQL, None),
    (jobs.duplicate_record_report, quality.DUPLICATE_RECORD_REPORT_SQL, None),
    (jobs.null_profile_arrivals, quality.NULL_PROFILE_ARRIVALS_SQL, None),
    (jobs.drop_incomplete_arrivals, cleaning.INCOMPLETE_ARRIVALS_DROPPED_SQL, None),
    (jobs.dedupe_arrival_records, cleaning.DISTINCT_ARRIVAL_ROWS_SQL, None),
    (jobs.parse_int_codes, cleaning.INT_CODES_SQL, None),
    (jobs.decode_sas_dates, cleaning.DECODED_DATES_SQL, None),
    (jobs.parse_admitted_until, cleaning.ADMITTED_UNTIL_SQL, None),
    (jobs.drop_unknown_states, cleaning.LISTED_STATE_ROWS_SQL, None),
    (jobs.quarantine_arrivals, cleaning.QUARANTINED_ROWS_SQL, None),
    (jobs.build_fact, fact.FACT_COLUMNS_SQL, [c for c in fact.FACT_NAMES if c != "id"]),
    (jobs.city_demographics, dimensions.CITY_DEMOGRAPHICS_SQL, None),
    (jobs.clean_airlines, dimensions.CLEAN_AIRLINES_SQL, None),
    (jobs.extract_value_labels, labels.EXTRACT_VALUE_LABELS_SQL, None),
    (jobs.build_ports, labels.BUILD_PORTS_SQL, None),
    (jobs.build_countries, labels.BUILD_COUNTRIES_SQL, None),
    (jobs.build_states, labels.BUILD_STATES_SQL, None),
    (jobs.build_modes, labels.BUILD_MODES_SQL, None),
    (jobs.build_visa_categories, labels.BUILD_VISA_CATEGORIES_SQL, None),
    (jobs.airline_by_code, dimensions.AIRLINE_BY_CODE_SQL, None),
    (jobs.top_ports_by_origin, analytics.TOP_PORTS_BY_ORIGIN_SQL, None),
    (jobs.top_ports_by_citizenship, analytics.TOP_PORTS_BY_CITIZENSHIP_SQL, None),
    (jobs.arrivals_by_port_state, analytics.ARRIVALS_BY_PORT_STATE_SQL, None),
    (jobs.arrivals_by_airline, analytics.ARRIVALS_BY_AIRLINE_SQL, None),
    (jobs.map_unknown_states_to_other, cleaning.UNKNOWN_STATES_MAPPED_SQL, None),
    (jobs.enrich_arrivals, star.ENRICHED_ARRIVALS_SQL, None),
    (jobs.check_primary_keys, quality.PRIMARY_KEY_VIOLATIONS_SQL, None),
    (jobs.check_foreign_keys, quality.FOREIGN_KEY_ORPHANS_SQL, None),
    (jobs.profile_arrivals, quality.PROFILE_ARRIVALS_SQL, None),
    (jobs.check_tables_non_empty, quality.TABLES_NON_EMPTY_SQL, None),
    (jobs.reconcile_load_counts, quality.LOAD_COUNTS_SQL, None),
    (jobs.count_raw_arrivals, staging.RAW_ARRIVALS_COUNT_SQL, None),
    (jobs.merge_arrival_updates, cleaning.LATEST_RECORDS_SQL, None),
    (jobs.length_of_stay_by_visa_type, analytics.LENGTH_OF_STAY_BY_VISA_TYPE_SQL, None),
    (jobs.departure_match_rate_by_port, analytics.DEPARTURE_MATCH_RATE_BY_PORT_SQL, None),
    (jobs.overstayed_admissions, analytics.OVERSTAYED_ADMISSIONS_SQL, None),
    (jobs.stay_length_histogram, analytics.STAY_LENGTH_HISTOGRAM_SQL, None),
    (jobs.convert_raw_arrivals, staging.STAGED_ARRIVALS_SQL, None),
    (jobs.write_arrivals_by_port, staging.ARRIVALS_PER_PORT_SQL, None),
    (jobs.prepare_dimensions, dimensions.DIMENSION_COUNTS_SQL, None),
    (jobs.load_dimension_tables, dimensions.LIST_COUNTS_SQL, None),
    (jobs.load_star_schema, star.STAR_SCHEMA_COUNTS_SQL, None),
    (jobs.forecast_monthly_arrivals, seasonality.FORECAST_MONTHLY_ARRIVALS_SQL, None),
    (jobs.stream_daily_port_counts, ingest.DAILY_PORT_COUNTS_SQL, None),
    (jobs.stream_upsert_arrivals, cleaning.LATEST_RECORDS_SQL, None),
    (jobs.airline_share_by_port, analytics.AIRLINE_SHARE_BY_PORT_SQL, None),
    (jobs.record_version_history, cleaning.VERSION_HISTORY_SQL, None),
    (jobs.overstay_rate_by_citizenship, analytics.OVERSTAY_RATE_BY_CITIZENSHIP_SQL, None),
    (jobs.travellers_present_by_state_day, analytics.TRAVELLERS_PRESENT_BY_STATE_DAY_SQL, None),
    (jobs.insert_fact_positional, fact.FACT_COLUMNS_SQL, [c for c in fact.FACT_NAMES if c != "id"]),
    (jobs.citizenship_residence_mismatch, analytics.CITIZENSHIP_RESIDENCE_MISMATCH_SQL, None),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, which, job, sql, columns):
    tables_dir = request.getfixturevalue(which)
    con = duck(tables_dir)
    expected = duck_rows(con, sql, columns)
    got = spark_rows(job(spark, tables_dir), columns)
    assert_same_rows(got, expected)
