"""Schemas of the arrival tables and dimensions, kept as data so that readers can check their input."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    DateType,
)

D, S, I, L = DoubleType(), StringType(), IntegerType(), LongType()

# Raw arrival columns in export order, with the types the reader produces: numbers as double, the rest text.
RAW_ARRIVAL_COLUMNS = [
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D), ("i94visa", D),
    ("count", D), ("dtadfile", S), ("visapost", S), ("occup", S), ("entdepa", S), ("entdepd", S),
    ("entdepu", S), ("matflag", S), ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S),
    ("airline", S), ("admnum", D), ("fltno", S), ("visatype", S),
]
RAW_ARRIVALS = StructType([StructField(n, t, True) for n, t in RAW_ARRIVAL_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_ARRIVAL_COLUMNS]

# The staged form keeps the raw columns but holds the two day counts and the admitted-until date as int.
STAGED_INT_COLUMNS = ("arrdate", "depdate", "dtaddto")
STAGED_ARRIVALS = StructType(
    [StructField(n, I if n in STAGED_INT_COLUMNS else t, True) for n, t in RAW_ARRIVAL_COLUMNS]
)

FACT = StructType([
    StructField("id", L, True),
    StructField("i94yr", I, True),
    StructField("i94mon", I, True),
    StructField("i94cit_id", I, True),
    StructField("i94res_id", I, True),
    StructField("i94port_id", S, True),
    StructField("arrdate", DateType(), True),
    StructField("i94mode_id", I, True),
    StructField("i94addr_id", S, True),
    StructField("depdate", DateType(), True),
    StructField("i94bir", I, True),
    StructField("i94visa_id", I, True),
    StructField("visapost", S, True),
    StructField("entdepa", S, True),
    StructField("entdepd", S, True),
    StructField("biryear", I, True),
    StructField("gender", S, True),
    StructField("airline_id", S, True),
    StructField("fltno", S, True),
    StructField("visatype_id", S, True),
])
FACT_NAMES = [f.name for f in FACT.fields]


def _schema(*cols):
    return StructType([StructField(n, t, True) for n, t in cols])


PORTS = _schema(("port_id", S), ("port_name", S), ("port_state", S))
COUNTRIES = _schema(("country_id", I), ("country_name", S))
MODES = _schema(("mode_id", I), ("mode_name", S))
STATES = _schema(("state_id", S), ("state_name", S))
VISA_CATEGORIES = _schema(("visa_id", I), ("visa_category", S))
VISA_TYPES = _schema(("visa_type_id", S), ("visa_type", S))
AIRLINES = _schema(
    ("airline_iata_id", S), ("airline_icao", S), ("airline_name", S), ("airline_callsign", S),
    ("country", S), ("comment", S),
)
DEMOGRAPHICS = _schema(
    ("city", S), ("state", S), ("median_age", D), ("male_population", I), ("female_population", I),
    ("total_population", I), ("number_of_veterans", I), ("foreign_born", I),
    ("average_household_size", D), ("state_code", S), ("race", S), ("count", I),
)

# Original headers of the semicolon-delimited city demographics export, in column order.
DEMOGRAPHICS_EXPORT_HEADERS = [
    "City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
    "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count",
]

LABEL_LINES = _schema(("line_no", L), ("text", S))

# Declared keys of the star schema: primary keys, the unique key and the foreign keys.
PRIMARY_KEYS = {
    "ports": ["port_id"],
    "countries": ["country_id"],
    "modes": ["mode_id"],
    "states": ["state_id"],
    "visa_categories": ["visa_id"],
    "visa_types": ["visa_type_id"],
    "airlines": ["airline_iata_id", "airline_icao", "airline_name"],
    "demographics": ["city", "state_code", "race"],
    "immigration": ["id"],
}
UNIQUE_KEYS = {"countries": ["country_name"]}
