"""Declared schemas of the input tables and the column lists of the output tables.

Declaring the schemas (rather than inferring them) saves an inference pass over
the data and keeps a column's type stable when a day's data is all null.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Monthly delay causes per carrier and airport, in landed column order.
DELAY_COLUMNS: tuple[str, ...] = (
    "year", "month", "carrier", "carrier_name", "airport", "airport_name",
    "arr_flights", "arr_del15", "carrier_ct", "weather_ct", "nas_ct",
    "security_ct", "late_aircraft_ct", "arr_cancelled", "arr_diverted",
    "arr_delay", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay",
)
DELAY_KEY: tuple[str, ...] = ("year", "month", "carrier", "airport")
DELAY_INTEGER_COLUMNS = ("year", "month")
DELAY_TEXT_COLUMNS = ("carrier", "carrier_name", "airport", "airport_name")
DELAY_MEASURES: tuple[str, ...] = DELAY_COLUMNS[6:]

DELAY_STATS = T.StructType(
    [T.StructField(c, T.LongType()) for c in DELAY_INTEGER_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in DELAY_TEXT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in DELAY_MEASURES]
)

# The eight rounded percentages added by cleaning: (output, numerator).
# On-time uses (arr_flights - arr_del15) as its numerator.
SHARE_PERCENTS: tuple[tuple[str, str], ...] = (
    ("aircarrierdelay_per", "carrier_ct"),
    ("weatherdelay_per", "weather_ct"),
    ("nasdelay_per", "nas_ct"),
    ("securitydelay_per", "security_ct"),
    ("airlate_per", "late_aircraft_ct"),
    ("cancelled_per", "arr_cancelled"),
    ("diverted_per", "arr_diverted"),
)
PERCENT_COLUMNS: tuple[str, ...] = ("ontime_per",) + tuple(p for p, _ in SHARE_PERCENTS)

DELAY_CLEAN_COLUMNS: tuple[str, ...] = DELAY_COLUMNS + ("city", "state") + PERCENT_COLUMNS

# Column order of the delay fact table (flight_fact_tab).
DELAY_FACT_COLUMNS: tuple[str, ...] = (
    "time_key", "carrier_key", "carrier_ct", "carrier_delay", "airport_key",
    "state", "city", "nas_ct", "nas_delay", "arr_flights", "arr_del15",
    "arr_cancelled", "arr_diverted", "arr_delay", "security_ct",
    "security_delay", "weather_ct", "weather_delay", "late_aircraft_ct",
    "late_aircraft_delay",
) + PERCENT_COLUMNS

# The five delay causes: (name, late-flight column, minutes column).
DELAY_CAUSES: tuple[tuple[str, str, str], ...] = (
    ("carrier", "carrier_ct", "carrier_delay"),
    ("weather", "weather_ct", "weather_delay"),
    ("nas", "nas_ct", "nas_delay"),
    ("security", "security_ct", "security_delay"),
    ("late_aircraft", "late_aircraft_ct", "late_aircraft_delay"),
)

# Raw CSV downloads, one row per physical line.
DELAY_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Flattened flight-status records: the ordinal columns, then the thirteen fields.
STATUS_FIELDS: tuple[str, ...] = (
    "flight_date", "flight_status", "departure_airport", "departure_icao",
    "departure_delay", "departure_scheduled", "arrival_airport", "arrival_icao",
    "arrival_delay", "arrival_scheduled", "airline_name", "airline_icao",
    "flight_icao",
)
STATUS_ORDINAL: tuple[str, ...] = ("page_id", "pos", "run_date")
STATUS_COLUMNS: tuple[str, ...] = STATUS_ORDINAL + STATUS_FIELDS
# First appearance of a flight-status record: poll day, page, position.
STATUS_POSITION: tuple[str, ...] = ("run_date", "page_id", "pos")

_DOUBLE_STATUS = {"departure_delay", "arrival_delay"}
FLIGHT_STATUS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("run_date", T.DateType()),
    ]
    + [
        T.StructField(c, T.DoubleType() if c in _DOUBLE_STATUS else T.StringType())
        for c in STATUS_FIELDS
    ]
)

# JSON path of each flattened field inside one response record.
STATUS_RECORD_PATHS: tuple[tuple[str, str], ...] = (
    ("flight_date", "flight_date"),
    ("flight_status", "flight_status"),
    ("departure_airport", "departure.airport"),
    ("departure_icao", "departure.icao"),
    ("departure_delay", "departure.delay"),
    ("departure_scheduled", "departure.scheduled"),
    ("arrival_airport", "arrival.airport"),
    ("arrival_icao", "arrival.icao"),
    ("arrival_delay", "arrival.delay"),
    ("arrival_scheduled", "arrival.scheduled"),
    ("airline_name", "airline.name"),
    ("airline_icao", "airline.icao"),
    ("flight_icao", "flight.icao"),
)

STATUS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Cleaned flight-status columns (rawdata_tab) and the status fact (aviation_fact_tab).
STATUS_CLEAN_COLUMNS: tuple[str, ...] = STATUS_FIELDS
STATUS_FACT_COLUMNS: tuple[str, ...] = STATUS_FIELDS + (
    "flight_key", "dep_key", "arr_key", "airline_key",
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "delay_stats": DELAY_STATS,
    "delay_csv_lines": DELAY_CSV_LINES,
    "flight_status": FLIGHT_STATUS,
    "status_pages": STATUS_PAGES,
}
