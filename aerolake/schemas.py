"""Column lists and table schemas of the flight data layers.

Raw monthly files arrive as text; Silver types 37 of their fields and adds 35
derived columns; Gold holds four KPI tables whose warehouse types are fixed.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five raw fields that identify one scheduled flight.
FLIGHT_KEY = [
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
]

# Every column of a Bronze row, in file order: the folder year and month
# replace the same-named CSV fields in place, and source_file names the file.
BRONZE_COLUMNS = [
    "year", "Quarter", "month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Reporting_Airline", "DOT_ID_Reporting_Airline", "IATA_CODE_Reporting_Airline",
    "Tail_Number", "Flight_Number_Reporting_Airline", "OriginAirportID", "Origin",
    "OriginCityName", "OriginState", "OriginStateName", "DestAirportID", "Dest",
    "DestCityName", "DestState", "DestStateName", "CRSDepTime", "DepTime", "DepDelay",
    "DepDelayMinutes", "DepDel15", "DepartureDelayGroups", "DepTimeBlk", "TaxiOut",
    "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay",
    "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups", "ArrTimeBlk", "Cancelled",
    "CancellationCode", "Diverted", "CRSElapsedTime", "ActualElapsedTime", "AirTime",
    "Flights", "Distance", "DistanceGroup", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay", "DivAirportLandings", "Div1Airport",
    "Div1TailNum", "_c109", "source_file",
]

# The fields of one CSV line (everything but the folder partitions and the file name).
CSV_FIELDS = [c for c in BRONZE_COLUMNS if c not in ("year", "month", "source_file")]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in ("year", "month") else T.StringType())
        for c in BRONZE_COLUMNS
    ]
)

# Typed fields that reach Silver, grouped by the type they are given.
STRING_FIELDS = [
    "Reporting_Airline", "IATA_CODE_Reporting_Airline", "Tail_Number",
    "Flight_Number_Reporting_Airline", "Origin", "OriginCityName", "OriginState",
    "Dest", "DestCityName", "DestState", "CancellationCode",
]
INTEGER_FIELDS = [
    "CRSDepTime", "DepTime", "CRSArrTime", "ArrTime", "DepDel15",
    "DepartureDelayGroups", "ArrivalDelayGroups", "Cancelled", "Diverted", "Flights",
    "DistanceGroup",
]
DOUBLE_FIELDS = [
    "DepDelay", "DepDelayMinutes", "ArrDelayMinutes", "CRSElapsedTime",
    "ActualElapsedTime", "AirTime", "Distance", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
# Output order of the typed view: date, text, folder ints, integers, doubles.
TYPED_COLUMNS = ["FlightDate", *STRING_FIELDS, "year", "month", *INTEGER_FIELDS, *DOUBLE_FIELDS]

# Silver: 35 carried fields, 7 quality flags, the folder partitions, then the
# derived columns, in this stored order.
SILVER_CARRIED = [
    "FlightDate", "Reporting_Airline", "IATA_CODE_Reporting_Airline", "Tail_Number",
    "Flight_Number_Reporting_Airline", "Origin", "OriginCityName", "OriginState", "Dest",
    "DestCityName", "DestState", "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes",
    "DepDel15", "DepartureDelayGroups", "CRSArrTime", "ArrTime", "ArrDelayMinutes",
    "ArrivalDelayGroups", "Cancelled", "CancellationCode", "Diverted", "CRSElapsedTime",
    "ActualElapsedTime", "AirTime", "Flights", "Distance", "DistanceGroup",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
SILVER_COLUMNS = [
    *SILVER_CARRIED,
    "FlightDate_null", "Reporting_Airline_null", "Origin_null", "Dest_null",
    "dep_delay_flag", "same_origin_destination", "is_domestic_flag",
    "year", "month",
    "flightnull", "originnull", "total_nulls", "total_null_count",
    "crs_dep_time_std", "crs_arr_time_std", "crs_dep_minutes", "crs_arr_minutes",
    "crs_dep_minutes_safe", "crs_arr_minutes_safe",
    "is_cancelled", "is_diverted", "is_departure_delayed", "is_arrival_delayed",
    "arrival_delay_category_bucket",
    "flight_year", "flight_month", "flight_quarter", "day_of_week",
    "airline_code", "origin_code", "destination_code", "cancellation_reason",
    "origin_lat", "origin_lon", "dest_lat", "dest_lon", "haversine_distance_km",
]

AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("elevation", T.LongType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("tz", T.StringType()),
    ]
)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def _ddl(text: str) -> T.StructType:
    """A flat schema from 'name type, ...' text (simple types only), usable before any session exists."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name]))
    return T.StructType(fields)


# Warehouse tables fed from the Gold folders, with the types they are declared with.
MONTHLY_AIRLINE_SCHEMA = _ddl(
    "flight_year bigint, flight_month bigint, airline_code string, reporting_airline string, "
    "avg_distance_travelled double, total_distance_travelled double"
)
ROUTE_KPI_SCHEMA = _ddl(
    "flight_year bigint, route string, origin_code string, destination_code string, "
    "number_of_flights bigint, avg_arrival_delay double, avg_distance_travelled double, "
    "total_delayed_flights bigint, total_on_time_flights bigint, "
    "number_of_airlines_on_route bigint, on_time_percentage_airline_percentage double"
)
AIRPORT_KPI_SCHEMA = _ddl(
    "flight_year bigint, flight_month bigint, origin_code string, name string, city string, "
    "state string, lon double, lat double, total_departure bigint, "
    "total_cancelled_departure bigint, avg_delayed_departure double, "
    "total_on_time_departure bigint, avg_route_distance double, "
    "number_of_flights_operating bigint, avg_airtime double, "
    "departure_on_time_percentage double, year_month string"
)
DELAY_CAUSE_SCHEMA = _ddl(
    "flight_year bigint, flight_month bigint, airline_code string, "
    "total_minutes_delayed double, total_weather_delayed_minutes double, "
    "total_carrier_delayed_minutes double, total_security_delayed_minutes double, "
    "total_late_aircraft_delayed_minutes double, weather_delay_percentage double, "
    "carrier_delay_percentage double, security_delay_percentage double, "
    "late_aircraft_delay_percentage double"
)
AIRLINE_DIMENSION_SCHEMA = _ddl(
    "airline_code string, airline_name string, airport_name string, carrier_plane string, "
    "is_carrier_flight boolean, effective_start_date date, effective_end_date date, "
    "is_current boolean"
)

DATE_DIMENSION_SCHEMA = _ddl(
    "full_date date, year_number int, month_number int, month_name string, day_of_week_number int, "
    "day_of_week_name string, quarter_number int, weekend_flag boolean, season_weather string, year_month string"
)

# Gold folder name -> warehouse table name and schema.
GOLD_TABLES = {
    "gold_airline": ("MONTHLY_AIRLINE_API", MONTHLY_AIRLINE_SCHEMA),
    "gold_route_kpi": ("ANNUAL_ROUTE_PERFORMANCE", ROUTE_KPI_SCHEMA),
    "gold_airport_departure_kpi": ("AIRPORT_DEPARTURE_KPI", AIRPORT_KPI_SCHEMA),
    "gold_delay_cause": ("DELAY_CAUSE_TABLE", DELAY_CAUSE_SCHEMA),
}
