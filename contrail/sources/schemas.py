"""Schemas of the flight tables and raw line records."""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the flights table and of the monthly flights CSV header, in header order.
FLIGHT_COLUMNS = [
    "FlightDate",
    "Month",
    "Airline",
    "Origin",
    "OriginCityName",
    "Dest",
    "DestCityName",
    "Cancelled",
    "Diverted",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "ArrTime",
    "ArrDelay",
    "AirTime",
    "Distance",
    "Flight_Number_Operating_Airline",
    "Tail_Number",
]

FLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("FlightDate", T.DateType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Airline", T.StringType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("OriginCityName", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("DestCityName", T.StringType()),
        T.StructField("Cancelled", T.BooleanType()),
        T.StructField("Diverted", T.BooleanType()),
        T.StructField("CRSDepTime", T.IntegerType()),
        T.StructField("DepTime", T.DoubleType()),
        T.StructField("DepDelay", T.DoubleType()),
        T.StructField("ArrTime", T.DoubleType()),
        T.StructField("ArrDelay", T.DoubleType()),
        T.StructField("AirTime", T.DoubleType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("Flight_Number_Operating_Airline", T.IntegerType()),
        T.StructField("Tail_Number", T.StringType()),
    ]
)

# A raw line of a delivered text file: a unique id increasing with position,
# the file it came in, and the text.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("FlightDate", T.DateType()),
        T.StructField("Airline", T.StringType()),
        T.StructField("Flight_Number_Operating_Airline", T.IntegerType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("Cancelled", T.BooleanType()),
        T.StructField("Diverted", T.BooleanType()),
        T.StructField("DepTime", T.DoubleType()),
        T.StructField("AirTime", T.DoubleType()),
        T.StructField("note", T.StringType()),
    ]
)

AIRLINES_SCHEMA = T.StructType(
    [
        T.StructField("airline_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

AIRPORTS_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# The key that identifies one scheduled flight leg.
FLIGHT_KEY = ["FlightDate", "Airline", "Flight_Number_Operating_Airline", "Origin"]

# Columns a correction may revise; NULL in a correction means "no change".
CORRECTABLE_COLUMNS = ["Cancelled", "Diverted", "DepTime", "AirTime"]

# The header line of the raw flight log files.
LOG_HEADER = "FlightDate,Airline,Origin"
