"""Declared schemas of the raw feeds and of every table the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(), "DOUBLE": DoubleType(),
    "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(), "BOOLEAN": BooleanType(),
    "DECIMAL(12,2)": DecimalType(12, 2), "DECIMAL(22,2)": DecimalType(22, 2),
}


def struct(columns: str) -> StructType:
    """A nullable StructType from ``"name TYPE, name TYPE"`` with the types above."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip("`"), _TYPES[type_name], True))
    return StructType(fields)

# Raw feeds, as the agency's load jobs receive them.
TRAVELLERS = struct(
    "code BIGINT, company STRING, name STRING, gender STRING, age INT")
FLIGHT_LEGS = struct(
    "travelCode BIGINT, userCode BIGINT, `from` STRING, `to` STRING, flightType STRING, "
    "price DOUBLE, `time` DOUBLE, distance DOUBLE, agency STRING, `date` STRING, "
    "received_at TIMESTAMP_NTZ")
HOTEL_STAYS = struct(
    "travelCode BIGINT, userCode BIGINT, name STRING, place STRING, days INT, price DOUBLE, "
    "total DOUBLE, `date` STRING, received_at TIMESTAMP_NTZ")

RAW = {"travellers": TRAVELLERS, "flight_legs": FLIGHT_LEGS, "hotel_stays": HOTEL_STAYS}

# Relational layer.
USERS = struct("id BIGINT, name_ STRING, company STRING, age INT, gender STRING")
HOTELS = struct("id BIGINT, name_ STRING, place STRING")
TRAVELS = struct("id BIGINT, user_id BIGINT")
FLIGHTS = struct(
    "id BIGINT, travel_id BIGINT, origin STRING, destination STRING, flight_type STRING, "
    "agency STRING, departure_date DATE, price DECIMAL(12,2), time_ DECIMAL(12,2), "
    "distance DECIMAL(12,2)")
HOTELS_STAYS = struct(
    "id BIGINT, hotel_id BIGINT, travel_id BIGINT, check_in DATE, days_ INT, "
    "price DECIMAL(12,2), total DECIMAL(12,2)")
QUARANTINE = struct(
    "source STRING, travelCode BIGINT, userCode BIGINT, `date` STRING, "
    "received_at TIMESTAMP_NTZ, reason STRING")

# Warehouse layer.
TIME_DIM = struct(
    "Full_date DATE, Date_key INT, Day_of_week INT, Day_num_in_month INT, Day_num_overall INT, "
    "Day_name STRING, Day_abbrev STRING, Weekday_flag STRING, Week_num_in_year INT, "
    "Week_begin_date DATE, Week_begin_date_key INT, Month_ INT, Month_name STRING, "
    "Month_abbrev STRING, Quarter_ INT, Year_ INT, Yearmo INT, Month_end_flag STRING, "
    "Same_day_year_ago DATE, Timestamp TIMESTAMP_NTZ")
HOTELS_DIM = struct(
    "hotels_id BIGINT, name_ STRING, Place STRING, Timestamp TIMESTAMP_NTZ, Hotels_SK BIGINT")
USERS_DIM = struct(
    "id BIGINT, name_ STRING, company STRING, age INT, gender STRING, Timestamp TIMESTAMP_NTZ, "
    "Users_SK BIGINT")
AIRPORTS_DIM = struct("airport STRING, Timestamp TIMESTAMP_NTZ, Airport_SK BIGINT")
FLIGHT_TYPE_DIM = struct(
    "flight_type STRING, Timestamp TIMESTAMP_NTZ, Flight_type_SK BIGINT")
AGENCY_DIM = struct("agency STRING, Timestamp TIMESTAMP_NTZ, Agency_SK BIGINT")
STAYS_FACTS = struct(
    "stays_id BIGINT, travels_id BIGINT, days_ INT, price DECIMAL(12,2), total DECIMAL(12,2), "
    "Users_SK BIGINT, hotel_SK BIGINT, check_in INT, Timestamp TIMESTAMP_NTZ, Stays_SK BIGINT")
FLIGHTS_FACTS = struct(
    "flights_id BIGINT, travel_id BIGINT, price DECIMAL(12,2), time_ DECIMAL(12,2), "
    "distance DECIMAL(12,2), Users_SK BIGINT, Origin_SK BIGINT, Destination_SK BIGINT, "
    "Flight_type_SK BIGINT, Agency_SK BIGINT, departure_date INT, Timestamp TIMESTAMP_NTZ, "
    "Flights_SK BIGINT")
TRAVELS_SNAP = struct(
    "Travels_ID BIGINT, Users_SK BIGINT, Start_Date_key INT, End_Date_key INT, "
    "Hotels_count BIGINT, Hotels_days BIGINT, Hotels_cost DECIMAL(22,2), "
    "Flights_cost DECIMAL(22,2), Flights_time DECIMAL(22,2), Flights_distance DECIMAL(22,2), "
    "Flights_count BIGINT, Timestamp TIMESTAMP_NTZ")
