"""Schemas of the position report, the landed files and the derived tables.

One explicit schema is used everywhere reports are parsed, so a field that is
absent from every report becomes a NULL column instead of breaking inference.
"""

from pyspark.sql import types as T

TRIP = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("start_date", T.StringType()),
])

VEHICLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("license_plate", T.StringType()),
])

POSITION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("bearing", T.DoubleType()),
])

# One position report as it appears in a JSON snapshot. Extra fields are ignored.
REPORT = T.StructType([
    T.StructField("trip", TRIP),
    T.StructField("vehicle", VEHICLE),
    T.StructField("position", POSITION),
    T.StructField("timestamp", T.StringType()),
])

SNAPSHOT = T.ArrayType(REPORT)

# A landed file: the shape of a binaryFile/wholetext scan of the landing folder.
LANDED_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

# A raw protobuf payload file.
PAYLOAD_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Flat report columns, in the order every derived table uses.
FLAT_COLUMNS = [
    "route_id", "trip_id", "trip_start_time", "trip_start_date",
    "vehicle_id", "license_plate",
    "latitude", "longitude", "speed", "bearing",
]

# Where each flat column comes from in the nested report.
FLAT_SOURCES = {
    "route_id": "trip.route_id",
    "trip_id": "trip.trip_id",
    "trip_start_time": "trip.start_time",
    "trip_start_date": "trip.start_date",
    "vehicle_id": "vehicle.id",
    "license_plate": "vehicle.license_plate",
    "latitude": "position.latitude",
    "longitude": "position.longitude",
    "speed": "position.speed",
    "bearing": "position.bearing",
}

VEHICLE_LATEST_COLUMNS = FLAT_COLUMNS + ["last_update"]

ROUTE_METRICS_COLUMNS = [
    "route_id", "vehicle_count", "trip_count",
    "avg_speed", "max_speed", "min_speed", "last_update",
]

TRIP_METRICS_COLUMNS = [
    "trip_id", "route_id", "start_time", "start_date", "vehicle_count",
    "avg_speed", "max_speed", "min_speed", "gps_points", "last_update",
]

NETWORK_STATUS_COLUMNS = [
    "total_buses", "pct_stopped", "pct_stale",
    "congested_routes", "total_routes", "avg_network_speed", "passenger_risk",
]
