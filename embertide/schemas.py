"""Schemas and text formats of the call log, its raw deliveries and the
retail and measurement tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 35 call-log columns in declared order, with the Spark type of each.
# CallNumber and IncidentNumber are 64-bit in the stored call table.
CALL_LOG_FIELDS = [
    ("CallNumber", T.LongType()),
    ("UnitID", T.StringType()),
    ("IncidentNumber", T.LongType()),
    ("CallType", T.StringType()),
    ("CallDate", T.StringType()),
    ("WatchDate", T.StringType()),
    ("ReceivedDtTm", T.StringType()),
    ("EntryDtTm", T.StringType()),
    ("DispatchDtTm", T.StringType()),
    ("ResponseDtTm", T.StringType()),
    ("OnSceneDtTm", T.StringType()),
    ("TransportDtTm", T.StringType()),
    ("HospitalDtTm", T.StringType()),
    ("CallFinalDisposition", T.StringType()),
    ("AvailableDtTm", T.StringType()),
    ("Address", T.StringType()),
    ("City", T.StringType()),
    ("Zipcode", T.IntegerType()),
    ("Battalion", T.StringType()),
    ("StationArea", T.StringType()),
    ("Box", T.StringType()),
    ("OriginalPriority", T.StringType()),
    ("Priority", T.StringType()),
    ("FinalPriority", T.IntegerType()),
    ("ALSUnit", T.BooleanType()),
    ("CallTypeGroup", T.StringType()),
    ("NumAlarms", T.IntegerType()),
    ("UnitType", T.StringType()),
    ("UnitSequenceInCallDispatch", T.IntegerType()),
    ("FirePreventionDistrict", T.StringType()),
    ("SupervisorDistrict", T.StringType()),
    ("Neighborhood", T.StringType()),
    ("RowID", T.StringType()),
    ("CaseLocation", T.StringType()),
    ("AnalysisNeighborhoods", T.StringType()),
]

CALL_LOG_COLUMNS = [name for name, _ in CALL_LOG_FIELDS]

CALL_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CALL_LOG_FIELDS])

# The schema declared for the CSV export: same names and order, but the two
# call identifiers are 32-bit integers there.
CSV_DECLARED_SCHEMA = T.StructType(
    [
        T.StructField(n, T.IntegerType() if n in ("CallNumber", "IncidentNumber") else t, True)
        for n, t in CALL_LOG_FIELDS
    ]
)

# Columns of the call log that hold dates or times as text.
DATE_COLUMNS = ["CallDate", "WatchDate"]
TIME_COLUMNS = [
    "ReceivedDtTm",
    "EntryDtTm",
    "DispatchDtTm",
    "ResponseDtTm",
    "OnSceneDtTm",
    "TransportDtTm",
    "HospitalDtTm",
    "AvailableDtTm",
]

# Text formats of the call log (Spark datetime patterns).
CALL_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
CALL_DATE_FORMAT = "MM/dd/yyyy"
# Time format of the record API.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Record keys of the call API, in the order of the call-log columns they fill.
FEED_RECORD_KEYS = [
    ("call_number", "CallNumber"),
    ("unit_id", "UnitID"),
    ("incident_number", "IncidentNumber"),
    ("call_type", "CallType"),
    ("call_date", "CallDate"),
    ("watch_date", "WatchDate"),
    ("received_dttm", "ReceivedDtTm"),
    ("entry_dttm", "EntryDtTm"),
    ("dispatch_dttm", "DispatchDtTm"),
    ("response_dttm", "ResponseDtTm"),
    ("on_scene_dttm", "OnSceneDtTm"),
    ("transport_dttm", "TransportDtTm"),
    ("hospital_dttm", "HospitalDtTm"),
    ("call_final_disposition", "CallFinalDisposition"),
    ("available_dttm", "AvailableDtTm"),
    ("address", "Address"),
    ("city", "City"),
    ("zipcode_of_incident", "Zipcode"),
    ("battalion", "Battalion"),
    ("station_area", "StationArea"),
    ("box", "Box"),
    ("original_priority", "OriginalPriority"),
    ("priority", "Priority"),
    ("final_priority", "FinalPriority"),
    ("als_unit", "ALSUnit"),
    ("call_type_group", "CallTypeGroup"),
    ("number_of_alarms", "NumAlarms"),
    ("unit_type", "UnitType"),
    ("unit_sequence_in_call_dispatch", "UnitSequenceInCallDispatch"),
    ("fire_prevention_district", "FirePreventionDistrict"),
    ("supervisor_district", "SupervisorDistrict"),
    ("neighborhoods_analysis_boundaries", "Neighborhood"),
    ("rowid", "RowID"),
    ("case_location", "CaseLocation"),
    ("analysis_neighborhoods", "AnalysisNeighborhoods"),
]

CASE_LOCATION_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType(), True),
        T.StructField("coordinates", T.ArrayType(T.DoubleType(), True), True),
    ]
)


def feed_record_schema() -> T.StructType:
    """JSON schema of one API record: strings, a boolean and a point object."""
    fields = []
    for key, _ in FEED_RECORD_KEYS:
        if key == "als_unit":
            fields.append(T.StructField(key, T.BooleanType(), True))
        elif key == "case_location":
            fields.append(T.StructField(key, CASE_LOCATION_TYPE, True))
        else:
            fields.append(T.StructField(key, T.StringType(), True))
    return T.StructType(fields)


FEATURES = ["crown_len", "crown_wid", "bract_len", "bract_wid"]

INVOICE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]
