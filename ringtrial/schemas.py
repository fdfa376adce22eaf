"""Key lists, column types and the fixed schema of change messages."""

from __future__ import annotations

from pyspark.sql import types as T

# Organiser, programme, speciality, round, analyte, sample lot: the grain of
# every statistic.
CELL = ["center_id", "plan_id", "spec_id", "times_id", "item_id", "batch_id"]

# One laboratory's result for one sample.
REPORT_KEY = ["plan_id", "spec_id", "times_id", "item_id", "batch_id", "lab_id"]

# Unit of recomputation when reports change.
SCOPE = ["plan_id", "spec_id", "times_id", "item_id"]

# What an evaluation request and its tolerance rule apply to.
REQUEST_KEY = ["group_id", "times_id", "item_id"]

# Peer dimensions of the statistics table: (group_type, id column).
PEER_DIMENSIONS = [
    (1, "cal_material_brands_id"),
    (2, "ins_brands_id"),
    (3, "ins_id"),
    (4, "method_id"),
    (5, "reagent_brands_id"),
]

# group_type of the robust consensus row of the statistics table, and its id.
ROBUST_GROUP_TYPE = 6
ROBUST_GROUP_ID = 2

# Trim levels in SDs; 0 means untrimmed.
TRIM_LEVELS = (0, 2, 3)

# Legacy sentinel for a missing measurement.
MISSING_VALUE = 999.0

SUMMARY_COLUMNS = [
    "statistics_count",
    "statistics_avg",
    "statistics_median",
    "statistics_sd",
    "statistics_cv",
    "statistics_max",
    "statistics_min",
]

# Integer fields of a report row image and their types in the store.
REPORT_INT_FIELDS = {
    "id": T.LongType(),
    "center_id": T.IntegerType(),
    "plan_id": T.LongType(),
    "plan_create_user_id": T.IntegerType(),
    "spec_id": T.IntegerType(),
    "times_id": T.LongType(),
    "item_id": T.IntegerType(),
    "item_type": T.IntegerType(),
    "item_precision": T.IntegerType(),
    "batch_id": T.LongType(),
    "method_id": T.IntegerType(),
    "lab_ins_id": T.LongType(),
    "ins_id": T.IntegerType(),
    "ins_brands_id": T.IntegerType(),
    "reagent_name_id": T.IntegerType(),
    "reagent_brands_id": T.IntegerType(),
    "cal_material_brands_id": T.IntegerType(),
    "input_type": T.IntegerType(),
    "input_user_id": T.IntegerType(),
    "report_type": T.IntegerType(),
    "report_user_id": T.IntegerType(),
    "lab_id": T.LongType(),
    "is_delete": T.IntegerType(),
}

REPORT_STRING_FIELDS = [
    "plan_name",
    "spec_name",
    "times_name",
    "item_name",
    "item_units_name",
    "batch_name",
    "method_name",
    "lab_ins_name",
    "ins_name",
    "ins_brands_name",
    "reagent_name",
    "reagent_brands_name",
    "cal_material_brands_name",
    "input_date",
    "report_date",
    "lab_name",
    "lab_code",
    "lab_spell",
    "lab_longitude",
    "lab_latitude",
    "create_date",
    "delete_date",
]

# Column order of the report store.
REPORT_STORE_COLUMNS = [
    "id", "center_id", "plan_id", "plan_name", "plan_create_user_id", "spec_id",
    "spec_name", "times_id", "times_name", "item_id", "item_name", "item_type",
    "item_units_name", "item_precision", "batch_id", "batch_name", "report_data",
    "method_id", "method_name", "lab_ins_id", "lab_ins_name", "ins_id", "ins_name",
    "ins_brands_id", "ins_brands_name", "reagent_name_id", "reagent_name",
    "reagent_brands_id", "reagent_brands_name", "cal_material_brands_id",
    "cal_material_brands_name", "input_type", "input_date", "input_user_id",
    "report_type", "report_date", "report_user_id", "lab_id", "lab_name",
    "lab_code", "lab_spell", "lab_longitude", "lab_latitude", "create_date",
    "is_delete", "delete_date", "pos",
]

# Raw change stream as a message bus delivers it.
CHANGE_STREAM_SCHEMA = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

# Envelope of a change message.  The row image is read as a map so that any
# set of fields, in any key case, decodes; values keep their text as sent.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("op_type", T.StringType()),
    T.StructField("op_ts", T.StringType()),
    T.StructField("current_ts", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("after", T.MapType(T.StringType(), T.StringType())),
])

# Ids a report message needs to be placed in the store.
REPORT_ID_FIELDS = ["center_id", "plan_id", "spec_id", "times_id", "item_id", "batch_id", "lab_id"]

EXTRACT_RESULTS_SCHEMA = T.StructType([
    T.StructField("ptindex", T.StringType()),
    T.StructField("labindex", T.StringType()),
    T.StructField("ptmaterialindex", T.StringType()),
    T.StructField("itemindex", T.StringType()),
    T.StructField("result", T.StringType()),
])
