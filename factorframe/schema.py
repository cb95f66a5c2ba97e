"""Column names and declared schemas of the panel forecasting tables.

The panel carries 108 factor columns in three families.  The names follow a
rule (family prefix plus an ordinal, with a few ordinals never issued), so the
list is generated rather than written out.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ["timestamp", "id"]
TARGET = "y"

# Ordinals that the data vendor never issued within each family.
_MISSING_FUNDAMENTAL = {4}
_MISSING_TECHNICAL = {4, 8, 15, 23, 26}

DERIVED = [f"derived_{i}" for i in range(5)]
FUNDAMENTAL = [f"fundamental_{i}" for i in range(64) if i not in _MISSING_FUNDAMENTAL]
TECHNICAL = [f"technical_{i}" for i in range(45) if i not in _MISSING_TECHNICAL]
FACTORS = DERIVED + FUNDAMENTAL + TECHNICAL

# The two discrete class factors (values -0.5, 0, 0.5).
CLASS_PRIMARY = "technical_22"
CLASS_SECONDARY = "technical_34"
CLASS_VALUES = [-0.5, 0.0, 0.5]

# Factors of the segmented factor model, in the model's own order.
SEGMENTED_FACTORS = [
    "derived_1", "fundamental_0", "fundamental_8", "fundamental_18", "fundamental_45",
    "fundamental_50", "fundamental_53", "fundamental_56", "fundamental_58",
    "technical_7", "technical_20", "technical_22", "technical_30",
    "technical_34", "technical_35", "technical_36", "technical_40",
]

# Factors of the class-ensemble model, in the model's own order.
ENSEMBLE_FACTORS = [
    "fundamental_0", "fundamental_6", "fundamental_8", "fundamental_23", "fundamental_53",
    "fundamental_55", "fundamental_60",
    "technical_7", "technical_13", "technical_20", "technical_22", "technical_29",
    "technical_30", "technical_34", "technical_35", "technical_40",
]

SQUARE_SUFFIX = "_Sqr"
INTERCEPT = "(intercept)"

PANEL_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("timestamp", T.IntegerType())]
    + [T.StructField(f, T.FloatType()) for f in FACTORS]
    + [T.StructField("y", T.FloatType())]
)

FORECASTS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("y_hat", T.DoubleType()),
    T.StructField("submitted_at", T.TimestampType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("constant_value", T.DoubleType()),
    T.StructField("settings", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

MODEL_TERMS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("segment", T.DoubleType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])


def squared_name(factor: str) -> str:
    return factor + SQUARE_SUFFIX
