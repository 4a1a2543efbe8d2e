"""Declared schemas of the raw input tables (enforced on read by the ingest jobs)."""

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


_ROAD_FLAGS = [
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway", "Roundabout",
    "Station", "Stop", "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
]

ACCIDENTS = _s(
    ("ID", StringType()), ("Severity", IntegerType()), ("Start_Time", TimestampNTZType()),
    ("End_Time", TimestampNTZType()), ("year_date", IntegerType()), ("quarter_date", StringType()),
    ("month_date", StringType()), ("Street", StringType()), ("City", StringType()), ("County", StringType()),
    ("State", StringType()), ("Distance_mi", DoubleType()), ("Temperature_F", DoubleType()),
    ("Wind_Chill_F", DoubleType()), ("Humidity_pct", DoubleType()), ("Pressure_in", DoubleType()),
    ("Visibility_mi", DoubleType()), ("Wind_Direction", StringType()), ("Wind_Speed_mph", DoubleType()),
    ("Weather_Condition", StringType()), *[(f, BooleanType()) for f in _ROAD_FLAGS],
)

FORECASTS = _s(
    ("row_num", LongType()), ("date", DateType()), ("city", StringType()), ("state", StringType()),
    ("high_or_low", StringType()), ("forecast_hours_before", IntegerType()), ("observed_temp", DoubleType()),
    ("forecast_temp", DoubleType()), ("observed_precip", DoubleType()), ("forecast_outlook", StringType()),
    ("koppen", StringType()), ("avg_annual_precip", DoubleType()), ("lon", DoubleType()), ("lat", DoubleType()),
    ("elevation", DoubleType()), ("distance_to_coast", DoubleType()), ("wind", DoubleType()),
    ("elevation_change_four", DoubleType()), ("elevation_change_eight", DoubleType()),
)

TENNIS = _s(
    ("tourney_id", StringType()), ("tourney_date", IntegerType()), ("surface", StringType()),
    ("tourney_level", StringType()), ("match_num", IntegerType()), ("winner_id", LongType()),
    ("winner_hand", StringType()), ("winner_ht", IntegerType()), ("winner_age", DoubleType()),
    ("winner_rank", IntegerType()), ("loser_id", LongType()), ("loser_hand", StringType()),
    ("loser_ht", IntegerType()), ("loser_age", DoubleType()), ("loser_rank", IntegerType()),
    *[(f"{p}_{s}", IntegerType()) for p in ("w", "l")
      for s in ("ace", "svpt", "1stIn", "1stWon", "2ndWon", "bpSaved", "bpFaced")],
    ("score", StringType()),
)

LAYOFFS = _s(
    ("company", StringType()), ("ticker", StringType()), ("layoff_number", IntegerType()),
    ("layoff_percent", DoubleType()), ("announcement_date", StringType()), ("industry", StringType()),
    ("headquarters", StringType()), ("financing_stage", StringType()), ("source", StringType()),
    ("notes", StringType()),
)

RANKINGS = _s(
    ("year", IntegerType()), ("university", StringType()), ("score", DoubleType()),
    ("rank_display", StringType()), ("link", StringType()), ("logo", StringType()), ("country", StringType()),
    ("city", StringType()), ("region", StringType()), ("type", StringType()), ("research_output", StringType()),
    ("student_faculty_ratio", DoubleType()), ("international_students", DoubleType()), ("size", StringType()),
    ("faculty_count", DoubleType()),
)

ROAD_FLAGS = _ROAD_FLAGS
