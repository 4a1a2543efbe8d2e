"""Road accident analyses: rates, severity mixes, distributions and tests.

Every job reads the raw ``accidents`` table (and ``state_population`` where a
state name or population is needed). Reports repeat an ID only as identical
copies, so one copy per ID is kept before counting; the de-duplication
shuffles on ID, which spreads evenly even when one state holds a large share
of all rows. Aggregations run map-side first, so the hot state never reaches
one task whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.columns import (
    bin_ranges, day_type, map_categories, period_of_day, quarter_label, round_half_even, safe_div, season, severity_class,
)
from sparkfolio.operators.inference import finish_welch, welch_columns
from sparkfolio.operators.ranking import top_k_with_ties
from sparkfolio.operators.sampling import sample_per_class
from sparkfolio.operators.summary import (
    boxplot_stats, drop_repeats, kernel_density, null_profile, share_within,
)
from sparkfolio.session import load, output_root
from sparkfolio.sources import schemas
from sparkfolio.sources.tables import CSV_DELIVERY, write_table

ACCIDENT_COLUMNS = [f.name for f in schemas.ACCIDENTS.fields]

# Wind direction codes and words grouped into four sectors (calm and variable have none).
WIND_SECTORS = {
    "North": ["N", "North", "NNE", "NNW", "NE", "NW"],
    "East": ["E", "East", "ENE", "ESE"],
    "South": ["S", "South", "SSW", "SW", "SE", "SSE"],
    "West": ["W", "West", "WSW", "WNW"],
}


def _windy(names):
    return list(names) + [f"{n} / Windy" for n in names]


# Weather conditions grouped into seven classes; anything else (null included) is Other.
WEATHER_CLASSES = {
    "Clear": ["Fair", "Clear", "Fair / Windy"],
    "Cloudy": _windy(["Cloudy", "Mostly Cloudy", "Partly Cloudy", "Scattered Clouds", "Overcast"]),
    "Fog/Haze/Dust": _windy(["Fog", "Haze", "Mist", "Smoke", "Widespread Dust", "Partial Fog", "Patches of Fog",
                             "Shallow Fog", "Blowing Dust"]),
    "Rain": ["Light Rain", "Rain", "Light Drizzle", "Drizzle", "Light Freezing Rain", "N/A Precipitation",
             "Thunder", "Light Rain Shower"],
    "Heavy Rain": ["Heavy Rain", "T-Storm", "Heavy T-Storm", "Freezing Rain", "Rain Shower",
                   "Thunderstorms and Rain"],
    "Snow": ["Light Snow", "Snow", "Light Sleet", "Small Hail"],
    "Heavy Snow": ["Heavy Snow", "Blowing Snow", "Sleet", "Ice Pellets", "Hail", "Squalls / Windy"],
}

# The twelve road-feature flags compared by severity (Roundabout is left out).
ROAD_FEATURES = [
    "Amenity", "Bump", "Crossing", "Give_Way", "Junction", "No_Exit", "Railway", "Station", "Stop",
    "Traffic_Calming", "Traffic_Signal", "Turning_Loop",
]

# Rate bins for the state map (accidents per 100,000 residents).
RATE_BINS = [
    ("100 or less", None, 100, False, True),
    ("101 - 200", 100, 200, False, True),
    ("201 - 300", 200, 300, False, True),
    ("301 or more", 300, None, False, False),
]

# Bins of the severe share (percent) for the county map.
SEVERE_SHARE_BINS = [
    ("Below 25%", None, 25, False, False),
    ("25% - 50%", 25, 50, True, True),
    ("50% - 75%", 50, 75, False, True),
    ("Above 75%", 75, None, False, False),
]

WELCH_MEASURES = ["Distance_mi", "Temperature_F", "Humidity_pct", "Visibility_mi", "Wind_Speed_mph"]


def accidents(spark: SparkSession, base: str) -> DataFrame:
    """The accident reports with one copy per ID."""
    return drop_repeats(load(spark, base, "accidents"), ["ID"])


def population_long(spark: SparkSession, base: str) -> DataFrame:
    """State population as one row per abbreviation and year (from one column per year)."""
    pop = load(spark, base, "state_population")
    years = [c for c in pop.columns if c.startswith("pop_")]
    return pop.select(
        "state", "abbr",
        F.inline(F.array(*[F.struct(F.lit(int(c[4:])).alias("year"), F.col(c).cast("long").alias("population"))
                           for c in years])),
    )


# --- ingest ------------------------------------------------------------------


def read_accident_csv(spark: SparkSession, path: str) -> DataFrame:
    """Accident reports from a folder of headed CSV files (byte-order mark, quoted text, NA for missing).

    Inner quotes are doubled, and a quoted text may hold line breaks, so a file is read by one
    task: deliver large years in several files. Empty texts come back as null, like NA.
    """
    return spark.read.schema(schemas.ACCIDENTS).options(**CSV_DELIVERY).csv(path)


def clean_accidents(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split de-duplicated reports into (clean rows, quarantined rows with a reason)."""
    dedup = drop_repeats(raw, ["ID"])
    state = F.upper(F.regexp_replace("State", r"^\s+|\s+$", ""))
    reason = (
        F.when(~F.col("Severity").between(1, 4) | F.col("Severity").isNull(), F.lit("severity outside 1-4"))
        .when(state.isNull() | ~state.rlike("^[A-Z]{2}$"), F.lit("state is not two letters"))
        .when(F.col("End_Time") < F.col("Start_Time"), F.lit("end before start"))
    )
    tagged = dedup.withColumn("_reason", reason)
    quarantine = tagged.where(F.col("_reason").isNotNull()).select("ID", F.col("_reason").alias("reason"))
    clean = tagged.where(F.col("_reason").isNull()).withColumns(
        {
            "State": state,
            "Street": F.regexp_replace(F.regexp_replace("Street", r"\s+", " "), r"^ | $", ""),
            "City": F.regexp_replace("City", r"^\s+|\s+$", ""),
        }
    ).select(*ACCIDENT_COLUMNS)
    return clean, quarantine


def accident_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Read with the declared schema, quarantine invalid reports, write the clean table by year.

    Both tables are overwritten on every run, so reruns never append copies.
    The returned DataFrame is the clean table read back from storage.
    """
    raw = load(spark, base, "accidents", schema=schemas.ACCIDENTS)
    clean, quarantine = clean_accidents(raw)
    root = output_root(spark, out_dir)
    clean_path = os.path.join(root, "accidents_clean")
    write_table(clean.hint("rebalance", "year_date"), clean_path, partition_by=["year_date"])
    write_table(quarantine, os.path.join(root, "accidents_quarantine"))
    return spark.read.schema(schemas.ACCIDENTS).parquet(clean_path).select(*ACCIDENT_COLUMNS)


# --- descriptive -------------------------------------------------------------


def accident_rate_by_state_year(spark: SparkSession, base: str, per: float = 100000.0) -> DataFrame:
    """Accidents per 100,000 residents by state and year, rounded half to even and binned."""
    counts = accidents(spark, base).groupBy("State", "year_date").agg(F.count("*").alias("accidents"))
    # Population has one row per state and year: a fixed, small table.
    pop = F.broadcast(population_long(spark, base).withColumnRenamed("state", "_state_name"))
    joined = counts.join(
        pop, (counts.State == pop.abbr) & (counts.year_date == pop.year), "left"
    )
    rate = round_half_even(safe_div(F.col("accidents"), F.col("population")) * F.lit(per)).cast("long")
    return joined.select(
        "State", "year_date", F.lower(F.trim(F.col("_state_name"))).alias("state_name"), "accidents",
        "population", rate.alias("rate"),
    ).withColumn("rate_bin", bin_ranges("rate", RATE_BINS))


def accident_quarter_trend(spark: SparkSession, base: str) -> DataFrame:
    """Accidents per calendar quarter, with fourth quarters marked and counts as chart labels."""
    start = load(spark, base, "accidents").groupBy("ID").agg(F.min("Start_Time").alias("start"))
    counts = start.groupBy(quarter_label("start").alias("quarter"), (F.quarter("start") == 4).alias("is_q4")).agg(F.count("*").alias("accidents"))
    return counts.select("quarter", "accidents", "is_q4", F.format_number("accidents", 0).alias("label"))


def accident_severity_shares(spark: SparkSession, base: str) -> DataFrame:
    """Count and percentage of accidents per severity level within each year."""
    counts = accidents(spark, base).groupBy("year_date", "Severity").agg(F.count("*").alias("accidents"))
    out = share_within(counts, ["year_date"], "accidents", "percent", scale=100.0)
    return out.select(
        "year_date", "Severity", "accidents",
        F.sum("accidents").over(Window.partitionBy("year_date")).alias("total"), "percent",
    )


def accident_time_pattern_shares(spark: SparkSession, base: str) -> DataFrame:
    """Severity mix by period of day, weekday/weekend and season (Start_Time as stored)."""
    acc = accidents(spark, base)
    # Aggregate on all three dimensions first, then unpivot the small result.
    cube = acc.groupBy(
        period_of_day("Start_Time").alias("period"), day_type("Start_Time").alias("day_type"),
        season("Start_Time").alias("season"), severity_class().alias("class"),
    ).agg(F.count("*").alias("n"))
    longer = cube.select(
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                           for d in ("period", "day_type", "season")])),
        "class", "n",
    )
    counts = longer.groupBy("dimension", "value", "class").agg(F.sum("n").cast("long").alias("accidents"))
    return share_within(counts, ["dimension", "value"], "accidents", "percent", scale=100.0)


def accident_road_feature_shares(spark: SparkSession, base: str) -> DataFrame:
    """Severity mix among accidents with each road feature; one accident counts under every feature."""
    acc = accidents(spark, base)
    per_class = acc.groupBy(severity_class().alias("class")).agg(
        *[F.count_if(F.col(f)).alias(f) for f in ROAD_FEATURES]
    )
    longer = per_class.select(
        "class",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("accidents"))
                           for f in ROAD_FEATURES])),
    ).where(F.col("accidents") > 0)
    return share_within(longer, ["feature"], "accidents", "share").select(
        "feature", "class", "accidents", "share"
    )


def accident_wind_rose(spark: SparkSession, base: str) -> DataFrame:
    """Share of accidents per wind sector and speed band within each severity class."""
    acc = accidents(spark, base)
    bands = [("0-5", 0, 5, True, False), ("5-10", 5, 10, True, False), ("10-15", 10, 15, True, False),
             ("15+", 15, None, True, False)]
    tagged = acc.select(
        severity_class().alias("class"),
        map_categories("Wind_Direction", WIND_SECTORS).alias("sector"),
        bin_ranges("Wind_Speed_mph", bands).alias("speed_band"),
    ).where(F.col("sector").isNotNull() & F.col("speed_band").isNotNull())
    counts = tagged.groupBy("class", "sector", "speed_band").agg(F.count("*").alias("accidents"))
    return share_within(counts, ["class"], "accidents", "share")


def accident_weather_class_shares(spark: SparkSession, base: str) -> DataFrame:
    """Weather conditions grouped into seven classes (plus Other) and the severity mix in each."""
    acc = accidents(spark, base)
    counts = acc.groupBy(
        map_categories("Weather_Condition", WEATHER_CLASSES, default="Other").alias("weather_class"),
        severity_class().alias("class"),
    ).agg(F.count("*").alias("accidents"))
    return share_within(counts, ["weather_class"], "accidents", "share")


def accident_severe_county_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of severe accidents per county (counties with none included), binned for a map."""
    acc = accidents(spark, base)
    # Fixed-size lookup of state names (one row per state).
    names = F.broadcast(
        load(spark, base, "state_population").select(F.col("state").alias("_state_name"), "abbr")
    )
    joined = acc.join(names, acc.State == names.abbr, "inner")
    counts = joined.groupBy(
        F.lower(F.trim(F.col("_state_name"))).alias("state"), F.lower("County").alias("county")
    ).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("Severity").isin(3, 4)).alias("severe"),
    )
    pct = round_half_even(F.col("severe") / F.col("total") * 100.0, 1)
    return counts.withColumn("percent", pct).withColumn("percent_bin", bin_ranges("percent", SEVERE_SHARE_BINS))


def accident_top_streets(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k cities and k streets with most accidents (ties at the cut kept)."""
    acc = accidents(spark, base)
    street = F.regexp_replace("Street", r" [NSEW]$", "")
    names = acc.select(
        F.inline(F.array(F.struct(F.lit("city").alias("kind"), F.col("City").alias("name")),
                         F.struct(F.lit("street").alias("kind"), street.alias("name"))))
    ).where(F.col("name").isNotNull())
    counts = names.groupBy("kind", "name").agg(F.count("*").alias("accidents"))
    return top_k_with_ties(counts, "accidents", k, by=["kind"]).select("kind", "name", "accidents", "rank")


def accident_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column over every stored row (repeats included); NaN counts as missing."""
    return null_profile(load(spark, base, "accidents"))


# --- distributions and tests -------------------------------------------------


def accident_distance_welch_test(spark: SparkSession, base: str) -> DataFrame:
    """Welch t-tests of road length and weather measures, severe versus minor accidents."""
    acc = accidents(spark, base).withColumn("_sev", F.col("Severity").isin(3, 4)).withColumn(
        "_min", F.col("Severity").isin(1, 2)
    )
    aggs = []
    for m in WELCH_MEASURES:
        x = F.col(m)
        for tag, cond in (("s", F.col("_sev")), ("m", F.col("_min"))):
            v = F.when(cond, x)
            aggs += [F.count(v).alias(f"{m}__n_{tag}"), F.avg(v).alias(f"{m}__mean_{tag}"),
                     F.stddev_samp(v).alias(f"{m}__sd_{tag}")]
    wide = acc.agg(*aggs)
    longer = wide.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__n_s").alias("n_severe"), F.col(f"{m}__n_m").alias("n_minor"),
                F.col(f"{m}__mean_s").alias("mean_severe"), F.col(f"{m}__mean_m").alias("mean_minor"),
                F.col(f"{m}__sd_s").alias("sd_severe"), F.col(f"{m}__sd_m").alias("sd_minor"),
            ) for m in WELCH_MEASURES
        ]))
    )
    stats = welch_columns("n_severe", "mean_severe", "sd_severe", "n_minor", "mean_minor", "sd_minor")
    out = finish_welch(longer.withColumns(stats), "mean_severe", "mean_minor")
    ok = (F.col("n_severe") >= 2) & (F.col("n_minor") >= 2)
    return out.select(
        "measure", "n_severe", "n_minor",
        F.when(ok, F.col("mean_severe")).alias("mean_severe"), F.when(ok, F.col("mean_minor")).alias("mean_minor"),
        F.when(ok, F.col("sd_severe")).alias("sd_severe"), F.when(ok, F.col("sd_minor")).alias("sd_minor"),
        "t", "df", "p_value", "ci_low", "ci_high",
    )


def accident_distance_boxplot_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of ln(Distance_mi) per severity class (zero and null distances excluded)."""
    acc = accidents(spark, base).where(F.col("Distance_mi") > 0)
    vals = acc.select(severity_class().alias("class"), F.ln("Distance_mi").alias("value")).where(
        F.col("class").isNotNull()
    )
    return boxplot_stats(vals, "value", "class")


def accident_visibility_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of visibility (5 < v < 20 miles) per severity class, 512 points."""
    acc = accidents(spark, base).where((F.col("Visibility_mi") > 5) & (F.col("Visibility_mi") < 20))
    vals = acc.select(severity_class().alias("class"), "Visibility_mi").where(F.col("class").isNotNull())
    return kernel_density(vals, "Visibility_mi", "class", grid_points=512)


def accident_balanced_sample(spark: SparkSession, base: str, n: int = 50000, seed: int = 2023) -> DataFrame:
    """Up to n complete accidents per severity level, uniformly at random, labelled Minor/Severe."""
    complete = accidents(spark, base).dropna(how="any")
    picked = sample_per_class(complete, "Severity", n, key="ID", seed=seed)
    return picked.select(*ACCIDENT_COLUMNS, severity_class().alias("class"))


QUARTER_TREND_SQL = """
SELECT 'Q' || quarter(Start_Time) || ' ' || year(Start_Time) AS quarter, count(DISTINCT ID) AS accidents,
       quarter(Start_Time) = 4 AS is_q4, format('{:,}', count(DISTINCT ID)) AS label
FROM accidents GROUP BY 1, 3
"""

SEVERITY_SHARES_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents),
c AS (SELECT year_date, Severity, count(*) AS accidents FROM a GROUP BY 1, 2)
SELECT year_date, Severity, accidents, sum(accidents) OVER (PARTITION BY year_date) AS total,
       accidents * 100.0 / sum(accidents) OVER (PARTITION BY year_date) AS percent
FROM c
"""

RATE_BY_STATE_YEAR_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents),
c AS (SELECT State, year_date, count(*) AS accidents FROM a GROUP BY 1, 2),
p AS (UNPIVOT state_population ON pop_2018, pop_2019, pop_2020, pop_2021, pop_2022
      INTO NAME yname VALUE population),
p2 AS (SELECT state, abbr, CAST(substr(yname, 5) AS INTEGER) AS year, CAST(population AS BIGINT) AS population FROM p),
j AS (SELECT c.State, c.year_date, lower(trim(p2.state)) AS state_name, c.accidents, p2.population,
             CAST(round_even(c.accidents / p2.population * 100000, 0) AS BIGINT) AS rate
      FROM c LEFT JOIN p2 ON c.State = p2.abbr AND c.year_date = p2.year)
SELECT *, CASE WHEN rate IS NULL THEN NULL WHEN rate <= 100 THEN '100 or less'
               WHEN rate <= 200 THEN '101 - 200' WHEN rate <= 300 THEN '201 - 300' ELSE '301 or more' END AS rate_bin
FROM j
"""

TIME_PATTERN_SHARES_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents),
t AS (SELECT CASE WHEN Severity IN (1, 2) THEN 'Minor' WHEN Severity IN (3, 4) THEN 'Severe' END AS class,
        CASE WHEN hour(Start_Time) BETWEEN 5 AND 11 THEN 'Morning' WHEN hour(Start_Time) BETWEEN 12 AND 16 THEN 'Afternoon'
             WHEN hour(Start_Time) BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END AS period,
        CASE WHEN dayofweek(Start_Time) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
        CASE WHEN month(Start_Time) IN (12, 1, 2) THEN 'Winter' WHEN month(Start_Time) IN (3, 4, 5) THEN 'Spring'
             WHEN month(Start_Time) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
      FROM a),
l AS (SELECT 'period' AS dimension, period AS value, class FROM t
      UNION ALL SELECT 'day_type', day_type, class FROM t
      UNION ALL SELECT 'season', season, class FROM t),
c AS (SELECT dimension, value, class, count(*) AS accidents FROM l GROUP BY 1, 2, 3)
SELECT dimension, value, class, accidents,
       accidents * 100.0 / sum(accidents) OVER (PARTITION BY dimension, value) AS percent
FROM c
"""

WIND_ROSE_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents),
t AS (SELECT CASE WHEN Severity IN (1, 2) THEN 'Minor' WHEN Severity IN (3, 4) THEN 'Severe' END AS class,
        CASE WHEN Wind_Direction IN ('N', 'North', 'NNE', 'NNW', 'NE', 'NW') THEN 'North'
             WHEN Wind_Direction IN ('E', 'East', 'ENE', 'ESE') THEN 'East'
             WHEN Wind_Direction IN ('S', 'South', 'SSW', 'SW', 'SE', 'SSE') THEN 'South'
             WHEN Wind_Direction IN ('W', 'West', 'WSW', 'WNW') THEN 'West' END AS sector,
        CASE WHEN Wind_Speed_mph >= 0 AND Wind_Speed_mph < 5 THEN '0-5'
             WHEN Wind_Speed_mph >= 5 AND Wind_Speed_mph < 10 THEN '5-10'
             WHEN Wind_Speed_mph >= 10 AND Wind_Speed_mph < 15 THEN '10-15'
             WHEN Wind_Speed_mph >= 15 THEN '15+' END AS speed_band
      FROM a),
c AS (SELECT class, sector, speed_band, count(*) AS accidents FROM t
      WHERE sector IS NOT NULL AND speed_band IS NOT NULL GROUP BY 1, 2, 3)
SELECT class, sector, speed_band, accidents, accidents / sum(accidents) OVER (PARTITION BY class) AS share FROM c
"""

SEVERE_COUNTY_SHARE_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents),
j AS (SELECT lower(trim(p.state)) AS state, lower(a.County) AS county, a.Severity
      FROM a JOIN state_population p ON a.State = p.abbr),
c AS (SELECT state, county, count(*) AS total, count(*) FILTER (WHERE Severity IN (3, 4)) AS severe FROM j GROUP BY 1, 2),
r AS (SELECT *, round_even(severe * 1000.0 / total, 0) / 10.0 AS percent FROM c)
SELECT state, county, total, severe, percent,
  CASE WHEN percent < 25 THEN 'Below 25%' WHEN percent <= 50 THEN '25% - 50%'
       WHEN percent <= 75 THEN '50% - 75%' ELSE 'Above 75%' END AS percent_bin
FROM r
"""

TOP_STREETS_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents),
n AS (SELECT 'city' AS kind, City AS name FROM a WHERE City IS NOT NULL
      UNION ALL SELECT 'street', regexp_replace(Street, ' [NSEW]$', '') FROM a WHERE Street IS NOT NULL),
c AS (SELECT kind, name, count(*) AS accidents FROM n GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY kind ORDER BY accidents DESC) AS INTEGER) AS rank FROM c)
SELECT kind, name, accidents, rank FROM r WHERE rank <= 10
"""

BOXPLOT_SQL = """
WITH a AS (SELECT DISTINCT ON (ID) * FROM accidents),
v AS (SELECT CASE WHEN Severity IN (1, 2) THEN 'Minor' ELSE 'Severe' END AS class, ln(Distance_mi) AS value
      FROM a WHERE Distance_mi > 0 AND Severity BETWEEN 1 AND 4),
q AS (SELECT class, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, avg(value) AS mean FROM v GROUP BY 1)
SELECT q.class, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers,
       q.mean
FROM q JOIN v USING (class) GROUP BY q.class, q.n, q.q1, q.median, q.q3, q.mean
"""
