"""Tennis match analyses: win rates by player attributes, serve statistics and tests.

Matches are de-duplicated as whole rows; walkovers (``W/O``, ``Walkover``) and
retirements (a score containing ``RET``) are dropped. Each match has a winner
and a loser side; analyses that treat both sides alike turn one match into two
player rows in a single scan (``inline`` of two structs), never by a self-join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.columns import bin_ranges, safe_div
from sparkfolio.functions import distributions as dist
from sparkfolio.operators.inference import loess_points, one_sample_t, two_proportion_z
from sparkfolio.operators.quantiles import quantile_columns
from sparkfolio.operators.summary import attach_row, drop_repeats, linear_fit, pearson
from sparkfolio.session import load
from sparkfolio.sources import schemas
from sparkfolio.session import output_root
from sparkfolio.sources.tables import CSV_DELIVERY, read_if_there, write_table

STAT_NAMES = ["ace", "svpt", "1stIn", "1stWon", "2ndWon", "bpSaved", "bpFaced"]

# Age bands of players (whole years).
AGE_BANDS = [
    ("14-20", 14, 20, True, True), ("21-27", 21, 27, True, True), ("28-34", 28, 34, True, True),
    ("35-41", 35, 41, True, True), ("42-48", 42, 48, True, True),
]

MATCH_COLUMNS = [f.name for f in schemas.TENNIS.fields]


def clean_matches(df: DataFrame) -> DataFrame:
    """Distinct rows without walkovers and retirements, tagged with the season."""
    s = F.col("score")
    kept = drop_repeats(df).where(~(s.isin("Walkover", "W/O") | s.contains("RET")))
    return kept.withColumn("year", F.floor(F.col("tourney_date") / 10000).cast("int"))


def matches(spark: SparkSession, base: str) -> DataFrame:
    return clean_matches(load(spark, base, "tennis_matches"))


def player_rows(df: DataFrame) -> DataFrame:
    """One row per player and match: the winner's and the loser's side with ``won``."""
    def side(prefix: str, stat: str, won: bool):
        return F.struct(
            F.col(f"{prefix}_id").alias("player_id"), F.col(f"{prefix}_hand").alias("hand"),
            F.col(f"{prefix}_ht").alias("ht"), F.col(f"{prefix}_age").alias("age"),
            F.col(f"{prefix}_rank").alias("rank"), F.lit(won).alias("won"),
            *[F.col(f"{stat}_{n}").alias(n) for n in STAT_NAMES],
        )

    return df.select(
        "year", "tourney_level", "surface",
        F.inline(F.array(side("winner", "w", True), side("loser", "l", False))),
    )


def tennis_match_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Tag seasons, drop walkovers, retirements and repeats; write the table partitioned by year."""
    raw = load(spark, base, "tennis_matches", schema=schemas.TENNIS)
    cols = MATCH_COLUMNS[:2] + ["year"] + MATCH_COLUMNS[2:]
    clean = clean_matches(raw).select(*cols)
    path = os.path.join(output_root(spark, out_dir), "tennis_matches_clean")
    write_table(clean.hint("rebalance", "year"), path, partition_by=["year"])
    return spark.read.parquet(path).select(*cols)


#: File (or folder) names of season deliveries: the season, then a number that grows with each delivery.
DELIVERY_NAME = r"matches-(\d{4})-(\d+)\.csv"


def refresh_seasons(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load delivered season files from ``folder`` into the match table at ``table`` and return the table.

    Only the newest delivery of a season is read, and it replaces what the table holds of that
    season, unless that came from a newer one. Season and delivery are taken from the names of the
    files. Other seasons aren't touched, so deliveries may come in any order and more than once.
    A delivery without rows changes nothing.
    """
    named = lambda part: F.regexp_extract("path", DELIVERY_NAME, part).cast("int")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", named(1).alias("season"), named(2).alias("delivery")).where("season is not null")
    stored = read_if_there(spark, table)
    held = dict(stored.groupBy("season").agg(F.max("delivery")).collect()) if stored else {}
    newest = files.withColumn("newest", F.max("delivery").over(Window.partitionBy("season"))).where("delivery = newest").collect()
    paths = [f.path for f in newest if f.delivery >= held.get(f.season, 0)]
    if paths:
        rows = spark.read.schema(schemas.TENNIS).options(**CSV_DELIVERY).csv(paths).select("*", F.col("_metadata.file_path").alias("path"))
        rows = rows.select(*MATCH_COLUMNS, named(2).alias("delivery"), named(1).alias("season"))
        rows.hint("rebalance", "season").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(table)
    return spark.read.parquet(table).select("season", *MATCH_COLUMNS)


def tennis_player_season_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per player and season: matches, wins and pooled serve statistics over both sides."""
    p = player_rows(matches(spark, base))
    agg = p.groupBy("player_id", "year").agg(
        F.count("*").alias("matches"), F.count_if("won").alias("wins"),
        F.sum("ace").cast("long").alias("aces"), F.sum("svpt").cast("long").alias("svpt"),
        F.sum("1stIn").cast("long").alias("first_in"), F.sum("bpFaced").cast("long").alias("bp_faced"),
        F.sum("bpSaved").cast("long").alias("bp_saved"),
    )
    return agg.withColumns(
        {"ace_rate": safe_div("aces", "svpt"), "bp_save_rate": safe_div("bp_saved", "bp_faced")}
    )


# Serve and break-point figures of one side, from its columns.
SERVE_STATISTICS = {
    "first_serve_won": lambda c: F.try_divide(c("1stWon") * 100.0, c("1stIn")),
    "second_serve_won": lambda c: F.try_divide(c("2ndWon") * 100.0, c("svpt") - c("1stIn")),
    "break_points_faced": lambda c: c("bpFaced").cast("double"),
    "break_points_saved": lambda c: F.try_divide(c("bpSaved") * 100.0, c("bpFaced")),
}


def tennis_serve_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Serve and break-point figures of winners and losers, and how often the player with the higher one wins."""
    side = lambda prefix: lambda name: F.col(f"{prefix}_{name}")
    pairs = matches(spark, base).select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("statistic"), figure(side("w")).alias("winner"), figure(side("l")).alias("loser")) for name, figure in SERVE_STATISTICS.items()))))
    sides = pairs.select("statistic", F.inline(F.array(
        F.struct(F.lit("Winner").alias("outcome"), F.col("winner").alias("value"), F.col("loser").alias("other")),
        F.struct(F.lit("Loser").alias("outcome"), F.col("loser").alias("value"), F.col("winner").alias("other")))))
    keys = ["statistic", "outcome"]
    counts = sides.groupBy(*keys).agg(F.count("value").alias("players"), F.min("value").alias("minimum"), F.max("value").alias("maximum"), F.count_if(F.col("value") > F.col("other")).alias("higher"))
    middle = quantile_columns(sides.where("value is not null"), "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys).drop("n")
    every = spark.createDataFrame([(s, o) for s in SERVE_STATISTICS for o in ("Winner", "Loser")], "statistic string, outcome string")
    found = every.join(counts, keys, "left").join(middle, keys, "left").fillna(0, ["players", "higher"])
    share = F.try_divide("higher", F.sum("higher").over(Window.partitionBy("statistic")))
    return found.select(*keys, "players", "minimum", "q1", "median", "q3", "maximum", "higher", share.alias("higher_share"))


def _win_pct(wins, losses):
    return F.col(wins) * 100.0 / (F.col(wins) + F.col(losses))


def win_rate_by_height(df: DataFrame) -> DataFrame:
    p = player_rows(df).where(F.col("ht").isNotNull())
    agg = p.groupBy("tourney_level", F.col("ht").alias("height")).agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")
    )
    return agg.withColumn("pct_wins", _win_pct("wins", "losses"))


def tennis_win_rate_by_height(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of matches won at each height per tournament level."""
    return win_rate_by_height(matches(spark, base))


def tennis_win_rate_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of matches won per age band per tournament level."""
    p = player_rows(matches(spark, base)).withColumn("age_band", bin_ranges(F.floor("age"), AGE_BANDS))
    agg = p.where(F.col("age_band").isNotNull()).groupBy("tourney_level", "age_band").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")
    )
    return agg.withColumn("pct_wins", _win_pct("wins", "losses"))


def _right_left(df: DataFrame) -> DataFrame:
    h = (F.col("winner_hand"), F.col("loser_hand"))
    return df.where(((h[0] == "R") & (h[1] == "L")) | ((h[0] == "L") & (h[1] == "R")))


def tennis_hand_win_share(spark: SparkSession, base: str) -> DataFrame:
    """In right- versus left-hander matches between top-100 players: share won by each hand."""
    m = _right_left(matches(spark, base)).where((F.col("winner_rank") <= 100) & (F.col("loser_rank") <= 100))
    per = m.groupBy("year", "surface").agg(
        F.count("*").alias("matches"), F.count_if(F.col("winner_hand") == "R").alias("_r"),
        F.count_if(F.col("winner_hand") == "L").alias("_l"),
    )
    return per.select(
        "year", "surface",
        F.inline(F.array(F.struct(F.lit("right").alias("hand"), F.col("_r").alias("_w")),
                         F.struct(F.lit("left").alias("hand"), F.col("_l").alias("_w")))),
        "matches",
    ).select("year", "surface", "hand", "matches", (F.col("_w") * 100.0 / F.col("matches")).alias("win_pct"))


def tennis_hand_ztest(spark: SparkSession, base: str) -> DataFrame:
    """Two-proportion z-test per surface of right-handers' against left-handers' win share."""
    m = _right_left(matches(spark, base)).where(F.col("surface").isNotNull())
    per = m.groupBy("surface").agg(
        F.count("*").alias("n_right"), F.count_if(F.col("winner_hand") == "R").alias("x_right"),
        F.count_if(F.col("winner_hand") == "L").alias("x_left"),
    ).withColumn("n_left", F.col("n_right"))
    z = two_proportion_z("x_right", "n_right", "x_left", "n_left")
    return per.withColumn("z", z).select(
        "surface", "n_right", "n_left", "x_right", "x_left", "z", dist.normal_p_value(F.col("z")).alias("p_value")
    )


def tennis_ace_rate_by_height(spark: SparkSession, base: str) -> DataFrame:
    """Ace rate pooled over both sides per height, with the correlation and trend across heights."""
    p = player_rows(matches(spark, base)).where(
        F.col("ht").isNotNull() & F.col("ace").isNotNull() & F.col("svpt").isNotNull()
    )
    per = p.groupBy(F.col("ht").alias("height")).agg(
        F.sum("ace").cast("long").alias("aces"), F.sum("svpt").cast("long").alias("svpt")
    ).withColumn("ace_rate", F.try_divide(F.col("aces") * 100.0, F.col("svpt")))
    # One row per distinct height: the trend is fitted over this small table.
    fit = per.where(F.col("ace_rate").isNotNull()).agg(
        pearson("height", "ace_rate").alias("r"), *linear_fit("ace_rate", F.col("height").cast("double"))[:2]
    )
    return attach_row(per, fit, how="left").select("height", "aces", "svpt", "ace_rate", "r", "slope", "intercept")


def tennis_winner_height_test(spark: SparkSession, base: str, mu: float = 187.0) -> DataFrame:
    """Mean winner height, its 95% t interval and a one-sample t-test against 187 cm."""
    return one_sample_t(matches(spark, base), "winner_ht", mu)


def tennis_height_win_curve(spark: SparkSession, base: str, level: str = "G", span: float = 0.75) -> DataFrame:
    """Loess (local quadratic, tricube, span 0.75) of win percentage on height at one level."""
    pts = win_rate_by_height(matches(spark, base)).where(F.col("tourney_level") == level).select(
        "height", "pct_wins"
    )
    fitted = loess_points(pts, "height", "pct_wins", span)
    return fitted.select(F.col("height").cast("int"), "pct_wins", "fitted")


def tennis_edge_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How often the taller, older or better-ranked player wins, per tournament level."""
    m = matches(spark, base)
    attrs = [
        ("height", F.col("winner_ht"), F.col("loser_ht"), True),
        ("age", F.col("winner_age"), F.col("loser_age"), True),
        ("rank", F.col("winner_rank"), F.col("loser_rank"), False),
    ]
    longer = m.select(
        "tourney_level",
        F.inline(F.array(*[
            F.struct(
                F.lit(name).alias("attribute"),
                (w.isNotNull() & l.isNotNull() & (w != l)).alias("_ok"),
                ((w > l) if larger else (w < l)).alias("_edge_won"),
            ) for name, w, l, larger in attrs
        ])),
    ).where("_ok")
    agg = longer.groupBy("tourney_level", "attribute").agg(
        F.count("*").alias("matches"), F.count_if("_edge_won").alias("edge_wins")
    )
    return agg.withColumn("share", F.col("edge_wins") / F.col("matches"))


_BASE_SQL = """
WITH d AS (SELECT DISTINCT * FROM tennis_matches),
m AS (SELECT *, CAST(tourney_date // 10000 AS INTEGER) AS year FROM d
      WHERE score NOT IN ('Walkover', 'W/O') AND score NOT LIKE '%RET%'),
p AS (SELECT year, tourney_level, surface, winner_id AS player_id, winner_ht AS ht, winner_age AS age, TRUE AS won,
             w_ace AS ace, w_svpt AS svpt, w_1stIn AS first_in, w_bpSaved AS bp_saved, w_bpFaced AS bp_faced FROM m
      UNION ALL
      SELECT year, tourney_level, surface, loser_id, loser_ht, loser_age, FALSE,
             l_ace, l_svpt, l_1stIn, l_bpSaved, l_bpFaced FROM m),
"""

PLAYER_SEASON_STATS_SQL = _BASE_SQL + """
a AS (SELECT player_id, year, count(*) AS matches, count(*) FILTER (WHERE won) AS wins,
             sum(ace)::BIGINT AS aces, sum(svpt)::BIGINT AS svpt, sum(first_in)::BIGINT AS first_in,
             sum(bp_faced)::BIGINT AS bp_faced, sum(bp_saved)::BIGINT AS bp_saved FROM p GROUP BY 1, 2)
SELECT *, CASE WHEN svpt <> 0 THEN aces / svpt END AS ace_rate,
          CASE WHEN bp_faced <> 0 THEN bp_saved / bp_faced END AS bp_save_rate FROM a
"""

WIN_RATE_BY_HEIGHT_SQL = _BASE_SQL + """
a AS (SELECT tourney_level, ht AS height, count(*) FILTER (WHERE won) AS wins,
             count(*) FILTER (WHERE NOT won) AS losses FROM p WHERE ht IS NOT NULL GROUP BY 1, 2)
SELECT *, wins * 100.0 / (wins + losses) AS pct_wins FROM a
"""

WIN_RATE_BY_AGE_BAND_SQL = _BASE_SQL + """
b AS (SELECT *, CASE WHEN floor(age) BETWEEN 14 AND 20 THEN '14-20' WHEN floor(age) BETWEEN 21 AND 27 THEN '21-27'
                     WHEN floor(age) BETWEEN 28 AND 34 THEN '28-34' WHEN floor(age) BETWEEN 35 AND 41 THEN '35-41'
                     WHEN floor(age) BETWEEN 42 AND 48 THEN '42-48' END AS age_band FROM p),
a AS (SELECT tourney_level, age_band, count(*) FILTER (WHERE won) AS wins,
             count(*) FILTER (WHERE NOT won) AS losses FROM b WHERE age_band IS NOT NULL GROUP BY 1, 2)
SELECT *, wins * 100.0 / (wins + losses) AS pct_wins FROM a
"""

HAND_WIN_SHARE_SQL = _BASE_SQL + """
k AS (SELECT * FROM m WHERE ((winner_hand = 'R' AND loser_hand = 'L') OR (winner_hand = 'L' AND loser_hand = 'R'))
      AND winner_rank <= 100 AND loser_rank <= 100),
a AS (SELECT year, surface, count(*) AS matches, count(*) FILTER (WHERE winner_hand = 'R') AS r,
             count(*) FILTER (WHERE winner_hand = 'L') AS l FROM k GROUP BY 1, 2)
SELECT year, surface, 'right' AS hand, matches, r * 100.0 / matches AS win_pct FROM a
UNION ALL SELECT year, surface, 'left', matches, l * 100.0 / matches FROM a
"""

EDGE_OUTCOMES_SQL = _BASE_SQL + """
l AS (SELECT tourney_level, 'height' AS attribute, winner_ht > loser_ht AS edge_won FROM m
        WHERE winner_ht IS NOT NULL AND loser_ht IS NOT NULL AND winner_ht <> loser_ht
      UNION ALL SELECT tourney_level, 'age', winner_age > loser_age FROM m
        WHERE winner_age IS NOT NULL AND loser_age IS NOT NULL AND winner_age <> loser_age
      UNION ALL SELECT tourney_level, 'rank', winner_rank < loser_rank FROM m
        WHERE winner_rank IS NOT NULL AND loser_rank IS NOT NULL AND winner_rank <> loser_rank)
SELECT tourney_level, attribute, count(*) AS matches, count(*) FILTER (WHERE edge_won) AS edge_wins,
       count(*) FILTER (WHERE edge_won) / count(*) AS share FROM l GROUP BY 1, 2
"""

ACE_RATE_BY_HEIGHT_SQL = _BASE_SQL + """
a AS (SELECT ht AS height, sum(ace)::BIGINT AS aces, sum(svpt)::BIGINT AS svpt FROM p
      WHERE ht IS NOT NULL AND ace IS NOT NULL AND svpt IS NOT NULL GROUP BY 1),
b AS (SELECT *, CASE WHEN svpt <> 0 THEN aces * 100.0 / svpt END AS ace_rate FROM a),
f AS (SELECT corr(ace_rate, height) AS r, regr_slope(ace_rate, height) AS slope,
             regr_intercept(ace_rate, height) AS intercept FROM b WHERE ace_rate IS NOT NULL)
SELECT height, aces, svpt, ace_rate, r, slope, intercept FROM b, f
"""

SERVE_OUTCOMES_SQL = """
WITH m AS (SELECT DISTINCT * FROM tennis_matches WHERE score NOT IN ('Walkover', 'W/O') AND NOT contains(score, 'RET')),
p AS (SELECT unnest([
    {'statistic': 'first_serve_won', 'w': w_1stWon * 100.0::DOUBLE / nullif(w_1stIn, 0), 'l': l_1stWon * 100.0::DOUBLE / nullif(l_1stIn, 0)},
    {'statistic': 'second_serve_won', 'w': w_2ndWon * 100.0::DOUBLE / nullif(w_svpt - w_1stIn, 0), 'l': l_2ndWon * 100.0::DOUBLE / nullif(l_svpt - l_1stIn, 0)},
    {'statistic': 'break_points_faced', 'w': w_bpFaced::DOUBLE, 'l': l_bpFaced::DOUBLE},
    {'statistic': 'break_points_saved', 'w': w_bpSaved * 100.0::DOUBLE / nullif(w_bpFaced, 0), 'l': l_bpSaved * 100.0::DOUBLE / nullif(l_bpFaced, 0)}], recursive := true) FROM m),
s AS (SELECT statistic, 'Winner' AS outcome, w AS value, l AS other FROM p UNION ALL SELECT statistic, 'Loser', l, w FROM p),
a AS (SELECT statistic, outcome, count(value) AS players, min(value) AS minimum, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3, max(value) AS maximum, count(*) FILTER (WHERE value > other) AS higher FROM s GROUP BY 1, 2)
SELECT *, higher / nullif(sum(higher) OVER (PARTITION BY statistic), 0) AS higher_share FROM a
"""
