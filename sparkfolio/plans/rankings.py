"""University ranking comparisons: cleaning, regional extremes, peers, top per country.

A university appears once per year; repeated (year, university) rows are
copies. Rank text such as ``=12`` or ``601-650`` becomes a number: the ``=``
is dropped and a range gives the floor of its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.operators.ranking import top_k_with_ties
from sparkfolio.operators.summary import attach_row, drop_repeats
from sparkfolio.session import load
from sparkfolio.sources import schemas
from sparkfolio.sources.tables import write_and_reload

# Category orders used for level numbers.
RESEARCH_LEVELS = ["Low", "Medium", "High", "Very High"]
SIZE_LEVELS = ["S", "M", "L", "XL"]


def rank_number(text: str | Column = "rank_display") -> Column:
    """'7' -> 7, '=12' -> 12, '601-650' -> 625 (floor of the midpoint); other text -> null."""
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, "^=", "")
    parts = F.split(t, "-")
    a = F.trim(parts.getItem(0)).try_cast("int")
    b = F.trim(F.try_element_at(parts, F.lit(2))).try_cast("int")
    return F.when(F.size(parts) == 2, F.floor((a + b) / 2).cast("int")).when(F.size(parts) == 1, a)


def level_of(c: str, levels: Sequence[str]) -> Column:
    """1-based position of the value in ``levels``; null when absent."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), F.col(c)).cast("int")
    return F.when(pos > 0, pos)


def rankings(spark: SparkSession, base: str) -> DataFrame:
    return drop_repeats(load(spark, base, "university_rankings"), ["year", "university"]).withColumn(
        "rank", rank_number()
    )


INGEST_COLUMNS = ["year", "university", "country", "region", "score", "rank_display", "rank", "research_output",
                  "research_level", "size", "size_level", "international_students", "faculty_count",
                  "student_faculty_ratio"]


def clean_rankings(df: DataFrame) -> DataFrame:
    """Unify labels, number ranks and category levels, and zero-fill missing counts."""
    out = drop_repeats(df, ["year", "university"]).withColumns(
        {
            "rank": rank_number(),
            "research_output": F.when(F.col("research_output") == "Very high", F.lit("Very High")).otherwise(
                F.col("research_output")
            ),
        }
    )
    out = out.withColumns(
        {"research_level": level_of("research_output", RESEARCH_LEVELS), "size_level": level_of("size", SIZE_LEVELS)}
    ).fillna(0.0, subset=["international_students", "faculty_count", "student_faculty_ratio"])
    return out.select(*INGEST_COLUMNS)


def ranking_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned ranking table (replaced on every run) and return it read back."""
    raw = load(spark, base, "university_rankings", schema=schemas.RANKINGS)
    return write_and_reload(spark, clean_rankings(raw), "rankings_clean", out_dir).select(*INGEST_COLUMNS)


def ranking_region_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean, lowest and highest score per region and year with the universities holding the extremes."""
    scored = rankings(spark, base).where(F.col("score").isNotNull())
    groups = scored.groupBy("year", "region").agg(
        F.avg("score").alias("avg_score"), F.min("score").alias("lowest"), F.max("score").alias("highest"))

    def holders(extreme: str) -> DataFrame:
        rows = scored.select(F.col("year").alias("_y"), F.col("region").alias("_r"), F.col("score").alias(extreme), F.col("university").alias(f"{extreme}_university"))
        return groups.join(rows, extreme).where((F.col("year") == F.col("_y")) & F.col("region").eqNullSafe(F.col("_r"))).drop("_y", "_r")

    # Tied holders of one group pair up; ties are few, so this stays small.
    high = holders("highest").select(F.col("year").alias("_y"), F.col("region").alias("_r"), "highest_university")
    return holders("lowest").join(high, (F.col("year") == F.col("_y")) & F.col("region").eqNullSafe(F.col("_r"))).select(
        "year", "region", "avg_score", "lowest", "lowest_university", "highest", "highest_university"
    )


def ranking_complete_universities(spark: SparkSession, base: str) -> DataFrame:
    """Universities with a rank and a score in all six years 2017-2022, with their means."""
    r = rankings(spark, base).where(
        F.col("rank_display").isNotNull() & F.col("score").isNotNull() & F.col("year").between(2017, 2022)
    )
    per = r.groupBy("university").agg(
        F.count("*").alias("_rows"), F.min("country").alias("country"),
        F.avg("rank").alias("mean_rank"), F.avg("score").alias("mean_score"),
    )
    return per.where(F.col("_rows") == 6).select("university", "country", "mean_rank", "mean_score")


def ranking_peer_comparison(
    spark: SparkSession,
    base: str,
    focus: str | None = None,
    peers: Sequence[str] | None = None,
    year: int | None = None,
    default_peers: int = 10,
) -> DataFrame:
    """Label peers better or lower than a focus university by mean rank and mean score.

    Without parameters the chosen year is the latest, the focus is that year's
    best-ranked university and the peers are the next ten.
    """
    r = rankings(spark, base).cache()
    if year is None:
        year = r.agg(F.max("year")).first()[0]
    if focus is None or peers is None:
        ordered = (
            r.where((F.col("year") == year) & F.col("rank").isNotNull())
            .orderBy(F.col("rank").asc(), F.col("university").asc())
            .select("university")
            .limit(default_peers + 1)
            .collect()
        )
        names = [row[0] for row in ordered]
        focus = focus if focus is not None else names[0]
        peers = peers if peers is not None else [n for n in names if n != focus][:default_peers]
    means = r.groupBy("university").agg(F.avg("rank").alias("average_rank"), F.avg("score").alias("average_score"))
    f = means.where(F.col("university") == focus).select(
        F.col("average_rank").alias("focus_rank"), F.col("average_score").alias("focus_score")
    )
    this_year = r.where(F.col("year") == year).select(
        F.col("university").alias("_u"), F.col("rank").alias("rank_year"), F.col("score").alias("score_year")
    )
    peers_m = means.where(F.col("university").isin(list(peers)))
    out = attach_row(peers_m, f, how="left").join(
        this_year, peers_m.university == this_year._u, "left"
    )
    return out.select(
        "university", "average_rank", "average_score",
        F.when(F.col("average_rank") <= F.col("focus_rank"), "Better Avg Rank").otherwise("Lower Avg Rank")
        .alias("rank_label"),
        F.when(F.col("average_score") >= F.col("focus_score"), "Better Avg Score").otherwise("Lower Avg Score")
        .alias("score_label"),
        "rank_year", "score_year",
    )


def ranking_top_per_country(spark: SparkSession, base: str, year: int = 2022, k: int = 5) -> DataFrame:
    """The k best-ranked universities of each country in a year, ties kept."""
    r = rankings(spark, base).where((F.col("year") == year) & F.col("rank").isNotNull())
    top = top_k_with_ties(r, "rank", k, by=["country"], descending=False, rank_name="pos")
    return top.select("country", "university", "rank", "score", "pos")


def ranking_rank_change(spark: SparkSession, base: str) -> DataFrame:
    """Change of numeric rank against the university's previous ranked year (positive = moved up)."""
    r = rankings(spark, base).where(F.col("rank").isNotNull())
    w = Window.partitionBy("university").orderBy("year")
    return r.select(
        "university", "year", "rank", F.lag("year").over(w).alias("prev_year"),
        (F.lag("rank").over(w) - F.col("rank")).cast("int").alias("change"),
    )


def ranking_country_summary(spark: SparkSession, base: str) -> DataFrame:
    """Universities, scored count, score mean and sd, public count and mean staff ratio per country and year."""
    r = rankings(spark, base)
    return r.groupBy("country", "year").agg(
        F.count("*").alias("universities"), F.count("score").alias("scored"), F.avg("score").alias("mean_score"),
        F.stddev_samp("score").alias("sd_score"), F.count_if(F.col("type") == "Public").alias("public"),
        F.avg("student_faculty_ratio").alias("mean_ratio"),
    )


_BASE_SQL = """
WITH d AS (SELECT DISTINCT ON (year, university) * FROM university_rankings),
r AS (SELECT *, CASE WHEN len(string_split(regexp_replace(rank_display, '^=', ''), '-')) = 2
     THEN CAST(floor((TRY_CAST(trim(string_split(regexp_replace(rank_display, '^=', ''), '-')[1]) AS INTEGER)
                     + TRY_CAST(trim(string_split(regexp_replace(rank_display, '^=', ''), '-')[2]) AS INTEGER)) / 2) AS INTEGER)
     ELSE TRY_CAST(trim(regexp_replace(rank_display, '^=', '')) AS INTEGER) END AS rank FROM d),
"""

REGION_SCORES_SQL = _BASE_SQL + """
s AS (SELECT * FROM r WHERE score IS NOT NULL),
g AS (SELECT year, region, avg(score) AS avg_score, min(score) AS lowest, max(score) AS highest FROM s GROUP BY 1, 2)
SELECT g.year, g.region, g.avg_score, g.lowest, lo.university AS lowest_university, g.highest,
       hi.university AS highest_university
FROM g JOIN s lo ON lo.year = g.year AND lo.region IS NOT DISTINCT FROM g.region AND lo.score = g.lowest
       JOIN s hi ON hi.year = g.year AND hi.region IS NOT DISTINCT FROM g.region AND hi.score = g.highest
"""

COMPLETE_UNIVERSITIES_SQL = _BASE_SQL + """
s AS (SELECT * FROM r WHERE rank_display IS NOT NULL AND score IS NOT NULL AND year BETWEEN 2017 AND 2022)
SELECT university, min(country) AS country, avg(rank) AS mean_rank, avg(score) AS mean_score
FROM s GROUP BY 1 HAVING count(*) = 6
"""

TOP_PER_COUNTRY_SQL = _BASE_SQL + """
s AS (SELECT country, university, rank, score,
             CAST(rank() OVER (PARTITION BY country ORDER BY rank) AS INTEGER) AS pos
      FROM r WHERE year = 2022 AND rank IS NOT NULL)
SELECT * FROM s WHERE pos <= 5
"""

RANK_CHANGE_SQL = _BASE_SQL + """
s AS (SELECT * FROM r WHERE rank IS NOT NULL)
SELECT university, year, rank, lag(year) OVER w AS prev_year, CAST(lag(rank) OVER w - rank AS INTEGER) AS change
FROM s WINDOW w AS (PARTITION BY university ORDER BY year)
"""

COUNTRY_SUMMARY_SQL = _BASE_SQL + """
x AS (SELECT 1)
SELECT country, year, count(*) AS universities, count(score) AS scored, avg(score) AS mean_score,
       stddev_samp(score) AS sd_score, count(*) FILTER (WHERE type = 'Public') AS public,
       avg(student_faculty_ratio) AS mean_ratio
FROM r GROUP BY 1, 2
"""
