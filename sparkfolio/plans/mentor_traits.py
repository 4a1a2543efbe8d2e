"""What goes with long mentoring matches: traits, the mood of call notes, phrases, and a linear model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.text import bigrams, replace_words, shifted_sentiment
from sparkfolio.operators import gram
from sparkfolio.operators.inference import anova_by
from sparkfolio.operators.quantiles import quantile_columns
from sparkfolio.operators.summary import attach_row
from sparkfolio.plans.mentors import (
    ALIGNMENT_COLUMNS, MATCH_ID, alignment_columns, calls, cadence, interest_keywords, keyword_hits, matches, mentor_note_sentiment,
)
from sparkfolio.session import cut_lineage, load

NOTES = "Match_Support_Contact_Notes"

# Levels of mentor traits, by the values that they stand for.
EDUCATION = {
    "High School or Less": ["Some High School", "High School Graduate"],
    "Undergraduate": ["Some College", "Associate Degree", "Bachelors Degree"],
    "Graduate": ["Masters Degree", "Doctorate", "PHD", "Doctor of Medicine (MD)", "Juris Doctorate (JD)"],
}
MARITAL = {
    "Partnered": ["Married", "Partnered", "Domestic Partner", "Living w/ Significant Other"],
    "Previously Partnered": ["Divorced", "Separated", "Widowed"],
    "Single": ["Single"],
}
NOT_EMPLOYED = ["Unemployed", "Unknown", "Homemaker", "Disabled", "Student", "Retired"]
SITE_PROGRAMS = ["Site Based Plus", "Site Based Facilitated"]
TRAIT_COLUMNS = ["Program_Type", "Big_Level_of_Education", "Big_Contact_Marital_Status", "Big_Occupation", "Big_Contact_Former_Big_Little"]


def one_of(column: str, values: list[str]) -> Column:
    """Whether a text is one of ``values``, ignoring case."""
    return F.lower(column).isin([v.lower() for v in values])


def level_of(column: str, levels: dict[str, list[str]]) -> Column:
    """The level that lists a value, or null."""
    return F.coalesce(*(F.when(one_of(column, values), level) for level, values in levels.items()))


def trait_columns(rows: DataFrame) -> dict[str, Column]:
    """Traits of a match's rows, once ``alignment_columns`` are there."""
    return {
        "gender": F.col("same_gender"), "race": F.col("same_race"), "language": F.col("same_language"), "age_gap": F.col("age_gap"),
        "program": F.when(F.col("Program_Type").isin(SITE_PROGRAMS), "Site").otherwise(F.col("Program_Type")),
        "education": level_of("Big_Level_of_Education", EDUCATION), "marital": level_of("Big_Contact_Marital_Status", MARITAL),
        "employment": F.when(one_of("Big_Occupation", NOT_EMPLOYED), "Unemployed/Other").when(F.col("Big_Occupation").isNotNull(), "Employed"),
        "experience": F.when(F.coalesce(one_of("Big_Contact_Former_Big_Little", ["No"]), F.lit(True)), "No experience").otherwise("Former Big/Little"),
    }


def mentor_trait_tests(spark: SparkSession, base: str) -> DataFrame:
    """Match length by each trait of mentor and match, with an analysis of variance per trait."""
    rows = alignment_columns(load(spark, base, "mentor_calls").select(MATCH_ID, *ALIGNMENT_COLUMNS, *TRAIT_COLUMNS).distinct())
    traits = F.array(*(F.struct(F.lit(name).alias("trait"), level.alias("level")) for name, level in trait_columns(rows).items()))
    units = rows.select(MATCH_ID, "Match_Length", F.inline(traits))
    hits = keyword_hits(matches(spark, base), interest_keywords(spark, base)).select(MATCH_ID, "Match_Length", F.lit("interest").alias("trait"), "level")
    gaps = cadence(calls(spark, base)).select(MATCH_ID, "Match_Length", F.lit("cadence").alias("trait"), F.col("bin").alias("level"))
    units = units.unionByName(hits).unionByName(gaps).where("level is not null").distinct()
    return anova_by(units, "trait", "level", "Match_Length").select("trait", "level", F.col("rows").alias("matches"), F.col("mean").alias("mean_length"), "f_value", "p_value")


def notes_of_dated_matches(c: DataFrame) -> DataFrame:
    """Calls with notes, of matches whose calls all have a date."""
    undated = c.where("Completion_Date is null").select(F.col(MATCH_ID).alias("_undated")).distinct()
    return c.join(undated, F.col(MATCH_ID).eqNullSafe(F.col("_undated")), "left_anti").where(F.col(NOTES).isNotNull())


def mentor_sentiment_shift(spark: SparkSession, base: str) -> DataFrame:
    """Mood of call notes in a match's first year and later, with negated and strengthened words."""
    early = F.datediff("Completion_Date", "Match_Activation_Date") <= 365
    scored = notes_of_dated_matches(calls(spark, base)).select(MATCH_ID, F.when(early, "Early").otherwise("Late").alias("period"), shifted_sentiment(NOTES).alias("score"))
    return scored.where("score is not null").groupBy(MATCH_ID, "period").agg(
        F.count("*").alias("notes"), F.avg("score").alias("mean_sentiment"), F.stddev_samp("score").alias("sd_sentiment"))


# Template text of call notes, in the order in which it is replaced, and phrases about staff.
TEMPLATES = {"mss": "match support specialist", "match support specialist spoke with": "", "next contact in 30 days": ""}
STAFF_PHRASES = ["support specialist", "phone email", "parent guardian"]


def mentor_length_phrases(spark: SparkSession, base: str, least: int = 5) -> DataFrame:
    """Word pairs of call notes that mark long and short matches, by smoothed log odds."""
    notes = notes_of_dated_matches(calls(spark, base)).select("Match_Length", NOTES)
    notes = attach_row(notes, quantile_columns(notes, "Match_Length", {"median": 0.5}).select("median"))
    notes = notes.select(F.coalesce(F.col("Match_Length") < F.col("median"), F.lit(False)).alias("short"), bigrams(replace_words(NOTES, TEMPLATES), banned=STAFF_PHRASES).alias("found"))
    kinds = notes.agg(F.count_if(~F.col("short")).alias("longs"), F.count_if("short").alias("shorts"))
    # A plain explode would have Spark look for notes without pairs first, and so pair the words of every note twice.
    counts = notes.select("short", F.explode_outer("found").alias("bigram")).where("bigram is not null").groupBy("bigram").agg(
        F.count_if(~F.col("short")).alias("long_count"), F.count_if("short").alias("short_count")).where(F.col("long_count") + F.col("short_count") >= least)
    sums = counts.agg(F.sum(F.col("long_count") + 1).alias("long_sum"), F.sum(F.col("short_count") + 1).alias("short_sum"))
    odds = ((F.col("long_count") + 1) / F.col("long_sum")) / ((F.col("short_count") + 1) / F.col("short_sum"))
    return attach_row(attach_row(counts, sums), kinds).select(
        "bigram", "long_count", "short_count", F.try_divide("long_count", "longs").alias("long_per_note"), F.try_divide("short_count", "shorts").alias("short_per_note"), F.ln(odds).alias("log_odds"))


DRIVER_NUMBERS = ["average_cadence", "mean_sentiment"]
DRIVER_CATEGORIES = ["start_year", "program", "gender", "age_gap", "employment", "interest"]
DRIVER_COLUMNS = ["Match_Length", "Match_Activation_Date", "Program_Type", "Big_Gender", "Little_Gender", "Big_Age", "Little_Birthdate", "Big_Occupation"]


def closed_matches(spark: SparkSession, base: str) -> DataFrame:
    """Closed matches with their length and what may explain it; missing numbers are the mean, missing levels 'Unknown'.

    A match whose calls disagree in the columns used counts once for each version.
    """
    rows = alignment_columns(load(spark, base, "mentor_calls").where("Stage = 'Closed'").select(MATCH_ID, *ALIGNMENT_COLUMNS, *TRAIT_COLUMNS).dropDuplicates([MATCH_ID, *DRIVER_COLUMNS]))
    traits = trait_columns(rows)
    units = rows.select(MATCH_ID, "Match_Length", F.year("Match_Activation_Date").cast("string").alias("start_year"), *(traits[t].alias(t) for t in DRIVER_CATEGORIES[1:-1]))
    hits = keyword_hits(matches(spark, base), interest_keywords(spark, base)).select(MATCH_ID, F.col("level").alias("interest"))
    gaps = cadence(calls(spark, base)).select(MATCH_ID, "average_cadence")
    mood = mentor_note_sentiment(spark, base).select(MATCH_ID, "mean_sentiment")
    units = cut_lineage(units.join(gaps, MATCH_ID, "left").join(mood, MATCH_ID, "left").join(hits, MATCH_ID, "left").where("Match_Length is not null"))
    means = units.agg(*(F.avg(c).alias(f"_{c}") for c in DRIVER_NUMBERS))
    return attach_row(units, means).withColumns({c: F.coalesce(c, f"_{c}", F.lit(0.0)) for c in DRIVER_NUMBERS} | {c: F.coalesce(c, F.lit("Unknown")) for c in DRIVER_CATEGORIES})


def mentor_length_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Linear model of the length of closed matches, reduced by AIC to the terms that matter."""
    rows, columns, terms = cut_lineage(closed_matches(spark, base)), list(DRIVER_NUMBERS), {}
    for term in DRIVER_CATEGORIES:
        rows, levels = gram.with_indicators(rows, term)
        columns += levels
    for i, c in enumerate(columns, 1):
        terms.setdefault(c.split("=")[0], []).append(i)
    products = gram.cross_products(rows, [*columns, "Match_Length"]).get(0)
    if products is None:
        schema = "term string, level string, estimate double, std_error double, t_value double, p_value double, gvif double, n long"
        return spark.createDataFrame([], schema)
    fit = gram.Fit(products, [0, *(c for t in gram.stepwise(products, terms) for c in terms[t])])
    return gram.coefficient_table(spark, fit, products, columns).withColumn("n", F.lit(fit.n).cast("long"))
