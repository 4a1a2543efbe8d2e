"""Mentoring match dynamics: survival, call cadence, alignment, distance and note text.

The contact log has one row per support call, denormalised with its match.
Exact repeated rows are dropped first. Match-level analyses take one row per
``Match_ID_18Char`` with its match columns (constant within a match).

Calls per match are very skewed, so per-match statistics are written as
aggregations (which combine map-side) rather than windows over a match's
calls; the one ordered analysis (first and last notes) uses a limited window,
which keeps only a few rows per match per task before the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.functions.columns import bin_ranges, completed_years, round_half_even
from sparkfolio.functions.text import bigrams, first_pattern, split_list, text_sentiment
from sparkfolio.operators.geo import centroids, haversine_km
from sparkfolio.operators.inference import anova_tukey, correlation_test, kaplan_meier
from sparkfolio.operators.joins import exists_flag
from sparkfolio.operators.quantiles import quantile_columns
from sparkfolio.operators.ranking import top_k_with_ties
from sparkfolio.operators.summary import attach_row, drop_repeats
from sparkfolio.session import load, output_root
from sparkfolio.sources.ingest import typed_by_name
from sparkfolio.sources.tables import write_table

MATCH_ID = "Match_ID_18Char"
CALL_COLUMNS = ["Completion_Date", "Match_Support_Contact_Notes"]

# Extra interest keywords beside the interest vocabulary.
EXTRA_KEYWORDS = ["sports", "outdoors", "outdoor", "active", "art", "arts", "craft", "crafts"]

# Interest items that carry no interest.
EMPTY_INTERESTS = ["none", "other"]

CADENCE_BINS = [
    ("< 25", None, 25, False, False), ("[25, 50)", 25, 50, True, False), ("[50, 75)", 50, 75, True, False),
    ("[75, 100)", 75, 100, True, False), (">= 100", 100, None, True, False),
]

AGE_GAP_BINS = [
    ("5 or younger", None, 5, False, True), ("6-10", 6, 10, True, True), ("11-15", 11, 15, True, True),
    ("16-20", 16, 20, True, True), ("21-25", 21, 25, True, True), ("25 or older", 25, None, False, False),
]

# Column typing rules for the raw contact log, matched on the column name.
TYPING_RULES = [
    (r"(Date|Birthdate)$", "date"),
    (r"^Match_Length$", "double"),
    (r"^Big_Age$", "int"),
    (r".*", "string"),
]


def calls(spark: SparkSession, base: str) -> DataFrame:
    """Support calls with exact repeats removed."""
    return drop_repeats(load(spark, base, "mentor_calls"))


def match_rows(c: DataFrame) -> DataFrame:
    """One row per match with its match-level columns."""
    cols = [x for x in c.columns if x not in CALL_COLUMNS and x != MATCH_ID]
    return c.groupBy(MATCH_ID).agg(*[F.max(x).alias(x) for x in cols])


def matches(spark: SparkSession, base: str) -> DataFrame:
    return match_rows(calls(spark, base))


# --- ingest ----------------------------------------------------------------------


MATCH_TABLE_COLUMNS = [MATCH_ID, "Stage", "Program_Type", "Match_Activation_Date", "Closure_Reason", "Match_Length",
                       "Big_Age", "Little_Birthdate"]


def mentor_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Type columns by name, drop repeats, quarantine calls before activation, write match and call tables."""
    raw = typed_by_name(load(spark, base, "mentor_calls"), TYPING_RULES)
    c = drop_repeats(raw)
    bad = F.col("Completion_Date") < F.col("Match_Activation_Date")
    quarantine = c.where(bad).withColumn("reason", F.lit("call before match activation"))
    kept = c.where(~bad | F.col("Completion_Date").isNull() | F.col("Match_Activation_Date").isNull())
    match_table = kept.groupBy(MATCH_ID).agg(
        *[F.max(x).alias(x) for x in MATCH_TABLE_COLUMNS[1:]], F.count("*").alias("calls")
    )
    root = output_root(spark, out_dir)
    write_table(quarantine, os.path.join(root, "mentor_quarantine"))
    write_table(kept, os.path.join(root, "mentor_call_table"))
    path = os.path.join(root, "mentor_match_table")
    write_table(match_table, path)
    return spark.read.parquet(path).select(*MATCH_TABLE_COLUMNS, "calls")


# --- match-level statistics ---------------------------------------------------------


def mentor_match_survival(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier survival of matches over match length, overall and per program type."""
    m = matches(spark, base).select(
        F.col("Match_Length").alias("time"), (F.col("Stage") == "Closed").cast("int").alias("event"),
        F.inline(F.array(F.struct(F.lit("All").alias("group")), F.struct(F.col("Program_Type").alias("group")))),
    ).where(F.col("time").isNotNull())
    return kaplan_meier(m, "time", "event", "group")


def cadence(c: DataFrame) -> DataFrame:
    """Per match: early, late and overall mean gap between calls, call count and first-call delay.

    Calls are first reduced to one row per match and call date (with the
    number of calls that day): a same-day call adds a gap of 0, so only the
    first call of a date has a non-zero gap. The ordered step (previous call
    date) then runs over distinct dates, which the calendar bounds, however
    many calls a match has. Activation and length are those of the match's
    earliest call, for all its calls.
    """
    per_day = c.groupBy(MATCH_ID, F.col("Completion_Date").alias("_d")).agg(
        F.count("*").alias("_k"), F.min(F.struct(F.col("Match_Activation_Date").alias("act"), F.col("Match_Length").alias("length"))).alias("_call")
    )
    w = Window.partitionBy(MATCH_ID).orderBy("_d")
    whole = Window.partitionBy(MATCH_ID)
    days = per_day.withColumn("_match", F.first("_call").over(w)).withColumns(
        {
            "_gap": F.coalesce(F.datediff("_d", F.lag("_d").over(w)), F.datediff("_d", F.col("_match.act"))),
            "_early": F.datediff("_d", F.col("_match.act")) <= 365,
            "_undated": F.max(F.col("_d").isNull().cast("int")).over(whole),
        }
    ).where(F.col("_undated") == 0)
    per = days.groupBy(MATCH_ID).agg(
        F.sum("_k").alias("total_calls"), F.sum(F.when(F.col("_early"), F.col("_k")).otherwise(0)).alias("_n_early"),
        F.sum(F.when(F.col("_early"), F.col("_gap")).otherwise(0)).alias("_gap_early"),
        F.sum(F.when(~F.col("_early"), F.col("_gap")).otherwise(0)).alias("_gap_late"),
        F.sum("_gap").alias("_gap_all"), F.min_by("_gap", "_d").alias("first_call_delay"),
        F.first("_match.length").alias("Match_Length"),
    )
    n_late = F.col("total_calls") - F.col("_n_early")
    early_c = F.when(F.col("_n_early") > 0, F.col("_gap_early") / F.col("_n_early"))
    late_c = F.when(n_late > 0, F.col("_gap_late") / n_late)
    avg_c = F.col("_gap_all") / F.col("total_calls")
    out = per.select(
        MATCH_ID,
        round_half_even(early_c, 2).alias("early_cadence"), round_half_even(late_c, 2).alias("late_cadence"),
        round_half_even(avg_c, 2).alias("average_cadence"), F.col("total_calls").cast("long").alias("total_calls"),
        F.col("first_call_delay").cast("int").alias("first_call_delay"), "Match_Length",
    )
    return out.withColumn("bin", bin_ranges("average_cadence", CADENCE_BINS))


def mentor_call_cadence(spark: SparkSession, base: str) -> DataFrame:
    """Mean days between calls, early (first year) and late, per match; matches with undated calls dropped."""
    return cadence(calls(spark, base))


def mentor_start_year_anova(spark: SparkSession, base: str, exclude=(2023, 2024)) -> DataFrame:
    """One-way ANOVA of match length across activation years, with Tukey HSD pairs."""
    m = matches(spark, base).withColumn("_year", F.year("Match_Activation_Date")).where(
        ~F.col("_year").isin(list(exclude))
    )
    return anova_tukey(m, "_year", "Match_Length")


def mentor_activation_year_summary(spark: SparkSession, base: str) -> DataFrame:
    """Matches started per activation year, still active, and the active share (2 decimals)."""
    m = matches(spark, base)
    agg = m.groupBy(F.year("Match_Activation_Date").alias("year")).agg(
        F.count("*").alias("total"), F.count_if(F.col("Stage") == "Active").alias("active")
    )
    return agg.withColumn("share_active", round_half_even(F.col("active") / F.col("total"), 2))


# Groups of closure reasons by how the reason starts.
CLOSURE_GROUPS = {"Volunteer": "Volunteer Issues", "Child": "Child Issues", "Agency": "Agency Issues", "COVID": "COVID", "Successful": "Successful Closure"}

# Kinds of issue by a pattern in the reason; the first that matches counts.
CLOSURE_ISSUES = {
    "Feels incompatible": "Incompatibility", "Lost contact": "Lost Contact", "COVID": "COVID", "Unrealistic": "Unrealistic Expectations",
    "Time constraint": "Time Constraint", "Infraction": "Policy Violation", "Concern with Volunteer": "Child Safety", "Lost interest": "Lost Interest",
    "Moved": "Moved (Within/Out of Area)", "program": "Program Challenges", "partnership": "Changed Partnership", "Health|Deceased": "Health-related",
    "Changed|changed": "Environment Change", "Graduated": "Graduated", "Severity": "Adversity",
}


def mentor_closure_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Matches per closure reason, grouped by whose issue it was and by kind of issue."""
    reason = F.col("Closure_Reason")
    pairs = load(spark, base, "mentor_calls").select(MATCH_ID, reason).where(reason.isNotNull() & ~reason.startswith("Changing")).distinct()
    group = first_pattern(reason, {f"^{start}": name for start, name in CLOSURE_GROUPS.items()}, reason)
    issue = F.when(group.endswith(" Issues") & reason.rlike("^(Volunteer|Child|Agency)"), first_pattern(reason, CLOSURE_ISSUES, reason)).otherwise(group)
    return pairs.groupBy(group.alias("reason_group"), issue.alias("issue")).agg(F.count("*").alias("matches"))


def mentor_home_map(spark: SparkSession, base: str) -> DataFrame:
    """Block-group outlines with the number of mentors and children who live there."""
    homes = load(spark, base, "mentor_calls").select(MATCH_ID, F.inline(F.array(
        F.struct(F.lit("mentor").alias("who"), F.col("Big_Home_Census_Block_Group").alias("GEOID20")),
        F.struct(F.lit("child").alias("who"), F.col("Little_Mailing_Address_Census_Block_Group").alias("GEOID20")),
    ))).where(F.col("GEOID20").isNotNull() & F.col(MATCH_ID).isNotNull()).distinct()
    people = homes.groupBy("GEOID20").agg(F.count_if(F.col("who") == "mentor").alias("mentors"), F.count_if(F.col("who") == "child").alias("children"))
    outlines = exists_flag(load(spark, base, "block_groups").select("GEOID20", "piece", "seq", "lon", "lat"), people, "GEOID20", "has_match")
    return outlines.select(
        "GEOID20", "piece", "seq", "lon", "lat", F.coalesce("mentors", F.lit(0)).alias("mentors"), F.coalesce("children", F.lit(0)).alias("children"),
        F.when(F.col("has_match"), "yes").otherwise("no").alias("has_match"),
    )


def mentor_age_length_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation test of mentor age against match length, with a Fisher interval."""
    return correlation_test(matches(spark, base), "Big_Age", "Match_Length")


ALIGNMENT_COLUMNS = ["Big_Gender", "Little_Gender", "Big_Race_Ethnicity", "Little_Participant_Race_Ethnicity", "Big_Languages",
                     "Little_Contact_Languages_Spoken", "Big_Age", "Little_Birthdate", "Match_Activation_Date", "Match_Length"]


def alignment_columns(m: DataFrame) -> DataFrame:
    """Same/Different alignment of gender, race and language, and the age-gap band."""
    def gender(c):
        return F.when(F.col(c).isin("Male", "Female"), F.col(c)).otherwise("Gender Diverse")

    def usable_race(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "Prefer not to say")

    race_ok = usable_race("Big_Race_Ethnicity") & usable_race("Little_Participant_Race_Ethnicity")
    race_same = F.arrays_overlap(split_list("Big_Race_Ethnicity"), split_list("Little_Participant_Race_Ethnicity"))
    english = F.lit("English")
    big_lang = F.coalesce(F.col("Big_Languages"), english)
    little_lang = F.coalesce(F.col("Little_Contact_Languages_Spoken"), english)
    lang_same = (F.lower(F.trim(big_lang)) == "no preference") | F.arrays_overlap(
        split_list(big_lang), split_list(little_lang)
    )
    little_age = completed_years("Little_Birthdate", "Match_Activation_Date")
    gap = F.col("Big_Age") - little_age

    def same(c):
        return F.when(c, F.lit("Same")).otherwise(F.lit("Different"))

    return m.withColumns(
        {
            "same_gender": same(gender("Big_Gender") == gender("Little_Gender")),
            "same_race": F.when(race_ok, same(F.coalesce(race_same, F.lit(False)))),
            "same_language": same(F.coalesce(lang_same, F.lit(False))),
            "little_age": little_age,
            "age_gap": bin_ranges(gap, AGE_GAP_BINS),
        }
    )


def mentor_alignment_length(spark: SparkSession, base: str) -> DataFrame:
    """Match length (count, mean, median) by gender, race and language alignment and by age gap.

    A match whose calls disagree in these columns counts once for each version.
    """
    a = alignment_columns(load(spark, base, "mentor_calls").select(MATCH_ID, *ALIGNMENT_COLUMNS).distinct())
    longer = a.select(
        "Match_Length",
        F.inline(F.array(
            F.struct(F.lit("gender").alias("dimension"), F.col("same_gender").alias("value")),
            F.struct(F.lit("race").alias("dimension"), F.col("same_race").alias("value")),
            F.struct(F.lit("language").alias("dimension"), F.col("same_language").alias("value")),
            F.struct(F.lit("age_gap").alias("dimension"), F.col("age_gap").alias("value")),
        )),
    ).where(F.col("value").isNotNull())
    stats = longer.groupBy("dimension", "value").agg(
        F.count("*").alias("matches"), F.avg("Match_Length").alias("mean_length")
    )
    med = quantile_columns(longer, "Match_Length", {"median_length": 0.5}, by=["dimension", "value"]).drop("n")
    return stats.join(med, ["dimension", "value"], "left")


# --- interests and text ----------------------------------------------------------


def interest_items(c: DataFrame) -> DataFrame:
    """(side, item, Match_ID) for each interest named in the delimited interest lists."""
    def items(col):
        text = F.lower(F.regexp_replace(F.col(col), "/", "; "))
        return F.transform(F.split(text, ";"), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))

    longer = c.select(
        MATCH_ID,
        F.inline(F.array(
            F.struct(F.lit("big").alias("side"), items("Big_Contact_Interest_Finder_Hobbies").alias("_items")),
            F.struct(F.lit("little").alias("side"), items("Little_Contact_Interest_Finder_Hobbies").alias("_items")),
        )),
    ).where(F.col("_items").isNotNull())
    return longer.select(MATCH_ID, "side", F.explode("_items").alias("item")).where(
        (F.col("item") != "") & ~F.col("item").isin(EMPTY_INTERESTS)
    )


def mentor_interest_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct interest items per side with the number of matches naming each."""
    items = interest_items(load(spark, base, "mentor_calls"))
    return items.groupBy("side", "item").agg(F.count_distinct(MATCH_ID).alias("matches"))


def rationale_bigrams(m: DataFrame) -> DataFrame:
    """(Match_ID, bigram) rows, one per occurrence in the match rationale."""
    return m.where(F.col("Rationale_for_Match").isNotNull()).select(
        MATCH_ID, "Match_Length", F.explode(bigrams("Rationale_for_Match")).alias("bigram")
    )


def mentor_rationale_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each cleaned word pair in each match rationale."""
    return rationale_bigrams(matches(spark, base)).groupBy(MATCH_ID, "bigram").agg(F.count("*").alias("n"))


def mentor_top_note_bigrams(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The 20 commonest note bigrams per program type (ties kept), with occurrences per note."""
    notes = calls(spark, base).where(F.col("Match_Support_Contact_Notes").isNotNull())
    per_type = notes.groupBy("Program_Type").agg(F.count("*").alias("_notes"))
    occ = notes.select("Program_Type", F.explode(bigrams("Match_Support_Contact_Notes")).alias("bigram")).groupBy(
        "Program_Type", "bigram"
    ).agg(F.count("*").alias("occurrences"))
    top = top_k_with_ties(occ, "occurrences", k, by=["Program_Type"])
    # One row per program type: a small table.
    return top.join(F.broadcast(per_type), "Program_Type").select(
        "Program_Type", "bigram", "occurrences", (F.col("occurrences") / F.col("_notes")).alias("per_note"), "rank"
    )


def mentor_bigram_outcome(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Mean match length over occurrences of the ten commonest rationale bigrams (ties kept)."""
    occ = rationale_bigrams(matches(spark, base)).groupBy("bigram").agg(
        F.count("*").alias("occurrences"), F.avg("Match_Length").alias("mean_length")
    )
    return top_k_with_ties(occ, "occurrences", k).select("bigram", "occurrences", "mean_length")


def interest_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The interest vocabulary plus the extra keywords, in lower case: rows (keyword)."""
    extra = spark.createDataFrame([(k,) for k in EXTRA_KEYWORDS], "keyword string")
    items = interest_items(load(spark, base, "mentor_calls")).select(F.lower("item").alias("keyword"))
    return items.union(extra).where("keyword <> ''").distinct()


def keyword_hits(m: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per match with a rationale: bigram occurrences containing any keyword, and Few/Many.

    Each distinct bigram is cut into its parts of every keyword length, which join the
    keywords by equality, so the vocabulary may have any size.
    """
    bg = rationale_bigrams(m)
    lengths = F.array(*[F.lit(r[0]) for r in keywords.select(F.length("keyword")).distinct().collect()]).cast("array<int>")
    size = F.length("bigram")
    parts = F.flatten(F.transform(
        F.filter(lengths, lambda n: n <= size),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.substring(F.lower("bigram"), i, n)),
    ))
    named = bg.select("bigram").distinct().select("bigram", F.explode(F.array_distinct(parts)).alias("keyword"))
    named = named.join(keywords, "keyword", "left_semi").select("bigram").distinct().withColumn("_named", F.lit(True))
    bg = bg.join(named, "bigram", "left").withColumn("_hit", F.col("_named").isNotNull())
    hits = bg.groupBy(MATCH_ID).agg(F.count_if("_hit").alias("hits"))
    with_text = m.where(F.col("Rationale_for_Match").isNotNull()).select(MATCH_ID, "Match_Length")
    out = with_text.join(hits, MATCH_ID, "left").withColumn("hits", F.coalesce(F.col("hits"), F.lit(0)).cast("long"))
    return out.select(
        MATCH_ID, "hits", F.when(F.col("hits") <= 2, "Few").otherwise("Many").alias("level"), "Match_Length"
    )


def mentor_interest_keyword_hits(spark: SparkSession, base: str) -> DataFrame:
    """Rationale bigrams that mention an interest keyword per match, labelled Few (0-2) or Many."""
    return keyword_hits(matches(spark, base), interest_keywords(spark, base))


def _dated_notes(spark: SparkSession, base: str) -> DataFrame:
    return calls(spark, base).where(
        F.col("Match_Support_Contact_Notes").isNotNull() & F.col("Completion_Date").isNotNull()
    )


def mentor_note_log_odds(spark: SparkSession, base: str, min_count: int = 5) -> DataFrame:
    """Smoothed log odds of each note bigram in a match's first year versus later."""
    n = _dated_notes(spark, base)
    early = F.datediff("Completion_Date", "Match_Activation_Date") <= 365
    bg = n.select(early.alias("_early"), F.explode(bigrams("Match_Support_Contact_Notes")).alias("bigram"))
    counts = bg.groupBy("bigram").agg(
        F.count_if("_early").alias("early"), F.count_if(~F.col("_early")).alias("late")
    ).where(F.col("early") + F.col("late") >= min_count)
    totals = counts.agg(F.sum(F.col("early") + 1).alias("_sa"), F.sum(F.col("late") + 1).alias("_sb"))
    out = attach_row(counts, totals)
    lo = F.ln(((F.col("early") + 1) / F.col("_sa")) / ((F.col("late") + 1) / F.col("_sb")))
    return out.select("bigram", "early", "late", lo.alias("log_odds"))


def note_sentiment(c: DataFrame) -> DataFrame:
    return c.where(F.col("Match_Support_Contact_Notes").isNotNull()).withColumn(
        "sentiment", text_sentiment("Match_Support_Contact_Notes")
    )


def mentor_note_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon sentiment of each note, averaged per match, with the match's program type."""
    s = note_sentiment(calls(spark, base))
    return s.groupBy(MATCH_ID).agg(
        F.max("Program_Type").alias("Program_Type"), F.count("*").alias("notes"),
        F.avg("sentiment").alias("mean_sentiment"),
    ).select(MATCH_ID, "Program_Type", "notes", "mean_sentiment")


def mentor_first_last_sentiment(spark: SparkSession, base: str, n: int = 3, min_calls: int = 6) -> DataFrame:
    """Mean note sentiment over the first three and last three dated notes of matches with over six."""
    s = note_sentiment(_dated_notes(spark, base))
    counts = s.groupBy(MATCH_ID).agg(F.count("*").alias("_calls")).where(F.col("_calls") > min_calls)
    order = [F.col("Completion_Date"), F.col("Match_Support_Contact_Notes")]
    first = Window.partitionBy(MATCH_ID).orderBy(*[o.asc() for o in order])
    last = Window.partitionBy(MATCH_ID).orderBy(*[o.desc() for o in order])
    head = s.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= n).withColumn("which", F.lit("First 3"))
    tail = s.withColumn("_rn", F.row_number().over(last)).where(F.col("_rn") <= n).withColumn("which", F.lit("Last 3"))
    both = head.unionByName(tail).join(counts, MATCH_ID, "left_semi")
    return both.groupBy("which").agg(
        F.count_distinct(MATCH_ID).alias("matches"), F.avg("sentiment").alias("mean_sentiment")
    )


def note_terms(c: DataFrame) -> DataFrame:
    notes = c.where(F.col("Match_Support_Contact_Notes").isNotNull())
    return notes.select(MATCH_ID, "Completion_Date", F.explode(bigrams("Match_Support_Contact_Notes")).alias("bigram"))


def mentor_note_term_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Bigram counts per match and call date (null date kept as its own value)."""
    return note_terms(calls(spark, base)).groupBy(MATCH_ID, "Completion_Date", "bigram").agg(F.count("*").alias("n"))


# --- geometry and the feature table ------------------------------------------------------


def mentor_match_distance(spark: SparkSession, base: str) -> DataFrame:
    """Great-circle distance between the mentor's and the child's block-group centroids."""
    return match_distance(matches(spark, base), load(spark, base, "block_groups"))


def match_distance(m: DataFrame, shapes: DataFrame) -> DataFrame:
    cent = centroids(drop_repeats(shapes, ["GEOID20", "piece", "seq"]))
    big = cent.select(F.col("GEOID20").alias("_bg"), F.col("lon").alias("_blon"), F.col("lat").alias("_blat"))
    little = cent.select(F.col("GEOID20").alias("_lg"), F.col("lon").alias("_llon"), F.col("lat").alias("_llat"))
    pairs = m.select(
        MATCH_ID, F.col("Big_Home_Census_Block_Group").alias("big_bg"),
        F.col("Little_Mailing_Address_Census_Block_Group").alias("little_bg"),
    )
    j = pairs.join(big, pairs.big_bg == big._bg, "left").join(little, pairs.little_bg == little._lg, "left")
    return j.select(
        MATCH_ID, "big_bg", "little_bg", haversine_km("_blon", "_blat", "_llon", "_llat").alias("distance_km")
    )


FEATURE_SCHEMA = (
    f"{MATCH_ID} string, Program_Type string, Stage string, Match_Length double, Big_Age int, little_age int, "
    "same_gender string, same_race string, same_language string, total_calls bigint, average_cadence double, "
    "distance_km double, interest_hits bigint"
)


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    c = calls(spark, base).cache()
    m = match_rows(c).cache()
    a = alignment_columns(m).select(
        MATCH_ID, "Program_Type", "Stage", "Match_Length", "Big_Age", "little_age", "same_gender", "same_race",
        "same_language",
    )
    cad = cadence(c).select(MATCH_ID, "total_calls", "average_cadence")
    dist_ = match_distance(m, load(spark, base, "block_groups")).select(MATCH_ID, "distance_km")
    hits = keyword_hits(m, interest_keywords(spark, base)).select(MATCH_ID, F.col("hits").alias("interest_hits"))
    return a.join(cad, MATCH_ID, "left").join(dist_, MATCH_ID, "left").join(hits, MATCH_ID, "left")


def mentor_feature_table(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One modelling row per match, written as a headed CSV with NA for nulls and read back."""
    path = os.path.join(output_root(spark, out_dir), "mentor_features_csv")
    ft = feature_table(spark, base)
    ft.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)
    return spark.read.schema(FEATURE_SCHEMA).option("header", True).option("nullValue", "NA").csv(path)


def mentor_censored_regression(spark: SparkSession, base: str) -> DataFrame:
    """Tobit regression of match length; active matches are right-censored at their current length."""
    from sparkfolio.operators.models import tobit_right_censored

    m = matches(spark, base).where(
        F.col("Match_Length").isNotNull() & F.col("Big_Age").isNotNull() & F.col("Program_Type").isNotNull()
    )
    types = [r[0] for r in m.select("Program_Type").distinct().orderBy("Program_Type").collect()]
    dummies = {f"Program_Type[{t}]": (F.col("Program_Type") == t).cast("double") for t in types if t != "Community"}
    d = m.select(
        F.col("Match_Length").cast("double").alias("y"), (F.col("Stage") == "Active").alias("censored"),
        F.col("Big_Age").cast("double").alias("Big_Age"), *[v.alias(k) for k, v in dummies.items()],
    )
    return tobit_right_censored(d, "y", "censored", ["Big_Age", *dummies])


_CALLS_SQL = """
WITH c AS (SELECT DISTINCT * FROM mentor_calls),
"""

_MATCHES_SQL = _CALLS_SQL + """
m AS (SELECT Match_ID_18Char, max(Stage) AS Stage, max(Program_Type) AS Program_Type,
        max(Match_Activation_Date) AS Match_Activation_Date, max(Match_Length) AS Match_Length,
        max(Big_Age) AS Big_Age, max(Little_Birthdate) AS Little_Birthdate,
        max(Big_Gender) AS Big_Gender, max(Little_Gender) AS Little_Gender,
        max(Big_Race_Ethnicity) AS Big_Race_Ethnicity,
        max(Little_Participant_Race_Ethnicity) AS Little_Participant_Race_Ethnicity,
        max(Big_Languages) AS Big_Languages, max(Little_Contact_Languages_Spoken) AS Little_Contact_Languages_Spoken,
        max(Rationale_for_Match) AS Rationale_for_Match
      FROM c GROUP BY 1),
"""

ACTIVATION_YEAR_SUMMARY_SQL = _MATCHES_SQL + """
x AS (SELECT 1)
SELECT year(Match_Activation_Date)::INTEGER AS year, count(*) AS total,
       count(*) FILTER (WHERE Stage = 'Active') AS active,
       round_even(count(*) FILTER (WHERE Stage = 'Active') * 100.0 / count(*), 0) / 100.0 AS share_active
FROM m GROUP BY 1
"""

CALL_CADENCE_SQL = _CALLS_SQL + """
ok AS (SELECT Match_ID_18Char FROM c GROUP BY 1 HAVING count(*) FILTER (WHERE Completion_Date IS NULL) = 0),
f AS (SELECT DISTINCT ON (Match_ID_18Char) Match_ID_18Char, Match_Activation_Date, Match_Length FROM c JOIN ok USING (Match_ID_18Char)
      ORDER BY Match_ID_18Char, Completion_Date, Match_Activation_Date, Match_Length),
g AS (SELECT c.Match_ID_18Char, c.Completion_Date AS d, f.Match_Activation_Date AS a, f.Match_Length,
        coalesce(date_diff('day', lag(c.Completion_Date) OVER (PARTITION BY c.Match_ID_18Char ORDER BY c.Completion_Date),
                           c.Completion_Date),
                 date_diff('day', f.Match_Activation_Date, c.Completion_Date)) AS gap,
        date_diff('day', f.Match_Activation_Date, c.Completion_Date) <= 365 AS early,
        row_number() OVER (PARTITION BY c.Match_ID_18Char ORDER BY c.Completion_Date) AS rn
      FROM c JOIN f USING (Match_ID_18Char)),
s AS (SELECT Match_ID_18Char,
        round_even(avg(gap) FILTER (WHERE early) * 100, 0) / 100 AS early_cadence,
        round_even(avg(gap) FILTER (WHERE NOT early) * 100, 0) / 100 AS late_cadence,
        round_even(avg(gap) * 100, 0) / 100 AS average_cadence,
        count(*) AS total_calls, (max(gap) FILTER (WHERE rn = 1))::INTEGER AS first_call_delay,
        max(Match_Length) AS Match_Length
      FROM g GROUP BY 1)
SELECT *, CASE WHEN average_cadence < 25 THEN '< 25' WHEN average_cadence < 50 THEN '[25, 50)'
               WHEN average_cadence < 75 THEN '[50, 75)' WHEN average_cadence < 100 THEN '[75, 100)'
               WHEN average_cadence >= 100 THEN '>= 100' END AS bin
FROM s
"""

INTEREST_VOCABULARY_SQL = """
WITH l AS (SELECT Match_ID_18Char, 'big' AS side,
                  string_split(lower(replace(Big_Contact_Interest_Finder_Hobbies, '/', '; ')), ';') AS items
           FROM mentor_calls WHERE Big_Contact_Interest_Finder_Hobbies IS NOT NULL
           UNION ALL
           SELECT Match_ID_18Char, 'little',
                  string_split(lower(replace(Little_Contact_Interest_Finder_Hobbies, '/', '; ')), ';')
           FROM mentor_calls WHERE Little_Contact_Interest_Finder_Hobbies IS NOT NULL),
i AS (SELECT Match_ID_18Char, side, regexp_replace(unnest(items), '^\\s+|\\s+$', '', 'g') AS item FROM l)
SELECT side, item, count(DISTINCT Match_ID_18Char) AS matches FROM i
WHERE item <> '' AND item NOT IN ('none', 'other') GROUP BY 1, 2
"""

_TOKENS = "list_filter(regexp_split_to_array(regexp_replace(lower({t}), '[^\\p{{L}}\\p{{N}}'']', ' ', 'g'), '\\s+'), lambda x: x <> '')"

_STOP = "['a', 'an', 'and', 'the', 'to', 'of', 'in', 'on', 'at', 'for', 'with', 'then', 'about', 'is', 'was', 'big', 'little', 'match']"


def _bigram_sql(text: str) -> str:
    toks = _TOKENS.format(t=text)
    return (
        f"list_transform(list_filter(list_zip(({toks})[1:-2], ({toks})[2:]), "
        f"lambda p: NOT list_contains({_STOP}, p[1]) AND NOT list_contains({_STOP}, p[2]) "
        f"AND NOT regexp_matches(p[1], '[0-9]') AND NOT regexp_matches(p[2], '[0-9]')), lambda p: p[1] || ' ' || p[2])"
    )


RATIONALE_BIGRAMS_SQL = _MATCHES_SQL + f"""
b AS (SELECT Match_ID_18Char, unnest({_bigram_sql('Rationale_for_Match')}) AS bigram FROM m
      WHERE Rationale_for_Match IS NOT NULL)
SELECT Match_ID_18Char, bigram, count(*) AS n FROM b GROUP BY 1, 2
"""

TOP_NOTE_BIGRAMS_SQL = _CALLS_SQL + f"""
n AS (SELECT * FROM c WHERE Match_Support_Contact_Notes IS NOT NULL),
t AS (SELECT Program_Type, count(*) AS notes FROM n GROUP BY 1),
b AS (SELECT Program_Type, unnest({_bigram_sql('Match_Support_Contact_Notes')}) AS bigram FROM n),
o AS (SELECT Program_Type, bigram, count(*) AS occurrences FROM b GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY Program_Type ORDER BY occurrences DESC)::INTEGER AS rank FROM o)
SELECT r.Program_Type, bigram, occurrences, occurrences / t.notes AS per_note, rank
FROM r JOIN t USING (Program_Type) WHERE rank <= 20
"""

BIGRAM_OUTCOME_SQL = _MATCHES_SQL + f"""
b AS (SELECT Match_Length, unnest({_bigram_sql('Rationale_for_Match')}) AS bigram FROM m
      WHERE Rationale_for_Match IS NOT NULL),
o AS (SELECT bigram, count(*) AS occurrences, avg(Match_Length) AS mean_length FROM b GROUP BY 1)
SELECT bigram, occurrences, mean_length FROM o QUALIFY rank() OVER (ORDER BY occurrences DESC) <= 10
"""

NOTE_LOG_ODDS_SQL = _CALLS_SQL + f"""
n AS (SELECT * FROM c WHERE Match_Support_Contact_Notes IS NOT NULL AND Completion_Date IS NOT NULL),
b AS (SELECT date_diff('day', Match_Activation_Date, Completion_Date) <= 365 AS early,
             unnest({_bigram_sql('Match_Support_Contact_Notes')}) AS bigram FROM n),
k AS (SELECT bigram, count(*) FILTER (WHERE early) AS early, count(*) FILTER (WHERE NOT early) AS late
      FROM b GROUP BY 1 HAVING count(*) >= 5)
SELECT bigram, early, late,
       ln(((early + 1) / sum(early + 1) OVER ()) / ((late + 1) / sum(late + 1) OVER ())) AS log_odds FROM k
"""

NOTE_TERM_MATRIX_SQL = _CALLS_SQL + f"""
b AS (SELECT Match_ID_18Char, Completion_Date, unnest({_bigram_sql('Match_Support_Contact_Notes')}) AS bigram
      FROM c WHERE Match_Support_Contact_Notes IS NOT NULL)
SELECT Match_ID_18Char, Completion_Date, bigram, count(*) AS n FROM b GROUP BY 1, 2, 3
"""


CLOSURE_REASONS_SQL = """
WITH p AS (SELECT DISTINCT Match_ID_18Char, Closure_Reason AS r FROM mentor_calls WHERE Closure_Reason NOT LIKE 'Changing%'),
g AS (SELECT r, CASE WHEN r LIKE 'Volunteer%' THEN 'Volunteer Issues' WHEN r LIKE 'Child%' THEN 'Child Issues'
        WHEN r LIKE 'Agency%' THEN 'Agency Issues' WHEN r LIKE 'COVID%' THEN 'COVID'
        WHEN r LIKE 'Successful%' THEN 'Successful Closure' ELSE r END AS reason_group,
      r LIKE 'Volunteer%' OR r LIKE 'Child%' OR r LIKE 'Agency%' AS by_kind FROM p)
SELECT reason_group, CASE WHEN NOT by_kind THEN reason_group
    WHEN r LIKE '%Feels incompatible%' THEN 'Incompatibility' WHEN r LIKE '%Lost contact%' THEN 'Lost Contact'
    WHEN r LIKE '%COVID%' THEN 'COVID' WHEN r LIKE '%Unrealistic%' THEN 'Unrealistic Expectations'
    WHEN r LIKE '%Time constraint%' THEN 'Time Constraint' WHEN r LIKE '%Infraction%' THEN 'Policy Violation'
    WHEN r LIKE '%Concern with Volunteer%' THEN 'Child Safety' WHEN r LIKE '%Lost interest%' THEN 'Lost Interest'
    WHEN r LIKE '%Moved%' THEN 'Moved (Within/Out of Area)' WHEN r LIKE '%program%' THEN 'Program Challenges'
    WHEN r LIKE '%partnership%' THEN 'Changed Partnership' WHEN r LIKE '%Health%' OR r LIKE '%Deceased%' THEN 'Health-related'
    WHEN r LIKE '%Changed%' OR r LIKE '%changed%' THEN 'Environment Change' WHEN r LIKE '%Graduated%' THEN 'Graduated'
    WHEN r LIKE '%Severity%' THEN 'Adversity' ELSE r END AS issue, count(*) AS matches
FROM g GROUP BY 1, 2
"""

HOME_MAP_SQL = """
SELECT GEOID20, piece, seq, lon, lat, coalesce(mentors, 0) AS mentors, coalesce(children, 0) AS children,
       CASE WHEN mentors > 0 OR children > 0 THEN 'yes' ELSE 'no' END AS has_match
FROM block_groups
LEFT JOIN (SELECT Big_Home_Census_Block_Group AS GEOID20, count(DISTINCT Match_ID_18Char) AS mentors FROM mentor_calls GROUP BY 1) USING (GEOID20)
LEFT JOIN (SELECT Little_Mailing_Address_Census_Block_Group AS GEOID20, count(DISTINCT Match_ID_18Char) AS children FROM mentor_calls GROUP BY 1) USING (GEOID20)
"""

ALIGNMENT_LENGTH_SQL = """
WITH m AS (SELECT DISTINCT Match_ID_18Char, Big_Gender, Little_Gender, Big_Race_Ethnicity, Little_Participant_Race_Ethnicity, Big_Languages,
        Little_Contact_Languages_Spoken, Big_Age, Little_Birthdate, Match_Activation_Date, Match_Length FROM mentor_calls),
a AS (SELECT *,
  CASE WHEN (CASE WHEN Big_Gender IN ('Male', 'Female') THEN Big_Gender ELSE 'Gender Diverse' END)
          = (CASE WHEN Little_Gender IN ('Male', 'Female') THEN Little_Gender ELSE 'Gender Diverse' END)
       THEN 'Same' ELSE 'Different' END AS gender,
  CASE WHEN Big_Race_Ethnicity IS NULL OR Little_Participant_Race_Ethnicity IS NULL
         OR trim(Big_Race_Ethnicity) = 'Prefer not to say' OR trim(Little_Participant_Race_Ethnicity) = 'Prefer not to say'
       THEN NULL
       WHEN list_has_any(list_transform(string_split(regexp_replace(Big_Race_Ethnicity, '\\s*;\\s*$', ''), ';'), lambda x: trim(x)),
                         list_transform(string_split(regexp_replace(Little_Participant_Race_Ethnicity, '\\s*;\\s*$', ''), ';'), lambda x: trim(x)))
       THEN 'Same' ELSE 'Different' END AS race,
  CASE WHEN lower(trim(coalesce(Big_Languages, 'English'))) = 'no preference'
         OR list_has_any(list_transform(string_split(regexp_replace(coalesce(Big_Languages, 'English'), '\\s*;\\s*$', ''), ';'), lambda x: trim(x)),
                         list_transform(string_split(regexp_replace(coalesce(Little_Contact_Languages_Spoken, 'English'), '\\s*;\\s*$', ''), ';'), lambda x: trim(x)))
       THEN 'Same' ELSE 'Different' END AS language,
  Big_Age - CAST(floor(datesub('month', Little_Birthdate, Match_Activation_Date) / 12) AS INTEGER) AS gap
  FROM m),
b AS (SELECT *, CASE WHEN gap <= 5 THEN '5 or younger' WHEN gap BETWEEN 6 AND 10 THEN '6-10'
                     WHEN gap BETWEEN 11 AND 15 THEN '11-15' WHEN gap BETWEEN 16 AND 20 THEN '16-20'
                     WHEN gap BETWEEN 21 AND 25 THEN '21-25' WHEN gap > 25 THEN '25 or older' END AS age_gap FROM a),
l AS (SELECT 'gender' AS dimension, gender AS value, Match_Length FROM b
      UNION ALL SELECT 'race', race, Match_Length FROM b
      UNION ALL SELECT 'language', language, Match_Length FROM b
      UNION ALL SELECT 'age_gap', age_gap, Match_Length FROM b)
SELECT dimension, value, count(*) AS matches, avg(Match_Length) AS mean_length,
       quantile_cont(Match_Length, 0.5) AS median_length
FROM l WHERE value IS NOT NULL GROUP BY 1, 2
"""
