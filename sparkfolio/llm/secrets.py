"""Secret scanning: fixed patterns, and a battery of randomness tests for everything else.

Assignments, access keys and long hexadecimal runs are found by pattern. Other long tokens
are judged by how random they look: their encoding is inferred, then three tests ask whether
they use its alphabet evenly, change between letters and digits as often as random strings
do, and show no correlation between neighbours. Which tokens count as secrets is decided over
the whole corpus, within each range of lengths, so that the expected share of ordinary tokens
among them stays below a limit. All work is done by Spark SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.common import documents
from sparkfolio.session import cut_lineage

#: Kinds found by pattern, in the order in which equal starts are listed: pattern and least length
#: (for assignments, of the value).
PATTERNS = {
    "assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
SHORTEST_VALUE = 8

#: Tokens that the tests look at, and the parts between their signs that are long enough to be judged alone.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
PART = r"[A-Za-z0-9]{20,}"
SIGN = r"[+/_-]"
SHORTEST_TOKEN = 20
#: Encodings from narrow to wide: what a token must match, its alphabet, and the share of
#: neighbouring characters of unlike kind (digit, lower, upper, other) in random strings.
ENCODINGS = {
    "hex": (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef", 0.47),
    "HEX": (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF", 0.47),
    "base32": (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.30),
    "BASE36": (r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 0.40),
    "base36": (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", 0.40),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 0.64),
}
#: Ordinary text repeats letters 1.73 times as often as an even use of the alphabet would
#: (the index of coincidence), and changes the kind of character at one place in eight.
TEXT_COINCIDENCE = 1.73
TEXT_CHANGES = 0.125
#: A token isn't random if its runs or the correlation of its neighbours lie more than this many
#: standard errors off, or the chi-squared statistic of its kinds of characters is larger than this.
MOST_ERRORS = 3.3
MOST_CHI_SQUARED = 12.0
KINDS = ("0-9", "a-z", "A-Z", "^0-9a-zA-Z")
#: Matches of a text that are handled together.
BLOCK = 64
#: Share of ordinary tokens allowed among those reported.
FALSE_SHARE = 0.01


def pattern_spans(text: Column, kind: str) -> Column:
    """Array of (start, end, kind) of all leftmost, non-overlapping matches; code points, end exclusive."""
    return located(text, PATTERNS[kind], kind)


def in_blocks(items: Column, work: Callable[[Column], Column]) -> Column:
    """``work`` applied to every run of BLOCK items, as an array: what takes time by the square of an array then stays cheap.

    The array and its runs are elements of arrays themselves, so that each is only worked out once.
    """
    runs = lambda whole: F.transform(F.sequence(F.lit(0), F.floor(F.size(whole) / BLOCK).cast("int")), lambda i: F.slice(whole, i * BLOCK + 1, BLOCK))
    return F.get(F.transform(F.array(items), lambda whole: F.transform(runs(whole), work)), F.lit(0))


def located(text: Column, pattern: str, kind: str) -> Column:
    """All matches of a pattern with their places, from the texts between them and their own lengths.

    Places are counted within blocks of matches first, then the lengths of the blocks before are added.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    steps = F.filter(F.zip_with(between, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match"))), lambda x: x["match"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["match"].alias("found")))).alias("spans"))

    def moved(state: Column, block: Column) -> Column:
        spans = F.transform(block["spans"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["kind"].alias("kind"), s["found"].alias("found")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(spans)).alias("blocks"))

    blocks = in_blocks(steps, lambda block: F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("spans")), add))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,kind:string,found:string>>>").alias("blocks"))
    return F.when(F.size(matches) > 0, F.flatten(F.aggregate(blocks, start, moved, lambda s: s["blocks"]))).otherwise(none)


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z`` (a logistic form, good to 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def randomness(token: Column) -> Column:
    """Probability that ordinary text looks as random as ``token``, or null if it can't be a secret."""

    def judged(alphabet: str, changes: float) -> Column:
        n, k = F.length(token).cast("double"), len(alphabet)
        # Chi-squared statistic of an even use of the alphabet, written as pairs of equal characters.
        counts = F.transform(F.array(*map(F.lit, alphabet)), lambda c: n - F.length(F.replace(token, c)))
        pairs = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c * (c - 1) / 2)
        by_text = n * (n - 1) / 2 * TEXT_COINCIDENCE / k
        even = upper_tail((by_text - pairs) / F.sqrt(by_text))
        # Runs of characters of one kind.
        turns = F.size(F.regexp_extract_all(token, F.lit("([0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+)"), F.lit(1))) - 1
        runs = upper_tail((turns - TEXT_CHANGES * (n - 1) - 0.5) / F.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES)))
        odd_runs = F.abs(turns - changes * (n - 1)) > MOST_ERRORS * F.sqrt((n - 1) * changes * (1 - changes))
        # Chi-squared statistic of the kinds of characters against their share of the alphabet.
        shares = {kind: len(re.findall(f"[{kind}]", alphabet)) / k for kind in KINDS}
        unlike = sum(F.pow(n - F.length(F.regexp_replace(token, f"[{kind}]", "")) - n * share, 2) / (n * share) for kind, share in shares.items() if share)
        # Correlation of neighbouring characters by their place in the alphabet.
        codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - (k + 1) / 2)
        products = F.zip_with(codes, F.slice(codes, 2, F.length(token)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
        correlation = F.aggregate(products, F.lit(0.0), lambda s, x: s + x) / ((k * k - 1) / 12)
        # Fisher's combination of two tests: chi-squared with four degrees of freedom.
        both = -F.log(F.greatest(even, F.lit(1e-300))) - F.log(F.greatest(runs, F.lit(1e-300)))
        random = ~odd_runs & (unlike < MOST_CHI_SQUARED) & (F.abs(correlation) < MOST_ERRORS * F.sqrt(n))
        return F.when(random, F.exp(-both) * (1 + both))

    chosen = F.lit(None).cast("double")
    for must, alphabet, changes in reversed(ENCODINGS.values()):
        chosen = F.when(token.rlike(must), judged(alphabet, changes)).otherwise(chosen)
    return chosen


def readings(token: Column) -> Column:
    """What may be secret in a token found by ``located``: array of (start, end, whole, found).

    First the whole token. A key is often joined to a name or path by signs, so every long part
    between signs follows. Without long parts the signs may divide a key into groups, as in
    licence keys, so the groups follow as one string in the token's place.
    """
    as_whole = lambda found: F.struct(token["start"].alias("start"), token["end"].alias("end"), F.lit(True).alias("whole"), found.alias("found"))
    parts = F.transform(located(token["found"], PART, "random"), lambda s: F.struct(
        (token["start"] + s["start"]).alias("start"), (token["start"] + s["end"]).alias("end"), F.lit(False).alias("whole"), s["found"].alias("found")))
    whole, groups = as_whole(token["found"]), F.regexp_replace(token["found"], SIGN, "")
    return (
        F.when(~token["found"].rlike(SIGN), F.array(whole))
        .when(token["found"].rlike(PART), F.concat(F.array(whole), parts))
        .when(F.length(groups) >= SHORTEST_TOKEN, F.array(whole, as_whole(groups)))
        .otherwise(F.array(whole))
    )


def length_band(length: Column) -> Column:
    """Tokens of like length are judged together: 20 to 27 characters, 28 to 39, and so on by a factor of 1.4."""
    return F.floor(F.log(length / 20.0) / 0.3365).cast("int")


def limits(tokens: DataFrame) -> DataFrame:
    """Per length band, the largest probability at which tokens still count as secrets.

    ``tokens`` has band and p. Benjamini and Hochberg's rule on a grid of half powers of ten:
    of m tokens, about m * p ordinary ones fall below p, so p may be used where that is at
    most FALSE_SHARE of the tokens found there.
    """
    grid = tokens.withColumn("step", F.greatest(F.ceil(2 * F.log10(F.greatest("p", F.lit(1e-100)))), F.lit(-60))).groupBy("band", "step").agg(F.count("*").alias("n"))
    band = Window.partitionBy("band")
    upto = band.orderBy("step")
    return (
        grid.withColumn("fine", F.pow(F.lit(10.0), F.col("step") / 2) * F.sum("n").over(band) <= FALSE_SHARE * F.sum("n").over(upto))
        .groupBy("band").agg(F.max(F.when(F.col("fine"), F.pow(F.lit(10.0), F.col("step") / 2))).alias("most"))
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text: ``docs`` (id columns..., text) with ``spans`` in place of the text.

    ``spans`` holds (start, end, kind) by start, then kind as in PATTERNS, then ``random``.
    Random-looking tokens that overlap a pattern's span are left out. Null texts count as
    empty; repeated rows are scanned each for itself.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c != "text"]
    order = {kind: i for i, kind in enumerate([*PATTERNS, "random"])}
    assign = F.filter(pattern_spans(text, "assign"), lambda s: F.length(F.regexp_extract(s["found"], VALUE, 1)) >= SHORTEST_VALUE)
    ranked = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    base = F.concat(ranked(assign, "assign"), *(ranked(pattern_spans(text, k), k) for k in ("access", "hex")))
    judged = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["whole"].alias("whole"), length_band(F.length(s["found"])).alias("band"), randomness(s["found"]).alias("p"))
    others = F.transform(located(text, TOKEN, "random"), lambda t: F.transform(readings(t), judged))
    rows = docs.select(*kept, base.alias("_base"), others.alias("_tokens"))
    overlap = lambda a, b: (b["start"] < a["end"]) & (a["start"] < b["end"])

    def apart(block: Column) -> Column:
        """Tokens of a block, in order, that overlap none of the patterns' spans; only spans near the block are compared."""
        reach = F.struct(F.get(F.get(block, F.lit(0)), F.lit(0))["start"].alias("start"), F.get(F.get(block, F.size(block) - 1), F.lit(0))["end"].alias("end"))
        near = F.array(F.filter("_base", lambda b: overlap(reach, b)))
        return F.flatten(F.transform(near, lambda spans: F.transform(block, lambda ways: F.filter(ways, lambda t: t["p"].isNotNull() & ~F.exists(spans, lambda b: overlap(t, b))))))

    possible = F.flatten(in_blocks(F.col("_tokens"), apart))
    rows = cut_lineage(rows.withColumn("_tokens", F.filter(possible, lambda ways: F.size(ways) > 0)))
    found = limits(rows.select(F.explode(F.flatten("_tokens")).alias("t")).select("t.band", "t.p"))
    # One row per length band: at most a few dozen.
    most = [F.lit(x) for r in found.where("most is not null").collect() for x in (r["band"], r["most"])] or [F.lit(-1), F.lit(-1.0)]
    secret = lambda t: t["p"] <= F.coalesce(F.try_element_at(F.create_map(*most), t["band"]), F.lit(-1.0))
    # A token that is secret as a whole stands for its parts.
    widest = lambda ways: F.when(F.get(ways, F.lit(0))["whole"], F.slice(ways, 1, 1)).otherwise(ways)
    secrets = F.flatten(F.transform("_tokens", lambda ways: widest(F.filter(ways, secret))))
    added = F.transform(secrets, lambda t: F.struct(t["start"].alias("start"), F.lit(order["random"]).alias("rank"), t["end"].alias("end"), F.lit("random").alias("kind")))
    return rows.select(*kept, F.array_sort(F.concat("_base", added)).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(documents(spark, data_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
