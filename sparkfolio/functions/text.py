"""Text column expressions: tokens, word pairs, keyword tests and lexicon scores.

Everything is a built-in column expression (regular expressions and
higher-order array functions), so text stays in the JVM and in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words dropped from word pairs (after pairing) in the mentoring text jobs.
STOP_WORDS = ["a", "an", "and", "the", "to", "of", "in", "on", "at", "for", "with", "then", "about", "is", "was",
              "big", "little", "match"]

# Sentiment lexicon of call notes: +1 and -1 words.
POSITIVE_WORDS = ["good", "great", "nice", "fun", "happy", "excited", "enjoyed", "loved", "strong", "close", "well"]
NEGATIVE_WORDS = ["sad", "worried", "stressed", "struggling", "concerns", "cancelled", "conflict", "busy"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Lower-cased words: every character other than a letter, digit or apostrophe splits words."""
    cleaned = F.regexp_replace(F.lower(_c(text)), r"[^\p{L}\p{N}']", " ")
    return F.filter(F.split(cleaned, r"\s+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """Adjacent pairs of an array of words, as structs (w1, w2), in order."""
    n = F.size(words)
    return F.when(
        n >= 2,
        F.arrays_zip(F.slice(words, 1, n - 1).alias("w1"), F.slice(words, 2, n - 1).alias("w2")),
    ).otherwise(F.array().cast("array<struct<w1:string,w2:string>>"))


def replace_words(text, replacements: Mapping[str, str]) -> Column:
    """Lower-cased text with single blanks, in which whole words and phrases are replaced one after the other."""
    out = F.regexp_replace(F.lower(_c(text)), r"\s+", " ")
    for phrase, new in replacements.items():
        out = F.regexp_replace(out, rf"(?<![\p{{L}}\p{{N}}'])\Q{phrase}\E(?![\p{{L}}\p{{N}}'])", new)
    return out


def bigrams(text, stop_words: Sequence[str] = STOP_WORDS, banned: Sequence[str] = ()) -> Column:
    """Word pairs joined by one blank, dropping ``banned`` ones and pairs with a stop word or a digit (after pairing)."""
    stops = F.array(*[F.lit(w) for w in stop_words])

    def keep(p):
        return ~(
            F.array_contains(stops, p["w1"]) | F.array_contains(stops, p["w2"])
            | p["w1"].rlike("[0-9]") | p["w2"].rlike("[0-9]")
        )

    pairs = F.filter(word_pairs(tokens(text)), keep)
    joined = F.transform(pairs, lambda p: F.concat_ws(" ", p["w1"], p["w2"]))
    return F.filter(joined, lambda p: ~p.isin(list(banned))) if banned else joined


def sentences(text) -> Column:
    """Sentences of a text: split at '.', '!', '?' and line breaks."""
    return F.split(_c(text), r"[.!?\r\n]+")


def lexicon_map(positive: Sequence[str] = POSITIVE_WORDS, negative: Sequence[str] = NEGATIVE_WORDS) -> Column:
    pairs = [(w, 1.0) for w in positive] + [(w, -1.0) for w in negative]
    return F.create_map(*[x for w, v in pairs for x in (F.lit(w), F.lit(v))])


def sentence_scores(text, lexicon: Column | None = None) -> Column:
    """Per sentence with at least one word: sum of word polarity / sqrt(word count)."""
    lex = lexicon if lexicon is not None else lexicon_map()
    words = F.transform(sentences(text), lambda s: tokens(s))
    nonempty = F.filter(words, lambda ws: F.size(ws) > 0)
    return F.transform(
        nonempty,
        lambda ws: F.aggregate(
            F.transform(ws, lambda w: F.coalesce(F.try_element_at(lex, w), F.lit(0.0))), F.lit(0.0), lambda a, b: a + b
        ) / F.sqrt(F.size(ws).cast("double")),
    )


def text_sentiment(text, lexicon: Column | None = None) -> Column:
    """Mean sentence score of a text; null when no sentence has a word."""
    s = sentence_scores(text, lexicon)
    return F.when(
        F.size(s) > 0, F.aggregate(s, F.lit(0.0), lambda a, b: a + b) / F.size(s).cast("double")
    )


# Words that turn the polarity of what follows, and words that strengthen it.
NEGATORS = ["not", "no", "never", "none", "without", "cannot"]
AMPLIFIERS = ["very", "really", "extremely"]
#: How much an amplifier adds, and how many words before a lexicon word are looked at.
AMPLIFIED_BY = 0.8
WORDS_BEFORE = 5


def shifted_sentiment(text, lexicon: Column | None = None) -> Column:
    """Sentiment of a text in which negators and amplifiers change the words after them; null without words.

    Sentences without a lexicon word count less and less, the more there are.
    """
    lex = lexicon if lexicon is not None else lexicon_map()

    def word_score(words: Column, word: Column, at: Column) -> Column:
        before = F.slice(words, F.greatest(at - WORDS_BEFORE, F.lit(0)) + 1, F.least(at, F.lit(WORDS_BEFORE)))
        negated = F.size(F.filter(before, lambda w: w.isin(NEGATORS) | w.endswith("n't")))
        amplified = F.size(F.filter(before, lambda w: w.isin(AMPLIFIERS)))
        polarity = F.try_element_at(lex, word)
        return F.when(polarity.isNotNull(), polarity * (1 + AMPLIFIED_BY * amplified) * F.when(negated % 2 == 1, -1).otherwise(1))

    def sentence(words: Column) -> Column:
        scores = F.filter(F.transform(words, lambda w, i: word_score(words, w, i)), lambda s: s.isNotNull())
        return F.struct((F.aggregate(scores, F.lit(0.0), lambda a, b: a + b) / F.sqrt(F.size(words))).alias("score"), (F.size(scores) > 0).alias("known"))

    spoken = F.filter(F.transform(sentences(text), tokens), lambda words: F.size(words) > 0)
    sums = F.aggregate(
        F.transform(spoken, sentence), F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("known"), F.lit(0).alias("other")),
        lambda a, s: F.struct((a.score + s.score).alias("score"), (a.known + s.known.cast("int")).alias("known"), (a.other + (~s.known).cast("int")).alias("other")),
        lambda a: a.score / (a.known + F.sqrt(F.log1p(a.other.cast("double")))))
    return F.when(F.size(spoken) > 0, sums)


def split_list(c, sep_regex: str = ";") -> Column:
    """A delimited list: one trailing separator removed, split, items trimmed of white space."""
    body = F.regexp_replace(_c(c), r"\s*;\s*$", "")
    return F.transform(F.split(body, sep_regex), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def first_pattern(text: Column, patterns: Mapping[str, str], default: Column) -> Column:
    """Class of a text: that of the first regular expression found in it, else ``default``."""
    return F.coalesce(*(F.when(text.rlike(pattern), F.lit(name)) for pattern, name in patterns.items()), default)
