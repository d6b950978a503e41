"""Article sentiment scoring with the full VADER rule set (Hutto and Gilbert, 2014).

``articles.tones`` scores cleaned text. This module scores the raw text, because capitalization,
punctuation, contractions and stop words such as "not" and "but" all affect sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from barlens.functions.formulas import aggregate, derive, to_select_exprs, ratio_or_zero
from barlens.functions.numeric import is_finite
from barlens.functions.text import extract_words_with_punctuation
from barlens.operators.articles import (
    ARTICLE_KEY,
    ARTICLE_WINDOW,
    NEGATION_FACTOR,
    compound,
    clean_lexicon,
    with_valence_modifiers,
)
from barlens.operators.skew import broadcast_if_small
from barlens.sources.workspace import pin, create_small_df

# Published VADER constants.
ALL_CAPS_BOOST = 0.733
HEDGE_BOOST = -0.293
NEVER_SO_FACTOR = 1.25
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
PER_EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96

# Bigrams that dampen the valence of the following words.
HEDGES = ("just enough", "kind of", "sort of")
# Bigrams and trigrams whose valence overrides that of their individual words.
IDIOMS = {
    "bad ass": 1.5,
    "broken heart": -2.9,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

_OVER_ARTICLE = (
    f"OVER ({ARTICLE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


def score_with_full_rules(
    articles: DataFrame, lexicon: DataFrame, custom_idioms: DataFrame | None = None
) -> DataFrame:
    """Compute each article's ``compound`` score and positive, neutral and negative proportions.

    ``custom_idioms`` has ``phrase`` and ``valence`` columns and takes precedence over ``IDIOMS``.
    Matching ignores case and extra whitespace. Phrases can be of any length, and a match contained
    in a longer match is ignored. A single-word phrase overrides that word's valence.
    """
    idioms = create_small_df(
        articles.sparkSession, IDIOMS.items(), "phrase string, valence double"
    )
    if custom_idioms is not None:
        normalize_exprs = {
            "phrase": r"trim(regexp_replace(lower(phrase), r'\s+', ' '))"
        }
        valid_idioms = derive(
            custom_idioms.filter(is_finite("valence")), normalize_exprs
        )
        overrides = aggregate(valid_idioms, ["phrase"], {"valence": "avg(valence)"})
        idioms = pin(overrides.union(idioms.join(overrides, "phrase", "left_anti")))
    words = _with_phrases(_with_idioms(_words(articles, lexicon), idioms))
    return _aggregate_article_scores(
        _with_contrast_weights(with_valence_modifiers(_with_all_caps_boost(words)))
    )


def _words(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokenize into one row per word and look up its valence, falling back to its lemma's."""
    entries = clean_lexicon(lexicon)
    lemma_valences = entries.selectExpr("word AS lemma", "valence AS lemma_valence")
    raw_tokens = posexplode_outer(extract_words_with_punctuation("description")).alias(
        "word_no", "written"
    )
    words = _with_punctuation_emphasis(articles).select(
        *ARTICLE_KEY, "emphasis", raw_tokens
    )
    joined = (
        derive(words, {"word": r"replace(lower(written), '’', '\'')"})
        .join(entries, "word", "left")
        .join(lemma_valences, "lemma", "left")
    )
    feature_exprs = {
        "valence": "coalesce(valence, lemma_valence)",
        "negates": r"negates OR endswith(word, 'n\'t')",
        "is_capitals": r"written RLIKE r'\p{Lu}.*\p{Lu}' AND written NOT RLIKE r'\p{Ll}'",
    }
    passthrough_cols = (*ARTICLE_KEY, "emphasis", "word_no", "word", "boost")
    return joined.selectExpr(*passthrough_cols, *to_select_exprs(feature_exprs))


def _with_punctuation_emphasis(articles: DataFrame) -> DataFrame:
    """Add an ``emphasis`` column based on exclamation marks and repeated question marks."""
    count_exprs = {
        "exclamations": "regexp_count(description, '!')",
        "questions": "regexp_count(description, '[?]')",
    }
    emphasis = f"""least(exclamations, {MAX_EXCLAMATIONS}) * {PER_EXCLAMATION}D + CASE
        WHEN questions > 3 THEN {MANY_QUESTIONS}D
        WHEN questions > 1 THEN questions * {PER_QUESTION}D
        ELSE 0 END"""
    return derive(articles, count_exprs, {"emphasis": emphasis})


def _with_idioms(words: DataFrame, idioms: DataFrame) -> DataFrame:
    """Add the valence of the longest ``idiom`` ending at each word, ignoring nested matches.

    ``covered`` counts the words up to and including this one that belong to an idiom ending later.
    """
    length_rows = idioms.selectExpr("size(split(phrase, ' '))").distinct().collect()
    lengths = sorted((length for [length] in length_rows), reverse=True)
    lag_exprs = [
        f"lag(word, {offset}) OVER ({ARTICLE_WINDOW})"
        for offset in range(lengths[0] - 1, 0, -1)
    ]
    ngram_exprs = {
        f"phrase_{n}": " || ' ' || ".join([*lag_exprs, "word"][-n:]) for n in lengths
    }
    matched = derive(words, ngram_exprs)
    lookup = broadcast_if_small(idioms)
    for n in lengths:
        matched = matched.join(
            lookup.toDF(f"phrase_{n}", f"idiom_{n}"), f"phrase_{n}", "left"
        )
    longest_match_exprs = {
        "idiom": f"coalesce({', '.join(f'idiom_{n}' for n in lengths if n > 1)})",
        "span": f"CASE {' '.join(f'WHEN idiom_{n} IS NOT NULL THEN {n}' for n in lengths)} END",
        "valence": "coalesce(idiom_1, valence)" if 1 in lengths else "valence",
    }
    overlap_exprs = (
        f"lead(span, {offset}) OVER ({ARTICLE_WINDOW}) - {offset}"
        for offset in range(1, lengths[0])
    )
    annotated = derive(
        matched,
        longest_match_exprs,
        {"covered": f"greatest(0, {', '.join(overlap_exprs)})"},
    )
    return annotated.selectExpr(
        *words.columns, "covered", "if(span > covered, idiom, NULL) AS idiom"
    )


def _with_phrases(words: DataFrame) -> DataFrame:
    """Assign each phrase's valence or boost to its last word and add the negation ``factor``."""

    def lead_expr(offset: int, col_name: str) -> str:
        return f"lead({col_name}, {offset}) OVER ({ARTICLE_WINDOW})"

    ngram_exprs = {
        "pair": f"{lead_expr(-1, 'word')} || ' ' || word",
        "triple": f"{lead_expr(-2, 'word')} || ' ' || {lead_expr(-1, 'word')} || ' ' || word",
        "next_pair": f"word || ' ' || {lead_expr(1, 'word')}",
        "next_triple": f"word || ' ' || {lead_expr(1, 'word')} || ' ' || {lead_expr(2, 'word')}",
    }
    suppress_valence = f"""boost IS NOT NULL
        OR {lead_expr(1, "ends_hedge")}
        OR covered > 0
        OR negates AND {lead_expr(1, "valence")} IS NOT NULL
        OR pair = 'without doubt' OR triple = 'without a doubt'"""
    scoring_exprs = {
        "valence": "coalesce(idiom, if(is_silent, NULL, valence))",
        "boost": f"if(ends_hedge, {HEDGE_BOOST}, boost)",
        "factor": f"""CASE
            WHEN next_pair IN ('never so', 'never this') THEN {NEVER_SO_FACTOR}
            WHEN next_pair = 'without doubt' OR next_triple = 'without a doubt' THEN 1
            WHEN pair IN ('at least', 'very least') THEN 1
            WHEN negates OR word = 'least' THEN {NEGATION_FACTOR}
            ELSE 1D END""",
    }
    phrases = derive(words, ngram_exprs, {"ends_hedge": f"pair IN {HEDGES}"})
    return derive(phrases, {"is_silent": suppress_valence}, scoring_exprs)


def _with_all_caps_boost(words: DataFrame) -> DataFrame:
    """Boost all-caps words, unless the entire text is in all caps."""
    is_regular_case = r"NOT is_capitals AND word RLIKE r'\p{Ll}.*\p{Ll}'"
    caps_boost = f"if(is_capitals AND max({is_regular_case}) {_OVER_ARTICLE}, {ALL_CAPS_BOOST}, 0D)"
    boosted_exprs = {
        name: f"{name} + sign({name}) * extra" for name in ("valence", "boost")
    }
    return derive(words, {"extra": caps_boost}, boosted_exprs)


def _with_contrast_weights(words: DataFrame) -> DataFrame:
    """Downweight words before the first "but" and upweight words after it."""
    contrast_position = f"min(if(word = 'but', word_no, NULL)) {_OVER_ARTICLE}"
    weight = f"""CASE
        WHEN word_no < turn THEN {BEFORE_CONTRAST}
        WHEN word_no > turn THEN {AFTER_CONTRAST}
        ELSE 1D END"""
    return derive(
        words, {"turn": contrast_position}, {"valence": f"valence * {weight}"}
    )


def _aggregate_article_scores(words: DataFrame) -> DataFrame:
    """Aggregate word scores per article, adding punctuation emphasis to the dominant polarity."""
    agg_exprs = {
        "scored_words": "int(count(valence))",
        "total": "coalesce(sum(valence), 0)",
        "good": "sum(if(valence > 0, 1 + valence, 0))",
        "bad": "sum(if(valence < 0, 1 - valence, 0))",
        "plain": "count_if(word IS NOT NULL AND coalesce(valence, 0) = 0)",
    }
    polarity_exprs = {
        "positive": "good + if(good > bad, emphasis, 0)",
        "neutral": "plain",
        "negative": "bad + if(bad > good, emphasis, 0)",
    }
    denominator = " + ".join(polarity_exprs.values())
    score_exprs = {"compound": compound("total + sign(total) * emphasis")}
    score_exprs |= {
        name: ratio_or_zero(expr, denominator) for name, expr in polarity_exprs.items()
    }
    totals = aggregate(words, [*ARTICLE_KEY, "emphasis"], agg_exprs)
    return totals.selectExpr(
        *ARTICLE_KEY, "scored_words", *to_select_exprs(score_exprs)
    )
