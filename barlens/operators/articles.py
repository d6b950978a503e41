"""Text cleaning, sentiment scoring and weighting for news articles.

Sentiment follows the VADER lexicon method (Hutto and Gilbert, 2014). Words are exploded into rows
and joined to the lexicon, which should be passed through ``skew.broadcast_if_small``. Searches are
shuffled once for deduplication, and all per-article windows and aggregates reuse that partitioning.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    col,
    expr,
    lit,
    lower,
    nullifzero,
    posexplode,
)

from barlens.functions.formulas import aggregate, derive
from barlens.functions.numeric import finite_or_default
from barlens.functions.text import extract_alphanumeric_words
from barlens.functions.times import hours_between, parse_iso_time
from barlens.sources.tables import FIRST_ERROR_STATUS

ARTICLE_KEY = ("fetch_id", "article_no")
ARTICLE_WINDOW = "PARTITION BY fetch_id, article_no ORDER BY word_no"

# Matches successful, non-empty searches. Counting a small field lets Parquet prune the text columns.
HAS_ARTICLES = (
    f"http_status < {FIRST_ERROR_STATUS} AND array_size(articles.published_at) > 0"
)

# VADER constants: booster weights at 1, 2 and 3 words before the modified word, the negation
# multiplier, and the alpha that normalises a sum of valences to [-1, 1].
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION_FACTOR = -0.74
NORMALISATION_ALPHA = 15

# The recency weight decays linearly as 1 - age / RECENCY_DECAY_HOURS, down to MIN_RECENCY.
RECENCY_DECAY_HOURS = 72
MIN_RECENCY = 0.5
UNDATED_RECENCY = 0.7
# Title keywords that mark an article as market-related, and the relevance weight for a match.
MARKET_TERMS = ("nifty", "market")
MARKET_RELEVANCE = 1.5


def valid_searches(fetches: DataFrame) -> DataFrame:
    """Return successful searches that have articles, deduplicated by ``fetch_id``."""
    return fetches.filter(HAS_ARTICLES).dropDuplicates(["fetch_id"])


def explode_articles(searches: DataFrame) -> DataFrame:
    """Return one row per article with a description, numbered by its 1-based search position."""
    return (
        searches.selectExpr(
            "fetch_id", "run_at", "posexplode(articles) AS (index, article)"
        )
        .selectExpr("fetch_id", "index + 1 AS article_no", "run_at", "article.*")
        .filter("description != ''")
    )


def with_weights(articles: DataFrame, terms: Sequence[str] = MARKET_TERMS) -> DataFrame:
    """Add ``recency``, ``relevance`` and their product, ``weight``."""
    temp_columns = {
        "age": hours_between(parse_iso_time(col("published_at")), col("run_at")),
        "is_on_topic": reduce(
            operator.or_, map(lower("title").contains, terms), lit(False)
        ),
    }
    decay_expr = f"greatest({MIN_RECENCY}, least(1, 1 - age / {RECENCY_DECAY_HOURS}))"
    factors = {
        "recency": f"if(age IS NULL, {UNDATED_RECENCY}, {decay_expr})",
        "relevance": f"if(is_on_topic, {MARKET_RELEVANCE}, 1D)",
    }
    weighted_df = derive(
        articles.withColumns(temp_columns), factors, {"weight": "recency * relevance"}
    )
    return weighted_df.drop(*temp_columns)


def clean_texts(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lemmatise descriptions and remove stop words, returning ``tokens`` and ``clean_text``."""
    indexed_tokens = (
        "collect_list(struct(word_no, token)) FILTER (WHERE token IS NOT NULL)"
    )
    token_aggs = {"tokens": f"sort_array({indexed_tokens}).token"}
    tokens_df = aggregate(_explode_tokens(articles, lexicon), ARTICLE_KEY, token_aggs)
    return derive(tokens_df, {"clean_text": "array_join(tokens, ' ')"})


def tones(
    articles: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute each article's ``compound`` sentiment score in [-1, 1] and ``scored_words`` count."""
    token_scores = clean_lexicon(lexicon).selectExpr(
        "word AS token",
        "valence",
        "boost",
        f"if(negates, {NEGATION_FACTOR}, 1D) AS factor",
    )
    words = with_valence_modifiers(
        _explode_tokens(articles, lexicon, keep).join(token_scores, "token", "left")
    )
    sentiment_aggs = {
        "scored_words": "int(count(valence))",
        "compound": compound("coalesce(sum(valence), 0)"),
    }
    return aggregate(words, [*ARTICLE_KEY, *keep], sentiment_aggs)


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Replace zero valences and non-finite valences or boosts with null."""
    cleaned_columns = {
        "valence": nullifzero(finite_or_default("valence")),
        "boost": finite_or_default("boost"),
    }
    return lexicon.withColumns(cleaned_columns)


def with_valence_modifiers(words: DataFrame) -> DataFrame:
    """Adjust each word's ``valence`` for boosters and negations among the three preceding words.

    Only words without a valence act as modifiers, nearest first. Each modifier's ``boost`` shifts
    the valence away from 0, and the result is multiplied by its ``factor``.
    """
    modifiers = {
        "boost": "if(valence IS NULL, coalesce(boost, 0), 0)",
        "factor": "if(valence IS NULL, coalesce(factor, 1), 1)",
    }
    lag_columns, valence_updates = {}, []
    for distance, weight in BOOST_BY_DISTANCE.items():
        boost_col = f"boost_{distance}"
        factor_col = f"factor_{distance}"
        lag_columns[boost_col] = (
            f"lag(boost, {distance}, 0) OVER ({ARTICLE_WINDOW}) * {weight}"
        )
        lag_columns[factor_col] = f"lag(factor, {distance}, 1) OVER ({ARTICLE_WINDOW})"
        valence_updates.append(
            {
                "valence": f"(valence + if(valence < 0, -{boost_col}, {boost_col})) * {factor_col}"
            }
        )
    return derive(words, modifiers, lag_columns, *valence_updates)


def compound(valence_sum: str) -> str:
    """Return a SQL expression that normalises a sum of valences to [-1, 1]."""
    return f"({valence_sum}) / hypot({valence_sum}, sqrt({NORMALISATION_ALPHA}))"


def _explode_tokens(
    articles: DataFrame, lexicon: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode descriptions into one row per lemmatised token, excluding stop words.

    Each article also gets a leading null-token row so that articles without tokens are not dropped.
    """
    words = array_prepend(
        extract_alphanumeric_words(lower("description")), expr("string(NULL)")
    )
    return (
        articles.select(*ARTICLE_KEY, *keep, posexplode(words).alias("word_no", "word"))
        .join(lexicon.select("word", "is_stop", "lemma"), "word", "left")
        .filter("is_stop IS NOT TRUE")
        .selectExpr(*ARTICLE_KEY, *keep, "word_no", "coalesce(lemma, word) AS token")
    )
