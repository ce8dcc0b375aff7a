"""Collocation mining: find phrases whose parts co-occur far more often than they occur apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, regexp_count, struct

from opstally.llm.phrase_counts import count_phrases
from opstally.operators.joins import skew_join
from opstally.operators.ordering import with_rank
from opstally.runtime import materialize

SCORE_SCALE = 1_000_000

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
) -> DataFrame:
    """Return the ranked collocations of 2 to ``max_words`` words for each language.

    See ``count_phrases`` for the definition of a phrase and the handling of irregular rows, and
    ``rank_collocations`` for the output columns. A language produces no rows if none of its phrases
    occurs at least ``min_count`` times.
    """
    counts_df = materialize(
        count_phrases(docs_df, max_words, min_count), "phrase-counts"
    )
    return rank_collocations(counts_df, nested_percent)


def rank_collocations(counts_df: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Score and rank the multi-word phrases in the output of ``count_phrases``.

    ``score`` is the minimum Dice coefficient over all two-way splits of the phrase, in integer
    millionths; ties go to the first split. ``first_count`` and ``rest_count`` are the counts of the
    two parts of that split, and ``language_words`` is the language's total word count.
    ``left_extensions`` and ``right_extensions`` count the input phrases that add one word on that
    side. A phrase is dropped if one extension accounts for at least ``nested_percent`` percent of
    its occurrences, since it is then just a fragment of the longer phrase.

    ``rank`` starts at 1 per language and orders by descending score, then descending count, then
    phrase in UTF-8 order.
    """
    phrases_df = counts_df.withColumn("n_words", regexp_count("phrase", lit(" ")) + 1)
    candidates_df = phrases_df.filter("n_words > 1")
    scored_df = _score_weakest_splits(candidates_df, counts_df).join(
        _find_extensions(candidates_df), _PHRASE_KEY, "left"
    )
    standalone_df = scored_df.fillna(0).filter(
        f"100 * CAST(strongest AS decimal(20)) < {nested_percent} * CAST(count AS decimal(20))"
    )
    order_by = [desc("score"), desc("count"), "phrase"]
    ranked_df = with_rank(
        materialize(standalone_df.drop("strongest"), "collocations"), ["lang"], order_by
    )
    totals_df = counts_df.filter("phrase = ''").select(
        "lang", col("count").alias("language_words")
    )
    return skew_join(ranked_df, totals_df, ["lang"], spread=["phrase"], how="inner")


def _score_weakest_splits(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Score each candidate by the split with the lowest Dice coefficient.

    Every subphrase is at least as frequent as its phrase, so it is always present in ``counts_df``.
    """
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS first",
        "substring_index(phrase, ' ', cut - n_words) AS rest",
    )
    for part in "first", "rest":
        part_counts_df = counts_df.selectExpr(
            "lang", f"phrase AS {part}", f"count AS {part}_count"
        )
        splits_df = skew_join(
            splits_df, part_counts_df, ["lang", part], spread=["phrase"], how="inner"
        )
    dice_expr = f"""{2 * SCORE_SCALE} * CAST(count AS decimal(20))
               DIV (CAST(first_count AS decimal(20)) + rest_count)"""
    weakest_split = F.min(
        struct(expr(dice_expr).alias("score"), "cut", "first_count", "rest_count")
    )
    scored_df = splits_df.groupBy(*_PHRASE_KEY, "n_words", "count").agg(
        weakest_split.alias("weakest")
    )
    return scored_df.select(*_PHRASE_KEY, "n_words", "count", "weakest.*")


def _find_extensions(candidates_df: DataFrame) -> DataFrame:
    """Count each phrase's one-word extensions and find their highest frequency.

    Longer extensions can be ignored, since they are never more frequent than these.
    """
    subphrases_df = candidates_df.filter("n_words > 2").selectExpr(
        "lang",
        "count",
        """stack(2, 'left', substring_index(phrase, ' ', 1 - n_words),
                    'right', substring_index(phrase, ' ', n_words - 1)) AS (side, phrase)""",
    )
    return subphrases_df.groupBy(_PHRASE_KEY).agg(
        expr("count_if(side = 'left') AS left_extensions"),
        expr("count_if(side = 'right') AS right_extensions"),
        F.max("count").alias("strongest"),
    )
