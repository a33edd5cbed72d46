"""Collocation extraction: find frequent phrases whose parts occur together far more often than apart.

A phrase's score is the minimum over all of its split points. With ``a`` occurrences of the phrase, and ``l`` and ``r``
of its left and right parts, a split scores the Dice coefficient ``2a / (l + r)``, in integer parts per million.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverline.functions.sql import aggregate, with_columns
from coverline.llm.phrases import MAX_TRIE_PHRASES, find_frequent_phrases
from coverline.operators.relational import (
    lookup_join,
    get_shuffle_partitions,
    top_n_per_key,
)


def find_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int = 2000,
    nested_percent: int = 80,
    max_trie_phrases: int = MAX_TRIE_PHRASES,
) -> DataFrame:
    """Return the ``top`` phrases of two or more words per language, ranked by :func:`rank_phrases`.

    Phrases are counted over the full text of every row, including duplicates. A null text is treated as empty and a
    null ``lang`` as ``und``. Other columns are ignored. Input that is empty or has no frequent phrases yields no rows.
    """
    return rank_phrases(
        find_frequent_phrases(docs, min_count, max_words, max_trie_phrases),
        top,
        nested_percent,
    )


def rank_phrases(counts: DataFrame, top: int, nested_percent: int = 80) -> DataFrame:
    """Score phrases and return the ``top`` per language.

    The output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's word count) and
    ``score``. Ties between split points go to the leftmost. A phrase is excluded if a single longer phrase accounts for
    at least ``nested_percent`` of its occurrences. Phrases are ranked by score, then ``a``, then byte order.
    """
    ngrams = (
        with_columns(counts, {"words": "split(phrase, ' ')"})
        .filter("size(words) > 1")
        .withColumnRenamed("n", "a")
    )
    parts = {
        "left": "substring_index(phrase, ' ', cut)",
        "right": "substring_index(phrase, ' ', cut - size(words))",
    }
    splits = with_columns(
        ngrams.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut"), parts
    )
    for side, alias in (("left", "l"), ("right", "r")):
        splits = lookup_join(
            splits,
            counts.selectExpr("lang", f"phrase AS {side}", f"n AS {alias}"),
            ["lang", side],
        )
    min_split = "min(struct(2000000 * CAST(a AS DECIMAL(20)) DIV (CAST(l AS DECIMAL(20)) + r) AS score, cut, l, r))"
    scored = aggregate(splits, ["lang", "phrase", "a"], {"weakest": min_split}).select(
        "lang", "phrase", "a", "weakest.*"
    )

    # Checking one-word extensions is sufficient: any longer extension contains one that is at least as frequent.
    subphrases = "array(substring_index(phrase, ' ', size(words) - 1), substring_index(phrase, ' ', 1 - size(words)))"
    nested = ngrams.selectExpr("lang", f"explode({subphrases}) AS phrase", "a")
    joined = scored.join(
        aggregate(nested, ["lang", "phrase"], {"within": "max(a)"}),
        ["lang", "phrase"],
        "left",
    )
    non_nested = joined.filter(
        f"100 * CAST(nvl(within, 0) AS DECIMAL(20)) < {nested_percent} * CAST(a AS DECIMAL(20))"
    )

    # Two-stage top-N: rank within hash buckets first, so the per-language ranking only sees each bucket's top rows.
    order = ["score DESC", "a DESC", "phrase"]
    salted = with_columns(
        non_nested,
        {"group": f"pmod(xxhash64(phrase), {get_shuffle_partitions(counts)})"},
    )
    top_phrases = top_n_per_key(
        top_n_per_key(salted, ["lang", "group"], order, top), ["lang"], order, top
    )
    with_totals = lookup_join(
        top_phrases, counts.filter("phrase = ''").select("lang", "n"), ["lang"]
    )
    return with_totals.selectExpr(
        "lang", "bigint(position) AS rank", "phrase", "a", "l", "r", "n", "score"
    )
