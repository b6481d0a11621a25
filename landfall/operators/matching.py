"""Whole-token phrase matching between documents and a phrase dictionary.

Texts are lower-cased and split at every character that is not a Unicode letter
or digit. A phrase matches where its tokens occur as a consecutive run of a
document's tokens. Matching is an equi-join: every document emits its n-grams
for exactly the token lengths that occur in the dictionary, and the grams are
joined to the dictionary on their text. Most grams are in no dictionary; those
whose hash no phrase has are dropped where they arise, before the join moves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
#: Different hashes by which grams are screened; bounds what is broadcast, however many phrases there are.
SLOTS = 1 << 24


def tokens(text) -> Column:
    """Lower-cased tokens of ``text``, empty pieces dropped."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(c), TOKEN_SPLIT), lambda t: t != "")


def phrase_table(phrases: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """Distinct (keys, gram, length) of the dictionary; phrases without tokens are dropped."""
    return (
        phrases.select(*keys, tokens(text_col).alias("_pt"))
        .filter(F.size("_pt") > 0)
        .select(*keys, F.array_join("_pt", " ").alias("_gram"), F.size("_pt").alias("_len"))
        .distinct()
    )


def phrase_lengths(table: DataFrame) -> list[int]:
    """Distinct token lengths of the dictionary (a handful of small integers)."""
    return sorted(r["_len"] for r in table.select("_len").distinct().collect())


def doc_grams(docs: DataFrame, text_col: str, keys: list[str], lengths: list[int]) -> DataFrame:
    """(keys, _start, _len, _gram) for every run of ``lengths`` tokens in each document."""
    t = F.col("_t")

    def grams_of(n: int) -> Column:
        return F.when(
            F.size(t) >= n,
            F.transform(
                F.sequence(F.lit(0), F.size(t) - n),
                lambda i: F.struct(i.alias("_start"), F.lit(n).alias("_len"),
                                   F.array_join(F.slice(t, i + 1, n), " ").alias("_gram")),
            ),
        ).otherwise(F.array())

    if not lengths:
        return docs.sparkSession.createDataFrame([], docs.select(*keys).schema).select(
            *keys, F.lit(0).alias("_start"), F.lit(0).alias("_len"), F.lit("").alias("_gram")).limit(0)
    all_grams = F.flatten(F.array(*[grams_of(n) for n in lengths])) if len(lengths) > 1 else grams_of(lengths[0])
    # An outer generator: for others Spark first tests for empty lists, and would split the text again for every gram.
    return docs.select(*keys, tokens(text_col).alias("_t")).select(*keys, F.inline_outer(all_grams)).where("_gram is not null")


def in_some_phrase(grams: DataFrame, table: DataFrame) -> DataFrame:
    """``grams`` without most of those that ``table`` doesn't hold; none that it holds is lost."""
    def slot() -> Column:
        return F.pmod(F.xxhash64("_gram"), F.lit(SLOTS)).alias("_slot")

    held = table.select(slot()).distinct()
    return grams.withColumn("_slot", slot()).join(F.broadcast(held), "_slot", "left_semi").drop("_slot")


def match_phrases(docs: DataFrame, text_col: str, doc_keys: list[str],
                  phrases: DataFrame, phrase_text_col: str, phrase_keys: list[str]) -> DataFrame:
    """Every (doc keys, phrase keys, _start, _len) where the phrase occurs in the text."""
    table = phrase_table(phrases, phrase_text_col, phrase_keys)
    lengths = phrase_lengths(table)
    grams = doc_grams(docs, text_col, doc_keys, lengths)
    return in_some_phrase(grams, table).join(table, ["_gram", "_len"]).select(
        *doc_keys, *phrase_keys, "_start", "_len")


def drop_contained(matches: DataFrame, doc_keys: list[str]) -> DataFrame:
    """Drop matches lying wholly inside a longer match in the same text.

    Matches are ordered by start and then by end, latest first, through one
    sort key; a match is inside a longer one when a match strictly earlier in
    that order reaches at least as far. A range frame leaves out matches with
    the very same span (two aliases with the same words), which do not hide
    each other. The window is per document text, whose matches are few.
    """
    end = F.col("_start") + F.col("_len")
    key = F.col("_start").cast("long") * F.lit(1 << 31) - end.cast("long")
    w = Window.partitionBy(*doc_keys).orderBy("_key").rangeBetween(Window.unboundedPreceding, -1)
    return (
        matches.withColumn("_key", key)
        .withColumn("_reach", F.max(end).over(w))
        .filter(F.col("_reach").isNull() | (F.col("_reach") < end))
        .drop("_key", "_reach")
    )
