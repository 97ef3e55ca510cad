"""One standard name for every spelling of a country.

Texts with the same letters form a group, named by its commonest text. A group
that is a likely misspelling of a much larger one takes the name of that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import text

MAX_EDITS = 2
MIN_LETTERS = 6   # shorter names are too easily two edits from another country
MIN_TIMES = 10    # how many times as common the right spelling has to be
JOINS = 5         # each size is ten times the one before, so 18 steps are the most; 2^5 covers them


def letters(c: str) -> Column:
    """The letters of a text, of any script, in lower case."""
    return F.regexp_replace(F.lower(F.col(c)), r"[^\p{L}]", "")


def _pieces(length: Column, key: Column, shifts: range) -> Column:
    """The key cut as a key of ``length`` letters is cut into ``MAX_EDITS + 1`` pieces,
    each also read at the given ``shifts``; as (length, piece number, letters)."""
    parts = MAX_EDITS + 1
    pieces = []
    for i in range(parts):
        start, end = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
        for shift in shifts:
            at = (start + shift + 1).cast("int")
            pieces.append(F.when(at >= 1, F.struct(length.cast("int").alias("length"), F.lit(i).alias("piece"),
                                                   F.substring(key, at, (end - start).cast("int")).alias("letters"))))
    return F.filter(F.array(*pieces), lambda p: p.isNotNull())


def likely_spellings(groups: DataFrame) -> DataFrame:
    """For each group (``key``, ``size``) that looks like a misspelling, the ``key`` of
    the group it joins as ``target``.

    Of three pieces of a word, two edits leave one whole and move it by two letters at
    most. So only keys that share such a piece are compared, not all with all."""
    sized = groups.select("key", "size", F.char_length("key").alias("n"))
    right = sized.select(F.col("key").alias("target"), F.col("size").alias("target_size"),
                         F.explode(_pieces(F.col("n"), F.col("key"), range(1))).alias("piece"))
    reach = range(-MAX_EDITS, MAX_EDITS + 1)
    wrong = sized.filter(F.col("n") >= MIN_LETTERS).select(
        "key", "size", F.explode(F.flatten(F.array(*[_pieces(F.col("n") + more, F.col("key"), reach) for more in reach]))).alias("piece"))
    pairs = (wrong.join(right, "piece").filter(F.col("target_size") >= MIN_TIMES * F.col("size"))
             .select("key", "target", "target_size").distinct()
             .withColumn("edits", F.levenshtein("key", "target")).filter(F.col("edits") <= MAX_EDITS))
    return pairs.groupBy("key").agg(F.min_by("target", F.struct("edits", -F.col("target_size"), "target")).alias("target"))


def standard_countries(studies: DataFrame) -> DataFrame:
    """One row per distinct ``country`` text: its standard name (NULL for a text
    without letters) and its number of studies. Rows without a country are left out."""
    texts = (studies.filter(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("studies"))
             .withColumn("key", letters("country")).checkpoint())
    spelt = (texts.filter("key <> ''").groupBy("key", text.strip("country").alias("name"))
             .agg(F.sum("studies").alias("rows")))
    groups = (spelt.groupBy("key").agg(F.sum("rows").alias("size"), F.min_by("name", F.struct(-F.col("rows"), F.col("name"))).alias("name"))
              .checkpoint())
    last = (groups.select("key").join(likely_spellings(groups), "key", "left")
            .select("key", F.coalesce("target", "key").alias("target")).checkpoint())
    for _ in range(JOINS):
        onward = last.select(F.col("key").alias("target"), F.col("target").alias("next"))
        last = last.join(onward, "target").select("key", F.col("next").alias("target"))
    names = last.join(groups.select(F.col("key").alias("target"), F.col("name").alias("standard_country")), "target")
    return texts.join(names, "key", "left").select("country", "standard_country", "studies")
