"""What customers write in their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"\p{L}[\p{L}\p{M}]*"
"""A Unicode letter and all letters and combining marks that follow it."""


def review_word_scores(clean_reviews: DataFrame) -> DataFrame:
    """Per word of review titles and messages: reviews with it, how many of them scored 1 or 2, and their mean score.

    Words are in lower case and keep their accents. A review counts once per
    word, and a repeated review once. Each review's distinct words are found
    before any shuffle, so long texts do not travel.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    reviews = clean_reviews.select("review_id", "review_score", words.alias("words")).where(F.size("words") > 0).dropDuplicates(["review_id"])
    said = reviews.select("review_score", F.explode("words").alias("word"))
    return said.groupBy("word").agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("review_score") <= 2).alias("low_reviews"),
        F.avg("review_score").alias("avg_review_score"),
    ).orderBy(F.desc("reviews"), "word")
