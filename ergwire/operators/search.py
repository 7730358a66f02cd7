"""Full-text search: an index stored as tables, and many ranked searches at once.

The index lists, for each word, the articles that contain it, sorted by word, so
that a search reads the files of its own words and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergwire.functions import text as tx

#: How fast more occurrences of a word stop counting, and how much long texts are held back (BM25).
SATURATION = 1.2
LENGTH_SHARE = 0.75
BEST = 50
SCORE_DIGITS = 6


@dataclass
class SearchIndex:
    """``postings``: term, row, id, times, length; ``terms``: term, articles; ``totals``: articles, mean_length."""

    postings: DataFrame
    terms: DataFrame
    totals: DataFrame


def _counted(tokens: Column) -> Column:
    """(term, times) of each different token, from the runs of equal ones in the sorted list."""

    def runs(ordered: Column) -> Column:
        starts = F.filter(
            F.transform(ordered, lambda term, at: F.when((at == 0) | (F.get(ordered, at - 1) != term), at)),
            lambda at: at.isNotNull(),
        )
        return tx.bind(starts, lambda begun: F.transform(begun, lambda at, place: F.struct(
            F.get(ordered, at).alias("term"), (F.coalesce(F.get(begun, place + 1), F.size(ordered)) - at).alias("times")
        )))

    return tx.bind(F.array_sort(tokens), runs)


def write_index(articles: DataFrame, text: Column, path: str) -> SearchIndex:
    """Index the ``text`` of all rows (with an id) in a new folder, and open the index."""
    spark = articles.sparkSession
    # Counting within the row leaves one shuffle: that which sorts the postings by word.
    worded = articles.select("id", F.monotonically_increasing_id().alias("row"), tx.tokens(text).alias("tokens"))
    sized = worded.select("id", "row", F.size("tokens").alias("length"), _counted(F.col("tokens")).alias("counted"))
    sized.write.parquet(f"{path}/articles")
    sized = spark.read.schema(sized.schema).parquet(f"{path}/articles")
    postings = sized.select(F.explode("counted").alias("one"), "row", "id", "length").select("one.*", "row", "id", "length")
    # The row in the order splits a word that most articles contain over several files.
    postings.repartitionByRange("term", "row").sortWithinPartitions("term", "row").write.parquet(f"{path}/postings")
    spark.read.parquet(f"{path}/postings").groupBy("term").agg(F.count(F.lit(1)).alias("articles")).write.parquet(f"{path}/terms")
    sized.agg(F.count(F.lit(1)).alias("articles"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    return SearchIndex(*[spark.read.parquet(f"{path}/{name}") for name in ("postings", "terms", "totals")])


def search(index: SearchIndex, searches: DataFrame, column: str, best: int = BEST) -> DataFrame:
    """The ``best`` articles for each different text in ``column``: that text, rank, id and score.

    One matching word is enough. Case does not matter. Scores are BM25, rounded to
    6 decimals; the smaller id comes first among equal ones. A search without
    words or matches has no rows.
    """
    words = F.array_sort(F.array_distinct(tx.tokens(F.col(column))))
    asked = searches.select(column).where(F.col(column).isNotNull()).distinct().withColumn("words", words)
    # Searches for the same words are answered once.
    weight = F.log(1 + (F.col("total.articles") - F.col("articles") + 0.5) / (F.col("articles") + 0.5))
    weighted = asked.select("words").distinct().select("words", F.explode("words").alias("term")).join(index.terms, "term").crossJoin(
        F.broadcast(index.totals.select(F.struct("articles", "mean_length").alias("total")))
    ).select("words", "term", weight.alias("weight"), F.col("total.mean_length").alias("mean_length"))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    part = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + held_back)
    scored = index.postings.join(weighted, "term").groupBy("words", "row", "id").agg(F.round(F.sum(part), SCORE_DIGITS).alias("score"))
    order = Window.partitionBy("words").orderBy(F.desc("score"), "id", "row")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return asked.join(ranked, "words").select(column, "rank", "id", "score")


#: The same searches, for topic keywords over all stored articles.
ARTICLE_SEARCH_SQL = r"""
WITH texts AS (
  SELECT id, row_number() OVER () AS r, list_transform(regexp_extract_all(
    coalesce(title, '') || chr(10) || coalesce(content, "text", ''), '[\p{L}\p{Nd}'']+'), lambda x: lower(x)) AS tokens FROM articles),
totals AS (SELECT count(*) AS total, avg(len(tokens)) AS A FROM texts),
counted AS (SELECT r, id, len(tokens) AS L, unnest(tokens) AS term FROM texts),
postings AS (SELECT r, id, L, term, count(*) AS f FROM counted GROUP BY ALL),
spread AS (SELECT term, count(*) AS n FROM postings GROUP BY term),
asked AS (SELECT keyword, unnest(list_distinct(list_transform(
    regexp_extract_all(keyword, '[\p{L}\p{Nd}'']+'), lambda x: lower(x)))) AS term FROM (SELECT DISTINCT keyword FROM topic_keywords)),
scored AS (
  SELECT keyword, r, id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * L / A)), 6) AS score
  FROM asked JOIN postings USING (term) JOIN spread USING (term), totals GROUP BY keyword, r, id)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY score DESC, id, r) AS INT) AS rank, id, score
FROM scored QUALIFY rank <= 50
"""
