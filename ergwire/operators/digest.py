"""The daily email report: one row per date with its figures and the text of the mail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergwire.functions import entities as en
from ergwire.functions import text as tx
from ergwire.functions import times
from ergwire.operators.articles import clean_score, sentiment_label_expr

NAMES_PER_DAY = 5


def _top_names(dated: DataFrame) -> DataFrame:
    """Per date, the names found in the most articles; ties by name."""
    spelled = F.transform(en.parse_mentions(F.col("entities")), lambda mention: tx.title_case(mention["text"]))
    counts = dated.select("date", F.explode(F.array_distinct(spelled)).alias("name")).groupBy("date", "name").count()
    order = Window.partitionBy("date").orderBy(F.desc("count"), "name")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NAMES_PER_DAY)
    return top.groupBy("date").agg(F.array_sort(F.collect_list(F.struct("rank", "name"))).alias("ranked")).select(
        "date", F.transform("ranked", lambda one: one["name"]).alias("names")
    )


def daily_digest(stored: DataFrame) -> DataFrame:
    """Per UTC publication date: counts, mean sentiment and its change, top names, and the mail.

    ``change`` compares with the latest earlier date that has a sentiment. The
    mail lists every article of its date, so a row is as long as its date has
    titles and addresses; bodies are never read.
    """
    time, score = times.stored_time_to_utc(F.col("published_at")), clean_score(F.col("sentiment"))
    dated = stored.select(time.alias("time"), score.alias("score"), "title", "url", "entities", "id").where(
        "time IS NOT NULL"
    ).withColumn("date", times.utc_date(F.col("time")))
    label = sentiment_label_expr(F.col("score"))
    line = F.concat(F.lit("- "), F.coalesce("title", F.lit("")), F.lit("\n  "), F.coalesce("url", F.lit("")))
    days = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("articles"), F.avg("score").alias("sentiment"),
        *[F.count_if(label == name.capitalize()).alias(name) for name in ("positive", "neutral", "negative")],
        F.sort_array(F.collect_list(F.struct("time", "id", line.alias("line"))), asc=False).alias("lines"),
    )
    # One small row per calendar date meets in this window; the article lists stay behind.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    means = dated.groupBy("date").agg(F.avg("score").alias("mean")).select(
        "date", (F.col("mean") - F.last("mean", ignorenulls=True).over(earlier)).alias("change")
    )
    rows = days.join(means, "date").join(_top_names(dated), "date", "left").withColumn(
        "names", F.coalesce("names", F.array().cast("array<string>"))
    )

    def figure(value: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.format_string("%+.3f", value)).otherwise("none")

    report = F.concat_ws(
        "\n", F.format_string("Energy news of %s", F.col("date").cast("string")),
        F.format_string("%d articles: %d positive, %d neutral, %d negative", "articles", "positive", "neutral", "negative"),
        F.format_string("Sentiment %s, change %s", figure("sentiment"), figure("change")),
        F.concat(F.lit("Most named: "), F.array_join("names", ", ")), F.lit(""),
        F.array_join(F.transform("lines", lambda one: one["line"]), "\n"),
    )
    return rows.select(
        "date", "articles", "sentiment", "change", "positive", "neutral", "negative", "names", report.alias("report")
    )
