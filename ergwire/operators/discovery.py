"""New names for the gazetteer, found by the company that listed names keep.

Capitalized phrases are taken from all bodies with the word before and after
them. Words that mostly stand next to listed organizations, or next to listed
places, speak for that label, and an unlisted phrase that such words surround
about as often as listed names is a new name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergwire.functions import text as tx
from ergwire.operators.enrich import known_names, named_rows
from ergwire.session import checkpoint_root, new_work_dir

#: A new name stands in this many articles at least.
LEAST_ARTICLES = 3
#: How typical its surroundings are, as a part of what is usual for listed names.
LEAST_LIKENESS = 0.5
LABELS = ("ORG", "GPE")

_CAPITALIZED = r"\p{Lu}[\p{L}\p{Nd}']*"
#: What may stand between two capitalized words of one name.
_LINK = r"(?: | & |-|\.| (?:of|for|de|du|da|of the) )"
_PHRASE = (
    r"(?:(?<=(?<![\p{L}\p{Nd}'])(\p{L}{1,20}) )|)(?<![\p{L}\p{Nd}'])"
    rf"({_CAPITALIZED}(?:{_LINK}{_CAPITALIZED})*)(?: |)(?:(?<= )(?=(\p{{L}}{{1,20}}))|)"
)


def _phrases(bodies: DataFrame, body: Column) -> DataFrame:
    """How often each phrase (``name``, its tokens) stands between the words ``before`` and ``after``, '' for none."""
    before, phrase, after = [F.regexp_extract_all(body, F.lit(_PHRASE), group) for group in (1, 2, 3)]
    found = F.arrays_zip(before.alias("before"), phrase.alias("phrase"), after.alias("after"))
    return bodies.select(F.explode(found).alias("one")).select(
        F.array_join(tx.tokens(F.col("one.phrase")), " ").alias("name"),
        F.lower("one.before").alias("before"), F.lower("one.after").alias("after"),
    ).groupBy("name", "before", "after").agg(F.count(F.lit(1)).alias("times"))


def _evidence(phrases: DataFrame, side: str) -> DataFrame:
    """For each word on one side, the part of its phrases that are listed under each label."""
    share = [
        (F.sum(F.when(F.col("label") == label, F.col("times")).otherwise(0)) / F.sum("times")).alias(f"{side}_{label}")
        for label in LABELS
    ]
    return phrases.groupBy(side).agg(*share)


def discover_names(stored: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """name, label and number of articles of the names that bodies contain and the gazetteer lacks.

    The name is spelled as most bodies do. Articles count if they contain its
    tokens one after another, whatever their case. An empty gazetteer teaches
    nothing, so nothing is found.
    """
    checkpoint_root(stored.sparkSession)
    listed = known_names(gazetteer).select("name", F.col("labels")[0].alias("label"))
    phrases = _phrases(stored, tx.article_body()).join(listed, "name", "left").checkpoint()
    judged = phrases.join(_evidence(phrases, "before"), "before").join(_evidence(phrases, "after"), "after")
    scores = judged.groupBy("name", "label").agg(*[
        (F.sum(F.greatest(f"before_{label}", f"after_{label}") * F.col("times")) / F.sum("times")).alias(label) for label in LABELS
    ]).checkpoint()
    usual = scores.agg(*[F.percentile_approx(F.when(F.col("label") == label, F.col(label)), 0.5).alias(f"usual_{label}") for label in LABELS])
    likeness = [F.coalesce(F.col(label) / F.col(f"usual_{label}"), F.lit(0.0)) for label in LABELS]
    new = scores.where("label IS NULL").crossJoin(F.broadcast(usual)).where(F.greatest(*likeness) >= LEAST_LIKENESS).select(
        "name", F.when(likeness[0] >= likeness[1], LABELS[0]).otherwise(LABELS[1]).alias("label")
    )
    # Read from a file, the list has a known size, so Spark sends a short one to the texts instead of shuffling them.
    folder = new_work_dir(stored.sparkSession, "new-names")
    new.write.parquet(folder)
    new = stored.sparkSession.read.schema(new.schema).parquet(folder)
    mentions = named_rows(stored, tx.article_body(), new)
    spelled = mentions.groupBy("name", "text").agg(F.count(F.lit(1)).alias("times"))
    # Ordinary words are capitalized now and then, names mostly.
    capitals = F.sum(F.when(F.col("text").rlike(r"^\p{Lu}"), F.col("times")).otherwise(0))
    spelling = spelled.groupBy("name").agg(
        F.max(F.struct("times", "text"))["text"].alias("text"), (capitals * 2 >= F.sum("times")).alias("capitalized")
    ).where("capitalized")
    articles = mentions.select("name", "row").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("articles"))
    return articles.where(F.col("articles") >= LEAST_ARTICLES).join(spelling, "name").join(new, "name").select(
        F.col("text").alias("name"), "label", "articles"
    )
