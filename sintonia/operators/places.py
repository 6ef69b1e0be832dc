"""Where in a story its clients' keywords stand: distances to near terms, and clips of the audio.

Terms are taken literally here, wildcards included, in any case; keywords flagged deleted count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sintonia.config import DEFAULT, Tuning
from sintonia.functions.distance import characters_between, places_of
from sintonia.operators.joins import fits_broadcast, skew_join
from sintonia.operators.matching import assignments
from sintonia.operators.mentions import literal_terms, mentions
from sintonia.operators.partitioning import spread


def _with_terms(client_news: DataFrame, stories: DataFrame, terms: DataFrame, tuning: Tuning) -> DataFrame:
    """Distinct assignments with their story and each of the client's ``terms`` that may occur in it.

    Terms too many to copy to every task are found by the index of terms first."""
    pairs = assignments(client_news).distinct()
    if fits_broadcast(terms, tuning):
        return pairs.join(stories, "news_id").join(F.broadcast(terms), "client_id")
    wanted = literal_terms(terms.select(F.col("term_l").alias("term")))
    said = mentions(stories.select("news_id", "title_l", "body_l"), wanted, tuning).select("news_id", "term_l")
    said = said.join(pairs, "news_id").checkpoint()
    return skew_join(said, terms, ["client_id", "term_l"], "inner", tuning, salt_cols=["news_id"]).join(stories, "news_id")


def near_terms(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame, tuning: Tuning = DEFAULT) -> DataFrame:
    """How close keywords stand to their near terms in stories of their client: client_id, news_id, keyword_id, distance.

    Both terms must occur in the title or both in the body. The distance is the fewest characters
    between them, 0 if they touch or overlap.
    """
    terms = keywords.where((F.col("term") != "") & (F.col("near_term") != "") & F.col("client_id").isNotNull()).select(
        "client_id", F.col("id").alias("keyword_id"), F.lower("term").alias("term_l"), F.lower("near_term").alias("near_l"))
    stories = spread(radio_news, "id").select(F.col("id").alias("news_id"), F.lower("title").alias("title_l"),
                                              F.lower("body").alias("body_l"))
    both = lambda text: F.coalesce(F.col(text).contains(F.col("term_l")) & F.col(text).contains(F.col("near_l")), F.lit(False))
    # Only texts with both terms are measured.
    measured = [characters_between(F.when(both(text), F.col(text)), F.col("term_l"), F.col("near_l")) for text in ("title_l", "body_l")]
    return _with_terms(client_news, stories, terms, tuning).where(both("title_l") | both("body_l")).select(
        "client_id", "news_id", "keyword_id", F.least(*measured).alias("distance"))


def mention_clips(client_news: DataFrame, radio_news: DataFrame, keywords: DataFrame, margin: float = 15.0,
                  tuning: Tuning = DEFAULT) -> DataFrame:
    """Stretches of audio in which a client's keywords are said: client_id, news_id, clip, audio_url, start_s, end_s, mentions.

    A term is taken to sound where it begins in the body, as if all characters took equally long.
    A clip reaches from ``margin`` seconds before its first mention to ``margin`` after its last one;
    mentions whose stretches overlap or touch share one. ``clip`` counts from 1 within a client's story.
    """
    terms = keywords.where((F.col("term") != "") & F.col("client_id").isNotNull()).select(
        "client_id", F.lower("term").alias("term_l")).distinct()
    playable = F.col("audio_url").isNotNull() & F.col("body").isNotNull() & (F.col("duration") > 0) & (F.col("duration") < float("inf"))
    stories = spread(radio_news.where(playable), "id").select(
        F.col("id").alias("news_id"), F.lit(None).cast("string").alias("title_l"), F.lower("body").alias("body_l"), "audio_url", "duration")
    said = _with_terms(client_news, stories, terms, tuning).where(F.col("body_l").contains(F.col("term_l"))).select(
        "client_id", "news_id", "audio_url", "duration", F.length("body_l").alias("n"),
        F.explode(places_of(F.col("body_l"), F.col("term_l"))).alias("at")).distinct()
    said = said.withColumn("s", F.col("duration") * F.col("at") / F.col("n"))
    # A window holds the mentions of one client in one story.
    order = Window.partitionBy("client_id", "news_id").orderBy("at")
    apart = F.coalesce(F.col("s") - margin > F.lag("s").over(order) + margin, F.lit(True))
    clips = said.withColumn("apart", apart.cast("int")).withColumn("clip", F.sum("apart").over(order).cast("int"))
    return clips.groupBy("client_id", "news_id", "clip", "audio_url", "duration").agg(
        F.min("s").alias("first"), F.max("s").alias("last"), F.count(F.lit(1)).alias("mentions")).select(
        "client_id", "news_id", "clip", "audio_url", F.greatest(F.lit(0.0), F.col("first") - margin).alias("start_s"),
        F.least("duration", F.col("last") + margin).alias("end_s"), "mentions")


def cut_requests(clips: DataFrame) -> DataFrame:
    """``clips`` as requests for :func:`sintonia.operators.clips.plan_audio_clips`, in whole seconds that cover them."""
    start, end = F.floor("start_s"), F.ceil("end_s")
    fields = {"start_minute": F.floor(start / 60), "start_second": start % 60, "end_minute": F.floor(end / 60), "end_second": end % 60}
    return clips.select("client_id", "news_id", "clip", F.col("audio_url").alias("url"),
                        *(value.cast("string").alias(name) for name, value in fields.items()))
