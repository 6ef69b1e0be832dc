"""Near terms, clips of mentions, archive gaps, online articles and merged accounts on hand-worked rows."""

import datetime as dt
import itertools

import pytest

from sintonia.config import DEFAULT, Tuning
from sintonia.functions.distance import fewest_between
from sintonia.operators import archive, maintenance, matching, places, reports

STORY = "id long, title string, body string, duration double, audio_url string"
KEYWORD = "id long, client_id long, term string, near_term string, is_deleted boolean"
INDEXED = Tuning(broadcast_max_rows=0, hot_key_rows=1, salt_buckets=3)


def links(spark, rows):
    return spark.createDataFrame(rows, "client_id long, news_id long")


def test_fewest_between_matches_all_pairs():
    for text, a, b in itertools.product(("aabaab", "abcabc xx abab", "aaaa", "ñu b ñ"), ("a", "aa", "ab", "ñ", "x x"), ("b", "ab", "aa", "u", " ")):
        ends = [(i, j) for i in range(len(text)) for j in range(len(text)) if text.startswith(a, i) and text.startswith(b, j)]
        want = min((max(0, j - i - len(a), i - j - len(b)) for i, j in ends), default=None)
        assert fewest_between(text, a, b) == want, (text, a, b)


@pytest.mark.parametrize("tuning", [DEFAULT, INDEXED])
def test_near_terms(spark, tuning):
    stories = spark.createDataFrame([
        (1, "AGUA y luz", "luz, agua", 1.0, None), (2, "agua", "luz", 1.0, None), (3, None, "Agua 🙂 luz agualuz", 1.0, None),
        (4, "50% de agua_", None, 1.0, None), (5, "agua luz", None, 1.0, None)], STORY)
    words = spark.createDataFrame([(1, 1, "Agua", "LUZ", True), (2, 1, "50%", "agua_", None), (3, 1, "agua", "", False),
                                   (4, 1, None, "luz", False), (5, 2, "agua", "luz", False), (6, None, "agua", "luz", False)], KEYWORD)
    news = links(spark, [(1, 1), (1, 1), (1, 2), (1, 3), (1, 4), (2, 5), (1, 9), (None, 1)])
    got = sorted(map(tuple, places.near_terms(news, stories, words, tuning).collect()))
    assert got == [(1, 1, 1, 2), (1, 3, 1, 0), (1, 4, 2, 4), (2, 5, 5, 1)]


def test_gaps_lie_between_recorded_days(spark):
    paths = {"/emisora-a/202402/27/a.mp3": 5, "/emisora-a/202402/28/a.mp3": 0, "/emisora-a/202403/01/a.mp3": 5, "/emisora-a/202403/01/b.mp3": 5,
             "/emisora-a/202402/30/a.mp3": 5, "/emisora-a/202402/28/Fragmentos/a.mp3": 5, "/emisora-a/202403/05/a.MP3": 5,
             "/2024/01/canal-1/01/a.mp4": 1, "/2024/01/canal-1/02/a.mp4": 1, "/2024/01/canal-1/04/a.mp4": 1, "/2024/01/canal-2/04/a.mp4": 1}
    listing = spark.createDataFrame([(p, p.rsplit("/", 1)[1], n) for p, n in paths.items()], "path string, name string, size long")
    got = sorted(map(tuple, archive.recording_gaps(listing).collect()))
    assert got == [("radio", "emisora-a", dt.date(2024, 2, 28), dt.date(2024, 2, 29), 2), ("tv", "canal-1", dt.date(2024, 1, 3), dt.date(2024, 1, 3), 1)]


def test_articles_go_to_clients_whose_active_terms_they_contain(spark):
    articles = spark.createDataFrame([(1, "Agua", "agua y\nluz"), (2, None, "LUZ"), (3, "nada", None)], "id long, title string, body string")
    words = spark.createDataFrame([(1, 1, "agua", None, False), (2, 1, "AGUA", None, False), (3, 1, "y%l_z", None, False), (4, 2, "luz", None, False),
                                   (5, 2, "agua", None, True), (6, 2, "agua", None, None), (7, 3, "  ", None, False), (8, None, "luz", None, False)], KEYWORD)
    got = sorted(map(tuple, matching.named_articles(articles, words).collect()))
    assert got == [(1, 1, 3, True), (2, 1, 1, False), (2, 2, 1, False)]


def test_accounts_with_one_name_are_merged_into_the_first(spark):
    accounts = spark.createDataFrame([(1, "Río ", None), (2, "RÍO", False), (3, "río  ", False), (4, " río", False), (5, "Rio", False),
                                      (6, None, False), (7, None, False), (8, " ", False), (9, "", False), (10, "río", True)],
                                     "id long, name string, is_deleted boolean")
    merged = maintenance.duplicate_clients(accounts)
    assert list(map(tuple, merged.collect())) == [(3, 2)]
    moved = maintenance.relinked(links(spark, [(3, 1), (2, 1), (None, 2), (9, 3)]), merged)
    assert sorted(map(tuple, moved.collect()), key=str) == [(2, 1), (2, 1), (9, 3), (None, 2)]
    assert maintenance.duplicate_clients(maintenance.soft_delete(accounts, merged.select("client_id"))).count() == 0


def test_suggested_words_are_typical_and_not_in_keywords(spark):
    stories = spark.createDataFrame([(1, "Río Río", "crece 7veces"), (2, "río", None), (3, "crece", "sol"), (4, None, None)],
                                    "id long, title string, body string")
    words = spark.createDataFrame([(1, 1, "las VECES que", None, True), (2, 2, None, None, False)], KEYWORD)
    news = links(spark, [(1, 1), (1, 1), (1, 2), (1, 9), (2, 3), (None, 3)])
    got = sorted(map(tuple, reports.keyword_suggestions(news, stories, words).collect()))
    # Client 1 has 2 of 4 stories: "río" scores 2 * 4 - 2 * 2, and "crece" 1 * 4 - 2 * 2, which is too little.
    assert got == [(1, 1, "río", 2, 2, 4), (2, 1, "sol", 1, 1, 3), (2, 2, "crece", 1, 2, 2)]
