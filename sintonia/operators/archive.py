"""The recording archive: catalogue, browser facets, directory listings and neighbours.

The archive is a directory tree of MP3 (radio) and MP4 (TV) recordings.  Every
operator here takes a listing DataFrame (``path`` relative to the archive root with
a leading ``/``, ``name``, ``size``), such as :func:`sintonia.sources.archive.list_archive`
produces, so the same code serves a live archive and a stored listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sintonia.functions.paths import media_path, parent_directory, path_segments, station_from_path
from sintonia.operators.asof import latest_before
from sintonia.operators.ranking import grouped_neighbors

# File suffixes that count as recordings, compared case-sensitively.
MEDIA_KINDS = {".mp3": "audio", ".mp4": "video"}


def media_files(listing: DataFrame) -> DataFrame:
    """Listing rows that are recordings, with ``kind`` and ``directory`` added."""
    kind = F.lit(None).cast("string")
    for suffix, name in reversed(list(MEDIA_KINDS.items())):
        kind = F.when(F.col("name").endswith(suffix), F.lit(name)).otherwise(kind)
    return (listing.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .withColumn("directory", parent_directory(F.col("path"))))


def recording_catalog(listing: DataFrame) -> DataFrame:
    """Every MP3 and MP4 file with its size, kind and directory (empty files included)."""
    return media_files(listing).select("path", "name", "size", "kind", "directory")


def archive_facets(listing: DataFrame) -> DataFrame:
    """Distinct years, months, channels and days of the TV archive holding recordings.

    TV recordings sit at ``/Y/M/C/D/...``, with a four-digit year as the first directory.
    """
    tv = media_files(listing).where(F.col("kind") == "video")
    dirs = F.slice(path_segments(F.col("path")), 1, F.size(path_segments(F.col("path"))) - 1)
    tv = tv.select(dirs.alias("d")).where((F.size("d") >= 4) & F.element_at("d", 1).rlike(r"^[0-9]{4}$"))
    y, m, c, d = (F.element_at("d", i) for i in (1, 2, 3, 4))
    levels = F.array(
        F.struct(F.lit("year").alias("level"), F.lit("/").alias("parent"), y.alias("name")),
        F.struct(F.lit("month").alias("level"), F.concat(F.lit("/"), y).alias("parent"), m.alias("name")),
        F.struct(F.lit("channel").alias("level"), F.concat_ws("/", F.lit(""), y, m).alias("parent"),
                 c.alias("name")),
        F.struct(F.lit("day").alias("level"), F.concat_ws("/", F.lit(""), y, m, c).alias("parent"),
                 d.alias("name")),
    )
    return tv.select(F.inline(levels)).distinct()


def archive_children(listing: DataFrame, directory: str | None = None) -> DataFrame:
    """Immediate children of every directory that holds recordings (at any depth), or only
    of ``directory`` when given.

    Each recording contributes its own row and one row per ancestor directory; the
    rows are then made distinct, which collapses the repeats with map-side partial
    aggregation before any shuffle.
    """
    files = media_files(listing)
    segs = path_segments(F.col("path"))
    dirs = F.slice(segs, 1, F.size(segs) - 1)
    ancestor_rows = F.transform(
        F.sequence(F.lit(1), F.size(dirs)),
        lambda i: F.struct(
            F.when(i == 1, F.lit("/")).otherwise(
                F.concat(F.lit("/"), F.array_join(F.slice(dirs, 1, i - 1), "/"))).alias("directory"),
            F.lit("directory").alias("type"),
            F.element_at(dirs, i).alias("name"),
            F.concat(F.lit("/"), F.array_join(F.slice(dirs, 1, i), "/")).alias("path"),
        ),
    )
    dir_rows = files.where(F.size(dirs) > 0).select(F.inline(ancestor_rows))
    file_rows = files.select("directory", F.lit("file").alias("type"), "name", "path")
    if directory is not None:
        wanted = directory.rstrip("/") or "/"
        below = F.lit(True) if wanted == "/" else F.col("path").startswith(wanted + "/")
        files = files.where(below)
        dir_rows = files.where(F.size(dirs) > 0).select(F.inline(ancestor_rows)).where(F.col("directory") == wanted)
        file_rows = files.where(F.col("directory") == wanted).select(
            "directory", F.lit("file").alias("type"), "name", "path")
    return dir_rows.distinct().unionByName(file_rows)


def recording_neighbors(listing: DataFrame) -> DataFrame:
    """Position, previous and next recording within each directory, ordered by name.

    Computed in one pass over range-partitioned slices, so a directory holding a
    large share of the archive is handled by many tasks and the listing is never
    joined to itself.
    """
    files = media_files(listing).select("path", "directory", "name")
    out = grouped_neighbors(files, ["directory"], [F.col("name").asc()], "name", "position", "prev_name",
                            "next_name")
    return out.select("path", "directory", F.col("position").cast("int"), "prev_name", "next_name")


def archive_facet_values(facets: DataFrame, level: str, parent: str = "/") -> DataFrame:
    """Names at one browser level under one parent, sorted (what a picker shows)."""
    return facets.where((F.col("level") == level) & (F.col("parent") == parent)).select("name").orderBy("name")


def radio_recordings(listing: DataFrame) -> DataFrame:
    """Radio recordings with the station and start that their path states: station, started_at, recording_path.

    Paths are ``/<station>/<YYYYMM>/<DD>/<HHMMSS>...mp3``; those with an impossible date or time are left out.
    """
    part = lambda k: F.regexp_extract("path", r"^/([^/]+)/([0-9]{4})([0-9]{2})/([0-9]{2})/"
                                              r"([0-9]{2})([0-9]{2})([0-9]{2})[^/]*\.mp3\z", k)
    numbers = [part(k).try_cast("int") for k in range(2, 8)]
    started = F.when(numbers[-1] < 60, F.try_make_timestamp_ntz(*numbers))
    return listing.select(part(1).alias("station"), started.alias("started_at"), F.col("path").alias("recording_path")).where(
        F.col("started_at").isNotNull())


def story_recordings(radio_news: DataFrame, listing: DataFrame) -> DataFrame:
    """For each story, its station's latest recording begun by the time it aired, and the seconds from one to the other.

    Of recordings that began together, the one with the lowest path counts. Columns: news_id, station,
    recording_path, started_at, offset_s; the last three are NULL without such a recording.
    """
    begun = radio_recordings(listing).groupBy("station", F.col("started_at").alias("aired_at")).agg(
        F.min("recording_path").alias("recording_path"))
    stories = radio_news.select(F.col("id").alias("news_id"), station_from_path(media_path(F.col("audio_url"))).alias("station"),
                                "aired_at")
    found = latest_before(stories, begun, "station", "aired_at", "recording")
    return found.select("news_id", "station", "recording.recording_path", F.col("recording.time").alias("started_at"),
                        F.timestamp_diff("SECOND", F.col("recording.time"), F.col("aired_at")).alias("offset_s"))


def catalog_changes(stored: DataFrame, live: DataFrame) -> DataFrame:
    """What became of each recording since a catalogue was stored: path, change, size.

    ``change`` is new, gone, resized or same. Both sides are listings, of which recordings count. ``size`` is
    the live size, or the stored one of a recording that is gone.
    """
    old = media_files(stored).select("path", F.col("size").alias("old_size"))
    now = media_files(live).select("path", "size")
    change = (F.when(F.col("old_size").isNull(), "new").when(F.col("size").isNull(), "gone")
              .when(F.col("old_size") != F.col("size"), "resized").otherwise("same"))
    return now.join(old, "path", "full").select("path", change.alias("change"), F.coalesce("size", "old_size").alias("size"))


def recording_gaps(listing: DataFrame) -> DataFrame:
    """Runs of days without a recording between a station's or channel's first and last recorded day.

    Radio files lie at ``/<station>/<YYYYMM>/<DD>/*.mp3``, TV files at ``/<YYYY>/<MM>/<channel>/<DD>/*.mp4``.
    Empty files, impossible dates and deeper folders, such as those of cut clips, don't count.
    Columns: kind, source, first_day, last_day, days.
    """
    shapes = {"radio": (r"^/([^/]+)/([0-9]{4})([0-9]{2})/([0-9]{2})/[^/]*\.mp3\z", (1, 2, 3, 4)),
              "tv": (r"^/([0-9]{4})/([0-9]{2})/([^/]+)/([0-9]{2})/[^/]*\.mp4\z", (3, 1, 2, 4))}
    recorded = None
    for kind, (pattern, places) in shapes.items():
        source, *date = (F.regexp_extract("path", pattern, k) for k in places)
        day = F.try_make_timestamp_ntz(*(d.try_cast("int") for d in date), *[F.lit(0)] * 3).cast("date")
        days = listing.where("size > 0").select(F.lit(kind).alias("kind"), source.alias("source"), day.alias("day"))
        recorded = days if recorded is None else recorded.union(days)
    # A source has one row a day here, so its window stays small.
    following = F.lead("day").over(Window.partitionBy("kind", "source").orderBy("day"))
    gaps = recorded.where("day is not null").distinct().withColumn("next", following)
    return gaps.select("kind", "source", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"),
                       (F.date_diff("next", "day") - 1).cast("long").alias("days")).where("days > 0")
