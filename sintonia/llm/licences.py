"""Licence texts and notices, found by canonical digests.

A text is brought into one form that ignores case, punctuation, line breaks, copyright lines,
titles of short licences, named holders and spelling variants, and its SHA-256 is looked up among those of known licences. Looked up
are whole texts only: the document itself, each of its blocks between empty lines, and each of
its lines. So a licence that is merely discussed isn't reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names in notices such as "Licensed under the MIT License", by SPDX identifier.
NOTICES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL-3.0", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0", "LGPLv3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
}

#: SHA-256 of the canonical form of whole licence texts.
DIGESTS = [
    ("0BSD", "0baa8667c76fbec04fe727a7dd17aae961d0641457f239caf058d4f562c43c0d"),
    ("Apache-2.0", "c099564f6538c64dab1ee99a44c584bb8b62c4bf737c02df850f23fb2adbebd3"),
    ("BSD-2-Clause", "8bdff72cf128f7850decaafc0921afe7f595e05e1086cd248120dbbafdb560ca"),  # numbered
    ("BSD-2-Clause", "fd0ad3b700184692cbb784accb0a0c07da669851b06353d096636a566134b3ee"),
    ("BSD-3-Clause", "57acaf09c03f3ad45f1b76e83e72e7ff5eac33a9ed06d83cd5b5ab653847ca21"),  # numbered
    ("BSD-3-Clause", "898c7a168545915315e7516db3bb371a5e379297c1f119004c7d9062179cafb4"),
    ("CC-BY-4.0", "e141e15ae8c566a05ed834ff117fce965d8c5571caa55066ec18aedf7b4b6784"),
    ("CC-BY-4.0", "f293c62ccee73b67d5ae9603b98b58e00c232a8143fcfd5ec350f62e5d3555a2"),  # with preface
    ("CC-BY-SA-4.0", "79859f0f86ac325d3c40031f332c2bf80276cd09cee25f22bfa3ef96dc96396e"),
    ("CC-BY-SA-4.0", "b7b88e32786ee46d8f19ba3d266d1ce8d6ef4b183a3a69145029ba484817db71"),  # with preface
    ("CC0-1.0", "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f"),
    ("GFDL-1.3", "fc228d102c82e33d31ff3c8200dcc68c05525774cafee479c6dc77613038f1e1"),
    ("GPL-2.0", "061acf9e6cb9d6f6246f783a56874ec32d491e04c6b57a129d01208462226bb0"),
    ("GPL-3.0", "d071aaa030f0138c1bacd01416bba30916be989ca2874f92bac8cdd31e36c2b4"),
    ("ISC", "1e8561965473f4920d6a80a8454b68656e35f948ed67c99dd2784b8ddaa0a127"),
    ("ISC", "43b9d5997c097121be38fea27fa905ab04c7962200cdff31b65fb8a69da30f9e"),  # "and/or distribute"
    ("LGPL-2.1", "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-3.0", "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MIT", "aa9626e471f65dbcb5d97dd168d16f67e8f3696c4a817adbcd1d7c8a663307d5"),
    ("MPL-2.0", "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a"),
]

_COPYRIGHT = r"(?m)^[^\p{L}\n(©]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)[^\n]*$|^\W*all rights reserved\W*$"
_GRANT = (r"(?m)^(?:this (?:work|file|software|project|program|document|text) is )?"
          r"(?:licensed|released|distributed|published|available) under (?:the terms of )?(?:the )?")
#: Lines above the text of short licences, such as "The MIT License (MIT)"; one that stands alone stays.
_TITLE = (r"(?m)^(?:the )?(?:(?:mit|isc|0bsd|zero clause bsd|bsd zero clause|(?:new |modified |simplified |revised )?bsd"
          r"|bsd [023] clause|[023] clause bsd)(?: license)?(?: (?:mit|isc|0bsd))?)$(?=\n+.)")
#: Where short licences name their holder.
_HOLDER = (r"\b(neither\sthe\sname|provided\sby|provided\sas\sis\sand|in\sno\sevent\sshall)s?\s[\p{L}\p{N}\s]{1,200}?"
           r"\s(nor\sthe\snames\sof|as\sis\sand\sany|disclaim|be\sliable)s?\b")


def canonical(text: Column) -> Column:
    """A text in lower case without punctuation, copyright lines, titles, holders and spelling variants.

    Lines stay apart; empty ones are at most one in a row.
    """
    t = F.regexp_replace(F.lower(text), _COPYRIGHT, "")
    for variant, usual in (("licence", "license"), ("&", " and "), ("non-commercial", "noncommercial")):
        t = F.replace(t, F.lit(variant), F.lit(usual))
    t = F.regexp_replace(t, r"[^\p{L}\p{N}\n]+", " ")
    t = F.replace(F.replace(t, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n"))
    t = F.regexp_replace(F.regexp_replace(F.trim(t), _TITLE, ""), _HOLDER, "$1 $2")
    t = F.regexp_replace(t, r"\n{3,}", "\n\n")
    return F.trim(F.regexp_replace(t, _GRANT, "under "), F.lit("\n "))


def _one_line(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\n\n"), F.lit("\n")), F.lit("\n"), F.lit(" "))


def digest(text: Column) -> Column:
    """The digest of a whole text's canonical form."""
    return F.sha2(_one_line(canonical(text)), 256)


def known(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """Known digests by licence: notices, licence texts and ``texts`` of the caller's own."""
    pairs = [(name, f"Licensed under {x}") for name, names in NOTICES.items() for x in names]
    table = lambda rows, column: spark.range(1).select(F.inline(F.array(
        *(F.struct(F.lit(a).alias("licence"), F.lit(b).alias(column)) for a, b in rows))))
    notices = table(pairs + list((texts or {}).items()), "text").select("licence", digest(F.col("text")).alias("digest"))
    return notices.union(table(DIGESTS, "digest")).distinct()


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", licences: DataFrame | None = None) -> DataFrame:
    """The known licences in each document: the id, ``licence``, ``whole`` (the document is
    nothing but that licence) and ``places`` (parts of the document that match).

    Documents without a known licence have no row, NULL and empty texts among them. Rows that
    share an id are taken together, also those without one. ``licences`` replaces
    :func:`known`; it has a row per known digest and is sent to every task, so it must stay
    in the thousands.
    """
    units = F.concat(F.array(F.col("t")), F.split("t", "\n\n"), F.split("t", "\n"))
    parts = (docs.where(F.col(text_col).isNotNull()).select(F.col(id_col), canonical(F.col(text_col)).alias("t"))
             .select(id_col, F.posexplode(units).alias("place", "part")).where("part != ''")
             .select(id_col, "place", F.sha2(_one_line(F.col("part")), 256).alias("digest")))
    found = parts.join(F.broadcast(known(docs.sparkSession) if licences is None else licences), "digest")
    # A document of one line is its own only block and line.
    return found.groupBy(id_col, "licence").agg(
        F.max(F.col("place") == 0).alias("whole"),
        F.greatest(F.lit(1), F.count(F.when(F.col("place") > 0, 1)) - F.count(F.when(F.col("place") == 0, 1))).alias("places"))
