"""Keyword matching as Column expressions.

A client's keyword is tested against a story the way the monitoring database's
``LIKE '%' + term + '%'`` test does: the lower-cased title or lower-cased body must
contain the lower-cased term, where inside the term ``%`` is any run of characters
(newlines included), ``_`` is exactly one character and ``[..]`` is a character class
(``[^..]`` negated).  Everything else, a backslash included, is literal.  Accents
and trailing spaces matter, an empty term matches any non-null text and a NULL term
or text matches nothing.  A class that is never closed, an empty class or a range
with its ends out of order makes the term match nothing.

Plain terms (no wildcard) are tested with a byte-level ``contains``; only terms that
hold a wildcard go through a regular expression, which Spark compiles per row.
All of it stays inside whole-stage code generation: there is no Python on this path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are special in a Java regular expression outside a class.
_REGEX_META = r"[\\.^$|?*+()\[\]{}]"
# Characters that are special inside a Java character class.
_CLASS_META = r"([\\\[\]&])"
# A term splits into classes ``[..]`` and single characters; ``(?s)`` lets a newline
# in the term be a character too.
_TOKEN = r"(?s)(\[[^\]]*\]|.)"


def _token_to_regex(tok: Column) -> Column:
    body = F.substring(tok, 2, F.length(tok) - 2)
    negated = body.startswith("^")
    rest = F.when(negated, F.substring(body, 2, F.length(body))).otherwise(body)
    escaped_rest = F.regexp_replace(rest, _CLASS_META, r"\\$1")
    as_class = F.concat(F.lit("["), F.when(negated, F.lit("^")).otherwise(F.lit("")),
                        escaped_rest, F.lit("]"))
    # A range whose ends are out of order (``[z-a]``) is malformed, as is an empty class.
    reversed_range = F.exists(F.regexp_extract_all(rest, F.lit(r"(?s)(.)-(.)"), 0),
                              lambda r: F.substring(r, 1, 1) > F.substring(r, 3, 1))
    return (
        F.when(tok == "%", F.lit(".*"))
        .when(tok == "_", F.lit("."))
        .when(tok == "[", F.lit(None).cast("string"))          # class never closed
        .when(tok.startswith("[") & ((F.length(rest) == 0) | reversed_range), F.lit(None).cast("string"))
        .when(tok.startswith("["), as_class)
        .when(tok.rlike("^" + _REGEX_META + "$"), F.concat(F.lit("\\"), tok))
        .otherwise(tok)
    )


def like_regex(term_lower: Column) -> Column:
    """Java regex equivalent to the LIKE pattern ``term_lower`` (searched with ``find``).

    NULL when the term is NULL or holds a malformed class, so that it matches nothing.
    """
    tokens = F.regexp_extract_all(term_lower, F.lit(_TOKEN), 1)
    parts = F.transform(tokens, _token_to_regex)
    joined = F.array_join(parts, "")
    # array_join skips NULL elements, so a malformed token must null the whole pattern.
    malformed = F.exists(parts, lambda p: p.isNull())
    return F.when(term_lower.isNull() | malformed, F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("(?s)"), joined)
    )


def is_plain_term(term: Column) -> Column:
    """True when the term holds no LIKE wildcard, so a substring test is exact."""
    return ~term.rlike(r"[%_\[]")


def prepared_terms(keywords_df, term_col: str = "term"):
    """Adds ``term_l`` (lower-cased term), ``term_re`` and ``term_plain`` to a keyword table.

    Runs once per keyword row, so the per-story test only evaluates ``contains`` or a
    regex find against the story text.
    """
    term_l = F.lower(F.col(term_col))
    return (
        keywords_df
        .withColumn("term_l", term_l)
        .withColumn("term_plain", is_plain_term(F.col(term_col)))
        .withColumn("term_re", F.when(is_plain_term(F.col(term_col)), F.lit(None).cast("string"))
                    .otherwise(like_regex(term_l)))
    )


def text_matches(text_l: Column, term_l: Column, term_re: Column, term_plain: Column) -> Column:
    """Null-aware test of one lower-cased text against one prepared term."""
    return F.when(term_plain, text_l.contains(term_l)).otherwise(F.regexp_like(text_l, term_re))


def story_matches(title_l: Column, body_l: Column, term_l: Column, term_re: Column,
                  term_plain: Column) -> Column:
    """True when the lower-cased title or body contains the term as a LIKE pattern.

    Never NULL: a NULL side contributes nothing and a NULL term matches nothing.
    """
    hit = (text_matches(title_l, term_l, term_re, term_plain)
           | text_matches(body_l, term_l, term_re, term_plain))
    return F.coalesce(hit & term_l.isNotNull(), F.lit(False))


def keyword_match(title: Column, body: Column, term: Column) -> Column:
    """Predicate Column: does ``term`` match ``title`` or ``body`` as a LIKE pattern?

    Convenience form for ad-hoc filters; the batch jobs prepare the terms once with
    :func:`prepared_terms` instead.
    """
    term_l = F.lower(term)
    plain = is_plain_term(term)
    regex = like_regex(term_l)
    return story_matches(F.lower(title), F.lower(body), term_l, regex, plain)
