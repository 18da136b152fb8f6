"""Find licence notices in whole texts.

Two ways give labels.  Fixed phrases are counted wherever their words stand next to each
other.  Reworded notices are found by an exact set-similarity join of text blocks with
notice templates.  Blocks are short overlapping runs of words that go on over line breaks, since
notices are mostly wrapped; words that stand far apart never share one.  Tokens are ordered by how rare they are in the
corpus, and prefix, length and positional filters leave only blocks that can hold enough of a
template.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.llm.common import stored
from dailydiff.session import load_table

#: Phrases and the licence that each one names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening sentences of public licence notices.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
]

#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9

# All ASCII other than digits and lower-case letters parts words.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _template_rows(templates: list[tuple[str, str]], order: list[str], containment: float) -> list[tuple]:
    """One row per token of each template's prefix, with what the filters need."""
    rank = {token: i for i, token in enumerate(order)}
    rows = []
    for number, (label, text) in enumerate(templates):
        tokens = sorted(set(text.split()), key=rank.__getitem__)
        needed = math.ceil(containment * len(tokens) - 1e-9)
        rows += [(token, number, label, tokens, needed, len(tokens) - 1 - at)
                 for at, token in enumerate(tokens[: len(tokens) - needed + 1])]
    return rows


def contained_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                      containment: float = CONTAINMENT) -> DataFrame:
    """Each document's templates whose distinct words stand in one block to at least ``containment``.

    Returns ``doc_id, label, score``, one row per document and label, the score being the
    largest share of a template's words in one block.  Documents without any are left out.
    A block is a run of twice as many words as the longest template has; every passage one and a
    half times as long as that template lies within one.  Only words of the templates can
    count, so blocks are cut down to those first.
    """
    spark = docs.sparkSession
    vocabulary = sorted({token for _, text in templates for token in text.split()})
    least = min(math.ceil(containment * len(set(text.split())) - 1e-9) for _, text in templates)
    known = F.array(*map(F.lit, vocabulary))
    # Only a text that holds enough of some template as a whole can hold it in a run of words.
    words = F.split(_lower(F.col("text")), _BREAKS)
    held = F.array_intersect(words, known)
    wanted = [sorted(set(text.split())) for _, text in templates]
    enough = F.exists(F.array(held), lambda h: functools.reduce(operator.or_, [
        F.size(F.array_intersect(h, F.array(*map(F.lit, w)))) >= math.ceil(containment * len(w) - 1e-9) for w in wanted]))
    step = -(-max(len(text.split()) for _, text in templates) // 2)
    # The words are bound once for all runs of a text.
    runs = F.flatten(F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w), F.lit(step)), lambda at: F.array_intersect(F.slice(w, at, 4 * step), known))))
    blocks = stored(docs.where(enough).select("doc_id", F.explode(runs).alias("tokens")).where(F.size("tokens") >= least), "licence-blocks")  # length filter
    # One row per word of the templates, however large the corpus.
    counts = dict(blocks.select(F.explode("tokens").alias("token")).groupBy("token").count().collect())
    order = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    prefixes = spark.createDataFrame(
        _template_rows(templates, order, containment),
        "token string, template int, label string, wanted array<string>, needed int, wanted_after int")
    ordered = blocks.select("doc_id", F.array_intersect(F.array(*map(F.lit, order)), "tokens").alias("tokens"))
    size = F.size("tokens")
    probes = ordered.select("doc_id", "tokens", F.posexplode(F.slice("tokens", 1, size - least + 1)).alias("at", "token"))
    shared = F.size(F.array_intersect("tokens", "wanted"))
    return (
        probes.join(F.broadcast(prefixes), "token")  # bounded by the templates
        .where((size >= F.col("needed"))
               & (1 + F.least("wanted_after", size - 1 - F.col("at")) >= F.col("needed")))  # positional filter
        .where(shared >= F.col("needed"))
        .groupBy("doc_id", "label").agg(F.max(shared / F.size("wanted")).alias("score")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence labels of every document, over its whole text.

    Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.
    ``n_base`` counts the places where a phrase stands, ``first_word`` and ``last_word`` are
    the smallest and largest word number at which one starts (null without any), and
    ``base_labels`` names their licences.  ``labels`` adds those of
    :func:`contained_notices`; ``score`` is 1 for a phrase, else the best containment, else
    0.  A null text is empty.  Repeated document rows are each reported; a null ``doc_id``
    gets the labels found in all rows without one.
    """
    words = F.regexp_replace(_lower(F.coalesce("text", F.lit(""))), _BREAKS, " ")
    spaced = docs.select("doc_id", F.concat(F.lit(" "), F.trim(words), F.lit(" ")).alias("words"))
    spaced = spaced.withColumn("n_words", F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1))
    counts, firsts, lasts, names = [], [], [], []
    for phrase, label in phrases.items():
        # The space after a match may open the next one.
        found = F.contains("words", F.lit(f" {phrase} "))
        parts = F.split("words", f" {phrase}(?= )")
        counts.append(F.when(found, F.size(parts) - 1).otherwise(0))
        firsts.append(F.when(found, _spaces(F.element_at(parts, 1))))
        lasts.append(F.when(found, F.col("n_words") - (_spaces(F.element_at(parts, -1)) - 1) - len(phrase.split())))
        names.append(F.when(found, F.lit(label)))
    pick = lambda f, cols: f(*cols, F.lit(None)) if len(cols) == 1 else f(*cols)
    base = spaced.select(
        "doc_id", F.col("n_words").cast("long"), sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        pick(F.least, firsts).cast("long").alias("first_word"), pick(F.greatest, lasts).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*names)))).alias("base"))
    more = (contained_notices(docs, templates, containment).groupBy(F.col("doc_id").alias("id"))
            .agg(F.collect_set("label").alias("found"), F.max("score").alias("best")))
    return base.join(more, F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every row of ``documents``."""
    return scan_licenses(load_table(spark, folder, "documents"))
