"""Licence notices in documents by an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.tables import documents, whole_text

CONTAINMENT = 0.8
#: Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual notices, by label.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit-release": "Released under the MIT License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words_of(text: str) -> list[str]:
    """Lower-case words of a template."""
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", text.lower())


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def word_counts(texts: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each template word occurs, over all documents."""
    present = F.filter(
        F.array(*map(F.lit, vocabulary)), lambda w: F.array_contains(F.col("words"), w)
    )
    rows = texts.select(F.array_distinct(_words(F.col("text"))).alias("words")).select(F.explode(present).alias("word"))
    found = {row.word: row["count"] for row in rows.groupBy("word").count().collect()}
    return {word: found.get(word, 0) for word in vocabulary}


def _places(words: Column, phrase: list[str]) -> Column:
    """Starts of all places where the phrase's words stand consecutively."""
    last = F.size(words) - len(phrase)
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.filter(starts, lambda i: F.slice(words, i + 1, len(phrase)) == F.array(*map(F.lit, phrase)))


def _best_block(words: Column, template: list[str], order: dict[str, int], containment: float) -> Column:
    """The largest share of the template's words that one text block holds, if it reaches the threshold.

    Blocks are two template lengths long and start every template length, so each passage as long
    as the template lies in one. A block must hold one of the template's rarest words (prefix
    filter), enough distinct words (length filter), and enough template words after the first rare
    one in the common order (positional filter); only then are the sets compared.
    """
    tokens = sorted(set(template), key=lambda w: (order[w], w))
    needed = math.ceil(containment * len(tokens) - 1e-9)
    length = len(template)
    rare = F.array(*map(F.lit, tokens[: len(tokens) - needed + 1]))
    ordered = F.array(*map(F.lit, tokens))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(length))
    blocks = F.transform(starts, lambda i: F.array_distinct(F.slice(words, i, 2 * length)))
    likely = F.filter(blocks, lambda b: F.arrays_overlap(b, rare) & (F.size(b) >= needed))
    first = lambda b: F.array_position(ordered, F.element_at(F.array_intersect(rare, b), 1))
    reachable = F.filter(likely, lambda b: len(tokens) - first(b) + 1 >= needed)
    share = F.array_max(F.transform(reachable, lambda b: F.size(F.array_intersect(ordered, b)) / len(tokens)))
    return F.when(share >= needed / len(tokens), share)


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str] | None = None,
    phrases: dict[str, str] | None = None, containment: float = CONTAINMENT,
) -> DataFrame:
    """Licence phrases and notices of every document.

    The template words are ordered by how many documents hold them. A document without any rare
    template word is settled by one pattern search; the others are compared block by block. All of
    it stays with the row, so nothing is shuffled and common notices cause no hot key. Null and
    empty texts have no words and no labels; repeated rows stay; an empty table gives no rows.
    """
    templates, phrases = templates or TEMPLATES, phrases or PHRASES
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("text"))
    lists = {label: words_of(text) for label, text in templates.items()}
    order = word_counts(texts, sorted({word for words in lists.values() for word in words}))
    rare = set()
    for words in lists.values():
        tokens = sorted(set(words), key=lambda w: (order[w], w))
        rare |= set(tokens[: len(tokens) - math.ceil(containment * len(tokens) - 1e-9) + 1])
    wanted = {min(phrase.split(), key=lambda w: order.get(w, 0)) for phrase in phrases}
    hint = r"(?i)(?<![0-9A-Za-z\x{80}-\x{10FFFF}])(?:" + "|".join(sorted(rare | wanted)) + r")(?![0-9A-Za-z\x{80}-\x{10FFFF}])"
    split = texts.select(
        "_id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(hint), _words(F.col("text"))).alias("words"),
    )
    words = F.col("words")
    found = split.withColumns(
        {f"_p{i}": F.when(words.isNotNull(), _places(words, phrase.split())) for i, phrase in enumerate(phrases)}
        | {f"_t{i}": F.when(words.isNotNull(), _best_block(words, lists[label], order, containment)) for i, label in enumerate(templates)}
    )
    none = F.array().cast("array<int>")
    starts = F.concat(*[F.coalesce(F.col(f"_p{i}"), none) for i in range(len(phrases))])
    base = F.array_compact(F.array(*[F.when(F.size(f"_p{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())]))
    more = F.array_compact(F.array(*[F.when(F.col(f"_t{i}").isNotNull(), F.lit(label)) for i, label in enumerate(templates)]))
    shares = [F.coalesce(F.col(f"_t{i}"), F.lit(0.0)) for i in range(len(templates))]
    named = F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("_id").alias(id_col), "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.greatest(named, *shares).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licence phrases and notices each document holds."""
    return scan_licenses(documents(spark, folder))
