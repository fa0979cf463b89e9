"""License notices in documents, by an exact set-similarity join with templates.

A block of words matches a template if it holds at least 80 % of the template's
different words, and all of these that name the license. A block is as long as the
template with a quarter of other words added. Blocks may run over line breaks, since
notices are mostly wrapped.
Words of the templates are ordered by how often they occur in all documents, the
rarest first. A matching block must hold one of a template's first few words in
this order (all but the needed number, and one more), so only the words around such
a word, as many on each side as a notice can have, are joined (prefix filter).
Pairs are dropped if the block has too few different words (length filter) or if the
template has too few words left from the first shared one on (positional filter);
the others are compared in full. The
templates' words are part of the plan, so templates should number in the
hundreds; documents are never collected.

Phrases that name a license are counted as well, wherever their words stand side
by side. Only DataFrame functions are used. Null and empty texts have no words
and score 0. Rows are independent: repeated rows and null ids are kept. Other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize, run_dir

CONTAINED = 0.8

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of public licenses, and their labels.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "You can redistribute this library under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "Licensed under CC BY-NC 4.0"),
    ("cc", "Licensed under CC BY-SA 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)

#: Words that tell one license from another.
NAMES = ("apache", "attribution", "by", "cc", "commons", "creative", "general", "gnu", "lesser", "mit", "mozilla")

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _phrase_pattern(phrases: list[str]) -> str:
    return f"(?i)(?<!{_WORD})(?:" + "|".join(p.replace(" ", f"{_GAP}+") for p in phrases) + f")(?!{_WORD})"


def _split(text: Column) -> Column:
    """The words in lower case, and an empty one where text starts or ends without a word."""
    return F.split(F.lower(text), f"{_GAP}+")


def _word_set(text: Column) -> Column:
    return F.array_distinct(F.filter(_split(text), lambda w: w != ""))


def _n_words(text: Column | str) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}+")).cast("bigint")


def template_table(spark: SparkSession) -> DataFrame:
    """The built-in templates as (template, label, text)."""
    return spark.createDataFrame([(k, *t) for k, t in enumerate(TEMPLATES)], "template int, label string, text string")


def _prefixes(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """(word, at, template, label, reach, needed, template_words) for the words of each template of which a match must hold one."""
    reach = F.ceil(_n_words("text") / CONTAINED).cast("int") - 1  # a notice may have other words between the template's
    sets = templates.select("template", "label", reach.alias("reach"), _word_set(F.col("text")).alias("words")).where(F.size("words") > 0)
    words = [r["word"] for r in sets.select(F.explode("words").alias("word")).distinct().collect()]
    seen = documents.select(F.explode(F.filter(_split(F.col("text")), lambda w: w.isin(words))).alias("word")).groupBy("word").agg(F.count("word").alias("n"))
    ranked = sets.select("template", "label", "reach", "words", F.explode("words").alias("word")).join(seen, "word", "left")
    ordered = ranked.groupBy("template", "label", "reach", "words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("order"))
    needed = F.ceil(F.size("words") * CONTAINED - 1e-9).cast("int")
    first = ordered.select("template", "label", "reach", "words", needed.alias("needed"), F.posexplode("order").alias("at", "item"))
    return materialize(first.where(F.col("at") <= F.size("words") - F.col("needed")).select("item.word", "at", "template", "label", "reach", "needed", F.col("words").alias("template_words")))


def _matching_blocks(texts: DataFrame, prefixes: DataFrame, rare: list[str]) -> DataFrame:
    """(row, template, label, contained) for every template of which a block of texts (row, text) holds enough."""
    most = prefixes.agg(F.coalesce(F.max("reach"), F.lit(0))).first()[0]
    words = texts.select("row", F.filter(_split(F.col("text")), lambda w: w != "").alias("words"))
    spots = F.filter(F.transform("words", lambda w, k: F.when(w.isin(rare), k)), lambda k: k.isNotNull())
    first = lambda k: F.greatest(k - most, F.lit(0))
    around = F.transform(spots, lambda k: F.struct(F.get("words", k).alias("word"), (k - first(k)).alias("before"), F.slice("words", first(k) + 1, k - first(k) + 1 + most).alias("around")))
    pairs = words.select("row", F.explode(around).alias("spot")).select("row", "spot.*").join(F.broadcast(prefixes), "word")
    start = F.greatest(F.col("before") - F.col("reach"), F.lit(0))
    pairs = pairs.withColumn("near", F.slice("around", start + 1, F.col("before") - start + 1 + F.col("reach"))).withColumn("words", F.array_distinct("near"))
    left = F.size("template_words") - F.col("at")
    pairs = pairs.where((F.size("words") >= F.col("needed")) & (left >= F.col("needed")))
    shared = lambda block: F.size(F.array_intersect(block, F.col("template_words")))
    pairs = pairs.where(shared(F.col("words")) >= F.col("needed"))
    # The words around are up to twice as many as a notice has: slide a block of its length over them.
    length, names = F.col("reach") + 1, F.array_intersect("template_words", F.array(*map(F.lit, NAMES)))
    starts = F.sequence(F.lit(1), F.greatest(F.size("near") - F.col("reach"), F.lit(1)))
    held = lambda k: F.when(F.size(F.array_except(names, F.slice("near", k, length))) == 0, shared(F.slice("near", k, length)))
    pairs = pairs.withColumn("shared", F.array_max(F.transform(starts, held))).where("shared >= needed")
    return pairs.select("row", "template", "label", (F.col("shared") / F.size("template_words")).alias("contained")).distinct()


def find_licenses(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """License places, labels and score of each document.

    n_base, first_word and last_word: number of phrases, and the first and last
    word (from 0) at which one starts. base_labels are those of the phrases,
    labels also those of matching templates. score: the greatest share of a
    phrase or matching template that the text holds, 0 without any.
    """
    every, some = _phrase_pattern(list(PHRASES)), F.col("n_base") > 0
    prefixes = _prefixes(documents, templates)
    rare = sorted({r["word"] for r in prefixes.select("word").distinct().collect()} | {p.split()[-1] for p in PHRASES})
    split = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    split = split.withColumn("words", _split(F.col("text")))
    # Only texts with a word that a match must hold are read again.
    folder = run_dir(documents.sparkSession, "license-texts")
    split.select(
        "doc_id",
        "row",
        F.size(F.filter("words", lambda w: w != "")).cast("bigint").alias("n_words"),
        F.when(F.arrays_overlap("words", F.array(*map(F.lit, rare))), F.col("text")).alias("text"),
    ).write.parquet(folder)
    kept = documents.sparkSession.read.parquet(folder)
    counted = kept.withColumn("n_base", F.coalesce(F.regexp_count("text", F.lit(every)), F.lit(0)).cast("bigint"))
    labels = [F.when(some & F.col("text").rlike(_phrase_pattern([p])), F.lit(label)) for p, label in PHRASES.items()]
    base = counted.select(
        "doc_id",
        "row",
        "n_words",
        "n_base",
        F.when(some, _n_words(F.split("text", every, 2)[0])).alias("first_word"),
        F.when(some, _n_words(F.regexp_extract("text", f"(?s)^(.*){every}", 1))).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base_labels"),
    )
    matches = _matching_blocks(kept.where("text is not null"), prefixes, rare).groupBy("row").agg(F.collect_set("label").alias("found"), F.max("contained").alias("contained"))
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return base.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        joined(F.col("base_labels")).alias("base_labels"),
        joined(F.concat("base_labels", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(some, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
