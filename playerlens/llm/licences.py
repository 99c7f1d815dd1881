"""Licence scans by a positional index of rare words, in SQL functions only.

Licence notices are templates. Of each template the index holds the words that
are rarest in the corpus, with their places. A text's occurrences of these words
are looked up, and what the index gives is intersected by relative position: the
words of a notice all point at the same start. Such a place counts once it has
enough of the template's words, by rarity, and its key phrase stands there word
by word: words of a notice may be replaced, but not what makes it that licence.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlens.llm.quality import let
from playerlens.llm.tables import written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rarest words of a template that the index holds.
RARE = 8
#: Share of their weight that must stand in the right places.
LEAST_SHARE = 0.5

#: Names of licences: label and phrase. Each place of a phrase counts.
NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)
#: Notices: label, the sentence that grants the licence, and its key phrase.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
     "may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     "source and binary forms"),
    ("cc-by", "Licensed under CC BY 4.0", "CC BY 4"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "CC BY NC"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
     "Creative Commons Attribution NonCommercial"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "CC BY SA"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
     "GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     "with or without fee"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
     "deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def split_words(text: str) -> list[str]:
    """Words of an ASCII text in lower case, as :func:`licence_words` reads them."""
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


@dataclass(frozen=True)
class Template:
    """``key`` is the key phrase, which begins at word ``key_at`` of ``words``."""

    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]
    named: bool

    @property
    def key_at(self) -> int:
        n = len(self.key)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.key)


def templates(names: tuple, notices: tuple) -> list[Template]:
    whole = [(label, phrase, phrase, True) for label, phrase in names]
    return [Template(a, tuple(split_words(b)), tuple(split_words(c)), d) for a, b, c, d in [*whole, *((*n, False) for n in notices)]]


def licence_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Row by row the number of words, and those of ``vocabulary`` with their
    places (``found``). Words are runs of digits, letters and all characters
    beyond ASCII; A-Z read as a-z."""
    # The Kelvin sign is the one other character whose lower case is in ASCII.
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("\u212a"), F.lit("\u0138")))

    def read(words: Column) -> Column:
        before = (words[0] == "").cast("int")
        after = ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
        at = F.filter(F.transform(words, lambda w, i: F.when(w.isin(vocabulary), i)), lambda i: i.isNotNull())
        found = F.transform(at, lambda i: F.struct((i - before).alias("at"), F.get(words, i).alias("word")))
        return F.struct((F.size(words) - before - after).alias("n"), found.alias("found"))

    return docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), let(F.split(text, SEPARATORS), read).alias("_w")
    ).select("doc_id", "row", F.col("_w.n").cast("long").alias("n_words"), "_w.found")


def rarity(found: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Weight of each word: its inverse document frequency over all rows."""
    each = found.select(F.explode(F.array_distinct(F.col("found.word"))).alias("word"))
    rows = found.count()
    # One row per word of the vocabulary at most.
    n_docs = dict(tuple(r) for r in each.groupBy("word").count().collect())
    return {w: 1 + math.log((rows + 1) / (n_docs.get(w, 0) + 1)) for w in vocabulary}


def scan_licences(docs: DataFrame, names: tuple = NAMES, notices: tuple = NOTICES) -> DataFrame:
    """Find licences in every whole text. One row per row of ``docs``: doc_id,
    n_words and ``licences``, an array with, for each place in order: word (the
    first one, from 0), label, named (a name rather than a notice) and share (of
    the template's rare words, by weight, that stand there; 1 for names).

    Null, empty and blank texts have no words and no licences. Repeated rows come
    back repeated; an empty table gives no rows; further columns are ignored."""
    known = templates(names, notices)
    vocabulary = sorted({w for t in known for w in t.words})
    texts = written(licence_words(docs, vocabulary), "licence-words")
    weight = rarity(texts, vocabulary)

    postings, keys = [], []
    for number, t in enumerate(known):
        rare = set(sorted(set(t.words), key=lambda w: (-weight[w], w))[:RARE])
        anchor = max(range(len(t.key)), key=lambda i: (weight[t.key[i]], -i))
        places = [(i, w) for i, w in enumerate(t.words) if w in rare or i == t.key_at + anchor]
        total = sum(weight[w] for _, w in places)
        postings += [(w, number, i, weight[w] / total, i == t.key_at + anchor) for i, w in places]
        keys.append((number, t.key, anchor))

    def key_phrases(found: Column, hit: Column, j: Column) -> Column:
        """Templates whose key phrase stands around this word, its rarest one."""
        out = []
        for number, key, anchor in keys:
            here = hit["word"] == key[anchor]
            for k, w in enumerate(key):
                near = F.get(found, j + (k - anchor))
                here &= (near["word"] == w) & (near["at"] == hit["at"] + (k - anchor))
            out.append(F.when(here, number))
        return F.array_compact(F.array(*out))

    indexed = sorted({p[0] for p in postings})
    anchors = sorted({key[anchor] for _, key, anchor in keys})
    hits = F.transform(
        "found",
        lambda h, j: F.struct(
            h["at"].alias("at"), h["word"].alias("word"), F.when(h["word"].isin(anchors), key_phrases(F.col("found"), h, j)).alias("keys")
        ),
    )
    # As large as the templates, whatever the corpus.
    index = docs.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(p, ("word", "template", "place", "weight", "anchor"))]) for p in postings]))
    )
    about = F.array(*[F.struct(F.lit(t.label).alias("label"), F.lit(t.named).alias("named")) for t in known])
    matches = (
        # Without a key phrase a text has no licence.
        texts.select("row", hits.alias("hits"))
        .where(F.exists("hits", lambda h: F.size(h["keys"]) > 0))
        .select("row", F.inline(F.filter("hits", lambda h: h["word"].isin(indexed))))
        .join(F.broadcast(index), "word")
        .groupBy("row", "template", (F.col("at") - F.col("place")).alias("start"))
        .agg(
            F.sum("weight").alias("share"),
            F.bool_or(F.col("anchor") & F.coalesce(F.array_contains("keys", F.col("template")), F.lit(False))).alias("key"),
        )
        .where(F.col("key") & (F.col("share") >= LEAST_SHARE))
        .withColumn("_t", F.get(about, F.col("template")))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(F.greatest("start", F.lit(0)).cast("long").alias("word"), "_t.label", "_t.named", F.least("share", F.lit(1.0)).alias("share"))
                )
            ).alias("licences")
        )
    )
    none = F.array().cast(matches.schema["licences"].dataType)
    return texts.select("doc_id", "row", "n_words").join(matches, "row", "left").select(
        "doc_id", "n_words", F.coalesce("licences", none).alias("licences")
    )
