"""Find licence notices and licence texts in documents, also reworded or cut ones.

Texts are cut into overlapping windows as long as a notice and half of it more.
MinHash bands of the windows retrieve notices that may be inside; the share of a
notice's five-word shingles that the window really holds decides. Everything runs
in built-in DataFrame functions.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstream.llm.rows import ascii_lower
from feedstream.operators.edits import evaluated_once

SHINGLE = 5
CONTAINMENT = 0.75
BANDS = 40

PASSAGE = 64

# Short notices in common use.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                      "and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GNU = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as "
        "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
_CC = "This work is licensed under the Creative Commons {} License. To view a copy of this license, visit"
# Headers that the licences themselves ask users to put on their works.
HEADERS = {
    "AGPL-3.0": _GNU.format(":", "Affero General Public License", ",", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "CC-BY-3.0": _CC.format("Attribution 3.0 Unported"),
    "CC-BY-4.0": _CC.format("Attribution 4.0 International"),
    "CC-BY-NC-4.0": _CC.format("Attribution-NonCommercial 4.0 International"),
    "CC-BY-NC-SA-4.0": _CC.format("Attribution-NonCommercial-ShareAlike 4.0 International"),
    "CC-BY-ND-4.0": _CC.format("Attribution-NoDerivatives 4.0 International"),
    "CC-BY-SA-3.0": _CC.format("Attribution-ShareAlike 3.0 Unported"),
    "CC-BY-SA-4.0": _CC.format("Attribution-ShareAlike 4.0 International"),
    "GPL-1.0": _GNU.format(";", "General Public License", ";", "1"),
    "GPL-2.0": _GNU.format(";", "General Public License", ";", "2"),
    "GPL-3.0": _GNU.format(":", "General Public License", ",", "3"),
    "LGPL-2.0": _GNU.format(";", "Library General Public License", ";", "2").replace("program", "library"),
    "LGPL-2.1": _GNU.format(";", "Lesser General Public License", ";", "2.1").replace("program", "library"),
    "LGPL-3.0": _GNU.format(":", "Lesser General Public License", ",", "3").replace("program", "library"),
}
TEXTS = Path(__file__).parent / "licence_texts"


def _notice_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def known_wordings() -> list[tuple[str, list[str]]]:
    """Licence and words of every notice, header and passage of a licence's full text.

    Passages are equally long, so one set of windows serves all full texts. They overlap, so that every shingle
    of the text lies in one, and the last one ends with the text.
    """
    found = [(name, _notice_words(text)) for name, text in [*NOTICES.items(), *HEADERS.items()]]
    for file in sorted(TEXTS.glob("*.txt")):
        words = _notice_words(file.read_text("utf-8"))
        last = max(len(words) - PASSAGE, 0)
        found += [(file.stem, words[i:i + PASSAGE]) for i in [*range(0, last, PASSAGE - SHINGLE + 1), last]]
    return found


def telling_words(wordings: list[list[str]], containment: float = CONTAINMENT) -> list[str]:
    """A few words of which every text that holds enough of any notice has at least one.

    A notice may lack ``1 - containment`` of its shingles, so words that lie in
    more of them than that cannot all be missing. Long words come first, as they
    are rare in other texts.
    """
    chosen: list[str] = []
    for words in sorted(wordings, key=len):
        shingles = [set(words[i:i + SHINGLE]) for i in range(max(len(words) - SHINGLE, 0) + 1)]
        spare = int((1 - containment) * len(shingles) + 1e-9)
        uses = Counter(word for shingle in shingles for word in shingle)
        for word in sorted(uses, key=lambda w: (w not in chosen, -len(w), -uses[w], w)):
            if sum(not shingle.isdisjoint(chosen) for shingle in shingles) > spare:
                break
            if word not in chosen:
                chosen.append(word)
    return chosen


def _any_word(words: list[str]) -> str:
    """Pattern that finds any of the words; tried at word starts only, and by first letter, as there are many."""
    by_letter = defaultdict(list)
    for word in words:
        by_letter[word[0]].append(word[1:])
    return r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(f"{a}(?:{'|'.join(rest)})" for a, rest in by_letter.items()) + ")"


def _shingles(words: Column) -> Column:
    """Distinct hashed shingles; fewer words than a shingle count as one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE), " "))))


def _bands(shingles: Column) -> Column:
    """The smallest shingle under each of the band's own hash functions."""
    return F.array(*[F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band)))) for band in range(BANDS)])


def licence_notices(docs: DataFrame, notices: dict[str, str] | None = None, id_col: str = "doc_id",
                    text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """One row per document row and notice found: id, ``licence``, ``containment``, ``first_word``, ``places``.

    ``notices`` replaces the known notices, headers and full texts. Versions of a
    licence share much of their wording: one whose shingles found in a document all
    belong to another licence with more of them there is left out.

    ``containment`` is the largest share of the notice's shingles in one window,
    ``first_word`` the first such window's position in words, ``places`` the number
    of windows that hold the notice. With 40 one-row bands, a window that holds three
    quarters of a notice is retrieved with a probability above 0.99999. Texts and
    windows without any telling word cannot hold enough of a notice and are left out
    before hashing. Null and empty texts have no notices.
    """
    rows = [(name, _notice_words(text)) for name, text in notices.items()] if notices else known_wordings()
    telling = telling_words([words for _, words in rows], containment)
    templates = docs.sparkSession.createDataFrame(
        [(name, len(words), words) for name, words in rows], "licence string, length int, words array<string>")
    templates = templates.withColumn("notice", _shingles(F.col("words")))
    template_bands = templates.select("licence", "length", "notice", F.posexplode(_bands(F.col("notice"))))

    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    texts = evaluated_once(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where(F.col("text").rlike(_any_word(telling)))
        .select("id", F.monotonically_increasing_id().alias("place"), words.alias("words")))
    lengths = F.explode(F.array(*[F.lit(n) for n in sorted({len(words) for _, words in rows})]))
    stride = F.ceil(F.col("length") / 2).cast("int")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), stride)
    windows = (texts.withColumn("length", lengths)
               .withColumn("first_word", F.explode(starts))
               .withColumn("window", F.slice("words", F.col("first_word") + 1, F.col("length") + stride))
               .where(F.arrays_overlap("window", F.array(*[F.lit(word) for word in telling])))
               .select("id", "place", "length", "first_word", _shingles(F.col("window")).alias("shingles")))
    found = (evaluated_once(windows).select("*", F.posexplode(_bands(F.col("shingles"))))
             .join(F.broadcast(template_bands), ["length", "pos", "col"])
             .withColumn("held", F.array_intersect("shingles", "notice"))
             .withColumn("containment", F.size("held") / F.size("notice")).where(F.col("containment") >= containment)
             .groupBy("place", "id", "licence")
             .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"),
                  F.count_distinct("first_word").alias("places"), F.flatten(F.collect_set("held")).alias("held"))
             .withColumn("held", F.array_distinct("held"))
             .groupBy("place", "id")
             .agg(F.collect_list(F.struct("licence", "containment", "first_word", "places", "held")).alias("found")))
    best = F.filter("found", lambda a: ~F.exists("found", lambda b: (F.size(b["held"]) > F.size(a["held"])) & (
        F.size(F.array_except(a["held"], b["held"])) == 0)))
    return (found.select("id", F.inline(best))
            .select(F.col("id").alias(id_col), "licence", "containment", "first_word", "places"))


def licence_report(spark: SparkSession, tables: str) -> DataFrame:
    return licence_notices(spark.read.parquet(f"{tables}/documents.parquet"))
