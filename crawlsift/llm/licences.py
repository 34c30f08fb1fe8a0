"""Licence notices in whole texts, found by MinHash over overlapping word windows.

A template's shingles are runs of three words. A text is cut into windows of twice a
template's length that overlap by half, so every copy of the template lies in one
window whole and makes up nearly half of its shingles or more. Each of 64 bands holds
the minimum of one hash over a window; a window that shares a band with a template is
compared with it shingle by shingle. A similarity of 0.3 leaves no shared band with a
probability of 1e-10.

A shared band needs a window that contains a template's own minimum. Texts and windows
with none of those few shingles can't share one, and are passed over before any hash is
taken.

Notices of sibling licences differ in a word or a number, so a text that holds one nearly holds
the others. Of several notices at one place, only the one that fits best counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.session import stored

_WIDTH, _BANDS = 3, 64

#: Customary wordings of licence notices and grants, by the licence they name.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "GPL-3.0": ["either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": ["either version 2 of the License, or (at your option) any later version"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "All rights reserved": ["All rights reserved."],
}
for _code, _name in {"GPL": "GNU", "LGPL": "GNU Lesser", "AGPL": "GNU Affero"}.items():
    NOTICES.setdefault(_code, []).append(
        f"you can redistribute it and/or modify it under the terms of the {_name} General Public License "
        "as published by the Free Software Foundation"
    )
    for _version in {"GPL": ["2", "3"], "LGPL": ["2.1", "3"], "AGPL": ["3"]}[_code]:
        _notice = f"This work is licensed under the {_name} General Public License, version {_version}."
        NOTICES.setdefault(f"{_code}-{_version if '.' in _version else _version + '.0'}", []).append(_notice)
for _code, _name in {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _scope in {"4.0": "International", "3.0": "Unported"}.items():
        NOTICES[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License.",
        ]


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case; an empty last one, where the text ends with something else."""
    started = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"^[^\p{L}\p{N}]+", "")
    return F.split(started, r"[^\p{L}\p{N}]+")


def _shingles(words: Column) -> Column:
    def of(w: Column) -> Column:
        last = F.size(w) - (F.element_at(w, -1) == "").cast("int") - _WIDTH
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*[w[i + k] for k in range(_WIDTH)]))

    return F.transform(F.array(words), of)[0]  # bound, so that a text is split once


def _minima(shingles: Column) -> Column:
    """For every band, the shingle with the least hash."""
    bands = F.sequence(F.lit(1), F.lit(_BANDS))
    return F.transform(bands, lambda b: F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, b), s.alias("s"))))["s"])


def _templates(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """(licence, notice, of, own_minima, length) of every notice; the last three from its shingles."""
    rows = [F.struct(F.lit(name).alias("licence"), F.lit(n).alias("notice")) for name, listed in notices.items() for n in listed]
    of = spark.range(1).select(F.inline(F.array(*rows))).withColumn("of", _shingles(_words(F.col("notice"))))
    return of.where(F.size("of") > 0).select("*", _minima(F.col("of")).alias("own_minima"), F.size("of").alias("length"))


def licence_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, list[str]] = NOTICES,
    containment: float = 0.8,
) -> DataFrame:
    """Licence notices that the texts contain.

    Returns one row for each document and notice found: ``id_col``, ``licence``, ``notice``,
    ``containment`` (the share of the notice's distinct three-word shingles in the best
    window, at least the one asked for) and ``word_at`` (that window's first word, from 0).
    Other columns of ``docs`` are ignored.

    Where several notices match at one place, only the one with the highest containment has a
    row, so that a licence isn't taken for a sibling with nearly the same wording.

    Case, punctuation and line ends don't count. Null, empty and unmarked texts have no
    rows. Rows that repeat an id are one document. Notices come as a short list; they
    travel with the plan.
    """
    templates = _templates(docs.sparkSession, notices)
    listed = templates.select("length", "own_minima").collect()
    telling = F.array(*[F.lit(s) for s in sorted({s for t in listed for s in t["own_minima"]})]).cast("array<bigint>")
    lengths = F.array(*[F.lit(n) for n in sorted({t["length"] for t in listed})]).cast("array<int>")
    texts = (
        docs.select(F.col(id_col).alias("id"), _shingles(_words(F.col(text_col))).alias("shingles"))
        .where(F.arrays_overlap("shingles", telling))
    )
    # A place lies in two windows of each length: the one that starts before it and the one before that.
    places = F.filter(
        F.transform("shingles", lambda s, i: F.when(F.array_contains(telling, s), i)), lambda i: i.isNotNull()
    )
    around = F.transform(
        lengths,
        lambda n: F.transform(
            places,
            lambda i: F.array(
                *[F.struct(n.alias("length"), (F.floor(i / n) * n - back * n).cast("int").alias("at")) for back in (0, 1)]
            ),
        ),
    )
    windows = (
        texts.select("id", "shingles", F.inline(F.array_distinct(F.flatten(F.flatten(around)))))
        .where("at >= 0")
        .select("id", "length", "at", F.slice("shingles", F.col("at") + 1, 2 * F.col("length")).alias("window"))
        .withColumn("minima", _minima(F.col("window")))
    )
    shared = F.exists(F.zip_with("minima", "own_minima", lambda a, b: a == b), lambda same: same)
    held = F.size(F.array_intersect("window", "of")) / F.size(F.array_distinct("of"))
    found = stored(
        windows.join(F.broadcast(templates), "length")  # as short as the list of notices
        .where(shared)
        .withColumn("held", held)
        .where(F.col("held") >= containment)
        .select("id", "licence", "notice", "length", "at", "held", "window", "of")
    )
    # A notice stays if it fits best at most of the places where it matches.
    match = ["id", "licence", "notice", "at", "held"]
    places = F.filter(F.transform("window", lambda s, i: F.when(F.array_contains("of", s), F.col("at") + i)), lambda i: i.isNotNull())
    # A window is longer than the notice and may hold part of another one: only the stretch with most matches counts.
    within = lambda start: F.filter("places", lambda i: (i >= start) & (i < start + F.col("length")))
    densest = F.array_max(F.transform("places", lambda i: F.struct(F.size(within(i)), -i)))
    placed = found.withColumn("places", places).withColumn("start", -densest["col2"]).withColumn("places", within(F.col("start")))
    covered = placed.select(*match, F.size("places").alias("places"), F.explode("places").alias("place"))
    fit = F.struct("held", "places", "licence", "notice")
    best = covered.groupBy("id", "place").agg(F.max(fit).alias("best"))
    judged = covered.join(best, ["id", "place"]).withColumn("wins", (F.col("best.notice") == F.col("notice")).cast("int"))
    kept = judged.groupBy(*match).agg(F.avg("wins").alias("wins")).where("wins > 0.5")
    return (
        kept.groupBy("id", "licence", "notice")
        .agg(F.max(F.struct("held", (-F.col("at")).alias("before"))).alias("best"))
        .select(F.col("id").alias(id_col), "licence", "notice", F.col("best.held").alias("containment"), (-F.col("best.before")).alias("word_at"))
    )


def licence_notices_in_documents(spark, folder: str) -> DataFrame:
    """Licence notices in the texts of ``documents``."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
