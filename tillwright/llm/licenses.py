"""Licence notices in documents, by their likeness to known notices.

Each line of a text, and each block of lines between empty ones, is compared with the notices
by the Dice coefficient of their word pairs: twice the shared pairs over all pairs. So is each
run of words as long as a notice, for notices inside other text. The numbers of pairs alone tell
which notices can reach the wanted likeness; only these are compared, and only where the text has
a word that the notice can't do without. Everything is made of Spark's own functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices of common licences, by SPDX identifier; BSD stands for all licences whose notices begin alike.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    **{
        f"{short}-{version}": [
            f"This work is licensed under the GNU {name} General Public License, version {version[0]}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} General Public "
            f"License as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.",
        ]
        for short, name, version in (
            ("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0"),
        )
    },
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{
        f"CC-{kind}-{version}": [
            f"Licensed under CC {kind} {version}.",
            f"This work is licensed under a Creative Commons {name} {version} {place} License.",
        ]
        for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"))
        for version, place in (("3.0", "Unported"), ("4.0", "International"))
    },
}


#: Words that say little about a text; they come last when words are chosen to search for.
COMMON = {"a", "an", "and", "any", "are", "as", "by", "for", "in", "is", "of", "or", "that", "the", "this", "to", "under", "with"}


def word_pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order, and a null at the end; case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    # Each word is hashed first, then with the one after it.
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def telling_words(notice: str, likeness: float) -> set[str]:
    """Words of which every text that is alike enough has at least one.

    Such a text shares at least likeness / (2 - likeness) of the notice's pairs. Words are taken,
    long ones first and common ones last, until the pairs without any of them are fewer.
    """
    words = re.findall(r"[^\W_]+", notice.lower())
    pairs = set(zip(words, words[1:], strict=False))
    taken, left = set(), pairs
    for word in sorted(set(words), key=lambda w: (w in COMMON, -len(w), w)):
        if not left or len(left) < likeness / (2 - likeness) * len(pairs):
            break
        taken.add(word)
        left = {pair for pair in left if word not in pair}
    return taken


def _once(value: Column) -> Column:
    """A value that is made once a row; plain columns are merged into the lambdas that use them and made for each element."""
    return F.explode(F.array(value))


def _dice(left: Column, right: Column) -> Column:
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def _likenesses(templates: Column, least: float, most: float) -> Column:
    """How alike each notice is to all of a passage, and to each run of its length that starts with a pair of it.

    `pairs` are the passage's distinct pairs, `run` its pairs in order.
    """
    n = F.size("pairs")
    whole = F.transform(
        F.filter(templates, lambda t: n.between(least * F.size(t.pairs), most * F.size(t.pairs))),
        lambda t: F.struct(_dice(F.col("pairs"), t.pairs).alias("similarity"), t.license.alias("license"), F.lit(1).alias("start"), F.size("run").alias("stop")),
    )

    def runs(t: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size("run")), lambda k: F.array_contains(t.own, F.element_at("run", k)))
        return F.transform(starts, lambda k: F.struct(
            _dice(F.array_distinct(F.slice("run", k, F.size(t.own))), t.own).alias("similarity"), t.license.alias("license"),
            k.alias("start"), (k + F.size(t.own) - 1).alias("stop"),
        ))

    # A run that is alike enough shares this many pairs with the notice.
    near = F.filter(templates, lambda t: F.size(F.array_intersect("run", t.own)) >= least * F.size(t.own))
    return F.concat(whole, F.flatten(F.transform(near, runs)))


def license_notices(
    docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text", likeness: float = 0.8
) -> DataFrame:
    """The licences whose notice a document has: its id, `license`, the best `similarity` and the number of `passages`.

    Documents without a notice, such as null and empty texts, have no row; repeated rows count
    together. Other columns are ignored.
    """
    spark = docs.sparkSession
    known = [(name, text) for name, texts in (notices or NOTICES).items() for text in texts]
    made = spark.createDataFrame(known, "license string, text string").select("license", word_pairs(F.col("text")).alias("run")).collect()
    templates = F.array(*(
        F.struct(F.lit(r.license).alias("license"), F.lit(list(dict.fromkeys(r.run))).alias("pairs"), F.lit(list(dict.fromkeys(r.run[:-1]))).alias("own"))
        for r in made
    ))
    least, most = likeness / (2 - likeness), (2 - likeness) / likeness
    words = sorted({word for _, text in known for word in telling_words(text, likeness)})
    telling = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])"
    every = F.lit(sorted({pair for r in made for pair in r.run[:-1]}))
    fewest = min(len(set(r.run[:-1])) for r in made)
    lines = F.transform(F.split("block", "\n"), lambda p: F.struct(p.alias("passage"), F.lit(1).alias("line")))
    whole = F.filter(F.array(F.struct(F.col("block").alias("passage"), F.lit(0).alias("line"))), lambda p: p.passage.contains("\n"))
    # Of notices that overlap, the most alike counts.
    best = F.filter("alike", lambda c: ~F.exists("alike", lambda d: (
        (d.start <= c.stop) & (c.start <= d.stop)
        & ((d.similarity > c.similarity) | ((d.similarity == c.similarity) & (d.license > c.license)))
    )))
    of_license = F.transform(F.array_distinct(F.transform("best", lambda c: c.license)), lambda name: F.struct(
        name.alias("license"), F.array_max(F.transform(F.filter("best", lambda c: c.license == name), lambda c: c.similarity)).alias("similarity")
    ))
    return (
        docs.filter(F.lower(text_col).rlike(telling))
        .select(id_col, F.posexplode(F.split(text_col, r"\n\s*\n")).alias("place", "block"))
        .filter(F.lower("block").rlike(telling))
        .select(id_col, "place", F.explode(F.concat(lines, whole)).alias("part"))
        .filter(F.lower("part.passage").rlike(telling))
        .select(id_col, "place", "part.line", _once(word_pairs(F.col("part.passage"))).alias("all"))
        .select(id_col, "place", "line", _once(F.struct(F.array_distinct("all").alias("pairs"), F.array_compact("all").alias("run"))).alias("made"))
        .select(id_col, "place", "line", "made.*")
        .filter(F.size(F.array_intersect("run", every)) >= least * fewest - 1)
        .select(id_col, "place", "line", _once(F.filter(_likenesses(templates, least, most), lambda c: c.similarity >= likeness)).alias("alike"))
        .filter(F.size("alike") > 0)
        .select(id_col, "place", "line", _once(best).alias("best"))
        .select(id_col, "place", "line", F.explode(of_license).alias("found"))
        # A notice on one line is found in its block too, and counts once.
        .groupBy(id_col, "place", F.col("found.license").alias("license"))
        .agg(F.max("found.similarity").alias("similarity"), F.greatest(F.sum("line"), F.sum(1 - F.col("line"))).alias("passages"))
        .groupBy(id_col, "license")
        .agg(F.max("similarity").alias("similarity"), F.sum("passages").alias("passages"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of all documents."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))
