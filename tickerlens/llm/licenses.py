"""Find license texts in documents by voting on diagonals.

Every run of three words of a text is joined, by its hash, to the places where
license notices hold the same run. A match at word ``p`` of the text and word
``q`` of a notice votes for the diagonal ``p - q``: an intact copy puts all
votes on one diagonal, an edited one on a few neighbouring ones. Neighbours
are merged, and the words around them are verified: some span has at most a
fifth as many word edits as the notice has words, and names the same license.

The notices are a small fixed table, so the join is a broadcast and the texts
are read once, without a shuffle; what moves are votes and one row per text.
Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
MOST_EDITS = 0.2

#: Words that tell licenses apart: a copy of a notice has all of the notice's and no others.
NAMES = (
    "mit apache gnu general lesser affero documentation mozilla eclipse bsd isc cc sa nc nd "
    "creative commons attribution sharealike noncommercial noderivatives cc0 boost artistic"
).split()

#: Phrases that name a license by themselves, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by which texts are licensed, and the label of each.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This work is licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
    "the License. You may obtain a copy of the License at": "apache",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation": "lgpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at": "mpl",
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software": "unlicense",
    "under the terms of the GNU Affero General Public License": "agpl",
    "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
    "the Free Software Foundation": "agpl",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl",
    "Distributed under the Boost Software License, Version 1.0": "boost",
    "This software is provided as-is, without any express or implied warranty. In no event will the authors be held "
    "liable for any damages arising from the use of this software": "zlib",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
    "alter it and redistribute it freely": "zlib",
    "under the terms of the Artistic License 2.0": "artistic",
    "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
    "this software to the public domain worldwide": "cc0",
    "Licensed under CC0 1.0 Universal": "cc0",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-ND 4.0": "cc-by-nd",
    "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
    "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "licensed under a Creative Commons Attribution ShareAlike 4.0 International License": "cc-by-sa",
    "licensed under a Creative Commons Attribution NonCommercial 4.0 International License": "cc-by-nc",
    "licensed under a Creative Commons Attribution NoDerivatives 4.0 International License": "cc-by-nd",
    "licensed under a Creative Commons Attribution NonCommercial ShareAlike 4.0 International License": "cc-by-nc-sa",
    "licensed under a Creative Commons Attribution NonCommercial NoDerivatives 4.0 International License": "cc-by-nc-nd",
}


SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: letters, digits and everything beyond ASCII, with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), "")


def _runs(texts: DataFrame, *keep: str, beside: tuple[str, ...] = ()) -> DataFrame:
    """A row for each word of ``words``: its place ``at`` and ``run``, the word and those after it (null past the end).

    A text without words leaves one row, with a null place. Arrays named in ``beside`` are dealt out with the words.
    """
    after = [F.expr(f"slice(words, {k + 1}, size(words))") for k in range(1, RUN)]
    runs = texts.select(*keep, F.size("words").alias("size"), F.posexplode_outer(F.arrays_zip("words", *after, *beside)).alias("at", "run"))
    runs = runs.select("*", *(F.col("run")[name].alias(name) for name in beside))
    names = ["words", *map(str, range(1, RUN))]
    return runs.withColumn("run", F.struct(*(F.col("run")[name].alias(f"w{k}") for k, name in enumerate(names))))


def notice_runs(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """(run_hash, places): where the notices hold each run of words."""
    table = F.create_map(*chain.from_iterable((F.lit(text), F.lit(label)) for text, label in notices.items()))
    split = spark.range(1).select(F.explode(table).alias("notice", "label")).withColumn("words", words_of(F.col("notice")))
    runs = _runs(split, "notice", "label")
    place = F.struct("notice", "label", "size", "at", "run")
    return (
        runs.where(f"run.w{RUN - 1} is not null")
        .groupBy(F.xxhash64("run").alias("run_hash"))
        .agg(F.collect_list(place).alias("places"))
    )


def _phrase() -> Column:
    """The label of the phrase that starts at a run, or null."""
    found = F
    for phrase, label in PHRASES.items():
        found = found.when(F.expr(" and ".join(f"run.w{k} = '{w}'" for k, w in enumerate(phrase.split()))), F.lit(label))
    return found


def _around(notices: dict[str, str], reach: int) -> Column:
    """For each word of ``words`` that starts a run of some notice, the words up to ``reach`` places away; else null."""
    lower = re.compile("[A-Z]")
    split = [[w for w in re.split(SEPARATORS, lower.sub(lambda m: m[0].lower(), n)) if w] for n in notices]
    known = sorted({" ".join(words[k : k + RUN]) for words in split for k in range(len(words) - RUN + 1)})

    def near(word: Column, at: Column) -> Column:
        run = F.concat_ws(" ", word, *(F.get("words", at + k) for k in range(1, RUN)))
        return F.when(run.isin(known), F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * reach)))

    return F.transform("words", near)


def _edits(notice: Column, window: Column, longest: int) -> Column:
    """Fewest word edits between a notice and a span of ``window`` that names the same license; null if none does.

    Each word becomes one character, by its place in the notice.
    """
    own = words_of(notice)
    letters = F.lit("! " + "".join(chr(0x4E00 + k) for k in range(longest)))
    letter = lambda w: F.substring(letters, F.array_position(own, w).cast("int") + 2, F.lit(1))
    foreign = lambda w: w.isin(NAMES) & ~F.array_contains(own, w)
    coded = F.array_join(F.transform(window, lambda w: F.when(foreign(w), "!").otherwise(letter(w))), "")
    names = F.transform(F.filter(own, lambda w: w.isin(NAMES)), letter)
    most = F.floor(F.size(own) * MOST_EDITS).cast("int")
    lengths = F.sequence(F.size(own) - most, F.size(own) + most)
    # Each step's result is bound by a lambda, so that it is computed once.
    bound = F.array(F.struct(coded.alias("coded"), F.array_join(F.transform(own, letter), "").alias("own"), names.alias("names")))

    def fewest(x: Column) -> Column:
        spans = F.flatten(F.transform(F.sequence(F.lit(1), 2 * most + 1), lambda s: F.transform(lengths, lambda n: F.substring(x["coded"], s, n))))
        same = F.filter(spans, lambda span: ~F.contains(span, F.lit("!")) & F.forall(x["names"], lambda c: F.contains(span, c)))
        return F.array_min(F.transform(same, lambda span: F.levenshtein(span, x["own"])))

    return F.transform(bound, fewest)[0]


def scan(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licenses its text names.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels``
    of the plain phrases; ``labels`` of phrases and notices together; ``score``
    is the largest part of a notice found (1 for a phrase, 0 for none). Null
    and empty texts have no words and no labels; repeated rows are scanned alike.
    """
    notices = notices or NOTICES
    longest = max(len(n.split()) + len(re.findall(SEPARATORS, n)) for n in notices)
    reach = 2 * longest
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    found = (
        _runs(texts.withColumn("around", _around(notices, reach)), "doc_id", "row", beside=("around",))
        .withColumnRenamed("size", "n_words")
        .withColumn("phrase", _phrase())
        .join(F.broadcast(notice_runs(docs.sparkSession, notices)), F.xxhash64("run") == F.col("run_hash"), "left")
        .where("coalesce(at, 0) = 0 or phrase is not null or places is not null")  # the first word stands for the text
        .select("doc_id", "row", "n_words", "at", "run", "around", "phrase", F.posexplode_outer("places").alias("copy", "place"))
    )
    phrase = F.when(F.coalesce("copy", F.lit(0)) == 0, F.col("phrase"))
    vote = F.col("place.run") == F.col("run")
    most = lambda size: F.floor(size * MOST_EDITS).cast("int")
    size, first = F.col("place.size"), F.greatest(F.col("at") - F.col("place.at") - most(F.col("place.size")), F.lit(0))
    window = F.slice("around", first - F.greatest(F.col("at") - reach, F.lit(0)) + 1, size + 2 * most(size))
    diagonals = found.groupBy("row", F.when(vote, F.col("place.notice")).alias("notice"), F.when(vote, F.col("at") - F.col("place.at")).alias("diagonal")).agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.count(F.when(vote, 1)).alias("votes"),
        F.max("place.size").alias("size"),
        F.max("place.label").alias("label"),
        F.first(F.when(vote, window), ignorenulls=True).alias("window"),
        F.count(phrase).alias("n_base"),
        F.min(F.when(phrase.isNotNull(), F.col("at"))).alias("first_word"),
        F.max(F.when(phrase.isNotNull(), F.col("at"))).alias("last_word"),
        F.collect_set(phrase).alias("base"),
    )
    by_diagonal = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.greatest(most(F.col("size")), F.lit(1))).cast("int")
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(0)))
        .withColumn("span", F.sum("apart").over(by_diagonal))
        .groupBy("row", "notice", "span")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.sum("votes").alias("votes"),
            F.max("size").alias("size"),
            F.max_by("window", F.struct("votes", "diagonal")).alias("window"),
            F.max("label").alias("label"),
            F.sum("n_base").alias("n_base"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.flatten(F.collect_list("base")).alias("base"),
        )
        # An edit breaks at most RUN runs, so fewer votes can't be a copy.
        .withColumn("edits", F.when(F.col("votes") >= F.col("size") - (RUN - 1) - RUN * most(F.col("size")), _edits(F.col("notice"), F.col("window"), longest)))
        .withColumn("covered", 1 - F.col("edits") / F.col("size"))
    )
    verified = F.col("notice").isNotNull() & F.coalesce(F.col("edits") <= most(F.col("size")), F.lit(False))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.flatten(F.collect_list("base"))
    return spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sum("n_base").alias("n_base"),
        F.min("first_word").cast("bigint").alias("first_word"),
        F.max("last_word").cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.collect_set(F.when(verified, F.col("label"))))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("n_base") > 0, 1.0).when(verified, F.col("covered"))), F.lit(0.0)).alias("score"),
    ).drop("row")
