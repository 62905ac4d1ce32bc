"""Licence notices in documents: MinHash bands over text windows, then exact containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclean.llm.shingles import let, passages_like, runs, with_shingles, word_codes
from tallyclean.session import stored
from tallyclean.sources.tables import read_table

# Notices that authors put into their works, as the licences or their guides word them.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Apache-1.1", "This product includes software developed by the Apache Software Foundation"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("GPL-1.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License version 3 as published by the Free Software Foundation"),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.0", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
)
PUNCTUATION = ".,;:!?\"'()[]<>*#/-"
BANDS, ROWS = 16, 2  # at containment 0.8 (Jaccard 0.67) no band agrees with probability (1 - 0.67**2)**16 = 1e-4


def notice_templates(spark: SparkSession) -> DataFrame:
    """The notices above as a table: ``license, text``."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in NOTICES])
    return spark.range(1).select(F.inline(rows))


def _bands(shingles: Column) -> Column:
    """One hash for each band of MinHash values."""
    low = lambda items, seed: F.array_min(F.transform(items, lambda s: F.xxhash64(s, F.lit(seed))))
    return let(shingles, lambda s: F.array(*[F.xxhash64(*[low(s, b * ROWS + r) for r in range(ROWS)]) for b in range(BANDS)]))


def license_notices(docs: DataFrame, templates: DataFrame, shingle_words: int = 3, least: float = 0.8) -> DataFrame:
    """Licences named in documents: ``doc_id, license, first_word, n_words, containment``.

    One row for each document and licence, for the place that holds the largest share
    of a template's word shingles, at least ``least``.  Case and punctuation around
    words are ignored, and so are words of punctuation only, such as the marks that
    begin each line of a comment.  Shingles are short because notices are.

    Overlapping windows of template length retrieve templates that agree with them in
    a MinHash band; the exact share of common shingles decides.  A window lies where at
    least one shingle stands at its place in a template; others are not looked at.

    Versions of a licence differ in a word or two, so one notice resembles several
    templates.  Where licences claim the same place, the one with most shingles in
    common stays, or all of them if nothing tells them apart.

    Null texts and templates of fewer than ``shingle_words`` words match nothing.
    Repeated rows give no more rows.
    """
    docs = docs.select("doc_id", "text")
    known = templates.select("license", word_codes(F.col("text"), PUNCTUATION).alias("codes")).where(F.size("codes") >= shingle_words)
    known = stored(known, "templates")
    windows = stored(passages_like(docs, known, shingle_words, PUNCTUATION), "windows")
    windows = with_shingles(windows, docs, shingle_words, PUNCTUATION).where(F.size("shingles") > 0)
    left = windows.select("*", F.posexplode(_bands(F.col("shingles"))).alias("band", "value"))
    known = known.select("license", F.size("codes").alias("length"), F.array_distinct(runs(F.col("codes"), shingle_words)).alias("template"))
    right = known.select("*", F.posexplode(_bands(F.col("template"))).alias("band", "value"))
    found = left.join(right, ["length", "band", "value"]).withColumn("common", F.size(F.array_intersect("shingles", "template")))
    found = found.withColumn("containment", F.col("common") / F.size("template")).where(F.col("containment") >= least)
    best = F.max(F.struct("containment", "common", (-F.col("first")).alias("at"), "length")).alias("best")
    found = found.groupBy("doc_id", "license").agg(best).select("doc_id", "license", "best.*").withColumn("first", -F.col("at"))

    def outdone(one: Column, other: Column) -> Column:
        """Whether another notice has most of the shorter one's words and fits better."""
        shared = F.least(one["first"] + one["length"], other["first"] + other["length"]) - F.greatest(one["first"], other["first"])
        better = (other["common"] > one["common"]) | (other["common"] == one["common"]) & (other["containment"] > one["containment"])
        return better & (2 * shared > F.least(one["length"], other["length"]))

    # A document has one row for each licence at most, so the lists are short.
    claims = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "first", "length", "common", "containment")).alias("claims"))
    stay = F.filter("claims", lambda one: ~F.exists("claims", lambda other: outdone(one, other)))
    return claims.select("doc_id", F.inline(stay)).select(
        "doc_id",
        "license",
        F.greatest("first", F.lit(0)).alias("first_word"),
        F.col("length").alias("n_words"),
        "containment",
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), notice_templates(spark))
