"""Licence notices: standard wordings with their versions, and a scan of all windows."""

from __future__ import annotations

import random

from tallyclean.llm.licenses import NOTICES, PUNCTUATION, license_notices, notice_templates

# Standard notices as a source file or page shows them; the project names are made up.
SHOWN = {
    "LGPL-2.1": """/*
 * Quillmark is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */""",
    "LGPL-3.0": """// This file is part of Quillmark. You can redistribute it and/or modify it under the terms of the
// GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License,
// or (at your option) any later version.""",
    "AGPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version 2 of the License,
or (at your option) any later version. This program is distributed in the hope that it will be useful""",
    "GPL-3.0": "The plugin is licensed under the GNU General Public License, version 3.",
    "CC-BY-SA-4.0": "Our handbook is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. Enjoy!",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://example.org/epl""",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
}


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_standard_notices_with_their_versions(spark):
    both = f"{SHOWN['GPL-2.0']}\n\nDocumentation: {SHOWN['CC-BY-SA-4.0']}"
    found = license_notices(_table(spark, [*SHOWN.values(), both, "the terms of the general public are free"]), notice_templates(spark)).collect()
    want = [{name} for name in SHOWN] + [{"GPL-2.0", "CC-BY-SA-4.0"}, set()]
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(want))] == want


def _words(text: str) -> list[str]:
    return [w for w in (w.strip(PUNCTUATION) for w in text.lower().split()) if w]


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)}


def _scan(text: str) -> dict[str, float]:
    """The best fit of each licence over every window, without those outdone at their place.

    A window counts if at least one shingle stands where the template has it.
    """
    words, best = _words(text), {}
    for name, notice in NOTICES:
        template = _words(notice)
        n, known = len(template), _shingles(template)
        for first in range(1 - n, len(words)):
            if not any(words[first + k : first + k + 3] == template[k : k + 3] for k in range(max(0, -first), n - 2)):
                continue
            common = len(known & _shingles(words[max(first, 0) : first + n]))
            if common / len(known) >= 0.8:
                best[name] = max(best.get(name, (0,)), (common / len(known), common, -first, n))

    def outdone(one, other) -> bool:
        shared = min(one[3] - one[2], other[3] - other[2]) - max(-one[2], -other[2])
        return 2 * shared > min(one[3], other[3]) and (other[1], other[0]) > (one[1], one[0])

    return {name: one[0] for name, one in best.items() if not any(outdone(one, other) for other in best.values())}


def test_same_as_a_scan_of_all_windows(spark):
    rng, texts = random.Random(5), []
    for _ in range(120):
        words = " ".join(text for _, text in rng.sample(NOTICES, rng.randint(1, 3))).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(["other", "2", "3", "license", "*"])
        texts.append(" ".join(["some", "words", "before", *words, "and", "after"]))
    found = license_notices(_table(spark, texts), notice_templates(spark)).collect()
    assert [{r.license: r.containment for r in found if r.doc_id == i} for i in range(len(texts))] == [_scan(t) for t in texts]
