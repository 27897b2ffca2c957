"""Licence notices in texts by patience alignment with templates.

Two word lists are aligned on words that occur once in both: the longest
sequence of such anchors in the same order is kept, and the gaps between them are
aligned the same way. A notice is found where enough of a template's words align.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERAGE = 0.8

# The names that notices give a licence; a name without a version stands for every version without its own entry.
LICENSES = {
    "Apache": ("Apache License",),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "Unlicense": ("Unlicense", "the Unlicense"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "BSL-1.0": ("Boost Software License", "BSL 1.0"),
    "BUSL-1.1": ("Business Source License", "BSL 1.1"),
    "MPL": ("Mozilla Public License",),
    "EPL": ("Eclipse Public License",),
    "CC0-1.0": ("CC0", "Creative Commons Zero"),
    "GFDL": ("GNU Free Documentation License",),
}
for _name, _versions in {"MPL": ("1.1", "2.0"), "EPL": ("1.0", "2.0")}.items():
    for _version in _versions:
        LICENSES[f"{_name}-{_version}"] = (
            f"{LICENSES[_name][0]}, version {_version}", f"{_name} {_version}")
for _name, _kind, _versions in (("GPL", "", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser ", ("2.0", "2.1", "3.0")),
                                ("AGPL", "Affero ", ("1.0", "3.0"))):
    LICENSES[_name] = (f"GNU {_kind}General Public License", f"GNU {_name}")
    for _version in _versions:
        _short = _version.removesuffix(".0")
        LICENSES[f"{_name}-{_version}"] = (
            f"GNU {_kind}General Public License, version {_short}", f"GNU {_kind}General Public License v{_short}",
            f"version {_short} of the GNU {_kind}General Public License",
            f"{_name} {_short}", f"{_name} version {_short}", f"{_name}v{_short}", f"{_name} v{_short}",
            f"GNU {_kind}General Public License as published by the Free Software Foundation, "
            f"either version {_short} of the License")
LICENSES["LGPL-2.0"] += ("GNU Library General Public License, version 2",)
for _name, _kind in {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial",
                     "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items():
    _split = _kind.replace("NonC", "Non-C").replace("ShareA", "Share-A").replace("NoD", "No-D")
    _said = dict.fromkeys((f"CC {_name}", *(f"Creative Commons Attribution{k}" for k in (_kind, _split))))
    LICENSES[f"CC-{_name}"] = tuple(_said)
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        LICENSES[f"CC-{_name}-{_version}"] = tuple(f"{said} {_version}" for said in _said)

# Notices by the name they are reported under, each in one or more wordings. A year stands for any year.
NOTICES = {name: (*(f"{lead} {said}" for said in names for lead in ("under", "under the terms of the", "or")),
                  f"SPDX-License-Identifier: {name}") for name, names in LICENSES.items()}
for _name, _wordings in {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "MIT": ("Released under the MIT License",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0",),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License",),
    "MIT-text": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                 "software and associated documentation files (the \"Software\"), to deal in the "
                 "Software without restriction",),
    "BSD-text": ("Redistribution and use in source and binary forms, with or without modification, "
                 "are permitted provided that the following conditions are met",),
    "ISC-text": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                 "without fee is hereby granted",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "public-domain": ("released into the public domain", "dedicated to the public domain",
                      "This work is in the public domain"),
    "SPDX-other": ("SPDX-License-Identifier",),
    "copyright": ("©", "Copyright ©", "Copyright © 2000", "Copyright (c)", "Copyright (c) 2000", "(c) 2000",
                  "Copyright 2000", "Copyright by"),
    "rights-reserved": ("All rights reserved", "Alle Rechte vorbehalten", "Tous droits réservés",
                        "Todos los derechos reservados"),
    "some-rights-reserved": ("Some rights reserved",),
}.items():
    NOTICES[_name] = (*_wordings, *NOTICES.get(_name, ()))

# A number before a decimal point keeps the point, so that 2.1 differs from 2 followed by a 1.
_WORD = re.compile(r"\w+(?:(?<=\d)\.(?=\d))?|©|\(c\)")
_YEAR = re.compile(r"(?:19|20)\d\d")
# Too frequent in other texts to search for if a notice has other words.
_FREQUENT = frozenset(
    "a an and by for in is of or the to under terms version this work free public general source software mit".split())
# Words that tell licences apart. A notice has all that its template has, and no others between its words.
_APART = frozenset(
    "apache mit isc zlib bsd boost business mozilla eclipse cc0 zero lesser library affero documentation unlicense "
    "nc sa nd noncommercial commercial sharealike share noderivatives noderivs derivatives v1 v2 v3".split())
# These too, but they may also repeat a name in brackets: "General Public License (GPL)".
_NAMES = frozenset("general gpl lgpl agpl mpl epl bsl cc attribution gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv1 agplv3".split())


def _versions(words: list[str]) -> list[str]:
    """For each word, the version number that starts there, without a final .0; else an empty string."""
    found = []
    for i, word in enumerate(words):
        if not word.rstrip(".").isdigit() or len(word) > 3 or i and words[i - 1].endswith("."):
            found.append("")
        else:
            minor = words[i + 1] if word.endswith(".") and i + 1 < len(words) else "0"
            found.append(word.rstrip(".") + ("" if minor.rstrip(".") == "0" else f".{minor}"))
    return found


def _plain(words: list[str]) -> list[str]:
    """Words as they are compared: without decimal points, and every year alike."""
    return ["<year>" if _YEAR.fullmatch(w) else w.rstrip(".") for w in words]


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs``, sorted by their first number, whose second ones rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, second) in enumerate(pairs):
        pile = bisect_left(tops, second)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [second]
        ends[pile:pile + 1] = [i]
    found, i = [], ends[-1] if ends else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions of aligned equal words, in order, as (in ``text``, in ``template``)."""
    pairs = []
    todo = [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        at = {w: i for i, w in enumerate(text[a:b], a) if here[w] == 1 and there[w] == 1}
        anchors = _rising(sorted((at[w], i) for i, w in enumerate(template[c:d], c) if w in at))
        if anchors:
            pairs.extend(anchors)
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo.extend((p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:]))
    return sorted(pairs)


class NoticeFinder:
    """Finds the templates of which at least ``coverage`` of the words align with a part of a text.

    A part can only reach the coverage if it holds one of the template's ``telling``
    words: of these there is one more than a match may lack, or a single one that none may
    lack. Rare and longer words are taken first. Words and versions that tell licences
    apart must all align, and no others may stand between the aligned words.
    """

    def __init__(self, notices: Mapping[str, str | Sequence[str]], coverage: float = COVERAGE):
        self.coverage = coverage
        wordings = [(name, _WORD.findall(wording.lower())) for name, several in notices.items()
                    for wording in ([several] if isinstance(several, str) else several)]
        self.templates = [(name, _plain(words)) for name, words in wordings]
        self.versions = [[v for v in _versions(words) if v] for _, words in wordings]
        self.apart = [{i for i, w in enumerate(words) if w in _APART or w in _NAMES} for _, words in self.templates]
        self.distinct = [frozenset(words) for _, words in self.templates]
        self.lacking = [len(words) - math.ceil(coverage * len(words) - 1e-9) for _, words in self.templates]
        self.telling: dict[str, list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(self.templates):
            fit = [i for i, w in enumerate(words) if w != "<year>" and not w.isdigit()]
            if len(fit) <= self.lacking[n]:
                fit = list(range(len(words)))
            fit.sort(key=lambda i: (words[i] in _FREQUENT, -len(words[i]), i))
            sure = [i for i in fit if i in self.apart[n] and words[i] not in _FREQUENT][:1]
            for i in sure or fit[:self.lacking[n] + 1]:
                self.telling.setdefault(words[i], []).append((n, i))

    def _same_licence(self, n: int, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether the part of ``words`` that aligns with template ``n`` names its licence and version, and no other."""
        if not self.apart[n] and not self.versions[n]:
            return True
        aligned = {at for at, _ in pairs}
        first, last = pairs[0][0], pairs[-1][0]
        return (self.apart[n] <= {i for _, i in pairs}
                and not any(words[at] in _APART for at in range(first, last) if at not in aligned)
                and [v for v in _versions(words[first:last + 2])[:last + 1 - first] if v] == self.versions[n])

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(name, coverage, first word, last word)`` of each notice, by position.

        Words count from 0, and the sign © counts as one.
        """
        words = _WORD.findall(text.lower())
        found: dict[int, list[tuple[int, int, int]]] = {}
        for at, word in enumerate(words):
            for n, i in self.telling.get(word, ()):
                template, lacking = self.templates[n][1], self.lacking[n]
                if any(first <= at <= last for _, first, last in found.get(n, ())):
                    continue
                start = max(0, at - i - lacking - 2)
                part = _plain(words[start:at - i + len(template) + lacking + 2])
                if len(self.distinct[n].difference(part)) > lacking:
                    continue
                pairs = align(part, template)
                if len(pairs) < len(template) - lacking or not self._same_licence(
                        n, words[start:start + len(part) + 1], pairs):
                    continue
                first, last = start + pairs[0][0], start + pairs[-1][0]
                # Two words say too little to be a notice with others between them.
                if len(template) > 2 or last - first < 2:
                    found.setdefault(n, []).append((len(pairs), first, last))
        # Where notices overlap, the one with the most aligned words is meant.
        rows = sorted(((self.templates[n][0], size / len(self.templates[n][1]), first, last, size)
                       for n, hits in found.items() for size, first, last in hits),
                      key=lambda r: (-r[4], -r[1], r[0], r[2]))
        kept: list[tuple[str, float, int, int]] = []
        for *row, _ in rows:
            if all(row[3] < other[2] or other[3] < row[2] for other in kept):
                kept.append(tuple(row))
        return sorted(kept, key=lambda r: r[2])


def find_notices(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None,
                 coverage: float = COVERAGE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice found: key, ``license``, ``coverage``, ``first_word`` and ``last_word``.

    ``coverage`` is the share of the template's words that align. Whole texts are
    searched, whatever their length. Null and empty texts hold no notice; repeated
    rows each give their rows; an empty table gives an empty result; other columns are ignored.
    """
    finder = NoticeFinder(NOTICES if notices is None else notices, coverage)
    # Texts without any telling word are left out before they reach Python.
    telling = r"(?iu)(?<![a-z0-9_])(?:" + "|".join(re.escape(word) for word in sorted(finder.telling)) + ")"
    rows = docs.select(F.col(key).alias("k"), F.col(text).cast("string").alias("t")).where(
        F.col("t").rlike(telling))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["k", "license", "coverage", "first_word", "last_word"]
        for batch in batches:
            hits = [(k, *hit) for k, t in zip(batch["k"], batch["t"]) for hit in finder.find(t)]
            if hits:
                yield pd.DataFrame(hits, columns=names)

    kind = rows.schema["k"].dataType.simpleString()
    return rows.mapInPandas(
        scan, f"k {kind}, license string, coverage double, first_word int, last_word int"
    ).withColumnRenamed("k", key)
