"""Which licence each file of a source tree is under.

Texts that speak of a licence are compared with whole licence texts, standard
headers and short notices, by the cosine of their TF-IDF vectors. Each template
is held against every window of the text that has as many words, so neither line
breaks and comment signs nor the text around a notice matter. A file that names
no licence inherits that of the nearest directory above it which holds a licence
file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pinglake.llm.tables import written
from pinglake.llm.workers import ship_package

#: Standard headers and common notices, by SPDX identifier. Whole texts are in
#: the folder ``licence_texts``.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "MIT": ("Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "GPL-3.0": ("it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
                "This work is licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"),
    "GPL-2.0": ("it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
                "This work is licensed under the GNU General Public License, version 2",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0",),
}
#: Only texts with one of these are compared.
SPEAKS_OF_LICENCE = r"(?i)licen[cs]|permission|redistribution"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
MIN_COSINE = 0.8
WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def licence_templates() -> list[tuple[str, list[str]]]:
    """Identifier and words of every notice, whole text and SPDX tag."""
    texts = [(name, text) for name, some in NOTICES.items() for text in some]
    texts += [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in package_files("pinglake.llm").joinpath("licence_texts").iterdir()]
    texts += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in texts})]
    return [(name, words_of(text)) for name, text in texts]


class Matcher:
    """Finds the template that comes closest to some part of a text."""

    def __init__(self, templates: list[tuple[str, list[str]]]):
        known = Counter(word for _, words in templates for word in set(words))
        self.squares = {word: log((1 + len(templates)) / n) ** 2 for word, n in known.items()}
        self.unknown = log(2 * (1 + len(templates))) ** 2
        self.templates = []
        for name, words in templates:
            counts = Counter(words)
            self.templates.append((name, len(words), {w: n * self.squares[w] for w, n in counts.items()},
                                   sum(n * n * self.squares[w] for w, n in counts.items())))

    def closest(self, text: str, min_cosine: float) -> tuple[float, int, str] | None:
        """Cosine, number of words and name of the best template; of equally
        close ones, the longest."""
        words = words_of(text)
        if not words:
            return None
        terms, places = np.unique(np.array(words, object), return_inverse=True)
        squares = np.array([self.squares.get(w, self.unknown) for w in terms])[places]
        found = []
        for name, size, weights, norm in self.templates:
            width = min(size, len(words))
            sums = lambda x: (total := np.append(0, np.cumsum(x)))[width:] - total[:-width]
            products = sums(np.array([weights.get(w, 0) for w in terms])[places])
            # Repeated words only make a window's vector longer than this.
            hopeful = np.flatnonzero(products >= (min_cosine - 1e-6) * np.sqrt(np.maximum(sums(squares), 1e-9) * norm))
            if len(hopeful):
                first, last = hopeful[0], hopeful[-1]
                lengths = window_squares(places[first:last + width].tolist(), squares[first:last + width].tolist(), width)
                cosine = float(np.max(products[first:last + 1] / np.sqrt(np.maximum(lengths, 1e-9) * norm)))
                found.append((round(cosine, 6), size, name))
        best = max(found, default=None)
        return best if best and best[0] >= min_cosine else None


def window_squares(places: list[int], squares: list[float], width: int) -> np.ndarray:
    """The squared length of the TF-IDF vector of every window."""
    counts, total, out = Counter(), 0.0, []
    for i, (term, square) in enumerate(zip(places, squares)):
        total += square * (2 * counts[term] + 1)
        counts[term] += 1
        if i >= width:
            counts[places[i - width]] -= 1
            total -= squares[i - width] * (2 * counts[places[i - width]] + 1)
        if i >= width - 1:
            out.append(total)
    return np.array(out)


def declared_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``row_key``, ``licence`` and ``cosine`` of the template that each file comes
    closest to, for files that name a licence. ``files`` has ``row_key`` and ``text``."""
    ship_package(files.sparkSession)
    templates = licence_templates()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        for batch in batches:
            found = [(key.as_py(), best[2], best[0]) for key, text in zip(batch["row_key"], batch["text"])
                     if (best := matcher.closest(text.as_py(), min_cosine))]
            keys, names, cosines = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(names, pa.string()), pa.array(cosines, pa.float64())],
                                             ["row_key", "licence", "cosine"])

    return (files.where(F.col("text").rlike(SPEAKS_OF_LICENCE)).select("row_key", "text")
            .mapInArrow(match, "row_key long, licence string, cosine double"))


def file_licences(files: DataFrame) -> DataFrame:
    """One row per file: ``path``, ``licence``, ``cosine`` for a notice of its
    own, and ``inherited_from``, the directory that the licence comes from
    otherwise. Files without a path only have a licence of their own, and a
    null text has none.

    ``files`` has ``path`` (with slashes) and ``text``.
    """
    stored = written(files.select("path", "text", F.monotonically_increasing_id().alias("row_key")), "licence-files")
    declared = written(stored.select("row_key", "path").join(declared_licences(stored), "row_key", "left"), "licences")
    parts = F.split("path", "/")
    name, folder = F.element_at(parts, -1), F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    folders = (declared.where(F.col("licence").isNotNull() & name.rlike(LICENCE_FILE)).select(folder.alias("folder"), "cosine", "licence")
               .groupBy("folder").agg(F.max(F.struct("cosine", "licence")).alias("best")).select("folder", "best.licence"))
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda depth: F.struct(
        depth.alias("depth"), F.when(depth == 0, "").otherwise(F.array_join(F.slice(parts, 1, depth), "/")).alias("folder")))
    inherited = (declared.where("licence is null and path is not null").select("row_key", F.inline(above)).join(folders, "folder")
                 .groupBy("row_key").agg(F.max(F.struct("depth", "folder", "licence")).alias("nearest")))
    return declared.join(inherited, "row_key", "left").select(
        "path", F.coalesce("licence", "nearest.licence").alias("licence"), "cosine", F.col("nearest.folder").alias("inherited_from"))
