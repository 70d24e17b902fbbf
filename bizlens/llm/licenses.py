"""Find licence notices in documents by their likeness to known templates."""

from __future__ import annotations

import json
import re
from collections import Counter
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.catalog import read_table

SIMILARITY = 0.8
SENTENCE_END = r"(?<=[.!?:;])\s+"

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published"
    " by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This"
    " program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
    " warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have"
    " received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)

# Licence identifiers with the notices and file headers by which works name them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        ' software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS'
        " OF ANY KIND, either express or implied. See the License for the specific language governing permissions and"
        " limitations under the License.",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("GPL-2.0", GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", GNU_HEADER.format("General Public License", 3)),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", 3)),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", 3)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]

# Full licence texts, in files named after their identifiers.
FULL_TEXTS = [(path.stem, path.read_text()) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
TEMPLATES = NOTICES + FULL_TEXTS


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def word_pairs(text: Column) -> Column:
    """Every pair of neighbouring words, with the sentences and the line that they stand in.

    Line breaks and sentence ends both end a sentence. `first` and `last` number the sentences
    of the two words; `line_no` is the line of the first word.
    """
    parts = F.flatten(
        F.transform(
            F.split(text, "\n"),
            lambda line, i: F.transform(F.split(line, SENTENCE_END), lambda x: F.struct(i.alias("line_no"), words(x).alias("words"))),
        )
    )
    placed = F.flatten(
        F.transform(parts, lambda x, i: F.transform(x["words"], lambda w: F.struct(w.alias("word"), i.alias("at"), x["line_no"])))
    )
    pair = lambda a, b: F.struct(
        F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["at"].alias("first"), b["at"].alias("last"), a["line_no"]
    )
    # The array of one makes sure that the words are found only once.
    joined = F.transform(F.array(placed), lambda x: F.zip_with(x, F.slice(x, F.lit(2), F.size(x)), pair))
    return F.filter(joined[0], lambda x: x["last"].isNotNull())


def template_pairs(text: str) -> list[tuple[str, str]]:
    """The distinct pairs of neighbouring words of a template."""
    found = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(zip(found, found[1:])))


def least_shared(pairs: int, similarity: float) -> int:
    """How many of its pairs a template shares at least with any passage that is alike enough.

    A passage that shares n of b pairs has n or more itself, so its Dice coefficient is at most 2n / (n + b).
    """
    return next(n for n in range(1, pairs + 1) if 2 * n >= similarity * (n + pairs) - 1e-9)


def telling_words(templates: list[tuple[str, str]], similarity: float) -> list[str]:
    """Words of which every passage that is alike enough to some template holds at least one.

    More of a template's pairs hold such a word than a passage that is alike enough can lack.
    Long words come first, as they are rare elsewhere.
    """
    telling: list[str] = []
    for _, text in templates:
        pairs = template_pairs(text)
        lacking = len(pairs) - least_shared(len(pairs), similarity)
        left = [pair for pair in pairs if not any(known in word for known in telling for word in pair)]
        count = Counter(word for pair in left for word in pair)
        for word in sorted(count, key=lambda x: (-min(len(x), 7), -count[x] if len(x) >= 7 else 0)):
            if len(pairs) - len(left) > lacking:
                break
            rest = [pair for pair in left if word not in pair[0] and word not in pair[1]]
            if len(rest) < len(left):
                telling.append(word)
                left = rest
    return telling


def template_table(spark: SparkSession, templates: list[tuple[str, str]], similarity: float) -> DataFrame:
    """A row for each template: number, license, its word pairs, and how many of them a match shares at least."""
    rows = []
    for number, (name, text) in enumerate(templates):
        pairs = [" ".join(pair) for pair in template_pairs(text)]
        rows.append({"number": number, "license": name, "wanted": pairs, "least": least_shared(len(pairs), similarity)})
    shape = "array<struct<number: int, license: string, wanted: array<string>, least: int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), shape)))


def with_earlier(pairs: Column, wanted: Column) -> Column:
    """Each pair with `hit`, whether it is wanted, and `before`, the sentence where it last occurred (or -1)."""
    numbered = F.transform(pairs, lambda x, i: F.struct(x["pair"], i.alias("i"), x["first"], x["last"], x["line_no"]))
    mark = lambda x, y: F.struct(
        x["i"], x["first"], x["last"], x["line_no"], F.array_contains(wanted, x["pair"]).alias("hit"),
        F.when(x["pair"] == y["pair"], y["first"]).otherwise(-1).alias("before"),
    )
    shifted = lambda x: F.concat(F.array(F.element_at(x, 1).withField("pair", F.lit(""))), F.slice(x, F.lit(1), F.size(x) - 1))
    return F.sort_array(F.transform(F.array(F.sort_array(numbered)), lambda x: F.zip_with(x, shifted(x), mark))[0])


def best_run(marked: Column, start: Column, wanted: Column) -> Column:
    """Of the runs of sentences from `start` on the one most like the template: dice, score, last.

    A run's pairs count once each: those that did not occur between `start` and their place.
    """
    fresh = F.filter(marked, lambda x: (x["first"] >= start) & (x["before"] < start))
    rated = lambda x: F.struct(
        (2 * x["shared"] / (x["size"] + F.size(wanted))).alias("dice"), (2 * x["shared"] - x["size"]).alias("score"), x["last"]
    )
    nothing = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("score"), F.lit(-1).alias("last"))
    empty = F.struct(F.lit(0).alias("size"), F.lit(0).alias("shared"), F.lit(-1).alias("last"), nothing.alias("best"))
    step = lambda run, x: F.struct(
        (run["size"] + 1).alias("size"), (run["shared"] + x["hit"].cast("int")).alias("shared"), x["last"],
        F.when(x["last"] > run["last"], F.greatest(run["best"], rated(run))).otherwise(run["best"]).alias("best"),
    )
    return F.aggregate(fresh, empty, step, lambda run: F.greatest(run["best"], rated(run)))


def apart(found: Column) -> Column:
    """Go through runs from the best down and keep those that share no sentence with a kept one."""
    meets = lambda kept, x: F.exists(kept, lambda y: (y["first"] <= x["last"]) & (x["first"] <= y["last"]))
    ranked = F.sort_array(found)
    return F.aggregate(ranked, F.slice(ranked, 1, 0), lambda kept, x: F.when(meets(kept, x), kept).otherwise(F.concat(kept, F.array(x))))


def find_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, similarity: float = SIMILARITY
) -> DataFrame:
    """The licence notices and licence texts in documents, whose word pairs are alike enough to a template's.

    Passages are all runs of neighbouring sentences, where a line break ends a sentence too, so
    wrapped notices, notices inside a paragraph and full texts are found. Of passages that
    overlap, the one that shares most with its template is reported, and the more alike template
    on a tie. Texts that hold none of the templates' telling words can't match and are passed
    over, and a text meets only templates of which it holds enough pairs. Null, empty and
    one-word texts match nothing.

    Returns doc_id, line_no (of the passage's first line, from 0), license, dice. A row that
    occurs twice in `docs` is reported twice; other columns are ignored.
    """
    known = F.broadcast(template_table(docs.sparkSession, templates, similarity))
    telling = telling_words(templates, similarity)
    # The array of one makes sure that the text is lowered only once.
    holds_one = F.exists(F.array(F.lower("text")), lambda x: reduce(or_, [F.contains(x, F.lit(word)) for word in telling], F.lit(False)))
    paired = (
        docs.where(holds_one)
        .select("doc_id", F.monotonically_increasing_id().alias("row"), word_pairs(F.col("text")).alias("pairs"))
        .withColumn("distinct", F.array_distinct("pairs.pair"))
    )
    enough = (F.size("distinct") >= F.col("least")) & (F.size(F.array_intersect("distinct", "wanted")) >= F.col("least"))
    marked = paired.join(known, enough).withColumn("marked", with_earlier(F.col("pairs"), F.col("wanted")))
    # A run that starts after too many of the wanted pairs can't share enough of them.
    early = F.transform(F.array(F.filter("marked", lambda x: x["hit"])), lambda x: F.slice(x, F.lit(1), F.size(x) - F.col("least") + 1))
    starts = F.array_distinct(F.transform(early[0], lambda x: F.struct(x["first"], x["line_no"])))
    runs = F.transform(
        starts, lambda x: F.struct(best_run(F.col("marked"), x["first"], F.col("wanted")).alias("best"), x["first"], x["line_no"])
    )
    alike = F.transform(
        F.filter(runs, lambda x: x["best"]["dice"] >= similarity),
        lambda x: F.struct(
            (-x["best"]["score"]).alias("score"), (-x["best"]["dice"]).alias("unlike"), F.col("number"), x["first"],
            x["best"]["last"].alias("last"), x["line_no"], F.col("license"), x["best"]["dice"].alias("dice"),
        ),
    )
    found = marked.select("doc_id", "row", alike.alias("found")).groupBy("row")
    found = found.agg(F.first("doc_id").alias("doc_id"), F.flatten(F.collect_list("found")).alias("found"))
    return found.select("doc_id", F.inline(apart(F.col("found")))).select("doc_id", "line_no", "license", "dice")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents with its line and its likeness to the template."""
    return find_licenses(read_table(spark, folder, "documents"))
