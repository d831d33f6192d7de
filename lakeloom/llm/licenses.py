"""Licence scan: blocks and passages of text compared with licence templates.

Texts and templates are normalised to lower-case words, and their likeness is the Dice
coefficient of their sets of word bigrams. Two sets of sizes m and n reach a coefficient
of at most 2 min(m, n) / (m + n), so only templates of a similar size can pass the
threshold. That bound is turned into an equality join: each template is listed under every
size of text that could match it.

The threshold also says how many of a template's bigrams a matching text must hold. Some of
its rarer words therefore have to occur, and text without any such word is dropped before
it is taken apart.

A licence may also lie among other text, over several paragraphs or within a line. Texts are
therefore cut into small pieces too, and runs of consecutive pieces are compared wherever
enough of a template's bigrams are close together.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import maybe_broadcast

MIN_DICE = 0.8

#: Names that licence notices use, by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "GPL-2.0-only": ["the GNU General Public License, version 2"],
    "GPL-3.0-only": ["the GNU General Public License, version 3"],
    "LGPL-3.0-only": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["the GNU Affero General Public License, version 3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}

#: The usual wordings around a licence's name.
NOTICES = ("Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}")

#: The conditions, the clause on names and the disclaimer of the BSD licences.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Licences that are commonly included as a text of their own.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_NAMES}\n\n{_BSD_DISCLAIMER}",
}

_FSF = """Free Software Foundation, Inc. <https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed."""
_CC = """{0} By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and
conditions of this {0} ("Public License")."""

#: How the long licences begin; their full texts are recognised by it.
LICENSE_OPENINGS = {
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
REPRODUCTION, AND DISTRIBUTION""",
    "GPL-2.0-only": """GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation,
Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA Everyone is permitted to copy and distribute verbatim
copies of this license document, but changing it is not allowed.""",
    "GPL-3.0-only": f"GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 {_FSF}",
    "LGPL-3.0-only": f"GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 {_FSF}",
    "AGPL-3.0-only": f"GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 {_FSF}",
    "MPL-2.0": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal
entity that creates, contributes to the creation of, or owns Covered Software.""",
    "CC-BY-4.0": _CC.format("Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-SA-4.0": _CC.format("Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    "CC-BY-NC-4.0": _CC.format("Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "CC0-1.0": """Statement of Purpose The laws of most jurisdictions throughout the world automatically confer exclusive
Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an
original work of authorship and/or a database (each, a "Work").""",
}


#: Words too common to tell a licence from other text.
COMMON_WORDS = frozenset(
    "a all an and any are as at be by for from in is it no not of on or that the this to under with you".split()
)


def license_templates(spark: SparkSession) -> DataFrame:
    """``license, template``: the notices, the texts and the openings above."""
    rows = [
        (spdx, notice.format(name))
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for notice in NOTICES
    ]
    rows += [*LICENSE_TEXTS.items(), *LICENSE_OPENINGS.items()]
    return spark.createDataFrame(rows, "license string, template string")


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, in order."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.split(plain, " ")


def word_pairs(words: Column) -> Column:
    """All neighbouring word pairs in order; empty for a single word."""
    following = F.slice(words, 2, F.size(words))
    return F.array_compact(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)))


def word_bigrams(words: Column) -> Column:
    """The set of neighbouring word pairs."""
    return F.array_distinct(word_pairs(words))


def needed_words(template: str, min_dice: float = MIN_DICE) -> set[str]:
    """Words of which every text within ``min_dice`` of the template holds at least one.

    Such a text holds at least n d / (2 - d) of the template's n bigrams. The words returned
    occur in more bigrams than may be missing; uncommon and long words are taken first.
    """
    words = re.sub(r"[\W_]+", " ", template.lower()).split()
    pairs = set(zip(words, words[1:]))
    missing = len(pairs) - math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
    use = Counter(word for pair in pairs for word in set(pair))
    chosen: set[str] = set()
    for word in sorted(use, key=lambda w: (w in COMMON_WORDS, -len(w), w)):
        if sum(not chosen.isdisjoint(pair) for pair in pairs) > missing:
            break
        chosen.add(word)
    return chosen


def text_blocks(text: Column) -> Column:
    """The lines, the paragraphs between blank lines, and the whole of a text, each once."""
    return F.array_distinct(
        F.concat(F.split(text, r"\r?\n"), F.split(text, r"\r?\n[ \t]*\r?\n"), F.array(text))
    )


def text_pieces(text: Column) -> Column:
    """A text cut before every word that follows a line end or more than one other sign.

    The pieces joined are the text, and all but the first hold a word.
    """
    return F.split(text, r"(?<=[^\p{L}\p{N}]{2}|\n)(?=[\p{L}\p{N}])")


def matching_runs(texts: DataFrame, own: DataFrame, telling: Column, longest: int, min_dice: float) -> DataFrame:
    """``doc_id, block, license, dice``: the runs of pieces that are most like a template.

    Of runs that overlap, the most similar is kept. ``longest`` is the number of words that a
    run may have at most to match any of the templates ``own``.
    """
    # Every run lies within one stretch of twice its greatest length, and starts in its first half.
    reach = longest + 1
    pieces = F.col("pieces")
    stretches = F.transform(
        F.sequence(F.lit(0), F.size(pieces) - 1, F.lit(reach)),
        lambda at: F.struct(at.alias("at"), F.slice(pieces, at + 1, 2 * reach).alias("pieces")),
    )
    cut = (
        texts.select("doc_id", F.sha2("text", 256).alias("digest"), text_pieces(F.col("text")).alias("pieces"))
        .select("doc_id", "digest", F.explode(stretches).alias("stretch"))
        .select("doc_id", "digest", "stretch.*")
        .withColumn("words", F.array_remove(normal_words(F.array_join("pieces", "")), ""))
        .where(F.arrays_overlap("words", telling))
        .withColumn("found", word_bigrams(F.col("words")))
    )
    wanted, pairs, ends = F.col("wanted"), F.col("pairs"), F.col("ends")
    shared = F.size(F.array_intersect("found", "wanted"))
    near = (
        cut.join(maybe_broadcast(own), shared >= F.col("least"))
        .withColumn("pairs", word_pairs(F.col("words")))
        # The number of words before each piece, and in all.
        .withColumn(
            "ends",
            F.aggregate(
                F.transform("pieces", lambda p: F.size(F.array_remove(normal_words(p), ""))),
                F.array(F.lit(0)),
                lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
            ),
        )
    )

    def within(first: Column, words: Column) -> Column:
        return F.slice(pairs, first + 1, F.greatest(words - 1, F.lit(0)))

    def may_start(i: Column) -> Column:
        # A piece that shares nothing with the template only makes a run less like it.
        first, size = ends[i], ends[i + 1] - ends[i]
        ahead = F.greatest(size, F.col("most") + 1)
        return F.arrays_overlap(within(first, size + 1), wanted) & (
            F.size(F.array_intersect(within(first, ahead), wanted)) >= F.col("least")
        )

    def runs_from(i: Column) -> Column:
        stops = F.filter(
            F.sequence(i + 1, F.least(i + reach, F.size("pieces"))),
            lambda j: (j == i + 1) | (ends[j] - ends[i] <= F.col("most") + 1),
        )
        return F.transform(stops, lambda j: run(i, j, within(ends[i], ends[j] - ends[i])))

    def run(i: Column, j: Column, held: Column) -> Column:
        both = F.size(F.array_intersect(held, wanted))
        dice = 2 * both / (F.size(F.array_distinct(held)) + F.size(wanted))
        return F.struct((-dice).alias("distance"), i.alias("first"), j.alias("last"))

    starts = F.filter(F.sequence(F.lit(0), F.least(F.lit(reach), F.size("pieces")) - 1), may_start)
    close = F.filter(F.flatten(F.transform(starts, runs_from)), lambda r: r["distance"] <= -min_dice)
    text = F.array_join(F.slice("pieces", F.col("r.first") + 1, F.col("r.last") - F.col("r.first")), "")
    matches = near.select("doc_id", "digest", "at", "pieces", "license", F.explode(close).alias("r")).select(
        "doc_id", "digest",
        F.struct(
            "r.distance", (F.col("at") + F.col("r.first")).alias("first"), (F.col("at") + F.col("r.last")).alias("last"),
            "license", F.regexp_replace(text, r"(\r?\n[^\p{L}\p{N}]*|\s+)$", "").alias("block"),
        ).alias("match"),
    )
    ranked = matches.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("match")).alias("matches"))
    best = F.aggregate(
        "matches",
        F.slice("matches", 1, 0),
        lambda kept, m: F.when(
            F.exists(kept, lambda k: (k["first"] < m["last"]) & (m["first"] < k["last"])), kept
        ).otherwise(F.concat(kept, F.array(m))),
    )
    return ranked.select("doc_id", F.explode(best).alias("m")).select(
        "doc_id", "m.block", "m.license", (-F.col("m.distance")).alias("dice")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """``doc_id, license, dice, block``: every block of text that states a licence.

    A block is a line, a paragraph, the whole text, or any other run of sentences, lines or
    paragraphs unless it overlaps a run that is more like a template. The most similar
    template decides its licence, ties going to the first identifier by name. The same block
    found again in rows of the same id counts once. Null and empty texts state nothing, rows with a null
    id are reported under it, and other columns are ignored. Templates (``license,
    template``) are held by every task and should be few thousand at most; null ones and
    those of a single word are ignored.
    """
    own = (
        templates.dropna()
        .select("license", normal_words(F.col("template")).alias("words"))
        .where(F.size("words") > 1)
        .select("license", word_bigrams(F.col("words")).alias("wanted"))
        .distinct()
    )
    # 2 min(m, n) / (m + n) >= d  is the same as  n d / (2 - d) <= m <= n (2 - d) / d.
    wanted = F.size("wanted")
    least = F.ceil(wanted * (min_dice / (2 - min_dice)) - 1e-9).cast("int")
    most = F.floor(wanted * ((2 - min_dice) / min_dice) + 1e-9).cast("int")
    own = own.select("license", "wanted", least.alias("least"), most.alias("most"))
    by_size = own.select("license", "wanted", F.explode(F.sequence("least", "most")).alias("pairs"))
    longest = (own.agg(F.max("most")).first()[0] or 0) + 1

    needed = sorted(set().union(*[needed_words(r["template"], min_dice) for r in templates.dropna().collect()]))
    telling = F.array(*[F.lit(w) for w in needed]).cast("array<string>")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(
        F.arrays_overlap(normal_words(F.col("text")), telling)
    )
    blocks = (
        texts.select("doc_id", F.explode(text_blocks(F.col("text"))).alias("block"))
        .select("doc_id", "block", normal_words(F.col("block")).alias("words"))
        .where(F.arrays_overlap("words", telling))
        .select("doc_id", "block", word_bigrams(F.col("words")).alias("found"))
        .withColumn("pairs", F.size("found"))
    )
    shared = F.size(F.array_intersect("found", "wanted"))
    dice = 2 * shared / (F.col("pairs") + F.size("wanted"))
    stated = (
        blocks.join(maybe_broadcast(by_size), "pairs")
        .select("doc_id", "block", "license", dice.alias("dice"), F.lit(True).alias("whole"))
        .where(F.col("dice") >= min_dice)
    )
    runs = matching_runs(texts, own, telling, longest, min_dice).withColumn("whole", F.lit(False))
    # A run with the words of a line, a paragraph or the whole text is that block.
    blocks_found = F.collect_set(F.when(F.col("whole"), F.col("block")))
    return (
        stated.unionByName(runs)
        .groupBy("doc_id", F.array_join(F.array_remove(normal_words(F.col("block")), ""), " ").alias("words"))
        .agg(
            F.min(F.struct((-F.col("dice")).alias("distance"), "license")).alias("best"),
            blocks_found.alias("blocks"),
            F.min("block").alias("run"),
        )
        .withColumn("block", F.explode(F.when(F.size("blocks") > 0, F.col("blocks")).otherwise(F.array("run"))))
        .select("doc_id", F.col("best.license").alias("license"), (-F.col("best.distance")).alias("dice"), "block")
    )
