"""Find known licence texts by the digest of a canonical form.

Texts that differ only in case, punctuation, spacing, title and copyright lines or
equivalent spellings have one canonical form. Its digest joins whole texts, and
each line of a text, to the digests of known licences and licence notices.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.frames import content_key, staged
from leafline.sources.tables import read_table

#: Spellings that licence texts use for the same words, after punctuation is gone.
EQUIVALENT = (
    ("licence", "license"), ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"), ("favour", "favor"),
    ("whilst", "while"), ("wilful", "willful"), ("per cent", "percent"), ("acknowledgement", "acknowledgment"),
    ("organisation", "organization"), ("authorisation", "authorization"), ("https", "http"), ("merchantibility", "merchantability"),
)
#: Lines that some copies of a licence have and others lack: copyright, title, "All rights reserved".
OPTIONAL_LINES = (
    r"(?m)^[^\p{L}\n]*(?:(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|yyyy|\(c\)|©)[^\n]*|all rights reserved[^\p{L}\n]*"
    r"|(?:the )?(?:mit|isc|expat|(?:[\w-]+ )?bsd[^\n]{0,30}) licen[sc]e(?: \((?:mit|isc|expat)\))?[^\p{L}\n]*)$"
)
#: Short full texts and usual notices of common licences; ``licence_texts`` holds the longer texts.
KNOWN = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def canonical_lines(text: Column) -> Column:
    """``text`` in canonical words: one space between words, line ends kept, OPTIONAL_LINES gone."""
    out = F.regexp_replace(F.lower(text), OPTIONAL_LINES, "")
    out = F.regexp_replace(F.replace(out, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT:
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return out


def canonical_digest(lines: Column) -> Column:
    """Digest of canonical text, however its lines were broken."""
    return content_key(F.trim(F.regexp_replace(lines, r"\s+", " ")))


def full_texts() -> list[tuple[str, str]]:
    """Name and text of the longer licences, also without list numbers and without what follows their terms."""
    found = []
    for file in sorted(files("leafline.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(name, t) for t in dict.fromkeys([text, terms + end, terms, re.sub(r"(?m)^\s*\d\. ", "", text)])]
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the licences and notices known here."""
    return spark.createDataFrame([*KNOWN, *full_texts()], "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text_licence, licences, n_notices`` for every row of ``doc_id, text``.

    ``text_licence`` names the licence that the whole text is; ``licences`` lists,
    in order, those that the text or one of its lines is; ``n_notices`` counts such
    lines. ``known`` holds ``licence, text``; of licences with one canonical
    text, the first by name counts. Null and empty texts hold none.
    """
    digests = known.select("licence", canonical_digest(canonical_lines(F.col("text"))).alias("digest"))
    digests = staged(digests.where(F.col("digest") != content_key(F.lit(""))).groupBy("digest").agg(F.min("licence").alias("licence")), "licence-digests")
    texts = docs.select(content_key("text").alias("blob"), canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    whole = F.array(F.struct(F.lit(True).alias("whole"), canonical_digest(F.col("lines")).alias("digest")))
    each = F.transform(F.filter(F.split("lines", "\n"), lambda x: F.length(F.trim(x)) > 0),
                       lambda x: F.struct(F.lit(False).alias("whole"), content_key(F.trim(x)).alias("digest")))
    units = texts.select("blob", F.posexplode(F.concat(whole, each)).alias("nth", "unit")).select("blob", "nth", "unit.*")
    hits = units.join(digests, "digest").select("blob", "nth", "whole", "licence").distinct()
    found = staged(hits.groupBy("blob").agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
        F.array_sort(F.collect_set("licence")).alias("licences"), F.count_if(~F.col("whole")).alias("n_notices")), "licence-hits")
    rows = docs.select("doc_id", content_key("text").alias("blob")).join(found, "blob", "left")
    return rows.select("doc_id", "text_licence", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
                       F.coalesce("n_notices", F.lit(0)).alias("n_notices"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return find_licences(read_table(spark, base_dir, "documents"), known_licences(spark))
