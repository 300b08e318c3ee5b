"""Licence scans by canonical digests, in DataFrame operations alone.

A text is brought into a canonical form: small letters, no copyright lines, no punctuation, one spelling for words
that licences write in several ways. The digest of its terms, without title and instructions for use, is looked up
among those of known licence texts by a hash join. The one-line notices that documents carry are texts of their own and are looked up in
the same way.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from windlog.llm.staging import documents_of

#: Spellings that count as equal, as in the matching guidelines for licence lists: pattern and replacement.
SPELLINGS: dict[str, str] = {
    r"\blicence(s|d)?\b": "license$1",
    r"\bsub[ -]license\b": "sublicense",
    r"\bnon[ -]?commercial\b": "noncommercial",
    r"\bcopyright (?:owner|holder)s?\b": "copyright holder",
    r"\bfavour\b": "favor",
    r"\borganisation": "organization",
    r"\bauthorisation\b": "authorization",
    r"\bv\.? ?([23])\b": "version $1",
    r"https?://": "",
}
#: Lines that name the owner of a copy and not its terms. Terms have lines that begin with the same words.
OWNER_LINE = (r"(?m)^[\s/*#;.-]*(?:©|\(c\)\s*(?:copyright\b|\d{4})|copyright\b(?![\s,;/.-]*(?:$|(?:notices?|holders?|owners?|licen[cs]e[sd]?|laws?|and|or|"
              r"statements?|treaty|treaties|interests?|disclaimers?|rights?|permissions?|in|is|on|of|to|the|for|as|doctrines?|status|resulting|"
              r"infringement|protection|material|work|applies|conditions?|terms?)\b))).*$")
#: What differs between copies of the same terms, in canonical form: pattern and replacement.
COPY_PARTS: dict[str, str] = {
    r"\b(?:51 franklin|59 temple|675 mass) [a-z0-9 ]{1,60}? usa\b": "",
    r"\bfsf org\b": "",
    r"\bneither the names? of .{1,100}? nor the names of (?:its|their|any) contributors\b": "neither the name of the copyright holder nor the names of its contributors",
    r"\bend of terms and conditions(?: (?:appendix )?how to apply .{1,3500})?$": "",
    r"\b[1-4a-d] (?=redistributions |neither the name )": "",
    r" +": " ",
    r"^(?: |all rights reserved|the\b|mit\b|expat|isc\b|bsd\b|x11|new\b|or\b|revised|modified|simplified|freebsd|[23]\b|two|three|clause|license\b)+(?=permission |redistribution )": "",
    r"^ ?creative commons legal code ": "",
}
#: Parts of words, one of which is in every text that the two tables above change. They are looked for first,
#: since most documents have none.
SPELLING_STEMS = ("licenc", "sub license", "sub-license", "commercial", "copyright", "(c)", "©", "favour", "organisation", "authorisation",
                  "v2", "v3", "v.2", "v.3", "v 2", "v 3", "v. 2", "v. 3", "http")

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
    "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
    "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. ")
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED '
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

#: Whole licence texts by their SPDX identifiers.
LICENCE_TEXTS: dict[str, str] = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
           '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
           "Software. " + _WARRANTY,
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
           'copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH '
           "REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
           "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
           "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    "BSD-2-Clause": _BSD_START + _BSD_END,
    "BSD-3-Clause": _BSD_START + _BSD_NAMES + _BSD_END,
}
#: Digests of the terms of longer licences, as ``terms_digest`` gives them for the published texts.
LICENCE_DIGESTS: dict[str, str] = {
    "Apache-2.0": "a1e4d583bb49dab27f66204c07e99e7991e0a84accca050cb1a3f897c0e0f51b",
    "MPL-1.1": "e285f80aaf81d67143c0dc64cc084fdf2f0c560c2985326ec64d652ae51923af",
    "MPL-2.0": "0c96bb2878837dea27e4aa19d1516a3297ffbc7e5555a397b86617e477b7057e",
    "GPL-1.0": "7df3b2a784663f465cdd83fb3e6703555da5b169756028fb7985db382877efb7",
    "GPL-2.0": "4440336c1bacafb9a94d99078947c988951ac62cbce19b0afdc4c515fbe3f32a",
    "GPL-3.0": "0cb0fe7560bf4c5252644d1e90044b701a6eaa28f1fa7087dce36902cabf958d",
    "LGPL-2.0": "665963410c58cfb86ebe9847e3dbb5bfaea0d0e84c58b86cddc04d27e9ddac7c",
    "LGPL-2.1": "c1d7ce9c22e496317555e57c1e40269e18dd64b86807db063728ee9b5f39ab6d",
    "LGPL-3.0": "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    "CC0-1.0": "a142ae38742c8c4c35f5fa19e0a40ebfa60fc38535daf9c570ca3d7e012e1e32",
    "CC-BY-SA-4.0": "50a2b6974b5ae60c8ced20f4a8bbabc686064dc29aa45d6330ca3b75eb445a34",
}
#: Every known licence text has one of these, so the terms of other texts needn't be looked at.
TERMS_STEMS = ("warrant", "Warrant", "WARRANT", "GNU LESSER", "GNU Lesser")
#: Names under which notices mention licences.
LICENCE_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License", "ISC"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
}
NOTICE_STARTS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
                 "This software is licensed under", "This project is licensed under", "SPDX-License-Identifier:")
RESERVED = "All rights reserved"
#: Every known notice has one of these, so other lines needn't be brought into canonical form.
NOTICE_WORDS = r"(?i)licen[cs]e|(?:released|distributed|available) under|rights reserved"


def canonical(text: Column) -> Column:
    """The canonical form of a text, by which equal terms compare equal."""
    def respelled(lower: Column) -> Column:
        out = F.regexp_replace(lower, OWNER_LINE, " ")
        for pattern, spelling in SPELLINGS.items():
            out = F.regexp_replace(out, pattern, spelling)
        return F.when(reduce(or_, map(lower.contains, SPELLING_STEMS)), out).otherwise(lower)

    # As a list of one, so that the small letters are made once.
    lower = F.transform(F.array(F.lower(text)), respelled)[0]
    return F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def terms_digest(text: Column) -> Column:
    """The digest of a licence's terms, without what differs between copies; null if a text can't be a licence."""
    def terms(canonical_text: Column) -> Column:
        for pattern, part in COPY_PARTS.items():
            canonical_text = F.regexp_replace(canonical_text, pattern, part)
        return F.sha2(F.trim(canonical_text).cast("binary"), 256)
    return F.when(reduce(or_, map(text.contains, TERMS_STEMS)), F.transform(F.array(canonical(text)), terms)[0])


def _known(spark: SparkSession, texts: list[tuple[str, str]], digest: Callable[[Column], Column] = digest) -> DataFrame:
    """A row for each text of a fixed list: its licence and its digest."""
    rows = F.from_json(F.lit(json.dumps([{"licence": name, "text": text} for name, text in texts])), "array<struct<licence: string, text: string>>")
    return spark.range(1).select(F.inline(rows)).select("licence", digest(F.col("text")).alias("known"))


def notices() -> list[tuple[str, str]]:
    """Every known one-line notice with the licence that it names."""
    named = [(licence, f"{start} {the}{name}") for licence, names in LICENCE_NAMES.items() for name, start, the in product(names, NOTICE_STARTS, ("", "the "))]
    return [*named, ("all-rights-reserved", RESERVED)]


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licences of each document: doc_id, digest, licence and notices.

    ``digest`` is that of the canonical whole text, ``licence`` the known licence whose terms it is (else null),
    and ``notices`` the sorted distinct licences that lines of the document name. Reads ``doc_id`` and ``text``;
    other columns are ignored. A null text counts as empty and has the digest of an empty text. Each input row gives
    one row, repeated ones too; an empty table gives none.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE_WORDS))
    longer = F.from_json(F.lit(json.dumps(LICENCE_DIGESTS)), "map<string, string>")
    whole = _known(spark, list(LICENCE_TEXTS.items()), terms_digest).unionByName(spark.range(1).select(F.explode(longer).alias("licence", "known")))
    # Notices are a fixed list of a few hundred digests, so a line is looked up in a map instead of a join.
    table = {row.known: row.licence for row in _known(spark, notices()).collect()}
    lookup = F.from_json(F.lit(json.dumps(table)), "map<string, string>")
    found = F.filter(F.transform(lines, lambda line: F.element_at(lookup, digest(line))), lambda name: name.isNotNull())
    scanned = texts.select("doc_id", digest(F.col("text")).alias("digest"), terms_digest(F.col("text")).alias("terms"), F.array_sort(F.array_distinct(found)).alias("notices"))
    return scanned.join(F.broadcast(whole), F.col("terms") == F.col("known"), "left").select("doc_id", "digest", "licence", "notices")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(documents_of(spark, tables_dir))
