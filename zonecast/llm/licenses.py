"""Licence scan: look up the digest of a canonical text among known licences.

Case, punctuation, copyright lines and spelling variants are normalised away,
so every faithful copy of a licence has the same digest.  Whole documents are
looked up among the licence texts; single lines are looked up among the
short notices by which a document states its licence.  The known digests are
a fixed list, so they are broadcast and no text is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.tables import read_table

#: SHA-256 of the canonical form of whole licence texts.
LICENCE_DIGESTS = {
    "Apache-2.0": "7f01b5c5a6f1313d84dcc69200fddb49761bc32697840688f3efa623778bf175",
    "Artistic-1.0-Perl": "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702",
    "BSD-3-Clause-UC": "796f70bbc711c5574ba84fd456a4c983c8204dfac334dbb7cb492d4a757d5188",
    "CC0-1.0": "891968ade68c0a40cc2b1974e64ce18e87b058a90c18b0d9449bbd898d172b1d",
    "GFDL-1.2": "02395196a0b448e79d55b684797cc614bb5f6ca535df9d119f57d6bd1f2ab275",
    "GFDL-1.3": "fff021fefd31950a459295f7fa5f56da2da92be592abe8bc82e43fa442b3895f",
    "GPL-1.0": "425b73aa435a1e84f0465aef53c1ffe5a26087ccdb3331b37dc650836af0e43d",
    "GPL-2.0": "7425a5ad1a86c0fb0ef86e24181a5b3ea1bd99195395cf95c18c028da0e8516c",
    "GPL-3.0": "5a281f634db6b415a4491779bb7121c752940f250ef622ab9ab829920e8cfbb6",
    "LGPL-2.0": "c76b4873e6b3cac1b9bd64b1bfc53fd0d45f19077cd10583549d96f864105e81",
    "LGPL-2.1": "beebb7d0f5ba0a4a1dea2ce270edee98c9ec8508ff67599a990066f5942a9d18",
    "LGPL-3.0": "dd538d15d532339d4a394323937d54825be6b2224b8e1985cf9c9e707c966d9c",
    "MPL-1.1": "7944ee53b06529b4de04a794276979df99b7bf218016d3f40cc7b7112ed5734b",
    "MPL-2.0": "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
}

#: Licences that are also passed on without their appendix.
WITHOUT_APPENDIX = {"Apache-2.0": "10b2a1ed5a6d251d9ac51dc2ec21676b2ecd06c4992a0d6df932d58850598e23"}

#: Licence texts that are short enough to be stated.
SHORT_LICENCES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:
1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}

#: Titles that files put above these texts.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License", "New BSD License", "Modified BSD License", "BSD License",
    ],
}

#: Lines by which a text states its licence.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "Released into the public domain under CC0 1.0.": "CC0-1.0",
}

#: Spellings that licence texts use for each other.
EQUIVALENT = [
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("sub licensable", "sublicensable"),
    ("noncommercial", "non commercial"), ("non infringement", "noninfringement"), ("copyright owner", "copyright holder"),
    ("whilst", "while"), ("favour", "favor"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
    ("judgement", "judgment"), ("fulfil", "fulfill"), ("per cent", "percent"), ("https", "http"), ("and or", "or"),
]


def canonical(text: Column) -> Column:
    """The text in lower case as words with single blanks, without copyright lines and spelling variants."""
    out = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n(©]*(copyright\b|\(c\)|©)[^\p{L}\n]*((\(c\)|©|[0-9]{4})[^\n]*)$", " ")
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in EQUIVALENT:
        out = F.replace(out, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(out, " +", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def whole_files() -> dict[str, str]:
    """The short licences as files carry them: with and without title, rights line and numbers, and in both wordings of ISC."""
    return {
        "\n".join([title, rights, body]): name
        for name, text in SHORT_LICENCES.items()
        for title in ["", *TITLES[name]]
        for rights in ("", "All rights reserved.")
        for body in (text, re.sub(r"(?m)^[0-9]\. ", "", text), text.replace("modify, and/or distribute", "modify, and distribute"))
    }


def _known(spark: SparkSession, texts: dict[str, str], digests: list[tuple[str, str]]) -> DataFrame:
    """(digest, name) of the fixed lists: about a hundred rows."""
    stated = spark.createDataFrame(list(texts.items()), "text string, name string").select(digest(F.col("text")).alias("digest"), "name")
    return stated.unionByName(spark.createDataFrame([(v, k) for k, v in digests], "digest string, name string"))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, license, notices) of every row of ``docs`` (doc_id, text).

    license names the licence that the whole text is, else null.  notices is the
    sorted array of licences that single lines of the text state, empty if
    none.  A null text counts as empty, which is no licence.  Rows that repeat
    an id and a text get the same answer.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    licences = _known(spark, whole_files(), [*LICENCE_DIGESTS.items(), *WITHOUT_APPENDIX.items()]).distinct()
    notices = _known(spark, NOTICES, [])
    whole = docs.select("doc_id", F.xxhash64(text).alias("content"), digest(text).alias("digest")).join(
        F.broadcast(licences.select("digest", F.col("name").alias("license"))), "digest", "left"
    )
    lines = docs.select("doc_id", F.xxhash64(text).alias("of"), F.explode(F.split(text, "\n")).alias("line"))
    # Every notice has one of these words; other lines need no digest.
    stated = (
        lines.where(F.lower("line").rlike("licen[cs]|public domain")).select("doc_id", "of", digest(F.col("line")).alias("digest"))
        .join(F.broadcast(notices), "digest").groupBy("doc_id", "of").agg(F.sort_array(F.collect_set("name")).alias("notices"))
        .toDF("n_id", "n_of", "notices")
    )
    found = whole.join(stated, whole.doc_id.eqNullSafe(stated.n_id) & (whole.content == stated.n_of), "left")
    return found.select("doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents: whole licence texts and stated notices."""
    return scan(read_table(spark, folder, "documents"))
