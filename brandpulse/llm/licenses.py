"""Finding licence texts and notices by the digest of their canonical wording."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that notices use, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under", "This file is licensed under"]

# Whole licence texts, without their copyright lines.  Longer ones are files named by SPDX identifier.
TEXTS_FOLDER = Path(__file__).with_name("license_texts")
TERMS_END = "END OF TERMS AND CONDITIONS"
TEXTS = {
    "MIT": """MIT License
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.""",
    "ISC": """ISC License
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
}

# Spellings that licence texts are compared under.
SPELLINGS = {
    "licence": "license",
    "organisation": "organization",
    "authorised": "authorized",
    "acknowledgement": "acknowledgment",
    "non-commercial": "noncommercial",
    "https://": "http://",
    "©": "(c)",
}


def license_texts() -> list[tuple[str, str]]:
    """The whole texts: identifier and text, also without what follows the terms or with no title line."""
    texts = [*TEXTS.items(), *((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS_FOLDER.glob("*.txt")))]
    terms = [(license, text.partition(TERMS_END)[0]) for license, text in texts if TERMS_END in text]
    untitled = [(license, text.partition("\n")[2]) for license, text in texts if text.startswith(license.split("-")[0])]
    return [*texts, *terms, *untitled]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The texts and notices above: ``license`` and ``text``."""
    notices = [(license, f"{opening} {article}{name}") for license, names in NAMES.items() for name in names for opening in OPENINGS for article in ("", "the ")]
    return spark.createDataFrame([*notices, *license_texts()], "license string, text string")


def canonical_lines(text: Column | str) -> Column:
    """The lines of a text with letters, digits and single spaces only, in one case and spelling.

    Copyright lines, which name a year, carry the sign or reserve all rights, and lines without letters or
    digits are dropped.
    """
    text = F.lower(text)
    for spelling, common in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(common))
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: (line != "") & ~line.rlike(r"^(copyright )?(c )?\d{4}\b|^copyright c\b|^all rights reserved$"))


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that documents hold: ``id_col``, ``license`` and ``whole_text``.

    A licence is found where the canonical wording of a whole document has the digest of a text in ``known``
    (``license``, ``text``), or where lines of it that follow each other have those of all the text's lines.
    ``whole_text`` tells the two apart.  Inside a longer document, a text of several lines must be broken
    into lines as in ``known``.

    A document has one row for each licence it holds, none without one; a licence that repeats
    counts once.  Null and empty texts hold none.  Rows with the same id count as one
    document; other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("_id"), F.posexplode(_digests(text_col)).alias("_place", "_digest"))
    texts = known.where("text IS NOT NULL").select("license", _digests("text").alias("_digests")).distinct()
    # The whole text comes first and is found alone; its lines are found together, in order.
    lines = texts.select("license", F.col("_digests")[0].alias("_text"), F.size("_digests").alias("_n"), F.posexplode("_digests").alias("_at", "_digest"))
    whole = F.col("_place") == 0
    met = found.join(lines, "_digest").where(whole == (F.col("_at") == 0))
    runs = met.groupBy("_id", "license", "_text", "_n", whole.alias("whole_text"), (F.col("_place") - F.col("_at")).alias("_start"))
    runs = runs.agg(F.count_distinct("_place").alias("_found")).where("whole_text OR _found = _n - 1")
    return runs.groupBy(F.col("_id").alias(id_col), "license").agg(F.max("whole_text").alias("whole_text"))


def _digests(text: Column | str) -> Column:
    """Digests of the canonical wording of a whole text and of each of its lines; none of a text without words."""
    lines = canonical_lines(text)
    parts = F.concat(F.array(F.array_join(lines, " ")), lines)
    return F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.sha2(part, 256))
