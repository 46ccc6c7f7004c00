"""Find known licence texts by digest, with DataFrame functions only.

Texts are brought to a canonical form that ignores what never changes a
licence's meaning: case, punctuation, white space, copyright notices and
equivalent spellings. Two texts with the same canonical form have the same
digest, so a table of any size is matched by one hash join.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, with the one used for the digest.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "authoris": "authoriz",
    "favour": "favor",
    "behaviour": "behavior",
    "acknowledgement": "acknowledgment",
    "fulfil ": "fulfill ",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "whilst": "while",
}

#: Short notices that name a licence.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-2.0-only"],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
}


# A copyright notice begins with "copyright" and a mark, a year or a place for one, or
# with a mark and a year. It ends with its paragraph, or before words that open a licence.
# Neither depends on where lines end.
_YEAR = r"(?:(?:19|20)[0-9]{2}\b|[<\[{(]?\s*(?:yyyy|year)\b)"
_NOTICE = (
    rf"(?s)(?:\bcopyright\s*(?:\(c\)|©|,?\s*{_YEAR})|(?:\(c\)|©)\s*{_YEAR}).*?"
    r"(?=\n\s*\n|\z|\b(?:permission\s+(?:is|to)|redistribution\s+and|licensed\s+under|everyone\s+is\s+permitted"
    r"|this\s+(?:program|software|library|work|file|license|licence|is)|all\s+rights\s+reserved|released\s+under)\b)"
)


def canonical(text: Column) -> Column:
    """The text in lower case without copyright notices and punctuation, in one spelling, with single spaces."""
    rest = F.regexp_replace(F.regexp_replace(F.lower(text), _NOTICE, " "), r"\ball\s+rights\s+reserved\b", " ")
    words = F.concat(F.lit(" "), F.regexp_replace(rest, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, used in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(used))
    return F.trim(words)


def digest(text: Column) -> Column:
    """Digest of the canonical form; null counts as an empty text."""
    # Declared never null, so that joins do not compute it once more to look for nulls.
    return F.coalesce(F.sha2(canonical(F.coalesce(text, F.lit(""))), 256), F.lit(""))


def known_licences(spark: SparkSession) -> DataFrame:
    """The bundled notices and full licence texts: licence, text.

    A text's file is named after its licence; "+" and a word tell apart several texts of one.
    """
    rows = [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    folder = files("pitwall.llm").joinpath("licence_texts")
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").partition("+")[0], file.read_text("utf-8")
        title, _, body = text.partition("\n\n")
        # Short licences are often copied without their title, or with "The" before it.
        rows += [(name, text), *([(name, body), (name, f"The {title} ({name})\n\n{body}")] if len(title) < 40 else [])]
    listed = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in rows])
    return spark.range(1).select(F.inline(listed))


def find_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Match every document as a whole, and each of its lines, with known texts.

    Returns for every row of `docs`: doc_id, licence (of the whole text, or null)
    and notices (the licences named by single lines, sorted; empty if none).
    `licences` has the columns licence and text; of several licences with one
    digest the first by name counts. Null and empty texts match nothing, and
    rows without an id are matched as a whole only.
    """
    known = licences.where(canonical(F.col("text")) != "").select("licence", digest(F.col("text")).alias("_digest"))
    known = known.groupBy("_digest").agg(F.min("licence").alias("licence"))
    docs = docs.select("doc_id", "text")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    named = lines.select("doc_id", digest(F.col("line")).alias("_digest")).join(known, "_digest")
    named = named.groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    whole = docs.select("doc_id", digest(F.col("text")).alias("_digest")).join(known, "_digest", "left")
    none = F.array().cast("array<string>")
    return whole.join(named, "doc_id", "left").select("doc_id", "licence", F.coalesce("notices", none).alias("notices"))
