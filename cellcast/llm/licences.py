"""Recognise licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and spelling, but not in
their canonical form. Whole texts, and single lines such as licence notices, are joined to the digests of
known licences; a text that differs in one word is another text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One-line notices by which works name their licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

#: After this line some licences explain how to apply them, which many copies leave out.
TERMS_END = "END OF TERMS AND CONDITIONS"

#: Spellings that count as the same word: British or older forms and what they become.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "merchantibility": "merchantability",
    "non infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "organisation": "organization",
    "favour": "favor",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "modifications": "changes",
    "whilst": "while",
}

COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(copyright|\(c\)|©)[^\p{L}\n]*(\(c\)|©|\d{4}|<|by\b)[^\n]*$"


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without copyright lines, in one spelling; null counts as empty."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, "")
    words = F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " "))
    # only texts that hold one of the other spellings need the replacements
    other = words.rlike(r"\b(" + "|".join(SPELLINGS) + r")\b")
    spelled = words
    for old, new in sorted(SPELLINGS.items(), key=lambda item: -len(item[0])):
        spelled = F.regexp_replace(spelled, rf"\b{old}\b", new)
    return F.when(other, spelled).otherwise(words)


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the texts beside this module, also without what follows their terms, and of ``NOTICES``."""
    texts = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
    texts += [(name, text[: text.index(TERMS_END) + len(TERMS_END)]) for name, text in texts if TERMS_END in text]
    return spark.createDataFrame(texts + list(NOTICES.items()), "licence string, text string")


def find_licences(documents: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, digest, licence, notices) for every document.

    ``digest`` is the SHA-256 of the whole text's canonical form and ``licence`` the known licence with
    that digest, the first by name if several share it; null if there is none. ``notices`` lists the
    licences that single lines are equal to. Texts without a word match nothing, and neither do known
    texts without one. Rows that repeat an id each list what any of them holds. Other columns are ignored.
    """
    form = canonical(F.col("text"))
    digests = (
        known.select("licence", form.alias("form"))
        .where("form <> ''")
        .groupBy(F.sha2("form", 256).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    lines = rows.select("doc_id", F.explode(F.split("text", "\n")).alias("text")).where("text <> ''")
    notices = (
        lines.select("doc_id", F.sha2(form, 256).alias("digest"))
        .join(digests, "digest")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    )
    found = rows.select("doc_id", F.sha2(form, 256).alias("digest")).join(digests, "digest", "left")
    none = F.array().cast("array<string>")
    return found.join(notices, "doc_id", "left").select("doc_id", "digest", "licence", F.coalesce("notices", none).alias("notices"))
