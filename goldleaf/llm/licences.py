"""Recognising licences by their sentences.

Sentences are normalised and mapped to identifiers of known licence sentences.
The identifiers found in a text, in order, are then matched against rules: the
first rule that fits takes its identifiers out, and the next ones see the rest.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.sources.tables import read_source

# Words without which no sentence below is complete.
CUES = (r"(?i)licen[sc]|copyright|rights\W+reserved|permission|public\W+domain|redistribut|warrant|liab|spdx"
        r"|advertising\W+materials|gpl|cc0|(?:released|distributed|available|covered|subject)\W+(?:under|by|to)\b")
# A tag such as "SPDX-License-Identifier: MIT" or "License: MIT".
TAG = r"(?:spdx(?:-license-identifier)?|licen[sc]e)[ \t]*:+"
# A tag with all of its line, at which it ends whatever follows; a line that says "under" is a plain sentence.
TAG_LINE = rf"(?i)\b({TAG}(?![^\r\n]*\bunder\b)[^\r\n]*)"
# What stands between the licences of a tag.
OPERATOR = r"(?i)\s+(?:and|or|with)\s+|[(),;/]|:+|\.\s"
# A line break, with the comment marks and indentation of the next line.
LINE_BREAK = r"(?:\r\n?|\n)[^\p{L}\p{N}\r\n]*(?:(?:REM|rem|dnl)\b[^\p{L}\p{N}\r\n]*)?"
# Where one sentence ends and the next begins: texts are wrapped, so a single line break says nothing.
BOUNDARY = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n{2,}"
# Words that put a work under the licence named next.
UNDER = (r"(?:(?:licensed|licenses this file to you|released|distributed|available|covered|but) (?:under|by)|subject to)"
         r" (?:(?:an?|the) )?(?:terms (?:and conditions )?of (?:(?:an?|the) )?)?")
VERSION = r"(?: as published by the free software foundation)?(?: either)? ?(?:v(?:ersion)? ?)?"
LATER = r"(?: 0)?(?: only| or later)?"
GPL = r"gnu general public license"
# Parts of the names of Creative Commons licences, as codes or spelled out.
CC_BY = r"(?:cc|creative commons) (?:by|attribution)"
NC, SA, ND = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv(?:ative)?s?)"
CC_END = r"(?: [1-4] \d)?(?: international| unported)?(?: licen[sc]e)?"
# Licences with their names in normalised words (lower case, one space between words, no punctuation), in order
# of precedence: short ones, those of tags, and those written out.
NAMES = {
    "Apache-2.0": r"apache (?:software )?(?:license )?(?:v(?:ersion)? ?)?2(?: 0)?(?: licen[sc]e)?",
    "MIT": r"mit(?! 0)(?: licen[sc]e)?",
    "BSD-4-Clause": r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?",
    "ISC": r"isc(?: licen[sc]e)?",
    "BSL-1.0": r"(?:boost software license(?: v(?:ersion)?)?|bsl) ?1 0",
    "EPL-2.0": r"(?:eclipse public license|epl)(?: ?v(?:ersion)?)? ?2(?: 0)?",
    "EPL-1.0": r"(?:eclipse public license|epl)(?: ?v(?:ersion)?)? ?1(?: 0)?",
    "AGPL-3.0": rf"(?:gnu affero general public license|(?:gnu )?agpl){VERSION}3{LATER}",
    "LGPL": rf"(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)(?:{VERSION}[23](?: 1)?{LATER})?",
    "GPL-3.0": rf"(?:{GPL}|(?:gnu )?gpl){VERSION}3{LATER}",
    "GPL-2.0": rf"(?:{GPL}|(?:gnu )?gpl){VERSION}2{LATER}",
    "GPL": rf"(?:{GPL}|(?:gnu )?gpl)",
    "MPL-2.0": r"(?:mozilla public license|mpl)(?: ?v(?:ersion)?)? ?2(?: 0)?",
    "CC0-1.0": r"(?:creative commons (?:zero|cc0)|cc0)(?: v?1 0)?(?: universal)?",
    "CC-BY-NC-ND": CC_BY + NC + ND + CC_END,
    "CC-BY-NC-SA": CC_BY + NC + SA + CC_END,
    "CC-BY-NC": CC_BY + NC + CC_END,
    "CC-BY-SA": CC_BY + SA + CC_END,
    "CC-BY-ND": CC_BY + ND + CC_END,
    "CC-BY": CC_BY + CC_END,
}
# Known sentences: identifier, and the words that show it in a normalised sentence.  Of those that begin at the same
# word the first counts.  A denied licence is taken out with its name, so that nothing below finds it.
SENTENCES = {
    "Denied": rf"(?:not|\p{{L}}*n t|never|no longer)(?: \p{{L}}+)? (?!but ){UNDER}(?:{'|'.join(NAMES.values())})",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": r"the above copyright notice and this permission notice shall be included in all",
    "IscGrant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
                r" is hereby granted provided that the above copyright notice and this permission notice appear in all",
    "BoostGrant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the"
                  r" software and accompanying documentation covered by this license",
    "BsdGrant": r"redistribution and use in source and binary forms.*? are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software must display",
    "BsdNames": r"may be used to endorse or promote products derived from this software",
    "ApacheUse": r"you may not use this file except in compliance with the license",
    **{name: UNDER + f"(?:{words})" for name, words in NAMES.items()},
    # These names say enough by themselves.
    **{f"{name} named": NAMES[name] for name in ("AGPL-3.0", "GPL-3.0", "GPL-2.0")},
    "LGPL named": r"gnu (?:lesser|library) general public license",
    "GPL named": GPL,
    "CC0-1.0 named": r"cc0 1 0 universal",
    "CommonsWaiver": r"(?:waived|dedicated) all copyright and related (?:and|or) neighbou?ring rights",
    "PublicDomain": r"(?:released into|dedicated to|is in) the public domain",
    "AllRights": r"all rights reserved",
    "AsIs": r"(?:software|work) is provided (?:by .*? )?as is (?:.*? )?(?:without|express or implied) warrant\w*",
    "NoLiability": r"in no event shall .*? be liable",
    "Copyright": r"copyright (?:c )?\d{4}",
}
ANY_SENTENCE = f"(?<![^ ])(?:{'|'.join(SENTENCES.values())})(?![^ ])"
# Copyright notices above a licence text belong to it, even if they reserve all rights.
NOTICES = "(?:(?<!Copyright,|AllRights,)(?:Copyright,|AllRights,)++)?"
# What follows the name of a licence in its own notice.
AFTER_NAME = {"Apache-2.0": "(?:ApacheUse,)?", "GPL-3.0": "(?:GPL(?: named)?,)*+", "GPL-2.0": "(?:GPL(?: named)?,)*+"}
# Licences in order of precedence, each with the run of identifiers that shows it.
RULES = [
    ("MIT", NOTICES + "MitGrant,(Copyright,)?MitNotice,(AsIs,)?(NoLiability,)?"),
    ("BSD-4-Clause", NOTICES + "BsdGrant,BsdSource,BsdBinary,BsdAdvertising,BsdNames,(AsIs,)?(NoLiability,)?"),
    ("BSD-3-Clause", NOTICES + "BsdGrant,BsdSource,BsdBinary,BsdNames,(AsIs,)?(NoLiability,)?"),
    ("BSD-2-Clause", NOTICES + "BsdGrant,BsdSource,BsdBinary,(AsIs,)?(NoLiability,)?"),
    ("ISC", NOTICES + "IscGrant,(AsIs,)?(NoLiability,)?"),
    ("BSL-1.0", NOTICES + "BoostGrant,(AsIs,)?(NoLiability,)?"),
    *((name, f"{re.escape(name)}(?: named)?,{AFTER_NAME.get(name, '')}") for name in NAMES),
    ("CC0-1.0", "CommonsWaiver,"),
    ("Public-Domain", "PublicDomain,"),
    ("Proprietary", "(Copyright,)?AllRights,"),
]


def normalised(sentence: Column) -> Column:
    """Lower case, with everything but letters and digits turned into single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    lines = F.regexp_replace(F.regexp_replace(text, TAG_LINE, "\n\n$1\n\n"), LINE_BREAK, "\n")
    sentences = F.filter(F.split(lines, BOUNDARY), lambda s: F.rlike(s, F.lit(CUES)))

    def known(sentence: Column) -> Column:
        # Each licence of a tag reads as if a sentence put the work under it.
        tagged = F.transform(F.split(F.regexp_replace(sentence, f"(?i)^{TAG}", ""), OPERATOR),
                             lambda name: F.concat(F.lit("licensed under "), normalised(name)))
        return F.when(F.rlike(sentence, F.lit(f"(?i)^{TAG}(?!.*\\bunder\\b)")), tagged).otherwise(
            F.regexp_extract_all(normalised(sentence), F.lit(ANY_SENTENCE), F.lit(0)))

    def named(words: Column) -> Column:
        return reduce(lambda name, known: name.when(F.rlike(words, F.lit(f"^(?:{known[1]})$")), known[0]),
                      SENTENCES.items(), F)

    return F.filter(F.transform(F.flatten(F.transform(sentences, known)), named), lambda name: name.isNotNull())


def licences_of(sentences: str) -> Column:
    """Licences that a sequence of identifiers shows, by the rules in their order."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f"(?<=,)(?:{run})").alias("run"))
                      for name, run in RULES))
    start = F.struct(F.concat(F.lit(","), F.array_join(sentences, ","), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(F.rlike(state["left"], rule["run"]), F.struct(
            F.regexp_replace(state["left"], rule["run"], F.lit("")).alias("left"),
            F.array_union(state["found"], F.array(rule["name"])).alias("found"))).otherwise(state)

    return F.aggregate(rules, start, apply, lambda state: state["found"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licences each document declares.

    Returns doc_id, sentences (identifiers of known licence sentences in order)
    and licences (in order of precedence), one row per input row; both are empty
    for texts without licence sentences and for null texts.  Other columns are
    ignored.
    """
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", F.when(F.rlike("text", F.lit(CUES)), sentence_ids(F.col("text"))).otherwise(none)
                        .alias("sentences"))
    return found.select("doc_id", "sentences",
                        F.when(F.size("sentences") > 0, licences_of("sentences")).otherwise(none).alias("licences"))


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for licences."""
    return scan_licences(read_source(spark, data_dir, "documents"))
