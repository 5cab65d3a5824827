"""Licences of texts, recognised by their sentences.

A text's sentences are normalised and looked up among known licence sentences.
What remains is a short sequence of sentence identifiers, and ordered rules name
the licence that a run of identifiers stands for: the longer rules come first, so
the three-clause BSD licence is not taken for the two-clause one. Sentences about
licensing that are not known are counted, so gaps in the table show.

All steps are functions of one row; nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm.storage import read_table

#: Patterns of whole normalised sentences (lower case, words and numbers only,
#: single spaces) and the identifier of each.
SENTENCES = {
    "mit-named": r"(?:this \w+ is )?(?:(?:released|licensed|distributed|available) )?under (?:the terms of )?the mit licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies.*",
    "as-is-mit": r"the software is provided as is without warranty of any kind.*",
    "no-liability-mit": r"in no event shall the authors or copyright holders be liable.*",
    "apache-2-named": r"(?:this \w+ is )?(?:licensed|released|distributed) under the apache licen[sc]e(?: version)? 2\.0.*",
    "apache-2-comply": r"you may not use this file except in compliance with the licen[sc]e",
    "apache-2-copy": r"you may obtain a copy of the licen[sc]e at .*apache\.org.*",
    "gpl-2-named": r"(?:this \w+ is )?(?:licensed|released|distributed) under the gnu general public licen[sc]e(?: version)? 2(?:\.0)?",
    "gpl-3-named": r"(?:this \w+ is )?(?:licensed|released|distributed) under the gnu general public licen[sc]e(?: version)? 3(?:\.0)?",
    "gpl-2-later": r".*redistribute it and or modify it under the terms of the gnu general public licen[sc]e .*either version 2.*",
    "gpl-3-later": r".*redistribute it and or modify it under the terms of the gnu general public licen[sc]e .*either version 3.*",
    # Notices with a semicolon before the version are two sentences.
    "gpl-terms": r".*redistribute it and or modify it under the terms of the gnu general public licen[sc]e as published by the free software foundation",
    "version-2-later": r"either version 2 of the licen[sc]e or at your option any later version",
    "version-3-later": r"either version 3 of the licen[sc]e or at your option any later version",
    "version-2-only": r"version 2 of the licen[sc]e",
    "version-3-only": r"version 3 of the licen[sc]e",
    "lgpl-named": r".*under the (?:terms of the )?gnu (?:lesser|library) general public licen[sc]e.*",
    "agpl-3-named": r".*under the (?:terms of the )?gnu affero general public licen[sc]e.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted.*",
    "bsd-source": r"(?:\d )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(?:\d )?redistributions in binary form must reproduce the above copyright notice.*",
    # An owner such as "Example Inc." ends a sentence, so the second half is enough.
    "bsd-endorse": r"(?:(?:\d )?neither the name of|nor the names? of) .* may be used to endorse or promote products.*",
    "as-is-bsd": r"this software is provided by the copyright holders? and contributors as is.*",
    "bsd-named": r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the|a) (?:\S+ clause )?bsd licen[sc]e",
    "isc-grant": r"permission to use copy modify and or distribute this software for any purpose.*",
    "mpl-2-named": r".*subject to the terms of the mozilla public licen[sc]e v(?:ersion)? ?2\.0",
    "cc0-named": r".*(?:cc0 1\.0|creative commons zero).*",
    "cc-by-named": r"(?:this \w+ is )?licensed under (?:a |the )?(?:cc by|creative commons attribution)(?: international)? [34]\.0.*",
    "cc-by-sa-named": r"(?:this \w+ is )?licensed under (?:a |the )?(?:cc by sa|creative commons attribution share ?alike) [34]\.0.*",
    "cc-by-nc-named": r"(?:this \w+ is )?licensed under (?:a |the )?(?:cc by nc|creative commons attribution non ?commercial) [34]\.0.*",
    "cc-by-nc-sa-named": r"(?:this \w+ is )?licensed under (?:a |the )?cc by nc sa [34]\.0.*",
    "cc-by-nd-named": r"(?:this \w+ is )?licensed under (?:a |the )?cc by nd [34]\.0.*",
    "public-domain": r".*(?:released into|dedicated to|placed in) the public domain.*",
    "all-rights": r".*all rights reserved.*",
}

#: Licences by the identifiers they consist of, in the order they are tried.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is-mit", "no-liability-mit")),
    ("MIT", ("mit-grant", "mit-notice", "as-is-mit")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is-bsd")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "as-is-bsd")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant", "as-is-mit")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2-named", "apache-2-comply", "apache-2-copy")),
    ("Apache-2.0", ("apache-2-named", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-named",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-or-later", ("gpl-terms", "version-3-later")),
    ("GPL-2.0-or-later", ("gpl-terms", "version-2-later")),
    ("GPL-3.0-only", ("gpl-terms", "version-3-only")),
    ("GPL-2.0-only", ("gpl-terms", "version-2-only")),
    ("GPL-3.0-only", ("gpl-3-named",)),
    ("GPL-2.0-only", ("gpl-2-named",)),
    ("AGPL-3.0", ("agpl-3-named",)),
    ("LGPL", ("lgpl-named",)),
    ("MPL-2.0", ("mpl-2-named",)),
    ("CC0-1.0", ("cc0-named",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa-named",)),
    ("CC-BY-NC", ("cc-by-nc-named",)),
    ("CC-BY-ND", ("cc-by-nd-named",)),
    ("CC-BY-SA", ("cc-by-sa-named",)),
    ("CC-BY", ("cc-by-named",)),
    ("MIT", ("mit-named",)),
    ("BSD", ("bsd-named",)),
    ("public-domain", ("public-domain",)),
    ("all-rights-reserved", ("all-rights",)),
)

# Files name a licence by its identifier, as in "SPDX-License-Identifier: MIT".
_TAGS = {f"tag-{name}": name for name, _ in RULES if re.search(r"\d|^MIT$|^ISC$", name)}
SENTENCES |= {
    tag: "spdx license identifier " + re.escape(re.sub(r"[^a-z0-9.]+", " ", name.lower())) + "(?: .*)?"
    for tag, name in _TAGS.items()
}
RULES += tuple((name, (tag,)) for tag, name in _TAGS.items())

#: Only sentences with one of these can be known; most texts have none.
_CUE = r"(?i)licen[sc]e|copyright|permission|redistribut|warrant|as is|in no event|public domain|rights reserved|endorse"
#: An unknown sentence with this speaks of licensing.
_UNKNOWN = r"\blicen[sc]ed? (?:under|agreement|terms)\b|\bunder the .*licen[sc]e\b"


def _sentences(text: Column) -> Column:
    """Normalised sentences that hold a cue, in order.

    A sentence ends at a full stop, question or exclamation mark or semicolon
    before white space, or at an empty line. A single line feed ends one only
    before a capital letter or digit, so wrapped licence texts stay whole. Runs of
    marks and spaces are taken whole, so long ones are read once.
    """
    cut = F.split(
        text, r"(?:(?<![.!?;:]|-Identifier)[.!?;:]++[\"')]*+(?=\s|\z)|\n\s*\n|\n(?=\s*+[*#/]*+\s*+[A-Z0-9]))\s*+", -1
    )
    cued = F.filter(cut, lambda s: s.rlike(_CUE))
    return F.transform(
        cued, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}.]+|\.(?![0-9a-z])", " "))
    )


def _identifier(sentence: Column) -> Column:
    known = F.when(sentence.rlike(_UNKNOWN), F.lit("unknown"))
    for name, pattern in reversed(SENTENCES.items()):
        known = F.when(sentence.rlike(rf"\A(?:{pattern})\z"), F.lit(name)).otherwise(known)
    return known


def recognise_licenses(docs: DataFrame) -> DataFrame:
    """Licences of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``licenses``, the distinct licences found in alphabetic
    order; ``sentences``, the identifiers of its licence sentences in order; and
    ``n_unknown``, the number of sentences about licensing that no pattern knows.
    Null and empty texts have none. Every row gives one row, repeated ones too.
    """
    text = F.col("text").cast("string")
    found = docs.select("doc_id", F.when(text.rlike(_CUE), _sentences(text)).alias("s")).select(
        "doc_id", F.filter(F.transform("s", _identifier), lambda i: i.isNotNull()).alias("found")
    )
    sentences = F.coalesce("found", F.array().cast("array<string>"))
    rules = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit("," + ",,".join(parts) + ",").alias("run")) for name, parts in RULES
    ])
    # Identifiers carry a comma on either side, so a run only matches whole ones.
    line = F.array_join(F.transform("sentences", lambda i: F.concat(F.lit(","), i, F.lit(","))), "")
    matched = F.aggregate(
        rules,
        F.struct(line.alias("left"), F.array().cast("array<string>").alias("names")),
        lambda done, rule: F.when(
            done["left"].contains(rule["run"]),
            F.struct(
                F.replace(done["left"], rule["run"], F.lit("|")).alias("left"),
                F.concat(done["names"], F.array(rule["name"])).alias("names"),
            ),
        ).otherwise(done),
        # Licences reserve all rights but those that they grant.
        lambda done: F.when(F.size(F.array_distinct(done["names"])) > 1, F.array_remove(done["names"], "all-rights-reserved"))
        .otherwise(done["names"]),
    )
    return found.select("doc_id", sentences.alias("sentences")).select(
        "doc_id",
        F.when(F.size("sentences") > 0, F.array_sort(F.array_distinct(matched))).otherwise(F.array().cast("array<string>")).alias("licenses"),
        "sentences",
        F.size(F.filter("sentences", lambda i: i == "unknown")).cast("bigint").alias("n_unknown"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in ``documents``."""
    return recognise_licenses(read_table(spark, tables_dir, "documents"))
