"""Find licences in texts by their sentences: known sentences become ids, and ordered rules read the ids.

A rule names sentences that must follow each other in that order; others may stand between. Rules of one family are
tried from the strictest down, and the first that fits names the licence. Everything is a DataFrame expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm.licence_names import FAMILIES, NAMES, NOTICES
from tripgrid.llm.tables import read_table

#: Known sentences by id, as published in the licences and in common notices.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-spdx": "SPDX-License-Identifier: MIT",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-spdx": "SPDX-License-Identifier: Apache-2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl3-spdx": "SPDX-License-Identifier: GPL-3.0-or-later",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-full": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-full": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}
#: Licence, family and sentences in order. The first rule of a family that fits counts.
RULES = [
    ("MIT", "mit", ["mit-grant", "mit-condition"]),
    ("MIT", "mit", ["mit-notice"]),
    ("MIT", "mit", ["mit-licensed"]),
    ("MIT", "mit", ["mit-spdx"]),
    ("Apache-2.0", "apache", ["apache-header", "apache-compliance"]),
    ("Apache-2.0", "apache", ["apache-notice"]),
    ("Apache-2.0", "apache", ["apache-spdx"]),
    ("GPL-3.0-or-later", "gpl", ["gpl-free", "gpl-warranty"]),
    ("GPL-3.0-or-later", "gpl", ["gpl-free"]),
    ("GPL-3.0-or-later", "gpl", ["gpl3-spdx"]),
    ("GPL-3.0-only", "gpl", ["gpl3-notice"]),
    ("BSD-3-Clause", "bsd", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", "bsd", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", "isc", ["isc-grant"]),
    ("MPL-2.0", "mpl", ["mpl-notice"]),
    ("CC-BY-NC-4.0", "cc-by-nc", ["cc-by-nc-full"]),
    ("CC-BY-NC-4.0", "cc-by-nc", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", "cc-by", ["cc-by-full"]),
    ("CC-BY-4.0", "cc-by", ["cc-by-notice"]),
    ("Unlicense", "unlicense", ["unlicense"]),
    ("all-rights-reserved", "reserved", ["reserved"]),
]
#: Sentences that state a licence by its name or a standard notice have the id of that licence, as in stated:mit.
_STATED = {f"stated:{licence.lower()}": licence for licence in {**NAMES, **NOTICES}}
RULES[-1:-1] = [(licence, FAMILIES.get(licence, licence), [name]) for name, licence in _STATED.items()]
#: Words that take back or weaken a statement, such as "is not licensed under" or "may be released under".
_DOUBT = "|".join((
    "not?", "neither", "none", "nothing", "never", "nor", "cannot", "without", "t", "if", "unless", "when", "whether", "except",
    "may", "might", "can", "could", "should", "would", "was", "were", "be", "been", "formerly", "previously", "originally", "once",
))
#: What may stand before the name of a licence in a sentence that states it (normal text).
_SUBJECT = rf"(?:(?:(?!(?:{_DOUBT})\s)[a-z0-9.]+ ){{1,8}}?)?"
_VERBS = "licensed|released|distributed|available|published|provided"
_TERMS = r"(?:the\s(?:terms|conditions)\sof\s)?(?:either\s(?:of\s)?)?(?:the\s|an?\s)?"
_BEFORE = rf"(?:{_SUBJECT}(?:{_VERBS})\sunder\s{_TERMS}|(?:spdx\slicense\sidentifier|license)\s(?:the\s)?)"
#: What may follow the name: where the full text is, and that the reader may choose.
_FILE = r"(?:\s(?:license|copying|notice|apache|mit|md|txt|rst|file))+"
_AFTER = (
    rf"(?:\s(?:see|as\sfound\sin|found\sin)(?:\sthe)?(?:\s(?:accompanying|included))?{_FILE}(?:\sfor\s(?:more\s|the\s|full\s)*(?:details|information|terms|text))?)?"
    r"(?:\sat\syour\soption)?"
)
#: Every known sentence has one of these words, so texts and sentences without any need no closer look.
KEYWORDS = (
    "licen", "permission", "redistribution", "warranty", "unencumbered", "reserved", "gpl", "creative commons", "cc by", "cc-by", "cc0", "bsd", "apache", "mpl", "free software",
)
_UNDER = r"(?:released|distributed|available|published|provided)[^a-z0-9]+under"
#: Marks that begin a line of a comment or quotation in common languages.
_LINE_MARKS = r"""(?m)^[ \t]*(?:(?:[#*;%>|!]+|/[/*]+|--+|<!--|\(\*|["'](?=[ \t])|(?:dnl|rem|REM)(?=[ \t]))[ \t]*)?"""


def normal_text(text: Column) -> Column:
    """Lower-case letters, digits and inner dots, all else one space, and a line end where a sentence may begin or end:
    after its mark, or at a line end unless the next line goes on in lower case. Addresses and links to files begin lines of their own."""
    for pattern, new in (
        (r"\r\n?", "\n"), (_LINE_MARKS, ""), (r"(?<=[.!?;])[ \t]+", "\n"), (r"""(?<![.!?;\n])\n(?=[a-z"]|\((?!\[))(?!https?://)""", " "),
    ):
        text = F.regexp_replace(text, pattern, new)
    text = F.lower(text)
    for pattern, new in (
        (r"https?://(?:www\.)?", ""), (r"(?<=[0-9])\+", " or later "), (r"\.(?![0-9])", " "), (r"[^a-z0-9.\n]+", " "), (r" ?\n[ \n]*", "\n"),
        # Versions: "GPLv3", "v. 3", "Version 3.0" and "3" are the same.
        (r"(?<=gpl)v?(?=[0-9])", " "), (r"(?<=[ \n])v(?:ersion)?[ \n]?(?=[0-9])", ""), (r"(?<=[0-9])\.0(?![.0-9])", ""),
        # Names that differ from one project to the next.
        (r"(?<![^\n])(?:[a-z0-9.]+ ){1,8}?is\sfree\ssoftware\s(?=you\s)", "this program is free software "),
        (r"(?<![^\n])neither (?:[a-z0-9.]+ ){1,20}?nor\sthe\snames\sof\s(?:its|their|any)\scontributors", "neither the name of the copyright holder nor the names of its contributors"),
    ):
        text = F.regexp_replace(text, pattern, new)
    return F.trim(text)


def _one_line(text: Column) -> Column:
    return F.translate(text, "\n", " ")


def _has_keyword(text: Column) -> Column:
    lowered = F.lower(text)
    found = lowered.rlike(_UNDER)
    for word in KEYWORDS:
        found |= F.contains(lowered, F.lit(word))
    return found


def licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add sentence_ids (known sentences in order of the text) and licences (distinct, in order of the rules).

    Both are empty arrays where nothing is known, as for null and empty texts. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    # Full sentences, and names of licences, which may follow a phrase such as "is licensed under". Bare identifiers must.
    rows = [("", name, text) for name, text in SENTENCES.items()]
    rows += [("", f"stated:{licence.lower()}", text) for licence, texts in NOTICES.items() for text in texts]
    rows += [("name", f"stated:{licence.lower()}", text) for licence, texts in NAMES.items() for text in texts]
    rows += [("identifier", f"stated:{licence.lower()}", licence) for licence in NAMES]
    forms = spark.createDataFrame(rows, "kind string, id string, text string").select("kind", "id", _one_line(normal_text(F.col("text"))).alias("form"))
    ids: dict[str, str] = {}
    by_kind: dict[str, set[str]] = {"": set(), "name": set(), "identifier": set()}
    for row in forms.collect():
        ids.setdefault(row["form"], row["id"])
        by_kind[row["kind"]].add(row["form"])
    full, named, identifiers = ("|".join(re.escape(f).replace(r"\ ", r"\s") for f in sorted(by_kind[k], key=lambda f: (-len(f), f))) for k in by_kind)
    # A sentence begins and ends where one may, and its lines may be broken anywhere between. List numbers may lead.
    stated = f"(?:{named}|{identifiers})"
    another = rf"\s(?:or|and)\s(?:the\s)?(?={stated}(?:\s|$))"
    several = f"{stated}(?:{another}{stated})*"
    pattern = rf"\n(?:[0-9]{{1,2}}\s)?((?:{full})(?=\n)|(?:the\s)?(?:{named})(?={_AFTER}\n)|{_BEFORE}{several}(?={_AFTER}\n))"
    body = F.when(_has_keyword(F.col(text)), F.concat(F.lit("\n"), normal_text(F.col(text)), F.lit("\n"))).otherwise("")
    # Each licence of an SPDX expression is stated by itself.
    body = F.regexp_replace(body, r" (?:or|and) (?!later)(?<=\nspdx license identifier [^\n]{1,120})", "\nspdx license identifier ")
    sentences = F.transform(F.regexp_extract_all(body, F.lit(pattern), F.lit(1)), _one_line)
    # A sentence that states several licences counts once for each.
    known = F.flatten(F.transform(sentences, lambda s: F.split(s, another)))
    names = F.create_map(*[F.lit(part) for pair in ids.items() for part in pair])
    found = docs.select(F.struct(*[c for c in docs.columns if c not in ("sentence_ids", "licences")]).alias("_doc"), known.alias("_known"))
    found = found.withColumn("sentence_ids", F.transform("_known", lambda s: F.coalesce(F.element_at(names, s), F.element_at(names, F.regexp_replace(s, f"^(?:{_BEFORE}|the )", "")))))
    line = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    families: dict[str, Column] = {}
    for licence, family, order in reversed(RULES):
        fits = F.col("_line").rlike("(?s)" + ".*".join(f" {name} " for name in order))
        families[family] = F.when(fits, F.lit(licence)).otherwise(families.get(family, F.lit(None)))
    matched = F.array_compact(F.array(*[families[family] for family in dict.fromkeys(r[1] for r in RULES)]))
    licences_of = F.when(F.size("sentence_ids") > 0, F.array_distinct(matched)).otherwise(F.array().cast("array<string>"))
    return found.withColumn("_line", line).select("_doc.*", "sentence_ids", licences_of.alias("licences"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in every document."""
    return licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "sentence_ids", "licences")
