"""Licences in texts, recognised sentence by sentence.

Known licence sentences are looked up in the normalised text. They begin and end
where a sentence or a line does, and may run across marks and line ends, since
notices are wrapped, stand in source comments and have colons and abbreviations. A
licence is then an ordered rule over sentence identifiers: its sentences must
follow each other among the known sentences of the text, whatever else stands
between them. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and notices, as normalised: lower case, letters and digits only.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-name": "the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is-software": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by": "licensed under cc by 4 0",
    "cc-by-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
# Licence -> its sentences in order; any one of the rules is enough.
RULES = {
    "MIT": [["mit-notice"], ["mit-licensed"], ["mit-name", "mit-grant"], ["mit-grant", "mit-condition"]],
    "ISC": [["isc-grant"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]],
    "Apache-2.0": [["apache-notice"], ["apache-header", "apache-comply"]],
    "GPL-3.0": [["gpl3-notice"], ["gpl-free"], ["gpl-terms"]],
    "GPL-2.0": [["gpl2-free"], ["gpl2-terms"]],
    "MPL-2.0": [["mpl-notice"]],
    "CC-BY-NC-4.0": [["cc-by-nc"]],
    "CC-BY-SA-4.0": [["cc-by-sa"]],
    "CC-BY-4.0": [["cc-by"], ["cc-by-work"]],
    "Unlicense": [["unlicense"]],
}
CONTAINED = {"BSD-2-Clause": "BSD-3-Clause"}  # the longer licence has all sentences of the shorter
HINT = "(?i)licen[sc]e|redistribut|permission|warranty|unencumbered"  # every known sentence has one of these
# Where a sentence may begin or end: at a mark before a blank, at an empty line, at the
# ends of a comment, and before a line that starts anew, also with the mark of a comment.
SENTENCE_END = r"[.:;]+(?=\s|$)|\n\s*\n|/\*|\*/|<!--|-->"
NEW_LINE = r"""\n(?=\s*(?:[A-Z0-9*#/%;!"'<>-]|$))(?:\s*(?:dnl|REM)\b)?|\n\s*(?:dnl|rem)\b"""
EDGE = "\x01"
# The longest first, as some sentences begin like others.
KNOWN = "|".join(s.replace(" ", "[ \n]") for s in sorted(SENTENCES.values(), key=len, reverse=True))


def known_sentences(text: Column) -> Column:
    """The known sentences of a text, normalised, in order."""
    edges = F.lower(F.regexp_replace(text, f"{SENTENCE_END}|{NEW_LINE}", EDGE))
    words = F.btrim(F.regexp_replace(edges, f"[^a-z0-9{EDGE}]+", " "))
    lines = F.btrim(F.regexp_replace(words, f" ?{EDGE}[ {EDGE}]*", "\n"), F.lit(" \n"))
    found = F.regexp_extract_all(lines, F.lit(f"(?<![^\n])(?:{KNOWN})(?![^\n])"), F.lit(0))
    return F.transform(found, lambda s: F.translate(s, "\n", " "))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (identifiers of known sentences, in order) and ``licenses`` of every row.

    Both lists are empty for null texts and texts without a known sentence. Licences
    come in the order of ``RULES``, each once.
    """
    names, known = list(SENTENCES), F.array(*map(F.lit, SENTENCES.values()))
    numbered = F.array(*map(F.lit, names))
    ids = F.transform(known_sentences(F.col("text")), lambda s: F.get(numbered, F.array_position(known, s).cast("int") - 1))
    found = docs.select("doc_id", F.when(F.col("text").rlike(HINT), ids).alias("sentences"))
    found = found.select("doc_id", F.coalesce("sentences", F.array().cast("array<string>")).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    matches = {}
    for name, rules in RULES.items():
        matches[name] = F.lit(False)
        for rule in rules:
            matches[name] |= F.contains(sequence, F.lit(f" {' '.join(rule)} "))
    for shorter, longer in CONTAINED.items():
        matches[shorter] &= ~matches[longer]
    licenses = F.array_compact(F.array(*[F.when(m, F.lit(name)) for name, m in matches.items()]))
    return found.select("doc_id", "sentences", licenses.alias("licenses"))
