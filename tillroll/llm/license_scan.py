"""Find licences in texts by the sentences they are made of.

A text is cut into sentences, each is normalised and looked up among known licence
sentences, and the sequence of identifiers found is matched against ordered licence rules.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known licence sentences by identifier, as they are written in licence texts and notices.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software",
    "apache2-notice": "Licensed under the Apache License, Version 2.0",
    "apache2-notice-2": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache2-use": "you may not use this file except in compliance with the License",
    "apache2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 2 of the License, or (at your option) any "
                  "later version",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                  "later version",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc0-notice": "Released under CC0 1.0",
    "lgpl-free": "This library is free software",
    "lgpl21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                    "published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any "
                    "later version",
    "lgpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version",
    "agpl3-later": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                   "later version",
    # The version stands in a sentence of its own, as "v." ends this one; only version 2.0 has this wording.
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                   "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense-notice": "This is free and unencumbered software released into the public domain",
    "reserved-notice": "All rights reserved",
}

# The BSD endorsement clause names an organisation, whose name may hold full stops.
_ENDORSER = r"\bneither\W+the\W+names?\W+of\W[^\u0001]{1,200}?\Wnor\W+the\W+names\W+of\W+(?:its\W+|any\W+|the\W+)?contributors\b"
_ANY_ENDORSER = "neither the name of the copyright holder nor the names of its contributors"

# Ordered rules: licence, then the identifiers that must follow one another. A rule takes the
# identifiers it matches, so longer rules stand before the ones they contain.
RULES = [
    # Reserved rights before a grant belong to its copyright line.
    ("BSD-3-Clause", ["reserved-notice", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["reserved-notice", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache2-notice-2", "apache2-use", "apache2-copy"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-later"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("Apache-2.0", ["apache2-notice"]),
    ("Apache-2.0", ["apache2-notice-2"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl21-later"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "lgpl3-later"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl21-later"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-later"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-later"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("Unlicense", ["unlicense-notice"]),
    ("All-Rights-Reserved", ["reserved-notice"]),
]


def _plain(sentence: str) -> str:
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def _opening(sentence: str, known: Iterable[str]) -> str:
    """First words of a sentence, two at least, that don't also stand further on in a known one."""
    words = sentence.split()
    starts = (" ".join(words[:n]) for n in range(2, len(words)))
    return next((s for s in starts if not any(f" {s} " in f"{k} " for k in known)), sentence)


def license_sentences(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known licence sentences of a text, in order (array of strings).

    A sentence ends at ``. ! ? : ;`` before white space, at a blank line, and at a line end
    before a line that opens like a known sentence; other line breaks are white space. Case,
    punctuation and comment signs don't count, nor does whom a BSD endorsement clause names. A
    null text gives an empty array.
    """
    known = {_plain(s): name for name, s in sentences.items()}
    openings = sorted({r"\W+".join(_opening(p, known).split()) for p in known})
    ends = r"[.!?:;](?=\s|$)|\n(?=\s*\n)|\n(?=\W*(?:" + "|".join(openings) + r")\b)"
    marked = F.regexp_replace(F.regexp_replace(F.lower(text), _ENDORSER, _ANY_ENDORSER), ends, "\u0001")
    plain = F.regexp_replace(marked, "[^a-z0-9\u0001]+", " ")
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    found = F.filter(F.transform(F.split(plain, "\u0001"), lambda s: F.trim(s)), lambda s: s.isin(list(known)))
    return F.coalesce(F.transform(found, lambda s: names[s]), F.array().cast("array<string>"))


def match_licenses(identifiers: Column, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Licences whose sentence sequence stands in ``identifiers``, in the order of the rules.

    Identifiers that a rule matched are taken out before the next rule; a licence is named
    once. No identifiers, or a null array, give an empty array.
    """
    steps = F.array(*[F.struct(F.lit(name).alias("license"), F.lit("".join(f"<{x}>" for x in sequence)).alias("sequence"))
                      for name, sequence in rules])
    start = F.struct(F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">")).alias("left"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        # What is taken out leaves a mark, so that its neighbours don't meet.
        after = F.struct(F.replace(state["left"], rule["sequence"], F.lit("|")).alias("left"),
                         F.array_union(state["found"], F.array(rule["license"])).alias("found"))
        return F.when(F.contains(state["left"], rule["sequence"]), after).otherwise(state)

    licenses = F.aggregate(steps, start, apply, lambda state: state["found"])
    return F.when(F.size(identifiers) > 0, licenses).otherwise(F.array().cast("array<string>"))
