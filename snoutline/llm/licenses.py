"""Recognise licences in texts by their sentences.

Licence notices are copied sentence by sentence, with other line breaks, case and
punctuation. Each sentence is normalised and mapped to the identifier of a known
licence sentence. The identifiers of a text, in order, are then matched against licence rules, the most
specific first: a rule names the sentences a licence consists of.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snoutline.llm.common import read
from snoutline.session import ship_package

#: Known licence sentences, as patterns over normalised text.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.* to deal in the software without restriction .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r"(the|this) software is provided as is without warranty of any kind express or implied .*",
    "mit-liability": r"in no event shall the authors or copyright holders be liable for any claim .*",
    "mit-name": r"(this( \S+){1,9}? is )?(released|licensed|distributed|available) under the (terms of the )?mit license|this( \S+){1,9}? is mit[ -]licensed",
    "isc-grant": r"permission to use copy modify and(/or)? distribute this software for any purpose with or without fee is hereby granted .*",
    "isc-disclaimer": r"the software is provided as is and the author disclaims all warranties .*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-endorse": r"(3 )?neither the name of .* may be used to endorse or promote products .*",
    "bsd-name": r"(this( \S+){1,9}? is )?(released|licensed|distributed|available) under the (terms of the )?(?P<version>[23])-clause bsd license",
    "bsd-heading": r"(the )?bsd (?P<version>[23])-clause license",
    "apache-name": r"((this( \S+){1,9}? is )?(released|licensed|distributed|available)|(\S+ ){0,40}?licenses this file to you) under the (terms of the )?apache license(,? version)? (?P<version>2\.0)( the license)?",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "gpl-free": r".* is free software you can redistribute it and/or modify it under the terms of the gnu (?P<family>lesser |library |affero )?general public license .*?version (?P<version>[123](\.\d)?)( .*)?",
    "gpl-name": r"(this( \S+){1,9}? is )?(released|licensed|distributed|available) under the (terms of the )?gnu (?P<family>lesser |affero )?general public license,?( version| v)? ?(?P<version>[123](\.\d)?)",
    "gpl-heading": r"gnu (?P<family>lesser |affero )?general public license version (?P<version>[123](\.\d)?)( .*)?",
    "gpl-warranty": r".* is distributed in the hope that it will be useful but without any warranty( .*)?",
    "mpl-name": r"this source code form is subject to the terms of the mozilla public license (v\.?|version) ?(?P<version>2\.0)",
    "epl-name": r".*eclipse public license( -)?( version| v\.?)? ?(?P<version>\d\.\d)( .*)?",
    "spdx": r"spdx-license-identifier (?P<spdx>[a-z0-9.+-]+)( .*)?",
    "cc-name": r"(this( \S+){1,9}? is )?(released|licensed|distributed|available) under (a |the )?(cc|creative commons) (?P<family>(by|attribution)(-nc|-noncommercial)?(-sa|-nd|-sharealike|-noderivatives|-noderivs)?) (?P<version>\d\.\d)( international| unported)?( license)?",
    "cc0": r".*(dedicated to|released into) the public domain.*",
    "reserved": r"(copyright( \S+){0,40}? )?all rights reserved",
}

#: Licence rules: the identifiers that follow each other in a text, and the licence they make. The first that fits counts.
RULES = (
    (("mit-grant", "mit-notice", "as-is", "mit-liability"), "MIT"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("isc-grant", "isc-disclaimer"), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("apache-name", "apache-comply"), "Apache-{version}"),
    (("gpl-free", "gpl-warranty"), "{family}GPL-{version}"),
    (("gpl-free",), "{family}GPL-{version}"),
    (("gpl-name",), "{family}GPL-{version}"),
    (("apache-name",), "Apache-{version}"),
    (("bsd-name",), "BSD-{version}-Clause"),
    (("mit-name",), "MIT"),
    (("bsd-heading",), "BSD-{version}-Clause"),
    (("gpl-heading",), "{family}GPL-{version}"),
    (("mpl-name",), "MPL-{version}"),
    (("epl-name",), "EPL-{version}"),
    (("spdx",), "{spdx}"),
    (("cc-name",), "CC-{family}-{version}"),
    (("cc0",), "public-domain"),
    (("reserved",), "all-rights-reserved"),
)
_SHORT = {"lesser ": "L", "library ": "L", "affero ": "A"}
_CC_PARTS = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd"}

_PATTERNS = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
#: Sentences that begin with anything match from the first line of a text if they match from a later one.
_FROM_LINE_START = {name: p for name, p in _PATTERNS.items() if not p.pattern.startswith(".*")}
_OUTER = " .;!?*#/-"
#: Every known sentence holds one of these, so that other texts need no splitting.
_SIGNS = ("licen", "permi", "warrant", "redistribut", "rights reserved", "public domain", "be liable")
#: Semicolons and full stops inside notices, which do not end them: before these words, and in "v. 2.0".
_INSIDE = r"(?<=;) (?:you can redistribute|(?:either )?version \d|without even)|(?<=\bv\.) \d".replace(" ", r"\s+(?:[#*;/]+\s+)?")
#: A sentence ends at a line without words, or at a full stop, semicolon, exclamation or question mark before white space.
_END = re.compile(rf"(?<=[.;!?])(?!{_INSIDE})\s+|\n[\s#*;/]*\n", re.IGNORECASE)


def normalise(sentence: str) -> str:
    """Lower case, without quotes, brackets and comment signs, in single spaces."""
    text = re.sub(r"[\"'“”‘’()\[\]:;,]|(?m:^\s*(?:[#*;]|//)+)", " ", sentence.lower())
    return " ".join(text.split())


def _known_sentence(sentence: str) -> tuple[str, re.Match, int] | None:
    """The known sentence that begins at a line of ``sentence`` and ends where it ends, and where that line begins.

    A heading or the prose above may share a sentence with the notice. Each line is normalised once and compared in place.
    """
    lines = sentence.split("\n")
    plain = [normalise(line) for line in lines]
    whole, at, begins = " ".join(filter(None, plain)), 0, 0
    end = len(whole.rstrip(_OUTER))
    for i, (line, own) in enumerate(zip(lines, plain, strict=True)):
        if own:
            first = at + len(own) - len(own.lstrip(_OUTER))
            for name, p in (_FROM_LINE_START if at else _PATTERNS).items():
                if m := p.fullmatch(whole, first, end):
                    return name, m, begins if i else 0
            at += len(own) + 1
        begins += len(line) + 1
    return None


def sentence_ids(text: str | None) -> list[tuple[str, dict[str, str], int, int]]:
    """Known licence sentences of a text in order: identifier, variable parts, start and end."""
    low = (text or "").lower()
    if not any(sign in low for sign in _SIGNS):
        return []
    found, start = [], 0
    for end, after in [*(m.span() for m in _END.finditer(text)), (len(text), len(text))]:
        sentence = text[start:end]
        if any(sign in sentence.lower() for sign in _SIGNS) and (hit := _known_sentence(sentence)):
            name, match, line = hit
            parts = {k: v or "" for k, v in match.groupdict().items()}
            if "spdx" in parts:
                # The tag is the licence's name; capitals count in it.
                at = sentence.lower().find(parts["spdx"], sentence.lower().find("identifier", line))
                parts["spdx"] = sentence[at : at + len(parts["spdx"])]
            found.append((name, parts, start + line, end))
        start = after
    return found


def recognise(text: str | None) -> list[dict]:
    """Licences of a text in order, with start and end in characters. Known sentences that no rule takes are ``unknown``."""
    ids, out, at = sentence_ids(text), [], 0
    while at < len(ids):
        names = tuple(i[0] for i in ids[at:])
        rule, licence = next(((r, name) for r, name in RULES if names[: len(r)] == r), ((names[0],), "unknown"))
        parts = {k: v for i in ids[at : at + len(rule)] for k, v in i[1].items()}
        family = parts.get("family", "")
        parts["family"] = _SHORT.get(family) or "-".join(_CC_PARTS.get(x, x) for x in family.split("-")).upper()
        out.append({"licence": licence.format(**parts), "start": ids[at][2], "end": ids[at + len(rule) - 1][3]})
        at += len(rule)
    return out


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with ``notices``: the licence notices of each text (none for null), and ``licences``, their distinct names in order."""
    ship_package(docs.sparkSession)
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<licence: string, start: int, end: int>>")
    def notices(texts: pa.Array) -> pa.Array:
        return pa.array([recognise(t.as_py()) for t in texts], kind)

    return docs.withColumn("notices", notices("text")).withColumn("licences", F.array_distinct("notices.licence"))


def scan_licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan_licences(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
