"""Finding licence statements in texts.

Signature rules are regular expressions over a text's lower-cased words. A rule is tried
only where its keyword occurs. Of overlapping detections, one that lies inside another
gives way, and of two for the same words the rule that stands first wins. Everything runs
in Spark's own expressions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Label, keyword that a text must contain, and name as it reads once punctuation is a space.
LICENSES = [
    ("agpl-3", "affero", r"gnu affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-3", "lesser", r"gnu lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-2", "library", r"gnu library general public license(?: version| v)? ?2(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl-3", "general public", r"gnu general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "general public", r"gnu general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("apache-2", "apache", r"apache license(?: version| v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: version| v)? ?1 1"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mit", "mit", r"mit licen[sc]e"),
    ("bsd-2", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd license|bsd 2 clause(?: license)?"),
    ("bsd-3", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd license|bsd 3 clause(?: license)?"),
    ("bsd-4", "bsd", r"(?:original|4 clause|four clause) bsd license|bsd 4 clause(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("isc", "isc", r"isc license"),
    ("mpl-2", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("cddl-1", "common development", r"common development and distribution license(?: version| v)?(?: ?1(?: 0)?)?"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e(?: version| v)?(?: ?1 2)?"),
    ("artistic-2", "artistic", r"artistic license(?: version| v)? ?2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("bsl-1", "boost", r"boost software license(?: version| v)?(?: ?1(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "want to public", r"do what the f\w+ you want to public license"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version| v)?(?: ?1 1)?"),
    ("odbl", "open database", r"open database license"),
    ("odc-by", "open data commons", r"open data commons attribution license"),
    ("psf-2", "python software", r"python software foundation license(?: version| v)?(?: ?2)?"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc-by", "creative commons", r"creative commons attribution"),
]

#: Short names that need no "license" after them, and names whose version comes later: as above.
SHORT_NAMES = [
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: version)? ?v?3(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?2 1"),
    ("lgpl-2", "lgpl", r"(?:gnu )?lgpl(?: version)? ?v?2(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl version ?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl version ?2(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("mit", "mit", r"mit licensed"),
    ("bsd", "bsd", r"bsd licensed"),
    ("apache", "apache", r"apache licensed"),
    ("apache-2", "apache", r"apache ?(?:version |v)?2 0"),
    ("mpl-2", "mpl", r"mpl ?(?:version |v)?2(?: 0)?"),
    ("mpl-1.1", "mpl", r"mpl ?(?:version |v)?1 1"),
    ("epl-2", "epl", r"epl ?(?:version |v)?2 0"),
    ("epl-1", "epl", r"epl ?(?:version |v)?1 0"),
    *[
        (f"{short}-{version}", "free software foundation", rf"gnu {name} public license as published by the free software foundation (?:either )?version {number}")
        for short, name, version, number in [
            ("agpl", "affero general", "3", "3"),
            ("lgpl", "lesser general", "3", "3"),
            ("lgpl", "lesser general", "2.1", "2 1"),
            ("gpl", "general", "3", "3"),
            ("gpl", "general", "2", "2"),
        ]
    ],
]

#: Identifiers after "SPDX-License-Identifier:", with the label of each.
SPDX_IDENTIFIERS = [
    ("agpl-3", r"agpl 3 0(?: only| or later)?"),
    ("lgpl-3", r"lgpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-2", r"lgpl 2 0(?: only| or later)?"),
    ("gpl-3", r"gpl 3 0(?: only| or later)?"),
    ("gpl-2", r"gpl 2 0(?: only| or later)?"),
    ("apache-2", r"apache 2 0"),
    ("apache-1.1", r"apache 1 1"),
    ("mit-0", r"mit 0"),
    ("mit", r"mit"),
    ("bsd-2", r"bsd 2 clause"),
    ("bsd-3", r"bsd 3 clause"),
    ("bsd-4", r"bsd 4 clause"),
    ("isc", r"isc"),
    ("mpl-2", r"mpl 2 0"),
    ("mpl-1.1", r"mpl 1 1"),
    ("epl-2", r"epl 2 0"),
    ("epl-1", r"epl 1 0"),
    ("cddl-1", r"cddl 1 0"),
    ("eupl-1.2", r"eupl 1 2"),
    ("artistic-2", r"artistic 2 0"),
    ("artistic", r"artistic 1 0"),
    ("bsl-1", r"bsl 1 0"),
    ("zlib", r"zlib"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"wtfpl"),
    ("ofl-1.1", r"ofl 1 1"),
    ("odbl", r"odbl 1 0"),
    ("odc-by", r"odc by 1 0"),
    ("psf-2", r"(?:psf|python) 2 0"),
    ("postgresql", r"postgresql"),
    ("ms-pl", r"ms pl"),
    ("ms-rl", r"ms rl"),
    ("cc0", r"cc0 1 0"),
    ("cc-by-nc-nd", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nc", r"cc by nc [1-4] [05]"),
    ("cc-by-nd", r"cc by nd [1-4] [05]"),
    ("cc-by-sa", r"cc by sa [1-4] [05]"),
    ("cc-by", r"cc by [1-4] [05]"),
]
#: An expression may name several identifiers, joined by AND and OR; each is found for itself.
_JOINED = "(?:(?:{}) (?:and|or) )?".format("|".join(name for _, name in SPDX_IDENTIFIERS))
_SPDX_BEFORE = f"(?<=spdx license identifier {_JOINED * 3})"

#: Sentences of the licences' own texts: label, keyword and words.
BODIES = [
    ("mit", "hereby granted free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("unlicense", "released into the public domain", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "without any express or implied warranty", r"this software is provided as is without any express or implied warranty"),
    ("bsl-1", "hereby granted free of charge", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
]

#: How a name is used, from the clearest statement to a mere mention: form and confidence.
STATEMENTS = [
    (r"(?:licensed|released|distributed|published|available) (?:to you )?under (?:the )?(?:terms of (?:the )?)?{name}", 1.0),
    (r"spdx license identifier {name}", 1.0),
    (r"(?:subject to|governed by|covered by|under) (?:the )?(?:terms of (?:the )?)?{name}", 0.9),
    (r"{name}", 0.6),
]

#: Phrases that always count, wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_START, _END = "\x01", "\x02"


@dataclass(frozen=True)
class SignatureRule:
    label: str
    keyword: str
    pattern: str
    confidence: float


def signature_rules() -> list[SignatureRule]:
    """All rules in order of priority: licence texts, identifiers, every way of stating every name."""
    texts = [SignatureRule(label, keyword, words, 1.0) for label, keyword, words in BODIES]
    identifiers = [
        SignatureRule(label, "spdx license identifier", f"{_SPDX_BEFORE}(?:{name})", 1.0)
        for label, name in SPDX_IDENTIFIERS
    ]
    return texts + identifiers + [
        SignatureRule(label, keyword, form.format(name=f"(?:{name})"), confidence)
        for form, confidence in STATEMENTS
        for label, keyword, name in LICENSES + SHORT_NAMES
    ]


#: Raw texts that can hold a rule's keyword or a phrase; the others are not looked at further.
_HINTS = (
    "licen", "gpl", "bsd", "creative", "attribution", "apache", "hereby", "redistribution", "unencumbered", "implied",
)
_HINT_PATTERN = r"(?<![a-z0-9])(?:cc0?(?![a-z0-9])|[em]pl)"

DETECTION = "struct<first: long, back: long, priority: int, last: long, label: string, confidence: double>"


def _places(words: Column, pattern: Column) -> Column:
    """(first, last) word of each match of ``pattern``, counted from 0.

    The matches are marked in the text, which is then cut into words.
    """
    whole = F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])"))
    marked = F.split(F.regexp_replace(words, whole, F.lit(f"{_START}$0{_END}")), " ")
    numbered = F.transform(
        marked, lambda word, at: F.struct(word.alias("word"), at.cast("long").alias("at"))
    )

    def at_words(test) -> Column:
        return F.transform(F.filter(numbered, lambda x: test(x["word"])), lambda x: x["at"])

    return F.zip_with(
        at_words(lambda word: word.startswith(_START)),
        at_words(lambda word: word.endswith(_END)),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def _phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """(label, first word) of every place of every phrase, those that overlap too."""

    def places(phrase: str, label: str) -> Column:
        first, _, rest = phrase.partition(" ")
        pattern = f"{first}(?= {rest}(?![^ ]))" if rest else first
        return F.transform(
            _places(words, F.lit(pattern)),
            lambda at: F.struct(F.lit(label).alias("label"), at["first"].alias("first")),
        )

    return F.flatten(F.array(*[places(phrase, label) for phrase, label in phrases.items()]))


def _outermost(detections: Column) -> Column:
    """Detections that lie in no other; of equal ones, that of the first rule.

    They come sorted by first word, longest first, so one lies in an earlier one exactly if
    it ends no later than the farthest end so far.
    """
    start = F.struct(
        F.lit(-1).cast("long").alias("reach"), F.array().cast(f"array<{DETECTION}>").alias("kept")
    )
    return F.aggregate(
        F.array_sort(detections),
        start,
        lambda seen, x: F.when(x["last"] <= seen["reach"], seen).otherwise(
            F.struct(x["last"].alias("reach"), F.concat(seen["kept"], F.array(x)).alias("kept"))
        ),
        lambda seen: seen["kept"],
    )


def scan_licenses(documents: DataFrame, *, text: str = "text", into: str = "licenses") -> DataFrame:
    """``documents`` with a struct column ``into`` that tells the licences a text states.

    Its fields: ``n_words``; ``phrases``, (label, first) for every place of the fixed phrases;
    ``detections``, what the signature rules find: (first, last) word, label and confidence.
    Words are counted from 0. NULL and empty texts have no words and no findings. A column
    already named ``into`` is replaced.
    """
    rules = F.array(
        *[
            F.struct(
                F.lit(at).alias("priority"),
                *[F.lit(getattr(rule, x)).alias(x) for x in ("label", "keyword", "pattern", "confidence")],
            )
            for at, rule in enumerate(signature_rules())
        ]
    )
    row = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != into])
    lowered = documents.select(
        row.alias("row"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.lower(F.col(text)).alias("lower"),
    )
    hinted = F.col("lower").rlike(_HINT_PATTERN)
    for hint in _HINTS:
        hinted = F.col("lower").contains(hint) | hinted
    plain = F.translate(F.col(f"row.{text}"), string.ascii_uppercase, string.ascii_lowercase)
    words = lowered.select(
        "row",
        "n_words",
        F.when(hinted, F.trim(F.regexp_replace(plain, _SEPARATORS, " "))).alias("words"),
    )

    text_words = F.col("words")
    tried = F.filter(
        rules,
        lambda rule: F.contains(text_words, rule["keyword"]) & F.regexp_like(text_words, rule["pattern"]),
    )

    def detections(rule: Column) -> Column:
        return F.transform(
            _places(text_words, rule["pattern"]),
            lambda at: F.struct(
                at["first"].alias("first"),
                (-at["last"]).alias("back"),
                rule["priority"].alias("priority"),
                at["last"].alias("last"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    found = words.select(
        "row",
        "n_words",
        F.when(text_words.isNotNull(), _phrase_places(text_words, PHRASES)).alias("phrases"),
        F.when(text_words.isNotNull(), F.flatten(F.transform(tried, detections))).alias("found"),
    )
    nothing = F.array()
    return found.select(
        "row.*",
        F.struct(
            "n_words",
            F.coalesce("phrases", nothing.cast("array<struct<label: string, first: long>>")).alias("phrases"),
            F.coalesce(_outermost(F.col("found")), nothing.cast(f"array<{DETECTION}>")).alias("detections"),
        ).alias(into),
    )
