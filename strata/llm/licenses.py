"""Licence scan: known licence texts and phrases, found by rare words at fixed distances.

Every template is a run of words with a mandatory key phrase. Its rarest words among
all templates form a positional index. A text's words are looked up there; each hit
proposes a template and the place where it would start, the template's other rare
words are compared at their own distances from it, and the place counts if enough of
them agree and the key phrase stands there word for word. Only texts with an index
word build their word list; all of it is column expressions.

A null or empty text has no word and no licence. Rows are judged one by one, so
repeated rows, ties and null ids need no care.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.native import bind, lower_ascii

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """``label`` for texts holding ``words``, of which ``key`` is mandatory; a base phrase is its own key."""

    label: str
    words: str
    key: str = ""
    base: bool = False


# Short phrases whose every place is counted.
PHRASES = (
    LicenseTemplate("mit", "mit license", base=True),
    LicenseTemplate("apache", "apache license", base=True),
    LicenseTemplate("gpl", "general public license", base=True),
)
# Grants and notices of common licences, as their own texts word them.
NOTICES = (
    LicenseTemplate("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
                    "permission is hereby granted free of charge"),
    LicenseTemplate("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    LicenseTemplate("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    LicenseTemplate("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    LicenseTemplate("lgpl", "gnu lesser general public license", "lesser general public license"),
    LicenseTemplate("agpl", "gnu affero general public license", "affero general public license"),
    LicenseTemplate("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
                    "redistribution and use in source and binary forms"),
    LicenseTemplate("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    LicenseTemplate("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    LicenseTemplate("cc-by", "licensed under a creative commons attribution", "creative commons attribution"),
)


def _index(templates: tuple[LicenseTemplate, ...], rare: int) -> tuple[Column, list[str]]:
    """The templates as an array of structs with their rarest words' places, and all those words."""
    words = [template.words.split() for template in templates]
    seen = Counter(word for each in words for word in set(each))
    idf = {word: math.log(len(templates) / n) for word, n in seen.items()}
    text = lambda values: F.array(*[F.lit(value) for value in values])
    rows, anchors = [], set()
    for number, (template, each) in enumerate(zip(templates, words)):
        key = (template.key or template.words).split()
        at = next(i for i in range(len(each)) if each[i:i + len(key)] == key)
        places = sorted(range(len(each)), key=lambda i: (-idf[each[i]], i))[:rare]
        anchors.update(each[i] for i in places)
        rows.append(F.struct(
            F.lit(number).alias("number"), F.lit(template.label).alias("label"), F.lit(template.base).alias("base"),
            F.array(*[F.struct(F.lit(each[i]).alias("word"), F.lit(i).alias("at")) for i in places]).alias("rare"),
            text(key).alias("key"), F.lit(at).alias("key_at"), text(each).alias("words"),
        ))
    return F.array(*rows), sorted(anchors)


def find_licenses(text: Column, templates: tuple[LicenseTemplate, ...] = PHRASES + NOTICES, rare: int = 3,
                  agreeing: float = 0.5) -> Column:
    """Places of the templates in a text, as an array of (start, label, base, score); null if there is none.

    ``start`` is the index of the template's first word, ``score`` the share of its
    words that stand at their places.
    """
    index, anchors = _index(templates, rare)

    def places(words: Column) -> Column:
        hits = F.filter(
            F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
            lambda hit: hit["word"].isin(anchors),
        )
        # Each proposal is one number, so that repeats are found by hashing: the start, then the template in the low bits.
        numbered = lambda start, template: F.shiftleft(start.cast("bigint"), 16).bitwiseOR(template["number"].cast("bigint"))
        proposed = F.array_distinct(F.flatten(F.transform(hits, lambda hit: F.flatten(F.transform(index, lambda template: F.transform(
            F.filter(template["rare"], lambda rare: rare["word"] == hit["word"]),
            lambda rare: numbered(hit["at"] - rare["at"], template),
        ))))))
        opened = lambda number: F.struct(
            F.shiftright(number, 16).cast("int").alias("start"),
            F.get(index, number.bitwiseAND(F.lit(0xFFFF)).cast("int")).alias("template"),
        )

        def holds(place: Column) -> Column:
            start, template = place["start"], place["template"]
            near = F.filter(template["rare"], lambda rare: _word(words, start + rare["at"]) == rare["word"])
            first = start + template["key_at"]
            return (
                (first >= 0)
                & (F.size(near) >= agreeing * F.size(template["rare"]))
                & (F.slice(words, F.greatest(first, F.lit(0)) + 1, F.size(template["key"])) == template["key"])
            )

        def scored(place: Column) -> Column:
            template = place["template"]
            same = F.filter(
                F.transform(template["words"], lambda word, i: _word(words, place["start"] + i) == word), lambda x: x
            )
            return F.struct(
                place["start"].alias("start"), template["label"].alias("label"), template["base"].alias("base"),
                template["number"].alias("number"), (F.size(same) / F.size(template["words"])).alias("score"),
            )

        return F.transform(F.filter(F.transform(proposed, opened), holds), scored)

    possible = text.rlike("(?i)" + "|".join(anchors))
    return F.when(possible, bind(F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0)), places))


def _word(words: Column, at: Column) -> Column:
    return F.coalesce(F.get(words, at), F.lit(""))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_words`` and ``places`` (see ``find_licenses``; null or empty if none) of every row."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        id_column, F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words"), find_licenses(text).alias("places")
    )
