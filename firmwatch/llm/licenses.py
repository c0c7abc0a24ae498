"""Licence notices in texts, found through a positional index of their rarest words.

``NOTICES`` holds the wording that licences ask authors to use.  For each notice
the index holds its words that are rarest over the scanned corpus, with their
places in it.  Wherever a text has such a word, the notice would have to start at
the word's place in the text minus its place in the notice.  There the other
indexed words must stand at their own places, and so must the notice's key phrase.
Everything is computed from column functions in one scan, without a shuffle of texts.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmwatch.llm.rows import column

#: Label, key phrase that must be there word for word, and the wording of the notice.
NOTICES = (
    ("mit", "mit license", "released under the MIT License"),
    ("mit", "mit license", "licensed under the MIT License"),
    ("mit", "to deal in the software without restriction",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction"),
    ("apache-2.0", "apache license version 2 0", "licensed under the Apache License, Version 2.0"),
    ("gpl-2.0", "general public license version 2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "general public license version 3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "general public license as published by the free software foundation either version 3",
     "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
     "Software Foundation, either version 3"),
    ("lgpl", "gnu lesser general public license", "under the terms of the GNU Lesser General Public License"),
    ("agpl", "gnu affero general public license", "under the terms of the GNU Affero General Public License"),
    ("bsd", "with or without modification are permitted provided that",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("isc", "for any purpose with or without fee is hereby granted",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", "mozilla public license v 2 0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "released into the public domain", "free and unencumbered software released into the public domain"),
    ("cc-by-4.0", "cc by 4 0", "licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under CC BY-NC 4.0"),
    ("cc-by-nd-4.0", "cc by nd 4 0", "licensed under CC BY-ND 4.0"),
    ("cc-by-4.0", "creative commons attribution 4 0",
     "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)
#: Phrases whose every place is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Words of each notice in the index, and how many of them must agree on where it starts.
INDEXED, AGREEING = 3, 2
#: Letters with marks and all other characters beyond ASCII are parts of words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PART = "struct<at:int,words:array<string>>"
_INDEX = (
    "struct<"
    f"notices:array<struct<label:string,indexed:array<{_PART}>,key:{_PART}>>,"
    "places:map<string,array<struct<notice:int,at:int>>>>"
)


def text_words(text: str) -> list[str]:
    """The lower-case words of a text, as in the scan."""
    return re.findall(WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def documents_with_words(df: DataFrame, words: set[str], text: str = "text") -> dict[str, int]:
    """In how many texts each of ``words`` occurs, over all rows."""
    known = F.array_intersect(_words(column(text)), F.lit(sorted(words)))
    return dict(df.select(F.explode(known).alias("word")).groupBy("word").count().collect())


def build_index(frequency: dict[str, int], notices: tuple[tuple[str, str, str], ...] = NOTICES) -> dict:
    """The positional index: each notice's rarest words by ``frequency``, ties by word."""
    entries, places = [], {}
    for label, key_phrase, wording in notices:
        words, key = text_words(wording), text_words(key_phrase)
        starts = [i for i in range(len(words)) if words[i : i + len(key)] == key]
        if not starts:
            raise ValueError(f"the wording of {label} lacks its key phrase {key_phrase!r}")
        once = sorted((w for w in set(words) if words.count(w) == 1), key=lambda w: (frequency.get(w, 0), w))
        rarest = [{"at": words.index(w), "words": [w]} for w in once[:INDEXED]]
        for part in rarest:
            places.setdefault(part["words"][0], []).append({"notice": len(entries), "at": part["at"]})
        entries.append({"label": label, "indexed": rarest, "key": {"at": starts[0], "words": key}})
    return {"notices": entries, "places": places}


def _stands(words: Column, start: Column, part: Column) -> Column:
    """Whether the words of ``part`` stand at their places after ``start``."""
    at = start + part["at"]
    return (at >= 0) & (F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size(part["words"])) == part["words"])


def scan_licenses(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Licence phrases and notices in each text.

    The result has two struct columns: ``row`` with the columns in ``keep``
    (default: all) and ``result`` with ``n_words``, ``phrases`` (each place of
    ``PHRASES``: ``label`` and ``at``, the place of its first word from 0, in order)
    and ``notices`` (each notice found: ``label``, ``at`` and ``share``, the part of
    its indexed words that stand in place).  A null or empty text has no words;
    repeated rows stay.
    """
    kept = df.columns if keep is None else keep
    vocabulary = {w for _, _, wording in NOTICES for w in text_words(wording)}
    index = build_index(documents_with_words(df, vocabulary, text))
    known = F.from_json(F.lit(json.dumps(index)), _INDEX)
    phrases = [(text_words(phrase), label) for phrase, label in PHRASES.items()]
    many = len(index["notices"])
    telling = sorted({p[0] for p, _ in phrases} | set(index["places"]))

    words, marks = F.col("words"), F.col("marks")
    # Only places of telling words are looked at again, so the rest of the scan costs little on any text.
    told = F.filter(F.transform(words, lambda w, i: F.when(w.isin(telling), i)), lambda i: i.isNotNull())

    def phrase_places(parts: list[str], label: str) -> Column:
        here = F.filter(marks, lambda i: F.slice(words, i + 1, len(parts)) == F.lit(parts))
        return F.transform(here, lambda i: F.struct(i.alias("at"), F.lit(label).alias("label")))

    def possible(i: Column) -> Column:
        """Starts that the index proposes for a word's place, each with its notice in one number."""
        places = F.coalesce(F.try_element_at(known["places"], F.get(words, i)), F.array().cast("array<struct<notice:int,at:int>>"))
        return F.transform(places, lambda p: (i - p["at"]).cast("long") * many + p["notice"])

    def verified(proposed: Column) -> Column:
        notice = F.get(known["notices"], F.pmod(proposed, F.lit(many)).cast("int"))
        at = F.floor(proposed / many).cast("int")
        agree = F.size(F.filter(notice["indexed"], lambda part: _stands(words, at, part)))
        return F.when(
            (agree >= F.least(F.lit(AGREEING), F.size(notice["indexed"]))) & _stands(words, at, notice["key"]),
            F.struct(at.alias("at"), notice["label"].alias("label"), (agree / F.size(notice["indexed"])).alias("share")),
        )

    notices = F.transform(F.array_distinct(F.flatten(F.transform(marks, possible))), verified)
    result = F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.array_sort(F.concat(*[phrase_places(*p) for p in phrases])).alias("phrases"),
        F.array_sort(F.filter(notices, lambda n: n.isNotNull())).alias("notices"),
    )
    return (
        df.select(F.struct(*[column(c) for c in kept]).alias("row"), _words(column(text)).alias("words"))
        .withColumn("marks", told)
        .select("row", result.alias("result"))
    )
