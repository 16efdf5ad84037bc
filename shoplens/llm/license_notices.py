"""Find short license notices in texts, also with spelling mistakes.

A notice with up to k errors is cut into k + 1 pieces, so one piece of every
misspelt copy is intact (the pigeonhole principle). An automaton finds all pieces of
all notices in one pass; only the text around a piece is then matched with bounded errors.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.text import table

# Label and words of each notice.
NOTICES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
    ("agpl", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "licensed under the apache license"),
    ("bsd", "redistribution and use in source and binary forms"),
    ("bsd", "released under the bsd license"),
    ("cc-by", "creative commons attribution"),
    ("cc0", "creative commons zero"),
    ("epl", "eclipse public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("mpl", "mozilla public license"),
    ("unlicense", "free and unencumbered software released into the public domain"),
)
BASE = tuple(words for _, words in NOTICES[:4])
CHARACTERS_PER_ERROR = 12
FOUND = "n_words long, notices array<struct<label:string,notice:string,first:long,last:long,errors:int>>"
# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def errors_allowed(notice: str) -> int:
    """One inserted, missing or changed character for every 12 of the notice."""
    return len(notice) // CHARACTERS_PER_ERROR


@lru_cache(maxsize=4)
def _searcher(notices: tuple[tuple[str, str], ...]):
    """An automaton over all notices and their pieces, and the fuzzy pattern of each notice."""
    entries, patterns = {}, []
    for number, (_, notice) in enumerate(notices):
        k = errors_allowed(notice)
        entries.setdefault(f" {notice} ", []).append((number, None))
        cuts = [len(notice) * i // (k + 1) for i in range(k + 2)]
        for a, b in zip(cuts, cuts[1:]) if k else ():
            entries.setdefault(notice[a:b], []).append((number, a))
        patterns.append(regex.compile(rf"(?e)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={k}}}(?= )"))
    automaton = ahocorasick.Automaton()
    for piece, places in entries.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()
    return automaton, patterns


def search(text: str | None, notices: tuple[tuple[str, str], ...] = NOTICES) -> tuple[int, list[dict]]:
    """Number of words, and every place of a notice with the fewest errors there."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    automaton, patterns = _searcher(notices)
    spans, pieces = {}, []
    for last, (size, places) in automaton.iter(joined):
        for number, offset in places:
            if offset is None:
                spans[number, last - size + 2] = (last, 0)
            else:
                pieces.append((number, last - size + 1, offset))
    reached = {}
    for number, at, offset in pieces:
        notice, k = notices[number][1], errors_allowed(notices[number][1])
        if spans.get((number, at - offset), (0, 1))[1] == 0 or at < reached.get(number, 0):
            continue
        low, high = max(0, at - offset - k - 1), at - offset + len(notice) + k + 1
        match = patterns[number].search(joined, low, high)
        if match and (number, match.start()) not in spans:
            spans[number, match.start()] = (match.end(), sum(match.fuzzy_counts))
            reached[number] = match.end()
    found, counted, word = [], 0, -1
    for (number, start), (end, errors) in sorted(spans.items(), key=lambda s: s[0][::-1]):
        word, counted = word + joined.count(" ", counted, start), start
        label, notice = notices[number]
        found.append({"label": label, "notice": notice, "first": word, "last": word + joined.count(" ", start, end), "errors": errors})
    return len(words), found


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """All license notices of every whole text: (doc_id, n_words, notices).

    ``notices`` gives label, notice, first and last word (from 0) and number of
    errors of each place, by place. Words are runs of digits, letters and non-ASCII
    characters, ignoring the case of A-Z. A null or empty text has no words and
    no notices. Each row is judged by itself, so repeated rows give equal results;
    an empty table gives an empty one, and other columns are ignored.
    """
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([search(t, notices) for t in texts], columns=["n_words", "notices"])

    return (docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("found"))
            .select("doc_id", "found.n_words", "found.notices"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its exact short license names, and the labels of all notices.

    ``score`` is the share of characters that the best notice has right, 0 without notices.
    """
    found = find_notices(table(spark, data_dir, "documents")).withColumn(
        "base", F.filter("notices", lambda n: n["notice"].isin(*BASE) & (n["errors"] == 0)))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda n: n["label"]))), ",")
    quality = F.transform("notices", lambda n: F.greatest(F.lit(0.0), 1 - n["errors"] / F.length(n["notice"])))
    return found.select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                        F.array_min(F.transform("base", lambda n: n["first"])).alias("first_word"),
                        F.array_max(F.transform("base", lambda n: n["first"])).alias("last_word"),
                        labels(F.col("base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.coalesce(F.array_max(quality), F.lit(0.0)).alias("score"), "notices")
