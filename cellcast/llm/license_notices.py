"""Short licence notices in texts, found despite small edits.

Texts are reduced to lower-case words. A notice that may differ in k characters is cut into k + 1
pieces, of which at least one must stand in the text unchanged. One automaton looks for all pieces
at once; only around a piece found does bounded-error matching decide whether the whole notice is
there, with how many edits and from which word to which. Whole phrases that name a licence are
found by the same automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.tables import read_table
from cellcast.llm.text import text_slices

#: Phrases that name a licence wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Usual wording of short notices, as words.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "it under the terms of the gnu general public license as published by": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "made available under the terms of the eclipse public license": "epl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "distributed under the boost software license version 1 0": "boost",
    "free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by 4 0": "cc",
    "licensed under cc by sa 4 0": "cc",
    "licensed under cc by nc 4 0": "cc",
    "licensed under a creative commons attribution": "cc",
}
#: Letters (A-Z folded), digits and all bytes of non-ASCII characters; other bytes part words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SPANS = "array<struct<label: string, wording: string, fuzzy: boolean, first_word: bigint, last_word: bigint, edits: int>>"


class NoticeFinder:
    """Finds whole ``phrases``, and ``notices`` with at most one edit for every ``per_edit`` characters."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str], per_edit: int):
        import ahocorasick
        import regex

        found: defaultdict[str, list[tuple]] = defaultdict(list)
        for phrase, label in phrases.items():
            found[f" {phrase} "].append((phrase, label, None, 0))
        self.edits, self.patterns = {}, {}
        for notice, label in notices.items():
            edits = self.edits[notice] = len(notice) // per_edit
            self.patterns[notice] = regex.compile(f"(?e)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}")
            cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                found[notice[a:b]].append((notice, label, edits, a))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in found.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def spans(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words, and (label, wording, fuzzy, first word, last word, edits) of every place."""
        words = (text or "").encode().translate(WORD_BYTES).split()
        line = f" {b' '.join(words).decode()} "
        places, regions = [], defaultdict(list)
        for end, (size, uses) in self.automaton.iter(line):
            for wording, label, edits, offset in uses:
                at = end - size + 1
                if edits is None:
                    places.append((at + 1, end, label, wording, False, 0))
                else:
                    regions[wording, label].append((max(0, at - offset - edits), at - offset + len(wording) + edits))
        for (wording, label), own in regions.items():
            own.sort()
            for a, b in merged(own):
                for match in self.patterns[wording].finditer(line, a, b):
                    # Edits at the ends can take in a space beside the notice.
                    start, end = match.start() + (line[match.start()] == " "), match.end() - (line[match.end() - 1] == " ")
                    places.append((start, end, label, wording, True, sum(match.fuzzy_counts)))
        places.sort()
        out, word, at = [], -1, 0
        for start, end, label, wording, fuzzy, edits in places:
            word, at = word + line.count(" ", at, start), start
            out.append((label, wording, fuzzy, word, word + line.count(" ", start, end), edits))
        return len(words), out


def merged(regions: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Sorted regions, with those that overlap made one."""
    start, end = regions[0]
    for a, b in regions[1:]:
        if a > end:
            yield start, end
            start = a
        end = max(end, b)
    yield start, end


@lru_cache(4)
def finder(phrases: tuple, notices: tuple, per_edit: int) -> NoticeFinder:
    return NoticeFinder(dict(phrases), dict(notices), per_edit)


def find_notices(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, per_edit: int = 12
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans`` of every row: where licences are named and how surely.

    A span holds the ``label``, the ``wording`` it matches, whether it is a ``fuzzy`` match of a
    notice or a whole phrase, its first and last word (from 0) and the number of edits. Null texts
    count as empty and have no spans, repeated rows each get theirs, other columns are left out and
    an empty table gives an empty one.
    """
    settings = tuple(phrases.items()), tuple(notices.items()), per_edit
    kind = pa.list_(
        pa.struct([("label", pa.string()), ("wording", pa.string()), ("fuzzy", pa.bool_()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in kind.value_type]
        for batch in text_slices(batches):
            found = [finder(*settings).spans(text) for text in batch["text"].to_pylist()]
            spans = pa.array([[dict(zip(names, span)) for span in own] for _, own in found], kind)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), spans], names=["doc_id", "n_words", "spans"])

    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id bigint, n_words bigint, spans {SPANS}")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents: places of whole phrases, their labels, all labels, and how close the best match is."""
    whole = F.filter("spans", lambda span: ~span["fuzzy"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span["label"]))), ",")
    closeness = F.transform("spans", lambda span: 1 - span["edits"] / F.length(span["wording"]))
    return find_notices(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(whole).cast("bigint").alias("n_base"),
        F.array_min(F.transform(whole, lambda span: span["first_word"])).alias("first_word"),
        F.array_max(F.transform(whole, lambda span: span["first_word"])).alias("last_word"),
        labels(whole).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"),
    )
