"""Phrase mining against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cellcast.llm import phrase_mining

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int, hash int"
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up() -> list[tuple[int | None, str | None, str | None]]:
    pick = random.Random(11)
    vocabulary = ["of", "the", "United", "nations", "new", "york", "city", "é", "İstanbul", "a\x0bb", "x\x00y", "\x85"]
    rows = []
    for k in range(300):
        words = [pick.choice(vocabulary) for _ in range(pick.randint(0, 60))]
        text = "".join(word + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for word in words)
        rows.append((k, text + pick.choice(["", "New York City hall", "in the end of the day!", "in the  end"]), pick.choice(["en", "en", "de", None])))
    return rows + [(None, "new york", "en"), (900, None, "en"), (901, "", "fr"), (902, "only once", "fr"), (903, "a rose is " * 400, "en"), (903, "a rose is " * 400, "en")]


def plain(rows, longest: int, least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for m in range(1, longest + 1):
                counts.update((lang or "und", *words[k : k + m]) for k in range(len(words) - m + 1))
    frequent = {key: n for key, n in counts.items() if n >= least}
    out = []
    for (lang, *words), a in frequent.items():
        if len(words) < 2:
            continue
        inside = lambda longer: any(longer[k : k + len(words)] == tuple(words) for k in range(len(longer) - len(words) + 1))
        if any(key[0] == lang and len(key) > len(words) + 1 and 100 * n >= 80 * a and inside(key[1:]) for key, n in frequent.items()):
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        out.append((lang, " ".join(words), a, l, r, totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((row for row in out if row[0] == lang), key=lambda row: (-row[6], -row[2], row[1].encode()))
        ranked += [(lang, rank, *row[1:]) for rank, row in enumerate(own[:top], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("section", [50, 1_000_000])
def test_collocations_equal_plain_counting(spark, monkeypatch, section):
    monkeypatch.setattr(phrase_mining, "SECTION", section)
    monkeypatch.setattr(phrase_mining, "SLICE", section)
    rows = made_up()
    frame = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, phrase_mining.collocations(frame, least=20, top=50).collect()))
    assert got == plain(rows, 4, 20, 50)
    assert len(got) > 50


def test_border_failures_are_followed_until_closed(spark):
    """Phrases that no sampled document holds are still found, up to the longest."""
    rows = [(k, "to be or not to be") for k in range(40)]
    frame = spark.createDataFrame([(k, text, "en", "", 0, 0) for k, text in rows], SCHEMA)
    outside = frame.where("pmod(xxhash64(doc_id), 10) != 0")
    n = outside.count()
    counts = {row["phrase"]: row["n"] for row in phrase_mining.phrase_counts(outside, least=30).collect()}
    assert counts == {
        "": 6 * n, "to": 2 * n, "be": 2 * n, "or": n, "not": n, "to be": 2 * n, "be or": n, "or not": n, "not to": n,
        "to be or": n, "be or not": n, "or not to": n, "not to be": n, "to be or not": n, "be or not to": n, "or not to be": n,
    }


def test_no_documents_have_no_phrases(spark):
    assert not phrase_mining.collocations(spark.createDataFrame([], SCHEMA)).collect()
