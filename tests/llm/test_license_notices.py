"""Licence notices with planted edits, against plain edit distances."""

from __future__ import annotations

import random
import re

import pytest

from cellcast.llm.license_notices import NOTICES, PHRASES, find_notices, license_labels

SCHEMA = "doc_id bigint, text string, spans string, label int"


def distance(wanted: str, text: str) -> int:
    """Fewest edits that turn ``wanted`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(wanted, 1):
        last, row = row, [k]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def made_up() -> list[str | None]:
    """Prose with notices in it that typing errors have changed."""
    pick = random.Random(2)
    prose = lambda n: " ".join("".join(pick.choices("abcdeilmnst", k=pick.randint(2, 8))) for _ in range(n))
    rows = []
    for notice in NOTICES:
        for edits in range(0, len(notice) // 12 + 3):
            letters = list(notice)
            for at in pick.sample(range(1, len(letters) - 1), edits):
                letters[at] = pick.choice(["", "q", letters[at] + "z"])
            rows.append(f"{prose(6)}. {''.join(letters).upper()}; {prose(5)}")
    return rows


def test_notices_are_found_up_to_their_edits(spark):
    texts = made_up()
    found = {row["doc_id"]: row for row in find_notices(spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(texts)], SCHEMA)).collect()}
    for k, text in enumerate(texts):
        words = " ".join(re.findall("[a-z0-9]+", text.lower()))
        expected = {notice for notice in NOTICES if distance(notice, words) <= len(notice) // 12}
        spans = [span for span in found[k]["spans"] if span["fuzzy"]]
        assert {span["wording"] for span in spans} == expected, text
        for span in spans:
            part = " ".join(words.split()[span["first_word"] : span["last_word"] + 1])
            assert distance(span["wording"], part) <= span["edits"] <= len(span["wording"]) // 12


def test_phrases_and_odd_texts(spark):
    texts = [None, "", "MIT License, mit-license\nTHE APACHE  LICENSE", "permit license", "mit licensed", "émit license", "General public éa License", "mit license " * 3000]
    rows = spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row for row in find_notices(rows).collect()}
    places = {k: [(s["label"], s["first_word"]) for s in row["spans"] if not s["fuzzy"]] for k, row in found.items()}
    assert [places[k] for k in range(7)] == [[], [], [("mit", 0), ("mit", 2), ("apache", 5)], [], [], [], []]
    assert places[7] == [("mit", 2 * k) for k in range(3000)]
    assert [found[k]["n_words"] for k in range(4)] == [0, 0, 7, 2]
    assert not find_notices(rows.where("false")).collect()


def test_labels_of_a_table(spark, tmp_path):
    texts = [None, "Released under the MIT Lisence. See the Apache License", "nothing"]
    spark.createDataFrame([(k, text, "", 0) for k, text in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(map(tuple, license_labels(spark, str(tmp_path)).collect()))
    assert rows[0] == (0, 0, 0, None, None, "", "", 0.0)
    assert rows[1] == (1, 9, 1, 7, 7, "apache", "apache,mit", 1.0)
    assert rows[2] == (2, 1, 0, None, None, "", "", 0.0)


def test_phrase_labels_are_known_to_notices():
    assert set(PHRASES.values()) <= set(NOTICES.values())
