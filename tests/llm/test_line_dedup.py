"""Similar lines against a comparison of all pairs, in a template family, and on odd tables."""

from __future__ import annotations

import random

from cellcast.llm import line_dedup


def shingles(line: str) -> set[str]:
    return {line[at : at + line_dedup.SHINGLE] for at in range(max(len(line) - line_dedup.SHINGLE + 1, 1))}


def similarity(a: str, b: str) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def word(pick: random.Random, size: int) -> str:
    return "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=size))


def remaining(spark, lines: list[str]) -> list[bool]:
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    found = {row["doc_id"]: row["text"] for row in line_dedup.remove_similar_lines(frame).collect()}
    return [found[k] != "" for k in range(len(lines))]


def test_equals_a_comparison_of_all_pairs(spark):
    pick = random.Random(11)
    lines = []
    for _ in range(60):  # made-up lines, each with copies that differ in up to three places
        line = " ".join(word(pick, pick.randint(3, 9)) for _ in range(12))
        lines.append(line)
        for _ in range(pick.randint(0, 5)):
            at = sorted(pick.sample(range(len(line)), pick.randint(0, 3)))
            lines.append("".join("#" if k in at else letter for k, letter in enumerate(line)))
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if similarity(lines[a], lines[b]) >= 0.8 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if own == high else own for own in group]
    assert remaining(spark, lines) == [own == k for k, own in enumerate(group)]


def test_finds_pairs_among_many_lines_of_one_template(spark):
    pick = random.Random(5)
    lines = []
    for _ in range(1000):  # made-up notices, about 0.68 similar to each other and 0.87 within a pair
        own = word(pick, 18)
        for end in (own, own[:-1] + "#."):
            lines.append(f"The order with the long standing customer number was shipped to the warehouse {end} and all remaining parts will follow within days")
    assert similarity(lines[0], lines[2]) < 0.75 < 0.85 < similarity(lines[0], lines[1])
    kept = remaining(spark, lines)
    assert sum(kept[::2]) >= 990
    assert sum(not second for second in kept[1::2]) >= 950


def test_own_output_and_repeated_ids(spark):
    line = "a line that stands in more than one of the documents"
    rows = [(1, f"{line}\nonly in the first text"), (1, f"only in the second text\n{line}"), (2, line), (2, line), (None, line), (3, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = line_dedup.remove_similar_lines(frame)
    texts = sorted((row["doc_id"] or 0, row["text"] or "") for row in once.collect())
    assert texts[0] == (0, line) and texts[3:] == [(2, ""), (2, ""), (3, "")]
    assert "".join(text for _, text in texts[1:3]).count(line) == 1
    assert all(any(own in text for _, text in texts[1:3]) for own in ("only in the first text", "only in the second text"))
    again = line_dedup.remove_similar_lines(once)
    assert again.columns == ["doc_id", "text", "removed lines"]
    assert sorted((row["doc_id"] or 0, row["text"] or "") for row in again.collect()) == texts
