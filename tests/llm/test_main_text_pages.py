"""Pages whose articles are easily lost, and the job over a table of pages. All pages are made up."""

from __future__ import annotations

import pytest

from cellcast.llm.main_text import main_text, page_texts

BODY = "The first part of the story is long enough, has commas, and says what it is about."
REST = "A second part follows, with more details, names, and numbers, so that it counts."


@pytest.mark.parametrize(
    "html, text",
    [
        (f'<article data-title="The hidden cost of cars"><p>{BODY}</p><p>{REST}</p></article>', f"{BODY}\n{REST}"),
        (f'<article class="mt-4 hidden md:block" data-id="comments"><p>{BODY}</p><p>{REST}</p></article>', f"{BODY}\n{REST}"),
        (f"<article><p>{BODY}</p></article><div hidden><p>{REST}</p></div>", BODY),
        (f'<article><p>{BODY}</p><p style="color: red; display : none">{REST}</p></article>', BODY),
        (f"<div><div><p>{BODY}</p><p>{REST}</p></div>And <b>so</b> it ended.</div>", f"{BODY}\n{REST}\nAnd so it ended."),
        (f"<main><section><p>{BODY}</p></section>Meanwhile, elsewhere.<section><p>{REST}</p></section></main>", f"{BODY}\nMeanwhile, elsewhere.\n{REST}"),
        (f"Skip to content<article><p>{BODY}</p><p>{REST}</p></article>© Example", f"{BODY}\n{REST}"),
    ],
)
def test_articles_are_whole(html, text):
    assert main_text(html) == text


def test_table_of_pages(spark, tmp_path):
    schema = "page_id bigint, url string, html string, text string"
    rows = [(1, "u", f"<article><p>{BODY} é</p></article>", "x"), (2, None, None, "x"), (2, None, "", "x")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted(page_texts(spark, str(tmp_path)).collect(), key=lambda row: row["page_id"])
    assert [tuple(row) for row in found] == [(1, "u", f"{BODY} é", len(BODY) + 2), (2, None, "", 0), (2, None, "", 0)]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert not page_texts(spark, f"{tmp_path}/none").collect()
