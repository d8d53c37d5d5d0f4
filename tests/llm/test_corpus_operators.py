"""Each corpus operator against a plain single-machine version, on small rows that include odd ones."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cellcast.llm import (
    line_dedup, main_text, packing, quality_rules, repeated_passages, segment_bpe, shingle_join, token_planes, toxicity, vector_groups,
)
from cellcast.llm.components import components
from cellcast.llm.word_cache import library_cache
from cellcast.session import run_folder

SCHEMA = "doc_id bigint, text string, n int, removed string, at int, component string"


@pytest.fixture(scope="module", autouse=True)
def import_path():
    """Python workers import the package as the tests do."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = root + os.pathsep + os.environ.get("PYTHONPATH", "")


def texts() -> list[str | None]:
    """Made-up texts: prose, copies, near copies, shared passages, and odd ones."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefghié", k=pick.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choices(vocabulary, k=n))
    base, passage, line = prose(200), prose(45), prose(30)
    near = [base.replace(" ", "  ", 3) + " " + prose(k) for k in range(6)]
    shared = [prose(30) + " " + passage + " " + prose(20 + k) for k in range(5)]
    lines = [prose(20) + "\n" + line + "\n" + prose(9) + "\n\n" + line[:-3] + "xyz" for _ in range(4)]
    odd = [None, "", " ", "\n\n", "one", "one", "a b", "ab " * 300, "x" * 5000, "é \x0b \x1c　 ß", "  two  spaces \n", prose(9000), "İ 's <|endoftext|> 漢字"]
    return [prose(80), base, base, *near, *shared, *lines, *odd, passage.upper()]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, 1, "x", 2, "y") for k, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_token_planes_round_trip(spark, documents, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    for bits in (False, True):
        path = run_folder(spark, "planes-test")
        token_planes.write_token_planes(documents, path, file, end_id=2, bits=bits, record_ids=500)
        found, start = by_id(token_planes.read_token_planes(spark, path)), 0
        for k, text in enumerate(texts()):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            row = found[k]
            assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
            assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)
    path = run_folder(spark, "planes-test")
    token_planes.write_token_planes(nothing, path, file, end_id=2)
    assert token_planes.read_token_planes(spark, path).count() == 0


def test_segment_tree_equals_the_library(documents, nothing):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=segment_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    found = by_id(segment_bpe.encode_documents(documents, file))
    for k, text in enumerate(texts()):
        assert found[k]["ids"] == library.encode_ordinary(text or "")
        assert found[k]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert segment_bpe.encode_documents(nothing, file).count() == 0


def test_piece_cache_forgets_but_stays_right():
    cache = library_cache(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = cache.ids(texts())
    cache.limit = 50
    assert [cache.ids([text])[0] for text in texts()] == whole
    cache.limit = 3_000_000


def test_packing_holds_every_piece_once(documents, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(documents, file, capacity=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append((row["start"], row["length"]))
    for places in sequences.values():
        ends = [at + length for at, length in sorted(places)]
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    lengths = {k: len(ids) // 4 + 1 for k, ids in enumerate(library_cache(file).ids(texts()))}
    assert {k: sum(length for _, length in own) for k, own in pieces.items()} == lengths
    assert len(sequences) <= -(-sum(lengths.values()) // 256) + 1
    assert packing.pack_documents(nothing, file).count() == 0


@pytest.mark.parametrize("histogram, fewest", [
    ({1792: 1000, 256: 1000}, 1000),
    ({1792: 100_000, 256: 100_000}, 100_000),
    ({1100: 500, 900: 300}, 500),
    ({700: 900, 600: 900, 1400: 300}, 800),
])
def test_packing_of_few_lengths_needs_the_fewest_sequences(histogram, fewest):
    plan, held = packing.plan_sequences(histogram, 2048), Counter()
    for pattern, sequences in plan:
        assert sum(length * each for length, each in pattern) <= 2048
        for length, each in pattern:
            held[length] += each * sequences
    assert held == histogram and sum(sequences for _, sequences in plan) == fewest


def test_quality_measurements(documents, nothing):
    found = by_id(quality_rules.apply_policy(quality_rules.ledger(documents), "v1"))
    for k, text in enumerate(texts()):
        words = [word.decode() for word in (text or "").encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        count = Counter(windows)
        repeated = {at + d for at, window in enumerate(windows) if count[window] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        row = found[k]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        if len(words) < 50 or 100 * len(repeated) > 50 * len(words):
            assert not row["kept"]
    alone = {row["rule"]: row for row in quality_rules.ablations(quality_rules.ledger(documents), "v1").collect()}
    assert alone["too_few_words"]["failed"] == sum(row["n_words"] < 50 for row in found.values())
    assert quality_rules.ledger(nothing).count() == 0


def test_repeated_passages(documents, nothing):
    found = by_id(repeated_passages.remove_repeated_passages(documents, width=35, sketch_bits=20))
    words = [(text or "").encode().split() for text in texts()]
    count = Counter(tuple(own[k : k + 35]) for own in words for k in range(len(own) - 34))
    for k, own in enumerate(words):
        gone = {at + d for at in range(len(own) - 34) if count[tuple(own[at : at + 35])] > 1 for d in range(35)}
        assert (found[k]["words_before"], found[k]["words_removed"]) == (len(own), len(gone))
        assert (found[k]["text"] or "").encode().split() == [word for at, word in enumerate(own) if at not in gone]
    assert repeated_passages.remove_repeated_passages(nothing, sketch_bits=20).count() == 0


def test_jaccard_join(documents, nothing):
    found = by_id(shingle_join.near_copies(documents, width=4, percent=85))
    fold = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = [(text or "").encode().translate(fold).split() for text in texts()]
    sets = [{tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set() for own in words]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert [found[k]["component_id"] if k in found else k for k in range(len(sets))] == root
    assert len(set(root)) < len(root) - 5
    assert shingle_join.near_copies(nothing).count() == 0
    kept = shingle_join.keep_one_of_each(documents, width=4, percent=85)
    assert {row["doc_id"] for row in kept.collect()} == set(root) and kept.columns == documents.columns


def test_repeated_rows_count_once(documents):
    twice = documents.unionByName(documents)
    once = by_id(shingle_join.near_copies(documents, width=4, percent=85))
    assert by_id(shingle_join.near_copies(twice, width=4, percent=85)) == once
    kept = sorted(row["doc_id"] for row in shingle_join.keep_one_of_each(twice, width=4, percent=85).collect())
    assert kept == [k for k in range(len(texts())) if k not in once or once[k]["component_id"] == k]


def test_similar_lines(documents, nothing):
    result = line_dedup.remove_similar_lines(documents)
    found, seen = by_id(result), set()
    for k, text in enumerate(texts()):
        left = [line.strip(line_dedup.WHITE) for line in (found[k]["text"] or "").split("\n")]
        left = [line for line in left if line]
        assert not seen & set(left)
        seen |= set(left)
        assert all(line in (text or "") for line in left)
    assert found[0]["text"] == texts()[0] and found[1]["text"] == texts()[1]
    similar = [found[k]["removed lines"] for k, text in enumerate(texts()) if text and "xyz" in text]
    assert [len(removed or []) for removed in similar] == [1, 2, 2, 2]
    assert line_dedup.remove_similar_lines(nothing).count() == 0


def test_vector_groups(spark):
    draw = np.random.default_rng(3)
    centre = draw.normal(size=(6, 16))
    rows = [centre[k % 6] + 0.05 * draw.normal(size=16) for k in range(150)] + [draw.normal(size=16) for _ in range(60)]
    rows = [row.astype("f4").tolist() for row in rows]
    rows += [rows[0], rows[0], None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>")
    found = {row["vec_id"]: row for row in vector_groups.group_vectors(frame, passes=12, window=16).collect()}
    unit = np.array(rows[:212]) / np.linalg.norm(rows[:212], axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    assert [found[k]["n_links"] for k in range(212)] == (link.sum(axis=1) - 1).tolist()
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k in range(212, len(rows)))
    assert all(found[int(a)]["component_id"] == found[int(b)]["component_id"] for a, b in zip(*np.nonzero(link)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)] + [(5, 5)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, 7: 7, **{k: 7 for k in range(200, 260)}}


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=/>Home</a></nav><article><h1>T</h1><p>One,\n two.<p><b>Three<br>four</article><footer>f</footer>", "T\nOne, two.\nThree four"),
    ("<div class='sidebar'><p>Long text, with, many, commas, in it.</p></div><div><p>Main text, here.</p></div>", "Main text, here."),
    ("<article><p>A, b.</p><div class=comments><p>Nice post, thanks!</p></div><script>if (a < b) x('</p>')</script></article>", "A, b."),
    ("<div>" * 3000 + "deep", "deep"),
    ("<article><h1>Title</h1><div>" + "<p>Long, long body.</p>" * 9 + "</div><div>End.</div></article>", "Title\n" + "Long, long body.\n" * 9 + "End."),
    ("<main><h1>Title</h1><article><p>A, b.</p></article></main><p>Imprint</p>", "Title\nA, b."),
    ("<div><h1>Title</h1><div>" + "<p>Long, long body.</p>" * 9 + "</div><h2>More</h2><div>Other</div></div>", "Title" + "\nLong, long body." * 9),
    ("<div class='content has-sidebar'><p>Main text, here.</p><div class=sidebar><p>Aside.</p></div></div>", "Main text, here."),
    ("<div id=search><article><p>A, b.</p><div class=post-comments><p>Nice!</p></div></article></div><p>Imprint</p>", "A, b."),
    ("<div class=social-history><p>One, two, three.</p></div><div class=site-footer><p>Imprint</p></div>", "One, two, three."),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_toxicity_finds_held_out_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scores = toxicity.toxicity_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    rows = scores.select("score", "toxic").collect()
    bad, good = ([row["score"] for row in rows if row["toxic"] == kind] for kind in (1, 0))
    assert np.mean([[a > b for b in good] for a in bad]) > 0.95


def test_toxicity_of_odd_rows(spark, documents, nothing):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_documents(documents, labels).count() == documents.count()
    assert toxicity.drop_toxic(documents, labels).columns == documents.columns
    assert toxicity.score_documents(nothing, labels).count() == 0
