"""Fuzzy line deduplication by MinHash, with built-in column functions only.

A line's shingles are its runs of nine characters. Each shingle is hashed once; XOR with fixed
masks gives as many orders, and the least value in each is the line's signature. Lines that agree
in a band of the signature are candidates, their exact Jaccard similarity decides, and connected
lines form one component, of which the first line in the corpus stays. Bands that many lines of one
template share are split further by MinHash values of the text that each line has of its own.
"""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.components import components
from cellcast.llm.tables import read_table, stored

WHITE = " \t\n\x0b\f\r"
SHINGLE = 9
BANDS, ROWS = 6, 3  # finds 98.6 % of pairs at a similarity of 0.8, 99.97 % at 0.9
MASKS = [random.Random(number).getrandbits(32) - (1 << 31) for number in range(BANDS * ROWS)]
SPLITS = 2  # how often large bands are split by what their lines have of their own
PART_MASKS = [random.Random(100 + number).getrandbits(64) - (1 << 63) for number in range(3)]


def text_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``at`` and ``line`` (outer white space removed) of every line with a character."""
    lines = documents.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.withColumn("line", F.btrim("line", F.lit(WHITE))).where("line != ''")


def shingle_at(units: Column, at: Column) -> Column:
    """The shingle that starts at character ``at`` of a line in two-byte units."""
    return F.substring(units, 2 * at + 1, F.lit(2 * SHINGLE))


def last_start(units: Column) -> Column:
    return F.greatest(F.octet_length(units) / 2 - SHINGLE, F.lit(0)).cast("int")


def shingles(line: str) -> Column:
    """Hashes of the different shingles of a line."""
    starts = lambda units: F.transform(F.sequence(F.lit(0), last_start(units)), lambda at: F.xxhash64(shingle_at(units, at)))
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-16BE")), starts)[0])


def signature_bands(lines: DataFrame) -> DataFrame:
    """``id`` and ``band`` of each different line, a row for each band of its signature."""
    units = lines.select(F.xxhash64("line").alias("id"), F.encode("line", "UTF-16BE").alias("units"))
    each = units.select("id", "units", F.explode(F.sequence(F.lit(0), last_start(F.col("units")))).alias("at"))
    hashed = each.select("id", F.hash(shingle_at(F.col("units"), F.col("at"))).alias("h"))
    signed = hashed.groupBy("id").agg(*[F.min(F.col("h").bitwiseXOR(F.lit(mask))).alias(f"m{k}") for k, mask in enumerate(MASKS)])
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"m{b * ROWS + r}" for r in range(ROWS)]) for b in range(BANDS)])
    return signed.select("id", F.explode(bands).alias("band"))


def band_pairs(banded: DataFrame) -> DataFrame:
    """Ids ``a``, ``b`` of lines to compare, and whether ``a`` shall be told apart from others like ``b``.

    Every line of a band meets the first and last of it in two random orders. That is every pair of
    up to three lines. In a larger band, ``split`` marks each line's pair with the band's first line.
    A band of which all lines are ``joined`` already, by links to one other line, has nothing left to find.
    """
    orders = [F.xxhash64("id", "band", F.lit(number)) for number in range(3)]
    ends = banded.groupBy("band").agg(
        F.count("*").alias("n"), *[pick("id", order).alias(f"e{k}") for k, (order, pick) in enumerate(product(orders, (F.min_by, F.max_by)))],
        F.bool_and("joined").alias("settled"),
    ).where("n > 1 and not settled")
    ends = ends.select("band", F.col("e0").alias("first"), (F.col("n") > 3).alias("large"), F.explode(F.array_distinct(F.array("e0", "e1", "e2", "e3"))).alias("end"))
    pairs = banded.join(ends, "band").where("id != end").withColumn("split", F.expr("large and end = first"))
    a, b = (F.when(F.col("split"), F.col(own)).otherwise(pick("id", "end")) for own, pick in (("id", F.least), ("end", F.greatest)))
    return pairs.groupBy(a.alias("a"), b.alias("b")).agg(F.max("split").alias("split"))


def compare(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Whether ``a`` and ``b`` are ``similar`` by exact Jaccard similarity over shingles, and the ``parts`` that ``a`` goes to.

    Lines made from one template fill large bands. What such a line has and the band's first line lacks
    is its own text, so the least hashes of that difference bring together lines that share more than the template.
    """
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
    sets = both.select("a", "b", "split", shingles("line_a").alias("x"), shingles("line_b").alias("y"))
    sized = sets.select(
        "a", "b", F.size(F.array_intersect("x", "y")).alias("shared"), (F.size("x") + F.size("y")).alias("total"),
        F.when(F.col("split"), F.array_except("x", "y")).alias("own"),
    )
    least = [F.array_min(F.transform("own", lambda h: h.bitwiseXOR(F.lit(mask)))) for mask in PART_MASKS]
    parts = F.when(F.size("own") > 0, F.array(*[F.xxhash64("b", F.lit(k), value) for k, value in enumerate(least)]))
    return sized.select("a", "b", (F.col("shared") >= similarity * (F.col("total") - F.col("shared"))).alias("similar"), parts.alias("parts"))


def similar_pairs(lines: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of similar lines that hold each group of them together."""
    # Written, the pairs have a known size: while their ids are few, Spark filters lines without a shuffle.
    banded = stored(signature_bands(lines), "line-bands").withColumn("joined", F.lit(False))
    pairs = stored(band_pairs(banded), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = lines.select(F.xxhash64("line").alias("id"), "line").join(wanted, "id", "left_semi").dropDuplicates(["id"])
    texts = stored(texts, "candidate-lines")
    compared = stored(compare(pairs, texts, similarity), "compared-lines")
    found = compared.where("similar").select("a", "b")
    for _ in range(SPLITS):
        parts = compared.where("parts is not null").select(F.col("a").alias("id"), F.explode("parts").alias("band"), F.col("similar").alias("joined"))
        compared = stored(compare(band_pairs(parts), texts, similarity), "compared-lines")
        found = found.unionByName(compared.where("similar").select("a", "b"))
    return found


def kept_lines(documents: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``kept lines``, the numbers of the lines that repeat no earlier one."""
    documents = documents.where("doc_id is not null")
    lines = text_lines(documents)
    grouped = stored(components(similar_pairs(lines, similarity)), "line-groups").withColumnRenamed("node", "id")
    # The first place of each different line, then of each group: minima that Spark combines before it shuffles.
    firsts = lines.groupBy(F.xxhash64("line").alias("id")).agg(F.min(F.struct("doc_id", "text_hash", "at")).alias("first"))
    firsts = firsts.join(grouped, "id", "left").groupBy(F.coalesce("component", "id")).agg(F.min("first").alias("first"))
    return firsts.select("first.*").groupBy("doc_id", "text_hash").agg(F.collect_list("at").alias("kept lines"))


def remove_similar_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one line of each group of equal or similar lines, the first by ``doc_id`` and place.

    Returns every row with its columns, the new ``text`` and, last, ``removed lines``: the numbers of
    the lines taken out, or null; an input column of that name is replaced. Blank lines stay; lines
    shorter than a shingle match only equal ones. A null text stays null. Rows without ``doc_id`` keep
    their lines and take no part. Repeated rows count as one and keep the same lines; rows that share
    only their ``doc_id`` are separate documents. Lines are told apart by a 64-bit hash.
    """
    names = [name for name in documents.columns if name != "removed lines"]
    rows = documents.select(F.struct(*names).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kept = kept_lines(rows.select("doc_id", "text", "text_hash"), similarity)
    rows = rows.join(kept, ["doc_id", "text_hash"], "left").select("row", "doc_id", "kept lines", F.split("text", "\n").alias("parts"))
    every = F.sequence(F.lit(0), F.size("parts") - 1)
    others = F.array_except(every, F.coalesce("kept lines", F.array().cast("array<int>")))
    removed = F.transform(F.array("parts"), lambda p: F.filter(others, lambda at: F.btrim(F.get(p, at), F.lit(WHITE)) != ""))[0]
    removed = F.when(F.col("doc_id").isNotNull() & F.col("parts").isNotNull(), removed)
    rows = rows.select("row", "parts", F.when(F.size(removed) > 0, removed).alias("removed lines"))
    left = F.transform(F.array("parts"), lambda p: F.transform(F.array_except(every, "removed lines"), lambda at: F.get(p, at)))[0]
    text = F.when(F.col("removed lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n")).alias("text")
    return rows.select(*[text if name == "text" else F.col("row")[name].alias(name) for name in names], "removed lines")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove equal and similar lines from all documents: new text, lines with a character left and lines removed."""
    kept = remove_similar_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    left = F.size(F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != ""))
    return kept.select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(left).cast("bigint").alias("n_lines"),
        F.when(F.col("removed lines").isNull(), 0).otherwise(F.size("removed lines")).cast("bigint").alias("n_removed"),
        "text",
    )
