"""Phrases whose words keep company, mined with a sample and its negative border.

A phrase can only be frequent if both phrases that lack its first or its last word are. A sample
of the documents proposes frequent phrases. One pass over all documents then counts the proposed
ones and their negative border: phrases that were not proposed although both their shorter parts
were. If a border phrase turns out frequent, the phrases that it makes possible are counted in a
further pass, until no pass finds any. Proposals are held as a bitmap over phrase hashes; a wrong
hit in it costs a count too many and loses nothing. A last pass counts the frequent phrases by
their words, so hashes never decide a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.llm.tables import read_table, stored
from cellcast.llm.text import LOWER, mix, powers, running, span_hashes, spans, utf8

BREAK = re.compile(r"[.,;:!?\n-\r]")
BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
PARTS_WORDS = BREAKS.copy()
PARTS_WORDS[list(b" \t")] = True
BASE = 0xC2B2AE3D27D4EB4F
SLICE = 500_000  # bytes of short texts that are looked at together; small, as hashing takes many times their size
SECTION = 1_000_000  # characters of a long text that are looked at together
BITMAP_BYTES = 4096  # of Spark's bitmap functions


def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts, about ``SLICE`` bytes at a time; phrases never cross a break, so long texts are cut at one."""
    for batch in batches:
        lang, text = batch["lang"].fill_null("und"), batch["text"]
        group = np.cumsum(pc.binary_length(text).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b - a != 1 or len(text[a].as_py() or "") <= SECTION:
                yield lang[a:b], text[a:b]
                continue
            whole, at = text[a].as_py(), 0
            while at < len(whole):
                cut = BREAK.search(whole, at + SECTION)
                end = cut.end() if cut else len(whole)
                yield lang[a:b], pa.array([whole[at:end]])
                at = end


class Phrases:
    """All phrases of up to ``longest`` words in a batch; ``hashes[m]`` belongs to those of m + 1 words, by first word."""

    def __init__(self, lang: pa.Array, text: pa.Array, longest: int):
        self.lang = lang
        data, offsets = utf8(text)
        self.data = LOWER[data]
        self.starts, self.ends, self.owner = spans(self.data, offsets, ~PARTS_WORDS[self.data])
        words = span_hashes(running(self.data), self.starts, self.ends)
        keys = lang.dictionary_encode()
        seeds = np.array([xxhash.xxh64_intdigest(name) for name in keys.dictionary.to_pylist()], np.uint64)
        piece = np.cumsum(BREAKS[self.data])[self.starts]
        follows = np.zeros(len(words), bool)  # the next word stands in the same piece
        follows[:-1] = (piece[1:] == piece[:-1]) & (self.owner[1:] == self.owner[:-1])
        power, total, whole = powers(longest, BASE), seeds[keys.indices.to_numpy()][self.owner], np.ones(len(words), bool)
        self.hashes, self.whole = [], []
        for m in range(longest):
            if m:
                whole = whole & np.concatenate((follows[m - 1 :], np.zeros(m - 1, bool)))[: len(words)]
            ahead = np.concatenate((words[m:], np.zeros(min(m, len(words)), np.uint64)))
            total = total + ahead * power[m]
            self.hashes.append(mix(total) & ~np.uint64(7) | np.uint64(m))
            self.whole.append(whole)

    def texts(self, first: np.ndarray, m: int) -> pa.Array:
        """The phrases of ``m`` words at the words ``first``, joined by single spaces."""
        word = (first[:, None] + np.arange(m)).ravel()
        size = self.ends[word] - self.starts[word]
        room = size + (np.arange(len(word)) % m != m - 1)
        begin = np.cumsum(room) - room
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out = np.full(room.sum(), 32, np.uint8)
        out[np.repeat(begin, size) + inside] = self.data[np.repeat(self.starts[word], size) + inside]
        offsets = np.append(begin[::m], len(out)).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set."""
    at = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def bitmap_of(hashes: DataFrame, bits: int) -> np.ndarray:
    """One bit for each hash by its low ``bits``; at most 2**bits / 8 bytes reach the driver."""
    at = F.col("hash").bitwiseAND((1 << bits) - 1) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(at).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("own"))
    out = np.zeros(1 << bits - 3, np.uint8)
    for row in parts.toLocalIterator():
        out[(row["k"] - 1) * BITMAP_BYTES :][:BITMAP_BYTES] = np.frombuffer(row["own"], np.uint8)
    return out


def hash_counts(documents: DataFrame, longest: int, proposed: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """``hash`` and ``n``: how often phrases occur.

    With ``proposed``, only those phrases count whose shorter parts are proposed, and of these only
    the ones that ``before`` did not make count.
    """
    held = documents.sparkSession.sparkContext.broadcast((proposed, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, then = held.value

        def wanted(bitmap: np.ndarray, own: np.ndarray) -> np.ndarray:
            hit = marked(bitmap, own)
            return hit & np.append(hit[1:], False)

        for lang, text in sections(batches):
            phrases, found = Phrases(lang, text, longest), []
            for m, (own, whole) in enumerate(zip(phrases.hashes, phrases.whole)):
                if m and now is not None:
                    whole = whole & wanted(now, phrases.hashes[m - 1])
                if then is not None:
                    whole = whole & ~wanted(then, phrases.hashes[m - 1]) if m else np.zeros(len(own), bool)
                found.append(own[whole])
            own, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return documents.select("lang", "text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def not_proposed(hashes: DataFrame, proposed: np.ndarray) -> DataFrame:
    """The hashes without a bit in ``proposed``."""
    held = hashes.sparkSession.sparkContext.broadcast(proposed)

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~marked(held.value, batch["hash"].to_numpy().view(np.uint64))))

    return hashes.mapInArrow(missing, "hash bigint")


def frequent_hashes(documents: DataFrame, longest: int, least: int, share: int, max_bits: int) -> DataFrame:
    """``hash`` of every phrase that occurs ``least`` times or more; other phrases' hashes may be among them."""
    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    # What a phrase at the limit has in the sample on average: fewer would propose mostly rare phrases.
    proposals = stored(hash_counts(sample, longest).where(F.col("n") >= max(2, least // share)).select("hash"), "phrase-proposals")
    bits = min(max_bits, max(20, (16 * proposals.count()).bit_length()))
    proposed, before, found = bitmap_of(proposals, bits), None, None
    while True:
        counted = hash_counts(documents, longest, proposed, before).where(F.col("n") >= least)
        counted = stored(counted.select("hash"), "frequent-phrases")
        found = counted if found is None else found.unionByName(counted)
        # Only phrases that can still grow make others possible.
        missed = stored(not_proposed(counted.where(F.col("hash").bitwiseAND(7) < longest - 1), proposed), "missed-phrases")
        if missed.isEmpty():
            return found
        before, proposed = proposed, proposed | bitmap_of(missed, bits)


def phrase_counts(documents: DataFrame, longest: int = 4, least: int = 30, share: int = 10, max_bits: int = 29) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times or more.

    Words are parted by spaces and tabs, phrases end at punctuation and line breaks, A-Z are folded.
    The empty phrase holds the number of all words of a language. A null ``lang`` is ``und``, a null text
    has no words, repeated rows all count, and an empty table has no phrases. One in ``share`` documents
    is in the sample; it steers what is counted when, not the result. Every worker holds two bitmaps of
    at most 2**``max_bits`` bits.
    """
    hashes = frequent_hashes(documents, longest, least, share, max_bits)
    bits = min(max_bits, max(20, (16 * hashes.count()).bit_length()))
    frequent = documents.sparkSession.sparkContext.broadcast(bitmap_of(hashes, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for names in map(named, sections(batches)):
            held += names
            size += sum(map(len, names))
            if size > 1_000_000:
                yield from added(held)
                held, size = [], 0
        if held:
            yield from added(held)

    def added(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        total = pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        return total.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches()

    def named(section: tuple[pa.Array, pa.Array]) -> list[pa.Table]:
        """The frequent phrases of a section by their words."""
        lang, text = section
        phrases = Phrases(lang, text, longest)
        names, owner = [], phrases.owner
        for m, (own, whole) in enumerate(zip(phrases.hashes, phrases.whole), 1):
            at = np.flatnonzero(whole & marked(frequent.value, own))
            _, first, n = np.unique(own[at], return_index=True, return_counts=True)
            names.append((lang.take(pa.array(owner[at[first]])), phrases.texts(at[first], m), n))
        spoken, n = np.unique(owner, return_counts=True)
        names.append((lang.take(pa.array(spoken)), pa.array([""] * len(n), pa.string()), n))
        return [pa.table({"lang": own_lang, "phrase": phrase, "n": pa.array(n, pa.int64())}) for own_lang, phrase, n in names]

    rows = documents.select("lang", "text").mapInArrow(count, "lang string, phrase string, n bigint")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how closely their two parts keep company.

    A phrase of n words has n - 1 cuts; ``l`` and ``r`` count the parts of its weakest one and ``a`` the
    phrase, ``score`` is 2,000,000 a / (l + r), rounded down. A phrase goes if a longer one holds it
    in at least 80 of 100 places. ``n`` counts all words of the language.
    """
    counts = stored(phrase_counts(documents, longest, least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    inner = [F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1)]
    longer = phrases.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(*[F.array_join(part, " ") for part in inner])).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where("held is null or cast(held as decimal(30, 0)) * 100 < cast(a as decimal(30, 0)) * 80").drop("held")

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cut = cut.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left_part"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right_part"),
    )
    cut = cut.join(counts.select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l")), ["lang", "left_part"])
    cut = cut.join(counts.select("lang", F.col("phrase").alias("right_part"), F.col("n").alias("r")), ["lang", "right_part"])
    cut = cut.withColumn("score", F.expr("cast(a as decimal(30, 0)) * 2000000 div (l + r)"))
    weakest = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 closest phrases of two to four words in each language of all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
