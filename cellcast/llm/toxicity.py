"""Toxicity scores by weak supervision.

Many weak voters look at a text: lexicons of insults in four languages, and word and word-start
patterns that labelled rows suggest. A generative label model over the votes of all documents
estimates how often each voter fires on toxic and on clean text and which voters depend on each
other, and gives each document of a sample a probability. A linear classifier over hashed words and
word starts is trained on those and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.tables import read_table
from cellcast.llm.text import LOWER, running, span_hashes, spans, text_slices, utf8

#: Insults by language and tone; each list is a voter.
LEXICONS = (
    "idiot idiots moron morons stupid dumb imbecile fool clown loser losers",
    "trash scum garbage worthless pathetic disgusting vermin filth",
    "dummkopf trottel arschloch abschaum wertlos ekelhaft hurensohn drecksau",
    "connard salope crétin abruti débile ordure minable dégoûtant",
    "imbécil estúpido estúpida basura asqueroso gilipollas cabrón escoria",
)
PATTERN_VOTERS = 7
VOTERS = len(LEXICONS) + PATTERN_VOTERS
BITS = 20  # of a feature number
STARTS = (3, 4, 5, 6, 7)  # bytes of a word's start that are features as well
LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature number of every word and word start; letters A-Z are folded."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, owner = spans(data, offsets, LETTER[data])
    sums = running(data)
    found = [(owner, span_hashes(sums, starts, ends))]
    for size in STARTS:
        longer = ends - starts > size
        # A start is not the same feature as the whole word of that spelling.
        found.append((owner[longer], span_hashes(sums, starts[longer], starts[longer] + size) ^ np.uint64(size << 50)))
    rows, hashes = map(np.concatenate, zip(*found))
    return rows, (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def distinct(rows: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows << BITS | numbers)
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


def parts(own: list[np.ndarray], size: int = 100) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and feature number of every feature of ``own``, a list by row, for ``size`` rows at a time."""
    for first in range(0, len(own), size):
        some = own[first : first + size]
        yield np.repeat(np.arange(first, first + len(some)), [len(x) for x in some]), np.concatenate(some).astype(np.int64)


def association(own: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How many standard deviations each feature's share of toxic texts lies off the overall share."""
    count, hits, share = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS), toxic.mean()
    for rows, numbers in parts(own):
        count += np.bincount(numbers, minlength=1 << BITS)
        hits += np.bincount(numbers, weights=toxic[rows], minlength=1 << BITS)
    return (hits - count * share) / np.sqrt(np.maximum(count, 3) * share * (1 - share) + 1)


def voters(z: np.ndarray, patterns: int = 350) -> np.ndarray:
    """The voters, as bits, that each feature makes fire."""
    table = np.zeros(1 << BITS, np.int32)
    for voter, lexicon in enumerate(LEXICONS):
        _, own = features(pa.array([word + " " for word in lexicon.split()]))
        whole = own[: len(lexicon.split())]
        table[whole] |= 1 << voter
    best = np.argsort(-z)[:patterns]
    best = best[z[best] > 5]
    table[best] |= 1 << (len(LEXICONS) + np.arange(len(best)) % PATTERN_VOTERS)
    return table


def votes_of(rows: np.ndarray, numbers: np.ndarray, table: np.ndarray, n: int) -> np.ndarray:
    votes, fired = np.zeros(n, np.int32), table[numbers]
    hit = np.flatnonzero(fired)
    np.bitwise_or.at(votes, rows[hit], fired[hit])
    return votes


class LabelModel:
    """P(votes | toxic) as a tree: each voter depends on the label and on the voter it goes with most."""

    def __init__(self, patterns: np.ndarray, counts: np.ndarray, labelled: np.ndarray, toxic: np.ndarray, rounds: int = 30):
        fires = (patterns[:, None] >> np.arange(VOTERS) & 1).astype(int)
        known = (labelled[:, None] >> np.arange(VOTERS) & 1).astype(int)
        every, sure = np.vstack([fires, known]), np.concatenate([np.zeros(len(fires)), np.ones(len(known))])
        self.parents, posterior = None, np.clip(fires.mean(axis=1) * 3, 0.02, 0.98)
        for _ in range(rounds):
            weight = np.concatenate([counts * posterior, toxic]), np.concatenate([counts * (1 - posterior), 1 - toxic])
            self.prior = float(np.clip(weight[0].sum() / (weight[0].sum() + weight[1].sum()), 1e-4, 0.9999))
            if self.parents is None:
                # Which voters depend on each other is read from the labelled rows first, if there are any.
                self.parents = self._tree(every, [w * sure + 1e-3 * w for w in weight])
            self.tables = [self._table(every, w) for w in weight]
            posterior = self.posterior(patterns)

    @staticmethod
    def _tree(fires: np.ndarray, weights: list[np.ndarray]) -> list[int]:
        """A maximum spanning tree by mutual information given the label; -1 for its root."""
        mutual = np.zeros((VOTERS, VOTERS))
        for w in weights:
            total = w.sum() + 1
            for a in (0, 1):
                for b in (0, 1):
                    both = ((fires == a) * w[:, None]).T @ (fires == b) / total + 1e-6
                    apart = np.outer(w @ (fires == a), w @ (fires == b)) / total**2 + 1e-6
                    mutual += both * np.log(both / apart) * total
        parents, inside = [-1] * VOTERS, {0}
        while len(inside) < VOTERS:
            _, up, new = max((mutual[i, j], i, j) for i in inside for j in range(VOTERS) if j not in inside)
            parents[new] = up
            inside.add(new)
        return parents

    def _table(self, fires: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Smoothed P(voter fires | what its parent does)."""
        table = np.empty((VOTERS, 2))
        for voter, up in enumerate(self.parents):
            for state in (0, 1):
                here = weight * (fires[:, up] == state) if up >= 0 else weight
                table[voter, state] = (here @ fires[:, voter] + 0.1) / (here.sum() + 1)
        return table

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        fires = (patterns[:, None] >> np.arange(VOTERS) & 1).astype(int)
        odds = np.full(len(patterns), np.log(self.prior / (1 - self.prior)))
        for sign, table in zip((1, -1), self.tables):
            for voter, up in enumerate(self.parents):
                fire = table[voter][fires[:, up] if up >= 0 else np.zeros(len(fires), int)]
                odds += sign * np.log(np.where(fires[:, voter] == 1, fire, 1 - fire))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(rows: np.ndarray, numbers: np.ndarray, target: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; ``numbers`` count from 0. Returns weights and intercept."""
    size, n = int(numbers.max(initial=-1)) + 1, len(target)
    weights, bias = np.zeros(size), float(np.log((target.mean() + 1e-6) / (1 - target.mean() + 1e-6)))
    speed, scale, speed_b = np.zeros(size), np.zeros(size), 0.0
    for step in range(1, steps + 1):
        odds = np.bincount(rows, weights=weights[numbers], minlength=n) + bias
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
        slope = np.bincount(numbers, weights=error[rows], minlength=size) / n + penalty * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        speed_b = 0.9 * speed_b + error.mean()
        bias -= 0.2 * speed_b
    return weights, bias


def train(documents: DataFrame, labels: DataFrame, sample: int = 8000, terms: int = 1500) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers, their weights and the intercept, learned from ``doc_id``, ``toxic`` in ``labels``.

    At most ``sample`` labelled rows, drawn by a hash of their ids, are brought to the driver as
    feature numbers and looked at some rows at a time; the votes that the label model learns from are
    counted over all documents.
    Without labelled rows of both kinds the lexicons alone decide.
    """
    drawn = labels.where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "toxic")

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows, numbers = distinct(*features(batch["text"]))
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            packed = [numbers[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(packed, pa.binary())], names=["toxic", "numbers"])

    known = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    known = known.mapInArrow(represent, "toxic int, numbers binary").collect()
    toxic = np.array([row["toxic"] for row in known], float)
    if not 0 < toxic.sum() < len(toxic):
        own = np.flatnonzero(voters(np.zeros(1 << BITS)))
        return own, np.full(len(own), 3.0), -2.0
    own = [np.frombuffer(row["numbers"], "<i4") for row in known]
    z = association(own, toxic)
    table = voters(z)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            patterns, count = np.unique(votes_of(*features(batch["text"]), table, batch.num_rows), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.int32()), pa.array(count, pa.int64())], names=["votes", "n"])

    # At most 2**VOTERS rows, whatever the corpus.
    seen = documents.select("text").mapInArrow(vote, "votes int, n bigint").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    votes = np.sum([votes_of(*part, table, len(own)) for part in parts(own)], axis=0)
    model = LabelModel(np.array([r["votes"] for r in seen]), np.array([r["n"] for r in seen], float), votes, toxic)
    # The annotator is one more voter, right in 97 of 100 cases.
    odds = np.log(np.clip(model.posterior(votes), 1e-9, 1) / np.clip(1 - model.posterior(votes), 1e-9, 1)) + np.where(toxic > 0, 1, -1) * np.log(0.97 / 0.03)
    target = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    chosen = np.sort(np.argsort(-np.abs(z))[:terms])
    found = []
    for rows, numbers in parts(own):
        at = np.minimum(np.searchsorted(chosen, numbers), len(chosen) - 1)
        hit = chosen[at] == numbers
        found.append((rows[hit], at[hit]))
    weights, bias = fit_linear(*map(np.concatenate, zip(*found)), target)
    return chosen[: len(weights)], weights, bias


class Classifier:
    """Scores the texts of a batch with a sparse table of feature weights."""

    def __init__(self, chosen: np.ndarray, weights: np.ndarray, bias: float):
        self.bias, self.table = bias, np.zeros(1 << BITS)
        self.table[chosen] = weights

    def __call__(self, column: pa.Array) -> np.ndarray:
        rows, numbers = features(column)
        hit = self.table[numbers] != 0
        rows, numbers = distinct(rows[hit], numbers[hit])
        odds = np.bincount(rows, weights=self.table[numbers], minlength=len(column)) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every document.

    Whole texts are read; a null text scores as an empty one. Nothing but ``text`` enters a score.
    """
    model = train(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(*model)
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(classify(batch["text"]))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    model = train(documents, labels)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(*model)
        for batch in text_slices(batches):
            yield batch.filter(pa.array(classify(batch["text"]) < threshold))

    return documents.mapInArrow(clean, documents.schema)


def held_out():
    """One document in five never trains a model, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; labels of held-out documents are not used."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = score_documents(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
