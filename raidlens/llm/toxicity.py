"""Toxicity by nearest labelled examples under exact cosine of weighted TF-IDF vectors.

Features are words and their beginnings, which also catches inflected forms. Every feature of a text
counts, also in its length. Its TF-IDF weight grows with how much the feature's frequency differs between
the labels, since a few insults would vanish among hundreds of plain words. Every example is compared:
features that many examples share meet them in one matrix product for a batch of texts, the others
through postings; the few nearest are then computed again in full precision.
"""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidlens.plans.materialize import write_read
from raidlens.session import fresh_dir

#: Labelled rows to learn from, at most.
MAX_EXAMPLES = 6000
#: Weight of a feature that is as frequent under both labels, where others have their z-score besides.
PLAIN_WEIGHT = 0.1
#: Features named as evidence: the least z-score and the fewest examples.
LEAST_Z, LEAST_SEEN = 4.0, 5
BEGINNINGS = (4, 5)
#: Features with a row in the matrix, texts to multiply at once, and a bound on the product's rounding.
FREQUENT, BATCH, ROUNDING = 1024, 128, 1e-4
NEIGHBOURS = 9
MAX_WORDS = 300_000


def features(word: str) -> list[str]:
    """The word without outer marks, and its first 4 and 5 letters with a star."""
    bare = word.strip(string.punctuation)
    return [bare, *(bare[:n] + "*" for n in BEGINNINGS if len(bare) >= n)] if bare else []


class NearestExamples:
    """Exact nearest neighbours among labelled texts, with votes turned into probabilities."""

    def __init__(self, ids: list, texts: list[str], toxic: list[int]):
        self.ids, self.toxic = ids, np.array(toxic, float)
        self.prior = (self.toxic.sum() + 0.5) / (len(ids) + 1)
        self.number: dict[str, int] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        counts = [self.count(t) for t in texts]
        self.known = len(self.number)
        self.names = list(self.number)
        self.starts = np.cumsum([0, *(len(f) for f, _ in counts)])
        self.features = np.concatenate([np.empty(0, np.int32), *(f for f, _ in counts)]).astype(np.int32)
        rows = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(self.starts))
        seen = np.bincount(self.features, minlength=self.known)
        z = self._z(seen, np.bincount(self.features, self.toxic[rows], self.known))
        self.telling = (z >= LEAST_Z) & (seen >= LEAST_SEEN)
        # The last weight is that of features without examples.
        self.weight = (np.log((len(ids) + 1) / (np.append(seen, 0) + 1)) + 1) * (PLAIN_WEIGHT + np.append(z, 0))
        vectors = [self.vector(*c) for c in counts]
        self.values = np.concatenate([np.empty(0), *(w for _, w in vectors)]).astype(np.float32)

        frequent = np.argsort(-seen, kind="stable")[:FREQUENT]
        self.place = np.full(self.known, -1)
        self.place[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent), len(ids)), np.float32)
        place = self.place[self.features]
        self.matrix[place[place >= 0], rows[place >= 0]] = self.values[place >= 0]
        rare = np.flatnonzero(place < 0)
        rare = rare[np.argsort(self.features[rare], kind="stable")]
        self.posting_rows, self.posting_values = rows[rare], self.values[rare]
        self.posting_starts = np.searchsorted(self.features[rare], np.arange(self.known + 1))

        found = self.search(vectors, range(len(ids)))
        self.slope, self.offset = self._fit(np.array([self.vote(near, bad) for near, bad, _ in found]), self.toxic)

    def _z(self, seen: np.ndarray, bad: np.ndarray) -> np.ndarray:
        """How significantly each feature's document frequency differs between the labels."""
        n, n_bad = len(self.toxic), self.toxic.sum()
        if not 0 < n_bad < n:
            return np.zeros(len(seen))
        p = seen / n
        return np.abs(bad / n_bad - (seen - bad) / (n - n_bad)) / np.sqrt(
            p * (1 - p) * (1 / n_bad + 1 / (n - n_bad)) + 1e-12)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the text's features, ascending, and how often each occurs; new features get new numbers."""
        counts: dict[int, int] = {}
        for word, times in Counter(text.lower().split()).items():
            own = self.words.get(word)
            if own is None:
                own = tuple([self.number.setdefault(f, len(self.number)) for f in features(word)])
                if len(word) <= 64:
                    self.words[word] = own
            for f in own:
                counts[f] = counts.get(f, 0) + times
        f = np.fromiter(counts, np.int64, len(counts))
        order = np.argsort(f)
        return f[order], np.fromiter(counts.values(), float, len(counts))[order]

    def vector(self, f: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features that examples have, with their weights in a vector of length 1 over all features."""
        w = (1 + np.log(times)) * self.weight[np.minimum(f, self.known)]
        old = np.searchsorted(f, self.known)
        return f[:old], w[:old] / np.sqrt(np.sum(np.sort(w) ** 2)) if old else w[:old]

    def search(self, vectors: list[tuple[np.ndarray, np.ndarray]], without: range | None = None) -> list[tuple]:
        """For each vector cosine, label and row of the nearest examples, nearest first; ties go to the lower row.

        ``without`` names one row for each vector that does not count.
        """
        found, query = [], np.zeros(self.known)
        for start in range(0, len(vectors), BATCH):
            batch = vectors[start : start + BATCH]
            left = np.zeros((len(batch), len(self.matrix)), np.float32)
            for i, (f, w) in enumerate(batch):
                place = self.place[f]
                left[i, place[place >= 0]] = w[place >= 0]
            for i, ((f, w), near) in enumerate(zip(batch, left @ self.matrix)):
                first = self.posting_starts[f]
                sizes = self.posting_starts[f + 1] - first
                at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                near = near + np.bincount(self.posting_rows[at], self.posting_values[at] * np.repeat(w, sizes), len(near))
                if without is not None:
                    near[without[start + i]] = 0
                least = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] - ROUNDING if len(near) > NEIGHBOURS else 0
                rows = np.flatnonzero((near > 0) & (near >= least))
                query[f] = w
                spans = [slice(self.starts[r], self.starts[r + 1]) for r in rows]
                near = np.array([query[self.features[s]] @ self.values[s] for s in spans])
                query[f] = 0
                best = np.lexsort((rows, -near))[:NEIGHBOURS]
                found.append((near[best], self.toxic[rows[best]], rows[best]))
        return found

    def vote(self, near: np.ndarray, toxic: np.ndarray) -> float:
        """Labels weighted by nearness; the share of toxic labels counts as one more, weak neighbour."""
        return float((near @ toxic + 0.2 * self.prior) / (near.sum() + 0.2))

    @staticmethod
    def _fit(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
        """Logistic regression of the labels on the votes of all other examples, by Newton steps."""
        x, beta = np.stack([votes, np.ones(len(votes))], 1), np.zeros(2)
        bad = toxic.sum()
        y = np.where(toxic == 1, (bad + 1) / (bad + 2), 1 / (len(toxic) - bad + 2))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            step = np.linalg.solve(hessian, x.T @ (y - p) - 1e-3 * beta)
            beta += np.clip(step, -5, 5)
        return float(beta[0]), float(beta[1])

    def score(self, texts: list[str]) -> list[tuple[float, list, list[str]]]:
        """For each text the probability of being toxic, the nearest examples' ids and its telling features."""
        scored = []
        for start in range(0, len(texts), BATCH):
            if len(self.words) > MAX_WORDS:
                self.words.clear()
                self.number = {f: i for i, f in enumerate(self.names)}
            vectors = [self.vector(*self.count(t)) for t in texts[start : start + BATCH]]
            for (f, _), (near, toxic, rows) in zip(vectors, self.search(vectors)):
                p = 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.vote(near, toxic) + self.offset))))
                scored.append((p, [self.ids[r] for r in rows], sorted(self.names[i] for i in f[self.telling[f]])))
        return scored


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """One row per row of ``docs``: id, ``score`` (0 to 1), ``neighbours`` (example ids), ``evidence`` (features).

    ``labels`` holds ids with 1 for toxic and 0 for clean; null labels are ignored. At most MAX_EXAMPLES
    of them, chosen by a hash of the id, become examples. Null and empty texts and texts that share no
    feature with an example have no neighbours and get the calibrated base rate. Repeated rows score alike.
    Evidence are the text's features that are significantly more frequent under one of the labels.
    """
    spark = docs.sparkSession
    chosen = write_read(labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("toxic"))
                        .orderBy(F.xxhash64(id_col), id_col).limit(MAX_EXAMPLES), fresh_dir(spark, "toxic-labels"))
    examples = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).orderBy(id_col, text_col).collect()
    model = NearestExamples([r[0] for r in examples], [r[1] or "" for r in examples], [r[2] for r in examples])
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for b in batches:
            found = shared.value.score([t or "" for t in b.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([x[0] for x in found], pa.float64()),
                 pa.array([x[1] for x in found], pa.list_(b.schema.field(0).type)),
                 pa.array([x[2] for x in found], pa.list_(pa.string()))],
                names=[id_col, "score", "neighbours", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {kind}, score double, neighbours array<{kind}>, evidence array<string>")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours", "evidence")
