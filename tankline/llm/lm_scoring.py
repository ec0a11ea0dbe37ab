"""Log probabilities of documents under a log-bilinear language model.

The model predicts each word class from the two classes before it: the context vector is a
sum of word vectors, each weighted by its position, and the score of a class is its product
with the class's own vector plus a bias.  Frequent words are classes of their own; all others
fall into groups by their ending and share out the group's probability by their counts.

Training is noise-contrastive: true next classes are told from classes drawn by frequency, so
no sum over the vocabulary is needed.  Every task trains on all of its documents, and the
models are averaged in a tree.  For scoring, the exponential of a sum of two products
factorises, so one matrix product gives the normaliser of every context at once.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.llm.tables import id_and_text, read_table, text_bytes, written

#: Words with a class of their own, and groups for all other words.
OWN_CLASSES = 1536
GROUPS = 256
#: Words whose counts every worker holds; the counts of rarer words are joined.
FREQUENT_WORDS = 200_000
#: Different words that a task counts before it passes its counts on.
COUNTED_WORDS = 500_000
DIMENSIONS = 24
BATCH = 2048
NOISE = 64
NOISE_RATIO = 10.0
RATE = 0.15
#: The token after the last word of every document; no word is empty.
END = b""


def held_out() -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def tokens_of(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased, separated by ASCII white space, and the end token."""
    return [*text.lower().split(), END]


def group_of(word: bytes) -> int:
    return crc32(word[-3:]) % GROUPS


def count_words(docs: DataFrame) -> DataFrame:
    """`word` and `n` over all documents, end tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in text_bytes(batch.column("text")):
                counts.update(tokens_of(text))
                if len(counts) > COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """What every worker knows of the training words."""

    total: int
    distinct: int
    own: int  # words with a class of their own
    words: dict[bytes, int]  # frequent words, numbered by falling count
    counts: np.ndarray
    group_mass: np.ndarray  # per group, counts plus a half for each word and for an unseen one

    @property
    def classes(self) -> np.ndarray:
        """The class of each frequent word, and a last entry that stands for number -1."""
        out = np.arange(len(self.words) + 1)
        out[self.own : -1] = [self.own + group_of(w) for w in list(self.words)[self.own :]]
        out[-1] = 0
        return out

    @property
    def end_class(self) -> int:
        """The class of the end token, which is also the context of a text's first words."""
        number = self.words.get(END, self.own)
        return number if number < self.own else self.own + group_of(END)

    @property
    def base(self) -> np.ndarray:
        """log10 of each frequent word's smoothed share of all tokens."""
        return np.log10((self.counts + 0.5) / self.mass)

    @property
    def mass(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)

    def numbers(self, tokens: list[bytes]) -> np.ndarray:
        """Each token's number, or -1 for words that are not frequent."""
        return np.fromiter(map(self.words.get, tokens, (-1,) * len(tokens)), np.int64, len(tokens))

    def class_shares(self) -> np.ndarray:
        shares = np.concatenate([self.counts[: self.own] + 0.5, self.group_mass])
        return shares / shares.sum()


def most_frequent(vocabulary: DataFrame, words: int) -> DataFrame:
    """The most frequent of all words, at most `words`; of equally frequent ones all or none.

    How many words have each count, a far smaller table, tells the least count to keep, so
    only words that are kept are ever brought together.
    """
    per_count = vocabulary.groupBy("n").agg(F.count("n").alias("held"))
    held = F.sum("held").over(Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0))
    least = per_count.withColumn("held", held).where(F.col("held") <= words).agg(F.min("n")).first()[0]
    return vocabulary.where(F.col("n") >= least) if least is not None else vocabulary.where("false")


def build_lexicon(vocabulary: DataFrame, own_classes: int, frequent_words: int) -> Lexicon:
    """Totals, frequent words and group masses of a table of word counts."""
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = most_frequent(vocabulary, frequent_words).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words = {w: i for i, w in enumerate(frequent.column("word").to_pylist())}
    counts = frequent.column("n").to_numpy().astype(float)
    mass = np.full(GROUPS, 0.5)
    group = F.crc32(F.expr("substring(word, -3, 3)")) % GROUPS
    for row in vocabulary.groupBy(group.alias("g")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[row["g"]] += row["mass"]
    own = min(own_classes, len(words))
    for word in list(words)[:own]:
        mass[group_of(word)] -= counts[words[word]] + 0.5
    return Lexicon(total, distinct, own, words, counts, np.maximum(mass, 0.5))


class LogBilinear:
    """Vectors and biases of the model, with their sums of squared gradients."""

    def __init__(self, shares: np.ndarray):
        rng = np.random.default_rng(7)
        n = len(shares)
        self.noise = shares
        self.parts = {
            "context": rng.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32),
            "target": rng.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32),
            "position": np.ones((2, DIMENSIONS), dtype=np.float32),
            "bias": np.log(shares).astype(np.float32),
        }
        self.squares = {k: np.ones(v.shape, dtype=np.float32) for k, v in self.parts.items()}

    def _step(self, name: str, rows: np.ndarray | slice, gradient: np.ndarray) -> None:
        self.squares[name][rows] += gradient**2
        self.parts[name][rows] += RATE * gradient / np.sqrt(self.squares[name][rows])

    def _scatter(self, name: str, at: np.ndarray, gradient: np.ndarray) -> None:
        """One step for rows that may occur many times."""
        order = np.argsort(at, kind="stable")
        rows = at[order]
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        self._step(name, rows[first], np.add.reduceat(gradient[order], first, axis=0))

    def train(self, before2: np.ndarray, before1: np.ndarray, word: np.ndarray, drawn: np.ndarray) -> None:
        """One noise-contrastive step on a batch; all its tokens share the `drawn` noise classes."""
        p, near, far = self.parts, self.parts["context"][before1], self.parts["context"][before2]
        query = near * p["position"][0] + far * p["position"][1]
        log_noise = np.log(NOISE_RATIO * self.noise).astype(np.float32)
        true = np.einsum("ij,ij->i", query, p["target"][word]) + p["bias"][word] - log_noise[word]
        false = query @ p["target"][drawn].T + (p["bias"] - log_noise)[drawn]
        up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
        down = -np.float32(NOISE_RATIO / len(drawn)) / (1 + np.exp(np.clip(-false, -30, 30)))
        change = up[:, None] * p["target"][word] + down @ p["target"][drawn]
        both = np.concatenate([word, drawn])
        self._scatter("target", both, np.concatenate([up[:, None] * query, down.T @ query]))
        self._scatter("bias", both, np.concatenate([up, down.sum(axis=0)]))
        contexts = np.concatenate([change * p["position"][0], change * p["position"][1]])
        self._scatter("context", np.concatenate([before1, before2]), contexts)
        self._step("position", slice(None), np.stack([(change * near).sum(axis=0), (change * far).sum(axis=0)]))


def class_sequence(lexicon: Lexicon, classes: np.ndarray, tokens: list[bytes], numbers: np.ndarray) -> np.ndarray:
    """The class of every token."""
    out = classes[numbers]
    rare = np.flatnonzero(numbers < 0)
    out[rare] = [lexicon.own + group_of(tokens[i]) for i in rare.tolist()]
    return out


def train_model(docs: DataFrame, lexicon: Lexicon) -> LogBilinear:
    """A model trained on every token of `docs`, averaged over the tasks by their tokens."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value, 0
        classes, end = known.classes, known.end_class
        model = LogBilinear(known.class_shares())
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = [tokens_of(text) for text in text_bytes(batch.column("text").slice(at, 500))]
                tokens = list(chain.from_iterable(texts))
                row = class_sequence(known, classes, tokens, known.numbers(tokens))
                # Every text follows two end tokens, as in scoring: its predecessor's and one that is context only.
                starts = np.cumsum([0, *map(len, texts[:-1])])
                words = np.arange(len(tokens)) + np.repeat(np.arange(len(texts)), [len(t) for t in texts]) + 2
                row = np.concatenate([[end], np.insert(row, starts, end)])
                for first in range(0, len(words), BATCH):
                    part = words[first : first + BATCH]
                    drawn = rng.choice(len(model.noise), NOISE, p=model.noise)
                    model.train(row[part - 2], row[part - 1], row[part], drawn)
                seen += len(tokens)
        weighted = {k: v * np.float64(seen) for k, v in model.parts.items()}
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((seen, weighted))], pa.binary())], names=["model"])

    def add(a: bytes, b: bytes) -> bytes:
        (n, x), (m, y) = pickle.loads(a), pickle.loads(b)
        return pickle.dumps((n + m, {k: x[k] + y[k] for k in x}))

    trained = docs.select("text").mapInArrow(run, "model binary").rdd.map(lambda row: bytes(row[0]))
    model = LogBilinear(lexicon.class_shares())
    if trained.getNumPartitions():
        seen, parts = pickle.loads(trained.treeReduce(add, depth=3))
        if seen:
            model.parts = {k: (v / seen).astype(np.float32) for k, v in parts.items()}
    return model


@dataclass
class ScoreTables:
    """log10 scores of a class after each neighbour, and the normaliser of each pair of neighbours."""

    near: np.ndarray
    far: np.ndarray
    normaliser: np.ndarray

    @staticmethod
    def of(model: LogBilinear) -> ScoreTables:
        p = {k: v.astype(np.float64) for k, v in model.parts.items()}
        near = (p["context"] * p["position"][0]) @ p["target"].T
        far = (p["context"] * p["position"][1]) @ p["target"].T + p["bias"]
        high_near, high_far = near.max(axis=1), far.max(axis=1)
        sums = np.exp(far - high_far[:, None]) @ np.exp(near - high_near[:, None]).T
        normaliser = np.log(sums) + high_far[:, None] + high_near
        return ScoreTables(*((x / np.log(10)).astype(np.float32) for x in (near, far, normaliser)))

    def log10(self, row: np.ndarray) -> np.ndarray:
        """The probability of every class of `row` from the third on, given the two before it."""
        far, near, word = row[:-2], row[1:-1], row[2:]
        return self.near[near, word] + self.far[far, word] - self.normaliser[far, near]


SCORES = "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, base double, score double, rare array<binary>"


def _score_known(docs: DataFrame, lexicon: Lexicon, tables: ScoreTables) -> DataFrame:
    """Scores without the counts of rare words, which are listed in `rare`."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, tables))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        classes, base, end = known.classes, known.base, known.end_class
        share = np.concatenate([np.zeros(known.own), np.log10(known.mass / known.group_mass)])
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            out: list[tuple] = []
            for text in text_bytes(batch.column("text")):
                tokens = tokens_of(text)
                numbers = known.numbers(tokens)
                sequence = class_sequence(known, classes, tokens, numbers)
                frequent = numbers >= 0
                base_sum = base[numbers[frequent]].sum()
                grouped = sequence >= known.own
                score = model.log10(np.concatenate([[end, end], sequence])).sum(dtype=np.float64)
                score += share[sequence[grouped]].sum() + base[numbers[grouped & frequent]].sum()
                rare = [tokens[i] for i in np.flatnonzero(~frequent).tolist()]
                out.append((row, len(tokens), len(tokens) - len(rare), base_sum, score, rare))
                row += 1
            rows, n_tokens, n_frequent, bases, scores, rare = zip(*out) if out else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), batch.column("doc_id"), batch.column("held_out"),
                 pa.array(n_tokens, pa.int64()), pa.array(n_frequent, pa.int64()), pa.array(bases, pa.float64()),
                 pa.array(scores, pa.float64()), pa.array(rare, pa.list_(pa.binary()))],
                names=[c.split()[0] for c in SCORES.split(", ")],
            )

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(run, SCORES)


def score_documents(
    docs: DataFrame, own_classes: int = OWN_CLASSES, frequent_words: int = FREQUENT_WORDS
) -> DataFrame:
    """Every document's tokens and its log10 probability under a model of the training documents.

    `base_score` is that of independent words with smoothed shares; `score` is the trained
    model's.  A null or empty text is a single end token; documents without an id train the
    model; repeated rows are scored one by one, and further columns are ignored.  Without any
    training document all words are unseen.
    """
    docs = id_and_text(docs)
    training = docs.where(~held_out())
    vocabulary = written(count_words(training), "vocabulary")
    lexicon = build_lexicon(vocabulary, own_classes, frequent_words)
    tables = ScoreTables.of(train_model(training, lexicon))
    scored = written(_score_known(docs, lexicon, tables), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left")
    count = F.coalesce("n", F.lit(0))
    sums = rare.groupBy("row").agg(
        F.sum(F.log10((count + 0.5) / F.lit(lexicon.mass))).alias("rare_base"), F.count("n").alias("n_rare")
    )
    joined = scored.drop("rare").join(sums, "row", "left")
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return joined.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_base).alias("base_score"), (F.col("score") + rare_base).alias("score"),
    )


def document_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document of the corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"))
