"""Scoring texts with a log-bilinear language model.

Tokens are words with A-Z in lower case, and one end per text. The most
frequent words are units of their own; every other word belongs to a class, by
its last two bytes. The number of units grows with the cube root of the
corpus, up to what a task can hold. The model predicts the next unit from the
two before it: their vectors, each through a matrix of its place, sum to a
predicted vector, whose product with the vectors of all units gives the scores.

Training reads every text that is not held out. Each Spark task passes over its
own part in numpy, by noise-contrastive estimation, starting from the model
that the pass before left; the parts' models are then averaged by their tokens.

As a score is a sum over the two places, its exponential is a product, and one
matrix product gives the normaliser of every context. So the probabilities of
all units after a context add up to 1. Within a class, words share its
probability by their smoothed counts.

Counts of words cover all training texts and stay distributed. Frequent words'
counts travel to the tasks as a table of bounded size; the others' are joined.

A NULL text counts as empty and has one token, its end. Repeated rows are
scored alike. An empty table gives no rows. Without training texts every unit
is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import TextSlice, Words, find_words, text_slices, word_hashes
from starmart.sources.storage import fresh_folder

LEAST_UNITS = 128
MOST_UNITS = 2048
"""Units at most: a task holds three tables of this size squared (4 bytes an entry)."""
END_HASH = 0
FREQUENT = 250_000
"""Words at most whose counts each task holds in memory (16 bytes each)."""
DIMENSIONS = 24
PASSES = 2
NOISE = 32
"""Units that each batch of tokens is told apart from."""
PART_BYTES = 2 << 20
"""Bytes of texts that a task works on at once."""
_FIXED = 1_000_000
"""Parameters are averaged as whole millionths, so that the order of the sum does not matter."""


@dataclass
class Units:
    """How words map to units: own words first, then classes, then the end of a text."""

    count: int
    own: np.ndarray
    """Hashes of the words with units of their own, sorted."""

    @property
    def end(self) -> int:
        return self.count - 1

    @property
    def classes(self) -> int:
        return self.count - 1 - len(self.own)

    def of_words(self, part: TextSlice, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The unit of every word of a slice."""
        units = len(self.own) + word_endings(part, words) % self.classes
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
            known = self.own[at] == hashes
            units[known] = at[known]
        return units


def word_endings(part: TextSlice, words: Words) -> np.ndarray:
    """A number for the last two bytes of every word, by which rare words are put into classes."""
    last = part.data[words.ends - 1].astype(np.int64)
    return last * 31 + part.data[np.maximum(words.starts, words.ends - 2)].astype(np.int64) * 17


def unit_count(tokens: int) -> int:
    """Units for a corpus of so many tokens."""
    return int(np.clip(2 * round(tokens ** (1 / 3)), LEAST_UNITS, MOST_UNITS))


def _with_ends(values: np.ndarray, words: Words, end: int) -> np.ndarray:
    """The values of each text's words, followed by one for its end."""
    return np.insert(values, words.first_word[1:], end)


def _contexts(units: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first unit before each one. Before a text's first word stand two ends."""
    one = np.concatenate(([end], units[:-1]))
    two = np.concatenate(([end, end], units[:-2]))[: len(units)]
    return np.where(one == end, end, two), one


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in ``text``: its hash, its ending and the count ``n``. The end of a text has hash 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), 4 * PART_BYTES):
                words = find_words(part)
                hashes = word_hashes(part, words)
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({
                    "word": np.append(found.view(np.int64), END_HASH),
                    "ending": np.append(word_endings(part, words)[first], -1).astype(np.int32),
                    "n": np.append(n, part.count).astype(np.int64),
                })

    return texts.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, endings and counts of the most frequent words, sorted by hash; ``most`` words at most."""
    level = F.floor(F.log2("n") * 8)
    words = counts.where(F.col("word") != END_HASH)
    levels = sorted(((r["level"], r["count"]) for r in words.groupBy(level.alias("level")).count().collect()), reverse=True)
    sizes = np.cumsum([n for _, n in levels])
    taken = int(np.searchsorted(sizes, most, side="right"))
    table = words.where(level >= levels[taken - 1][0] if taken else F.lit(False)).toArrow()
    hashes = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table.column("ending").to_numpy()[order].astype(np.int64), table.column("n").to_numpy()[order]


class Model:
    """Vectors of units as contexts and as predictions, a matrix for each of the two places, and a bias for each unit."""

    def __init__(self, values: list[np.ndarray]):
        self.values = values

    @classmethod
    def fresh(cls, noise: np.ndarray, seed: int = 7) -> Model:
        """A model that predicts every unit by how frequent it is."""
        rng = np.random.default_rng(seed)
        vectors, outputs = (rng.normal(0, 0.1, (len(noise), DIMENSIONS)).astype(np.float32) for _ in range(2))
        places = np.stack([np.eye(DIMENSIONS, dtype=np.float32)] * 2) * np.float32(0.5)
        return cls([vectors, outputs, places, np.log(noise).astype(np.float32)])

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values])

    def with_flat(self, flat: np.ndarray) -> Model:
        ends = np.cumsum([v.size for v in self.values])[:-1]
        return Model([part.reshape(v.shape).astype(np.float32) for part, v in zip(np.split(flat, ends), self.values, strict=True)])

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural logarithms: the score that a unit gets from each unit two and one places before it, and each context's normaliser."""
        vectors, outputs, places, bias = (v.astype(np.float64) for v in self.values)
        two = vectors @ places[0] @ outputs.T
        one = vectors @ places[1] @ outputs.T + bias
        top_two, top_one = two.max(axis=1, keepdims=True), one.max(axis=1, keepdims=True)
        total = np.log(np.exp(two - top_two) @ np.exp(one - top_one).T) + top_two + top_one.T
        return two.astype(np.float32), one.astype(np.float32), total.astype(np.float32)


def _summed_by(units: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of the rows of ``values`` that belong to each unit."""
    columns = np.ascontiguousarray(values.T, dtype=np.float64)
    return np.stack([np.bincount(units, column, count) for column in columns], axis=1)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    """In place. A score far below 0 overflows to a chance of 0."""
    with np.errstate(over="ignore"):
        np.exp(np.negative(scores, out=scores), out=scores)
    scores += 1
    return np.reciprocal(scores, out=scores)


class Trainer:
    """Noise-contrastive steps on a model of its own, which starts as a copy."""

    def __init__(self, model: Model, noise: np.ndarray, batch: int, rate: float, seed: int):
        self.values = [v.copy() for v in model.values]
        self.squares = [np.full(v.shape, 1e-4, np.float32) for v in self.values]
        self.noise_ends = np.cumsum(noise)
        self.log_noise = np.log(noise * NOISE).astype(np.float32)
        self.batch, self.rate = batch, rate
        self.rng = np.random.default_rng(seed)

    def learn(self, two: np.ndarray, one: np.ndarray, unit: np.ndarray) -> None:
        """One pass over tokens and the two units before each, in random order."""
        order = self.rng.permutation(len(unit))
        for start in range(0, len(unit), self.batch):
            some = order[start : start + self.batch]
            self._step(two[some], one[some], unit[some])

    def _step(self, two: np.ndarray, one: np.ndarray, real: np.ndarray) -> None:
        vectors, outputs, places, bias = self.values
        count = len(bias)
        drawn = np.minimum(np.searchsorted(self.noise_ends, self.rng.random(NOISE) * self.noise_ends[-1]), count - 1)
        # Fewer units than tokens: each unit goes through the matrices once.
        predicted = (vectors @ places[0]).take(two, axis=0)
        predicted += (vectors @ places[1]).take(one, axis=0)
        real_out, noise_out = outputs.take(real, axis=0), outputs[drawn]
        real_score = np.einsum("ij,ij->i", predicted, real_out) + (bias - self.log_noise)[real]
        noise_score = predicted @ noise_out.T
        noise_score += (bias - self.log_noise)[drawn]
        real_error, noise_error = _sigmoid(real_score) - 1, _sigmoid(noise_score)
        real_out *= real_error[:, None]
        to_predicted = noise_error @ noise_out
        to_predicted += real_out
        from_two, from_one = (_summed_by(units, to_predicted, count).astype(np.float32) for units in (two, one))
        to_outputs = _summed_by(real, real_error[:, None] * predicted, count)
        np.add.at(to_outputs, drawn, noise_error.T @ predicted)
        to_bias = np.bincount(real, real_error, count) + np.bincount(drawn, noise_error.sum(axis=0), count)
        self._update(0, from_two @ places[0].T + from_one @ places[1].T)
        self._update(1, to_outputs)
        self._update(2, np.stack((vectors.T @ from_two, vectors.T @ from_one)))
        self._update(3, to_bias)

    def _update(self, which: int, grads: np.ndarray) -> None:
        grads = (grads / self.batch).astype(np.float32)
        self.squares[which] += grads * grads
        self.values[which] -= np.float32(self.rate) * grads / np.sqrt(self.squares[which])


def train_model(texts: DataFrame, units: Units, unit_counts: np.ndarray) -> Model:
    """A model trained on all texts, each part of them in its own task."""
    total = int(unit_counts.sum())
    noise = (unit_counts + 1) / (total + units.count)
    model = Model.fresh(noise)
    batch = int(np.clip(total // 4000, 128, 4096))
    for turn in range(PASSES if total else 0):
        shared = texts.sparkSession.sparkContext.broadcast((model.values, units.count, units.own, noise))

        def train(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            values, count, own, noise = shared.value
            units = Units(count, own)
            trainer, tokens = Trainer(Model(values), noise, batch, 0.1 / (1 + turn), turn), 0
            for rows in batches:
                for part in text_slices(rows.column("text"), PART_BYTES):
                    words = find_words(part)
                    sequence = _with_ends(units.of_words(part, words, word_hashes(part, words)), words, units.end)
                    trainer.learn(*_contexts(sequence, units.end), sequence)
                    tokens += len(sequence)
            if tokens:
                flat = Model(trainer.values).flat()
                yield pa.record_batch({
                    "at": np.arange(len(flat), dtype=np.int32), "value": np.rint(flat.astype(np.float64) * _FIXED).astype(np.int64),
                    "weight": np.full(len(flat), tokens, dtype=np.int64),
                })

        trained = texts.select("text").mapInArrow(train, "at int, value long, weight long")
        mean = F.sum(F.col("value").cast("decimal(20,0)") * F.col("weight").cast("decimal(18,0)")).cast("double") / F.sum("weight") / _FIXED
        found = trained.groupBy("at").agg(mean.alias("value")).toArrow()
        flat = np.zeros(found.num_rows)
        flat[found.column("at").to_numpy()] = found.column("value").to_numpy()
        model = model.with_flat(flat)
    return model


def _by_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums over the values between each two edges."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return sums[edges[1:]] - sums[edges[:-1]]


def score_texts(docs: DataFrame, held_out: int = 2, folds: int = 7) -> DataFrame:
    """Log10 probability of every text, by the model and by plain smoothed word counts.

    Texts whose ``crc32(doc_id)`` leaves the remainder ``held_out`` are not
    learned from. ``base_score`` adds ``log10((c + 1) / (N + V + 1))`` over the
    tokens, for a token seen ``c`` times, ``N`` tokens and ``V`` different ones.
    """
    spark = docs.sparkSession
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds)) == held_out
    texts = docs.select("doc_id", "text", fold.alias("held_out"))
    learned = texts.where("not held_out")
    counts_path = fresh_folder(spark, "word-counts")
    count_words(learned).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    totals = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == END_HASH, F.col("n")))).first()
    tokens, kinds, ends = (v or 0 for v in totals)

    known, endings, known_n = frequent_words(counts, FREQUENT)
    size = unit_count(tokens)
    owners = np.sort(np.lexsort((known, -known_n))[: size - 1 - size // 4])
    units = Units(size, known[owners])
    class_n, class_kinds = np.zeros(units.classes), np.zeros(units.classes)
    for r in counts.where(F.col("word") != END_HASH).groupBy(F.pmod("ending", F.lit(units.classes)).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        class_n[r["class"]], class_kinds[r["class"]] = r["n"], r["v"]
    np.subtract.at(class_n, endings[owners] % units.classes, known_n[owners])
    np.subtract.at(class_kinds, endings[owners] % units.classes, 1)
    model = train_model(learned, units, np.concatenate((known_n[owners], class_n, [ends])))
    # A word of a class has the class's probability times (c + 1) / (class count + class words + 1).
    share = np.concatenate((np.zeros(len(owners)), np.log10(class_n + class_kinds + 1), [0.0]))
    shared = spark.sparkContext.broadcast((units.count, units.own, model.tables(), share, known, np.log10(known_n + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, own, (from_two, from_one, total), share, known, known_log = shared.value
        units = Units(count, own)
        for batch in batches:
            for part in text_slices(batch.column("text"), PART_BYTES):
                words = find_words(part)
                hashes = word_hashes(part, words)
                unit = units.of_words(part, words, hashes)
                hit, logs = np.zeros(len(hashes), bool), np.zeros(len(hashes))
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    hit = known[at] == hashes
                    logs = np.where(hit, known_log[at], 0.0)
                sequence = _with_ends(unit, words, units.end)
                two, one = _contexts(sequence, units.end)
                chance = (from_two[two, sequence] + from_one[one, sequence] - total[two, one]) / np.log(10)
                rare = np.flatnonzero(~hit)
                rows = batch.slice(part.first, part.count)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "held_out": rows.column("held_out"),
                    "n_words": words.per_text.astype(np.int64),
                    "n_frequent": np.diff(np.searchsorted(np.flatnonzero(hit), words.first_word)).astype(np.int64),
                    "frequent_log": _by_text(logs, words.first_word),
                    "unit_score": _by_text(chance, words.first_word + np.arange(part.count + 1)) + _by_text(np.where(unit >= len(units.own), logs - share[unit], 0.0), words.first_word),
                    "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.first_word).astype(np.int32)), pa.array(hashes[rare].view(np.int64))),
                })

    scored_path = fresh_folder(spark, "text-scores")
    columns = "doc_id long, held_out boolean, n_words long, n_frequent long, frequent_log double, unit_score double, rare array<long>"
    texts.mapInArrow(score, columns).withColumn("row", F.monotonically_increasing_id()).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    # A rare word that is unknown adds log10(0 + 1) = 0, so only known ones need to be found.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    found = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    n_tokens = F.col("n_words") + 1
    zero = F.lit(0)
    rare_log = F.coalesce("rare_log", zero)
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", zero) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + rare_log + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("unit_score") + rare_log).alias("score"),
    )
