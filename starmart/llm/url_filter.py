"""Judging URLs by rules and, beyond them, by character language models.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. URLs that rules accept and
URLs that they reject train two variable-order Markov models over characters
(contexts of three, smoothed by the shorter ones). Any other URL is judged by
the difference of its log-likelihoods per character, against a threshold that
is calibrated on labelled URLs held out from training.

All labelled URLs count. The models are tables of fixed size, because
characters fall into 40 classes. A NULL URL, or one without ``://``, has an
empty host and path and no rule; an empty text scores 0. Without labelled URLs
every score is 0 and everything is allowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_arrays import TextSlice, text_slices

#: Site rules: host and path start, and the verdict.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
CLASSES = 40
CONTEXT = 3
HELD_OUT = 5
"""One labelled URL in this many is kept from training, to calibrate the threshold."""

_MARKS = "/.-_?=&#%:~+"
_CLASS_OF = np.full(256, 39, dtype=np.int64)
_CLASS_OF[ord("a") : ord("z") + 1] = _CLASS_OF[ord("A") : ord("Z") + 1] = np.arange(26)
_CLASS_OF[ord("0") : ord("9") + 1] = 26
_CLASS_OF[[ord(c) for c in _MARKS]] = 27 + np.arange(len(_MARKS))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]] = SITE_RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _context_codes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For each character, its code together with the three before it, and its text's number.

    Characters before the start of a text count as the last class.
    """
    length = np.diff(part.offsets)
    text_of = np.repeat(np.arange(part.count), length)
    place = np.arange(len(part.data)) - np.repeat(part.offsets[:-1], length)
    symbols = _CLASS_OF[part.data]
    codes = symbols.copy()
    for back in range(1, CONTEXT + 1):
        earlier = np.full(len(symbols), CLASSES - 1, dtype=np.int64)
        earlier[back:] = symbols[:-back] if back < len(symbols) + 1 else []
        earlier[place < back] = CLASSES - 1
        codes += earlier * CLASSES**back
    return codes, text_of


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(np.int64)
        for part in text_slices(batch.column("url")):
            codes, text_of = _context_codes(part)
            keys, n = np.unique(codes * 2 + accepted[part.first + text_of], return_counts=True)
            yield pa.record_batch({"code": keys // 2, "accepted": keys % 2, "n": n.astype(np.int64)})


def _probabilities(counts: np.ndarray) -> np.ndarray:
    """Smoothed chances of a character after its context: each order falls back to the next shorter one.

    The weight of the shorter context is the number of different characters seen after the longer one.
    """
    chance = np.full(CLASSES, 1 / CLASSES)
    for order in range(CONTEXT + 1):
        seen = counts.reshape(-1, CLASSES ** (order + 1)).sum(axis=0).reshape(-1, CLASSES)
        kinds = (seen > 0).sum(axis=1, keepdims=True)
        total = seen.sum(axis=1, keepdims=True)
        shorter = np.tile(chance.reshape(-1, CLASSES), (max(1, len(seen) // max(1, chance.size // CLASSES)), 1))
        chance = np.where(total > 0, (seen + kinds * shorter) / np.maximum(total + kinds, 1), shorter)
    return chance.ravel()


def train_ratio(labelled: DataFrame) -> np.ndarray:
    """Log of accepted over rejected probability for every character in every context.

    ``labelled`` has ``url`` and the boolean ``accepted``. The table has 40 to
    the power of 4 entries, whatever the size of the input.
    """
    rows = labelled.mapInArrow(_count_codes, "code long, accepted long, n long")
    table = rows.groupBy("code", "accepted").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, CLASSES ** (CONTEXT + 1)))
    counts[table["accepted"].to_numpy(np.int64), table["code"].to_numpy(np.int64)] = table["n"].to_numpy(np.float64)
    if not counts.sum(axis=1).all():
        return np.zeros(CLASSES ** (CONTEXT + 1), dtype=np.float32)
    return (np.log(_probabilities(counts[1])) - np.log(_probabilities(counts[0]))).astype(np.float32)


def score_urls(urls: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Adds ``score``, the mean log ratio per character, to rows with a ``url``."""
    shared = urls.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for part in text_slices(batch.column("url")):
                codes, text_of = _context_codes(part)
                sums = np.bincount(text_of, weights=table[codes], minlength=part.count)
                scores[part.first : part.first + part.count] = sums / np.maximum(1, np.diff(part.offsets))
            yield batch.append_column("score", pa.array(scores))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(score, f"{kinds}, score double")


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates held-out accepted from rejected URLs (least sum of the two error rates)."""
    cell = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.round(F.col("score") * 100))).cast("int")
    bins = scored.groupBy(cell.alias("cell"), "accepted").count().collect()
    tally = np.zeros((2, 2001))
    for row in bins:
        tally[int(row["accepted"]), row["cell"] + 1000] += row["count"]
    if not tally.sum(axis=1).all():
        return 0.0
    rejected, accepted = tally / tally.sum(axis=1, keepdims=True)
    errors = np.concatenate(([0.0], np.cumsum(accepted))) + 1 - np.concatenate(([0.0], np.cumsum(rejected)))
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return (float(best[len(best) // 2]) - 1000 - 0.5) / 100


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = SITE_RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL, with its model score and the threshold."""
    rules = tuple(rules)
    urls = pages.select("page_id", F.coalesce(F.col("url"), F.lit("")).alias("url"))
    parted = urls.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parted.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where("found is not null").select("url", (F.col("found.verdict") == "allow").alias("accepted"))
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    ratio = train_ratio(labelled.where(~held))
    threshold = calibrated_threshold(score_urls(labelled.where(held), ratio))
    scored = score_urls(ruled.select("page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled")), ratio)
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score", F.lit(threshold).alias("threshold"))
