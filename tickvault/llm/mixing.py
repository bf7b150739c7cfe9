"""Weight documents so that the expected tokens of soft domains meet target shares."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.adam import Adam
from tickvault.llm.folds import labelled_sample
from tickvault.llm.hashing import FOLD_CASE, NOT_SPACE, words
from tickvault.llm.rows import keyed_text, stored
from tickvault.llm.token_files import WordTokenizer

BUCKETS = 2048
SAMPLE = 3000  # labelled documents that the domain model is fitted on, at most
STEPS, BATCH, RATE = 300, 256, 0.05
ROUNDS, CLOSE = 100, 1e-4


def word_shares(column: pa.Array):
    """Per slice of rows: hashed word counts, damped and scaled to length one, and the number of words."""
    for part in words(column, NOT_SPACE, FOLD_CASE):
        n = len(part.bounds) - 1
        counts = np.bincount(part.rows * BUCKETS + (part.hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=n * BUCKETS)
        x = np.log1p(counts.reshape(n, BUCKETS)).astype(np.float32)
        yield x / np.maximum(1e-6, np.linalg.norm(x, axis=1, keepdims=True)), np.diff(part.bounds)


def posteriors(x: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    energy = x @ weights["by_word"] + weights["bias"]
    energy = np.exp(energy - energy.max(1, keepdims=True, initial=-np.inf))
    return energy / energy.sum(1, keepdims=True)


def fit_domains(texts: pa.Array, labels: list[str], seed: int = 7) -> tuple[list[str], dict[str, np.ndarray]]:
    """A softmax regression on hashed words: domain names and weights."""
    names = sorted(set(labels))
    weights = {"by_word": np.zeros((BUCKETS, len(names)), np.float32), "bias": np.zeros(len(names), np.float32)}
    if not names:
        return names, weights
    x = np.concatenate([x for x, _ in word_shares(texts)])
    target = np.eye(len(names), dtype=np.float32)[np.searchsorted(names, labels)]
    steps, rng = Adam(weights, RATE), np.random.default_rng(seed)
    for _ in range(STEPS):
        own = rng.integers(0, len(x), BATCH)
        error = (posteriors(x[own], weights) - target[own]) / BATCH
        steps.update({"by_word": x[own].T @ error + 1e-5 * weights["by_word"], "bias": error.sum(0)})
    return names, weights


def _rate(history: list[np.ndarray], least: float) -> Column:
    """A document's rate after all gradient steps so far, each projected onto rates of at least ``least``."""
    rate = F.lit(max(1.0, least))
    if not history:
        return rate
    steps = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in history])
    return F.aggregate(steps, rate, lambda r, step: F.greatest(
        F.lit(float(least)), r - F.aggregate(F.zip_with(step, "posterior", lambda s, p: s * p), F.lit(0.0), lambda a, b: a + b)))


def fit_rates(soft: DataFrame, shares: np.ndarray, keep_all: bool) -> Column:
    """Rates over (n_tokens, posterior) whose expected tokens per domain are in proportion to ``shares``.

    Projected gradient on least squares: every round adds up the domains' expected tokens in one
    distributed pass and turns what is missing into one step. Steps are a few numbers that each task
    replays from the start, so no rate is ever stored or collected. Residuals are weighted by the inverse
    of the domains' overlap, which makes the full step safe and rounds few.
    """
    k = len(shares)
    p = [F.col("posterior")[d] for d in range(k)]
    sums = soft.agg(*[F.sum(F.col("n_tokens") * p[a] * p[b]) for a in range(k) for b in range(k)]).first()
    overlap = np.array([x or 0.0 for x in sums]).reshape(k, k)
    present = overlap.sum(1)
    if not present.sum():
        return F.lit(1.0)
    total = (present[shares > 0] / shares[shares > 0]).max() if keep_all else present.sum()
    inverse, history, least, before = np.linalg.pinv(overlap, rcond=1e-9), [], float(keep_all), np.inf
    for _ in range(ROUNDS):
        rate = _rate(history, least)
        now = soft.withColumn("rate", rate).agg(*[F.sum(F.col("rate") * F.col("n_tokens") * x) for x in p]).first()
        missing = shares * total - np.array(now, float)
        if np.abs(missing).max() <= CLOSE * total or np.abs(missing - before).max() <= CLOSE * total:
            break  # met, or as near as rates above their bound can come
        history.append(inverse @ -missing)
        before = missing
    return _rate(history, least)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, labels: DataFrame, shares: dict[str, float], keep_all: bool = False,
                   sample: int = SAMPLE, text: str = "text", tokenizer_json: str | None = None) -> DataFrame:
    """The documents with (n_words, n_tokens, posterior, rate): how often to take each so that domains meet their shares.

    A classifier fitted on at most ``sample`` rows of ``labels`` (doc_id, label) gives every document a
    probability per domain, in the order of the labels' names. Rates are at least 0 and keep the number of tokens as it is; with
    ``keep_all`` they are at least 1, and the total grows instead. Shares are scaled to one over the
    domains that have labels; others can't be met and are left out, and a domain without a share has 0.
    Without labels there are no domains, and every rate is 1.

    ``tokenizer_json`` is the definition of the tokenizer that the token files use, and ``n_tokens`` what a text takes up there,
    its closing id included: languages differ in tokens per word. Without a definition, words count as tokens. Columns of these names are replaced.
    """
    found = labelled_sample(keyed_text(labelled), labels, sample)
    names, weights = fit_domains(found.column("text").combine_chunks(), found.column("label").to_pylist())
    model = docs.sparkSession.sparkContext.broadcast(weights)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint, posterior: array<double>>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [(n, posteriors(x, model.value)) for x, n in word_shares(texts)] or [(np.zeros(0, int), np.zeros((0, len(names))))]
        flat = np.concatenate([p for _, p in parts]).astype(np.float64)
        edges = pa.array(np.arange(len(flat) + 1) * flat.shape[1], pa.int32())
        n_words = n_tokens = np.concatenate([n for n, _ in parts]).astype(np.int64)
        if definition.value and len(texts):
            n_tokens = WordTokenizer.shared(definition.value).count(texts)
        return pa.StructArray.from_arrays([pa.array(n_words), pa.array(n_tokens), pa.ListArray.from_arrays(edges, pa.array(flat.ravel()))],
                                          ["n_words", "n_tokens", "posterior"])

    soft = docs.withColumn("judged", judge(F.col(f"`{text}`").cast("string"))).withColumns(
        {name: F.col(f"judged.{name}") for name in ("n_words", "n_tokens", "posterior")}).drop("judged")
    wanted = np.array([shares.get(n, 0.0) for n in names])
    if not wanted.sum():
        return soft.withColumn("rate", F.lit(1.0))
    soft = stored(soft, "domains")
    return soft.withColumn("rate", fit_rates(soft, wanted / wanted.sum(), keep_all))


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean over keys is the rate: the fraction decides by the key's hash."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")
