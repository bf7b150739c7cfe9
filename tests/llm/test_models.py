"""Learned operators: exact gradients, held-out accuracy on made-up text, odd rows."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tickvault.llm import language, quality
from tickvault.llm.language import ByteNetwork, identify_languages, padded
from tickvault.llm.mixing import copies, mix_to_targets
from tickvault.llm.quality import AttentionModel, score_quality


def check_gradients(weights, loss, found):
    """Against finite differences; states are kept in 32 bits, hence the tolerance."""
    for name, values in weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), values.shape)
        values[at] += 1e-3
        up = loss()
        values[at] -= 2e-3
        down = loss()
        values[at] += 1e-3
        assert found[name][at] == pytest.approx((up - down) / 2e-3, rel=2e-3, abs=1e-5), name


def test_attention_gradients(monkeypatch):
    monkeypatch.setattr(quality, "DECAY", 0.0)
    model, rng = AttentionModel(9), np.random.default_rng(1)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    x, first, y = rng.standard_normal((7, 9)), np.array([0, 1, 4, 7]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(x, first)[0]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    check_gradients(model.weights, loss, model.gradients(x, first, y))


def test_recurrent_gradients():
    network = ByteNetwork(["a", "b", "c"])
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    text, mine = padded(np.frombuffer(b"hello worlds abcde", np.uint8), np.array([0, 6, 13]), np.array([5, 12, 18]))
    label = np.array([0, 2, 1])

    def loss():
        return -(np.log(network.positions(text, mine)[0][np.arange(3), :, label]) * mine).sum() / mine.sum()

    check_gradients(network.weights, loss, network.gradients(text, mine, label))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up good and shouted texts from two invented word stocks; every fourth row is not learned from."""
    rows = []
    for i in range(240):
        text = prose(i, 30 + i % 70, 300).replace("w", "strand" if i % 3 else "oueau")
        rows.append((i, text if i % 2 else text.upper().replace(" ", "!! "), i % 2, "xx" if i % 3 else "yy"))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, lang string")


def test_quality_on_held_out_rows(labelled, documents, no_documents):
    labels = labelled.where("doc_id % 4 <> 2").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(labelled, labelled, labels).where("doc_id % 4 = 2")
    assert scored.where("(score >= 0.7) = (quality = 1)").count() >= 57
    odd = score_quality(documents, labelled, labels)
    assert odd.columns == documents.columns
    assert odd.where("score between 0 and 1").count() == documents.count()
    assert score_quality(no_documents, labelled, labels.limit(0)).count() == 0


def test_language_on_held_out_rows(labelled, documents, no_documents, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 80)
    labels = labelled.where("doc_id % 4 <> 2").select("doc_id", F.col("lang").alias("label"))
    found = identify_languages(labelled, labelled, labels).join(labelled.select("doc_id", "lang"), "doc_id")
    assert found.where("doc_id % 4 = 2 and lang = lang_pred").count() >= 57
    rows = {r.doc_id: r for r in identify_languages(documents, labelled, labels).collect()}
    assert len(rows) == documents.count()
    assert {k for k, r in rows.items() if r.lang_pred == "und"} == {18, 21, 24}  # null, empty and blank
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert identify_languages(no_documents, labelled, labels.limit(0)).count() == 0


def test_signs_beyond_ascii_are_no_letters(spark, labelled):
    labels = labelled.select("doc_id", F.col("lang").alias("label"))
    signs = spark.createDataFrame([(1, "“…” 12"), (2, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in identify_languages(signs, labelled, labels, sample=5).orderBy("doc_id").collect()] == [True, False]


@pytest.mark.parametrize("keep_all", [False, True])
def test_mixing_meets_shares(labelled, keep_all):
    labels = labelled.select("doc_id", F.col("lang").alias("label"))
    mixed = mix_to_targets(labelled, labelled, labels, {"xx": 1.0, "yy": 3.0, "unknown": 5.0}, keep_all)
    r = mixed.agg(*[F.sum(F.col("rate") * F.col("n_words") * F.col("posterior")[i]).alias(f"d{i}") for i in range(2)],
                  F.min("rate").alias("least"), F.sum("n_words").alias("n")).first()
    assert r.d1 / (r.d0 + r.d1) == pytest.approx(0.75, abs=0.002)
    assert r.least >= (1 if keep_all else 0)
    assert keep_all or r.d0 + r.d1 == pytest.approx(r.n, rel=0.002)


def test_mixing_meets_shares_of_tokens(labelled):
    """The two word stocks differ in tokens per word, so shares of words would miss."""
    from tokenizers import Tokenizer
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    labels, tokenizer = labelled.select("doc_id", F.col("lang").alias("label")), Tokenizer.from_str(definition)
    rows = mix_to_targets(labelled, labelled, labels, {"xx": 1.0, "yy": 1.0}, tokenizer_json=definition).collect()
    sizes = [len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in rows]
    assert [r.n_tokens for r in rows] == sizes
    total = sum(r.rate * n * np.array(r.posterior) for r, n in zip(rows, sizes))
    assert total[0] / total.sum() == pytest.approx(0.5, abs=0.002)
    by_word = sum(r.rate * r.n_words * np.array(r.posterior) for r in rows)
    assert abs(by_word[0] / by_word.sum() - 0.5) > 0.01


def test_copies_average_to_the_rate(spark):
    n = spark.range(20000).select(copies(F.lit(1.3), F.col("id")).alias("n"))
    assert n.agg(F.avg("n")).first()[0] == pytest.approx(1.3, abs=0.02)


def test_mixing_odd_rows(documents, no_documents, labelled):
    labels = labelled.select("doc_id", F.col("lang").alias("label"))
    assert mix_to_targets(documents, labelled, labels, {"xx": 1.0}).where("rate >= 0").count() == documents.count()
    assert mix_to_targets(no_documents, labelled, labels, {"xx": 1.0}).count() == 0
    assert mix_to_targets(documents, labelled, labels.limit(0), {"xx": 1.0}).where("rate = 1").count() == documents.count()
