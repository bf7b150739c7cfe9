"""The pipeline's stages on odd documents made up for these tests: nulls, repeated rows, clashing columns, no labels."""

import pytest
from pyspark.sql import functions as F
from tests.llm.conftest import prose
from tickvault.llm.language import identify_languages
from tickvault.llm.mixing import mix_to_targets
from tickvault.llm.quality import score_quality

CLASHING = ["score", "rate", "copy", "posterior", "n_tokens", "quality_score", "component_id", "n_hit", "n"]


@pytest.fixture(scope="module")
def docs(spark):
    item = prose(50, 12)
    texts = {1: prose(1, 80), 2: prose(1, 80), 3: f"{prose(3, 40)} {item} {prose(4, 40)}", 4: prose(5, 90), 5: None, 6: "", 7: "two words"}
    rows = [(i, t) for i, t in texts.items()] + [(4, texts[4]), (5, None), (None, texts[4] + " more"), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(f"own {c}") for c in CLASHING})


@pytest.fixture(params=["labelled", "unlabelled"])
def root(request, spark, docs, scratch):
    labels = [(1, 1, 0), (4, 1, 0), (7, 1, 0)] if request.param == "labelled" else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    lang = F.when(F.lit(bool(labels)), "en")
    docs.withColumn("lang", lang).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", prose(50, 12))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_models_without_labels(docs):
    labels = docs.select("doc_id", F.lit("x").alias("label")).limit(0)
    n = docs.count()
    assert identify_languages(docs, docs, labels).where("lang_pred = 'und' and score = 0").count() == n
    assert mix_to_targets(docs, docs, labels, {"x": 1.0}).where("rate = 1 and size(posterior) = 0").count() == n
    assert score_quality(docs, docs, labels.select("doc_id", F.lit(1).alias("label"))).where("score = 0.5").count() == n
