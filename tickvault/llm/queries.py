"""Corpus jobs over a folder of Parquet tables, one function (spark, folder) -> DataFrame per published result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.contamination import find_contamination
from tickvault.llm.copies import exact_copies
from tickvault.llm.fingerprints import as_text, likeness, order_minhash, with_next
from tickvault.llm.folds import held_out
from tickvault.llm.jaccard import near_duplicates
from tickvault.llm.language import identify_languages
from tickvault.llm.main_text import extract_main_text
from tickvault.llm.mixing import copies, mix_to_targets
from tickvault.llm.passages import remove_repeated_passages
from tickvault.llm.quality import score_quality
from tickvault.llm.runs import collapse_runs, longest_repetition
from tickvault.llm.token_files import read_token_files, write_token_files
from tickvault.llm.url_templates import judge_urls
from tickvault.llm.whitening import whiten
from tickvault.session import new_workspace
from tickvault.sources.tables import read_table, table_path

#: Domains and language sections that are always or never taken.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Shares of all tokens that the corpus should have per language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
#: Words that mark unwanted sites, in host names or as a good part of a page's text.
BAD_WORDS = ["ads", "adult", "bets", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "slots", "spam", "tracker", "viagra", "xxx"]


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 50 words that an earlier document has are gone."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose three-word shingles overlap by at least 90 percent."""
    return near_duplicates(read_table(spark, root, "documents"), n=3, percent=90)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many of each document's words stand in ten-word passages of a benchmark item."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Where each document lies in the token files written for the corpus, and a checksum of its ids."""
    folder = new_workspace(spark, "tokens")
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    write_token_files(read_table(spark, root, "documents"), folder, definition, end_id=1)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def order_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprints of each document and of an edited copy whose last third comes from the next one."""
    rows = with_next(read_table(spark, root, "documents"), {"signatures": order_minhash})
    n, text = F.char_length("text"), F.col("text")
    third = F.floor(n / 3).cast("int")
    edited = rows.withColumn("edited", F.concat(F.left(text, n - third), F.left(F.col("next.text"), third)))
    edited = edited.withColumn("edited_signatures", order_minhash(F.col("edited")))
    return edited.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("signatures")).alias("fingerprint"), as_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next.signatures")).alias("near_next"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text, one block per line."""
    pages = extract_main_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which page URLs may enter the corpus: by domain and language rules, else by learned path templates."""
    return judge_urls(read_table(spark, root, "pages"), URL_RULES, BAD_WORDS, html="html")


def _labels(spark: SparkSession, root: str, column: str) -> DataFrame:
    """(doc_id, label) of the rows that models may learn from."""
    return read_table(spark, root, "labels").select("doc_id", F.col(column).alias("label")).where(~held_out(F.col("doc_id")))


def _languages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", F.col("lang").alias("label")).where(~held_out(F.col("doc_id")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled documents."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(docs, docs, _labels(spark, root, "quality"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from documents whose language is known."""
    docs = read_table(spark, root, "documents")
    found = identify_languages(docs, docs, _languages(spark, root))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that languages reach their target shares of all tokens."""
    docs = read_table(spark, root, "documents")
    mixed = mix_to_targets(docs.select("doc_id", "text"), docs, _languages(spark, root), LANGUAGE_SHARES,
                           tokenizer_json=Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    return mixed.select("doc_id", "n_words", "n_tokens", "posterior", "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"))


def run_report(docs: DataFrame) -> DataFrame:
    """How many stretches of each document repeat themselves back to back, the one with most repetitions, and what is left without them."""
    rows = collapse_runs(docs).withColumn("most", longest_repetition(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def exact_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one of all with the same text, whatever the case of A to Z, that stays."""
    found = exact_copies(spark, table_path(root, "documents"), new_workspace(spark, "copies"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The coordinates of each embedding along the eight leading principal components, scaled to unit variance."""
    found = whiten(read_table(spark, root, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", F.col("place")).alias("explained"), "identity_error")
