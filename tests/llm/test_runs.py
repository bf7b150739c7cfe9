"""Stretches that repeat themselves, against a search that tries every period."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import SCHEMA, prose
from tickvault.llm.queries import run_report
from tickvault.llm.runs import collapse_runs, periodic_runs


def every_period(items, shortest, repeats):
    found, known = [], set()
    for period in range(1, len(items) // 2 + 1):
        start = 0
        while start < len(items) - period:
            end = start
            while end < len(items) - period and items[end] == items[end + period]:
                end += 1
            length = end - start + period
            if length >= 2 * period and (start, length) not in known:  # else a smaller period has it
                known.add((start, length))
                if length >= max(shortest, repeats * period):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(2, 8), st.integers(2, 4))
def test_runs_of_short_sequences(items, shortest, repeats):
    assert periodic_runs(np.array(items, np.int64), shortest, repeats) == every_period(items, shortest, repeats)


def test_long_sequences_of_one_period():
    assert periodic_runs(np.zeros(20_000, np.int64)) == [(0, 20_000, 1)]
    assert periodic_runs(np.arange(20_000) % 4999) == [(0, 20_000, 4999)]


def test_documents_are_cut_to_the_first_period(spark):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for i in range(60)}
    texts |= {100: None, 101: "", 102: " \t ", 103: "no no no no no no", 104: "x  " * 5, 105: f"start {'one two\n' * 9}end",
              106: prose(1, 40_000) + " ha" * 50, 107: "ü 数据 " * 8}
    rows = [(i, t, None, None, 0.0, "x") for i, t in texts.items()] + [(103, texts[103], None, None, 0.0, "x"), (None, "a " * 9, None, None, 0.0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("hash", "runs").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row.doc_id] if row.doc_id is not None else "a " * 9) or ""
        words = words.split()
        runs = every_period(words, 6, 4) if len(words) < 1000 else [(40_000, 50, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_most_repeated_stretch(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 7 + "d " * 7), (2, "nothing here"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in run_report(docs).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (3, 10, 7, 1, 7000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (0, None, None) and got[3].collapsed_sha256 == got[3].runs_sha256


def test_no_documents(spark, no_documents):
    assert collapse_runs(no_documents).count() == 0
