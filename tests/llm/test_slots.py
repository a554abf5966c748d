"""Slot tables of any size hold every hash, and let few others pass."""

import numpy as np
import pytest

from tablewatch.llm import ngram_join, slots, substring_dedup


def _hashes(n, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, n)


def test_table_has_all_and_few_others(spark):
    own = _hashes(200_000, 1)
    table = slots.slots_of(spark.createDataFrame([(int(h),) for h in own], "h long").repartition(5), len(own))
    assert table.has(own.view(np.uint64)).all()
    assert table.has(_hashes(100_000, 2).view(np.uint64)).mean() < 0.08
    assert not slots.slots_of(spark.createDataFrame([], "h long"), 0).has(own.view(np.uint64)).any()


@pytest.mark.parametrize("largest", [slots.PIECE, slots.LARGEST])
def test_results_do_not_depend_on_size(spark, monkeypatch, largest):
    monkeypatch.setattr(slots, "LARGEST", largest)
    shared = " ".join(f"word{i}" for i in range(80))
    texts = [f"{i} {shared} {chr(97 + i)}" for i in range(5)] + [f"own{i} " * 60 + str(i) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs).collect()}
    assert groups == {i: 0 if i < 5 else i for i in range(25)}
    removed = {r.doc_id: r.n_removed for r in substring_dedup.repeated_bytes(docs).collect()}
    assert all(removed[i] == len(shared) + 2 for i in range(5))
