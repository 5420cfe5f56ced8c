"""Each stage of the corpus pipeline on small made-up documents with nulls, empty and very long texts, copies and repeated rows."""

from __future__ import annotations

import os
import re

import pytest

import corpus_pipeline as pipeline
from payrisk.llm import mixing, simhash, tokenizer


def has_letter(text):
    return bool(re.search(r"[^\W\d_]", text or ""))


def rows_of(frame):
    return sorted((r.doc_id, r.text) for r in frame.collect())


def key(row):
    return row[0], row[1] or ""


def test_language_drops_texts_without_letters_and_fills_gaps(spark, docs, texts):
    got = pipeline.identify_language(spark, docs, "")
    assert got.columns == list(pipeline.COLUMNS) and rows_of(got) == sorted(((i, t) for i, t in texts if has_letter(t)), key=key)
    assert {r.lang for r in got.collect()} == {"xx"}


def test_near_copies_leave_the_first_of_each_group(spark, docs, texts):
    first = {r.component_id for r in simhash.near_groups(docs).collect()}
    got = pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == list(pipeline.COLUMNS)
    # A row that is stored twice stays twice; copies under other ids go.
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=key) == sorted(((i, t) for i, t in texts if i in first), key=key)
    assert 7 in first and not first & {44, 45}


def test_passages_are_cut_and_texts_without_any_stay(spark, docs, texts):
    kept = {}
    for r in pipeline.drop_repeated_passages(spark, docs, "").collect():
        kept[r.doc_id] = r.text
        assert r.n_chars == (None if r.text is None else len(r.text))
    whole = dict(texts)
    assert {40, 41, 42} <= kept.keys() and kept[46] == whole[46] and kept[51].strip() == "tail" and kept[47] == whole[47]
    assert len(kept[48]) < len(whole[48])


def test_mix_takes_what_its_plan_says(spark, docs):
    got = pipeline.mix_sources(spark, docs, "")
    taken = {}
    for r in got.collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    planned = {}
    for r in mixing.taken_words(docs, mixing.mix_plan(docs.select(*pipeline.COLUMNS))).collect():
        planned[r.doc_id] = planned.get(r.doc_id, 0) + r.taken
    assert got.columns == list(pipeline.COLUMNS) and {i: n for i, n in taken.items() if n} == {i: n for i, n in planned.items() if n}


def test_tokens_stand_for_the_texts(spark, docs, texts):
    ranks = tokenizer.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    got = tokenizer.decode(pipeline.encode_tokens(spark, docs, ""), ranks)
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in got.collect()) == sorted((i, t or "") for i, t in texts)


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_stages_leave_an_empty_table_empty(spark, none, name):
    assert dict(pipeline.STAGES)[name](spark, none, "").isEmpty()
