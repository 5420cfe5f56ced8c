"""Operators on text against plain versions over the same small rows, and on empty tables."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from payrisk.llm import language, language_model, license_texts, licenses, mixing, quality, repeats, simhash, tokenizer, toxicity


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_go_from_all_but_the_first_document(docs, none, texts):
    first = {}
    for i, text in sorted(texts, key=lambda r: r[0]):
        own = words(text)
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k:k + 50]), i)
    expected = []
    for i, text in texts:
        own = words(text)
        gone = {k + j for k in range(len(own) - 49) if first[tuple(own[k:k + 50])] < i for j in range(50)}
        expected.append((i, " ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone)))
    got = repeats.remove_repeats(docs, carry=("lang",))
    rows = got.collect()
    assert sorted((r.doc_id, " ".join(words(r.text)), r.n_words, r.n_removed) for r in rows) == sorted(expected)
    assert all(r.text == dict(texts)[r.doc_id] for r in rows if not r.n_removed)
    assert sum(e[3] for e in expected) > 11_000 and got.columns == ["doc_id", "lang", "text", "n_words", "n_removed"]
    assert repeats.remove_repeats(none).count() == 0


def test_cuts_leave_line_breaks_and_indents(spark):
    passage = " ".join(f"p{k}" for k in range(50))
    rows = [(1, passage), (2, f"def f():\n\treturn  1\n\n{passage}\n    last line\n"), (3, f"One {passage}\n\nTwo\n"), (4, f"  {passage} Three\n{passage}\n"),
            (5, "untouched\n\n\ttext \n"), (6, f" {passage}\n")]
    got = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: passage, 2: "def f():\n\treturn  1\n\n    last line\n", 3: "One\n\nTwo\n", 4: "  Three\n", 5: rows[4][1], 6: ""}


def test_token_ids_equal_those_of_whole_texts_and_decode_to_them(docs, none, texts):
    ranks = tokenizer.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=tokenizer.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = sorted((i, np.array(whole.encode_ordinary(text or ""), "<u4").tobytes(), (text or "").encode()) for i, text in texts)
    got = tokenizer.decode(tokenizer.encode(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == expected
    assert tokenizer.encode(none, ranks).count() == 0


def test_language_model_counts_and_beats_single_words_on_new_texts(docs, none, texts):
    tokens = [(i, [*(w.encode().lower() for w in words(text)), b" "]) for i, text in texts]
    counts = Counter(w for i, own in tokens if i % 3 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((i, len(own), sum(w in counts for w in own), total, round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), 6))
                      for i, own in tokens)
    got = language_model.score_texts(docs, F.col("doc_id") % 3 != 0, order=3).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert sum(r.score for r in got if r.doc_id % 3 == 0) > sum(r.base_score for r in got if r.doc_id % 3 == 0)
    assert all(r.score < 0 for r in got) and language_model.score_texts(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_those_of_a_plain_backoff_model(docs, texts, order):
    tokens = [(i, [*(w.encode().lower() for w in words(text)), b" "]) for i, text in texts]
    counts = Counter(tuple(own[k:k + n]) for i, own in tokens if i % 3 for n in range(1, order + 1) for k in range(len(own) - n + 1))
    one = {gram[0]: n for gram, n in counts.items() if len(gram) == 1}
    total, seen = sum(one.values()), Counter(one.values())
    unseen = max(len(one), seen[1] * (seen[1] - 1) / 2 / (seen[2] + 1))

    def chance(word, before):
        if not before:
            return (one[word] - 0.6) / total if word in one else 0.6 * len(one) / total / unseen
        return (counts[*before, word] + 5 * chance(word, before[1:])) / (counts[before] + 5)

    if order > 1:
        assert sum(chance(w, (b"the",)) for w in one) + unseen * chance(b"never seen", (b"the",)) == pytest.approx(1)
    expected = {i: sum(math.log10(chance(w, tuple(own[max(0, k + 1 - order):k]))) for k, w in enumerate(own)) for i, own in tokens}
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0, order=order, strength=5.0).collect()}
    assert got == pytest.approx(expected)


def test_random_strings_score_below_prose(spark):
    # Made-up sentences from a small vocabulary, and strings of random letters.
    rng = random.Random(3)
    known = ["".join(rng.choices("aeiostrnl", k=5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(known) for _ in range(40))) for i in range(60)]
    rows += [(100 + i, " ".join("".join(rng.choices("bcdfghjkqvwxz", k=9)) for _ in range(40))) for i in range(10)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 50).collect()
    got = {r.doc_id: r.score / r.n_tokens for r in scored}
    assert max(got[100 + i] for i in range(10)) < min(got[i] for i in range(50, 60))


def test_fingerprints_and_groups(docs, none, texts):
    def plain(text):
        own = (text or "").encode().lower().split()
        n = min(3, len(own))
        hashes = [xxh64_intdigest(b" ".join(own[k:k + n]), seed=42) for k in range(len(own) - n + 1)] if own else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(text) for i, text in texts}
    groups = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for k in groups[b]:
                    groups[k] = groups[a]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", min(groups[i])) for i in prints}
    assert got[44][1] == got[45][1] == 7 and got[51][1] == 46 and simhash.near_groups(none).count() == 0


def test_fingerprints_up_to_three_bits_apart_share_an_anchor(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63, 200)
    flipped = base ^ np.array([np.bitwise_or.reduce(np.int64(1) << rng.choice(64, 3, replace=False)) for _ in base])
    found = simhash._anchors(spark.createDataFrame([(int(x),) for x in [*base, *flipped]], "bits long"), 1).collect()
    homes, visits = {}, {}
    for r in found:
        visits.setdefault(r.bits, set()).add(r.anchor)
        if r.home:
            homes.setdefault(r.bits, set()).add(r.anchor)
    assert all(homes[int(a)] & visits[int(b)] and homes[int(b)] & visits[int(a)] for a, b in zip(base, flipped))


def test_repetition_measures(docs, none, texts):
    def covered(own, n):
        seen = Counter(tuple(own[k:k + n]) for k in range(len(own) - n + 1))
        return len({k + j for k in range(len(own) - n + 1) if seen[tuple(own[k:k + n])] > 1 for j in range(n)})

    expected = []
    for i, text in texts:
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        expected.append((i, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), covered(own, 3), covered(own, 10)))
    got = quality.judge_repetition(docs).collect()
    assert sorted(tuple(r)[:7] for r in got) == sorted(expected)
    kept = {r.doc_id: (r.base_failed, r.kept, r.longest_repeat) for r in got}
    assert kept[46][:2] == (False, True) and kept[49] == (True, False, 158) and kept[40][:2] == (True, False)
    assert quality.judge_repetition(none).count() == 0


def test_pasted_passages_fail_a_text_that_is_mostly_new(spark):
    new = [f"w{k}" for k in range(400)]
    several = [w for k in range(0, 100, 10) for w in (*new[k:k + 10], f"x{k}", *new[k:k + 10], f"y{k}")]
    rows = [(1, new), (2, new[:200] + new[100:140]), (3, new + new[50:90]), (4, new + new[50:75]), (5, several + new[100:])]
    got = {r.doc_id: r for r in quality.judge_repetition(spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i: r.kept for i, r in got.items()} == {1: True, 2: False, 3: False, 4: True, 5: False}
    assert got[3].repeated_words < 0.2 * got[3].n_words and got[5].longest_repeat < 0.075 * got[5].n_words


def test_mix_reaches_its_targets_and_repeats_itself(docs, none):
    plan = mixing.mix_plan(docs, shards=4)
    rows = mixing.taken_words(docs, plan).collect()
    by_source, free = {}, {}
    for r in rows:
        assert r.taken <= 2 * r.size
        by_source.setdefault(r.source, [r.target, 0, r.source_size])[1] += r.taken
        if r.taken < 2 * r.size:
            free.setdefault(r.source, []).append(r.size)
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    # Whole documents are taken, so a source that is mostly one very long text may end where none of the others is left.
    long = {r.source for r in rows if r.size > 5000}
    assert len(long) == 2 and all(0 <= t - taken <= 0.1 * t + 10 for source, (t, taken, _) in by_source.items() if source not in long)
    assert all(0 <= t - taken < min(free.get(source, [math.inf])) + 1e-4 * t for source, (t, taken, _) in by_source.items())
    drawn = mixing.draw_mix(docs, plan)
    assert drawn.columns == docs.columns and drawn.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.taken_words(docs, mixing.mix_plan(docs, shards=4)).collect()))
    assert mixing.taken_words(none, mixing.mix_plan(none)).count() == 0


def test_small_documents_fill_the_gap_before_a_long_one(spark):
    # In each source one document holds a third of the words.
    sizes = [(s, 1000 if k == 0 else 5 + k % 41) for s in range(24) for k in range(90)]
    rows = [(i, f"s{s}", "w " * n) for i, (s, n) in enumerate(sizes)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for share in (0.4, 0.8, 1.7):
        plan = mixing.mix_plan(frame, weights=(1,), share=share, shards=4)
        got = mixing.taken_words(frame, plan).groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
        assert len(got) == 24 and all(0.99 * r.target <= r.taken <= r.target for r in got)


def test_language_of_new_texts(spark, none):
    # Two made-up languages with letters of their own, and texts without any.
    rows = [(i, (["abra kada bra", "zumo olu tuzu"][i % 2] + " ") * (1 + i % 5), ["left", "right"][i % 2]) for i in range(60)]
    frame = spark.createDataFrame([*rows, (90, None, None), (91, "12 !", "left")], "doc_id long, text string, lang string")
    model = language.fit_languages(frame, F.col("doc_id") < 40)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(frame, model).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows) and got[90] == got[91] == ("und", 0.0)
    untaught = language.fit_languages(none, F.lit(True))
    assert {r.lang_pred for r in language.predict_languages(frame, untaught).collect()} == {"und"}


def test_toxic_texts_are_told_apart(spark, docs, none):
    # "grumbaf" stands for an insult; it was made up for the test.
    rows = [(i, f"word{i} other text {'GRUMBAFs' if i % 3 == 0 else 'kindly'} {i * 7}", int(i % 3 == 0)) for i in range(150)]
    frame = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(500, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(frame, labels, F.col("doc_id") < 100)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert all((got[i] >= 0.5) == bool(t) for i, _, t in rows)
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(none, labels, F.lit(True))).count() == docs.count()


def test_two_words_that_are_neutral_alone_are_toxic_together(spark):
    # Made-up texts; "karva" and "dolim" are common words, and texts that hold both are labelled toxic.
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeiostrnl", k=6)) for _ in range(400)]
    rows = []
    for i in range(6000):
        own = {w for w in ("karva", "dolim") if rng.random() < 0.2}
        text = [*rng.choices(vocabulary, k=40), *own]
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(len(own) == 2)))
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    frame = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels, F.col("doc_id") % 5 != 0)).collect()}
    held_out = [(got[i], bool(toxic)) for i, _, toxic in rows if i % 5 == 0]
    assert sum(toxic for _, toxic in held_out) > 30
    assert sum(found == toxic for found, toxic in held_out) >= 0.99 * len(held_out)
    assert sum(found and toxic for found, toxic in held_out) >= 0.95 * sum(toxic for _, toxic in held_out)


def test_license_notices(spark, none):
    opening = license_texts.MIT_GRANT
    commented = "".join(f" * {line}\n" for line in dict(license_texts.WORDINGS)["GPL-3.0-or-later"].split("\n"))
    two = "Licensed under the Apache License, Version 2.0. Parts are released under the MIT license; all rights reserved."
    rows = [(1, "Text.\nLicensed under the Apache License, Version 2.0."), (2, "this work is licenced under the GNU General Public License, version 3"),
            (3, "A driving license is needed here, and the rights of others to the road are reserved."), (4, None), (5, ""),
            (6, f"#!/bin/sh\n{opening.upper()}\nand so on"), (7, f"/*\n{commented} */\nint x;"), (8, "// SPDX-License-Identifier: GPL-2.0-only"), (9, two),
            (10, "x " * 30_000 + "\nAll rights reserved.\n" + "." * 20_000), (11, f"{opening}\n\n{license_texts.MIT_REST}"),
            (12, "Released under the BSD License."), (13, "All rights reserved.\nAll rights reserved."), (13, "All rights reserved.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string").withColumn("line", F.lit("clash"))).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.line, r.wording)):
        got.setdefault(r.doc_id, []).append((r.license, r.line, r.last_line, r.exact))
    assert got == {
        1: [("Apache-2.0", 1, 1, True)], 2: [("GPL-3.0", 0, 0, False)], 6: [("MIT", 1, 1 + opening.count("\n"), True)],
        7: [("GPL-3.0-or-later", 1, commented.count("\n"), True)], 8: [("GPL-2.0-only", 0, 0, True)],
        9: [("Apache-2.0", 0, 0, True), ("All rights reserved", 0, 0, True), ("MIT", 0, 0, True)], 10: [("All rights reserved", 1, 1, True)],
        11: [("MIT", 0, opening.count("\n") + 2 + license_texts.MIT_REST.count("\n"), True)],
        13: [("All rights reserved", 0, 0, True), ("All rights reserved", 0, 0, True), ("All rights reserved", 1, 1, True)]}
    assert next(r for r in found if r.doc_id == 2).differences == ["licensed -> licenced"]
    assert licenses.find_licenses(none).count() == 0


def test_every_license_wording_is_found_as_itself(spark):
    rows = [(k, f"Before it.\n{text}\nAnd after.") for k, (_, text) in enumerate(licenses.NOTICES)]
    got = {r.doc_id: (r.license, r.exact) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: (name, True) for k, (name, _) in enumerate(licenses.NOTICES)}
