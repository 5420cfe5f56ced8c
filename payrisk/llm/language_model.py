"""Log-probabilities of texts under a smoothed n-gram model of the collection.

The model is a backoff automaton. Its states are the n-grams seen in training;
a seen continuation is an arc with its smoothed probability, and an unseen one
follows the failure arc to the state with the oldest word dropped, at the
price of that state's backoff weight. Every text is read once from left to
right, always from the longest state that matches, and the arcs' logarithms
are added up.

A continuation w of context h has probability
(c(hw) + K * P(w | shorter h)) / (c(h) + K), so the failure arc of h weighs
K / (c(h) + K). Without context, a known word has (c(w) - D) / N. All unknown
words together have D * V / N, which U of them share evenly. U estimates how
many words training has not seen: f1 (f1 - 1) / (2 (f2 + 1)), where f1 words
were seen once and f2 twice (Chao's estimate). That is a lower bound, so U is
at least V.

Counts cover the whole training part. A block of documents sends each
distinct n-gram once and gets back the counts of its own, from which it builds
the part of the automaton that its texts can pass through. So no task holds
the whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.blocks import (WordHashes, joined, joined_keys, mix, pack, pack_keys, packed, per_block, reduce_by_key,
                                shard_slices, text_blocks, texts_of, unpacked)
from payrisk.session import ensure_checkpoint_dir

#: Stands for the end of a text. Words never hold a space, so no word has this key.
_END = b" "
#: Bits of the keys of single words and of longer n-grams. Two n-grams with the same key share their counts; among
#: a million million different ones, that is one in 280.
_BITS = (64, 48)
_ASKED = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("gram", pa.int32()),
                    ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWERED = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("gram", pa.int32()),
                       ("counts", pa.binary()), ("tokens", pa.int64()), ("words", pa.int64()),
                       ("once", pa.int64()), ("twice", pa.int64())])


def _grams(table: pa.Table, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """First token of each text, and for each n up to ``order`` the key of the n-gram that ends at each token.

    Where fewer than n tokens of the text lie before a token, its key is 0.
    """
    hashes = WordHashes()
    texts = [[*text.lower().split(), _END] for text in texts_of(table)]
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    grams = [np.concatenate([hashes.of(words) for words in texts])]
    place = np.arange(len(grams[0])) - np.repeat(starts, [len(x) for x in texts])
    for n in range(1, order):
        longer = np.zeros_like(grams[0])
        longer[n:] = np.where(place[n:] >= n, mix(grams[-1][n - 1:-1], grams[0][n:]) >> np.uint64(_BITS[0] - _BITS[1]), 0)
        grams.append(longer)
    return starts, grams


class BackoffAutomaton:
    """States, arcs and failure arcs for the n-grams of a block of texts.

    ``grams`` holds, for each n, the key of the n-gram that ends at each token
    (0 where there is none), and ``counts`` how often each distinct one was
    seen, in the order of the keys. State 0 has no context.
    """

    def __init__(self, grams: list[np.ndarray], counts: list[np.ndarray], known: np.ndarray, strength: float):
        order, base = len(grams), 1
        found = [np.unique(gram, return_index=True, return_inverse=True) for gram in grams]
        self.words = found[0][2]
        self.size = len(counts[0])
        state_of: list[np.ndarray] = []
        fail, weight = [np.zeros(1, np.int64)], [np.zeros(1)]
        for n in range(order - 1):
            keys, at, _ = found[n]
            seen = (counts[n] > 0) & (keys != 0)
            state_of.append(np.where(seen, base + np.cumsum(seen) - 1, 0))
            base += int(seen.sum())
            fail.append(state_of[n - 1][found[n - 1][2][at[seen]]] if n else np.zeros(int(seen.sum()), np.int64))
            weight.append(np.log10(strength / (counts[n][seen] + strength)))
        self.fail, self.weight = np.concatenate(fail).tolist(), np.concatenate(weight)

        # An arc's probability takes in that of the same word after the shorter context.
        chance, arcs, gains, after = known, [], [], []
        for n, (keys, at, _) in enumerate(found):
            here = np.arange(len(keys)) if n == 0 else np.flatnonzero((counts[n] > 0) & (keys != 0))
            end = at[here]
            begin = np.zeros(len(here), np.int64)
            if n:
                context = found[n - 1][2][end - 1]
                begin = state_of[n - 1][context]
                longer = np.zeros(len(keys))
                longer[here] = (counts[n][here] + strength * chance[found[n - 1][2][end]]) / (counts[n - 1][context] + strength)
                chance = longer
            last = min(n, order - 2)
            arcs.append(begin * self.size + self.words[end])
            gains.append(np.log10(chance[here]))
            after.append(state_of[last][found[last][2][end]] if order > 1 else begin)
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), range(sum(map(len, arcs)))))
        self.gains, self.after = np.concatenate(gains), np.concatenate(after).tolist()

    def read(self, begin: int, end: int) -> float:
        """Log10 probability of the tokens from ``begin`` up to ``end``, read from left to right."""
        arcs, size, fail, after = self.arcs.get, self.size, self.fail, self.after
        state, taken, failed = 0, [], []
        for word in self.words[begin:end].tolist():
            while (arc := arcs(state * size + word)) is None:
                failed.append(state)
                state = fail[state]
            taken.append(arc)
            state = after[arc]
        return float(self.gains[taken].sum() + self.weight[failed].sum())


def score_texts(docs: DataFrame, train: Column, order: int = 2, strength: float = 100.0,
                discount: float = 0.6) -> DataFrame:
    """Score every text of ``docs`` with counts from the rows where ``train`` is true.

    Tokens are the words of the text with A-Z in lower case, then one end of
    text. Returns doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram log10 probability) and score
    (the automaton's). A null text is empty and has only its end.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", F.when(F.coalesce(train, F.lit(False)), F.lit(1)).otherwise(0).alias("train"), "text")
    texts, shards = text_blocks(marked, extra=["train"])

    def ask(table: pa.Table) -> pa.Table:
        block, table = table.column("block")[0].as_py(), unpacked(table)
        starts, grams = _grams(table, order)
        learned = np.repeat(np.array(table.column("train").to_pylist(), np.int64), np.diff([*starts, len(grams[0])]))
        rows = []
        for n, gram in enumerate(grams):
            keys, counts = reduce_by_key(gram, learned, np.add)
            rows += [(shard, block, n, pack_keys(keys[cut]), pack(counts[cut]))
                     for shard, cut in shard_slices(keys, shards, _BITS[n > 0])]
        return packed(rows, _ASKED)

    def answer(table: pa.Table) -> pa.Table:
        rows, shard = [], table.column("shard")[0].as_py()
        for n in range(order):
            part = table.filter(pc.equal(table.column("gram"), n))
            keys, lengths = joined_keys(part)
            if not len(keys):
                continue
            known, place = np.unique(keys, return_inverse=True)
            total = np.bincount(place, joined(part, "counts", np.int64)[0]).astype(np.int64)
            for block, counts in zip(part.column("block").to_pylist(), np.split(total[place], np.cumsum(lengths)[:-1])):
                rows.append((shard, block, n, pack(counts), None, None, None, None))
            if n == 0:
                rows.append((shard, -1, 0, None, int(total.sum()), *(int(x.sum()) for x in (total > 0, total == 1, total == 2))))
        return packed(rows, _ANSWERED)

    asked = texts.groupBy("block").applyInArrow(ask, "shard int, block int, gram int, keys binary, counts binary")
    states = asked.groupBy("shard").applyInArrow(
        answer, "shard int, block int, gram int, counts binary, tokens long, words long, once long, twice long").checkpoint()
    all_tokens, all_words, once, twice = (x or 0 for x in states.agg(*map(F.sum, ("tokens", "words", "once", "twice"))).first())
    unseen = max(all_words, once * (once - 1) / (2 * (twice + 1)), 1)

    def traverse(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = unpacked(table)
        starts, grams = _grams(table, order)
        answers = answers.sort_by("shard")
        counts = [joined(answers.filter(pc.equal(answers.column("gram"), n)), "counts", np.int64)[0] for n in range(order)]
        known = np.where(counts[0] > 0, counts[0] - discount, discount * max(all_words, 1) / unseen) / max(all_tokens, 1)
        automaton = BackoffAutomaton(grams, counts, known, strength)
        word, ends = counts[0][automaton.words], [*starts.tolist(), len(grams[0])]
        base = np.log10((word + 1) / (all_tokens + all_words + 1))
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": np.diff(ends), "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                         "train_tokens": np.full(len(starts), all_tokens), "base_score": np.add.reduceat(base, starts),
                         "score": [automaton.read(x, y) for x, y in zip(ends, ends[1:])]})

    return per_block(texts, states.where("block >= 0"), traverse,
                     "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
