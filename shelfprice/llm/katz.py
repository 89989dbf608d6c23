"""Scoring texts with a Katz back-off bigram model.

A seen pair of words gets its Good-Turing discounted share of its history. The
mass that this leaves goes to all other words in proportion to their single-word
probabilities, with a weight that makes each history add up to exactly one.
Words never seen in training are one class, which gets the mass that the
discounts take from the known words.

Documents are encoded in blocks of about a million tokens. A block sends each
distinct word, and later each distinct pair, once to the part of the count
table that holds it, and the answers come back to the block. Counts therefore
grow with the corpus without being held in one place, and frequent words cost
one entry a block. Pairs are dealt by history; a history with very many
occurrences is dealt over several parts, whose sums its blocks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.text import mix, utf8, word_hashes
from shelfprice.session import run_dir

BLOCK_TOKENS = 1 << 20
DISCOUNTED = 5  # counts up to this one are discounted
SPREAD_HISTORIES = 256  # a history with over one in so many tokens is dealt over several parts
_END = np.uint64(0xE0D0E0D0E0D0E0D0)  # stands before and after every text


def _pack(values: np.ndarray) -> bytes:
    """Compressed values: all their first bytes, then all second ones and so on, as high bytes are much alike."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes, dtype=np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Katz's factor for each count from 0 to ``DISCOUNTED``; ``count_of_counts[r]`` items occur r times.

    Where too few items make an estimate useless, it becomes a factor of r / (r + 1).
    """
    n, k = count_of_counts.astype(float), DISCOUNTED
    out = np.ones(k + 1)
    tail = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        factor = ((r + 1) * n[r + 1] / n[r] / r - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else r / (r + 1)
    return out


def _factor(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, table[np.minimum(counts, DISCOUNTED)], 1.0)


class _Words:
    """Single-word probabilities from the number of tokens and the count of counts."""

    def __init__(self, tokens: int, count_of_counts: np.ndarray):
        self.tokens, self.table = tokens, discounts(count_of_counts)
        r = np.arange(DISCOUNTED + 1)
        taken = float((r * (1 - self.table) * count_of_counts[:DISCOUNTED + 1]).sum())
        self.total = tokens if taken > 0 else tokens + 1
        self.unknown = max(taken, 1.0 if self.total > tokens else taken) / max(self.total, 1)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _factor(self.table, counts) * counts / max(self.total, 1), self.unknown)


def _blocks(docs: DataFrame, held_out: str) -> DataFrame:
    """Documents as codes into their block's distinct words, frequent words first."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            words, codes, counts = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            return pa.record_batch([pa.array([ids], pa.list_(pa.int64())), pa.array([held], pa.list_(pa.bool_())),
                                    pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                                    pa.array([_pack(words[order])]), pa.array([_pack(rank[codes].astype(np.int32))])],
                                   ["doc_ids", "held", "lengths", "words", "codes"])

        ids, held, texts, size = [], [], [], 0
        for batch in batches:
            for doc_id, is_held, text in zip(*(batch.column(i) for i in range(3))):
                found = np.append(word_hashes(utf8(text.as_py())), _END)
                ids.append(doc_id.as_py())
                held.append(bool(is_held.as_py()))
                texts.append(found)
                size += len(found)
                if size >= BLOCK_TOKENS:
                    yield block()
                    ids, held, texts, size = [], [], [], 0
        if texts:
            yield block()

    return (docs.select(F.col("doc_id").cast("long"), F.expr(held_out), "text")
            .mapInArrow(encode, "doc_ids array<long>, held array<boolean>, lengths array<long>, words binary, codes binary")
            .withColumn("block", F.monotonically_increasing_id()))


class _Block:
    """A stored block: its documents' tokens, and which of them train the model."""

    def __init__(self, row: dict):
        self.ids, self.held = row["doc_ids"], np.array(row["held"], bool)
        self.lengths = np.array(row["lengths"], np.int64)
        self.words, self.codes = _unpack(row["words"], np.uint64), _unpack(row["codes"], np.int32)
        self.training = np.repeat(~self.held, self.lengths)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.codes[self.training], minlength=len(self.words))

    def parts(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the words by part of the word table, and where each part starts."""
        part = (self.words & np.uint64(parts - 1)).astype(np.int64)
        order = np.lexsort((self.words, part))
        return order, np.searchsorted(part[order], np.arange(parts + 1))

    def histories(self) -> np.ndarray:
        """Each token's preceding token; a text starts after an end."""
        end = np.flatnonzero(self.words == _END)[0]
        before = np.empty_like(self.codes)
        before[1:] = self.codes[:-1]
        before[np.cumsum(self.lengths) - self.lengths] = end
        return before


def _answer_words(parts: int):
    """Adds up one part of the word table and answers every block's words with an id and the training count."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [_unpack(r["words"], np.uint64) for r in rows]
        words, where = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(where, weights=np.concatenate([_unpack(r["counts"]) for r in rows])).astype(np.int64)
        few = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        facts = [int(counts.sum()), int((counts > 0).sum()), *few[:DISCOUNTED + 2].tolist()]
        ends = np.cumsum([0] + [len(k) for k in keys])
        found = [(r["block"], r["part"], _pack(where[a:b] * parts + r["part"]), _pack(counts[where[a:b]]), facts if not i else None)
                 for i, (r, a, b) in enumerate(zip(rows, ends, ends[1:]))]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())))],
                        names=["block", "part", "ids", "counts", "facts"])

    return answer


class _Pairs:
    """The distinct pairs of a block whose words both occur in training, in the order in which parts are asked."""

    def __init__(self, block: _Block, row: dict, parts: int, share: int):
        order, starts = block.parts(parts)
        self.ids, self.counts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        for got in row["word_answers"]:
            here = order[starts[got["part"]]:starts[got["part"] + 1]]
            self.ids[here], self.counts[here] = _unpack(got["ids"]), _unpack(got["counts"])
        self.before = block.histories()
        known = self.counts > 0
        self.tabled = known[self.before] & known[block.codes]
        both = self.before[self.tabled].astype(np.int64) * len(block.words) + block.codes[self.tabled]
        pairs, self.where = np.unique(both, return_inverse=True)
        self.first, self.second = np.divmod(pairs, len(block.words))
        self.seen = np.bincount(self.where, weights=block.training[self.tabled], minlength=len(pairs)).astype(np.int64)
        # A history with over ``share`` occurrences has several parts; followers are dealt over them.
        self.spread = np.minimum(1 + self.counts // share, parts)
        follower = (mix(self.ids[self.second].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        self.part = (self.ids[self.first] + follower % self.spread[self.first]) % parts
        asked = np.flatnonzero(known & np.isin(np.arange(len(known)), self.before))
        self.asked = np.repeat(asked, self.spread[asked])
        nth = np.arange(len(self.asked)) - np.repeat(np.cumsum(self.spread[asked]) - self.spread[asked], self.spread[asked])
        self.asked_part = (self.ids[self.asked] + nth) % parts
        self.order = np.lexsort((self.ids[self.second], self.ids[self.first], self.part))
        self.starts = np.searchsorted(self.part[self.order], np.arange(parts + 1))
        self.asked_order = np.lexsort((self.ids[self.asked], self.asked_part))
        self.asked_starts = np.searchsorted(self.asked_part[self.asked_order], np.arange(parts + 1))


def _answer_pairs(words: _Words):
    """Adds up one part of the pair table. Answers each pair's count, and per history how many pairs occur
    once, twice and so on, the tokens of the more frequent ones, and the single-word mass of all its followers."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        get = lambda name: [_unpack(r[name]) for r in rows]
        firsts, seconds, weights, seen, asked = (get(n) for n in ("firsts", "seconds", "second_counts", "seen", "asked"))
        firsts = [np.cumsum(steps) for steps in firsts]
        weights = [w[np.unique(k, return_inverse=True)[1]] for w, k in zip(weights, seconds)]
        ends = np.cumsum([0] + [len(k) for k in firsts])
        firsts, seconds, weights, seen = (np.concatenate(x) for x in (firsts, seconds, weights, seen))
        order = np.lexsort((seconds, firsts))
        new = np.ones(len(order), bool)
        new[1:] = (firsts[order][1:] != firsts[order][:-1]) | (seconds[order][1:] != seconds[order][:-1])
        where = np.empty(len(order), np.int64)
        where[order] = np.cumsum(new) - 1
        counts = np.bincount(where, weights=seen, minlength=int(new.sum())).astype(np.int64)
        history, of = np.unique(firsts[order][new], return_inverse=True)
        live = counts > 0
        few = np.stack([np.bincount(of[counts == r], minlength=len(history)) for r in range(1, DISCOUNTED + 1)]
                       + [np.bincount(of, weights=np.where(counts > DISCOUNTED, counts, 0), minlength=len(history))], axis=1)
        mass = np.bincount(of, weights=np.where(live, words.probability(weights[order][new]), 0), minlength=len(history))
        total = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:DISCOUNTED + 2]
        found = []
        for i, (r, a, b) in enumerate(zip(rows, ends, ends[1:])):
            at = np.minimum(np.searchsorted(history, asked[i]), max(len(history) - 1, 0))
            hit = history[at] == asked[i] if len(history) else np.zeros(len(asked[i]), bool)
            facts = np.where(hit[:, None], few[at], 0) if len(history) else np.zeros((len(hit), DISCOUNTED + 1))
            masses = np.where(hit, mass[at], 0) if len(history) else np.zeros(len(hit))
            found.append((r["block"], r["part"], _pack(counts[where[a:b]]), _pack(facts.astype(np.int64)), _pack(masses),
                          total.tolist() if not i else None))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found), types)],
                        names=["block", "part", "counts", "few", "mass", "facts"])

    return answer


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """One row per row of ``docs`` with the model's log10 probability of its whole text.

    ``held_out`` is a SQL condition on the columns of ``docs``; rows that meet
    it are scored but do not train. Tokens are words, with A-Z read as a-z, and
    one end per text, so a null or empty text has one token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one single-word model) and ``score``.
    Repeated rows count and are scored as often as they occur. With nothing to
    train on, every token is unknown.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "katz")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def facts(df: DataFrame, size: int) -> np.ndarray:
        sums = df.where("facts is not null").agg(*[F.sum(F.col("facts")[i]) for i in range(size)]).first()
        return np.array([x or 0 for x in sums], np.int64)

    blocks = kept(_blocks(docs, held_out), "blocks")
    parts = 1 << max(2, int(blocks.count()).bit_length())

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _Block(row)
            counts, (order, starts) = block.word_counts(), block.parts(parts)
            spans = [(p, order[a:b]) for p, (a, b) in enumerate(zip(starts, starts[1:])) if b > a]
            yield pa.record_batch([pa.array([p for p, _ in spans], pa.int64()), pa.array([row["block"]] * len(spans), pa.int64()),
                                   pa.array([_pack(block.words[s]) for _, s in spans]), pa.array([_pack(counts[s]) for _, s in spans])],
                                  ["part", "block", "words", "counts"])

    words = kept(blocks.mapInArrow(ask_words, "part long, block long, words binary, counts binary").groupBy("part").applyInArrow(
        _answer_words(parts), "block long, part long, ids binary, counts binary, facts array<long>"), "words")
    tokens, known, *few = facts(words, DISCOUNTED + 4).tolist()
    single = _Words(tokens, np.array([0, *few[1:]]))
    share = max(1, tokens // SPREAD_HISTORIES)
    answered = blocks.join(words.groupBy("block").agg(F.collect_list(F.struct("part", "ids", "counts")).alias("word_answers")), "block")

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            pairs = _Pairs(_Block(row), row, parts, share)
            for part in range(parts):
                s = pairs.order[pairs.starts[part]:pairs.starts[part + 1]]
                asked = pairs.asked[pairs.asked_order[pairs.asked_starts[part]:pairs.asked_starts[part + 1]]]
                if len(asked):
                    # Histories are in order and sent as steps; a follower's count is sent once.
                    seconds, once = pairs.ids[pairs.second[s]], np.unique(pairs.ids[pairs.second[s]], return_index=True)[1]
                    sent = (np.diff(pairs.ids[pairs.first[s]], prepend=0), seconds, pairs.counts[pairs.second[s[once]]], pairs.seen[s], pairs.ids[asked])
                    yield pa.record_batch([pa.array([part], pa.int64()), pa.array([row["block"]], pa.int64()), *[pa.array([_pack(x)]) for x in sent]],
                                          ["part", "block", "firsts", "seconds", "second_counts", "seen", "asked"])

    asked = answered.mapInArrow(ask_pairs, "part long, block long, firsts binary, seconds binary, second_counts binary, seen binary, asked binary")
    table = kept(asked.groupBy("part").applyInArrow(
        _answer_pairs(single), "block long, part long, counts binary, few binary, mass binary, facts array<long>"), "pairs")
    pair_discounts = discounts(np.array([0, *facts(table, DISCOUNTED + 2).tolist()[1:]]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _Block(row)
            pairs = _Pairs(block, row, parts, share)
            count = np.zeros(len(pairs.first), np.int64)
            few, mass = np.zeros((len(block.words), DISCOUNTED + 1)), np.zeros(len(block.words))
            for got in row["pair_answers"] or []:
                count[pairs.order[pairs.starts[got["part"]]:pairs.starts[got["part"] + 1]]] = _unpack(got["counts"])
                asked = pairs.asked[pairs.asked_order[pairs.asked_starts[got["part"]]:pairs.asked_starts[got["part"] + 1]]]
                np.add.at(few, asked, _unpack(got["few"]).reshape(-1, DISCOUNTED + 1))
                np.add.at(mass, asked, _unpack(got["mass"], np.float64))
            total = np.maximum(pairs.counts, 1)
            weights = np.append(pair_discounts[1:] * np.arange(1, DISCOUNTED + 1), 1.0)
            seen = few @ weights / total
            shrink = np.where(seen > total / (total + 1), total / (total + 1) / np.maximum(seen, 1e-300), 1.0)
            backoff = (1 - seen * shrink) / np.maximum(1 - mass, 1e-12)
            alone = single.probability(pairs.counts)
            chance = backoff[pairs.before] * alone[block.codes]
            direct = shrink[pairs.first] * _factor(pair_discounts, count) * count / total[pairs.first]
            chance[pairs.tabled] = np.where(count[pairs.where] > 0, direct[pairs.where], chance[pairs.tabled])
            base = np.log10((pairs.counts + 1) / (tokens + known + 1))
            starts = np.cumsum(block.lengths) - block.lengths
            per_text = lambda x: np.add.reduceat(x, starts)
            yield pa.record_batch([
                pa.array(block.ids, pa.int64()), pa.array(block.held), pa.array(block.lengths),
                pa.array(per_text((pairs.counts > 0)[block.codes].astype(np.int64))), pa.array(np.full(len(starts), tokens, np.int64)),
                pa.array(per_text(base[block.codes])), pa.array(per_text(np.log10(chance)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    pair_answers = table.groupBy("block").agg(F.collect_list(F.struct("part", "counts", "few", "mass")).alias("pair_answers"))
    return answered.join(pair_answers, "block", "left").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
