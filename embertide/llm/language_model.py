"""Katz backoff language model over words, with Good-Turing discounts.

A token's probability comes from the longest context in which it was seen;
otherwise the backoff weight of that context passes the question on to the next
shorter one. The orders are worked off from the shortest: each refines the
probabilities that the one before found.

Texts are kept as numbers, in blocks of documents. A block asks for each of its
distinct n-grams once, unless it can tell the answer from what it knows of the
context. The questions meet in stored tables partitioned by context, where the
n-grams are counted, and the counts go back to the blocks.
"""

from __future__ import annotations

from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.session import prepare, read_table, scratch_tables

ORDER = 3
# Counts above this are taken as they are.
DISCOUNTED = 5
HELD_OUT_OF, HELD_OUT = 7, 2
LARGEST = np.iinfo(np.int64).max
# No word contains white space, so this can't be confused with one.
END = b" "

# Text in a block and tokens counted at once; both bound the memory of a task.
BLOCK_BYTES = 8 << 20
TOKENS_PER_PART = 1_000_000
# Followers of a context with more than this share of all tokens are dealt over
# all parts. At most 1000 contexts have one.
HOT_SHARE = 0.001

# In a block, token 0 stands before each text, in every order. ``ids`` name the
# other n-grams across blocks, ``seen`` and ``p`` are their count and probability.
# Counts (``seen`` and ``n``) are doubled; the last bit is set if held-out texts have the n-gram.
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
BLOCKS = f"block long, scores array<struct<{SCORES.replace(' ', ':').replace(',:', ',')}>>, tokens binary, ids binary, seen binary, p binary"
QUESTIONS = "part long, block long, context binary, id binary, n binary, p binary, single long"
ANSWERS = "part long, block long, n binary, ids binary, having binary, shorter binary, sums array<array<double>>"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_OF == HELD_OUT, F.lit(False))


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers: all lowest bytes, then all second bytes and so on, up to the last that any needs."""
    size = values.dtype.itemsize
    values = np.ascontiguousarray(values)
    width = (int(values.view(f"u{size}").max(initial=0)).bit_length() + 7) // 8
    planes = values.view("u1").reshape(-1, size)[:, :width].T.tobytes()
    return len(values).to_bytes(7, "little") + bytes([width]) + pa.compress(planes, "zstd", asbytes=True)


def packed_size(packed: bytes) -> int:
    """How many numbers ``pack`` was given."""
    return int.from_bytes(packed[:7], "little")


def unpack(packed: bytes, kind: str = "i8") -> np.ndarray:
    size, width = packed_size(packed), packed[7]
    planes = pa.decompress(memoryview(packed)[8:], size * width, "zstd")
    values = np.zeros((size, np.dtype(kind).itemsize), "u1")
    values[:, :width] = np.frombuffer(planes, "u1").reshape(width, size).T
    return values.view(kind).ravel()


def pack_steps(values: np.ndarray) -> bytes:
    """Like ``pack``, for numbers mostly in order: keeps the steps, their sign in the last bit."""
    steps = np.diff(values, prepend=0)
    return pack(steps << 1 ^ steps >> 63)


def unpack_steps(packed: bytes) -> np.ndarray:
    steps = unpack(packed)
    return np.cumsum(steps >> 1 & LARGEST ^ -(steps & 1))


def pack_levels(levels: np.ndarray, nth: np.ndarray) -> bytes:
    """Like ``pack``, for the numbers ``levels[nth]``, of which many are equal."""
    used = np.unique(nth)
    number = np.empty(len(levels), np.int32)
    number[used] = np.arange(len(used))
    packed = pack(levels[used])
    return len(packed).to_bytes(8, "little") + packed + pack(number[nth])


def unpack_levels(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    end = 8 + int.from_bytes(packed[:8], "little")
    return unpack(packed[8:end], "f8"), unpack(packed[end:], "i4")


def _column(table: pa.Table, name: str, read=unpack) -> np.ndarray:
    """The packed values of all rows, one after another."""
    return np.concatenate([read(x.as_py()) for x in table[name]])


def _block(number: int, scores: pa.StructArray, *packed: bytes) -> pa.Table:
    columns = [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(scores)], pa.int32()), scores)]
    names = ["block", "scores", "tokens", "ids", "seen", "p"]
    return pa.table(columns + [pa.array([x], pa.binary()) for x in packed], names=names)


def _scores(doc_id, held, n_tokens, n_known, base, score) -> pa.StructArray:
    columns = [doc_id, held, pa.array(n_tokens), pa.array(n_known), pa.array(base), pa.array(score)]
    return pa.StructArray.from_arrays(columns, [c.split()[0] for c in SCORES.split(", ")])


def number_words(docs: DataFrame) -> DataFrame:
    """Blocks of documents with their words as numbers, see ``BLOCKS``."""

    def close(number, rows):
        rows = pa.Table.from_batches(rows).combine_chunks()
        texts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(rows["text"].chunk(0), "")))
        found, text = texts.flatten(), pc.list_parent_indices(texts).to_numpy()
        # White space at either end of a text splits off an empty word.
        real = pc.greater(pc.binary_length(found), 0)
        n_words = np.bincount(text[real.to_numpy(zero_copy_only=False)], minlength=len(rows))
        found = found.filter(real).dictionary_encode()
        words = found.dictionary.cast(pa.large_binary()).to_pylist()
        ids = pd.util.hash_array(np.array([*words, END, None], object)[:-1], categorize=False).view("i8")
        by_id, nth = np.argsort(ids), np.empty(len(ids), np.int32)
        nth[by_id] = np.arange(1, len(ids) + 1)
        ends = np.cumsum(n_words + 2) - 1
        tokens, inside = np.zeros(len(found) + 2 * len(rows), np.int32), np.ones(len(found) + 2 * len(rows), bool)
        inside[ends] = inside[ends - n_words - 1] = False
        tokens[inside], tokens[ends] = nth[found.indices.to_numpy()], nth[-1]
        none = np.zeros(len(rows))
        doc_id, held = (rows[c].chunk(0) for c in ("doc_id", "held_out"))
        scores = _scores(doc_id.cast(pa.int64()), held, n_words + 1, none.astype("i8"), none, none)
        unseen = np.zeros(len(ids) + 1, np.int32)
        packed = pack(tokens), pack_steps(np.r_[0, ids[by_id]]), pack(unseen), pack_levels(np.ones(1), unseen)
        return _block(number, scores, *packed).to_batches()[0]

    def read(batches):
        number, size, rows = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            while len(batch):
                sizes = np.cumsum(1 + pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
                taken = min(len(batch), 1 + int(np.searchsorted(sizes, BLOCK_BYTES - size)))
                rows.append(batch.slice(0, taken))
                size, batch = size + int(sizes[taken - 1]), batch.slice(taken)
                if size >= BLOCK_BYTES:
                    yield close(number, rows)
                    number, size, rows = number + 1, 0, []
        if rows:
            yield close(number, rows)

    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(read, BLOCKS)


def good_turing(having: np.ndarray) -> np.ndarray:
    """Discounts for counts 1 to ``DISCOUNTED``, from how many n-grams have each count.

    Where these are too few for the Good-Turing estimate to lie between 0 and
    1, half an occurrence is taken off.
    """
    top = DISCOUNTED + 1
    n = np.r_[0, having]
    discounts = []
    for r in range(1, top):
        d = 0.0
        if n[r] and n[1] > top * n[top]:
            rest = top * n[top] / n[1]
            d = ((r + 1) * n[r + 1] / (n[r] * r) - rest) / (1 - rest)
        discounts.append(d if 0 < d < 1 else (r - 0.5) / r)
    return np.array(discounts)


class Grams:
    """The distinct n-grams of a block, in the order in which it asks for them.

    It doesn't ask about those in ``known``. Their context was either never learnt
    from, or once in this block and is in no held-out text. So its only follower
    was learnt from once, too, and no other block has it.
    """

    def __init__(self, block: pa.Table, order: int, parts: int, hot: float):
        self.scores, self.n_parts = block["scores"][0].values, parts
        self.ids, self.seen = _column(block, "ids", unpack_steps), _column(block, "seen")
        self.tested = self.seen & 1 > 0
        self.seen >>= 1
        # All texts have the place before them.
        self.tested[0] = True
        tokens = unpack(block["tokens"][0].as_py(), "i4")
        pairs, bits = tokens.astype(np.int64), int(tokens.max()).bit_length()
        if order > 1:
            pairs[1:] |= tokens[:-1].astype(np.int64) << bits
        # The place before each text sorts first and stays number 0.
        pairs[tokens == 0] = -1
        del tokens
        pairs, places = _sorted(pairs)
        new = _runs(pairs)
        self.tokens = np.empty(len(places), np.int32)
        self.tokens[places] = np.cumsum(new, dtype=np.int32) - 1
        del places
        pairs = pairs[new][1:]
        context, last = (pairs >> bits).astype(np.int32), (pairs & (1 << bits) - 1).astype(np.int32)
        del pairs, new
        self.spread = (self.seen > hot) | (np.arange(len(self.seen)) == 0)
        asked = (self.spread | (self.seen + self.tested > 1))[context]
        self.size, self.known = 1 + len(asked), np.flatnonzero(~asked).astype(np.int32)
        self.known_n, self.known_last = self.seen[context[self.known]], last[self.known]
        places, context, last = np.flatnonzero(asked).astype(np.int32), context[asked], last[asked]
        part = np.mod(self.ids, parts).astype(np.min_scalar_type(parts))[np.where(self.spread[context], last, context)]
        # Tokens are numbered in order of their ids, so in each part a context's followers are in order, too.
        by_part = np.argsort(part, kind="stable")
        self.places, self.context, self.last = places[by_part], context[by_part], last[by_part]
        ends = np.cumsum(np.bincount(part, minlength=parts)).tolist()
        self.parts = [(i, slice(a, b)) for i, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]
        self.levels, self.level = unpack_levels(block["p"][0].as_py())

    def keys(self, mine: slice) -> np.ndarray:
        """Names of the contexts in one part.

        Those whose followers are dealt over all parts have negative keys. The ids
        of the others in a part differ by multiples of the number of parts.
        """
        ids = self.ids[self.context[mine]]
        return np.where(self.spread[self.context[mine]], -1 - ids, ids // self.n_parts)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows starts."""
    return np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]


def _sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers, from -1 on, in order, and their places.

    Sorting each together with its place is several times faster than ``argsort``.
    """
    bits = len(values).bit_length()
    if int(values.max()) >> 63 - bits:
        places = np.argsort(values)
        return values[places], places
    both = values << bits
    both |= np.arange(len(values))
    both.sort()
    return both >> bits, both & (1 << bits) - 1


def _sorted_places(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places of the rows in order of context and last, from runs of equal contexts."""
    starts = _runs(context)
    distinct, nth = np.unique(context[starts], return_inverse=True)
    free = 63 - len(distinct).bit_length()
    if last.min() < 0 or last.max() >> free:
        return np.lexsort((last, context))
    return np.argsort(nth[np.cumsum(starts) - 1] << free | last)


def ask_grams(block: pa.Table, order: int, parts: int, hot: float) -> pa.RecordBatch:
    """What a block asks about its n-grams, a row for each part."""
    grams = Grams(block, order, parts, hot)
    learnt = ~np.array(grams.scores.field("held_out").to_pylist(), bool)
    learnt = learnt[np.cumsum(grams.tokens == 0, dtype=np.int32) - 1]
    n = np.bincount(grams.tokens[learnt], minlength=grams.size) << 1
    n[grams.tokens[~learnt]] |= 1
    n = n[1 + grams.places]
    level = np.where((n > 1) & grams.tested[grams.context], grams.level[grams.last], 0)
    del learnt, grams.tokens
    single = chain([int(grams.known_n.sum())], repeat(0))
    rows = [
        (part, block["block"][0].as_py(), pack_steps(grams.keys(mine)), pack_steps(grams.ids[grams.last[mine]]),
         pack(n[mine]), pack_levels(grams.levels, level[mine]), next(single))
        for part, mine in grams.parts
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in QUESTIONS.split(", ")])


def count_grams(questions: pa.Table, parts: int, name: bool = True) -> pa.Table:
    """Counts of the n-grams of one part, returned to each block that asks.

    With ``name``, each n-gram gets an id, for the next longer order to use.

    ``having`` says how many followers of a context have each small count, and
    ``shorter`` what all of them together get from the next shorter context.
    ``sums`` has the same for contexts spread over parts, and under key 0 for all.
    """
    part = questions["part"][0].as_py()
    context, last = (_column(questions, c, unpack_steps) for c in ("context", "id"))
    sizes = [packed_size(x.as_py()) for x in questions["n"]]
    order = _sorted_places(context, last)
    new = _runs(context[order], last[order])
    del last
    gram = np.empty(len(order), np.int32)
    gram[order] = np.cumsum(new, dtype=np.int32) - 1
    n = _column(questions, "n")
    tested = gram[n & 1 > 0]
    n >>= 1
    total = np.bincount(gram, n).astype(np.int64)
    told = total << 1
    told[tested] |= 1
    del tested
    if name:
        rank = np.empty(len(total), np.int32)
        rank[np.argsort(np.iinfo("u2").max - np.minimum(total, np.iinfo("u2").max).astype("u2"), kind="stable")] = np.arange(len(total))

    keys = context[order][new]
    first = _runs(keys)
    # Probabilities come only with n-grams learnt from in contexts that held-out texts have; nothing else needs them.
    p, shorter = _column(questions, "p", lambda x: np.take(*unpack_levels(x))), np.zeros(len(total))
    shorter[gram[n > 0]] = p[n > 0]
    del n, p, order, new
    # One at a time, as each is as long as the list of n-grams.
    facts = chain([total, total > 0], (total == r for r in range(1, DISCOUNTED + 2)), [shorter])
    facts = np.stack([np.add.reduceat(f, np.flatnonzero(first), dtype=float) for f in facts], axis=1)
    nth = np.cumsum(first) - 1
    spread = keys[first] < 0
    everything = facts.sum(axis=0)
    # N-grams learnt from once that no block had to ask about.
    everything[:3] += sum(questions["single"].to_pylist())
    sums = [[0.0, *everything], *np.column_stack([keys[first], facts])[spread].tolist()]

    rows, end = [], 0
    for block, size in zip(questions["block"].to_pylist(), sizes):
        mine, end = slice(end, end + size), end + size
        starts = np.flatnonzero(_runs(context[mine]))
        about = facts[nth[gram[mine][starts]]]
        # A block backs off only in contexts where it met a follower not learnt from.
        # Of the others it must know only whether any follower has a small count.
        whole = ~np.logical_or.reduceat(total[gram[mine]] == 0, starts)
        about[whole, -1] = 0
        having = about[:, 2 : 2 + DISCOUNTED].astype(np.int64)
        having[whole, 0], having[whole, 1:] = having[whole].any(axis=1), 0
        rows.append((part, block, pack(told[gram[mine]]), pack(rank[gram[mine]]) if name else None, pack(having.T.ravel()), pack(about[:, -1]), None))
    rows.append((part, None, None, None, None, None, sums))
    kinds = [pa.int64()] * 2 + [pa.binary()] * 4 + [pa.list_(pa.list_(pa.float64()))]
    names = [c.split()[0] for c in ANSWERS.split(", ")]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def refine(
    grams: Grams, mine: slice, answer: dict, order: int, sums: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Counts and probabilities of a block's n-grams in one part, in the order of asking.

    In every context, probabilities sum to one over the known words and one
    unknown word. A context whose followers all keep their whole count gives
    the rest of the vocabulary the share of one more token.
    """
    told, key = unpack(answer["n"]), grams.keys(mine)
    n = told >> 1
    first = _runs(key)
    key, total = key[first], grams.seen[grams.context[mine][first]].astype(float)
    having, shorter = unpack(answer["having"]).reshape(DISCOUNTED, -1).T.astype(float), unpack(answer["shorter"], "f8")
    # Spread contexts are complete only in the sums, which are sorted by key.
    at, spread = np.searchsorted(sums[:, 0], key), key < 0
    total[spread], having[spread], shorter[spread] = (
        sums[at[spread], 1], sums[at[spread], 3 : 3 + DISCOUNTED], sums[at[spread], -1]
    )
    small = np.arange(1, DISCOUNTED + 1)
    kept = total - having @ (small * (1 - discounts))
    whole = total + (kept >= total)
    weight = (1 - kept / whole) / (1 - (shorter if order > 1 else 0))
    run = np.cumsum(first) - 1
    factor = np.r_[0, discounts, 1][np.minimum(n, DISCOUNTED + 1)]
    return told, np.where(n > 0, n * factor / whole[run], weight[run] * grams.levels[grams.level[grams.last[mine]]])


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log-probabilities (base 10) of every text under a model of those not held out.

    ``base_score`` is that of single words with one added to each count. Null
    texts are empty and consist of the end token; repeated rows are learnt from
    each time and give equal results; other columns are ignored; an empty table
    gives an empty result.
    """
    with scratch_tables(docs.sparkSession) as store:
        blocks = store(number_words(docs), "texts-in-numbers")
        each = F.col("scores.n_tokens")
        tokens = blocks.agg(F.sum(F.aggregate(each, F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
        parts, hot = 1 + tokens // TOKENS_PER_PART, tokens * HOT_SHARE
        train_tokens = 0
        for o in range(1, order + 1):
            answers = store(_ask(blocks, o, parts, hot, o < order), "gram-counts")
            fact = F.col("fact")
            sums = (
                answers.select(F.explode("sums").alias("fact")).groupBy(fact[0])
                .agg(*[F.sum(fact[i]) for i in range(1, DISCOUNTED + 5)]).collect()
            )
            sums = np.array(sorted(map(tuple, sums)), float)
            if o == 1 and len(sums):
                train_tokens = int(sums[-1, 1])
            settled = _settle(blocks, answers.where("block IS NOT NULL"), o, parts, hot, sums, o == order)
            blocks = store(settled, "texts-in-numbers", "gram-counts")
    return blocks.select(F.inline("scores")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def _ask(blocks: DataFrame, order: int, parts: int, hot: float, name: bool) -> DataFrame:
    """The counts of all n-grams of one order, see ``count_grams``."""

    def ask(batches):
        for batch in batches:
            for i in range(len(batch)):
                yield ask_grams(pa.Table.from_batches([batch.slice(i, 1)]), order, parts, hot)

    def tally(questions: pa.Table) -> pa.Table:
        return count_grams(questions, parts, name)

    return blocks.mapInArrow(ask, QUESTIONS).groupBy("part").applyInArrow(tally, ANSWERS)


def _settle(
    blocks: DataFrame, answers: DataFrame, order: int, parts: int, hot: float, sums: np.ndarray, done: bool
) -> DataFrame:
    """Blocks with the counts and probabilities of this order, and their scores so far."""

    def settle(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(block, order, parts, hot)
        discounts = good_turing(sums[sums[:, 0] == 0][0, 3:-1])
        n, p = np.zeros(grams.size, np.int64), np.ones(grams.size)
        # Those not learnt are in a held-out text, the others in none.
        n[1 + grams.known] = np.where(grams.known_n > 0, 2, 1)
        p[1 + grams.known] = np.where(grams.known_n > 0, discounts[0], grams.levels[grams.level[grams.known_last]])
        # No longer n-gram with a known one is asked about, so these need no ids of their own.
        ids = None if done else np.full(len(n), 1 + parts * (1 + np.iinfo(np.int32).max))
        where = {part: i for i, part in enumerate(answers["part"].to_pylist())}
        for part, mine in grams.parts:
            # One part at a time, as the answers unpacked take much room.
            answer, at = answers.slice(where[part], 1).to_pylist()[0], 1 + grams.places[mine]
            n[at], p[at] = refine(grams, mine, answer, order, sums, discounts)
            if not done:
                ids[at] = 1 + part + parts * unpack(answer["ids"])
        tokens, (doc_id, held, n_tokens, n_known, base, _) = grams.tokens, grams.scores.flatten()
        # The rest of it takes more room than what follows needs.
        del grams
        starts = np.flatnonzero(tokens == 0)
        by_text = lambda values: np.add.reduceat(values[tokens], starts)
        if order == 1:
            _, total, types, *_ = sums[-1]
            n_known = by_text((n > 1).astype(np.int64))
            base = by_text(np.r_[0, np.log10(((n[1:] >> 1) + 1) / (total + types + 1))])
        scores = _scores(doc_id, held, n_tokens, n_known, base, by_text(np.log10(p)))
        if done:
            return _block(block["block"][0].as_py(), scores, b"", b"", b"", b"")
        ids[0] = 0
        # Frequent n-grams have small ids. Numbered in that order, all columns take less room.
        (ids, order_of_ids), number = _sorted(ids), np.empty(len(ids), np.int32)
        number[order_of_ids] = np.arange(len(ids))
        tokens, n, p = number[tokens], n[order_of_ids], p[order_of_ids]
        # The next order needs probabilities only of what follows an n-gram that held-out texts have.
        tested, used = n & 1 > 0, np.zeros(len(n), bool)
        tested[0] = used[0] = True
        used[tokens[1:][tested[tokens[:-1]]]] = True
        levels, level = np.unique(p[used], return_inverse=True)
        nth = np.zeros(len(n), np.int32)
        nth[used] = level
        return _block(block["block"][0].as_py(), scores, pack(tokens), pack_steps(ids), pack(n), pack_levels(levels, nth))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(settle, BLOCKS)


def run_score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_texts(read_table(prepare(spark), tables_dir, "documents"))
