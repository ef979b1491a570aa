"""Removal of long strings that repeat across documents, by prefix-free parsing.

A rolling hash picks triggers in the text, one in every string of the length
that counts, by its content alone. They cut the corpus into phrases that
overlap just enough for each such string to lie whole in one phrase, at the
same place of equal phrases. So the order of the corpus follows from two small
parts: the suffix array of the dictionary, the distinct phrases, and the parse,
which says in which documents each phrase stands.

Equal phrases settle whole copies by the parse alone. Only phrases that share
their trigger with a different phrase of another document may still repeat in
part; the suffixes of these few are sorted and compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.session import materialize, prepare, read_table

LENGTH = 50
TRIGGER = 20
# Text parsed at once, text whose spans are removed at once, and phrases
# compared at once; each bounds the memory of a task.
CHUNK_BYTES = 3 << 19
SLOT_BYTES = 4 << 20
PHRASES_PER_GROUP = 400_000
LAST = np.iinfo(np.int64).max

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(50).integers(1, 1 << 63, 256, np.uint64)

# Columns of phrases and spans as they travel: many rows packed into one, with
# ``doc`` pointing into the documents listed beside them.
# Within a part, half the trigger's hash tells triggers well enough apart: two
# that agree only cost a comparison. Phrases that agree count as copies, so
# they keep the whole hash.
DOCS = {"doc_id": "i8", "text_key": "i8"}
SPANS = {"doc": "u4", "start": "i4", "size": "u1"}
HASHES = {"trigger": "u4", "phrase": "u8", "before": "u1"}
PACKED = "docs binary, spans binary, hashes binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


def parse_phrases(texts: list[bytes], length: int = LENGTH, trigger: int = TRIGGER) -> pd.DataFrame:
    """Phrases of each text: ``doc, start, size``, where the trigger stands, and hashes.

    Every string of ``length`` bytes starts in exactly one phrase and ends in it.
    """
    columns = ["trigger", "phrase", "doc", "start", "size", "before"]
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(texts), np.uint8)
    # Starts from which a string of full length stays within its text.
    whole = np.ones(len(raw), bool)
    for start, end in zip(ends - sizes, ends):
        whole[max(start, end - length + 1) : end] = False
    if not whole.any():
        return pd.DataFrame({c: np.empty(0, np.uint64 if c in columns[:2] else np.int64) for c in columns})

    codes = CODES[raw]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(BASE, len(raw))[:-1], dtype=np.uint64)])
    back = _powers(INVERSE, len(raw))
    hashes = _mix((sums[trigger:] - sums[:-trigger]) * back[: len(raw) - trigger + 1])

    # The least hash of each string marks its trigger, the leftmost of equals.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    window, covered = length - trigger + 1, 1
    while covered < window:
        step = min(covered, window - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    at = np.flatnonzero(whole)
    mark = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (mark[1:] != mark[:-1]) | (at[1:] != at[:-1] + 1)])
    start, last = at[first], at[np.r_[first[1:], len(at)] - 1]
    mark, end = mark[first], last + length
    doc = np.searchsorted(ends, start, "right")
    return pd.DataFrame(
        {
            "trigger": hashes[mark],
            "phrase": _mix((sums[end] - sums[start]) * back[start]),
            "doc": doc,
            "start": start - (ends - sizes)[doc],
            "size": end - start,
            "before": mark - start,
        }
    )


def _encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _to_bytes(rows: pd.DataFrame, kinds: dict[str, str]) -> np.ndarray:
    """The bytes of each row side by side; a column that is not there is zero."""
    columns = [rows[c].to_numpy().astype(t) if c in rows else np.zeros(len(rows), t) for c, t in kinds.items()]
    return np.concatenate([np.ascontiguousarray(c).view("u1").reshape(len(rows), c.dtype.itemsize) for c in columns], axis=1)


def _from_bytes(planes: pd.Series, kinds: dict[str, str]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The columns of all packed rows together, and how many rows each one held."""
    widths = [np.dtype(t).itemsize for t in kinds.values()]
    packed = [np.frombuffer(p, "u1").reshape(sum(widths), -1) for p in planes]
    held = np.concatenate([np.empty((sum(widths), 0), "u1"), *packed], axis=1)
    parts = np.split(held, np.cumsum(widths)[:-1])
    columns = {c: np.ascontiguousarray(p.T).view(t).ravel() for (c, t), p in zip(kinds.items(), parts)}
    return columns, np.array([p.shape[1] for p in packed], np.int64)


def pack(rows: pd.DataFrame, by: np.ndarray, name: str) -> pd.DataFrame:
    """One packed row for each value of ``by``. ``rows`` has ``doc_id``, ``text_key``.

    A large corpus has many values with few rows each, so all are laid out at
    once and a value only takes its slice: first bytes of all its rows, then
    second bytes and so on, which compresses well.
    """
    by, ids, keys = np.asarray(by), rows["doc_id"].to_numpy(), rows["text_key"].to_numpy()
    changes = lambda *columns: np.logical_or.reduce([np.r_[True, c[1:] != c[:-1]][: len(c)] for c in columns])
    by_doc = np.lexsort((keys, ids, by))
    first_of_doc = changes(by[by_doc], ids[by_doc], keys[by_doc])
    starts = np.flatnonzero(changes(by[by_doc]))
    number = np.cumsum(first_of_doc) - 1
    doc_edges = np.r_[number[starts], first_of_doc.sum()]
    edges = np.r_[starts, len(rows)]
    doc = np.empty(len(rows), np.int64)
    doc[by_doc] = number - np.repeat(doc_edges[:-1], np.diff(edges))

    docs = _to_bytes(rows[["doc_id", "text_key"]].iloc[by_doc[first_of_doc]], DOCS)
    order = np.argsort(by, kind="stable")
    spans = _to_bytes(rows.assign(doc=doc), SPANS)[order]
    hashes = _to_bytes(rows, HASHES)[order] if "trigger" in rows else np.empty((len(rows), 0), "u1")
    cut = lambda held, at: [held[a:b].T.tobytes() for a, b in zip(at[:-1], at[1:])]
    columns = {"docs": cut(docs, doc_edges), "spans": cut(spans, edges), "hashes": cut(hashes, edges)}
    return pd.DataFrame({name: by[by_doc[starts]], **columns})


def unpack(packed: pd.DataFrame, hashes: bool = True) -> pd.DataFrame:
    """The rows that ``pack`` put together, with their ``hashes`` or only where they stand."""
    docs, n_docs = _from_bytes(packed["docs"], DOCS)
    rows, n_rows = _from_bytes(packed["spans"], SPANS)
    doc = rows.pop("doc") + np.repeat(np.cumsum(n_docs) - n_docs, n_rows)
    rows |= _from_bytes(packed["hashes"], HASHES)[0] if hashes else {}
    return pd.DataFrame(rows | {c: docs[c][doc] for c in DOCS})


def _slot(rows: pd.DataFrame, slots: int) -> np.ndarray:
    """The group of documents that a row belongs to, as in ``_keyed``."""
    return np.mod(rows["doc_id"].to_numpy() ^ rows["text_key"].to_numpy(), slots)


def _keyed(docs: DataFrame, slots: int) -> DataFrame:
    """Texts with the keys that tell documents apart; a missing id counts as the largest."""
    ids = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    slot = F.pmod(F.col("doc_id").bitwiseXOR(F.col("text_key")), F.lit(slots)).cast("long")
    return ids.withColumn("slot", slot)


def _parse(docs: DataFrame, parts: int, slots: int) -> DataFrame:
    """The parse of the corpus, grouped by trigger into ``part``.

    Phrases that a smaller document of the same chunk holds are settled at
    once and get a negative part that names their slot, so they go straight to
    their documents however many phrases have the same trigger.
    """

    def chunk(docs: pd.DataFrame):
        rows = parse_phrases([_encode(t) for t in docs["text"]])
        for c in ("doc_id", "text_key"):
            rows[c] = docs[c].to_numpy()[rows["doc"]]
        smallest = rows.groupby(["trigger", "phrase"])["doc_id"].transform("min")
        settled = rows["doc_id"] > smallest
        copies, rest = rows.loc[settled, ["start", "size", "doc_id", "text_key"]], rows[~settled].drop(columns="doc")
        yield pack(copies, -1 - _slot(copies, slots), "part")
        yield pack(rest, (rest["trigger"] // np.uint64(1 << 32) % np.uint64(parts)).astype(np.int64), "part")

    def parse(batches):
        held, size = [], 0
        for pdf in batches:
            lengths = pdf["text"].str.len().fillna(0)
            for _, piece in pdf.groupby(lengths.cumsum() // CHUNK_BYTES):
                held.append(piece)
                size += lengths[piece.index].sum()
                if size >= CHUNK_BYTES:
                    yield from chunk(pd.concat(held))
                    held, size = [], 0
        if held:
            yield from chunk(pd.concat(held))

    return docs.select("doc_id", "text_key", "text").mapInPandas(parse, f"part long, {PACKED}")


def settle_by_parse(rows: pd.DataFrame) -> pd.DataFrame:
    """Sort phrases into ``settled`` copies and those whose suffixes must be compared.

    The rest, phrases that nothing like them exists for elsewhere, is left out.
    """
    rows = rows.sort_values(["trigger", "phrase", "size", "before", "doc_id"], ignore_index=True)
    same = lambda *names: np.logical_and.reduce([rows[c].to_numpy()[1:] == rows[c].to_numpy()[:-1] for c in names])
    ids = rows["doc_id"].to_numpy()
    new_phrase = np.r_[True, ~same("trigger", "phrase", "size", "before")][: len(rows)]
    settled = ids > ids[np.maximum.accumulate(np.where(new_phrase, np.arange(len(rows)), 0))]

    starts = np.flatnonzero(np.r_[True, ~same("trigger")][: len(rows)])
    lengths = np.diff(np.r_[starts, len(rows)])
    first_ids = np.where(settled, ids[np.repeat(starts, lengths)], ids)
    several = np.add.reduceat(new_phrase.astype(np.int64), starts) > 1
    apart = np.minimum.reduceat(first_ids, starts) != np.maximum.reduceat(first_ids, starts)
    compare = np.repeat(several & apart, lengths) & ~settled
    return rows.assign(settled=settled)[settled | compare]


def compare_suffixes(rows: pd.DataFrame, texts: bytes, length: int = LENGTH) -> pd.DataFrame:
    """Spans of the strings that a phrase of a smaller document holds as well.

    ``texts`` are the phrases one after another. Their suffixes are put in
    order by their first ``length`` bytes, which brings equal strings together.
    """
    raw = np.frombuffer(texts + bytes(8), np.uint8)
    sizes = rows["size"].to_numpy().astype(np.int64)
    counts = sizes - length + 1
    phrase = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix = (np.cumsum(sizes) - sizes)[phrase] + offset
    words = np.lib.stride_tricks.sliding_window_view(raw, 8)
    heads = [words[suffix + k].copy().view(">u8").ravel() for k in [*range(0, length - 8, 8), length - 8]]
    order = np.lexsort(heads[::-1])
    new = np.r_[True, np.logical_or.reduce([h[order][1:] != h[order][:-1] for h in heads])]
    ids = rows["doc_id"].to_numpy()[phrase[order]]
    least = np.minimum.reduceat(ids, np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.sort(order[ids > least])
    # Strings that start side by side in one phrase make one span.
    first = np.r_[True, (np.diff(found) != 1) | (phrase[found][1:] != phrase[found][:-1])][: len(found)]
    begin = found[first]
    runs = np.diff(np.r_[np.flatnonzero(first), len(found)])
    spans = rows[["doc_id", "text_key"]].iloc[phrase[begin]]
    return spans.assign(start=rows["start"].to_numpy()[phrase[begin]] + offset[begin], size=runs + length - 1)


def remove_spans(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> tuple[bytes, int]:
    """The text without the spans, and how many runs that took out."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes, -1)
    covered = np.cumsum(edges)[:-1] > 0
    runs = int((covered & ~np.r_[False, covered[:-1]]).sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``, the bytes left of each text.

    A byte goes when a string of ``LENGTH`` bytes around it also starts in a
    document with a smaller ``doc_id``. Null texts are empty. A missing id
    counts as larger than any other; repeated rows never remove each other's
    text; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = 1 + size // SLOT_BYTES
    # A phrase starts about every (LENGTH - TRIGGER) / 2 bytes.
    parts = 1 + size * 2 // (LENGTH - TRIGGER) // PHRASES_PER_GROUP
    texts = _keyed(docs, slots)

    def settle(packed: pd.DataFrame) -> pd.DataFrame:
        part = packed["part"].iloc[0]
        if part < 0:
            copies = unpack(packed, hashes=False)
            return pack(copies, np.full(len(copies), -1 - part), "slot").assign(settled=True)
        rows = settle_by_parse(unpack(packed)).drop(columns=["phrase", "before"])
        settled = rows["settled"].to_numpy()
        copies, rest = rows[settled].drop(columns="trigger"), rows[~settled]
        packs = [pack(r, _slot(r, slots), "slot").assign(settled=r is copies) for r in (copies, rest)]
        return pd.concat(packs, ignore_index=True)

    parsed = _parse(texts, parts, slots).groupBy("part").applyInPandas(settle, f"slot long, settled boolean, {PACKED}")
    parsed = materialize(parsed, spark, "phrases")

    def cut(texts: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        rows = unpack(packed)
        text = {(i, k): _encode(t) for i, k, t in zip(texts["doc_id"], texts["text_key"], texts["text"])}
        rows["text"] = [
            text[i, k][a : a + n] for i, k, a, n in zip(rows["doc_id"], rows["text_key"], rows["start"], rows["size"].astype(int))
        ]
        part = rows["trigger"].to_numpy().astype(np.int64) % parts
        joined = [b"".join(group) for _, group in rows["text"].groupby(part)]
        return pack(rows, part, "part").assign(text=joined)

    def compare(packed: pd.DataFrame) -> pd.DataFrame:
        spans = compare_suffixes(unpack(packed, hashes=False), b"".join(packed["text"]))
        return pack(spans, _slot(spans, slots), "slot")

    def remove(texts: pd.DataFrame, packed: pd.DataFrame) -> pd.DataFrame:
        spans = unpack(packed, hashes=False)
        found = spans.groupby(["doc_id", "text_key"]).indices
        starts, sizes = spans["start"].to_numpy().astype(np.int64), spans["size"].to_numpy().astype(np.int64)
        none, out = np.empty(0, np.int64), []
        for doc_id, key, text in zip(texts["doc_id"], texts["text_key"], texts["text"]):
            raw, at = _encode(text), found.get((doc_id, key), none)
            kept, runs = remove_spans(raw, starts[at], sizes[at])
            out.append((doc_id, len(raw), len(raw) - len(kept), runs, kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_slot = texts.groupBy("slot")
    cuts = by_slot.cogroup(parsed.where("NOT settled").groupBy("slot")).applyInPandas(
        cut, f"part long, {PACKED}, text binary"
    )
    spans = cuts.groupBy("part").applyInPandas(compare, f"slot long, {PACKED}")
    spans = spans.unionByName(parsed.where("settled").drop("settled"))
    kept = by_slot.cogroup(spans.groupBy("slot")).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != LAST, F.col("doc_id")))


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated strings of 50 bytes in the whole ``documents`` table."""
    kept = remove_repeats(read_table(prepare(spark), tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
