"""Language-model scores from a probabilistic suffix tree.

The model predicts each byte of a text's words from the bytes before it.  A context of
several bytes stays in the tree only if its next-byte distribution differs enough from that
of the context one byte shorter; a text is scored with the longest context the tree holds
at each place.  The distributions are smoothed towards those of shorter contexts, so no byte
has probability zero.  The tree grows with the corpus, so tasks load it in parts of bounded
size and add up the partial scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.texts import stored, whole

CONTEXT = 5  # bytes of the longest context; with the next byte they fit a long
FREQUENT_WORDS = 1 << 18
PART_ROWS = 6_000_000
END = b"\n"  # ends a text; no word holds it

_WORDS_AT_ONCE = 300_000
_BYTES_AT_ONCE = 1 << 22


def _lines(texts: list[bytes | None]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Each text's words, the grams of all its places, and the number of places per text."""
    words = [(text or b"").lower().split() for text in texts]
    lines = [b" ".join(w) + END for w in words]
    data = np.frombuffer(b"".join(chain.from_iterable((END * CONTEXT, line) for line in lines)), np.uint8)
    gram = data[CONTEXT:].astype(np.int64)
    for back in range(1, CONTEXT + 1):
        gram |= data[CONTEXT - back:len(data) - back].astype(np.int64) << 8 * (CONTEXT + 1 - back)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    before = np.cumsum(lengths) - lengths + CONTEXT * np.arange(len(lines))
    return words, gram[np.arange(lengths.sum()) + np.repeat(before - (np.cumsum(lengths) - lengths), lengths)], lengths


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have a bounded number of bytes, or a single text."""
    ends = np.cumsum([len(x.as_buffer() or b"") if x.is_valid else 0 for x in batch.column("text")])
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + _BYTES_AT_ONCE, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter = Counter()
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def batch(column: str, keys: pa.Array, n: pa.Array) -> pa.RecordBatch:
        other = pa.nulls(len(n), pa.int64() if column == "word" else pa.binary())
        return pa.RecordBatch.from_arrays([keys, other, n] if column == "word" else [other, keys, n],
                                          ["word", "gram", "n"])

    for part in chain.from_iterable(map(_slices, batches)):
        text_words, found, _ = _lines(part.column("text").to_pylist())
        for w in text_words:
            words.update(w)
        words[END] += len(text_words)
        if len(words) > _WORDS_AT_ONCE:
            yield batch("word", pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64()))
            words = Counter()
        found.sort()
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
        grams, place = np.unique(np.concatenate([grams, found[first]]), return_inverse=True)
        new = np.diff(np.append(first, len(found)))
        counts = np.bincount(place, weights=np.concatenate([counts, new]), minlength=len(grams)).astype(np.int64)
        if len(grams) > 4 * _WORDS_AT_ONCE:
            yield batch("gram", pa.array(grams), pa.array(counts))
            grams, counts = grams[:0], counts[:0]
    if words:
        yield batch("word", pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64()))
    if len(grams):
        yield batch("gram", pa.array(grams), pa.array(counts))


def corpus_counts(texts: DataFrame) -> DataFrame:
    """How often each word, and each run of bytes as long as the longest context and one more, occurs."""
    return stored(texts.mapInArrow(_count_batches, "word binary, gram bigint, n bigint")
                  .groupBy("word", "gram").agg(F.sum("n").alias("n")), "corpus-counts")


def suffix_tree(grams: DataFrame, evidence: float = 1.0) -> DataFrame:
    """The tree as ``depth, context, next, score, unseen``.

    ``score`` is the log10 probability of ``next`` after the context, and ``unseen`` what a
    byte never seen there adds to its score after the shorter context.  A context is kept if
    the log-likelihood its own distribution gains over the shorter context's exceeds
    ``evidence`` times the cost of its parameters, or if a longer kept context needs it.
    """
    level = lambda k: F.struct(F.lit(k).alias("depth"), _context(k).alias("context"))
    seen = stored(
        grams.select(F.inline(F.array(*[level(k) for k in range(CONTEXT + 1)])),
                     F.col("gram").bitwiseAND(F.lit(255)).alias("next"), "n")
        .groupBy("depth", "context", "next").agg(F.sum("n").alias("n")), "context-counts")
    totals = seen.groupBy("depth", "context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    seen = stored(seen.join(totals, ["depth", "context"]), "context-totals")
    smooth = lambda shorter: (F.col("n") + F.col("kinds") * shorter) / (F.col("total") + F.col("kinds"))
    levels = [stored(seen.where("depth = 0").withColumns({"p": smooth(F.lit(1 / 256)), "shorter": F.lit(1 / 256)}),
                     "tree-level")]
    for depth in range(1, CONTEXT + 1):
        above = levels[-1].select(F.col("context").alias("above"), "next", F.col("p").alias("shorter"))
        own = seen.where(F.col("depth") == depth).withColumn("above", F.shiftright("context", 8))
        levels.append(stored(own.join(above, ["above", "next"]).withColumn("p", smooth(F.col("shorter")))
                             .select(*levels[0].columns), "tree-level"))
    nodes = reduce(DataFrame.union, levels)
    gain = F.sum(F.col("n") * F.ln(F.col("n") / F.col("total") / F.col("shorter")))
    cost = evidence * F.first("kinds") * F.ln(F.first("total") + 1) / 2
    distinct = nodes.groupBy("depth", "context").agg((gain > cost).alias("differs")).where("differs or depth = 0")
    kept = distinct.select(F.explode(F.sequence(F.lit(0), "depth")).alias("to"), "depth", "context").select(
        F.col("to").alias("depth"), F.expr("shiftright(context, 8 * (depth - to))").alias("context")).distinct()
    return stored(
        nodes.join(kept, ["depth", "context"], "left_semi").select(
            "depth", "context", "next", F.log10("p").alias("score"),
            F.log10(F.col("kinds") / (F.col("total") + F.col("kinds"))).alias("unseen")), "suffix-tree")


def _context(depth: int) -> Column:
    """The latest ``depth`` bytes before a gram's last byte; the latest is the highest."""
    return F.shiftright("gram", 8 * (CONTEXT + 1 - depth)) if depth else F.lit(0).cast("bigint")


def tree_levels(nodes: pa.Table) -> list[tuple[np.ndarray, ...]]:
    """Per depth, the sorted context-and-next keys with their scores, and the contexts with theirs."""
    depth, context, following, score, unseen = (
        nodes.column(c).to_numpy() for c in ("depth", "context", "next", "score", "unseen"))
    levels = []
    for k in range(CONTEXT + 1):
        at = np.flatnonzero(depth == k)
        key = context[at] << 8 | following[at]
        at, key = at[np.argsort(key)], np.sort(key)
        contexts, first = np.unique(key >> 8, return_index=True)
        levels.append((key, score[at].astype(np.float32), contexts, unseen[at][first].astype(np.float32)))
    return levels


def gram_scores(levels: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> np.ndarray:
    """The log10 probability of each gram's last byte after the longest context held."""
    following = grams & 255
    out = np.full(len(grams), np.log10(1 / 256))
    for depth, (keys, score, contexts, unseen) in enumerate(levels):
        if not len(keys):
            break
        context = grams >> 8 * (CONTEXT + 1 - depth) if depth else np.zeros_like(grams)
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        held = contexts[at] == context
        out[held] += unseen[at[held]]
        key = context << 8 | following
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        known = keys[at] == key
        out[known] = score[at[known]]
    return out


def _score_batches(batches: Iterator[pa.RecordBatch], part, words, with_words: bool) -> Iterator[pa.RecordBatch]:
    (low, high, levels), (frequent, logs) = part.value, words.value
    logs = np.append(logs, 0.0)
    for batch in chain.from_iterable(map(_slices, batches)):
        text_words, grams, lengths = _lines(batch.column("text").to_pylist())
        kinds, place = np.unique(grams, return_inverse=True)
        inside = (kinds >= low) & (kinds < high)
        values = np.zeros(len(kinds))
        values[inside] = gram_scores(levels, kinds[inside])
        columns = [batch.column("doc_id"), batch.column("text_hash"),
                   pa.array(np.add.reduceat(values[place], np.cumsum(lengths) - lengths))]
        if with_words:
            n = np.fromiter(map(len, text_words), np.int64, len(text_words))
            flat = list(chain.from_iterable(text_words))
            found = np.fromiter(map(frequent.get, flat, repeat(-1)), np.int64, len(flat))
            bounds = np.append(0, np.cumsum(n))
            known = np.append(0, np.cumsum(found >= 0))
            summed = np.append(0, np.cumsum(logs[found]))
            rare = np.flatnonzero(found < 0)
            cuts = np.searchsorted(rare, bounds).astype(np.int32)
            columns += [
                pa.array(n + 1), pa.array(known[bounds[1:]] - known[bounds[:-1]]),
                pa.array(summed[bounds[1:]] - summed[bounds[:-1]]),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array([flat[i] for i in rare.tolist()], pa.binary()))]
        yield pa.RecordBatch.from_arrays(
            columns, ["doc_id", "text_hash", "score", "n_tokens", "known", "logs", "rare"][:len(columns)])


def _parts(tree: DataFrame) -> Iterator[tuple[int, int, list]]:
    """The tree in parts of bounded size, each a range of grams with all contexts it needs."""
    top = 1 << 8 * (CONTEXT + 1)
    room = F.expr(f"8 * ({CONTEXT + 1} - depth)")
    begins = F.when(F.col("depth") == 0, F.lit(0)).otherwise(F.call_function("shiftleft", "context", room))
    ends = F.when(F.col("depth") == 0, F.lit(top)).otherwise(
        F.call_function("shiftleft", F.col("context") + 1, room))
    count = -(-tree.count() // PART_ROWS)
    cuts = []
    if count > 1:
        shares = [i / count for i in range(1, count)]
        cuts = sorted(set(tree.agg(F.percentile_approx(begins, shares, 100_000)).first()[0]) - {0})
    for low, high in zip([0, *cuts], [*cuts, top], strict=True):
        yield low, high, tree_levels(tree.where((begins < high) & (ends > low)).toArrow())


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document, with its score by the tree and by single words.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.  The
    model learns from the rows where ``held_out``, an expression over ``doc_id``, is not true.  A null text counts as empty
    and consists of its end alone.  Words that occur often are looked up in a table of fixed
    size; the others, which no single word dominates, are joined.  Without any training text
    every word is unknown and every byte equally likely.
    """
    text = whole("text")
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       text.cast("binary").alias("text"), F.xxhash64(text).alias("text_hash"))
    counts = corpus_counts(rows.where("not held_out").select("text"))
    words = counts.where("word is not null").select("word", "n")
    kinds, total = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = {w: i for i, w in enumerate(top.column("word").to_pylist())}
    end_log = np.log10(1 + words.where(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    context = docs.sparkSession.sparkContext
    sent = context.broadcast((frequent, np.log10(top.column("n").to_numpy() + 1.0)))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = []
    for part in _parts(suffix_tree(counts.where("gram is not null").select("gram", "n"))):
        first = not scored
        schema = f"doc_id {kind}, text_hash bigint, score double"
        if first:
            schema += ", n_tokens bigint, known bigint, logs double, rare array<binary>"
        step = partial(_score_batches, part=context.broadcast(part), words=sent, with_words=first)
        scored.append(stored(rows.select("doc_id", "text_hash", "text").mapInArrow(step, schema)
                             .withColumn("row", F.monotonically_increasing_id()), "text-scores"))
    main = scored[0]
    rare = main.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    main = main.drop("rare").join(rare, "row", "left")
    score = F.col("score")
    for at, other in enumerate(scored[1:]):
        once = other.groupBy("doc_id", "text_hash").agg(F.first("score").alias(f"part_{at}"))
        same = main["doc_id"].eqNullSafe(once["doc_id"]) & (main["text_hash"] == once["text_hash"])
        main = main.join(once, same).drop(once["doc_id"], once["text_hash"])
        score = score + F.col(f"part_{at}")
    zero = lambda name: F.coalesce(name, F.lit(0))
    base = F.col("logs") + zero("rare_logs") + F.lit(float(end_log)) - F.col("n_tokens") * F.log10(
        F.lit(float(total + kinds + 1)))
    return main.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", (F.col("known") + zero("rare_known") + F.lit(int(total > 0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), score.alias("score"))
