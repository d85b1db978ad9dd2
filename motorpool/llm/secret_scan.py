"""Secret scans over a trigram index.

A rule is a regular expression.  The literal parts that every match must hold give a Boolean
query over trigrams: all parts, any spelling of a part, all trigrams of a spelling.  An
inverted index lists the documents of each trigram the queries name; intersecting its
postings leaves the few documents in which a rule can match, and only those are searched
with the expression.  Rules without a mandatory trigram search every document while the
index is built.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.llm.texts import row_key, stored, whole


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; one counts if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)

SPAN = "struct<start:bigint,end:bigint,rank:int,kind:string>"
_MOST_SPELLINGS = 64


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """The trigrams a match must hold, in lower case: all parts of any spelling of all trigrams.

    An empty list means that nothing is mandatory, so the rule must search every document.
    """
    parts: list[list[str]] = []
    last = _spellings(regex_parser.parse(pattern), [""], parts)
    parts.append(last)
    queries = []
    for part in parts:
        if part and all(len(text) >= 3 for text in part):
            grams = {frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in part}
            least = [g for g in grams if not any(other < g for other in grams)]
            queries.append(sorted(map(sorted, least)))
    return queries


def _spellings(nodes, heads: list[str], parts: list[list[str]]) -> list[str]:
    """Extend each spelling in ``heads`` by ``nodes``; where text is open, file the part and start anew."""
    for kind, value in nodes:
        if kind is op.LITERAL:
            tails = [chr(value).lower()]
        elif kind is op.SUBPATTERN:
            heads = _spellings(value[3], heads, parts)
            continue
        elif kind is op.BRANCH:
            open_parts: list[list[str]] = []
            tails = [text for branch in value[1] for text in _spellings(branch, [""], open_parts)]
            tails = [] if open_parts else tails
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            tails = [chr(v).lower() for _, v in value]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            inner: list[list[str]] = []
            once = _spellings(value[2], [""], inner)
            tails = [] if inner else ["", *once]
        else:
            tails = []
        if not tails or len(heads) * len(tails) > _MOST_SPELLINGS:
            parts.append(heads)
            heads = [""]
        else:
            heads = [head + tail for head in heads for tail in tails]
    return heads


def _spans(text: Column, rank: int, rule: Rule) -> Column:
    """The rule's spans in a text, found leftmost and without overlap, as places of characters."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = found if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    matches = F.arrays_zip(F.transform(found, lambda x: F.length(x)).alias("n"),
                           F.transform(tested, lambda x: F.length(x)).alias("tested"),
                           F.slice(between, F.lit(1), F.size(found)).alias("gap"))

    def step(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        span = F.struct(begin.alias("start"), (begin + m["n"]).alias("end"), F.lit(rank).alias("rank"),
                        F.lit(rule.kind).alias("kind"))
        spans = F.when(m["tested"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((begin + m["n"]).alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.regexp_like(text, F.lit(_probe(rule))),
                  F.aggregate(matches, start, step, lambda s: s["spans"])).otherwise(none)


def _probe(rule: Rule) -> str:
    """A cheap test that holds wherever the rule has a span: its open tail at full length."""
    if rule.group == 0 and rule.pattern.endswith("]+") and rule.pattern.startswith("["):
        return f"{rule.pattern[:-1]}{{{rule.least},}}"
    return rule.pattern


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id, spans``, the spans ordered by start and then by rule.

    A span holds ``start``, ``end`` (exclusive), both in characters, ``rank`` and ``kind`` of
    its rule.  A null text counts as empty and has no spans.  Rows repeated with one id and
    text each get their own row; columns other than the id and text are ignored.
    """
    queries = {rank: trigram_query(rule.pattern) for rank, rule in enumerate(rules)}
    indexed = {rank: query for rank, query in queries.items() if query}
    trigrams = sorted({t for query in indexed.values() for part in query for text in part for t in text})
    text = whole("text")
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    open_rules = [_spans(F.col("text"), rank, rules[rank]) for rank in queries if rank not in indexed]
    none = F.array().cast(f"array<{SPAN}>")
    scanned = stored(
        keyed.withColumn("lower", F.lower("text")).select(
            "doc_id", "text_hash", F.concat(none, *open_rules).alias("spans"),
            F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams],
                                    F.lit(None).cast("string"))).alias("trigrams")),
        "trigram-index",
    )
    hits = _verified(keyed, _candidates(scanned, indexed), rules, indexed)
    same = scanned["doc_id"].eqNullSafe(hits["doc_id"]) & (scanned["text_hash"] == hits["text_hash"])
    found = F.concat(scanned["spans"], F.coalesce(hits["spans"], none))
    return scanned.join(hits, same, "left").select(
        scanned["doc_id"], F.array_sort(found, _by_start).alias("spans"))


def _by_start(a: Column, b: Column) -> Column:
    return (F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
            .otherwise(F.signum(a["rank"] - b["rank"]))).cast("int")


def _candidates(scanned: DataFrame, indexed: dict[int, list[list[list[str]]]]) -> DataFrame:
    """Documents in whose postings every part of a rule's query is met, with those rules."""
    rows = [(t, rank, p, s, len(text)) for rank, query in indexed.items()
            for p, part in enumerate(query) for s, text in enumerate(part) for t in text]
    needs = scanned.sparkSession.createDataFrame(rows, "trigram string, rank int, part int, spelling int, needed int")
    parts = scanned.sparkSession.createDataFrame(
        [(rank, len(query)) for rank, query in indexed.items()], "rank int, parts int")
    document = ["doc_id", "text_hash"]
    postings = scanned.select(*document, F.explode("trigrams").alias("trigram")).distinct()
    return (
        postings.join(needs, "trigram")
        .groupBy(*document, "rank", "part", "spelling", "needed").agg(F.count(F.lit(1)).alias("met"))
        .where("met = needed")
        .groupBy(*document, "rank").agg(F.countDistinct("part").alias("met"))
        .join(parts, "rank").where("met = parts")
        .groupBy(*document).agg(F.collect_set("rank").alias("ranks"))
    )


def _verified(keyed: DataFrame, candidates: DataFrame, rules: tuple[Rule, ...], indexed) -> DataFrame:
    """The spans of the indexed rules in their candidate documents, one row per id and text."""
    chosen = stored(candidates, "secret-candidates")
    none = F.array().cast(f"array<{SPAN}>")
    spans = [F.when(F.array_contains("ranks", F.lit(rank)), _spans(F.col("text"), rank, rules[rank])).otherwise(none)
             for rank in indexed]
    same = keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed["text_hash"] == chosen["text_hash"])
    found = keyed.join(chosen, same).select(
        chosen["doc_id"], chosen["text_hash"], F.concat(none, *spans).alias("spans"))
    return stored(found.where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"]), "secret-spans")


def masked(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def step(state: Column, s: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        joined = F.when(s["start"] >= state["at"], F.concat(state["text"], before, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), joined.alias("text"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substr(text, (s["at"] + 1).cast("int"))))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` following; columns stay as they are.

    Ids may repeat or be null: each row is masked at the places of its own text.
    """
    secrets = find_secrets(docs.select(row_key(docs).alias("doc_id"), "text")).where(F.size("spans") > 0)
    found = stored(secrets.dropDuplicates(["doc_id"]), "masked-spans")
    spans = found["spans"]
    joined = docs.join(found, row_key(docs) == found["doc_id"], "left")
    new = {"text": F.when(spans.isNull(), docs["text"]).otherwise(masked(docs["text"], spans))}
    if "n_chars" in docs.columns:
        n_chars = F.length(new["text"]).cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(spans.isNull(), docs["n_chars"]).otherwise(n_chars)
    return joined.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])
