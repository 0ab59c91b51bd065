"""Finding personal data with labelers whose reliability is learned, not set.

Patterns propose spans: e-mail addresses, IP addresses, card numbers and phone
numbers in their strict written forms (the base spans, which are always
reported), and looser forms of the same that are often something else. Three
labelers vote on every proposal: a pattern labeler (well-formed by its
kind's own rules), a gazetteer labeler (known top-level domains, address
blocks, card issuers, dialling codes) and a context labeler (words before the
span that announce its kind). Nobody says which votes are right. Expectation
maximisation estimates from how often the labelers agree how reliable each is
for each kind. Its verdicts train a logistic span classifier that also looks
at the span itself, and the loose proposals it is sure of are added.

All work on texts and spans is done by DataFrame expressions in one pass over
the corpus without a shuffle of texts. The labelers' votes are counted first,
so the models learn from a table of at most a few hundred rows.

Defined results for odd rows: a null or empty text has no spans. Repeated rows
are judged alike, an empty table gives an empty result, and columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.corpus import read_table
from basketry.sources.workspace import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")

# Repetitions are possessive and begin where a run of their characters begins,
# so a long run is read once and never again from its middle.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits with single spaces or hyphens between them.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(] ?at ?[\])] ?[A-Za-z0-9-]{1,63}+"
             r"(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
    "phone": r"(?<![0-9+)(.-])(?<![0-9+)(.-] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
}
# A cheap test that a text can hold the pattern at all.
HINTS = {"email": "instr(text, '@') > 0", "phone": "instr(text, '+') > 0"}
CONTEXT = {
    "email": "mail|contact|write|reach|address",
    "ip": r"\bip\b|host|server|client|login|connect",
    "card": "card|visa|master|amex|credit|debit|pay",
    "phone": "phone|call|tel|mobile|fax|dial|contact",
}
CONTEXT_LENGTH = 40
SURE = 0.9
# Matches of a text are given their places in parts of so many, as adding to an array copies it.
PART = 256

DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
# Digits from the right, every second one doubled; the sum must end in zero.
LUHN = f"""aggregate(sequence(1, length({DIGITS})), 0, (sum, i) -> sum + (
    CAST(substr({DIGITS}, -i, 1) AS int) * (2 - i % 2)
    - if(i % 2 = 0 AND CAST(substr({DIGITS}, -i, 1) AS int) > 4, 9, 0))) % 10 = 0"""
OCTETS = """forall(split(s.value, '[.]'), p -> length(trim(LEADING '0' FROM p)) <= 3
    AND CAST(concat('0', right(p, 3)) AS int) <= 255)"""
WELL_FORMED = {
    "email": "s.value RLIKE '^[A-Za-z0-9]' AND NOT s.value RLIKE '[.]{2}'",
    "ip": OCTETS,
    "card": LUHN,
    "phone": f"length({DIGITS}) BETWEEN 10 AND 13",
}
KNOWN = {
    "email": "lower(s.value) RLIKE '(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|it|nl)$'",
    "ip": "NOT s.value RLIKE '^(0|22[4-9]|2[3-5][0-9])[.]'",
    "card": f"{DIGITS} RLIKE '^(4|5[1-5]|2[2-7]|3[47]|6)'",
    "phone": f"{DIGITS} RLIKE '^(1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])'",
}


def _case(by_kind: dict[str, str]) -> str:
    return "CASE s.kind " + " ".join(f"WHEN '{k}' THEN {rule}" for k, rule in by_kind.items()) + " ELSE false END"


def _proposals(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start, end, value, text before and whether strict."""
    patterns = [(kind, True, p) for kind, p in STRICT.items()] + [(kind, False, p) for kind, p in LOOSE.items()]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    values = [F.when(F.expr(HINTS.get(kind, "true") if strict else "true"),
                     F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none).alias(f"found_{i}")
              for i, (kind, strict, p) in enumerate(patterns)]
    # The pieces between matches give each match its place and the text before it.
    between = [F.when(F.size(f"found_{i}") > 0, F.split("text", p, -1)).otherwise(none).alias(f"gaps_{i}")
               for i, (_, _, p) in enumerate(patterns)]
    span = "struct<kind: string, strict: boolean, start: int, stop: int, value: string, before: string>"
    spans = [f"""if(size(found_{i}) = 0, CAST(array() AS array<{span}>), flatten(transform(
        aggregate(transform(sequence(0, (size(found_{i}) - 1) DIV {PART}), p -> aggregate(
                sequence(p * {PART}, least(size(found_{i}), (p + 1) * {PART}) - 1), 0,
                (sum, n) -> sum + length(gaps_{i}[n]) + length(found_{i}[n]))),
            array(0), (starts, size) -> array_append(starts, element_at(starts, -1) + size)),
        (start, p) -> aggregate(slice(found_{i}, p * {PART} + 1, {PART}),
            CAST((p * {PART}, start, array()) AS struct<n: int, at: int, spans: array<{span}>>),
            (a, v) -> CAST((a.n + 1, a.at + length(gaps_{i}[a.n]) + length(v), array_append(a.spans, CAST((
                '{kind}', {str(strict).lower()}, a.at + length(gaps_{i}[a.n]), a.at + length(gaps_{i}[a.n]) + length(v),
                v, right(gaps_{i}[a.n], {CONTEXT_LENGTH})) AS {span})))
                AS struct<n: int, at: int, spans: array<{span}>>), a -> a.spans))))"""
             for i, (kind, strict, _) in enumerate(patterns)]
    return (texts.select("doc_id", "text", *values)
            .select("doc_id", *[f"found_{i}" for i in range(len(patterns))], *between)
            .select("doc_id", F.expr(f"concat({', '.join(spans)})").alias("spans")))


def _voted(proposals: DataFrame) -> DataFrame:
    """Proposals with their base test and votes; loose ones that overlap a base span are dropped."""
    base = f"""s.strict AND CASE s.kind WHEN 'ip' THEN {OCTETS} WHEN 'card' THEN {LUHN}
        WHEN 'phone' THEN length({DIGITS}) BETWEEN 8 AND 15 ELSE true END"""
    announced = " OR ".join(f"s.kind = '{k}' AND lower(s.before) RLIKE '{words}'" for k, words in
                            ((k, w.replace("\\", "\\\\")) for k, w in CONTEXT.items()))
    voted = F.expr(f"""transform(spans, s -> struct(s.kind AS kind, s.start AS start, s.stop AS stop, {base} AS base,
        {_case(WELL_FORMED)} AS formed, {_case(KNOWN)} AS known, ({announced}) AS announced,
        s.value RLIKE '[ ().-]' AS spaced, s.before RLIKE '(^|\\\\s)$' AS apart))""")
    alone = F.expr("""filter(spans, s -> s.base
        OR NOT exists(sure, b -> b.start < s.stop AND s.start < b.stop))""")
    return (proposals.select("doc_id", voted.alias("spans")).select("doc_id", "spans", F.expr("filter(spans, s -> s.base)").alias("sure"))
            .select("doc_id", alone.alias("spans")))


def label_reliability(counts: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The probability that a span is real, for each combination of votes.

    ``counts`` holds how often each combination occurs. Starting from the
    majority, the share of real spans and each labeler's rates of true and
    false alarms are estimated in turn with the probabilities that follow from
    them. One imagined span of each kind keeps every rate between 0 and 1.
    """
    real = {votes: 0.1 + 0.8 * sum(votes) / len(votes) for votes, _ in counts}
    for _ in range(rounds):
        total = sum(n for _, n in counts)
        true = sum(n * real[v] for v, n in counts)
        share = (true + 1) / (total + 2)
        rates = [((sum(n * real[v] for v, n in counts if v[j]) + 1) / (true + 2),
                  (sum(n * (1 - real[v]) for v, n in counts if v[j]) + 1) / (total - true + 2))
                 for j in range(len(counts[0][0]) if counts else 0)]
        for votes, _ in counts:
            yes, no = share, 1 - share
            for vote, (hit, alarm) in zip(votes, rates):
                yes *= hit if vote else 1 - hit
                no *= alarm if vote else 1 - alarm
            real[votes] = yes / (yes + no)
    return real


def train_classifier(rows: list[tuple[list[float], float, int]], rounds: int = 300) -> list[float]:
    """Weights of a logistic model of ``(features, target, count)`` rows, by gradient steps."""
    width = len(rows[0][0]) if rows else 0
    weights, total = [0.0] * width, sum(n for _, _, n in rows)
    for _ in range(rounds):
        step = [-0.001 * w for w in weights]
        for x, target, n in rows:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(map(float.__mul__, weights, x))))))
            step = [s + (target - p) * v * n / total for s, v in zip(step, x)]
        weights = [w + 2 * s for w, s in zip(weights, step)]
    return weights


FEATURES = ("formed", "known", "announced", "spaced", "apart")


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``.

    A span has ``kind``, ``start`` and ``stop`` (in code points, end exclusive)
    and ``base``, whether it is of strict form; spans are ordered by kind, then start.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    voted = _voted(_proposals(docs)).checkpoint()
    # At most 4 kinds x 2^5 combinations.
    counts = (voted.select(F.explode("spans").alias("s")).select("s.kind", *[f"s.{f}" for f in FEATURES])
              .groupBy("kind", *FEATURES).count().collect())
    rows = []
    for number, kind in enumerate(KINDS):
        own = [r for r in counts if r["kind"] == kind]
        votes: dict[tuple[bool, ...], int] = {}
        for r in own:
            key = (r.formed, r.known, r.announced)
            votes[key] = votes.get(key, 0) + r["count"]
        real = label_reliability(list(votes.items()))
        rows += [([float(k == number) for k in range(len(KINDS))] + [float(r[f]) for f in FEATURES],
                  real[r.formed, r.known, r.announced], r["count"]) for r in own]
    weights = train_classifier(rows) or [0.0] * (len(KINDS) + len(FEATURES))
    score = " + ".join([f"CASE s.kind {' '.join(f"WHEN '{k}' THEN {w!r}D" for k, w in zip(KINDS, weights))} END",
                        *[f"if(s.{f}, {w!r}D, 0D)" for f, w in zip(FEATURES, weights[len(KINDS):])]])
    order = " ".join(f"WHEN '{k}' THEN {i}" for i, k in enumerate(KINDS))
    # A loose form is added only if its own rules and one more labeler speak for it.
    kept = f"""filter(spans, s -> s.base OR (s.formed AND (s.known OR s.announced)
        AND {score} > {math.log(SURE / (1 - SURE))!r}D))"""
    return voted.select("doc_id", F.expr(f"""transform(array_sort(transform({kept}, s -> struct(
        CASE s.kind {order} END AS place, s.start AS start, s.stop AS stop, s.kind AS kind, s.base AS base))),
        s -> struct(s.kind AS kind, s.start AS start, s.stop AS stop, s.base AS base))""").alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    found = personal_spans(read_table(spark, folder, "documents"))
    named = "transform({}, s -> concat_ws(':', s.kind, CAST(s.start AS string), CAST(s.stop AS string)))"
    return found.select(
        "doc_id", *[F.expr(f"CAST(size(filter(spans, s -> s.base AND s.kind = '{k}')) AS bigint)").alias(f"n_{k}")
                    for k in KINDS],
        F.sha2(F.concat_ws(",", F.expr(named.format("filter(spans, s -> s.base)"))), 256).alias("base_sha256"),
        F.concat_ws(",", F.expr(named.format("spans"))).alias("spans"))
