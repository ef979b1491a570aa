"""Personal data: patterns propose spans, checksums confirm them, context scores them.

Everything runs as column expressions. The patterns use possessive repeats and
start only where a run of their characters starts, so the time they take grows
in proportion to the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embertide.llm.text import ascii_lower, whole_text
from embertide.session import prepare, read_table


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``hint`` is a pattern without which none occurs."""

    name: str
    pattern: str
    hint: str
    score: float
    context: str


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, r"mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", 0.7, r"card|visa|credit|debit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.6, r"phone|\btel|call|mobile|fax"),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11}[\s\S]{0,100}))[A-Z]{2}[0-9]{2}", "", 0.7,
        r"iban|account|bank|transfer",
    ),
)
# A match of an account number is only its first characters, as the pattern can't
# tell where it ends; the group holds the longest number and its context.
IBAN_HEAD = 4
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1
RESULTS_PER_ARRAY = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def weigh(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + weigh(i)) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number passes the mod-97 check of IBANs."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(turned, F.lit(0), step) == 1


def account_number(window: Column) -> Column:
    """The longest account number that a text starts with and a word ends with, or null."""
    run = F.regexp_extract(window, r"^[A-Z0-9]{4}(?:\x20?[A-Z0-9]){11,30}+[A-Za-z0-9]?", 0)
    words = F.split(run, " ")
    starts = F.transform(
        F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, F.lit(1), n), " ")
    )
    whole = lambda v: v.rlike(r"^(?:\x20?[A-Z0-9]){15,34}$")
    return F.get(F.reverse(F.filter(starts, lambda v: F.when(whole(v), mod97_valid(v)).otherwise(False))), F.lit(0))


def running(items: Column, first: Column, step) -> Column:
    """What ``step(before, item)`` gives for each item in turn, beginning with ``first``.

    Results are gathered in short arrays, as each addition copies the whole array
    that it goes to. So time grows hardly faster than the number of items.
    """
    last = lambda found: F.element_at(found, -1)

    def gather_all(items: Column) -> Column:
        def gather(found: Column, nth: Column) -> Column:
            part = F.slice(items, nth * RESULTS_PER_ARRAY + 1, F.lit(RESULTS_PER_ARRAY))
            add = lambda out, item: F.concat(out, F.array(step(last(out), item)))
            return F.concat(found, F.array(F.aggregate(part, F.array(last(last(found))), add)))

        parts = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / RESULTS_PER_ARRAY).cast("int"))
        return F.aggregate(parts, F.array(F.array(first)), gather)

    # As the argument of a function the items are worked out once, not once per part.
    found = F.get(F.transform(F.array(items), gather_all), F.lit(0))
    # Each array begins with the last result of the one before.
    return F.flatten(F.transform(found, lambda part: F.slice(part, F.lit(2), F.size(part))))


def _apart(spans: Column) -> Column:
    """Spans in order, without those that start within an earlier one."""
    state = lambda end, kept: F.struct(end.cast("int").alias("end"), kept.alias("kept"))
    judged = running(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))),
        state(F.lit(0), F.lit(False)),
        lambda before, s: state(
            F.greatest(before["end"], F.when(before["end"] <= s["start"], s["end"])), before["end"] <= s["start"]
        ),
    )
    kept = F.zip_with(spans, judged, lambda s, before: F.when(before["kept"], s))
    return F.when(F.size(spans) > 1, F.array_compact(kept)).otherwise(spans)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Leading zeros are harmless; three digits at most are left to compare.
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).cast("int") <= 255))
    if kind == "card":
        n = F.length(_digits(value))
        return F.when(n.between(14, 19), luhn_valid(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return value.isNotNull() if kind == "iban" else F.lit(True)


def _spans(gaps: Column, values: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind from its matches and the texts between them."""
    is_iban = kind.name == "iban"
    matched = lambda value: F.lit(IBAN_HEAD) if is_iban else F.length(value)
    # A match ends after all gaps up to it and all matches with it.
    lengths = F.transform(values, lambda value, i: F.length(F.get(gaps, i)) + matched(value))
    ends = running(lengths, F.lit(0), lambda end, length: end + length)
    starts = F.zip_with(ends, values, lambda end, value: end - matched(value))

    def span(value: Column, i: Column) -> Column:
        after = F.get(gaps, i + 1)
        if is_iban:
            window, value = value, account_number(value)
            after = F.substring(window, F.length(value) + 1, F.length(window))
        near = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS)))
        bonus = F.when(ascii_lower(near).rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(0).alias("start"), F.lit(KINDS.index(kind)).alias("nth_kind"), F.lit(kind.name).alias("kind"),
            F.length(value).alias("end"), value.alias("value"), F.round(F.lit(kind.score) + bonus, 2).alias("score"),
        )

    placed = F.zip_with(
        starts,
        F.transform(values, span),
        lambda start, s: F.struct(
            start.alias("start"), s["nth_kind"].alias("nth_kind"), s["kind"].alias("kind"),
            (start + s["end"]).alias("end"), s["value"].alias("value"), s["score"].alias("score"),
        ),
    )
    confirmed = F.filter(placed, lambda s: _confirmed(kind.name, s["value"]))
    return _apart(confirmed) if is_iban else confirmed


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: spans by start, then kind, in code points.

    A span has its kind, value, end (exclusive) and a score from 0 to 1, which
    context words nearby raise. Null texts are empty; rows may repeat; other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.col("text")
    texts = docs.select("doc_id", whole_text("text").alias("text"))
    matched = texts.select(
        "*",
        *[
            F.when(text.contains(k.hint), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(int(k.name == "iban")))).alias(f"{k.name}_values")
            for k in KINDS
        ],
    )
    some = lambda k: F.size(f"{k.name}_values") > 0
    split = matched.select(
        "*", *[F.when(some(k), F.split(text, k.pattern, -1)).alias(f"{k.name}_gaps") for k in KINDS]
    )
    each = [
        F.when(some(k), _spans(F.col(f"{k.name}_gaps"), F.col(f"{k.name}_values"), k)) for k in KINDS
    ]
    return split.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*each)))).alias("found"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts by kind and the span lists of ``find_personal_data`` as text."""
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.array_max(F.col("found.score")).alias("top_score"),
    )


def run_find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return span_digests(find_personal_data(read_table(prepare(spark), tables_dir, "documents")))
