"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

E-mail addresses, IP addresses, payment cards and international phone numbers
are reported whenever their pattern and check hold.  Bank accounts, secret
keys, local phone numbers and identity numbers look more like ordinary text:
form and checksum give them part of the score that they need, and words such
as "token" or "call" shortly before or after the span give the rest.  In a list
of numbers or keys, such a word counts for all of them.

All of it is array and string functions.  Possessive quantifiers and the
condition that a match starts where its run does keep the search linear on
long runs; both leave the matches unchanged.  Where a bank account ends among
capitalised words and numbers only its checksum tells, so every end is tried.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.llm.quality import let

LEAST_SCORE = 0.6
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40
_SPANS = "array<struct<start:int,kind:int,end:int,score:double>>"
# How long the bank accounts of a country are.
ACCOUNT_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _address(match: Column) -> Column:
    """Every part is at most 255, leading zeros aside."""
    part = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(\.{part}){{3}}$")


def _card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _account(match: Column) -> Column:
    """The mod-97 check of bank accounts: the first four characters go last, and letters count from 10."""
    plain = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    numbers = F.transform(F.regexp_extract_all(moved, F.lit("(.)"), F.lit(1)), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(numbers, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def _account_part(candidate: Column) -> Column:
    """The account that ``candidate`` starts with: of all ends that pass the check the one that fits its country, else the last."""

    def ranked(whole: Column) -> Column:
        size = F.length(F.regexp_replace(whole, " ", "")).cast("string")
        fits = F.lit(ACCOUNT_LENGTHS).contains(F.concat(F.left(whole, F.lit(2)), size))
        return F.struct(fits.alias("fits"), F.length(whole).alias("size"), whole.alias("whole"))

    ends = let(F.split(candidate, " "), lambda words: F.transform(words, lambda _, i: F.array_join(F.slice(words, 1, i + 1), " ")))
    return F.array_max(F.transform(F.filter(ends, _account), ranked))["whole"]


def _always(match: Column) -> Column:
    return match.isNotNull()


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``score`` is what pattern and check give, ``context`` are words that add to it.

    With ``part`` the pattern matches only how a span starts and looks ahead at
    a candidate, its first group; ``part`` gives the span in it or null.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    part: Callable[[Column], Column] | None = None


BASE_KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15)),
)
MORE_KINDS = (
    Kind(
        "account",
        r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])))[A-Z]{2}[0-9]{2}",
        _always,
        0.8,
        "iban|account|konto|compte|cuenta",
        _account_part,
    ),
    Kind("secret", r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}+|[0-9A-F]{32,64}+)(?![A-Za-z0-9])", _always, 0.4, "token|secret|key|passw|credential|auth"),
    Kind("local_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", _always, 0.4, "call|phone|tel|fax|mobile"),
    Kind("identity", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _always, 0.4, "ssn|social|identity|tax"),
)
KINDS = (*BASE_KINDS, *MORE_KINDS)


def _told(gaps: Column, nearest: Callable[[Column, Column], Column], words: str) -> Column:
    """Whether ``words`` tell of the match beyond each gap: by the gap's ``nearest`` characters, or past a short gap by telling of the match before."""

    def step(done: Column, gap: Column) -> Column:
        own = F.lower(nearest(gap, F.lit(CONTEXT_CHARS))).rlike(words)
        listed = (F.length(gap) <= CONTEXT_CHARS) & F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(False))
        return F.concat(done, F.array(own | listed))

    return F.aggregate(gaps, F.array().cast("array<boolean>"), step)


def spans_of(text: Column, number: int, kind: Kind) -> Column:
    """Start, end (in characters) and score of each leftmost, non-overlapping match that is confirmed.

    The texts between matches, from splitting at them, give their places.
    Spans of a kind with ``part`` may overlap, so a chance one hides no other.
    """

    def in_context(between: Column) -> Column:
        """For each match, whether a context word lies before or after it."""
        n = F.size(between) - 1
        before = _told(F.slice(between, 1, n), F.right, kind.context)
        after = F.reverse(_told(F.reverse(F.slice(between, 2, n)), F.left, kind.context))
        return F.zip_with(before, after, lambda a, b: a | b)

    def placed(matches: Column) -> Column:
        return let(F.split(text, kind.pattern), lambda between: confirmed(matches, between))

    def confirmed(matches: Column, between: Column) -> Column:
        found = F.transform(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1)), kind.part) if kind.part else matches
        told = in_context(between) if kind.context else F.transform(matches, lambda _: F.lit(False))
        steps = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("b"), matches.alias("m"), found.alias("found"), told.alias("told"))
        score = F.lit(kind.score)
        none = F.array().cast(_SPANS)

        def step(done: Column, x: Column) -> Column:
            start = done["at"] + F.length(x["b"])
            end = start + F.length(x["found"])
            own = score + F.when(x["told"], CONTEXT_SCORE).otherwise(0.0)
            found = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), own.alias("score"))
            taken = F.when(kind.confirmed(x["found"]) & (own >= LEAST_SCORE), F.array(found)).otherwise(none)
            return F.struct((start + F.length(x["m"])).alias("at"), F.concat(done["spans"], taken).alias("spans"))

        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return let(matches, lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(F.array().cast(_SPANS)))


def find_spans(text: Column) -> Column:
    """All spans of a text by start, then kind; those of ``MORE_KINDS`` only where no base span lies."""
    base = F.concat(*(spans_of(text, i, k) for i, k in enumerate(BASE_KINDS)))
    more = F.concat(*(spans_of(text, i, k) for i, k in enumerate(MORE_KINDS, len(BASE_KINDS))))

    def joined(b: Column) -> Column:
        free = F.filter(more, lambda x: ~F.exists(b, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
        return F.array_sort(F.concat(b, free))

    return let(base, joined)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span, and what overlaps it, replaced by its kind in brackets."""
    names = F.array(*(F.lit(f"[{k.name}]") for k in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substr(text, done["at"] + 1, s["start"] - done["at"])
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(kept, names[s["kind"]]))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    whole = lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, whole)).otherwise(text)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` and ``found`` (spans with start, kind, end and score) of every row.

    A null or empty text has no spans; repeated rows and null keys stay; an
    empty table gives no rows; other columns are ignored.
    """
    return docs.select(F.col(key), F.col(text), find_spans(F.coalesce(text, F.lit(""))).alias("found"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all rows and other columns stay."""
    return docs.withColumn(text, let(find_spans(F.coalesce(text, F.lit(""))), lambda s: redacted(F.col(text), s)))
