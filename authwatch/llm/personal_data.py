"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Everything is built-in column functions.  A pattern's matches are read with
``regexp_extract_all`` and the text between them with ``split``; the lengths
of both give each match's place, in code points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.functions.plan import evaluate_once
from authwatch.llm.arrays import running_starts

#: Characters before a match, back to the match before it, that are searched for a context word.
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans, ``confirm`` tests a matched string, and
    ``hint`` is a cheap pattern without which a text can hold no match.  A
    span scores ``prior``, plus ``CONTEXT_BONUS`` if one of ``context`` stands
    just before it.

    The patterns are written for the regular-expression engine: possessive
    repeats and a look-behind at the start of a run keep long runs of digits
    or letters from being scanned again from each of their characters.
    """

    name: str
    pattern: str
    confirm: object
    hint: str
    prior: float
    context: tuple[str, ...] = field(default=())


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _has_digits(low: int, high: int):
    return lambda hit: F.length(_digits(hit)).between(low, high)


def _ip_parts(hit: Column) -> Column:
    return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _card_number(hit: Column) -> Column:
    return _has_digits(16, 19)(hit) & F.call_function("luhn_check", _digits(hit))


def _iban_checksum(hit: Column) -> Column:
    """ISO 7064 mod 97-10: the first four characters moved to the end, letters as 10 to 35."""
    plain = F.replace(hit, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    step = lambda acc, c: F.when(c.between("0", "9"), acc * 10 + F.ascii(c) - 48).otherwise(acc * 100 + F.ascii(c) - 55)
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(step(acc, c) % 97)) == 1


#: Characters of an IBAN without spaces, and the countries whose IBANs have so many.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items()) + r")\b"

#: A span is kept from this score on.
KEEP_SCORE = 0.6
CONTEXT_BONUS = 0.2

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda hit: F.lit(True), "@", 0.8, ("mail", "contact", "write")),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_parts, r"[0-9]\.[0-9]", 0.7, ("ip", "host", "address")),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card_number, r"[0-9][ -]?[0-9]", 0.8, ("card", "visa", "payment", "karte", "carte", "tarjeta")),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(8, 15), r"\+[0-9]", 0.7, ("phone", "call", "tel", "fax")),
    Kind("iban", _IBAN, _iban_checksum, "[A-Z]{2}[0-9]{2}", 0.8, ("iban", "account", "konto")),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda hit: F.lit(True),
         "[0-9]{3}-[0-9]{2}-", 0.45, ("ssn", "social security", "tax id")),
)


def _matches(text: Column, kind: Kind) -> Column:
    """Each match of the pattern with the length and end of the text before it."""
    context = "(?i)" + "|".join(kind.context)
    before = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.struct(
        F.length(gap).cast("bigint").alias("gap"), F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).rlike(context).alias("context")))
    found = F.zip_with(F.regexp_extract_all(text, F.lit(kind.pattern), 0), before, lambda hit, b: F.struct(
        hit.alias("hit"), b["gap"].alias("gap"), b["context"].alias("context")))
    nothing = F.array().cast("array<struct<hit:string,gap:bigint,context:boolean>>")
    return F.when(text.rlike(kind.hint), F.filter(found, lambda m: m["hit"].isNotNull())).otherwise(nothing)


def _spans(matches: Column, kind: Kind) -> Column:
    starts = running_starts(F.transform(matches, lambda m: m["gap"] + F.length(m["hit"])))
    scored = F.zip_with(matches, starts, lambda m, start: F.struct(
        F.lit(kind.name).alias("kind"),
        (start + m["gap"]).alias("start"),
        (start + m["gap"] + F.length(m["hit"])).alias("end"),
        F.when(kind.confirm(m["hit"]), kind.prior + F.when(m["context"], CONTEXT_BONUS).otherwise(0.0)).otherwise(0.0).alias("score")))
    return F.filter(scored, lambda span: span["score"] >= KEEP_SCORE)


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans``: every span of personal data in the whole text, in order of kind, then place.

    A span has its kind, its start and end in code points (end exclusive) and
    a score.  Per kind, matches are the leftmost that don't overlap; one that
    fails its checksum or stays under ``KEEP_SCORE`` is dropped and not tried
    again shorter.  Spans of different kinds may overlap.  A null or empty
    text has none.  Rows are neither joined nor shuffled: repeated rows and
    other columns pass through, and a column already named ``spans`` is
    replaced.
    """
    kept = [c for c in docs.columns if c.lower() != spans.lower()]
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = [f"_matches_{kind.name}" for kind in kinds]
    found = evaluate_once(docs, [F.col(f"`{c}`") for c in kept], [_matches(source, kind).alias(n) for kind, n in zip(kinds, names)])
    every = F.concat(*[_spans(F.col(n), kind) for kind, n in zip(kinds, names)])
    return evaluate_once(found, [F.col(f"`{c}`") for c in kept], [every.alias(spans)])


def _masked(text: Column, kind: Kind) -> Column:
    context = "(?i)" + "|".join(kind.context)

    def piece(gap: Column, hit: Column) -> Column:
        known = F.lit(kind.prior >= KEEP_SCORE) | F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS).rlike(context)
        mask = F.when(kind.confirm(hit) & known, f"[{kind.name.upper()}]").otherwise(hit)
        return F.concat(gap, F.when(hit.isNull(), "").otherwise(mask))

    pieces = F.zip_with(F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), 0), piece)
    return F.when(text.rlike(kind.hint), F.array_join(pieces, "")).otherwise(text)


def mask_personal_data(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Each kind is masked in the text that the kinds before it left; IP
    addresses go last, as a phone number's span may hold one.  A text without
    personal data, null or empty stays as it is, as do rows and other columns.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    columns = [F.col(f"`{c}`") for c in docs.columns]
    for kind in sorted(kinds, key=lambda k: k.name == "ip"):
        docs = evaluate_once(docs, others, [_masked(F.col(f"`{text}`"), kind).alias(text)])
    return docs.select(*columns)
