"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Spans of the base rules (e-mail addresses, IP addresses, card numbers, phone numbers with a country
code) always count.  Further rules find card and phone numbers that stand beside other digits, local
phone numbers and bank account numbers (IBAN); these count from a score of `MIN_SCORE`.  Everything
runs on DataFrame functions.

A null text counts as empty and has no spans.  Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextide.llm.text_spans import SPANS, as_kind, locate, mask, outside

KINDS = ("email", "ip", "card", "phone", "iban")
MIN_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40

#: Characters of a bank account number, and the countries that prescribe so many.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Numbers of the length that their country prescribes, whatever follows; of other countries, as many groups as there are."""
    known = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, countries in IBAN_LENGTHS.items()]
    other = rf"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# Possessive repeats and lookbehinds keep every search linear in the text's length.
_BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_MORE = {
    "card_alone": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone_alone": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{2,4}){2,3}(?![0-9])",
    "phone_local": r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "iban": _iban_pattern(),
}
_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write)\b",
    "ip": r"(?i)\b(?:ip|host|server|address)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|fax)\b",
    "iban": r"(?i)\b(?:iban|account|bank|transfer)\b",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backward = F.reverse(digits)

    def worth(i):
        digit = F.substring(backward, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end and letters read as 10 to 35."""
    plain = F.regexp_replace(value, r"\x20", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest, i):
        char = F.substring(turned, i, F.lit(1))
        return F.when(char.rlike("[0-9]"), (rest * 10 + char.cast("int")) % 97).otherwise((rest * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `base_spans` and `spans`: arrays of kind, start, end and score, by kind in the order of KINDS, then by start."""
    df = locate(docs.withColumn("_text", F.coalesce(F.col(text_column), F.lit(""))), "_text", {f"_p_{n}": p for n, p in (_BASE | _MORE).items()})
    found = {n: F.col(f"_p_{n}") for n in _BASE | _MORE}

    def counted(least: int, most: int):
        return lambda x: F.length(_digits(x["value"])).between(least, most)

    def card(x):
        return counted(13, 19)(x) & luhn_valid(_digits(x["value"]))

    def scored(name: str, kind: str, score: float) -> Column:
        def of(x):
            before = F.substring(F.col("_text"), F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_CHARS)))
            return F.lit(score) + F.when(before.rlike(_CONTEXT[kind]), 0.3).otherwise(0.0)
        return as_kind(valid[name], kind, of)

    valid = {
        "email": found["email"],
        "ip": F.filter(found["ip"], lambda x: x["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "card": F.filter(found["card"], card),
        "phone": F.filter(found["phone"], counted(9, 15)),
        "card_alone": F.filter(found["card_alone"], card),
        "phone_alone": F.filter(found["phone_alone"], counted(9, 15)),
        "phone_local": found["phone_local"],
        "iban": F.filter(found["iban"], lambda x: mod97_valid(x["value"])),
    }
    df = df.withColumns({f"_p_{n}": c for n, c in {
        "email": scored("email", "email", 0.7), "ip": scored("ip", "ip", 0.6), "card": scored("card", "card", 0.6), "phone": scored("phone", "phone", 0.6),
        "card_alone": scored("card_alone", "card", 0.6), "phone_alone": scored("phone_alone", "phone", 0.5),
        "phone_local": scored("phone_local", "phone", 0.3), "iban": scored("iban", "iban", 0.7)}.items()})
    df = df.withColumn("base_spans", F.concat(*(F.col(f"_p_{n}") for n in _BASE)).cast(SPANS))
    more = F.filter(F.concat(*(F.col(f"_p_{n}") for n in _MORE)), lambda x: x["score"] >= MIN_SCORE)
    df = df.withColumn("_more", F.when(F.size(more) > 0, outside(more, F.col("base_spans"))).otherwise(more))

    def order(x, y):
        kinds = F.array(*map(F.lit, KINDS))
        return F.coalesce(*(F.nullif(d, F.lit(0)) for d in (F.array_position(kinds, x["kind"]).cast("int") - F.array_position(kinds, y["kind"]).cast("int"), x["start"] - y["start"])), x["end"] - y["end"])

    both = F.array_sort(F.array_distinct(F.concat("base_spans", "_more")), order)
    df = df.withColumn("spans", F.when(F.size("_more") > 0, both).otherwise(F.col("base_spans")))
    return df.drop("_text", "_more", *(f"_p_{n}" for n in found))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same columns and rows, with all personal data in the text replaced by its kind, such as <EMAIL>."""
    found = find_personal_data(docs, text_column)
    return found.select(*(mask(F.col(c), F.col("spans")).alias(c) if c == text_column else F.col(c) for c in docs.columns))
