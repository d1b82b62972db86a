r"""Personal data in texts, found with Spark's own functions alone.

Patterns propose spans, checks confirm them, and words nearby adjust their score:

- ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits with a valid check digit) and
  ``phone`` (international, 9 to 15 digits) are always reported; the score only says how sure they are;
- ``iban`` needs the length its country has and a valid remainder modulo 97;
- ``ssn``, three groups of digits that could be much else, needs a word nearby that says what it is.

Spark's functions return matches without their place. It follows from the lengths of the
matches and of the text between them, which ``split`` gives for the same pattern.

The patterns take time in proportion to the text: a run of characters is tried from its start, or from
where the last match ended (``\G``), not from each of its characters, and nothing is given back.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from timeledger.llm.expressions import let
from timeledger.llm.tables import read_table

# Length of an IBAN by country, as registered under ISO 13616.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24,
    "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24, "SI": 19,
    "SK": 24, "SM": 27, "TR": 26,
}
LETTERS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
BEFORE, AFTER = 40, 20  # characters in which words count as nearby
NEARBY = 0.4  # what such a word adds to the score
ENOUGH = 0.5  # spans with a lower score are dropped, those of BASE_KINDS aside
BLOCK = 256


def _iban_pattern() -> str:
    length = IBAN_LENGTHS.get
    countries = ((n, "|".join(same)) for n, same in groupby(sorted(IBAN_LENGTHS, key=length), key=length))
    forms = "|".join(rf"(?:{names})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, names in countries)
    return rf"(?<![A-Za-z0-9])(?:{forms})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    pattern: str
    score: float
    words: tuple[str, ...]  # in lower case


KINDS = {
    "email": Kind(r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, ("mail", "contact")),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.5, ("ip", "address", "host", "server", "login")),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])++", 0.6, ("card", "visa", "credit", "karte", "carte", "tarjeta")),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, ("phone", "call", "tel", "mobil", "fax")),
    "iban": Kind(_iban_pattern(), 0.8, ("iban", "account", "bank", "konto", "compte", "cuenta")),
    "ssn": Kind(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, ("ssn", "social security")),
}
BASE_KINDS = ("email", "ip", "card", "phone")
NEEDED = {"email": "@", "phone": "+", "ip": ".", "ssn": "-"}  # without this, a text has no match
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def sums_before(values: Column) -> Column:
    """For every element of an array of whole numbers the sum of those before it, block by block."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))
    in_block = lambda block, before: F.transform(block, lambda _, k: before + total(F.slice(block, F.lit(1), k)))
    return F.flatten(let(blocks, lambda b: let(F.transform(b, total), lambda sums: F.transform(
        b, lambda block, k: let(total(F.slice(sums, F.lit(1), k)), lambda before: in_block(block, before))))))


def is_iban(text: Column) -> Column:
    """Whether the remainder modulo 97 is 1, with the first four characters moved to the end and letters as 10 to 35."""
    packed = F.replace(text, F.lit(" "), F.lit(""))
    characters = F.split(F.concat(F.substr(packed, F.lit(5)), F.left(packed, F.lit(4))), "")
    value = lambda c: F.instr(F.lit(DIGITS + LETTERS), c) - 1
    longer = lambda rest, v: (rest * F.when(v < 10, 10).otherwise(100) + v) % 97
    return F.aggregate(characters, F.lit(0), lambda rest, c: longer(rest, value(c))) == 1


def is_valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z")
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(13, 19), F.call_function("luhn_check", d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return is_iban(match) if kind == "iban" else F.lit(True)


def spans_of(kind: str, text: Column) -> Column:
    """The confirmed spans of one kind by start; null or empty if there are none."""
    pattern, score, words = KINDS[kind]

    def placed(matches: Column, between: Column, before: Column) -> Column:
        def span(match: Column, k: Column) -> Column:
            start = before[k] + F.length(between[k])
            near = F.lower(F.concat_ws(" ", F.right(between[k], F.lit(BEFORE)), F.left(between[k + 1], F.lit(AFTER))))
            known = reduce(lambda a, b: a | b, (near.contains(word) for word in words))
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                            F.least(F.lit(1.0), F.lit(score) + F.when(known, NEARBY).otherwise(0.0)).alias("score"),
                            is_valid(kind, match).alias("valid"))
        return F.transform(matches, span)

    lengths = lambda matches, between: F.zip_with(between, matches, lambda b, m: F.length(b) + F.coalesce(F.length(m), F.lit(0)))
    spans = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, let(F.split(text, pattern, -1), lambda between: let(
            sums_before(lengths(matches, between)), lambda before: placed(matches, between, before)))))
    spans = F.filter(spans, lambda s: s["valid"] if kind in BASE_KINDS else s["valid"] & (s["score"] >= ENOUGH))
    return F.when(text.contains(NEEDED[kind]), spans) if kind in NEEDED else spans


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """Add column ``into``: the personal data of each text, an array of (kind, start, end, score).

    Places count code points, the end is exclusive. Spans are ordered by kind, then start; those of different
    kinds may overlap. A null or empty text has an empty array. A column named ``into`` is replaced, all others
    stay, and so does every row. Nothing is shuffled.
    """
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    kept = lambda spans: F.transform(spans, lambda s: F.struct(*(s[name].alias(name) for name in ("kind", "start", "end", "score"))))
    found = let(F.coalesce(F.col(text), F.lit("")), lambda t: F.concat(*(F.coalesce(kept(spans_of(kind, t)), none) for kind in KINDS)))
    return docs.withColumn(into, found)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans always reported, all spans and their scores."""
    found = find_personal_data(read_table(spark, folder, "documents", "doc_id", "text")).select("doc_id", "personal_data")
    of_kind = lambda *kinds: F.filter("personal_data", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"),
        F.transform("personal_data", lambda s: s["score"]).alias("scores"))
