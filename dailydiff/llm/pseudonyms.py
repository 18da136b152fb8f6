"""Replace personal values in texts by keyed pseudonyms of the same format.

Every value goes through a Feistel permutation of its own format, so equal values get equal
pseudonyms in all documents, different ones stay different, and card numbers, addresses and
dates stay valid.  All steps are Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailydiff.session import load_table

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
SECRET = r"""(?<![A-Za-z])(?i:token|secret|password|passwd|api[_-]?key)\s*+[=:]\s*+"[^"\s]{8,}+\""""
#: Country codes are told apart by their first digits, so a number without separators is read the same way.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: With area code in brackets; international, 7 to 15 digits in any groups; national, ten digits in three groups.
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)"
         r"|(?:(?<![\d+])|(?=\+\d{1,3}[ .-]))\+[1-9](?:(?:[ .-]|[ .-]?\(|\)[ .-]?)?\d){6,14}(?!\d)"
         r"|(?<![\d+])(?<!\d[.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)")
IPV4 = rf"(?<![\d.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\d|\.\d)"
DATE = r"(?<![\d-])(?:18|19|20|21)\d\d-\d\d-\d\d(?![\d-])"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
#: Number ranges of card issuers, on bare digits.
ISSUERS = r"^(?:4\d{12}(?:\d{3}){0,2}|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[0689]\d{12}|35\d{14}|6(?:011|5\d\d)\d{12})$"

ROUNDS = 8  # even, so that both halves end where they began
_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# 400 years hold 146,097 = 189 * 773 days, which makes them a two-digit mixed-radix number.
_FIRST_DAY, _DAY_RADIX = "1800-01-01", (189, 773)


def _number(key: str, *parts: Column) -> Column:
    """A keyed 60-bit number."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("long")


def _feistel(left: Column, right: Column, turn: Callable[[Column, Column, Column], Column], kind: str) -> Column:
    """Swap the halves and turn one by the other, round after round."""
    start = F.struct(left.cast(kind).alias("a"), right.cast(kind).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start,
                       lambda s, i: F.struct(s["b"].alias("a"), turn(s["a"], s["b"], i).cast(kind).alias("b")))


def permute_characters(value: Column, key: str, *alphabets: str) -> Column:
    """Move each character of ``alphabets`` within its own one; all others stay."""
    def turn(half: Column, by: Column, i: Column) -> Column:
        def moved(c: Column, at: Column) -> Column:
            step = _number(key, i.cast("string"), by, at.cast("string"))
            out = c
            for alphabet in alphabets:
                place = F.position(c, F.lit(alphabet))
                out = F.when((c != "") & (place > 0), F.substr(
                    F.lit(alphabet), ((place - 1 + step) % len(alphabet) + 1).cast("int"), F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), moved), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    done = _feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1, F.length(value)), turn, "string")
    return F.concat(done["a"], done["b"])


def _luhn(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string, doubling every second digit from the right from place ``doubled`` on."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
                         lambda c, i: c.cast("int") * F.when(i % 2 == doubled, 2).otherwise(1))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0))


def is_card(value: Column) -> Column:
    """An issuer's number range and a right check digit."""
    digits = F.regexp_replace(value, r"\D", "")
    return F.rlike(digits, F.lit(ISSUERS)) & (_luhn(digits, 1) % 10 == 0)


def _digits_into(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one; separators stay, so spellings of one number stay linked."""
    def place(c: Column, at: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substr(value, F.lit(1), at + 1), r"\D", ""))
        return F.when(F.rlike(c, F.lit(r"^\d$")), F.substr(digits, seen, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), place), "")


def number_pseudonym(value: Column, key: str) -> Column:
    """Other digits in the same places."""
    return _digits_into(value, permute_characters(F.regexp_replace(value, r"\D", ""), key, _DIGITS))


def social_pseudonym(value: Column, key: str) -> Column:
    """Another valid number: those that are never issued are moved on until a valid one comes."""
    # One number in nine is invalid, so 24 steps do not suffice once in 10^22 times.
    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), number_pseudonym(value, key),
                       lambda v, _: F.when(F.rlike(v, F.lit(f"^{SOCIAL}$")), v).otherwise(number_pseudonym(v, key)))


def card_pseudonym(value: Column, key: str) -> Column:
    """Keeps the issuer's first digits and the separators; the check digit is right again."""
    digits = F.regexp_replace(value, r"\D", "")
    issuer = F.when(F.startswith(digits, F.lit("4")), 1).otherwise(F.when(F.startswith(digits, F.lit("6011")), 4).otherwise(3))
    body = F.substr(digits, issuer + 1, F.length(digits) - issuer - 1)
    front = F.concat(F.substr(digits, F.lit(1), issuer), permute_characters(body, key, _DIGITS))
    return _digits_into(value, F.concat(front, ((10 - _luhn(front, 0) % 10) % 10).cast("string")))


def address_pseudonym(value: Column, key: str) -> Column:
    """An IPv4 address from another one, over all 32 bits."""
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    at = lambda i: F.element_at(octets, i)
    done = _feistel(at(1) * 256 + at(2), at(3) * 256 + at(4),
                    lambda a, b, i: (a + _number(key, i.cast("string"), b.cast("string"))) % 65536, "long")
    parts = [F.floor(done[half] / 256) if high else done[half] % 256 for half in "ab" for high in (True, False)]
    return F.concat_ws(".", *[p.cast("string") for p in parts])


def date_pseudonym(value: Column, key: str) -> Column:
    """A date from another one, over the 400 years from 1800 on."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    wide, narrow = _DAY_RADIX[1], _DAY_RADIX[0]
    done = _feistel(F.floor(day / wide), day % wide,
                    # The halves swap places each round, so their sizes take turns.
                    lambda a, b, i: (a + _number(key, i.cast("string"), b.cast("string")))
                    % F.when(i % 2 == 1, narrow).otherwise(wide), "long")
    return F.date_add(F.lit(_FIRST_DAY).cast("date"), (done["a"] * wide + done["b"]).cast("int")).cast("string")


def _replaced(text: Column, pattern: str, pseudonym: Callable[[Column], Column]) -> Column:
    """``text`` with each match replaced by its pseudonym; a null pseudonym leaves the match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    joined = F.zip_with(F.split(text, pattern, -1), matches,
                        lambda between, m: F.concat(between, F.coalesce(pseudonym(m), m, F.lit(""))))
    return F.when(F.rlike(text, F.lit(pattern)), F.array_join(joined, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``column`` replaced; all other columns stay.

    Replaced are e-mail addresses (the part before the @, in lower case), phone numbers
    (all but the country code; international ones of 7 to 15 digits with or without separators,
    national ones of ten digits in three groups, with or without brackets), IPv4 addresses, payment cards with an issuer's number range
    and a right check digit, US social security numbers, ISO dates from 1800 to 2199 that
    exist, and quoted secrets behind a name such as ``token =``.  Other text stays as it is,
    also digits that fail their check.  Null and empty texts stay; repeated rows get equal
    results.
    """
    local = lambda m: F.substring_index(m, "@", 1)
    quoted = lambda m: F.substring_index(F.substring_index(m, '"', 2), '"', -1)
    country = lambda m: F.regexp_extract(m, rf"^(?:{COUNTRY}|1(?=[ .-]))?", 0)
    number = lambda m: F.substr(m, F.length(country(m)) + 1)
    steps = [
        (SECRET, lambda m: F.concat(F.substring_index(m, '"', 1), F.lit('"'),
                                    permute_characters(quoted(m), key, _DIGITS, _LETTERS, _LETTERS.upper()), F.lit('"'))),
        (EMAIL, lambda m: F.concat(permute_characters(F.lower(local(m)), key, _LETTERS, _DIGITS),
                                   F.lit("@"), F.substring_index(m, "@", -1))),
        (PHONE, lambda m: F.concat(country(m), number_pseudonym(number(m), key))),
        (IPV4, lambda m: address_pseudonym(m, key)),
        (CARD, lambda m: F.when(is_card(m), card_pseudonym(m, key))),
        (SOCIAL, lambda m: social_pseudonym(m, key)),
        (DATE, lambda m: date_pseudonym(m, key)),
    ]
    out = docs
    for pattern, pseudonym in steps:
        out = out.withColumn(column, _replaced(F.col(column), pattern, pseudonym))
    return out


def document_pseudonyms(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """All rows of ``documents`` with pseudonyms; ``changed`` tells which texts held personal values."""
    docs = load_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    done = pseudonymise(docs.withColumn("original", F.col("text")), key)
    return done.select("doc_id", "lang", "source", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
